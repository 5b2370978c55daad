"""Reprice, save to the storefronts and update the feed in one run, publishing only the confirmed changes."""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.feed import REQUEST_BATCH_SIZE
from shelfmark.operators import repricing, work_order
from shelfmark.operators.delivery import (
    Clock,
    SaveLimits,
    SaveCallback,
    Transport,
    flag_unconfirmed_changes,
)
from shelfmark.operators.feed_actions import derive_actions
from shelfmark.operators.flushes import (
    FLUSH_SIZE,
    build_flush_checkpoints,
    assign_flushes,
)
from shelfmark.operators.joins import skew_join
from shelfmark.operators.numbering import with_dense_index
from shelfmark.operators.requests import batch_actions
from shelfmark.operators.stores import filter_stores_and_day, collect_store_fingerprints
from shelfmark.plans.consumed_lists import ChangedListError
from shelfmark.plans.delivery import (
    DEFAULT_LIMITS,
    requests_to_calls,
    enqueue_calls,
    save_to_storefronts,
    send_outbox,
)
from shelfmark.plans.snapshots import load_shared_catalog
from shelfmark.schemas import MONEY_TYPE, PRODUCT_KEY, STORE_TIER_KEY
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.ranged_table import RangePartitionedTable
from shelfmark.sources.run_log import RunLog
from shelfmark.workspace import materialize, scratch_scope

_FLUSH_KEY = [*STORE_TIER_KEY, "flush_no"]
_ENTRY_SCHEMA = f"""store string, call_no bigint, batch_id int, work_no bigint, tier int, product_id bigint,
    variant_id bigint, feed_id string, action string, price {MONEY_TYPE}, availability string, flush_no bigint,
    request_no bigint"""
_FLUSH_SCHEMA = """store string, tier int, flush_no bigint, action_count bigint, last_product_id bigint,
    done_count bigint, tier_size bigint, note string"""


def reprice_save_announce(
    spark: SparkSession,
    data_dir: str,
    save: SaveCallback | DataFrame,
    transport: Transport,
    out_dir: str | None = None,
    *,
    stores: Sequence[str] | None = None,
    variant_details: DataFrame | None = None,
    limits: SaveLimits = DEFAULT_LIMITS,
    flush_size: int = FLUSH_SIZE,
    clock: Clock = time,
    run: str = "announcing",
) -> DataFrame:
    """Save pending updates to the storefronts, send the confirmed changes to the feed, and return the sent entries.

    ``save`` and ``transport`` are the clients described in ``plans.delivery``; ``save`` may also be a DataFrame of
    recorded responses. ``variant_details`` has one row per ``store`` and ``variant_id`` and supplies extra columns to
    ``save``.

    A run processes one update list per store and writes to the subfolder ``run``. Call again with the same name to
    resume an interrupted run or to add stores. The subfolder contains ``saves``, the ``unconfirmed`` changes with the
    reason in ``doubt``, and the feed calls in ``outbox``. Only confirmed changes are applied to the shared catalog.
    Each store's calls are sent in order, stopping at the first failure. Every fully delivered flush is checkpointed in
    ``price_log``.

    Raises:
        ChangedListError: the run already consumed a different list for one of the stores. Use a new ``run`` name for
            the new list.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, run)
    catalog = load_shared_catalog(inputs, outputs)
    updates = filter_stores_and_day(inputs.table("pending_updates"), stores)
    fingerprints = _record_list_fingerprints(
        collect_store_fingerprints(updates), outputs
    )
    pending = {
        store: digest
        for store, digest in fingerprints.items()
        if store not in catalog.marks.get(run, {})
    }
    if pending or run not in catalog.marks:
        with scratch_scope():
            ordered_updates = work_order.order_work(
                filter_stores_and_day(updates, pending)
            )
            changes = materialize(
                repricing.apply_updates(
                    ordered_updates, catalog.read(pending), inputs.profiles
                )
            )
            payload = changes
            if variant_details is not None:
                payload = materialize(
                    skew_join(changes, variant_details, ["store", "variant_id"], "left")
                )
            saves = save_to_storefronts(
                payload,
                save,
                outputs.root,
                limits=limits,
                retry_deferred=False,
                clock=clock,
            )
            flagged_changes = materialize(
                flag_unconfirmed_changes(changes, materialize(saves))
            )
            _enqueue_confirmed_changes(
                inputs,
                outputs,
                catalog,
                pending,
                flagged_changes,
                work_order.rank_products(ordered_updates),
                flush_size,
            )

    delivered = send_outbox(spark, outputs.root, transport, halt_on_failure=True).where(
        "delivered"
    )
    outbox = outputs.history("outbox", outputs.schema("outbox"))
    sent_calls = outbox.join(delivered, "call_id", "left_semi").select(
        "store", "position.*", "entry_count"
    )
    _log_sent_flushes(outputs, sent_calls)
    entries = filter_stores_and_day(outputs.read("entries", _ENTRY_SCHEMA), stores)
    return entries.join(sent_calls, [*_FLUSH_KEY, "request_no"], "left_semi").select(
        entries.columns[:-2]
    )


def _record_list_fingerprints(
    fingerprints: dict[str, str], outputs: Outputs
) -> dict[str, str]:
    """Record each store's update list fingerprint before any saves, raising if it differs from the recorded one."""
    stored = outputs.state("lists")
    if changed := sorted(
        store
        for store in fingerprints.keys() & stored.keys()
        if fingerprints[store] != stored[store]
    ):
        raise ChangedListError(
            f"{outputs.root} holds the run over another list of {', '.join(changed)}."
        )
    if fingerprints.keys() - stored.keys():
        outputs.seal("lists", stored | fingerprints)
    return fingerprints


def _enqueue_confirmed_changes(
    inputs: Inputs,
    outputs: Outputs,
    catalog: RangePartitionedTable,
    fingerprints: Mapping[str, str],
    flagged_changes: DataFrame,
    product_ranks: DataFrame,
    flush_size: int,
) -> None:
    """Enqueue feed calls for the confirmed changes, write the run's tables and update the catalog.

    The catalog is committed last, with the stores' ``fingerprints`` as markers that their lists have been enqueued.
    """
    confirmed = flagged_changes.where("doubt IS NULL")
    actions = materialize(
        derive_actions(confirmed, catalog.read(fingerprints), inputs.profiles)
    )
    product_flushes = materialize(assign_flushes(actions, product_ranks, flush_size))
    flush_actions = materialize(
        skew_join(
            actions,
            product_flushes.select(*_FLUSH_KEY, "product_id"),
            work_order.TIER_PRODUCT_KEY,
        )
    )
    calls = requests_to_calls(
        batch_actions(flush_actions, inputs.profiles, within=["flush_no"])
    )
    catalog.rewrite(
        confirmed.select(*PRODUCT_KEY),
        lambda products: repricing.apply_net_changes(
            products, repricing.net_changes(confirmed)
        ),
        lambda: enqueue_calls(calls, outputs),
        lambda: outputs.replace("entries", _number_entries(flush_actions), ["store"]),
        lambda: outputs.replace(
            "flushes", build_flush_checkpoints(product_flushes), ["store"]
        ),
        lambda: outputs.replace(
            "unconfirmed", flagged_changes.where("doubt IS NOT NULL"), ["store"]
        ),
        marks={outputs.job: fingerprints},
    )


def _number_entries(flush_actions: DataFrame) -> DataFrame:
    """Add ``request_no`` (within the flush), ``batch_id`` (within the request) and ``call_no`` (within the store)."""
    call_key = [*_FLUSH_KEY, "request_no"]
    entries = with_dense_index(flush_actions, _FLUSH_KEY, "work_no", "n").selectExpr(
        *flush_actions.columns,
        f"n div {REQUEST_BATCH_SIZE} AS request_no",
        f"int(n % {REQUEST_BATCH_SIZE}) AS batch_id",
    )
    first_entries = entries.where("batch_id = 0").select(*call_key, "work_no")
    return entries.join(
        with_dense_index(first_entries, ["store"], "work_no", "call_no").drop(
            "work_no"
        ),
        call_key,
    )


def _log_sent_flushes(outputs: Outputs, sent_calls: DataFrame) -> None:
    log = RunLog(outputs, "price_log")
    sent_counts = sent_calls.groupBy(*_FLUSH_KEY).agg(
        F.sum("entry_count").alias("action_count")
    )
    completed_flushes = outputs.read("flushes", _FLUSH_SCHEMA).join(
        sent_counts, sent_counts.columns, "left_semi"
    )
    unlogged_flushes = completed_flushes.join(
        log.read(), [*STORE_TIER_KEY, "done_count"], "left_anti"
    )
    checkpoints = unlogged_flushes.selectExpr(
        "*", "last_product_id AS last_id", "1 AS run_id"
    )
    log.append(checkpoints, _FLUSH_KEY)
