"""End-to-end daily repricing, from raw landing files to the updated catalog and the feed requests.

Both jobs write their tables to the subfolder ``daily_run``, so neither reapplies a day that the other has completed.
The exception is ``plan``, which is written next to that subfolder, in the same location ``plan_repricing`` uses.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    struct,
)

from shelfmark.functions.errors import is_success_note
from shelfmark.functions.identities import fingerprint
from shelfmark.functions.tiers import TIERS
from shelfmark.operators.catalog_edits import upsert_products
from shelfmark.operators.feed_actions import DELETE_TIERS, derive_actions
from shelfmark.operators.joins import anti_join
from shelfmark.operators.planning import PlanRules
from shelfmark.operators.repricing import net_changes, apply_net_changes
from shelfmark.operators.requests import batch_actions
from shelfmark.operators.stores import matches_store_pairs, filter_stores_and_day
from shelfmark.operators.work_order import order_work, get_valid_updates
from shelfmark.plans.day_work import (
    STORE_DAY_TIER_KEY,
    DailyUpdateBatch,
    read_stored_changes,
)
from shelfmark.plans.intake import Intake
from shelfmark.plans.planning import (
    DEFAULT_RULES,
    read_planned_days,
    write_plans,
    read_stored_plans,
)
from shelfmark.plans.reinsertion import rebuild_offers
from shelfmark.plans.snapshots import load_shared_catalog
from shelfmark.schemas import OFFER_KEY, PRODUCT_KEY, STORE_DAY_KEY
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.ranged_table import StagedSnapshot
from shelfmark.sources.run_log import RunLog
from shelfmark.workspace import run_concurrently, materialize, scratch_scope

logger = logging.getLogger(__name__)

StoreDay = tuple[str, date]


def daily_repricing_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[str] | None = None,
    day: date | None = None,
    rules: PlanRules = DEFAULT_RULES,
    landing_dir: str | None = None,
    delete_tiers: Sequence[int] = DELETE_TIERS,
    restock_unchanged: bool = False,
    last_tier: int = TIERS[-1],
) -> DataFrame:
    """Plan and apply each store's price changes for ``day``, or for its latest day with inventory.

    Returns one row per variant that was reached, with its state before and after. A run that failed, or
    was held back by ``last_tier``, is finished by calling again with the same ``out_dir``: stored plans and
    changes are reused, and tiers that ``price_log`` has as 'Done' are not written again.

    Stores the rejected lines, the ``plan``, the stores with ``empty_plans``, and ``changes`` and ``feed_requests`` per
    store, day and tier. For each store that has no tier left, it stores ``insert_requests`` for updated offers that the
    feed lacks, and puts the changes, and the migrations behind the inserts, into the shared catalog.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, "daily_run")
    with scratch_scope():
        intake, days = Intake.of(inputs, stores, day, landing_dir).latest(day)
        _plan_days(
            intake,
            days.items() - _count_plan_rows(outputs, days.items()).keys(),
            rules,
            outputs,
        )
    active_days = dict(
        store_day
        for store_day, row_count in _count_plan_rows(outputs, days.items()).items()
        if row_count
    )
    plans = read_stored_plans(outputs.shared).where(
        matches_store_pairs(active_days.items(), "run_date")
    )
    batch = DailyUpdateBatch(inputs, outputs, days, plans, last_tier)
    empty_plans = batch.dated(
        filter_stores_and_day(inputs.profiles, stores)
        .select("store")
        .where(~col("store").isin(*active_days))
    )
    with scratch_scope():
        run_concurrently(
            spark,
            lambda: batch.store_changes(restock_unchanged),
            lambda: _report_empty_plans(empty_plans, outputs),
        )
        _write_requests_and_state(batch, delete_tiers, reinsert=True)
    batch.finish()
    return batch.dated(
        net_changes(batch.changes()).drop("repriced_rows", "compare_at_price")
    )


def reprice_day_by_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[str] | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    rules: PlanRules = DEFAULT_RULES,
    landing_dir: str | None = None,
    delete_tiers: Sequence[int] = DELETE_TIERS,
) -> DataFrame:
    """Backfill repricing for every day with inventory, oldest first, each day reading the previous day's catalog.

    Returns one row per day and matched variant, with its state before and after that day. Calling again with the same
    ``out_dir`` resumes from the shared catalog and processes the days and tiers not yet completed in ``price_log``.

    A day that was already applied, or superseded by a later day, is never reprocessed. It is reported in
    ``missed_input`` as 'changed' if its accepted lines changed after planning, or as 'late' if it arrived too late.
    Days before ``first_day`` are not read. The other output tables are the same as for ``daily_repricing_run``,
    except that no ``insert_requests`` are written.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, "daily_run")
    in_period = col("run_date").between(
        *(coalesce(lit(day), "run_date") for day in (first_day, last_day))
    )
    log = filter_stores_and_day(RunLog(outputs, "price_log").read(), stores)
    started_days = set(map(tuple, log.select(*STORE_DAY_KEY).distinct().collect()))
    watermarks = dict(sorted(started_days))

    with scratch_scope():
        intake = (
            Intake.of(inputs, stores, None, landing_dir).where(in_period).validated()
        )
        current_fingerprints, planned_fingerprints = (
            _collect_by_store_day(table)
            for table in (_fingerprints(intake), _read_input_fingerprints(outputs))
        )
        new_or_changed_days = {
            store_day
            for store_day, digest in current_fingerprints.items()
            if planned_fingerprints.get(store_day) != digest
        }
        closed_days = {
            (store, day)
            for store, day in current_fingerprints
            if store in watermarks and day <= watermarks[store]
        }
        _plan_days(intake, new_or_changed_days - closed_days, rules, outputs)

    plans = read_stored_plans(outputs.shared).where(
        matches_store_pairs(current_fingerprints, "run_date")
    )
    tiers = get_valid_updates(plans, "run_date").select(*STORE_DAY_TIER_KEY).distinct()
    unfinished_tiers = tiers.join(
        log.where(is_success_note(col("note"))), STORE_DAY_TIER_KEY, "left_anti"
    )
    unfinished_days = set(map(tuple, unfinished_tiers.select(*STORE_DAY_KEY).collect()))
    superseded_days = {
        (store, day)
        for store, day in unfinished_days & closed_days
        if day < watermarks[store]
    }
    changed_days = new_or_changed_days & closed_days & planned_fingerprints.keys()
    late_days = superseded_days | (
        closed_days - started_days - planned_fingerprints.keys()
    )
    _report_unapplied_input(
        dict.fromkeys(changed_days, "changed") | dict.fromkeys(late_days, "late"),
        outputs,
    )

    if pending_days := unfinished_days - superseded_days:
        with scratch_scope():
            _apply_plans_in_order(inputs, outputs, plans, pending_days, delete_tiers)
    load_shared_catalog(inputs, outputs).store_origin()
    changes = filter_stores_and_day(read_stored_changes(outputs), stores).where(
        in_period & ~matches_store_pairs(superseded_days, "run_date")
    )
    return net_changes(changes, "run_date").drop("last_tier", "compare_at_price")


def _apply_plans_in_order(
    inputs: Inputs,
    outputs: Outputs,
    plans: DataFrame,
    pending_days: Collection[StoreDay],
    delete_tiers: Sequence[int],
) -> None:
    """Apply the plans for ``pending_days``, oldest first.

    The update order does not depend on the catalog, so a single sort covers all days.
    """
    ordered_updates = order_work(
        plans.where(matches_store_pairs(pending_days, "run_date")), "run_date"
    )
    for day in sorted({day for _, day in pending_days}):
        days = {store: day for store, run_date in pending_days if run_date == day}
        batch = DailyUpdateBatch(
            inputs,
            outputs,
            days,
            filter_stores_and_day(ordered_updates, day=day).drop("run_date"),
            ordered=True,
        )
        with scratch_scope():
            batch.store_changes()
            _write_requests_and_state(batch, delete_tiers, reinsert=False)
        batch.finish()


def _collect_by_store_day(summary: DataFrame) -> dict:
    return {(store, day): value for store, day, value in summary.collect()}


def _count_plan_rows(
    outputs: Outputs, days: Collection[StoreDay]
) -> dict[StoreDay, int]:
    """Return the row count of each stored plan for ``days``."""
    return _collect_by_store_day(
        read_planned_days(outputs.shared).where(matches_store_pairs(days, "run_date"))
    )


def _fingerprints(intake: Intake) -> DataFrame:
    """Compute the ``fingerprint`` of the accepted lines for each store and day with inventory."""
    lines = intake.inventory.unionByName(
        intake.quotes.drop("crawl_time"), allowMissingColumns=True
    )
    daily_summary = lines.groupBy(*STORE_DAY_KEY).agg(
        fingerprint(*lines.columns).alias("fingerprint"),
        count("variant_id").alias("stocked"),
    )
    return daily_summary.where("stocked > 0").drop("stocked")


def _read_input_fingerprints(outputs: Outputs) -> DataFrame:
    """Read the latest input fingerprint recorded for each stored plan."""
    history = outputs.history(
        "planned_input",
        "store string, run_date date, fingerprint decimal(38), version int",
    )
    return history.groupBy(*STORE_DAY_KEY).agg(max_by("fingerprint", "version"))


def _plan_days(
    intake: Intake, days: Collection[StoreDay], rules: PlanRules, outputs: Outputs
) -> None:
    """Quarantine the rejected lines, and write the plans for ``days`` followed by their input fingerprints."""

    def build_plans() -> None:
        selected_intake = intake.where(matches_store_pairs(days, "run_date"))
        prices, fingerprints = run_concurrently(
            outputs.spark,
            lambda: materialize(selected_intake.prices()),
            lambda: materialize(_fingerprints(selected_intake)),
        )
        write_plans(prices, rules, outputs.shared, prices)
        outputs.write("planned_input", fingerprints)

    run_concurrently(
        outputs.spark,
        lambda: build_plans() if days else None,
        lambda: intake.quarantine(outputs),
    )


def _report_empty_plans(empty_plans: DataFrame, outputs: Outputs) -> None:
    """Write the stores with an empty plan and log a warning if there are any.

    An empty plan usually means that a store's files are missing or have the wrong site code.
    """
    outputs.write("empty_plans", empty_plans.coalesce(1))
    if not empty_plans.isEmpty():
        logger.warning(
            "Some stores have nothing to update; see %s", outputs.path("empty_plans")
        )


def _report_unapplied_input(reasons: dict[StoreDay, str], outputs: Outputs) -> None:
    rows = [(store, day, reason) for (store, day), reason in sorted(reasons.items())]
    entries = array(*(struct(*map(lit, row)) for row in rows))
    report = inline(
        entries.cast("array<struct<store: string, run_date: date, reason: string>>")
    )
    outputs.write(
        "missed_input", outputs.spark.range(0, 1, numPartitions=1).select(report)
    )
    for row in rows:
        logger.warning("The input of %s for %s is not applied: %s", *row)


def _write_requests_and_state(
    batch: DailyUpdateBatch, delete_tiers: Sequence[int], reinsert: bool
) -> None:
    """Write the feed requests for pending tiers, then commit the catalog for the stores that complete their day."""
    if not batch.due:
        return
    inputs = batch.inputs
    changes = batch.changes(batch.due_stores)

    def build_feed_actions() -> DataFrame:
        return materialize(
            derive_actions(changes, batch.nearby, inputs.profiles, delete_tiers)
        )

    def write_requests(actions: DataFrame) -> None:
        batch.store_due_tiers("feed_requests", batch_actions(actions, inputs.profiles))

    def compute_net_changes() -> DataFrame:
        return materialize(net_changes(filter_stores_and_day(changes, batch.finishing)))

    def stage_catalog(net_updates: DataFrame) -> StagedSnapshot:
        return batch.catalog.draft(
            net_updates.select(*PRODUCT_KEY),
            lambda products: apply_net_changes(products, net_updates),
        )

    if not batch.finishing:
        write_requests(build_feed_actions())
        return
    if reinsert:
        actions, net_updates, _ = run_concurrently(
            inputs.spark,
            build_feed_actions,
            compute_net_changes,
            lambda: batch.products,
        )
        staged_snapshot, _ = run_concurrently(
            inputs.spark,
            lambda: _reinsert_and_draft_catalog(
                batch, filter_stores_and_day(actions, batch.finishing), net_updates
            ),
            lambda: write_requests(actions),
        )
    else:
        staged_snapshot, _ = run_concurrently(
            inputs.spark,
            lambda: stage_catalog(compute_net_changes()),
            lambda: write_requests(build_feed_actions()),
        )
    batch.catalog.commit(staged_snapshot, batch.marks(batch.finishing))


def _reinsert_and_draft_catalog(
    batch: DailyUpdateBatch, actions: DataFrame, net_updates: DataFrame
) -> StagedSnapshot:
    """Write insert requests for updated offers missing from the feed, and stage a matching catalog snapshot."""
    inputs = batch.inputs
    updated_offers = actions.where("action = 'update'").select(*OFFER_KEY).distinct()
    missing_offers = materialize(
        anti_join(updated_offers, inputs.table("feed_offers"), OFFER_KEY)
    )
    requests, migrated = rebuild_offers(
        missing_offers, apply_net_changes(batch.products, net_updates), inputs
    )
    product_keys = net_updates.select(*PRODUCT_KEY)
    return run_concurrently(
        inputs.spark,
        lambda: batch.catalog.draft(
            product_keys,
            lambda products: upsert_products(
                apply_net_changes(products, net_updates), migrated
            ),
        ),
        lambda: batch.outputs.replace(
            "insert_requests", batch.dated(requests), STORE_DAY_KEY
        ),
    )[0]
