"""Jobs that call the feed and storefront APIs through a caller-supplied client.

Sender tasks commit their results incrementally, in segments. A run therefore needs a small, fixed number of Spark jobs
regardless of the call count, and a task or application failure repeats at most one segment per sender. Keep
speculative execution disabled for these jobs.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    date_format,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    row_number,
    sha2,
    struct,
    xxhash64,
)

from shelfmark.operators import delivery
from shelfmark.operators.delivery import (
    SAVE_SCHEMA,
    Clock,
    SaveLimits,
    SaveCallback,
    SegmentConfig,
    Transport,
)
from shelfmark.operators.feed_calls import parse_request_entries
from shelfmark.operators.joins import broadcast_summary, skew_join, anti_join
from shelfmark.operators.numbering import number_rows
from shelfmark.sources.filesystem import qualify_path
from shelfmark.sources.outputs import Outputs
from shelfmark.workspace import scratch_scope

DEFAULT_LIMITS = SaveLimits()
CALLS_PER_SEGMENT = 200
SAVES_PER_SEGMENT = 200

_REQUEST_ORDER = ["run_date", "batch", "tier", "flush_no", "page", "request_no"]
_SAVE_KEY = ["store", "run_id", "work_no", "variant_id", "new_price", "new_quantity"]


def requests_to_calls(requests: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Convert stored requests to calls for ``deliver_requests``.

    If ``endpoint`` is omitted, it is derived from each request's ``action``. A call's ``position`` is a sort key built
    from the request's date, batch, tier, flush, page and request number, where present. ``call_id`` is a hash of the
    store, position and body, so the same request always gets the same ID.
    """
    endpoint_col = (
        lit(endpoint)
        if endpoint
        else expr("if(action = 'update', 'inventory', action)")
    )
    available_cols = {column: col(column) for column in requests.columns}
    position_types = dict.fromkeys(_REQUEST_ORDER, "bigint") | {"run_date": "date"}
    position_cols = [
        available_cols.get(column, lit(None)).cast(dtype).alias(column)
        for column, dtype in position_types.items()
    ]
    return requests.select(
        sha2(concat_ws("\t", "store", *position_cols, "body"), 256).alias("call_id"),
        "store",
        struct(*position_cols).alias("position"),
        endpoint_col.alias("endpoint"),
        col("body").alias("request_body"),
    )


def deliver_requests(
    calls: DataFrame, transport: Transport, out_dir: str | None = None, **options
) -> DataFrame:
    """Enqueue the calls with ``enqueue_calls`` and send them, forwarding ``options`` to ``send_outbox``."""
    outputs = Outputs(calls.sparkSession, out_dir)
    enqueue_calls(calls, outputs)
    return send_outbox(outputs.spark, outputs.root, transport, **options)


def enqueue_calls(calls: DataFrame, outputs: Outputs) -> None:
    """Append new calls to the ``outbox``, deduplicated by ``call_id``.

    ``calls`` must have ``call_id``, ``store``, ``endpoint`` and ``request_body`` columns. ``position`` is optional, and
    any extra columns are passed through to the transport.
    """
    entry_count = coalesce(
        array_size(parse_request_entries(col("request_body"))), lit(0)
    )
    calls = calls.dropDuplicates(["call_id"]).withColumn("entry_count", entry_count)
    outputs.write(
        "outbox",
        calls.join(outputs.history("outbox", calls.schema), "call_id", "left_anti"),
    )


def send_outbox(
    spark: SparkSession,
    out_dir: str,
    transport: Transport,
    *,
    senders: int | None = None,
    calls_per_segment: int = CALLS_PER_SEGMENT,
    in_order: bool = True,
    halt_on_failure: bool = False,
) -> DataFrame:
    """Send the undelivered calls in ``outbox`` and return the latest result of every call.

    Each run adds a version to ``attempts``; ``responses`` holds the latest result per call. A store's calls are sent
    sequentially, ordered by ``position`` if present and by ID otherwise. If ``in_order`` is false, they are distributed
    across all ``senders``, which suits inserts. Results are committed every ``calls_per_segment`` calls per store or
    sender.

    A failed call is retried by the next run, so it can arrive out of order. If that could overwrite a newer price with
    a stale one, set ``halt_on_failure`` to also defer the store's remaining calls.
    """
    outputs = Outputs(spark, out_dir)
    senders = senders or spark.sparkContext.defaultParallelism
    outbox = outputs.history("outbox", outputs.schema("outbox"))
    result_schema = delivery.result_schema(outbox)
    pending_calls = outbox.join(
        outputs.read("attempts", result_schema).where("delivered"),
        "call_id",
        "left_anti",
    )
    with scratch_scope():
        segment_config = _create_result_segments(outputs, "attempts", calls_per_segment)
        delivery.send_requests(
            _with_lane_sequence(pending_calls, senders, in_order),
            transport,
            segment_config,
            senders,
            halt_on_failure,
        )
    attempts = outputs.read("attempts", f"{result_schema.toDDL()}, version int")
    latest_results = attempts.groupBy("call_id").agg(
        max_by(struct(*result_schema.names), "version").alias("result")
    )
    outputs.replace("responses", latest_results.select("result.*"), ["store"])
    return outputs.read("responses", result_schema)


def save_to_storefronts(
    changes: DataFrame,
    save: SaveCallback | DataFrame,
    out_dir: str | None = None,
    *,
    limits: SaveLimits = DEFAULT_LIMITS,
    saves_per_segment: int = SAVES_PER_SEGMENT,
    retry_deferred: bool = True,
    clock: Clock = time,
) -> DataFrame:
    """Call ``save`` for each stored change that modifies a variant, in work order, and return each one's ``status``.

    ``save`` receives the full change row and the ``attempt``, and must raise unless the storefront accepts the change.
    The status is 'saved', 'failed', or 'deferred' if the store's run ended before reaching the change. Results are
    appended to ``saves`` with a ``run_id`` that identifies the update list: the ``run_date`` if present, otherwise a
    hash of the store's list. Each store occupies one core for the duration of its run.

    Instead of a live client, ``save`` may be a table of recorded responses such as ``storefront_replies``. These are
    replayed in parallel under the same limits, without using ``clock``.

    Rerunning after a crash resumes with the remaining time budget. Rerunning after a completed run starts a new run
    for the deferred changes if ``retry_deferred`` is set. Failed changes are not retried, because a later change to
    the same variant may already have been saved.
    """
    outputs = Outputs(changes.sparkSession, out_dir)
    start_time = clock.monotonic()
    changes_to_save = _with_run_ids(
        changes.where("outcome IN ('repriced', 'sold_out')")
    )
    is_final = expr("status != 'deferred'") if retry_deferred else lit(True)

    def read_save_results() -> DataFrame:
        stored_results = outputs.read("saves", f"{SAVE_SCHEMA}, version int")
        return skew_join(
            stored_results,
            changes_to_save.select(_SAVE_KEY),
            _SAVE_KEY,
            "left_semi",
            nulls_match=True,
        )

    def get_pending_changes() -> DataFrame:
        return anti_join(
            changes_to_save,
            outputs.read("saves", SAVE_SCHEMA).where(is_final),
            _SAVE_KEY,
            nulls_match=True,
        )

    with scratch_scope():
        queued_changes = number_rows(
            get_pending_changes(), ["store"], ["run_id", "work_no"], "turn"
        )
        elapsed_by_store = (
            read_save_results()
            .groupBy("store")
            .agg(expr("max(struct(version, seconds_used)).seconds_used AS used"))
        )
        changes_with_elapsed = queued_changes.join(
            broadcast_summary(elapsed_by_store), "store", "left"
        )
        if isinstance(save, DataFrame):
            changes_with_elapsed = changes_with_elapsed.withColumn(
                "seconds_used", expr("nvl(used, 0D)")
            )
            outputs.write(
                "saves",
                delivery.replay_storefront_saves(changes_with_elapsed, save, limits),
            )
        else:
            lanes = _assign_store_lanes(queued_changes)
            segment_config = _create_result_segments(
                outputs, "saves", saves_per_segment
            )
            changes_with_elapsed = changes_with_elapsed.withColumn(
                "seconds_used", greatest("used", lit(clock.monotonic() - start_time))
            )
            changes_within_limit = changes_with_elapsed.where(
                col("turn") <= limits.max_calls
            ).join(lanes, "store")
            delivery.save_changes(
                changes_within_limit,
                save,
                segment_config,
                max(lanes.count(), 1),
                limits,
                clock,
            )

    result_columns = outputs.read("saves", SAVE_SCHEMA).columns
    final_results = read_save_results().where(is_final).select(result_columns)
    deferred_results = get_pending_changes().selectExpr(
        "*",
        "'deferred' AS status",
        "0 AS attempts",
        "string(NULL) AS error_text",
        "0D AS seconds_used",
    )
    return final_results.union(
        outputs.write("saves", deferred_results.select(result_columns))
    )


def _with_run_ids(changes: DataFrame) -> DataFrame:
    if "run_date" in changes.columns:
        return changes.withColumn(
            "run_id", date_format("run_date", "yyyyMMdd").cast("bigint")
        )
    fingerprint = bit_xor(
        xxhash64("work_no", "variant_id", "new_price", "new_quantity")
    ).alias("run_id")
    return changes.join(
        broadcast_summary(changes.groupBy("store").agg(fingerprint)), "store"
    )


def _assign_store_lanes(df: DataFrame) -> DataFrame:
    """Assign each store a zero-based ``lane`` index."""
    lane = row_number().over(Window.orderBy("store")) - 1
    return broadcast_summary(df.select("store").distinct().withColumn("lane", lane))


def _with_lane_sequence(calls: DataFrame, senders: int, in_order: bool) -> DataFrame:
    """Add each call's ``lane`` and its one-based sequence number within that lane, ``turn``."""
    if in_order:
        sort_columns = [
            column for column in ("position", "call_id") if column in calls.columns
        ]
        numbered_calls = number_rows(calls, ["store"], sort_columns, "turn")
        return numbered_calls.join(_assign_store_lanes(numbered_calls), "store")
    bucketed_calls = calls.withColumn("lane", pmod(F.hash("call_id"), senders))
    return number_rows(bucketed_calls, ["lane"], ["call_id"], "turn")


def _create_result_segments(
    outputs: Outputs, table: str, segment_size: int
) -> SegmentConfig:
    """Create a table version for this run's results and return its segment config.

    Each run needs its own version because the next run renumbers the remaining calls.
    """
    if segment_size < 1:
        raise ValueError("A segment must hold at least one call.")
    version = outputs.seal(table, {"segment_size": segment_size})
    return SegmentConfig(
        qualify_path(outputs.spark, outputs.version_path(table, version)), segment_size
    )
