"""Send requests and variant changes through a caller-supplied client on the executors.

Rows are partitioned by ``lane`` and sent sequentially in ``turn`` order. Each task checkpoints its own results as one
Parquet file per *segment* (a fixed-size range of turns), so delivery runs as a single Spark job with no barrier between
lanes. A retried task skips committed segments and resends at most the one that was in progress. Delivery is therefore
at-least-once; every call carries an idempotency key that the receiver can use to deduplicate.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import timedelta
from itertools import groupby
from operator import itemgetter
from typing import Any, Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    last,
    lit,
    regexp_extract,
    rint,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.functions.errors import (
    DAILY_LIMIT_TEXT,
    DEFAULT_RETRY_AFTER,
    RATE_LIMIT_TEXT,
    RETRY_AFTER_PATTERN,
    RETRY_MARGIN,
)
from shelfmark.operators.joins import broadcast_summary, skew_join
from shelfmark.operators.numbering import with_running_total
from shelfmark.operators.repricing import applied
from shelfmark.schemas import MONEY_TYPE, VARIANT_KEY
from shelfmark.sources.shared_files import create_file, file_exists, open_file
from shelfmark.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

Transport = Callable[[Mapping[str, Any]], str]
SaveCallback = Callable[[Mapping[str, Any]], None]

SAVE_SCHEMA = f"""store string, run_id bigint, work_no bigint, product_id bigint, variant_id bigint,
    new_price {MONEY_TYPE}, compare_at_price {MONEY_TYPE}, new_quantity int, status string, attempts int, error_text string,
    seconds_used double"""


class Clock(Protocol):
    """The subset of the ``time`` module used for rate limiting."""

    def monotonic(self) -> float: ...

    def sleep(self, seconds: float, /) -> None: ...


@dataclass(frozen=True)
class SaveLimits:
    """A storefront's rate limit and deadline for one run.

    A daily limit error fails only that save, or ends the run if ``stop_at_daily_limit`` is set.
    """

    calls_per_second: float = 2.0
    deadline: timedelta = timedelta(hours=20)
    stop_at_daily_limit: bool = False

    @property
    def max_calls(self) -> int:
        return math.ceil(self.calls_per_second * self.deadline.total_seconds())


@dataclass(frozen=True)
class SegmentConfig:
    """A run's checkpoint folder and number of calls per segment. The folder must be accessible to PyArrow."""

    folder: str
    size: int

    def work_off(
        self,
        df: DataFrame,
        num_partitions: int,
        schema: StructType,
        handler: Callable[[Iterator[dict], dict | None], Iterator[dict]],
    ) -> None:
        """Process each uncommitted segment with ``handler`` and commit its results.

        ``handler`` receives the segment's rows and the lane's previous result. ``df`` must have a ``lane`` column and a
        deterministic, consecutive ``turn`` starting at 1. A segment with fewer results than rows stops its lane.
        """
        arrow_schema = to_arrow_schema(schema)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                batch.slice(offset, 1).to_pylist()[0]
                for batch in batches
                for offset in range(len(batch))
            )
            last_results, stopped_lanes = {}, set()
            for (lane, segment), segment_rows in groupby(
                rows, itemgetter("lane", "segment")
            ):
                if lane in stopped_lanes:
                    continue
                path = f"{self.folder}/lane-{lane:05}-segment-{segment:08}.parquet"
                results = _load_or_commit_segment(
                    path, handler(segment_rows, last_results.get(lane)), arrow_schema
                )
                if len(results) < self.size:
                    stopped_lanes.add(lane)
                else:
                    last_results[lane] = results[-1]
            yield from ()

        partitioned = df.withColumn(
            "segment", expr(f"(turn - 1) div {self.size}")
        ).repartitionById(num_partitions, "lane")
        processed = partitioned.sortWithinPartitions(
            "segment", "lane", "turn"
        ).mapInArrow(process_partition, "lane int")
        processed.write.format("noop").mode("append").save()


def result_schema(requests: DataFrame) -> StructType:
    """Return the schema of the ``send_requests`` results. ``call_id`` may be numeric or a string."""
    call_schema = requests.select(
        "call_id", "store", "endpoint", "entry_count"
    ).schema.toNullable()
    return (
        call_schema.add("delivered", "boolean")
        .add("response_body", "string")
        .add("error_text", "string")
    )


def send_requests(
    requests: DataFrame,
    transport: Transport,
    segment_config: SegmentConfig,
    num_partitions: int,
    halt_on_failure: bool,
) -> None:
    """Send each request through ``transport``, in ``turn`` order within each ``lane``, and commit the results.

    The transport returns the response body or raises. Failures are recorded and do not affect other calls, unless
    ``halt_on_failure`` is set, in which case the rest of the lane is skipped.
    """
    schema = result_schema(requests)

    def send_segment(rows: Iterator[dict], result: dict | None) -> Iterator[dict]:
        for request in rows:
            if halt_on_failure and result and not result["delivered"]:
                return
            result = {name: request.get(name) for name in schema.names} | _send_request(
                transport, request
            )
            yield result

    segment_config.work_off(requests, num_partitions, schema, send_segment)


def save_changes(
    changes: DataFrame,
    save: SaveCallback,
    segment_config: SegmentConfig,
    num_lanes: int,
    limits: SaveLimits,
    clock: Clock,
) -> None:
    """Call ``save`` for each change, within its store's limits, and commit a ``status`` of 'saved' or 'failed'.

    Each store must have a unique ``lane`` below ``num_lanes``, which gives it a dedicated task. ``seconds_used`` is the
    time already elapsed in the store's run. Changes are saved in ``turn`` order, and a throttled save is retried once.
    Changes still pending when the run ends produce no result row.
    """

    def save_segment(rows: Iterator[dict], last_result: dict | None) -> Iterator[dict]:
        storefront = None
        for change in rows:
            storefront = storefront or _RateLimitedStorefront(
                save, limits, clock, (last_result or change)["seconds_used"]
            )
            if not (result := storefront.save(change)):
                return
            yield change | result

    segment_config.work_off(
        changes, num_lanes, StructType.fromDDL(SAVE_SCHEMA), save_segment
    )


def replay_storefront_saves(
    changes: DataFrame, replies: DataFrame, limits: SaveLimits
) -> DataFrame:
    """Simulate the results of ``save_changes`` using the recorded storefront ``replies``.

    Each call uses the latest reply for its variant and attempt, and succeeds immediately if there is none. Calls are
    independent, so the cutoff comes from a running total of their durations and one store can span many tasks.
    """
    reply_template = "max(if(attempt = {0}, struct(reply_id, accepted, error_text, took_ms), NULL)) AS reply_{0}"
    latest_replies = replies.groupBy("store", "variant_id").agg(
        *(expr(reply_template.format(attempt)) for attempt in (1, 2))
    )
    (first_error, first_latency), (second_error, second_latency) = (
        _parse_recorded_reply("reply_1"),
        _parse_recorded_reply("reply_2"),
    )
    is_retried = coalesce(first_error.contains(RATE_LIMIT_TEXT), lit(False))
    error = when(is_retried, second_error).otherwise(first_error)
    ends_run = lit(limits.stop_at_daily_limit) & error.contains(DAILY_LIMIT_TEXT)

    min_interval = _to_micros(lit(1 / limits.calls_per_second))
    deadline = _to_micros(lit(limits.deadline.total_seconds()))
    retry_after = regexp_extract(first_error, RETRY_AFTER_PATTERN, 1).try_cast("double")
    retry_delay = _to_micros(
        coalesce(retry_after, lit(DEFAULT_RETRY_AFTER)) + RETRY_MARGIN
    )
    wait_time = (
        when(ends_run, deadline)
        .when(is_retried, greatest(first_latency + retry_delay, min_interval))
        .otherwise(0)
    )
    last_call_duration = greatest(
        when(is_retried, second_latency).otherwise(first_latency), min_interval
    )

    columns = StructType.fromDDL(SAVE_SCHEMA).names
    results = skew_join(
        changes, latest_replies, ["store", "variant_id"], "left"
    ).withColumns(
        {
            "status": when(error.isNull(), "saved").otherwise("failed"),
            "attempts": is_retried.cast("int") + 1,
            "error_text": error,
            "last_call": last_call_duration,
            "took": wait_time + last_call_duration,
        }
    )
    materialized = materialize(results.select(*columns, "turn", "last_call", "took"))
    with_elapsed = with_running_total(materialized, ["store"], "turn", "took", "spent")
    end_time = _to_micros(col("seconds_used")) + col("spent")
    return (
        with_elapsed.where(end_time - col("last_call") < deadline)
        .withColumn("seconds_used", end_time / 1e6)
        .select(columns)
    )


def flag_unconfirmed_changes(changes: DataFrame, saves: DataFrame) -> DataFrame:
    """Return one list's applied changes, with ``doubt`` set on those that the storefront may not reflect.

    A change that modifies its variant is flagged 'failed' or 'deferred' according to its save status. A no-op change is
    flagged 'after_deferred' if it follows a deferred save in its store, or 'after_failed' if the most recent save of
    its variant failed.
    """
    first_deferred = (
        saves.where("status = 'deferred'")
        .groupBy("store")
        .agg(F.min("work_no").alias("stopped_at"))
    )
    attempted_saves = saves.where("status != 'deferred'").select(
        "store", "work_no", "status"
    )
    with_cutoff = applied(changes).join(
        broadcast_summary(first_deferred), "store", "left"
    )
    after_cutoff = with_cutoff.where("work_no >= stopped_at").selectExpr(
        *changes.columns,
        "if(outcome = 'unchanged', 'after_deferred', 'deferred') AS doubt",
    )
    latest_status = last("status", ignorenulls=True).over(
        Window.partitionBy(*VARIANT_KEY).orderBy("work_no")
    )
    before_cutoff = with_cutoff.where(
        "stopped_at IS NULL OR work_no < stopped_at"
    ).join(attempted_saves, ["work_no", "store"], "left")
    unconfirmed_reason = when(
        latest_status == "failed",
        expr("if(outcome = 'unchanged', 'after_failed', 'failed')"),
    )
    return before_cutoff.select(
        *changes.columns, unconfirmed_reason.alias("doubt")
    ).union(after_cutoff)


def _parse_recorded_reply(reply_col: str) -> tuple[Column, Column]:
    """Return a recorded reply's error (null on success) and its latency in microseconds."""
    is_rejected = expr(f"{reply_col} IS NOT NULL AND {reply_col}.accepted IS NOT TRUE")
    error = when(
        is_rejected, expr(f"coalesce(nullif({reply_col}.error_text, ''), 'refused')")
    )
    return error, expr(f"greatest({reply_col}.took_ms, 0) * 1000L")


def _to_micros(seconds: Column) -> Column:
    """Convert seconds to integer microseconds, so that sums do not depend on evaluation order."""
    return rint(seconds * 1e6).cast("long")


def _load_or_commit_segment(
    path: str, lazy_results: Iterator[dict], schema: pa.Schema
) -> list[dict]:
    """Return a segment's results. ``lazy_results`` is consumed and written only if the file does not exist yet."""
    if file_exists(path):
        with open_file(path) as file:
            return pq.ParquetFile(file).read().to_pylist()
    if results := list(lazy_results):
        with create_file(path) as file:
            pq.write_table(
                pa.Table.from_pylist(results, schema), file, compression="zstd"
            )
    return results


def _send_request(transport: Transport, request: dict) -> dict:
    try:
        return {
            "delivered": True,
            "response_body": transport(request),
            "error_text": None,
        }
    except Exception as error:
        return {
            "delivered": False,
            "response_body": None,
            "error_text": str(error) if error.args else None,
        }


class _RateLimitedStorefront:
    """Wrapper around one store's client that enforces its rate limit and run deadline."""

    def __init__(
        self,
        client: SaveCallback,
        limits: SaveLimits,
        clock: Clock,
        seconds_used: float,
    ):
        self._client = client
        self._limits = limits
        self._clock = clock
        self._opened = clock.monotonic() - seconds_used
        self._closes = self._opened + limits.deadline.total_seconds()

    def save(self, change: dict) -> dict | None:
        """Save a change and return the result, or None if the run ends first."""
        for attempt in (1, 2):
            if (called_at := self._clock.monotonic()) >= self._closes:
                return None
            error = self._error_of(change | {"attempt": attempt})
            should_retry = attempt == 1 and RATE_LIMIT_TEXT in (error or "")
            throttle_delay = (
                called_at + 1 / self._limits.calls_per_second - self._clock.monotonic()
            )
            self._clock.sleep(
                max(throttle_delay, _get_retry_delay(error) if should_retry else 0)
            )
            if not should_retry:
                break
        if self._limits.stop_at_daily_limit and DAILY_LIMIT_TEXT in (error or ""):
            self._closes = called_at
            return None
        result = {
            "status": "saved" if error is None else "failed",
            "attempts": attempt,
            "error_text": error,
        }
        return result | {"seconds_used": self._clock.monotonic() - self._opened}

    def _error_of(self, change: dict) -> str | None:
        try:
            self._client(change)
        except Exception as error:
            return str(error)
        return None


def _get_retry_delay(error: str) -> float:
    match = re.search(RETRY_AFTER_PATTERN, error)
    return (float(match[1]) if match else DEFAULT_RETRY_AFTER) + RETRY_MARGIN
