"""Sessionize the streaming page log to show where runs stalled or restarted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, unix_micros

from shelfmark.functions.errors import is_success_note
from shelfmark.schemas import RUN_KEY
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.streaming.micro_batches import KeyedTable, drain

SESSION_GAP_SECONDS = 300
SESSION_SCHEMA = """store string, run_id bigint, started_at timestamp, ended_at timestamp, attempts bigint,
    failures bigint, low_page int, high_page int"""

_SESSION_AGGREGATIONS = {
    "started_at": "min",
    "ended_at": "max",
    "attempts": "sum",
    "failures": "sum",
    "low_page": "min",
    "high_page": "max",
}


def aggregate_bursts(page_log: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate log rows per run into tumbling windows of ``gap_seconds``.

    A window cannot span two sessions. Output size is bounded by a run's duration, regardless of its row count.
    """
    events_df = page_log.withColumn(
        "failures", (~is_success_note(col("note"))).cast("bigint")
    ).selectExpr(
        *RUN_KEY,
        f"unix_seconds(logged_at) div {gap_seconds} AS part",
        "logged_at AS started_at",
        "logged_at AS ended_at",
        "1L AS attempts",
        "failures",
        "page AS low_page",
        "page AS high_page",
    )
    return _aggregate_parts(events_df)


def merge_sessions(intervals_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each run's sessions or bursts that overlap or are at most ``gap_seconds`` apart."""
    run_window = Window.partitionBy(*RUN_KEY).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("started_at") - unix_micros(max_previous_end)
    flagged_df = intervals_df.withColumn("opens", gap_micros > gap_seconds * 1_000_000)
    return _aggregate_parts(
        flagged_df.withColumn("part", count_if("opens").over(run_window))
    )


def stream_run_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gap_seconds: int = SESSION_GAP_SECONDS,
    files_per_step: int | None = None,
) -> DataFrame:
    """Incrementally update each publishing run's ``sessions`` from the page log stream and return them.

    Late rows are never dropped: they are merged with the run's stored sessions and may combine two into one.
    """
    outputs = Outputs(spark, out_dir)
    sessions = KeyedTable(outputs, "sessions", SESSION_SCHEMA, RUN_KEY)

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        intervals_df = aggregate_bursts(batch_df, gap_seconds).unionByName(
            sessions.before(batch_id, batch_df)
        )
        sessions.put(merge_sessions(intervals_df, gap_seconds), batch_id)

    drain(
        Inputs(spark, data_dir).stream("page_log", files_per_step),
        outputs,
        "sessions",
        upsert_sessions,
    )
    return sessions.current()


def _aggregate_parts(intervals_df: DataFrame) -> DataFrame:
    agg_exprs = [
        expr(f"{function}({column}) AS {column}")
        for column, function in _SESSION_AGGREGATIONS.items()
    ]
    return intervals_df.groupBy(*RUN_KEY, "part").agg(*agg_exprs).drop("part")
