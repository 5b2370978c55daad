"""Read and write the progress logs of publishing and repricing runs.

A run's rows are ordered by ``seq``, never by timestamp. Spark applies a window's top-N filter before the
shuffle, so selecting the last rows of a very long run shuffles no more data than for a short one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_date,
    current_timestamp,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from shelfmark.functions.errors import (
    DONE,
    PROCESSING,
    error_class,
    is_success_note,
    retry_seconds,
)
from shelfmark.operators.joins import broadcast_summary
from shelfmark.schemas import RUN_KEY, STORE_TIER_KEY


def get_latest_runs(log: DataFrame) -> DataFrame:
    """Return the log rows of each store's latest run, by highest ``run_id``."""
    latest_run_ids = broadcast_summary(
        log.groupBy("store").agg(F.max("run_id").alias("run_id"))
    )
    return log.join(latest_run_ids, RUN_KEY, "left_semi")


def find_page_restart_points(
    page_log: DataFrame, *, skip_on_repeat: bool = False
) -> DataFrame:
    """Return the ``next_page`` to resume each publishing run from, with the last row's date and page range.

    A page that failed twice in a row is skipped. With ``skip_on_repeat``, the restart point advances by one
    extra page whenever the last two rows refer to the same page, regardless of their status.
    """
    is_repeat = "last.page <=> previous.page"
    failed_twice = f"{is_repeat} AND NOT last.done AND NOT previous.done"
    should_skip = is_repeat if skip_on_repeat else failed_twice
    last_records = _get_last_two_records(
        page_log.withColumn("done", is_success_note(col("note")))
    )
    run_tails = last_records.groupBy(*RUN_KEY).agg(
        expr("max(struct(seq, page, done, end_page, page_count, run_date)) AS last"),
        expr("max(if(recency = 2, struct(page, done), NULL)) AS previous"),
    )
    return run_tails.withColumn(
        "next_page", expr(f"last.page + int(last.done) + int({should_skip})")
    ).selectExpr(
        *RUN_KEY,
        "last.page AS last_page",
        f"{failed_twice} AS gave_up",
        "next_page",
        "next_page > last.end_page AS finished",
        "last.end_page",
        "last.page_count",
        "last.run_date",
    )


def find_repricing_restart_points(price_log: DataFrame) -> DataFrame:
    """Return the tier and product rank to resume each repricing run from, with the run's date.

    The checkpoint (``anchor``) is the last row if it is 'Done', else the last 'Processing' row, else the last
    'Done' row. If the last two rows refer to the same product, the run is stuck on it and the restart skips it.
    """
    status = when(col("note").isin(DONE, PROCESSING), col("note"))
    last_records = _get_last_two_records(price_log.withColumn("kind", status), "kind")
    run_tails = last_records.groupBy(*RUN_KEY).agg(
        expr(
            "sort_array(collect_list(struct(seq, kind, tier, last_id, done_count, run_date)), false) AS tail"
        )
    )
    run_tails = run_tails.selectExpr(
        *RUN_KEY,
        "tail[0].run_date AS run_date",
        f"""coalesce(if(tail[0].kind = '{DONE}', tail[0], NULL),
                     get(filter(tail, it -> it.kind = '{PROCESSING}'), 0),
                     get(filter(tail, it -> it.kind = '{DONE}'), 0)) AS anchor""",
        "tail[0].tier <=> get(tail, 1).tier AND tail[0].last_id <=> get(tail, 1).last_id AS skipped",
    )
    return run_tails.selectExpr(
        *RUN_KEY,
        "anchor.seq AS anchor_seq",
        "coalesce(anchor.tier, 0) AS next_tier",
        "coalesce(anchor.done_count, 0) + int(skipped) AS next_index",
        "skipped",
        "run_date",
    )


def classify_failures(
    page_log: DataFrame, price_log: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return every failure in the two logs and the call archive, with its error class and retry delay."""

    def classify_errors(
        rows: DataFrame, table_name: str, id_column: str, message_column: str
    ) -> DataFrame:
        return rows.select(
            lit(table_name).alias("source_table"),
            col(id_column).alias("source_id"),
            "store",
            error_class(col(message_column)).alias("error_class"),
            retry_seconds(col(message_column)).alias("retry_seconds"),
        )

    is_failure = f"note IS NULL OR note NOT IN ('{DONE}', '{PROCESSING}')"
    return (
        classify_errors(page_log.where(is_failure), "page_log", "seq", "note")
        .union(classify_errors(price_log.where(is_failure), "price_log", "seq", "note"))
        .union(
            classify_errors(
                calls.where("error_text IS NOT NULL"),
                "feed_calls",
                "call_id",
                "error_text",
            ).distinct()
        )
    )


def summarize_runs(page_log: DataFrame) -> DataFrame:
    """Summarize each publishing run's attempts, completed and failed pages, and throughput."""
    page_aggs = [
        "count(*) AS attempts",
        "count_if(done) AS successes",
        "min(seq) AS first_seq",
        "min_by(done, seq) AS first_done",
        "min(unix_micros(logged_at)) AS started",
        "max(unix_micros(logged_at)) AS ended",
    ]
    run_aggs = [
        "sum(attempts) AS attempts",
        "sum(attempts - successes) AS failures",
        "count_if(successes > 0) AS pages_done",
        "sort_array(collect_list(if(successes = 0, page, NULL))) AS lost_pages",
        "(max(ended) - min(started)) / 1e6 AS elapsed_seconds",
        # Elapsed time is measured from the first log row, so exclude that row's page.
        "sum(successes) - int(min_by(first_done, first_seq)) AS timed_pages",
    ]
    pages = (
        page_log.withColumn("done", is_success_note(col("note")))
        .groupBy(*RUN_KEY, "page")
        .agg(*map(expr, page_aggs))
    )
    runs = pages.groupBy(*RUN_KEY).agg(*map(expr, run_aggs))
    return runs.withColumn(
        "seconds_per_page", try_divide("elapsed_seconds", "timed_pages")
    ).drop("timed_pages")


def build_tier_checkpoints(
    work: DataFrame, run: Sequence[str], tier_size: Column
) -> DataFrame:
    """Build a 'Done' checkpoint for each store and tier in the ordered work.

    ``run`` lists the columns that identify the run, and ``tier_size`` is the aggregate that counts a tier's products.
    """
    tiers = work.groupBy(*STORE_TIER_KEY, *run).agg(
        expr("max_by(product_id, work_no) AS last_id"), tier_size.alias("tier_size")
    )
    return tiers.selectExpr("*", "tier_size AS done_count", f"'{DONE}' AS note")


def as_log_rows(
    rows: DataFrame,
    schema: StructType,
    order: Sequence[str],
    last_seq: int,
    last_run: int = 0,
    *,
    few: bool = False,
) -> DataFrame:
    """Conform rows to a log's schema for appending, adding a timestamp and a ``seq`` greater than ``last_seq``.

    Rows without a ``run_id`` and ``run_date`` start a new run dated today. Set ``few`` when there are only a few
    rows per store, to sort them in a single partition without a shuffle.
    """
    audit_columns = {
        "seq": monotonically_increasing_id() + last_seq + 1,
        "run_id": coalesce("run_id", lit(last_run + 1)),
        "run_date": coalesce("run_date", current_date()),
        "logged_at": current_timestamp(),
    }
    rows = rows.withColumns(
        {
            column: lit(None)
            for column in ("run_id", "run_date")
            if column not in rows.columns
        }
    )
    partitioned = rows.coalesce(1) if few else rows.repartitionByRange(*order)
    log_rows = partitioned.sortWithinPartitions(*order).withColumns(audit_columns)
    return log_rows.select(*(col(field.name).cast(field.dataType) for field in schema))


def _get_last_two_records(log: DataFrame, *within: str) -> DataFrame:
    newest_first = Window.partitionBy("run_id", "store", *within).orderBy(desc("seq"))
    return log.withColumn("recency", row_number().over(newest_first)).where(
        "recency <= 2"
    )
