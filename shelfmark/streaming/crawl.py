"""Streaming jobs over incoming crawl files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfmark.operators import intake
from shelfmark.operators.joins import broadcast_summary
from shelfmark.operators.pricing import build_price_candidates
from shelfmark.plans.intake import Intake
from shelfmark.schemas import MONEY_TYPE, STORE_DAY_KEY
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.streaming.micro_batches import (
    KeyedTable,
    append_batch,
    drain,
    create_small_state_session,
)
from shelfmark.workspace import run_concurrently, materialize

CANDIDATE_SCHEMA = f"""store string, run_date date, product_id bigint, variant_id bigint, crawl_time timestamp,
    basic_price {MONEY_TYPE}, old_price {MONEY_TYPE}, quantity int, new_price {MONEY_TYPE}, gap {MONEY_TYPE}"""
HEALTH_SCHEMA = f"""store string, hour_start timestamp, line_count bigint, rejected bigint, unavailable bigint,
    stale bigint, low_cost {MONEY_TYPE}, high_cost {MONEY_TYPE}"""


def stream_crawl_candidates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_step: int | None = None,
) -> DataFrame:
    """Process each new crawl file once, price its quotes against the inventory, and return all candidates.

    Appends to ``candidates``, partitioned by store and day, and to ``rejected_lines``. Candidate selection
    remains a batch job because applying the budget requires a full day's crawl.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    checked_inventory_df = intake.check_inventory(
        inputs.table("inventory_rows"), inputs.profiles
    )

    def price_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_candidates() -> None:
            store_days_df = broadcast_summary(
                batch_df.select(*STORE_DAY_KEY).distinct()
            )
            ingested = Intake(
                inputs.profiles, intake.check_quotes(batch_df), checked_inventory_df
            ).on_days(store_days_df)
            candidates_df = build_price_candidates(
                ingested.inventory,
                ingested.quotes,
                ingested.crowded_books(),
                inputs.profiles,
            )
            append_batch(
                outputs,
                "candidates",
                candidates_df.hint("rebalance", *STORE_DAY_KEY),
                batch_id,
                STORE_DAY_KEY,
            )

        rejected_df = intake.filter_rejected_lines(intake.check_quotes(batch_df))
        run_concurrently(
            spark,
            write_candidates,
            lambda: append_batch(outputs, "rejected_lines", rejected_df, batch_id),
        )

    drain(
        inputs.stream("crawl_quotes", files_per_step),
        outputs,
        "candidates",
        price_batch,
    )
    return outputs.read("candidates", CANDIDATE_SCHEMA)


def aggregate_hourly_health(lines_df: DataFrame) -> DataFrame:
    """Count received, rejected, unavailable and stale lines per store and UTC crawl hour.

    No watermark is set, so late data is always counted. The state holds one row per store and hour.
    """
    metric_exprs = [
        "count(*) AS line_count",
        "count(reject_reason) AS rejected",
        "count_if(basic_price = 0) AS unavailable",
        "count_if(unix_seconds(crawl_time) < unix_date(run_date) * 86400L) AS stale",
        "min(if(basic_price > 0, basic_price, NULL)) AS low_cost",
        "max(if(basic_price > 0, basic_price, NULL)) AS high_cost",
    ]
    hour = expr(
        "timestamp_seconds(unix_seconds(crawl_time) - pmod(unix_seconds(crawl_time), 3600)) AS hour_start"
    )
    timestamped_df = intake.mask_rejected_values(intake.check_quotes(lines_df)).where(
        "crawl_time IS NOT NULL"
    )
    return timestamped_df.groupBy("store", hour).agg(*map(expr, metric_exprs))


def get_crawl_health_table(outputs: Outputs) -> KeyedTable:
    """Return the table of hourly crawl metrics. Call ``current`` on it to read them."""
    return KeyedTable(outputs, "crawl_health", HEALTH_SCHEMA, ["store", "hour_start"])


def stream_crawl_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_step: int | None = None,
) -> DataFrame:
    """Upsert hourly crawl metrics into ``crawl_health`` and return its current contents.

    Each micro-batch writes only the hours that it changes.
    """
    outputs = Outputs(spark, out_dir)
    table = get_crawl_health_table(outputs)
    metrics_df = aggregate_hourly_health(
        Inputs(create_small_state_session(spark), data_dir).stream(
            "crawl_quotes", files_per_step
        )
    )
    drain(
        metrics_df,
        outputs,
        "crawl_health",
        lambda df, batch_id: table.put(materialize(df), batch_id),
        mode="update",
    )
    return table.current()
