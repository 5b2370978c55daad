"""Jobs that analyze the logs of publishing and repricing runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import run_logs
from shelfmark.sources.inputs import Inputs


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged failure as rate limit, daily limit or other, and add its retry delay."""
    inputs = Inputs(spark, data_dir)
    return run_logs.classify_failures(
        inputs.table("page_log"), inputs.table("price_log"), inputs.table("feed_calls")
    )


def page_resume_points(
    spark: SparkSession, data_dir: str, *, skip_on_repeat: bool = False
) -> DataFrame:
    """Find the page at which each publishing run would resume after a restart."""
    restart_points = run_logs.find_page_restart_points(
        Inputs(spark, data_dir).table("page_log"), skip_on_repeat=skip_on_repeat
    )
    return restart_points.drop("end_page", "page_count", "run_date")


def plan_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tier and product at which each repricing run would resume after a restart."""
    return run_logs.find_repricing_restart_points(
        Inputs(spark, data_dir).table("price_log")
    ).drop("run_date")


def publish_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each publishing run: completed pages, failures, lost pages and throughput."""
    return run_logs.summarize_runs(Inputs(spark, data_dir).table("page_log"))
