"""Read-only analytics jobs for monitoring costs, margins and the crawl."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import history, reports
from shelfmark.operators.editions import group_editions
from shelfmark.plans.intake import Intake, read_accepted_inventory, read_accepted_quotes
from shelfmark.sources.inputs import Inputs


def inventory_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variants added, removed or changed between each store's consecutive inventory snapshots."""
    return history.diff_inventory_snapshots(
        read_accepted_inventory(Inputs(spark, data_dir))
    )


def cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the daily crawls into periods of constant cost per store, book and condition."""
    return history.build_cost_periods(read_accepted_quotes(Inputs(spark, data_dir)))


def last_known_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the last known cost for inventory missing from a day's crawl, and report that cost's age."""
    intake = Intake.of(Inputs(spark, data_dir))
    return history.forward_fill_costs(intake.inventory, intake.quotes)


def margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stock value, stock cost and underpriced variants per day, store and product type."""
    inputs = Inputs(spark, data_dir)
    return reports.roll_up_margins(
        Intake.of(inputs).prices(), inputs.table("catalog_products")
    )


def cross_store_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the price spread for books sold by multiple stores."""
    return reports.compare_stores(Inputs(spark, data_dir).table("catalog_products"))


def quote_outliers(
    spark: SparkSession, data_dir: str, *, factor: int = 5, min_quotes: int = 5
) -> DataFrame:
    """Find crawled costs that are outliers relative to their book's median, before they distort selling prices."""
    return reports.find_outlier_quotes(
        read_accepted_quotes(Inputs(spark, data_dir)), factor, min_quotes
    )


def edition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings connected by shared ISBNs to find duplicate listings of a book."""
    return group_editions(Inputs(spark, data_dir).table("catalog_products"))


def approx_crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct books crawled, per store and day and in total."""
    return reports.estimate_coverage(Inputs(spark, data_dir).table("crawl_quotes"))


def approx_gap_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of the price gap per store and day to measure price drift."""
    return reports.estimate_gap_quantiles(
        Intake.of(Inputs(spark, data_dir)).prices(), percents
    )


def hot_isbns(spark: SparkSession, data_dir: str, *, percent: float = 1) -> DataFrame:
    """Find the books that account for at least ``percent`` percent of a store's crawl."""
    return reports.find_frequent_books(
        Inputs(spark, data_dir).table("crawl_quotes"), percent
    )
