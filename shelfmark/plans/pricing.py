"""Jobs that enrich the inventory with costs and selling prices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import pricing
from shelfmark.operators.catalog import flatten_variants
from shelfmark.operators.joins import find_skewed_keys, full_outer_join
from shelfmark.operators.stores import get_latest_run_dates, filter_latest_run_date
from shelfmark.plans.intake import Intake, read_accepted_inventory
from shelfmark.schemas import MONEY_TYPE, STORE_DAY_KEY, VARIANT_KEY
from shelfmark.sources import sqlite_files
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.workspace import run_concurrently, materialize


def prepare_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[str] | None = None,
    day: date | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Join crawled costs to each inventory variant and its current price, per store and day.

    Writes ``price_list`` and ``current_prices`` as TSV partitioned by store and day, and quarantines
    rejected rows.
    """
    outputs = Outputs(spark, out_dir)
    intake = Intake.of(Inputs(spark, data_dir), stores, day, landing_dir).validated()
    partitions, skewed_keys = run_concurrently(
        spark, lambda: intake.covered_days(stores, day), intake.crowded_books
    )
    current_prices = intake.inventory.select(
        *STORE_DAY_KEY, "product_id", "variant_id", "old_price", "quantity"
    )

    def write_price_list() -> DataFrame:
        joined = pricing.join_costs(
            intake.inventory, intake.quotes.drop("crawl_time"), skewed_keys
        )
        costs = materialize(joined.select(*pricing.PRICE_COLUMNS))
        outputs.replace_days(
            "price_list", costs.drop("old_price", "quantity"), partitions
        )
        return costs

    return run_concurrently(
        spark,
        write_price_list,
        lambda: outputs.replace_days("current_prices", current_prices, partitions),
        lambda: intake.quarantine(outputs),
    )[0]


def sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the store's markup rule to each distinct cost and compute the gap to the current price."""
    return Intake.of(Inputs(spark, data_dir)).prices()


def price_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's daily inventory by cost status: never crawled, unavailable or priced."""
    intake = Intake.of(Inputs(spark, data_dir))
    return pricing.count_cost_states(intake.inventory, intake.quotes)


def unquoted_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return inventory rows with no quote and the reason. Writes ``unquoted`` as TSV partitioned by store and day."""
    intake = Intake.of(Inputs(spark, data_dir))
    unquoted = materialize(pricing.explain_unquoted(intake.inventory, intake.quotes))
    Outputs(spark, out_dir).replace_days("unquoted", unquoted, intake.covered_days())
    return unquoted


def merge_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile prices and quantities between each store's latest inventory file and its storefront."""
    inputs = Inputs(spark, data_dir)
    latest_inventory = filter_latest_run_date(read_accepted_inventory(inputs))
    inventory_prices = materialize(
        latest_inventory.selectExpr(
            *VARIANT_KEY, "old_price AS price", "quantity", "isbn10"
        )
    )
    storefront_prices = flatten_variants(
        inputs.table("catalog_products"), "price", "sku", quantity="inventory_quantity"
    )
    merged = full_outer_join(
        inventory_prices, storefront_prices, ("inventory", "catalog")
    )
    return merged.selectExpr(*VARIANT_KEY, "price", "quantity", "isbn10", "sku", "side")


def storefront_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply markup to each store's latest costs and compute the gap to its storefront prices.

    ``sale_prices`` compares against the inventory file instead, which may be a day out of date.
    """
    inputs = Inputs(spark, data_dir)
    intake = Intake.of(inputs)
    latest_intake = intake.on_days(get_latest_run_dates(intake.inventory))
    price_list = latest_intake.distinct_costs().drop("old_price", "quantity")
    storefront_prices = flatten_variants(
        inputs.table("catalog_products"),
        old_price="price",
        quantity="inventory_quantity",
    )
    return pricing.apply_markup(
        pricing.join_current_prices(price_list, storefront_prices), inputs.profiles
    )


def stored_prices(spark: SparkSession, data_dir: str, lists_dir: str) -> DataFrame:
    """Compute marked-up prices from the two lists written by ``prepare_prices``, which may have been edited since."""
    price_outputs = Outputs(spark, lists_dir)
    key_schema = "store string, run_date date, product_id bigint, variant_id bigint"
    price_list = price_outputs.read(
        "price_list", f"{key_schema}, basic_price {MONEY_TYPE}", as_tsv=True
    )
    current_prices = price_outputs.read(
        "current_prices",
        f"{key_schema}, old_price {MONEY_TYPE}, quantity int",
        as_tsv=True,
    )
    return pricing.apply_markup(
        pricing.join_current_prices(price_list, current_prices),
        Inputs(spark, data_dir).profiles,
    )


def merge_price_files(
    spark: SparkSession, data_dir: str, files_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join costs from the SQLite files in ``files_dir`` to the inventory. Writes ``skipped_files``."""
    raw_records = materialize(sqlite_files.read_price_files(spark, files_dir))
    Outputs(spark, out_dir).write(
        "skipped_files", sqlite_files.skipped_files(raw_records)
    )
    inventory = read_accepted_inventory(Inputs(spark, data_dir))
    skewed_keys = find_skewed_keys(
        raw_records, pricing.QUOTE_KEY, sqlite_files.file_quotes
    )
    return pricing.join_costs_or_zero(
        inventory, sqlite_files.file_quotes(raw_records), skewed_keys
    )
