"""Jobs that maintain the stored price tables and run ad hoc queries over the input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, struct

from shelfmark.functions.identities import fingerprint
from shelfmark.operators import history
from shelfmark.operators.catalog import flatten_variants
from shelfmark.operators.catalog_edits import filter_by_kind, set_prices_and_stock
from shelfmark.operators.constraints import Constraints, require_columns
from shelfmark.operators.inserts import INSERTED
from shelfmark.operators.joins import anti_join
from shelfmark.operators.stores import filter_latest_run_date
from shelfmark.operators.table_edits import delete_rows
from shelfmark.plans.intake import read_accepted_inventory, read_accepted_quotes
from shelfmark.plans.snapshots import load_shared_catalog
from shelfmark.schemas import (
    BOOK_KEY,
    MONEY_TYPE,
    PRODUCT_KEY,
    STORE_DAY_KEY,
    VARIANT_KEY,
)
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.keyed_tables import BucketedTable, ConstrainedTable
from shelfmark.sources.named_tables import NamedTable, list_table_names
from shelfmark.sources.outputs import Outputs
from shelfmark.workspace import run_concurrently, materialize

PRICE_HISTORY_TABLE = "shelfmark_price_history"

REGISTRY_SCHEMA = f"""store string, variant_id bigint, product_id bigint, isbn10 string, item_condition string,
    old_price {MONEY_TYPE}, created_date date"""
LATEST_QUOTE_SCHEMA = f"""store string, isbn10 string, item_condition string, basic_price {MONEY_TYPE}, run_date date,
    crawl_time timestamp, first_date date"""

STOCK_CONSTRAINTS = Constraints(
    primary_key=["store", "variant_id"],
    unique=[["store", *BOOK_KEY]],
    not_null=["old_price"],
)
STOCK_COLUMNS = [
    *STORE_DAY_KEY,
    "product_id",
    "variant_id",
    *BOOK_KEY,
    "old_price",
    "quantity",
]
STOCK_ORDER = [
    "run_date",
    "variant_id",
    "product_id",
    *BOOK_KEY,
    "old_price",
    "quantity",
]

CRAWLED_STOCK_STATEMENT = """
    WITH stock AS (
        SELECT *, substring_index(asin_condition, '_', 1) AS asin FROM inventory_rows WHERE quantity = :quantity
    ), totals AS (
        SELECT site, run_date, count(*) AS row_count, count(DISTINCT variantid) AS variant_count,
               max(price) AS top_price
        FROM stock GROUP BY site, run_date
    ), crawled AS (
        SELECT site, run_date, sum(lines) AS lines
        FROM (SELECT site, run_date, asin, count(*) AS lines FROM stock GROUP BY site, run_date, asin)
        JOIN (SELECT DISTINCT run_date, asin FROM crawl_quotes) USING (run_date, asin)
        GROUP BY site, run_date
    )
    SELECT totals.*, coalesce(lines, 0) AS crawled_rows FROM totals LEFT JOIN crawled USING (site, run_date)
"""


def query_price_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = CRAWLED_STOCK_STATEMENT,
    parameters: Mapping[str, Any] | None = None,
    tables: Sequence[str] = ("crawl_quotes", "inventory_rows"),
) -> DataFrame:
    """Register ``tables`` as temp views under their own names and run a SQL statement with named parameters.

    The default query reports crawl coverage of the out-of-stock inventory.
    """
    inputs = Inputs(spark, data_dir)
    for table in tables:
        inputs.table(table).createOrReplaceTempView(table)
    return spark.sql(
        statement, {"quantity": 0} if parameters is None else dict(parameters)
    )


def look_up(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str] = ("*",),
    **filters: Any,
) -> DataFrame:
    """Select ``columns`` from an input table, applying any ``filters`` as equality conditions."""
    df = Inputs(spark, data_dir).table(table)
    for column, value in filters.items():
        df = df.where(col(column) == value)
    return df.select(*columns)


def evolve_price_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the external table of daily prices, evolving its schema to include ``quantity`` from the latest day on.

    Earlier days are loaded first. The column is then added without rewriting existing data.
    """
    inventory = read_accepted_inventory(Inputs(spark, data_dir)).drop(
        "isbn10", "item_condition"
    )
    backlog, latest_batch = _split_backlog_and_latest_day(inventory)
    backlog = backlog.drop("quantity")

    table = NamedTable(spark, PRICE_HISTORY_TABLE)
    table.drop()
    table.create(
        backlog.schema, Outputs(spark, out_dir).path(f"price_history/{uuid4().hex}")
    )
    table.append(backlog)
    table.add_column("quantity", "int")
    table.append(latest_batch)
    if table.name not in list_table_names(spark):
        raise RuntimeError(
            f"{table.name} was loaded but is not listed in the current database."
        )
    return table.read()


def edit_price_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply 'set_variant' and 'delete_product' requests to each store's latest inventory.

    Writes the result to ``price_table``, making current prices available before the next inventory file arrives.
    """
    inputs = Inputs(spark, data_dir)
    requests = inputs.table("edit_requests")
    inventory = filter_latest_run_date(
        read_accepted_inventory(inputs)
    ).withColumnRenamed("old_price", "price")
    remaining = delete_rows(
        inventory, filter_by_kind(requests, "delete_product").select(*PRODUCT_KEY)
    )
    return Outputs(spark, out_dir).write(
        "price_table",
        set_prices_and_stock(remaining, filter_by_kind(requests, "set_variant")),
    )


def register_variants(outputs: Outputs, variants: DataFrame) -> None:
    """Append the variants whose store and variant ID are not yet in ``variant_registry``. Rejects mismatched columns."""
    registry = outputs.history("variant_registry", REGISTRY_SCHEMA)
    new_variants = require_columns(variants, registry).join(
        registry, ["variant_id", "store"], "left_anti"
    )
    outputs.write("variant_registry", new_variants)


def append_new_variants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new variants to ``variant_registry`` with their first-seen date, and return the registry."""
    outputs = Outputs(spark, out_dir)
    for batch in _split_backlog_and_latest_day(
        read_accepted_inventory(Inputs(spark, data_dir))
    ):
        register_variants(outputs, history.get_first_seen_variants(batch))
    return outputs.history("variant_registry", REGISTRY_SCHEMA)


def upsert_latest_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert crawled quotes into ``latest_quotes`` and return the latest cost per store, book and condition."""
    outputs = Outputs(spark, out_dir)
    latest_quotes = outputs.latest("latest_quotes", LATEST_QUOTE_SCHEMA)
    for batch in _split_backlog_and_latest_day(
        read_accepted_quotes(Inputs(spark, data_dir))
    ):
        latest_quotes = outputs.write(
            "latest_quotes", history.merge_latest_quotes(latest_quotes, batch)
        )
    return latest_quotes


def insert_under_constraints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    constraints: Constraints = STOCK_CONSTRAINTS,
) -> DataFrame:
    """Insert the inventory into the ``stock`` table, oldest day first, rejecting rows that violate its constraints.

    Returns each row with its ``outcome`` and the variant, price and date of any conflicting stored row (``held_*``).
    Batches committed by an interrupted run are skipped. Use ``ConstrainedTable`` to open the table for lookups or to
    read its rejected rows.
    """
    inventory = read_accepted_inventory(Inputs(spark, data_dir)).select(STOCK_COLUMNS)
    table = ConstrainedTable.create(
        Outputs(spark, out_dir), "stock", inventory.schema, constraints
    )
    order_by = [*map(asc_nulls_last, STOCK_ORDER), "store"]
    backlog_results, latest_results = (
        table.insert(batch, order_by, _compute_content_fingerprint(batch))
        for batch in _split_backlog_and_latest_day(inventory)
    )
    conflict_columns = (
        "held.variant_id AS held_variant_id",
        "held.old_price AS held_price",
        "held.run_date AS held_since",
    )
    return backlog_results.union(latest_results).selectExpr(
        *inventory.columns, "outcome", *conflict_columns
    )


def maintain_stock_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest day's inventory into ``current_stock``, which holds one variant per store and book.

    The first run backfills the earlier days. Each run then deletes the products in 'delete_product' requests, updates
    existing variants and inserts new ones, writing only the changes. The latest day is deduplicated to the
    highest-priced row per variant. If two variants claim the same book, the lower variant ID takes precedence.

    Returns the table. ``run_date`` is the date a variant was inserted. ``outcome`` is 'inserted', 'updated',
    'unchanged', 'unlisted' (no row on the latest day) or 'unique' (its book conflicts with ``held_variant_id``).
    """
    inputs = Inputs(spark, data_dir)
    primary_key = list(STOCK_CONSTRAINTS.primary_key)
    backlog, latest_batch = _split_backlog_and_latest_day(
        read_accepted_inventory(inputs).select(STOCK_COLUMNS)
    )
    outputs = Outputs(spark, out_dir)
    order_by = [*map(asc_nulls_last, STOCK_ORDER), "store"]
    table = ConstrainedTable.create(
        outputs,
        "current_stock",
        backlog.schema,
        STOCK_CONSTRAINTS,
        indexes=[PRODUCT_KEY],
    )

    keys_to_delete = filter_by_kind(
        inputs.table("edit_requests"), "delete_product"
    ).select(*PRODUCT_KEY)
    max_price_row = F.max(
        struct("old_price", "quantity", "product_id", *BOOK_KEY, "run_date")
    ).alias("line")
    deduplicated = (
        delete_rows(latest_batch, keys_to_delete)
        .groupBy(primary_key)
        .agg(max_price_row)
        .select(*primary_key, "line.*")
        .select(STOCK_COLUMNS)
    )
    upserts, _ = run_concurrently(
        spark,
        lambda: materialize(deduplicated),
        lambda: table.insert(backlog, order_by, "backlog"),
    )

    run_id = _resolve_run_id(
        f"{_compute_content_fingerprint(upserts)} {_compute_content_fingerprint(keys_to_delete)}",
        table.loads,
    )
    table.delete(keys_to_delete, f"{run_id}/delete")
    matched = table.update(
        upserts.drop("run_date"), primary_key, ["variant_id"], f"{run_id}/update"
    )
    inserted = table.insert(
        anti_join(upserts, matched, primary_key), order_by, f"{run_id}/insert"
    ).where(col("outcome") == INSERTED)
    outcomes = (
        matched.drop("previous")
        .union(inserted)
        .selectExpr(*primary_key, "outcome", "held.variant_id AS held_variant_id")
    )
    stock = table.read().join(outcomes, primary_key, "left")
    return stock.selectExpr(
        *STOCK_COLUMNS, "coalesce(outcome, 'unlisted') AS outcome", "held_variant_id"
    )


def review_stock_by_key(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    refresh: bool = True,
) -> DataFrame:
    """Join each store's latest inventory with the latest book costs and the storefront's prices and quantities.

    The lookup tables ``costs_by_book`` and ``variants_by_id`` are bucketed, so neither join shuffles them. With
    ``refresh=False`` they are reused as stored, so a new inventory file is reviewed without scanning crawl or catalog.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)

    def open_or_refresh_table(
        name: str, df: DataFrame, bucket_key: Sequence[str]
    ) -> BucketedTable:
        if not refresh:
            return BucketedTable(outputs, name)
        table = BucketedTable.create(outputs, name, df.schema, [bucket_key])
        table.replace(df)
        return table

    book_key = ["store", *BOOK_KEY]
    quotes = history.merge_latest_quotes(
        outputs.latest("latest_quotes", LATEST_QUOTE_SCHEMA),
        read_accepted_quotes(inputs),
    )
    storefront_variants = flatten_variants(
        load_shared_catalog(inputs, outputs).read(),
        shown_price="price",
        shown_stock="inventory_quantity",
    )
    costs_table, variants_table, inventory = run_concurrently(
        spark,
        lambda: open_or_refresh_table(
            "costs_by_book",
            quotes.selectExpr(*book_key, "basic_price", "run_date AS quoted_on"),
            book_key,
        ),
        lambda: open_or_refresh_table(
            "variants_by_id", storefront_variants, VARIANT_KEY
        ),
        lambda: filter_latest_run_date(read_accepted_inventory(inputs)),
    )
    return variants_table.attach(costs_table.attach(inventory, book_key), VARIANT_KEY)


def _compute_content_fingerprint(df: DataFrame) -> str:
    return str(df.agg(fingerprint(*df.columns)).first()[0])


def _resolve_run_id(input_fingerprint: str, load_ids: Sequence[str]) -> str:
    """Reuse the last run ID if the input is unchanged; otherwise create a new one so recurring input is reapplied."""
    last_run_id, _, _ = load_ids[-1].partition("/")
    return (
        last_run_id
        if last_run_id.endswith(f": {input_fingerprint}")
        else f"{len(load_ids)}: {input_fingerprint}"
    )


def _split_backlog_and_latest_day(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into two batches, all earlier days and the latest day, so the previous day's table version is also kept."""
    latest_date = lit(df.agg(F.max("run_date")).first()[0])
    return df.where(col("run_date") < latest_date), df.where(
        col("run_date") == latest_date
    )
