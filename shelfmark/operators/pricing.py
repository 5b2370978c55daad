"""Join inventory to crawled costs and apply markups.

A null ``basic_price`` means the book was never crawled, while 0 means it was crawled but has no sellers.
Null leaves an item unchanged and 0 takes it off sale, so the two must never be conflated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from shelfmark.functions.isbn import is_isbn10
from shelfmark.functions.money import compute_sale_price
from shelfmark.operators.joins import (
    ROWS_PER_SALT,
    broadcast_summary,
    salted_join,
    skew_join,
)
from shelfmark.operators.stores import with_settings
from shelfmark.schemas import BOOK_KEY, MONEY_TYPE, STORE_DAY_KEY

QUOTE_KEY = [*BOOK_KEY, *STORE_DAY_KEY]
PRICE_COLUMNS = [
    *STORE_DAY_KEY,
    "product_id",
    "variant_id",
    "basic_price",
    "old_price",
    "quantity",
]


def join_costs(
    inventory: DataFrame, quotes: DataFrame, skewed_keys: DataFrame, how: str = "left"
) -> DataFrame:
    """Join inventory rows to their quotes. By default, unmatched rows get a null cost. Duplicates fan out.

    ``skewed_keys`` is the output of ``find_skewed_keys`` for the quotes. If it is not empty, identical quotes are
    collapsed into counted batches for the join, each small enough for a single task to explode afterwards.
    """
    if skewed_keys.isEmpty():
        return skew_join(inventory, quotes, QUOTE_KEY, how)
    quote_counts = quotes.groupBy(*quotes.columns).count()
    batches = quote_counts.selectExpr(
        "*", f"explode(sequence(0L, count - 1, {ROWS_PER_SALT}L)) AS earlier"
    )
    joined = salted_join(inventory, batches, QUOTE_KEY, skewed_keys, how)
    batch_size = f"CAST(least(coalesce(count - earlier, 1), {ROWS_PER_SALT}) AS int)"
    return joined.selectExpr(
        "*", f"explode(array_repeat(0, {batch_size})) AS copy"
    ).drop("count", "earlier", "copy")


def join_costs_or_zero(
    inventory: DataFrame, quotes: DataFrame, skewed_keys: DataFrame
) -> DataFrame:
    """Like ``join_costs``, but for complete price lists: an unlisted book is unavailable and gets a cost of 0."""
    costs = join_costs(inventory, quotes, skewed_keys)
    cost_expr = f"coalesce(basic_price, CAST(0 AS {MONEY_TYPE})) AS basic_price"
    return costs.selectExpr(
        *STORE_DAY_KEY,
        "product_id",
        "variant_id",
        *BOOK_KEY,
        cost_expr,
        "old_price",
        "quantity",
    )


def distinct_costs(
    inventory: DataFrame, quotes: DataFrame, skewed_keys: DataFrame
) -> DataFrame:
    """Return the distinct ``PRICE_COLUMNS`` rows that ``join_costs`` would produce.

    Rows are deduplicated both before and after the join, so duplicates never fan out and a frequently
    crawled book contributes only its distinct prices to the join.
    """
    costs = quotes.select(*QUOTE_KEY, "basic_price").distinct()
    joined = salted_join(inventory.distinct(), costs, QUOTE_KEY, skewed_keys, "left")
    return joined.selectExpr(*PRICE_COLUMNS).distinct()


def join_current_prices(price_list: DataFrame, current_prices: DataFrame) -> DataFrame:
    """Left join a list of costs to current prices, which may be undated, and return distinct ``PRICE_COLUMNS``."""
    join_keys = [
        column for column in current_prices.columns if column in price_list.columns
    ]
    return (
        skew_join(price_list.distinct(), current_prices.distinct(), join_keys, "left")
        .selectExpr(*PRICE_COLUMNS)
        .distinct()
    )


def apply_markup(costs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the marked-up selling price (``new_price``) and its difference from the current price (``gap``)."""
    new_price = compute_sale_price(col("basic_price"), col("rate"), col("margin"))
    priced = with_settings(costs, profiles, "rate", "margin").withColumn(
        "new_price", new_price
    )
    return priced.selectExpr(
        *costs.columns,
        "new_price",
        f"try_cast(new_price - old_price AS {MONEY_TYPE}) AS gap",
    )


def build_price_candidates(
    inventory: DataFrame, quotes: DataFrame, skewed_keys: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Inner join quotes to the inventory variants of the same book and apply the markup."""
    matched = join_costs(inventory, quotes, skewed_keys, "inner").selectExpr(
        *STORE_DAY_KEY,
        "product_id",
        "variant_id",
        "crawl_time",
        "basic_price",
        "old_price",
        "quantity",
    )
    return apply_markup(matched, profiles)


def count_cost_states(inventory: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count the rows ``join_costs`` would produce per store, day and cost state, without the row-level join."""
    quote_counts = quotes.groupBy(*QUOTE_KEY).agg(
        expr("count(*) AS quotes"), expr("count_if(basic_price = 0) AS zeros")
    )
    inventory_counts = inventory.groupBy(*QUOTE_KEY, "variant_id").agg(
        expr("count(*) AS lines"), expr("count_if(old_price IS NULL) AS unpriced")
    )
    agg_exprs = [
        "sum(lines) AS inventory_count",
        "sum(lines * coalesce(quotes, 1)) AS price_rows",
        "sum(if(quotes IS NULL, lines, 0)) AS null_costs",
        "sum(lines * coalesce(zeros, 0)) AS zero_costs",
        "sum(lines * coalesce(quotes, 0)) AS priced_rows",
        "sum(unpriced * coalesce(quotes, 1)) AS missing_old_prices",
        "count(DISTINCT if(quotes IS NULL, variant_id, NULL)) AS unquoted_variants",
    ]
    return (
        skew_join(inventory_counts, quote_counts, QUOTE_KEY, "left")
        .groupBy(*STORE_DAY_KEY)
        .agg(*map(expr, agg_exprs))
    )


def explain_unquoted(inventory: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the distinct inventory rows with no matching quote, each with its most likely ``cause``."""
    join_keys = ["isbn10", *STORE_DAY_KEY]
    quoted_conditions = quotes.groupBy(*join_keys).agg(
        expr("bool_or(item_condition = 'new') AS has_new"),
        expr("bool_or(item_condition = 'used') AS has_used"),
    )
    crawled_days = broadcast_summary(
        quotes.selectExpr(*STORE_DAY_KEY, "true AS crawled").distinct()
    )
    unmatched = skew_join(inventory, quoted_conditions, join_keys, "left").where(
        "CASE item_condition WHEN 'new' THEN has_new WHEN 'used' THEN has_used END IS NOT TRUE"
    )
    cause = (
        when(~is_isbn10(col("isbn10")), "bad_isbn")
        .when(expr("item_condition NOT IN ('new', 'used')"), "bad_condition")
        .when(expr("crawled IS NULL"), "no_crawl")
        .when(expr("has_new OR has_used"), "other_condition")
        .otherwise("not_crawled")
    )
    return (
        unmatched.join(crawled_days, STORE_DAY_KEY, "left")
        .select(*inventory.columns, cause.alias("cause"))
        .distinct()
    )
