"""Reports on crawl coverage, margins and cross-store prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from shelfmark.functions.text import reporting_condition
from shelfmark.operators.catalog import flatten_variants
from shelfmark.operators.identifiers import with_isbns
from shelfmark.operators.joins import broadcast_if_small, broadcast_summary, skew_join
from shelfmark.schemas import (
    BOOK_KEY,
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    PRODUCT_KEY,
    STORE_DAY_KEY,
)
from shelfmark.workspace import materialize

ROLLUP_LABEL = "(all)"

# Bucket width in dollars. Each bucket holds at most 10,000 distinct costs.
COST_BUCKET_WIDTH = 100

# 2^14 registers give a standard error of about 0.8%; the quantile sketch has a rank error of at most 0.1%.
DISTINCT_SKETCH_BITS = 14
QUANTILE_ACCURACY = 1_000


def roll_up_margins(prices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate stock value and cost by day, store and product type, with subtotals per store and per day."""
    in_stock = prices.where(
        "basic_price > 0 AND quantity > 0 AND old_price IS NOT NULL"
    )
    cheapest = F.expr(
        "min(struct(basic_price, product_id, old_price, quantity, gap)) AS cheapest"
    )
    variants = (
        in_stock.groupBy("variant_id", *STORE_DAY_KEY)
        .agg(cheapest)
        .selectExpr(*STORE_DAY_KEY, "cheapest.*")
    )
    product_types = catalog.where("product_type != ''").selectExpr(
        "store", "id AS product_id", "product_type"
    )
    enriched = skew_join(variants, product_types, PRODUCT_KEY, "left").fillna(
        "(none)", ["product_type"]
    )

    metrics = {
        "variant_count": "count(*)",
        "below_cost": "count_if(old_price < basic_price)",
        "below_markup": "count_if(gap > 0)",
        "stock_value": f"CAST(sum(quantity * old_price) AS {MONEY_TOTAL_TYPE})",
        "stock_cost": f"CAST(sum(quantity * basic_price) AS {MONEY_TOTAL_TYPE})",
    }
    levels = ["run_date", "store", "product_type"]
    base_totals = enriched.groupBy(*levels).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in metrics.items())
    )
    rollup = base_totals.groupingSets([levels, levels[:2], levels[:1]], *levels).agg(
        F.expr("2 - grouping(store) - grouping(product_type) AS depth"),
        *(F.expr(f"sum({name}) AS {name}") for name in metrics),
    )
    return rollup.fillna(ROLLUP_LABEL, levels[1:]).selectExpr(
        "run_date", "depth", *levels[1:], *metrics
    )


def compare_stores(catalog: DataFrame) -> DataFrame:
    """Compare each store's lowest price for books in stock in the same condition at two or more stores."""
    in_stock = flatten_variants(
        catalog, "title", "price", "barcode", "inventory_quantity"
    )
    in_stock = with_isbns(in_stock.where("price > 0 AND inventory_quantity > 0")).where(
        "converted"
    )
    book_key = ["isbn13", "item_condition"]
    store_prices = (
        in_stock.withColumn("item_condition", reporting_condition(col("title")))
        .groupBy(*book_key, "store")
        .agg(F.min("price").alias("price"))
    )
    agg_exprs = [
        "count(*) AS store_count",
        "min(price) AS low_price",
        "max(price) AS high_price",
        f"CAST(max(price) - min(price) AS {MONEY_TYPE}) AS spread",
        "min(struct(price, store)).store AS cheapest_store",
    ]
    return (
        store_prices.groupBy(*book_key)
        .agg(*map(F.expr, agg_exprs))
        .where("store_count > 1")
    )


def find_outlier_quotes(quotes: DataFrame, factor: int, min_quotes: int) -> DataFrame:
    """Return the distinct quotes more than ``factor`` times above or below their book's exact median cost.

    To avoid processing all of a book's quotes in one task, a cost histogram locates the median's bucket, and
    only that bucket is sorted. Books whose cost range is too narrow for an outlier are pruned after the histogram.
    """
    counts = materialize(
        quotes.where("basic_price > 0")
        .groupBy(*BOOK_KEY, "basic_price", *STORE_DAY_KEY)
        .count()
    )
    bucketed = counts.withColumn("band", F.expr(f"basic_price div {COST_BUCKET_WIDTH}"))
    bucket_key = [*BOOK_KEY, "band"]
    by_book = f"PARTITION BY {', '.join(BOOK_KEY)}"
    median_buckets = (
        bucketed.groupBy(*bucket_key)
        .agg(
            F.expr("sum(count) AS size"),
            F.expr("min(basic_price) AS low"),
            F.expr("max(basic_price) AS high"),
        )
        .selectExpr(
            *bucket_key,
            "size",
            f"sum(size) OVER ({by_book} ORDER BY band) - size AS below",
            f"sum(size) OVER ({by_book}) AS quote_count",
            f"max(high) OVER ({by_book}) > {factor} * min(low) OVER ({by_book}) AS wide",
        )
        .where(
            f"wide AND quote_count >= {min_quotes} AND (quote_count + 1) div 2 BETWEEN below + 1 AND below + size"
        )
    )
    medians = (
        bucketed.join(broadcast_if_small(median_buckets), bucket_key)
        .withColumn(
            "reached",
            F.expr(f"below + sum(count) OVER ({by_book}, band ORDER BY basic_price)"),
        )
        .where("2 * reached >= quote_count")
        .groupBy(*bucket_key, "quote_count")
        .agg(F.min("basic_price").alias("median_cost"))
    )
    classified = skew_join(counts, broadcast_if_small(medians), BOOK_KEY).selectExpr(
        *STORE_DAY_KEY,
        *BOOK_KEY,
        "basic_price",
        "median_cost",
        "quote_count",
        f"""CASE WHEN basic_price > {factor} * median_cost THEN 'high'
                 WHEN {factor} * basic_price < median_cost THEN 'low' END AS direction""",
    )
    return classified.where("direction IS NOT NULL")


def estimate_coverage(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct books over a cube of store and day, by merging HyperLogLog sketches."""
    sketches = (
        lines.where("asin != ''")
        .groupBy("store", F.expr("CAST(run_date AS string) AS crawl_day"))
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("asin", DISTINCT_SKETCH_BITS).alias("books"),
        )
    )
    totals = sketches.cube("store", "crawl_day").agg(
        F.sum("lines").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("books")).alias("distinct_books"),
    )
    return totals.fillna(ROLLUP_LABEL, ["store", "crawl_day"])


def estimate_gap_quantiles(prices: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Estimate price gap percentiles per store and day. Each result is an observed value, never interpolated."""
    cents = percentile_approx(
        F.expr("CAST(gap * 100 AS bigint)"),
        [pct / 100 for pct in percents],
        QUANTILE_ACCURACY,
    )
    daily_stats = (
        prices.where("basic_price > 0 AND gap IS NOT NULL")
        .groupBy(*STORE_DAY_KEY)
        .agg(
            count("*").alias("gap_count"),
            cents.alias("cents"),
            lit(list(percents)).alias("pct"),
        )
    )
    quantiles = daily_stats.selectExpr(
        *STORE_DAY_KEY, "gap_count", "inline(arrays_zip(pct, cents))"
    )
    return quantiles.selectExpr(
        *STORE_DAY_KEY, "pct", "gap_count", f"CAST(cents * 0.01 AS {MONEY_TYPE}) AS gap"
    )


def find_frequent_books(lines: DataFrame, percent: float) -> DataFrame:
    """Return the books that account for at least ``percent`` of a store's crawl lines. Counts are exact."""
    valid_lines = lines.where("asin != ''")
    totals = broadcast_summary(
        valid_lines.groupBy("store").agg(count("*").alias("store_lines"))
    )
    counts = valid_lines.groupBy("store", "asin").agg(count("*").alias("est_lines"))
    frequent = counts.join(totals, "store").where(
        col("est_lines") * 100 >= col("store_lines") * percent
    )
    return frequent.selectExpr("store", "asin", "store_lines", "est_lines")
