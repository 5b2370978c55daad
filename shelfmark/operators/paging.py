"""Catalog pagination. Catalogs are published, and progress is logged, in pages of 250 products."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelfmark.operators.joins import broadcast_summary
from shelfmark.operators.numbering import number_rows
from shelfmark.operators.stores import with_settings

PAGE_SIZE = 250
STORE_PAGE_KEY = ["store", "page"]


def paginate(df: DataFrame, key: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add a 1-based ``page`` number within each store, in ascending order of the unique ``key`` column."""
    numbered = number_rows(df, ["store"], [key], "_number")
    return numbered.selectExpr(
        *df.columns, f"CAST((_number - 1) div {page_size} + 1 AS int) AS page"
    )


def paginate_products(
    catalog: DataFrame, profiles: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return ``store``, ``id`` and ``page`` for products of stores with a profile. Only these columns are sorted."""
    return paginate(
        with_settings(catalog.select("store", "id"), profiles, how="left_semi"),
        "id",
        page_size,
    )


def count_pages(df: DataFrame) -> int:
    """Count the distinct pages across all stores in a paginated DataFrame."""
    return df.select(*STORE_PAGE_KEY).distinct().count()


def repartition_pages(
    df: DataFrame, keys: Sequence[str], page_count: int, pages_per_task: int
) -> DataFrame:
    """Repartition ``page_count`` pages by ``keys`` so that each task processes about ``pages_per_task`` pages.

    With the session's fixed partition count, partition size would grow with the catalog. Inputs too small
    to keep all cores busy this way keep Spark's default partitioning.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(page_count / pages_per_task)
    default_partitions = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > default_partitions
        else df
    )


def filter_page_ranges(df: DataFrame, page_ranges: DataFrame) -> DataFrame:
    """Join each store's page range and keep ``first_page`` through ``last_page`` (unbounded if that is null)."""
    return df.join(page_ranges, "store").where(
        "page BETWEEN first_page AND coalesce(last_page, page)"
    )


def compute_store_sizes(
    pages: DataFrame, profiles: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Compute each store's ``product_count`` and ``page_count`` from the output of ``paginate_products``.

    If the last page is full, a trailing empty page is counted.
    """
    stores = profiles.selectExpr("store", "0L AS products")
    products = pages.selectExpr("store", "1L")
    counts = (
        stores.union(products)
        .groupBy("store")
        .agg(F.sum("products").alias("product_count"))
    )
    return broadcast_summary(
        counts.selectExpr(
            "*", f"CAST(product_count div {page_size} + 1 AS int) AS page_count"
        )
    )


def summarize_pages(pages: DataFrame, store_sizes: DataFrame) -> DataFrame:
    """Return one row per page of each store in ``store_sizes``, with its product count and id range."""
    last_pages = store_sizes.selectExpr("store", "page_count AS page")
    page_stats = (
        pages.unionByName(last_pages, allowMissingColumns=True)
        .groupBy(*STORE_PAGE_KEY)
        .agg(
            *map(
                expr,
                [
                    "CAST(count(id) AS int) AS page_size",
                    "min(id) AS first_id",
                    "max(id) AS last_id",
                ],
            )
        )
    )
    return page_stats.join(store_sizes, "store").selectExpr(
        *STORE_PAGE_KEY,
        "product_count",
        "page_count",
        "page_size",
        "first_id",
        "last_id",
    )
