"""Clean and enrich the handles and titles of product listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, when

from shelfmark.functions import text
from shelfmark.operators.joins import skew_join

BOOK_DETAIL_FIELDS = ["author", "binding", "pubdate"]


def with_book_details(catalog: DataFrame, metafields: DataFrame) -> DataFrame:
    """Add each product's latest ``BOOK_DETAIL_FIELDS``, and the ``short_author`` and ``short_date`` used in titles."""
    latest_values = [
        expr(f"max_by(meta_value, if(meta_key = '{key}', seq, NULL)) AS {key}")
        for key in BOOK_DETAIL_FIELDS
    ]
    details = (
        metafields.where(col("meta_key").isin(BOOK_DETAIL_FIELDS))
        .groupBy(expr("product_id AS id"))
        .agg(*latest_values)
    )
    return catalog.join(details, "id", "left").withColumns(
        {
            "short_author": text.short_author(col("author")),
            "short_date": text.short_date(col("pubdate")),
        }
    )


def with_enriched_titles(
    catalog: DataFrame, metafields: DataFrame, **date_flags: Column
) -> DataFrame:
    """Add one enriched title column per keyword argument.

    The keyword is the column name, and its value is the condition under which the title may include the
    publication date.
    """
    books = with_book_details(catalog, metafields).withColumn(
        "_title", text.unquote_title(col("title"))
    )
    parts = col("_title"), col("binding"), col("short_author")
    titles = [
        text.enrich_title(*parts, when(flag, col("short_date"))).alias(name)
        for name, flag in date_flags.items()
    ]
    return books.select(*catalog.columns, *titles)


def strip_handle_isbns(catalog: DataFrame) -> DataFrame:
    """Strip leading ISBNs from each handle, and count the products in its store that would share the new handle."""
    handles = catalog.selectExpr("store", "id AS product_id", "handle")
    handles = handles.withColumn("new_handle", text.strip_handle(col("handle")))
    handle_key = ["store", "new_handle"]
    counts = handles.groupBy(*handle_key).agg(count("*").alias("shared_by"))
    return skew_join(
        handles.selectExpr("*", "new_handle != handle AS changed"), counts, handle_key
    )
