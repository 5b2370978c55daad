"""Derive and validate ISBNs, SKUs and part numbers for a catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exists, substring

from shelfmark.functions import isbn, part_numbers
from shelfmark.operators.catalog import flatten_variants
from shelfmark.operators.stores import with_settings
from shelfmark.schemas import VARIANT_KEY


def with_isbns(variants: DataFrame) -> DataFrame:
    """Add ``converted``, ``isbn10`` and ``isbn13``. If conversion fails, ``isbn10`` falls back to ``barcode``."""
    body = col("_body")
    isbn_columns = {
        "converted": body.isNotNull(),
        "isbn10": coalesce(isbn.isbn10(body), "barcode"),
        "isbn13": isbn.isbn13(body),
    }
    return (
        variants.withColumn("_body", isbn.isbn_body(col("barcode")))
        .withColumns(isbn_columns)
        .drop("_body")
    )


def with_feed_mpn(variants: DataFrame) -> DataFrame:
    """Add ``mpn``. Requires ``sku``, ``isbn13`` and the store settings ``sku_check`` and ``mpn_prefix``."""
    part_number = part_numbers.last_segment(col("sku"))
    isbn_matches = part_numbers.decoded_isbn13(part_number, col("_tail")) == col(
        "isbn13"
    )
    mpn = part_numbers.feed_mpn(
        col("sku"), isbn_matches, col("sku_check"), col("mpn_prefix")
    )
    return (
        variants.withColumn("_tail", part_numbers.extract_isbn_tail(part_number))
        .withColumn("mpn", mpn)
        .drop("_tail")
    )


def encode_part_numbers(catalog: DataFrame) -> DataFrame:
    """Generate a part number (``mpn``) for every variant whose barcode converts to an ISBN."""
    books = with_isbns(flatten_variants(catalog, "title", "barcode")).where("converted")
    books = books.withColumn(
        "item_condition", part_numbers.part_number_condition(col("title"))
    )
    mpn = part_numbers.encode(
        substring("isbn10", 1, 9), col("item_condition"), col("variant_id")
    )
    return books.select(
        *VARIANT_KEY, "isbn10", "isbn13", "item_condition", mpn.alias("mpn")
    )


def verify_part_numbers(catalog: DataFrame) -> DataFrame:
    """Validate each variant's part number, returning its ``verdict`` and the product-level ``product_ok`` flag."""
    validated = catalog.withColumn(
        "judged", part_numbers.validate_variant_skus(col("variants"))
    )
    validated = validated.withColumn(
        "product_ok", part_numbers.all_skus_match(col("judged"))
    )
    # Use inline_outer so that Spark does not evaluate the validation again just to filter out empty arrays.
    variant_results = validated.selectExpr(
        "store", "id AS product_id", "inline_outer(judged)", "product_ok"
    )
    return variant_results.where("verdict IS NOT NULL")


def needs_migration() -> Column:
    """Return whether a product has an old-style SKU. Requires the store settings ``sku_check`` and ``sku_prefix``."""
    return exists(
        "variants.sku", lambda sku: _classify_sku(sku) == part_numbers.OLD_STYLE
    )


def classify_skus(catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each SKU's ``status`` and its product's ``needs_migration`` flag for the stores in ``profiles``."""
    products = with_settings(catalog, profiles, "sku_check", "sku_prefix").withColumns(
        {
            "needs_migration": needs_migration(),
            "ids": col("variants.id"),
            "skus": col("variants.sku"),
        }
    )
    variants = products.selectExpr(
        "*", "id AS product_id", "inline(arrays_zip(ids, skus)) AS (variant_id, sku)"
    )
    return variants.select(
        *VARIANT_KEY,
        "sku",
        _classify_sku(col("sku")).alias("status"),
        "needs_migration",
    )


def _classify_sku(sku: Column) -> Column:
    return part_numbers.sku_status(sku, col("sku_check"), col("sku_prefix"))
