"""Jobs that validate and clean the catalog's identifiers, handles and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfmark.functions.text import unquote_title
from shelfmark.operators import identifiers, listings, migration
from shelfmark.operators.catalog import flatten_variants
from shelfmark.operators.stores import with_settings
from shelfmark.schemas import VARIANT_KEY
from shelfmark.plans.snapshots import save_products, load_shared_catalog
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs

_PRODUCT_KEY_EXPRS = ["store", "id AS product_id"]


def normalize_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the ISBN-10 and ISBN-13 from each variant's barcode, and flag barcodes that are not ISBNs."""
    return identifiers.with_isbns(
        flatten_variants(Inputs(spark, data_dir).table("catalog_products"), "barcode")
    )


def encode_mpns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the ISBN and condition as an obfuscated part number for every variant that has an ISBN."""
    return identifiers.encode_part_numbers(
        Inputs(spark, data_dir).table("catalog_products")
    )


def verify_mpns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the part number in every SKU and compare it with the variant's barcode."""
    return identifiers.verify_part_numbers(
        Inputs(spark, data_dir).table("catalog_products")
    )


def sku_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every SKU as current (1), legacy (0) or unrecognized (-1), and flag the products to migrate."""
    inputs = Inputs(spark, data_dir)
    return identifiers.classify_skus(inputs.table("catalog_products"), inputs.profiles)


def feed_mpns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the feed's part number for every variant in a store that has a profile."""
    inputs = Inputs(spark, data_dir)
    variants = flatten_variants(inputs.table("catalog_products"), "sku", "barcode")
    variants = with_settings(variants, inputs.profiles, "sku_check", "mpn_prefix")
    return identifiers.with_feed_mpn(identifiers.with_isbns(variants)).selectExpr(
        *VARIANT_KEY, "sku", "mpn"
    )


def clean_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading ISBNs from all handles and flag the resulting collisions within each store."""
    return listings.strip_handle_isbns(
        Inputs(spark, data_dir).table("catalog_products")
    )


def unquote_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the quoting that CSV imports left in product titles."""
    titles = (
        Inputs(spark, data_dir)
        .table("catalog_products")
        .withColumn("new_title", unquote_title(col("title")))
    )
    return titles.selectExpr(
        *_PRODUCT_KEY_EXPRS, "new_title", "NOT new_title <=> title AS changed"
    )


def book_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each product's author, binding and date from its metafields, plus the short forms used in titles."""
    inputs = Inputs(spark, data_dir)
    books = listings.with_book_details(
        inputs.table("catalog_products"), inputs.table("product_metafields")
    )
    return books.selectExpr(
        *_PRODUCT_KEY_EXPRS, *listings.BOOK_DETAIL_FIELDS, "short_author", "short_date"
    )


def enrich_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's title with its binding and author appended, both with and without the date."""
    inputs = Inputs(spark, data_dir)
    titles = listings.with_enriched_titles(
        inputs.table("catalog_products"),
        inputs.table("product_metafields"),
        plain_title=lit(False),
        dated_title=lit(True),
    )
    return titles.selectExpr(*_PRODUCT_KEY_EXPRS, "plain_title", "dated_title")


def migrate_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the handle, title and SKUs of every product with a legacy SKU, and return their variants.

    Migrated products are saved to the shared catalog. Failures are written with their reason to ``failed_migrations``
    in the subfolder ``migration``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, "migration")
    catalog = load_shared_catalog(inputs, outputs)
    products = migration.migrate_products(
        catalog.read(), inputs.table("product_metafields"), inputs.profiles
    )
    failed = products.where("migration_error IS NOT NULL").selectExpr(
        *_PRODUCT_KEY_EXPRS, "migration_error"
    )
    save_products(
        catalog,
        products.where("migrated"),
        lambda: outputs.write("failed_migrations", failed),
    )
    return migration.build_migration_report(products)
