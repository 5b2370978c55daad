"""Migrate products from old-style SKUs to part numbers, cleaning their handles and enriching their titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    expr,
    forall,
    isnull,
    lit,
    transform,
    when,
    zip_with,
)

from shelfmark.functions import isbn, part_numbers, text
from shelfmark.functions.draws import draw
from shelfmark.operators.identifiers import needs_migration
from shelfmark.operators.joins import prefilter_by_keys
from shelfmark.operators.listings import with_enriched_titles
from shelfmark.operators.stores import with_settings
from shelfmark.workspace import materialize

OUTCOME_COLUMNS = ["migrated", "migration_error"]
PART_NUMBER_LENGTH = 13


def migrate_products(
    catalog: DataFrame,
    metafields: DataFrame,
    profiles: DataFrame,
    predicate: Column | bool = True,
) -> DataFrame:
    """Return the full catalog after migration, with ``migrated`` and ``migration_error`` columns.

    Only products that belong to a store in ``profiles``, match ``predicate`` and have an old-style SKU are
    processed, and only those are shuffled. Migration is atomic per product: on failure the product is unchanged and
    the error is 'variant_count', 'sku', 'title', 'barcode' or 'decode'. The rewritten products are materialized, so
    the result is cheap to reuse.
    """
    flagged = with_settings(
        catalog, profiles, "sku_check", "sku_prefix", how="left"
    ).withColumn(
        "stale", lit(predicate) & col("sku_check").isNotNull() & needs_migration()
    )
    to_migrate = materialize(flagged.where("stale").selectExpr(*catalog.columns))
    rewritten = materialize(
        _rewrite_products(
            to_migrate,
            prefilter_by_keys(metafields, to_migrate.selectExpr("id AS product_id")),
        )
    )
    unchanged = flagged.where("NOT stale").selectExpr(
        *catalog.columns, "false AS migrated"
    )
    return unchanged.unionByName(rewritten, allowMissingColumns=True)


def filter_attempted_migrations(products: DataFrame) -> DataFrame:
    """Filter the output of ``migrate_products`` to attempted migrations, whether they succeeded or failed."""
    return products.where("migrated OR migration_error IS NOT NULL")


def build_migration_report(products: DataFrame) -> DataFrame:
    """Return one row per variant of each attempted migration, with the resulting handle, title and SKU."""
    variants = filter_attempted_migrations(products).selectExpr(
        "*", "explode(variants) AS variant"
    )
    return variants.selectExpr(
        "store",
        "id AS product_id",
        "variant.id AS variant_id",
        "migrated",
        "handle AS new_handle",
        "title AS new_title",
        f"if(migrated, left(variant.sku, length(variant.sku) - {PART_NUMBER_LENGTH}), NULL) AS sku_stem",
        "variant.sku AS new_sku",
    )


def _rewrite_products(products: DataFrame, metafields: DataFrame) -> DataFrame:
    def rewrite_sku(variant: Column, isbn_body: Column) -> Column:
        part_number = part_numbers.encode(
            isbn_body, part_numbers.part_number_condition(variant.title), variant.id
        )
        return variant.withField(
            "sku", concat(part_numbers.sku_stem(variant.sku), part_number)
        )

    error = (
        when(expr("size(variants) != 2"), "variant_count")
        .when(exists("variants.sku", isnull), "sku")
        .when(~forall("variants.title", text.is_filled), "title")
        .when(exists("bodies", isnull), "barcode")
        .when(
            ~part_numbers.all_skus_match(
                part_numbers.validate_variant_skus(col("new_variants"))
            ),
            "decode",
        )
    )
    # Include the publication date in about half of the titles so that the listings do not all look auto-generated.
    staged = (
        with_enriched_titles(
            products, metafields, new_title=draw("dated title", col("id"), 2) == 1
        )
        .withColumn("bodies", transform("variants.barcode", isbn.isbn_body))
        .withColumn("new_variants", zip_with("variants", "bodies", rewrite_sku))
        .withColumn("new_handle", text.strip_handle(col("handle")))
        .withColumn("migration_error", error)
        .withColumn("migrated", expr("migration_error IS NULL"))
    )
    column_updates = {
        column: expr(f"if(migrated, new_{column}, {column})")
        for column in ("handle", "title", "variants")
    }
    return staged.withColumns(column_updates).selectExpr(
        *products.columns, *OUTCOME_COLUMNS
    )
