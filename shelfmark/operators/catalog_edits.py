"""Bulk edits of the nested catalog. Each edit takes a snapshot and a table of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, size

from shelfmark.operators.catalog import flatten_variants
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.operators.stores import with_settings
from shelfmark.operators.table_edits import update_rows
from shelfmark.schemas import PRODUCT_KEY, VARIANT_KEY

_REQUEST_ORDER = ["requested_at", "edit_id"]


def filter_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Return the maintenance requests with the given ``edit_kind``."""
    return requests.where(col("edit_kind") == kind)


def find_unknown_product_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct requests with no matching product in their store."""
    return skew_join(
        requests,
        catalog.selectExpr("store", "id AS product_id"),
        PRODUCT_KEY,
        "left_anti",
    ).distinct()


def find_unknown_variant_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct requests with no matching variant for their store and product."""
    return skew_join(
        requests, flatten_variants(catalog), VARIANT_KEY, "left_anti"
    ).distinct()


def listed_products(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the products referenced by at least one request."""
    return catalog.join(_requested_product_keys(requests), ["id", "store"], "left_semi")


def without_products(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the products not referenced by any request."""
    return catalog.join(_requested_product_keys(requests), ["id", "store"], "left_anti")


def upsert_products(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Upsert ``products`` into the catalog by ``id`` and ``store``."""
    unchanged = without_products(
        catalog, products.withColumnRenamed("id", "product_id")
    )
    return unchanged.select(catalog.columns).union(products.select(catalog.columns))


def apply_placeholder_images(
    catalog: DataFrame, requests: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the next snapshot, with each requested product's images replaced by its store's placeholder image.

    Adds the ``old_image_count`` and ``replaced`` columns.
    """
    targets = _requested_product_keys(
        with_settings(requests, profiles, "placeholder_image"), "placeholder_image"
    )
    updates = {
        "images": expr(
            "if(placeholder_image IS NULL, images, array(struct(placeholder_image AS src)))"
        ),
        "old_image_count": size("images"),
        "replaced": expr("placeholder_image IS NOT NULL"),
    }
    return (
        catalog.join(targets, ["id", "store"], "left")
        .withColumns(updates)
        .drop("placeholder_image")
    )


def find_invalid_placeholder_requests(
    requests: DataFrame, catalog: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the distinct requests that cannot be applied, with ``reject_reason`` 'placeholder' or 'product'."""
    configured_profiles = profiles.where("placeholder_image IS NOT NULL")
    missing_placeholder = with_settings(
        requests, configured_profiles, how="left_anti"
    ).distinct()
    unknown_product = find_unknown_product_requests(
        with_settings(requests, configured_profiles, how="left_semi"), catalog
    )
    return missing_placeholder.selectExpr("*", "'placeholder' AS reject_reason").union(
        unknown_product.selectExpr("*", "'product'")
    )


def set_prices_and_stock(variants: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply ``price`` and ``quantity`` requests to flattened variants and add an ``updated_at`` timestamp.

    The latest requested value is resolved per column, since a request may set only one of them.
    """
    updates = requests.where("price IS NOT NULL OR quantity IS NOT NULL").selectExpr(
        *VARIANT_KEY, "price", "quantity", "requested_at AS updated_at", *_REQUEST_ORDER
    )
    target = variants.withColumn("updated_at", lit(None).cast("timestamp"))
    return update_rows(target, updates, VARIANT_KEY, _REQUEST_ORDER)


def _requested_product_keys(requests: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct requested keys. They are usually small enough to broadcast, avoiding a wide catalog shuffle."""
    return broadcast_if_small(
        requests.selectExpr("product_id AS id", "store", *columns).distinct()
    )
