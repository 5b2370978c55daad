"""Jobs that apply maintenance requests to the shared catalog in bulk.

Each job rewrites only the key ranges that contain affected products and writes ``rejected_requests`` to a subdirectory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import catalog_edits
from shelfmark.operators.catalog import flatten_variants, merge_variants
from shelfmark.operators.stores import filter_stores_and_day
from shelfmark.plans.snapshots import load_shared_catalog
from shelfmark.schemas import PRODUCT_KEY, VARIANT_KEY
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.ranged_table import DataFrameTransform
from shelfmark.workspace import materialize


def placeholder_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[str] | None = None,
) -> DataFrame:
    """Replace all images with the store's placeholder image for the products in 'placeholder' requests."""
    inputs = Inputs(spark, data_dir)
    job = _EditJob(
        inputs, Outputs(spark, out_dir, "placeholder_images"), "placeholder", stores
    )

    def apply_placeholders(products: DataFrame) -> DataFrame:
        return catalog_edits.apply_placeholder_images(
            products, job.requests, inputs.profiles
        )

    updated_products = apply_placeholders(job.catalog.read(stores))
    rejected_requests = catalog_edits.find_invalid_placeholder_requests(
        job.requests, job.nearby, inputs.profiles
    )
    job.store(
        apply_placeholders(job.nearby).where("replaced").select("store", "id"),
        apply_placeholders,
        rejected_requests,
    )
    return updated_products.selectExpr(
        "store",
        "id AS product_id",
        "images.src AS images",
        "old_image_count",
        "replaced",
    )


def delete_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[str] | None = None,
) -> DataFrame:
    """Delete the products in 'delete_product' requests and return the remaining products."""
    job = _EditJob(
        Inputs(spark, data_dir),
        Outputs(spark, out_dir, "delete_products"),
        "delete_product",
        stores,
    )
    keys_to_delete = catalog_edits.listed_products(job.nearby, job.requests).select(
        "store", "id"
    )
    rejected_requests = catalog_edits.find_unknown_product_requests(
        job.requests, job.nearby
    )
    job.store(
        keys_to_delete,
        lambda products: catalog_edits.without_products(products, job.requests),
        rejected_requests,
    )
    remaining = job.catalog.read(stores)
    return remaining.selectExpr(
        "store",
        "id AS product_id",
        "title",
        "handle",
        "size(variants.id) AS variant_count",
    )


def update_variants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[str] | None = None,
) -> DataFrame:
    """Merge prices and quantities from 'set_variant' requests into the catalog and return all variants."""
    job = _EditJob(
        Inputs(spark, data_dir),
        Outputs(spark, out_dir, "update_variants"),
        "set_variant",
        stores,
    )

    def apply_updates(products: DataFrame) -> DataFrame:
        current_variants = flatten_variants(
            products, "price", quantity="inventory_quantity"
        )
        return catalog_edits.set_prices_and_stock(current_variants, job.requests)

    variants, updates = apply_updates(job.catalog.read(stores)), apply_updates(
        job.nearby
    ).where("updated_at IS NOT NULL")
    updates = materialize(
        updates.selectExpr(*VARIANT_KEY, "price", "quantity AS inventory_quantity")
    )
    rejected_requests = catalog_edits.find_unknown_variant_requests(
        job.requests, job.nearby
    )
    job.store(
        updates.select(*PRODUCT_KEY),
        lambda products: merge_variants(products, updates),
        rejected_requests,
    )
    return variants


class _EditJob:
    """The selected stores' ``requests`` of one kind, and all products in the key ranges they target (``nearby``)."""

    def __init__(
        self, inputs: Inputs, outputs: Outputs, kind: str, stores: Sequence[str] | None
    ):
        self.catalog = load_shared_catalog(inputs, outputs)
        self._outputs = outputs
        self.requests = filter_stores_and_day(
            catalog_edits.filter_by_kind(inputs.table("edit_requests"), kind), stores
        )
        self.nearby = self.catalog.around(self.requests.select(*PRODUCT_KEY))

    def store(
        self,
        keys: DataFrame,
        transform: DataFrameTransform,
        rejected_requests: DataFrame,
    ) -> None:
        self.catalog.rewrite(
            keys,
            transform,
            lambda: self._outputs.write("rejected_requests", rejected_requests),
        )
