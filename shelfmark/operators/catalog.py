"""Convert between the nested catalog and flat variant rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
)

from shelfmark.schemas import VARIANT_KEY


def flatten_variants(catalog: DataFrame, *fields: str, **aliases: str) -> DataFrame:
    """Return one row per variant with ``VARIANT_KEY``, ``fields`` and any ``aliases`` given as ``new_name='field'``.

    Zipping the selected fields instead of exploding whole variant structs enables nested column pruning.
    """
    projection = {"variant_id": "id", **{field: field for field in fields}, **aliases}
    array_exprs = [f"variants.{field} AS {name}" for name, field in projection.items()]
    products = catalog.selectExpr("store", "id AS product_id", *array_exprs)
    return products.selectExpr(
        "store", "product_id", f"inline(arrays_zip({', '.join(projection)}))"
    )


def list_variants(catalog: DataFrame) -> DataFrame:
    """Explode the catalog to one row per variant. A product with no variants gets one row with ``variant_no`` 0."""
    exploded = catalog.selectExpr(
        "*", "posexplode_outer(variants) AS (position, variant)"
    )
    return exploded.selectExpr(
        "store",
        "id AS product_id",
        "coalesce(position + 1, 0) AS variant_no",
        "title",
        "handle",
        "array_size(images) AS image_count",
        "variant.id AS variant_id",
        "variant.title AS variant_title",
        *(
            f"variant.{field}"
            for field in ["price", "sku", "barcode", "grams", "inventory_quantity"]
        ),
    )


def merge_variants(
    catalog: DataFrame, edits: DataFrame, *, set_nulls: bool = False
) -> DataFrame:
    """Apply ``edits`` to the catalog's nested variants.

    ``edits`` has one row per existing variant, with ``VARIANT_KEY`` and the variant fields to update. Null
    values are ignored unless ``set_nulls`` is true. Variant order and all other data are preserved.
    """
    fields = [column for column in edits.columns if column not in VARIANT_KEY]
    edits_by_variant = map_from_entries(
        collect_list(struct("variant_id", struct(*fields)))
    )
    product_edits = edits.groupBy(col("product_id").alias("id"), "store").agg(
        edits_by_variant.alias("edits")
    )

    def apply_edit(variant: Column) -> Column:
        edit = try_element_at("edits", variant.id)
        result = variant
        for field in fields:
            result = result.withField(
                field,
                edit[field] if set_nulls else coalesce(edit[field], variant[field]),
            )
        return when(edit.isNull(), variant).otherwise(result)

    variants = when(col("edits").isNull(), col("variants")).otherwise(
        transform("variants", apply_edit)
    )
    merged = catalog.join(product_edits, ["id", "store"], "left").withColumn(
        "variants", variants
    )
    return merged.selectExpr(*catalog.columns)
