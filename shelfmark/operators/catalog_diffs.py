"""Diff catalog snapshots and revert a change while preserving later changes."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    lit,
    map_from_entries,
    struct,
    to_json,
    transform,
    when,
)

from shelfmark.operators.joins import broadcast_if_small

# Fields in a group are reverted atomically: a compare-at price is only valid for the price it was set with.
_PRODUCT_FIELDS = [
    [name]
    for name in "id store title body_html handle vendor product_type tags images".split()
]
_VARIANT_FIELDS = [
    *([name] for name in ("id", "product_id", "title")),
    ["price", "compare_at_price"],
    *([name] for name in ("sku", "barcode", "grams", "weight", "inventory_quantity")),
]

_KEY = ["id", "store"]


def find_changed_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``id`` and ``store`` of inserted, deleted or updated products. Only keys and hashes are shuffled."""
    row_hashes = before.unionByName(after).selectExpr(
        *_KEY, "xxhash64(to_json(struct(*))) AS digest"
    )
    compared = row_hashes.groupBy(*_KEY).agg(
        expr("count(*) = 1 OR min(digest) != max(digest) AS differs")
    )
    return broadcast_if_small(compared.where("differs").select(*_KEY))


def filter_products_by_keys(keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the products matching ``keys``, as produced by ``find_changed_keys``."""
    return catalog.join(keys, _KEY, "left_semi").select(catalog.columns)


def join_snapshots(keys: DataFrame, **snapshots: DataFrame) -> DataFrame:
    """Full outer join the products matching ``keys``, with one struct column per snapshot (null where absent)."""
    dfs = (
        filter_products_by_keys(keys, df).selectExpr(*_KEY, f"struct(*) AS {name}")
        for name, df in snapshots.items()
    )
    return reduce(lambda left, right: left.join(right, _KEY, "full"), dfs)


def diff_fields(products: DataFrame, *extra_snapshots: str) -> DataFrame:
    """Return one row per product or variant ``field`` that differs between the ``old`` and ``new`` snapshots.

    Both snapshots and any ``extra_snapshots`` get a ``<snapshot>_value`` string column. Product-level fields have a null
    ``variant_id``. An inserted or deleted product or variant is reported for 'id' and every other non-null field.
    """
    snapshots = ["old", "new", *extra_snapshots]
    field_maps = products.select(
        *_KEY, *(_to_field_map(col(name)).alias(name) for name in snapshots)
    )
    value_exprs = ", ".join(f"{name}[cell] AS {name}_value" for name in snapshots)
    changed_fields = "filter(array_union(map_keys(old), map_keys(new)), cell -> NOT old[cell] <=> new[cell])"
    diffs = f"transform({changed_fields}, cell -> struct(cell.variant_id AS variant_id, cell.field AS field, {value_exprs}))"
    return field_maps.selectExpr("store", "id AS product_id", f"inline({diffs})")


def revert_product(current: Column, old: Column, new: Column) -> Column:
    """Revert the change from ``old`` to ``new`` on the ``current`` product; return null if it should not exist.

    A field is reverted only if it still has the new value. A deleted product or variant is restored unless its id has
    been reused, and an inserted one is deleted unless it has since been modified. Later deletions are preserved.
    """
    merged = struct(
        *_revert_fields(_PRODUCT_FIELDS, current, old, new),
        _revert_variants(current, old, new).alias("variants"),
    )
    return _revert_whole_or_merge(merged, current, old, new)


def _revert_whole_or_merge(
    merged: Column, current: Column, old: Column, new: Column
) -> Column:
    return (
        when(current.eqNullSafe(new), old)
        .when(current.isNull() | old.isNull() | new.isNull(), current)
        .otherwise(merged)
    )


def _revert_fields(
    field_groups: Sequence[Sequence[str]], current: Column, old: Column, new: Column
) -> list[Column]:
    fields = []
    for group in field_groups:
        is_unchanged = reduce(
            operator.and_, (current[name].eqNullSafe(new[name]) for name in group)
        )
        fields += [
            when(is_unchanged, old[name]).otherwise(current[name]).alias(name)
            for name in group
        ]
    return fields


def _revert_variants(current: Column, old: Column, new: Column) -> Column:
    """Revert variants, matching them by id. If the array has since been modified, restored variants are appended."""
    variant_arrays = {"now": current.variants, "old": old.variants, "new": new.variants}

    def lookup_versions(variant_id: Column) -> Column:
        matches = (
            get(F.filter(variants, lambda variant: variant.id == variant_id), 0)
            for variants in variant_arrays.values()
        )
        return struct(
            *(variant.alias(name) for name, variant in zip(variant_arrays, matches))
        )

    def revert_variant(variant: Column) -> Column:
        versions = [variant[name] for name in variant_arrays]
        return _revert_whole_or_merge(
            struct(*_revert_fields(_VARIANT_FIELDS, *versions)), *versions
        )

    matched = transform(
        array_union(current.variants.id, old.variants.id), lookup_versions
    )
    return when(current.variants == new.variants, old.variants).otherwise(
        array_compact(transform(matched, revert_variant))
    )


def _to_field_map(product: Column) -> Column:
    """Flatten a product into a map from ``(variant_id, field)`` to string value. A null product gives an empty map."""

    def build_entries(
        row: Column, variant_id: Column, field_groups: Sequence[Sequence[str]]
    ) -> Column:
        def build_entry(name: str) -> Column:
            value = (
                to_json(row.images.src)
                if name == "images"
                else row[name].cast("string")
            )
            key = struct(variant_id.alias("variant_id"), lit(name).alias("field"))
            return struct(key.alias("key"), value.alias("value"))

        return array(*(build_entry(name) for group in field_groups for name in group))

    product_entries = build_entries(product, lit(None).cast("bigint"), _PRODUCT_FIELDS)
    variant_entries = flatten(
        transform(
            product.variants,
            lambda variant: build_entries(variant, variant.id, _VARIANT_FIELDS),
        )
    )
    return map_from_entries(coalesce(concat(product_entries, variant_entries), array()))
