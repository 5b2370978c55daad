"""Variant selection for stores that publish one offer per product.

The expressions expect the store's ``sku_check`` and ``sku_prefix`` settings as columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, col, get, when

from shelfmark.functions.part_numbers import CURRENT, sku_status


def ineligibility_reason(skus: Column) -> Column:
    """Return why these SKUs make a product ineligible for an offer at any price: 'variant_count', 'sku' or null."""
    status = sku_status(get(skus, 0), col("sku_check"), col("sku_prefix"))
    return when(array_size(skus) != 2, "variant_count").when(status != CURRENT, "sku")


def pick_cheaper_variant(first: Column, second: Column) -> Column:
    """Return the cheaper variant with a non-zero price, preferring the first on ties; null if either price is null."""
    price_a, price_b = first.price, second.price
    return when((price_a != 0) & ((price_b == 0) | (price_a <= price_b)), first).when(
        price_a.isNotNull() & (price_b != 0), second
    )


def rejection_reason(variants: Column) -> Column:
    """Return why a product gets no offer: its ``ineligibility_reason``, 'no_price' or null."""
    price_a = get(variants.price, 0)
    price_b = get(variants.price, 1)
    is_unpriced = (
        price_a.isNull() | price_b.isNull() | ((price_a == 0) & (price_b == 0))
    )
    return coalesce(ineligibility_reason(variants.sku), when(is_unpriced, "no_price"))


def pick(variants: Column) -> Column:
    """Select the variant that supplies the offer's price, or null if the product has a ``rejection_reason``."""
    return when(
        ineligibility_reason(variants.sku).isNull(),
        pick_cheaper_variant(get(variants, 0), get(variants, 1)),
    )
