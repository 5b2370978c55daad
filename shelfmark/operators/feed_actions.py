"""Derive feed updates and deletes from repriced variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, struct, when

from shelfmark.functions import feed, offer_choice
from shelfmark.functions.tiers import RESTOCK, UNAVAILABLE
from shelfmark.operators.repricing import applied
from shelfmark.operators.stores import with_settings

DELETE_TIERS = (RESTOCK, UNAVAILABLE)

_PRODUCT_KEY = ["product_id", "store"]


def derive_actions(
    changes: DataFrame,
    catalog: DataFrame,
    profiles: DataFrame,
    delete_tiers: Sequence[int] = DELETE_TIERS,
) -> DataFrame:
    """Derive feed actions from ``changes``: deletes for ``delete_tiers`` and updates for all other tiers.

    Stores with one offer per variant emit an action for every applied change. Other stores emit at most
    one action per product and tier.
    """
    steps = with_settings(applied(changes), profiles, "variant_grain").withColumn(
        "step",
        expr(
            """struct(work_no, variant_id AS id, new_price AS price, new_quantity AS inventory_quantity,
                      outcome != 'sold_out' AS in_stock)"""
        ),
    )
    per_variant = steps.where("variant_grain").selectExpr(
        *_PRODUCT_KEY, "tier", "work_no", "step.id", "step.price", "step.in_stock"
    )
    offer_variants = per_variant.union(
        _select_offer_variants(steps.where("NOT variant_grain"), catalog, profiles)
    )
    offer_id = feed.offer_id(
        col("product_id"), col("id"), col("variant_grain"), col("offer_prefix")
    )
    actions = with_settings(
        offer_variants, profiles, "variant_grain", "offer_prefix"
    ).withColumns(
        {
            "feed_id": feed.feed_id(offer_id),
            "action": when(col("tier").isin(*delete_tiers), "delete").otherwise(
                "update"
            ),
            "availability": feed.availability(col("in_stock")),
        }
    )
    return actions.selectExpr(
        "store",
        "work_no",
        "tier",
        "product_id",
        "id AS variant_id",
        "feed_id",
        "action",
        "price",
        "availability",
    )


def _select_offer_variants(
    steps: DataFrame, catalog: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Select the variant that represents each product after each tier.

    With two changes, the earlier one is selected if it is in stock and the later one is sold out or no
    cheaper; otherwise the later one is. With one change, the product is re-evaluated from its state at the
    end of that tier. More than two changes produce no row.
    """
    prefer_earliest = (
        "earliest.in_stock AND (NOT latest.in_stock OR earliest.price <= latest.price)"
    )
    candidates = {
        "better": expr(f"if({prefer_earliest}, earliest, latest)"),
        "pick": when(
            col("eligible"),
            offer_choice.pick_cheaper_variant(_standing(0), _standing(1)),
        ),
    }
    selected_expr = """CASE WHEN steps = 1 THEN struct(pick.id, pick.price, pick.inventory_quantity != 0 AS in_stock)
                     WHEN steps = 2 THEN struct(better.id, better.price, better.in_stock) END"""
    tiers = _aggregate_product_tiers(steps, catalog, profiles).withColumns(candidates)
    return tiers.selectExpr(
        *_PRODUCT_KEY, "tier", "latest.work_no", f"inline(array({selected_expr}))"
    ).where("id IS NOT NULL")


def _aggregate_product_tiers(
    steps: DataFrame, catalog: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Aggregate to one row per product and tier, with the count of ``steps`` and the ``earliest`` and ``latest`` step.

    For the product's first two variants, ``shelved_N`` is the catalog state and ``changed_N`` is the tier's
    last step. Steps are pre-aggregated per variant before the join to limit skew from frequently updated products.
    """
    per_variant = steps.groupBy(*_PRODUCT_KEY, "tier", "variant_id").agg(
        expr("count(*) AS steps"),
        expr("min(step) AS earliest"),
        expr("max(step) AS latest"),
    )
    products = with_settings(
        catalog, profiles.where("NOT variant_grain"), "sku_check", "sku_prefix"
    ).select(
        expr("id AS product_id"),
        "store",
        offer_choice.ineligibility_reason(col("variants.sku"))
        .isNull()
        .alias("eligible"),
        *(_catalog_variant_struct(position) for position in (0, 1)),
    )
    agg_exprs = [
        "sum(steps) AS steps",
        "min(earliest) AS earliest",
        "max(latest) AS latest",
        "max(if(variant_id = shelved_0.id, latest, NULL)) AS changed_0",
        "max(if(variant_id = shelved_1.id, latest, NULL)) AS changed_1",
    ]
    joined = per_variant.join(products, _PRODUCT_KEY)
    return joined.groupBy(
        *_PRODUCT_KEY, "tier", "eligible", "shelved_0", "shelved_1"
    ).agg(*map(expr, agg_exprs))


def _catalog_variant_struct(position: int) -> Column:
    fields = [
        get(f"variants.{field}", position).alias(field)
        for field in ("id", "price", "inventory_quantity")
    ]
    return struct(*fields).alias(f"shelved_{position}")


def _standing(position: int) -> Column:
    """Return a variant's state at the end of a tier: its latest step so far, falling back to the catalog state."""
    latest_step = F.max(f"changed_{position}").over(
        Window.partitionBy(*_PRODUCT_KEY).orderBy("tier")
    )
    return coalesce(
        latest_step.dropFields("work_no", "in_stock"), f"shelved_{position}"
    )
