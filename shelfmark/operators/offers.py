"""Flatten nested products into feed offers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    posexplode,
    transform,
    when,
)

from shelfmark.functions import feed, offer_choice, text
from shelfmark.operators.identifiers import with_feed_mpn, with_isbns
from shelfmark.operators.joins import skew_join
from shelfmark.operators.migration import migrate_products
from shelfmark.operators.stores import with_settings

POUNDS_PER_GRAM = Decimal("0.00220462262185")

OFFER_COLUMNS = """store offer_id product_id variant_id migrated sku mpn isbn10 isbn13 price item_condition
    availability quantity title description images grams weight_lb link vendor product_type tags brand""".split()

_STORE_SETTING_COLUMNS = """brand variant_grain free_shipping sku_check sku_prefix mpn_prefix offer_prefix link_prefix
    merchant_id""".split()


def choose_variants(catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each product's selected variant or ``reject_reason``, for stores with one offer per product."""
    products = with_settings(
        catalog, profiles.where("NOT variant_grain"), "sku_check", "sku_prefix"
    )
    variants = col("variants")
    selection_columns = {
        "reject_reason": offer_choice.rejection_reason(variants),
        "pick": offer_choice.pick(variants),
    }
    return products.withColumns(selection_columns).selectExpr(
        "store",
        "id AS product_id",
        "reject_reason",
        "pick.id AS variant_id",
        "pick.price",
        "pick.inventory_quantity AS quantity",
    )


def screen_products(
    catalog: DataFrame,
    metafields: DataFrame,
    profiles: DataFrame,
    migration_filter: Column | bool = True,
) -> DataFrame:
    """Migrate products matching ``migration_filter`` in stores with one offer per product, then screen all products."""
    return screen_migrated(
        migrate_products(
            catalog, metafields, profiles.where("NOT variant_grain"), migration_filter
        ),
        profiles,
    )


def screen_migrated(products: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join store settings to every product and add a ``reject_reason``, which is null if it can be published."""
    reason = (
        when(expr("variant_grain IS NULL"), "store")
        .when(
            col("variant_grain"),
            expr("if(size(variants.id) = 0, 'variant_count', NULL)"),
        )
        .when(expr("migration_error IS NOT NULL"), "migration")
        .otherwise(offer_choice.rejection_reason(col("variants")))
    )
    return with_settings(
        products, profiles, *_STORE_SETTING_COLUMNS, how="left"
    ).withColumn("reject_reason", reason)


def rejected_products(screened: DataFrame) -> DataFrame:
    """Return the products that failed screening and produce no offer."""
    rejected = screened.where("reject_reason IS NOT NULL")
    return rejected.selectExpr(
        "store", "id AS product_id", "reject_reason", "migration_error"
    )


def build_offers(screened: DataFrame) -> DataFrame:
    """Explode screened products into one row per offer, with ``OFFER_COLUMNS``, ``feed_id`` and ``variant_no``.

    All other product columns are passed through.
    """
    variants = col("variants")
    selected_variant = offer_choice.pick_cheaper_variant(
        get(variants, 0), get(variants, 1)
    )
    offered_variants = when(col("variant_grain"), variants).otherwise(
        array(selected_variant)
    )
    return _build_product_offers(
        screened.where("reject_reason IS NULL"), offered_variants
    )


def build_variant_offers(catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """Like ``build_offers``, but only for stores with one offer per variant, which need no screening."""
    return _build_product_offers(
        with_settings(
            catalog, profiles.where("variant_grain"), *_STORE_SETTING_COLUMNS
        ),
        col("variants"),
    )


def build_pinned_offers(products: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the store's offer for each row's product and ``variant``, regardless of the product's eligibility."""
    return _with_offer_columns(
        with_settings(products, profiles, *_STORE_SETTING_COLUMNS),
        name_variant=col("variant_grain"),
    )


def summarize_products(screened: DataFrame) -> DataFrame:
    """Return one row per screened product with its ``outcome``, its offers' feed ids and their lowest price."""
    variants = col("variants")
    offered_variants = (
        when(expr("reject_reason IS NOT NULL"), array())
        .when(col("variant_grain"), variants)
        .otherwise(array(offer_choice.pick(variants)))
    )
    feed_ids = transform(
        "offered.id", lambda variant_id: feed.feed_id(_offer_id(col("id"), variant_id))
    )
    return (
        screened.withColumn("offered", offered_variants)
        .withColumn("feed_ids", feed_ids)
        .selectExpr(
            "store",
            "id AS product_id",
            "coalesce(reject_reason, 'published') AS outcome",
            "size(offered) AS offer_count",
            "feed_ids",
            "array_min(offered.price) AS low_price",
        )
    )


def resolve_requests(
    requests: DataFrame, products: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Resolve each distinct request to a ``variant``: the pinned one if given, otherwise the default selection.

    Requests that cannot be resolved get a ``reject_reason``.
    """
    distinct_requests = requests.selectExpr(
        "store", "product_id AS id", "variant_id AS pinned_id"
    ).distinct()
    joined = with_settings(
        skew_join(distinct_requests, products, ["store", "id"], "left"),
        profiles,
        *_STORE_SETTING_COLUMNS,
        how="left",
    )
    is_pinned = expr("pinned_id IS NOT NULL")
    variants = col("variants")
    variant = when(
        is_pinned, expr("get(filter(variants, it -> it.id = pinned_id), 0)")
    ).otherwise(offer_choice.pick(variants))
    migration_failed = (
        expr("migration_error IS NOT NULL")
        if "migration_error" in products.columns
        else lit(False)
    )
    reason = (
        when(expr("variant_grain IS NULL"), "store")
        .when(expr("variants IS NULL"), "product")
        .when(migration_failed, "migration")
        .when(
            is_pinned,
            expr("if(array_contains(variants.id, pinned_id), NULL, 'variant')"),
        )
        .otherwise(offer_choice.rejection_reason(variants))
    )
    return joined.withColumns(
        {"pinned": is_pinned, "variant": variant, "reject_reason": reason}
    )


def rejected_requests(resolved: DataFrame) -> DataFrame:
    """Return the requests that could not be resolved to a variant."""
    rejected = resolved.where("reject_reason IS NOT NULL")
    return rejected.selectExpr(
        "store", "id AS product_id", "pinned_id AS variant_id", "reject_reason"
    )


def build_requested_offers(resolved: DataFrame) -> DataFrame:
    """Build the full offer for each resolved request. The variant name is never appended to the title."""
    return _with_offer_columns(
        resolved.where("reject_reason IS NULL"), name_variant=lit(False)
    )


def build_price_updates(resolved: DataFrame) -> DataFrame:
    """Build a price and availability update for each resolved request whose variant has a price."""
    return resolved.where("reject_reason IS NULL AND variant.price IS NOT NULL").select(
        "store",
        expr("id AS product_id"),
        expr("variant.id AS variant_id"),
        "pinned",
        feed.feed_id(_offer_id(col("id"), col("variant.id"))).alias("feed_id"),
        "variant.price",
        lit(feed.CURRENCY).alias("currency"),
        feed.availability(expr("variant.inventory_quantity != 0")).alias(
            "availability"
        ),
    )


def _offer_id(product_id: Column, variant_id: Column) -> Column:
    return feed.offer_id(
        product_id, variant_id, col("variant_grain"), col("offer_prefix")
    )


def _build_product_offers(products: DataFrame, offered_variants: Column) -> DataFrame:
    exploded = products.select(
        "*", posexplode(offered_variants).alias("variant_no", "variant")
    )
    return _with_offer_columns(exploded, name_variant=col("variant_grain"))


def _with_offer_columns(rows: DataFrame, name_variant: Column) -> DataFrame:
    """Add the offer columns to rows that contain a product, its store settings and one ``variant``.

    A product-level offer is always new and in stock, regardless of which variant supplies its price.
    """
    is_variant_grain = col("variant_grain")
    variant_fields = {
        field: col(f"variant.{field}") for field in ("sku", "barcode", "price", "grams")
    }
    rows = rows.withColumns(
        {
            **variant_fields,
            "product_id": col("id"),
            "variant_id": col("variant.id"),
            "offer_id": _offer_id(col("id"), col("variant.id")),
            "quantity": expr(
                "if(variant_grain, coalesce(variant.inventory_quantity, 0), 3)"
            ),
            "title": text.ascii_only(col("title")),
        }
    )
    title_suffix = when(
        name_variant, expr("concat(' (', coalesce(variant.title, ''), ')')")
    ).otherwise("")
    body = col("body_html")
    return with_feed_mpn(with_isbns(rows)).withColumns(
        {
            "feed_id": feed.feed_id(col("offer_id")),
            "item_condition": when(
                is_variant_grain, text.offer_condition(col("variant.title"))
            ).otherwise("new"),
            "availability": feed.availability(expr("quantity > 0")),
            "title": concat("title", title_suffix),
            "description": when(body != "", text.ascii_only(body)).otherwise(
                col("title")
            ),
            "images": expr("array_remove(array_compact(images.src), '')"),
            "weight_lb": coalesce(
                F.round(col("grams") * POUNDS_PER_GRAM, 2).cast("double"),
                "variant.weight",
            ),
            "link": feed.build_variant_url(
                concat("link_prefix", "handle"), col("variant_id")
            ),
        }
    )
