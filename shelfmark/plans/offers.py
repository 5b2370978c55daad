"""Jobs that build feed offers for a whole catalog or for requested products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfmark.operators import offers
from shelfmark.operators.catalog_edits import listed_products, filter_by_kind
from shelfmark.operators.documents import RenderedTaxes, with_documents
from shelfmark.operators.migration import migrate_products
from shelfmark.operators.stores import with_settings
from shelfmark.schemas import VARIANT_KEY
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.workspace import run_concurrently, materialize

_LOOKUP_COLUMNS = """pinned offer_id title description mpn isbn13 price item_condition availability quantity link
    images grams brand""".split()


def load_screened_catalog(inputs: Inputs) -> DataFrame:
    """Load the input catalog, migrate products where publishing requires it, and check offer eligibility."""
    return offers.screen_products(
        inputs.table("catalog_products"),
        inputs.table("product_metafields"),
        inputs.profiles,
    )


def choose_offer_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the variant that sets each product-level offer's price, or report why the product has no offer."""
    inputs = Inputs(spark, data_dir)
    return offers.choose_variants(inputs.table("catalog_products"), inputs.profiles)


def variant_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build offers for stores that publish every variant. Writes ``variant_offers`` partitioned by store."""
    inputs = Inputs(spark, data_dir)
    variant_offers = offers.build_variant_offers(
        inputs.table("catalog_products"), inputs.profiles
    )
    columns = [column for column in offers.OFFER_COLUMNS if column != "migrated"]
    return Outputs(spark, out_dir).write(
        "variant_offers", variant_offers.selectExpr(*columns), ["store"]
    )


def product_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate legacy SKUs and build offers for stores that publish one offer per product.

    Writes ``product_offers`` partitioned by store, and ``rejected_products`` with the rejection reasons.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    profiles = inputs.profiles.where("NOT variant_grain")
    catalog = with_settings(inputs.table("catalog_products"), profiles, how="left_semi")
    screened_products = offers.screen_products(
        catalog, inputs.table("product_metafields"), profiles
    )
    product_offers = offers.build_offers(screened_products).selectExpr(
        *offers.OFFER_COLUMNS
    )
    return run_concurrently(
        spark,
        lambda: outputs.write("product_offers", product_offers, ["store"]),
        lambda: outputs.write(
            "rejected_products", offers.rejected_products(screened_products)
        ),
    )[0]


def offer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each offer as a nested JSON feed document with images, shipping and taxes."""
    inputs = Inputs(spark, data_dir)
    taxes = RenderedTaxes.of(inputs.table("tax_rates"))
    return with_documents(offers.build_offers(load_screened_catalog(inputs))).select(
        "store",
        "offer_id",
        "image_link",
        "additional_image_links",
        "shipping_label",
        "product_type",
        lit(taxes.count).alias("tax_count"),
        taxes.added_to(col("document")).alias("document"),
    )


def lookup_offers_by_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild offers for the products in 'republish' requests.

    Writes the products that were migrated to ``migrated_products``, and also writes ``rejected_requests``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    requests = filter_by_kind(inputs.table("edit_requests"), "republish")
    products = materialize(listed_products(inputs.table("catalog_products"), requests))
    migrated_products = migrate_products(
        products, inputs.table("product_metafields"), inputs.profiles
    )
    resolved_requests = offers.resolve_requests(
        requests, migrated_products, inputs.profiles
    )
    run_concurrently(
        spark,
        lambda: outputs.write(
            "migrated_products",
            migrated_products.where("migrated").select(products.columns),
        ),
        lambda: outputs.write(
            "rejected_requests", offers.rejected_requests(resolved_requests)
        ),
    )
    return offers.build_requested_offers(resolved_requests).selectExpr(
        *VARIANT_KEY, *_LOOKUP_COLUMNS
    )


def lookup_prices_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price and availability updates for the products in 'sync_price' requests."""
    inputs = Inputs(spark, data_dir)
    requests = filter_by_kind(inputs.table("edit_requests"), "sync_price")
    products = listed_products(inputs.table("catalog_products"), requests)
    return offers.build_price_updates(
        offers.resolve_requests(requests, products, inputs.profiles)
    )
