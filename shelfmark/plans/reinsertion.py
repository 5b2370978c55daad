"""Reinsert offers that are missing from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.functions.feed import extract_product_id
from shelfmark.operators import feed_calls, offers
from shelfmark.operators.catalog_edits import listed_products
from shelfmark.operators.documents import RenderedTaxes
from shelfmark.operators.paging import count_pages, paginate
from shelfmark.operators.requests import batch_offer_pages, explode_request_offers
from shelfmark.operators.stores import with_settings
from shelfmark.plans.snapshots import load_shared_catalog
from shelfmark.schemas import OFFER_KEY
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.workspace import run_concurrently, materialize


def with_product_ids(feed_offers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the ``product_id`` parsed from each feed id, keeping only offers from stores that have a profile."""
    product_id = extract_product_id(
        col("feed_id"), col("variant_grain"), col("offer_prefix")
    )
    offers_with_settings = with_settings(
        feed_offers, profiles, "variant_grain", "offer_prefix"
    )
    return offers_with_settings.select(
        *feed_offers.columns, product_id.alias("product_id")
    )


def get_rejected_offers(inputs: Inputs) -> DataFrame:
    """Return the offers whose updates were rejected because they are missing from the feed."""
    return materialize(
        feed_calls.find_missing_offers(
            feed_calls.match_responses(inputs.table("feed_calls"))
        )
    )


def rebuild_offers(
    missing_offers: DataFrame, catalog: DataFrame, inputs: Inputs
) -> tuple[DataFrame, DataFrame]:
    """Rebuild the distinct ``missing_offers`` from the catalog and return insert requests and migrated products.

    Each feed id identifies its product, so only the referenced products are processed. Offers that the catalog
    cannot produce are omitted.
    """

    def screen_referenced_products() -> DataFrame:
        products = materialize(
            listed_products(catalog, with_product_ids(missing_offers, inputs.profiles))
        )
        return offers.screen_products(
            products, inputs.table("product_metafields"), inputs.profiles
        )

    screened, pages, taxes = run_concurrently(
        inputs.spark,
        screen_referenced_products,
        lambda: paginate(missing_offers.select(*OFFER_KEY), "feed_id"),
        lambda: RenderedTaxes.of(inputs.table("tax_rates")),
    )
    migrated = screened.where("migrated AND reject_reason IS NULL").select(
        *catalog.columns
    )
    return (
        batch_offer_pages(
            offers.build_offers(screened).join(pages, OFFER_KEY),
            taxes,
            count_pages(pages),
        ),
        migrated,
    )


def reinsert_missing_offers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the offers whose updates were rejected because they are missing from the feed.

    Writes ``insert_requests`` (partitioned by store), the corresponding ``migrated_products`` and ``lost_offers``
    (rejected offers that cannot be rebuilt from the shared catalog) to the ``reinsertion`` subdirectory.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, "reinsertion")
    rejected_offers = get_rejected_offers(inputs)
    requests, migrated = rebuild_offers(
        rejected_offers, load_shared_catalog(inputs, outputs).read(), inputs
    )
    outputs.write("migrated_products", migrated)
    rebuilt_offers = explode_request_offers(
        outputs.write("insert_requests", requests, ["store"])
    )
    outputs.write(
        "lost_offers", rejected_offers.join(rebuilt_offers, OFFER_KEY, "left_anti")
    )
    return rejected_offers.join(rebuilt_offers, OFFER_KEY, "left").selectExpr(
        *rejected_offers.columns,
        "variant_id IS NOT NULL AS rebuilt",
        "product_id",
        "variant_id",
        "price",
        "availability",
        "item_condition",
        "link",
    )
