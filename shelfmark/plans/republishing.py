"""Publish all pending offers to the feed and write the related product changes back to the catalog."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, lit

from shelfmark.operators import offers, paging
from shelfmark.operators.catalog_edits import filter_by_kind
from shelfmark.operators.documents import RenderedTaxes
from shelfmark.operators.joins import broadcast_if_small
from shelfmark.operators.migration import migrate_products
from shelfmark.operators.paging import PAGE_SIZE, count_pages
from shelfmark.operators.requests import batch_offer_pages, explode_request_offers
from shelfmark.plans.publishing import get_remaining_page_ranges
from shelfmark.plans.reinsertion import get_rejected_offers, with_product_ids
from shelfmark.plans.snapshots import save_products, load_shared_catalog
from shelfmark.schemas import OFFER_KEY, PRODUCT_KEY, VARIANT_KEY
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.workspace import run_concurrently, materialize

SOURCES = ("pages", "requests", "refusals")


def republish_with_write_back(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sources: Collection[str] = SOURCES,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Publish all pending offers, save their product migrations and return every variant in the updated catalog.

    Pending offers come from three ``sources``: 'pages' (left over from interrupted publications), 'requests'
    ('republish' edit requests) and 'refusals' (updates rejected because the offer is missing from the feed). Each
    product is migrated once, however many sources reference it. All its offers are built from the migrated record, so
    their links, titles and part numbers match the catalog. A variant's ``link`` is null if no offer was published.

    Migrations are saved to the shared catalog. Writes ``insert_requests``, ``failed_migrations`` and
    ``rejected_requests`` to the ``republishing`` subdirectory.
    """
    if unknown_sources := set(sources) - set(SOURCES):
        raise ValueError(
            f"Unknown sources {sorted(unknown_sources)}; choose from {SOURCES}."
        )
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, "republishing")
    shared_catalog = load_shared_catalog(inputs, outputs)
    catalog = shared_catalog.read()
    profiles = inputs.profiles
    requests = filter_by_kind(inputs.table("edit_requests"), "republish").where(
        lit("requests" in sources)
    )
    remaining_products, rejected_offers, taxes = run_concurrently(
        spark,
        lambda: (
            _get_remaining_products(inputs, catalog, page_size)
            if "pages" in sources
            else catalog.limit(0)
        ),
        lambda: (
            get_rejected_offers(inputs)
            if "refusals" in sources
            else inputs.table("feed_offers").limit(0)
        ),
        lambda: RenderedTaxes.of(inputs.table("tax_rates")),
    )

    candidates = catalog.join(
        _get_candidate_products(
            remaining_products, requests, rejected_offers, profiles
        ),
        ["id", "store"],
    )
    products = materialize(
        migrate_products(
            candidates, inputs.table("product_metafields"), profiles, col("may_migrate")
        )
    )
    resolved_requests = offers.resolve_requests(requests, products, profiles)
    pending_offers = materialize(
        _merge_pending_offers(
            offers.screen_migrated(products, profiles),
            rejected_offers,
            resolved_requests,
        )
    )
    # A product referenced only by a rejected offer is saved only if that offer can be rebuilt from it.
    offered_ids = pending_offers.selectExpr("id", "true AS offered").distinct()
    products_to_save = (
        products.where("migrated")
        .join(offered_ids, "id", "left")
        .where("on_page OR requested OR offered")
    )

    failed_migrations = products.where("migration_error IS NOT NULL").selectExpr(
        "store", "id AS product_id", "migration_error"
    )
    save_products(
        shared_catalog,
        products_to_save,
        lambda: outputs.write("failed_migrations", failed_migrations),
        lambda: outputs.write(
            "rejected_requests", offers.rejected_requests(resolved_requests)
        ),
    )
    pages = paging.paginate(
        pending_offers.select("store", "id").distinct(), "id", page_size
    )
    insert_requests = batch_offer_pages(
        pending_offers.join(pages, ["id", "store"]), taxes, count_pages(pages)
    )
    written_requests = outputs.write("insert_requests", insert_requests, ["store"])

    flagged_products = shared_catalog.read().join(
        products_to_save.select("id", "migrated"), "id", "left"
    )
    variants = flagged_products.selectExpr(
        "*", "explode(variants) AS variant"
    ).selectExpr(
        "store",
        "id AS product_id",
        "variant.id AS variant_id",
        "migrated IS NOT NULL AS migrated",
        "handle",
        "title",
        "variant.sku",
    )
    return variants.join(
        explode_request_offers(written_requests).select(*VARIANT_KEY, "link"),
        VARIANT_KEY,
        "left",
    )


def _get_remaining_products(
    inputs: Inputs, catalog: DataFrame, page_size: int
) -> DataFrame:
    ranges = get_remaining_page_ranges(inputs.table("page_log"), inputs.profiles)
    return paging.filter_page_ranges(
        paging.paginate_products(catalog, inputs.profiles, page_size), ranges
    )


def _get_candidate_products(
    remaining_products: DataFrame,
    requests: DataFrame,
    rejected_offers: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Return each product referenced by any source, with ``on_page``, ``requested`` and ``may_migrate`` flags."""
    product_refs = (
        remaining_products.selectExpr(
            "store", "id", "true AS on_page", "false AS requested"
        )
        .union(requests.selectExpr(*PRODUCT_KEY, "false", "true"))
        .union(
            with_product_ids(rejected_offers, profiles).selectExpr(
                *PRODUCT_KEY, "false AS on_page", "false"
            )
        )
    )
    candidates = product_refs.groupBy("id", "store").agg(
        *(bool_or(flag).alias(flag) for flag in ("on_page", "requested"))
    )
    may_migrate_expr = "requested OR NOT variant_grain AS may_migrate"
    return broadcast_if_small(
        candidates.join(profiles, "store").selectExpr(
            *candidates.columns, may_migrate_expr
        )
    )


def _merge_pending_offers(
    screened: DataFrame, rejected_offers: DataFrame, resolved_requests: DataFrame
) -> DataFrame:
    """Merge all sources into one offer per variant. Other sources take precedence over republish requests."""
    standard_offers = offers.build_offers(screened).join(
        rejected_offers.selectExpr(*OFFER_KEY, "true AS refused"), OFFER_KEY, "left"
    )
    standard_offers = standard_offers.where("on_page OR refused").drop(
        "refused", "variants", "body_html"
    )
    variant_index = expr("int(array_position(variants.id, variant_id)) - 1")
    requested_offers = (
        offers.build_requested_offers(resolved_requests)
        .withColumn("variant_no", variant_index)
        .dropDuplicates(["variant_id"])
    )
    return standard_offers.union(
        requested_offers.join(standard_offers, "variant_id", "left_anti").select(
            standard_offers.columns
        )
    )
