"""Full maintenance cycle on the shared catalog: publish, reprice, edit and republish."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.stores import filter_stores_and_day, collect_store_codes
from shelfmark.plans.maintenance import (
    delete_products,
    placeholder_images,
    update_variants,
)
from shelfmark.plans.publishing import (
    migrated_products,
    publish_catalog,
    read_published_offers,
)
from shelfmark.plans.repricing import apply_repricing
from shelfmark.plans.snapshots import load_shared_catalog
from shelfmark.schemas import PRODUCT_KEY, VARIANT_KEY
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.workspace import scratch_scope


def maintain_shared_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[str] | None = None,
    cycle: str = "cycle",
) -> DataFrame:
    """Publish, reprice, apply the edit requests and republish, with each job reading the previous job's catalog.

    Returns one row per variant in the final catalog, with whether the first publication ``migrated`` its product and
    its offer from each publication, if any.

    Each job writes the same tables as when run standalone. The subfolder ``cycle`` contains both publications and
    tracks which jobs have completed for which stores. A restart skips those, so use a new name for each cycle.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, cycle)
    first, last = (
        Outputs(spark, outputs.shared_root, f"{cycle}/{stage}_publication")
        for stage in ("first", "last")
    )
    jobs = {
        "first_publication": partial(publish_catalog, publication=first.job),
        "apply_repricing": apply_repricing,
        "update_variants": update_variants,
        "placeholder_images": placeholder_images,
        "delete_products": delete_products,
        "last_publication": partial(publish_catalog, publication=last.job),
    }
    target_stores = _find_stores_with_work(inputs, outputs, stores)
    finished_jobs = outputs.state("finished_jobs")
    for name, job in jobs.items():
        if pending_stores := sorted(
            set(target_stores) - set(finished_jobs.get(name, []))
        ):
            with scratch_scope():
                job(spark, data_dir, outputs.shared_root, stores=pending_stores)
            finished_jobs[name] = finished_jobs.get(name, []) + pending_stores
            outputs.seal("finished_jobs", finished_jobs)
    return _join_variants_and_offers(
        load_shared_catalog(inputs, outputs).read(stores), first, last
    )


def _find_stores_with_work(
    inputs: Inputs, outputs: Outputs, stores: Sequence[str] | None
) -> list[str]:
    tables = [
        *map(inputs.table, ("store_profiles", "pending_updates", "edit_requests"))
    ]
    store_codes = (
        table.select("store")
        for table in (*tables, load_shared_catalog(inputs, outputs).read(stores))
    )
    return collect_store_codes(
        filter_stores_and_day(reduce(DataFrame.union, store_codes), stores)
    )


def _join_variants_and_offers(
    catalog: DataFrame, first: Outputs, last: Outputs
) -> DataFrame:
    variants = catalog.selectExpr(
        "*", "id AS product_id", "explode(variants) AS variant"
    )
    first_offers = read_published_offers(first).selectExpr(
        *VARIANT_KEY, "price AS first_price", "link AS first_link"
    )
    last_offers = read_published_offers(last).selectExpr(
        *VARIANT_KEY, "price AS last_price", "link AS last_link", "page"
    )
    joined = (
        variants.selectExpr("*", "variant.id AS variant_id")
        .join(
            migrated_products(first).selectExpr("*", "true AS migrated"),
            PRODUCT_KEY,
            "left",
        )
        .join(first_offers, VARIANT_KEY, "left")
        .join(last_offers, VARIANT_KEY, "left")
    )
    return joined.selectExpr(
        *VARIANT_KEY,
        "migrated IS NOT NULL AS migrated",
        "handle",
        "title",
        "variant.sku",
        "variant.price",
        "variant.inventory_quantity AS quantity",
        "images.src AS images",
        *(
            f"{stage}_{field}"
            for stage in ("first", "last")
            for field in ("price", "link")
        ),
        "page AS last_page",
    )
