"""Incrementally sync the feed with the shared catalog.

A full publication resends every offer and never deletes any. A sync tracks the last synced snapshot of each store and
reads only the ranges rewritten since then. Its tables are stored in the ``feed_sync`` subdirectory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfmark.operators import offers
from shelfmark.operators.catalog_diffs import find_changed_keys, filter_products_by_keys
from shelfmark.operators.documents import RenderedTaxes
from shelfmark.operators.feed_sync import compare_offers, build_sync_requests
from shelfmark.operators.stores import filter_stores_and_day, collect_store_codes
from shelfmark.plans.maintenance import (
    delete_products,
    placeholder_images,
    update_variants,
)
from shelfmark.plans.snapshots import save_products, load_shared_catalog
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.workspace import run_concurrently, materialize, scratch_scope

_JOB_NAME = "feed_sync"
_REQUEST_SCHEMA = "store string, action string, request_no int, entry_count int, body string, batch int"


def edit_and_sync_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[str] | None = None,
) -> DataFrame:
    """Apply the edit requests and sync only the affected offers to the feed.

    For a store that has never been synced, the feed is assumed to match the catalog before the edits. Returns the
    result of ``sync_feed``. Restarting is safe: the edits are idempotent and their entries stay pending until written.
    """
    output_root = Outputs(spark, out_dir).root
    mark_synced(spark, data_dir, output_root, stores=stores)
    for job in (update_variants, placeholder_images, delete_products):
        with scratch_scope():
            job(spark, data_dir, output_root, stores=stores)
    return sync_feed(spark, data_dir, output_root, stores=stores)


def mark_synced(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    stores: Sequence[str] | None = None,
) -> None:
    """Mark stores that have never been synced as up to date with the current catalog, as after a full publication."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, _JOB_NAME)
    catalog = load_shared_catalog(inputs, outputs)
    sync_state = _read_sync_state(outputs)
    catalog.store_origin()
    synced_versions = (
        dict.fromkeys(
            collect_store_codes(filter_stores_and_day(inputs.profiles, stores)),
            catalog.version,
        )
        | sync_state["shown"]
    )
    if synced_versions != sync_state["shown"]:
        outputs.seal("requests", sync_state | {"shown": synced_versions})


def sync_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    stores: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``requests`` for all changes since the last sync of each store with a profile, and return the entries.

    A store that has never been synced gets a full load, and changes reverted between syncs produce no requests. Changed
    products are migrated as in a full publication. Only the catalog is compared, so republish after changing a profile
    or the tax rates. The requests and the sync state are committed atomically.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, _JOB_NAME)
    catalog = load_shared_catalog(inputs, outputs)
    sync_state = _read_sync_state(outputs)
    catalog.store_origin()
    profiles = filter_stores_and_day(inputs.profiles, stores)
    target_versions = dict.fromkeys(collect_store_codes(profiles), catalog.version)
    before, after = catalog.differences(
        {store: sync_state["shown"].get(store, 0) for store in target_versions}
    )
    changed_keys = find_changed_keys(before, after)

    def screen_changed_products(products: DataFrame) -> DataFrame:
        changed_products = materialize(filter_products_by_keys(changed_keys, products))
        return offers.screen_products(
            changed_products, inputs.table("product_metafields"), profiles
        )

    old_products, new_products, taxes = run_concurrently(
        spark,
        lambda: screen_changed_products(before),
        lambda: screen_changed_products(after),
        lambda: RenderedTaxes.of(inputs.table("tax_rates")),
    )
    entries = compare_offers(
        offers.build_offers(old_products), offers.build_offers(new_products)
    )
    batch = outputs.claim_version("requests")
    requests = build_sync_requests(entries, profiles, taxes).withColumn(
        "batch", lit(batch)
    )
    save_products(
        catalog,
        new_products.where("migrated"),
        lambda: outputs.write("requests", requests, version=batch),
    )
    outputs.seal(
        "requests",
        {
            "shown": sync_state["shown"] | target_versions,
            "batches": [*sync_state["batches"], batch],
        },
        batch,
    )
    return entries.drop("document")


def read_synced_requests(
    spark: SparkSession, out_dir: str, after_batch: int = 0
) -> DataFrame:
    """Read the requests of completed syncs, ready for ``requests_to_calls``. ``batch`` increases with each sync."""
    outputs = Outputs(spark, out_dir, _JOB_NAME)
    version_dirs = [
        f"version={batch}"
        for batch in _read_sync_state(outputs)["batches"]
        if batch > after_batch
    ]
    return outputs.parts("requests", version_dirs, _REQUEST_SCHEMA)


def _read_sync_state(outputs: Outputs) -> dict:
    return outputs.state("requests") or {"shown": {}, "batches": []}
