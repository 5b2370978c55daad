"""Jobs that parse feed responses, and jobs that audit and maintain the published offers."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.functions.feed import REQUEST_BATCH_SIZE
from shelfmark.operators import feed_calls, feed_state
from shelfmark.operators.catalog_edits import filter_by_kind
from shelfmark.operators.documents import RenderedTaxes, build_published_document
from shelfmark.operators.numbering import number_rows
from shelfmark.operators.offers import build_offers
from shelfmark.operators.requests import build_insert_requests
from shelfmark.operators.stores import with_settings
from shelfmark.plans.delivery import requests_to_calls, enqueue_calls
from shelfmark.plans.offers import load_screened_catalog
from shelfmark.schemas import OFFER_KEY
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.workspace import run_concurrently, materialize

# Job results never depend on the system clock. Pass the actual time; this default only keeps trial runs reproducible.
SAMPLE_RUN_TIME = datetime(2024, 3, 2, 6, 30, tzinfo=UTC)


def read_feed_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the published offers from the feed's listing pages. Writes ``unreadable_pages``."""
    return feed_calls.extract_offers(_pages(spark, data_dir, out_dir, "offer_list"))


def read_offer_statuses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each offer's latest status from the feed's status pages. Writes ``unreadable_pages``."""
    return feed_calls.get_latest_statuses(
        _pages(spark, data_dir, out_dir, "offer_status")
    )


def account_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the feed's account reports into accounts, their data quality issues and example items."""
    calls = Inputs(spark, data_dir).table("feed_calls")
    return feed_calls.flatten_accounts(feed_calls.parse_pages(calls, "account_status"))


def match_batch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each batch request entry to the feed's response and classify its outcome."""
    return feed_calls.match_responses(Inputs(spark, data_dir).table("feed_calls")).drop(
        "price", "availability"
    )


def audit_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag published offers that have a GTIN or are missing a brand."""
    return feed_state.audit_offers(Inputs(spark, data_dir).table("feed_offers"))


def detect_link_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and correct published links that point to a different variant than their 'relink' request specifies."""
    inputs = Inputs(spark, data_dir)
    return feed_state.find_drifted_links(
        inputs.table("feed_offers"),
        filter_by_kind(inputs.table("edit_requests"), "relink"),
    )


def extend_expiration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = SAMPLE_RUN_TIME,
) -> DataFrame:
    """Set the offers in 'extend' requests to expire 60 days after ``now``.

    Writes the updated ``feed_offers``. Requests that match no offer go to ``rejected_requests``.
    """
    inputs = Inputs(spark, data_dir)
    offers = inputs.table("feed_offers")
    requests = filter_by_kind(inputs.table("edit_requests"), "extend")
    extended_offers = feed_state.extend_lifetimes(offers, requests, now)
    _write_edit_results(Outputs(spark, out_dir), offers, extended_offers, requests)
    return extended_offers.selectExpr(
        *OFFER_KEY, "old_expiration_date", "expiration_date", "was_extended"
    )


def patch_feed_images(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the main image of the offers in 'set_image' requests.

    Writes the updated ``feed_offers``. Requests that match no offer go to ``rejected_requests``.
    """
    inputs = Inputs(spark, data_dir)
    offers = inputs.table("feed_offers")
    requests = filter_by_kind(inputs.table("edit_requests"), "set_image")
    patched_offers = feed_state.patch_images(offers, requests)
    _write_edit_results(Outputs(spark, out_dir), offers, patched_offers, requests)
    return patched_offers.selectExpr(
        *OFFER_KEY, "image_link", "additional_image_links", "patched"
    )


def resubmit_edited_offers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = SAMPLE_RUN_TIME,
) -> DataFrame:
    """Resubmit each offer modified by an 'extend' or 'set_image' request as a full insert, and return the entries.

    Enqueues the requests in ``outbox`` for ``delivery.send_outbox`` and writes ``feed_offers`` with both edits applied.
    Requests with an unknown 'offer' or 'store' go to ``rejected_requests``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    offers = inputs.table("feed_offers")
    taxes = RenderedTaxes.of(inputs.table("tax_rates"))
    extend_requests, image_requests = (
        filter_by_kind(inputs.table("edit_requests"), kind)
        for kind in ("extend", "set_image")
    )
    edited_offers = feed_state.patch_images(
        feed_state.extend_lifetimes(offers, extend_requests, now), image_requests
    )
    offers_to_send = with_settings(
        edited_offers.where("was_extended OR patched"), inputs.profiles, "merchant_id"
    )
    detail_columns = [
        "merchant_id",
        "was_extended",
        "expiration_date",
        "patched",
        "image_link",
        "document",
    ]
    offers_to_send = offers_to_send.withColumn(
        "document", build_published_document()
    ).select(*OFFER_KEY, *detail_columns)
    entries = number_rows(
        materialize(offers_to_send), ["store"], ["feed_id"], "n"
    ).selectExpr(
        *OFFER_KEY,
        f"(n - 1) div {REQUEST_BATCH_SIZE} AS request_no",
        f"int((n - 1) % {REQUEST_BATCH_SIZE}) AS batch_id",
        *detail_columns,
    )
    rejected_requests = feed_state.find_unsendable_requests(
        extend_requests.union(image_requests), offers, inputs.profiles
    )
    run_concurrently(
        spark,
        lambda: enqueue_calls(
            requests_to_calls(build_insert_requests(entries, taxes), "insert"), outputs
        ),
        lambda: outputs.write("feed_offers", edited_offers.selectExpr(*offers.columns)),
        lambda: outputs.write("rejected_requests", rejected_requests),
    )
    return entries.withColumn("document", taxes.added_to(col("document")))


def reconcile_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the inserts, updates and deletes that reconcile the feed with the catalog. Writes ``feed_corrections``."""
    inputs = Inputs(spark, data_dir)
    actions = feed_state.reconcile_offers(
        build_offers(load_screened_catalog(inputs)), inputs.table("feed_offers")
    )
    return Outputs(spark, out_dir).write("feed_corrections", actions)


def replay_feed_calls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the entries that the feed accepted into its snapshot. Writes the updated ``feed_state``."""
    inputs = Inputs(spark, data_dir)
    state = feed_state.replay_entries(
        inputs.table("feed_offers"),
        feed_calls.match_responses(inputs.table("feed_calls")),
    )
    return Outputs(spark, out_dir).write("feed_state", state)


def _pages(
    spark: SparkSession, data_dir: str, out_dir: str | None, endpoint: str
) -> DataFrame:
    pages = feed_calls.parse_pages(
        Inputs(spark, data_dir).table("feed_calls"), endpoint
    )
    Outputs(spark, out_dir).write(
        "unreadable_pages", feed_calls.filter_unreadable_pages(pages)
    )
    return pages


def _write_edit_results(
    outputs: Outputs, offers: DataFrame, edited_offers: DataFrame, requests: DataFrame
) -> None:
    run_concurrently(
        outputs.spark,
        lambda: outputs.write("feed_offers", edited_offers.selectExpr(*offers.columns)),
        lambda: outputs.write(
            "rejected_requests", feed_state.find_unmatched_requests(requests, offers)
        ),
    )
