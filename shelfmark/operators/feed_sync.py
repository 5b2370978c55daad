"""Diff two sets of offers and build the minimal feed entries needed to sync them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from shelfmark.functions import feed
from shelfmark.operators.documents import (
    RenderedTaxes,
    to_published_offer,
    with_documents,
)
from shelfmark.operators.numbering import number_rows
from shelfmark.operators.stores import with_settings
from shelfmark.schemas import OFFER_KEY

_QUEUE_KEY = ["store", "action"]

# An update requires a price, so an offer without one must be reinserted.
_ACTION_EXPR = """CASE WHEN new IS NULL THEN 'delete'
                  WHEN old <=> new THEN NULL
                  WHEN old.listing = new.listing AND new.price IS NOT NULL THEN 'update'
                  ELSE 'insert' END"""


def compare_offers(
    before: DataFrame, after: DataFrame, batch_size: int = feed.REQUEST_BATCH_SIZE
) -> DataFrame:
    """Return one entry per built offer that differs, with its ``action``, ``request_no`` and ``batch_id``.

    A removed offer gets a 'delete', and one that differs only in price or availability gets an 'update'. Any other
    gets an 'insert', the only action that includes a ``document``. Entries are grouped into requests of ``batch_size``
    per store and action.
    """
    old = _get_offer_states(before, "old").drop("document")
    new = _get_offer_states(after, "new")
    compared = old.join(new, OFFER_KEY, "full").withColumn("action", expr(_ACTION_EXPR))
    entries = compared.where("action IS NOT NULL").selectExpr(
        *OFFER_KEY,
        "action",
        *(
            f"coalesce(new.{key}, old.{key}) AS {key}"
            for key in ("product_id", "variant_id")
        ),
        "old.price AS old_price",
        "new.price",
        "new.availability",
        "if(action = 'insert', document, NULL) AS document",
    )
    numbered = number_rows(entries, _QUEUE_KEY, ["product_id", "variant_id"], "number")
    batch_exprs = (
        f"int((number - 1) div {batch_size}) AS request_no",
        f"int((number - 1) % {batch_size}) AS batch_id",
    )
    return numbered.selectExpr(*entries.columns, *batch_exprs)


def build_sync_requests(
    entries: DataFrame, profiles: DataFrame, taxes: RenderedTaxes
) -> DataFrame:
    """Build batch requests from the output of ``compare_offers``, each with its ``entry_count`` and ``body``."""
    requests = entries.groupBy(*_QUEUE_KEY, "request_no").agg(
        expr(
            "sort_array(collect_list(struct(batch_id, feed_id, price, availability, document))) AS entries"
        )
    )

    def render_entry(entry: Column) -> Column:
        common_args = entry.batch_id, col("merchant_id")
        return (
            when(
                expr("action = 'insert'"),
                feed.build_insert_entry(*common_args, taxes.added_to(entry.document)),
            )
            .when(
                expr("action = 'delete'"),
                feed.build_delete_entry(*common_args, entry.feed_id),
            )
            .otherwise(
                feed.build_inventory_entry(
                    *common_args, entry.feed_id, entry.price, entry.availability
                )
            )
        )

    body = feed.request_body(transform("entries", render_entry)).alias("body")
    with_counts = with_settings(requests, profiles, "merchant_id").withColumn(
        "entry_count", size("entries")
    )
    return with_counts.select(*_QUEUE_KEY, "request_no", "entry_count", body)


def _get_offer_states(offers: DataFrame, alias: str) -> DataFrame:
    listing_hash = xxhash64(
        to_json(to_published_offer().dropFields("price", "availability"))
    ).alias("listing")
    state = struct("product_id", "variant_id", "price", "availability", listing_hash)
    return with_documents(offers).select(*OFFER_KEY, state.alias(alias), "document")
