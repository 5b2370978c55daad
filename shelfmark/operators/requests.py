"""Batch offers and feed actions into requests. Request keys and bodies are deterministic across runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, row_number, transform, when

from shelfmark.functions import feed
from shelfmark.functions.money import sum_money
from shelfmark.operators.documents import RenderedTaxes, with_documents
from shelfmark.operators.numbering import with_dense_index
from shelfmark.operators.paging import STORE_PAGE_KEY, repartition_pages
from shelfmark.operators.stores import with_settings
from shelfmark.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE, STORE_TIER_KEY

INSERT_REQUEST_SCHEMA = f"""store string, page int, request_no int, entry_count int, first_feed_id string,
    last_feed_id string, price_total {MONEY_TOTAL_TYPE}, body string,
    offers array<struct<batch_id: int, feed_id: string, merchant_id: bigint, product_id: bigint,
        variant_id: bigint, price: {MONEY_TYPE}, availability: string, item_condition: string, link: string,
        image_link: string, shipping_label: string>>"""

# Limits task memory: sorting, numbering and grouping hold several copies of a task's offers.
PACKED_PAGES_PER_TASK = 64

_OFFER_SUMMARY_COLUMNS = """feed_id merchant_id product_id variant_id price availability item_condition link image_link
    shipping_label""".split()


def batch_actions(
    actions: DataFrame,
    profiles: DataFrame,
    size: int = feed.REQUEST_BATCH_SIZE,
    within: Sequence[str] = (),
) -> DataFrame:
    """Batch actions into requests of at most ``size`` per store, tier and action type, in work order.

    All actions in a request also share the same values in the ``within`` columns.
    """
    group_key = [*STORE_TIER_KEY, *within, "action"]
    numbered = with_dense_index(actions, group_key, "work_no", "n")
    requests = numbered.groupBy(*group_key, expr(f"n div {size} AS request_no")).agg(
        expr(
            "sort_array(collect_list(struct(n, feed_id, price, availability))) AS entries"
        ),
        count_if(col("availability") == feed.IN_STOCK).cast("int").alias("in_stock"),
        sum_money(col("price")).alias("price_total"),
    )

    def build_entry(action: Column, batch_id: Column) -> Column:
        entry_ids = batch_id, col("merchant_id"), action.feed_id
        return when(
            expr("action = 'delete'"), feed.build_delete_entry(*entry_ids)
        ).otherwise(
            feed.build_inventory_entry(*entry_ids, action.price, action.availability)
        )

    requests = with_settings(requests, profiles, "merchant_id")
    return requests.withColumn(
        "body", feed.request_body(transform("entries", build_entry))
    ).selectExpr(
        *group_key,
        "request_no",
        "size(entries) AS entry_count",
        "entries.feed_id AS feed_ids",
        "in_stock",
        "price_total",
        "body",
    )


def batch_offer_pages(
    offers: DataFrame,
    taxes: RenderedTaxes,
    page_count: int,
    size: int = feed.REQUEST_BATCH_SIZE,
) -> DataFrame:
    """Apply ``batch_entries`` to built offers that have a ``page`` column."""
    return batch_entries(select_offer_entries(offers, "page"), taxes, page_count, size)


def select_offer_entries(offers: DataFrame, *extra_columns: str) -> DataFrame:
    """Project built offers to the flat columns needed for insert requests, plus ``extra_columns``."""
    return with_documents(offers).selectExpr(
        "store", *extra_columns, "variant_no", *_OFFER_SUMMARY_COLUMNS, "document"
    )


def batch_entries(
    entries: DataFrame,
    taxes: RenderedTaxes,
    page_count: int,
    size: int = feed.REQUEST_BATCH_SIZE,
) -> DataFrame:
    """Batch each ``page`` from ``select_offer_entries`` into insert requests of at most ``size``, in catalog order.

    Each request lists its ``offers`` alongside its ``body``, so that what was sent can be queried without
    parsing JSON. ``page_count`` is an estimate and only determines the number of partitions.
    """
    entries = repartition_pages(
        entries, STORE_PAGE_KEY, page_count, PACKED_PAGES_PER_TASK
    )
    row_index = (
        row_number().over(
            Window.partitionBy(*STORE_PAGE_KEY).orderBy("product_id", "variant_no")
        )
        - 1
    )
    numbered = entries.withColumn("place", row_index).selectExpr(
        *STORE_PAGE_KEY,
        f"CAST(place div {size} AS int) AS request_no",
        f"struct(place % {size} AS batch_id, {', '.join(_OFFER_SUMMARY_COLUMNS)}) AS offer",
        "document",
    )
    requests = numbered.groupBy(*STORE_PAGE_KEY, "request_no").agg(
        expr("sort_array(collect_list(struct(offer, document))) AS entries"),
        sum_money(col("offer.price")).alias("price_total"),
    )

    def build_entry(entry: Column) -> Column:
        return feed.build_insert_entry(
            entry.offer.batch_id,
            entry.offer.merchant_id,
            taxes.added_to(entry.document),
        )

    return requests.withColumn(
        "body", feed.request_body(transform("entries", build_entry))
    ).selectExpr(
        *STORE_PAGE_KEY,
        "request_no",
        "size(entries) AS entry_count",
        "element_at(entries, 1).offer.feed_id AS first_feed_id",
        "element_at(entries, -1).offer.feed_id AS last_feed_id",
        "price_total",
        "body",
        "entries.offer AS offers",
    )


def build_insert_requests(
    entries: DataFrame, taxes: RenderedTaxes, within: Sequence[str] = ()
) -> DataFrame:
    """Build insert requests from entries with ``store``, ``request_no``, ``batch_id``, ``merchant_id`` and ``document``.

    Request numbers are scoped to each combination of values in the ``within`` columns.
    """
    requests = entries.groupBy("store", *within, "request_no").agg(
        expr("int(count(*)) AS entry_count"),
        expr(
            "sort_array(collect_list(struct(batch_id, merchant_id, document))) AS entries"
        ),
    )

    def build_entry(entry: Column) -> Column:
        return feed.build_insert_entry(
            entry.batch_id, entry.merchant_id, taxes.added_to(entry.document)
        )

    return requests.withColumn(
        "body", feed.request_body(transform("entries", build_entry))
    ).drop("entries")


def explode_request_offers(requests: DataFrame) -> DataFrame:
    """Explode insert requests to one row per offer, with its page, request number and batch id."""
    offers = requests.selectExpr(*STORE_PAGE_KEY, "request_no", "inline(offers)")
    return offers.selectExpr(
        "store",
        "feed_id",
        "page",
        "request_no",
        "batch_id",
        *_OFFER_SUMMARY_COLUMNS[1:],
    )
