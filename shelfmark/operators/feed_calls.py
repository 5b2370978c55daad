"""Parse archived feed API calls: batch requests with their responses, and listing pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, from_json

from shelfmark.functions import feed
from shelfmark.schemas import MONEY_TYPE, OFFER_KEY

BATCH_ENDPOINTS = ("insert", "inventory", "delete")

# The feed's batch response ``kind`` values, and its error message for an update to a nonexistent offer.
INVENTORY_RESPONSE_KIND = "content#inventoryCustomBatchResponse"
PRODUCTS_RESPONSE_KIND = "content#productsCustomBatchResponse"
MISSING_OFFER_MESSAGE = "cannot update inventory of non-existing product"

_OFFER_VALUE_FIELDS = f"availability: string, price: struct<value: {MONEY_TYPE}>"
_REQUEST_SCHEMA = f"""entries: array<struct<batchId: int, productId: string, product: struct<offerId: string, {_OFFER_VALUE_FIELDS}>,
    inventory: struct<{_OFFER_VALUE_FIELDS}>>>"""
_RESPONSE_SCHEMA = "kind: string, entries: array<struct<batchId: bigint, errors: struct<message: string>>>"
_RESOURCE_SCHEMAS = {
    "offer_list": """struct<id: string, title: string, brand: string, gtin: string, link: string,
        price: struct<value: string>>""",
    "offer_status": "string",
    "account_status": """struct<accountId: string, dataQualityIssues: array<struct<id: string, severity: string,
        numItems: bigint, exampleItems: array<struct<itemId: string, title: string>>>>>""",
}
_STATUS_SCHEMA = "productId string, title string, approvalStatus string, dataQualityIssues array<struct<id: string>>"


def filter_calls_by_endpoint(calls: DataFrame, *endpoints: str) -> DataFrame:
    """Return the archived calls to the given endpoints, deduplicated by ``call_id``."""
    return calls.where(col("endpoint").isin(*endpoints)).dropDuplicates(["call_id"])


def parse_request_entries(request_body: Column) -> Column:
    """Parse the entries of a batch request. Returns null if the body is malformed."""
    return feed.parse_json_strict(request_body, _REQUEST_SCHEMA).entries


def match_responses(calls: DataFrame) -> DataFrame:
    """Return one row per batch request entry, with the values it sent and its ``outcome``.

    The outcome is 'failed_batch', 'unanswered', 'ok', 'missing' or 'error'. A request and its response
    are stored in the same row, so entries are matched by array lookup instead of a join.
    """
    response = feed.parse_json_strict(col("response_body"), _RESPONSE_SCHEMA)
    expected_kind = f"if(endpoint = 'inventory', '{INVENTORY_RESPONSE_KIND}', '{PRODUCTS_RESPONSE_KIND}')"
    parsed = filter_calls_by_endpoint(calls, *BATCH_ENDPOINTS).withColumn(
        "response", response
    )
    parsed = parsed.selectExpr(
        "*",
        f"response.kind <=> {expected_kind} AS sound",
        "response.entries.batchId AS answered_ids",
        "response.entries.errors AS answered_errors",
    )
    entries = (
        parsed.withColumn("entry", explode(parse_request_entries(col("request_body"))))
        .withColumn(
            "answer_no",
            expr(
                "CAST(coalesce(array_position(answered_ids, entry.batchId), 0) AS int)"
            ),
        )
        .withColumn(
            "errors", expr("if(sound, get(answered_errors, answer_no - 1), NULL)")
        )
        .withColumn("inserted_id", feed.feed_id(col("entry.product.offerId")))
    )
    return entries.selectExpr(
        "call_id",
        "entry.batchId AS batch_id",
        "store",
        "endpoint",
        "called_at",
        "if(endpoint = 'insert', inserted_id, entry.productId) AS feed_id",
        f"""CASE WHEN NOT sound THEN 'failed_batch'
                 WHEN answer_no = 0 THEN 'unanswered'
                 WHEN errors IS NULL THEN 'ok'
                 WHEN endpoint = 'inventory' AND errors.message = '{MISSING_OFFER_MESSAGE}' THEN 'missing'
                 ELSE 'error' END AS outcome""",
        "errors.message",
        "if(endpoint = 'insert', entry.product.price, entry.inventory.price).value AS price",
        "if(endpoint = 'insert', entry.product.availability, entry.inventory.availability) AS availability",
    )


def find_missing_offers(entries: DataFrame) -> DataFrame:
    """Return the offers whose updates were rejected because they do not exist in the feed."""
    rejections = entries.where("outcome = 'missing'").groupBy(*OFFER_KEY)
    return rejections.agg(
        expr("count(*) AS refusals"), expr("max(called_at) AS last_refused_at")
    )


def parse_pages(calls: DataFrame, endpoint: str) -> DataFrame:
    """Return the calls to a listing endpoint with their parsed ``resources``, which is null if missing or malformed."""
    page = feed.parse_json_strict(
        col("response_body"), f"resources: array<{_RESOURCE_SCHEMAS[endpoint]}>"
    )
    return filter_calls_by_endpoint(calls, endpoint).withColumn(
        "resources", page.resources
    )


def filter_unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages whose response is missing, is not valid JSON or has no ``resources`` array."""
    return pages.where("resources IS NULL").drop("resources")


def extract_offers(pages: DataFrame) -> DataFrame:
    """Flatten 'offer_list' pages to one row per offer."""
    items = _explode_resources(pages).withColumn(
        "offer_id", feed.extract_offer_id(col("item.id"))
    )
    return items.selectExpr(
        "store",
        "call_id",
        "position + 1 AS item_no",
        "item.id AS feed_id",
        "offer_id",
        *(f"item.{field}" for field in ("title", "brand", "gtin", "link")),
        f"try_cast(item.price.value AS {MONEY_TYPE}) AS price",
    )


def get_latest_statuses(pages: DataFrame) -> DataFrame:
    """Return each offer's latest status and number of occurrences on 'offer_status' pages."""
    statuses = _explode_resources(pages).withColumn(
        "feed_id", from_json("item", "productId string").productId
    )
    latest = (
        statuses.where("feed_id IS NOT NULL")
        .groupBy(*OFFER_KEY)
        .agg(
            expr("count(*) AS sightings"),
            expr("max(struct(called_at, call_id, position, item)) AS latest"),
        )
    )
    return latest.withColumn(
        "status", from_json("latest.item", _STATUS_SCHEMA)
    ).selectExpr(
        *OFFER_KEY,
        "sightings",
        "latest.called_at AS seen_at",
        "status.title",
        "status.approvalStatus AS approval_status",
        "coalesce(array_size(status.dataQualityIssues), 0) AS issue_count",
        "latest.item AS status_json",
    )


def flatten_accounts(pages: DataFrame) -> DataFrame:
    """Flatten 'account_status' pages to one row per account, issue and example. Empty arrays yield position 0."""
    issues = _explode_resources(pages).selectExpr(
        "*", "posexplode_outer(item.dataQualityIssues) AS (issue_at, issue)"
    )
    examples = issues.selectExpr(
        "*", "posexplode_outer(issue.exampleItems) AS (example_at, example)"
    )
    return examples.selectExpr(
        "store",
        "call_id",
        "position + 1 AS account_no",
        "coalesce(issue_at + 1, 0) AS issue_no",
        "coalesce(example_at + 1, 0) AS example_no",
        "item.accountId AS account_id",
        "coalesce(array_size(item.dataQualityIssues), 0) AS issue_count",
        "issue.id AS issue_id",
        "issue.severity",
        "issue.numItems AS num_items",
        "coalesce(array_size(issue.exampleItems), 0) AS example_count",
        "example.itemId AS item_id",
        "example.title AS item_title",
    )


def _explode_resources(pages: DataFrame) -> DataFrame:
    # Use posexplode_outer so that Spark does not re-parse every page just to filter out empty arrays.
    items = pages.selectExpr(
        "store",
        "call_id",
        "called_at",
        "posexplode_outer(resources) AS (position, item)",
    )
    return items.where("position IS NOT NULL")
