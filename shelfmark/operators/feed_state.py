"""Audit and edit published offers, and reconcile them with the catalog."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, substring_index

from shelfmark.functions import feed
from shelfmark.functions.text import is_filled
from shelfmark.operators.joins import skew_join, anti_join
from shelfmark.operators.stores import with_settings
from shelfmark.schemas import OFFER_KEY

OFFER_LIFETIME = timedelta(days=60)

_ENTRY_ORDER = "called_at, call_id, batch_id"


def deduplicate_offers(offers: DataFrame) -> DataFrame:
    """Deduplicate a feed snapshot by offer key."""
    return offers.dropDuplicates(["feed_id", "store"])


def audit_offers(offers: DataFrame) -> DataFrame:
    """Return the offers that expose a GTIN identifying the book or lack the brand that the feed requires."""
    flagged = offers.select(
        *OFFER_KEY,
        feed.extract_offer_id(col("feed_id")).alias("offer_id"),
        is_filled(col("gtin")).alias("has_gtin"),
        (~is_filled(col("brand"))).alias("lacks_brand"),
        "brand",
        "gtin",
        "mpn",
        "link",
    )
    return flagged.where("has_gtin OR lacks_brand").distinct()


def find_unmatched_requests(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the distinct requests that do not match a published offer."""
    return anti_join(requests, offers, OFFER_KEY).distinct()


def find_unsendable_requests(
    requests: DataFrame, offers: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the distinct requests for an unknown store or offer, with ``reject_reason`` set to 'store' or 'offer'."""
    unknown_store = with_settings(requests, profiles, how="left_anti").distinct()
    unknown_offer = find_unmatched_requests(
        with_settings(requests, profiles, how="left_semi"), offers
    )
    return unknown_store.selectExpr("*", "'store' AS reject_reason").union(
        unknown_offer.selectExpr("*", "'offer'")
    )


def find_drifted_links(offers: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the offers whose link does not point to the most recently requested variant, with the corrected link."""
    requested_variants = _get_latest_request_value(requests, "variant_id", "variant_id")
    links = (
        offers.where("link IS NOT NULL")
        .select(*OFFER_KEY, "link")
        .distinct()
        .join(requested_variants, OFFER_KEY)
    )
    product_link = substring_index("link", feed.VARIANT_PARAMETER, 1)
    return links.select(
        *OFFER_KEY,
        "variant_id",
        substring_index("link", feed.VARIANT_PARAMETER, -1).alias("linked_variant"),
        expr("link AS old_link"),
        feed.build_variant_url(product_link, col("variant_id")).alias("new_link"),
    ).where("linked_variant != CAST(variant_id AS string)")


def extend_lifetimes(
    offers: DataFrame, requests: DataFrame, now: datetime
) -> DataFrame:
    """Return a new snapshot in which the requested offers expire ``OFFER_LIFETIME`` after ``now`` (UTC if naive).

    Adds the ``old_expiration_date`` and ``was_extended`` columns.
    """
    expiry = (now.astimezone(UTC) if now.tzinfo else now) + OFFER_LIFETIME
    extensions = requests.selectExpr(
        *OFFER_KEY, f"'{expiry:%Y-%m-%dT%H:%M:%SZ}' AS expiry"
    ).distinct()
    updates = {
        "old_expiration_date": col("expiration_date"),
        "expiration_date": coalesce("expiry", "expiration_date"),
        "was_extended": expr("expiry IS NOT NULL"),
    }
    return (
        deduplicate_offers(offers)
        .join(extensions, ["feed_id", "store"], "left")
        .withColumns(updates)
        .drop("expiry")
    )


def patch_images(offers: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a new snapshot in which each offer uses the first image of its latest image request. Adds ``patched``."""
    new_images = _get_latest_request_value(requests, "get(images, 0)", "new_image")
    updates = {
        "image_link": coalesce("new_image", "image_link"),
        "patched": expr("new_image IS NOT NULL"),
    }
    return (
        deduplicate_offers(offers)
        .join(new_images, ["feed_id", "store"], "left")
        .withColumns(updates)
        .drop("new_image")
    )


def reconcile_offers(desired: DataFrame, published: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes needed to make the published offers match the desired ones."""
    desired = desired.selectExpr(
        *OFFER_KEY, "price", "availability", "link", "true AS wanted"
    )
    current = published.selectExpr(
        *OFFER_KEY,
        "price.amount AS old_price",
        "availability AS old_availability",
        "link AS old_link",
        "true AS held",
    ).distinct()
    compared = desired.join(current, ["feed_id", "store"], "full").selectExpr(
        *OFFER_KEY,
        "CASE WHEN held IS NULL THEN 'insert' WHEN wanted IS NULL THEN 'delete' ELSE 'update' END AS action",
        "price",
        "availability",
        "link",
        "old_price",
        "if(wanted AND held, NOT price <=> old_price, NULL) AS price_differs",
        "if(wanted AND held, NOT availability <=> old_availability, NULL) AS stock_differs",
        "if(wanted AND held, NOT link <=> old_link, NULL) AS link_differs",
    )
    return compared.where(
        "action != 'update' OR price_differs OR stock_differs OR link_differs"
    )


def replay_entries(offers: DataFrame, entries: DataFrame) -> DataFrame:
    """Replay the successful entries in order and return the price and availability of each remaining offer.

    Only two entries matter per offer: the last insert or delete, and the last one that set values. The
    snapshot is treated as an insert that precedes all calls, so the replay is a single aggregation.
    """
    snapshot_events = offers.selectExpr(
        *OFFER_KEY, "'insert' AS endpoint", "price.amount AS price", "availability"
    )
    events = entries.where("outcome = 'ok'").unionByName(
        snapshot_events, allowMissingColumns=True
    )
    final_states = events.groupBy("feed_id", "store").agg(
        expr(
            f"max(if(endpoint = 'inventory', NULL, struct({_ENTRY_ORDER}, endpoint))).endpoint AS fate"
        ),
        expr(f"max(struct({_ENTRY_ORDER}, price, availability)) AS latest"),
    )
    return final_states.where("fate = 'insert'").selectExpr(
        *OFFER_KEY,
        "latest.price",
        "latest.availability",
        "latest.call_id AS last_call_id",
    )


def get_entries_since_last_success(entries: DataFrame) -> DataFrame:
    """Return each offer's distinct entries from its last 'ok' entry onward, or all of them if none is 'ok'.

    Older entries are safe to drop because no later data can make them relevant again.
    """
    last_success = expr(
        f"max(if(outcome = 'ok', struct({_ENTRY_ORDER}), NULL)) AS success"
    )
    last_successes = (
        entries.where("outcome = 'ok'").groupBy(*OFFER_KEY).agg(last_success)
    )
    joined = skew_join(entries, last_successes, OFFER_KEY, "left", nulls_match=True)
    return (
        joined.where(f"success IS NULL OR struct({_ENTRY_ORDER}) >= success")
        .drop("success")
        .distinct()
    )


def find_failing_offers(recent_entries: DataFrame) -> DataFrame:
    """Return one row per offer whose latest entry failed, given the output of ``get_entries_since_last_success``."""
    agg_exprs = [
        f"max(struct({_ENTRY_ORDER}, endpoint, outcome)) AS latest",
        "count(*) AS failures",
        "min(called_at) AS failing_since",
    ]
    failing = (
        recent_entries.where("outcome != 'ok'")
        .groupBy(*OFFER_KEY)
        .agg(*map(expr, agg_exprs))
    )
    return failing.selectExpr(
        *OFFER_KEY,
        "latest.endpoint",
        "latest.outcome",
        "latest.call_id AS last_call_id",
        "failures",
        "failing_since",
    )


def _get_latest_request_value(
    requests: DataFrame, value_expr: str, alias: str
) -> DataFrame:
    """Return the latest non-null ``value_expr`` among each offer's requests."""
    non_null = requests.where(f"{value_expr} IS NOT NULL")
    return non_null.groupBy("feed_id", "store").agg(
        expr(f"max_by({value_expr}, struct(requested_at, edit_id)) AS {alias}")
    )
