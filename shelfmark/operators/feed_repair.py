"""Apply feed actions to published offers with upsert semantics: an update to a missing offer reinserts it.

Only an offer's last action in each tier takes effect, so an offer has at most one *step* per tier. Window functions
over those few rows compute every outcome without a separate pass per tier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    struct,
    when,
)

from shelfmark.functions.feed import CURRENCY, REQUEST_BATCH_SIZE
from shelfmark.operators.documents import (
    RenderedTaxes,
    to_published_offer,
    with_documents,
)
from shelfmark.operators.joins import broadcast_summary
from shelfmark.operators.numbering import with_dense_index
from shelfmark.operators.offers import build_pinned_offers
from shelfmark.operators.repricing import net_changes
from shelfmark.operators.requests import batch_actions, build_insert_requests
from shelfmark.schemas import OFFER_KEY, STORE_TIER_KEY, VARIANT_KEY

_STEP_KEY = [*OFFER_KEY, "tier"]


def get_last_actions_per_tier(actions: DataFrame, offers: DataFrame) -> DataFrame:
    """Return each offer's last action per tier. ``misses`` flags the first update to a deleted or unpublished offer."""
    action_struct = struct(
        "work_no", "product_id", "variant_id", "action", "price", "availability"
    )
    steps = (
        actions.groupBy(*_STEP_KEY)
        .agg(F.max(action_struct).alias("last"))
        .select(*_STEP_KEY, "last.*")
    )
    previous_action = lag("action").over(Window.partitionBy(*OFFER_KEY).orderBy("tier"))
    updates_missing_offer = (col("action") == "update") & coalesce(
        previous_action == "delete", isnull("held")
    )
    joined = steps.join(
        offers.selectExpr(*OFFER_KEY, "true AS held"), OFFER_KEY, "left"
    )
    return joined.withColumn("misses", updates_missing_offer).drop("held")


def rebuild_missing_offers(
    missed_steps: DataFrame,
    products: DataFrame,
    changes: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Rebuild the offer and document for each missed step, applying the variant's ``changes`` through that step's tier.

    ``products`` is the output of ``migration.migrate_products``, before the changes are applied. Products whose
    migration failed produce no offer.
    """
    states = net_changes(changes, "tier").groupBy(*VARIANT_KEY)
    states = states.agg(
        expr("collect_list(struct(tier, new_price, new_quantity)) AS states")
    )
    to_rebuild = missed_steps.join(states, VARIANT_KEY, "left").selectExpr(
        "product_id AS id",
        *STORE_TIER_KEY,
        "work_no",
        "variant_id",
        "array_max(filter(states, it -> it.tier <= tier)) AS state",
    )
    matched = to_rebuild.join(
        products.where("migration_error IS NULL"), ["id", "store"]
    )
    matched = matched.withColumn(
        "variant", expr("get(filter(variants, it -> it.id = variant_id), 0)")
    )
    repriced_variant = col("variant").withField(
        "price", coalesce("state.new_price", "variant.price")
    )
    updated_variant = repriced_variant.withField(
        "inventory_quantity",
        coalesce("state.new_quantity", "variant.inventory_quantity"),
    )
    return with_documents(
        build_pinned_offers(matched.withColumn("variant", updated_variant), profiles)
    ).select(
        *_STEP_KEY,
        "work_no",
        "merchant_id",
        "document",
        to_published_offer().alias("offer"),
    )


def resolve_final_offers(
    steps: DataFrame, rebuilt_offers: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return one row per offer that was published or has a step, with its ``before`` and ``after`` state (null if absent).

    ``outcome`` is the result of the step in ``last_tier``: 'deleted', 'updated', 'inserted' or 'not_rebuilt'. It is
    'untouched' for offers with no steps. ``reinserted`` is true if any step inserted the offer.
    """
    tier_window = Window.partitionBy(*OFFER_KEY).orderBy("tier")
    rebuild_failed = last(when(col("misses"), isnull("offer")), ignorenulls=True).over(
        tier_window
    )
    effect = when(col("action") == "delete", "deleted").when(
        rebuild_failed, "not_rebuilt"
    )
    effects = steps.join(
        rebuilt_offers.select(*_STEP_KEY, "offer"), _STEP_KEY, "left"
    ).withColumn("effect", effect.when(col("misses"), "inserted").otherwise("updated"))
    final_states = effects.groupBy(*OFFER_KEY).agg(
        expr("max(struct(tier, effect, price, availability)) AS last"),
        expr("max_by(offer, if(effect = 'inserted', tier, NULL)) AS inserted"),
    )
    base_offer = coalesce("inserted", "before")
    outcome = coalesce("last.effect", lit("untouched"))
    price = struct(col("last.price").alias("amount"), lit(CURRENCY).alias("currency"))
    updated_offer = base_offer.withField("price", price).withField(
        "availability", col("last.availability")
    )
    return (
        offers.select(*OFFER_KEY, struct("*").alias("before"))
        .join(final_states, OFFER_KEY, "full")
        .select(
            *OFFER_KEY,
            outcome.alias("outcome"),
            col("last.tier").alias("last_tier"),
            isnotnull("inserted").alias("reinserted"),
            "before",
            when(outcome == "updated", updated_offer)
            .when(outcome.isin("inserted", "untouched"), base_offer)
            .alias("after"),
        )
    )


def build_ordered_requests(
    actions: DataFrame,
    rebuilt_offers: DataFrame,
    profiles: DataFrame,
    taxes: RenderedTaxes,
) -> DataFrame:
    """Build each store's requests, sequenced by ``tier`` and ``request_no``. A tier's inserts follow its updates."""
    request_offsets = actions.groupBy(*STORE_TIER_KEY).agg(
        ceil(count("*") / REQUEST_BATCH_SIZE).alias("taken")
    )
    entries = with_dense_index(rebuilt_offers, STORE_TIER_KEY, "work_no", "n").join(
        broadcast_summary(request_offsets), STORE_TIER_KEY
    )
    entries = entries.selectExpr(
        "*",
        f"taken + n div {REQUEST_BATCH_SIZE} AS request_no",
        f"n % {REQUEST_BATCH_SIZE} AS batch_id",
    )
    inserts = build_insert_requests(entries, taxes, within=["tier"]).withColumn(
        "action", lit("insert")
    )
    columns = [*STORE_TIER_KEY, "request_no", "action", "entry_count", "body"]
    return (
        batch_actions(actions, profiles).select(columns).union(inserts.select(columns))
    )
