"""Propagate price updates to the feed state and reinsert any offers found to be missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.operators import feed_repair, repricing
from shelfmark.operators.catalog_edits import listed_products, upsert_products
from shelfmark.operators.documents import RenderedTaxes
from shelfmark.operators.feed_actions import DELETE_TIERS, derive_actions
from shelfmark.operators.migration import migrate_products
from shelfmark.operators.stores import filter_stores_and_day
from shelfmark.operators.work_order import order_work
from shelfmark.plans.snapshots import IdempotentListRun
from shelfmark.schemas import OFFER_KEY, PRODUCT_KEY
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.workspace import run_concurrently, materialize, scratch_scope


def reprice_and_repair_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[str] | None = None,
    delete_tiers: Sequence[int] = DELETE_TIERS,
    fresh_feed: bool = False,
) -> DataFrame:
    """Apply pending updates to the catalog and, tier by tier, to the feed, inserting updated offers that are missing.

    Returns one row per offer that was in the feed or targeted by an action, with the ``outcome`` of its last action,
    whether it was ``reinserted``, and its old and new price. Inserted offers are built from the catalog state at the
    end of their tier.

    Writes three tables to the ``feed_repair`` subdirectory: ``requests`` in send order, the updated ``feed_offers``,
    and ``lost_offers`` that could not be rebuilt. The price changes and the migrations needed for the inserts are then
    committed atomically to the shared catalog. Rerunning with the same update list is a no-op. A new list starts from
    the stored feed state, or from the input feed if ``fresh_feed`` is set.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, "feed_repair")
    updates = filter_stores_and_day(inputs.table("pending_updates"), stores)
    exported_offers = filter_stores_and_day(inputs.table("feed_offers"), stores)
    # Include stores that have offers but no updates, with an empty update list.
    all_stores = (
        updates.select("store").union(exported_offers.select("store")).distinct()
    )
    update_lists = repricing.with_markup_settings(updates, inputs.profiles).unionByName(
        all_stores, allowMissingColumns=True
    )
    run = IdempotentListRun(inputs, outputs, update_lists)
    if run.is_due:
        stores_with_state = [] if fresh_feed else run.applied_before
        offers = exported_offers.where(
            ~col("store").isin(stores_with_state)
        ).dropDuplicates(OFFER_KEY)
        offers = (
            offers.unionByName(run.results("feed_offers"))
            if stores_with_state
            else offers
        )
        with scratch_scope():
            _apply_updates_and_commit(
                run,
                inputs,
                filter_stores_and_day(updates, run.fresh),
                filter_stores_and_day(offers, run.fresh),
                delete_tiers,
            )
    return run.results("outcomes")


def _apply_updates_and_commit(
    run: IdempotentListRun,
    inputs: Inputs,
    updates: DataFrame,
    current_offers: DataFrame,
    delete_tiers: Sequence[int],
) -> None:
    spark, profiles = inputs.spark, inputs.profiles
    ordered_updates, products, offers, taxes = run_concurrently(
        spark,
        lambda: order_work(updates),
        lambda: materialize(
            listed_products(run.catalog.around(updates.select(*PRODUCT_KEY)), updates)
        ),
        lambda: materialize(current_offers),
        lambda: RenderedTaxes.of(inputs.table("tax_rates")),
    )
    changes = run.store(
        "changes", repricing.apply_updates(ordered_updates, products, profiles)
    )
    actions = materialize(derive_actions(changes, products, profiles, delete_tiers))
    tier_actions = materialize(feed_repair.get_last_actions_per_tier(actions, offers))

    unmatched_updates = tier_actions.where("misses")
    required_products = listed_products(products, unmatched_updates)
    required_products = migrate_products(
        required_products,
        inputs.table("product_metafields"),
        profiles.where("NOT variant_grain"),
    )
    rebuilt_offers = materialize(
        feed_repair.rebuild_missing_offers(
            unmatched_updates, required_products, changes, profiles
        )
    )
    final_offers = materialize(
        feed_repair.resolve_final_offers(tier_actions, rebuilt_offers, offers)
    )

    price_exprs = (
        "before.price.amount AS old_price",
        "after.price.amount AS price",
        "after.availability",
    )
    outcomes = final_offers.selectExpr(
        *OFFER_KEY, "outcome", "last_tier", "reinserted", *price_exprs
    )
    migration_errors = required_products.selectExpr(
        "store", "id AS product_id", "migration_error"
    ).dropna()
    lost_offers = unmatched_updates.join(migration_errors, PRODUCT_KEY).select(
        *OFFER_KEY, "tier", "product_id", "migration_error"
    )
    net_changes = repricing.net_changes(changes)
    migrated_products = required_products.where("migrated")
    run.commit(
        net_changes.select(*PRODUCT_KEY),
        lambda catalog: repricing.apply_net_changes(
            upsert_products(catalog, migrated_products), net_changes
        ),
        lambda: run.store(
            "requests",
            feed_repair.build_ordered_requests(
                actions, rebuilt_offers, profiles, taxes
            ),
        ),
        lambda: run.store(
            "feed_offers", final_offers.where("after IS NOT NULL").select("after.*")
        ),
        lambda: run.store("lost_offers", lost_offers),
        lambda: run.store("outcomes", outcomes),
    )
