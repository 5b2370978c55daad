"""Jobs that process pending updates into variant changes, feed actions, requests and checkpoints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfmark.functions.tiers import TIERS, to_legacy_tier
from shelfmark.operators import repricing, run_logs, work_order
from shelfmark.operators.feed_actions import DELETE_TIERS, derive_actions
from shelfmark.operators.flushes import FLUSH_SIZE, plan_flushes
from shelfmark.operators.joins import broadcast_summary
from shelfmark.operators.requests import batch_actions
from shelfmark.operators.stores import filter_stores_and_day, with_fallback_profiles
from shelfmark.plans.snapshots import IdempotentListRun, load_shared_catalog
from shelfmark.schemas import PRODUCT_KEY, STORE_TIER_KEY
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.run_log import RunLog
from shelfmark.workspace import run_concurrently, materialize


def assign_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pending update its tier and the equivalent tier in the legacy six-tier scheme."""
    tiered_updates = work_order.with_tiers(
        Inputs(spark, data_dir).table("pending_updates")
    )
    return tiered_updates.withColumn("six_tier", to_legacy_tier(col("tier")))


def order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the pending updates by tier and number them consecutively within each store."""
    return work_order.with_product_ranks(
        work_order.order_work(Inputs(spark, data_dir).table("pending_updates"))
    )


def group_variants(
    spark: SparkSession, data_dir: str, *, part_size: int = 250
) -> DataFrame:
    """Group the pending updates by product, for clients that save a product's variants in one call."""
    ordered_updates = work_order.order_work(
        Inputs(spark, data_dir).table("pending_updates")
    )
    return work_order.collect_product_variants(ordered_updates, part_size)


def tier_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of each tier of pending updates per store."""
    return work_order.compute_tier_sizes(
        Inputs(spark, data_dir).table("pending_updates")
    )


def apply_repricing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[str] | None = None,
    fallback_store: str | None = None,
    restock_unchanged: bool = False,
) -> DataFrame:
    """Apply the pending updates to the catalog in processing order and return the outcome of each.

    Each store's update list is applied to the shared catalog once; a rerun with the same list only returns the stored
    changes. Writes ``changes`` and ``rejected_updates`` (no tier or no matching variant) to the ``repricing``
    subdirectory. Stores without a profile are skipped unless ``fallback_store`` supplies their markup settings.
    """
    inputs = Inputs(spark, data_dir)
    updates = filter_stores_and_day(inputs.table("pending_updates"), stores)
    profiles = with_fallback_profiles(inputs.profiles, updates, fallback_store)
    run = IdempotentListRun(
        inputs,
        Outputs(spark, out_dir, "repricing"),
        repricing.with_markup_settings(updates, profiles),
    )
    if run.is_due:
        updates = filter_stores_and_day(updates, run.fresh)
        catalog = run.catalog.read(run.fresh)
        ordered_updates = work_order.order_work(updates)
        changes = repricing.apply_updates(
            ordered_updates, catalog, profiles, restock_unchanged=restock_unchanged
        )
        changes = run.store("changes", changes)
        unmatched_updates = changes.where("outcome = 'unknown'").selectExpr(
            "store",
            "product_id",
            "variant_id",
            "basic_price",
            "tier",
            "'variant' AS reject_reason",
        )
        rejected_updates = work_order.get_invalid_updates(updates).unionByName(
            unmatched_updates, allowMissingColumns=True
        )
        run.commit(
            repricing.applied(changes).select(*PRODUCT_KEY),
            lambda products: repricing.apply_net_changes(
                products, repricing.net_changes(changes)
            ),
            lambda: run.store("rejected_updates", rejected_updates),
        )
    return run.results("changes").drop("old_quantity")


def apply_cost_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reprice using only the costs in the pending updates, ignoring their priorities.

    Each store's list is applied to the shared catalog once. Writes ``net_changes`` to the ``cost_list`` subdirectory.
    """
    inputs = Inputs(spark, data_dir)
    costs = inputs.table("pending_updates").drop("sort_value", "quantity")
    run = IdempotentListRun(
        inputs,
        Outputs(spark, out_dir, "cost_list"),
        repricing.with_markup_settings(costs, inputs.profiles),
    )
    if run.is_due:
        net_changes = repricing.apply_costs(
            filter_stores_and_day(costs, run.fresh),
            run.catalog.read(run.fresh),
            inputs.profiles,
        )
        net_changes = run.store("net_changes", net_changes)
        run.commit(
            net_changes.select(*PRODUCT_KEY),
            lambda products: repricing.apply_net_changes(products, net_changes),
        )
    return run.results("net_changes").drop("compare_at_price")


def repricing_feed_actions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    delete_tiers: Sequence[int] = DELETE_TIERS,
) -> DataFrame:
    """Derive feed updates and deletes from the pending updates. Writes ``feed_actions``."""
    _, actions = _build_updates_and_feed_actions(Inputs(spark, data_dir), delete_tiers)
    return Outputs(spark, out_dir).write("feed_actions", actions, STORE_TIER_KEY)


def inventory_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Batch the pending feed updates into ordered requests. Writes ``update_requests`` partitioned by store."""
    requests = _build_batch_requests(Inputs(spark, data_dir), "update", max(TIERS))
    return Outputs(spark, out_dir).write("update_requests", requests, ["store"])


def delete_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Batch the pending feed deletes into ordered requests. Writes ``delete_requests`` partitioned by store."""
    requests = _build_batch_requests(
        Inputs(spark, data_dir), "delete", max(DELETE_TIERS)
    ).drop("in_stock", "price_total")
    return Outputs(spark, out_dir).write("delete_requests", requests, ["store"])


def flush_checkpoints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size: int = FLUSH_SIZE,
) -> DataFrame:
    """Group the feed actions into flushes and append one checkpoint per flush to ``price_log`` as a new run."""
    outputs = Outputs(spark, out_dir)
    ordered_updates, actions = _build_updates_and_feed_actions(Inputs(spark, data_dir))
    flushes = materialize(
        plan_flushes(actions, work_order.rank_products(ordered_updates), size)
    )
    checkpoints = flushes.withColumnRenamed("last_product_id", "last_id")
    RunLog(outputs, "price_log").append(checkpoints, [*STORE_TIER_KEY, "flush_no"])
    return flushes


def resume_repricing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume each store's interrupted repricing run from its logged restart point.

    The first call copies the input log to ``price_log``. The job writes the remaining ``changes`` partitioned by
    store, then appends a 'Done' checkpoint per tier to that copy, so a rerun is a no-op. Both tables are written to
    the ``resumed_repricing`` subdirectory.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, "resumed_repricing")
    price_log = RunLog(outputs, "price_log").continuing(inputs.table("price_log"))
    restart_points = run_logs.find_repricing_restart_points(
        run_logs.get_latest_runs(price_log)
    )
    _, changes = apply_remaining_updates(
        inputs, outputs, inputs.table("pending_updates"), restart_points
    )
    return changes.selectExpr(
        "store",
        "work_no",
        "tier",
        "product_rank",
        "product_id",
        "variant_id",
        "outcome",
        "new_price",
        "new_quantity",
    )


def apply_remaining_updates(
    inputs: Inputs, outputs: Outputs, updates: DataFrame, restart_points: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply each store's updates from its restart point onward, or all of them if it has no restart point.

    Writes ``changes``, then logs one checkpoint per tier to ``price_log``. Returns the checkpoints and the changes.
    """
    broadcast_points, ordered_updates = run_concurrently(
        inputs.spark,
        lambda: broadcast_summary(restart_points),
        lambda: work_order.order_work(updates),
    )
    remaining_updates = materialize(
        work_order.with_product_ranks(ordered_updates)
        .join(broadcast_points, "store", "left")
        .fillna(0, ["next_tier", "next_index"])
        .where("tier > next_tier OR (tier = next_tier AND product_rank >= next_index)")
    )
    catalog = load_shared_catalog(inputs, outputs).read()
    changes = repricing.apply_updates(
        remaining_updates, catalog, inputs.profiles, keep=["product_rank"]
    )
    tier_checkpoints = run_logs.build_tier_checkpoints(
        remaining_updates, ["run_id", "run_date"], tier_size=F.max("product_rank") + 1
    )
    completed_tiers, _ = run_concurrently(
        inputs.spark,
        lambda: broadcast_summary(tier_checkpoints),
        lambda: outputs.replace("changes", changes, ["store"]),
    )
    RunLog(outputs, "price_log").append(completed_tiers, STORE_TIER_KEY, few=True)
    return completed_tiers, outputs.read("changes", changes.schema).join(
        completed_tiers, "store", "left_semi"
    )


def _build_updates_and_feed_actions(
    inputs: Inputs,
    delete_tiers: Sequence[int] = DELETE_TIERS,
    last_tier: int = TIERS[-1],
) -> tuple[DataFrame, DataFrame]:
    """Return the ordered updates through ``last_tier`` and their feed actions, which later tiers cannot affect."""
    catalog = inputs.table("catalog_products")
    updates = work_order.with_tiers(inputs.table("pending_updates")).where(
        col("tier") <= last_tier
    )
    ordered_updates = work_order.order_work(updates)
    changes = repricing.applied(
        repricing.apply_updates(ordered_updates, catalog, inputs.profiles)
    ).drop("compare_at_price")
    return ordered_updates, derive_actions(
        materialize(changes), catalog, inputs.profiles, delete_tiers
    )


def _build_batch_requests(inputs: Inputs, action: str, last_tier: int) -> DataFrame:
    _, actions = _build_updates_and_feed_actions(inputs, last_tier=last_tier)
    return batch_actions(
        materialize(actions.where(col("action") == action)), inputs.profiles
    ).drop("action")
