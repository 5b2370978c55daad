"""Convert an update list into ordered work items for each store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from shelfmark.functions.tiers import TIERS, update_tier
from shelfmark.operators.joins import skew_join
from shelfmark.operators.numbering import with_dense_index, number_rows
from shelfmark.operators.planning import UPDATE_COLUMNS
from shelfmark.schemas import STORE_TIER_KEY

TIER_PRODUCT_KEY = [*STORE_TIER_KEY, "product_id"]

_VALID_UPDATE_CONDITION = (
    "product_id IS NOT NULL AND variant_id IS NOT NULL AND tier IS NOT NULL"
)


def with_tiers(updates: DataFrame, *keep: str) -> DataFrame:
    """Select the update columns, plus any additional columns in ``keep``, and add each row's ``tier``."""
    tier = update_tier(col("basic_price"), col("sort_value"), col("quantity"))
    return updates.selectExpr("store", *keep, *UPDATE_COLUMNS).withColumn("tier", tier)


def get_valid_updates(updates: DataFrame, *keep: str) -> DataFrame:
    """Return the updates that have a product id, a variant id and a ``tier``."""
    return with_tiers(updates, *keep).where(_VALID_UPDATE_CONDITION)


def get_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates missing an id or a tier, with ``reject_reason`` set to 'id' or 'tier'."""
    reason = expr("if(product_id IS NULL OR variant_id IS NULL, 'id', 'tier')")
    return (
        with_tiers(updates)
        .where(f"NOT ({_VALID_UPDATE_CONDITION})")
        .withColumn("reject_reason", reason)
    )


def order_work(updates: DataFrame, *within: str) -> DataFrame:
    """Deduplicate the valid updates and assign a 1-based ``work_no`` per store and ``within`` group.

    Rows are sorted by tier, then by each product's highest-priority update. A product's rows stay contiguous
    within a tier so that its feed offer is evaluated only once.
    """
    work = get_valid_updates(updates, *within)
    product_key = [*within, *TIER_PRODUCT_KEY]
    priorities = work.groupBy(*product_key).agg(F.max("sort_value").alias("urgency"))
    order_by = [
        "tier",
        desc("urgency"),
        "product_id",
        desc("sort_value"),
        *map(asc_nulls_last, ["variant_id", "basic_price", "quantity"]),
    ]
    numbered = number_rows(
        skew_join(work.distinct(), priorities, product_key),
        ["store", *within],
        order_by,
        "work_no",
    )
    return numbered.selectExpr("store", *within, "work_no", "tier", *UPDATE_COLUMNS)


def rank_products(work: DataFrame) -> DataFrame:
    """Return the ``first_work_no`` and 0-based ``product_rank`` of each product per store and tier."""
    products = work.groupBy(*TIER_PRODUCT_KEY).agg(
        F.min("work_no").alias("first_work_no")
    )
    return with_dense_index(products, STORE_TIER_KEY, "first_work_no", "product_rank")


def with_product_ranks(work: DataFrame) -> DataFrame:
    """Add ``product_rank`` to each row of ordered work."""
    ranked = skew_join(work, rank_products(work), TIER_PRODUCT_KEY)
    return ranked.selectExpr(
        "store", "work_no", "tier", "product_rank", *UPDATE_COLUMNS
    )


def reconcile_update_lines(updates: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each distinct update line with its ``line_count`` and its change result or reject reason.

    ``changes`` must include the ``sort_value`` and ``quantity`` of the original updates.
    """
    line_key = ["store", *UPDATE_COLUMNS]
    outcomes = changes.select(
        *line_key,
        "work_no",
        "tier",
        "outcome",
        "old_price",
        "new_price",
        "new_quantity",
    )
    reject_reason = when(
        expr("product_id IS NULL OR variant_id IS NULL"), "no_id"
    ).when(isnull("tier"), "no_tier")
    line_counts = (
        with_tiers(updates)
        .groupBy(*line_key, reject_reason.alias("excuse"))
        .agg(count("*").alias("line_count"))
    )
    reconciled = skew_join(line_counts, outcomes, line_key, "left", nulls_match=True)
    return reconciled.withColumn("outcome", coalesce("excuse", "outcome")).drop(
        "excuse"
    )


def collect_product_variants(work: DataFrame, part_size: int) -> DataFrame:
    """Collect each product's variant ids and costs within a tier into arrays, in work order.

    A product with more than ``part_size`` updates is split across multiple rows, indexed by a 0-based ``part``.
    """
    ranked = skew_join(work, rank_products(work), TIER_PRODUCT_KEY)
    group_key = [*STORE_TIER_KEY, "product_rank", "product_id"]
    parts = ranked.groupBy(
        *group_key, expr(f"(work_no - first_work_no) div {part_size} AS part")
    ).agg(
        expr(
            "sort_array(collect_list(struct(work_no, variant_id, basic_price))) AS updates"
        )
    )
    return parts.selectExpr(
        *group_key,
        "part",
        "updates.variant_id AS variant_ids",
        "updates.basic_price AS costs",
    )


def compute_tier_sizes(updates: DataFrame) -> DataFrame:
    """Count rows, variants and products per store and tier, including empty tiers."""
    work = get_valid_updates(updates).distinct()
    products = (
        work.groupBy(*TIER_PRODUCT_KEY)
        .count()
        .selectExpr(*STORE_TIER_KEY, "count AS product_rows")
    )
    variants = work.select(*STORE_TIER_KEY, "variant_id").distinct()
    all_tiers = (
        updates.select("store").distinct().withColumn("tier", explode(lit(list(TIERS))))
    )
    agg_exprs = [
        "coalesce(sum(product_rows), 0) AS row_count",
        "count(product_rows) AS product_count",
        "count(variant_id) AS variant_count",
        "count_if(product_rows = 1) AS single_products",
        "count_if(product_rows = 2) AS pair_products",
        "count_if(product_rows > 2) AS larger_products",
    ]
    combined = all_tiers.unionByName(products, allowMissingColumns=True).unionByName(
        variants, allowMissingColumns=True
    )
    return combined.groupBy(*STORE_TIER_KEY).agg(*map(expr, agg_exprs))
