"""Batch feed actions into flushes without splitting a product across batches.

The buffer accepts whole products and is flushed once it holds at least ``size`` actions, so each flush boundary
depends on all earlier ones. However, a block of consecutive products has only ``size`` possible starting fill
levels. Each block is therefore reduced to a transition table from starting fill level to end state, the tables
are composed up a tree, and the actual starting states are propagated back down. This is a parallel prefix scan
(Ladner and Fischer, 1980).

The scan state is encoded as a single integer, the *slot*: ``size * completed_flushes + fill``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    count,
    element_at,
    expr,
    get,
    least,
    transform,
)

from shelfmark.functions.errors import DONE, PROCESSING
from shelfmark.operators.joins import broadcast_summary
from shelfmark.operators.work_order import TIER_PRODUCT_KEY
from shelfmark.schemas import STORE_TIER_KEY
from shelfmark.workspace import materialize

FLUSH_SIZE = 50

TransitionFn = Callable[[Column, Column], Column]


def plan_flushes(
    actions: DataFrame, ranks: DataFrame, size: int = FLUSH_SIZE, fan_in: int = 256
) -> DataFrame:
    """Return one checkpoint per flush for each store and tier."""
    return build_flush_checkpoints(assign_flushes(actions, ranks, size, fan_in))


def build_flush_checkpoints(assignments: DataFrame) -> DataFrame:
    """Build one checkpoint per flush from the output of ``assign_flushes``."""
    return assignments.where("is_full OR is_last").selectExpr(
        *STORE_TIER_KEY,
        "flush_no",
        "fill AS action_count",
        "product_id AS last_product_id",
        "if(is_last, tier_size, product_rank + 1) AS done_count",
        "tier_size",
        f"if(is_last, '{DONE}', '{PROCESSING}') AS note",
    )


def assign_flushes(
    actions: DataFrame, ranks: DataFrame, size: int = FLUSH_SIZE, fan_in: int = 256
) -> DataFrame:
    """Assign each product with actions a ``flush_no`` within its tier, and the buffer ``fill`` after adding it.

    ``ranks`` must list every product in the work order, including those without actions. No task holds more than
    ``fan_in`` products or blocks of a single tier at a time.
    """
    action_counts = actions.groupBy(*TIER_PRODUCT_KEY).agg(count("*").alias("actions"))
    products = materialize(ranks.join(action_counts, TIER_PRODUCT_KEY, "left"))
    tier_stats = broadcast_summary(
        products.groupBy(*STORE_TIER_KEY).agg(
            expr("count(*) AS tier_size"),
            expr("max(if(actions > 0, product_rank, NULL)) AS last_rank"),
        )
    )
    max_tier_size = tier_stats.agg(F.max("tier_size")).first()[0] or 0

    def add_product(slot: Column, product: Column) -> Column:
        return least(slot + product.actions, slot - slot % size + size)

    items = products.where("actions > 0").selectExpr(
        *STORE_TIER_KEY,
        "product_rank AS position",
        "struct(actions, product_id) AS item",
    )
    scanned_items = _with_entry_slots(
        items, add_product, max_tier_size, size, fan_in
    ).join(tier_stats, STORE_TIER_KEY)
    return scanned_items.selectExpr(
        *STORE_TIER_KEY,
        "item.product_id",
        "position AS product_rank",
        "tier_size",
        f"slot div {size} AS flush_no",
        f"slot % {size} + item.actions AS fill",
        f"slot % {size} + item.actions >= {size} AS is_full",
        "position = last_rank AS is_last",
    )


def _with_entry_slots(
    items: DataFrame,
    transition: TransitionFn,
    num_positions: int,
    size: int,
    fan_in: int,
) -> DataFrame:
    """Add each item's starting ``slot``, using an exclusive prefix scan of ``transition`` in ``position`` order."""
    blocks = items.groupBy(*STORE_TIER_KEY, expr(f"position div {fan_in} AS run")).agg(
        expr("sort_array(collect_list(struct(position, item))) AS members")
    )
    if num_positions <= fan_in:
        blocks = blocks.withColumn("slot", expr("0L"))
    else:

        def add_block(slot: Column, end_slots: Column) -> Column:
            return slot - slot % size + get(end_slots, (slot % size).cast("int"))

        fill_levels = expr(f"sequence(0L, {size - 1})")
        end_slots = transform(
            fill_levels,
            lambda fill: aggregate(
                "members", fill, lambda acc, x: transition(acc, x.item)
            ),
        )
        transition_tables = blocks.select(
            *STORE_TIER_KEY, expr("run AS position"), end_slots.alias("item")
        )
        start_slots = _with_entry_slots(
            transition_tables, add_block, -(-num_positions // fan_in), size, fan_in
        )
        blocks = blocks.join(
            start_slots.selectExpr(*STORE_TIER_KEY, "position AS run", "slot"),
            [*STORE_TIER_KEY, "run"],
        )

    def append_next_slot(slots: Column, member: Column) -> Column:
        return concat(slots, array(transition(element_at(slots, -1), member.item)))

    scanned_blocks = blocks.withColumn(
        "slots", aggregate("members", array("slot"), append_next_slot)
    )
    item_slots = scanned_blocks.selectExpr(
        *STORE_TIER_KEY, "inline(arrays_zip(members, slots))"
    ).where("members IS NOT NULL")
    return item_slots.selectExpr(
        *STORE_TIER_KEY, "members.position", "members.item", "slots AS slot"
    )
