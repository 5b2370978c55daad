"""Priority tiers that determine the order in which price updates are processed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

TIERS = (
    NEVER_CRAWLED,
    RESTOCK,
    UNAVAILABLE,
    CHEAP_RISE,
    MIDDLE_RISE,
    DEAR_RISE,
    DROP,
) = range(-1, 6)

# Inclusive upper bounds of the low and middle cost tiers, and the quantity assigned to a restocked book.
CHEAP_COST, MIDDLE_COST = 100, 200
DEFAULT_STOCK = 3


def cost_tier(cost: Column) -> Column:
    """Return the tier based on cost alone, or null if the cost is negative."""
    return (
        when(cost.isNull(), NEVER_CRAWLED)
        .when(cost > MIDDLE_COST, DEAR_RISE)
        .when(cost > CHEAP_COST, MIDDLE_RISE)
        .when(cost > 0, CHEAP_RISE)
        .when(cost == 0, UNAVAILABLE)
    )


def update_tier(cost: Column, sort_value: Column, quantity: Column) -> Column:
    """Return the tier of a planned update, or null if the update is a no-op."""
    return (
        when(sort_value < 0, DROP)
        .when(sort_value > 0, cost_tier(cost))
        .when((sort_value == 0) & (quantity == 0), RESTOCK)
    )


def to_legacy_tier(tier: Column) -> Column:
    """Map a tier to the numbering in logs that predate the restock tier: ``NEVER_CRAWLED`` is 0, ``RESTOCK`` null."""
    return when(tier == NEVER_CRAWLED, 0).when(tier != RESTOCK, tier)
