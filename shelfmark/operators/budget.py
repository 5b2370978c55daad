"""Apply each store's daily update budget.

The budget is a soft limit: required rows are always selected, and optional rows fill the remaining capacity.
A budget is a row count, a ``Fraction`` of the store's rows for that day, or an aggregate expression over those rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr, greatest, lit

from shelfmark.operators.joins import broadcast_summary
from shelfmark.operators.numbering import number_rows
from shelfmark.schemas import STORE_DAY_KEY

Budget = int | Fraction | Column


def remaining_budget(budget: Budget, used: Column) -> Column:
    """Return an aggregate expression for a group's budget minus ``used`` rows, floored at 0."""
    if isinstance(budget, Fraction):
        limit = expr(f"(count(*) * {budget.numerator}) div {budget.denominator}")
    else:
        limit = lit(budget)
    return greatest(limit - used, lit(0))


def rank_with_remaining_budget(
    candidates: DataFrame, budgets: DataFrame, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Rank candidates within each store and day in ``budgets``, and add that day's remaining budget as ``room``."""
    return number_rows(
        candidates.join(budgets.select(*STORE_DAY_KEY, "room"), STORE_DAY_KEY),
        STORE_DAY_KEY,
        order_by,
        rank_col,
    )


def select_within_budget(
    df: DataFrame, is_optional: Column, order_by: Sequence[Column], budget: Budget
) -> DataFrame:
    """Select all required rows plus the top-ranked optional rows that fit the budget, per store and day.

    Ranking is only needed on days when some, but not all, of the optional rows fit. On other days they are
    either all kept or all dropped.
    """
    budgets = broadcast_summary(
        df.groupBy(*STORE_DAY_KEY).agg(
            remaining_budget(budget, count_if(~is_optional)).alias("room"),
            count_if(is_optional).alias("wanted"),
        )
    )
    selected = (
        df.join(budgets, STORE_DAY_KEY)
        .where(~is_optional | expr("wanted <= room"))
        .selectExpr(*df.columns)
    )
    days_to_rank = budgets.where("room > 0 AND wanted > room")
    if days_to_rank.isEmpty():
        return selected
    ranked = rank_with_remaining_budget(
        df.where(is_optional), days_to_rank, order_by, "rank"
    )
    return selected.union(ranked.where("rank <= room").selectExpr(*df.columns))
