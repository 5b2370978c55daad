"""Select the price updates to apply. Input prices must already be marked up."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from shelfmark.functions.money import sum_money
from shelfmark.functions.tiers import DEFAULT_STOCK
from shelfmark.operators.budget import (
    Budget,
    select_within_budget,
    rank_with_remaining_budget,
    remaining_budget,
)
from shelfmark.operators.joins import broadcast_summary
from shelfmark.operators.pricing import PRICE_COLUMNS
from shelfmark.schemas import MONEY_TYPE, STORE_DAY_KEY

PREDICATE_COLUMNS = ["product_id", "variant_id", "basic_price", "gap", "quantity"]
UPDATE_COLUMNS = ["product_id", "variant_id", "basic_price", "sort_value", "quantity"]

_UNPRICED_CONDITION = "coalesce(basic_price, 0) = 0"
_ASSUMED_STOCK_EXPR = (
    f"if(old_price IS NULL, coalesce(quantity, {DEFAULT_STOCK}), quantity)"
)
_TIE_BREAKERS = ["product_id", "variant_id", "old_price", "quantity"]


@dataclass(frozen=True)
class PlanRules:
    """Rules for selecting price updates and limiting how many a store may make per day.

    Attributes:
        gap_threshold: the difference between new and current price that ``comparison`` tests against.
        comparison: '<' or '==' select only the matching gaps. Any other value means '>', which selects price
            increases as well as drops and restocks.
        cost_ceiling: books that cost more than this are skipped. None or 0 disables the ceiling.
        drop_limit: a price is lowered only if the gap is below this.
        predicate: Spark SQL predicate over ``PREDICATE_COLUMNS`` that overrides the four rules above.
        budget: maximum number of updates per store and day.
        budget_share: caps the daily budget at this fraction of the priced plus unpriced rows. Zero-cost rows
            count as both.
    """

    gap_threshold: Decimal | int = 2
    comparison: str = ">"
    cost_ceiling: Decimal | int | None = None
    drop_limit: Decimal | int = -8
    predicate: str | None = None
    budget: int = 50_000
    budget_share: Fraction | None = None


def gap_reason(rules: PlanRules, rise: str = "rise") -> Column:
    """Return the reason the gap rules select a row, or null if no rule matches."""
    gap, cost = col("gap"), col("basic_price")
    if rules.comparison == "<":
        reason = when(gap < rules.gap_threshold, "match")
    elif rules.comparison == "==":
        reason = when(gap == rules.gap_threshold, "match")
    else:
        reason = (
            when(gap > rules.gap_threshold, rise)
            .when(gap < rules.drop_limit, "drop")
            .when(
                expr("gap IS NOT NULL AND basic_price > 0 AND quantity = 0"), "restock"
            )
        )
    return when(cost <= rules.cost_ceiling, reason) if rules.cost_ceiling else reason


def plan_updates(prices: DataFrame, rules: PlanRules) -> DataFrame:
    """Plan the updates per store and day, each with a ``reason`` and a priority (``sort_value``).

    In-stock items without a usable cost, price increases and restocks are always included. Price drops reduce
    revenue, so they only use the remaining budget, highest cost first. ``prices`` is scanned several times.
    """
    budget = rules.budget
    if rules.budget_share is not None:
        budgets = broadcast_summary(
            prices.groupBy(*STORE_DAY_KEY).agg(_daily_budget(rules).alias("budget"))
        )
        prices = prices.join(budgets, STORE_DAY_KEY)
        budget = F.max("budget")
    admitted = _admit_without_old_price(prices.where(_UNPRICED_CONDITION), budget)
    unpriced = admitted.where(f"{_ASSUMED_STOCK_EXPR} > 0").withColumn(
        "reason", lit("unpriced")
    )
    if rules.predicate:
        priced = _admit_without_old_price(
            prices.where("basic_price IS NOT NULL"), budget, after=admitted
        )
        matched = filter_by_predicate(
            priced.withColumn("quantity", expr(_ASSUMED_STOCK_EXPR)), rules.predicate
        )
        planned = unpriced.unionByName(matched.withColumn("reason", lit("match")))
    else:
        matched = prices.withColumn("reason", gap_reason(rules)).where(
            "reason IS NOT NULL"
        )
        planned = select_within_budget(
            unpriced.unionByName(matched),
            expr("reason = 'drop'"),
            _order_by_cost_desc(),
            budget,
        )
    planned = planned.withColumns(
        {
            "sort_value": _sort_value(),
            "quantity": expr("if(reason = 'unpriced', NULL, quantity)"),
        }
    )
    return planned.selectExpr(*STORE_DAY_KEY, *UPDATE_COLUMNS, "reason").distinct()


def summarize_plan(prices: DataFrame, plan: DataFrame, rules: PlanRules) -> DataFrame:
    """Count null, zero and non-null costs, priced rows admitted by the budget, and updates per store and day."""

    def count_admitted(condition: str, limit: Column) -> Column:
        required_count = expr(f"count_if({condition} AND old_price IS NOT NULL)")
        return greatest(required_count, least(expr(f"count_if({condition})"), limit))

    budget = _daily_budget(rules)
    cost_counts = prices.groupBy(*STORE_DAY_KEY).agg(
        expr("count_if(basic_price IS NULL) AS null_costs"),
        expr("count_if(basic_price = 0) AS zero_costs"),
        expr("count(basic_price) AS priced_rows"),
        count_admitted(
            "basic_price IS NOT NULL",
            budget - count_admitted(_UNPRICED_CONDITION, budget),
        ).alias("admitted_priced_rows"),
    )
    update_counts = plan.groupBy(*STORE_DAY_KEY).agg(count("*").alias("plan_rows"))
    return cost_counts.join(update_counts.hint("merge"), STORE_DAY_KEY, "left").fillna(
        0, ["plan_rows"]
    )


def select_by_gap(prices: DataFrame, rule_sets: Sequence[PlanRules]) -> DataFrame:
    """Return one row per price row and matching rule set, in a single pass and without applying a budget."""
    rule_results = [
        struct(
            lit(rules.comparison).alias("gap_mode"),
            gap_reason(rules, rise="match").alias("reason"),
        )
        for rules in rule_sets
    ]
    selected = prices.select("*", inline(array(*rule_results))).where(
        "reason IS NOT NULL"
    )
    selected = selected.withColumn("sort_value", _sort_value())
    return selected.selectExpr("gap_mode", *STORE_DAY_KEY, *UPDATE_COLUMNS, "reason")


def filter_by_predicate(prices: DataFrame, predicate: str) -> DataFrame:
    """Return the rows with a non-null cost that match a user-supplied SQL predicate.

    Raises:
        ValueError: the predicate is malformed or references a column outside ``PREDICATE_COLUMNS``.
    """
    validation_df = prices.sparkSession.createDataFrame(
        [], prices.select(*PREDICATE_COLUMNS).schema
    )
    try:
        validation_df.where(predicate)
    except AnalysisException as error:
        raise ValueError(
            f"Not a predicate over {', '.join(PREDICATE_COLUMNS)}: {predicate}"
        ) from error
    return prices.where("basic_price IS NOT NULL").where(predicate)


def rank_missing_old_prices(costs: DataFrame, budget: Budget) -> DataFrame:
    """Return all rows with a current price, plus the cheapest others that fit the budget, with their ``fill_rank``."""
    remaining_budgets = broadcast_summary(
        costs.groupBy(*STORE_DAY_KEY).agg(
            remaining_budget(budget, count("old_price")).alias("room")
        )
    )
    costs = costs.selectExpr(*PRICE_COLUMNS)
    ranked = rank_with_remaining_budget(
        costs.where("old_price IS NULL"),
        remaining_budgets.where("room > 0"),
        _order_by_cost_asc(),
        "fill_rank",
    )
    admitted = (
        ranked.where("fill_rank <= room")
        .drop("room")
        .withColumn("quantity", expr(_ASSUMED_STOCK_EXPR))
    )
    return costs.where("old_price IS NOT NULL").unionByName(
        admitted, allowMissingColumns=True
    )


def rank_price_drops(prices: DataFrame, rules: PlanRules, budget: Budget) -> DataFrame:
    """Rank all price drops by priority, adding the day's remaining budget (``room``) and an ``admitted`` flag."""
    classified = prices.withColumn("reason", gap_reason(rules))
    used_budget = expr(
        f"count_if(reason != 'drop') + count_if({_UNPRICED_CONDITION} AND quantity > 0)"
    )
    remaining_budgets = broadcast_summary(
        classified.groupBy(*STORE_DAY_KEY).agg(
            remaining_budget(budget, used_budget).alias("room")
        )
    )
    ranked = rank_with_remaining_budget(
        classified.where("reason = 'drop'"),
        remaining_budgets,
        _order_by_cost_desc(),
        "drop_rank",
    )
    return ranked.selectExpr(
        *STORE_DAY_KEY,
        "drop_rank",
        *PREDICATE_COLUMNS,
        "room",
        "drop_rank <= room AS admitted",
    )


def sweep_thresholds(
    prices: DataFrame, thresholds: Sequence[int], drop_limits: Sequence[int]
) -> DataFrame:
    """Count updates per store and day for each combination of threshold and drop limit, in a single aggregation."""
    gap = col("gap")
    is_restockable = expr("basic_price > 0 AND quantity = 0")
    outcomes = []
    for threshold in thresholds:
        rises = count_if(gap > threshold).alias("rises")
        rise_total = sum_money(when(gap > threshold, gap)).alias("rise_total")
        for limit in drop_limits:
            param_columns = lit(threshold).alias("gap_threshold"), lit(limit).alias(
                "drop_limit"
            )
            drops = count_if(gap < limit).alias("drops")
            restocks = count_if(is_restockable & gap.between(limit, threshold)).alias(
                "restocks"
            )
            outcomes.append(struct(*param_columns, rises, rise_total, drops, restocks))
    aggregated = prices.groupBy(*STORE_DAY_KEY).agg(array(*outcomes).alias("outcomes"))
    return aggregated.selectExpr(*STORE_DAY_KEY, "inline_outer(outcomes)")


def _admit_without_old_price(
    df: DataFrame, budget: Budget, after: DataFrame | None = None
) -> DataFrame:
    """Return rows with a current price, plus the cheapest others that fit the budget not used by ``after``."""
    candidates = df.withColumn("_earlier", lit(False))
    if after is not None:
        candidates = candidates.unionByName(after.withColumn("_earlier", lit(True)))
    admitted = select_within_budget(
        candidates,
        expr("old_price IS NULL AND NOT _earlier"),
        _order_by_cost_asc(),
        budget,
    )
    return admitted.where("NOT _earlier").drop("_earlier")


def _daily_budget(rules: PlanRules) -> Column:
    """Return an aggregate expression for the update budget of prices grouped by store and day."""
    if (share := rules.budget_share) is None:
        return lit(rules.budget)
    row_count_expr = f"count(basic_price) + count_if({_UNPRICED_CONDITION})"
    return expr(
        f"least({rules.budget}, (({row_count_expr}) * {share.numerator}) div {share.denominator})"
    )


def _sort_value() -> Column:
    return expr(
        f"CASE reason WHEN 'unpriced' THEN old_price WHEN 'restock' THEN 0 ELSE gap END::{MONEY_TYPE}"
    )


def _order_by_cost_asc() -> list[Column]:
    return [asc_nulls_last(column) for column in ["basic_price", *_TIE_BREAKERS]]


def _order_by_cost_desc() -> list[Column]:
    return [desc("basic_price"), *map(asc_nulls_last, _TIE_BREAKERS)]
