"""Jobs that select daily price changes and help tune the selection rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from shelfmark.operators import planning
from shelfmark.operators.budget import Budget
from shelfmark.operators.joins import broadcast_summary
from shelfmark.operators.planning import PlanRules
from shelfmark.operators.stores import filter_stores_and_day
from shelfmark.plans.intake import Intake
from shelfmark.plans.pricing import stored_prices
from shelfmark.schemas import MONEY_TYPE, STORE_DAY_KEY
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.workspace import run_concurrently, materialize

DEFAULT_RULES = PlanRules()
CHEAP_BOOK_RULES = PlanRules(cost_ceiling=100)
THIN_MARGIN_PREDICATE = (
    "basic_price BETWEEN 5 AND 150 AND (gap * 10 > basic_price OR quantity = 0)"
)
UNDERPRICED_OR_NEW_PREDICATE = (
    "basic_price > 0 AND (gap * 10 > basic_price OR (gap IS NULL AND quantity > 0))"
)

PLAN_SCHEMA = f"""store string, run_date date, product_id bigint, variant_id bigint, basic_price {MONEY_TYPE},
    sort_value {MONEY_TYPE}, quantity int, reason string"""


def write_plans(
    prices: DataFrame, rules: PlanRules, outputs: Outputs, partitions: DataFrame
) -> DataFrame:
    """Build and write a plan for each store and day in the materialized ``prices``, and return the plan rows.

    Overwrites all store/day ``partitions``, including those with an empty plan. The summary is written last and serves
    as the plan's completion marker.
    """
    plan = materialize(planning.plan_updates(prices, rules))
    summaries, _ = run_concurrently(
        outputs.spark,
        lambda: broadcast_summary(planning.summarize_plan(prices, plan, rules)),
        lambda: outputs.replace_days("plan", plan, partitions),
    )
    outputs.write("plan_summaries", summaries.coalesce(1))
    return plan


def read_planned_days(outputs: Outputs) -> DataFrame:
    """Return each store and day that has a completed plan, with the latest version's ``plan_rows`` count."""
    summaries = outputs.history(
        "plan_summaries", "store string, run_date date, plan_rows bigint, version int"
    )
    return summaries.groupBy(*STORE_DAY_KEY).agg(
        max_by("plan_rows", "version").alias("plan_rows")
    )


def read_stored_plans(outputs: Outputs) -> DataFrame:
    """Read the stored plan rows for all stores and days."""
    return outputs.read("plan", PLAN_SCHEMA, as_tsv=True)


def plan_repricing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: PlanRules = DEFAULT_RULES,
    stores: Sequence[str] | None = None,
    day: date | None = None,
    landing_dir: str | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """Choose each store's price changes for each day under its budget.

    Stores ``plan`` as tab-separated files per store and day, and ``plan_summaries`` with the counts of
    null, zero and known costs. The prices come from the input tables, from the files in ``landing_dir``,
    whose rejected lines are stored too, or from the lists that ``prepare_prices`` stored in ``lists_dir``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    if lists_dir:
        prices = materialize(
            filter_stores_and_day(
                stored_prices(spark, data_dir, lists_dir), stores, day
            )
        )
        partitions = filter_stores_and_day(
            Outputs(spark, lists_dir).filed_days("price_list"), stores, day
        )
        return write_plans(prices, rules, outputs, partitions)
    intake = Intake.of(inputs, stores, day, landing_dir)
    if landing_dir:
        intake = intake.validated()
        intake.quarantine(outputs)
    prices, partitions = run_concurrently(
        spark,
        lambda: materialize(intake.prices()),
        lambda: intake.covered_days(stores, day),
    )
    return write_plans(prices, rules, outputs, partitions)


def plan_with_predicate_budget(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    predicate: str = UNDERPRICED_OR_NEW_PREDICATE,
    budget: int = DEFAULT_RULES.budget,
    budget_share: Fraction | None = Fraction(98, 100),
    stores: Sequence[str] | None = None,
    day: date | None = None,
) -> DataFrame:
    """Run ``plan_repricing`` with a SQL predicate instead of the gap rules.

    Variants with a cost but no current price fill the remaining budget and then become eligible for selection.
    """
    rules = PlanRules(predicate=predicate, budget=budget, budget_share=budget_share)
    return plan_repricing(spark, data_dir, out_dir, rules=rules, stores=stores, day=day)


def plan_by_gap_mode(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: PlanRules = CHEAP_BOOK_RULES,
    comparisons: Sequence[str] = ("<", "==", ">"),
) -> DataFrame:
    """Compare the rows that the gap rules select with each comparison operator, before applying a budget."""
    rule_sets = [replace(rules, comparison=comparison) for comparison in comparisons]
    return planning.select_by_gap(
        Intake.of(Inputs(spark, data_dir)).prices(), rule_sets
    )


def plan_by_predicate(
    spark: SparkSession, data_dir: str, *, predicate: str = THIN_MARGIN_PREDICATE
) -> DataFrame:
    """Select price changes with a SQL predicate instead of the gap rules."""
    selected = planning.filter_by_predicate(
        Intake.of(Inputs(spark, data_dir)).prices(), predicate
    )
    return selected.selectExpr(*STORE_DAY_KEY, *planning.PREDICATE_COLUMNS)


def admit_missing_old_price(
    spark: SparkSession, data_dir: str, *, budget: Budget = Fraction(98, 100)
) -> DataFrame:
    """Allocate the budget remaining after priced variants to the lowest-cost variants with no current price."""
    return planning.rank_missing_old_prices(
        materialize(Intake.of(Inputs(spark, data_dir)).distinct_costs()), budget
    )


def admit_price_drops(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: PlanRules = DEFAULT_RULES,
    budget: Budget = Fraction(3, 5),
) -> DataFrame:
    """Rank each day's price drops and report which fit within the budget and which are deferred."""
    return planning.rank_price_drops(
        materialize(Intake.of(Inputs(spark, data_dir)).prices()), rules, budget
    )


def gap_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[int] = (0, 1, 2, 3, 5, 10),
    drop_limits: Sequence[int] = (-5, -8, -12),
) -> DataFrame:
    """Count the price increases, price drops and restocks for each combination of threshold and drop limit."""
    return planning.sweep_thresholds(
        Intake.of(Inputs(spark, data_dir)).prices(), thresholds, drop_limits
    )
