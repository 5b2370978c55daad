"""Apply cost updates to catalog variants.

An update with a cost sets the sale price derived from that cost, and restocks an out-of-stock variant if
the price changes. A cost of 0 marks the variant as sold out. Later updates depend on the effect of
earlier ones, which is computed with window functions over the work order instead of a loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    last,
    lit,
    struct,
    when,
)

from shelfmark.functions.money import compare_at_price, compute_sale_price
from shelfmark.functions.tiers import DEFAULT_STOCK, cost_tier
from shelfmark.operators.catalog import flatten_variants, merge_variants
from shelfmark.operators.joins import broadcast_summary
from shelfmark.operators.numbering import BLOCK_ROWS
from shelfmark.operators.stores import with_settings
from shelfmark.schemas import MONEY_TYPE, VARIANT_KEY

CHANGE_SCHEMA = f"""store string, work_no bigint, tier int, product_id bigint, variant_id bigint,
    basic_price {MONEY_TYPE}, outcome string, old_price {MONEY_TYPE}, old_quantity int, new_price {MONEY_TYPE},
    new_quantity int, compare_at_price {MONEY_TYPE}"""

_OUTCOME_EXPR = """CASE WHEN basic_price IS NULL THEN 'skipped'
                   WHEN known IS NULL THEN 'unknown'
                   WHEN basic_price = 0 THEN 'sold_out'
                   WHEN asked IS NULL THEN 'skipped'
                   WHEN asked = old_price THEN 'unchanged'
                   ELSE 'repriced' END"""

# All updates of a non-skewed variant share a single segment with this id.
_UNSPLIT_SEGMENT = -1
_SEGMENT_KEY = ["variant_id", "product_id", "store", "stretch"]


def apply_updates(
    work: DataFrame,
    catalog: DataFrame,
    profiles: DataFrame,
    *,
    restock_unchanged: bool = False,
    keep: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one change record per ordered update, with its ``outcome`` and the variant's state before and after.

    The outcome is 'skipped' (no cost), 'unknown' (no such variant or store), 'sold_out', 'unchanged' or
    'repriced'.

    Args:
        restock_unchanged: restock a variant even if its price does not change.
        keep: additional columns of ``work`` to pass through.
        block_rows: skew threshold. A variant with more updates than this is split into segments that are
            replayed in parallel, each starting from the end state of the preceding segments.
    """
    hot_keys = broadcast_summary(
        work.groupBy(*VARIANT_KEY).count().where(col("count") > block_rows)
    )
    updates = (
        _with_requested_price(work, profiles)
        .join(hot_keys, VARIANT_KEY, "left")
        .withColumn(
            "stretch",
            expr(f"if(count IS NULL, {_UNSPLIT_SEGMENT}, work_no div {block_rows})"),
        )
    )
    variant_states = _get_variant_states(catalog, profiles)
    start_states = variant_states.withColumn("stretch", lit(_UNSPLIT_SEGMENT))
    if not hot_keys.isEmpty():
        start_states = start_states.unionByName(
            _get_segment_start_states(
                updates.where("count IS NOT NULL"), variant_states, restock_unchanged
            )
        )

    preceding = _earlier(_SEGMENT_KEY, "work_no")
    is_restock = col("outcome").isin(
        "repriced", *(["unchanged"] if restock_unchanged else [])
    )
    stock = _resolve_stock(
        sold_at=F.max(expr("if(outcome = 'sold_out', work_no, NULL)")).over(preceding),
        restocked_at=F.max(when(is_restock, col("work_no"))).over(preceding),
    )
    list_price = compare_at_price(col("asked"), col("variant_id"))
    replayed = (
        updates.join(start_states.withColumn("known", lit(True)), _SEGMENT_KEY, "left")
        .withColumn(
            "old_price",
            coalesce(last("asked", ignorenulls=True).over(preceding), "price"),
        )
        .withColumn("outcome", expr(_OUTCOME_EXPR))
        .withColumns(
            {
                "old_quantity": stock,
                "applied": _is_applied(),
                "restocks": is_restock,
                "list_price": list_price,
            }
        )
    )
    return replayed.selectExpr(
        "store",
        "work_no",
        "tier",
        "product_id",
        "variant_id",
        "basic_price",
        "outcome",
        "if(applied, old_price, NULL) AS old_price",
        "if(applied, old_quantity, NULL) AS old_quantity",
        "if(applied, coalesce(asked, old_price), NULL) AS new_price",
        f"""CASE WHEN outcome = 'sold_out' THEN 0
                 WHEN restocks AND coalesce(old_quantity, 0) = 0 THEN {DEFAULT_STOCK}
                 WHEN applied THEN old_quantity END AS new_quantity""",
        "if(outcome = 'repriced', list_price, NULL) AS compare_at_price",
        *keep,
    )


def applied(changes: DataFrame) -> DataFrame:
    """Return the changes that were applied to a variant."""
    return changes.where(_is_applied())


def net_changes(changes: DataFrame, *within: str) -> DataFrame:
    """Collapse applied changes to one row per variant and ``within`` group, with its initial and final state."""
    agg_exprs = [
        "min_by(old_price, work_no) AS old_price",
        "min_by(old_quantity, work_no) AS old_quantity",
        "max_by(new_price, work_no) AS new_price",
        "max_by(new_quantity, work_no) AS new_quantity",
        "count(*) AS applied_rows",
        "count_if(outcome = 'repriced') AS repriced_rows",
        "max(tier) AS last_tier",
        "max_by(compare_at_price, if(outcome = 'repriced', work_no, NULL)) AS compare_at_price",
    ]
    return (
        applied(changes)
        .groupBy("store", *within, "product_id", "variant_id")
        .agg(*map(expr, agg_exprs))
    )


def apply_costs(costs: DataFrame, catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the ``net_changes`` of applying a plain list's distinct, non-negative costs in ascending order.

    In that order a sell-out can only come first and the highest cost sets the price, so a single
    aggregation is enough to determine the result.
    """
    valid_costs = (
        costs.where("basic_price >= 0").select(*VARIANT_KEY, "basic_price").distinct()
    )
    agg_exprs = [
        "count(*) AS applied_rows",
        "max(basic_price) AS top_cost",
        "bool_or(basic_price = 0) AS sold",
        "max_by(asked, basic_price) AS asked",
        "min(asked) != max(asked) AS varied",
    ]
    summary = (
        _with_requested_price(valid_costs, profiles)
        .groupBy(*VARIANT_KEY)
        .agg(*map(expr, agg_exprs))
    )
    is_repriced = expr("varied OR (asked IS NOT NULL AND NOT asked <=> price)")
    return summary.join(_get_variant_states(catalog, profiles), VARIANT_KEY).select(
        *VARIANT_KEY,
        "applied_rows",
        cost_tier(col("top_cost")).alias("last_tier"),
        expr("price AS old_price"),
        expr("stock AS old_quantity"),
        expr("coalesce(asked, price) AS new_price"),
        _resolve_stock(
            sold_at=when(col("sold"), 0), restocked_at=when(is_repriced, 1)
        ).alias("new_quantity"),
        when(is_repriced, compare_at_price(col("asked"), col("variant_id"))).alias(
            "compare_at_price"
        ),
    )


def apply_net_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the output of ``net_changes`` into the nested catalog."""
    updates = changes.selectExpr(
        *VARIANT_KEY,
        "new_price AS price",
        "new_quantity AS inventory_quantity",
        "compare_at_price",
    )
    return merge_variants(catalog, updates)


def find_revised_states(
    changes: DataFrame, is_latest: Column, start: DataFrame, current: DataFrame
) -> DataFrame:
    """Return the target state of variants whose ``current`` state differs from the latest list revision's result.

    ``changes`` covers all revisions, identified by ``run_id`` and each applied to the baseline catalog ``start``.
    A variant that the latest revision does not touch reverts to its baseline state. It is ``superseded`` if its
    current state matches neither the baseline nor any revision, which means that another job modified it.
    """
    fields = ["price", "inventory_quantity", "compare_at_price"]

    def select_states(catalog: DataFrame, alias: str) -> DataFrame:
        return flatten_variants(catalog, *fields).select(
            *VARIANT_KEY, struct(*fields).alias(alias)
        )

    values = (
        col("new_price"),
        col("new_quantity"),
        coalesce("compare_at_price", "original.compare_at_price"),
    )
    end_state = struct(*(value.alias(field) for field, value in zip(fields, values)))
    revisions = net_changes(changes, "run_id").join(
        select_states(start, "original"), VARIANT_KEY
    )
    target_states = revisions.groupBy(*VARIANT_KEY, "original").agg(
        coalesce(F.max(when(is_latest, end_state)), "original").alias("wanted"),
        collect_set(end_state).alias("revised"),
    )
    mismatched = target_states.join(select_states(current, "found"), VARIANT_KEY).where(
        "found != wanted"
    )
    superseded_expr = (
        "found != original AND NOT array_contains(revised, found) AS superseded"
    )
    return mismatched.selectExpr(*VARIANT_KEY, "wanted.*", superseded_expr)


def with_markup_settings(updates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the ``rate`` and ``margin`` of each row's store, or nulls if the store has no profile."""
    return with_settings(updates, profiles, "rate", "margin", how="left")


def _is_applied() -> Column:
    return expr("outcome IN ('repriced', 'unchanged', 'sold_out')")


def _with_requested_price(updates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``asked``, the sale price that an update requests, or null if it does not request one."""
    cost = col("basic_price")
    requested_price = when(
        cost != 0, compute_sale_price(cost, col("rate"), col("margin"))
    )
    return with_markup_settings(updates, profiles).withColumn("asked", requested_price)


def _get_variant_states(catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the ``price`` and ``stock`` of every variant whose store has a profile."""
    return with_settings(
        flatten_variants(catalog, "price", stock="inventory_quantity"),
        profiles,
        how="left_semi",
    )


def _earlier(group: list[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*group)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _resolve_stock(sold_at: Column, restocked_at: Column) -> Column:
    """Compute the resulting ``stock`` from the positions of the latest sell-out and restock updates."""
    was_out_of_stock = sold_at.isNotNull() | expr("coalesce(stock, 0) = 0")
    return (
        when(sold_at > coalesce(restocked_at, lit(-1)), 0)
        .when(restocked_at.isNotNull() & was_out_of_stock, DEFAULT_STOCK)
        .otherwise(col("stock"))
    )


def _get_segment_start_states(
    updates: DataFrame, shelf: DataFrame, restock_unchanged: bool
) -> DataFrame:
    """Return each variant's ``price`` and ``stock`` at the start of each segment of its updates.

    Within a segment, only the outcome of the first requested price depends on earlier segments. Each segment
    is therefore aggregated to one summary row, and a window over those rows derives the start states.
    """
    previous_price = last("asked", ignorenulls=True).over(
        _earlier(_SEGMENT_KEY, "work_no")
    )
    updates = updates.withColumns(
        {
            "previous": previous_price,
            "asked_at": expr("if(asked IS NULL, NULL, work_no)"),
        }
    )
    agg_exprs = [
        "min(asked_at) AS first_at",
        "min_by(asked, asked_at) AS first_asked",
        "max_by(asked, asked_at) AS last_asked",
        f"max(if({restock_unchanged} OR asked != previous, asked_at, NULL)) AS restocked_at",
        "max(if(basic_price = 0, work_no, NULL)) AS sold_at",
    ]
    preceding = _earlier(VARIANT_KEY, "stretch")
    segments = (
        updates.groupBy(*_SEGMENT_KEY)
        .agg(*map(expr, agg_exprs))
        .join(shelf, VARIANT_KEY)
        .withColumn(
            "price",
            coalesce(last("last_asked", ignorenulls=True).over(preceding), "price"),
        )
        .withColumn(
            "restocked_at",
            expr("greatest(restocked_at, if(first_asked <=> price, NULL, first_at))"),
        )
    )
    stock = _resolve_stock(
        F.max("sold_at").over(preceding), F.max("restocked_at").over(preceding)
    )
    return segments.select(*_SEGMENT_KEY, "price", stock.alias("stock"))
