"""Consecutive row numbers and running totals within groups of any size.

A window partitioned by store would send the largest store to a single task. These operators split each
group into ordered blocks, number the blocks in parallel and offset each by the size of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from shelfmark.operators.joins import broadcast_summary
from shelfmark.workspace import materialize

BLOCK_ROWS = 16_384


def number_rows(
    rows: DataFrame, within: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group, sorted by ``order``.

    The ``within`` columns must not be null. The sorted rows are materialized before they are counted, because
    range partition boundaries are sampled and could change on recomputation.
    """
    sorted_df = rows.repartitionByRange(*within, *order).sortWithinPartitions(
        *within, *order
    )
    materialized = materialize(
        sorted_df.withColumns(
            {"_piece": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    block_stats = materialized.groupBy(*within, "_piece").agg(
        count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    offsets = block_stats.select(
        *within, "_piece", (_block_offset(within) - col("_first") + 1).alias("_shift")
    )
    numbered = materialized.join(broadcast_summary(offsets), [*within, "_piece"])
    return numbered.selectExpr(*rows.columns, f"_serial + _shift AS {name}")


def with_dense_index(
    rows: DataFrame,
    within: Sequence[str],
    position_col: str,
    name: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add column ``name`` with a 0-based index within each group, ordered by the unique ``position_col``.

    Blocks are derived from the existing positions, so no sampling or materialization is needed.
    """
    block_key = [*within, "_piece"]
    bucketed = rows.withColumn("_piece", expr(f"{position_col} div {block_rows}"))
    block_sizes = bucketed.groupBy(*block_key).agg(count("*").alias("_size"))
    offsets = block_sizes.select(*block_key, _block_offset(within).alias("_shift"))
    index = (
        row_number().over(Window.partitionBy(*block_key).orderBy(position_col))
        + col("_shift")
        - 1
    )
    return bucketed.join(offsets, block_key).select(*rows.columns, index.alias(name))


def with_running_total(
    rows: DataFrame,
    within: Sequence[str],
    position_col: str,
    amount_col: str,
    name: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add column ``name``, the inclusive running sum of ``amount_col`` per group, by the unique ``position_col``."""
    block_key = [*within, "_piece"]
    bucketed = rows.withColumn("_piece", expr(f"{position_col} div {block_rows}"))
    block_totals = bucketed.groupBy(*block_key).agg(F.sum(amount_col).alias("_size"))
    offsets = block_totals.select(*block_key, _block_offset(within).alias("_shift"))
    running_total = F.sum(amount_col).over(
        Window.partitionBy(*block_key).orderBy(position_col)
    ) + col("_shift")
    return bucketed.join(offsets, block_key).select(
        *rows.columns, running_total.alias(name)
    )


def _block_offset(within: Sequence[str]) -> Column:
    return F.sum("_size").over(Window.partitionBy(*within).orderBy("_piece")) - col(
        "_size"
    )
