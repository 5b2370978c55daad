"""Prefix sums (running totals) within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from shelfmark.operators.joins import skew_join
from shelfmark.workspace import materialize


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the sum of ``value_col`` over the preceding rows in each group, sorted by ``order_by``.

    A window partitioned by group would send the largest group to a single task. Instead, rows are range-partitioned
    and each partition is offset by the totals of the preceding ones. The partitions are materialized first because
    range boundaries are sampled and could change on recomputation.
    """
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    materialized = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_keys = [*group_by, "_range"]
    totals = materialized.groupBy(*partition_keys).agg(F.sum(value_col).alias("_total"))
    offsets = totals.select(
        *partition_keys,
        exclusive_prefix_sum("_total", group_by, ["_range"]).alias("_shift"),
    )
    local_sums = materialized.withColumn(
        "_inside", exclusive_prefix_sum(value_col, partition_keys, ["_serial"])
    )
    joined = skew_join(local_sums, offsets, partition_keys, nulls_match=True)
    return joined.select(
        *df.columns, (col("_shift") + col("_inside")).alias(output_col)
    )


def exclusive_prefix_sum(
    value_col: str, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Return the exclusive prefix sum as a plain window expression, for groups of bounded size."""
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - col(value_col)
