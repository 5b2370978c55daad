"""Bulk updates and deletes by key on a flat table. Each operation returns the table's next snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, max_by, struct, when

from shelfmark.operators.joins import skew_join, anti_join


def update_rows(
    table: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Update all rows that match ``changes`` on ``keys`` with the value columns of ``changes``.

    Each column takes its latest non-null value by ``order_by``, or keeps its current value if there is none.

    Raises:
        ValueError: ``changes`` sets a column that the table does not have.
    """
    columns = [column for column in changes.columns if column not in (*keys, *order_by)]
    if unknown_columns := sorted(set(columns) - set(table.columns)):
        raise ValueError(f"The table has no column {', '.join(unknown_columns)}.")
    latest_values = [
        max_by(column, when(isnotnull(column), struct(*order_by))).alias(
            f"_new_{column}"
        )
        for column in columns
    ]
    joined = skew_join(table, changes.groupBy(*keys).agg(*latest_values), keys, "left")
    updated = joined.withColumns(
        {column: coalesce(f"_new_{column}", column) for column in columns}
    )
    return updated.selectExpr(*table.columns)


def delete_rows(table: DataFrame, delete_keys: DataFrame) -> DataFrame:
    """Remove the rows that match ``delete_keys``, using all of its columns as the join key."""
    return anti_join(table, delete_keys, delete_keys.columns)
