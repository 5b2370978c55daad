"""Define table constraints and report violations. The ``inserts`` module enforces them at load time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)


@dataclass(frozen=True)
class Constraints:
    """A table's primary key, unique (single-column or composite) and not-null constraints."""

    primary_key: Sequence[str] = ()
    unique: Sequence[str | Sequence[str]] = ()
    not_null: Sequence[str] = ()

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        """The columns of each unique constraint."""
        return [(key,) if isinstance(key, str) else tuple(key) for key in self.unique]

    @property
    def keys(self) -> dict[tuple[str, ...], str]:
        """A mapping from each distinct key to its constraint type, with the primary key first."""
        primary = {tuple(self.primary_key): "primary_key"} if self.primary_key else {}
        return primary | {
            key: "unique" for key in self.unique_keys if key not in primary
        }

    @property
    def required(self) -> list[str]:
        """The columns that must be non-null in an inserted row."""
        return list(dict.fromkeys([*self.primary_key, *self.not_null]))

    def keys_among(self, columns: set[str]) -> Constraints:
        """Return only the primary key and unique constraints that include any of ``columns``."""
        unique = [key for key in self.unique_keys if columns.intersection(key)]
        return Constraints(
            self.primary_key if columns.intersection(self.primary_key) else (), unique
        )


def find_violations(
    df: DataFrame, constraints: Constraints, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per duplicate key and per violated not-null constraint in each group, using one aggregation.

    Keys containing nulls never count as duplicates. Composite key values are joined with commas.
    """

    def build_check(rule: str, columns: Sequence[str], value: Column) -> Column:
        return struct(
            lit(rule).alias("rule"),
            lit(",".join(columns)).alias("column_name"),
            value.alias("value"),
        )

    def build_key(columns: Sequence[str]) -> Column:
        parts = [col(column).cast("string") for column in columns]
        return when(concat(*parts).isNotNull(), array(*parts))

    empty_array = array().cast("array<string>")
    checks = [
        build_check("unique", columns, build_key(columns))
        for columns in constraints.unique_keys
    ]
    checks += [
        build_check("not_null", [column], when(isnull(column), empty_array))
        for column in constraints.not_null
    ]
    if constraints.primary_key:
        checks.append(
            build_check(
                "primary_key",
                constraints.primary_key,
                build_key(constraints.primary_key),
            )
        )
    if not checks:
        raise ValueError("There is no constraint to check.")

    candidates = df.select(*group_by, inline(array(*checks))).where("value IS NOT NULL")
    counts = candidates.groupBy(*group_by, "rule", "column_name", "value").agg(
        count("*").alias("row_count")
    )
    return counts.where("row_count > 1 OR rule = 'not_null'").selectExpr(
        *group_by,
        "rule",
        "column_name",
        "array_join(value, ',') AS bad_value",
        "row_count",
    )


def require_columns(df: DataFrame, table: DataFrame) -> DataFrame:
    """Validate ``df`` against the schema of ``table`` and reorder its columns to match.

    Raises:
        ValueError: the column names or types differ.
    """
    if sorted(df.dtypes) != sorted(table.dtypes):
        raise ValueError(
            f"The load has the columns {df.dtypes}, but the table has {table.dtypes}."
        )
    return df.selectExpr(*table.columns)
