"""Validate a batch of updates to existing rows against a table's constraints."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from shelfmark.operators.constraints import Constraints, require_columns
from shelfmark.operators.inserts import INSERTED, build_key_claim, validate_inserts
from shelfmark.operators.table_edits import update_rows
from shelfmark.workspace import materialize

UPDATED = "updated"
UNCHANGED = "unchanged"
DELETED = "deleted"


def validate_updates(
    changes: DataFrame,
    on: Sequence[str],
    order_by: Sequence[str],
    constraints: Constraints,
    lookup: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the proposed and ``previous`` state of each existing row that matches ``changes`` on the ``on`` columns.

    Each column takes its latest non-null value by ``order_by``, so an update cannot set a column to null. The
    ``outcome`` is 'updated' or 'unchanged', unless the new key value belongs to another row or was claimed by an
    earlier change. In that case the whole row is rejected, with ``broken_columns`` and the conflicting row in ``held``,
    as in ``validate_inserts``. A released key value only becomes available in the next batch, so two rows cannot swap
    keys within one batch.

    Raises:
        ValueError: ``changes`` sets a column that the table lacks, or one of a wider type.
    """
    existing = lookup(changes.select(*on))
    with_previous = existing.withColumns(
        {"previous": struct(*existing.columns), "_asked": lit(None)}
    )
    proposed = update_rows(
        with_previous, changes.withColumn("_asked", struct(*order_by)), on, order_by
    )
    require_columns(proposed.drop("previous", "_asked"), existing)

    def mark_accepted(df: DataFrame) -> DataFrame:
        outcome = when(
            struct(*existing.columns).eqNullSafe(col("previous")), UNCHANGED
        ).otherwise(UPDATED)
        null_row = lit(None).cast(existing.schema.toNullable())
        return df.withColumns(
            {
                "outcome": outcome,
                "broken_columns": lit(None).cast("array<string>"),
                "held": null_row,
            }
        )

    affected_constraints = constraints.keys_among(
        set(changes.columns) - {*on, *order_by}
    )
    if not affected_constraints.keys:
        return mark_accepted(proposed).drop("_asked")

    def lookup_conflicts(keys: DataFrame) -> DataFrame:
        return lookup(keys).unionByName(proposed.limit(0), allowMissingColumns=True)

    proposed = materialize(proposed)
    has_key_change = isnotnull(
        coalesce(
            *(build_key_claim(key, "previous") for key in affected_constraints.keys)
        )
    )
    validated = validate_inserts(
        proposed.where(has_key_change),
        affected_constraints,
        ["_asked", "previous"],
        lookup_conflicts,
        replacing="previous",
    )
    validated = validated.withColumn(
        "held", col("held").dropFields("previous", "_asked")
    )
    return (
        mark_accepted(proposed.where(~has_key_change))
        .unionByName(validated.replace(INSERTED, UPDATED, "outcome"))
        .drop("_asked")
    )
