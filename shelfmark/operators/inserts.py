"""Validate a batch against table constraints, with the same results as inserting its rows one at a time.

Each row *claims* one value per primary or unique key. It is inserted unless a stored row already has one of those
values, and a rejected row does not block later rows. A row's outcome can therefore depend on an arbitrarily long
chain of conflicts among earlier rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    size,
    struct,
    when,
)

from shelfmark.functions.identities import build_composite_key
from shelfmark.operators.constraints import Constraints
from shelfmark.operators.joins import skew_join
from shelfmark.operators.numbering import number_rows
from shelfmark.workspace import run_concurrently, materialize

INSERTED = "inserted"
MAX_SEQUENTIAL_ROWS = 200_000


def build_key_claim(key: Sequence[str], replacing: str | None = None) -> Column:
    """Build a row's composite key value. It is null if any part is null or the ``replacing`` row has the same value."""
    value = build_composite_key(*map(col, key))
    return (
        nullif(value, build_composite_key(*(col(replacing)[column] for column in key)))
        if replacing
        else value
    )


def validate_inserts(
    rows: DataFrame,
    constraints: Constraints,
    order: Sequence[Column | str],
    lookup_existing: Callable[[DataFrame], DataFrame],
    walk_rows: int = MAX_SEQUENTIAL_ROWS,
    replacing: str | None = None,
) -> DataFrame:
    """Return each row with the ``outcome`` it would have if the rows were inserted sequentially in ``order``.

    The outcome is the first violation among 'not_null', 'primary_key' and 'unique', with its ``broken_columns``, or
    'inserted' if there is none. ``held`` is the conflicting row in the table at the time of the insert. Primary key
    columns are implicitly NOT NULL; a unique key that contains a null never conflicts.

    ``lookup_existing`` takes a DataFrame of one key's columns and returns the existing rows that match those values.
    ``replacing`` names a column containing the existing row that each row replaces, whose key values it may reuse.
    """
    keys = {f"_claim_{index}": key for index, key in enumerate(constraints.keys)}
    key_exprs = {
        key_col: build_key_claim(key, replacing) for key_col, key in keys.items()
    }
    null_columns = array_compact(
        array(*(when(isnull(column), column) for column in constraints.required))
    )
    # _position is only a tiebreaker that lets the sort split many equal rows across partitions. It is deterministic
    # because it is materialized.
    rows_with_id = materialize(
        rows.withColumn("_position", monotonically_increasing_id())
    )
    numbered_rows = number_rows(rows_with_id, [], [*order, "_position"], "_turn").drop(
        "_position"
    )

    def load_existing_rows(key_col: str) -> DataFrame:
        return materialize(
            lookup_existing(rows_with_id.select(*keys[key_col]))
        ).withColumns(key_exprs | {"_turn": lit(0)})

    existing_by_key = dict(
        zip(
            keys,
            run_concurrently(
                rows.sparkSession,
                *(partial(load_existing_rows, key_col) for key_col in keys),
            ),
        )
    )
    complete_rows = (
        numbered_rows.where(size(null_columns) == 0)
        .withColumns(key_exprs)
        .select("_turn", *keys)
    )
    candidates = materialize(
        _deduplicate_candidates(
            _drop_conflicting_candidates(complete_rows, existing_by_key)
        )
    )
    inserted = materialize(
        numbered_rows.join(_winners(candidates, walk_rows), "_turn", "left_semi")
    ).withColumns(key_exprs)

    def build_result(outcome: str, columns: Column, conflicting_row: Column) -> Column:
        return struct(
            lit(outcome).alias("outcome"),
            columns.alias("broken_columns"),
            conflicting_row.alias("held"),
        )

    def validate_key(
        pending: DataFrame, key_col: str, is_inserted: Column
    ) -> DataFrame:
        key_owner = struct("_turn", struct(*rows.columns).alias("row")).alias("_holder")
        used_keys = (
            existing_by_key[key_col]
            .select(key_col, key_owner)
            .union(inserted.select(key_col, key_owner))
        )
        violation = build_result(
            constraints.keys[keys[key_col]],
            lit(list(keys[key_col])),
            col("_holder.row"),
        )
        result = (
            when(
                size(null_columns) > 0,
                build_result("not_null", null_columns, lit(None)),
            )
            .when(expr("_holder._turn < _turn"), violation)
            .when(is_inserted, build_result(INSERTED, lit(None), lit(None)))
        )
        joined = skew_join(
            pending.withColumn(key_col, key_exprs[key_col]),
            used_keys,
            [key_col],
            "left",
        )
        return joined.withColumn("_verdict", result).select(
            *numbered_rows.columns, "_verdict.*"
        )

    # The first key resolves nearly all rows. Only unresolved rows are shuffled again to join on the next key.
    *leading_key_cols, last_key_col = keys
    resolved, pending = [], numbered_rows
    for key_col in leading_key_cols:
        validated = materialize(
            validate_key(pending, key_col, is_inserted=expr("_holder._turn = _turn"))
        )
        resolved.append(validated.where("outcome IS NOT NULL"))
        pending = validated.where("outcome IS NULL").select(numbered_rows.columns)
    return reduce(
        DataFrame.union,
        [*resolved, validate_key(pending, last_key_col, is_inserted=lit(True))],
    ).drop("_turn")


def _deduplicate_candidates(contenders: DataFrame) -> DataFrame:
    """Keep the earliest candidate for each combination of key values.

    Later duplicates always conflict, either with that candidate or with the row that caused its rejection.
    Candidates whose keys are all null are not deduplicated.
    """
    keyless_row_id = when(size(_claimed_keys(contenders)) == 0, col("_turn"))
    earliest_rows = contenders.groupBy(*contenders.columns[1:], keyless_row_id).agg(
        F.min("_turn").alias("_turn")
    )
    return earliest_rows.select(contenders.columns)


def _winners(contenders: DataFrame, walk_rows: int) -> DataFrame:
    """Resolve key conflicts among the candidates and return those that are inserted.

    Two steps alternate until no candidates remain. The parallel step accepts every candidate with no earlier conflict,
    which covers nearly all rows in practice but advances a conflict chain by only one link. The sequential step
    processes up to ``walk_rows`` candidates in order, regardless of chain length.
    """
    accepted = []
    for step in cycle(
        [
            _filter_first_for_all_keys,
            partial(_resolve_earliest_candidates, most=walk_rows),
        ]
    ):
        accepted.append(materialize(step(contenders)))
        pending = contenders.where(size(_claimed_keys(contenders)) > 0)
        contenders = materialize(
            _drop_conflicting_candidates(
                pending, dict.fromkeys(contenders.columns[1:], accepted[-1])
            )
        )
        if contenders.isEmpty():
            return reduce(DataFrame.union, accepted)


def _filter_first_for_all_keys(contenders: DataFrame) -> DataFrame:
    key_values = contenders.select(
        "_turn", posexplode(array(contenders.columns[1:]))
    ).dropna()
    first_occurrence_counts = (
        key_values.groupBy("pos", "col")
        .agg(F.min("_turn").alias("_turn"))
        .groupBy("_turn")
        .count()
    )
    joined = contenders.join(first_occurrence_counts, "_turn", "left")
    return joined.where(
        coalesce("count", lit(0)) == size(_claimed_keys(contenders))
    ).drop("count")


def _resolve_earliest_candidates(contenders: DataFrame, most: int) -> DataFrame:
    """Return the accepted rows among the first ``most`` candidates. Later candidates cannot affect their outcome."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used_keys = set()
        for batch in batches:
            accepted_mask = []
            for row in batch.drop_columns("_turn").to_pylist():
                row_keys = {
                    (key, value) for key, value in row.items() if value is not None
                }
                accepted_mask.append(used_keys.isdisjoint(row_keys))
                used_keys.update(row_keys if accepted_mask[-1] else ())
            yield batch.filter(pa.array(accepted_mask, pa.bool_()))

    if contenders.count() > most:
        contenders = (
            number_rows(contenders, [], ["_turn"], "_place")
            .where(col("_place") <= most)
            .drop("_place")
        )
    return (
        contenders.repartition(1)
        .sortWithinPartitions("_turn")
        .mapInArrow(filter_batches, contenders.schema)
    )


def _drop_conflicting_candidates(
    contenders: DataFrame, existing_by_key: dict[str, DataFrame]
) -> DataFrame:
    for key_col, rows in existing_by_key.items():
        contenders = skew_join(contenders, rows.select(key_col), [key_col], "left_anti")
    return contenders


def _claimed_keys(contenders: DataFrame) -> Column:
    return array_compact(array(contenders.columns[1:]))
