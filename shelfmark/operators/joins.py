"""Join helpers that handle data skew and unexpectedly large tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfmark.workspace import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_SUMMARY_ROWS = 16_000
ROWS_PER_SALT = 50_000

_SAMPLES_PER_SALT = 50


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it is within ``max_rows`` and ``MAX_BROADCAST_BYTES``.

    The input is computed once and measured on an executor; larger inputs fall back to a shuffle join. The
    decision is made up front because adaptive query execution (AQE) has already shuffled the large side by
    the time it detects that the other side is small.
    """
    materialized = materialize(df)
    row_sizes = (
        materialized.selectExpr(f"{_row_size_sql(materialized)} AS bytes")
        .coalesce(1)
        .limit(max_rows + 1)
    )
    row_count, total_bytes = row_sizes.agg(count("*"), F.sum("bytes")).first()
    if row_count == 0:
        return materialized.where(lit(False))
    return (
        broadcast(materialized)
        if row_count <= max_rows and total_bytes <= MAX_BROADCAST_BYTES
        else materialized
    )


def broadcast_summary(
    summary: DataFrame, max_rows: int = MAX_SUMMARY_ROWS
) -> DataFrame:
    """Broadcast a small summary (a few narrow rows per store, day or task) without writing it to storage.

    At most ``MAX_BROADCAST_BYTES`` are collected to the driver, because rows over the per-row size limit are
    replaced with nulls. Falls back to ``broadcast_if_small`` if there are too many rows or any row is too large.
    """
    fits_sql = f"{_row_size_sql(summary)} <= {MAX_BROADCAST_BYTES // (max_rows + 1)}"
    masked_columns = (
        f"if({fits_sql}, `{name}`, NULL) AS `{name}`" for name in summary.columns
    )
    arrow_table = (
        summary.selectExpr(f"nullif({fits_sql}, false) AS _fits", *masked_columns)
        .limit(max_rows + 1)
        .toArrow()
    )
    if len(arrow_table) > max_rows or arrow_table["_fits"].null_count:
        return broadcast_if_small(summary)
    if len(arrow_table) == 0:
        return summary.where(lit(False))
    return broadcast(
        summary.sparkSession.createDataFrame(
            arrow_table.drop_columns("_fits"), summary.schema
        )
    )


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Drop non-matching rows ahead of a join with materialized integer ``keys``, if the keys can be broadcast."""
    can_broadcast = keys.coalesce(1).limit(max_rows + 1).count() <= max_rows
    return df.join(broadcast(keys), keys.columns, "left_semi") if can_broadcast else df


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an equi-join that lets AQE split hot keys across tasks.

    Spark splits a skewed partition only when both sides read directly from a shuffle, which is not the case
    when one was just aggregated on the join keys. Adding a hash of the keys to the join condition restores that
    plan shape and gives the sort a well-distributed leading column. Outer, semi and anti joins split only ``left``.
    """
    key_hash = xxhash64(*keys)
    keys = ["_digest", *keys]
    right_aliases = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    condition = expr(
        " AND ".join(
            f"{key} {equality_op} {alias}" for key, alias in right_aliases.items()
        )
    )
    right = right.withColumn("_digest", key_hash).withColumnsRenamed(right_aliases)
    return (
        left.withColumn("_digest", key_hash)
        .join(right, condition, how)
        .drop("_digest", *right_aliases.values())
    )


def anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose keys are not in ``right``. Handles skew on either side."""
    return skew_join(
        left, right.select(*keys).distinct(), keys, "left_anti", nulls_match=nulls_match
    )


def find_skewed_keys(
    df: DataFrame,
    keys: Sequence[str],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return the keys of ``prepare(df)`` with too many rows for one task, and the number of ``salts`` for each.

    Row counts are estimated from a sample, taken before ``prepare`` to keep it cheap. The estimates affect only
    how ``salted_join`` distributes its work, never its result.
    """
    max_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = prepare(df.sample(fraction=_SAMPLES_PER_SALT / rows_per_salt, seed=0))
    num_salts = expr(
        f"CAST(least(count(*) div {_SAMPLES_PER_SALT}, {max_salts}) AS int) AS salts"
    )
    return broadcast_summary(sample.groupBy(*keys).agg(num_salts).where("salts > 1"))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skewed_keys: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting ``skewed_keys`` to spread their distinct ``right`` rows across tasks.

    AQE cannot split the right side of a left join. Each right row is salted by a hash of its values, which is
    deterministic across task retries, and left rows are replicated for every salt of their key. A skewed key is
    known to have a match, so its unmatched replicas are dropped.
    """
    if skewed_keys.isEmpty():
        return skew_join(left, right, keys, how)
    num_salts = expr("coalesce(salts, 1)")
    replicated_left = left.join(skewed_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    salted_right = right.withColumn("_spread", F.hash(*right.columns)).join(
        skewed_keys, keys, "left"
    )
    salted_right = salted_right.withColumn("_salt", pmod("_spread", num_salts)).drop(
        "salts"
    )
    joined = skew_join(replicated_left, salted_right, [*keys, "_salt"], how).where(
        "salts IS NULL OR _spread IS NOT NULL"
    )
    return joined.selectExpr(*dict.fromkeys([*left.columns, *right.columns]))


def full_outer_join(
    left: DataFrame, right: DataFrame, side_names: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Perform a null-safe full outer join on all shared columns.

    ``side`` is 'both' or the name of the only side that has the row. The result is the union of an inner join
    and two anti joins, because Spark never splits skewed partitions in a full outer join.
    """
    join_keys = [column for column in left.columns if column in right.columns]
    merged = skew_join(left, right, join_keys, nulls_match=True).withColumn(
        "side", lit("both")
    )
    for side_name, df, other_df in (
        (side_names[0], left, right),
        (side_names[1], right, left),
    ):
        unmatched = anti_join(df, other_df, join_keys, nulls_match=True).withColumn(
            "side", lit(side_name)
        )
        merged = merged.unionByName(unmatched, allowMissingColumns=True)
    return merged


def _row_size_sql(df: DataFrame) -> str:
    """Build SQL that estimates a row's size in memory: 8 bytes per column, plus its variable-length values."""
    size_exprs = [f"{8 * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(CAST(`{name}` AS string)), 0)")
    return " + ".join(size_exprs)
