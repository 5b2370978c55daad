"""Size-balanced sharding that uses the leaves of a k-d tree to cluster documents with similar metadata.

Each node is split at the byte-weighted median of its widest dimension, so a reader that filters by language or
document length can skip most shards. All nodes of a level are split together. Their exact medians are found by
iteratively refining weighted histograms, which are pre-aggregated within each task: building the tree shuffles no
documents and collects only a bounded number of bins. Only built-in Spark functions are used.

A tree with too many leaves for a level-by-level search is built recursively, one half at a time, so the number of
shards is unbounded.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    floor,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from shelfmark.llm.prefix_sums import with_exclusive_prefix_sum
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.workspace import materialize, materialize_by_step

MAX_SHARDS_PER_PASS = 1 << 16

_BINS_PER_PASS = 1 << 15
_MIN_BINS = 16
_GRID_CELLS = 1 << 20
_TIEBREAKER_BITS = 40
_SPLITS_SCHEMA = "array<struct<shard int, shards int, dimension int, low long, high long, wanted double, cut long>>"


@dataclass(frozen=True)
class _Split:
    """State of the median search for the node that covers ``shards`` shards starting at ``shard``.

    The median is at byte offset ``wanted`` within the key range ``[low, high]``. Keys greater than or equal to ``cut``
    go to the right child.
    """

    shard: int
    shards: int
    dimension: int
    low: int
    high: int
    wanted: float
    cut: int | None = None


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    size: Column | str,
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    key: str = "doc_id",
    shards_at_once: int = MAX_SHARDS_PER_PASS,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the contiguous zero-based row index within the shard, ordered by ``key``.

    Pass either the number of ``shards`` or the ``target_bytes`` per shard. Each shard's size differs from the mean by
    at most the largest ``size``. All columns are materialized, so drop text columns first. ``shards_at_once`` limits
    the size of the subtrees that are built level by level, and does not affect the result.

    Numeric dimensions are min-max scaled over all rows. Other dimensions are treated as categorical and ordered by
    hash. Null and non-finite values sort first. Ties are broken by a hash of ``key``, so a large group of rows with
    identical values is split like any other. Rows with a duplicate key, including null, are distributed by their input
    position and get distinct slots. A null or negative size counts as 0. Existing ``shard`` and ``slot`` columns are
    replaced. Empty input returns no rows.
    """
    if (shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError(
            "Give at least one dimension, and either shards or target_bytes."
        )
    points = docs.select(
        struct(*(f"`{name}`" for name in docs.drop("shard", "slot").columns)).alias(
            "row"
        ),
        col(key).alias("id"),
        greatest(size, lit(0)).cast("long").alias("size"),
        *(
            _to_coordinate(docs, dimension).alias(f"x{axis}")
            for axis, dimension in enumerate(dimensions)
        ),
    )
    points = materialize(_with_tiebreaker(points))
    axes = [f"x{axis}" for axis in range(len(dimensions))]
    total_bytes, lows, highs = points.agg(
        coalesce(F.sum("size"), lit(0)), *_axis_bounds(axes)
    ).first()
    shards = max(1, math.ceil(total_bytes / target_bytes)) if shards is None else shards
    if min(shards, shards_at_once) < 1:
        raise ValueError("The numbers of shards must be positive.")

    assigned = points.withColumns(
        dict(zip(axes, map(_to_grid_cell, axes, lows, highs)))
    )
    assigned = _build_subtree(
        assigned, axes, shards, total_bytes / shards, 0.0, shards_at_once
    )
    with_unit_weight = assigned.selectExpr("row", "id", "tie", "shard", "1L AS one")
    return with_exclusive_prefix_sum(
        with_unit_weight, ["shard"], ["id", "tie"], "one", "slot"
    ).select("row.*", "shard", "slot")


def _build_subtree(
    points: DataFrame,
    axes: Sequence[str],
    shards: int,
    shard_bytes: float,
    excess_bytes: float,
    shards_at_once: int,
) -> DataFrame:
    """Add each point's zero-based ``shard`` within a subtree.

    ``excess_bytes`` is the amount by which the shards preceding this subtree exceed their combined target size.
    """
    # Each node is identified by its first shard and maps to its shard count.
    assigned = points.withColumn("shard", lit(0))
    nodes = {0: shards}
    while splits := _init_splits(assigned, axes, nodes, shard_bytes, excess_bytes):
        while any(split.cut is None for split in splits):
            splits = _refine_splits(assigned, axes, splits)
        child_shard = expr(
            "int(if(key >= split.cut, shard + split.shards div 2, shard))"
        )
        assigned = (
            _with_split_keys(assigned, axes, splits)
            .withColumn("shard", child_shard)
            .select(assigned.columns)
        )
        nodes = {split.shard: split.shards // 2 for split in splits}
        nodes |= {
            split.shard + split.shards // 2: split.shards - split.shards // 2
            for split in splits
        }
        if shards > shards_at_once:
            subtrees = []
            left_bytes = assigned.agg(expr("sum(if(shard = 0, size, 0))")).first()[0]
            for first_shard, subtree in materialize_by_step(
                assigned, col("shard")
            ).items():
                preceding_excess = excess_bytes + (
                    left_bytes - first_shard * shard_bytes if first_shard else 0
                )
                subtree = _build_subtree(
                    subtree,
                    axes,
                    nodes[first_shard],
                    shard_bytes,
                    preceding_excess,
                    shards_at_once,
                )
                subtrees.append(subtree.withColumn("shard", col("shard") + first_shard))
            return reduce(DataFrame.union, subtrees)
    return assigned


def _with_tiebreaker(points: DataFrame) -> DataFrame:
    """Add ``tie``, a tiebreaker hash. For a row with a unique id, it depends only on that id."""
    duplicate_ids = broadcast_if_small(points.groupBy("id").count().where("count > 1"))
    with_position = points.withColumn("position", monotonically_increasing_id())
    tiebreaker = shiftrightunsigned(
        expr("xxhash64(id, if(count > 1, position, NULL))"), 64 - _TIEBREAKER_BITS
    )
    return skew_join(
        with_position, duplicate_ids, ["id"], "left", nulls_match=True
    ).select(*points.columns, tiebreaker.alias("tie"))


def _to_coordinate(docs: DataFrame, dimension: Column | str) -> Column:
    value = col(dimension) if isinstance(dimension, str) else dimension
    if isinstance(docs.select(value).schema[0].dataType, NumericType):
        return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return when(value.isNotNull(), xxhash64(value).cast("double"))


def _to_grid_cell(axis: str, low: float | None, high: float | None) -> Column:
    """Quantize a coordinate to a grid over its range so that axis widths are comparable. Nulls map to cell 0."""
    span = high / 2 - low / 2 if low != high else 1.0
    scaled = (col(axis) / 2 - (low or 0.0) / 2) / span
    return coalesce(floor(scaled * _GRID_CELLS) + 1, lit(0))


def _axis_bounds(axes: Sequence[str]) -> list[Column]:
    return [
        array(*map(F.min, axes)).alias("lows"),
        array(*map(F.max, axes)).alias("highs"),
    ]


def _init_splits(
    points: DataFrame,
    axes: Sequence[str],
    nodes: dict[int, int],
    shard_bytes: float,
    excess_bytes: float,
) -> list[_Split]:
    """Initialize a split along the widest dimension of each non-leaf node.

    Each split targets a global multiple of ``shard_bytes``, so errors do not accumulate across levels.
    """
    if max(nodes.values()) == 1:
        return []
    splits, bytes_before = [], excess_bytes
    for shard, size, lows, highs in sorted(
        points.groupBy("shard").agg(F.sum("size"), *_axis_bounds(axes)).collect()
    ):
        if (shards := nodes.get(shard, 1)) > 1:
            widest_axis = max(
                range(len(axes)), key=lambda axis: highs[axis] - lows[axis]
            )
            low = lows[widest_axis] << _TIEBREAKER_BITS
            high = ((highs[widest_axis] + 1) << _TIEBREAKER_BITS) - 1
            target_offset = min(
                max((shard + shards // 2) * shard_bytes - bytes_before, 0), size
            )
            splits.append(_Split(shard, shards, widest_axis, low, high, target_offset))
        bytes_before += size
    return splits


def _refine_splits(
    points: DataFrame, axes: Sequence[str], splits: list[_Split]
) -> list[_Split]:
    """Narrow each unresolved split to the histogram bin that contains its median.

    Once a single key remains, it is assigned to the side that minimizes the size error.
    """
    unresolved = [split for split in splits if split.cut is None]
    num_bins = max(_BINS_PER_PASS // len(unresolved), _MIN_BINS)
    # Out-of-range rows go to a null bin. A filter would be pushed down, duplicating earlier levels' expressions many times.
    key = expr("if(key >= split.low AND key <= split.high, key, NULL)")
    bin_index = expr(
        f"(key - split.low) div ((split.high - split.low) div {num_bins} + 1)"
    )
    binned = (
        _with_split_keys(points, axes, unresolved)
        .withColumn("key", key)
        .groupBy("shard", bin_index.alias("bin"))
    )
    median_bins = {}
    remaining_bytes = {split.shard: split.wanted for split in unresolved}
    histogram = binned.agg(F.min("key"), F.max("key"), F.sum("size")).collect()
    for shard, _, low, high, size in sorted(
        row for row in histogram if row.bin is not None
    ):
        if remaining_bytes[shard] <= size:
            median_bins.setdefault(shard, (low, high, remaining_bytes[shard], size))
        remaining_bytes[shard] -= size

    def narrow_split(split: _Split) -> _Split:
        low, high, offset, size = median_bins[split.shard]
        return replace(
            split,
            low=low,
            high=high,
            wanted=offset,
            cut=low + (2 * offset > size) if low == high else None,
        )

    return [narrow_split(split) if split.cut is None else split for split in splits]


def _with_split_keys(
    points: DataFrame, axes: Sequence[str], splits: list[_Split]
) -> DataFrame:
    """Add each row's ``split`` and its sort ``key`` along that split's dimension.

    Splits are looked up in a literal array with fewer than ``shards_at_once`` entries.
    """
    splits_by_shard = {split.shard: asdict(split) for split in splits}
    lookup = from_json(
        lit(
            json.dumps(
                [
                    splits_by_shard.get(shard)
                    for shard in range(max(splits_by_shard) + 1)
                ]
            )
        ),
        _SPLITS_SCHEMA,
    )
    key = shiftleft(get(array(*axes), "split.dimension"), _TIEBREAKER_BITS) + col("tie")
    return points.withColumn("split", get(lookup, "shard")).withColumn("key", key)
