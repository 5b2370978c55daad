"""Tables bucketed by key for efficient lookups and joins, with optional constraint enforcement."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict
from functools import partial
from hashlib import sha256
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from shelfmark.functions.identities import build_composite_key
from shelfmark.operators.constraints import Constraints, require_columns
from shelfmark.operators.inserts import INSERTED, validate_inserts
from shelfmark.operators.joins import find_skewed_keys, skew_join
from shelfmark.operators.updates import DELETED, UPDATED, validate_updates
from shelfmark.sources.filesystem import qualify_path
from shelfmark.sources.named_tables import BucketSpec, NamedTable
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.ranged_table import ConcurrentModificationError
from shelfmark.sources.run_log import count_segments_to_merge
from shelfmark.workspace import run_concurrently, scratch_scope

# Lookups of up to this many keys are pushed down as a scan filter, which prunes all other buckets and most row groups.
MAX_LOOKUP_KEYS = 1_000

_KEY_COLUMN = "_key"
_TOMBSTONE_SUFFIX = "-removed"


class BucketedTable:
    """A table that stores one copy of its rows per key, hash-bucketed and sorted by that key.

    A lookup reads a single bucket, and a join shuffles only the other side. Each load writes a *segment* to every copy
    and becomes visible once the table state lists it. Small segments are compacted as in ``RunLog``.

    Deletes do not rewrite files. Instead, the segment gets a *tombstone*: the same values, in a separate partition, which
    mask all earlier identical rows. Rows and their tombstones share a bucket, so applying them needs no shuffle, and
    compaction drops the masked rows. Rows with map columns are not comparable and therefore cannot be deleted.
    """

    def __init__(self, outputs: Outputs, name: str):
        self._outputs = outputs
        self._name = name
        self._state = outputs.state(name)
        if not self._state:
            raise FileNotFoundError(f"There is no table {outputs.path(name)}.")
        self.schema = StructType.fromDDL(self._state["schema"])
        self._copies = {tuple(key): self._register(key) for key in self._state["keys"]}

    @classmethod
    def create(
        cls,
        outputs: Outputs,
        name: str,
        schema: StructType | str,
        keys: Sequence[Sequence[str]],
        buckets: int | None = None,
        settings: Mapping[str, Any] | None = None,
    ) -> BucketedTable:
        """Open the table, creating it if it does not exist. ``buckets`` defaults to the session's shuffle partitions.

        Raises:
            ValueError: the table exists with a different schema, keys or ``settings``, or the keys are empty or
                reference unknown columns.
        """
        schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        if not keys or not all(key and set(key) <= set(schema.names) for key in keys):
            raise ValueError(
                f"Expected one or more keys among the columns {schema.names}."
            )
        definition = json.loads(
            json.dumps({"schema": schema.toDDL(), "keys": keys, "settings": settings})
        )
        if not (state := outputs.state(name)):
            buckets = buckets or int(
                outputs.spark.conf.get("spark.sql.shuffle.partitions")
            )
            outputs.seal(
                name,
                definition
                | {"buckets": buckets, "appends": 0, "segments": [], "marks": {}},
            )
        elif state != state | definition:
            raise ValueError(f"{outputs.path(name)} is already defined otherwise.")
        return cls(outputs, name)

    @property
    def settings(self) -> Mapping[str, Any]:
        """The settings stored with the table definition."""
        return self._state["settings"]

    @property
    def marks(self) -> Mapping[str, Any]:
        """The metadata committed atomically with loads."""
        return self._state["marks"]

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._copy(next(iter(self._copies))).drop(_KEY_COLUMN)

    def get(self, **key_values: Any) -> DataFrame:
        """Return the rows matching the given values, which must specify exactly one of the table's keys."""
        key = self._key_of(key_values)
        lookup_key = build_composite_key(
            *(
                lit(key_values[column]).cast(self.schema[column].dataType)
                for column in key
            )
        )
        return self._standing(
            self._stored(key).where(col(_KEY_COLUMN) == lookup_key)
        ).drop(_KEY_COLUMN)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, whose columns must form one of the table's keys. Nulls never match."""
        key = self._key_of(keys_df.columns)
        return self._matching(key, keys_df.select(self._text_of(key))).drop(_KEY_COLUMN)

    def attach(
        self, rows: DataFrame, on: Collection[str], how: str = "left"
    ) -> DataFrame:
        """Inner or left join ``rows`` with the table. ``on`` must be one of the table's keys.

        Spark cannot split a bucket's task, so rows with skewed keys are joined separately to their few stored matches.
        """
        key = self._key_of(on)
        keyed_df = rows.select("*", self._text_of(key))
        skewed_keys = find_skewed_keys(keyed_df, [_KEY_COLUMN]).selectExpr(
            f"{_KEY_COLUMN} AS _crowded"
        )
        is_skewed = expr(f"{_KEY_COLUMN} <=> _crowded")
        joined_df = keyed_df.join(skewed_keys, is_skewed, "left_anti").join(
            self._copy(key).drop(*key), _KEY_COLUMN, how
        )
        if not skewed_keys.isEmpty():
            stored_df = self._matching(key, skewed_keys.toDF(_KEY_COLUMN)).drop(*key)
            joined_df = joined_df.unionByName(
                skew_join(
                    keyed_df.join(skewed_keys, is_skewed, "left_semi"),
                    stored_df,
                    [_KEY_COLUMN],
                    how,
                )
            )
        return joined_df.drop(_KEY_COLUMN)

    def append(
        self,
        rows: DataFrame,
        metadata: Mapping[str, Any] | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Delete the stored rows equal to a row of ``removed``, then append ``rows``, atomically across all copies.

        Both DataFrames are evaluated once per key. Rows whose columns do not match the table's are rejected.
        """
        segments = self._state["segments"]
        append_count = self._state["appends"] + 1
        num_retained = len(segments) - count_segments_to_merge(append_count)
        state_updates = {"marks": self.marks | (metadata or {})}
        self._load(
            rows,
            removed,
            segments[:num_retained],
            segments[num_retained:],
            state_updates | {"appends": append_count},
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._load(rows, None, [], [], {"appends": 1, "marks": {}})

    def compact(self) -> None:
        """Merge all segments into one without tombstones, so that later scans skip the sort needed to apply them."""
        self._load(
            self.read().limit(0), None, [], self._state["segments"], {"appends": 0}
        )

    def _load(
        self,
        rows: DataFrame,
        removed: DataFrame | None,
        to_retain: list,
        to_merge: list,
        state_updates: dict,
    ) -> None:
        segment, new_df = uuid4().hex, require_columns(rows, self.read())
        new_df, partitions = new_df.withColumn("segment", lit(segment)), [
            *self._folders(to_merge),
            segment,
        ]
        if removed is not None:
            tombstones_df = require_columns(removed, self.read()).withColumn(
                "segment", lit(segment + _TOMBSTONE_SUFFIX)
            )
            new_df = new_df.union(tombstones_df.distinct())
            partitions.insert(-1, segment + _TOMBSTONE_SUFFIX)

        def write_copy(key: tuple[str, ...]) -> None:
            keyed_df = new_df.select("*", self._text_of(key)).unionByName(
                self._stored(key, to_merge)
            )
            # Repartitioning and bucketing use the same hash, so each bucket gets one file.
            bucketed_df = _apply_tombstones(
                keyed_df.repartition(self._state["buckets"], _KEY_COLUMN),
                partitions,
                keep_tombstones=bool(to_retain),
            )
            partition = when(
                col("segment").endswith(_TOMBSTONE_SUFFIX), segment + _TOMBSTONE_SUFFIX
            ).otherwise(segment)
            self._copies[key].append(bucketed_df.withColumn("segment", partition))

        run_concurrently(
            self._outputs.spark, *(partial(write_copy, key) for key in self._copies)
        )
        if self._outputs.state(self._name) != self._state:
            raise ConcurrentModificationError(
                f"{self._outputs.path(self._name)} was loaded by another job meanwhile."
            )
        tombstone_segments = [
            segment_id
            for segment_id in to_retain
            if segment_id in self._state.get("removing", ())
        ]
        if to_retain and _has_tombstones(partitions):
            tombstone_segments.append(segment)
        state = (
            self._state
            | state_updates
            | {"segments": [*to_retain, segment], "removing": tombstone_segments}
        )
        self._outputs.seal(self._name, state)
        self._state = state

    def _register(self, key: Sequence[str]) -> NamedTable:
        """Register the copy for ``key`` in the catalog, since Spark supports bucketing only for catalog tables."""
        location = qualify_path(
            self._outputs.spark, self._outputs.path(f"{self._name}/by-{'-'.join(key)}")
        )
        table = NamedTable(
            self._outputs.spark,
            f"shelfmark_{sha256(location.encode()).hexdigest()[:24]}",
        )
        schema_ddl = f"{self._state['schema']}, {_KEY_COLUMN} string, segment string"
        table.create(
            schema_ddl,
            location,
            partition="segment",
            buckets=BucketSpec(_KEY_COLUMN, self._state["buckets"]),
        )
        table.add_partitions("segment", self._folders(self._state["segments"]))
        return table

    def _folders(self, segments: Sequence[str]) -> list[str]:
        """Return the partitions of ``segments`` in the order they apply. A segment's tombstones precede its rows."""
        tombstone_segments = self._state.get("removing", ())
        return [
            segment + suffix
            for segment in segments
            for suffix in (
                (_TOMBSTONE_SUFFIX, "") if segment in tombstone_segments else ("",)
            )
        ]

    def _stored(
        self, key: tuple[str, ...], segments: list[str] | None = None
    ) -> DataFrame:
        partitions = self._folders(
            self._state["segments"] if segments is None else segments
        )
        return self._copies[key].read().where(col("segment").isin(partitions))

    def _standing(self, stored_df: DataFrame) -> DataFrame:
        return _apply_tombstones(
            stored_df, self._folders(self._state["segments"])
        ).drop("segment")

    def _copy(self, key: tuple[str, ...]) -> DataFrame:
        return self._standing(self._stored(key))

    def _matching(self, key: tuple[str, ...], keys_df: DataFrame) -> DataFrame:
        if not self._state["segments"]:
            return self._copy(key)
        lookup_df = keys_df.dropna().distinct()
        stored_df = self._stored(key)
        if len(key_rows := lookup_df.take(MAX_LOOKUP_KEYS + 1)) <= MAX_LOOKUP_KEYS:
            return self._standing(
                stored_df.where(col(_KEY_COLUMN).isin([value for (value,) in key_rows]))
            )
        # Repartition the keys to match the buckets; otherwise Spark shuffles the table to match their aggregation's partitioning.
        return self._standing(
            stored_df.join(
                lookup_df.repartition(self._state["buckets"], _KEY_COLUMN),
                _KEY_COLUMN,
                "left_semi",
            )
        )

    def _key_of(self, columns: Collection[str]) -> tuple[str, ...]:
        for key in self._copies:
            if set(key) == set(columns):
                return key
        raise ValueError(f"{sorted(columns)} is none of the keys {list(self._copies)}.")

    def _text_of(self, key: Sequence[str]) -> Column:
        return build_composite_key(
            *(col(column).cast(self.schema[column].dataType) for column in key)
        ).alias(_KEY_COLUMN)


class ConstrainedTable:
    """A ``BucketedTable`` that rejects rows violating the constraints it was created with.

    It stores a copy for the primary key and for each unique key, so loads are validated without a full table scan.
    ``read``, ``get``, ``look_up``, ``attach`` and ``compact`` delegate to the underlying table.

    Each load of inserts, updates or deletes is atomic. Loads with a ``load_id`` are idempotent: resubmitting one
    returns its original outcomes.
    """

    def __init__(self, outputs: Outputs, name: str):
        self._table = BucketedTable(outputs, name)
        self._outputs = outputs
        self._log = f"{name}/loads"
        self.constraints = Constraints(**self._table.settings)
        self.read, self.get, self.look_up = (
            self._table.read,
            self._table.get,
            self._table.look_up,
        )
        self.attach, self.compact = self._table.attach, self._table.compact

    @classmethod
    def create(
        cls,
        outputs: Outputs,
        name: str,
        schema: StructType | str,
        constraints: Constraints,
        buckets: int | None = None,
        indexes: Sequence[Sequence[str]] = (),
    ) -> ConstrainedTable:
        """Open the table, creating it if it does not exist. Its constraints cannot be changed afterwards.

        ``indexes`` are additional, non-unique lookup keys.
        """
        BucketedTable.create(
            outputs,
            name,
            schema,
            [*constraints.keys, *indexes],
            buckets,
            asdict(constraints),
        )
        return cls(outputs, name)

    @property
    def loads(self) -> list[str]:
        """The IDs of the committed loads, oldest first."""
        return list(self._table.marks)

    def insert(
        self,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        load_id: str | None = None,
    ) -> DataFrame:
        """Insert rows as if one at a time in ``order_by`` order, and return each with its ``validate_inserts`` outcome."""
        rows = require_columns(rows, self.read())
        return self._take(
            load_id,
            lambda: validate_inserts(rows, self.constraints, order_by, self.look_up),
        ).drop("previous")

    def update(
        self,
        updates_df: DataFrame,
        on: Sequence[str],
        order_by: Sequence[str],
        load_id: str | None = None,
    ) -> DataFrame:
        """Update the rows matched ``on`` one key with the other columns of ``updates_df``, subject to ``validate_updates``.

        Returns the matched rows with their outcomes. Only rows that actually change are written to the copies.
        """
        return self._take(
            load_id,
            lambda: validate_updates(
                updates_df, on, order_by, self.constraints, self.look_up
            ),
        )

    def delete(self, keys_df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Delete and return the rows matched by ``look_up(keys_df)``. Their key values can then be reused."""
        outcome_cols = {
            "outcome": lit(DELETED),
            "previous": struct(*self._table.schema.names),
        }
        return self._take(
            load_id, lambda: self.look_up(keys_df).withColumns(outcome_cols)
        ).select(self._table.schema.names)

    def refused(self) -> DataFrame:
        """Return the rows rejected by all loads so far, each with the constraint it violates.

        A rejected update also includes the ``previous`` row, which was left unchanged.
        """
        return self._outcomes(self._table.marks.values()).where(
            isnotnull("broken_columns")
        )

    def _take(
        self, load_id: str | None, compute_outcomes: Callable[[], DataFrame]
    ) -> DataFrame:
        load_id = load_id or uuid4().hex
        if load_id not in self._table.marks:
            version = self._outputs.claim_version(self._log)
            with scratch_scope():
                outcomes_df = self._outputs.write(
                    self._log, compute_outcomes(), version=version
                )
            added_df = outcomes_df.where(col("outcome").isin(INSERTED, UPDATED)).select(
                self._table.schema.names
            )
            replaced_df = outcomes_df.where(col("outcome").isin(UPDATED, DELETED))
            removed_df = (
                replaced_df.select("previous.*")
                if "previous" in outcomes_df.columns and not replaced_df.isEmpty()
                else None
            )
            self._table.append(added_df, {load_id: version}, removed_df)
        return self._outcomes([self._table.marks[load_id]])

    def _outcomes(self, versions: Collection[int]) -> DataFrame:
        columns_ddl = self._table.schema.toDDL()
        row_type = self._table.schema.simpleString()
        schema = f"{columns_ddl}, outcome string, broken_columns array<string>, held {row_type}, previous {row_type}"
        return self._outputs.parts(
            self._log, [f"version={version}" for version in versions], schema
        )


def _has_tombstones(partitions: Sequence[str]) -> bool:
    return any(partition.endswith(_TOMBSTONE_SUFFIX) for partition in partitions)


def _apply_tombstones(
    stored_df: DataFrame, partitions: list[str], *, keep_tombstones: bool = False
) -> DataFrame:
    """Drop rows that have a matching tombstone later in ``partitions``."""
    if not _has_tombstones(partitions):
        return stored_df
    position = array_position(lit(partitions), col("segment"))
    is_tombstone = col("segment").endswith(_TOMBSTONE_SUFFIX)
    row_window = Window.partitionBy(
        _KEY_COLUMN, *stored_df.drop(_KEY_COLUMN, "segment").columns
    )
    is_live = position >= F.max(when(is_tombstone, position).otherwise(0)).over(
        row_window
    )
    live_df = stored_df.withColumn("_stands", is_live).where("_stands").drop("_stands")
    return live_df if keep_tombstones else live_df.where(~is_tombstone)
