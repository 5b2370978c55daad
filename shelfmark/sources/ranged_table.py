"""A copy-on-write table, range-partitioned by store and id.

Each snapshot is defined by a manifest that lists the Parquet directories of its range partitions. An update writes new
directories for the affected partitions only, then commits a manifest that reuses the existing ones for the rest. A
failed job therefore leaves the last snapshot intact, readers never see a partial update, and earlier snapshots remain
readable.

Commits use optimistic concurrency control: a manifest's version is its parent's plus one, and each version can be
created only once. If two jobs commit concurrently, one fails and retries against the latest snapshot. This requires a
filesystem whose rename fails when the destination exists, such as HDFS.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, from_json, get, lit, struct, when

from shelfmark.operators.numbering import number_rows
from shelfmark.operators.stores import filter_stores_and_day
from shelfmark.sources.outputs import Outputs
from shelfmark.workspace import run_concurrently

ROWS_PER_RANGE = 250_000

# Approximate cap on the partition count, to bound the manifest size. Beyond it, partitions exceed their target size.
MAX_RANGES = 50_000

_MIN_ID = -(1 << 63)

DataFrameTransform = Callable[[DataFrame], DataFrame]


class ConcurrentModificationError(RuntimeError):
    """Raised when another job has modified the table since this job read it."""


class RangePartition(NamedTuple):
    """Metadata for the partition covering a store's ids from ``first_id`` up to the start of its next partition."""

    store: str
    first_id: int = _MIN_ID
    rows: int = 0
    folder: str = ""


class StagedSnapshot(NamedTuple):
    """A snapshot whose data files are written but whose manifest is not yet committed."""

    ranges: list[RangePartition]


class RangePartitionedTable:
    """The latest snapshot, or a given ``version``, of a table whose rows have a ``store`` and a unique ``id``.

    Version 0 is ``initial_df``. The first update persists all of it in partitions of ``range_rows`` rows, after which
    it is no longer read. ``marks`` holds commit markers per job and store. They are committed atomically with an
    update, so a restarted job can reliably tell whether its update has already been applied.
    """

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        initial_df: DataFrame,
        version: int | None = None,
        range_rows: int | None = None,
    ):
        self._outputs = outputs
        self._name = name
        self._origin = initial_df
        manifest = outputs.state(name, version)
        self.version: int = manifest.get("version", 0)
        self.ranges = [RangePartition(*entry) for entry in manifest.get("ranges", [])]
        self.marks: dict[str, dict[str, Any]] = manifest.get("marks", {})
        self._range_rows: int = range_rows or manifest.get("range_rows", ROWS_PER_RANGE)
        self._overtaken: set[str] = set()

    def at(self, version: int) -> RangePartitionedTable:
        """Return the table as of an earlier committed version."""
        return RangePartitionedTable(self._outputs, self._name, self._origin, version)

    def read(self, stores: Collection[str] | None = None) -> DataFrame:
        """Read the given stores, or all by default, without listing the directories of any other store."""
        if not self.version:
            return filter_stores_and_day(self._origin, stores)
        return self._load(
            part for part in self.ranges if stores is None or part.store in stores
        )

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Read the partitions that cover the (store, id) pairs in ``keys_df``."""
        return self._load(self._reached_by(keys_df)) if self.version else self._origin

    def differences(
        self, base_versions: Mapping[str, int]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the old and new rows of the partitions rewritten since each store's version in ``base_versions``.

        Version 0 is treated as an empty table.
        """
        versions = {*base_versions.values()}
        old = {
            part
            for version in versions
            for part in self.at(version).ranges
            if base_versions.get(part.store) == version
        }
        new = {part for part in self.ranges if part.store in base_versions}
        return self._load(sorted(old - new)), self._load(sorted(new - old))

    def rewrite(
        self,
        keys_df: DataFrame,
        transform: DataFrameTransform,
        *actions: Callable[[], Any],
        marks: Mapping[str, Mapping] | None = None,
    ) -> None:
        """Stage an update while running ``actions`` concurrently, and commit it once all of them have succeeded."""
        staged, *_ = run_concurrently(
            self._outputs.spark, lambda: self.draft(keys_df, transform), *actions
        )
        self.commit(staged, marks)

    def store_origin(self) -> None:
        """Persist the initial data if no snapshot has been committed yet."""
        if not self.version:
            self.commit(self.draft(self._origin.select("store", "id"), lambda df: df))

    def draft(
        self, keys_df: DataFrame, transform: DataFrameTransform
    ) -> StagedSnapshot:
        """Apply ``transform`` to ``around(keys_df)`` and write the result as a staged snapshot.

        The transform may insert, update and delete rows with those keys. A partition that could grow to more than
        twice its target size is split.

        Raises:
            ValueError: ``transform`` returns a row outside the affected partitions.
        """
        affected = self._reached_by(
            keys_df if self.version else self._origin.select("store", "id")
        )
        if not affected:
            return StagedSnapshot(self.ranges)
        updated_df = transform(
            self._load(affected) if self.version else self._origin
        ).select(self._origin.columns)
        writable = {
            RangePartition(part.store, part.first_id) for part in affected
        } | self._splits(updated_df, affected)
        ranges = sorted({*self.ranges} - affected.keys() | writable)

        version = self._outputs.claim_version(self._name)
        partitioned_df = updated_df.withColumn("range", _find_range_index(ranges)).hint(
            "rebalance", "range"
        )
        written_df = self._outputs.write(
            self._name,
            partitioned_df.sortWithinPartitions("range", "id"),
            ["range"],
            version=version,
        )
        for index, store, count in (
            written_df.groupBy("range", "store").count().collect()
        ):
            if ranges[index] not in writable or ranges[index].store != store:
                raise ValueError(
                    f"The edit of {self._name} gives rows of {store} that its keys do not announce."
                )
            ranges[index] = ranges[index]._replace(
                rows=count, folder=f"version={version}/range={index}"
            )
        return StagedSnapshot(_drop_empty_ranges(ranges))

    def commit(
        self, staged: StagedSnapshot, marks: Mapping[str, Mapping] | None = None
    ) -> None:
        """Atomically commit a staged snapshot together with any additional ``marks``.

        Concurrent commits to other stores are preserved.

        Raises:
            ConcurrentModificationError: another job has modified one of the same stores. Rerun this job.
        """
        if self.version and staged.ranges == self.ranges and not marks:
            return
        while True:
            with suppress(FileExistsError):
                return self._commit_onto(
                    RangePartitionedTable(self._outputs, self._name, self._origin),
                    staged,
                    marks or {},
                )

    def _commit_onto(
        self,
        latest: RangePartitionedTable,
        staged: StagedSnapshot,
        marks: Mapping[str, Mapping],
    ) -> None:
        modified_stores = self._stores_unlike(staged.ranges).union(*marks.values())
        self._overtaken |= self._stores_unlike(latest.ranges)
        for job, markers in latest.marks.items():
            self._overtaken.update(
                store
                for store in markers
                if markers[store] != self.marks.get(job, {}).get(store)
            )
        if conflicts := sorted(modified_stores & self._overtaken):
            raise ConcurrentModificationError(
                f"Another job has changed {conflicts} in {self._outputs.path(self._name)}."
            )

        other_ranges = (
            part for part in latest.ranges if part.store not in modified_stores
        )
        ranges = sorted(
            [
                *other_ranges,
                *(part for part in staged.ranges if part.store in modified_stores),
            ]
        )
        marks = latest.marks | {
            job: latest.marks.get(job, {}) | dict(markers)
            for job, markers in marks.items()
        }
        manifest = {
            "version": latest.version + 1,
            "ranges": ranges,
            "marks": marks,
            "range_rows": self._range_rows,
        }
        self.version = self._outputs.seal(self._name, manifest, manifest["version"])
        self.ranges, self.marks = ranges, json.loads(json.dumps(marks))

    def _stores_unlike(self, ranges: Iterable[RangePartition]) -> set[str]:
        return {part.store for part in {*ranges} ^ {*self.ranges}}

    def _load(self, ranges: Iterable[RangePartition]) -> DataFrame:
        return self._outputs.parts(
            self._name,
            [part.folder for part in ranges if part.rows],
            self._origin.schema,
        )

    def _reached_by(self, keys_df: DataFrame) -> dict[RangePartition, int]:
        """Return the key count of each affected partition. An unknown store gets a new, empty partition."""
        counts_df = (
            keys_df.toDF("store", "id")
            .dropna()
            .groupBy("store", _find_range_index(self.ranges))
            .count()
        )
        known_stores = {part.store for part in self.ranges}
        return {
            (
                self.ranges[index] if store in known_stores else RangePartition(store)
            ): count
            for store, index, count in counts_df.collect()
        }

    def _splits(
        self, df: DataFrame, key_counts: Mapping[RangePartition, int]
    ) -> set[RangePartition]:
        target_rows = max(
            self._range_rows,
            (sum(part.rows for part in self.ranges) + sum(key_counts.values()))
            // MAX_RANGES,
        )
        ranges = sorted(key_counts)
        if not (
            oversized := [
                index
                for index, part in enumerate(ranges)
                if part.rows + key_counts[part] > 2 * target_rows
            ]
        ):
            return set()
        ids_df = df.select(
            "store", "id", _find_range_index(ranges).alias("place")
        ).where(col("place").isin(oversized))
        boundaries_df = number_rows(ids_df, ["place"], ["id"], "number").where(
            f"number > 1 AND (number - 1) % {target_rows} = 0"
        )
        return {
            RangePartition(store, first_id)
            for store, first_id in boundaries_df.select("store", "id").collect()
        }


def _find_range_index(ranges: Sequence[RangePartition]) -> Column:
    """Binary-search the sorted ``ranges`` for the index of the last one that starts at or before a row's key."""
    bounds_json = json.dumps(
        [{"store": part.store, "id": part.first_id} for part in ranges]
    )
    bounds = from_json(lit(bounds_json), "array<struct<store: string, id: bigint>>")
    key = struct("store", "id")

    def advance(index: Column, stride: Column) -> Column:
        return when(get(bounds, index + stride) <= key, index + stride).otherwise(index)

    return aggregate(
        lit([1 << power for power in range(len(ranges).bit_length(), -1, -1)]),
        lit(0),
        advance,
    )


def _drop_empty_ranges(ranges: Sequence[RangePartition]) -> list[RangePartition]:
    """Drop empty partitions, merging their id ranges into an adjacent partition."""
    non_empty: list[RangePartition] = []
    for part in (part for part in ranges if part.rows):
        non_empty.append(
            part
            if non_empty and non_empty[-1].store == part.store
            else part._replace(first_id=_MIN_ID)
        )
    return non_empty
