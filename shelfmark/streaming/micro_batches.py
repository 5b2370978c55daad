"""Helpers for running streams with the available-now trigger, and sinks that are idempotent on micro-batch replay."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, explode, lit, pmod

from shelfmark.operators.joins import broadcast_if_small, skew_join, anti_join
from shelfmark.sources import filesystem
from shelfmark.sources.outputs import Outputs
from shelfmark.workspace import materialize, scratch_scope

SMALL_STATE_PARTITIONS = 8


def drain(
    stream_df: DataFrame,
    outputs: Outputs,
    name: str,
    handle: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> None:
    """Call ``handle`` on each micro-batch of the data available since checkpoint ``name``, then stop.

    Scratch tables are cleaned up after each micro-batch.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", outputs.path(f"checkpoints/{name}")
    )
    writer.foreachBatch(scratch_scope()(handle)).trigger(
        availableNow=True
    ).start().awaitTermination()


def create_small_state_session(spark: SparkSession) -> SparkSession:
    """Clone the session with few shuffle partitions, since each one commits its own state files in every batch."""
    session = spark.newSession()
    partitions_conf = "spark.sql.shuffle.partitions"
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(
        partitions_conf,
        min(int(spark.conf.get(partitions_conf)), SMALL_STATE_PARTITIONS),
    )
    return session


def append_batch(
    outputs: Outputs, name: str, rows: DataFrame, batch: int, by: Sequence[str] = ()
) -> None:
    """Append a micro-batch to a table idempotently, partitioning by batch id so that a replay overwrites its output."""
    outputs.replace(name, rows.withColumn("batch", lit(batch)), [*by, "batch"])


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table for streaming upserts, with any number of rows per key.

    Each batch writes the full set of rows for the affected keys only, superseding their earlier rows. Rows are hashed
    into enough buckets to keep each within about ``bucket_rows`` rows, so a lookup reads a bounded number of rows per
    key and batch regardless of state size. A full snapshot is written every ``full_every`` batches, so reads never
    need to go back further than that.
    """

    outputs: Outputs
    name: str
    schema: str
    key: Sequence[str]
    bucket_rows: int = 50_000
    full_every: int = 32

    def put(
        self, rows: DataFrame, batch: int, touched: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``rows`` by key, delete any other keys in ``touched``, and return the upserted rows as stored."""
        rows = rows.withColumn("change", lit("put"))
        if touched is not None:
            tombstones_df = anti_join(
                touched.select(*self.key).distinct(), rows, self.key, nulls_match=True
            )
            rows = rows.unionByName(
                tombstones_df.withColumn("change", lit("remove")),
                allowMissingColumns=True,
            )
        if batch > 0 and batch % self.full_every == 0:
            unchanged_df = anti_join(
                self._newest(self._read(self._filed(batch - 1))),
                rows,
                self.key,
                nulls_match=True,
            )
            rows = rows.unionByName(unchanged_df.withColumn("change", lit("carry")))
        rows = materialize(rows)
        bucket = self._bucket(1 << (rows.count() // self.bucket_rows).bit_length())
        bucketed_df = rows.withColumns({"batch": lit(batch), "bucket": bucket}).hint(
            "rebalance", "bucket"
        )
        self.outputs.replace(self.name, bucketed_df, ["batch", "bucket"])
        written_df = self._read(
            [partition for partition in self._filed(batch) if partition[0] == batch]
        )
        return written_df.where("change = 'put'").drop("change", "batch", "bucket")

    def before(self, batch: int, touched: DataFrame) -> DataFrame:
        """Return the state of the keys in ``touched`` as of the start of ``batch``, even if it is being replayed."""
        if not (partitions := self._filed(batch - 1)):
            return self._newest(self._read([]))
        keys_df = broadcast_if_small(touched.select(*self.key).distinct())
        bucket_counts = {1 << (bucket.bit_length() - 1) for _, bucket in partitions}
        buckets_df = keys_df.select(
            explode(array(*map(self._bucket, bucket_counts))).alias("bucket")
        )
        target_buckets = set(buckets_df.agg(collect_set("bucket")).first()[0])
        history_df = self._read(
            [
                (batch_id, bucket)
                for batch_id, bucket in partitions
                if bucket in target_buckets
            ]
        )
        return self._newest(
            skew_join(history_df, keys_df, self.key, "left_semi", nulls_match=True)
        )

    def current(self) -> DataFrame:
        """Return the current state of all keys."""
        batch_ids = filesystem.list_child_numbers(
            self.outputs.spark, self._path, "batch="
        )
        return self._newest(self._read(self._filed(max(batch_ids, default=0))))

    def _bucket(self, num_buckets: int) -> Column:
        """Return the key's bucket id. Ids start at ``num_buckets``, a power of two, so each id encodes the count."""
        return num_buckets + pmod(F.hash(*self.key), num_buckets)

    def _filed(self, last_batch_id: int) -> list[tuple[int, int]]:
        """List the (batch, bucket) partitions that hold the state after ``last_batch_id``."""
        batch_ids = (
            range(last_batch_id - last_batch_id % self.full_every, last_batch_id + 1)
            if last_batch_id >= 0
            else []
        )
        return [
            (batch_id, bucket)
            for batch_id in batch_ids
            for bucket in filesystem.list_child_numbers(
                self.outputs.spark, f"{self._path}/batch={batch_id}", "bucket="
            )
        ]

    def _read(self, partitions: Sequence[tuple[int, int]]) -> DataFrame:
        partition_dirs = [
            f"batch={batch_id}/bucket={bucket}" for batch_id, bucket in partitions
        ]
        schema = f"{self.schema}, change string, batch bigint, bucket int"
        return self.outputs.parts(
            self.name, partition_dirs, schema, basePath=self._path
        )

    @property
    def _path(self) -> str:
        return self.outputs.path(self.name)

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_batch_df = rows.groupBy(*self.key).agg(F.max("batch").alias("batch"))
        current_df = skew_join(
            rows.where("change != 'remove'"),
            latest_batch_df,
            [*self.key, "batch"],
            "left_semi",
            nulls_match=True,
        )
        return current_df.drop("change", "batch", "bucket")
