"""Write token ids to binary shards in training order.

A keyed Feistel permutation assigns each sequence a global *slot* (its shuffled position). Each shard stores a slot
range at a fixed stride, so a trainer can read sequentially and compute the offset of any slot to resume after a restart.
The output folder contains ``shard-<number>.bin`` files of raw little-endian ids, an ``index`` table with the lineage
of each sequence, and ``layout.json``, which is written last and serves as the commit marker.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, spark_partition_id, xxhash64

from shelfmark.llm.batches import map_rows
from shelfmark.llm.feistel import permute
from shelfmark.llm.prefix_sums import with_exclusive_prefix_sum
from shelfmark.llm.tokenization import Encoder
from shelfmark.operators.joins import broadcast_if_small
from shelfmark.sources import filesystem
from shelfmark.sources.shared_files import create_file, open_file
from shelfmark.workspace import materialize, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata required to read a folder of shards."""

    sequences: int
    sequence_length: int
    shard_sequences: int
    id_type: str
    end_id: int
    key: str

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.id_type).itemsize

    @property
    def shards(self) -> int:
        return math.ceil(self.sequences / self.shard_sequences)


def write_training_shards(
    docs: DataFrame,
    folder: str,
    *,
    shuffle_key: str,
    sequence_length: int = 4096,
    shard_sequences: int = 4096,
    end_token: str = "<|endoftext|>",
    run_docs: int | None = 2048,
    waves: int = 3,
    tokenizer_path: str | None = None,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Tokenize ``docs``, write shards shuffled by ``shuffle_key`` to a new ``folder``, and return the index.

    Documents in a *run* are concatenated, each followed by ``end_token``, and split into sequences; the last sequence
    is padded with that token. Documents are hashed into runs of about ``run_docs``, so the same rows and key produce
    the same shards on any cluster. With None, each input partition is a run, which avoids shuffling the texts and
    preserves their order but makes the output depend on the input partitioning. Shards are written in ``waves``
    batches, with only one batch's shuffle files on disk at a time. The number of waves does not affect the output.

    The index has ``slot``, ``shard``, ``sequence_no`` (the position before shuffling), ``n_tokens`` (without padding),
    ``doc_ids`` and ``first_start`` (the token offset into the first of those documents at which the sequence starts).

    A null or empty text produces only the end token, and a long text can span multiple sequences. Null keys and
    duplicate rows are retained. Other columns are ignored. Empty input produces a layout and no shards.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    encoder = Encoder(tokenizer_path)
    end_id = encoder.special_ids.get(end_token)
    if (
        end_id is None
        or min(
            sequence_length, shard_sequences, waves, 1 if run_docs is None else run_docs
        )
        < 1
    ):
        raise ValueError(
            "Expected a special token of the vocabulary as end token, and positive sizes."
        )
    texts = _assign_runs(docs.select(key, text).toDF("doc_id", "text"), run_docs)
    lineage_schema = (
        f"n_tokens int, doc_ids array<{texts.dtypes[0][1]}>, first_start long"
    )

    def pack_sequences(rows: Iterator[tuple]) -> Iterator[tuple]:
        compressor = zstandard.ZstdCompressor()
        for run, run_rows in groupby(rows, itemgetter(2)):
            documents = (
                (doc_id, encoder.encode_document(content, end_id))
                for doc_id, content, _ in run_rows
            )
            for serial, (ids, doc_ids, first_start) in enumerate(
                _split_into_sequences(documents, sequence_length)
            ):
                padded = np.concatenate(
                    [ids, np.full(sequence_length - len(ids), end_id, ids.dtype)]
                )
                yield run, serial, len(ids), doc_ids, first_start, compressor.compress(
                    padded
                )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        decompressor = zstandard.ZstdDecompressor()
        for shard, sequences in groupby(rows, itemgetter(1)):
            with create_file(shard_path(folder, shard)) as file:
                for *index_entry, packed_ids in sequences:
                    file.write(decompressor.decompress(packed_ids))
                    yield index_entry

    with scratch_scope(), _eager_shuffle_cleanup(spark):
        # Materialize first because the permutation needs the sequence count. Sequences stay compressed until written.
        packed = materialize(
            map_rows(
                texts,
                pack_sequences,
                f"run long, serial long, {lineage_schema}, packed_ids binary",
            )
        )
        layout = ShardLayout(
            packed.count(),
            sequence_length,
            shard_sequences,
            encoder.id_type.str,
            end_id,
            shuffle_key,
        )
        with_slots = _assign_slots(packed, layout)
        shards_per_wave = math.ceil(layout.shards / waves) or 1
        index_schema = f"slot long, shard int, sequence_no long, {lineage_schema}"
        for first_shard in range(0, layout.shards or 1, shards_per_wave):
            wave = with_slots.where(
                col("shard").between(first_shard, first_shard + shards_per_wave - 1)
            )
            partitioned = wave.repartitionById(
                shards_per_wave, "shard"
            ).sortWithinPartitions("slot")
            map_rows(partitioned, write_partition, index_schema).write.mode(
                "append"
            ).parquet(f"{folder}/index")
    with create_file(f"{folder}/layout.json") as file:
        file.write(json.dumps(asdict(layout)).encode())
    return spark.read.schema(index_schema).parquet(f"{folder}/index")


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def read_layout(folder: str) -> ShardLayout:
    with open_file(f"{folder}/layout.json") as file:
        return ShardLayout(**json.loads(file.read()))


def read_sequences(
    folder: str, first_slot: int = 0, end_slot: int | None = None
) -> Iterator[np.ndarray]:
    """Yield the sequences in ``[first_slot, end_slot)`` in training order. Does not require a Spark session."""
    layout = read_layout(folder)
    slots = range(layout.sequences)[first_slot:end_slot]
    while slots:
        shard, offset = divmod(slots[0], layout.shard_sequences)
        shard_slots = slots[: layout.shard_sequences - offset]
        slots = slots[layout.shard_sequences - offset :]
        with open_file(shard_path(folder, shard)) as file:
            file.seek(offset * layout.stride)
            buffered = pa.BufferedInputStream(file, 4 << 20)
            for _ in shard_slots:
                yield np.frombuffer(
                    buffered.read(layout.stride), layout.id_type, layout.sequence_length
                )


def read_training_shards(
    spark: SparkSession, folder: str, first_slot: int = 0
) -> DataFrame:
    """Return the ``slot`` and binary ``ids`` of each sequence, starting at ``first_slot``."""
    layout = read_layout(folder)

    def read_partition(shards: Iterator[tuple]) -> Iterator[tuple]:
        for (shard,) in shards:
            start = max(first_slot, shard * layout.shard_sequences)
            end = (shard + 1) * layout.shard_sequences
            for slot, ids in enumerate(read_sequences(folder, start, end), start):
                yield slot, ids.tobytes()

    shards = spark.range(first_slot // layout.shard_sequences, layout.shards)
    # Spark estimates the output size from the small range of shard numbers and would otherwise broadcast it in a join.
    return map_rows(shards, read_partition, "slot long, ids binary").hint("merge")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _assign_runs(texts: DataFrame, run_docs: int | None) -> DataFrame:
    """Add a ``run`` column. The documents of each run are contiguous within a single partition."""
    if run_docs is None:
        return texts.withColumn("run", spark_partition_id())
    run = pmod(xxhash64("doc_id", "text"), math.ceil(texts.count() / run_docs) or 1)
    return (
        texts.withColumn("run", run)
        .repartition("run")
        .sortWithinPartitions("run", "doc_id", "text")
    )


def _split_into_sequences(
    documents: Iterator[tuple], length: int
) -> Iterator[tuple[np.ndarray, list, int]]:
    """Pack ``(doc_id, ids)`` into ``(ids, doc_ids, first_start)``. Only the last may be shorter than ``length``."""
    chunks = []
    doc_ids = []
    first_start = 0
    remaining = length
    for doc_id, ids in documents:
        start = 0
        while start < len(ids):
            chunks.append(ids[start : start + remaining])
            doc_ids.append(doc_id)
            start = start + len(chunks[-1])
            remaining = remaining - len(chunks[-1])
            if not remaining:
                yield np.concatenate(chunks), doc_ids, first_start
                chunks = []
                doc_ids = []
                first_start = start % len(ids)
                remaining = length
    if chunks:
        yield np.concatenate(chunks), doc_ids, first_start


def _assign_slots(sequences: DataFrame, layout: ShardLayout) -> DataFrame:
    """Number the sequences consecutively, then permute those numbers to derive ``slot`` and ``shard``."""
    run_offsets = with_exclusive_prefix_sum(
        sequences.groupBy("run").count(), [], ["run"], "count", "first"
    )
    numbered = sequences.join(broadcast_if_small(run_offsets), "run").selectExpr(
        "first + serial AS sequence_no",
        "n_tokens",
        "doc_ids",
        "first_start",
        "packed_ids",
    )

    def add_slot_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = permute(
                batch["sequence_no"].to_numpy(), layout.sequences, layout.key
            )
            shards = (slots // layout.shard_sequences).astype(np.int32)
            yield pa.record_batch(
                [slots, shards, *batch.columns], ["slot", "shard", *batch.schema.names]
            )

    return numbered.mapInArrow(
        add_slot_columns, numbered.selectExpr("0L AS slot", "0 AS shard", "*").schema
    )
