"""Exact counts of all frequent phrases, without materializing strings for the rare ones that dominate a corpus.

1. Texts are packed into compressed, size-bounded *blocks*, each with a single language.
2. Each block counts its n-gram hashes and shuffles the counts to *hash partitions*. This map-side aggregation emits
   a phrase once per block, regardless of its frequency.
3. Each partition merges its counts into a Misra-Gries summary whose capacity exceeds its total count divided by the
   threshold, so no frequent n-gram can be evicted. It returns a candidate bitmask to each block, one bit per n-gram.
4. A second pass over the blocks counts the candidates by their actual words. Hash collisions only add extra work.

The candidate set grows with the corpus, so it is never broadcast or collected: each candidate is sent only to the
blocks that contain it.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from shelfmark.llm.batches import map_rows
from shelfmark.llm.hashing import splitmix64_mix
from shelfmark.llm.misra_gries import FrequencySummary, required_capacity, merge_stream
from shelfmark.workspace import materialize

UNKNOWN_LANGUAGE = "und"

# Characters that end a text segment. Phrases never span segments.
SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"

_SEGMENT_SEPARATOR = b"\n"
# Marks where a long segment was split. It is a segment delimiter, so it never appears in normalized text.
_OVERLAP_MARKER = b"."
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{SEGMENT_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode()
    + _SEGMENT_SEPARATOR * len(SEGMENT_DELIMITERS),
)
_PASSES = _WEIGH, _MERGE, _ANSWER = range(3)


@dataclass(frozen=True)
class CountingConfig:
    """Settings for counting phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    The other settings only affect performance. A task processes ``block_bytes`` of text at a time, and there is one
    hash partition per ``block_bytes`` of input. Within a partition, n-grams are identified by ``fingerprint_bits``
    bits of their hash.
    """

    min_count: int = 10
    max_words: int = 3
    block_bytes: int = 8 << 20
    fingerprint_bits: int = 32

    def __post_init__(self):
        if (
            min(self.min_count, self.max_words, self.block_bytes) < 1
            or not 1 <= self.fingerprint_bits <= 32
        ):
            raise ValueError(
                "Expected positive settings, and at most 32 fingerprint bits."
            )


def count_frequent_phrases(
    docs: DataFrame,
    config: CountingConfig = CountingConfig(),
    *,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return each frequent ``phrase`` per ``lang``, with its ``n_words`` and exact number of ``occurrences``.

    ASCII letters are lowercased. Texts are split into segments on ``SEGMENT_DELIMITERS``, and segments into words on
    spaces and tabs. A phrase is a sequence of consecutive words in one segment, joined by spaces; overlapping
    occurrences are all counted. Each language with at least one word also gets a row for the empty phrase, which holds
    its total word count.

    A null language maps to ``UNKNOWN_LANGUAGE``. Null and empty texts contribute nothing, and duplicate rows are each
    counted. A long text is read in full and split across blocks, even if it is a single segment. Other columns are
    ignored. Empty input returns no rows.
    """
    texts = docs.select(
        coalesce(col(lang).cast("string"), lit(UNKNOWN_LANGUAGE)),
        col(text).cast("binary"),
    )
    blocks = map_rows(
        texts,
        lambda rows: _pack_blocks(rows, config),
        "lang string, size long, packed binary",
    )
    blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))

    num_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = num_tasks * math.ceil(
        (blocks.agg(F.sum("size")).first()[0] or 1) / config.block_bytes / num_tasks
    )
    candidates = _find_candidate_ngrams(
        _count_fingerprints(blocks, num_partitions, config), num_tasks, config.min_count
    )
    partial_counts = _count_candidate_ngrams(
        blocks.join(candidates.hint("shuffle_hash"), "block", "left"),
        num_partitions,
        config,
    )
    totals = _merge_counts(partial_counts, num_tasks, config.min_count).selectExpr(
        "lang", "string(phrase) AS phrase", "occurrences"
    )
    return totals.selectExpr(
        "lang",
        "phrase",
        "if(phrase = '', 0, size(split(phrase, ' '))) AS n_words",
        "occurrences",
    )


class _Block:
    """The words of a packed block, dictionary-encoded against a per-block vocabulary.

    The ``own`` mask excludes overlap words, which lie between an overlap marker and the next segment separator. They
    only complete phrases that start before the marker.
    """

    def __init__(self, lang: str, packed: bytes):
        content = zstandard.decompress(packed).replace(
            _SEGMENT_SEPARATOR, b" %b " % _SEGMENT_SEPARATOR
        )
        tokens = pc.split_pattern(pa.array([content], pa.large_binary()), " ").flatten()
        encoded = tokens.filter(
            pc.greater(pc.binary_length(tokens), 0)
        ).dictionary_encode()
        self._vocabulary = encoded.dictionary.cast(pa.binary())
        self._words = encoded.indices.to_numpy()
        vocabulary = self._vocabulary.to_pylist()
        seed = xxhash.xxh3_64_intdigest(lang.encode())
        self.own = self._is_word = self._words != vocabulary.index(_SEGMENT_SEPARATOR)
        if _OVERLAP_MARKER in vocabulary:
            is_marker = self._words == vocabulary.index(_OVERLAP_MARKER)
            markers_seen = np.cumsum(is_marker)
            is_owned = self._is_word & (
                markers_seen
                == np.maximum.accumulate(np.where(self._is_word, 0, markers_seen))
            )
            self._words, self._is_word, self.own = (
                self._words[~is_marker],
                self._is_word[~is_marker],
                is_owned[~is_marker],
            )
        self._hashes = np.array(
            [xxhash.xxh3_64_intdigest(word, seed) for word in vocabulary], np.uint64
        )[self._words]

    def grams(
        self, max_words: int, num_keys: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1 to ``max_words``, yield a mask of n-gram start positions and the n-grams' hash keys."""
        hashes, is_start = self._hashes, self.own
        for length in range(1, max_words + 1):
            if length > 1:
                hashes = splitmix64_mix(hashes[:-1]) + self._hashes[length - 1 :]
                is_start = is_start[:-1] & self._is_word[length - 1 :]
            yield is_start, (hashes[is_start] % num_keys).view(np.int64)

    def count(
        self, starts: np.ndarray, length: int, partition_ids: np.ndarray
    ) -> pa.Table:
        """Return the ``partition`` and a two-line ``entry`` (phrase, count) for each distinct phrase at ``starts``."""
        word_columns = {
            f"word_{offset}": self._words[starts + offset] for offset in range(length)
        }
        ngrams = pa.table(word_columns | {"partition": partition_ids})
        counts = ngrams.group_by(ngrams.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        # Sort by first word, since adjacent phrases with a shared prefix compress better.
        counts = counts.sort_by("word_0")
        phrases = pc.binary_join_element_wise(
            *(self._vocabulary.take(counts[column]) for column in word_columns), b" "
        )
        entries = pc.binary_join_element_wise(
            phrases,
            counts["count_all"].cast(pa.string()).cast(pa.binary()),
            _SEGMENT_SEPARATOR,
        )
        return pa.table({"partition": counts["partition"], "entry": entries})


def _pack_blocks(rows: Iterator[tuple], config: CountingConfig) -> Iterator[tuple]:
    """Pack ``(lang, text)`` rows into ``(lang, size, packed)`` blocks, flushing the largest buffer at the size limit."""
    compressor = zstandard.ZstdCompressor()
    buffers = defaultdict(bytearray)
    buffered_bytes = 0
    for lang, text in rows:
        normalized = (text or b"").translate(_NORMALIZATION_TABLE) + _SEGMENT_SEPARATOR
        start = 0
        while start < len(normalized):
            chunk, start = _take_chunk(
                normalized, start, config.block_bytes - buffered_bytes, config
            )
            buffers[lang] += chunk
            buffered_bytes += len(chunk)
            while buffered_bytes >= config.block_bytes:
                largest_lang = max(buffers, key=lambda language: len(buffers[language]))
                content = buffers.pop(largest_lang)
                buffered_bytes -= len(content)
                yield largest_lang, len(content), compressor.compress(content)
    for lang, content in buffers.items():
        yield lang, len(content), compressor.compress(content)


def _take_chunk(
    normalized: bytes, start: int, free_bytes: int, config: CountingConfig
) -> tuple[bytes, int]:
    """Return a chunk of ``free_bytes`` from ``start``, extended to the end of its segment, and the next start offset.

    A segment that continues for more than a block is split at a word boundary instead, and the next ``max_words - 1``
    words are repeated after an overlap marker.
    """
    target_end = min(start + free_bytes, len(normalized) - 1)
    if (
        end := normalized.find(
            _SEGMENT_SEPARATOR, target_end, target_end + config.block_bytes
        )
        + 1
    ):
        return normalized[start:end], end
    overlap = re.compile(
        rb"[^ \n]*+((?: ++[^ \n]++){0,%d})" % (config.max_words - 1)
    ).match(normalized, target_end)
    return b"%b %b%b%b" % (
        normalized[start : overlap.start(1)],
        _OVERLAP_MARKER,
        overlap[1],
        _SEGMENT_SEPARATOR,
    ), overlap.start(1)


def _count_fingerprints(
    blocks: DataFrame, num_partitions: int, config: CountingConfig
) -> DataFrame:
    """Return the sorted n-gram ``fingerprints`` and their ``counts`` for each block and hash partition.

    Counts are capped at the threshold. Frequent n-grams still reach it, and very common ones cannot inflate the total
    count that determines the summary's capacity.
    """
    bits = config.fingerprint_bits
    threshold = config.min_count

    def count_per_block(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block_id, lang, packed in rows:
            ngrams = _Block(lang, packed).grams(
                config.max_words, num_partitions << bits
            )
            keys, counts = np.unique(
                np.concatenate([keys for _, keys in ngrams]), return_counts=True
            )
            fingerprints = (keys & ((1 << bits) - 1)).astype(np.uint32)
            counts = np.minimum(counts, threshold).astype(np.min_scalar_type(threshold))
            for partition, run in _runs(keys >> bits):
                yield block_id, partition, fingerprints[run].tobytes(), counts[
                    run
                ].tobytes()

    schema = "block long, partition int, fingerprints binary, counts binary"
    return map_rows(blocks.select("block", "lang", "packed"), count_per_block, schema)


def _find_candidate_ngrams(
    fingerprint_counts: DataFrame, num_tasks: int, threshold: int
) -> DataFrame:
    """Return ``answers`` for each block: a ``mask`` of its candidate n-grams in each hash ``partition``.

    Each partition's counts are streamed three times so that only its summary is held in memory: to compute the total
    count that sets the capacity, to merge the counts into the summary, and to build the masks.
    """

    def to_summary(batch: pa.RecordBatch) -> FrequencySummary:
        return FrequencySummary(
            _concat_buffers(batch["fingerprints"], np.uint32),
            _concat_buffers(batch["counts"], np.min_scalar_type(threshold)),
        )

    def build_masks(batch: pa.RecordBatch, candidates: pa.Array) -> pa.RecordBatch:
        end_offsets = (
            np.cumsum(pc.binary_length(batch["fingerprints"]))
            // np.dtype(np.uint32).itemsize
        )
        masks = np.split(_is_in(to_summary(batch).keys, candidates), end_offsets[:-1])
        packed_masks = pa.array(
            np.packbits(mask).tobytes().rstrip(b"\0") for mask in masks
        )
        return batch.select(["block", "partition"]).append_column("mask", packed_masks)

    def run_passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pass_key, group in _group_sorted_batches(batches, "turn"):
            if pass_key % len(_PASSES) == _WEIGH:
                capacity = required_capacity(
                    sum(int(to_summary(batch).counts.sum()) for batch in group),
                    threshold,
                )
            elif pass_key % len(_PASSES) == _MERGE:
                candidates = pa.array(
                    merge_stream(map(to_summary, group), capacity).may_reach(threshold)
                )
            else:
                yield from (build_masks(batch, candidates) for batch in group)

    replicated = fingerprint_counts.repartitionById(num_tasks, "partition").withColumn(
        "sweep", explode(lit(list(_PASSES)))
    )
    pass_inputs = replicated.selectExpr(
        f"partition * {len(_PASSES)}L + sweep AS turn",
        "block",
        "partition",
        f"if(sweep = {_WEIGH}, X'', fingerprints) AS fingerprints",
        "counts",
    )
    candidate_masks = pass_inputs.sortWithinPartitions("turn").mapInArrow(
        run_passes, "block long, partition int, mask binary"
    )
    return (
        candidate_masks.where("mask != X''")
        .groupBy("block")
        .agg(expr("collect_list(struct(partition, mask)) AS answers"))
    )


def _count_candidate_ngrams(
    blocks: DataFrame, num_partitions: int, config: CountingConfig
) -> DataFrame:
    """Return compressed count ``entries`` per block and hash partition, for the candidates and the empty phrase."""
    bits = config.fingerprint_bits

    def count_per_block(rows: Iterator[tuple]) -> Iterator[tuple]:
        compressor = zstandard.ZstdCompressor()
        for lang, packed, mask_partitions, masks in rows:
            block = _Block(lang, packed)
            yield lang, 0, compressor.compress(
                b"%b%d" % (_SEGMENT_SEPARATOR, block.own.sum())
            )
            if masks is None:
                continue
            ngrams = list(block.grams(config.max_words, num_partitions << bits))
            unique_keys, _ = np.unique(
                np.concatenate([keys for _, keys in ngrams]), return_counts=True
            )
            partition_starts = np.searchsorted(
                unique_keys, mask_partitions.astype(np.int64) << bits
            )
            offsets = (
                np.flatnonzero(np.unpackbits(np.frombuffer(mask, np.uint8)))
                for mask in masks
            )
            candidates = pa.array(
                unique_keys[
                    np.concatenate(list(map(np.add, partition_starts, offsets)))
                ]
            )
            count_tables = []
            for length, (is_start, keys) in enumerate(ngrams, 1):
                is_candidate = _is_in(keys, candidates)
                count_tables.append(
                    block.count(
                        np.flatnonzero(is_start)[is_candidate],
                        length,
                        keys[is_candidate] >> bits,
                    )
                )
            partition_ids, entries = (
                pa.concat_tables(count_tables).sort_by("partition").columns
            )
            for partition, run in _runs(partition_ids.to_numpy()):
                yield lang, partition, compressor.compress(
                    _SEGMENT_SEPARATOR.join(entries[run].to_numpy())
                )

    blocks_with_masks = blocks.select(
        "lang", "packed", "answers.partition", "answers.mask"
    )
    return map_rows(
        blocks_with_masks, count_per_block, "lang string, partition int, entries binary"
    )


def _merge_counts(
    partial_counts: DataFrame, num_tasks: int, threshold: int
) -> DataFrame:
    """Sum the counts by language and phrase, holding only one hash partition's candidates in memory at a time."""

    def decode_entries(batch: pa.RecordBatch) -> pa.Table:
        texts = pa.array(
            map(zstandard.ZstdDecompressor().decompress, batch["entries"].to_pylist()),
            pa.large_binary(),
        )
        lines = pc.split_pattern(texts, _SEGMENT_SEPARATOR)
        phrase_indices = np.arange(0, len(lines.values), 2)
        return pa.table(
            {
                "lang": batch["lang"].take(
                    lines.value_parent_indices().take(phrase_indices)
                ),
                "phrase": lines.values.take(phrase_indices).cast(pa.binary()),
                "occurrences": lines.values.take(phrase_indices + 1)
                .cast(pa.string())
                .cast(pa.int64()),
            }
        )

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in _group_sorted_batches(batches, "partition"):
            totals = []
            for batch in group:
                grouped = pa.concat_tables([*totals, decode_entries(batch)]).group_by(
                    ["lang", "phrase"], use_threads=False
                )
                totals = [
                    grouped.aggregate([("occurrences", "sum")]).rename_columns(
                        ["lang", "phrase", "occurrences"]
                    )
                ]
            min_counts = pc.if_else(pc.equal(totals[0]["phrase"], b""), 1, threshold)
            yield from totals[0].filter(
                pc.greater_equal(totals[0]["occurrences"], min_counts)
            ).to_batches()

    partitioned = partial_counts.repartitionById(
        num_tasks, "partition"
    ).sortWithinPartitions("partition")
    return partitioned.mapInArrow(
        sum_counts, "lang string, phrase binary, occurrences long"
    )


def _runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Return ``(value, slice)`` for each run of equal values. The values must be non-negative."""
    starts = np.flatnonzero(np.diff(values, prepend=-1)).tolist()
    return zip(values[starts].tolist(), map(slice, starts, [*starts[1:], len(values)]))


def _group_sorted_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group batches sorted by ``column``, yielding each value with an iterator over its batch slices."""
    slices = (
        (value, batch[run])
        for batch in batches
        for value, run in _runs(batch[column].to_numpy())
    )
    return (
        (value, map(itemgetter(1), group))
        for value, group in groupby(slices, itemgetter(0))
    )


def _concat_buffers(buffers: pa.BinaryArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_numpy(zero_copy_only=False)), dtype)


def _is_in(values: np.ndarray, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(values, value_set).to_numpy(zero_copy_only=False)
