"""Order-preserving packing of documents into training windows.

The documents' token ids are concatenated into one stream, which is split into windows by dynamic programming. A split
is free at a document boundary, costs ``sentence_penalty`` at a sentence boundary and ``forced_penalty`` anywhere else,
and each padding token costs 1. The stream is partitioned into runs of consecutive documents that are packed in
parallel, so the result is within one window per run of the optimum. It depends only on the input rows, unless a row is
duplicated often enough to fill several runs.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, col, collect_list, struct

from shelfmark.llm.batches import map_rows
from shelfmark.llm.tokenization import Encoder

MAX_RUNS = 1 << 17

_KEYS_SAMPLED_PER_RUN = 16
_SEQUENCE_BITS = 40
_SENTENCE_TERMINATORS = (".", "!", "?", "\n", "…", "。", "！", "？")


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    A window holds at most ``window`` token ids, and ``end_id`` is appended to every document. Penalties are measured in
    padding tokens. A run has about ``run_docs`` documents, or more if the number of runs would exceed ``MAX_RUNS``. A
    task buffers about ``stretch_tokens`` token ids at a time and packs longer runs in chunks of that size.
    """

    window: int = 1024
    end_id: int = 0
    sentence_penalty: int = 16
    forced_penalty: int = 128
    run_docs: int = 512
    stretch_tokens: int = 4 << 20

    def __post_init__(self):
        if min(self.window, self.run_docs, self.stretch_tokens) < 1:
            raise ValueError("window, run_docs and stretch_tokens must be positive.")


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    *,
    with_ids: bool = True,
    tokenizer_path: str | None = None,
    text: str = "text",
    key: str = "doc_id",
    order: str | None = None,
) -> DataFrame:
    """Pack documents in ``order`` (a numeric or string column, default ``key``) and return one row per segment.

    Columns: ``doc_id``, ``start`` (token offset within the document), ``length``, ``ids_crc32`` (checksum of the ids as
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` (increasing with the order, with gaps), ``offset``
    (within the sequence), ``ends_at`` ('document', 'sentence' or 'token') and, if ``with_ids``, the token ``ids``.

    Null or empty text is encoded as just the end id. Long texts span multiple windows and are never truncated. Null
    order values and keys sort first, and ties are broken by key and then by content. Rows with the same order and key
    are distributed across several runs if they do not fit in one. Duplicate rows are each packed. Other columns are
    ignored, and empty input returns no rows.
    """
    encoder = Encoder(tokenizer_path)
    id_type = encoder.id_type
    sentence_end_mask = _build_sentence_end_mask(encoder)
    df = docs.select(
        col(order or key).alias("place"),
        col(key).alias("doc_id"),
        col(text).alias("text"),
    )
    dtypes = dict(df.dtypes)
    run_starts = _sample_run_boundaries(df, config.run_docs)

    def encode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        digest_counts = Counter()
        for order_value, doc_id, content in rows:
            ids = encoder.encode_document(content, config.end_id).tobytes()
            sort_key = _spark_sort_key(order_value, doc_id)
            run = bisect_right(run_starts, sort_key)
            if (
                num_candidate_runs := run - bisect_left(run_starts, sort_key, hi=run)
            ) > 1:
                # Assign by content hash so that a retried task gives the same result regardless of row order.
                digest = xxhash.xxh3_64_intdigest(ids, seed=run)
                digest_counts[digest] += 1
                run -= (digest + digest_counts[digest]) % num_candidate_runs
            yield run, order_value, doc_id, ids

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for run, run_rows in groupby(rows, itemgetter(0)):
            documents = (
                (doc_id, np.frombuffer(ids, id_type)) for _, doc_id, ids in run_rows
            )
            for segment in _pack_run(
                documents, run << _SEQUENCE_BITS, sentence_end_mask, config
            ):
                yield segment if with_ids else segment[:-1]

    encoded = map_rows(
        df,
        encode_partition,
        f"run int, place {dtypes['place']}, doc_id {dtypes['doc_id']}, ids binary",
    )
    runs = (
        encoded.repartition("run")
        .sortWithinPartitions("run", "place", "doc_id", "ids")
        .drop("place")
    )
    segment_schema = (
        f"doc_id {dtypes['doc_id']}, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long, ends_at string"
    )
    return map_rows(
        runs,
        pack_partition,
        f"{segment_schema}, ids array<int>" if with_ids else segment_schema,
    )


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Aggregate segments with ids by ``sequence_id`` into unpadded ``ids`` and per-segment ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        segments.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the indices of the split ``positions`` that minimise padding plus penalties, including the first and last.

    Positions must be ascending and at most ``window`` apart. Total padding is ``window`` times the number of windows,
    minus the token count. A split therefore costs ``window`` plus its penalty regardless of where the window began, and
    its best predecessor is the cheapest split within one window: the head of a monotonic queue.
    """
    costs = [0] * len(positions)
    previous = [0] * len(positions)
    queue = deque([0])
    for split in range(1, len(positions)):
        while positions[queue[0]] < positions[split] - window:
            queue.popleft()
        previous[split] = queue[0]
        costs[split] = cost = costs[queue[0]] + window + penalties[split]
        while queue and costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(split)
    splits = [len(positions) - 1]
    while splits[-1]:
        splits.append(previous[splits[-1]])
    return splits[::-1]


def _sample_run_boundaries(df: DataFrame, run_docs: int) -> list[tuple]:
    """Return the ascending sort keys at which runs start, sampled by hash so they do not depend on the data layout.

    A key is sampled with probability proportional to its row count, so at most about one key per ``stride`` rows is
    collected. A key that fills several runs is listed once per run.
    """
    run_docs = max(run_docs, math.ceil(df.count() / MAX_RUNS))
    stride = max(run_docs // _KEYS_SAMPLED_PER_RUN, 1)
    sampled = (
        df.groupBy("place", "doc_id")
        .count()
        .where(f"pmod(xxhash64(place, doc_id), {stride}) < count")
    )
    keys = sampled.toArrow().sort_by([("place", "ascending"), ("doc_id", "ascending")])
    runs_filled = np.cumsum(np.maximum(keys["count"].to_numpy(), stride)) // run_docs
    starts = keys.take(np.repeat(np.arange(len(keys)), np.diff(runs_filled, prepend=0)))
    return sorted(
        map(_spark_sort_key, starts["place"].to_pylist(), starts["doc_id"].to_pylist())
    )


def _spark_sort_key(*values: object) -> tuple:
    """Return a Python sort key that matches Spark's ordering: nulls first and NaN last."""
    return tuple(
        (0,) if value is None else (1, value) if value == value else (2,)
        for value in values
    )


def _build_sentence_end_mask(encoder: Encoder) -> np.ndarray:
    """Return a boolean mask, indexed by token id, of the tokens that end a sentence or line."""
    tokens = (encoder.decode([token_id]) for token_id in range(encoder.size))
    return np.array(
        [token.rstrip("\"')]”» ").endswith(_SENTENCE_TERMINATORS) for token in tokens]
    )


def _pack_run(
    documents: Iterable[tuple],
    sequence_id: int,
    sentence_end_mask: np.ndarray,
    config: PackingConfig,
) -> Iterator[tuple]:
    """Pack a run's ``(doc_id, ids)`` pairs and yield their segments, numbering sequences from ``sequence_id``."""
    for chunk in _chunk_documents(documents, config.stretch_tokens):
        stream = np.concatenate([ids for _, ids in chunk], dtype="<i4")
        doc_bounds = np.cumsum([0, *(len(ids) for _, ids in chunk)]).tolist()
        positions, penalties = _find_candidate_splits(
            stream, doc_bounds, sentence_end_mask, config
        )
        doc_index = 0
        for window_start, window_end in pairwise(
            positions[split]
            for split in find_optimal_splits(positions, penalties, config.window)
        ):
            start = window_start
            while start < window_end:
                doc_id = chunk[doc_index][0]
                doc_start = doc_bounds[doc_index]
                doc_end = doc_bounds[doc_index + 1]
                end = min(window_end, doc_end)
                ids = stream[start:end]
                ends_at = (
                    "document"
                    if end == doc_end
                    else "sentence" if sentence_end_mask[ids[-1]] else "token"
                )
                metadata = (doc_end - doc_start, sequence_id, start - window_start)
                yield doc_id, start - doc_start, len(ids), zlib.crc32(
                    ids
                ), *metadata, ends_at, ids
                start = end
                doc_index = doc_index + (end == doc_end)
            sequence_id += 1


def _chunk_documents(
    documents: Iterable[tuple], target_tokens: int
) -> Iterator[list[tuple]]:
    chunk, num_tokens = [], 0
    for doc_id, ids in documents:
        chunk.append((doc_id, ids))
        if (num_tokens := num_tokens + len(ids)) >= target_tokens:
            yield chunk
            chunk, num_tokens = [], 0
    if chunk:
        yield chunk


def _find_candidate_splits(
    stream: np.ndarray,
    doc_bounds: list[int],
    sentence_end_mask: np.ndarray,
    config: PackingConfig,
) -> tuple[list[int], list[int]]:
    """Return the positions where the stream may be split, and their penalties.

    Candidates are document and sentence boundaries, plus every token of a sentence that either exceeds the window or
    is long enough that moving it to the next window could cost more in padding than splitting it.
    """
    penalties = np.full(len(stream) + 1, -1, np.int32)
    penalties[1:][sentence_end_mask[stream]] = config.sentence_penalty
    penalties[doc_bounds] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    for long_sentence in np.flatnonzero(
        np.diff(boundaries) > min(config.window, config.forced_penalty)
    ):
        penalties[boundaries[long_sentence] + 1 : boundaries[long_sentence + 1]] = (
            config.forced_penalty
        )
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()
