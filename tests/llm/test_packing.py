"""Tests for sequence packing: split optimality against exhaustive search, and preservation of all token IDs."""

import struct
import zlib
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfmark.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from shelfmark.llm.queries import pack_corpus
from tests.llm.support import (
    make_edge_case_documents,
    read_rows,
    table,
    encode_text,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, bag, settings


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 30)), min_size=1, max_size=9)
)
def test_split_cost_matches_exhaustive_search_minimum(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]

    def compute_cost(splits) -> float:
        lengths = [positions[end] - positions[start] for start, end in pairwise(splits)]
        total = sum(10 - length for length in lengths) + sum(
            penalties[split] for split in splits
        )
        return (
            total
            if max(lengths) <= 10 and sum(lengths) == positions[-1]
            else float("inf")
        )

    candidates = (
        splits
        for size in range(len(steps))
        for splits in combinations(range(1, len(steps)), size)
    )
    assert compute_cost(find_optimal_splits(positions, penalties, 10)) == min(
        compute_cost([0, *splits, len(steps)]) for splits in candidates
    )


def assert_covers_in_order(segments: list, docs: list[tuple], window: int) -> None:
    """Assert that the packed sequences contain each document's token IDs exactly once, in document order."""
    remaining = iter(
        sorted(segments, key=lambda segment: (segment.sequence_id, segment.offset))
    )
    sequence_lengths = Counter()
    for doc_id, text, *_ in docs:
        ids, start = [*encode_text(text), 0], 0
        while start < len(ids):
            segment = next(remaining)
            checksum = zlib.crc32(
                struct.pack(f"<{segment.length}I", *ids[start : start + segment.length])
            )
            assert (
                segment.doc_id,
                segment.start,
                segment.doc_tokens,
                segment.ids_crc32,
            ) == (doc_id, start, len(ids), checksum)
            assert (
                segment.offset == sequence_lengths[segment.sequence_id]
                and segment.length > 0
            )
            sequence_lengths[segment.sequence_id] += segment.length
            start += segment.length
    assert next(remaining, None) is None and max(sequence_lengths.values()) <= window


def test_sample_is_fully_packed_with_little_padding_and_few_mid_sentence_splits(
    spark, sample_dir
):
    segments = pack_corpus(spark, sample_dir).collect()
    assert_covers_in_order(
        segments, sorted(read_rows(sample_dir, "documents", "doc_id", "text")), 1024
    )
    num_sequences = len({segment.sequence_id for segment in segments})
    assert sum(segment.length for segment in segments) >= 0.96 * 1024 * num_sequences
    assert (
        sum(segment.ends_at == "token" for segment in segments) <= 0.05 * num_sequences
    )


def test_splits_prefer_document_then_sentence_then_token_boundaries(spark):
    docs = table(
        spark,
        [(1, "a b c"), (2, "a. b c. d e f."), (3, "a b c d e f g h i j k l m n o")],
    )
    segments = pack_documents(
        docs, PackingConfig(window=8, sentence_penalty=1, forced_penalty=7)
    )
    assert [
        row[1:]
        for row in sorted(
            bag(segments, "sequence_id", "offset", "doc_id", "length", "ends_at")
        )
    ] == [
        (0, 1, 4, "document"),
        (4, 2, 2, "sentence"),
        (0, 2, 8, "document"),
        (0, 3, 8, "token"),
        (0, 3, 8, "document"),
    ]


def test_edge_case_rows_pack_identically_regardless_of_partitioning(spark):
    rows = [
        (None, "no key"),
        *make_edge_case_documents(),
        (77, "said twice"),
        (77, "said twice"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    config = PackingConfig(window=64, run_docs=8, stretch_tokens=2_000)
    segments = pack_documents(docs, config)
    assert_covers_in_order(segments.collect(), rows, 64)
    with settings(spark, LARGE_DATA_CONF):
        assert bag(pack_documents(docs.repartition(4), config)) == bag(segments)
    token_stream = [
        token
        for sequence in sorted(assemble_sequences(segments).collect())
        for token in sequence.ids
    ]
    assert token_stream == [
        token for row in rows for token in [*encode_text(row[1]), 0]
    ]


def test_supports_custom_order_column(spark):
    rows = [
        (1, "last", "en", "z"),
        (2, "first", "en", None),
        (4, "tied too", "en", "m"),
        (3, "tied", "en", "m"),
    ]
    segments = pack_documents(
        table(spark, rows), PackingConfig(run_docs=1), order="source"
    ).collect()
    assert_covers_in_order(segments, [rows[1], rows[3], rows[2], rows[0]], 1024)


def max_docs_per_run(segments: list) -> int:
    """Return the largest document count of any packing run. The high bits of sequence_id hold the run ID."""
    return max(
        Counter(
            segment.sequence_id >> 40 for segment in segments if segment.start == 0
        ).values()
    )


def test_skewed_order_column_is_split_across_runs(spark):
    rows = [(i, f"text {i}", "en", "big" if i < 900 else "small") for i in range(1_000)]
    segments = pack_documents(
        table(spark, rows), PackingConfig(run_docs=64), order="source"
    ).collect()
    assert_covers_in_order(segments, rows, 1024)
    assert max_docs_per_run(segments) <= 128


@pytest.mark.parametrize(("hot_key", "texts"), [(None, 900), (50, 900), (50, 1)])
def test_hot_key_is_distributed_across_runs(spark, hot_key, texts):
    rows = [(i, "alone") for i in range(100)] + [
        (hot_key, f"text {i % texts}") for i in range(900)
    ]
    segments = pack_documents(table(spark, rows), PackingConfig(run_docs=64)).collect()
    assert Counter((segment.doc_id, *segment.ids) for segment in segments) == Counter(
        (doc_id, *encode_text(text), 0) for doc_id, text in rows
    )
    packed_doc_ids = [
        segment.doc_id
        for segment in sorted(
            segments, key=lambda segment: (segment.sequence_id, segment.offset)
        )
    ]
    assert packed_doc_ids == sorted(
        packed_doc_ids, key=lambda doc_id: -1 if doc_id is None else doc_id
    )
    assert max_docs_per_run(segments) <= 192


def test_empty_table_produces_no_segments(spark):
    assert pack_documents(table(spark, [])).collect() == []
