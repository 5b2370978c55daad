"""Test Misra-Gries summaries, exact phrase counts and collocation ranks against brute-force counting."""

import re
from collections import Counter
from itertools import batched
from random import Random

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfmark.llm import collocations
from shelfmark.llm.collocations import RankingConfig, mine_collocations
from shelfmark.llm.frequent_phrases import (
    CountingConfig,
    _pack_blocks,
    count_frequent_phrases,
)
from shelfmark.llm.misra_gries import (
    FrequencySummary,
    required_capacity,
    merge,
    merge_stream,
)
from shelfmark.llm.queries import COLLOCATIONS_SQL, rank_collocations
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    bag,
    get_executed_plan,
    to_sorted_rows,
    settings,
)


def count_all_ngrams(rows, max_words: int) -> Counter:
    counts = Counter()
    for _, text, lang, *_ in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, *words[start:end]) for end in ends
                )
    return counts


def brute_force_collocations(
    rows, counting: CountingConfig, ranking: RankingConfig
) -> list[tuple]:
    counts = count_all_ngrams(rows, counting.max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > ranking.min_words and count >= counting.min_count
    }
    fragments = {
        (lang, *words[start:end])
        for (lang, *words), parent_count in candidates.items()
        for start in range(len(words))
        for end in range(start + 1, len(words) + 1)
        if end - start < len(words)
        and 100 * parent_count
        >= ranking.fragment_percent * counts[lang, *words[start:end]]
    }
    scored = []
    for lang, *words in candidates.keys() - fragments:
        count, splits = counts[lang, *words], [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 10**6 * count * count // (split[0] * split[1])
        )
        scored.append(
            (
                lang,
                -(10**6 * count * count // (left * right)),
                -count,
                " ".join(words).encode(),
                left,
                right,
            )
        )
    ranks, ranked = Counter(), []
    for lang, neg_score, neg_count, phrase, left, right in sorted(scored):
        ranks[lang] += 1
        ranked.append(
            (
                lang,
                ranks[lang],
                phrase.decode(),
                -neg_count,
                left,
                right,
                counts[lang,],
                -neg_score,
            )
        )
    return [row for row in ranked if row[1] <= ranking.top]


@pytest.fixture(scope="module")
def rows():
    """Return edge-case documents plus small-vocabulary texts with overlapping, tied and nested phrases."""
    rng = Random(0)
    tokens = [
        "a",
        "B",
        "b",
        "é",
        "É",
        "\N{FULLWIDTH TILDE}",
        "😀",
        "new york",
        "the new york times",
        "\t",
        ";",
        "\x0c",
    ]
    texts = [
        " ".join(rng.choices(tokens, k=rng.randint(0, 60))) for _ in range(120)
    ] + EDGE_CASE_TEXTS * 8
    generated_rows = [
        (None, text, rng.choice(["en", "en", "und", "", None]))
        for text in [*texts, "ha " * 500]
    ]
    return generated_rows + make_edge_case_documents()


@given(
    st.lists(st.integers(0, 40).map(lambda n: n * n // 100), min_size=1),
    st.integers(1, 8),
    st.integers(1, 9),
)
def test_merging_summaries_retains_all_frequent_keys(keys, threshold, batch_size):
    capacity = required_capacity(len(keys), threshold)
    partials = [
        FrequencySummary(np.array(batch), np.ones(len(batch), int))
        for batch in batched(keys, batch_size)
    ]
    for summary in (
        merge_stream(partials, capacity),
        merge([merge([partial], capacity) for partial in partials], capacity),
    ):
        counters = dict(zip(summary.keys, summary.counts))
        assert len(counters) <= capacity and summary.error < threshold
        for key, count in Counter(keys).items():
            assert count - summary.error <= counters.get(key, 0) <= count
            assert count < threshold or key in summary.may_reach(threshold)


def test_summary_evicts_rare_keys_and_retains_globally_frequent_key():
    partials = [
        FrequencySummary(
            np.array([-1, *range(100 * i, 100 * i + 99)]), np.ones(100, int)
        )
        for i in range(10)
    ]
    assert merge_stream(partials, required_capacity(1_000, 10)).may_reach(
        10
    ).tolist() == [-1]


@pytest.mark.parametrize(
    "counting",
    [
        CountingConfig(3),
        CountingConfig(3, 4, block_bytes=700),
        CountingConfig(2, block_bytes=5_000, fingerprint_bits=2),
        CountingConfig(200),
    ],
    ids=["usual", "tiny blocks", "colliding hashes", "high threshold"],
)
def test_frequent_phrase_counts_are_exact(spark, rows, counting):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        counts_df = count_frequent_phrases(
            with_conflicting_columns(table(spark, rows)), counting
        )
        assert bag(counts_df) == {
            (lang, " ".join(words), len(words), count): 1
            for (lang, *words), count in count_all_ngrams(
                rows, counting.max_words
            ).items()
            if count >= counting.min_count or not words
        }


@pytest.mark.parametrize("max_words", [1, 4])
def test_long_segment_is_split_into_small_blocks_and_counted_exactly(spark, max_words):
    rng = Random(1)
    counting = CountingConfig(2, max_words, block_bytes=200)
    texts = [
        "".join(rng.choices(["a", "é", " ", " ", "\t"], k=size))
        for size in (6_000, 450, 3_000, 399)
    ]
    rows = [
        (doc_id, text, "en" if doc_id % 3 else "de")
        for doc_id, text in enumerate(texts)
    ]
    assert (
        max(
            size
            for _, size, _ in _pack_blocks(
                ((lang, text.encode()) for _, text, lang in rows), counting
            )
        )
        < 450
    )
    assert bag(count_frequent_phrases(table(spark, rows).coalesce(1), counting)) == {
        (lang, " ".join(words), len(words), count): 1
        for (lang, *words), count in count_all_ngrams(rows, max_words).items()
        if count >= counting.min_count
    }


@pytest.mark.parametrize(
    ("counting", "ranking"),
    [
        (CountingConfig(3), RankingConfig(top=25)),
        (CountingConfig(2, 5), RankingConfig(900, 3, fragment_percent=80)),
    ],
)
def test_ranks_match_brute_force(spark, rows, counting, ranking):
    with settings(spark, LARGE_DATA_CONF):
        assert to_sorted_rows(
            mine_collocations(table(spark, rows), counting, ranking)
        ) == brute_force_collocations(rows, counting, ranking)


def test_sample_results_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(COLLOCATIONS_SQL).to_arrow_table()
    assert expected.num_rows > 1_000
    assert_same_rows(rank_collocations(spark, sample_dir), expected)


def test_scores_are_exact_when_products_overflow_int64(spark, monkeypatch):
    base_count = 10**15
    counts = [
        ("en", "", 0, 9 * base_count),
        ("en", "x", 1, base_count + 1),
        ("en", "y", 1, 2 * base_count),
        ("en", "x y", 2, base_count),
    ]
    counts_df = table(
        spark, counts, "lang string, phrase string, n_words int, occurrences long"
    )
    monkeypatch.setattr(
        collocations, "count_frequent_phrases", lambda *_, **__: counts_df
    )
    assert to_sorted_rows(mine_collocations(counts_df), "score") == [(499_999,)]


def test_candidate_phrases_are_not_broadcast(spark, rows):
    assert "Broadcast" not in get_executed_plan(
        count_frequent_phrases(table(spark, rows))
    )


@pytest.mark.parametrize("wordless", [[], [(1, None), (2, ""), (3, " .\t,")]])
def test_input_without_words_returns_no_collocations(spark, wordless):
    assert mine_collocations(table(spark, wordless)).collect() == []
