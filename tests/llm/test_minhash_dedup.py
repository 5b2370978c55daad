"""Tests for MinHash near-duplicate detection against a brute-force reference."""

from dataclasses import replace
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shelfmark.llm.circulant_minhash import (
    CirculantMinHash,
    choose_banding,
    hash_shingles,
)
from shelfmark.llm.minhash_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from shelfmark.llm.queries import group_near_duplicates
from tests.llm.support import (
    replace_random_words,
    lower_ascii,
    find_connected_components,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import LARGE_DATA_CONF, bag, settings

TRIGRAM_CONFIG = MinHashConfig(shingle_words=3, threshold=0.85)


def brute_force_dedup(docs: list[tuple], config: MinHashConfig) -> dict[tuple, int]:
    shingles, width = {}, config.shingle_words
    for doc_id, text in docs:
        tokens = words(lower_ascii(text))
        shingles[doc_id] = {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and Fraction(
            overlap, len(left) + len(right) - overlap
        ) >= Fraction(str(config.threshold))

    roots = find_connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )
    return {
        (doc_id, len(shingles[doc_id]), root, root == doc_id): 1
        for doc_id, root in roots.items()
    }


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_duplicate_groups_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = brute_force_dedup(
        read_rows(data_dir, "documents", "doc_id", "text"), TRIGRAM_CONFIG
    )
    assert bag(group_near_duplicates(spark, data_dir)) == expected


@pytest.mark.parametrize("block_docs", [256, 4])
def test_dense_clusters_chains_and_shared_passages_match_brute_force_for_any_block_size(
    spark, block_docs
):
    base, passage = prose(1, 150), prose(2, 100)
    cluster = [replace_random_words(base, seed, seed % 8) for seed in range(80)]
    overlapping = [
        f"{passage} {prose(100 + seed // 2, 5 + seed)}" for seed in range(60)
    ]
    chain = [prose(3, 100)]
    for seed in range(15):
        chain.append(replace_random_words(chain[-1], 200 + seed, 2))
    docs = list(
        enumerate(
            [
                replace_random_words(base, 999, 5),
                *cluster,
                *overlapping,
                *chain[::2],
                *chain[1::2],
            ]
        )
    )
    config = replace(TRIGRAM_CONFIG, block_docs=block_docs)
    with settings(spark, LARGE_DATA_CONF):
        assert bag(
            find_near_duplicates(table(spark, docs), config)
        ) == brute_force_dedup(docs, config)


def test_finds_pairs_that_collide_only_in_oversized_buckets(spark):
    # Each variant omits a different span of the first text, so the first text has the minimum hashes
    # of nearly every band that two variants share and falls in the same bucket.
    all_words = [f"w{i}" for i in range(400)]
    texts = [
        all_words,
        *(
            all_words[:gap] + all_words[gap + 84 + extra :]
            for gap in (0, 100, 200, 300)
            for extra in (0, 1)
        ),
    ]
    docs = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    config = MinHashConfig(
        shingle_words=1, threshold=0.8, coordinates=2, miss_rate=0.05, block_docs=1
    )
    assert bag(find_near_duplicates(table(spark, docs), config)) == brute_force_dedup(
        docs, config
    )


def test_threshold_is_exact_and_short_texts_form_one_shingle(spark):
    words_a = [f"w{i}" for i in range(22)]
    words_b = [f"v{i}" for i in range(22)]
    texts = [
        " ".join(words_a),
        " ".join(words_a[:19]),
        " ".join(words_b),
        " ".join(words_b[:18]),
        "A b",
        "a\tB",
        "b a",
        "É",
        "é",
    ]
    result = find_near_duplicates(table(spark, enumerate(texts)), TRIGRAM_CONFIG)
    assert [row[1:3] for row in sorted(bag(result))] == [
        *[(20, 0), (17, 0), (20, 2), (16, 3)],
        *[(1, 4), (1, 4), (1, 6), (1, 7), (1, 8)],
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(1, 200)
    rows = [
        (1, text),
        (1, text),
        (2, replace_random_words(text, 1, 1)),
        (3, None),
        (4, None),
        (5, prose(2, 50)),
        (None, text),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert bag(deduplicated, "doc_id", "kept") == {
        (doc_id, "mine"): 1 for doc_id in (1, 3, 4, 5, None)
    }


def test_empty_table_has_no_groups(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_signature_uses_circular_shifts_of_one_permutation_and_estimates_jaccard():
    hasher = CirculantMinHash(coordinates=512, seed=1, universe=1 << 16)
    left, right = (
        hash_shingles(text.encode(), 2)
        for text in (prose(1, 1_500), replace_random_words(prose(1, 1_500), 1, 200))
    )
    permuted = hasher.scatter[left % (1 << 16)]
    assert hasher.signature(left).tolist() == [
        np.roll(hasher.ranks, -shift)[permuted].min() for shift in range(512)
    ]
    jaccard = len(np.intersect1d(left, right)) / len(np.union1d(left, right))
    assert (hasher.signature(left) == hasher.signature(right)).mean() == pytest.approx(
        jaccard, abs=0.07
    )


def test_chooses_most_selective_banding_within_miss_rate():
    assert choose_banding(0.85, 192, 1e-6) == (32, 6)
    assert choose_banding(1, 192, 1e-6) == (1, 192)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 8, 1e-6)
