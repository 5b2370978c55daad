"""Tests for near-duplicate embedding detection against a brute-force reference."""

import math

import numpy as np
import pytest

from shelfmark.llm.embedding_dedup import (
    SimilaritySearchConfig,
    find_similar_embeddings,
)
from shelfmark.llm.product_quantizer import (
    CoarseQuantizer,
    ProductIndex,
    normalize_vectors,
)
from shelfmark.llm.queries import group_similar_embeddings
from tests.llm.support import (
    find_connected_components,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import bag

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_components(
    rows: list[tuple], threshold: float = 0.93
) -> dict[int, tuple[int, int]]:
    """Map each vector ID to its neighbour count and component ID using all-pairs cosine similarity."""
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    vectors = vectors.astype(np.float32).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= threshold) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    component_ids = find_connected_components(ids, ids[np.argwhere(adjacency)])
    return {
        vec_id: (n_links, component_ids[vec_id])
        for vec_id, n_links in zip(ids, adjacency.sum(axis=1))
    }


def found(result) -> dict[int, tuple[int, int]]:
    rows = result.collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    return {row.vec_id: (row.n_links, row.component_id) for row in rows}


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * normalize_vectors(
        orthogonal, vectors.shape[1]
    )


def test_sample_table_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    assert found(group_similar_embeddings(spark, sample_dir)) == brute_force_components(
        rows
    )


@pytest.mark.parametrize("sample_rows", [1_000, 160], ids=["one level", "two levels"])
def test_high_recall_and_no_false_positives_near_threshold(spark, sample_rows):
    rng = np.random.default_rng(1)
    bases = normalize_vectors(rng.normal(size=(2_500, 64)), 64)
    vectors = np.vstack(
        [
            bases,
            rotate_vectors(bases[:2_000], 0.9301, rng),
            rotate_vectors(bases[2_000:], 0.9299, rng),
        ]
    )
    rows = [(i, vector * (1 + i % 5), 0) for i, vector in enumerate(vectors)]
    result = found(
        find_similar_embeddings(
            table(spark, rows, EMBEDDING_SCHEMA),
            SimilaritySearchConfig(sample_rows=sample_rows),
        )
    )
    expected = brute_force_components(rows)
    assert all(
        result[vec_id][0] <= n_links for vec_id, (n_links, _) in expected.items()
    )
    assert (
        sum(n_links for n_links, _ in result.values())
        >= 0.98 * sum(n_links for n_links, _ in expected.values())
        > 3_900
    )


@pytest.mark.parametrize("tile_rows", [1024, 40])
def test_dense_cluster_duplicates_and_chain_match_brute_force_for_any_tile_size(
    spark, tile_rows
):
    rng = np.random.default_rng(2)
    bases = normalize_vectors(rng.normal(size=(100, 30)), 30)
    cluster = rotate_vectors(np.tile(bases[0], (200, 1)), 0.965, rng)
    chain = [
        math.cos(step / 4) * bases[1] + math.sin(step / 4) * bases[2]
        for step in range(12)
    ]
    vectors = [*bases, *cluster, *chain, *[cluster[0]] * 50]
    rows = [
        (i, vector, int(i % 10 == 9 and i < 300)) for i, vector in enumerate(vectors)
    ]
    config = SimilaritySearchConfig(recall=1, tile_rows=tile_rows)
    assert found(
        find_similar_embeddings(
            table(spark, rows, EMBEDDING_SCHEMA), config, label="label"
        )
    ) == brute_force_components(rows)


def test_shortlist_keeps_all_neighbours_and_prunes_most_non_neighbours():
    rng = np.random.default_rng(3)
    vectors = normalize_vectors(rng.normal(size=(1_500, 64)), 64)
    index = ProductIndex.fit(vectors[:1_000], lists=1, cosine=0.93, recall=0.99, seed=0)
    _, codes, errors, _ = index.encode(vectors[1_000:])
    shortlist = index.shortlist(
        rotate_vectors(vectors[1_000:], 0.93, rng), 0, codes, errors, 0.93
    )
    assert codes.shape == (500, 16)
    assert shortlist.diagonal().all() and shortlist.mean() < 0.01


def test_coarse_quantizer_fits_more_lists_than_sample_rows_with_exact_distances():
    rng = np.random.default_rng(5)
    sample, vectors = np.split(normalize_vectors(rng.normal(size=(2_000, 16)), 16), 2)
    quantizer = CoarseQuantizer.fit(sample, 5_000, rng)
    centroids = quantizer.centroids(np.arange(len(quantizer)))
    assert len(np.unique(centroids, axis=0)) == 5_000
    for vector, excess in zip(vectors, quantizer.excesses(vectors), strict=True):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        assert np.allclose(excess, distances - distances.min())


def test_edge_case_rows_have_no_links_and_repeated_rows_are_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
        (22, [1.0, 0.0, 0.0], 1),
    ]
    linked_rows = [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [3e38, 1e30], 1),
        (32, [1e-40, -0.0], 1),
    ]
    result = find_similar_embeddings(
        with_conflicting_columns(table(spark, rows + linked_rows, EMBEDDING_SCHEMA)),
        label="label",
    )
    assert bag(result) == {(vec_id, 0, vec_id, True): 1 for vec_id, _, _ in rows} | {
        (30, 3, 30, True): 2,
        (31, 3, 30, False): 1,
        (32, 3, 30, False): 1,
    }


def test_high_dimensional_vectors_do_not_widen_other_codes(spark, monkeypatch):
    rng = np.random.default_rng(4)
    sample_shapes = []
    original_fit = ProductIndex.fit
    monkeypatch.setattr(
        ProductIndex,
        "fit",
        lambda sample, *args: sample_shapes.append(sample.shape)
        or original_fit(sample, *args),
    )
    low_dim, high_dim = (
        normalize_vectors(rng.normal(size=shape), shape[1])
        for shape in ((20, 64), (1, 2_048))
    )
    vectors = [
        *low_dim,
        *rotate_vectors(low_dim, 0.99, rng),
        *high_dim,
        *rotate_vectors(high_dim, 0.99, rng),
        np.ones(100_000),
    ]
    result = found(
        find_similar_embeddings(
            table(spark, enumerate(vectors), EMBEDDING_SCHEMA),
            SimilaritySearchConfig(recall=1),
        )
    )
    assert result == {i: (1, i % 20) for i in range(40)} | {
        40: (1, 40),
        41: (1, 40),
        42: (0, 42),
    }
    assert sorted(sample_shapes) == [(2, 2_048), (40, 64)]


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [2.0], 1)]])
def test_empty_and_single_row_tables_have_no_links(spark, rows):
    assert bag(find_similar_embeddings(table(spark, rows, EMBEDDING_SCHEMA))) == {
        (1, 0, 1, True): 1 for _ in rows
    }
