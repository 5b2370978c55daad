"""Cluster near-duplicate embeddings using a product quantization (PQ) index.

Identical vectors are deduplicated first. Each distinct vector is stored as a PQ code in one inverted list and sent as
an int8-quantized query to the lists it probes. Table lookups on the codes produce a candidate shortlist. Only the
shortlisted vectors are then shuffled at full precision and reranked by exact cosine similarity. Large lists are split
into tiles of bounded size, and each tile emits per-vector neighbor counts and a spanning forest instead of every pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from shelfmark.llm.batches import map_rows
from shelfmark.llm.product_quantizer import (
    SUBSPACE_WIDTH,
    ProductIndex,
    quantize_to_int8,
    normalize_vectors,
)
from shelfmark.operators.components import connected_components
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.workspace import materialize

_IS_VALID_EMBEDDING = """id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
               AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_FINGERPRINT = "struct(label, xxhash64(0, vector) AS high, xxhash64(1, vector) AS low)"
_INVERTED_LIST_KEY = ["label", "width", "list"]
_SAMPLE_WIDTH = 2_048


@dataclass(frozen=True)
class SimilaritySearchConfig:
    """Near-duplicate threshold and search settings.

    Two vectors are near duplicates if their cosine similarity is at least ``cosine``. Each index is trained on at most
    ``sample_rows`` vectors (proportionally fewer above 2,048 dimensions), and its codebooks on the first 8,192 of
    those. The number of inverted lists is about the square root of the vector count; the default sample can train up to
    16 million lists in two levels. Probing is tuned to reach ``recall`` for pairs exactly at the threshold; closer
    pairs have higher recall. A tile holds up to roughly ``tile_rows`` members and as many queries.
    """

    cosine: float = 0.93
    recall: float = 0.999
    sample_rows: int = 32_768
    tile_rows: int = 1024
    seed: int = 0

    def __post_init__(self):
        if (
            not (0 < self.cosine <= 1 and 0 < self.recall <= 1)
            or min(self.sample_rows, self.tile_rows) < 1
        ):
            raise ValueError("Expected cosine and recall in (0, 1] and positive sizes.")


def find_similar_embeddings(
    embeddings_df: DataFrame,
    config: SimilaritySearchConfig = SimilaritySearchConfig(),
    *,
    vector: str = "embedding",
    key: str = "vec_id",
    label: str | None = None,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    ``n_links`` is the row's number of direct neighbors, and ``component_id`` is the minimum key in its connected
    component. Vectors are compared in double precision, and only if they have the same dimension and, when ``label``
    names a column, the same label. ``key`` must be an integer column.

    A row is kept with no neighbors if its key or label is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite value. Very high-dimensional vectors get a separate index. Repeated rows count as duplicates of
    each other. Other columns are ignored, and empty input returns no rows.
    """
    vectors_df = embeddings_df.select(
        col(key).cast("long"), label or lit(0), vector
    ).toDF("id", "label", "vector")
    by_vector = vectors_df.where(_IS_VALID_EMBEDDING).groupBy("label", "vector")
    distinct_df = by_vector.agg(F.min("id").alias("id"), count("*").alias("copies"))
    distinct_df = materialize(
        distinct_df.withColumn("row", monotonically_increasing_id())
    )
    neighbors_df = materialize(_search_neighbors(distinct_df, config))
    components_df = connected_components(
        neighbors_df.selectExpr("id AS a", "lowest AS b")
    ).toDF("id", "root")
    link_counts_df = neighbors_df.groupBy("id").agg(F.sum("links").alias("links"))
    results_df = (
        distinct_df.join(link_counts_df, "id", "left")
        .join(components_df, "id", "left")
        .selectExpr(
            f"{_FINGERPRINT} AS fingerprint",
            "nvl(links, 0) + copies - 1 AS links",
            "nvl(root, id) AS root",
        )
    )
    fingerprints_df = vectors_df.selectExpr(
        "id", f"if({_IS_VALID_EMBEDDING}, {_FINGERPRINT}, NULL) AS fingerprint"
    )
    return skew_join(fingerprints_df, results_df, ["fingerprint"], "left").selectExpr(
        "id AS vec_id",
        "nvl(links, 0) AS n_links",
        "nvl(root, id) AS component_id",
        "nvl(root = id, true) AS kept",
    )


def _search_neighbors(
    distinct_df: DataFrame, config: SimilaritySearchConfig
) -> DataFrame:
    """Return each matched vector's ``id``, neighbor count (``links``) and ``lowest`` reachable id, per tile."""
    # Share one index per power-of-two dimension range. This keeps the number of indexes small and avoids padding
    # short vectors to the length of very long ones.
    dim_bucket = ceil(log2("width"))
    with_width_df = distinct_df.withColumn("width", size("vector"))
    by_dim_bucket = (
        with_width_df.groupBy("width").count().where("count > 1").groupBy(dim_bucket)
    )
    bucket_results = (
        _search_single_index(
            with_width_df.where(col("width").between(min_dim, max_dim)).drop("width"),
            num_vectors,
            max_dim,
            config,
        )
        for _, num_vectors, min_dim, max_dim in by_dim_bucket.agg(
            F.sum("count"), F.min("width"), F.max("width")
        ).collect()
    )
    return reduce(
        DataFrame.union,
        bucket_results,
        distinct_df.selectExpr("id", "copies AS links", "id AS lowest").limit(0),
    )


def _search_single_index(
    distinct_df: DataFrame, num_vectors: int, dim: int, config: SimilaritySearchConfig
) -> DataFrame:
    index = _fit_index(distinct_df, num_vectors, dim, config)
    tiles = _build_tiles(
        materialize(_encode_vectors(distinct_df, index)), config.tile_rows
    ).groupBy(*_INVERTED_LIST_KEY, "tile")
    candidates_df = tiles.applyInArrow(
        lambda tile: _shortlist_candidates(tile, index, config.cosine),
        "tile binary, row long, partners binary",
    )
    candidate_tiles = skew_join(
        candidates_df, distinct_df.drop("label").hint("merge"), ["row"]
    ).groupBy("tile")
    return candidate_tiles.applyInArrow(
        lambda tile: _rerank(tile, config.cosine), "id long, links long, lowest long"
    )


def _fit_index(
    distinct_df: DataFrame, num_vectors: int, dim: int, config: SimilaritySearchConfig
) -> ProductIndex:
    sample_key = pmod(xxhash64("id", lit(config.seed)), lit(num_vectors))
    sample_size = math.ceil(config.sample_rows * min(1, _SAMPLE_WIDTH / dim))
    sample_df = (
        distinct_df.where(sample_key < 2 * sample_size + 64)
        .orderBy(sample_key, "id")
        .limit(sample_size)
    )
    vectors = sample_df.select("vector").toArrow().column(0).to_numpy()
    sample = normalize_vectors(
        vectors, SUBSPACE_WIDTH * math.ceil(dim / SUBSPACE_WIDTH)
    )
    return ProductIndex.fit(
        sample, math.isqrt(num_vectors), config.cosine, config.recall, config.seed
    )


def _encode_vectors(distinct_df: DataFrame, index: ProductIndex) -> DataFrame:
    """Assign each vector its inverted list (``home``) and the lists it ``probes``, and encode it.

    ``as_member`` holds the PQ code and ``as_query`` the int8 vector, each with its quantization error.
    """

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batched(rows, 1024):
            vectors = normalize_vectors([vector for *_, vector in batch], index.width)
            entries = zip(batch, *index.encode(vectors), *quantize_to_int8(vectors))
            for (
                (row_id, label, vector),
                list_id,
                code,
                pq_error,
                probes,
                int8_vector,
                int8_error,
            ) in entries:
                encodings = (bytes(code), pq_error), (bytes(int8_vector), int8_error)
                yield row_id, label, len(vector), list_id, probes.tolist(), *encodings

    vectors_df = distinct_df.select("row", "label", "vector")
    encoding_type = "struct<bytes binary, error float>"
    added_fields = f"width int, home int, probes array<int>, as_member {encoding_type}, as_query {encoding_type}"
    return map_rows(
        vectors_df,
        encode,
        f"{vectors_df.drop('vector').schema.toDDL()}, {added_fields}",
    )


def _build_tiles(encoded_df: DataFrame, tile_rows: int) -> DataFrame:
    """Split each list's members and queries into blocks and replicate rows so each block pair forms one tile."""
    probes_df = encoded_df.selectExpr("*", "explode(probes) AS list")
    block_counts_df = probes_df.groupBy(*_INVERTED_LIST_KEY).agg(
        expr(f"ceil(count_if(list = home) / {tile_rows}) AS member_blocks"),
        expr(f"ceil(count(*) / {tile_rows}) AS query_blocks"),
        expr("count(*) > 1 AND count_if(list = home) > 0 AS has_pairs"),
    )
    member_tiles = """transform(sequence(0, query_blocks - 1), block ->
                       struct(pmod(xxhash64(row), member_blocks) * query_blocks + block AS tile, true AS is_member))"""
    query_tiles = """transform(sequence(0, member_blocks - 1), block ->
                      struct(block * query_blocks + pmod(xxhash64(row), query_blocks) AS tile, false AS is_member))"""
    tiled_df = skew_join(
        probes_df,
        broadcast_if_small(block_counts_df.where("has_pairs")),
        _INVERTED_LIST_KEY,
    ).selectExpr(
        "*",
        f"inline(if(list = home, concat({member_tiles}, {query_tiles}), {query_tiles}))",
    )
    payload_exprs = (
        "if(is_member, probes, NULL) AS probes",
        "inline(array(if(is_member, as_member, as_query)))",
    )
    return tiled_df.selectExpr(
        *_INVERTED_LIST_KEY, "tile", "is_member", "row", "home", *payload_exprs
    )


def _shortlist_candidates(
    tile: pa.Table, index: ProductIndex, threshold: float
) -> pa.Table:
    """Return the members and queries that have at least one candidate match.

    For a query, ``partners`` is a bitmask over the returned members. For a member, it is null.
    """
    members, queries = (
        tile.filter(pc.field("is_member") == flag).sort_by("row")
        for flag in (True, False)
    )
    codes, int8_queries = (
        np.frombuffer(b"".join(table["bytes"].to_pylist()), dtype).reshape(
            len(table), -1
        )
        for table, dtype in ((members, np.uint8), (queries, np.int8))
    )
    errors = members["error"].to_numpy() + queries["error"].to_numpy().max()
    pair_mask = index.shortlist(
        normalize_vectors(int8_queries, index.width),
        tile["list"][0].as_py(),
        codes,
        errors,
        threshold,
    )

    # Vectors that probe each other's lists are paired twice. Keep only the pair where the query has the lower row id.
    member_rows = members["row"].to_numpy()
    query_rows = queries["row"].to_numpy()
    pair_mask &= ~_build_probe_mask(members["probes"], queries["home"].to_numpy()) | (
        member_rows[:, None] > query_rows
    )

    member_mask = pair_mask.any(axis=1)
    query_mask = pair_mask.any(axis=0)
    row_ids = np.concatenate([member_rows[member_mask], query_rows[query_mask]])
    bitmasks = [None] * member_mask.sum() + [
        *map(bytes, np.packbits(pair_mask[member_mask][:, query_mask].T, axis=1))
    ]
    tile_id = member_rows[0].tobytes() + query_rows[0].tobytes()
    return pa.table(
        [pa.repeat(tile_id, len(row_ids)), row_ids, pa.array(bitmasks, pa.binary())],
        ["tile", "row", "partners"],
    )


def _build_probe_mask(probes: pa.ChunkedArray, list_ids: np.ndarray) -> np.ndarray:
    """Return a boolean matrix whose (i, j) entry is true if vector i probes ``list_ids[j]``."""
    unique_ids, inverse = np.unique(list_ids, return_inverse=True)
    positions = pc.index_in(pc.list_flatten(probes), pa.array(unique_ids)).fill_null(
        len(unique_ids)
    )
    mask = np.zeros((len(probes), len(unique_ids) + 1), bool)
    mask[pc.list_parent_indices(probes), positions] = True
    return mask[:, inverse]


def _rerank(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify candidate pairs by exact cosine similarity and summarize those that meet ``threshold``."""
    tile = tile.sort_by("row")
    is_member = tile["partners"].is_null().to_numpy()
    members = np.flatnonzero(is_member)
    queries = np.flatnonzero(~is_member)
    bitmasks = np.frombuffer(
        b"".join(tile["partners"].drop_null().to_pylist()), np.uint8
    ).reshape(len(queries), -1)
    vectors = normalize_vectors(tile["vector"].to_numpy(), len(tile["vector"][0]))
    meets_threshold = vectors[queries] @ vectors[members].T >= threshold
    query_idx, member_idx = np.nonzero(
        np.unpackbits(bitmasks, axis=1, count=len(members)) & meets_threshold
    )
    return _summarize_edges(
        tile["id"].to_numpy(),
        tile["copies"].to_numpy(),
        members[member_idx],
        queries[query_idx],
    )


def _summarize_edges(
    ids: np.ndarray,
    copy_counts: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
) -> pa.Table:
    """Return each linked id with its neighbor count (including exact duplicates) and its component's minimum id."""
    ids, nodes = np.unique(ids, return_inverse=True)
    sources = np.concatenate([left_rows, right_rows])
    targets = np.concatenate([right_rows, left_rows])
    degrees = np.bincount(nodes[sources], copy_counts[targets], len(ids)).astype(
        np.int64
    )
    sources = nodes[sources]
    targets = nodes[targets]
    roots = np.arange(len(ids))
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, sources, roots[targets])
        roots = roots[roots]
    return pa.table([ids, degrees, ids[roots]], ["id", "links", "lowest"]).filter(
        degrees > 0
    )
