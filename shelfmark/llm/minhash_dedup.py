"""Near-duplicate detection using circulant MinHash, LSH banding, exact Jaccard verification and connected components.

LSH buckets are never expanded into all their pairs, and their size is not capped:

1. Documents with identical shingle sets are deduplicated first, regardless of how many there are.
2. Buckets with the same minimum document id, the *pivot*, form a *candidate group*. A text is shuffled once to each
   of its few groups, rather than once per band or pair, and each group's task returns a spanning forest.
3. A group that is too large for one task is split into blocks that each include the pivot. This connects a large
   cluster of near duplicates with linear work.
4. Only cross-block pairs that are not yet connected remain. Documents with too many unique shingles to match any
   other are pruned, and the remaining blocks are compared pairwise, except within the largest component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    when,
)

from shelfmark.llm.batches import map_rows, iter_rows
from shelfmark.llm.bloom_filter import split_by_bloom_filter
from shelfmark.llm.circulant_minhash import (
    CirculantMinHash,
    band_keys,
    choose_banding,
    verify_candidate_pairs,
    is_similar,
    hash_shingles,
)
from shelfmark.operators.components import connected_components
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.workspace import materialize


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity and search settings for near-duplicate detection.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``threshold``. The ``coordinates`` signature values are banded so that the false negative rate for a pair
    exactly at the threshold is at most ``miss_rate``. A block holds up to about ``block_docs`` documents and
    ``block_bytes`` of text; these two settings only control how work is distributed and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 192
    miss_rate: float = 1e-6
    block_docs: int = 256
    block_bytes: int = 4 << 20
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.block_docs, self.block_bytes) < 1
        ):
            raise ValueError("Expected a threshold in (0, 1] and positive sizes.")

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its component's minimum key) and ``kept``.

    ``key`` must be an integer column. Rows with a null key, null text or no words match nothing and are kept. Texts
    are compared in full, without truncation. Duplicate input rows each produce the same output row. Other columns
    are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        col(key).cast("long").alias("id"), col(text).cast("binary").alias("text")
    )
    sketches = materialize(_compute_sketches(texts, config))
    by_fingerprint = sketches.dropna().groupBy("fingerprint", "n_shingles", "band_keys")
    distinct_sketches = materialize(
        by_fingerprint.agg(F.min("id").alias("id"), F.max("n_bytes").alias("n_bytes"))
    )
    roots = _find_components(_build_candidate_groups(distinct_sketches), texts, config)
    components = _with_component_labels(distinct_sketches, roots).select(
        "fingerprint", "label"
    )
    return skew_join(sketches, components, ["fingerprint"], "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(label, id) AS component_id",
        "coalesce(label = id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all their columns. Repeated rows are deduplicated."""
    decisions = (
        find_near_duplicates(docs, config, text=text, key=key)
        .dropna()
        .groupBy("doc_id")
    )
    decisions = decisions.agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
    affected = materialize(decisions.where("NOT kept OR rows > 1"))
    maybe_affected, unaffected = split_by_bloom_filter(
        docs, key, affected.select("doc_id")
    )
    is_affected = docs[key] == affected["doc_id"]
    retained = unaffected.union(
        maybe_affected.join(affected.hint("merge"), is_affected, "left_anti")
    )
    if (duplicate_keys := affected.where("kept")).isEmpty():
        return retained
    return retained.union(
        maybe_affected.join(duplicate_keys, is_affected, "left_semi").dropDuplicates(
            [key, text]
        )
    )


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each row's shingle count and, if it has an id and shingles, its shingle set fingerprint and band keys."""
    num_bands, rows_per_band = choose_banding(
        config.threshold, config.coordinates, config.miss_rate
    )

    def sketch_documents(documents: Iterator[tuple]) -> Iterator[tuple]:
        hasher = CirculantMinHash(num_bands * rows_per_band, config.seed)
        for doc_id, text in documents:
            shingles = hash_shingles(text, config.shingle_words)
            if doc_id is None or not len(shingles):
                yield doc_id, len(shingles), None, None, None
            else:
                keys = band_keys(hasher.signature(shingles), num_bands)
                yield doc_id, len(shingles), len(text), xxhash.xxh3_128_digest(
                    shingles
                ), keys

    return map_rows(
        texts,
        sketch_documents,
        "id long, n_shingles long, n_bytes long, fingerprint binary, band_keys array<long>",
    )


def _build_candidate_groups(distinct_sketches: DataFrame) -> DataFrame:
    """Return one row per ``pivot`` and group member. Two members share a bucket if their ``bands`` bitmasks overlap."""
    entries = distinct_sketches.selectExpr(
        "id", "n_shingles", "n_bytes", "posexplode(band_keys) AS (band, bucket)"
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.max("id").alias("last")
    )
    shared_buckets = materialize(buckets.where("pivot < last").drop("last"))
    members = skew_join(
        split_by_bloom_filter(entries, "bucket", shared_buckets.select("bucket"))[0],
        shared_buckets,
        ["bucket"],
    )
    band_mask = expr("bit_or(shiftleft(1L, band)) AS bands")
    return materialize(
        members.groupBy("pivot", "id", "n_shingles", "n_bytes").agg(band_mask)
    )


def _find_components(
    members: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the connected components, as ``(node, root)``, of all verified pairs that share a bucket."""
    ids = materialize(members.select("id").distinct())
    # Never broadcast the texts: compressed file sizes can make them look much smaller than they are.
    texts = materialize(
        split_by_bloom_filter(texts, "id", ids)[0]
        .hint("merge")
        .join(ids, "id", "left_semi")
        .distinct()
    ).hint("merge")
    block_counts = members.groupBy("pivot").agg(
        _count_blocks(lit(True), config).alias("blocks")
    )
    oversized_groups = broadcast_if_small(block_counts.where("blocks > 1"))
    tiles = (
        members.join(oversized_groups, "pivot", "left")
        .fillna(1, ["blocks"])
        .selectExpr(
            "pivot",
            "id",
            "bands",
            "id AS label",
            "explode(if(id = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(id, pivot), blocks)))) AS tile",
        )
    )
    roots = connected_components(_find_tile_edges(tiles, texts, config))
    if oversized_groups.isEmpty():
        return roots

    candidates = _prune_candidates(
        members.join(oversized_groups, "pivot", "left_semi"), texts, config
    )
    tiles = materialize(
        _build_cross_block_tiles(
            materialize(_with_component_labels(candidates, roots)), config
        )
    )
    if tiles.isEmpty():
        return roots
    return connected_components(_find_tile_edges(tiles, texts, config).union(roots))


def _count_blocks(condition: Column, config: MinHashConfig) -> Column:
    """Return the number of blocks needed for the members of a candidate group that satisfy ``condition``."""
    num_docs = count_if(condition)
    total_bytes = F.sum(when(condition, col("n_bytes")))
    return least(
        num_docs,
        ceil(greatest(num_docs / config.block_docs, total_bytes / config.block_bytes)),
    )


def _with_component_labels(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("id", "root"), "id", "left")
    return joined.select(*df.columns, coalesce("root", "id").alias("label"))


def _find_tile_edges(
    tiles: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return edges ``(a, b)`` between labels that form a spanning forest of each tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = [
            hash_shingles(text, config.shingle_words)
            for text in tile["text"].to_pylist()
        ]
        edges = verify_candidate_pairs(
            shingle_sets,
            tile["bands"].to_numpy(),
            tile["label"].to_numpy(),
            config.exact_threshold,
        )
        return pa.table([*np.array(list(edges), np.int64).reshape(-1, 2).T], ["a", "b"])

    return (
        skew_join(tiles, texts, ["id"])
        .groupBy("pivot", "tile")
        .applyInArrow(find_edges, "a long, b long")
    )


def _prune_candidates(
    candidates: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Drop candidates that could not reach the threshold even if one document contained all their non-unique shingles.

    These are mostly documents that share only boilerplate.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents in batched(iter_rows(batches), config.block_docs):
            shingle_sets = [
                hash_shingles(text, config.shingle_words) for _, text in documents
            ]
            shingles, first_indices, doc_counts = np.unique(
                np.concatenate(shingle_sets), return_index=True, return_counts=True
            )
            doc_ids = np.repeat(
                [doc_id for doc_id, _ in documents],
                [len(shingle_set) for shingle_set in shingle_sets],
            )
            yield pa.record_batch(
                [shingles.view(np.int64), doc_ids[first_indices], doc_counts],
                ["shingle", "id", "holders"],
            )

    partial_counts = texts.join(candidates, "id", "left_semi").mapInArrow(
        count_shingles, "shingle long, id long, holders long"
    )
    doc_frequencies = partial_counts.groupBy("shingle").agg(
        F.min("id").alias("id"), F.sum("holders").alias("holders")
    )
    unique_counts = (
        doc_frequencies.where("holders = 1").groupBy("id").agg(count("*").alias("own"))
    )
    min_sizes = candidates.groupBy("pivot").agg(F.min("n_shingles").alias("smallest"))
    max_overlap = expr("n_shingles - coalesce(own, 0)")
    can_match = is_similar(
        max_overlap,
        col("n_shingles"),
        greatest("smallest", max_overlap),
        config.exact_threshold,
    )
    return (
        skew_join(candidates, min_sizes, ["pivot"])
        .join(unique_counts, "id", "left")
        .where(can_match)
        .select(candidates.columns)
    )


def _build_cross_block_tiles(candidates: DataFrame, config: MinHashConfig) -> DataFrame:
    """Build tiles (block pairs) that compare each member outside its group's largest component with all other members."""
    component_sizes = candidates.groupBy("pivot", "label").count()
    largest_components = component_sizes.groupBy("pivot").agg(
        expr("max_by(label, struct(count, label)) AS largest")
    )
    flagged = skew_join(candidates, largest_components, ["pivot"]).withColumn(
        "loose", expr("label != largest")
    )
    block_counts = flagged.groupBy("pivot").agg(
        _count_blocks(col("loose"), config).alias("loose_blocks"),
        _count_blocks(~col("loose"), config).alias("bound_blocks"),
    )
    block_pairs = skew_join(
        flagged, block_counts.where("loose_blocks > 0"), ["pivot"]
    ).selectExpr(
        "*",
        "if(loose, pmod(xxhash64(id), loose_blocks), loose_blocks + pmod(xxhash64(id), bound_blocks)) AS block",
        "explode(sequence(0, loose_blocks + if(loose, bound_blocks, 0) - 1)) AS other",
    )
    tile_expr = "least(block, other) * (loose_blocks + bound_blocks) + greatest(block, other) AS tile"
    return block_pairs.selectExpr("pivot", "id", "bands", "label", tile_expr)
