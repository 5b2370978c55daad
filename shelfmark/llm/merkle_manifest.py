"""Merkle manifests: a root hash that commits to every row of a dataset, plus the stored tree for inclusion proofs.

Each source has its own tree, whose root is called a *subroot*. The subroots are the leaves of the top-level tree
(``TOP_TREE_ID``), whose root is the manifest's *root*. Each inner node is the hex SHA-256 of the concatenated hex
digests of ``arity`` consecutive nodes on the level below; the last node of a level may have fewer children. Nodes are
keyed by ``tree``, ``level`` and ``position``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
)

from shelfmark.llm.batches import map_rows
from shelfmark.llm.prefix_sums import with_exclusive_prefix_sum
from shelfmark.operators.joins import broadcast_if_small, skew_join, anti_join
from shelfmark.workspace import materialize

TOP_TREE_ID = -1
NODE_KEY = ["tree", "level", "position"]
TILE_NODES = 8_192

_HEAD_SCHEMA = "root string, trees long, arity int"


@dataclass(frozen=True)
class Manifest:
    """A dataset's ``root`` hash (``None`` if it has no rows), its number of source ``trees`` and its stored nodes.

    ``leaves`` contains each ``row``'s retained columns, its ``leaf`` digest, its ``tree``, that tree's ``size``, its
    zero-based ``position`` in the tree and its zero-based global index, ``serial``. ``inner_nodes`` contains the
    ``digest`` of every other node, keyed by ``NODE_KEY``.
    """

    root: str | None
    trees: int
    arity: int
    leaves: DataFrame
    inner_nodes: DataFrame

    @property
    def nodes(self) -> DataFrame:
        """The ``digest`` of every leaf and inner node, keyed by ``NODE_KEY``."""
        return self.inner_nodes.union(
            self.leaves.selectExpr("tree", "0", "position", "leaf")
        )

    @property
    def subroots(self) -> DataFrame:
        """The ``tree`` ID and ``subroot`` digest of each source."""
        return self.inner_nodes.where(f"tree = {TOP_TREE_ID} AND level = 0").selectExpr(
            "position AS tree", "digest AS subroot"
        )

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder. ``head`` is written last and serves as the commit marker."""
        self.leaves.write.parquet(f"{folder}/leaves")
        self.inner_nodes.write.parquet(f"{folder}/inner_nodes")
        head = self.leaves.sparkSession.createDataFrame(
            [(self.root, self.trees, self.arity)], _HEAD_SCHEMA
        )
        head.coalesce(1).write.parquet(f"{folder}/head")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a manifest written by ``save``."""
        head, *tables = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("head", "leaves", "inner_nodes")
        )
        return cls(*head.first(), *tables)


def leaf_digest(*fields: Column | str) -> Column:
    """Hash a row's fields, encoding each as '-' if null and as '<UTF-8 byte length>:<text>' otherwise."""
    texts = (
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    length_prefixed = (
        coalesce(concat(octet_length(text), lit(":"), text), lit("-")) for text in texts
    )
    return sha2(concat(*length_prefixed), 256)


def node_digest(children: Iterable[str]) -> str:
    """Compute a parent node's digest from the digests of its children."""
    return hashlib.sha256("".join(children).encode()).hexdigest()


def build_manifest(
    df: DataFrame,
    fields: Sequence[Column | str],
    *,
    arity: int = 3,
    source: str = "source",
    key: str = "doc_id",
    keep: Sequence[Column | str] = (),
    tile_nodes: int = TILE_NODES,
) -> Manifest:
    """Build a manifest over the ``fields`` of all rows.

    Each leaf's ``row`` struct holds ``source``, ``key`` and the ``keep`` columns. Sources are ordered by their UTF-8
    bytes, and their leaves by key. Digests are shuffled instead of field values, and a task holds at most
    ``tile_nodes`` of them at a time, regardless of source size.

    Null sources and keys sort first. Rows with the same source and key are ordered by digest, and duplicate rows each
    get a leaf. Null and empty texts hash differently, and long texts are hashed in full. Other columns are ignored,
    regardless of their names. Empty input produces no leaves and no root.
    """
    if not 2 <= arity <= tile_nodes:
        raise ValueError("Expected an arity of at least 2, and at most tile_nodes.")
    hashed = df.select(
        col(source).alias("source"),
        col(key).alias("key"),
        leaf_digest(*fields).alias("leaf"),
        struct(source, key, *keep).alias("row"),
        # Tiebreaker that lets the sort spread a large group of duplicate rows across partitions.
        monotonically_increasing_id().alias("copy"),
    )
    indexed = materialize(
        _with_row_index(
            materialize(hashed), ["source", "key", "leaf", "copy"], "serial"
        )
    )
    sources = indexed.groupBy("source").agg(
        F.min("serial").alias("first"), count("*").alias("size")
    )
    sources = broadcast_if_small(_with_row_index(sources, ["first"], "tree"))
    leaves = skew_join(indexed, sources, ["source"], nulls_match=True).selectExpr(
        "row", "leaf", "tree", "size", "serial - first AS position", "serial"
    )
    num_trees, max_tree_size = sources.agg(count("*"), F.max("size")).first()

    leaf_nodes = leaves.selectExpr(
        "tree", "0 AS level", "position", "leaf AS digest", "size AS width"
    )
    source_levels = _build_levels(leaf_nodes, max_tree_size or 0, arity, tile_nodes)
    subroots = reduce(DataFrame.union, source_levels, leaf_nodes).where("width = 1")
    subroots = materialize(
        subroots.selectExpr(
            f"{TOP_TREE_ID}L", "0", "tree", "digest", f"{num_trees}L"
        ).toDF(*leaf_nodes.columns)
    )
    inner_nodes = reduce(
        DataFrame.union,
        [*source_levels, *_build_levels(subroots, num_trees, arity, tile_nodes)],
        subroots,
    )
    root = (
        inner_nodes.where(f"tree = {TOP_TREE_ID} AND width = 1")
        .agg(F.max("digest"))
        .first()[0]
    )
    return Manifest(root, num_trees, arity, leaves, inner_nodes.drop("width"))


def diff_manifests(
    old: Manifest, new: Manifest, *, source: str = "source", key: str = "doc_id"
) -> DataFrame:
    """Return each ``source`` and ``key`` whose rows differ between two dataset versions, using only their manifests.

    ``removed`` and ``added`` are row counts; a modified row counts as both. Sources with the same subroot in both
    versions are pruned before leaves are compared. Both manifests must be built over the same fields.

    Sources and keys are matched with null-safe equality, and duplicate rows are compared by count. Two identical or
    empty datasets return no rows.
    """
    key_columns = col("row")[source].alias("source"), col("row")[key].alias("key")

    def get_source_subroots(manifest: Manifest) -> DataFrame:
        return (
            manifest.leaves.where("position = 0")
            .select("tree", key_columns[0])
            .join(manifest.subroots, "tree")
        )

    def get_candidate_leaves(
        manifest: Manifest, other: Manifest, sign: int
    ) -> DataFrame:
        changed_trees = anti_join(
            get_source_subroots(manifest),
            get_source_subroots(other),
            ["source", "subroot"],
            nulls_match=True,
        ).select("tree")
        leaves = skew_join(
            manifest.leaves, broadcast_if_small(changed_trees), ["tree"], "left_semi"
        )
        return leaves.select(*key_columns, "leaf", lit(sign).alias("sign"))

    signed_leaves = get_candidate_leaves(old, new, -1).union(
        get_candidate_leaves(new, old, 1)
    )
    deltas = (
        signed_leaves.groupBy("source", "key", "leaf")
        .agg(F.sum("sign").alias("gain"))
        .where("gain != 0")
    )
    counts = expr("sum(greatest(-gain, 0))"), expr("sum(greatest(gain, 0))")
    return (
        deltas.groupBy("source", "key")
        .agg(*counts)
        .toDF(source, key, "removed", "added")
    )


def _with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    return with_exclusive_prefix_sum(
        df.withColumn("one", lit(1)), [], order_by, "one", output_col
    ).drop("one")


def _build_levels(
    nodes: DataFrame, max_width: int, arity: int, tile_nodes: int
) -> list[DataFrame]:
    """Build and materialize the levels above ``nodes``. Each node's ``width`` is the size of its level in its tree.

    An aligned tile of ``arity**k`` nodes determines the ``k`` levels above it, so each shuffle builds ``k`` levels.
    """
    levels_per_pass = max(
        levels
        for levels in range(tile_nodes.bit_length())
        if arity**levels <= tile_nodes
    )
    tile_size = arity**levels_per_pass

    def hash_tiles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile_rows in groupby(rows, lambda row: (row[0], row[2] // tile_size)):
            (tree, *_), (base_level, *_), (start, *_), digests, (width, *_) = zip(
                *tile_rows
            )
            for level in range(base_level + 1, base_level + levels_per_pass + 1):
                if width > 1:
                    digests = [
                        node_digest(children) for children in batched(digests, arity)
                    ]
                    start, width = start // arity, -(-width // arity)
                    yield from (
                        (tree, level, position, digest, width)
                        for position, digest in enumerate(digests, start)
                    )

    pass_outputs = []
    while tile_size ** len(pass_outputs) < max_width:
        frontier = nodes.where(
            f"level = {levels_per_pass * len(pass_outputs)} AND width > 1"
        )
        tiles = frontier.repartition(
            "tree", expr(f"position div {tile_size}")
        ).sortWithinPartitions("tree", "position")
        nodes = materialize(
            map_rows(tiles, hash_tiles, nodes.schema.toNullable().toDDL())
        )
        pass_outputs.append(nodes)
    return pass_outputs
