"""Merkle inclusion proofs for any subset of a manifest's leaves, built from Octopus multiproofs.

Looking up each leaf's siblings would join the node table once per leaf and level. However, adjacent leaves share most
of their paths, and a parent can be computed from its children. Each *partition* of consecutive leaves therefore
requests only the nodes it cannot compute: for a full partition, a few per level at its two boundaries. A single join
fetches them for all partitions. Each partition then computes its internal nodes once and builds its proofs locally.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    expr,
    sha2,
    transform,
)

from shelfmark.llm.merkle_manifest import NODE_KEY, TOP_TREE_ID, Manifest, node_digest
from shelfmark.operators.joins import skew_join

PARTITION_LEAVES = 2_048

Node = tuple[int, int, int]

_NODE_REQUEST_SCHEMA = pa.schema(
    {
        "partition": pa.int64(),
        "tree": pa.int64(),
        "level": pa.int32(),
        "position": pa.int64(),
    }
)
_PROOF_STEP_TYPE = pa.struct(
    {"before": pa.list_(pa.string()), "after": pa.list_(pa.string())}
)
_PROOF_SCHEMA = "subroot string, root string, proof array<struct<before: array<string>, after: array<string>>>"


def build_multiproofs(
    manifest: Manifest,
    leaves: DataFrame | None = None,
    leaves_per_partition: int = PARTITION_LEAVES,
) -> DataFrame:
    """Return the minimal set of nodes (key and ``digest``) needed to compute the root from each leaf ``partition``.

    ``leaves`` is any subset of the manifest's leaves and defaults to all of them.
    """
    num_trees, arity = manifest.trees, manifest.arity

    def find_missing_nodes(key: tuple, leaf_table: pa.Table) -> pa.Table:
        nodes = _MultiproofTree(leaf_table, num_trees, arity).missing()
        return pa.Table.from_pylist(
            [
                dict(zip(_NODE_REQUEST_SCHEMA.names, (key[0].as_py(), *node)))
                for node in nodes
            ],
            _NODE_REQUEST_SCHEMA,
        )

    leaf_positions = _assign_partitions(manifest, leaves, leaves_per_partition).select(
        "partition", "tree", "size", "position"
    )
    node_requests = leaf_positions.groupBy("partition").applyInArrow(
        find_missing_nodes, "partition long, tree long, level int, position long"
    )
    return skew_join(node_requests.hint("shuffle_hash"), manifest.nodes, NODE_KEY)


def build_inclusion_proofs(
    manifest: Manifest,
    leaves: DataFrame | None = None,
    leaves_per_partition: int = PARTITION_LEAVES,
) -> DataFrame:
    """Return ``row``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each of ``leaves`` (all leaves by default).

    A proof lists the siblings ``before`` and ``after`` the path at each level, from the leaf up to the root. The step
    for an only child has no siblings, and the proof for a single-leaf manifest has no steps. Duplicate leaves produce
    duplicate proofs, and empty input returns no rows.
    """
    num_trees, arity = manifest.trees, manifest.arity

    def expand_multiproof(leaf_table: pa.Table, fetched_nodes: pa.Table) -> pa.Table:
        multiproof = _MultiproofTree(leaf_table, num_trees, arity)
        leaf_digests = dict(zip(multiproof.leaves, leaf_table["leaf"].to_pylist()))
        digests = multiproof.derive(
            leaf_digests
            | dict(
                zip(
                    _iter_tuples(fetched_nodes, *NODE_KEY),
                    fetched_nodes["digest"].to_pylist(),
                )
            )
        )
        subroots = [
            digests[TOP_TREE_ID, 0, tree] for tree in leaf_table["tree"].to_pylist()
        ]
        proof_columns = {
            "subroot": subroots,
            "root": [digests[multiproof.root]] * len(leaf_table),
            "proof": multiproof.proofs(digests),
        }
        return pa.table(
            {"row": leaf_table["row"], "leaf": leaf_table["leaf"]} | proof_columns
        )

    partitioned_leaves = _assign_partitions(manifest, leaves, leaves_per_partition)
    cogrouped = partitioned_leaves.groupBy("partition").cogroup(
        build_multiproofs(manifest, leaves, leaves_per_partition).groupBy("partition")
    )
    return cogrouped.applyInArrow(
        expand_multiproof,
        f"{partitioned_leaves.select('row', 'leaf').schema.toNullable().toDDL()}, {_PROOF_SCHEMA}",
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf digest and its proof. The row is in the dataset if this equals the published root."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat_ws("", step.before, node, step.after), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash a proof's sibling digests, level by level and from left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat_ws("", step.before, step.after)), ""
        ),
        256,
    )


class _MultiproofTree:
    """The union of the paths from ``leaves`` to ``root``. Subroots are keyed by their position in the top tree."""

    def __init__(self, leaf_table: pa.Table, num_trees: int, arity: int):
        self._arity = arity
        self.leaves = []
        positions_by_tree = defaultdict(set)
        for tree, size, position in _iter_tuples(
            leaf_table, "tree", "size", "position"
        ):
            self.leaves.append(self._node(tree, 0, position, size))
            positions_by_tree[tree, size].add(position)
        positions_by_tree[TOP_TREE_ID, num_trees] = {
            tree for tree, _ in positions_by_tree
        }
        self._children = dict(
            chain.from_iterable(
                self._runs(*tree, positions)
                for tree, positions in positions_by_tree.items()
            )
        )
        self._on_paths = {*self.leaves, *self._children}
        self.root = next(reversed(self._children), self.leaves[0])

    def missing(self) -> list[Node]:
        """Return the off-path sibling nodes. All are required, and none can be computed from the leaves."""
        return [
            child
            for children in self._children.values()
            for child in children
            if child not in self._on_paths
        ]

    def derive(self, known_digests: Mapping[Node, str]) -> dict[Node, str]:
        """Return the given leaf and sibling digests together with the computed digests of all their ancestors."""
        digests = dict(known_digests)
        for parent, children in self._children.items():
            digests[parent] = node_digest(digests[child] for child in children)
        return digests

    def proofs(self, digests: Mapping[Node, str]) -> pa.ListArray:
        """Build each leaf's proof. Each step is built once and reused by every path that includes it."""
        steps, paths = [], {self.root: []}
        for parent, children in reversed(self._children.items()):
            siblings = [digests[child] for child in children]
            for index, child in enumerate(children):
                if child in self._on_paths:
                    paths[child] = [len(steps), *paths[parent]]
                    steps.append((siblings[:index], siblings[index + 1 :]))
        step_indices = pa.array(
            chain.from_iterable(paths[leaf] for leaf in self.leaves), pa.int32()
        )
        offsets = list(
            accumulate((len(paths[leaf]) for leaf in self.leaves), initial=0)
        )
        return pa.ListArray.from_arrays(
            offsets, pa.array(steps, _PROOF_STEP_TYPE).take(step_indices)
        )

    def _runs(
        self, tree: int, width: int, positions: set[int]
    ) -> Iterator[tuple[Node, list[Node]]]:
        """Yield ``(ancestor, children)`` for every ancestor of the given leaf positions in one tree, bottom-up."""
        level, arity = 0, self._arity
        while width > 1:
            positions, parent_width = {position // arity for position in positions}, -(
                -width // arity
            )
            for parent in positions:
                children = range(parent * arity, min((parent + 1) * arity, width))
                yield self._node(tree, level + 1, parent, parent_width), [
                    (tree, level, child) for child in children
                ]
            level, width = level + 1, parent_width

    @staticmethod
    def _node(tree: int, level: int, position: int, width: int) -> Node:
        return (
            (TOP_TREE_ID, 0, tree)
            if width == 1 and tree != TOP_TREE_ID
            else (tree, level, position)
        )


def _assign_partitions(
    manifest: Manifest, leaves: DataFrame | None, leaves_per_partition: int
) -> DataFrame:
    leaves = (
        manifest.leaves if leaves is None else leaves.select(manifest.leaves.columns)
    )
    return leaves.withColumn("partition", expr(f"serial div {leaves_per_partition}"))


def _iter_tuples(table: pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(table[column].to_pylist() for column in columns))
