"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the length of the longest chain. Each step is an aggregation and a join,
so no task has to hold a node's full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.operators.joins import skew_join
from shelfmark.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return each ``node`` with its ``root``, the minimum node in its component.

    Root nodes are omitted from the output.
    """
    current_edges = materialize(
        edges.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS peer")
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges.withColumnRenamed("peer", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, peer, peer, node) AS (node, peer)")


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Add ``lowest``, the minimum of each edge's node and all of that node's neighbors."""
    return skew_join(
        edges,
        edges.groupBy("node").agg(expr("least(node, min(peer)) AS lowest")),
        ["node"],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    return (
        _with_min_neighbor(_symmetrize_edges(edges))
        .where("peer > node")
        .selectExpr("peer AS node", "lowest AS peer")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    return (
        _with_min_neighbor(edges)
        .selectExpr("if(peer = lowest, node, peer) AS node", "lowest AS peer")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbor has exactly one edge."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("min(peer) < node AND count(*) > 1 AS tangled"))
    )
    return nodes.where("tangled").isEmpty()
