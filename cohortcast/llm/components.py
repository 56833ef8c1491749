"""Distributed connected components using iterative linking and shortcutting (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.skew import prepare_for_skew_join
from cohortcast.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` holds undirected (``node``, ``root``) pairs, so the output can be passed back in with more edges.
    Each iteration makes a node's smallest neighbour its parent and moves all edges to the parents, until the graph
    is a star forest. Tree height halves every iteration, so convergence is fast. Each iteration is materialized
    to shared storage.
    """
    edges = materialize(_orient_edges(edges), "links")
    while not _is_star_forest(edges):
        parents = prepare_for_skew_join(
            edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        root_parents = parents.selectExpr("node AS root", "parent AS above")
        with_parents = edges.join(parents, "node").join(root_parents, "root", "left")
        relinked = with_parents.selectExpr(
            "IF(root = parent, node, parent) AS node", "coalesce(above, root) AS root"
        )
        edges = materialize(_orient_edges(relinked), "links")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "inline(array((node AS node, true AS upper), (root AS node, false AS upper)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(upper) AND count(*) > 1 AS branches"))
        .where("branches")
        .isEmpty()
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    return oriented.where("node > root").distinct()
