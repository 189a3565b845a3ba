"""Connected components via distributed union-find, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.functions.sql import assign, named_columns
from larder.runtime import stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node `id` to `root`, the smallest node in its component, given edges (`a`, `b`).

    Root nodes are omitted. Each iteration attaches every node to its smallest neighbour (union),
    compresses the paths (find) and rewrites the edges to connect the roots. Every connected node
    is merged within two iterations, so the iteration count is logarithmic. Skew from high-degree
    nodes is handled by map-side aggregation and by adaptive execution splitting the joins.
    """
    edges = _canonicalize_edges(input_edges)
    roots = None
    while not edges.isEmpty():
        min_neighbours = (
            edges.groupBy("a")
            .agg(*named_columns(root="min(b)"))
            .withColumnRenamed("a", "id")
        )
        parents = _compress_paths(stage(min_neighbours))
        if roots is None:
            roots = parents
        else:
            roots = stage(
                _replace_with_parents(roots, "root", parents)
                .drop("moved")
                .unionByName(parents)
            )
        edges = _canonicalize_edges(
            _replace_with_parents(
                _replace_with_parents(edges, "a", parents), "b", parents
            )
        )
    return edges.toDF("id", "root") if roots is None else roots.select("id", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, direct each edge from the larger node to the smaller, and deduplicate."""
    directed = edges.where("a != b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    return stage(directed.distinct())


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node at the root of its tree by pointer jumping until convergence."""
    while True:
        updated = stage(_replace_with_parents(parents, "root", parents))
        parents = updated.select("id", "root")
        if updated.where("moved").isEmpty():
            return parents


def _replace_with_parents(
    df: DataFrame, node_col: str, parents: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its parent, if any, and flag changed rows as `moved`."""
    joined = df.join(
        parents.selectExpr(f"id AS {node_col}", "root AS parent"), node_col, "left"
    )
    updated = assign(
        joined,
        moved="parent IS NOT NULL",
        **{node_col: f"coalesce(parent, {node_col})"},
    )
    return updated.drop("parent")
