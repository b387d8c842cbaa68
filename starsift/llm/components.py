"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least

from starsift.llm.frames import MaterializedFrame, store
from starsift.operators.lookup import look_up


def connected_components(edges_df: DataFrame) -> MaterializedFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node id in its component.

    ``edges_df`` has two columns of node ids; self-loops and edges with a null endpoint are ignored.
    Neighbours are reduced to their minimum before each shuffle and never collected, so node degree
    is unlimited. Each step is materialized, and iteration stops once the graph is a star forest.
    """
    src, dst = (col(name) for name in edges_df.columns)
    oriented_df = edges_df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = store(oriented_df.filter("node > root").distinct())
    while edges.count and not _is_star_forest(edges.rows):
        edges = store(_small_star(store(_large_star(edges))))
    return edges


def _large_star(edges: MaterializedFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = look_up(edges.rows, min_neighbours, ["root"], size=edges.size)
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: MaterializedFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = look_up(edges.rows, _min_neighbours(edges), ["node"], size=edges.size)
    return joined_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _min_neighbours(edges: MaterializedFrame) -> DataFrame:
    return edges.rows.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_larger)"
    )
    violation_flags = endpoints.groupBy("node").agg(
        (bool_or("is_larger") & (count("*") > 1)).alias("yes")
    )
    return violation_flags.filter("yes").count() == 0
