"""Connected components of a graph represented as a DataFrame of edges.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014). The iteration count grows with the logarithm of a component's
size rather than with its diameter, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least

from minutebars.operators.skew import join_skewed
from minutebars.sources.scratch import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbor", "node"))


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(least(F.min("neighbor"), "node").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    symmetric = _symmetrize_edges(edges)
    larger = symmetric.filter(col("neighbor") > col("node"))
    rewired = join_skewed(larger, _min_neighbors(symmetric), ["node"]).select(
        "neighbor", "least"
    )
    return rewired.toDF("node", "neighbor").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node among them."""
    min_nodes = _min_neighbors(edges)
    rewired = (
        join_skewed(edges, min_nodes, ["node"])
        .select("neighbor", "least")
        .union(min_nodes)
    )
    return (
        rewired.toDF("node", "neighbor")
        .filter(col("node") != col("neighbor"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree one."""
    has_smaller_neighbor = bool_or(col("neighbor") < col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_smaller_neighbor & (count("*") > 1)).alias("inner"))
    )
    return nodes.filter("inner").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the minimum reachable node.

    Each component's minimum node and any isolated nodes are omitted from the result.
    """
    src, dst = edges.columns
    edges = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("neighbor")
    )
    edges = materialize(edges.distinct(), "edges")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.toDF("node", "component")
