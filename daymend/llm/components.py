"""Connected components of a single large graph, computed with joins only (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymend.operators.joins import null_safe_join
from daymend.sources.scratch import ScratchSpace


def least_members(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its connected component. Root nodes are omitted.

    ``edges`` must have two integer columns. Large-star and small-star steps alternate until the graph is a
    star forest, which takes a logarithmic number of iterations. No step collects a node's adjacency list.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    edges = scratch.keep(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = scratch.keep(_small_star(scratch.keep(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("looks_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("looks_down").alias("looks_down"), F.count("*").alias("degree")
    )
    return not degrees.filter(
        (F.col("looks_down") == 1) & (F.col("degree") > 1)
    ).count()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = null_safe_join(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = null_safe_join(edges, _find_min_neighbours(edges), ["node"])
    return joined.select(
        relinked_node.alias("node"), F.col("least").alias("root")
    ).distinct()
