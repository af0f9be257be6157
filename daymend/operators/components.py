"""Connected components of a graph that is partitioned into many independent scopes.

Scopes are hashed into buckets, and each bucket that is small enough is solved in a single task.
Only oversized buckets go through join-based graph contraction, which roughly halves them per round
(Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.operators.joins import null_safe_join
from daymend.session import get_shuffle_partitions
from daymend.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EDGES_PER_TASK = 2_000_000

_REPRESENTATIVE_KEY = ("scope", "representative")


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label every node with a representative of its component. The result is exact for any graph diameter.

    ``edges`` has a ``scope`` and two string node ids ``a`` and ``b``, all non-null. Nodes with
    the same id in different scopes are distinct. The result has the columns ``scope``, ``node``
    and ``component``.
    """
    return _label_components(
        materialize(edges.select("scope", "a", "b"), "edges"),
        max_edges_per_task,
        seed=0,
    )


def _label_components(edges: DataFrame, max_edges: int, seed: int) -> DataFrame:
    """Return materialized labels, solving small buckets directly and contracting oversized ones recursively."""
    num_buckets = max(
        get_shuffle_partitions(edges.sparkSession), 4 * edges.count() // max_edges
    )
    bucket = F.pmod(F.xxhash64("scope"), F.lit(num_buckets))
    oversized_buckets = [
        bucket_id
        for bucket_id, _ in edges.groupBy(bucket)
        .count()
        .filter(F.col("count") > max_edges)
        .collect()
    ]

    schema = f"scope {edges.schema['scope'].dataType.simpleString()}, node string, component string"
    small_bucket_edges = edges.filter(~bucket.isin(oversized_buckets)).withColumn(
        "bucket", bucket
    )
    labels = small_bucket_edges.groupBy("bucket").applyInArrow(_label_bucket, schema)
    if oversized_buckets:
        large_bucket_edges = edges.filter(bucket.isin(oversized_buckets))
        representatives = materialize(
            _choose_representatives(large_bucket_edges, seed), "contraction"
        )
        contracted_labels = _label_components(
            materialize(_contract_edges(large_bucket_edges, representatives), "edges"),
            max_edges,
            seed + 1,
        )
        joined = null_safe_join(
            representatives,
            contracted_labels.withColumnRenamed("node", "representative"),
            _REPRESENTATIVE_KEY,
            "left",
        )
        labels = labels.union(
            joined.select("scope", "node", F.coalesce("component", "representative"))
        )
    return materialize(labels, "labels")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""

    def hash_rank(column_name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column_name).alias("hash"),
            F.col(column_name).alias("node"),
        )

    min_rank = F.least(hash_rank("a"), hash_rank("b"))
    endpoints = edges.select(
        "scope", F.explode(F.array("a", "b")).alias("node"), min_rank.alias("best")
    )
    return endpoints.groupBy("scope", "node").agg(
        F.min("best")["node"].alias("representative")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = null_safe_join(
            edges,
            representatives.withColumnRenamed("node", endpoint),
            ["scope", endpoint],
        )
        edges = joined.drop(endpoint).withColumnRenamed("representative", endpoint)
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select("scope", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _label_bucket(edges: pa.Table) -> pa.Table:
    """Run vectorised union-find, linking each root to its smallest neighbouring root until no edge spans two trees."""
    scopes = pa.chunked_array(edges["scope"].chunks * 2)
    node_names = pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
    scope_codes, name_codes = (
        pc.index_in(values, values.unique()).to_numpy().astype(np.int64)
        for values in (scopes, node_names)
    )
    _, first_indices, endpoint_ids = np.unique(
        scope_codes * len(node_names) + name_codes,
        return_index=True,
        return_inverse=True,
    )
    a, b = np.split(endpoint_ids, 2)

    root = np.arange(len(first_indices))
    while (roots_differ := root[a] != root[b]).any():
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]

    nodes = node_names.take(first_indices)
    return pa.table(
        {
            "scope": scopes.take(first_indices),
            "node": nodes,
            "component": nodes.take(root),
        }
    )
