"""Skew-aware partitioning that keeps each id in one partition and isolates heavy ids to avoid delaying others."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymend.functions.columns import sum_if
from daymend.operators.joins import broadcast_if_small
from daymend.operators.observed import ObservedSums
from daymend.sources.scratch import materialize

MAX_GROUP_BYTES = 64 * 2**20

_HEAVY_ID_DIVISOR = 8


def partition_by_id(
    df: DataFrame,
    row_size: Column,
    max_bytes: int = MAX_GROUP_BYTES,
    total: int | None = None,
) -> DataFrame:
    """Partition rows by ``id`` and sort each partition by ``seq``.

    The size of each id is computed first. A heavy id, one that would fill much of a partition, gets a
    dedicated partition with no size limit. The rest are hashed across enough partitions that none exceeds
    ``max_bytes``. If the ``total`` size is given, heavy ids are counted in the pass that computes the sizes.
    """
    sizes_df = df.groupBy("id").agg(F.sum(row_size).alias("bytes"))
    if total is None:
        sizes_df = materialize(sizes_df, "sizes")
        n_shared_partitions, is_heavy = _layout(
            df, sizes_df.agg(F.sum("bytes")).first()[0] or 0, max_bytes
        )
        n_shared_partitions, n_heavy_ids = _fit_partition_counts(
            sizes_df, n_shared_partitions, is_heavy, max_bytes
        )
    else:
        n_shared_partitions, is_heavy = _layout(df, total, max_bytes)
        observed_sums = ObservedSums(sizes_df, [is_heavy.cast("int")])
        sizes_df = materialize(observed_sums.rows, "sizes")
        (n_heavy_ids,) = observed_sums.result()
        # A partition can exceed the limit only if the total size does.
        if total > max_bytes:
            n_shared_partitions, n_heavy_ids = _fit_partition_counts(
                sizes_df, n_shared_partitions, is_heavy, max_bytes
            )
    shared_partition_id = _hash_partition_id(n_shared_partitions)
    if not n_heavy_ids:
        return df.repartitionById(
            n_shared_partitions, shared_partition_id
        ).sortWithinPartitions("seq")
    # The unpartitioned window is safe: it covers only the heavy ids, at most a few per partition.
    heavy_ids_df = sizes_df.filter(is_heavy).select(
        "id",
        (n_shared_partitions - 1 + F.row_number().over(Window.orderBy("id"))).alias(
            "_own"
        ),
    )
    assigned_df = df.join(
        broadcast_if_small(heavy_ids_df, n_rows=n_heavy_ids), "id", "left"
    )
    return (
        assigned_df.repartitionById(
            n_shared_partitions + n_heavy_ids, F.coalesce("_own", shared_partition_id)
        )
        .drop("_own")
        .sortWithinPartitions("seq")
    )


def _layout(df: DataFrame, total: int, max_bytes: int) -> tuple[int, Column]:
    """Return the initial number of shared partitions and a predicate on ``bytes`` that identifies heavy ids."""
    n_shared_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, -(-2 * total // max_bytes)
    )
    return n_shared_partitions, F.col("bytes") > min(
        max_bytes // _HEAVY_ID_DIVISOR, total // (2 * n_shared_partitions)
    )


def _fit_partition_counts(
    sizes_df: DataFrame, n_shared_partitions: int, is_heavy: Column, max_bytes: int
) -> tuple[int, int]:
    """Return the number of shared partitions, doubled until none exceeds ``max_bytes``, and the number of heavy ids."""
    partition_aggs = sum_if(~is_heavy, "bytes").alias("load"), F.count_if(
        is_heavy
    ).alias("heavy")
    while True:
        largest_partition_bytes, n_heavy_ids = (
            sizes_df.groupBy(_hash_partition_id(n_shared_partitions))
            .agg(*partition_aggs)
            .agg(F.max("load"), F.sum("heavy"))
            .first()
        )
        if (largest_partition_bytes or 0) <= max_bytes:
            return n_shared_partitions, n_heavy_ids or 0
        n_shared_partitions *= 2


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")
