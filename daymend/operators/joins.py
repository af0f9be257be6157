"""Null-safe equi-joins whose skewed partitions can be split by adaptive query execution (AQE)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymend.functions.columns import all_of, column

MAX_BROADCAST_KEYS = 1_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Use this when the left side may have a hot key and the right side has at most one row per
    key. AQE splits a skewed partition only if both sides come directly from a shuffle. After
    ``groupBy(keys)`` a plain join would reuse that partitioning and send the entire hot key to
    one task; a null-safe join partitions on different expressions, so it can still be split.
    """
    right_key_aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    join_condition = all_of(
        column(key).eqNullSafe(column(alias))
        for key, alias in right_key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_key_aliases), join_condition, how
    ).drop(*right_key_aliases.values())


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS, n_rows: int | None = None
) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized or cached DataFrame if it has at most ``max_rows`` rows.

    Broadcasting avoids shuffling the wide side of a join. Above ``max_rows`` the join is a regular
    shuffle join with the same result. Pass ``n_rows``, if known, to skip the count.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return F.broadcast(df) if n_rows <= max_rows else df
