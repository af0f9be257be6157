"""Order-dependent operations on groups that are too large for a single task.

A plain window sends an entire group to one task. Here each group is split into blocks of consecutive
rows: windows run within blocks, and only per-block summaries are processed at the group level.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymend.functions.days import to_epoch_period
from daymend.session import get_shuffle_partitions

BLOCK = "_block"

_BLOCKS_PER_TASK = 2
_INTERVALS_PER_BLOCK = 4096


@dataclass(frozen=True)
class Aggregator:
    """An aggregate function and a function that merges two partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


MAX_AGGREGATOR = Aggregator(F.max, F.greatest)
SUM_AGGREGATOR = Aggregator(F.sum, lambda a, b: F.coalesce(a + b, a, b))


def with_quantile_blocks(df: DataFrame, order_column: str) -> DataFrame:
    """Add a :data:`BLOCK` column that buckets rows into equal-sized, ascending ranges of a numeric column.

    The boundaries are quantiles, so gaps and outliers do not matter: if the values are unique, no
    block is larger than an average shuffle partition. Computing the boundaries scans only that column.
    """
    n_blocks = _BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    probabilities = [i / n_blocks for i in range(1, n_blocks)]
    boundaries = sorted(
        set(df.approxQuantile(order_column, probabilities, 0.25 / n_blocks))
    ) or [0.0]
    splits = [float("-inf"), *boundaries, float("inf")]
    return Bucketizer(splits=splits, inputCol=order_column, outputCol=BLOCK).transform(
        df
    )


def aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    aggregator: Aggregator,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, the running aggregate of ``value`` over the preceding rows in each group.

    The result is null for a group's first row. Rows are ordered by their :data:`BLOCK` column and then
    by ``order_by``. Keys and blocks must not be null.
    """
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(*order_by)
    group_window = Window.partitionBy(*keys).orderBy(BLOCK)
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_blocks_df = (
        df.groupBy(*keys, BLOCK)
        .agg(aggregator.aggregate(value).alias("_carried"))
        .withColumn(
            "_carried",
            aggregator.aggregate(F.col("_carried")).over(
                group_window.rowsBetween(*preceding_frame)
            ),
        )
        .filter(F.col("_carried").isNotNull())
    )
    return (
        df.withColumn(
            output_column,
            aggregator.aggregate(value).over(
                block_window.rowsBetween(*preceding_frame)
            ),
        )
        .join(preceding_blocks_df, [*keys, BLOCK], "left")
        .withColumn(
            output_column, aggregator.merge(F.col("_carried"), F.col(output_column))
        )
        .drop("_carried", BLOCK)
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered as in :func:`aggregate_preceding`."""
    counted_df = aggregate_preceding(
        df, keys, order_by, F.lit(1), SUM_AGGREGATOR, output_column
    )
    return counted_df.withColumn(
        output_column, F.coalesce(F.col(output_column), F.lit(0)) + 1
    )


def merge_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Merge the intervals in each group that overlap or are at most ``max_gap`` apart.

    ``aggregates`` maps additional columns to aggregate expressions, which must ignore nulls and be
    re-aggregatable, like a sum of counts. Intervals are first merged within time blocks. Only those
    near a block boundary can have a neighbour in another block, so only they are merged again at
    the group level. Pre-aggregate intervals that share a start to keep blocks small.
    """
    block_width = _INTERVALS_PER_BLOCK * (max_gap + 1)
    first_block, last_block = (
        to_epoch_period(F.col(bound), block_width) for bound in (start, end)
    )
    # A long interval is replicated to every block it spans, but its values are counted only in the first.
    exploded_df = intervals_df.withColumn(
        BLOCK, F.explode(F.sequence(first_block, last_block))
    ).withColumns(
        {name: F.when(F.col(BLOCK) == first_block, F.col(name)) for name in aggregates}
    )
    block_merged_df = _merge_intervals_in_window(
        exploded_df, [*keys, BLOCK], start, end, max_gap, aggregates
    )
    padded_start_block = to_epoch_period(
        F.try_subtract(start, F.lit(max_gap)), block_width
    )
    padded_end_block = to_epoch_period(F.try_add(end, F.lit(max_gap)), block_width)
    is_interior = F.coalesce(padded_start_block == padded_end_block, F.lit(False))
    boundary_merged_df = _merge_intervals_in_window(
        block_merged_df.filter(~is_interior), keys, start, end, max_gap, aggregates
    )
    return (
        block_merged_df.filter(is_interior).drop(BLOCK).unionByName(boundary_merged_df)
    )


def _merge_intervals_in_window(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(start, end)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_run_start = prev_max_end.isNull() | (
        F.col(start) > F.try_add(prev_max_end, F.lit(max_gap))
    )
    run_id = F.count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        intervals_df.withColumn("_opens", is_run_start)
        .withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
        )
        .drop("_run")
    )
