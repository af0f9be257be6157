"""Use predicate pushdown to skip stored rows that fall outside a batch's time ranges.

A Bloom filter keeps stored rows out of a shuffle, but they must still be decoded to be tested. Parquet
can skip entire row groups and pages using min/max statistics, but only for predicates on literals.
A batch's timestamps are therefore summarized as a few ranges, which are pushed down to the scan as literals.

Most rows in a batch are close in time, a few arrive late, and bad clocks produce arbitrary outliers.
Timestamps are therefore grouped into buckets that widen with distance from the median: half a minute near
it, and fewer than ten thousand buckets for all 64-bit values. Only bucket bounds are collected to the driver.
"""

from heapq import nlargest
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.errors import InvalidArgument
from daymend.functions.columns import any_of, column

MAX_RANGES = 32

_LINEAR_SCALE_S = 3600
_CELLS_PER_LOG_UNIT = 128


class TimeRanges(NamedTuple):
    """Inclusive ranges of seconds in ascending order, and whether null timestamps are included."""

    ranges: list[tuple[int, int]]
    has_null: bool

    def holds(self, col_name: str) -> Column:
        """Return a predicate that tests whether the column is in these ranges and can be pushed down to Parquet."""
        time_col = column(col_name)
        predicates = [time_col.between(start, end) for start, end in self.ranges]
        return any_of([time_col.isNull(), *predicates] if self.has_null else predicates)


def median_time(col_name: str) -> Column:
    """Return an aggregate for the approximate median time, where :func:`compute_time_ranges` has its finest buckets."""
    return F.percentile_approx(column(col_name).cast("long").cast("double"), 0.5, 100)


def compute_time_ranges(
    df: DataFrame,
    col_name: str,
    max_ranges: int = MAX_RANGES,
    median: float | None = None,
) -> TimeRanges:
    """Return at most ``max_ranges`` ranges covering every value of an integer column, split at its widest gaps.

    The column is scanned once if its :func:`median_time` is provided and twice otherwise, so ``df`` should
    be cached or materialized. An empty DataFrame gives a result that matches nothing.
    """
    if max_ranges < 1:
        raise InvalidArgument("times cannot be covered by less than one range")
    time_col = column(col_name).cast("long")
    if median is None:
        (median,) = df.agg(median_time(col_name)).first()
    distance = (time_col.cast("double") - (median or 0.0)) / _LINEAR_SCALE_S
    bucket_id = F.floor(
        F.signum(distance) * F.log1p(F.abs(distance)) * _CELLS_PER_LOG_UNIT
    )
    bucket_rows = df.groupBy(bucket_id).agg(F.min(time_col), F.max(time_col)).collect()
    buckets = sorted(tuple(row) for row in bucket_rows if row[0] is not None)
    has_null = len(buckets) < len(bucket_rows)
    if not buckets:
        return TimeRanges([], has_null)

    bucket_ids, min_times, max_times = zip(*buckets)
    split_points = nlargest(
        max_ranges - 1,
        range(1, len(buckets)),
        key=lambda i: bucket_ids[i] - bucket_ids[i - 1],
    )
    segments = pairwise([0, *sorted(split_points), len(buckets)])
    return TimeRanges(
        [
            (min(min_times[start:stop]), max(max_times[start:stop]))
            for start, stop in segments
        ],
        has_null,
    )
