"""Deduplicate readings: exact duplicates, duplicate keys and near-duplicate resends.

All comparisons are null-safe and strings must match exactly. Every operator starts with an
aggregation, so duplicates are combined map-side before the shuffle and heavily duplicated rows
do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.functions.attributes import parse_attributes
from daymend.functions.columns import all_not_null, column, to_comparable, is_comparable
from daymend.functions.days import to_epoch_period
from daymend.functions.hashing import row_hash
from daymend.operators.joins import null_safe_join
from daymend.operators.ordered import merge_intervals
from daymend.operators.screening import may_match
from daymend.schemas import COUNTERS, DAY, READING_KEY

# Columns that stay the same when a device resends a reading with a new timestamp.
RESENT_COLUMNS = (
    "device_id",
    "session_key",
    "status_type",
    "session_time_s",
    *COUNTERS,
    "input_octets",
    "output_octets",
)


def count_duplicates(df: DataFrame, count_column: str = "copies") -> DataFrame:
    """Return each distinct row with its number of occurrences.

    Unlike ``distinct``, this supports map and variant columns.
    """
    group_keys = [
        to_comparable(column(field.name), field.dataType) for field in df.schema
    ]
    comparable_columns = {
        field.name for field in df.schema if is_comparable(field.dataType)
    }
    original_values = [
        F.any_value(column(name)).alias(name)
        for name in df.columns
        if name not in comparable_columns
    ]
    counted = df.groupBy(*group_keys).agg(
        F.count("*").alias(count_column), *original_values
    )
    return counted.select(*map(column, df.columns), count_column)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicates, comparing all columns."""
    if is_comparable(df.schema):
        return df.distinct()
    return count_duplicates(df, "_copies").drop("_copies")


def rows_that_may_match(
    existing: DataFrame, batch: DataFrame, n_distinct: int | None = None
) -> DataFrame:
    """Prefilter ``existing`` to the rows that may be in ``batch``, using a Bloom filter and no shuffle.

    The result contains every match and a few false positives. Passing ``n_distinct``, an estimate of
    the batch's distinct row count, saves a pass over the batch.
    """
    hashed_existing, hashed_batch = (
        df.withColumn("_hash", row_hash(batch.schema)) for df in (existing, batch)
    )
    return hashed_existing.filter(
        may_match(hashed_existing, hashed_batch, ["_hash"], n_keys=n_distinct)
    ).drop("_hash")


def get_unseen_rows(df: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``seen``, using a single shuffle."""
    combined = df.withColumn("_seen", F.lit(False)).unionByName(
        seen.withColumn("_seen", F.lit(True))
    )
    grouped = combined.groupBy(*map(column, df.columns)).agg(
        F.bool_or("_seen").alias("_seen")
    )
    return grouped.filter(~F.col("_seen")).drop("_seen")


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] = (),
    *,
    keep_last: bool = False,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Keep one complete row per key: the first in ascending order, or the last if ``keep_last`` is set.

    Rows are ordered by ``order_by`` and then by the remaining columns, nulls first, so the result
    does not depend on input order or partitioning. ``also`` lists extra aliased aggregates, which
    are computed per key and appended after the input columns.
    """
    value_fields = [field for field in df.schema if field.name not in keys]
    sort_exprs = [column(expr) if isinstance(expr, str) else expr for expr in order_by]
    sort_key = F.struct(
        *(expr.alias(f"_rank_{position}") for position, expr in enumerate(sort_exprs)),
        *(
            to_comparable(column(field.name), field.dataType).alias(field.name)
            for field in value_fields
        ),
    )
    if all(is_comparable(field.dataType) for field in value_fields):
        selected_row = F.max(sort_key) if keep_last else F.min(sort_key)
    else:
        row = F.struct(*(column(field.name) for field in value_fields))
        selected_row = F.max_by(row, sort_key) if keep_last else F.min_by(row, sort_key)
    grouped = df.groupBy(*map(column, keys)).agg(selected_row.alias("_survivor"), *also)
    return grouped.select(
        *(
            column(name) if name in keys else F.col("_survivor")[name].alias(name)
            for name in df.columns
        ),
        *map(column, grouped.columns[len(keys) + 1 :]),
    )


def keep_first_received(
    readings: DataFrame, keys: Sequence[str] = READING_KEY
) -> DataFrame:
    """Keep the earliest received reading per key across all days. A null ``received_at`` sorts last.

    This removes resends that landed in a different day partition. ``row_count`` and ``day_count``
    are the number of rows and of distinct days for the key.
    """
    received_at = F.col("received_at")
    return dedup_by_key(
        readings,
        keys,
        [received_at.isNull(), received_at, DAY],
        also=[
            F.count("*").alias("row_count"),
            F.size(F.collect_set(DAY)).cast("long").alias("day_count"),
        ],
    )


def dedup_unordered_attributes(
    readings: DataFrame, text_column: str = "vendor_attrs"
) -> DataFrame:
    """Deduplicate readings that differ only in the order of their attributes.

    ``text_column`` is replaced by ``attrs``, with entries sorted by name. ``row_count`` is the group size.
    """
    parsed = readings.withColumn("attrs", parse_attributes(column(text_column))).drop(
        text_column
    )
    return count_duplicates(parsed, "row_count")


def dedup_restamped(
    readings: DataFrame,
    max_gap_s: int = 10,
    match_columns: Sequence[str] = RESENT_COLUMNS,
) -> DataFrame:
    """Collapse each run of readings with equal ``match_columns`` and gaps of at most ``max_gap_s`` into one row.

    Readings with a null device, session key or timestamp cannot be assigned to a run and are dropped.
    Most groups span no more than ``max_gap_s`` and so form a single run; only the rest are sorted.
    """
    start_column = "first_timestamp_s"
    end_column = "last_timestamp_s"
    interval_aggs = [
        F.min("timestamp_s").alias(start_column),
        F.max("timestamp_s").alias(end_column),
        F.count("*").alias("row_count"),
    ]
    valid_readings = readings.filter(all_not_null(READING_KEY)).select(
        *match_columns, "timestamp_s"
    )
    groups = valid_readings.groupBy(*match_columns).agg(*interval_aggs)
    is_within_gap = F.try_subtract(end_column, start_column) <= max_gap_s
    is_single_run = (F.col("row_count") == 1) | F.coalesce(is_within_gap, F.lit(False))

    # Pre-aggregate into time buckets of max_gap_s + 1 seconds: readings in one bucket always belong to the same run.
    time_buckets = (
        null_safe_join(
            valid_readings,
            groups.filter(~is_single_run).select(*match_columns),
            match_columns,
            "left_semi",
        )
        .groupBy(
            *match_columns,
            to_epoch_period(F.col("timestamp_s"), max_gap_s + 1).alias("_stretch"),
        )
        .agg(*interval_aggs)
        .drop("_stretch")
    )
    merged_runs = merge_intervals(
        time_buckets,
        match_columns,
        start_column,
        end_column,
        max_gap_s,
        {"row_count": F.sum("row_count")},
    )
    return groups.filter(is_single_run).unionByName(merged_runs)
