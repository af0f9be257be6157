"""Scan day partitions, filter out readings with out-of-range counters, and audit the changes."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from daymend.errors import InvalidArgument
from daymend.functions.columns import column, to_comparable
from daymend.functions.counters import (
    DEFAULT_LIMIT,
    below_limit,
    counter_label,
    parse_limit,
    passes,
)
from daymend.functions.days import (
    SECONDS_PER_DAY,
    validate_days,
    from_epoch_day,
    to_epoch_period,
    day_to_epoch_seconds,
)
from daymend.operators.joins import null_safe_join
from daymend.schemas import COUNTERS, DAY
from daymend.sources.partitioned import PartitionedTable


def scan_partitions(
    source: PartitionedTable | DataFrame,
    days: Iterable[str] | str,
    day_column: str = DAY,
) -> DataFrame:
    """Read all columns for the given days in a single scan, pruning all other partitions."""
    days = validate_days(days)
    if isinstance(source, PartitionedTable):
        return source.read(days)
    return source.filter(column(day_column).isin(days))


def scan_partition(
    source: PartitionedTable | DataFrame, day: str, day_column: str = DAY
) -> DataFrame:
    """Read all columns for a single day."""
    return scan_partitions(source, [day], day_column)


def counter_limit_condition(
    df: DataFrame,
    counters: Sequence[str] = COUNTERS,
    limit: int | str | Column = DEFAULT_LIMIT,
) -> Column:
    """Validate the arguments and return the predicate that :func:`filter_counters` applies.

    Counter columns must be numeric, since strings would be compared lexicographically.
    """
    for field in df.select(*map(column, counters)).schema:
        if not isinstance(field.dataType, NumericType):
            raise InvalidArgument(f"the counter {field.name} is not a number")
    return passes(limit if isinstance(limit, Column) else parse_limit(limit), counters)


def filter_counters(
    df: DataFrame,
    counters: Sequence[str] = COUNTERS,
    limit: int | str | Column = DEFAULT_LIMIT,
) -> DataFrame:
    """Keep the rows in which every counter is strictly below the limit.

    A null counter is compared as 0 but stays null. Values are not modified and duplicates are kept.
    """
    return df.filter(counter_limit_condition(df, counters, limit))


def get_rejected_rows(
    df: DataFrame, counters: Sequence[str] = COUNTERS, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the rows that :func:`filter_counters` removes, with the failing counter as ``reason``.

    The reason is the counter's short name, or ``both`` if more than one reaches the limit.
    """
    failed_counters = F.array_compact(
        F.array(
            *(
                F.when(~below_limit(name, limit), counter_label(name))
                for name in counters
            )
        )
    )
    reason = F.when(F.size(failed_counters) > 1, "both").otherwise(
        F.get(failed_counters, 0)
    )
    return df.filter(~counter_limit_condition(df, counters, limit)).withColumn(
        "reason", reason
    )


def get_approved_rows(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the rows whose latest review, by ``review_id``, marks them as not corrupt.

    Reviews are matched to rows with a null-safe join on all columns the two have in common.
    """
    join_keys = [name for name in df.columns if name in reviews.columns]
    if not join_keys:
        raise InvalidArgument("the reviews have none of the readings' columns")
    latest_reviews = (
        reviews.filter(F.col("is_corrupt").isNotNull())
        .groupBy(*map(column, join_keys))
        .agg(F.max_by("is_corrupt", "review_id").alias("is_corrupt"))
    )
    return null_safe_join(
        df,
        latest_reviews.filter(~F.col("is_corrupt")).drop("is_corrupt"),
        join_keys,
        "left_semi",
    )


def audit_counts(df: DataFrame, predicate: Column, day_column: str = DAY) -> DataFrame:
    """Count each day's ``rows_before`` and ``rows_after`` a filter, in one scan of the columns it uses."""
    return df.groupBy(column(day_column)).agg(
        F.count("*").alias("rows_before"), F.count_if(predicate).alias("rows_after")
    )


def probe_rows(
    df: DataFrame, predicate: Column, order_by: Sequence[str], n: int = 50
) -> DataFrame:
    """Return the first ``n`` matching rows in ascending order, nulls first, numbered by ``row_no``.

    Ties are broken by the remaining columns, so the result is deterministic.
    """
    fields = {field.name: field for field in df.schema}
    sort_columns = [*order_by, *(name for name in fields if name not in order_by)]
    sort_keys = [
        to_comparable(column(name), fields[name].dataType) for name in sort_columns
    ]
    top_rows = df.filter(predicate).orderBy(*sort_keys).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("row_no"), "*"
    )


def filter_by_values(df: DataFrame, column_name: str, values: Iterable) -> DataFrame:
    """Filter a column by a small set of values, such as session keys found with :func:`probe_rows`.

    Nulls are dropped from the list: they match nothing and would prevent Parquet from using its Bloom filters.
    """
    return df.filter(
        column(column_name).isin(
            sorted(value for value in set(values) if value is not None)
        )
    )


def event_day(
    first_day: str, last_day: str, time_column: str = "timestamp_s"
) -> Column:
    """Return the UTC day of a reading's event time, or null if it is outside the inclusive day range.

    The range check keeps readings from devices with incorrect clocks out of partitions such as 19700101.
    """
    event_time = column(time_column)
    in_range = event_time.between(
        day_to_epoch_seconds(first_day),
        day_to_epoch_seconds(last_day) + SECONDS_PER_DAY - 1,
    )
    return F.when(in_range, from_epoch_day(to_epoch_period(event_time)))
