"""Audits for missing partitions, rows in the wrong partition, and differences between table copies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.functions.columns import column
from daymend.functions.days import to_epoch_day, from_epoch_day, to_epoch_period
from daymend.operators.cleaning import scan_partitions
from daymend.operators.fingerprints import fingerprint_days
from daymend.schemas import DAY
from daymend.sources.partitioned import count_rows_per_day


def calendar_audit(readings: DataFrame) -> DataFrame:
    """Check each day from the first partition to the last for missing data and misplaced rows.

    ``late_rows`` and ``early_rows`` are in the day's partition but have an event time before or after it.
    ``filed_elsewhere`` counts rows whose event time is within the day but that are in another partition.
    """
    partition_day = F.col("filed")
    event_day = F.col("own")
    row_count = F.col("count")
    day_pair_counts = (
        readings.groupBy(DAY, to_epoch_period(F.col("timestamp_s")).alias("own"))
        .count()
        .withColumn("filed", to_epoch_day(F.col(DAY)))
    )

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, row_count)

    by_partition_day = day_pair_counts.select(
        partition_day.alias("day"),
        row_count.alias("row_count"),
        row_count_if(event_day < partition_day).alias("late_rows"),
        row_count_if(event_day > partition_day).alias("early_rows"),
        row_count_if(event_day.isNull()).alias("untimed_rows"),
    )
    by_event_day = day_pair_counts.select(
        event_day.alias("day"),
        row_count_if(event_day != partition_day).alias("filed_elsewhere"),
    )
    calendar = day_pair_counts.agg(
        F.sequence(F.min(partition_day), F.max(partition_day)).alias("days")
    ).select(F.explode("days").alias("day"), F.lit(True).alias("in_calendar"))
    count_columns = [*by_partition_day.columns[1:], "filed_elsewhere"]
    return (
        by_partition_day.unionByName(by_event_day, allowMissingColumns=True)
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.bool_or("in_calendar").alias("in_calendar"),
            *(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in count_columns),
        )
        .filter("in_calendar")
        .select(
            from_epoch_day(F.col("day")).alias(DAY),
            (F.col("row_count") == 0).alias("missing"),
            *count_columns,
        )
    )


def diff_staged_partitions(
    live: DataFrame, staged: DataFrame, day_column: str = DAY
) -> DataFrame:
    """Return the rows that swapping in the staged partitions would add, remove or change the duplicate count of."""
    live = scan_partitions(live, count_rows_per_day(staged, day_column), day_column)
    in_live = F.col("_in_live")
    row_counts = (
        live.withColumn("_in_live", F.lit(True))
        .unionByName(staged.withColumn("_in_live", F.lit(False)))
        .groupBy(*map(column, live.columns))
        .agg(
            F.count_if(in_live).alias("live_copies"),
            F.count_if(~in_live).alias("staged_copies"),
        )
    )
    change_kind = (
        F.when(F.col("live_copies") == 0, "added")
        .when(F.col("staged_copies") == 0, "removed")
        .otherwise("recounted")
    )
    return row_counts.filter(F.col("live_copies") != F.col("staged_copies")).withColumn(
        "change_kind", change_kind
    )


def compare_copies(
    live: DataFrame, day_column: str = DAY, **copies: DataFrame
) -> DataFrame:
    """Return each table's row count and fingerprint per day, and whether each copy matches the live table.

    Output columns are prefixed with the keyword argument names. A day missing from both tables is a match.
    """
    tables = {"live": live, **copies}

    def get_metric(table_name: str, metric: str) -> Column:
        return F.max(F.when(F.col("place") == table_name, F.col(metric)))

    return (
        fingerprint_days(tables, day_column)
        .groupBy(column(day_column))
        .agg(
            *(
                F.coalesce(get_metric(name, "row_count"), F.lit(0)).alias(
                    f"{name}_rows"
                )
                for name in tables
            ),
            *(get_metric(name, "digest").alias(f"{name}_print") for name in tables),
            *(
                get_metric(name, "digest")
                .eqNullSafe(get_metric("live", "digest"))
                .alias(f"{name}_matches")
                for name in copies
            ),
        )
    )
