"""Maintenance jobs: full cleaning, repair with quarantine or reviews, repartitioning by event day, and merging."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymend.errors import CopyMismatchError
from daymend.functions.columns import column
from daymend.functions.counters import DEFAULT_LIMIT, fails_limit
from daymend.operators.cleaning import (
    audit_counts,
    counter_limit_condition,
    event_day,
    get_rejected_rows,
    get_approved_rows,
)
from daymend.operators.dedup import dedup_rows
from daymend.operators.joins import null_safe_join
from daymend.operators.partitions import Days, overwrite_partitions
from daymend.plans.repair import repair_partitions
from daymend.schemas import DAY, READING_KEY
from daymend.session import create_report_df
from daymend.sources.partitioned import (
    PartitionedTable,
    cluster_by_day,
    require_disjoint_locations,
    count_rows_per_day,
)
from daymend.sources.scratch import materialize

log = logging.getLogger(__name__)


def clean_history(
    readings: DataFrame, target: PartitionedTable, limit: int = DEFAULT_LIMIT
) -> None:
    """Write every partition of ``readings`` to ``target``, dropping over-limit rows and exact duplicates."""
    within_limit = counter_limit_condition(readings, limit=limit)
    passing_counts = {
        day: count
        for day, _, count in audit_counts(
            readings, within_limit, target.day_column
        ).collect()
    }
    cleaned_df = cluster_by_day(
        dedup_rows(readings.filter(within_limit)), target.day_column
    )
    overwrite_partitions(
        cleaned_df,
        target,
        passing_counts,
        filled=(day for day, count in passing_counts.items() if count),
    )


def quarantine_schema(readings_schema: StructType) -> StructType:
    """Return the quarantine table's schema: the readings schema plus a ``reason`` column."""
    return StructType(list(readings_schema)).add("reason", "string")


def repair_with_quarantine(
    source: PartitionedTable,
    staged: PartitionedTable,
    quarantine: PartitionedTable,
    days: Days,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Repair partitions into staging and write the removed rows, with a ``reason``, to ``quarantine``.

    Raises :class:`CopyMismatchError` unless the staged and quarantined row counts, as read back,
    add up to the source count for every partition. Returns the repair report.
    """
    require_disjoint_locations(source, staged, quarantine)
    report = repair_partitions(source, staged, days, limit=limit)
    counts = {day: (before, after) for day, before, after in report.collect()}
    affected_days = [day for day, (before, after) in counts.items() if after < before]
    stale_days = set(counts).intersection(quarantine.days())
    rejected_df = get_rejected_rows(source.read(affected_days), limit=limit)
    overwrite_partitions(
        rejected_df, quarantine, stale_days.union(affected_days), filled=affected_days
    )

    staged_counts = staged.row_counts(counts)
    quarantine_counts = quarantine.row_counts(counts)
    if mismatched_days := [
        d
        for d, (before, _) in counts.items()
        if staged_counts.get(d, 0) + quarantine_counts.get(d, 0) != before
    ]:
        raise CopyMismatchError(mismatched_days)
    return report


def repair_with_reviews(
    source: PartitionedTable,
    staged: PartitionedTable,
    reviews: DataFrame,
    days: Days,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Repair partitions into staging, keeping the over-limit rows that a reviewer approved as genuine.

    Only over-limit rows are joined with the reviews. A rerun starts from the source again, so it
    picks up new verdicts. The report has each partition's ``rows_before``, ``rows_passing`` (within
    the limit), ``rows_released`` (approved in review) and ``rows_staged`` (as read back).
    """
    repair_report = repair_partitions(source, staged, days, limit=limit)
    counts = {
        day: (before, passing) for day, before, passing in repair_report.collect()
    }
    over_limit_df = source.read(
        day for day, (before, passing) in counts.items() if passing < before
    ).filter(fails_limit(limit))
    approved_df = materialize(
        cluster_by_day(get_approved_rows(over_limit_df, reviews), source.day_column),
        "released",
    )
    if approved_counts := count_rows_per_day(approved_df, source.day_column):
        staged.append(approved_df)
    staged_counts = staged.row_counts(counts)
    return create_report_df(
        source.spark,
        (
            (day, *day_counts, approved_counts.get(day, 0), staged_counts.get(day, 0))
            for day, day_counts in counts.items()
        ),
        f"{DAY} string, rows_before long, rows_passing long, rows_released long, rows_staged long",
    )


def refile_readings(
    source: PartitionedTable | DataFrame,
    staged: PartitionedTable,
    first_day: str,
    last_day: str,
) -> DataFrame:
    """Stage deduplicated readings partitioned by UTC event day instead of load day.

    A reading whose timestamp is null or outside ``first_day`` to ``last_day`` stays in its current
    partition. A partition that loses all its rows is left empty. The report has each partition's
    ``rows_before``, ``moved_out`` and ``moved_in``, all counted before deduplication.

    Rows move between partitions, so publish all of them: swap with ``allow_empty``, and add the
    partitions missing from the live table with :func:`daymend.plans.publish.publish_new_days`.
    """
    if isinstance(source, PartitionedTable):
        require_disjoint_locations(source, staged)
        source = source.read()
    readings = staged.conform(source)
    day_column = staged.day_column
    target_day = F.coalesce(event_day(first_day, last_day), column(day_column))
    moves = (
        readings.groupBy(column(day_column), target_day.alias("home")).count().collect()
    )
    days = sorted({day for from_day, to_day, _ in moves for day in (from_day, to_day)})
    counts_before, moved_out, moved_in = (dict.fromkeys(days, 0) for _ in range(3))
    for from_day, to_day, count in moves:
        counts_before[from_day] += count
        if to_day != from_day:
            moved_out[from_day] += count
            moved_in[to_day] += count

    repartitioned_df = cluster_by_day(
        dedup_rows(readings.withColumn(day_column, target_day)), day_column
    )
    overwrite_partitions(
        repartitioned_df, staged, days, filled=(to_day for _, to_day, _ in moves)
    )
    staged.refresh()
    report = [(day, counts_before[day], moved_out[day], moved_in[day]) for day in days]
    for row in report:
        log.info("%s had %d rows; %d moved out, %d in", *row)
    return create_report_df(
        staged.spark,
        report,
        f"{DAY} string, rows_before long, moved_out long, moved_in long",
    )


def merge_redelivery(
    live: PartitionedTable, export: DataFrame, keys: Sequence[str] = READING_KEY
) -> DataFrame:
    """Append the distinct rows of a redelivered export whose key is missing from their live partition.

    Only the export's partitions are read, and only those that gain rows are written. The merge is
    idempotent. The report has ``rows_before``, ``rows_added`` and ``rows_after`` for every day in either input.
    """
    export = live.conform(export)
    join_keys = [live.day_column, *keys]
    export_counts = count_rows_per_day(export, live.day_column)
    existing_keys = live.read(export_counts).select(*join_keys).distinct()
    missing_df = dedup_rows(
        null_safe_join(export, existing_keys, join_keys, "left_anti")
    )
    new_rows_df = materialize(cluster_by_day(missing_df, live.day_column), "redelivery")

    counts_before = live.row_counts()
    counts_added = count_rows_per_day(new_rows_df, live.day_column)
    if counts_added:
        live.append(new_rows_df)
    counts_after = counts_before | live.row_counts(counts_added)
    return create_report_df(
        live.spark,
        (
            (
                day,
                *(
                    counts.get(day, 0)
                    for counts in (counts_before, counts_added, counts_after)
                ),
            )
            for day in sorted(counts_before | export_counts)
        ),
        f"{DAY} string, rows_before long, rows_added long, rows_after long",
    )
