"""Deduplicate day partitions by writing a duplicate-free Parquet clone of each."""

import logging
from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame

from daymend.functions.days import validate_days
from daymend.operators.cleaning import probe_rows
from daymend.operators.dedup import dedup_by_key, dedup_rows
from daymend.operators.partitions import Days, overwrite_partitions
from daymend.schemas import DAY
from daymend.session import create_report_df
from daymend.sources.partitioned import (
    PartitionedTable,
    cluster_by_day,
    require_disjoint_locations,
)

log = logging.getLogger(__name__)

# Partitions with at least this many rows are shuffled separately.
LARGE_DAY_ROWS = 10_000_000

_LARGE_DAYS_PER_STEP = 8


def dedup_partitions(
    source: PartitionedTable,
    clones: PartitionedTable,
    days: Days,
    keys: Sequence[str] | None = None,
    order_by: Sequence[Column | str] = (),
    probe: Column | None = None,
    large_day_rows: int = LARGE_DAY_ROWS,
) -> DataFrame:
    """Overwrite the given partitions of ``clones`` with the deduplicated source rows.

    Without ``keys``, rows are duplicates if they match in every column. With ``keys``, they are
    duplicates if they match on the keys and the day, and ``order_by`` picks the row to keep. A
    day with no rows becomes an empty partition. The first 50 readings matching ``probe`` are
    logged from both the source and the clones for a manual spot check. The report has each
    partition's ``path``, ``rows_before`` and ``rows_after``.

    Each large partition is shuffled once, separately, and the tasks that deduplicate it also
    write its files. Large partitions are committed in batches of eight, which bounds shuffle
    storage and the work lost on failure. Small partitions share one shuffle and are then
    clustered by day to avoid writing many small files.
    """
    days = validate_days(days)
    require_disjoint_locations(source, clones)

    def read_deduplicated(selected_days: list[str]) -> DataFrame:
        df = clones.conform(source.read(selected_days))
        if keys is None:
            return dedup_rows(df)
        return dedup_by_key(
            df, list(dict.fromkeys([source.day_column, *keys])), order_by
        )

    counts_before = source.row_counts(days)
    large_days = sorted(
        day for day, row_count in counts_before.items() if row_count >= large_day_rows
    )
    small_days = [day for day in days if day not in large_days]

    _log_probe("before", source, days, probe)
    small_days_df = cluster_by_day(read_deduplicated(small_days), source.day_column)
    overwrite_partitions(
        small_days_df,
        clones,
        small_days,
        filled=set(counts_before).intersection(small_days),
    )
    for day_batch in batched(large_days, _LARGE_DAYS_PER_STEP):
        overwrite_partitions(
            reduce(DataFrame.union, (read_deduplicated([day]) for day in day_batch)),
            clones,
            day_batch,
            filled=day_batch,
        )
    clones.refresh()
    _log_probe("after", clones, days, probe)
    counts_after = clones.row_counts(days)

    report = [
        (day, clones.day_path(day), counts_before.get(day, 0), counts_after.get(day, 0))
        for day in days
    ]
    for row in report:
        log.info("%s written to %s: %d rows before, %d after", *row)
    return create_report_df(
        source.spark,
        report,
        f"{DAY} string, path string, rows_before long, rows_after long",
    )


def probe_readings(readings: DataFrame, condition: Column) -> DataFrame:
    """Return the first 50 readings matching ``condition``, ordered by accounting session."""
    return probe_rows(readings, condition, ["acct_session_id"])


def _log_probe(
    stage: str, table: PartitionedTable, days: list[str], condition: Column | None
) -> None:
    if condition is not None:
        sample_df = probe_readings(table.read(days), condition)
        lines = (
            " | ".join(map(str, row))
            for row in [sample_df.columns, *sample_df.collect()]
        )
        log.info("probed readings %s duplicate removal:\n%s", stage, "\n".join(lines))
