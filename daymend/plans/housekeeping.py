"""Release backup partitions after verifying that no data would be lost.

A released partition is removed from the backup as by :meth:`PartitionedTable.drop`, and can be swapped again.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymend.errors import InvalidArgument
from daymend.functions.columns import column, to_comparable, sum_if
from daymend.functions.counters import DEFAULT_LIMIT
from daymend.functions.days import validate_days
from daymend.operators.cleaning import counter_limit_condition
from daymend.operators.fingerprints import compute_fingerprints, require_same_table_kind
from daymend.operators.partitions import (
    Days,
    BackupStage,
    backup_journal,
    drop_partitions,
    record_stage,
)
from daymend.schemas import COUNTERS, DAY
from daymend.session import create_report_df
from daymend.sources.partitioned import PartitionedTable, require_disjoint_locations
from daymend.sources.raw_folder import RawFolder

# Per-partition backup status values in the report.
RELEASED, KEPT = "released", "kept"


def release_backups(
    live: PartitionedTable,
    backup: PartitionedTable,
    days: Days | None = None,
    counters: Sequence[str] = COUNTERS,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Drop the backups of partitions from which only duplicates and over-limit rows were removed.

    Each given partition in the backup (default: all) is reconciled row by row in one shuffle.
    ``lost_rows`` counts distinct within-limit backup rows missing from the live table, and
    ``foreign_rows`` counts live rows in excess of their occurrences in the backup. A non-empty
    live partition with neither is ``released``: its backup is dropped and it can be swapped again.
    All others are ``kept``.
    """
    if isinstance(backup, RawFolder):
        raise InvalidArgument(
            "rows cannot be compared in a folder that was opened for its files"
        )
    days = _get_backed_up_days(live, backup, days)

    backup_df = live.conform(backup.read(days))
    row_struct = F.struct(
        *(
            to_comparable(column(field.name), field.dataType).alias(field.name)
            for field in live.schema
        )
    )
    within_limit = counter_limit_condition(backup_df, counters, limit)
    compare_cols = (
        column(live.day_column).alias("day"),
        row_struct.alias("row"),
        within_limit.alias("passes"),
    )
    combined_df = backup_df.select(*compare_cols, F.lit(True).alias("saved")).union(
        live.read(days).select(*compare_cols, F.lit(False))
    )
    occurrences_df = combined_df.groupBy("day", "row", "passes").agg(
        F.count_if("saved").alias("in_backup"),
        F.count_if(~F.col("saved")).alias("in_live"),
    )
    surplus = F.col("in_live") - F.col("in_backup")
    totals_df = occurrences_df.groupBy("day").agg(
        F.sum("in_backup"),
        F.sum("in_live"),
        F.count_if(F.col("passes") & (F.col("in_live") == 0)),
        sum_if(surplus > 0, surplus),
    )
    counts = dict.fromkeys(days, (0, 0, 0, 0)) | {
        day: totals for day, *totals in totals_df.collect()
    }

    released_days = [
        day
        for day, (_, live_rows, lost_rows, foreign_rows) in counts.items()
        if live_rows and not lost_rows + foreign_rows
    ]
    _drop_backups(backup, released_days)
    counts_after = backup.row_counts(days)
    return create_report_df(
        live.spark,
        (
            (
                day,
                RELEASED if day in released_days else KEPT,
                *counts[day],
                counts_after.get(day, 0),
            )
            for day in days
        ),
        f"{DAY} string, status string, backup_rows long, live_rows long, "
        "lost_rows long, foreign_rows long, backup_rows_after long",
    )


def release_restored_backups(
    live: PartitionedTable, backup: PartitionedTable, days: Days | None = None
) -> list[str]:
    """Drop the given backups (default: all) that are identical to their live partition, and return their days.

    This is the case after a restore or rollback. Raw folders are compared by file names and bytes.
    """
    days = _get_backed_up_days(live, backup, days)
    live_fingerprints, backup_fingerprints = compute_fingerprints(
        (live, days), (backup, days)
    )
    released_days = sorted(
        day
        for day, fingerprint in backup_fingerprints.items()
        if live_fingerprints.get(day) == fingerprint
    )
    _drop_backups(backup, released_days)
    return released_days


def _get_backed_up_days(
    live: PartitionedTable, backup: PartitionedTable, days: Days | None
) -> list[str]:
    require_disjoint_locations(live, backup)
    require_same_table_kind(live, backup)
    live.refresh()
    backup.refresh()
    days = sorted(
        set(backup.days()).intersection(
            backup.days() if days is None else validate_days(days)
        )
    )
    backup.require_whole(days)
    return days


def _drop_backups(backup: PartitionedTable, days: list[str]) -> None:
    if days:
        drop_partitions(backup, days)
        record_stage(backup_journal(backup), BackupStage.RELEASED, dict.fromkeys(days))
