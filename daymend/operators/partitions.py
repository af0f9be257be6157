"""Write, copy and drop daily partitions of partitioned tables.

Rows are moved in a single Spark job regardless of the number of days. Only lists of days and
per-day counts are collected to the driver.
"""

import logging
import uuid
from collections.abc import Container, Iterable, Mapping
from enum import StrEnum
from itertools import batched
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.errors import BackupExistsError, CopyMismatchError, IncompleteSwapError
from daymend.functions.columns import column
from daymend.functions.days import validate_days
from daymend.operators.cleaning import audit_counts, scan_partitions
from daymend.operators.fingerprints import (
    Fingerprint,
    copy_and_verify,
    compute_fingerprints,
)
from daymend.operators.hash_tree import locate_differences
from daymend.operators.observed import ObservedSums
from daymend.schemas import DAY
from daymend.sources.journal import JournalEntry, Journal
from daymend.sources.partitioned import (
    ParquetFolder,
    PartitionedTable,
    require_disjoint_locations,
)
from daymend.sources.raw_folder import RawFolder
from daymend.sources.storage import Folder

log = logging.getLogger(__name__)

Days = Iterable[str] | str

# Each observed day adds two predicates per row. Above this limit, a separate scan of their columns is cheaper.
MAX_OBSERVED_DAYS = 8


class BackupStage(StrEnum):
    """The stage of a partition, as recorded in the backup journal."""

    # Plain backup: started, then verified against the recorded fingerprint.
    COPYING = "copying"
    COPIED = "copied"
    # Swap: the same two stages, followed by its result.
    PLANNED = "planned"
    BACKED_UP = "backed_up"
    FINISHED = "finished"
    # Publish: the partition now points to new files, and the old files serve as its backup.
    RELOCATED = "relocated"
    # The backup was confirmed to be unnecessary and was released.
    RELEASED = "released"


def overwrite_partitions(
    rows: DataFrame,
    table: PartitionedTable,
    days: Days,
    filled: Iterable[str] | None = None,
) -> None:
    """Overwrite the given partitions with their rows from ``rows``, leaving other partitions unchanged.

    Columns are matched by name. Unlike with Spark's own overwrite, a listed day with no input rows
    ends up as an empty partition. If the non-empty days are already known, pass them as ``filled``
    to avoid a scan.
    """
    days = validate_days(days)
    rows = scan_partitions(table.conform(rows), days, table.day_column)
    if filled is None:
        filled = (
            day for (day,) in rows.select(column(table.day_column)).distinct().collect()
        )
    filled = set(filled)
    if filled:
        table.replace(rows)
    for day in days:
        if day not in filled:
            table.clear(day)


def overwrite_with_audit(
    rows: DataFrame, condition: Column, table: PartitionedTable, days: Days
) -> dict[str, tuple[int, int]]:
    """Overwrite partitions with the rows matching ``condition`` and return per-day row counts before and after.

    Writes behave as in :func:`overwrite_partitions`. For up to :data:`MAX_OBSERVED_DAYS` days, the
    counts are collected during the write, so the data is scanned only once.
    """
    days = validate_days(days)
    rows = scan_partitions(table.conform(rows), days, table.day_column)
    if not 0 < len(days) <= MAX_OBSERVED_DAYS:
        day_counts = {
            day: (before, after)
            for day, before, after in audit_counts(
                rows, condition, table.day_column
            ).collect()
        }
        overwrite_partitions(
            rows.filter(condition),
            table,
            days,
            filled=(day for day in day_counts if day_counts[day][1]),
        )
        return {day: day_counts.get(day, (0, 0)) for day in days}

    predicates = (
        (column(table.day_column) == day) & row_filter
        for day in days
        for row_filter in (F.lit(True), condition)
    )
    observed = ObservedSums(rows, [predicate.cast("long") for predicate in predicates])
    table.replace(observed.rows.filter(condition))
    counts = dict(zip(days, batched(observed.result(), 2)))
    for day, (_, after) in counts.items():
        if not after:
            table.clear(day)
    return counts


def write_partition_clones(
    rows: DataFrame, location: str, days: Days, day_column: str = DAY
) -> ParquetFolder:
    """Write each given day to its own Parquet subdirectory, overwriting only those subdirectories."""
    clones = ParquetFolder(rows.sparkSession, location, rows.schema, day_column)
    overwrite_partitions(rows, clones, days)
    return clones


def recover_partitions(table: PartitionedTable) -> list[str]:
    """Register partition directories that are missing from the catalog and return their days."""
    registered_days = set(table.days())
    table.refresh()
    return [day for day in table.days() if day not in registered_days]


def drop_partitions(table: PartitionedTable, days: Days) -> list[str]:
    """Permanently drop the given partitions and return the days that existed."""
    days = validate_days(days)
    table.refresh()
    existing_days = sorted(set(days).intersection(table.days()))
    table.drop(existing_days)
    return existing_days


def copy_to_backup(
    live: PartitionedTable, backup: PartitionedTable, days: Iterable[str]
) -> dict[str, Fingerprint]:
    """Run :func:`copy_and_verify`, attaching the mismatched days' ``differences`` to any :class:`CopyMismatchError`."""
    try:
        return copy_and_verify(live, backup, dict.fromkeys(days))
    except CopyMismatchError as error:
        if not isinstance(backup, RawFolder):
            _, error.differences = write_diff_report(
                live, backup, error.days, backup.folder
            )
            log.error(
                "the rows in which the backup differs are in %s", error.differences
            )
        raise


def write_diff_report(
    source: PartitionedTable, copy: PartitionedTable, days: Days, folder: Folder
) -> tuple[DataFrame, str]:
    """Write the given days' differing rows under ``_differences`` in ``folder`` and return them with their path."""
    days = validate_days(days)
    location = folder.path(f"_differences/{uuid.uuid4().hex}")
    diff_df = locate_differences(source.read(days), copy.read(days), source.day_column)
    diff_df.write.parquet(location)
    return source.spark.read.schema(diff_df.schema).parquet(location), location


def require_no_backup(backup: PartitionedTable, days: Iterable[str]) -> None:
    """Raise if any of the days has a backup, including an empty, unregistered or pending one.

    A partition directory appears only once its copy completes, so pending backups are detected from the journal.
    """
    days = set(days)
    backup.refresh()
    if backed_up_days := days.intersection(backup.days()):
        raise BackupExistsError(backed_up_days)
    stages = get_latest_stages(backup_journal(backup).entries(), days)
    if relocated_days := [
        day for day, (stage, _) in stages.items() if stage == BackupStage.RELOCATED
    ]:
        raise BackupExistsError(relocated_days)
    if planned_days := [
        day for day, (stage, _) in stages.items() if stage == BackupStage.PLANNED
    ]:
        raise IncompleteSwapError(planned_days)


def backup_journal(backup: PartitionedTable) -> Journal:
    """Return the journal of fingerprints and swaps stored alongside the backup partitions."""
    return Journal(backup.spark, backup.folder.path("_journal"))


def record_stage(
    journal: Journal,
    stage: BackupStage,
    days: Mapping[str, object],
    position: int | None = None,
) -> None:
    """Record in the backup journal that the given days reached ``stage``, with each day's metadata."""
    if days:
        journal.append({"stage": stage, "days": days}, position)


def get_latest_stages(
    entries: Iterable[JournalEntry], days: Container[str]
) -> dict[str, tuple[BackupStage, Any]]:
    """Return the latest stage and metadata for each of ``days`` that appears in the journal entries."""
    return {
        day: (BackupStage(entry["stage"]), metadata)
        for entry in entries
        for day, metadata in entry["days"].items()
        if day in days
    }


def backup_partitions(
    live: PartitionedTable, backup: PartitionedTable, days: Days
) -> dict[str, Fingerprint]:
    """Copy the given live partitions to the backup, verify them and record their fingerprints.

    Nothing is written if any of the days already has a backup, or has files with a column that the table
    does not read. Empty partitions are skipped. Verification failures are reported as in :func:`copy_to_backup`.
    """
    days = validate_days(days)
    require_disjoint_locations(live, backup)
    require_no_backup(backup, days)
    live.require_whole(days)
    journal = backup_journal(backup)
    non_empty_days = sorted(live.days_with_rows(days))
    record_stage(journal, BackupStage.COPYING, dict.fromkeys(non_empty_days))
    fingerprints = copy_to_backup(live, backup, non_empty_days)
    record_stage(journal, BackupStage.COPIED, fingerprints)
    return fingerprints


def promote_partitions(
    staged: PartitionedTable, live: PartitionedTable, days: Days
) -> list[str]:
    """Overwrite the given live partitions with their staged rows and return the promoted days.

    The staged partitions are retained. Days with no staged rows are left unchanged.
    """
    return _publish_partitions(staged, live, validate_days(days), recorded={})


def restore_partitions(
    backup: PartitionedTable, live: PartitionedTable, days: Days
) -> list[str]:
    """Restore the given partitions from the backup and return the restored days.

    The backup is retained. Days with no backup are left unchanged, never truncated. If the journal shows
    that a day's backup was never verified or has since changed, :class:`CopyMismatchError` is raised
    before anything is written. Backups created externally have no journal entry and are trusted.
    """
    days = validate_days(days)
    backup_entries = (
        entry
        for entry in backup_journal(backup).entries()
        if entry["stage"] != BackupStage.FINISHED
    )
    recorded = {
        day: metadata and Fingerprint(*metadata)
        for day, (stage, metadata) in get_latest_stages(backup_entries, days).items()
        if stage not in (BackupStage.RELEASED, BackupStage.RELOCATED)
    }
    return _publish_partitions(backup, live, days, recorded)


def _publish_partitions(
    source: PartitionedTable,
    live: PartitionedTable,
    days: list[str],
    recorded: Mapping[str, Fingerprint | None],
) -> list[str]:
    source.refresh()
    source.require_whole(days)
    # Only days with a journal record are read up front; the rest are fingerprinted during the copy.
    (fingerprints,) = compute_fingerprints((source, recorded))
    if mismatched_days := [
        day for day, actual in fingerprints.items() if recorded[day] != actual
    ]:
        raise CopyMismatchError(mismatched_days)
    copied = copy_and_verify(
        source,
        live,
        dict.fromkeys(source.days_with_rows(set(days) - set(recorded))) | fingerprints,
    )
    live.refresh()
    if missing_days := [day for day in days if day not in copied]:
        log.warning(
            "%s has no rows for %s", source.folder.location, ", ".join(missing_days)
        )
    return sorted(copied)
