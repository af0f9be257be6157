"""Publish staged partitions of a catalog table atomically, so readers never see a missing or partial day.

A swap overwrites a partition in place. Here the staged rows are copied to a new directory and
verified there, and then the partition location is updated in the catalog. That changes a single
catalog entry, so a query sees either the old or the new partition, and running queries are unaffected.
The old files are never modified: they serve as the backup, and a rollback only restores their location.

Readers must go through the catalog. Those that list the table directory will still see the old files.
"""

import hashlib
import logging
import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymend.errors import ConcurrentWriteError, CopyMismatchError
from daymend.functions.columns import column, sum_if
from daymend.functions.days import validate_days
from daymend.operators.partitions import (
    Days,
    BackupStage,
    backup_journal,
    get_latest_stages,
    record_stage,
    write_diff_report,
    require_no_backup,
)
from daymend.plans.swap import KEPT_ORIGINAL, MISSING_LIVE
from daymend.schemas import DAY
from daymend.session import create_report_df
from daymend.sources.partitioned import (
    RELEASES_DIR,
    CatalogTable,
    ParquetFolder,
    PartitionedTable,
    require_disjoint_locations,
)
from daymend.sources.storage import Folder

log = logging.getLogger(__name__)

PUBLISHED = "published"
REFUSED_COPY = "refused_copy"


class Publication:
    """A two-phase publish of the given days: :meth:`prepare` writes copies and :meth:`publish` switches to them.

    The copies are stored under ``_releases`` in the live table directory. No rows are written to
    ``backup``; its journal only records each day's old location. This stops swaps and publications
    that share it from processing the same day: :class:`BackupExistsError` is raised immediately if
    any of the days already has a backup.

    The live table must be plain Parquet. It can also be passed as ``staged`` to rewrite the same rows to new files.
    """

    def __init__(
        self,
        live: CatalogTable,
        staged: PartitionedTable,
        backup: PartitionedTable,
        days: Days,
    ):
        self.live = live
        self.staged = staged
        self.backup = backup
        self.days = validate_days(days)
        require_disjoint_locations(*dict.fromkeys([live, staged]), backup)
        live.require_plain_parquet()
        live.conform(staged.read([]))
        require_no_backup(backup, self.days)
        release_path = live.folder.path(f"{RELEASES_DIR}/{uuid.uuid4().hex}")
        self.copies = ParquetFolder(
            live.spark, release_path, live.schema, live.day_column
        )
        self._occupied: set[str] = set()
        self._prepared: set[str] = set()

    def prepare(self) -> None:
        """Copy the staged partitions that are non-empty in both staging and live. Readers are unaffected."""
        self.live.refresh()
        self.staged.refresh()
        self._occupied = self.live.days_with_rows(self.days)
        self._prepared = self.staged.days_with_rows(self._occupied)
        self.staged.require_whole(self._prepared)
        if self._prepared:
            self._copy(self._prepared)

    def publish(self) -> DataFrame:
        """Verify the copies against staging, switch to those that match, and return a per-day report.

        ``status`` is ``published``, ``refused_copy``, ``kept_original`` (nothing is staged) or
        ``missing_live``. A refused copy has a non-zero ``rows_missing`` or ``rows_surplus``, and exactly
        those rows are written to the Parquet directory given in ``differences``. Staged data is retained.
        """
        mismatches, diff_path = self._verify()
        self._switch(sorted(self._prepared - set(mismatches)))

        def get_report_fields(day: str) -> tuple:
            if day in mismatches:
                return REFUSED_COPY, *mismatches[day], diff_path
            skipped_status = KEPT_ORIGINAL if day in self._occupied else MISSING_LIVE
            return PUBLISHED if day in self._prepared else skipped_status, 0, 0, None

        schema = f"{DAY} string, status string, rows_missing long, rows_surplus long, differences string"
        return create_report_df(
            self.live.spark,
            ((day, *get_report_fields(day)) for day in self.days),
            schema,
        )

    def _copy(self, days: Collection[str]) -> None:
        self.copies.replace(self.staged.read(days))

    def _verify(self) -> tuple[dict[str, list[int]], str]:
        diff_df, diff_path = write_diff_report(
            self.staged, self.copies, self._prepared, self.backup.folder
        )
        delta = F.col("source_copies") - F.col("copy_copies")
        totals_df = diff_df.groupBy(column(self.live.day_column)).agg(
            sum_if(delta > 0, delta), sum_if(delta < 0, -delta)
        )
        if mismatches := {day: counts for day, *counts in totals_df.collect()}:
            log.error(
                "the copies of %s differ from staging by the rows in %s",
                ", ".join(sorted(mismatches)),
                diff_path,
            )
        return mismatches, diff_path

    def _switch(self, days: list[str]) -> None:
        journal = backup_journal(self.backup)
        position = len(journal.entries())
        require_no_backup(self.backup, days)
        moves = {}
        for day in days:
            old_location = self.live.location_of(day)
            moves[day] = {
                "old": old_location,
                "old_files": _listing_digest(self.live, old_location),
                "new": self.copies.day_path(day),
            }
        # Write the journal entry first, so an interrupted run can be completed or rolled back.
        record_stage(journal, BackupStage.RELOCATED, moves, position)
        for day, move in moves.items():
            self.live.relocate(day, move["new"])


def publish_partitions(
    live: CatalogTable, staged: PartitionedTable, backup: PartitionedTable, days: Days
) -> DataFrame:
    """Run both phases of a :class:`Publication` and return its report."""
    publication = Publication(live, staged, backup, days)
    publication.prepare()
    return publication.publish()


def finish_publication(
    live: CatalogTable, backup: PartitionedTable, days: Days
) -> list[str]:
    """Apply the moves that an interrupted publication recorded for the given days, and return the affected days."""
    moves = _get_recorded_moves(live, backup, days)
    for day, move in moves.items():
        live.relocate(day, move["new"])
    return sorted(moves)


def roll_back_publication(
    live: CatalogTable, backup: PartitionedTable, days: Days
) -> list[str]:
    """Restore the old partition location of each given day that was published, and return those days.

    No rows are read or written, and the days can be published or swapped again afterwards. If any
    day's old files have changed, :class:`CopyMismatchError` is raised before anything is modified.
    """
    moves = _get_recorded_moves(live, backup, days)
    if changed_days := [
        day
        for day, move in moves.items()
        if _listing_digest(live, move["old"]) != move["old_files"]
    ]:
        raise CopyMismatchError(changed_days)
    for day, move in moves.items():
        live.relocate(day, move["old"])
    _mark_released(backup, moves)
    return sorted(moves)


def accept_publication(
    live: CatalogTable, backup: PartitionedTable, days: Days
) -> list[str]:
    """Finalize each given day that was published, disabling rollback. Return the old, now unused, directories."""
    moves = _get_recorded_moves(live, backup, finish_publication(live, backup, days))
    _mark_released(backup, moves)
    return sorted(move["old"] for move in moves.values())


def _get_recorded_moves(
    live: CatalogTable, backup: PartitionedTable, days: Days
) -> dict[str, dict[str, str]]:
    latest_stages = get_latest_stages(
        backup_journal(backup).entries(), validate_days(days)
    )
    moves = {
        day: move
        for day, (stage, move) in latest_stages.items()
        if stage == BackupStage.RELOCATED
    }
    if conflicting_days := sorted(
        day
        for day, move in moves.items()
        if live.location_of(day) not in (move["old"], move["new"])
    ):
        raise ConcurrentWriteError(
            f"someone else has moved {', '.join(conflicting_days)} since the publication"
        )
    return moves


def _mark_released(backup: PartitionedTable, days: Iterable[str]) -> None:
    record_stage(backup_journal(backup), BackupStage.RELEASED, dict.fromkeys(days))


def _listing_digest(live: CatalogTable, location: str) -> str:
    """Return a hash of the names, sizes and modification times of a directory's data files."""
    folder = Folder(live.spark, location)
    return hashlib.sha256(
        repr(folder.exists() and list(map(tuple, folder.data_files()))).encode()
    ).hexdigest()
