"""Partition swap: back up live partitions and replace them with their staged versions.

A live partition is modified only after its backup has been read back, verified and recorded in the
journal. From then on the backup is the source of truth: a failed promotion is restored from it,
and a resumed swap never overwrites it with the live partition.

Each day is read four times: once for each of the two copies, which also computes its fingerprint,
and once to verify each copy. Raw folders are copied file by file; other tables are copied as rows.
"""

import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame

from daymend.errors import CopyMismatchError, InvalidArgument, IncompleteSwapError
from daymend.functions.days import validate_days
from daymend.operators.fingerprints import (
    Fingerprint,
    copy_and_verify,
    compute_fingerprints,
    require_same_table_kind,
)
from daymend.operators.partitions import (
    Days,
    BackupStage,
    backup_journal,
    copy_to_backup,
    get_latest_stages,
    record_stage,
    require_no_backup,
)
from daymend.plans.repair import DEFAULT_DAY
from daymend.schemas import DAY
from daymend.session import create_report_df
from daymend.sources.journal import JournalEntry
from daymend.sources.partitioned import PartitionedTable, require_disjoint_locations

log = logging.getLogger(__name__)

# Per-day status values in the swap report.
PROMOTED = "promoted"
KEPT_ORIGINAL = "kept_original"
REFUSED_EMPTY = "refused_empty"
MISSING_LIVE = "missing_live"
ROLLED_BACK = "rolled_back"

_SWAP_STAGES = (BackupStage.PLANNED, BackupStage.BACKED_UP, BackupStage.FINISHED)


def swap_partitions(
    live: PartitionedTable,
    staged: PartitionedTable,
    backup: PartitionedTable,
    days: Days = DEFAULT_DAY,
    allow_empty: bool = False,
    resume: bool = False,
    days_per_step: int | None = None,
) -> DataFrame:
    """Swap the given partitions and report ``status``, ``rows_before`` and ``rows_after`` for each.

    * ``promoted``: backed up and replaced with the staged rows, which remain in staging.
    * ``kept_original``: backed up but not replaced, because staging has no such partition.
    * ``refused_empty``: the staged partition is empty and ``allow_empty`` is false. Nothing is written.
    * ``missing_live``: the live partition has no rows. Nothing is written.
    * ``rolled_back``: promotion failed and the partition was restored. Other days are still processed.

    Raises :class:`BackupExistsError` before writing anything if any day already has a backup, since
    a second swap would destroy the originals. Raises :class:`IncompleteSwapError` if another swap has
    claimed a day but not yet backed it up, and :class:`SchemaMismatchError` if a file has a column
    that copying would drop. Set ``resume`` to complete an interrupted swap instead.
    ``days_per_step`` limits how many days are in flight, and so how much work an interruption loses.
    """
    days = validate_days(days)
    if days_per_step is not None and days_per_step < 1:
        raise InvalidArgument("a step must have at least one day")
    swap = _SwapRun(live, staged, backup)
    swap.plan(days, allow_empty, resume)
    pending_days = sorted(swap.pending)
    for batch in batched(pending_days, days_per_step or len(pending_days) or 1):
        swap.back_up(batch)
        swap.promote(batch)
    live.refresh()
    return create_report_df(
        live.spark,
        ((day, *swap.results[day]) for day in days),
        f"{DAY} string, status string, rows_before long, rows_after long",
    )


class _SwapRun:
    """State of a single swap run: pending days, backup fingerprints and per-day results."""

    def __init__(
        self, live: PartitionedTable, staged: PartitionedTable, backup: PartitionedTable
    ):
        require_disjoint_locations(live, staged, backup)
        require_same_table_kind(live, staged, backup)
        live.conform(staged.read([]))
        backup.conform(live.read([]))
        self.live = live
        self.staged = staged
        self.backup = backup
        self.journal = backup_journal(backup)
        self.originals: dict[str, Fingerprint] = {}
        self.pending: set[str] = set()
        self.staged_with_rows: set[str] = set()
        self.staged_empty: set[str] = set()
        self.backed_up: set[str] = set()
        self.results: dict[str, tuple[str, int, int]] = {}

    def plan(self, days: list[str], allow_empty: bool, resume: bool) -> None:
        """Check preconditions, then split the days into those with a final result and those to swap."""
        history = self.journal.entries()
        resumed_days = self._recall(history, days) if resume else set()
        require_no_backup(self.backup, set(days) - resumed_days)

        self.live.refresh()
        self.staged.refresh()
        unfinished_days = [day for day in days if day not in self.results]
        new_days = [day for day in unfinished_days if day not in self.backed_up]
        self.live.require_whole(new_days)
        self.staged.require_whole(unfinished_days)
        live_days = self.live.days_with_rows(new_days)
        staged_days = self.staged.days_with_rows(unfinished_days)
        empty_days = set(self.staged.days()) - staged_days
        refused_counts = (
            {}
            if allow_empty or not live_days & empty_days
            else self.live.row_counts(live_days & empty_days)
        )
        for day in new_days:
            if day not in live_days:
                self.results[day] = (MISSING_LIVE, 0, 0)
                if day in staged_days:
                    log.warning(
                        "%s is staged but not live, and is not published by a swap", day
                    )
            elif day in refused_counts:
                self.results[day] = (
                    REFUSED_EMPTY,
                    refused_counts[day],
                    refused_counts[day],
                )
        self.pending = set(unfinished_days) - set(self.results)
        self.staged_with_rows, self.staged_empty = staged_days, (
            empty_days if allow_empty else set()
        )
        self._claim([day for day in new_days if day in self.pending], len(history))

    def back_up(self, days: Sequence[str]) -> None:
        """Back up, verify and journal the days that have no verified backup yet."""
        fingerprints = copy_to_backup(
            self.live, self.backup, [day for day in days if day not in self.backed_up]
        )
        record_stage(self.journal, BackupStage.BACKED_UP, fingerprints)
        self.originals |= fingerprints

    def promote(self, days: Sequence[str]) -> None:
        """Replace backed-up partitions with their staged versions, rolling back any that fail."""
        days_to_promote = [
            day for day in days if day in self.staged_with_rows | self.staged_empty
        ]
        promoted_counts = self._try_to_replace(days_to_promote)
        failed_days = [day for day in days_to_promote if day not in promoted_counts]
        # A resumed day whose staged partition is gone may be partially overwritten, so restore it too.
        unstaged_days = [
            day for day in days if day in self.backed_up and day not in days_to_promote
        ]
        copy_and_verify(
            self.backup,
            self.live,
            {day: self.originals[day] for day in failed_days + unstaged_days},
        )

        results = {}
        for day in days:
            rows_before = self.originals[day].rows
            if day in failed_days:
                results[day] = (ROLLED_BACK, rows_before, rows_before)
                log.error(
                    "%s could not be promoted and was restored from its backup", day
                )
            elif day in days_to_promote:
                results[day] = (PROMOTED, rows_before, promoted_counts[day])
            else:
                results[day] = (KEPT_ORIGINAL, rows_before, rows_before)
        record_stage(self.journal, BackupStage.FINISHED, results)
        self.results |= results

    def _claim(self, days: list[str], journal_offset: int) -> None:
        """Claim the days in the journal, raising if a concurrent run has recorded any since ``journal_offset``."""
        entries = self.journal.entries()
        if conflicts := get_latest_stages(entries[journal_offset:], days):
            raise IncompleteSwapError(conflicts)
        record_stage(
            self.journal,
            BackupStage.PLANNED,
            dict.fromkeys(days),
            position=len(entries),
        )

    def _recall(self, history: list[JournalEntry], days: list[str]) -> set[str]:
        """Recover state from the journal and return the days whose backups belong to earlier swap runs."""
        self.backup.refresh()
        latest_stages = get_latest_stages(history, days)
        for day, (stage, payload) in latest_stages.items():
            if stage == BackupStage.FINISHED:
                self.results[day] = tuple(payload)
            elif stage == BackupStage.BACKED_UP:
                self.originals[day] = Fingerprint(*payload)
                self.backed_up.add(day)
        (backup_fingerprints,) = compute_fingerprints((self.backup, self.backed_up))
        if corrupted_days := [
            day
            for day in self.backed_up
            if backup_fingerprints.get(day) != self.originals[day]
        ]:
            raise CopyMismatchError(corrupted_days)
        return {
            day for day, (stage, _) in latest_stages.items() if stage in _SWAP_STAGES
        }

    def _try_to_replace(self, days: Sequence[str]) -> dict[str, int]:
        """Promote days as a batch, splitting and retrying on failure. Return row counts for those that succeed."""
        empty_counts = dict.fromkeys(self.staged_empty.intersection(days), 0)
        try:
            fingerprints = copy_and_verify(
                self.staged,
                self.live,
                {day: None for day in days if day not in empty_counts},
            )
            for day in empty_counts:
                self.live.clear(day)
            return empty_counts | {
                day: fingerprint.rows for day, fingerprint in fingerprints.items()
            }
        except Exception as error:
            log.warning("promoting %s failed: %s", ", ".join(days), error)
        if len(days) == 1:
            return {}
        promoted_counts = self._replaced_anyway(days)
        failed_days = [day for day in days if day not in promoted_counts]
        return (
            promoted_counts
            | self._try_to_replace(failed_days[::2])
            | self._try_to_replace(failed_days[1::2])
        )

    def _replaced_anyway(self, days: Sequence[str]) -> dict[str, int]:
        try:
            self.live.refresh()
            expected, actual = compute_fingerprints(
                (self.staged, days), (self.live, days)
            )
        except Exception as error:
            log.warning("the days cannot be read back: %s", error)
            return {}
        return {
            day: fingerprint.rows
            for day, fingerprint in expected.items()
            if actual.get(day) == fingerprint
        }
