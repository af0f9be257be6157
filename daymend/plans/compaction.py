"""Compact and sort a table's day partitions without changing their rows.

Each partition is written once, to a draft directory inside the table, and read back for verification.
Only verified files replace the partition, by a rename, so a rewrite that fails or is interrupted at any
point preserves the original rows. No staging folder is used. The old files are retired, not deleted.

A partition can be briefly invisible to readers between the renames. :func:`republish_partitions` avoids
this for catalog tables by publishing the verified files at the location where they were written.
"""

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.errors import InvalidArgument
from daymend.functions.columns import column
from daymend.functions.days import validate_days
from daymend.functions.hashing import row_hash
from daymend.operators.fingerprints import compute_fingerprints
from daymend.operators.partitions import Days
from daymend.plans.relocation import Publication
from daymend.schemas import DAY
from daymend.session import create_report_df
from daymend.sources.partitioned import CatalogTable, ParquetFolder, PartitionedTable
from daymend.sources.storage import DataFile, Folder

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 10**6

# Per-partition status values in the report.
COMPACTED = "compacted"
ALREADY_COMPACT = "already_compact"
SORTED = "sorted"
FAILED = "failed"


@dataclass(frozen=True)
class ProbeLayout:
    """Parquet layout that lets point lookups by timestamp or session skip nearly all row groups.

    Rows are sorted by ``sort_by`` across all files of a partition, so Parquet's min/max statistics
    can prune row groups on those columns. The statistics are not selective for the ``filter_on``
    columns, which get a Bloom filter per row group instead. Spark's reader applies both
    automatically to equality and IN predicates, so queries need no changes.
    """

    sort_by: Sequence[str] = ("timestamp_s",)
    filter_on: Sequence[str] = ("acct_session_id",)
    row_group_rows: int = 100_000

    def writer_options(self) -> dict[str, object]:
        """Return the Parquet writer options for this layout."""
        options = {"parquet.block.row.count.limit": self.row_group_rows}
        for name in self.filter_on:
            options[f"parquet.bloom.filter.enabled#{name}"] = True
            options[f"parquet.bloom.filter.expected.ndv#{name}"] = self.row_group_rows
        return options


def compact_partitions(
    table: PartitionedTable,
    days: Days | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
    layout: ProbeLayout | None = None,
) -> DataFrame:
    """Compact the given partitions (default: all) that have more files than their size requires.

    All columns from all files are preserved. If a partition fails to rewrite, it keeps its files and the
    others continue. The report has each partition's ``status`` and its file and row counts before and after;
    row counts are null for failed partitions. Pass ``layout`` for a sorted table, or rewritten partitions lose it.
    """
    with _open_table_folder(table) as folder:
        files_before, target_counts = _get_file_counts(folder, days, file_bytes)
        to_compact = {
            day: count
            for day, count in target_counts.items()
            if files_before[day] > count
        }
        skipped_days = set(files_before) - set(to_compact)
        results = {
            day: (COMPACTED, rows)
            for day, rows in _rewrite_partitions(folder, to_compact, layout).items()
        }
        skipped_counts = dict.fromkeys(skipped_days, 0) | folder.row_counts(
            skipped_days
        )
        return _build_report(
            folder,
            files_before,
            results
            | {day: (ALREADY_COMPACT, rows) for day, rows in skipped_counts.items()},
        )


def sort_partitions(
    table: PartitionedTable,
    days: Days | None = None,
    layout: ProbeLayout = ProbeLayout(),
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Rewrite the given partitions (default: all) in ``layout``. Reports like :func:`compact_partitions`."""
    with _open_table_folder(table) as folder:
        files_before, target_counts = _get_file_counts(folder, days, file_bytes)
        return _build_report(
            folder,
            files_before,
            {
                day: (SORTED, rows)
                for day, rows in _rewrite_partitions(
                    folder, target_counts, layout
                ).items()
            },
        )


def republish_partitions(
    live: CatalogTable,
    backup: PartitionedTable,
    days: Days,
    layout: ProbeLayout | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the given partitions with no downtime for readers, sorting them if ``layout`` is given.

    This is a :class:`Publication` of the table's own rows. It has the same report and validation, is completed,
    rolled back or accepted in the same way, and finds partitions that an earlier publication relocated.
    """
    _require_layout_columns(live, layout)
    publication = _CompactionPublication(live, backup, days, layout, file_bytes)
    publication.prepare()
    return publication.publish()


class _CompactionPublication(Publication):
    def __init__(
        self,
        live: CatalogTable,
        backup: PartitionedTable,
        days: Days,
        layout: ProbeLayout | None,
        file_bytes: int,
    ):
        super().__init__(live, live, backup, days)
        self._layout = layout
        self._file_bytes = file_bytes

    def _copy(self, days: Collection[str]) -> None:
        folders = {
            day: Folder(self.live.spark, self.live.location_of(day))
            for day in sorted(days)
        }
        file_counts = {
            day: _target_file_count(folder.data_files(), self._file_bytes)
            for day, folder in folders.items()
        }
        self.copies.with_writer_options(_writer_options(self._layout)).append(
            _repartition_for_files(self.live, file_counts, self._layout)
        )


@contextmanager
def _open_table_folder(table: PartitionedTable) -> Iterator[ParquetFolder]:
    """Yield the table's folder after recovering any interrupted swap. Refresh the table on exit to expose new files."""
    folder = table.as_folder()
    try:
        folder.refresh()
        yield folder
    finally:
        table.refresh()


def _get_file_counts(
    table: ParquetFolder, days: Days | None, file_bytes: int
) -> tuple[dict[str, int], dict[str, int]]:
    """Return the current and target file counts of each given partition."""
    days = sorted(
        set(table.days()).intersection(
            table.days() if days is None else validate_days(days)
        )
    )
    table.require_whole(days)
    files = {day: table.data_files(day) for day in days}
    return {day: len(files[day]) for day in days}, {
        day: _target_file_count(files[day], file_bytes) for day in days
    }


def _target_file_count(files: Sequence[DataFile], file_bytes: int) -> int:
    return max(1, -(-sum(file.size for file in files) // file_bytes))


def _writer_options(layout: ProbeLayout | None) -> dict[str, object]:
    return {"maxRecordsPerFile": 0} | (layout.writer_options() if layout else {})


def _require_layout_columns(
    table: PartitionedTable, layout: ProbeLayout | None
) -> None:
    if layout and (
        missing_columns := {*layout.sort_by, *layout.filter_on}
        - set(table.schema.names)
    ):
        raise InvalidArgument(
            f"{table.folder.location} has no column {', '.join(sorted(missing_columns))}"
        )


def _rewrite_partitions(
    table: ParquetFolder, file_counts: Mapping[str, int], layout: ProbeLayout | None
) -> dict[str, int]:
    """Rewrite partitions together, bisecting and retrying on error. Return the row count of each verified partition."""
    _require_layout_columns(table, layout)
    if not file_counts:
        return {}
    with table.draft(_writer_options(layout)) as draft:
        try:
            draft.append(_repartition_for_files(table, file_counts, layout))
            source_fingerprints, draft_fingerprints = compute_fingerprints(
                (table, file_counts), (draft, file_counts)
            )
        except Exception as error:
            log.warning("rewriting %s failed: %s", ", ".join(file_counts), error)
        else:
            verified_days = [
                day
                for day in file_counts
                if draft_fingerprints.get(day) == source_fingerprints.get(day)
            ]
            table.adopt(draft, set(verified_days).intersection(draft_fingerprints))
            return {
                day: draft_fingerprints[day].rows if day in draft_fingerprints else 0
                for day in verified_days
            }
    halves = (
        [dict(list(file_counts.items())[start::2]) for start in (0, 1)]
        if len(file_counts) > 1
        else []
    )
    return {
        day: rows
        for half in halves
        for day, rows in _rewrite_partitions(table, half, layout).items()
    }


def _repartition_for_files(
    table: PartitionedTable, file_counts: Mapping[str, int], layout: ProbeLayout | None
) -> DataFrame:
    """Repartition into one task per output file. The range key ends with a row hash to split skewed timestamps."""
    df = table.read(file_counts)
    day_col = column(table.day_column)

    def lookup_by_day(values: Sequence[int]) -> Column:
        return F.map_from_arrays(F.lit(list(file_counts)), F.lit(list(values)))[day_col]

    *offsets, num_partitions = accumulate(file_counts.values(), initial=0)
    num_files = lookup_by_day(list(file_counts.values()))
    hash_col = row_hash(df.schema)
    if layout is None:
        return df.repartitionById(
            num_partitions,
            (lookup_by_day(offsets) + F.pmod(hash_col, num_files)).cast("int"),
        )
    range_keys = (
        F.when(num_files > 1, key) for key in (*map(column, layout.sort_by), hash_col)
    )
    sort_keys = map(column, (*layout.sort_by, *layout.filter_on))
    return df.repartitionByRange(
        num_partitions, day_col, *range_keys
    ).sortWithinPartitions(day_col, *sort_keys)


def _build_report(
    table: ParquetFolder,
    files_before: Mapping[str, int],
    results: Mapping[str, tuple[str, int]],
) -> DataFrame:
    def build_row(day: str) -> tuple:
        status, row_count = results.get(day, (FAILED, None))
        return (
            day,
            status,
            files_before[day],
            len(table.data_files(day)),
            row_count,
            row_count,
        )

    return create_report_df(
        table.spark,
        map(build_row, files_before),
        f"{DAY} string, status string, files_before long, files_after long, rows_before long, rows_after long",
    )
