"""Content fingerprints for comparing day partitions and verifying copies of them."""

import hashlib
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.errors import CopyMismatchError, InvalidArgument
from daymend.functions.columns import column
from daymend.functions.hashing import row_hash
from daymend.operators.observed import ObservedSums
from daymend.schemas import DAY
from daymend.sources.partitioned import PartitionedTable, require_disjoint_locations
from daymend.sources.raw_folder import RawFolder

_HASH_SEEDS = (1, 2)
_CHECKSUM_COLUMNS = ("row_count", *(f"hash_{seed}" for seed in _HASH_SEEDS))

Checksums = tuple[int, ...]


class Fingerprint(NamedTuple):
    """A day's row count and a digest of that count and every value (every byte, for a raw folder)."""

    rows: int
    digest: str


def row_hashes(df: DataFrame) -> list[Column]:
    """Return two full-row hashes that are independent of column order, cast to decimal for summing."""
    fields = sorted(df.schema, key=lambda field: field.name.lower())
    return [row_hash(fields, seed).cast("decimal(19,0)") for seed in _HASH_SEEDS]


def fingerprint_days(
    dfs_by_location: Mapping[str, DataFrame], day_column: str = DAY
) -> DataFrame:
    """Compute ``row_count`` and ``digest`` per ``place`` and day in one pass, shuffling only partial sums.

    The digest is derived from two sums of row hashes. Sums are independent of row and file order
    and, unlike XOR, do not cancel out when a row gains two duplicates.
    """
    checksums_df = _aggregate_checksums(
        {
            location: _select_checksum_terms(df, day_column, F.lit(1))
            for location, df in dfs_by_location.items()
        }
    )
    digest = F.sha2(
        F.concat_ws(":", *(F.col(name).cast("string") for name in _CHECKSUM_COLUMNS)),
        256,
    )
    return checksums_df.select(
        "place", F.col("day").alias(day_column), "row_count", digest.alias("digest")
    )


def compute_fingerprints(
    *table_days: tuple[PartitionedTable, Iterable[str]]
) -> list[dict[str, Fingerprint]]:
    """Return the fingerprints of the non-empty days for each ``(table, days)`` pair."""
    return [
        _to_fingerprints(checksums) for checksums in _compute_day_checksums(*table_days)
    ]


def copy_and_verify(
    source: PartitionedTable,
    target: PartitionedTable,
    expected: Mapping[str, Fingerprint | None],
) -> dict[str, Fingerprint]:
    """Copy non-empty days, read them back and return their fingerprints. Each side is read once.

    Raises :class:`CopyMismatchError` for any days that differ from their source or from their
    ``expected`` fingerprint.
    """
    require_disjoint_locations(source, target)
    require_same_table_kind(source, target)
    if not expected:
        return {}
    return (_copy_files if isinstance(target, RawFolder) else _copy_rows)(
        source, target, expected
    )


def require_same_table_kind(*tables: PartitionedTable) -> None:
    """Reject copies between a regular table and a raw folder, whose files are never decoded."""
    if len({isinstance(table, RawFolder) for table in tables}) > 1:
        raise InvalidArgument(
            "days of a raw folder can be copied only to and from another"
        )


def _copy_rows(
    source: PartitionedTable,
    target: PartitionedTable,
    expected: Mapping[str, Fingerprint | None],
) -> dict[str, Fingerprint]:
    source_df = source.read(expected)
    observed_sums = ObservedSums(source_df, [F.lit(1), *row_hashes(source_df)])
    target.replace(observed_sums.rows)
    (target_checksums,) = _compute_day_checksums((target, expected))
    # The row hash includes the day column, so matching totals imply matching per-day checksums.
    totals_match = observed_sums.result() == [
        sum(values) for values in zip(*target_checksums.values())
    ]
    return _verify_checksums(
        (
            target_checksums
            if totals_match
            else _compute_day_checksums((source, expected))[0]
        ),
        target_checksums,
        expected,
    )


def _copy_files(
    source: RawFolder, target: RawFolder, expected: Mapping[str, Fingerprint | None]
) -> dict[str, Fingerprint]:
    with target.draft() as staging:
        (source_checksums,) = _collect_checksums(
            [
                _select_checksum_terms(
                    source.files(expected, copy_to=staging),
                    source.day_column,
                    F.col("rows"),
                )
            ]
        )
        verified = _verify_checksums(
            source_checksums, *_compute_day_checksums((staging, expected)), expected
        )
        target.adopt(staging, verified)
    return verified


def _verify_checksums(
    source_checksums: Mapping[str, Checksums],
    target_checksums: Mapping[str, Checksums],
    expected: Mapping[str, Fingerprint | None],
) -> dict[str, Fingerprint]:
    verified = _to_fingerprints(
        {
            day: checksums
            for day, checksums in target_checksums.items()
            if checksums == source_checksums.get(day)
        }
    )
    if mismatched_days := [
        day
        for day, fingerprint in expected.items()
        if day not in verified or fingerprint not in (None, verified[day])
    ]:
        raise CopyMismatchError(mismatched_days)
    return verified


def _compute_day_checksums(
    *table_days: tuple[PartitionedTable, Iterable[str]]
) -> list[dict[str, Checksums]]:
    def read_checksum_terms(
        table: PartitionedTable, days: list[str]
    ) -> DataFrame | None:
        if not days:
            return None
        if isinstance(table, RawFolder):
            return _select_checksum_terms(
                table.files(days), table.day_column, F.col("rows")
            )
        return _select_checksum_terms(table.read(days), table.day_column, F.lit(1))

    return _collect_checksums(
        [read_checksum_terms(table, list(days)) for table, days in table_days]
    )


def _collect_checksums(term_dfs: list[DataFrame | None]) -> list[dict[str, Checksums]]:
    results: list[dict[str, Checksums]] = [{} for _ in term_dfs]
    if dfs_by_index := {
        index: df for index, df in enumerate(term_dfs) if df is not None
    }:
        for index, day, *checksums in (
            _aggregate_checksums(dfs_by_index).filter(F.col("row_count") > 0).collect()
        ):
            results[index][day] = tuple(map(int, checksums))
    return results


def _select_checksum_terms(
    df: DataFrame, day_column: str, row_count: Column
) -> DataFrame:
    return df.select(column(day_column), row_count, *row_hashes(df)).toDF(
        "day", *_CHECKSUM_COLUMNS
    )


def _aggregate_checksums(dfs_by_location: Mapping[object, DataFrame]) -> DataFrame:
    terms_df = reduce(
        DataFrame.union,
        (
            df.select(F.lit(location).alias("place"), "*")
            for location, df in dfs_by_location.items()
        ),
    )
    return terms_df.groupBy("place", "day").agg(
        *(F.sum(name).alias(name) for name in _CHECKSUM_COLUMNS)
    )


def _to_fingerprints(
    checksums_by_day: Mapping[str, Checksums],
) -> dict[str, Fingerprint]:
    return {
        day: Fingerprint(
            checksums[0],
            hashlib.sha256(":".join(map(str, checksums)).encode()).hexdigest(),
        )
        for day, checksums in checksums_by_day.items()
    }
