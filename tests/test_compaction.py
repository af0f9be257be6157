"""Tests that compaction never loses rows and that sorted partitions enable data skipping for probe queries."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daymend.operators.cleaning import probe_rows, filter_by_values
from daymend.plans.compaction import ProbeLayout, compact_partitions, sort_partitions
from daymend.plans.repair import repair_partitions
from daymend.plans.swap import swap_partitions
from daymend.sources.partitioned import ParquetFolder
from daymend.sources.storage import Folder
from tests.support import (
    DAY_TABLE_SCHEMA,
    bag,
    make_day_table,
    get_file_mtimes,
    make_df,
    get_plan_metric,
)

A, B, C = "20250101", "20250102", "20250103"
FRAGMENTED_ROWS = [("x", 1, 1, A), ("y", 2, 2, A), ("z", 900, 3, A)]


@pytest.fixture
def scattered(spark, tmp_path):
    return [
        make_day_table(spark, "folder", tmp_path / "live", [row])
        for row in FRAGMENTED_ROWS
    ][-1]


@pytest.mark.parametrize("loud", [False, True])
def test_compaction_merges_small_files_and_leaves_compact_and_failed_partitions_unchanged(
    spark, tmp_path, loud
):
    make_day_table(
        spark, "folder", tmp_path, [("x", 1, 1, A), ("x", 1, 1, B), ("x", 1, 1, C)]
    )
    wider_df = make_df(
        spark,
        f"{DAY_TABLE_SCHEMA.toDDL()}, origin string",
        [("x", 1, 1, A, "export"), ("y", 1, 1, C, "export")],
    )
    wider_df.write.parquet(str(tmp_path), mode="append", partitionBy="partition_day")

    class RowDroppingFolder(ParquetFolder):
        def append(self, df):
            super().append(df.filter("name = 'x'"))
            if loud and not df.filter("name = 'y'").isEmpty():
                raise OSError("made-up disk fault")

    live = RowDroppingFolder(spark, str(tmp_path))
    unchanged_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if path.parent.name[-8:] in (B, C)
    }
    assert bag(compact_partitions(live)) == bag(
        [
            (A, "compacted", 2, 1, 2, 2),
            (B, "already_compact", 1, 1, 1, 1),
            (C, "failed", 2, 2, None, None),
        ]
    )
    assert unchanged_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert bag(live.read().select("name", "partition_day", "origin")) == bag(
        [
            ("x", A, None),
            ("x", A, "export"),
            ("x", B, None),
            ("x", C, None),
            ("y", C, "export"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path)).count(),
        spark.read.parquet(*live.retired_folders()).count(),
    ) == (5, 2)


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_compaction_interrupted_at_any_rename_recovers_original_rows(
    spark, scattered, monkeypatch, renames
):
    original_move, completed_moves = Folder.move, []

    def move_until_interrupted(folder, name, new_name):
        if len(completed_moves) == renames:
            raise KeyboardInterrupt
        completed_moves.append(original_move(folder, name, new_name))

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move", move_until_interrupted)
        compact_partitions(scattered)
    reopened_table = ParquetFolder(spark, scattered.folder.location)
    assert compact_partitions(reopened_table).first()[3:] == (1, 3, 3)
    assert bag(reopened_table.read()) == bag(FRAGMENTED_ROWS)


def test_staged_repair_remains_valid_after_compaction(spark, scattered, tmp_path):
    staged, backup = (
        make_day_table(spark, "folder", tmp_path / name)
        for name in ("staged", "backup")
    )
    repair_partitions(scattered, staged, A)
    compact_partitions(scattered)
    swap_partitions(scattered, staged, backup, A)
    assert bag(scattered.read()) == bag(FRAGMENTED_ROWS[:2])


def test_catalog_table_reads_compacted_files(spark, scattered, tmp_path):
    table = make_day_table(spark, "catalog", tmp_path / "live")
    assert bag(table.read()) == bag(FRAGMENTED_ROWS)
    assert compact_partitions(table).first()[1:4] == ("compacted", 3, 1)
    assert (bag(table.read()), len(table.read().inputFiles())) == (
        bag(FRAGMENTED_ROWS),
        1,
    )


@pytest.fixture
def busy_days(spark, tmp_path):
    """Create a skewed table of 60,000 unsorted readings, a third of which share one timestamp."""
    row_id = F.col("id")
    df = spark.range(60_000, numPartitions=30).select(
        F.concat(F.lit("s"), F.pmod(F.xxhash64(row_id), F.lit(30_000))).alias(
            "acct_session_id"
        ),
        F.when(row_id % 3 == 0, 500)
        .otherwise(F.pmod(F.hash(row_id), F.lit(400)))
        .cast("long")
        .alias("timestamp_s"),
        row_id.alias("input_octets"),
        F.when(row_id % 50 == 0, B).otherwise(A).alias("partition_day"),
    )
    table = ParquetFolder(spark, str(tmp_path), df.schema)
    table.append(df)
    return table


def test_output_file_count_can_exceed_shuffle_partitions(busy_days):
    total_bytes = sum(file.size for file in busy_days.data_files(A))
    assert compact_partitions(busy_days, A, file_bytes=total_bytes // 12 + 1).first()[
        1:4
    ] == ("compacted", 30, 12)


def test_probes_on_sorted_partitions_return_same_rows_and_skip_row_groups(
    busy_days, tmp_path
):
    session_ids = [row.acct_session_id for row in busy_days.read().limit(2).collect()]

    def build_probes():
        df = busy_days.read()
        missing_ids = [f"s1{i}x" for i in range(10)]
        timestamp_probe_df = probe_rows(
            df, F.col("timestamp_s") == 77, ["acct_session_id"]
        )
        id_lists = ([None, *session_ids], session_ids + missing_ids)
        return timestamp_probe_df, *(
            filter_by_values(df, "acct_session_id", ids) for ids in id_lists
        )

    def count_scanned_rows():
        return [
            sum(get_plan_metric(df, "Scan", "numOutputRows")) for df in build_probes()
        ]

    results_before = list(map(bag, build_probes()))
    scanned_before = count_scanned_rows()
    report_df = sort_partitions(
        busy_days, layout=ProbeLayout(row_group_rows=500), file_bytes=100_000
    )
    assert {row.status for row in report_df.collect()} == {"sorted"}
    assert (
        list(map(bag, build_probes())) == results_before
        and results_before[0].total() == 50
    )
    assert min(scanned_before) > 50_000 and all(
        scanned <= limit
        for scanned, limit in zip(count_scanned_rows(), [2000, 6000, 9000])
    )
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("partition_day=*/*.parquet")
        )
        < 15_000
    )
