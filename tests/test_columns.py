"""Tests that commands preserve all columns when file schemas differ and reject input with a mismatched schema."""

import pytest

from daymend.cli import main
from daymend.cli.commands import FAILURE, SUCCESS
from daymend.errors import SchemaMismatchError
from daymend.plans.swap import swap_partitions
from daymend.sources.partitioned import ParquetFolder
from tests.support import (
    DAY_TABLE_SCHEMA,
    bag,
    make_day_table,
    get_file_mtimes,
    make_df,
    readings,
)

BASE_SCHEMA = "name string, input_counter long, output_counter long"
EARLY, LATE = "20240101", "20240102"
OLD_SCHEMA_ROWS = [
    ("a", 1, 1, "10.0.0.1"),
    ("a", 1, 1, "10.0.0.1"),
    ("b", 900, 1, "10.0.0.2"),
]


def run(*args):
    return main([str(arg) for arg in args])


@pytest.fixture
def live(spark, tmp_path):
    """Create a Parquet folder in which only the earlier partition has the ``nas_ip`` column."""
    make_df(spark, f"{BASE_SCHEMA}, nas_ip string", OLD_SCHEMA_ROWS).write.parquet(
        f"{tmp_path}/live/partition_day={EARLY}"
    )
    make_df(spark, BASE_SCHEMA, [("c", 1, 1)]).write.parquet(
        f"{tmp_path}/live/partition_day={LATE}"
    )
    return tmp_path / "live"


def early_rows(spark, table_path):
    return bag(spark.read.parquet(f"{table_path}/partition_day={EARLY}"))


@pytest.mark.parametrize(
    "job, kept",
    [("repair-and-swap", OLD_SCHEMA_ROWS[:2]), ("dedup-and-swap", OLD_SCHEMA_ROWS[1:])],
)
def test_swap_and_restore_preserve_column_missing_from_latest_partition(
    spark, tmp_path, live, job, kept
):
    table_args = (
        "--live",
        live,
        "--staged",
        tmp_path / "staged",
        "--backup",
        tmp_path / "backup",
    )
    assert run(job, *table_args, "--out", tmp_path / "report", EARLY) == SUCCESS
    assert bag(spark.read.parquet(str(tmp_path / "report"))) == bag(
        [(EARLY, "promoted", 3, 2)]
    )
    assert early_rows(spark, live) == bag(kept)
    assert early_rows(spark, tmp_path / "backup") == bag(OLD_SCHEMA_ROWS)
    assert (
        run("restore", "--live", live, "--backup", tmp_path / "backup", EARLY)
        == SUCCESS
    )
    assert early_rows(spark, live) == bag(OLD_SCHEMA_ROWS)


def test_backup_preserves_column_missing_from_latest_partition(spark, tmp_path, live):
    assert (
        run("backup", "--live", live, "--backup", tmp_path / "backup", "all") == SUCCESS
    )
    assert early_rows(spark, tmp_path / "backup") == bag(OLD_SCHEMA_ROWS)


def test_copy_that_would_drop_column_fails_before_any_write(spark, tmp_path, live):
    other_table = make_day_table(
        spark, "folder", tmp_path / "other", [("z", 1, 1, EARLY)]
    )
    backup_path = tmp_path / "backup"
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(SchemaMismatchError, match="nas_ip"):
        swap_partitions(
            ParquetFolder(spark, str(live), DAY_TABLE_SCHEMA),
            other_table,
            make_day_table(spark, "folder", backup_path),
            EARLY,
        )
    assert (
        run(
            "swap",
            "--live",
            tmp_path / "other",
            "--staged",
            live,
            "--backup",
            backup_path,
            EARLY,
        )
        == FAILURE
    )
    assert (
        run("restore", "--live", tmp_path / "other", "--backup", live, EARLY) == FAILURE
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_rejects_export_or_stream_with_mismatched_schema(spark, tmp_path):
    df = readings(spark, [{"input_counter": 1}])
    df.write.parquet(str(tmp_path / "live"), partitionBy="partition_day")
    df.withColumnRenamed("input_counter", "in_counter").write.parquet(
        str(tmp_path / "misnamed")
    )
    df.withColumn("nas_ip", df.session_key).write.parquet(str(tmp_path / "wider"))
    mtimes_before = get_file_mtimes(tmp_path)
    stream_args = (
        "stream",
        "repair",
        tmp_path / "wider",
        tmp_path / "out",
        tmp_path / "checkpoint",
        "--once",
    )
    assert (
        run("merge-export", "--live", tmp_path / "live", tmp_path / "misnamed")
        == FAILURE
    )
    assert run(*stream_args) == FAILURE
    assert get_file_mtimes(tmp_path) == mtimes_before

    assert (
        run(*stream_args, "--schema", f"{df.schema.toDDL()}, nas_ip string") == SUCCESS
    )
    assert bag(spark.read.parquet(str(tmp_path / "out")).select("nas_ip")) == bag(
        [("k",)]
    )
