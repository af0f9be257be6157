"""Tests for CLI defaults, the repair-to-restore workflow and exit codes."""

import pytest

from daymend.cli import main
from daymend.cli.commands import FAILURE, MALFORMED, SUCCESS
from daymend.cli.reports import AUDITS
from daymend.schemas import READINGS_SCHEMA
from daymend.sources.keyed import KeyedTable
from daymend.sources.partitioned import CatalogTable, ParquetFolder
from tests.support import bag, make_day_table, get_file_mtimes, make_df, readings

DEFAULT_DAY, OTHER_DAY = "20250128", "20250129"
ROWS = [
    ("a", 899, 0, DEFAULT_DAY),
    ("b", 900, 0, DEFAULT_DAY),
    ("c", 900, 0, OTHER_DAY),
    ("c", 900, 0, OTHER_DAY),
]


def run(*args):
    return main([str(arg) for arg in args])


def test_repair_swap_and_restore_with_default_day_and_limit(spark, tmp_path, capsys):
    live = make_day_table(spark, "catalog", tmp_path / "live", ROWS)
    live_args = ("--live", live.name)
    staged_args = ("--staged", tmp_path / "staged")
    backup_args = ("--backup", tmp_path / "backup")

    assert run("repair", *live_args, *staged_args) == SUCCESS
    assert run("swap", *live_args, *staged_args, *backup_args) == SUCCESS
    assert "promoted" in capsys.readouterr().out
    assert bag(live.read()) == bag([ROWS[0], *ROWS[2:]])

    assert run("swap", *live_args, *staged_args, *backup_args) == FAILURE
    assert (
        run("dedup-and-swap", *live_args, *staged_args, *backup_args, OTHER_DAY)
        == SUCCESS
    )
    assert bag(live.read()) == bag([ROWS[0], ROWS[2]])
    assert run("restore", *live_args, *backup_args, "all") == SUCCESS
    assert bag(live.read()) == bag(ROWS)

    assert run("drop", live.name, OTHER_DAY) == run("recover", live.name) == SUCCESS
    assert live.days() == [DEFAULT_DAY]


def test_compares_staged_copy_by_partition_or_by_row(spark, tmp_path):
    make_day_table(spark, "folder", tmp_path / "live", ROWS)
    make_day_table(spark, "folder", tmp_path / "staged", ROWS[:3])
    table_args = ("--live", tmp_path / "live", "--copy", tmp_path / "staged")
    assert run("compare", *table_args, "--out", tmp_path / "days") == SUCCESS
    assert run("compare", *table_args, "--rows", "--out", tmp_path / "rows") == SUCCESS

    day_diff_df, row_diff_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("days", "rows")
    )
    assert bag(day_diff_df.select("partition_day", "copy_matches")) == bag(
        [(DEFAULT_DAY, True), (OTHER_DAY, False)]
    )
    assert bag(row_diff_df) == bag([(*ROWS[2], 2, 1, "recounted")])


def test_repairs_and_probes_table_with_custom_column_names(spark, tmp_path, caplog):
    rows = [("s", 7, 1, None, DEFAULT_DAY)] * 2 + [("s", 8, 1, 900, DEFAULT_DAY)]
    schema = "acct_session_id string, timestamp long, INPUT_COUNTER long, OUTPUT_COUNTER long, partition string"
    make_df(spark, schema, rows).write.parquet(
        str(tmp_path / "live"), partitionBy="partition"
    )
    live_args = ("--live", tmp_path / "live", "--day-column", "partition")

    assert run("repair", *live_args, "--staged", tmp_path / "repaired") == SUCCESS
    assert (
        run(
            "dedup",
            *live_args,
            "--staged",
            tmp_path / "clones",
            "--probe",
            "timestamp",
            7,
            "all",
        )
        == SUCCESS
    )
    for name, expected in (("repaired", rows[:2]), ("clones", rows[1:])):
        assert bag(
            ParquetFolder(spark, str(tmp_path / name), day_column="partition").read()
        ) == bag(expected)
    assert [
        message.count("s | 7") for message in caplog.messages if "probed" in message
    ] == [2, 1]


def test_malformed_arguments_and_missing_tables_write_nothing(spark, tmp_path):
    make_day_table(spark, "folder", tmp_path / "live", ROWS)
    table_args = ("--live", tmp_path / "live", "--staged", tmp_path / "staged")
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        run("repair", *table_args, "2025-01-28")
        == run("query", "no_such_query", tmp_path)
        == MALFORMED
    )
    with pytest.raises(SystemExit) as exc_info:
        run("repair", *table_args, DEFAULT_DAY, "9e2")
    assert exc_info.value.code == MALFORMED
    assert (
        run("dedup", "--live", "no_such_table", "--staged", tmp_path / "staged", "all")
        == FAILURE
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_index_loads_use_default_name_and_flag_rejected_rows(spark, tmp_path):
    for name, rows in (
        ("first", [(1, "a", "one")]),
        ("second", [(1, "a", "two"), (2, None, "no id")]),
    ):
        make_df(spark, "seq long, id string, status string", rows).write.parquet(
            str(tmp_path / name)
        )
    root_args = ("--root", tmp_path / "indexes")

    assert run("load-index", "upsert", tmp_path / "first", *root_args) == FAILURE
    assert run("load-index", "replace", tmp_path / "first", *root_args) == SUCCESS
    assert (
        run("load-index", "upsert", tmp_path / "second", "--incremental", *root_args)
        == FAILURE
    )
    assert (
        run("compact-index", *root_args)
        == run("export-bulk", tmp_path / "first", tmp_path / "whole")
        == SUCCESS
    )
    assert run("export-bulk", tmp_path / "second", tmp_path / "bulk") == FAILURE
    assert bag(KeyedTable(spark, str(tmp_path / "indexes" / "invoices")).read()) == bag(
        [("a", "two")]
    )
    assert spark.read.text(str(tmp_path / "bulk")).count() == 2


def test_seq_column_is_optional_and_load_series_is_idempotent(spark, tmp_path):
    make_df(spark, "id long, status string", [(1, "stored")]).write.parquet(
        str(tmp_path / "first")
    )
    series = [(1, 1, "2", "created"), (2, 1, "2", "no effect"), (3, 2, "1", "updated")]
    make_df(
        spark, "seq long, batch_no int, id string, status string", series
    ).write.parquet(str(tmp_path / "series"))

    assert (
        run("load-index", "replace", tmp_path / "first", "--root", tmp_path) == SUCCESS
    )
    for _ in range(2):
        assert run("load-series", tmp_path / "series", "--root", tmp_path) == SUCCESS
    assert bag(KeyedTable(spark, str(tmp_path / "invoices")).read()) == bag(
        [("1", "updated", 2), ("2", "created", 1)]
    )


def test_maintenance_commands_work_on_live_folder(spark, tmp_path):
    def read_rows(name):
        return bag(
            ParquetFolder(spark, str(tmp_path / name))
            .read()
            .select("input_counter", "partition_day")
        )

    late_reading = {"timestamp_s": 1730419200, "input_counter": 900}
    ParquetFolder(spark, str(tmp_path / "live"), READINGS_SCHEMA).append(
        readings(spark, [late_reading])
    )
    readings(spark, [late_reading, {"input_counter": 1}]).write.parquet(
        str(tmp_path / "export")
    )
    live_args = ("--live", tmp_path / "live")
    quarantine_args = ("--quarantine", tmp_path / "quarantine")

    assert run("merge-export", *live_args, tmp_path / "export") == SUCCESS
    assert (
        run(
            "repair-with-quarantine",
            *live_args,
            "--staged",
            tmp_path / "repaired",
            *quarantine_args,
            "all",
        )
        == SUCCESS
    )
    assert (read_rows("repaired"), read_rows("quarantine")) == (
        bag([(1, "20241108")]),
        bag([(900, "20241108")]),
    )
    assert (
        run("refile", *live_args, "--staged", tmp_path / "live", "20241101", "20241130")
        == MALFORMED
    )
    assert (
        run(
            "refile",
            *live_args,
            "--staged",
            tmp_path / "refiled",
            "20241101",
            "20241130",
        )
        == SUCCESS
    )
    assert read_rows("refiled") == bag([(900, "20241101"), (1, "20241108")])

    staged_args = ("--staged", tmp_path / "refiled")
    assert run("publish-new-days", *live_args, *staged_args, "all") == SUCCESS
    assert read_rows("live") == bag(
        [(900, "20241101"), (900, "20241108"), (1, "20241108")]
    )
    assert (
        run(
            "swap",
            *live_args,
            *staged_args,
            "--backup",
            tmp_path / "backup",
            "--allow-empty",
            "all",
        )
        == SUCCESS
    )
    assert read_rows("live") == read_rows("refiled")


def test_all_audits_run_on_live_partitions(spark, tmp_path):
    rows = [
        {"timestamp_s": ts, "input_counter": value, "subscriber_id": 1}
        for ts, value in enumerate((900, 5, 1))
    ]
    ParquetFolder(spark, str(tmp_path / "live"), READINGS_SCHEMA).append(
        readings(spark, [*rows, rows[0], {"timestamp_s": 0}])
    )
    for audit in AUDITS:
        assert (
            run("audit", audit, "--live", tmp_path / "live", "--out", tmp_path / audit)
            == SUCCESS
        )
        assert spark.read.parquet(str(tmp_path / audit)).count() > 0, audit


def test_streaming_jobs_run_with_once_flag(spark, tmp_path):
    readings(spark, [{"timestamp_s": 1, "input_counter": 5}] * 2).write.parquet(
        str(tmp_path / "inbox")
    )
    for job in ("dedup", "fault-windows"):
        paths = (tmp_path / "inbox", tmp_path / job, tmp_path / f"{job}-checkpoint")
        assert run("stream", job, *paths, "--limit", 5, "--once") == SUCCESS
    assert (
        ParquetFolder(spark, str(tmp_path / "dedup"), READINGS_SCHEMA).read().count()
        == 1
    )
    assert bag(
        KeyedTable(spark, str(tmp_path / "fault-windows")).read().select("failing_rows")
    ) == bag([(2,)] * 4)


def test_query_is_listed_and_writes_result(spark, odd_export, tmp_path, capsys):
    assert run("list-queries") == SUCCESS
    assert "\naudit_counts: Each day's rows" in capsys.readouterr().out
    assert (
        run("query", "audit_counts", odd_export, "--out", tmp_path / "counts")
        == SUCCESS
    )
    assert spark.read.parquet(str(tmp_path / "counts")).columns == [
        "partition_day",
        "rows_before",
        "rows_after",
    ]


def test_publish_roll_back_and_compare_partitions(spark, tmp_path):
    live = make_day_table(spark, "catalog", tmp_path / "live", ROWS)
    live_args = ("--live", live.name)
    staged_args = ("--staged", tmp_path / "staged")
    backup_args = ("--backup", tmp_path / "backup")
    assert (
        run("repair", *live_args, *staged_args)
        == run("publish-days", *live_args, *staged_args, *backup_args)
        == SUCCESS
    )
    assert (
        bag(live.read()),
        run("publish-days", *live_args, *staged_args, *backup_args),
    ) == (bag([ROWS[0], *ROWS[2:]]), FAILURE)
    assert run("publication", "roll-back", *live_args, *backup_args, "all") == SUCCESS
    assert (
        run(
            "compare",
            *live_args,
            "--copy",
            staged_args[1],
            "--locate",
            "--out",
            tmp_path / "found",
        )
        == SUCCESS
    )
    assert bag(spark.read.parquet(str(tmp_path / "found"))) == bag([(*ROWS[1], 1, 0)])


def test_republishes_partitions_sorted_by_timestamp(spark, tmp_path):
    live = CatalogTable.create(
        spark, "republished_readings", str(tmp_path / "live"), READINGS_SCHEMA
    )
    live.append(readings(spark, [{"timestamp_s": ts} for ts in (3, 1, 4, 2)]))
    assert (
        run(
            "republish-days",
            "--live",
            live.name,
            "--backup",
            tmp_path / "backup",
            "--sorted",
            "all",
        )
        == SUCCESS
    )
    assert (
        [row.timestamp_s for row in live.read().collect()],
        len(live.read().inputFiles()),
    ) == ([1, 2, 3, 4], 1)


def test_file_level_swap_restore_release_and_sort_on_folder(spark, tmp_path, capsys):
    live = make_day_table(spark, "folder", tmp_path / "live", ROWS)
    make_day_table(spark, "folder", tmp_path / "staged", ROWS[:1])
    live_args = ("--live", tmp_path / "live")
    common_args = (*live_args, "--backup", tmp_path / "backup", "--files")
    assert run("swap", *common_args, "--staged", tmp_path / "staged") == SUCCESS
    assert (
        run("restore", *common_args, "all")
        == run("release-restored", *common_args, "all")
        == SUCCESS
    )
    assert f"released: {DEFAULT_DAY}" in capsys.readouterr().out
    assert run("sort", *live_args, "all") == MALFORMED
    assert (
        run("sort", *live_args, "all", "--by", "input_counter", "--filter-on", "name")
        == SUCCESS
    )
    assert run("compact", *live_args) == run("list-retired", live_args[1]) == SUCCESS
    assert (bag(live.read()), capsys.readouterr().out.count("_retired/")) == (
        bag(ROWS),
        4,
    )
