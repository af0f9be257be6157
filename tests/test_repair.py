"""Tests for the repair and deduplication jobs on stored tables."""

import logging

import pytest
from pyspark.sql import functions as F

from daymend.errors import BackupExistsError, InvalidArgument
from daymend.plans import maintenance, publish
from daymend.plans.dedup import dedup_partitions
from daymend.plans.repair import (
    repair_partitions,
    repair_resumably,
    run_repair_requests,
)
from daymend.schemas import READINGS_SCHEMA, REPAIR_REQUESTS_SCHEMA
from daymend.sources.journal import Journal
from daymend.sources.partitioned import ParquetFolder
from tests.support import (
    DAY_TABLE_SCHEMA,
    bag,
    make_day_table,
    get_file_mtimes,
    make_df,
    readings,
)

ONE = "20240101"
TWO = "20240102"
THREE = "20240103"
FOUR = "20240104"
VALID_ROWS = [("good", 5, None, ONE), ("good", 5, None, ONE), ("good", -1, 0, THREE)]
INVALID_ROWS = [("bad", 900, 0, ONE), ("bad", 0, 901, TWO)]


@pytest.fixture
def live(spark, tmp_path):
    return make_day_table(
        spark, "catalog", tmp_path / "live", VALID_ROWS + INVALID_ROWS
    )


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_repair_overwrites_only_requested_partitions(spark, tmp_path, live, kind):
    stale_rows = [("stale", 0, 0, day) for day in (ONE, TWO, FOUR)]
    staged = make_day_table(spark, kind, tmp_path / "staged", stale_rows)
    live_mtimes = get_file_mtimes(tmp_path / "live")
    for _ in range(2):
        assert bag(repair_partitions(live, staged, f"{ONE} {TWO}")) == bag(
            [(ONE, 3, 2), (TWO, 1, 0)]
        )
        assert bag(staged.read()) == bag([*VALID_ROWS[:2], stale_rows[2]])
    assert get_file_mtimes(tmp_path / "live") == live_mtimes


def test_repair_rejects_invalid_arguments_and_target_overlapping_source(
    spark, tmp_path, live
):
    staged = make_day_table(spark, "folder", tmp_path / "staged")
    mtimes_before = get_file_mtimes(tmp_path)
    nested_target = ParquetFolder(
        spark, str(tmp_path / "live" / "staged"), DAY_TABLE_SCHEMA
    )
    invalid_args = [
        (staged, "2024-01-01", 900),
        (staged, ONE, "many"),
        (live, ONE, 900),
        (nested_target, ONE, 900),
    ]
    for target, day, limit in invalid_args:
        with pytest.raises(InvalidArgument):
            repair_partitions(live, target, day, limit=limit)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_interrupted_backfill_resumes_from_journal(spark, tmp_path, live, monkeypatch):
    staged = make_day_table(spark, "folder", tmp_path / "staged")

    def run_backfill(**options):
        return repair_resumably(
            live,
            staged,
            live.days(),
            Journal(spark, str(tmp_path / "progress")),
            **options,
        )

    def interrupt_after_partial_write(day):
        staged.append(make_df(spark, DAY_TABLE_SCHEMA, [("half written", 0, 0, day)]))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(staged, "clear", interrupt_after_partial_write)
        run_backfill(days_per_step=1)
    completed_partition_mtimes = get_file_mtimes(
        tmp_path / "staged" / f"partition_day={ONE}"
    )

    assert bag(run_backfill()) == bag(
        [(ONE, 1, 3, 2), (TWO, 2, 1, 0), (THREE, 2, 1, 1)]
    )
    assert bag(staged.read()) == bag(VALID_ROWS)
    assert (
        get_file_mtimes(tmp_path / "staged" / f"partition_day={ONE}")
        == completed_partition_mtimes
    )

    all_mtimes = get_file_mtimes(tmp_path)
    run_backfill()
    with pytest.raises(InvalidArgument):
        run_backfill(limit=5)
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_staging_reflects_latest_valid_request_per_partition(spark, tmp_path, live):
    requests = [
        (1, ONE, "1"),
        (2, ONE, "901"),
        (3, ONE, "x"),
        (4, THREE, "0"),
        (5, f"{TWO}' --", None),
    ]
    staged = make_day_table(spark, "catalog", tmp_path / "staged")
    report = run_repair_requests(
        make_df(spark, REPAIR_REQUESTS_SCHEMA, requests), live, staged
    )
    assert bag(report.select("request_id", "status", "rows_after")) == bag(
        [
            (1, "superseded", 0),
            (2, "written", 3),
            (3, "bad_limit", None),
            (4, "written", 0),
            (5, "bad_day", None),
        ]
    )
    assert bag(staged.read()) == bag([*VALID_ROWS[:2], INVALID_ROWS[0]])


def test_quarantine_partition_is_cleared_when_no_invalid_rows_remain(
    spark, tmp_path, live
):
    staged = make_day_table(spark, "folder", tmp_path / "staged")
    schema = make_df(spark, DAY_TABLE_SCHEMA, []).selectExpr("*", "'' AS reason").schema
    quarantine = ParquetFolder(spark, str(tmp_path / "quarantine"), schema)
    maintenance.repair_with_quarantine(live, staged, quarantine, live.days())
    assert bag(quarantine.read()) == bag(
        [(*INVALID_ROWS[0], "input"), (*INVALID_ROWS[1], "output")]
    )
    maintenance.repair_with_quarantine(live, staged, quarantine, live.days(), limit=901)
    assert bag(quarantine.read()) == bag([(*INVALID_ROWS[1], "output")])


def test_latest_review_releases_row_and_rerun_applies_changed_reviews(
    spark, tmp_path, live
):
    staged = make_day_table(spark, "catalog", tmp_path / "staged")
    review_rows = [
        (1, 900, True),
        (2, 900, False),
        (3, 900, None),
        (4, 0, False),
        (5, 0, True),
        (6, 5, True),
    ]
    reviews_df = make_df(
        spark, "review_id long, input_counter long, is_corrupt boolean", review_rows
    )

    report = maintenance.repair_with_reviews(live, staged, reviews_df, [ONE, TWO])
    assert bag(report) == bag([(ONE, 3, 2, 1, 3), (TWO, 1, 0, 0, 0)])
    maintenance.repair_with_reviews(
        live, staged, reviews_df.filter("review_id < 5"), [ONE, TWO]
    )
    assert bag(staged.read()) == bag(VALID_ROWS[:2] + INVALID_ROWS)


def test_dedup_reports_paths_and_logs_probe_rows(spark, tmp_path, caplog):
    live, clones = (
        ParquetFolder(spark, str(tmp_path / name), READINGS_SCHEMA)
        for name in ("live", "clones")
    )
    live.append(
        readings(
            spark,
            [{"timestamp_s": 5, "vendor_attrs": "marked"}] * 3 + [{"timestamp_s": 6}],
        )
    )
    with caplog.at_level(logging.INFO, "daymend"):
        report = dedup_partitions(
            live, clones, ["20241108", ONE], probe=F.col("timestamp_s") == 5
        )
    assert bag(report) == bag(
        [
            (ONE, clones.day_path(ONE), 0, 0),
            ("20241108", clones.day_path("20241108"), 4, 2),
        ]
    )
    assert [message.count("marked") for message in caplog.messages[:2]] == [3, 1]
    assert clones.days() == [ONE, "20241108"]


@pytest.mark.parametrize("keys", [None, ["name"]])
def test_dedup_handles_large_and_small_partitions_in_one_run(
    spark, tmp_path, live, keys
):
    clones = make_day_table(spark, "folder", tmp_path / "clones")
    dedup_partitions(live, clones, [ONE, TWO, THREE, FOUR], keys, large_day_rows=2)
    assert (clones.days(), bag(clones.read())) == (
        [ONE, TWO, THREE, FOUR],
        bag(VALID_ROWS[1:] + INVALID_ROWS),
    )


def test_stale_clone_does_not_overwrite_unregistered_partition(spark, tmp_path, live):
    make_day_table(spark, "folder", tmp_path / "live", [("fresh", 1, 1, FOUR)] * 2)
    clones = make_day_table(
        spark, "folder", tmp_path / "clones", [("stale", 0, 0, FOUR)]
    )
    publish.dedup_and_swap(
        live, clones, make_day_table(spark, "folder", tmp_path / "backup"), FOUR
    )
    assert bag(live.read([FOUR])) == bag([("fresh", 1, 1, FOUR)])


def test_empty_partition_is_not_published_and_rerun_is_rejected(spark, tmp_path, live):
    staged, backup = (
        make_day_table(spark, "folder", tmp_path / name)
        for name in ("staged", "backup")
    )
    report = publish.repair_and_swap(live, staged, backup, live.days())
    assert bag(report) == bag(
        [
            (ONE, "promoted", 3, 2),
            (TWO, "refused_empty", 1, 1),
            (THREE, "promoted", 1, 1),
        ]
    )
    assert (bag(live.read()), bag(backup.read())) == (
        bag([*VALID_ROWS, INVALID_ROWS[1]]),
        bag([*VALID_ROWS, INVALID_ROWS[0]]),
    )

    mtimes_before = get_file_mtimes(tmp_path)
    for job in (publish.repair_and_swap, publish.dedup_and_swap):
        with pytest.raises(BackupExistsError):
            job(live, staged, backup, live.days())
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_refile_reports_moved_rows_and_clears_emptied_partition(spark, tmp_path):
    staged = ParquetFolder(spark, str(tmp_path), READINGS_SCHEMA)
    staged.append(readings(spark, [{"partition_day": TWO}]))
    late_df = readings(spark, [{"partition_day": TWO, "timestamp_s": 1704067200}] * 2)
    assert bag(maintenance.refile_readings(late_df, staged, ONE, FOUR)) == bag(
        [(ONE, 0, 0, 2), (TWO, 2, 2, 0)]
    )
    assert staged.row_counts() == {ONE: 1}


def test_merge_redelivery_writes_only_partitions_with_new_rows_and_is_idempotent(
    spark, tmp_path, live
):
    export_df = make_df(
        spark,
        DAY_TABLE_SCHEMA,
        [
            ("good", 7, 7, ONE),
            (None, 1, 1, FOUR),
            (None, 1, 1, FOUR),
            (None, 2, 2, FOUR),
        ],
    )
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if "parquet" in path.name
    }
    assert (FOUR, 0, 2, 2) in bag(
        maintenance.merge_redelivery(live, export_df, ["name"])
    )
    mtimes_after = get_file_mtimes(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()
    assert {
        row.rows_added
        for row in maintenance.merge_redelivery(live, export_df, ["name"]).collect()
    } == {0}
    assert get_file_mtimes(tmp_path) == mtimes_after
