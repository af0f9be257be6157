"""Tests for the partition swap: statuses, safety checks, and recovery from failures and interruptions."""

import pytest
from pyspark.sql import functions as F

from daymend.errors import (
    BackupExistsError,
    CopyMismatchError,
    InvalidArgument,
    IncompleteSwapError,
)
from daymend.operators.partitions import backup_partitions, restore_partitions
from daymend.plans.swap import swap_partitions
from tests.support import (
    DAY_TABLE_SCHEMA,
    bag,
    make_day_table,
    get_file_mtimes,
    make_df,
)

ONE, TWO, THREE, FOUR, FIVE = (f"2024010{day}" for day in range(1, 6))
ALL_DAYS = [ONE, TWO, THREE]


def make_rows(name, days):
    return [(name, counter, None, day) for day in days for counter in (1, 1, 2)]


@pytest.fixture
def places(spark, tmp_path):
    return (
        make_day_table(spark, "catalog", tmp_path / "live", make_rows("old", ALL_DAYS)),
        make_day_table(
            spark, "folder", tmp_path / "staged", make_rows("new", ALL_DAYS)
        ),
        make_day_table(spark, "folder", tmp_path / "backup"),
    )


def inject_write_fault(table, monkeypatch, day, error=None, name=None):
    """Patch ``table.replace`` to drop some of a partition's rows on write, then raise ``error`` if one is given."""
    original_replace = table.replace
    should_drop = (F.col("partition_day") == day) & (F.col("input_counter") == 2)
    should_drop &= F.col("name") == name if name else F.lit(True)

    def replace_with_data_loss(df):
        original_replace(df.filter(~should_drop))
        if error and not df.filter(should_drop).isEmpty():
            raise error

    monkeypatch.setattr(table, "replace", replace_with_data_loss)


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_swap_handles_every_combination_of_live_and_staged_partitions(
    spark, tmp_path, kind
):
    live = make_day_table(
        spark, kind, tmp_path / "live", make_rows("old", [ONE, TWO, THREE])
    )
    staged = make_day_table(
        spark, kind, tmp_path / "staged", make_rows("new", [ONE, FOUR])[1:]
    )
    backup = make_day_table(spark, kind, tmp_path / "backup")
    staged.clear(THREE)
    staged_mtimes = get_file_mtimes(tmp_path / "staged")

    assert bag(
        swap_partitions(live, staged, backup, f"{ONE} {TWO} {THREE} {FOUR} {FIVE}")
    ) == bag(
        [
            (ONE, "promoted", 3, 2),
            (TWO, "kept_original", 3, 3),
            (THREE, "refused_empty", 3, 3),
            (FOUR, "missing_live", 0, 0),
            (FIVE, "missing_live", 0, 0),
        ]
    )
    assert bag(live.read()) == bag(
        make_rows("new", [ONE])[1:] + make_rows("old", [TWO, THREE])
    )
    assert (backup.days(), bag(backup.read())) == (
        [ONE, TWO],
        bag(make_rows("old", [ONE, TWO])),
    )
    assert get_file_mtimes(tmp_path / "staged") == staged_mtimes

    assert bag(swap_partitions(live, staged, backup, THREE, allow_empty=True)) == bag(
        [(THREE, "promoted", 3, 0)]
    )
    assert THREE not in live.row_counts()
    restore_partitions(backup, live, backup.days())
    assert bag(live.read()) == bag(make_rows("old", ALL_DAYS))


def test_existing_backup_of_one_partition_aborts_entire_swap(places, tmp_path):
    swap_partitions(*places, TWO)
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(BackupExistsError, match=TWO):
        swap_partitions(*places, ALL_DAYS)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_overlapping_swap_is_rejected_while_backup_is_in_progress(places, monkeypatch):
    live, _, backup = places
    original_replace = backup.replace

    def replace_after_concurrent_swaps(df):
        monkeypatch.undo()
        with pytest.raises(IncompleteSwapError, match=TWO):
            swap_partitions(*places, [TWO, THREE])
        swap_partitions(*places, THREE)
        original_replace(df)

    monkeypatch.setattr(backup, "replace", replace_after_concurrent_swaps)
    swap_partitions(*places, [ONE, TWO])
    assert (bag(live.read()), bag(backup.read())) == (
        bag(make_rows("new", ALL_DAYS)),
        bag(make_rows("old", ALL_DAYS)),
    )


def test_swap_aborts_if_concurrent_swap_completes_during_planning(places, monkeypatch):
    live, _, backup = places

    def list_days_after_concurrent_swap(days):
        monkeypatch.undo()
        swap_partitions(*places, TWO)
        return live.days_with_rows(days)

    monkeypatch.setattr(live, "days_with_rows", list_days_after_concurrent_swap)
    with pytest.raises(IncompleteSwapError, match=TWO):
        swap_partitions(*places, ALL_DAYS)
    assert bag(backup.read()) == bag(make_rows("old", [TWO]))


def test_resume_rejects_backup_not_created_by_swap(places):
    live, _, backup = places
    backup_partitions(live, backup, ONE)
    with pytest.raises(BackupExistsError):
        swap_partitions(*places, ALL_DAYS, resume=True)


def test_swap_rejects_tables_that_share_storage(places):
    live, staged, _ = places
    with pytest.raises(InvalidArgument):
        swap_partitions(live, staged, staged, ALL_DAYS)


def test_backup_mismatch_leaves_live_unchanged_and_resume_retries_backup(
    places, tmp_path, monkeypatch
):
    live, _, backup = places
    live_mtimes = get_file_mtimes(tmp_path / "live")
    with monkeypatch.context() as patch, pytest.raises(CopyMismatchError, match=TWO):
        inject_write_fault(backup, patch, TWO)
        swap_partitions(*places, ALL_DAYS)
    assert get_file_mtimes(tmp_path / "live") == live_mtimes

    swap_partitions(*places, ALL_DAYS, resume=True)
    assert (bag(live.read()), bag(backup.read())) == (
        bag(make_rows("new", ALL_DAYS)),
        bag(make_rows("old", ALL_DAYS)),
    )


@pytest.mark.parametrize(
    "job",
    [
        swap_partitions,
        lambda live, _, backup, days: backup_partitions(live, backup, days),
    ],
)
def test_restore_rejects_backup_that_failed_verification(places, monkeypatch, job):
    live, _, backup = places
    with monkeypatch.context() as patch, pytest.raises(CopyMismatchError):
        inject_write_fault(backup, patch, TWO)
        job(*places, ALL_DAYS)
    with pytest.raises(CopyMismatchError, match=TWO):
        restore_partitions(backup, live, TWO)
    assert bag(live.read()) == bag(make_rows("old", ALL_DAYS))


def test_restore_rejects_modified_backup(spark, places):
    live, _, backup = places
    swap_partitions(*places, ALL_DAYS)
    backup.append(make_df(spark, DAY_TABLE_SCHEMA, make_rows("old", [TWO])[:1]))
    with pytest.raises(CopyMismatchError, match=TWO):
        restore_partitions(backup, live, ALL_DAYS)
    assert bag(live.read()) == bag(make_rows("new", ALL_DAYS))


@pytest.mark.parametrize(
    "error", [OSError("made-up disk fault"), None], ids=["loud", "silent"]
)
def test_failed_promotion_is_rolled_back_and_other_partitions_are_promoted(
    places, monkeypatch, error
):
    live, _, backup = places
    inject_write_fault(live, monkeypatch, TWO, error, name="new")
    statuses = dict(
        swap_partitions(*places, ALL_DAYS).select("partition_day", "status").collect()
    )
    assert statuses == {ONE: "promoted", TWO: "rolled_back", THREE: "promoted"}
    assert bag(live.read()) == bag(
        make_rows("new", [ONE, THREE]) + make_rows("old", [TWO])
    )
    assert bag(backup.read()) == bag(make_rows("old", ALL_DAYS))


def test_rollback_succeeds_when_live_partition_is_unreadable(
    places, tmp_path, monkeypatch
):
    live = places[0]
    original_replace = live.replace

    def replace_and_corrupt(df):
        original_replace(df)
        if not df.filter(
            (F.col("partition_day") == TWO) & (F.col("name") == "new")
        ).isEmpty():
            # Simulate a torn write with a file that is not valid Parquet.
            (tmp_path / "live" / f"partition_day={TWO}" / "torn.parquet").write_bytes(
                b"torn"
            )

    monkeypatch.setattr(live, "replace", replace_and_corrupt)
    swap_partitions(*places, ALL_DAYS)
    assert bag(live.read()) == bag(
        make_rows("new", [ONE, THREE]) + make_rows("old", [TWO])
    )


@pytest.fixture
def stopped(places, monkeypatch):
    """Interrupt a swap with the first partition promoted, the second backed up and partly replaced, the third untouched."""
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_write_fault(places[0], patch, TWO, KeyboardInterrupt())
        swap_partitions(*places, ALL_DAYS, days_per_step=1)
    return places


def test_interrupted_swap_completes_only_with_explicit_resume(stopped, tmp_path):
    live, _, backup = stopped
    with pytest.raises(BackupExistsError):
        swap_partitions(*stopped, ALL_DAYS)
    backup_mtimes = get_file_mtimes(tmp_path / "backup" / f"partition_day={TWO}")

    report = bag(swap_partitions(*stopped, ALL_DAYS, resume=True))
    assert report == bag((day, "promoted", 3, 3) for day in ALL_DAYS)
    assert (bag(live.read()), bag(backup.read())) == (
        bag(make_rows("new", ALL_DAYS)),
        bag(make_rows("old", ALL_DAYS)),
    )
    assert (
        get_file_mtimes(tmp_path / "backup" / f"partition_day={TWO}") == backup_mtimes
    )

    all_mtimes = get_file_mtimes(tmp_path)
    assert (
        bag(swap_partitions(*stopped, ALL_DAYS, resume=True)),
        get_file_mtimes(tmp_path),
    ) == (report, all_mtimes)


def test_resume_restores_partially_swapped_partition_when_staged_data_is_missing(
    stopped,
):
    live, staged, _ = stopped
    staged.clear(TWO)
    swap_partitions(*stopped, ALL_DAYS, resume=True)
    assert bag(live.read([TWO])) == bag(make_rows("old", [TWO]))


def test_resume_rejects_modified_backup(spark, stopped):
    stopped[2].append(make_df(spark, DAY_TABLE_SCHEMA, [("intruder", 0, 0, TWO)]))
    with pytest.raises(CopyMismatchError, match=TWO):
        swap_partitions(*stopped, ALL_DAYS, resume=True)
