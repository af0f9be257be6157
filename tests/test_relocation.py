"""Test publishing partitions by pointing their catalog locations at verified copies, and rolling back."""

import uuid

import pytest

from daymend.errors import (
    BackupExistsError,
    CopyMismatchError,
    InvalidArgument,
    SchemaMismatchError,
)
from daymend.operators.partitions import (
    backup_partitions,
    drop_partitions,
    recover_partitions,
)
from daymend.plans.compaction import compact_partitions, republish_partitions
from daymend.plans.relocation import (
    Publication,
    accept_publication,
    finish_publication,
    publish_partitions,
    roll_back_publication,
)
from daymend.plans.swap import swap_partitions
from daymend.sources.partitioned import CatalogTable, ParquetFolder
from tests.support import (
    DAY_TABLE_SCHEMA,
    bag,
    make_day_table,
    get_file_mtimes,
    make_df,
)

ONE, TWO, THREE, FOUR = (f"2024010{day}" for day in range(1, 5))


def make_rows(name, *days):
    return [(name, counter, None, day) for day in days for counter in (1, 1, 2)]


def data_files(folder):
    return {
        path: mtime
        for path, mtime in get_file_mtimes(folder).items()
        if path.suffix == ".parquet"
    }


@pytest.fixture
def places(spark, tmp_path):
    return (
        make_day_table(
            spark, "catalog", tmp_path / "live 100%", make_rows("old", ONE, TWO, THREE)
        ),
        make_day_table(
            spark, "folder", tmp_path / "staged", make_rows("new", ONE, TWO, FOUR)
        ),
        make_day_table(spark, "folder", tmp_path / "backup"),
    )


def test_readers_see_complete_old_or_new_partition_at_every_step(
    spark, places, monkeypatch
):
    live, snapshots = places[0], []
    in_flight_rdd = live.read([ONE]).rdd
    in_flight_rdd.getNumPartitions()

    def with_snapshots(step):
        def wrapper(*args):
            snapshots.append(bag(spark.newSession().table(live.name)))
            step(*args)
            snapshots.append(bag(spark.table(live.name)))

        return wrapper

    publication = Publication(*places, [ONE, TWO, THREE, FOUR])
    monkeypatch.setattr(
        publication.copies, "replace", with_snapshots(publication.copies.replace)
    )
    monkeypatch.setattr(live, "relocate", with_snapshots(live.relocate))
    publication.prepare()
    report_df = publication.publish()

    valid_states = [
        bag(
            make_rows("new", *(ONE, TWO)[:i]) + make_rows("old", *(ONE, TWO, THREE)[i:])
        )
        for i in range(3)
    ]
    assert [valid_states.index(snapshot) for snapshot in snapshots] == [
        0,
        0,
        0,
        1,
        1,
        2,
    ]
    assert bag(in_flight_rdd.collect()) == bag(make_rows("old", ONE))
    assert [row.status for row in report_df.collect()] == [
        "published",
        "published",
        "kept_original",
        "missing_live",
    ]


def test_rollback_writes_no_data_and_allows_republishing(places, tmp_path):
    live, _, backup = places
    files_before = data_files(tmp_path)
    publish_partitions(*places, [ONE, TWO])
    for job in (publish_partitions, swap_partitions):
        with pytest.raises(BackupExistsError, match=ONE):
            job(*places, [ONE, THREE])

    files_after_publish = data_files(tmp_path)
    assert roll_back_publication(live, backup, [ONE, THREE]) == [ONE]
    assert (
        files_before.items() <= files_after_publish.items()
        and data_files(tmp_path) == files_after_publish
    )
    live.refresh()
    assert bag(live.read()) == bag(make_rows("old", ONE, THREE) + make_rows("new", TWO))
    assert publish_partitions(*places, ONE).first().status == "published"


def test_mismatched_copy_is_not_published_and_differences_are_reported(spark, places):
    publication = Publication(*places, [ONE, TWO])
    publication.prepare()
    publication.copies.replace(
        make_df(
            spark, DAY_TABLE_SCHEMA, [("new", 1, None, TWO), ("stray", None, None, TWO)]
        )
    )
    published, rejected = publication.publish().collect()
    assert (published.status, rejected[1:4]) == ("published", ("refused_copy", 2, 1))
    assert bag(spark.read.parquet(rejected.differences)) == bag(
        [
            ("new", 1, None, TWO, 2, 1),
            ("new", 2, None, TWO, 1, 0),
            ("stray", None, None, TWO, 0, 1),
        ]
    )
    assert bag(places[0].read()) == bag(
        make_rows("new", ONE) + make_rows("old", TWO, THREE)
    )


@pytest.mark.parametrize(
    ("go_on", "name"), [(finish_publication, "new"), (roll_back_publication, "old")]
)
def test_publication_interrupted_between_partitions_can_finish_or_roll_back(
    places, monkeypatch, go_on, name
):
    live, _, backup = places
    original_relocate = live.relocate

    def interrupt_on_second_day(day, location):
        if day == TWO:
            raise KeyboardInterrupt
        original_relocate(day, location)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(live, "relocate", interrupt_on_second_day)
        publish_partitions(*places, [ONE, TWO])
    assert go_on(live, backup, [ONE, TWO]) == [ONE, TWO]
    assert bag(live.read([ONE, TWO])) == bag(make_rows(name, ONE, TWO))


def test_rollback_fails_if_original_files_changed(spark, places, tmp_path):
    live, _, backup = places
    publish_partitions(*places, [ONE, TWO])
    make_day_table(spark, "folder", tmp_path / "live 100%", make_rows("intruder", TWO))
    with pytest.raises(CopyMismatchError, match=TWO):
        roll_back_publication(live, backup, [ONE, TWO])
    assert bag(live.read([ONE, TWO])) == bag(make_rows("new", ONE, TWO))


def test_other_jobs_use_new_partition_location(spark, places, tmp_path):
    live, staged, backup = places
    publish_partitions(*places, [ONE, TWO])
    assert accept_publication(live, backup, [ONE, TWO]) == [
        live.day_path(ONE),
        live.day_path(TWO),
    ]
    staged.replace(make_df(spark, DAY_TABLE_SCHEMA, make_rows("newer", ONE)))
    swap_partitions(*places, ONE)
    assert (bag(live.read([ONE])), bag(backup.read())) == (
        bag(make_rows("newer", ONE)),
        bag(make_rows("new", ONE)),
    )

    make_df(spark, "name string, origin string", [("x", "y")]).write.parquet(
        live.location_of(TWO), mode="append"
    )
    live.refresh()
    with pytest.raises(SchemaMismatchError, match="origin"):
        backup_partitions(live, backup, TWO)
    drop_partitions(live, TWO)
    make_day_table(spark, "folder", tmp_path / "live 100%", make_rows("late", FOUR))
    assert recover_partitions(live) == [FOUR]
    assert bag(live.read()) == bag(
        make_rows("newer", ONE) + make_rows("old", THREE) + make_rows("late", FOUR)
    )


@pytest.mark.parametrize("layout", ["orc", "buckets"])
def test_publish_and_compaction_reject_orc_and_bucketed_tables(
    spark, places, tmp_path, layout
):
    table_name = f"t_{uuid.uuid4().hex}"
    writer = make_df(spark, DAY_TABLE_SCHEMA, make_rows("old", ONE)).write
    writer = writer.format("orc") if layout == "orc" else writer.bucketBy(2, "name")
    writer.saveAsTable(
        table_name, partitionBy="partition_day", path=str(tmp_path / "other")
    )
    live = CatalogTable(spark, table_name)
    with pytest.raises(InvalidArgument, match=table_name):
        publish_partitions(live, *places[1:], ONE)
    with pytest.raises(InvalidArgument, match=table_name):
        compact_partitions(live)
    assert bag(live.read()) == bag(make_rows("old", ONE))


def test_published_partition_can_be_compacted_during_read_and_rolled_back(
    spark, places
):
    live, _, backup = places
    publish_partitions(*places, ONE)
    with pytest.raises(BackupExistsError, match=ONE):
        republish_partitions(live, backup, ONE)
    accept_publication(live, backup, ONE)
    live.append(make_df(spark, DAY_TABLE_SCHEMA, make_rows("late", ONE)))
    expected_rows = bag(live.read())
    uncompacted_files = set(live.read([ONE]).inputFiles())
    in_flight_rdd = live.read().rdd
    in_flight_rdd.getNumPartitions()

    report_df = republish_partitions(live, backup, [ONE, THREE, FOUR])
    assert [row.status for row in report_df.collect()] == [
        "published",
        "published",
        "missing_live",
    ]
    assert bag(live.read()) == bag(in_flight_rdd.collect()) == expected_rows
    assert len(live.read([ONE]).inputFiles()) == 1 < len(uncompacted_files)
    roll_back_publication(live, backup, ONE)
    assert set(live.read([ONE]).inputFiles()) == uncompacted_files


def test_rewrite_that_loses_rows_is_not_published(places, monkeypatch):
    (live, _, backup), original_append = places, ParquetFolder.append
    lossy_filter = f"partition_day = '{ONE}' OR input_counter = 1"
    monkeypatch.setattr(
        ParquetFolder,
        "append",
        lambda folder, df: original_append(folder, df.filter(lossy_filter)),
    )
    report_df = republish_partitions(live, backup, [ONE, TWO])
    assert [row[1:4] for row in report_df.collect()] == [
        ("published", 0, 0),
        ("refused_copy", 1, 0),
    ]
    assert bag(live.read()) == bag(make_rows("old", ONE, TWO, THREE))
