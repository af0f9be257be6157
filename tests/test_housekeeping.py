"""Tests that backup release and index sync make only changes that are verified to be safe."""

import logging

import pytest
from pyspark.sql import functions as F

from daymend.errors import BackupExistsError
from daymend.plans import index_sync
from daymend.plans.housekeeping import release_backups
from daymend.plans.index_load import build_reading_documents
from daymend.plans.index_sync import sync_after_swap
from daymend.plans.swap import swap_partitions
from daymend.schemas import READINGS_SCHEMA
from daymend.session import scoped_settings
from daymend.sources.keyed import KeyedTable
from daymend.sources.partitioned import ParquetFolder
from daymend.sources.scratch import materialize
from tests.support import bag, make_day_table, get_plan_metric, readings

A, B, C = "20250101", "20250102", "20250103"


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_releases_backup_only_if_swap_just_removed_duplicates_and_invalid_rows(
    spark, tmp_path, kind
):
    original_rows = [
        ("x", 1, None, A),
        ("x", 1, None, A),
        ("y", 900, 0, A),
        ("x", 1, 1, B),
        ("y", 1, 1, B),
        ("x", 1, 1, C),
    ]
    cleaned_rows = [("x", 1, None, A), ("x", 1, 1, B), ("x", 1, 1, C), ("x", 1, 1, C)]
    live = make_day_table(spark, "folder", tmp_path / "live", original_rows)
    staged = make_day_table(spark, "folder", tmp_path / "staged", cleaned_rows)
    backup = make_day_table(spark, kind, tmp_path / "backup")
    swap_partitions(live, staged, backup, [A, B, C])

    expected_retained = [(B, "kept", 2, 1, 1, 0, 2), (C, "kept", 1, 2, 0, 1, 1)]
    assert bag(release_backups(live, backup)) == bag(
        [(A, "released", 3, 1, 0, 0, 0), *expected_retained]
    )
    assert bag(release_backups(live, backup)) == bag(expected_retained)
    assert (backup.days(), bag(live.read())) == ([B, C], bag(cleaned_rows))
    assert swap_partitions(live, staged, backup, A).first().status == "promoted"
    with pytest.raises(BackupExistsError):
        swap_partitions(live, staged, backup, B)


def test_sync_updates_only_documents_changed_by_swap(spark, tmp_path):
    def make_readings(*rows):
        columns = ("session_key", "partition_day", "input_octets")
        return readings(
            spark, [{"timestamp_s": 5} | dict(zip(columns, values)) for values in rows]
        )

    live = ParquetFolder(spark, str(tmp_path / "live"), READINGS_SCHEMA)
    index = KeyedTable(spark, str(tmp_path / "index"))
    live.append(
        make_readings(
            ("same", A, 1),
            ("gone", A, 1),
            ("changed", A, 1),
            ("elsewhere", A, 9),
            ("elsewhere", B, 2),
        )
    )
    index.publish(build_reading_documents(live.read()))
    live.replace(make_readings(("same", A, 1), ("changed", A, 2), ("new", A, 1)))

    assert bag(sync_after_swap(index, live, A)) == bag(
        [
            ("1:5:gone", "deleted"),
            ("1:5:changed", "replaced"),
            ("1:5:elsewhere", "replaced"),
            ("1:5:new", "created"),
        ]
    )
    assert sync_after_swap(index, live, A).isEmpty()
    expected = bag(build_reading_documents(live.read()))
    assert bag(index.read()) == expected
    index.compact()
    assert bag(index.read()) == expected


def test_sync_handles_null_and_duplicate_keys_and_scans_affected_keys_once(
    spark, tmp_path, monkeypatch, caplog
):
    def make_readings(*rows):
        columns = ("device_id", "timestamp_s", "session_key", "partition_day")
        return readings(spark, [dict(zip(columns, values)) for values in rows * 2])

    def spy_materialize(changes_df, purpose):
        materialized_df = materialize(changes_df, purpose)
        scan_row_counts.extend(get_plan_metric(changes_df, "Scan", "numOutputRows"))
        return materialized_df

    null_key_rows = [(None, 2, "k", A), (1, None, "k", A), (1, 2, None, A)]
    scan_row_counts = []
    live = ParquetFolder(spark, str(tmp_path / "live"), READINGS_SCHEMA)
    index = KeyedTable(spark, str(tmp_path / "index"))
    live.append(
        make_readings(
            *null_key_rows,
            (1, 2, "", A),
            (1, 2, None, B),
            (1, 2, "3:k", B),
            (1, 23, "k", B)
        )
    )
    index.publish(build_reading_documents(live.read()))
    live.replace(
        make_readings(
            *null_key_rows, (1, 2, "3:k", A), (12, 3, "k", A), (-1, -2, ":", A)
        )
    )

    monkeypatch.setattr(index_sync, "materialize", spy_materialize)
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), caplog.at_level(logging.INFO):
        changes_df = sync_after_swap(index, live, [A, C])
    assert bag(changes_df) == bag(
        [("1:2:", "deleted"), ("12:3:k", "created"), ("-1:-2::", "created")]
    )
    assert "2 documents created, 0 replaced, 1 deleted" in caplog.text
    assert bag(index.read()) == bag(build_reading_documents(live.read()))
    # One scan each for the index, the readings and the affected keys.
    assert len(scan_row_counts) == 3
    assert sync_after_swap(index, live, C).isEmpty()


def test_sync_reads_full_rows_only_from_partitions_with_affected_keys(spark, tmp_path):
    live = ParquetFolder(spark, str(tmp_path / "live"), READINGS_SCHEMA)
    index = KeyedTable(spark, str(tmp_path / "index"))
    live.append(
        readings(
            spark,
            [
                {"timestamp_s": ts, "partition_day": day}
                for ts, day in ((1, A), (1, B), (2, C))
            ],
        )
    )
    index.publish(build_reading_documents(live.read([B, C])))
    # Write input_octets with the wrong type so that reading it from partition C would fail.
    corrupt_df = readings(spark, [{"timestamp_s": 2}]).withColumn(
        "input_octets", F.lit("made-up damage")
    )
    corrupt_df.drop("partition_day").write.parquet(live.day_path(C), mode="overwrite")
    live.append(readings(spark, [{"timestamp_s": 3, "partition_day": A}]))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert bag(sync_after_swap(index, live, A)) == bag([("1:3:k", "created")])
