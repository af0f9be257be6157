"""Tests for the streaming jobs across micro-batches, including micro-batch replay after a crash."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymend.errors import InvalidArgument
from daymend.schemas import INVOICE_PATCHES_SCHEMA, PATCH_FIELDS_SCHEMA, READINGS_SCHEMA
from daymend.sources.keyed import KeyedTable
from daymend.sources.partitioned import ParquetFolder
from daymend.streaming import cleaning, documents, monitors
from daymend.streaming.feeds import run_available_now, read_feed
from tests.support import (
    DAY_TABLE_SCHEMA,
    bag,
    make_day_table,
    make_df,
    count_spark_jobs,
    readings,
)

NOON_EPOCH_S = 1731067200
SECONDS_PER_DAY = 86_400


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the source directory and run a job from its checkpoint until all available data is processed."""

    def run(job, df):
        df.coalesce(1).write.parquet(str(tmp_path / "inbox"), mode="append")
        return run_available_now(
            spark,
            job(
                read_feed(spark, str(tmp_path / "inbox"), df.schema),
                str(tmp_path / "checkpoint"),
            ),
        )

    return run


@pytest.fixture
def crash_after(deliver, monkeypatch):
    """Deliver rows, but raise after the given method completes so that the next run replays the micro-batch."""

    def run(target, method_name, job, df):
        original = getattr(target, method_name)

        def call_then_raise(*args):
            original(*args)
            raise OSError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(target, method_name, call_then_raise)
            deliver(job, df)

    return run


@contextmanager
def other_buckets_damaged(table, folder, condition):
    """Temporarily corrupt every snapshot file with no row matching ``condition``, so that reading it fails."""
    matching_files = {
        path.rpartition("/")[2]
        for (path,) in table.read()
        .filter(condition)
        .select(F.input_file_name())
        .collect()
    }
    other_files = {
        path: path.read_bytes()
        for path in folder.glob("*/*.parquet")
        if path.name not in matching_files
    }
    assert (len(matching_files), len(other_files)) == (1, 7)
    for path in other_files:
        path.write_bytes(b"made-up damage")
    yield
    for path, content in other_files.items():
        path.write_bytes(content)


def test_dedup_stream_summarizes_edge_case_micro_batch_in_one_pass(
    spark, tmp_path, deliver
):
    def job(stream, checkpoint):
        return cleaning.dedup_stream(stream, target, checkpoint)

    target = ParquetFolder(spark, str(tmp_path / "distinct"), READINGS_SCHEMA)
    null_ts_rows = [{}, {"session_key": ""}, {"session_key": None, "device_id": None}]
    timestamped_rows = [{"timestamp_s": ts} for ts in (NOON_EPOCH_S, -(2**63))] + [
        {"timestamp_s": NOON_EPOCH_S, "partition_day": "20241109"}
    ]
    deliver(job, readings(spark, null_ts_rows).limit(0))
    new_partition_jobs = count_spark_jobs(
        spark, lambda: deliver(job, readings(spark, null_ts_rows * 2))
    )
    existing_partition_jobs = count_spark_jobs(
        spark,
        lambda: deliver(job, readings(spark, (null_ts_rows + timestamped_rows) * 2)),
    )

    assert bag(target.read()) == bag(readings(spark, null_ts_rows + timestamped_rows))
    # Spark jobs: input write 1, cache 1, batch summary 2, append 3; time ranges add 2 and the Bloom filter adds 4.
    assert 1 < new_partition_jobs <= 7 and existing_partition_jobs <= 13


def test_repair_stream_reports_each_micro_batch_and_output_is_read_via_sink_log(
    spark, tmp_path, deliver
):
    def job(stream, checkpoint):
        return cleaning.repair_stream(stream, str(tmp_path / "staged"), checkpoint)

    df = readings(spark, [{}, {}, {"input_counter": 900}])
    assert [cleaning.log_repair_counts(deliver(job, df)) for _ in range(2)] == [
        [(0, 3, 2)],
        [(1, 3, 2)],
    ]
    df.drop("partition_day").write.parquet(
        str(tmp_path / "staged" / "partition_day=20241108"), mode="append"
    )
    staged = ParquetFolder(spark, str(tmp_path / "staged"), READINGS_SCHEMA)
    assert staged.row_counts() == {"20241108": 4}
    with pytest.raises(InvalidArgument):
        staged.replace(df)


def test_replayed_micro_batch_adds_no_duplicates(spark, tmp_path, deliver, crash_after):
    target = ParquetFolder(spark, str(tmp_path / "distinct"), READINGS_SCHEMA)

    def job(stream, checkpoint):
        return cleaning.dedup_stream(stream, target, checkpoint)

    crash_after(target, "append", job, readings(spark, [{}, {}, {"timestamp_s": 1}]))
    deliver(job, readings(spark, [{}, {"timestamp_s": 2}]))
    assert bag(target.read().select("timestamp_s")) == bag([(None,), (1,), (2,)])


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_micro_batch_deduplicates_against_previously_appended_rows(
    spark, tmp_path, deliver, kind
):
    old_row = ("old", 1, 1, "20240101")
    new_row = ("new", 1, 1, "20240101")
    target = make_day_table(spark, kind, tmp_path / "distinct", [old_row])
    for _ in range(2):
        deliver(
            lambda stream, checkpoint: cleaning.dedup_stream(
                stream, target, checkpoint
            ),
            make_df(spark, DAY_TABLE_SCHEMA, [old_row, new_row]),
        )
        assert bag(target.read()) == bag([old_row, new_row])


def test_null_timestamp_does_not_advance_watermark(spark, tmp_path, deliver):
    dedup = cleaning.ExpiringDedup(spark, str(tmp_path / "dedup"), READINGS_SCHEMA)
    midnight = NOON_EPOCH_S - SECONDS_PER_DAY // 2
    df = readings(
        spark, [{"timestamp_s": ts} for ts in (midnight - 60, midnight + 60, None)]
    )
    for _ in range(3):
        deliver(dedup.writer, df)
    output_df = dedup.passed().select("micro_batch", "timestamp_s")
    assert bag(output_df) == bag([(0, midnight - 60), (0, midnight + 60), (0, None)])


def test_keys_expire_without_dropping_late_or_future_dated_readings(
    spark, tmp_path, deliver, crash_after
):
    dedup = cleaning.ExpiringDedup(spark, str(tmp_path / "dedup"), READINGS_SCHEMA)

    def make_readings(day, *timestamps):
        return readings(
            spark, [{"timestamp_s": ts, "partition_day": day} for ts in timestamps]
        )

    far_future = NOON_EPOCH_S + 9999 * SECONDS_PER_DAY
    deliver(
        dedup.writer, make_readings("20241108", NOON_EPOCH_S, NOON_EPOCH_S, far_future)
    )
    crash_after(
        dedup,
        "_pass_on",
        dedup.writer,
        make_readings(
            "20241111", NOON_EPOCH_S, far_future, NOON_EPOCH_S + 3 * SECONDS_PER_DAY
        ),
    )
    deliver(
        dedup.writer,
        make_readings("20241111", NOON_EPOCH_S, NOON_EPOCH_S + 3 * SECONDS_PER_DAY, 5),
    )

    output_df = dedup.passed().select("micro_batch", "timestamp_s")
    assert bag(output_df) == bag(
        [
            (0, NOON_EPOCH_S),
            (0, far_future),
            (1, NOON_EPOCH_S + 3 * SECONDS_PER_DAY),
            (2, NOON_EPOCH_S),
            (2, 5),
        ]
    )
    assert bag(dedup.remembered(2).select("timestamp_s")) == bag(
        [(far_future,), (NOON_EPOCH_S + 3 * SECONDS_PER_DAY,)]
    )


def test_late_row_merges_two_episodes_and_is_counted_once(
    spark, tmp_path, deliver, crash_after
):
    table = KeyedTable(spark, str(tmp_path / "episodes"), monitors.EPISODE_KEY)

    def job(stream, checkpoint):
        return monitors.fault_episodes(stream, table, checkpoint)

    def make_failing_readings(day, *timestamps):
        return readings(
            spark,
            [
                {"timestamp_s": ts, "input_counter": 900, "partition_day": day}
                for ts in timestamps
            ],
        )

    deliver(job, make_failing_readings("20241109", 0, 7200, 20_000))
    assert monitors.read_current_episodes(table).count() == 3
    crash_after(table, "put", job, make_failing_readings("20241108", 3600))
    deliver(job, make_failing_readings("20241109", 20_000))
    assert bag(monitors.read_current_episodes(table)) == bag(
        [
            (1, 0, 7200, 3, ["20241108", "20241109"]),
            (1, 20_000, 20_000, 2, ["20241109"]),
        ]
    )


def test_episode_merge_reads_only_matching_device_bucket(spark, tmp_path, deliver):
    folder = tmp_path / "episodes"
    bucket_options = {"buckets": 8, "bucket_keys": monitors.EPISODE_BUCKET_KEY}

    def deliver_faults(table, devices, *timestamps):
        rows = [
            {"device_id": device, "timestamp_s": ts, "input_counter": 900}
            for device in devices
            for ts in timestamps
        ]
        deliver(
            lambda stream, checkpoint: monitors.fault_episodes(
                stream, table, checkpoint
            ),
            readings(spark, rows),
        )

    deliver_faults(
        KeyedTable(spark, str(folder), monitors.EPISODE_KEY, **bucket_options),
        range(100),
        0,
        7200,
    )
    reopened = KeyedTable(spark, str(folder), monitors.EPISODE_KEY)
    with other_buckets_damaged(reopened, folder, "device_id = 7"):
        deliver_faults(reopened, [7], 3600)
    expected = [
        (7, 0, 7200),
        *((device, ts, ts) for device in range(100) if device != 7 for ts in (0, 7200)),
    ]
    for _ in range(2):
        assert bag(
            monitors.read_current_episodes(reopened).select(
                "device_id", "start_s", "end_s"
            )
        ) == bag(expected)
        assert (
            reopened.lookup(make_df(spark, "start_s long, device_id long", [(0, 7)]))
            .first()
            .end_s
            == 7200
        )
        reopened.compact()
    with pytest.raises(InvalidArgument):
        KeyedTable(
            spark, str(folder), monitors.EPISODE_KEY, buckets=8, bucket_keys=["end_s"]
        )


@pytest.mark.parametrize("whole", [True, False])
def test_streaming_document_merge_reads_only_matching_bucket(
    spark, tmp_path, deliver, whole
):
    index = KeyedTable(spark, str(tmp_path / "index"), buckets=8)
    rejects_path = str(tmp_path / "rejects")
    index.publish(
        make_df(
            spark,
            "id string, status string",
            [(str(number), "stored") for number in range(100)],
        )
    )
    patch_schema = StructType([PATCH_FIELDS_SCHEMA["status"]])
    with other_buckets_damaged(index, tmp_path / "index", "id = '7'"):
        if whole:
            df = make_df(spark, "seq long, id string, status string", [(1, "7", "new")])
            deliver(
                lambda stream, checkpoint: documents.replace_stream(
                    stream, index, rejects_path, checkpoint
                ),
                df,
            )
        else:
            df = make_df(
                spark, INVOICE_PATCHES_SCHEMA, [(1, '{"id":7,"status":"new"}')]
            )
            deliver(
                lambda stream, checkpoint: documents.patch_stream(
                    stream, index, patch_schema, rejects_path, checkpoint
                ),
                df,
            )
    expected = (
        (str(number), "new" if number == 7 else "stored") for number in range(100)
    )
    assert bag(index.read().select("id", "status")) == bag(expected)


def test_window_counts_are_idempotent_on_micro_batch_replay(
    spark, tmp_path, deliver, crash_after
):
    table = KeyedTable(spark, str(tmp_path / "windows"), monitors.WINDOW_KEY)

    def job(stream, checkpoint):
        return monitors.fault_windows(stream, table, checkpoint)

    crash_after(table, "put", job, readings(spark, [{"timestamp_s": -1}]))
    deliver(job, readings(spark, [{"timestamp_s": 0, "output_counter": 900}]))
    assert bag(table.read()) == bag(
        [(1, -2700, 2, 1), (1, -1800, 2, 1), (1, -900, 2, 1), (1, 0, 1, 1)]
    )


def test_late_document_does_not_overwrite_newer_version(
    spark, tmp_path, deliver, crash_after
):
    index = KeyedTable(spark, str(tmp_path / "index"))
    rejects_path = str(tmp_path / "rejects")
    index.publish(make_df(spark, "id string, status string", [("a", "stored")]))

    def job(stream, checkpoint):
        return documents.replace_stream(stream, index, rejects_path, checkpoint)

    batch_schema = "seq long, id string, status string"
    crash_after(
        index,
        "put",
        job,
        make_df(spark, batch_schema, [(5, "a", "newer"), (6, None, "no id")]),
    )
    deliver(
        job, make_df(spark, batch_schema, [(4, "a", "older"), (-1, "b", "created")])
    )
    assert bag(index.read()) == bag([("a", "newer", 5), ("b", "created", -1)])
    assert spark.read.parquet(rejects_path).count() == 1


def test_late_patch_updates_only_fields_not_set_by_newer_patches(
    spark, tmp_path, deliver
):
    index = KeyedTable(spark, str(tmp_path / "index"))
    rejects_path = str(tmp_path / "rejects")
    index.publish(
        make_df(
            spark, "id string, status string, note string", [("1", "stored", "stored")]
        )
    )
    patch_schema = StructType(
        [PATCH_FIELDS_SCHEMA["status"], PATCH_FIELDS_SCHEMA["note"]]
    )

    def job(stream, checkpoint):
        return documents.patch_stream(
            stream, index, patch_schema, rejects_path, checkpoint
        )

    deliver(
        job,
        make_df(
            spark,
            INVOICE_PATCHES_SCHEMA,
            [(9, '{"id":1,"status":null,"note":5}'), (8, '{"id":2}')],
        ),
    )
    deliver(
        job,
        make_df(
            spark,
            INVOICE_PATCHES_SCHEMA,
            [(3, '{"id":"1","status":"late","note":"late"}'), (2, None)],
        ),
    )
    assert bag(index.read().select("status", "note", "status_seq", "note_seq")) == bag(
        [(None, "late", 9, 3)]
    )
    assert bag(spark.read.parquet(rejects_path).select("seq", "reason")) == bag(
        [(8, "unknown_id"), (2, "no_usable_id")]
    )


def test_patch_stream_parses_large_number_correctly(spark, tmp_path, deliver):
    index = KeyedTable(spark, str(tmp_path / "index"))
    patch_schema = StructType.fromDDL("rate double")
    index.publish(make_df(spark, "id string, rate double", [("1", 0.0)]))
    deliver(
        lambda stream, checkpoint: documents.patch_stream(
            stream, index, patch_schema, str(tmp_path / "rejects"), checkpoint
        ),
        make_df(
            spark,
            INVOICE_PATCHES_SCHEMA,
            [(1, '{"id":1,"rate":12345678901234567890.5}')],
        ),
    )
    assert index.read().first().rate == 1.2345678901234567e19
