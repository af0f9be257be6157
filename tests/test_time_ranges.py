"""Tests that time range pruning limits the rows scanned for small updates without missing matches."""

import random

import pytest
from pyspark.sql import functions as F

from daymend.errors import InvalidArgument
from daymend.operators.time_ranges import TimeRanges, compute_time_ranges
from daymend.plans import index_sync
from daymend.plans.index_load import build_reading_documents
from daymend.schemas import READINGS_SCHEMA
from daymend.sources.keyed import KeyedTable
from daymend.sources.partitioned import ParquetFolder
from daymend.streaming import cleaning
from daymend.streaming.feeds import run_available_now, read_feed
from tests.support import bag, make_df, get_plan_metric, readings

NOON_EPOCH_S = 1731067200
SECONDS_PER_DAY = 86_400


def times(spark, values):
    return make_df(spark, "`at.s` long", [(value,) for value in values])


def decoded(df) -> int:
    return sum(get_plan_metric(df, "Scan", "numOutputRows"))


def spy_on_scans(monkeypatch, module, func_name) -> list[int]:
    """Patch a function and return a list that records the rows scanned for its first argument on each call."""
    original = getattr(module, func_name)
    scan_counts = []

    def spy(df, *args):
        scan_counts.append(decoded(df))
        return original(df, *args)

    monkeypatch.setattr(module, func_name, spy)
    return scan_counts


@pytest.mark.parametrize("max_ranges", [1, 3, 32])
def test_ranges_cover_all_timestamps_including_outliers(spark, max_ranges):
    rng = random.Random(max_ranges)
    outliers = [
        rng.choice([-1, 1]) * rng.getrandbits(rng.randint(1, 63)) for _ in range(500)
    ]
    df = times(
        spark,
        [
            *range(NOON_EPOCH_S, NOON_EPOCH_S + 600),
            *outliers,
            -(2**63),
            2**63 - 1,
            0,
            0,
            None,
        ],
    )
    time_ranges = compute_time_ranges(df, "at.s", max_ranges)
    assert len(time_ranges.ranges) == max_ranges
    assert bag(df.filter(time_ranges.holds("at.s"))) == bag(df)


def test_late_rows_and_clock_resets_get_separate_ranges(spark):
    df = times(
        spark,
        [
            *range(NOON_EPOCH_S, NOON_EPOCH_S + 600),
            NOON_EPOCH_S - SECONDS_PER_DAY,
            *range(0, 10 * SECONDS_PER_DAY, 2 * SECONDS_PER_DAY),
        ],
    )
    expected = [
        (0, 8 * SECONDS_PER_DAY),
        (NOON_EPOCH_S - SECONDS_PER_DAY, NOON_EPOCH_S - SECONDS_PER_DAY),
        (NOON_EPOCH_S, NOON_EPOCH_S + 599),
    ]
    assert compute_time_ranges(df, "at.s", 3) == TimeRanges(expected, False)


@pytest.mark.parametrize("values", [[], [None]])
def test_empty_or_all_null_input_covers_no_timestamps(spark, values):
    time_ranges = compute_time_ranges(times(spark, values), "at.s")
    assert bag(times(spark, [0, None]).filter(time_ranges.holds("at.s"))) == bag(
        times(spark, values)
    )
    with pytest.raises(InvalidArgument):
        compute_time_ranges(times(spark, values), "at.s", 0)


def test_streaming_dedup_scans_small_fraction_of_day_partition(
    spark, tmp_path, monkeypatch
):
    def make_readings(ids_df):
        timestamp_col = F.when(F.col("id") % 1000 == 0, F.col("id")).when(
            F.col("id") != 7, NOON_EPOCH_S + F.floor(F.col("id") / 10)
        )
        return ids_df.select(
            "id",
            timestamp_col.alias("timestamp_s"),
            F.lit("20241108").alias("partition_day"),
        )

    full_day_df = make_readings(spark.range(400_000).orderBy(F.xxhash64("id")))
    target = ParquetFolder(spark, str(tmp_path / "distinct"), full_day_df.schema)
    scan_counts = spy_on_scans(monkeypatch, cleaning, "rows_that_may_match")
    for batch_df in (
        full_day_df,
        make_readings(
            spark.range(399_900, 400_100).union(
                make_df(spark, "id long", [(7,), (5000,)])
            )
        ),
    ):
        batch_df.write.parquet(str(tmp_path / "inbox"), mode="append")
        stream_df = read_feed(spark, str(tmp_path / "inbox"), full_day_df.schema)
        run_available_now(
            spark,
            cleaning.dedup_stream(stream_df, target, str(tmp_path / "checkpoint")),
        )

    assert tuple(target.read().agg(F.count("*"), F.count_distinct("id")).first()) == (
        400_100,
        400_100,
    )
    assert 0 < scan_counts[-1] <= 60_000


def test_sync_scans_only_partitions_overlapping_swapped_partition_in_time(
    spark, tmp_path, monkeypatch
):
    def make_day_rows(day_offset, second_offsets):
        partition_day = f"202411{10 + day_offset}"
        return [
            {
                "timestamp_s": NOON_EPOCH_S + day_offset * SECONDS_PER_DAY + second,
                "partition_day": partition_day,
            }
            for second in second_offsets
        ]

    late_row = {"timestamp_s": NOON_EPOCH_S + 5, "partition_day": "20241130"}
    live_table = ParquetFolder(spark, str(tmp_path / "live"), READINGS_SCHEMA)
    index = KeyedTable(spark, str(tmp_path / "index"))
    live_table.append(
        readings(
            spark,
            [
                late_row,
                *(
                    row
                    for day_offset in range(12)
                    for row in make_day_rows(day_offset, range(50))
                ),
            ],
        ).coalesce(1)
    )
    index.publish(build_reading_documents(live_table.read()))
    live_table.replace(readings(spark, make_day_rows(0, range(2, 51))))

    scan_counts = spy_on_scans(monkeypatch, index_sync, "matching_rows")
    index_sync.sync_after_swap(index, live_table, "20241110")
    assert bag(index.read()) == bag(build_reading_documents(live_table.read()))
    assert scan_counts == [50, 50]
