"""Tests that the hash tree diff finds exactly the rows that differ between two copies without shuffling the rest."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from daymend.errors import CopyMismatchError, SchemaMismatchError
from daymend.operators.hash_tree import locate_differences
from daymend.operators.partitions import backup_partitions
from tests.support import (
    DAY_TABLE_SCHEMA,
    bag,
    make_day_table,
    make_df,
    get_plan_metric,
)

DAY = "20240101"


@pytest.mark.parametrize("sizes", [{}, {"level_bits": 3, "leaf_rows": 4}])
def test_differences_match_multiset_comparison(spark, sizes):
    rng = random.Random(0)
    names = [None, "", "a"]
    values = [None, 0, 1, 2, 3]
    days = [DAY, "20240102"]
    source_rows = [
        (rng.choice(names), *rng.choices(values, k=2), rng.choice(days))
        for _ in range(400)
    ]
    altered_rows = [(name, b, a, day) for name, a, b, day in source_rows[:3]]
    copy_rows = [
        *source_rows[7:],
        *source_rows[-2:] * 2,
        *altered_rows,
        ("a", 1, 1, "20240103"),
    ]
    source_counts = Counter(source_rows)
    copy_counts = Counter(copy_rows)
    reordered_df = make_df(spark, DAY_TABLE_SCHEMA, copy_rows).select(
        *reversed(DAY_TABLE_SCHEMA.names)
    )
    diff_df = locate_differences(
        make_df(spark, DAY_TABLE_SCHEMA, source_rows), reordered_df, **sizes
    )
    assert bag(diff_df) == bag(
        (*row, source_counts[row], copy_counts[row])
        for row in source_counts | copy_counts
        if source_counts[row] != copy_counts[row]
    )


def test_shuffles_only_differing_buckets_despite_skew(spark):
    value = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("value")
    source_df, copy_df = (
        df.select(value, F.lit(DAY).alias("partition_day"))
        for df in (
            spark.range(300_000),
            spark.range(300_000).filter("id NOT IN (3, 7, 200000)"),
        )
    )
    diff_df = locate_differences(source_df, copy_df, level_bits=8)
    assert bag(diff_df) == bag(
        [(-1, DAY, 100_000, 99_999), (7, DAY, 1, 0), (200_000, DAY, 1, 0)]
    )
    assert sum(get_plan_metric(diff_df, "Exchange", "shuffleRecordsWritten")) < 100


def test_equal_and_empty_copies_have_no_differences_and_map_order_is_ignored(spark):
    schema = "attrs map<string,int>, partition_day string"
    source_df = make_df(spark, schema, [([("a", 1), ("b", 2)], DAY), (None, DAY)])
    copy_df = make_df(spark, schema, [([("b", 2), ("a", 1)], DAY), ([("a", 1)], DAY)])
    assert bag(locate_differences(source_df, copy_df)) == bag(
        [(None, DAY, 1, 0), ({"a": 1}, DAY, 0, 1)]
    )
    assert (
        locate_differences(source_df, source_df).isEmpty()
        and locate_differences(source_df.limit(0), copy_df.limit(0)).isEmpty()
    )
    with pytest.raises(SchemaMismatchError):
        locate_differences(source_df, copy_df.drop("attrs"))


def test_failed_backup_verification_reports_mismatched_rows(
    spark, tmp_path, monkeypatch
):
    live = make_day_table(
        spark, "catalog", tmp_path / "live", [("a", i, None, DAY) for i in range(50)]
    )
    backup = make_day_table(spark, "folder", tmp_path / "backup")
    monkeypatch.setattr(
        backup,
        "replace",
        lambda df, write=backup.replace: write(df.filter("input_counter <> 7")),
    )
    with pytest.raises(CopyMismatchError) as exc_info:
        backup_partitions(live, backup, DAY)
    assert bag(spark.read.parquet(exc_info.value.differences)) == bag(
        [("a", 7, None, DAY, 1, 0)]
    )
