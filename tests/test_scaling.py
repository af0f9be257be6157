"""Tests for the physical plan properties that the jobs need to scale on a large cluster."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from daymend.audits.counters import spikes_below_limit
from daymend.errors import InvalidArgument
from daymend.operators.cleaning import filter_counters, scan_partition
from daymend.operators.dedup import rows_that_may_match
from daymend.operators.documents import upsert_documents
from daymend.operators.joins import null_safe_join
from daymend.plans.dedup import dedup_partitions
from daymend.plans.index_load import load_by_upsert
from daymend.queries import cleaning, documents, duplicates
from daymend.session import scoped_settings
from daymend.sources import scratch
from daymend.sources.keyed import KeyedTable
from daymend.sources.partitioned import cluster_by_day
from tests.support import (
    bag,
    make_day_table,
    get_final_plan,
    make_df,
    get_plan_metric,
    readings,
)

# Lower the AQE thresholds so that a few megabytes count as a skewed partition.
SKEW_SENSITIVE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
}


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(60_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("payload")
    )


def test_repair_uses_partition_pruning_and_predicate_pushdown_without_shuffle(
    spark, tmp_path
):
    live = make_day_table(
        spark, "catalog", tmp_path, [("a", 1, 1, "20240101"), ("b", 1, 1, "20240102")]
    )
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(filter_counters(scan_partition(live, "20240101")))
    assert re.search(r"PartitionFilters: \[[^]]*20240101", plan)
    assert "Or(IsNull(input_counter),LessThan(input_counter,900))" in plan
    assert "Exchange" not in plan


def test_join_to_aggregate_uses_skew_join(spark, hot_rows):
    with scoped_settings(spark, SKEW_SENSITIVE_CONF):
        assert "skew=true" in get_final_plan(
            null_safe_join(hot_rows, hot_rows.groupBy("key").count(), ["key"], "left")
        )


def test_skewed_partition_is_written_by_multiple_tasks(spark, hot_rows):
    with scoped_settings(spark, SKEW_SENSITIVE_CONF):
        clustered_rows = (
            cluster_by_day(hot_rows, "key")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert len({row.task for row in clustered_rows if row.key == 0}) > 1


@pytest.mark.parametrize(
    "query",
    [
        duplicates.dedup_rows,
        duplicates.dedup_by_key,
        duplicates.dedup_across_days_keep_first,
        documents.assign_document_ids,
    ],
)
def test_dedup_shuffles_once_after_partial_aggregation(spark, odd_export, query):
    plan = get_final_plan(query(spark, odd_export))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*Aggregate", plan)


@pytest.mark.parametrize(
    "query", [duplicates.duplicate_hotspots, cleaning.sample_rows_for_review]
)
def test_top_k_per_day_applies_group_limit_before_shuffle(spark, odd_export, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_final_plan(query(spark, odd_export))
    )


def test_lookup_reads_only_requested_columns(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path))
    for version in (1, 2):
        table.put(
            make_df(
                spark,
                "id string, version long, note string",
                [("a", version, "long text")],
            )
        )
    result_df = table.lookup(
        make_df(spark, "id string", [("a",), ("b",)]), ["version", "absent"]
    )
    assert bag(result_df) == bag([("a", 2)])
    assert "note" not in get_final_plan(result_df)


def test_large_partition_is_deduplicated_and_written_with_one_shuffle(
    spark, tmp_path, monkeypatch
):
    live = make_day_table(
        spark, "folder", tmp_path / "live", [("a", 1, 1, "20240101")] * 2
    )
    clones = make_day_table(spark, "folder", tmp_path / "clones")
    plans = []
    monkeypatch.setattr(clones, "replace", lambda df: plans.append(get_final_plan(df)))
    for large_day_rows in (2, 3):
        dedup_partitions(live, clones, "20240101", large_day_rows=large_day_rows)
    assert [plan.count("Exchange") for plan in plans] == [1, 2]


def test_spike_detection_in_long_session_avoids_per_reading_window(spark):
    values = [3, 9, 4, 4, 7, 5] * 2000
    df = readings(
        spark,
        (
            {"timestamp_s": ts, "input_counter": value}
            for ts, value in enumerate(values)
        ),
    )
    later_mins = [*accumulate(reversed(values), min)][-2::-1]
    expected = [
        (ts, value, later_min)
        for ts, (value, later_min) in enumerate(zip(values, later_mins))
        if later_min < value
    ]
    spikes_df = spikes_below_limit(df).select(
        "timestamp_s", "counter_value", "later_minimum"
    )
    assert bag(spikes_df) == bag(expected)
    assert not re.search(r"Window .*timestamp_s", get_final_plan(spikes_df))


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.create_scratch_folder(spark, "test").startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(InvalidArgument):
        scratch.create_scratch_folder(spark, "test")


def test_small_micro_batch_does_not_shuffle_stored_partition(spark, tmp_path):
    rows = [(str(number), 1, None, "20250101") for number in range(500)]
    stored_df = make_day_table(spark, "folder", tmp_path / "day", rows).read()
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        candidates_df = rows_that_may_match(
            stored_df, make_df(spark, stored_df.schema, rows[7:8])
        )
        assert get_plan_metric(candidates_df, "Exchange", "shuffleRecordsWritten") == []
    assert bag(candidates_df) == bag(rows[7:8])


def test_linked_session_labels_are_not_recomputed(spark, odd_export):
    assert "InArrow" not in get_final_plan(
        duplicates.linked_session_groups(spark, odd_export)
    )


def test_scratch_folder_is_deleted_on_context_exit(spark):
    with scratch.ScratchSpace(spark, "test") as folder:
        assert folder.keep(spark.range(3)).count() == 3
    assert not folder.exists()


def test_bucketed_index_avoids_shuffle_and_incremental_load_prunes_buckets(
    spark, tmp_path
):
    schema = "id string, total long"
    KeyedTable(spark, str(tmp_path), buckets=8).publish(
        make_df(spark, schema, [(str(n), n) for n in range(400)])
    )
    index = KeyedTable(spark, str(tmp_path))
    batch_df = make_df(spark, f"seq long, {schema}", [(1, "7", -1)])
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for df in (
            upsert_documents(index.read(), batch_df),
            index.lookup(batch_df.select("id")),
        ):
            plan = get_final_plan(df)
            assert (
                "Bucketed: true" in plan
                and plan.count("Exchange hashpartitioning") == 1
            )

    # Corrupt the other buckets' files so that the load fails if it reads any of them.
    (target_file,) = index.read().filter("id = '7'").select(F.input_file_name()).first()
    other_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("*/*.parquet")
        if not target_file.endswith(path.name)
    }
    for path in other_files:
        path.write_bytes(b"made-up damage")
    load_by_upsert(index, batch_df, str(tmp_path / "_rejects"), incremental=True)
    for path, content in other_files.items():
        path.write_bytes(content)
    assert len(other_files) == 7
    assert bag(index.read()) == bag((str(n), -1 if n == 7 else n) for n in range(400))
    assert bag(index.lookup(batch_df.select("id"))) == bag([("7", -1)])
