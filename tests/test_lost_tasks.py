"""Test that jobs produce the same results when tasks fail partway through and Spark retries them."""

import os
import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymend.operators import observed, partitions
from daymend.operators.actions import to_bulk_actions
from daymend.operators.delivery import send_actions
from daymend.operators.observed import ObservedSums
from daymend.operators.sending import DeliveryPolicy
from daymend.plans.index_load import load_by_upsert
from daymend.plans.repair import repair_partitions
from daymend.plans.swap import swap_partitions
from daymend.sources.keyed import KeyedTable
from tests.support import bag, make_day_table, make_df, make_recorder

DAYS = ["20240101", "20240102"]


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits one batch."""

    def yield_then_fail(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_swap_copies_each_row_once_on_task_retry(spark, tmp_path, monkeypatch, kind):
    old_rows, new_rows = (
        [(name, counter, None, day) for day in DAYS for counter in (1, 1, 2)]
        for name in ("old", "new")
    )
    live = make_day_table(spark, kind, tmp_path / "live", old_rows)
    backup = make_day_table(spark, kind, tmp_path / "backup")
    staged = make_day_table(spark, "folder", tmp_path / "staged", new_rows)
    for table in (live, backup):
        monkeypatch.setattr(
            table,
            "replace",
            lambda df, replace=table.replace: replace(fail_first_task_attempt(df)),
        )

    assert {
        row.status for row in swap_partitions(live, staged, backup, DAYS).collect()
    } == {"promoted"}
    assert (bag(live.read()), bag(backup.read())) == (bag(new_rows), bag(old_rows))


@pytest.mark.parametrize("days", [DAYS[:1], DAYS])
@pytest.mark.parametrize("retried", [False, True])
def test_repair_scans_partitions_once_and_swap_four_times(
    spark, tmp_path, monkeypatch, days, retried
):
    rows = [("x", counter, None, day) for day in DAYS for counter in (1, 1, 900)]
    live = make_day_table(spark, "catalog", tmp_path / "live", rows)
    staged, backup = (
        make_day_table(spark, "folder", tmp_path / name)
        for name in ("staged", "backup")
    )
    record, get_scan_ids = make_recorder(tmp_path / "decoded")

    def track_scans(read):
        def tracked_read(days=None):
            scan_id = uuid.uuid4().hex
            record_scan_udf = F.arrow_udf(
                lambda values: record(scan_id) or values, "long"
            )
            return read(days).withColumn(
                "input_counter", record_scan_udf("input_counter")
            )

        return tracked_read

    def fail_on_rescan(self):
        raise AssertionError("the rows were scanned again for their totals")

    for table in (live, staged, backup):
        monkeypatch.setattr(table, "read", track_scans(table.read))
        if retried:
            monkeypatch.setattr(
                table,
                "replace",
                lambda df, replace=table.replace: replace(fail_first_task_attempt(df)),
            )
    monkeypatch.setattr(ObservedSums, "scan", fail_on_rescan)
    monkeypatch.delattr(partitions, "audit_counts")

    assert bag(repair_partitions(live, staged, days)) == bag(
        (day, 3, 2) for day in days
    )
    assert len(set(get_scan_ids())) == 1
    assert bag(swap_partitions(live, staged, backup, days)) == bag(
        (day, "promoted", 3, 2) for day in days
    )
    assert len(set(get_scan_ids())) == 1 + 4


def test_observed_sums_fall_back_to_scan_on_timeout(spark, monkeypatch):
    monkeypatch.setattr(observed, "_PATIENCE_S", 0.1)
    sums = ObservedSums(spark.range(5), [F.lit(1), F.col("id")])
    assert sums.result() == [5, 10]
    sums.rows.collect()


def test_load_counts_each_action_once_on_task_retry(spark, tmp_path):
    index = KeyedTable(spark, str(tmp_path / "index"))
    index.publish(make_df(spark, "id string, status string", [("stored", "old")]))
    rows = [
        (1, "stored", "new"),
        (2, "added", "first"),
        (3, "added", "second"),
        (4, None, "no id"),
    ]
    batch_df = fail_first_task_attempt(
        make_df(spark, "seq long, id string, status string", rows)
    )

    report = load_by_upsert(index, batch_df, str(tmp_path / "rejects"))
    assert (report.succeeded, report.failed) == (3, 1)
    assert bag(index.read()) == bag([("stored", "new"), ("added", "first")])
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 1


def test_delivery_keeps_one_outcome_per_action_when_sender_crashes(spark, tmp_path):
    def sender(request):
        if request[0]["seq"] == 4 and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return [(True, 200, None)] * len(request)

    actions_df = to_bulk_actions(
        spark.range(8).select(F.col("id").alias("seq"), F.lit("same").alias("id"))
    )
    outcomes_df = send_actions(
        actions_df, sender, str(tmp_path / "outcomes"), DeliveryPolicy(max_actions=2)
    )
    assert bag(outcomes_df.select("seq", "ok")) == bag((seq, True) for seq in range(8))
