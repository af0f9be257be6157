"""Test the models on held-out data and edge-case rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from daymend.learning.corruption import evaluate_corruption_model
from daymend.learning.fault_groups import SHARE_COLUMNS, cluster_devices_by_fault
from daymend.learning.volumes import forecast_daily_rows
from daymend.queries import models
from daymend.queries.models import FIRST_TEST_DAY
from daymend.sources.exports import read_export
from tests.support import bag, connect_duckdb, readings


@pytest.fixture(scope="module")
def large_export(data_root):
    return str(data_root / "sf0.1")


def test_model_halves_errors_of_threshold_rule(spark, large_export):
    labeled_rows = [
        row
        for row in models.learn_corrupt_readings(spark, large_export).collect()
        if row.is_corrupt is not None
    ]
    model_errors = sum(row.predicted != row.is_corrupt for row in labeled_rows)
    threshold_errors = sum(row.limit_rule != row.is_corrupt for row in labeled_rows)
    assert len(labeled_rows) >= 1000 and model_errors <= threshold_errors / 2


def test_scores_do_not_depend_on_held_out_labels_or_row_order(
    spark, odd_export, tmp_path
):
    reviews_df = read_export(spark, odd_export, "reviewed_readings")
    is_held_out = F.col("review_id") % 5 == 0
    flipped_df = reviews_df.withColumn(
        "is_corrupt", F.col("is_corrupt") != is_held_out
    ).repartition(3)
    original_scores, flipped_scores = (
        evaluate_corruption_model(df, is_held_out, str(tmp_path / name))
        .drop("is_corrupt")
        .collect()
        for name, df in (("first", reviews_df), ("second", flipped_df))
    )
    assert (
        bag(original_scores) == bag(flipped_scores)
        and len(original_scores) == reviews_df.filter(is_held_out).count()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in original_scores
    )


def test_scores_every_review_without_training_labels(spark, odd_export, tmp_path):
    reviews_df = read_export(spark, odd_export, "reviewed_readings")
    scored_df = evaluate_corruption_model(
        reviews_df, F.lit(True), str(tmp_path / "model")
    )
    assert scored_df.filter(F.col("score").between(0, 1)).count() == reviews_df.count()


def test_forecast_beats_last_day_baseline(spark, large_export):
    last_day_counts = dict(
        connect_duckdb(large_export)
        .sql(
            "SELECT device_id, count(DISTINCT readings) FROM readings WHERE partition_day = '20250117' GROUP BY 1"
        )
        .fetchall()
    )
    rows = models.learn_expected_daily_rows(spark, large_export).collect()
    forecast_error = sum(abs(row.expected_rows - row.distinct_rows) for row in rows)
    assert forecast_error <= 0.9 * sum(
        abs(last_day_counts.get(row.device_id, 0) - row.distinct_rows) for row in rows
    )
    assert sum(row.expected_rows for row in rows) == pytest.approx(
        sum(row.distinct_rows for row in rows), rel=0.25
    )


def test_forecast_covers_known_devices_on_test_days_without_leakage(spark, odd_export):
    readings_df = read_export(spark, odd_export, "readings")
    cutoff = "20241115"
    conn = connect_duckdb(odd_export)
    counts = conn.sql(
        "SELECT device_id, partition_day, count(*), count(DISTINCT readings) FROM readings GROUP BY 1, 2"
    )
    volumes = {row[:2]: row[2:] for row in counts.fetchall()}
    devices = {device for device, day in volumes if day < cutoff and device is not None}
    test_days = {day for _, day in volumes if day >= cutoff}

    forecast_df = forecast_daily_rows(readings_df, cutoff)
    assert bag(forecast_df.drop("expected_rows")) == bag(
        (device, day, *volumes.get((device, day), (0, 0)))
        for device in devices
        for day in test_days
    )
    assert all(
        math.isfinite(row.expected_rows) and row.expected_rows >= 0
        for row in forecast_df.collect()
    )
    altered_df = readings_df.withColumn(
        "device_id",
        F.when(F.col("partition_day") < cutoff, F.col("device_id")).otherwise(2),
    )
    prediction_columns = ("device_id", "partition_day", "expected_rows")
    assert bag(
        forecast_daily_rows(altered_df, cutoff).select(*prediction_columns)
    ) == bag(forecast_df.select(*prediction_columns))


@pytest.mark.parametrize("day", ["20241108", "20250120"])
def test_forecast_is_empty_without_training_or_test_days(spark, day):
    assert forecast_daily_rows(
        readings(spark, [{"partition_day": day}]), FIRST_TEST_DAY
    ).isEmpty()


def test_fault_clusters_are_compact_and_assign_devices_to_nearest_centroid(
    spark, large_export
):
    rows = models.learn_device_fault_groups(spark, large_export).collect()
    expected_shares = connect_duckdb(large_export).sql(
        """SELECT device_id, count(*) FILTER (greatest(input_counter, output_counter) >= 900) / count(*),
            count(*) FILTER (input_counter IS NULL AND output_counter IS NULL) / count(*),
            (count(*) - count(DISTINCT readings)) / count(*)
        FROM readings WHERE device_id IS NOT NULL GROUP BY 1"""
    )
    assert bag(row[:4] for row in rows) == bag(expected_shares.fetchall())

    points = np.array([[row[name] for name in SHARE_COLUMNS] for row in rows])
    labels = np.array([row.group_no for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize("profiles", [0, 1, 3, 4, 5])
def test_cluster_count_is_capped_by_distinct_profiles(spark, profiles):
    device_copies = [
        (2 * copies + offset, copies)
        for copies in range(1, profiles + 1)
        for offset in (0, 1)
    ]
    rows = [
        {"device_id": device} for device, copies in device_copies for _ in range(copies)
    ]
    labels = dict(
        cluster_devices_by_fault(readings(spark, rows))
        .select("device_id", "group_no")
        .collect()
    )
    assert set(labels.values()) == set(range(min(profiles, 4)))
    assert all(labels[device] == labels[device ^ 1] for device in labels)
