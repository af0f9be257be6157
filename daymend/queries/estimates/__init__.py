"""Cheap approximate queries that help decide which exact job is worth running."""

from pyspark.sql import DataFrame, SparkSession

from daymend.queries.workspace import Workspace
from daymend.sketches import counters, distinct, membership
from daymend.sources.exports import read_export
from daymend.sources.partitioned import count_rows_per_day


def approx_duplicate_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duplicate rate for each day."""
    return distinct.duplicate_rates(read_export(spark, data_dir, "readings"))


def approx_counter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily upper quantiles of both counters, for comparison with the limit."""
    return counters.counter_quantiles(read_export(spark, data_dir, "readings"))


def approx_top_fault_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which devices send at least 0.2% of all over-limit readings."""
    return counters.top_fault_devices(read_export(spark, data_dir, "readings"))


def approx_rolling_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-day distinct sessions before and after the repair, using stored daily sketches."""
    with Workspace(spark, data_dir) as workspace:
        readings = workspace.export("readings")
        store = distinct.SessionSketchStore(spark, workspace.path("summaries"))
        store.update(readings, count_rows_per_day(readings))
        return store.rolling()


def approx_known_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the batch ids that may exist in the index, using only a stored Bloom filter."""
    with Workspace(spark, data_dir) as workspace:
        bloom_filter = membership.IdBloomFilter(spark, workspace.path("ids"))
        bloom_filter.build(workspace.export("invoice_index"))
        return membership.screen_batch(workspace.export("invoice_batch"), bloom_filter)
