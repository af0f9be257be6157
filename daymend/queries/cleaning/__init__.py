"""Queries that scan and filter readings and report on their counters."""

from pyspark.sql import DataFrame, SparkSession

from daymend.audits import counters
from daymend.functions.counters import passes
from daymend.operators import cleaning
from daymend.plans.repair import DEFAULT_DAY
from daymend.queries.incident import DUPLICATED_DAYS
from daymend.sources.exports import read_export


def scan_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings in the default repair partition."""
    return cleaning.scan_partition(
        read_export(spark, data_dir, "readings"), DEFAULT_DAY
    )


def scan_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the partitions that were loaded more than once, using a single scan."""
    return cleaning.scan_partitions(
        read_export(spark, data_dir, "readings"), DUPLICATED_DAYS
    )


def filter_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose counters are both below the limit."""
    return cleaning.filter_counters(read_export(spark, data_dir, "readings"))


def audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day before and after the counter filter."""
    return cleaning.audit_counts(read_export(spark, data_dir, "readings"), passes())


def counter_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each candidate limit would remove per day, to help choose the repair limit."""
    return counters.limit_sweep(read_export(spark, data_dir, "readings"))


def counter_faults_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the devices that send over-limit counters, with frequency and first occurrence."""
    return counters.faults_by_device(read_export(spark, data_dir, "readings"))


def repair_session_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sessions the repair would affect, and how."""
    return counters.session_impact(read_export(spark, data_dir, "readings"))


def usage_before_after_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subscriber's accounted traffic before and after the repair."""
    return counters.usage_impact(read_export(spark, data_dir, "readings"))


def counter_spikes_below_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect counter spikes below the limit, identified by a lower value later in the same session."""
    return counters.spikes_below_limit(read_export(spark, data_dir, "readings"))


def sample_rows_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of 50 over-limit readings per day for manual review."""
    return counters.sample_failing_rows(read_export(spark, data_dir, "readings"))


def tighten_device_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a counter limit for each device based on its own traffic."""
    return counters.tightened_limits(read_export(spark, data_dir, "readings"))
