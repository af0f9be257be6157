"""Queries that deduplicate readings and report on duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymend.audits import duplicates
from daymend.operators import cleaning, dedup
from daymend.plans import dedup as dedup_job
from daymend.plans import publish
from daymend.plans.compaction import sort_partitions
from daymend.queries.incident import DUPLICATED_DAYS, PROBE_DAY, PROBE_SECOND
from daymend.queries.workspace import Workspace
from daymend.schemas import DAY, READING_KEY
from daymend.sources.exports import read_export


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with exact duplicates removed."""
    return dedup.dedup_rows(read_export(spark, data_dir, "readings"))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently received reading for each day, device, session key and timestamp."""
    readings = read_export(spark, data_dir, "readings")
    return dedup.dedup_by_key(
        readings, [DAY, *READING_KEY], ["received_at"], keep_last=True
    )


def probe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 readings at the probe timestamp, across all partitions."""
    return dedup_job.probe_readings(
        read_export(spark, data_dir, "readings"), _is_probe_second()
    )


def probe_timestamp_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one partition's first 50 readings at the probe timestamp, ``before`` and ``after`` deduplication."""
    day_df = cleaning.scan_partition(
        read_export(spark, data_dir, "readings"), PROBE_DAY
    )
    before_df, after_df = (
        dedup_job.probe_readings(df, _is_probe_second()).select(
            F.lit(stage).alias("stage"), "*"
        )
        for stage, df in (("before", day_df), ("after", dedup.dedup_rows(day_df)))
    )
    return before_df.union(after_df)


def probe_sorted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 readings at the probe timestamp, from partitions sorted for data skipping."""
    return dedup_job.probe_readings(
        _build_sorted_readings(spark, data_dir), _is_probe_second()
    )


def probe_sessions_in_sorted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings of the sessions found by the probe, using the sorted partitions' Bloom filters."""
    readings = _build_sorted_readings(spark, data_dir)
    session_ids = {
        row.acct_session_id
        for row in dedup_job.probe_readings(readings, _is_probe_second()).collect()
    }
    return cleaning.filter_by_values(readings, "acct_session_id", session_ids)


def dedup_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the duplicated days into a clone folder seeded with the staged export, and return its contents."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.table("live", workspace.export("readings"))
        clones = workspace.folder("clones", workspace.export("staged_readings"))
        dedup_job.dedup_partitions(
            live, clones, DUPLICATED_DAYS, probe=_is_probe_second()
        )
        return clones.read()


def dedup_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all partitions and return per-day row counts before and after."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.folder("live", workspace.export("readings"))
        return dedup_job.dedup_partitions(
            live, workspace.folder("clones"), live.days()
        ).drop("path")


def dedup_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clones of all partitions, each deduplicated by device, session key and timestamp."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.folder("live", workspace.export("readings"))
        clones = workspace.folder("clones")
        dedup_job.dedup_partitions(live, clones, live.days(), keys=READING_KEY)
        return clones.read()


def dedup_then_swap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, back up and swap the duplicated days, then return the live table."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.table("live", workspace.export("readings"))
        publish.dedup_and_swap(
            live,
            workspace.folder("clones"),
            workspace.folder("backup"),
            DUPLICATED_DAYS,
        )
        return live.read()


def dedup_across_days_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest received reading for each key across all partitions."""
    return dedup.keep_first_received(read_export(spark, data_dir, "readings"))


def dedup_unordered_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, ignoring the order of vendor attributes."""
    return dedup.dedup_unordered_attributes(read_export(spark, data_dir, "readings"))


def dedup_restamped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each chain of readings retransmitted a few seconds apart into one row."""
    return dedup.dedup_restamped(read_export(spark, data_dir, "readings"))


def cleaning_funnel_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning step would remove per day."""
    return duplicates.cleaning_funnel(read_export(spark, data_dir, "readings"))


def duplicate_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five timestamps with the most duplicates for each day."""
    return duplicates.duplicate_hotspots(read_export(spark, data_dir, "readings"))


def candidate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uniqueness of each candidate key per day."""
    return duplicates.check_candidate_keys(read_export(spark, data_dir, "readings"))


def key_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reading keys with conflicting rows, and the columns that differ."""
    return duplicates.key_conflicts(read_export(spark, data_dir, "readings"))


def linked_session_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounting sessions that are connected through shared line handles."""
    return duplicates.linked_sessions(read_export(spark, data_dir, "readings"))


def _is_probe_second() -> Column:
    return F.col("timestamp_s") == PROBE_SECOND


def _build_sorted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    with Workspace(spark, data_dir) as workspace:
        live = workspace.folder("live", workspace.export("readings"))
        sort_partitions(live)
        return live.read()
