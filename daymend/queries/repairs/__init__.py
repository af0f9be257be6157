"""Queries that run the counter repair and related jobs on scratch copies of the readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymend.functions.columns import all_not_null
from daymend.operators.partitions import MAX_OBSERVED_DAYS
from daymend.plans import maintenance, publish, repair
from daymend.queries.incident import FIRST_DAY, LAST_DAY
from daymend.queries.workspace import Workspace
from daymend.schemas import COUNTERS, DAY, READINGS_SCHEMA
from daymend.sources.journal import Journal


def repair_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the default day with the default limit and return the staging table."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.table("live", workspace.export("readings"))
        staged = workspace.table("staged", workspace.export("staged_readings"))
        repair.repair_partitions(live, staged)
        return staged.read()


def repair_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair every partition into an empty staging folder and return the repair report."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.folder("live", workspace.export("readings"))
        return repair.repair_partitions(live, workspace.folder("staged"), live.days())


def audit_counts_while_writing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair every partition, scanning each once, and report the before and after row counts observed during the write."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.folder("live", workspace.export("readings"))
        journal = Journal(spark, workspace.path("progress"))
        staged = workspace.folder("staged")
        batch_size = MAX_OBSERVED_DAYS
        return repair.repair_resumably(
            live, staged, live.days(), journal, days_per_step=batch_size
        ).drop("finished_in_run")


def repair_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair every live partition and report the removed and staged row counts per day."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.table("live", workspace.export("readings"))
        staged = workspace.table("staged", workspace.export("staged_readings"))
        report = repair.repair_partitions(live, staged, live.days())
        staged_counts = (
            staged.read()
            .groupBy(DAY)
            .agg(
                F.count("*").alias("rows_staged"),
                F.count_if(~all_not_null(COUNTERS)).alias("null_counter_rows"),
            )
        )
        rows_removed = (F.col("rows_before") - F.col("rows_after")).alias(
            "rows_removed"
        )
        return (
            report.select(DAY, "rows_before", rows_removed)
            .join(staged_counts, DAY, "full")
            .fillna(0)
        )


def repair_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the operators' repair requests and return the outcome of each."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.table("live", workspace.export("readings"))
        return repair.run_repair_requests(
            workspace.export("repair_requests"), live, workspace.table("staged")
        )


def repair_then_swap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair, back up and swap every partition, then return the live table."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.table("live", workspace.export("readings"))
        publish.repair_and_swap(
            live, workspace.table("staged"), workspace.folder("backup"), live.days()
        )
        return live.read()


def quarantine_rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair every partition and return the quarantined readings with their rejection reasons."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.folder("live", workspace.export("readings"))
        quarantine = workspace.folder(
            "quarantine", schema=maintenance.quarantine_schema(READINGS_SCHEMA)
        )
        maintenance.repair_with_quarantine(
            live, workspace.folder("staged"), quarantine, live.days()
        )
        return quarantine.read()


def repair_with_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair every partition, keeping readings that operators labelled valid, and report what is staged per day."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.folder("live", workspace.export("readings"))
        reviews = workspace.export("reviewed_readings")
        return maintenance.repair_with_reviews(
            live, workspace.folder("staged"), reviews, live.days()
        )


def clean_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the full history without over-limit readings or exact duplicates and read it back."""
    with Workspace(spark, data_dir) as workspace:
        cleaned = workspace.folder("cleaned")
        maintenance.clean_history(workspace.export("readings"), cleaned)
        return cleaned.read()


def refile_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings, partition them by event date and return the staging table."""
    with Workspace(spark, data_dir) as workspace:
        staged = workspace.table("staged")
        maintenance.refile_readings(
            workspace.export("readings"), staged, FIRST_DAY, LAST_DAY
        )
        return staged.read()
