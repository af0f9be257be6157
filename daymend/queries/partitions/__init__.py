"""Queries that write, drop, back up and swap day partitions on scratch copies of the readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymend.audits import partitions as audits
from daymend.errors import BackupExistsError
from daymend.operators import partitions
from daymend.operators.hash_tree import locate_differences
from daymend.plans import compaction, maintenance, publish, relocation, swap
from daymend.queries.incident import DUPLICATED_DAYS
from daymend.queries.workspace import Workspace
from daymend.schemas import DAY
from daymend.session import create_report_df
from daymend.sources.exports import read_export
from daymend.sources.partitioned import cluster_by_day, count_rows_per_day


def write_partition_clones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings to one Parquet subfolder per day and read them back."""
    with Workspace(spark, data_dir) as workspace:
        readings = workspace.export("readings")
        day_counts = count_rows_per_day(readings)
        return partitions.write_partition_clones(
            cluster_by_day(readings), workspace.path("clones"), day_counts
        ).read()


def overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the matching live partitions with the staged export and return the live table."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.table("live", workspace.export("readings"))
        staged_df = workspace.export("staged_readings")
        partitions.overwrite_partitions(
            cluster_by_day(staged_df), live, count_rows_per_day(staged_df)
        )
        return live.read()


def drop_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the duplicated days from the staging table and return the remaining rows."""
    with Workspace(spark, data_dir) as workspace:
        staged = workspace.table("staged", workspace.export("staged_readings"))
        partitions.drop_partitions(staged, DUPLICATED_DAYS)
        return staged.read()


def drop_listed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily row counts before and after dropping a list that includes repeated and missing days."""
    days_to_drop = [*DUPLICATED_DAYS, "20241108", "20241201", "20250301"]
    with Workspace(spark, data_dir) as workspace:
        live = workspace.table("live", workspace.export("readings"))
        before = live.row_counts()
        partitions.drop_partitions(live, days_to_drop)
        partitions.recover_partitions(live)
        after = live.row_counts()
    return create_report_df(
        spark,
        (
            (day, day in days_to_drop, before.get(day, 0), after.get(day, 0))
            for day in sorted({*days_to_drop, *before})
        ),
        f"{DAY} string, listed boolean, rows_before long, rows_after long",
    )


def recover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 2025 partitions directly to a table's folder, register them and report all partitions."""
    with Workspace(spark, data_dir) as workspace:
        readings = workspace.export("readings")
        is_before_2025 = F.col(DAY) < "20250101"
        live = workspace.table("live", readings.filter(is_before_2025))
        # Reading the table caches its file listing, which partition recovery must then refresh.
        live.row_counts()
        workspace.folder("live", readings.filter(~is_before_2025))
        recovered_days = partitions.recover_partitions(live)
        counts = live.row_counts()
    return create_report_df(
        spark,
        ((day, day in recovered_days, counts.get(day, 0)) for day in live.days()),
        f"{DAY} string, newly_registered boolean, row_count long",
    )


def backup_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a verified backup of every live partition and read it back."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.folder("live", workspace.export("readings"))
        backup = workspace.folder("backup")
        partitions.backup_partitions(live, backup, live.days())
        return backup.read()


def promote_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each live partition with its staged copy, if any, and return the live table."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.table("live", workspace.export("readings"))
        partitions.promote_partitions(
            workspace.folder("staged", workspace.export("staged_readings")),
            live,
            live.days(),
        )
        return live.read()


def restore_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore every backup partition into a table seeded with the staged export and return that table."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.table("live", workspace.export("staged_readings"))
        backup = workspace.folder("backup", workspace.export("readings"))
        partitions.restore_partitions(backup, live, backup.days())
        return live.read()


def swap_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the swap on every day in the live or staging table and return its report."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.table("live", workspace.export("readings"))
        staged = workspace.folder("staged", workspace.export("staged_readings"))
        return swap.swap_partitions(
            live, staged, workspace.folder("backup"), live.days() + staged.days()
        )


def publish_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all staged partitions by repointing the catalog to copies, then report daily status and live row counts."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.table("live", workspace.export("readings"))
        staged = workspace.folder("staged", workspace.export("staged_readings"))
        report = relocation.publish_partitions(
            live, staged, workspace.folder("backup"), live.days() + staged.days()
        )
        counts = live.read().groupBy(DAY).agg(F.count("*").alias("live_rows"))
        return report.select(DAY, "status").join(counts, DAY, "left").fillna(0)


def republish_sorted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort every partition for point lookups, republish it without read downtime and return the live table."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.table("live", workspace.export("readings"))
        compaction.republish_partitions(
            live, workspace.folder("backup"), live.days(), compaction.ProbeLayout()
        )
        return live.read()


def locate_backup_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and swap every partition, then use a hash tree to find the rows that differ between backup and live."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.folder("live", workspace.export("readings"))
        backup = workspace.folder("backup")
        publish.repair_and_swap(live, workspace.folder("staged"), backup, live.days())
        return locate_differences(backup.read(), live.read(backup.days()))


def swap_rerun_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on three consecutive swaps, where the second requests a day that the first already swapped."""
    days_per_run = (
        ["20241108"],
        ["20241107", "20241108", "20241109"],
        ["20241107", "20241109"],
    )
    report = []
    with Workspace(spark, data_dir) as workspace:
        live = workspace.table("live", workspace.export("readings"))
        staged = workspace.folder("staged", workspace.export("staged_readings"))
        backup = workspace.folder("backup")
        for run_no, days in enumerate(days_per_run, start=1):
            try:
                swap.swap_partitions(live, staged, backup, days)
                refused = False
            except BackupExistsError:
                refused = True
            live_counts, backup_counts = live.row_counts(days), backup.row_counts(days)
            report += [
                (
                    run_no,
                    day,
                    refused,
                    live_counts.get(day, 0),
                    backup_counts.get(day, 0),
                )
                for day in days
            ]
    return create_report_df(
        spark,
        report,
        f"run_no int, {DAY} string, refused boolean, live_rows long, backup_rows long",
    )


def restore_days_from_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap in all staged partitions, roll back the first seven duplicated days and return the live table."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.table("live", workspace.export("readings"))
        staged = workspace.folder("staged", workspace.export("staged_readings"))
        backup = workspace.folder("backup")
        swap.swap_partitions(live, staged, backup, staged.days())
        partitions.restore_partitions(backup, live, DUPLICATED_DAYS[:7])
        return live.read()


def verify_partition_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, whether a fresh backup and the staged copy match the live table."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.folder("live", workspace.export("readings"))
        backup = workspace.folder("backup")
        partitions.backup_partitions(live, backup, live.days())
        return audits.compare_copies(
            live.read(),
            backup=backup.read(),
            staged=workspace.export("staged_readings"),
        )


def merge_redelivered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged export into the live table and report the number of readings added per day."""
    with Workspace(spark, data_dir) as workspace:
        live = workspace.table("live", workspace.export("readings"))
        return maintenance.merge_redelivery(live, workspace.export("staged_readings"))


def staged_live_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact rows that swapping in the staged partitions would add and remove."""
    return audits.diff_staged_partitions(
        read_export(spark, data_dir, "readings"),
        read_export(spark, data_dir, "staged_readings"),
    )


def partition_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing days and readings stored in the wrong day partition."""
    return audits.calendar_audit(read_export(spark, data_dir, "readings"))
