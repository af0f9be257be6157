"""CLI commands for cleaning, publishing and maintaining daily partitions."""

from argparse import Namespace
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymend.cli.commands import (
    ALL_DAYS,
    FAILURE,
    FILES_FLAG,
    LIVE_TABLE_ARGS,
    OUT_ARG,
    SUCCESS,
    make_argument,
    resolve_days,
    command,
    make_days_argument,
    open_live_table,
    show,
    make_flag,
    make_table_argument,
    open_table_like,
)
from daymend.functions.columns import column
from daymend.functions.counters import DEFAULT_LIMIT, parse_limit
from daymend.operators import partitions
from daymend.plans import compaction, housekeeping, maintenance, publish, relocation
from daymend.plans.dedup import dedup_partitions
from daymend.plans.repair import (
    DEFAULT_DAY,
    repair_partitions,
    repair_resumably,
    run_repair_requests,
)
from daymend.plans.swap import ROLLED_BACK, swap_partitions
from daymend.schemas import COUNTERS
from daymend.sources.journal import Journal
from daymend.sources.partitioned import CatalogTable, ParquetFolder


def _names(text: str) -> list[str]:
    return text.split(",")


_STAGED = make_table_argument("--staged")
_BACKUP = make_table_argument("--backup")
_CATALOG_LIVE_ARG = make_argument("--live", required=True, help="a catalog table")
_LIMIT_ARG = make_argument(
    "limit",
    nargs="?",
    type=parse_limit,
    default=DEFAULT_LIMIT,
    help="the least impossible counter",
)
_COUNTERS_ARG = make_argument(
    "--counters", type=_names, default=COUNTERS, help="comma-separated columns to test"
)
_KEYS_ARG = make_argument(
    "--keys",
    type=_names,
    help="comma-separated columns that identify a row; by default all",
)
_SORTED_FLAG = make_flag("--sorted", "write the layout that sort gives by default")

_POST_PUBLISH_ACTIONS = {
    "finish": (relocation.finish_publication, "published"),
    "roll-back": (relocation.roll_back_publication, "rolled back"),
    "accept": (relocation.accept_publication, "no longer used"),
}


@command(
    *LIVE_TABLE_ARGS,
    OUT_ARG,
    _STAGED,
    make_days_argument(DEFAULT_DAY),
    _LIMIT_ARG,
    _COUNTERS_ARG,
    make_argument(
        "--journal", help="a folder for the progress of a backfill, to resume it"
    ),
)
def repair(spark: SparkSession, args: Namespace) -> int:
    """Rewrite live partitions to staging, dropping rows with a counter at or above the limit."""
    live_table = open_live_table(spark, args)
    staging_table = open_table_like(live_table, args.staged)
    days = resolve_days(args, live_table)
    if args.journal:
        journal = Journal(spark, args.journal)
        return show(
            repair_resumably(
                live_table, staging_table, days, journal, args.counters, args.limit
            ),
            args,
        )
    return show(
        repair_partitions(live_table, staging_table, days, args.counters, args.limit),
        args,
    )


@command(
    *LIVE_TABLE_ARGS,
    OUT_ARG,
    _STAGED,
    make_argument("--quarantine", required=True, help="a folder for the removed rows"),
    make_days_argument(DEFAULT_DAY),
    _LIMIT_ARG,
)
def repair_with_quarantine(spark: SparkSession, args: Namespace) -> int:
    """Write repaired partitions to staging and quarantine the rejected rows with a rejection reason."""
    live_table = open_live_table(spark, args)
    quarantine_table = ParquetFolder(
        spark,
        args.quarantine,
        maintenance.quarantine_schema(live_table.schema),
        live_table.day_column,
    )
    staging_table = open_table_like(live_table, args.staged)
    days = resolve_days(args, live_table)
    return show(
        maintenance.repair_with_quarantine(
            live_table, staging_table, quarantine_table, days, args.limit
        ),
        args,
    )


@command(
    *LIVE_TABLE_ARGS,
    OUT_ARG,
    _STAGED,
    make_argument(
        "--reviews",
        required=True,
        help="Parquet with review_id, is_corrupt and the judged readings",
    ),
    make_days_argument(DEFAULT_DAY),
    _LIMIT_ARG,
)
def repair_with_reviews(spark: SparkSession, args: Namespace) -> int:
    """Write repaired partitions to staging, keeping rows marked valid in manual review."""
    live_table = open_live_table(spark, args)
    reviews_df = spark.read.parquet(args.reviews, mergeSchema=True)
    staging_table = open_table_like(live_table, args.staged)
    days = resolve_days(args, live_table)
    return show(
        maintenance.repair_with_reviews(
            live_table, staging_table, reviews_df, days, args.limit
        ),
        args,
    )


@command(
    *LIVE_TABLE_ARGS,
    OUT_ARG,
    _STAGED,
    make_argument("requests", help="Parquet with request_id, day_arg and limit_arg"),
    _COUNTERS_ARG,
)
def repair_requests(spark: SparkSession, args: Namespace) -> int:
    """Process a table of repair requests, each with its own day and limit."""
    live_table = open_live_table(spark, args)
    requests_df = spark.read.parquet(args.requests, mergeSchema=True)
    return show(
        run_repair_requests(
            requests_df,
            live_table,
            open_table_like(live_table, args.staged),
            args.counters,
        ),
        args,
    )


@command(
    *LIVE_TABLE_ARGS,
    OUT_ARG,
    _STAGED,
    make_days_argument(),
    _KEYS_ARG,
    make_argument(
        "--probe",
        nargs=2,
        metavar=("COLUMN", "VALUE"),
        help="log 50 such rows before and after",
    ),
)
def dedup(spark: SparkSession, args: Namespace) -> int:
    """Write a deduplicated copy of each live partition to staging."""
    live_table = open_live_table(spark, args)
    probe_filter = column(args.probe[0]) == args.probe[1] if args.probe else None
    staging_table = open_table_like(live_table, args.staged)
    days = resolve_days(args, live_table)
    return show(
        dedup_partitions(
            live_table, staging_table, days, args.keys, probe=probe_filter
        ),
        args,
    )


@command(
    *LIVE_TABLE_ARGS,
    OUT_ARG,
    _STAGED,
    _BACKUP,
    make_days_argument(DEFAULT_DAY),
    make_flag("--allow-empty", "let an empty staged day empty the live one"),
    make_flag("--resume", "finish a swap that was stopped"),
    make_argument(
        "--days-per-step",
        type=int,
        help="how many days to have in flight; by default all",
    ),
    FILES_FLAG,
)
def swap(spark: SparkSession, args: Namespace) -> int:
    """Back up live partitions and replace them with their staged copies."""
    live_table = open_live_table(spark, args)
    tables = (
        live_table,
        open_table_like(live_table, args.staged),
        open_table_like(live_table, args.backup),
    )
    days = resolve_days(args, live_table)
    return _show_and_check_report(
        swap_partitions(
            *tables, days, args.allow_empty, args.resume, args.days_per_step
        ),
        args,
    )


@command(
    *LIVE_TABLE_ARGS,
    OUT_ARG,
    _STAGED,
    _BACKUP,
    make_days_argument(DEFAULT_DAY),
    _LIMIT_ARG,
    _COUNTERS_ARG,
)
def repair_and_swap(spark: SparkSession, args: Namespace) -> int:
    """Repair partitions and, on success, swap them into the live table."""
    live_table = open_live_table(spark, args)
    tables = (
        live_table,
        open_table_like(live_table, args.staged),
        open_table_like(live_table, args.backup),
    )
    return _show_and_check_report(
        publish.repair_and_swap(
            *tables, resolve_days(args, live_table), args.counters, args.limit
        ),
        args,
    )


@command(*LIVE_TABLE_ARGS, OUT_ARG, _STAGED, _BACKUP, make_days_argument(), _KEYS_ARG)
def dedup_and_swap(spark: SparkSession, args: Namespace) -> int:
    """Deduplicate partitions and, on success, swap them into the live table."""
    live_table = open_live_table(spark, args)
    tables = (
        live_table,
        open_table_like(live_table, args.staged),
        open_table_like(live_table, args.backup),
    )
    return _show_and_check_report(
        publish.dedup_and_swap(*tables, resolve_days(args, live_table), args.keys), args
    )


@command(_CATALOG_LIVE_ARG, OUT_ARG, _STAGED, _BACKUP, make_days_argument(DEFAULT_DAY))
def publish_days(spark: SparkSession, args: Namespace) -> int:
    """Point live partitions at verified copies of the staged data, with no downtime for readers."""
    live_table = CatalogTable(spark, args.live)
    tables = (
        live_table,
        open_table_like(live_table, args.staged),
        open_table_like(live_table, args.backup),
    )
    report_df = relocation.publish_partitions(*tables, resolve_days(args, live_table))
    return _show_and_check_report(report_df, args, relocation.REFUSED_COPY)


@command(_CATALOG_LIVE_ARG, OUT_ARG, _BACKUP, make_days_argument(), _SORTED_FLAG)
def republish_days(spark: SparkSession, args: Namespace) -> int:
    """Compact or sort live partitions and publish the result, with no downtime for readers."""
    live_table = CatalogTable(spark, args.live)
    layout = compaction.ProbeLayout() if args.sorted else None
    report_df = compaction.republish_partitions(
        live_table,
        open_table_like(live_table, args.backup),
        resolve_days(args, live_table),
        layout,
    )
    return _show_and_check_report(report_df, args, relocation.REFUSED_COPY)


@command(
    make_argument("step", choices=list(_POST_PUBLISH_ACTIONS)),
    _CATALOG_LIVE_ARG,
    _BACKUP,
    make_days_argument(),
)
def publication(spark: SparkSession, args: Namespace) -> int:
    """Finish a stopped publish-days, roll its days back, or accept them and list their old folders."""
    live_table, (action_fn, label) = (
        CatalogTable(spark, args.live),
        _POST_PUBLISH_ACTIONS[args.step],
    )
    return _print_days(
        label,
        action_fn(
            live_table,
            open_table_like(live_table, args.backup),
            resolve_days(args, live_table),
        ),
    )


@command(*LIVE_TABLE_ARGS, _STAGED, make_days_argument())
def publish_new_days(spark: SparkSession, args: Namespace) -> int:
    """Publish staged partitions that are missing from the live table, which a swap would skip."""
    live_table = open_live_table(spark, args)
    staging_table = open_table_like(live_table, args.staged)
    return _print_days(
        "published",
        publish.publish_new_days(
            live_table, staging_table, resolve_days(args, staging_table)
        ),
    )


@command(
    *LIVE_TABLE_ARGS,
    OUT_ARG,
    _STAGED,
    make_argument("first_day"),
    make_argument("last_day"),
)
def refile(spark: SparkSession, args: Namespace) -> int:
    """Stage all readings, reassigning each to its event-date partition if that date is in the given range."""
    live_table = open_live_table(spark, args)
    return show(
        maintenance.refile_readings(
            live_table,
            open_table_like(live_table, args.staged),
            args.first_day,
            args.last_day,
        ),
        args,
    )


@command(
    *LIVE_TABLE_ARGS,
    OUT_ARG,
    make_argument("export", help="Parquet with the live table's columns"),
)
def merge_export(spark: SparkSession, args: Namespace) -> int:
    """Insert readings from a redelivered export that are missing from the live table."""
    live_table = open_live_table(spark, args)
    export_df = spark.read.option("mergeSchema", True).parquet(args.export)
    # Spark's partition discovery infers a numeric type for yyyyMMdd values in directory names.
    if live_table.day_column in export_df.columns:
        export_df = export_df.withColumn(
            live_table.day_column, column(live_table.day_column).cast("string")
        )
    return show(
        maintenance.merge_redelivery(live_table, live_table.conform(export_df)), args
    )


@command(*LIVE_TABLE_ARGS, _BACKUP, make_days_argument(), FILES_FLAG)
def backup(spark: SparkSession, args: Namespace) -> int:
    """Back up live partitions and verify the copies."""
    live_table = open_live_table(spark, args)
    backed_up_days = partitions.backup_partitions(
        live_table,
        open_table_like(live_table, args.backup),
        resolve_days(args, live_table),
    )
    return _print_days("backed up", backed_up_days)


@command(*LIVE_TABLE_ARGS, _BACKUP, make_days_argument(), FILES_FLAG)
def restore(spark: SparkSession, args: Namespace) -> int:
    """Restore live partitions from backup."""
    live_table = open_live_table(spark, args)
    backup_table = open_table_like(live_table, args.backup)
    return _print_days(
        "restored",
        partitions.restore_partitions(
            backup_table, live_table, resolve_days(args, backup_table)
        ),
    )


@command(
    *LIVE_TABLE_ARGS, OUT_ARG, _BACKUP, make_days_argument(), _LIMIT_ARG, _COUNTERS_ARG
)
def release_backups(spark: SparkSession, args: Namespace) -> int:
    """Release backups whose live partitions are missing only duplicates and over-limit rows."""
    live_table = open_live_table(spark, args)
    backup_table = open_table_like(live_table, args.backup)
    backup_table.refresh()
    return show(
        housekeeping.release_backups(
            live_table,
            backup_table,
            resolve_days(args, backup_table),
            args.counters,
            args.limit,
        ),
        args,
    )


@command(*LIVE_TABLE_ARGS, _BACKUP, make_days_argument(), FILES_FLAG)
def release_restored(spark: SparkSession, args: Namespace) -> int:
    """Release backups that are identical to their live partitions, e.g. after a restore."""
    live_table = open_live_table(spark, args)
    backup_table = open_table_like(live_table, args.backup)
    return _print_days(
        "released",
        housekeeping.release_restored_backups(
            live_table, backup_table, resolve_days(args, backup_table)
        ),
    )


@command(*LIVE_TABLE_ARGS, OUT_ARG, make_days_argument(ALL_DAYS), _SORTED_FLAG)
def compact(spark: SparkSession, args: Namespace) -> int:
    """Compact small files in each partition, verifying the output before replacing the originals."""
    live_table = open_live_table(spark, args)
    layout = compaction.ProbeLayout() if args.sorted else None
    report_df = compaction.compact_partitions(
        live_table, resolve_days(args, live_table), layout=layout
    )
    return _show_and_check_report(report_df, args, compaction.FAILED)


@command(
    *LIVE_TABLE_ARGS,
    OUT_ARG,
    make_days_argument(),
    make_argument(
        "--by",
        type=_names,
        default=compaction.ProbeLayout.sort_by,
        help="comma-separated columns to sort by",
    ),
    make_argument(
        "--filter-on",
        type=_names,
        default=compaction.ProbeLayout.filter_on,
        help="columns with Bloom filters",
    ),
)
def sort(spark: SparkSession, args: Namespace) -> int:
    """Sort partitions to enable data skipping for point lookups by timestamp or session."""
    live_table = open_live_table(spark, args)
    report_df = compaction.sort_partitions(
        live_table,
        resolve_days(args, live_table),
        compaction.ProbeLayout(args.by, args.filter_on),
    )
    return _show_and_check_report(report_df, args, compaction.FAILED)


@command(make_argument("folder"))
def list_retired(spark: SparkSession, args: Namespace) -> int:
    """Print the remaining directories of replaced and released partitions, for a retention policy to expire."""
    print(*ParquetFolder(spark, args.folder, StructType()).retired_folders(), sep="\n")
    return SUCCESS


@command(
    make_argument("table"),
    make_argument("days", help="yyyyMMdd days separated by blanks"),
)
def drop(spark: SparkSession, args: Namespace) -> int:
    """Drop partitions from a catalog table and remove their data from storage."""
    return _print_days(
        "dropped",
        partitions.drop_partitions(CatalogTable(spark, args.table), args.days),
    )


@command(make_argument("table"))
def recover(spark: SparkSession, args: Namespace) -> int:
    """Register partition directories that exist in storage but are missing from the catalog."""
    return _print_days(
        "registered", partitions.recover_partitions(CatalogTable(spark, args.table))
    )


def _show_and_check_report(
    report_df: DataFrame, args: Namespace, failure_status: str = ROLLED_BACK
) -> int:
    """Show the report and return ``FAILURE`` if any partition has ``failure_status``, else ``SUCCESS``."""
    show(report_df, args)
    return (
        SUCCESS
        if report_df.filter(F.col("status") == failure_status).isEmpty()
        else FAILURE
    )


def _print_days(label: str, days: Iterable[str]) -> int:
    print(f"{label}: {' '.join(sorted(days)) or 'nothing'}")
    return SUCCESS


COMMANDS = (
    repair,
    repair_with_quarantine,
    repair_with_reviews,
    repair_requests,
    dedup,
    swap,
    repair_and_swap,
    dedup_and_swap,
    publish_days,
    republish_days,
    publication,
    publish_new_days,
    refile,
    merge_export,
    backup,
    restore,
    release_backups,
    release_restored,
    compact,
    sort,
    list_retired,
    drop,
    recover,
)
