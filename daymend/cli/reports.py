"""Read-only CLI commands: partition audits, partition comparisons and predefined queries."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from daymend.audits import counters, duplicates, partitions
from daymend.cli.commands import (
    ALL_DAYS,
    LIVE_TABLE_ARGS,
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
from daymend.operators.hash_tree import locate_differences
from daymend.queries import all_queries, find_query
from daymend.schemas import DAY
from daymend.sketches.counters import counter_quantiles, top_fault_devices
from daymend.sketches.distinct import duplicate_rates

AUDITS = {
    "calendar": partitions.calendar_audit,
    "funnel": duplicates.cleaning_funnel,
    "duplicate-rates": duplicate_rates,
    "hotspots": duplicates.duplicate_hotspots,
    "candidate-keys": duplicates.check_candidate_keys,
    "key-conflicts": duplicates.key_conflicts,
    "linked-sessions": duplicates.linked_sessions,
    "quantiles": counter_quantiles,
    "limit-sweep": counters.limit_sweep,
    "device-limits": counters.tightened_limits,
    "device-faults": counters.faults_by_device,
    "top-devices": top_fault_devices,
    "session-impact": counters.session_impact,
    "usage-impact": counters.usage_impact,
    "spikes": counters.spikes_below_limit,
    "sample": counters.sample_failing_rows,
}

MAX_PREVIEW_ROWS = 1000

_OUT_ARG = make_argument(
    "--out",
    help=f"a new folder for the whole result; without it {MAX_PREVIEW_ROWS} rows are shown",
)


@command(
    make_argument("audit", choices=list(AUDITS)),
    *LIVE_TABLE_ARGS,
    make_days_argument(ALL_DAYS),
    _OUT_ARG,
)
def audit(spark: SparkSession, args: Namespace) -> int:
    """Run a counter, duplicate or completeness audit on live partitions."""
    live_table = open_live_table(spark, args)
    readings_df = live_table.read(resolve_days(args, live_table)).withColumnRenamed(
        live_table.day_column, DAY
    )
    return _preview_result(AUDITS[args.audit](readings_df), args)


@command(
    *LIVE_TABLE_ARGS,
    make_table_argument("--copy"),
    make_days_argument(ALL_DAYS),
    make_flag(
        "--rows", "list the rows that differ, in place of each day's fingerprints"
    ),
    make_flag(
        "--locate",
        "list them by a search that shuffles only what differs, for a copy that should be equal",
    ),
    _OUT_ARG,
)
def compare(spark: SparkSession, args: Namespace) -> int:
    """Compare staged or backup partitions with the live table."""
    live_table = open_live_table(spark, args)
    copy_table = open_table_like(live_table, args.copy)
    days = resolve_days(args, copy_table)
    live_df = live_table.read(days)
    copy_df = live_table.conform(copy_table.read(days))
    if args.locate:
        return _preview_result(
            locate_differences(live_df, copy_df, live_table.day_column), args
        )
    if args.rows:
        return _preview_result(
            partitions.diff_staged_partitions(live_df, copy_df, live_table.day_column),
            args,
        )
    return _preview_result(
        partitions.compare_copies(live_df, live_table.day_column, copy=copy_df), args
    )


@command(
    make_argument("query"),
    make_argument("data_dir", help="a folder of exported tables"),
    _OUT_ARG,
)
def query(spark: SparkSession, args: Namespace) -> int:
    """Run a predefined query on a directory of exported tables."""
    return _preview_result(find_query(args.query)(spark, args.data_dir), args)


@command()
def list_queries(spark: SparkSession, args: Namespace) -> int:
    """Print the name and description of each predefined query."""
    for name, query_fn in sorted(all_queries().items()):
        print(f"{name}: {query_fn.__doc__}")
    return SUCCESS


def _preview_result(result_df: DataFrame, args: Namespace) -> int:
    """Show a row-limited preview, since results can be table-sized. Spark indicates any truncation."""
    return show(result_df, args, MAX_PREVIEW_ROWS)


COMMANDS = (audit, compare, query, list_queries)
