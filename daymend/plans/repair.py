"""Counter repair: copy live partitions to staging, filtering out over-limit readings.

The live table is never modified. No rows are shuffled: tasks filter the files of the selected days
and write the rows that pass. For a few days, row counts are collected during the write; for many
days, they come from an initial scan of just the counter columns.
"""

import logging
from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymend.errors import InvalidArgument
from daymend.functions.columns import column
from daymend.functions.counters import (
    DEFAULT_LIMIT,
    parse_limit,
    max_counter,
    try_parse_limit,
)
from daymend.functions.days import validate_days, is_valid_day
from daymend.operators.cleaning import counter_limit_condition
from daymend.operators.joins import null_safe_join
from daymend.operators.partitions import Days, overwrite_with_audit
from daymend.schemas import COUNTERS, DAY
from daymend.session import create_report_df
from daymend.sources.journal import Journal
from daymend.sources.partitioned import PartitionedTable, require_disjoint_locations

log = logging.getLogger(__name__)

# The partition to repair and swap when the operator does not specify one.
DEFAULT_DAY = "20250128"

DayCounts = dict[str, tuple[int, int]]


def repair_partitions(
    source: PartitionedTable,
    staged: PartitionedTable,
    days: Days = DEFAULT_DAY,
    counters: Sequence[str] = COUNTERS,
    limit: int | str = DEFAULT_LIMIT,
) -> DataFrame:
    """Overwrite each given staging partition with the live rows whose counters are all below the limit.

    If no rows pass, the partition exists but is empty. Returns a report with ``rows_before`` and
    ``rows_after`` for each day.
    """
    counts = _repair_days(
        source, staged, validate_days(days), counters, parse_limit(limit)
    )
    return create_report_df(
        source.spark,
        ((day, *row_counts) for day, row_counts in counts.items()),
        f"{DAY} string, rows_before long, rows_after long",
    )


def repair_resumably(
    source: PartitionedTable,
    staged: PartitionedTable,
    days: Days,
    journal: Journal,
    counters: Sequence[str] = COUNTERS,
    limit: int | str = DEFAULT_LIMIT,
    days_per_step: int = 31,
) -> DataFrame:
    """Run :func:`repair_partitions` with checkpoints, so a long backfill can be interrupted and resumed.

    Days are repaired in batches, and each batch is recorded in the journal once it is written. A
    later run with the same limit and counters skips the recorded days and rewrites all others,
    including partially written ones. The report also shows which run completed each day.
    """
    days, limit = validate_days(days), parse_limit(limit)
    if days_per_step < 1:
        raise InvalidArgument("a step must have at least one day")
    rule = {"limit": limit, "counters": list(counters)}
    history = journal.entries()
    if any(entry["rule"] != rule for entry in history):
        raise InvalidArgument(
            f"the journal is that of a repair by {history[0]['rule']}"
        )

    completed = {
        day: (entry["run"], *row_counts)
        for entry in history
        for day, row_counts in entry["days"].items()
    }
    if pending_days := [day for day in days if day not in completed]:
        run_id = history[-1]["run"] + 1 if history else 1
        journal.append({"run": run_id, "rule": rule, "days": {}})
        for batch in batched(pending_days, days_per_step):
            counts = _repair_days(source, staged, list(batch), counters, limit)
            journal.append({"run": run_id, "rule": rule, "days": counts})
            completed |= {
                day: (run_id, *row_counts) for day, row_counts in counts.items()
            }
    return create_report_df(
        source.spark,
        ((day, *completed[day]) for day in days),
        f"{DAY} string, finished_in_run int, rows_before long, rows_after long",
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Assign a ``status`` to each repair request, and parse the day and limit of the valid ones.

    Empty arguments fall back to the defaults. Malformed ones yield ``bad_day`` or ``bad_limit``.
    The latest valid request for each day is ``written`` and earlier ones are ``superseded``.
    """

    def get_arg_or_default(column_name: str, default: object) -> Column:
        return F.coalesce(F.nullif(F.col(column_name), F.lit("")), F.lit(str(default)))

    day = get_arg_or_default("day_arg", DEFAULT_DAY)
    limit = try_parse_limit(get_arg_or_default("limit_arg", DEFAULT_LIMIT))
    error_status = F.when(~is_valid_day(day), "bad_day").when(
        limit.isNull(), "bad_limit"
    )
    parsed_df = requests.select(
        "request_id",
        error_status.alias("fault"),
        F.when(error_status.isNull(), day).alias(DAY),
        F.when(error_status.isNull(), limit).alias("counter_limit"),
    )
    latest_df = parsed_df.groupBy(DAY).agg(F.max("request_id").alias("last_request"))
    valid_status = F.when(
        F.col("request_id") == F.col("last_request"), "written"
    ).otherwise("superseded")
    return null_safe_join(parsed_df, latest_df, [DAY]).select(
        "request_id",
        F.coalesce("fault", valid_status).alias("status"),
        DAY,
        "counter_limit",
    )


def run_repair_requests(
    requests: DataFrame,
    source: PartitionedTable,
    staged: PartitionedTable,
    counters: Sequence[str] = COUNTERS,
) -> DataFrame:
    """Update staging as if the valid requests had run in order, and return a report row for every request.

    Only the latest request for a day determines its contents, so all days are written once, in a single
    job, each with its own limit. Superseded requests still report the counts they would have produced.
    """
    validated_df = validate_requests(requests)
    limits = dict(
        validated_df.filter(F.col("status") == "written")
        .select(DAY, "counter_limit")
        .collect()
    )
    if limits:
        _repair_days(
            source,
            staged,
            sorted(limits),
            counters,
            _limit_for_day(limits, source.day_column),
        )
    source_df = source.read(limits).withColumnRenamed(source.day_column, DAY)
    counts_df = _count_rows_by_limit(
        source_df, validated_df.filter(F.col(DAY).isNotNull()), counters
    )
    return validated_df.join(counts_df, [DAY, "counter_limit"], "left").select(
        *validated_df.columns, "rows_before", "rows_after"
    )


def _repair_days(
    source: PartitionedTable,
    staged: PartitionedTable,
    days: list[str],
    counters: Sequence[str],
    limit: int | Column,
) -> DayCounts:
    require_disjoint_locations(source, staged)
    df = staged.conform(source.read(days))
    within_limit = counter_limit_condition(df, counters, limit)
    log.info("repairing %d day(s) with columns %s", len(days), df.schema.simpleString())
    counts = overwrite_with_audit(df, within_limit, staged, days)
    staged.refresh()
    for day, (rows_before, rows_after) in counts.items():
        log.info("%s: %d rows before, %d after", day, rows_before, rows_after)
    return counts


def _limit_for_day(limits: Mapping[str, int], day_column: str) -> Column:
    days = F.lit(list(limits))
    values = F.lit(list(limits.values())).cast("array<long>")
    return F.map_from_arrays(days, values)[column(day_column)]


def _count_rows_by_limit(
    df: DataFrame, requests: DataFrame, counters: Sequence[str]
) -> DataFrame:
    """Compute ``rows_before`` and ``rows_after`` for each distinct requested day and limit.

    Each row is counted once, in the bin of the lowest limit it passes for its day. A cumulative
    sum then includes it in the counts for the higher limits.
    """
    requests = requests.select(DAY, "counter_limit").distinct()
    peak_counts_df = df.groupBy(DAY, max_counter(counters).alias("peak")).agg(
        F.count("*").alias("rows")
    )
    limits_df = requests.groupBy(DAY).agg(
        F.collect_list("counter_limit").alias("limits")
    )
    lowest_passing_limit = F.array_min(
        F.filter("limits", lambda limit: F.col("peak") < limit)
    )
    binned_df = (
        null_safe_join(peak_counts_df, limits_df, [DAY])
        .select(DAY, lowest_passing_limit.alias("counter_limit"), "rows")
        .union(requests.withColumn("rows", F.lit(0)))
        .groupBy(DAY, "counter_limit")
        .agg(F.sum("rows").alias("rows"))
    )
    day_window = Window.partitionBy(DAY)
    return binned_df.select(
        DAY,
        "counter_limit",
        F.sum("rows").over(day_window).alias("rows_before"),
        F.sum("rows")
        .over(day_window.orderBy(F.col("counter_limit").asc_nulls_last()))
        .alias("rows_after"),
    )
