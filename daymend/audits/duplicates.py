"""Audits of duplicate readings and candidate key uniqueness."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymend.functions.columns import all_not_null, column, differs, names_where, sum_if
from daymend.functions.counters import DEFAULT_LIMIT, fails_limit, passes
from daymend.functions.hashing import hashed_id
from daymend.operators.components import MAX_EDGES_PER_TASK, connected_components
from daymend.operators.dedup import count_duplicates, dedup_rows
from daymend.operators.joins import null_safe_join
from daymend.schemas import DAY, READING_KEY

CANDIDATE_KEYS = {
    "device_session_time": ("device_id", "session_key", "timestamp_s"),
    "device_acct_time": ("device_id", "acct_session_id", "timestamp_s"),
    "acct_time": ("acct_session_id", "timestamp_s"),
    "device_time": ("device_id", "timestamp_s"),
}


def cleaning_funnel(
    readings: DataFrame, keys: Sequence[str] = READING_KEY, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Count the rows each step would drop per day: exact duplicates, then over-limit rows, then duplicate keys."""
    key_stats = (
        count_duplicates(readings)
        .groupBy(DAY, *keys)
        .agg(
            F.sum("copies").alias("rows"),
            F.max("copies").alias("most_copies"),
            F.count_if(fails_limit(limit)).alias("failing"),
            F.count_if(passes(limit)).alias("passing"),
        )
    )
    output_count = F.count_if(F.col("passing") > 0)
    return key_stats.groupBy(DAY).agg(
        F.sum("rows").alias("rows_in"),
        (F.sum("rows") - F.sum("failing") - F.sum("passing")).alias("exact_copies"),
        F.sum("failing").alias("over_limit"),
        (F.sum("passing") - output_count).alias("key_repeats"),
        output_count.alias("rows_out"),
        F.max("most_copies").alias("most_copies"),
    )


def duplicate_hotspots(readings: DataFrame, per_day: int = 5) -> DataFrame:
    """Return each day's timestamps with the most duplicate rows, which are the best candidates for probing."""
    timestamp_stats = (
        count_duplicates(readings.filter(F.col("timestamp_s").isNotNull()))
        .groupBy(DAY, "timestamp_s")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.sum(F.col("copies") - 1).alias("surplus_rows"),
            F.count_distinct("device_id").alias("devices"),
        )
        .filter(F.col("surplus_rows") > 0)
    )
    rank_window = Window.partitionBy(DAY).orderBy(F.desc("surplus_rows"), "timestamp_s")
    return timestamp_stats.select(
        DAY,
        F.row_number().over(rank_window).alias("rank_no"),
        *timestamp_stats.columns[1:],
    ).filter(F.col("rank_no") <= per_day)


def check_candidate_keys(
    readings: DataFrame, candidates: Mapping[str, Sequence[str]] = CANDIDATE_KEYS
) -> DataFrame:
    """Count the distinct rows that deduplicating on each candidate key would drop, per day."""
    key_fields = [
        field
        for field in readings.schema
        if any(field.name in keys for keys in candidates.values())
    ]
    key_structs = (
        F.struct(
            F.lit(name).alias("candidate"),
            (~all_not_null(keys)).alias("has_null"),
            *(
                (
                    column(field.name)
                    if field.name in keys
                    else F.lit(None).cast(field.dataType)
                ).alias(field.name)
                for field in key_fields
            ),
        )
        for name, keys in candidates.items()
    )
    key_counts = count_duplicates(
        dedup_rows(readings).select(DAY, F.inline(F.array(*key_structs))), "rows"
    )
    return key_counts.groupBy(DAY, "candidate").agg(
        F.sum("rows").alias("distinct_rows"),
        F.count("*").alias("key_count"),
        F.count_if(F.col("rows") > 1).alias("conflicting_keys"),
        F.sum(F.col("rows") - 1).alias("rows_lost"),
        F.max("rows").alias("largest_group"),
        sum_if(F.col("has_null"), "rows").alias("null_key_rows"),
    )


def key_conflicts(
    readings: DataFrame, keys: Sequence[str] = (DAY, *READING_KEY)
) -> DataFrame:
    """Return the keys that have conflicting rows, along with the columns that differ.

    Comparing every column is expensive, so only duplicate keys are checked.
    """
    duplicate_keys = (
        readings.groupBy(*keys).count().filter(F.col("count") > 1).drop("count")
    )
    conflict_conditions = {
        name: differs(F.min(column(name)), F.max(column(name)))
        | F.count(column(name)).between(1, F.count("*") - 1)
        for name in readings.columns
        if name not in keys
    }
    return (
        count_duplicates(null_safe_join(readings, duplicate_keys, keys, "left_semi"))
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("variants"),
            names_where(conflict_conditions).alias("differing_columns"),
        )
        .filter(F.col("variants") > 1)
    )


def assign_key_ids(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct key with its deterministic document ``id`` and its ``row_count``."""
    key_counts = count_duplicates(readings.select(*keys), "row_count")
    return key_counts.select(*keys, hashed_id(keys).alias("id"), "row_count")


def linked_sessions(
    readings: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Group each device's accounting sessions into connected components by shared line handle (``session_key``).

    Sessions and handles form a bipartite graph in which each reading is an edge, so the edge
    count is linear rather than quadratic in the number of sessions that share a handle.
    """
    edges = (
        readings.filter(all_not_null(["device_id", "acct_session_id", "session_key"]))
        .select(
            F.col("device_id").alias("scope"),
            F.concat(F.lit("s"), "acct_session_id").alias("a"),
            F.concat(F.lit("h"), "session_key").alias("b"),
        )
        .distinct()
    )
    nodes = connected_components(edges, max_edges_per_task).select(
        F.col("scope").alias("device_id"),
        F.when(F.col("node").startswith("s"), F.substr("node", F.lit(2))).alias(
            "acct_session_id"
        ),
        "component",
    )
    component_stats = nodes.groupBy("device_id", "component").agg(
        F.min("acct_session_id").alias("group_id"),
        F.count("acct_session_id").alias("group_sessions"),
        F.count_if(F.col("acct_session_id").isNull()).alias("group_handles"),
    )
    sessions = nodes.filter(F.col("acct_session_id").isNotNull())
    return null_safe_join(sessions, component_stats, ["device_id", "component"]).drop(
        "component"
    )
