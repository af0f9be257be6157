"""Keep stored indexes in sync with their source readings."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymend.functions.attributes import parse_attributes
from daymend.functions.columns import all_not_null, column, differs
from daymend.functions.counters import DEFAULT_LIMIT
from daymend.functions.days import validate_days
from daymend.functions.hashing import readable_id
from daymend.operators.observed import ObservedEstimates, ObservedSums
from daymend.operators.partitions import Days
from daymend.operators.screening import matching_rows
from daymend.operators.time_ranges import compute_time_ranges, median_time
from daymend.plans.index_load import (
    READING_ID_PARTS,
    LoadReport,
    load_by_upsert,
    build_reading_documents,
)
from daymend.schemas import DAY
from daymend.sources.keyed import KeyedTable
from daymend.sources.partitioned import PartitionedTable, count_rows_per_day
from daymend.sources.scratch import ScratchSpace, materialize

log = logging.getLogger(__name__)

CREATED = "created"
REPLACED = "replaced"
DELETED = "deleted"

_DOCUMENT_ID = "_document_id"


def sync_after_swap(
    index: KeyedTable, live: PartitionedTable, days: Days, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Resync an index built by :func:`build_reading_documents` with the live table after a partition swap.

    Only ids that occur in the swapped partitions, or whose documents came from them, can change. Their
    documents are recomputed from all partitions, and only the differences are written, in one commit.
    To find the partitions containing those ids, only the history's key columns are scanned, with
    timestamp pruning on Parquet statistics. Only the matching rows of those partitions are shuffled.
    Returns each changed ``id`` with its ``change_kind``; a rerun finds no changes.
    """
    days = validate_days(days)
    key_columns = list(READING_ID_PARTS)
    is_swapped = column(live.day_column).isin(days)
    indexed_keys = index.read().filter(is_swapped).select(*key_columns)
    with ScratchSpace(live.spark, "sync") as scratch:
        keys = (
            live.read(days)
            .filter(all_not_null(key_columns))
            .select(*key_columns)
            .union(indexed_keys)
            .distinct()
        )
        observed_keys = ObservedEstimates(keys, median=median_time("timestamp_s"))
        affected_keys = scratch.keep(observed_keys.rows)
        in_time_ranges = compute_time_ranges(
            affected_keys, "timestamp_s", median=observed_keys.result()["median"]
        ).holds("timestamp_s")
        # The swapped partitions are always needed, so the filter prunes them from this scan.
        other_matches_df = matching_rows(
            live.read().filter(in_time_ranges), affected_keys, key_columns
        ).filter(~is_swapped)
        days_to_read = [*days, *count_rows_per_day(other_matches_df, live.day_column)]

        # Matching both readings and documents by id lets Spark build the filter and shuffle the ids only once.
        ids = affected_keys.select(readable_id(key_columns).alias("id"))
        candidates_df = (
            live.read(days_to_read)
            .filter(in_time_ranges)
            .withColumn(_DOCUMENT_ID, readable_id(key_columns))
        )
        expected_df = build_reading_documents(
            matching_rows(candidates_df, ids.toDF(_DOCUMENT_ID), [_DOCUMENT_ID]).drop(
                _DOCUMENT_ID
            ),
            limit,
        )
        current_df = index.lookup(ids)

        document = F.struct(*map(column, live.schema.names))
        old, new = F.col("old"), F.col("new")
        change_kind = (
            F.when(old.isNull(), CREATED)
            .when(new.isNull(), DELETED)
            .otherwise(REPLACED)
        )
        joined_df = current_df.select("id", document.alias("old")).join(
            expected_df.select("id", document.alias("new")), "id", "full"
        )
        observed_changes = ObservedSums(
            joined_df.filter(differs(old, new)).select(
                "id", change_kind.alias("change_kind"), new
            ),
            [
                (F.col("change_kind") == kind).cast("int")
                for kind in (CREATED, REPLACED, DELETED)
            ],
        )
        changes_df = materialize(observed_changes.rows, "changes")

    if any(counts := observed_changes.result()):
        index.put(
            changes_df.filter(new.isNotNull()).select("id", "new.*"),
            deleted=changes_df.filter(new.isNull()),
        )
    log.info(
        "%s: %d documents created, %d replaced, %d deleted",
        index.folder.location,
        *counts,
    )
    return changes_df.select("id", "change_kind")


def load_subscriber_attributes(
    index: KeyedTable, readings: DataFrame, rejects: str
) -> dict[str, LoadReport]:
    """Upsert each reading's vendor attributes into the ``attrs`` map of its subscriber's document.

    Each load month is one batch, ordered by arrival time. A reading overwrites the keys it supplies
    and preserves the others; a reading without attributes clears the map. An empty index is created
    if none exists. Returns the report for each month.
    """
    updates_df = readings.select(
        F.col("subscriber_id").alias("id"),
        F.struct("received_at", "vendor_attrs").alias("seq"),
        "subscriber_id",
        F.map_from_entries(parse_attributes(F.col("vendor_attrs"))).alias("attrs"),
        F.substring(DAY, 1, 6).alias("month"),
    )
    if not index.exists():
        index.publish(
            updates_df.select(
                F.col("id").cast("string"), "subscriber_id", "attrs"
            ).limit(0)
        )
    with ScratchSpace(readings.sparkSession, "attributes") as scratch:
        updates_df = scratch.keep(updates_df, partition_by="month")
        months = sorted(
            month for (month,) in updates_df.select("month").distinct().collect()
        )
        batches = {
            month: updates_df.filter(F.col("month") == month).drop("month")
            for month in months
        }
        return {
            month: load_by_upsert(index, batch, rejects)
            for month, batch in batches.items()
        }
