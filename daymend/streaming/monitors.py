"""Streaming jobs that monitor counter faults and load errors in near real time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from daymend.errors import InvalidArgument
from daymend.functions.columns import all_not_null
from daymend.functions.counters import DEFAULT_LIMIT, fails_limit
from daymend.functions.days import to_epoch_period
from daymend.operators.ordered import merge_intervals
from daymend.operators.outcomes import DOCUMENT_MISSING, NOT_FOUND, TOO_MANY_REQUESTS
from daymend.schemas import DAY
from daymend.sources.keyed import KeyedTable
from daymend.streaming.feeds import for_each_batch, upsert_stream

WINDOW_KEY = ("device_id", "window_start_s")
EPISODE_KEY = ("device_id", "start_s")
# Episodes are looked up by device, so their table should be bucketed by device.
EPISODE_BUCKET_KEY = ("device_id",)
ERROR_RATE_KEY = ("hour_start", "op")


def fault_windows(
    readings: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    length_s: int = 3600,
    slide_s: int = 900,
    limit: int = DEFAULT_LIMIT,
) -> DataStreamWriter:
    """Upsert the row counts of each sliding window that has a failing row, keyed by :data:`WINDOW_KEY`.

    Windows are computed in integer epoch seconds, since a faulty clock may report a time outside
    the timestamp range. ``length_s`` must be a multiple of ``slide_s``.
    """
    if slide_s < 1 or length_s < slide_s or length_s % slide_s:
        raise InvalidArgument(f"a window of {length_s} s cannot slide by {slide_s} s")
    last_window = to_epoch_period(F.col("timestamp_s"), slide_s)
    window_starts = F.array(
        *(
            F.try_multiply(last_window - offset, F.lit(slide_s))
            for offset in range(length_s // slide_s)
        )
    )
    windows_df = (
        readings.filter(all_not_null(["device_id", "timestamp_s"]))
        .withColumn("window_start_s", F.explode(window_starts))
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(fails_limit(limit)).alias("failing_rows"),
        )
    )
    return upsert_stream(
        windows_df.filter((F.col("failing_rows") > 0) & all_not_null(WINDOW_KEY)),
        table,
        checkpoint,
    )


def fault_episodes(
    readings: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    max_gap_s: int = 3600,
    limit: int = DEFAULT_LIMIT,
) -> DataStreamWriter:
    """Sessionize each device's failing rows at most ``max_gap_s`` apart into episodes, keyed by :data:`EPISODE_KEY`.

    Spark's session windows require a watermark, which would drop late rows. Instead, each micro-batch
    is merged with the stored episodes of its devices. When a late row merges an episode into an earlier
    one, it remains as a tombstone marked ``absorbed``. Read the table with :func:`read_current_episodes`.
    If the snapshot is bucketed by :data:`EPISODE_BUCKET_KEY`, only those devices' files are read.
    """
    distinct_days = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("partition_days")))
    )
    aggregations = {
        "failing_rows": F.sum("failing_rows"),
        "partition_days": distinct_days,
    }

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Counts are additive, so skip a micro-batch that has already been applied.
        idempotency_key = (checkpoint, batch_id)
        if table.has_taken(idempotency_key):
            return
        # Rows in the same time bucket of max_gap_s + 1 seconds always belong to the same episode.
        incoming_df = (
            batch_df.groupBy(
                "device_id",
                to_epoch_period(F.col("timestamp_s"), max_gap_s + 1).alias("stretch"),
            )
            .agg(
                F.min("timestamp_s").alias("start_s"),
                F.max("timestamp_s").alias("end_s"),
                F.count("*").alias("failing_rows"),
                F.sort_array(F.collect_set(DAY)).alias("partition_days"),
            )
            .drop("stretch")
        )
        existing_df = (
            _current(table.lookup(batch_df.select("device_id")))
            if table.exists()
            else incoming_df.limit(0)
        )
        merged_df = merge_intervals(
            existing_df.unionByName(incoming_df),
            ["device_id"],
            "start_s",
            "end_s",
            max_gap_s,
            aggregations,
        )
        previous_counts_df = existing_df.select(
            *EPISODE_KEY, F.col("failing_rows").alias("rows_before")
        )
        changed_df = merged_df.join(
            previous_counts_df, list(EPISODE_KEY), "full"
        ).filter(~F.col("failing_rows").eqNullSafe(F.col("rows_before")))
        table.put(
            changed_df.select(
                *merged_df.columns, F.col("failing_rows").isNull().alias("absorbed")
            ),
            idempotency_key,
        )

    failing_df = readings.filter(
        fails_limit(limit) & all_not_null(["device_id", "timestamp_s"])
    )
    return for_each_batch(
        failing_df.select("device_id", "timestamp_s", DAY), checkpoint, merge_batch
    )


def read_current_episodes(table: KeyedTable) -> DataFrame:
    """Return the episodes that :func:`fault_episodes` has found so far, including open ones."""
    return _current(table.read())


def bulk_error_rates(
    results: DataFrame, table: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Upsert reply counts per outcome, keyed by :data:`ERROR_RATE_KEY`. Redelivered replies are deduplicated."""
    logged_at = F.col("logged_at")
    status = F.col("http_status")
    hour_start = F.make_timestamp_ntz(
        *(extract(logged_at) for extract in (F.year, F.month, F.day, F.hour)),
        F.lit(0),
        F.lit(0),
    )
    outcome = (
        F.when(F.col("ok"), "succeeded")
        .when(status == TOO_MANY_REQUESTS, "throttled")
        .when(
            (status == NOT_FOUND) & (F.col("error_type") == DOCUMENT_MISSING), "missing"
        )
        .otherwise("other_errors")
    )
    outcome_names = ("succeeded", "throttled", "missing", "other_errors")
    rates_df = (
        results.select(
            "result_id", hour_start.alias("hour_start"), "op", outcome.alias("kind")
        )
        .dropDuplicates(["result_id"])
        .groupBy(*ERROR_RATE_KEY)
        .agg(
            F.count("*").alias("replies"),
            *(F.count_if(F.col("kind") == name).alias(name) for name in outcome_names),
        )
    )
    return upsert_stream(rates_df, table, checkpoint)


def match_failures(
    batch: DataFrame, results: DataFrame, queue_path: str, checkpoint: str
) -> DataStreamWriter:
    """Join each failed reply to its originating action and append it to ``queue_path`` exactly once.

    Either side of the stream-stream join may arrive first, with unbounded delay, so both are
    held in state, projected to the columns that a retry needs.
    """
    actions_df = batch.filter(F.col("id").isNotNull()).select("seq", "id", "batch_no")
    failures_df = (
        results.filter(~F.col("ok"))
        .select("result_id", "seq", "op", "attempt", "http_status", "error_type")
        .dropDuplicates(["result_id"])
    )
    joined_df = failures_df.join(actions_df, "seq").select(
        *failures_df.columns, "id", "batch_no"
    )
    return joined_df.writeStream.format("parquet").options(
        path=queue_path, checkpointLocation=checkpoint
    )


def _current(episodes_df: DataFrame) -> DataFrame:
    return episodes_df.filter(~F.col("absorbed")).drop("absorbed")
