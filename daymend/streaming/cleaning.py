"""Streaming validation and deduplication of readings."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import IntegralType, StructType

from daymend.functions.columns import column
from daymend.functions.counters import DEFAULT_LIMIT
from daymend.functions.days import SECONDS_PER_DAY, to_epoch_day
from daymend.functions.hashing import row_hash
from daymend.operators.cleaning import counter_limit_condition
from daymend.operators.dedup import dedup_by_key, rows_that_may_match, get_unseen_rows
from daymend.operators.joins import null_safe_join
from daymend.operators.observed import ObservedEstimates
from daymend.operators.time_ranges import compute_time_ranges, median_time
from daymend.schemas import DAY, READING_KEY
from daymend.session import cached, create_empty_df
from daymend.sources.partitioned import (
    PartitionedTable,
    cluster_by_day,
    count_rows_per_day,
)
from daymend.sources.storage import Folder
from daymend.streaming.feeds import for_each_batch

log = logging.getLogger(__name__)

_REPAIR_METRICS = "repair"
_DEDUP_STATE_SCHEMA = "time_s long, timed boolean, slot int"


def repair_stream(
    readings: DataFrame, staging: str, checkpoint: str, limit: int = DEFAULT_LIMIT
) -> DataStreamWriter:
    """Append readings that pass the counter limit check to day partitions of ``staging``, exactly once.

    The file sink records each micro-batch's files in its metadata log, which readers rely on.
    """
    is_valid = counter_limit_condition(readings, limit=limit)
    observed_df = readings.observe(
        _REPAIR_METRICS, F.count("*").alias("read"), F.count_if(is_valid).alias("kept")
    )
    return (
        observed_df.filter(is_valid)
        .writeStream.format("parquet")
        .partitionBy(DAY)
        .options(path=staging, checkpointLocation=checkpoint)
    )


def log_repair_counts(
    progress: Iterable[StreamingQueryProgress],
) -> list[tuple[int, int, int]]:
    """Log and return the batch ID, rows read and rows kept for each micro-batch of a repair."""
    counts = [
        (batch.batchId, *batch.observedMetrics[_REPAIR_METRICS])
        for batch in progress
        if _REPAIR_METRICS in batch.observedMetrics
    ]
    for batch_counts in counts:
        log.info("micro-batch %d: %d rows read, %d kept", *batch_counts)
    return counts


def dedup_stream(
    readings: DataFrame,
    target: PartitionedTable,
    checkpoint: str,
    time_column: str = "timestamp_s",
) -> DataStreamWriter:
    """Append the first occurrence of each distinct row to ``target``, however late it arrives.

    The target serves as the deduplication state. Duplicates share a day, so a micro-batch is compared
    only with the partitions it touches and no streaming state grows with the history. This also makes
    replaying a micro-batch idempotent. Within those partitions, only candidate duplicates are shuffled.

    Duplicates also share a timestamp. If ``time_column`` is an integer column, rows are written
    sorted by it, so Parquet pages outside a micro-batch's time ranges are skipped on read.
    """
    has_time_column = any(
        field.name == time_column and isinstance(field.dataType, IntegralType)
        for field in readings.schema
    )
    sort_columns = (
        [target.day_column, time_column] if has_time_column else [target.day_column]
    )

    def compute_batch_stats(
        batch_df: DataFrame,
    ) -> tuple[set[str], int | None, float | None]:
        """Return the batch's days, approximate distinct row count and median time, computed in one pass."""
        observed = ObservedEstimates(
            batch_df.select(
                *map(column, sort_columns), row_hash(batch_df.schema).alias("_hash")
            ),
            n_distinct=F.approx_count_distinct("_hash"),
            **({"median": median_time(time_column)} if has_time_column else {}),
        )
        days = set(count_rows_per_day(observed.rows, target.day_column))
        # For an empty batch, Spark may optimize the observation out of the plan.
        estimates = observed.result() if days else {}
        return days, estimates.get("n_distinct"), estimates.get("median")

    def append_new_rows(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            days, n_distinct, median = compute_batch_stats(batch_df)
            existing_df = target.read(days)
            if has_time_column and not days.isdisjoint(target.days()):
                existing_df = existing_df.filter(
                    compute_time_ranges(batch_df, time_column, median=median).holds(
                        time_column
                    )
                )
            new_df = get_unseen_rows(
                batch_df, rows_that_may_match(existing_df, batch_df, n_distinct)
            )
            target.append(
                cluster_by_day(new_df, target.day_column).sortWithinPartitions(
                    *map(column, sort_columns)
                )
            )

    return for_each_batch(readings, checkpoint, append_new_rows)


class ExpiringDedup:
    """Deduplicates readings by key, expiring a key once it is ``keep_s`` behind the latest event time.

    Spark's watermarked deduplication would drop every older reading, duplicate or not. Here such a
    reading is emitted, since no state marks it as a duplicate. Event times are capped at the end of
    the reading's load day, so a single clock running ahead cannot evict all state.
    A reading with a null timestamp is tracked at that cap and does not advance the latest event time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str] = READING_KEY,
        keep_s: int = SECONDS_PER_DAY,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.keep_s = keep_s
        self.folder = Folder(spark, location)

    def writer(self, readings: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return the stream writer. Every run must use the same checkpoint."""
        return for_each_batch(readings, checkpoint, self._pass_on)

    def passed(self) -> DataFrame:
        """Return the emitted readings, each with its batch ID in ``micro_batch``."""
        return self._read(
            "passed", StructType(list(self.schema)).add("micro_batch", "long")
        )

    def remembered(self, after_batch: int) -> DataFrame:
        """Return the state (keys, ``time_s`` and ``timed``) after a micro-batch. Only the last two are retained."""
        schema = StructType(
            [
                *(self.schema[key] for key in self.keys),
                *StructType.fromDDL(_DEDUP_STATE_SCHEMA),
            ]
        )
        return (
            self._read("memory", schema)
            .filter(F.col("slot") == after_batch % 2)
            .drop("slot")
        )

    def _pass_on(self, batch_df: DataFrame, batch_id: int) -> None:
        # State alternates between two slots, so a replayed micro-batch still reads the state it started from.
        state_df = self.remembered(batch_id - 1)
        deduped_df = dedup_by_key(
            batch_df, self.keys, [F.col("received_at").isNull(), "received_at", DAY]
        )
        self._write(
            "passed",
            null_safe_join(deduped_df, state_df, self.keys, "left_anti"),
            "micro_batch",
            batch_id,
        )

        end_of_load_day = (to_epoch_day(F.col(DAY)) + 1) * SECONDS_PER_DAY
        time_columns = (
            F.least("timestamp_s", end_of_load_day),
            F.col("timestamp_s").isNotNull(),
        )
        seen_df = state_df.union(batch_df.select(*self.keys, *time_columns))
        (max_time_s,) = seen_df.filter("timed").agg(F.max("time_s")).first()
        unexpired_df = (
            seen_df
            if max_time_s is None
            else seen_df.filter(F.col("time_s") > max_time_s - self.keep_s)
        )
        new_state_df = unexpired_df.groupBy(*self.keys, "timed").agg(
            F.max("time_s").alias("time_s")
        )
        self._write("memory", new_state_df, "slot", batch_id % 2)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if not self.folder.exists(name):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.folder.path(name))

    def _write(
        self, name: str, rows: DataFrame, partition_column: str, partition_value: int
    ) -> None:
        rows.withColumn(partition_column, F.lit(partition_value)).write.option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(
            self.folder.path(name), mode="overwrite", partitionBy=partition_column
        )
