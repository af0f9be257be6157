"""Helpers for reading folders as streams and running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from daymend.session import scoped_settings
from daymend.sources.keyed import KeyedTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Jobs that accept arbitrarily late rows keep state for every key, which requires a disk-backed state store.
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, Spark retains progress updates for only the last 100 micro-batches of a run.
_RETAIN_ALL_PROGRESS_CONF = {
    "spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1)
}


def read_feed(
    spark: SparkSession, folder: str, schema: StructType, max_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, in micro-batches of bounded size.

    By default Spark skips files a week older than the newest one; that limit is effectively disabled here.
    """
    options = {
        "maxBytesPerTrigger": max_bytes,
        "maxFileAge": "36500d",
        "recursiveFileLookup": True,
    }
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each micro-batch. A restart may replay the last one."""
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )


def upsert_stream(
    aggregated_df: DataFrame, table: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Return a writer that upserts the groups of a streaming aggregation that each micro-batch updated.

    The groups hold running totals, so replaying a micro-batch is idempotent.
    """
    return for_each_batch(
        aggregated_df, checkpoint, lambda batch_df, _: table.put(batch_df), "update"
    )


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query, using the RocksDB state store unless the session configures a provider."""
    has_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None
    with scoped_settings(spark, {} if has_provider else _ROCKSDB_STATE_CONF):
        return writer.start()


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter
) -> list[StreamingQueryProgress]:
    """Process all available data, stop the query, and return the progress of each micro-batch."""
    with scoped_settings(spark, _RETAIN_ALL_PROGRESS_CONF):
        query = start(spark, writer.trigger(availableNow=True))
        try:
            query.awaitTermination()
        finally:
            query.stop()
    return query.recentProgress
