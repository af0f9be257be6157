"""Queries that replay an export through the streaming jobs in three deliveries, restarting between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymend.operators.actions import DEFAULT_INDEX
from daymend.queries.workspace import Workspace, hashed_delivery_id
from daymend.schemas import DAY, PATCH_FIELDS_SCHEMA, READINGS_SCHEMA, SESSION_KEY
from daymend.sources.keyed import KeyedTable
from daymend.streaming import cleaning, documents, monitors

_STREAMED_PATCH_SCHEMA = StructType(
    [PATCH_FIELDS_SCHEMA[name] for name in ("status", "priority", "total_cents")]
)
_MIN_BUCKETS = 4


def stream_repair_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings that pass the limit check into the staging folder and read it back."""
    with Workspace(spark, data_dir) as workspace:
        progress = workspace.replay(
            lambda readings, checkpoint: cleaning.repair_stream(
                readings, workspace.path("staged"), checkpoint
            ),
            {"readings": hashed_delivery_id()},
        )
        cleaning.log_repair_counts(progress)
        return workspace.folder("staged").read()


def stream_dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first occurrence of each reading to its day partition and return the deduplicated rows."""
    with Workspace(spark, data_dir) as workspace:
        deduplicated = workspace.folder("distinct")
        workspace.replay(
            lambda readings, checkpoint: cleaning.dedup_stream(
                readings, deduplicated, checkpoint
            ),
            {"readings": hashed_delivery_id()},
        )
        return deduplicated.read()


def stream_dedup_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings delivered one month at a time, expiring each key's state after one day."""
    delivery_by_month = (
        F.when(F.col(DAY) < "20241201", 0).when(F.col(DAY) < "20250101", 1).otherwise(2)
    )
    with Workspace(spark, data_dir) as workspace:
        dedup = cleaning.ExpiringDedup(spark, workspace.path("dedup"), READINGS_SCHEMA)
        workspace.replay(dedup.writer, {"readings": delivery_by_month})
        return dedup.passed().drop("micro_batch")


def stream_session_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and return one up-to-date document per accounting session."""
    with Workspace(spark, data_dir) as workspace:
        sessions = KeyedTable(spark, workspace.path("sessions"), SESSION_KEY)
        workspace.replay(
            lambda readings, checkpoint: documents.session_documents(
                readings, sessions, checkpoint
            ),
            {"readings": hashed_delivery_id()},
        )
        return sessions.read()


def stream_device_fault_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's one-hour sliding windows that contain an over-limit reading."""
    with Workspace(spark, data_dir) as workspace:
        windows = KeyedTable(spark, workspace.path("windows"), monitors.WINDOW_KEY)
        workspace.replay(
            lambda readings, checkpoint: monitors.fault_windows(
                readings, windows, checkpoint
            ),
            {"readings": hashed_delivery_id()},
        )
        return windows.read()


def stream_fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's episodes of over-limit readings, with the days that need repair."""
    with Workspace(spark, data_dir) as workspace:
        bucketing = {
            "buckets": _bucket_count(workspace.export("readings")),
            "bucket_keys": monitors.EPISODE_BUCKET_KEY,
        }
        episodes = KeyedTable(
            spark, workspace.path("episodes"), monitors.EPISODE_KEY, **bucketing
        )
        workspace.replay(
            lambda readings, checkpoint: monitors.fault_episodes(
                readings, episodes, checkpoint
            ),
            {"readings": hashed_delivery_id()},
        )
        return monitors.read_current_episodes(episodes)


def stream_replace_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the batch's documents out of order into a scratch copy of the index and return its contents."""
    with Workspace(spark, data_dir) as workspace:
        index = _create_invoice_index(workspace)
        workspace.replay(
            lambda batch, checkpoint: documents.replace_stream(
                batch.drop("batch_no"), index, workspace.path("rejects"), checkpoint
            ),
            {"invoice_batch": hashed_delivery_id()},
        )
        return index.read()


def stream_apply_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply patches that arrive out of order and return each document's status, priority and total."""
    with Workspace(spark, data_dir) as workspace:
        index = _create_invoice_index(workspace)
        workspace.replay(
            lambda patches, checkpoint: documents.patch_stream(
                patches,
                index,
                _STREAMED_PATCH_SCHEMA,
                workspace.path("rejects"),
                checkpoint,
            ),
            {"invoice_patches": hashed_delivery_id()},
        )
        patched_df = index.read()
        last_seq = documents.last_patch_seq(patched_df, _STREAMED_PATCH_SCHEMA)
        return patched_df.select(
            "id", *_STREAMED_PATCH_SCHEMA.names, last_seq.alias("last_seq")
        )


def stream_bulk_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the index's bulk results by hour and result type."""
    with Workspace(spark, data_dir) as workspace:
        rates = KeyedTable(spark, workspace.path("rates"), monitors.ERROR_RATE_KEY)
        workspace.replay(
            lambda results, checkpoint: monitors.bulk_error_rates(
                results, rates, checkpoint
            ),
            {"bulk_results": hashed_delivery_id()},
        )
        return rates.read()


def stream_match_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failed bulk result to the action that caused it, regardless of arrival order."""
    with Workspace(spark, data_dir) as workspace:
        workspace.replay(
            lambda batch, results, checkpoint: monitors.match_failures(
                batch, results, workspace.path("queue"), checkpoint
            ),
            {
                "invoice_batch": hashed_delivery_id(),
                "bulk_results": hashed_delivery_id(),
            },
        )
        return spark.read.parquet(workspace.path("queue"))


def _create_invoice_index(workspace: Workspace) -> KeyedTable:
    invoices = workspace.export("invoice_index")
    return workspace.index(DEFAULT_INDEX, invoices, _bucket_count(invoices))


def _bucket_count(df: DataFrame) -> int:
    """Use one bucket per input partition, at least ``_MIN_BUCKETS``, so bucket size stays bounded as data grows."""
    return max(df.rdd.getNumPartitions(), _MIN_BUCKETS)
