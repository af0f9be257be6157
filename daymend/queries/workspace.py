"""Scratch copies of exported tables, for running jobs without modifying the source data."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from daymend.schemas import READINGS_SCHEMA
from daymend.session import scoped_settings, get_shuffle_partitions
from daymend.sources.exports import read_export
from daymend.sources.keyed import KeyedTable
from daymend.sources.partitioned import CatalogTable, ParquetFolder, cluster_by_day
from daymend.sources.scratch import create_scratch_folder
from daymend.sources.storage import Folder
from daymend.streaming.feeds import run_available_now, read_feed

DELIVERIES = 3

# Spark launches a job to list more than 32 folders. On local disk, that overhead exceeds the listing time.
_LOCAL_DISK_CONF = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1024"}


class Workspace(ExitStack):
    """A new scratch folder under ``spark.checkpoint.dir``. Its tables last for the lifetime of the application."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self.spark, self.data_dir = spark, data_dir
        self.root = create_scratch_folder(spark, "trial")

    def __enter__(self) -> "Workspace":
        if self.root.startswith("file:"):
            self.enter_context(scoped_settings(self.spark, _LOCAL_DISK_CONF))
        return self

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the workspace root."""
        return f"{self.root}/{name}"

    def export(self, table_name: str) -> DataFrame:
        """Read an exported table."""
        return read_export(self.spark, self.data_dir, table_name)

    def folder(
        self,
        name: str,
        df: DataFrame | None = None,
        schema: StructType = READINGS_SCHEMA,
    ) -> ParquetFolder:
        """Return a day-partitioned Parquet folder, appending ``df`` to it if given."""
        folder = ParquetFolder(self.spark, self.path(name), schema)
        if df is not None:
            folder.append(cluster_by_day(df))
        return folder

    def table(self, name: str, df: DataFrame | None = None) -> CatalogTable:
        """Create a day-partitioned readings table and register it in the catalog under a unique name."""
        self.folder(name, df)
        unique_name = f"{self.root.rpartition('/')[2]}_{name}".replace("-", "_")
        return CatalogTable.create(
            self.spark, unique_name, self.path(name), READINGS_SCHEMA
        )

    def index(
        self, name: str, documents: DataFrame, num_buckets: int | None = None
    ) -> KeyedTable:
        """Create a keyed table seeded with ``documents``."""
        index = KeyedTable(self.spark, self.path(name), buckets=num_buckets)
        index.publish(documents)
        return index

    def replay(
        self, build_writer: Callable[..., DataStreamWriter], feeds: Mapping[str, Column]
    ) -> list[StreamingQueryProgress]:
        """Replay exported tables through a streaming job as files that arrive in several deliveries.

        ``feeds`` maps each table name to an expression giving each row's zero-based delivery id.
        ``build_writer`` receives one stream per table and a checkpoint location. The query starts
        for each delivery and stops after processing it, so each restart resumes from the checkpoint.
        """
        root_folder = Folder(self.spark, self.root)
        streams = []
        input_partitions = 0
        for table_name, delivery_col in feeds.items():
            df = self.export(table_name)
            df.withColumn("delivery", delivery_col).write.parquet(
                self.path(f"outbox/{table_name}"), partitionBy="delivery"
            )
            # Write an empty initial file so the job starts and stores a result even if the table is empty.
            df.limit(0).write.parquet(self.path(f"inbox/{table_name}"))
            streams.append(
                read_feed(self.spark, self.path(f"inbox/{table_name}"), df.schema)
            )
            input_partitions += df.rdd.getNumPartitions()

        # AQE cannot coalesce streaming state partitions, so use fewer shuffle partitions for a small export.
        num_partitions = min(
            get_shuffle_partitions(self.spark),
            max(input_partitions, self.spark.sparkContext.defaultParallelism),
        )
        progress = []
        with scoped_settings(
            self.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            for delivery_id in range(DELIVERIES):
                for table_name in feeds:
                    if root_folder.exists(
                        pending_path := f"outbox/{table_name}/delivery={delivery_id}"
                    ):
                        root_folder.move(
                            pending_path, f"inbox/{table_name}/{delivery_id}"
                        )
                progress += run_available_now(
                    self.spark, build_writer(*streams, self.path("checkpoint"))
                )
        return progress


def hashed_delivery_id() -> Column:
    """Assign rows to deliveries by hashing file name and row index, which scatters timestamps and duplicates."""
    return F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"), F.lit(DELIVERIES)
    )
