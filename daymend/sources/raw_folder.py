"""A day-partitioned folder whose files are copied byte for byte without being decoded."""

import hashlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from daymend.errors import InvalidArgument
from daymend.functions.days import validate_days
from daymend.schemas import DAY
from daymend.session import create_report_df
from daymend.sources.partitioned import ParquetFolder
from daymend.sources.storage import Folder
from daymend.sources.task_files import resolve

_BUFFER_BYTES = 8 * 2**20
_TASK_BYTES = 256 * 2**20


class RawFolder(ParquetFolder):
    """Day partitions of Parquet files with arbitrary schemas, including conflicting column types.

    Backups, swaps and restores between raw folders preserve every data file's name and bytes. A copy
    is verified in a staging folder before it replaces a partition. Only the day column can be read.
    """

    def __init__(self, spark: SparkSession, location: str, day_column: str = DAY):
        super().__init__(
            spark, location, StructType().add(day_column, StringType()), day_column
        )
        self._refuse_if_fed_by_stream()
        self.refresh()

    def files(
        self, days: Iterable[str], copy_to: "RawFolder | None" = None
    ) -> DataFrame:
        """Return the day, ``name``, ``sha256`` and row count (``rows``) of each data file in the given days.

        Tasks stream the files through a small buffer. With ``copy_to``, evaluating the result also
        copies each file to that folder; a retried task rewrites its files.
        """
        file_entries = [
            (
                day,
                file.name,
                file.size,
                self.day_path(day),
                copy_to and copy_to.day_path(day),
            )
            for day in sorted(set(self.days()).intersection(days))
            for file in self.data_files(day)
        ]

        def hash_and_copy_file(source: str, target: str | None) -> tuple[str, int]:
            hasher, (filesystem, path) = hashlib.sha256(), resolve(source)
            with filesystem.open_input_file(path) as stream, ExitStack() as stack:
                sinks = [hasher.update]
                if target:
                    filesystem, path = resolve(target)
                    filesystem.create_dir(path.rpartition("/")[0])
                    sinks.append(
                        stack.enter_context(
                            filesystem.open_output_stream(path, compression=None)
                        ).write
                    )
                while chunk := stream.read(_BUFFER_BYTES):
                    for sink in sinks:
                        sink(chunk)
                return hasher.hexdigest(), (
                    pq.read_metadata(stream).num_rows if stream.size() else 0
                )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file in (file for batch in batches for file in batch.to_pylist()):
                day, name, _, source, target = file.values()
                sha256, row_count = hash_and_copy_file(
                    f"{source}/{name}", target and f"{target}/{name}"
                )
                yield pa.record_batch(
                    {
                        "day": [day],
                        "name": [name],
                        "sha256": [sha256],
                        "rows": [row_count],
                    }
                )

        target_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            sum(file[2] for file in file_entries) // _TASK_BYTES,
        )
        files_df = create_report_df(
            self.spark,
            file_entries,
            "day string, name string, size long, source string, target string",
        )
        repartitioned_df = files_df.repartition(
            max(1, min(len(file_entries), target_partitions))
        )
        checksums_df = repartitioned_df.mapInArrow(
            process_partition, "day string, name string, sha256 string, rows long"
        )
        return checksums_df.withColumnRenamed("day", self.day_column)

    def require_whole(self, days: Iterable[str]) -> None:
        """Do nothing, since a byte-for-byte copy cannot drop columns."""

    def clear(self, day: str) -> None:
        (day,) = validate_days([day])
        with self.draft() as staging:
            Folder(self.spark, staging.day_path(day)).create()
            self.adopt(staging, [day])

    def _writer(self, df: DataFrame):
        raise InvalidArgument(
            f"{self.folder.location} was opened for its files and cannot take rows"
        )
