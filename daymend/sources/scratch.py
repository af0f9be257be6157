"""Intermediate results, materialized in shared storage so that they survive executor loss."""

import re
import tempfile
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from daymend.errors import InvalidArgument
from daymend.session import scoped_settings
from daymend.sources.storage import Folder, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Once a result is materialized, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise InvalidArgument(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


class ScratchSpace(TemporaryFolder):
    """A temporary folder under ``spark.checkpoint.dir`` for one job's intermediate results.

    As a context manager, it is deleted on exit. Otherwise it is deleted when
    :meth:`close` is called or the application ends.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(
            spark, Folder(spark, _get_scratch_root(spark)), f"daymend-{purpose}"
        )
        self._numbers = count()

    def keep(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``rows`` as Parquet in this folder and return a DataFrame that reads it back."""
        spark = rows.sparkSession
        location = self.path(f"rows-{next(self._numbers)}")
        with scoped_settings(spark, _SHUFFLE_CLEANUP_CONF):
            rows.write.parquet(location, partitionBy=partition_by)
        return spark.read.schema(rows.schema).parquet(location)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under ``spark.checkpoint.dir`` that is deleted when the application ends.

    That setting is optional only in local mode, where there are no remote executors.
    """
    return ScratchSpace(spark, purpose).location


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage.

    With ``partition_by``, later filters on that column benefit from partition pruning.
    """
    return ScratchSpace(rows.sparkSession, purpose).keep(rows, partition_by)
