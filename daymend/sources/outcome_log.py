"""A durable delivery log that stores a fingerprint of the actions and their outcomes so far."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymend.errors import ConcurrentWriteError, InvalidArgument
from daymend.session import create_empty_df
from daymend.sources.storage import Folder, write_new_table

OUTCOME_SCHEMA = (
    "seq long, op string, id string, attempts int, ok boolean, http_status int, error_type string, "
    "error_reason string, echoed_id string, overwrote_newer boolean, deferred boolean"
)

_ACTIONS_FINGERPRINT = "_actions"
_STEP_PREFIX = "step="


class DeliveryProgress(NamedTuple):
    """Action counts for a delivery. ``waiting`` counts the actions that have no outcome yet."""

    actions: int
    succeeded: int
    failed: int
    waiting: int


class OutcomeLog:
    """A directory with one atomically written Parquet subdirectory per recorded chunk.

    A ``deferred`` row is not a final outcome. It records a throttled attempt to be retried in a later chunk.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._position = len(self.steps())

    def claim(self, n_actions: int, digest: object) -> None:
        """Initialize an empty log with the actions' count and digest. Raise if existing content does not match."""
        fingerprint = f"{n_actions}:{digest}"
        if all(name.startswith(".") for name in self.folder.names()):
            self.folder.write_new_text(_ACTIONS_FINGERPRINT, fingerprint)
        elif (
            not self.folder.exists(_ACTIONS_FINGERPRINT)
            or self.folder.read_text(_ACTIONS_FINGERPRINT) != fingerprint
        ):
            raise InvalidArgument(
                f"{self.folder.location} holds something other than a delivery of these actions"
            )

    def steps(self) -> list[str]:
        """List the directories of the recorded chunks, oldest first."""
        return [
            self.folder.path(name)
            for name in self.folder.names()
            if name.startswith(_STEP_PREFIX)
        ]

    def read(self, first_step: int = 0) -> DataFrame:
        """Return the outcomes recorded so far. Later writes do not affect the returned DataFrame.

        To read incrementally, pass the number of :meth:`steps` already read as ``first_step``.
        """
        return self._rows(first_step).filter(~F.col("deferred")).drop("deferred")

    def attempts(self) -> DataFrame:
        """Return each logged ``seq``'s attempt count (``tried``) and whether it has a final outcome (``settled``)."""
        has_outcome = F.bool_or(~F.col("deferred")).alias("settled")
        return (
            self._rows()
            .groupBy("seq")
            .agg(F.max("attempts").alias("tried"), has_outcome)
        )

    def progress(self) -> DeliveryProgress | None:
        """Return the current counts, or None if the delivery has not started. Safe to call while it is running."""
        if not self.folder.exists(_ACTIONS_FINGERPRINT):
            return None
        n_actions = int(self.folder.read_text(_ACTIONS_FINGERPRINT).partition(":")[0])
        n_succeeded, n_failed = (
            self.read().agg(F.count_if("ok"), F.count_if(~F.col("ok"))).first()
        )
        return DeliveryProgress(
            n_actions, n_succeeded, n_failed, n_actions - n_succeeded - n_failed
        )

    def record(self, outcomes_df: DataFrame, chunk: object) -> None:
        """Append a chunk's outcomes to the log. Evaluating ``outcomes_df`` sends the actions as a side effect.

        Raise :class:`ConcurrentWriteError` instead if another run has appended a chunk since this log was opened.
        """
        step_dir = f"{_STEP_PREFIX}{self._position:08d}"
        if self.folder.exists(step_dir):
            raise ConcurrentWriteError(
                f"another run is delivering the actions of {self.folder.location}"
            )
        write_new_table(
            outcomes_df.withColumn("chunk", F.lit(chunk).cast("string")),
            self.folder,
            step_dir,
        )
        self._position += 1

    def _rows(self, first_step: int = 0) -> DataFrame:
        schema = StructType.fromDDL(OUTCOME_SCHEMA)
        step_paths = self.steps()[first_step:]
        df = (
            self.spark.read.schema(schema).parquet(*step_paths)
            if step_paths
            else create_empty_df(self.spark, schema)
        )
        return df.fillna({"deferred": False})
