"""Exceptions raised by daymend jobs."""

from collections.abc import Iterable


class DaymendError(Exception):
    """Base class for all library-specific exceptions."""


class InvalidArgument(DaymendError, ValueError):
    """An argument is malformed. Raised before any data is written."""


class SchemaMismatchError(DaymendError):
    """The input schema does not match the target table's schema."""


class TableNotFoundError(DaymendError):
    """A required table or index does not exist."""


class ConcurrentWriteError(DaymendError):
    """A single-writer table or journal was modified by another writer."""


class BatchOutOfOrderError(DaymendError):
    """A batch in a series arrived out of order or reused another batch's number."""


class DayPartitionError(DaymendError):
    """An error affecting specific daily partitions, listed in ``days``."""

    problem = "a problem with"

    def __init__(self, days: Iterable[str]):
        self.days = sorted(days)
        super().__init__(f"{self.problem} {', '.join(self.days)}")


class BackupExistsError(DayPartitionError):
    """A backup already exists, and overwriting it would destroy the only copy of the original rows."""

    problem = "a backup already exists for"


class IncompleteSwapError(DayPartitionError):
    """The partitions are locked by another swap that is still running, or was interrupted and must be resumed."""

    problem = "another swap is running or was stopped for"


class CopyMismatchError(DayPartitionError):
    """A copy could not be verified against its source when read back."""

    problem = "the copy does not match its source for"
    # Path to the Parquet directory of mismatched rows, if a diff was computed.
    differences: str | None = None
