"""Limit Python worker memory usage. Spark reuses workers, and idle ones still count against executor memory."""

import ctypes
import sys

import pyarrow as pa

# By default Spark sends Arrow batches of up to 64 MiB, which both the JVM and the Python worker hold in memory.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}


def release_memory() -> None:
    """Release to the OS the memory that Arrow and the C allocator retain after large arrays are freed."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
