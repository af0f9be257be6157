"""Write and memory-map Arrow IPC files on shared storage from Spark tasks."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs


def make_attempt_filename(stem: str) -> str:
    """Return a file name that is unique to this task attempt.

    Readers get file names from a table that Spark commits, so output from failed attempts is never read.
    """
    return f"{stem}-{uuid.uuid4().hex}.arrow"


@contextmanager
def arrow_writer(
    location: str, schema: pa.Schema
) -> Iterator[pa.ipc.RecordBatchFileWriter]:
    """Open a writer for an uncompressed Arrow IPC file, whose footer allows random access to its batches."""
    filesystem, path = _resolve_filesystem(location)
    with filesystem.open_output_stream(path, compression=None) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        yield writer


def open_arrow_reader(location: str) -> pa.ipc.RecordBatchFileReader:
    """Open an Arrow IPC file, memory-mapped on a mounted file system or read on demand from an object store."""
    filesystem, path = _resolve_filesystem(location)
    return pa.ipc.open_file(filesystem.open_input_file(path))


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(location).scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))
