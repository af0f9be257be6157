"""Direct file access from tasks, for what Spark's readers do not expose: Parquet footers and raw bytes."""

import sys
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (mounted disk, HDFS, S3 or GCS) to a PyArrow file system and path."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
