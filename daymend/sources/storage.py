"""Folder listing and small text file I/O on any Hadoop-compatible file system."""

import uuid
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from daymend.errors import ConcurrentWriteError, InvalidArgument


class DataFile(NamedTuple):
    """File metadata from a folder listing: name, size in bytes and modification time in milliseconds."""

    name: str
    size: int
    modified: int


class Folder:
    """A folder on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(path)
        self.location: str = self._path.toString()

    def path(self, name: str) -> str:
        """Return the full path of an entry in the folder."""
        return f"{self.location}/{name}"

    def exists(self, name: str | None = None) -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._fs.exists(self._path if name is None else self._child(name))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def data_files(self, name: str | None = None) -> list[DataFile]:
        """List the files in the folder or a subfolder, skipping markers and checksums. Raise on nested folders."""
        files = []
        for status in self._fs.listStatus(
            self._path if name is None else self._child(name)
        ):
            if not (file_name := status.getPath().getName()).startswith(("_", ".")):
                if status.isDirectory():
                    raise InvalidArgument(
                        f"{status.getPath().toString()} is a folder among data files"
                    )
                files.append(
                    DataFile(file_name, status.getLen(), status.getModificationTime())
                )
        return sorted(files)

    def overlaps(self, other: "Folder") -> bool:
        """Return whether the two folders are the same or one contains the other."""
        self_prefix = self.path("")
        other_prefix = other.path("")
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, which must not already exist."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within the folder. The destination must not already exist."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise ConcurrentWriteError(
                f"{self.path(new_name)} was written by someone else"
            )

    def _child(self, name: str):
        return self._new_path(self._path, name)


class TemporaryFolder(Folder):
    """A uniquely named folder inside ``parent``, deleted when it is closed or the application ends."""

    def __init__(self, spark: SparkSession, parent: Folder, prefix: str):
        super().__init__(spark, parent.path(f"{prefix}-{uuid.uuid4().hex}"))
        self.create()
        self._fs.deleteOnExit(self._path)
        self._parent = parent

    def hand_over(self, name: str) -> "HandedOver":
        """Commit a finished subfolder by moving it into the parent, where it must not already exist."""
        self._parent.move(f"{self._path.getName()}/{name}", name)
        return HandedOver(self._parent, self._parent.data_files(name))

    def close(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.close()


class HandedOver(NamedTuple):
    """The file manifest of a subfolder that this run committed to ``parent``. Only such subfolders may be deleted."""

    parent: Folder
    files: list[DataFile]

    def take_back(self, name: str) -> bool:
        """Delete the subfolder, now called ``name``, if it still matches the manifest. Return True if deleted."""
        return self.parent.data_files(name) == self.files and self.parent._fs.delete(
            self.parent._child(name), True
        )


def write_new_table(df: DataFrame, folder: Folder, name: str) -> None:
    """Atomically write a DataFrame as a Parquet subfolder, which must not already exist."""
    with TemporaryFolder(df.sparkSession, folder, "_draft") as staging:
        df.write.parquet(staging.path(name))
        staging.hand_over(name)
