"""A durable log of job progress, used to resume an interrupted job."""

import json
from typing import Any

from pyspark.sql import SparkSession

from daymend.sources.storage import Folder

JournalEntry = dict[str, Any]


class Journal:
    """An append-only, single-writer log of small JSON entries, stored one per file."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)
        self._seen = sum(
            name.removesuffix(".json").isdigit() for name in self._folder.names()
        )

    def entries(self) -> list[JournalEntry]:
        """Return all entries, oldest first."""
        return [self._read(position) for position in range(self._length())]

    def last(self) -> JournalEntry | None:
        """Return the latest entry, or None if the journal is empty."""
        length = self._length()
        return self._read(length - 1) if length else None

    def append(self, entry: JournalEntry, position: int | None = None) -> None:
        """Append an entry atomically.

        For optimistic concurrency control, pass the number of entries already read as ``position``.
        The append fails if another entry has since been written at that position.
        """
        position = self._length() if position is None else position
        self._folder.write_new_text(_file_name(position), json.dumps(entry))

    def _length(self) -> int:
        while self._folder.exists(_file_name(self._seen)):
            self._seen += 1
        return self._seen

    def _read(self, position: int) -> JournalEntry:
        return json.loads(self._folder.read_text(_file_name(position)))


def _file_name(position: int) -> str:
    return f"{position:010d}.json"
