"""A merge-on-read table with one row per key, stored as plain Parquet.

Parquet cannot be updated in place, and rewriting a large table for every small load is too
slow. A load can instead write only the changed rows, which readers merge with the last full
snapshot. The snapshot is rewritten once the changes reach a quarter of its size. Each write goes to a
new directory and is visible only once committed to the journal, so an interrupted load has no effect.
"""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymend.errors import InvalidArgument, TableNotFoundError
from daymend.functions.columns import column
from daymend.functions.fields import union_with_schema_evolution
from daymend.operators.screening import matching_rows, exclude_matching_rows
from daymend.session import create_empty_df
from daymend.sources.bucketed import BucketSpec
from daymend.sources.journal import Journal
from daymend.sources.storage import Folder

_VERSION = "_version"
_DELETED = "_deleted"
_COMPACTION_RATIO = 0.25


class LoadStep(NamedTuple):
    """Identifies a load, such as a streaming micro-batch, by source and sequence number, with a digest of its rows."""

    source: str
    number: int
    digest: str | None = None


@dataclass(frozen=True)
class _TableState:
    version: int = -1
    schema: dict | None = None
    snapshot: str | None = None
    buckets: int | None = None
    bucket_keys: list[str] | None = None
    changes: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)
    digests: dict[str, str | None] = field(default_factory=dict)


class KeyedTable:
    """A path-based table that supports upserts and deletes by key, with one writer at a time.

    With ``buckets``, all snapshots written from then on are bucketed by key. Loads then avoid shuffling
    the snapshot, and small loads read only the buckets for their keys. Keys of a bucketed table must not
    be null. If lookups use a subset of the key columns, pass that subset as ``bucket_keys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str] = ("id",),
        max_change_sets: int = 8,
        buckets: int | None = None,
        bucket_keys: Sequence[str] = (),
    ):
        if not set(bucket_keys) <= set(keys):
            raise InvalidArgument("a table can be bucketed only by columns of its key")
        self.spark = spark
        self.folder = Folder(spark, location)
        self.keys = list(keys)
        self.max_change_sets = max_change_sets
        self._new_buckets = (
            BucketSpec(list(bucket_keys or keys), buckets) if buckets else None
        )
        self.journal = Journal(spark, self.folder.path("_journal"))

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self.journal.last() is not None

    def require(self) -> None:
        """Raise :class:`TableNotFoundError` if the table does not exist."""
        self._stored_state()

    def last_step(self, source: str) -> int | None:
        """Return the sequence number of the last committed load from a source."""
        return self._state().progress.get(source)

    def steps_taken(self, source: str) -> dict[int, str | None]:
        """Return the digest of each committed load from a source, keyed by sequence number."""
        states = (_TableState(**entry) for entry in self.journal.entries())
        return {
            state.progress[source]: state.digests.get(source)
            for state in states
            if source in state.progress
        }

    def has_taken(self, step: LoadStep) -> bool:
        """Return whether this load, or a later one from the same source, has been committed."""
        source, number, *_ = step
        last_committed = self.last_step(source)
        return last_committed is not None and number <= last_committed

    def snapshot_rows(self) -> int:
        """Return the row count of the last full snapshot, which comes from Parquet metadata without a data scan."""
        state = self._stored_state()
        return self._versions(state, [state.snapshot]).count()

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        return self._current(self._stored_state())

    def lookup(
        self, keys_df: DataFrame, fields: Collection[str] | None = None
    ) -> DataFrame:
        """Return the current rows matching ``keys_df``, which contains some or all of the key columns.

        Stored rows are filtered during the scan, so few non-matching rows are shuffled.
        If ``fields`` is given, only the keys and the requested fields that exist in the table are read.
        """
        state = self._stored_state()
        if self._is_bucketed_by(state, keys_df.columns):
            matched_df = _bucketed_filter_join(
                self._snapshot(state, keys_df), keys_df, "left_semi"
            )
            if state.changes:
                matched_df = matched_df.union(
                    _bucketed_filter_join(
                        self._versions(state, state.changes), keys_df, "left_semi"
                    )
                )
        else:
            versions_df = self._versions(state, [state.snapshot, *state.changes])
            matched_df = matching_rows(versions_df, keys_df, keys_df.columns)
        if fields is not None:
            required_columns = {*self.keys, *fields, _VERSION, _DELETED}
            matched_df = matched_df.select(
                *(
                    column(name)
                    for name in matched_df.columns
                    if name in required_columns
                )
            )
        return (
            _drop_tombstones(self._newest(matched_df))
            if state.changes
            else matched_df.drop(_VERSION, _DELETED)
        )

    def publish(self, df: DataFrame, step: LoadStep | None = None) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self._commit(self._with_snapshot(self._state(), df), step)

    def put(
        self,
        df: DataFrame,
        step: LoadStep | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert whole rows from ``df``, which must have one row per key. New columns are added to the schema.

        Keys in ``deleted``, which must not also be in ``df``, are removed in the same commit. The rows and
        their ``step`` are committed atomically, so a load that checks :meth:`has_taken` first is applied
        exactly once.
        """
        state = self._state()
        if state.snapshot is None:
            state = self._with_snapshot(state, df)
        else:
            state = self._with_changes(state, df, deleted)
        if len(state.changes) > self.max_change_sets:
            state = self._folded(state)
        self._commit(state, step)

    def compact(self) -> None:
        """Compact the change sets into a new snapshot to make reads cheaper."""
        state = self._stored_state()
        if state.changes or self._new_buckets not in (None, self._buckets(state)):
            self._commit(self._with_snapshot(state, self._current(state)), None)

    def unused_folders(self) -> list[str]:
        """List the directories the table no longer references, for a retention policy to expire."""
        state = self._state()
        referenced = {state.snapshot, *state.changes}
        dir_names = [
            name for name in self.folder.names() if not name.startswith(("_", "."))
        ]
        return [self.folder.path(name) for name in dir_names if name not in referenced]

    def _state(self) -> _TableState:
        return _TableState(**(self.journal.last() or {}))

    def _stored_state(self) -> _TableState:
        state = self._state()
        if state.snapshot is None:
            raise TableNotFoundError(f"there is no table at {self.folder.location}")
        return state

    def _current(self, state: _TableState) -> DataFrame:
        snapshot_df = self._snapshot(state).drop(_VERSION, _DELETED)
        if not state.changes:
            return snapshot_df
        changes_df = self._versions(state, state.changes)
        if self._is_bucketed_by(state, self.keys):
            unchanged_df = _bucketed_filter_join(
                snapshot_df, changes_df.select(*map(column, self.keys)), "left_anti"
            )
        else:
            unchanged_df = exclude_matching_rows(snapshot_df, changes_df, self.keys)
        return unchanged_df.unionByName(
            _drop_tombstones(
                self._newest(changes_df) if len(state.changes) > 1 else changes_df
            )
        )

    def _folded(self, state: _TableState) -> _TableState:
        """Compact the change sets into one if they are small relative to the snapshot, else into a new snapshot."""
        changes_df = self._versions(state, state.changes)
        if (
            changes_df.count()
            >= _COMPACTION_RATIO * self._versions(state, [state.snapshot]).count()
        ):
            return self._with_snapshot(state, self._current(state))
        return replace(
            state, changes=[self._write("changes", state, self._newest(changes_df))]
        )

    def _buckets(self, state: _TableState) -> BucketSpec | None:
        return (
            BucketSpec(state.bucket_keys or self.keys, state.buckets)
            if state.buckets
            else None
        )

    def _is_bucketed_by(self, state: _TableState, columns: Collection[str]) -> bool:
        return bool(state.buckets) and set(columns) == set(self._buckets(state).keys)

    def _snapshot(
        self, state: _TableState, keys_df: DataFrame | None = None
    ) -> DataFrame:
        if not state.buckets:
            return self._versions(state, [state.snapshot])
        location = self.folder.path(state.snapshot)
        return self._buckets(state).read(
            self.spark, location, _stored_schema(state), keys_df
        )

    def _versions(self, state: _TableState, dir_names: Sequence[str]) -> DataFrame:
        """Read the row versions in the given table directories. Snapshot rows have a null version."""
        return self.spark.read.schema(_stored_schema(state)).parquet(
            *map(self.folder.path, dir_names)
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_row = F.max_by(
            F.struct(*map(column, versions_df.columns)), F.coalesce(_VERSION, F.lit(-1))
        )
        return (
            versions_df.groupBy(*map(column, self.keys))
            .agg(latest_row.alias("_row"))
            .select("_row.*")
        )

    def _with_snapshot(self, state: _TableState, df: DataFrame) -> _TableState:
        if self._new_buckets:
            state = replace(
                state,
                buckets=self._new_buckets.count,
                bucket_keys=self._new_buckets.keys,
            )
        dir_name = self._write("snapshot", state, df, self._buckets(state))
        return replace(
            state, schema=df.schema.jsonValue(), snapshot=dir_name, changes=[]
        )

    def _with_changes(
        self, state: _TableState, df: DataFrame, deleted: DataFrame | None
    ) -> _TableState:
        changes_df = evolved_df = union_with_schema_evolution(
            create_empty_df(self.spark, StructType.fromJson(state.schema)), df
        )
        if deleted is not None:
            tombstones_df = deleted.select(
                *map(column, self.keys), F.lit(True).alias(_DELETED)
            )
            changes_df = evolved_df.unionByName(tombstones_df, allowMissingColumns=True)
        dir_name = self._write(
            "changes",
            state,
            changes_df.withColumn(_VERSION, F.lit(state.version).cast("long")),
        )
        return replace(
            state,
            schema=evolved_df.schema.jsonValue(),
            changes=[*state.changes, dir_name],
        )

    def _write(
        self,
        kind: str,
        state: _TableState,
        df: DataFrame,
        buckets: BucketSpec | None = None,
    ) -> str:
        dir_name = f"{state.version + 1:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        if buckets:
            buckets.write(df, self.folder.path(dir_name))
        else:
            df.write.parquet(self.folder.path(dir_name))
        return dir_name

    def _commit(self, state: _TableState, step: LoadStep | None) -> None:
        if step:
            source, number, digest = LoadStep(*step)
            state = replace(
                state,
                progress=state.progress | {source: number},
                digests=state.digests | {source: digest},
            )
        state = replace(state, version=state.version + 1)
        self.journal.append(asdict(state), position=state.version)


def _bucketed_filter_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on all columns of ``keys``. Not null-safe, because a null-safe join cannot use the buckets."""
    return df.join(keys.distinct(), keys.columns, how).select(*map(column, df.columns))


def _stored_schema(state: _TableState) -> StructType:
    return (
        StructType.fromJson(state.schema).add(_VERSION, "long").add(_DELETED, "boolean")
    )


def _drop_tombstones(versions_df: DataFrame) -> DataFrame:
    return versions_df.filter(F.col(_DELETED).isNull()).drop(_VERSION, _DELETED)
