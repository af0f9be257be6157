"""Tables partitioned by day, either registered in the catalog or stored as a plain directory.

Both share one interface, so live, staging and backup tables can each be of either kind. Neither is
transactional: only one writer is allowed at a time, and readers may see a partition mid-overwrite.
"""

import copy
import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Self
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from daymend.errors import InvalidArgument, TableNotFoundError, SchemaMismatchError
from daymend.functions.columns import column, quoted
from daymend.functions.days import validate_days
from daymend.functions.fields import walk_fields
from daymend.schemas import DAY
from daymend.session import create_empty_df, scoped_settings
from daymend.sources.storage import DataFile, Folder, HandedOver, TemporaryFolder

# Without these settings, INSERT OVERWRITE truncates the whole table or is rejected by Hive.
_DYNAMIC_OVERWRITE_CONF = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "hive.exec.dynamic.partition": "true",
    "hive.exec.dynamic.partition.mode": "nonstrict",
}
# The settings are session-wide, so one thread must not reset them during another thread's insert.
_INSERT_LOCK = threading.Lock()

_NO_FILES_ERRORS = ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND")

# Directories for a partition's old files during and after a swap, respectively. Readers ignore both.
_DISPLACED, _RETIRED = "_displaced", "_retired"
# Directory for the copies that a catalog table's partition locations can point to.
RELEASES_DIR = "_releases"


def cluster_by_day(df: DataFrame, day_column: str = DAY) -> DataFrame:
    """Rebalance rows by day so that a write produces a few large files per partition.

    Adaptive query execution splits a skewed day across multiple tasks. Rows read directly from a
    partitioned table are already clustered and do not need this shuffle.
    """
    return df.hint("rebalance", column(day_column))


def count_rows_per_day(df: DataFrame, day_column: str = DAY) -> dict[str, int]:
    """Return the row count of each non-empty day. The collected result is small, with one entry per day."""
    return dict(df.groupBy(column(day_column)).count().collect())


def infer_merged_schema(
    spark: SparkSession, paths: Sequence[str], **options: object
) -> StructType | None:
    """Merge the schemas from all Parquet footers under the paths. Return None if there are no files."""
    try:
        return (
            spark.read.options(mergeSchema=True, **options).parquet(*paths).schema
            if paths
            else None
        )
    except Exception as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() in _NO_FILES_ERRORS
        ):
            return None
        if "CANNOT_MERGE" in str(error):
            raise SchemaMismatchError(
                f"files in {paths[0]} and beside it disagree on the type of a column"
            ) from error
        raise


def require_matching_columns(
    expected: StructType, actual: StructType, location: str
) -> None:
    """Raise if the schemas differ in any column name or type. Column order is ignored."""
    expected = _column_types(expected)
    actual = _column_types(actual)
    if actual != expected:
        raise SchemaMismatchError(
            f"{location} takes other columns: "
            f"missing {sorted(set(expected) - set(actual))}, "
            f"unexpected {sorted(set(actual) - set(expected))}"
        )


class PartitionedTable(ABC):
    """Base class for tables partitioned by a single ``yyyyMMdd`` string column."""

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, day_column: str
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.schema = schema
        self.day_column = day_column

    @abstractmethod
    def days(self) -> list[str]:
        """List the day partitions in sorted order, including empty ones."""

    @abstractmethod
    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the given days, or all days by default. Other partitions are pruned without listing their files."""

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` in a single write. Other partitions are unchanged."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows, creating partitions as needed."""

    @abstractmethod
    def clear(self, day: str) -> None:
        """Truncate a partition without dropping it."""

    @abstractmethod
    def drop(self, days: Iterable[str]) -> None:
        """Drop partitions so that a refresh cannot restore their rows."""

    @abstractmethod
    def refresh(self) -> None:
        """Make the data currently in storage visible to readers."""

    @abstractmethod
    def as_folder(self) -> "ParquetFolder":
        """Return a path-based view of the table's files. Call :meth:`refresh` after writing through it."""

    def row_counts(self, days: Iterable[str] | None = None) -> dict[str, int]:
        """Return the row count of each requested day, omitting empty days."""
        return count_rows_per_day(self.read(days), self.day_column)

    def days_with_rows(self, days: Collection[str]) -> set[str]:
        """Return the given days that are non-empty. Reads no columns, and only the first rows for a single day."""
        if len(days) > 1:
            return set(self.row_counts(days))
        return {day for day in days if not self.read(days).isEmpty()}

    def day_path(self, day: str) -> str:
        """Return a partition's default directory. The catalog may point to a different location."""
        return self.folder.path(self._day_name(day))

    def conform(self, df: DataFrame) -> DataFrame:
        """Reorder columns by name to match the table's schema. Raise on any schema mismatch."""
        require_matching_columns(self.schema, df.schema, self.folder.location)
        return self._in_order(df)

    def require_whole(self, days: Iterable[str]) -> None:
        """Raise if the days' files have columns or nested fields that a read, and therefore a copy, would drop."""
        table_fields = {".".join(path).lower() for path, _ in walk_fields(self.schema)}
        stored_fields = {
            ".".join(path).lower()
            for path, _ in walk_fields(self._stored_schema(days) or StructType())
        }
        if extra_fields := sorted(stored_fields - table_fields):
            raise SchemaMismatchError(
                f"files in {self.folder.location} have columns that a copy would lose: {extra_fields}"
            )

    def _stored_schema(self, days: Iterable[str]) -> StructType | None:
        existing_dirs = set(self.folder.names())
        return infer_merged_schema(
            self.spark,
            [
                self.day_path(day)
                for day in days
                if self._day_name(day) in existing_dirs
            ],
        )

    def _day_name(self, day: str) -> str:
        return f"{self.day_column}={day}"

    def _in_order(self, df: DataFrame) -> DataFrame:
        column_names = self.schema.names
        return (
            df if df.columns == column_names else df.select(*map(quoted, column_names))
        )

    def _no_rows(self) -> DataFrame:
        return create_empty_df(self.spark, self.schema).drop(self.day_column)


class CatalogTable(PartitionedTable):
    """An existing table in the session's catalog."""

    def __init__(self, spark: SparkSession, name: str):
        if not spark.catalog.tableExists(name):
            raise TableNotFoundError(f"there is no table {name}")
        self.name = name
        describe_rows = [
            (row.col_name, row.data_type)
            for row in spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(:t)", args={"t": name}
            ).collect()
        ]
        schema = spark.table(name).schema
        partition_columns = _parse_describe_section(
            describe_rows, "# Partition Information"
        )
        if list(partition_columns.values()) != ["string"]:
            raise InvalidArgument(f"{name} must be partitioned by one text column")
        details = _parse_describe_section(describe_rows, "# Detailed Table Information")
        self._owns_files = details["Type"] == "MANAGED"
        self._is_parquet = (
            "parquet"
            in f"{details.get('Provider')} {details.get('InputFormat')}".lower()
        )
        self._is_bucketed = "Num Buckets" in details
        super().__init__(
            spark, details["Location"], schema, next(iter(partition_columns))
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        day_column: str = DAY,
    ) -> "CatalogTable":
        """Register an external Parquet table over a directory and recover its existing partitions."""
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:t) ({columns_ddl}) USING parquet "
            f"PARTITIONED BY ({quoted(day_column)}) LOCATION :location",
            args={"t": name, "location": location},
        )
        table = cls(spark, name)
        table.refresh()
        return table

    def days(self) -> list[str]:
        partitions = self._sql("SHOW PARTITIONS IDENTIFIER(:t)").collect()
        return sorted(row[0].partition("=")[2] for row in partitions)

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        df = self.spark.table(self.name)
        return (
            df if days is None else df.filter(column(self.day_column).isin(list(days)))
        )

    def replace(self, df: DataFrame) -> None:
        self._insert(df, overwrite=True)

    def append(self, df: DataFrame) -> None:
        self._insert(df, overwrite=False)

    def clear(self, day: str) -> None:
        self._sql(
            f"INSERT OVERWRITE IDENTIFIER(:t) {self._partition(day)} SELECT * FROM {{nothing}}",
            nothing=self._no_rows(),
        )

    def drop(self, days: Iterable[str]) -> None:
        """Drop partitions from the catalog and delete their rows.

        Dropping a partition of an external table leaves its files in place, and the next refresh
        would recover them, so those partitions are truncated first.
        """
        days = validate_days(days)
        if not self._owns_files:
            for day in days:
                self.clear(day)
        if days:
            partitions = ", ".join(self._partition(day) for day in days)
            self._sql(f"ALTER TABLE IDENTIFIER(:t) DROP IF EXISTS {partitions}")

    def refresh(self) -> None:
        if self.folder.exists(RELEASES_DIR):
            # In Spark's built-in catalog, recoverPartitions would reset every partition to its default location.
            stored_days = ParquetFolder(
                self.spark, self.folder.location, self.schema, self.day_column
            ).days()
            if unregistered_days := sorted(set(stored_days) - set(self.days())):
                self._sql(
                    f"ALTER TABLE IDENTIFIER(:t) ADD IF NOT EXISTS {' '.join(map(self._partition, unregistered_days))}"
                )
        elif self.folder.exists():
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)

    def as_folder(self) -> "ParquetFolder":
        self.require_plain_parquet()
        if self.folder.exists(RELEASES_DIR):
            raise InvalidArgument(
                f"days of {self.name} may have left their usual folders, so republish them instead"
            )
        return ParquetFolder(
            self.spark, self.folder.location, self.schema, self.day_column
        )

    def require_plain_parquet(self) -> None:
        """Raise unless the table is unbucketed Parquet, so that files written directly to storage are readable."""
        if not self._is_parquet or self._is_bucketed:
            raise InvalidArgument(f"{self.name} is not a Parquet table without buckets")

    def location_of(self, day: str) -> str:
        """Return the partition location registered in the catalog."""
        describe_rows = self._sql(
            f"DESCRIBE EXTENDED IDENTIFIER(:t) {self._partition(day)}"
        ).collect()
        details = _parse_describe_section(
            [(row.col_name, row.data_type) for row in describe_rows],
            "# Detailed Partition Information",
        )
        return Folder(self.spark, details["Location"]).location

    def relocate(self, day: str, location: str) -> None:
        """Set a partition's location. This is a single metadata update and does not touch any files."""
        statement = (
            f"ALTER TABLE IDENTIFIER(:t) {self._partition(day)} SET LOCATION :location"
        )
        self.spark.sql(statement, args={"t": self.name, "location": location})

    def _stored_schema(self, days: Iterable[str]) -> StructType | None:
        if not self._is_parquet:
            return None
        days = list(days)
        files = (
            (unquote(file) for file in self.read(days).inputFiles())
            if self.folder.exists(RELEASES_DIR)
            else ()
        )
        if partition_paths := sorted(
            {
                file.rpartition("/")[0]
                for file in files
                if f"/{self._day_name('')}" in file
            }
        ):
            return infer_merged_schema(
                self.spark, partition_paths, recursiveFileLookup=True
            )
        return super()._stored_schema(days)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        with _INSERT_LOCK, scoped_settings(df.sparkSession, _DYNAMIC_OVERWRITE_CONF):
            self.conform(df).write.insertInto(self.name, overwrite)
        # A micro-batch DataFrame belongs to a different session, and Spark only refreshes the table in that session.
        self.spark.catalog.refreshTable(self.name)

    def _partition(self, day: str) -> str:
        (day,) = validate_days([day])
        return f"PARTITION ({quoted(self.day_column)} = '{day}')"

    def _sql(self, statement: str, **dataframes: DataFrame) -> DataFrame:
        return self.spark.sql(statement, args={"t": self.name}, **dataframes)


class ParquetFolder(PartitionedTable):
    """A path-based Parquet table with one ``column=yyyyMMdd`` partition directory per day.

    The schema can be omitted if the table has partitions. It is then merged from all files, and
    columns missing from a file read as null. The partition column is always read as a string,
    because Spark would otherwise infer a numeric type.

    Files removed by :meth:`adopt` and :meth:`drop` are deleted only if this instance added them.
    All others are moved to ``_retired``, and :meth:`retired_folders` lists them for a retention policy.
    An interrupted partition swap is recovered by :meth:`refresh`, which also runs before schema inference.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        day_column: str = DAY,
    ):
        super().__init__(spark, location, schema, day_column)
        self._options: Mapping[str, object] = {}
        self._adopted: dict[str, HandedOver] = {}
        if schema is None:
            self.refresh()
            if (stored_schema := self._stored_schema(self.days())) is None:
                raise TableNotFoundError(
                    f"there are no {day_column} folders with files in {location}"
                )
            data_fields = [
                field
                for field in stored_schema
                if field.name.lower() != day_column.lower()
            ]
            self.schema = StructType(
                [*data_fields, StructField(day_column, StringType())]
            )

    def data_files(self, day: str) -> list[DataFile]:
        """List the data files in a partition."""
        return self.folder.data_files(self._day_name(day))

    def days(self) -> list[str]:
        prefix = f"{self.day_column}="
        return [
            name.removeprefix(prefix)
            for name in self.folder.names()
            if name.startswith(prefix)
        ]

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        existing_days = set(self.days())
        selected_days = sorted(
            existing_days if days is None else existing_days.intersection(days)
        )
        if not selected_days:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        if self._fed_by_stream():
            df = reader.parquet(self.folder.location).filter(
                column(self.day_column).isin(selected_days)
            )
        else:
            df = reader.option("basePath", self.folder.location).parquet(
                *map(self.day_path, selected_days)
            )
        return self._in_order(df)

    def replace(self, df: DataFrame) -> None:
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.location, mode="overwrite"
        )

    def append(self, df: DataFrame) -> None:
        self._writer(df).parquet(self.folder.location, mode="append")

    def clear(self, day: str) -> None:
        (day,) = validate_days([day])
        self._refuse_if_fed_by_stream()
        self._no_rows().write.parquet(self.day_path(day), mode="overwrite")

    def drop(self, days: Iterable[str]) -> None:
        self._refuse_if_fed_by_stream()
        for name in map(
            self._day_name, set(validate_days(days)).intersection(self.days())
        ):
            self._take_out(name, name)

    def refresh(self) -> None:
        """Recover from an interrupted swap, restoring a partition's old files if the new ones were not moved in."""
        for name in Folder(self.spark, self.folder.path(_DISPLACED)).names():
            if self.folder.exists(name):
                self._take_out(f"{_DISPLACED}/{name}", name)
            else:
                self.folder.move(f"{_DISPLACED}/{name}", name)

    def as_folder(self) -> Self:
        return self

    def with_writer_options(self, writer_options: Mapping[str, object]) -> Self:
        """Return a copy of this table object that uses the given Parquet writer options."""
        table = copy.copy(self)
        table._options = writer_options
        return table

    @contextmanager
    def draft(
        self, writer_options: Mapping[str, object] | None = None
    ) -> Iterator[Self]:
        """Yield an empty temporary table with the same schema, stored in a hidden subdirectory of this one."""
        self._refuse_if_fed_by_stream()
        with TemporaryFolder(self.spark, self.folder, "_draft") as temp_folder:
            draft = self.with_writer_options(writer_options or {})
            draft.folder, draft._adopted = temp_folder, {}
            yield draft

    def adopt(self, draft: "ParquetFolder", days: Iterable[str]) -> None:
        """Swap in partitions from a :meth:`draft`, using two renames per partition. No files are copied."""
        self.refresh()
        for name in sorted(map(self._day_name, days)):
            try:
                if self.folder.exists(name):
                    self.folder.move(name, f"{_DISPLACED}/{name}")
                moved_partition = draft.folder.hand_over(name)
            finally:
                self.refresh()
            self._adopted[name] = moved_partition

    def retired_folders(self) -> list[str]:
        """List the directories of replaced or dropped partitions, which the table no longer needs."""
        retired_folder = Folder(self.spark, self.folder.path(_RETIRED))
        return [retired_folder.path(name) for name in retired_folder.names()]

    def _take_out(self, relative_path: str, name: str) -> None:
        owned_partition = self._adopted.pop(name, None)
        if not (owned_partition and owned_partition.take_back(relative_path)):
            self.folder.move(relative_path, f"{_RETIRED}/{name}-{uuid.uuid4().hex}")

    def _writer(self, df: DataFrame):
        self._refuse_if_fed_by_stream()
        return (
            self.conform(df).write.options(**self._options).partitionBy(self.day_column)
        )

    def _fed_by_stream(self) -> bool:
        """Return whether this is a streaming file sink, whose metadata log determines which files are read."""
        return self.folder.exists("_spark_metadata")

    def _refuse_if_fed_by_stream(self) -> None:
        if self._fed_by_stream():
            raise InvalidArgument(f"{self.folder.location} is written by a stream")


def require_disjoint_locations(*tables: PartitionedTable) -> None:
    """Raise if any table locations overlap, since writing to one would destroy data in another."""
    for i, table in enumerate(tables):
        for other in tables[:i]:
            if table.folder.overlaps(other.folder):
                raise InvalidArgument(
                    f"{other.folder.location} and {table.folder.location} overlap"
                )


def _column_types(schema: StructType) -> list[tuple[str, str]]:
    return sorted(
        (field.name.lower(), field.dataType.simpleString()) for field in schema
    )


def _parse_describe_section(
    describe_rows: list[tuple[str, str]], heading: str
) -> dict[str, str]:
    """Return the name-value pairs under one heading of ``DESCRIBE EXTENDED`` output."""
    section, in_section = {}, False
    for name, value in describe_rows:
        if name == heading:
            in_section = True
        elif not name:
            in_section = False
        elif in_section and not name.startswith("#"):
            section[name] = value
    return section
