"""Test helpers for building small inputs and comparing results."""

import datetime as dt
import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from daymend.schemas import COUNTERS, DAY, READINGS_SCHEMA
from daymend.sources.exports import EXPORTED_TABLES
from daymend.sources.partitioned import CatalogTable, ParquetFolder, PartitionedTable

DAY_TABLE_SCHEMA = StructType(
    [
        StructField("name", StringType()),
        *(READINGS_SCHEMA[name] for name in (*COUNTERS, DAY)),
    ]
)


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def readings(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a readings DataFrame with a default device, session and day that each row can override."""
    defaults = {
        "device_id": 1,
        "acct_session_id": "a",
        "session_key": "k",
        "partition_day": "20241108",
    }
    return make_df(spark, READINGS_SCHEMA, [defaults | row for row in rows])


def frozen(value):
    """Make a collected value hashable by recursively converting rows, lists and dicts to tuples."""
    if isinstance(value, dict):
        return tuple(sorted((key, frozen(item)) for key, item in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(map(frozen, value))
    return value


def bag(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(frozen, rows.collect() if isinstance(rows, DataFrame) else rows))


def make_day_table(
    spark: SparkSession, kind: str, location: Path, rows: Iterable[tuple] = ()
) -> PartitionedTable:
    """Create a ``folder`` or ``catalog`` table with :data:`DAY_TABLE_SCHEMA`."""
    parquet_table = ParquetFolder(spark, str(location), DAY_TABLE_SCHEMA)
    if rows := list(rows):
        parquet_table.append(make_df(spark, DAY_TABLE_SCHEMA, rows).coalesce(1))
    if kind == "folder":
        return parquet_table
    return CatalogTable.create(
        spark, f"t_{uuid.uuid4().hex}", str(location), DAY_TABLE_SCHEMA
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, for asserting that nothing was written."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    for table in EXPORTED_TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def assert_same_as_sql(result: pa.Table, sql: str, data_dir: str | Path) -> None:
    """Assert that the result has the same columns, types and rows as the SQL query, ignoring row order."""
    connection = connect_duckdb(data_dir)
    connection.register("actual", result)
    connection.execute(f"CREATE TABLE expected AS {sql}")
    actual = connection.sql("FROM actual")
    expected = connection.table("expected")
    assert list(zip(actual.columns, map(str, actual.types))) == list(
        zip(expected.columns, map(str, expected.types))
    )
    missing = connection.sql("FROM expected EXCEPT ALL FROM actual").fetchall()
    unexpected = connection.sql("FROM actual EXCEPT ALL FROM expected").fetchall()
    assert (missing, unexpected) == ([], [])


def get_final_plan(rows: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_plan_metric(rows: DataFrame, node_prefix: str, metric: str) -> list[int]:
    """Execute a DataFrame and return a metric for each operator in its own plan whose name starts with the prefix."""

    def walk_plan(node) -> Iterator:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            children = [node.executedPlan()]
        elif node.nodeName().endswith("QueryStage"):
            children = [node.plan()]
        else:
            children = [node.children().apply(i) for i in range(node.children().size())]
        for child in children:
            yield from walk_plan(child)

    fresh_df = rows.select("*")
    fresh_df.collect()
    plan = fresh_df._jdf.queryExecution().executedPlan()
    return [
        node.metrics().apply(metric).value()
        for node in walk_plan(plan)
        if node.nodeName().startswith(node_prefix)
    ]


def count_spark_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    """Return the number of Spark jobs triggered by calling ``func``."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        func()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc._jsc.sc().statusTracker().getJobIdsForTag(tag))


def make_recorder(directory):
    """Return a function that tasks can call to write a value to disk, and one that reads the values back."""
    directory.mkdir()

    def record(value):
        (directory / f"{dt.datetime.now():%H%M%S%f}-{uuid.uuid4().hex}").write_text(
            json.dumps(value)
        )

    return record, lambda: [
        json.loads(path.read_text()) for path in sorted(directory.iterdir())
    ]
