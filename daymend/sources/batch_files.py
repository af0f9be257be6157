"""Read a batch of documents from Parquet files whose schemas may differ."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from daymend.errors import TableNotFoundError
from daymend.functions.columns import column, quoted
from daymend.functions.fields import Path, walk_fields
from daymend.schemas import SUPPLIED
from daymend.sources.partitioned import infer_merged_schema
from daymend.sources.scratch import materialize
from daymend.sources.task_files import resolve


def read_batch(spark: SparkSession, location: str, numbered: bool = False) -> DataFrame:
    """Read a Parquet file or directory using the merged schema of all files, including nested fields.

    A field missing from a file reads as null. If the file schemas differ, the :data:`SUPPLIED` column
    is added so that loads and exports can distinguish missing fields from explicit nulls. Footers are
    read on the executors, and each row is joined to the small field list of its source file. Files with
    conflicting types are rejected. With ``numbered``, a missing ``seq`` column is generated from the
    scan position. That order is arbitrary, so it is suitable when ids are unique.
    """
    if (schema := infer_merged_schema(spark, [location])) is None:
        raise TableNotFoundError(f"there is no batch at {location}")
    df = spark.read.schema(schema).parquet(location)
    file_path = df.metadataColumn("_metadata")["file_path"]
    if numbered and "seq" not in df.columns:
        df = df.withColumn("seq", F.monotonically_increasing_id())
    footers_df = materialize(_read_file_fields(spark, location), "footers")
    files_per_field = dict(
        footers_df.select(F.explode("_fields")).groupBy("col").count().collect()
    )
    n_files = footers_df.count()
    if all(count == n_files for count in files_per_field.values()):
        return df

    def build_supplied_entry(path: Path, field: StructField) -> Column:
        name = ".".join(path)
        # A field found in no file is a generated row number or a partition column, so every row has it.
        is_present = (
            F.array_contains("_fields", name.lower())
            if name.lower() in files_per_field
            else F.lit(True)
        )
        if not isinstance(field.dataType, StructType):
            return F.when(is_present, name)
        return F.when(
            is_present,
            F.when(F.expr(".".join(map(quoted, path))).isNull(), name).otherwise(
                f"{name}."
            ),
        )

    supplied_fields = F.array_compact(
        F.array(*(build_supplied_entry(*entry) for entry in walk_fields(schema)))
    )
    joined_df = df.withColumn("_file", file_path).join(footers_df, "_file")
    return joined_df.select(*map(column, df.columns), supplied_fields.alias(SUPPLIED))


def _read_file_fields(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per ``_file``, with its lowercase field paths, including nested ones, in ``_fields``."""

    def iter_field_paths(fields: Iterable[pa.Field], prefix: str = "") -> Iterator[str]:
        for field in fields:
            yield (name := prefix + field.name.lower())
            if pa.types.is_struct(field.type):
                yield from iter_field_paths(field.type, f"{name}.")

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            resolved_paths = map(resolve, batch["path"].to_pylist())
            fields = [
                list(iter_field_paths(pq.read_schema(path, filesystem=fs)))
                for fs, path in resolved_paths
            ]
            yield pa.record_batch(
                {
                    "_file": batch["file_path"],
                    "_fields": pa.array(fields, pa.list_(pa.string())),
                }
            )

    files_df = (
        spark.read.format("binaryFile")
        .load(location)
        .select("path", "_metadata.file_path")
    )
    return files_df.mapInArrow(read_footers, "_file string, _fields array<string>")
