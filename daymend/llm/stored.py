"""Identify rows by file path and row index, which works even when ids are null or duplicated."""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.llm.texts import make_temp_column_name
from daymend.operators.screening import exclude_matching_rows
from daymend.sources.scratch import materialize


def materialize_as_parquet(docs: DataFrame) -> DataFrame:
    """Return a plain Parquet scan of exactly these rows.

    A DataFrame that is already such a scan is returned unchanged and keeps its file listing. Any
    other DataFrame is written to a scratch folder.
    """
    reader = docs.sparkSession.read.schema(docs.schema)
    for file in map(unquote, docs.inputFiles()[:1]):
        # Two scans are semantically equal only if their path strings match, so try each URI form.
        path_variants = dict.fromkeys(
            file.replace("file:///", prefix) for prefix in ("/", "file:/", "file:///")
        )
        for location in (
            *path_variants,
            *(path.rpartition("/")[0] for path in path_variants),
        ):
            if docs.sameSemantics(reader.parquet(escape_glob(location))):
                return docs
    return materialize(docs, "documents")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def locator(parquet_df: DataFrame) -> Column:
    """Return a struct of the ``file`` path and ``row`` index of each row in a Parquet scan or stream."""
    metadata = parquet_df.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def exclude_rows(parquet_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop the rows of a Parquet scan whose ``locator`` appears in the materialized table ``excluded_df``."""
    temp_col = make_temp_column_name("locator")
    keyed_df = parquet_df.withColumn(temp_col, locator(parquet_df))
    return exclude_matching_rows(
        keyed_df, excluded_df.select(F.col("locator").alias(temp_col)), [temp_col]
    ).drop(temp_col)
