"""Read and write newline-delimited JSON files in the format of a search index's bulk API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymend.operators.actions import (
    DOCUMENT_JSON_OPTIONS,
    INDEX,
    UPDATE,
    VERSION,
    action_body,
    action_header,
)
from daymend.operators.id_groups import MAX_GROUP_BYTES, partition_by_id
from daymend.operators.ordered import BLOCK, with_row_number
from daymend.session import cached


def write_bulk_files(
    actions_df: DataFrame, location: str, max_bytes: int = MAX_GROUP_BYTES
) -> None:
    """Write actions to UTF-8 files, two lines per action. The output directory must not already exist.

    The files can be loaded in any order and in parallel, because all actions for an id are in
    one file, in ``seq`` order. No file exceeds ``max_bytes`` (64 MiB by default) unless it contains a
    single id: a hot id gets its own task and file.
    """
    header = action_header(VERSION in actions_df.columns)
    lines_df = actions_df.select(
        "id", "seq", F.concat_ws("\n", header, action_body()).alias("lines")
    )
    with cached(lines_df):
        partitioned_df = partition_by_id(
            lines_df, F.octet_length("lines") + 1, max_bytes
        )
        partitioned_df.select("lines").write.option("maxRecordsPerFile", 0).text(
            location
        )


def read_bulk_files(
    spark: SparkSession, location: str, document_schema: StructType, op: str = INDEX
) -> DataFrame:
    """Parse bulk files of a single action type into ``op``, ``index_name``, ``id`` and a typed ``document``.

    ``id_position`` is the action's row number within its file and id. Records are split at the
    start of each header, so an action stays intact when a large file is read by multiple tasks.
    """
    header_prefix = f'{{"{op}":{{"_index":'
    records_df = spark.read.text(location, lineSep="\n" + header_prefix).select(
        F.split("value", "\n", 3).alias("lines"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias(BLOCK),
        F.monotonically_increasing_id().alias("offset"),
    )
    # The line separator consumes the header prefix of every record except the first in each file.
    first_line = F.col("lines")[0]
    header = F.when(first_line.startswith(header_prefix), first_line).otherwise(
        F.concat(F.lit(header_prefix), first_line)
    )
    strict_options = {**DOCUMENT_JSON_OPTIONS, "mode": "FAILFAST"}
    parsed_df = records_df.withColumn(
        "target",
        F.from_json(
            header, "map<string,struct<_index:string,_id:string>>", strict_options
        )[op],
    ).select(
        "file",
        BLOCK,
        "offset",
        "target._index",
        "target._id",
        F.col("lines")[1].alias("body"),
    )
    if op == UPDATE:
        body = F.from_json(
            "body", StructType().add("doc", document_schema), strict_options
        )["doc"]
    else:
        body = F.from_json("body", document_schema, strict_options)
    return with_row_number(
        parsed_df, ["file", "_id"], ["offset"], "id_position"
    ).select(
        F.col("_id").alias("id"),
        "id_position",
        F.lit(op).alias("op"),
        F.col("_index").alias("index_name"),
        body.alias("document"),
    )
