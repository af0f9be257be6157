"""Read exported tables, each stored as ``NAME.parquet`` in one directory, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from daymend import schemas

EXPORTED_TABLES = {
    "readings": schemas.READINGS_SCHEMA,
    "staged_readings": schemas.READINGS_SCHEMA,
    "reviewed_readings": schemas.REVIEWED_READINGS_SCHEMA,
    "repair_requests": schemas.REPAIR_REQUESTS_SCHEMA,
    "invoice_index": schemas.INVOICE_INDEX_SCHEMA,
    "invoice_batch": schemas.INVOICE_BATCH_SCHEMA,
    "invoice_patches": schemas.INVOICE_PATCHES_SCHEMA,
    "bulk_results": schemas.BULK_RESULTS_SCHEMA,
    "bulk_responses": schemas.BULK_RESPONSES_SCHEMA,
}


def read_export(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of :data:`EXPORTED_TABLES` from a single file or a directory of files."""
    return spark.read.schema(EXPORTED_TABLES[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_json_export(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an exported table of JSON strings, repartitioning it if it has fewer partitions than cores.

    JSON compresses into a few small files, and parsing it costs far more than shuffling it.
    """
    df = read_export(spark, data_dir, table)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def read_invoice_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entire invoice batch as a single load, ignoring ``batch_no``."""
    return read_export(spark, data_dir, "invoice_batch").drop("batch_no")
