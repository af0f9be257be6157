"""A dead-letter folder for the rows that a load rejects, so that none is dropped silently."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_rejects(
    rejected_df: DataFrame, location: str, load_name: Column | str | None = None
) -> None:
    """Write rejected rows to the partition ``location/load=NAME``, alongside those of earlier loads.

    Pass ``load_name`` to make the write idempotent: a retried load then overwrites its own partition.
    """
    partition_value = f"run-{uuid.uuid4().hex}" if load_name is None else load_name
    (
        rejected_df.withColumn("load", F.lit(partition_value))
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(location, mode="overwrite", partitionBy="load")
    )
