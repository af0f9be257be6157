"""Read and write Parquet directories using Spark's native bucketing.

Spark only supports bucketing for catalog tables, so each call registers a temporary external table
over the directory and then drops it. Dropping it affects neither the files nor DataFrames created from it.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymend.functions.columns import column, quoted


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets hashed on ``keys``, with one sorted file per bucket."""

    keys: Sequence[str]
    count: int

    def write(self, df: DataFrame, location: str) -> None:
        """Write bucketed rows to a new directory."""
        repartitioned_df = df.repartition(self.count, *map(column, self.keys))
        with _temp_table_name(df.sparkSession) as table_name:
            writer = repartitioned_df.write.bucketBy(self.count, *self.keys).sortBy(
                *self.keys
            )
            writer.saveAsTable(table_name, format="parquet", path=location)

    def read(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read rows that can be joined on the keys without a shuffle. If given, ``keys_df`` prunes the buckets read."""
        key_columns = ", ".join(map(quoted, self.keys))
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {self.count} BUCKETS LOCATION :location",
                args={"location": location},
            )
            df = spark.table(table_name)
        if keys_df is None:
            return df
        key_hash = F.hash(
            *(column(key).cast(schema[key].dataType) for key in self.keys)
        )
        bucket_ids = [
            bucket_id
            for (bucket_id,) in keys_df.select(F.pmod(key_hash, F.lit(self.count)))
            .distinct()
            .collect()
        ]
        file_bucket_id = F.regexp_extract(
            df.metadataColumn("_metadata")["file_name"], r"_(\d+)\.", 1
        ).cast("int")
        return df.filter(file_bucket_id.isin(bucket_ids))


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"daymend_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
