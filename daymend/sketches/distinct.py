"""Approximate distinct counts using HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from daymend.functions.columns import all_not_null
from daymend.functions.counters import DEFAULT_LIMIT, passes
from daymend.functions.days import to_epoch_day, from_epoch_day
from daymend.functions.hashing import row_hash
from daymend.operators.partitions import Days, overwrite_partitions
from daymend.schemas import DAY, READING_KEY, SESSION_KEY
from daymend.sources.partitioned import ParquetFolder

# 2^16 registers give a standard error of 0.4% in at most 64 KB, regardless of row count.
_HLL_LG_CONFIG_K = 16

_SESSION_SKETCH_SCHEMA = (
    StructType()
    .add("before", BinaryType())
    .add("after", BinaryType())
    .add(DAY, StringType())
)


def duplicate_rates(
    readings: DataFrame, keys: Sequence[str] = READING_KEY
) -> DataFrame:
    """Return each day's exact ``row_count`` and its estimated distinct rows, distinct keys and duplicate rate."""
    daily_sketches = readings.groupBy(DAY).agg(
        F.count("*").alias("row_count"),
        _hll_sketch(row_hash(readings.schema)).alias("rows"),
        _hll_sketch(row_hash(readings.schema[key] for key in keys)).alias("keys"),
    )
    distinct_rows = F.col("distinct_rows")
    row_count = F.col("row_count")
    return daily_sketches.select(
        DAY,
        "row_count",
        F.least(F.hll_sketch_estimate("rows"), row_count).alias("distinct_rows"),
        F.least(F.hll_sketch_estimate("keys"), row_count).alias("distinct_keys"),
    ).withColumn("duplicate_share", 1 - distinct_rows / row_count)


class SessionSketchStore:
    """Persisted HyperLogLog sketches of each day's sessions, before and after the repair.

    When a day partition is swapped, only that day's sketches need to be recomputed.
    """

    def __init__(self, spark: SparkSession, location: str, limit: int = DEFAULT_LIMIT):
        self.table = ParquetFolder(spark, location, _SESSION_SKETCH_SCHEMA)
        self.limit = limit

    def update(self, readings: DataFrame, days: Days) -> None:
        """Overwrite the sketches for ``days`` with sketches computed from ``readings``."""
        session_hash = F.when(all_not_null(SESSION_KEY), F.xxhash64(*SESSION_KEY))
        daily_sketches = readings.groupBy(DAY).agg(
            _hll_sketch(session_hash).alias("before"),
            _hll_sketch(F.when(passes(self.limit), session_hash)).alias("after"),
        )
        overwrite_partitions(daily_sketches, self.table, days)

    def rolling(self, window_days: int = 7) -> DataFrame:
        """Estimate the distinct sessions in the trailing window that ends on each stored day."""
        exploded_df = self.table.read().withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        return (
            exploded_df.groupBy(
                from_epoch_day(to_epoch_day(F.col(DAY)) + F.col("ahead")).alias(DAY)
            )
            .agg(
                F.min("ahead").alias("ahead"),
                F.count("*").cast("int").alias("days_present"),
                F.hll_sketch_estimate(F.hll_union_agg("before")).alias(
                    "sessions_before"
                ),
                F.hll_sketch_estimate(F.hll_union_agg("after")).alias("sessions_after"),
            )
            .filter(F.col("ahead") == 0)
            .drop("ahead")
        )


def _hll_sketch(hash_col: Column) -> Column:
    return F.hll_sketch_agg(hash_col, _HLL_LG_CONFIG_K)
