"""Bounded-memory estimates of counter quantiles and the devices with the most over-limit readings."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymend.functions.counters import DEFAULT_LIMIT, counter_label, fails_limit
from daymend.schemas import COUNTERS, DAY

UPPER_QUANTILES = (500, 900, 950, 990, 999)

# A KLL sketch of this size has a rank error of about 0.02% and stores 64-bit values exactly.
_QUANTILE_SKETCH_SIZE = 16_384

# Number of intermediate groups into which per-task frequent-item sketches are merged before the final merge.
_MERGE_GROUPS = 64


def counter_quantiles(
    readings: DataFrame,
    per_mille: Sequence[int] = UPPER_QUANTILES,
    counters: Sequence[str] = COUNTERS,
) -> DataFrame:
    """Estimate quantiles per day and counter. Each result is an observed value, never an interpolated one."""
    sketch_structs = (
        F.struct(
            F.lit(counter_label(counter)).alias("counter_name"),
            F.kll_sketch_agg_bigint(counter, _QUANTILE_SKETCH_SIZE).alias("sketch"),
            F.count(counter).alias("value_count"),
        )
        for counter in counters
    )
    quantile_values = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([rank / 1000 for rank in per_mille])
    )
    return (
        readings.groupBy(DAY)
        .agg(F.array(*sketch_structs).alias("summaries"))
        .select(DAY, F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .select(
            DAY,
            "counter_name",
            F.posexplode(quantile_values).alias("position", "counter_value"),
            "value_count",
        )
        .select(
            DAY,
            "counter_name",
            F.lit(list(per_mille))[F.col("position")].alias("per_mille"),
            "counter_value",
            "value_count",
        )
    )


def top_fault_devices(
    readings: DataFrame, min_share: float = 0.002, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return every device with at least ``min_share`` of all over-limit readings, and none below half that share.

    A Misra-Gries sketch with m counters never undercounts and overcounts by at most 3.5/m of the
    total. The sketch is sized to keep that error within ``min_share / 8``, and the reporting
    threshold is ``0.75 * min_share``.
    """
    max_items_tracked = math.ceil(28 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        readings.filter(fails_limit(limit) & F.col("device_id").isNotNull())
        .withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("device_id"), F.lit(max_items_tracked)
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged_sketch = (
        # Group by a constant so that empty input yields no rows instead of an empty sketch.
        partial_sketches.groupBy(F.lit(True)).agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
            ).alias("sketch"),
            F.sum("rows").alias("total_failing"),
        )
    )
    heavy_hitters = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(top_k)
    )
    return merged_sketch.select(
        F.inline(heavy_hitters).alias("device_id", "failing_rows"), "total_failing"
    ).filter(F.col("failing_rows") >= 0.75 * min_share * F.col("total_failing"))
