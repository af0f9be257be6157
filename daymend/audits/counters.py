"""Audits of over-limit counters: their sources, the impact of removing them, and limit tuning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymend.functions.columns import all_not_null, sum_if
from daymend.functions.counters import (
    DEFAULT_LIMIT,
    below_limit,
    counter_label,
    fails_limit,
    explode_counters,
    passes,
    max_counter,
    volume_bytes,
)
from daymend.functions.hashing import row_hash
from daymend.operators.dedup import dedup_rows
from daymend.operators.joins import null_safe_join
from daymend.schemas import COUNTERS, DAY, SESSION_KEY

CANDIDATE_LIMITS = (0, 100, 300, 500, 899, 900, 901, 2**16, 2**32)


def limit_sweep(
    readings: DataFrame, limits: Sequence[int] = CANDIDATE_LIMITS
) -> DataFrame:
    """Count the rows removed, rows kept and devices affected per day and candidate limit.

    All limits are evaluated as columns in a single scan and unpivoted only after the daily aggregation.
    """
    column_by_limit = {
        limit: f"over_{position}" for position, limit in enumerate(limits)
    }
    device_counts = readings.groupBy(DAY, "device_id").agg(
        F.count("*").alias("rows"),
        *(
            F.count_if(fails_limit(limit)).alias(name)
            for limit, name in column_by_limit.items()
        ),
    )
    limit_stats = (
        F.struct(
            F.lit(limit).cast("long").alias("counter_limit"),
            F.sum(name).alias("rows_removed"),
            (F.sum("rows") - F.sum(name)).alias("rows_kept"),
            F.count_if((F.col(name) > 0) & F.col("device_id").isNotNull()).alias(
                "devices_hit"
            ),
        )
        for limit, name in column_by_limit.items()
    )
    return (
        device_counts.groupBy(DAY)
        .agg(F.array(*limit_stats).alias("trials"))
        .select(DAY, F.inline("trials"))
    )


def faults_by_device(readings: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Summarize fault counts and days for each device with a failing reading. Duplicate rows count once."""
    fault_columns = [f"{counter_label(counter)}_faults" for counter in COUNTERS]
    daily_counts = (
        dedup_rows(readings)
        .groupBy("device_id", DAY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(fails_limit(limit)).alias("failing_rows"),
            *(
                F.count_if(~below_limit(counter, limit)).alias(name)
                for counter, name in zip(COUNTERS, fault_columns)
            ),
        )
    )
    fault_day = F.when(F.col("failing_rows") > 0, F.col(DAY))
    return (
        daily_counts.groupBy("device_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "failing_rows", *fault_columns)
            ),
            (F.sum("failing_rows") / F.sum("row_count")).alias("failing_share"),
            F.min(fault_day).alias("first_fault_day"),
            F.max(fault_day).alias("last_fault_day"),
            F.count(fault_day).alias("fault_days"),
        )
        .filter(F.col("failing_rows") > 0)
    )


def session_impact(readings: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the sessions that would lose rows, classified as ``wiped``, ``tail_lost`` or ``gap``."""
    sessions = (
        readings.filter(all_not_null(SESSION_KEY))
        .groupBy(*SESSION_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(fails_limit(limit)).alias("removed_rows"),
            F.max("timestamp_s").alias("last_timestamp_s"),
            F.max(F.when(passes(limit), F.col("timestamp_s"))).alias(
                "last_kept_timestamp_s"
            ),
        )
    )
    impact = (
        F.when(F.col("removed_rows") == F.col("row_count"), "wiped")
        .when(
            F.col("last_timestamp_s").eqNullSafe(F.col("last_kept_timestamp_s")), "gap"
        )
        .otherwise("tail_lost")
    )
    return sessions.filter(F.col("removed_rows") > 0).withColumn("impact", impact)


def usage_impact(readings: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Compute each subscriber's usage in bytes before and after the repair.

    Counters are cumulative, so a session's usage is its maximum volume.
    """
    group_keys = ("subscriber_id", *SESSION_KEY)
    session_usage = (
        readings.filter(all_not_null(group_keys))
        .withColumn("volume", volume_bytes())
        .groupBy(*group_keys)
        .agg(
            F.max("volume").alias("before"),
            F.max(F.when(passes(limit), F.col("volume"))).alias("after"),
        )
    )
    return session_usage.groupBy("subscriber_id").agg(
        F.count("*").alias("sessions"),
        F.sum("before").cast("decimal(38,0)").alias("bytes_before"),
        F.coalesce(F.sum("after"), F.lit(0)).cast("decimal(38,0)").alias("bytes_after"),
    )


def spikes_below_limit(readings: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Find counter values that pass the limit but are invalid because the session later reports a lower value.

    Each session counter is first aggregated to the first and last timestamp of each distinct value,
    which yields at most ``limit`` rows regardless of session length. Only the values followed by
    a smaller one are then joined back to the readings.
    """
    series_keys = [*SESSION_KEY, "counter_name"]
    value = F.col("counter_value")
    counter_values = (
        readings.filter(passes(limit) & all_not_null([*SESSION_KEY, "timestamp_s"]))
        .select(*SESSION_KEY, "timestamp_s", explode_counters())
        .filter(value >= 0)
    )
    smaller_values_window = (
        Window.partitionBy(*series_keys)
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A value can only be a suffix minimum if it is last seen after all smaller values.
    is_suffix_minimum = F.col("smaller_until_s").isNull() | (
        F.col("last_s") > F.col("smaller_until_s")
    )
    spike_candidates = (
        counter_values.groupBy(*series_keys, value)
        .agg(
            F.min("timestamp_s").alias("first_s"), F.max("timestamp_s").alias("last_s")
        )
        .withColumn("smaller_until_s", F.max("last_s").over(smaller_values_window))
        .withColumn(
            "minima",
            F.collect_list(F.when(is_suffix_minimum, F.struct(value, "last_s"))).over(
                smaller_values_window
            ),
        )
        .filter(F.col("first_s") < F.col("smaller_until_s"))
        .select(*series_keys, value, "smaller_until_s", "minima")
    )
    later_minima = F.filter(
        "minima", lambda minimum: minimum["last_s"] > F.col("timestamp_s")
    )
    return (
        null_safe_join(
            counter_values.filter(value > 0),
            spike_candidates,
            [*series_keys, "counter_value"],
        )
        .filter(F.col("timestamp_s") < F.col("smaller_until_s"))
        .select(
            *counter_values.columns,
            F.array_min(later_minima)["counter_value"].alias("later_minimum"),
        )
        .distinct()
    )


def sample_failing_rows(
    readings: DataFrame, per_day: int = 50, seed: int = 0, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Sample each day's distinct failing rows uniformly, reporting their total as ``day_population``.

    The rows with the lowest seeded hash are selected, so the sample is independent of row order.
    Spark applies the per-day limit in each task before the shuffle, for sample sizes
    up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    failing_rows = dedup_rows(readings.filter(fails_limit(limit)))
    sample_window = Window.partitionBy(DAY).orderBy(
        row_hash(readings.schema, seed), *readings.columns
    )
    sampled_rows = failing_rows.withColumn(
        "sample_no", F.row_number().over(sample_window)
    ).filter(F.col("sample_no") <= per_day)
    daily_counts = failing_rows.groupBy(DAY).agg(F.count("*").alias("day_population"))
    return sampled_rows.join(daily_counts, DAY).select(
        "sample_no", *readings.columns, "day_population"
    )


def tightened_limits(
    readings: DataFrame, start: int = DEFAULT_LIMIT, factor: int = 10
) -> DataFrame:
    """Lower each device's limit to ``factor`` times the mean of the values below it, until convergence.

    Each distinct reading contributes its larger counter, if positive. The iteration runs per device
    on a histogram of at most ``start`` bins, so it needs no further pass over the readings.
    """
    histograms = (
        dedup_rows(readings.filter(F.col("device_id").isNotNull()))
        .groupBy(
            "device_id",
            F.least(F.greatest(max_counter(), F.lit(0)), F.lit(start)).alias("value"),
        )
        .count()
        .groupBy("device_id")
        .agg(
            F.collect_list(
                F.when(F.col("value") > 0, F.struct("value", "count"))
            ).alias("bins"),
            sum_if(F.col("value") > 0, "count").alias("values"),
        )
    )

    def sum_bins_below(limit: Column, weighted: bool) -> Column:
        def add_bin(acc: Column, bucket: Column) -> Column:
            amount = bucket["count"] * bucket["value"] if weighted else bucket["count"]
            return acc + F.when(bucket["value"] < limit, amount).otherwise(0)

        return F.aggregate("bins", F.lit(0).cast("long"), add_bin)

    def make_state(limit: Column, rounds: Column, done: bool) -> Column:
        return F.struct(
            limit.cast("long").alias("limit"),
            rounds.alias("lowered"),
            F.lit(done).alias("done"),
        )

    def lower_limit(state: Column, _: Column) -> Column:
        count = F.nullif(sum_bins_below(state["limit"], False), F.lit(0))
        candidate_limit = F.call_function(
            "div", sum_bins_below(state["limit"], True) * factor, count
        )
        return (
            F.when(state["done"], state)
            .when(
                candidate_limit < state["limit"],
                make_state(candidate_limit, state["lowered"] + 1, False),
            )
            .otherwise(make_state(state["limit"], state["lowered"], True))
        )

    # After the first round, the limit only drops if another bin was excluded, so bins + 1 steps always suffice.
    steps = F.sequence(F.lit(0), F.size("bins"))
    converged = histograms.withColumn(
        "end",
        F.aggregate(steps, make_state(F.lit(start), F.lit(0), False), lower_limit),
    )
    count_below = sum_bins_below(F.col("end.limit"), False)
    return converged.select(
        "device_id",
        F.col("end.limit").alias("counter_limit"),
        F.col("end.lowered").alias("rounds"),
        count_below.alias("values_below"),
        (F.col("values") - count_below).alias("values_cut"),
    )
