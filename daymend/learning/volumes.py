"""Daily reading volume forecasts per device, for detecting anomalous days.

A device's mean volume is its baseline level times a weekday factor shared by all devices.
Volumes count distinct rows, so a day that was loaded twice does not bias the model. The model has no
hyperparameters.
"""

from collections.abc import Mapping
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.functions.days import parse_day
from daymend.operators.dedup import count_duplicates
from daymend.schemas import DAY
from daymend.sources.scratch import materialize


def forecast_daily_rows(readings_df: DataFrame, first_test_day: str) -> DataFrame:
    """Return actual and expected daily volumes from ``first_test_day`` on, for each device seen before it.

    Only earlier days are used for training. A device with no readings on a test day gets a row with
    zero counts for that day.
    """
    parse_day(first_test_day)
    volumes_df = materialize(
        count_duplicates(readings_df)
        .groupBy("device_id", DAY)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")),
        "volumes",
    )
    is_training = F.col(DAY) < first_test_day
    daily_totals = dict(volumes_df.groupBy(DAY).sum("distinct_rows").collect())
    training_totals = {
        day: daily_totals[day] for day in sorted(daily_totals) if day < first_test_day
    }
    weekday_factors = _compute_weekday_factors(training_totals)
    day_factors = {
        day: weekday_factors[parse_day(day).weekday()] for day in daily_totals
    }

    exposure = sum(day_factors[day] for day in training_totals) or 1.0
    device_levels_df = (
        volumes_df.filter(is_training & F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg((F.sum("distinct_rows") / exposure).alias("level"))
    )

    test_factors = {
        day: factor for day, factor in day_factors.items() if day not in training_totals
    }
    expected_df = device_levels_df.select(
        "*", F.explode(_build_day_map(test_factors)).alias(DAY, "factor")
    )
    return expected_df.join(
        volumes_df.filter(~is_training), ["device_id", DAY], "left"
    ).select(
        "device_id",
        DAY,
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
        (F.col("level") * F.col("factor")).alias("expected_rows"),
    )


def _compute_weekday_factors(daily_totals: Mapping[str, int]) -> list[float]:
    """Return each weekday's median total divided by the overall median. Medians are robust to outlier days."""
    totals_by_weekday = [
        [
            total
            for day, total in daily_totals.items()
            if parse_day(day).weekday() == weekday
        ]
        for weekday in range(7)
    ]
    return [
        median(totals) / median(daily_totals.values()) if totals else 1.0
        for totals in totals_by_weekday
    ]


def _build_day_map(values_by_day: Mapping[str, float]) -> Column:
    return F.map_from_arrays(
        F.lit(list(values_by_day)).cast("array<string>"),
        F.lit(list(values_by_day.values())).cast("array<double>"),
    )
