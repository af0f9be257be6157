"""Corrupt counter detection, trained on operator-labelled reviews.

The fixed limit misses small corrupt counters and flags valid ones in long sessions. A better
signal is the traffic rate that a counter implies over the session's duration.
"""

import logging

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.functions.counters import (
    DEFAULT_LIMIT,
    OCTETS_PER_WRAP,
    fails_limit,
    max_counter,
)
from daymend.session import create_report_df
from daymend.sources.scratch import materialize

log = logging.getLogger(__name__)

_FEATURE_NAMES = ["rate_bin", "counter_bin", "negative", "copied", "untimed"]

# A prior of one clearly valid and one clearly corrupt reading (features, label, weight),
# so that a model can be trained before any reviews are labelled.
_PRIOR_ROWS = [(0, 0, 0, 0, 0, 0, 1), (60, 20, 0, 0, 0, 1, 1)]


def train_corruption_model(reviews_df: DataFrame, model_path: str) -> None:
    """Fit a decision tree to the labelled reviews and save it to a new directory.

    Features are coarsely binned, so the reviews aggregate into a few weighted rows before training.
    This makes the tree independent of row order and cheap to fit for any number of reviews.
    """
    weighted_df = (
        reviews_df.filter(F.col("is_corrupt").isNotNull())
        .groupBy(
            *_build_feature_columns(), F.col("is_corrupt").cast("int").alias("label")
        )
        .count()
    )
    prior_df = create_report_df(
        reviews_df.sparkSession,
        _PRIOR_ROWS,
        ", ".join(f"{name} int" for name in weighted_df.columns),
    )
    # The mean of the 0/1 label in a leaf is the probability of corruption.
    regressor = DecisionTreeRegressor(
        weightCol="count",
        maxDepth=6,
        maxBins=256,
        minWeightFractionPerNode=0.002,
        seed=0,
    )
    regressor.fit(
        _assemble_features(materialize(weighted_df.union(prior_df), "cells"))
    ).save(model_path)


def score_readings(readings_df: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's corruption probability as ``score`` and its predicted label as ``predicted``."""
    model = DecisionTreeRegressionModel.load(model_path)
    scored_df = model.transform(
        _assemble_features(readings_df.select("*", *_build_feature_columns()))
    )
    score = F.col("prediction")
    return scored_df.select(
        *readings_df.columns, score.alias("score"), (score >= 0.5).alias("predicted")
    )


def evaluate_corruption_model(
    reviews_df: DataFrame,
    is_holdout: Column,
    model_path: str,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Train on the reviews outside the holdout set, then score the holdout set with the saved model.

    Logs the holdout error counts of the model and of the fixed limit.
    """
    train_corruption_model(reviews_df.filter(~is_holdout), model_path)
    scored_df = score_readings(reviews_df.filter(is_holdout), model_path).select(
        "review_id",
        "is_corrupt",
        fails_limit(limit).alias("limit_rule"),
        "score",
        "predicted",
    )
    error_counts = (
        F.count_if(F.col(prediction_col) != F.col("is_corrupt"))
        for prediction_col in ("predicted", "limit_rule")
    )
    totals = scored_df.agg(F.count("is_corrupt"), *error_counts).first()
    log.info("of %d held-out verdicts the model misses %d and the limit %d", *totals)
    return scored_df


def _build_feature_columns() -> list[Column]:
    def to_log_bin(value: Column) -> Column:
        return F.floor(2 * F.log2(1 + value))

    peak_counter = F.greatest(max_counter(), F.lit(0)).cast("double")
    session_seconds = F.greatest(F.col("session_time_s"), F.lit(0)).cast("double")
    megabytes_per_second = peak_counter * OCTETS_PER_WRAP / 1e6 / (1 + session_seconds)
    counter_octet_pairs = [
        (F.col(f"{direction}_counter"), F.col(f"{direction}_octets"))
        for direction in ("input", "output")
    ]
    features = [
        to_log_bin(megabytes_per_second),
        to_log_bin(peak_counter),
        F.least(*(counter for counter, _ in counter_octet_pairs)) < 0,
        F.greatest(
            *(
                (counter == octets) & (counter > 0)
                for counter, octets in counter_octet_pairs
            )
        ),
        F.col("session_time_s").isNull(),
    ]
    return [
        F.coalesce(feature.cast("int"), F.lit(0)).alias(name)
        for name, feature in zip(_FEATURE_NAMES, features)
    ]


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_FEATURE_NAMES, outputCol="features").transform(df)
