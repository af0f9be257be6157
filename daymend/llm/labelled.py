"""Shared classifier helpers: cross-validation folds, bounded training samples and prediction columns."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.functions.columns import column
from daymend.llm.texts import text_or_empty


def in_fold(fold: int, n_folds: int, id_col: str = "doc_id") -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``. Null ids are in no fold."""
    return F.coalesce(
        F.crc32(column(id_col).cast("string").cast("binary")) % n_folds == fold,
        F.lit(False),
    )


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_ids: int,
    id_col: str,
    text_col: str,
    per_class: bool = False,
) -> DataFrame:
    """Return ``id``, ``label`` and ``text`` for at most ``max_ids`` labelled ids, in total or per class.

    The ids with the smallest hashes are selected, so the sample is deterministic. Null ids and
    labels other than 0 and 1 are ignored, and an id with both labels counts as 1. Duplicate ids
    are reduced to the row with the smallest text hash, so ``max_ids`` also bounds the row count.
    """
    valid_labels = get_valid_labels(labels, label_col, id_col)
    strata = (
        [valid_labels.filter(F.col("label") == label) for label in (0, 1)]
        if per_class
        else [valid_labels]
    )
    sampled = reduce(
        DataFrame.union,
        (stratum.orderBy(F.xxhash64("id"), "id").limit(max_ids) for stratum in strata),
    )
    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    ).join(F.broadcast(sampled), "id")
    return texts.groupBy("id", "label").agg(
        F.min(F.struct(F.xxhash64("text"), "text"))["text"].alias("text")
    )


def get_valid_labels(labels: DataFrame, label_col: str, id_col: str) -> DataFrame:
    """Return one ``label`` (0 or 1) for each non-null ``id`` with a valid label, preferring 1 on conflict."""
    parsed_df = labels.select(
        column(id_col).alias("id"), column(label_col).try_cast("int").alias("label")
    )
    valid_df = parsed_df.filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
    return valid_df.groupBy("id").agg(F.max("label").alias("label"))


def with_prediction(df: DataFrame, probability: Column) -> DataFrame:
    """Add the probability as ``score``, and ``predicted``, which is 1 when the score is at least 0.5."""
    return df.withColumn("score", probability).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
