"""Collocations: phrases whose words occur together far more often than their individual counts predict.

The data layout follows external-memory language model estimation (Heafield et al., "Scalable Modified
Kneser-Ney Language Model Estimation", 2013). Phrase counts are stored as two sorted streams:

* in prefix order, a phrase comes after its prefixes and just before its right extensions;
* in suffix order (words reversed), it comes after its suffixes and before its left extensions.

Scanning a stream with one cursor per phrase length therefore joins every phrase with its prefixes or
suffixes and its extensions, without any lookups. A merge join then combines the two directions.
Streams are range-partitioned into evenly sized segments to avoid skew: a word that starts a third of
all phrases is spread over many segments.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymend.errors import InvalidArgument
from daymend.llm.arrays import lengths_to_offsets
from daymend.llm.blocks import TaskSizeConfig
from daymend.llm.phrase_counts import count_phrases
from daymend.session import get_shuffle_partitions
from daymend.sources.scratch import ScratchSpace, materialize

SCORE_SCALE = 1000

# Approximate memory footprint of one phrase in a stream, measured in shard keys.
_KEYS_PER_PHRASE = 3
_PREFIX_COUNTS_SCHEMA = (
    "lang string, phrase string, n_words int, parts array<long>, extension long"
)


def find_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    subsuming_share: float = 1.0,
    sizes: TaskSizeConfig = TaskSizeConfig(),
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Score, per ``lang``, every ``phrase`` of 2 to ``max_words`` words that occurs at least ``min_count`` times.

    ``a`` is the phrase count and ``n`` is the total word count of its language. For a split into two
    parts with counts ``l`` and ``r``, ``score`` is exactly ``floor(1000 a n / (l r))``. The lowest-scoring
    split is used (the first on ties), and ``cut`` is the number of words before it. A phrase is dropped
    if a longer phrase that meets ``min_count`` contains it and has at least ``subsuming_share`` of its count.

    Input is handled as in :func:`count_phrases`: a null language becomes ``und``, null and empty texts
    are ignored, long texts are not truncated and duplicate rows are each counted. Empty input gives an
    empty result, and other columns are never read.
    """
    if not 0 < subsuming_share <= 1:
        raise InvalidArgument("the subsuming share must be above 0 and at most 1")
    share = Fraction(subsuming_share).limit_denominator(10**6)
    counts = count_phrases(docs, max_words, min_count, sizes, lang_col, text_col)
    n_segments = _KEYS_PER_PHRASE * counts.count() // sizes.shard_keys + 1
    with ScratchSpace(docs.sparkSession, "count-streams") as scratch:
        prefix_counts = _compute_prefix_counts(
            counts, F.col("words"), n_segments, scratch
        ).toDF("lang", "phrase", "lefts", "to_the_right")
        suffix_counts = _compute_prefix_counts(
            counts, F.reverse("words"), n_segments, scratch
        ).toDF("lang", "phrase", "rights", "to_the_left")
        joined = prefix_counts.hint("merge").join(suffix_counts, ["lang", "phrase"])
        joined = joined.withColumns(
            {"n": F.col("lefts")[0], "a": F.element_at("lefts", -1)}
        )
        # Counts never increase as a phrase grows, so only one-word extensions need to be checked.
        max_extension_count = F.greatest("to_the_left", "to_the_right")
        not_subsumed = joined.filter(
            _to_wide_decimal(max_extension_count) * share.denominator
            < _to_wide_decimal(F.col("a")) * share.numerator
        )
        scored = not_subsumed.withColumn("weakest", _min_split_score()).select(
            "lang",
            "phrase",
            "a",
            "weakest.l",
            "weakest.r",
            "n",
            "weakest.score",
            "weakest.cut",
        )
        return materialize(scored, "collocations")


def get_top_collocations(
    collocations: DataFrame, per_language: int = 2000, fan_in: int = 256
) -> DataFrame:
    """Return the top-scoring rows of :func:`find_collocations` per language, with a 1-based ``rank``.

    Ties are broken by ``a`` descending, then by the phrase's UTF-8 bytes. Each language is first
    ranked within hash buckets. The top rows are then merged in a tree reduction, ``fan_in`` buckets
    at a time, so the size of a window partition does not grow with the cluster.
    """
    if fan_in < 2:
        raise InvalidArgument("at least two parts must meet in a group")

    def rank_within(*partition_cols: Column | str) -> Column:
        return F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(
                F.desc("score"), F.desc("a"), "phrase"
            )
        )

    n_buckets = get_shuffle_partitions(collocations.sparkSession)
    is_top_ranked = F.col("rank") <= per_language
    candidates = collocations
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
    buckets_per_group = 1
    while buckets_per_group < n_buckets:
        candidates = candidates.withColumn(
            "rank", rank_within("lang", F.floor(bucket / buckets_per_group))
        ).filter(is_top_ranked)
        buckets_per_group *= fan_in
    ranked = candidates.withColumn("rank", rank_within("lang").cast("long")).filter(
        is_top_ranked
    )
    return ranked.select("lang", "rank", *collocations.drop("lang", "rank").columns)


def _compute_prefix_counts(
    counts: DataFrame, words: Column, n_segments: int, scratch: ScratchSpace
) -> DataFrame:
    """Sort the counts by ``words`` and compute ``parts`` and ``extension`` for each multi-word phrase.

    ``parts[k]`` is the count of the phrase's first k words in that order, for k from 0 to its length.
    ``extension`` is the highest count of any phrase that extends it by one word, or 0 if there is none.
    """
    phrases = counts.select(
        "lang",
        F.array_join("words", " ").alias("phrase"),
        words.alias("words"),
        "count",
    )
    keyed = phrases.withColumn(
        "key", _phrase_sort_key(F.col("words"))
    ).repartitionByRange(n_segments, "key")
    stream = scratch.keep(
        keyed.sortWithinPartitions("key").withColumn("segment", F.spark_partition_id())
    )

    # The only rows a segment needs from earlier segments are the prefixes of its first phrase.
    first_phrases = stream.groupBy("segment").agg(
        F.min(F.struct("key", "lang", "words")).alias("first")
    )
    prefix_keys = first_phrases.select(
        "segment",
        "first.lang",
        "first.words",
        F.posexplode("first.words").alias("length", "word"),
    )
    prefix_keys = prefix_keys.select(
        "segment", _phrase_sort_key(F.slice("words", 1, F.col("length"))).alias("key")
    )
    boundary_prefixes = prefix_keys.hint("merge").join(stream.drop("segment"), "key")

    segment_rows = (
        stream.unionByName(boundary_prefixes)
        .withColumn("n_words", F.size("words"))
        .drop("words")
    )
    prefix_counts = segment_rows.groupBy("segment").applyInArrow(
        _merge_join_prefixes, _PREFIX_COUNTS_SCHEMA
    )
    return (
        prefix_counts.filter(F.col("n_words") > 1)
        .groupBy("lang", "phrase")
        .agg(F.first("parts"), F.max("extension"))
    )


def _merge_join_prefixes(segment: pa.Table) -> pa.Table:
    """Add each phrase's prefix counts and highest extension count within one segment.

    In sort order, a phrase's k-word prefix is the most recent row of length k, so one cursor per length suffices.
    """
    segment = segment.sort_by("key")
    lengths = segment["n_words"].to_numpy()
    counts = segment["count"].to_numpy()
    row_indices = np.arange(len(lengths))
    prefix_lengths = np.arange(lengths.max() + 1)
    cursors = np.maximum.accumulate(
        np.where(lengths[:, None] == prefix_lengths, row_indices[:, None], 0)
    )
    prefix_counts = counts[cursors[lengths[:, None] >= prefix_lengths]]
    max_extension_counts = np.zeros_like(counts)
    child_indices = row_indices[lengths > 0]
    np.maximum.at(
        max_extension_counts,
        cursors[child_indices, lengths[child_indices] - 1],
        counts[child_indices],
    )
    return (
        segment.select(["lang", "phrase", "n_words"])
        .append_column(
            "parts",
            pa.ListArray.from_arrays(
                lengths_to_offsets(lengths + 1).astype(np.int32), prefix_counts
            ),
        )
        .append_column("extension", pa.array(max_extension_counts))
    )


def _min_split_score() -> Column:
    n_words = F.size("lefts") - 1

    def score_split(left_length: Column) -> Column:
        left_count = F.get("lefts", left_length)
        right_count = F.get("rights", n_words - left_length)
        score = F.call_function(
            "div",
            _to_wide_decimal(F.col("a")) * F.col("n") * SCORE_SCALE,
            _to_wide_decimal(left_count) * right_count,
        )
        return F.struct(
            score.alias("score"),
            left_length.cast("long").alias("cut"),
            left_count.alias("l"),
            right_count.alias("r"),
        )

    return F.array_min(F.transform(F.sequence(F.lit(1), n_words - 1), score_split))


def _phrase_sort_key(words: Column) -> Column:
    return F.concat_ws(" ", F.url_encode("lang"), words, F.lit(""))


def _to_wide_decimal(count: Column) -> Column:
    """Cast a count to ``decimal(38,0)`` so that products stay exact well beyond 64 bits."""
    return count.cast("decimal(38,0)")
