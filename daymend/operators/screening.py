"""Look up anywhere from a few keys to tens of millions in a table that is too large to shuffle.

Key sets within Spark's broadcast threshold are broadcast. Larger ones are loaded into a Bloom filter
applied during the table scan, so only candidate rows reach the join's shuffle. Spark has its own runtime
filters, but injects them only when one side has a selective predicate, which a batch does not.

The filter is register-blocked: each key sets five bits of one 64-bit word, so a probe is a single array
access. It uses two bytes per key, has a false positive rate of about 1 in 200, and is built and applied
entirely in Spark SQL.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.functions.columns import column
from daymend.operators.joins import null_safe_join

MAX_FILTER_BYTES = 64 * 2**20

_BITS_PER_KEY = 5
_KEYS_PER_WORD = 4
# A filter at its size limit accepts more keys until it would prune too few rows to be worth the cost.
_MAX_KEYS_PER_WORD = 20
_PAGE_WORDS = 1024
_ROW_OVERHEAD_BYTES = 32


def may_match(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    max_bytes: int = MAX_FILTER_BYTES,
    n_keys: int | None = None,
) -> Column:
    """Return a Bloom filter predicate that is true for every ``df`` row with a null-safe key match in ``lookup_df``.

    The predicate is never null and gives the same result for equal keys. The filter is shipped with
    the tasks and is capped at ``max_bytes``, by default enough for 33 million keys. With up to five
    times as many keys the false positive rate rises, and beyond that the predicate is always true.
    Pass ``n_keys``, an estimated distinct key count used only for sizing, to avoid a pass over ``lookup_df``.
    """
    return _bloom_filter_condition(
        df,
        lookup_df,
        keys,
        _estimate_key_stats(lookup_df, keys)[0] if n_keys is None else n_keys,
        max_bytes,
    )


def matching_rows(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys occur in ``lookup_df`` (null-safe semi join), shuffling very few unmatched rows."""
    keys_df, n_keys, is_broadcast = _get_distinct_keys(lookup_df, keys)
    candidates_df = (
        df
        if is_broadcast
        else df.filter(_bloom_filter_condition(df, lookup_df, keys, n_keys))
    )
    return null_safe_join(candidates_df, keys_df, keys, "left_semi")


def exclude_matching_rows(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys do not occur in ``lookup_df`` (null-safe anti join).

    If the keys are too large to broadcast, a second scan avoids shuffling the rows that cannot match.
    """
    keys_df, n_keys, is_broadcast = _get_distinct_keys(lookup_df, keys)
    if is_broadcast:
        return null_safe_join(df, keys_df, keys, "left_anti")
    is_candidate = _bloom_filter_condition(df, lookup_df, keys, n_keys)
    return df.filter(~is_candidate).union(
        null_safe_join(df.filter(is_candidate), keys_df, keys, "left_anti")
    )


def _get_distinct_keys(
    lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int, bool]:
    """Return the distinct keys, their approximate count, and whether they were small enough for a broadcast hint."""
    keys_df, (n_keys, n_bytes) = lookup_df.select(
        *map(column, keys)
    ).distinct(), _estimate_key_stats(lookup_df, keys)
    is_broadcast = (
        n_bytes
        <= lookup_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return F.broadcast(keys_df) if is_broadcast else keys_df, n_keys, is_broadcast


def _estimate_key_stats(lookup_df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the approximate distinct key count and an upper bound on their bytes, in one pass without a shuffle."""
    key_string = F.concat_ws("", *(column(key).cast("string") for key in keys))
    n_keys, n_bytes = lookup_df.agg(
        F.approx_count_distinct(F.xxhash64(*map(column, keys))),
        F.sum(F.octet_length(key_string) + _ROW_OVERHEAD_BYTES),
    ).first()
    return n_keys, n_bytes or 0


def _bloom_filter_condition(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    n_keys: int,
    max_bytes: int = MAX_FILTER_BYTES,
) -> Column:
    n_words = min(max(n_keys // _KEYS_PER_WORD, _PAGE_WORDS), max_bytes // 8)
    if n_keys >= n_words * _MAX_KEYS_PER_WORD:
        return F.lit(True)
    # Cast both sides to a common schema, since equal values hash equally only if their types match.
    common_schema = (
        df.select(*map(column, keys)).union(lookup_df.select(*map(column, keys))).schema
    )
    key_hash = F.xxhash64(
        *(column(field.name).cast(field.dataType) for field in common_schema)
    )
    slot = (F.shiftrightunsigned(key_hash, 32) % n_words).cast("int")
    bit_positions = (
        F.shiftright(key_hash, 6 * bit).bitwiseAND(63).cast("int")
        for bit in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ),
    )

    def get_page_index(word_index: Column) -> Column:
        return F.call_function("div", word_index, F.lit(_PAGE_WORDS)).cast("int")

    def collect_sorted(sort_col: str, value_col: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(sort_col, value_col)))[value_col]

    zero_words_df = lookup_df.sparkSession.range(
        n_words, numPartitions=n_words // 2**20 + 1
    ).select("id", F.lit(0))
    pages_df = (
        lookup_df.select(slot.alias("slot"), mask.alias("word"))
        .union(zero_words_df)
        .groupBy("slot")
        .agg(F.bit_or("word").alias("word"))
        .groupBy(get_page_index(F.col("slot")).alias("page"))
        .agg(collect_sorted("slot", "word").alias("words"))
    )
    word = pages_df.agg(collect_sorted("page", "words")).scalar()[get_page_index(slot)][
        slot % _PAGE_WORDS
    ]
    return F.bitwise_not(word).bitwiseAND(mask) == 0
