"""Find the few rows that differ between two large datasets without shuffling the rest.

A day's rows are the leaves of a hash tree whose nodes are increasingly long prefixes of the row hash.
Each node holds the source's hash sums minus the copy's for the rows below it, so it is zero wherever
the two match. The tree is never stored: each level is one scan that aggregates only the children of
the differing nodes, selected with a Bloom filter. With a fan-out of 4,096, two levels narrow
a billion rows down to about sixty per difference.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.errors import InvalidArgument
from daymend.functions.columns import any_of, column, to_comparable, is_comparable
from daymend.operators.fingerprints import row_hashes
from daymend.operators.screening import may_match
from daymend.schemas import DAY
from daymend.sources.partitioned import require_matching_columns
from daymend.sources.scratch import materialize

_NODE_KEY = ["day", "prefix"]


def locate_differences(
    source: DataFrame,
    copy: DataFrame,
    day_column: str = DAY,
    level_bits: int = 12,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return each distinct row whose counts differ, with those counts as ``source_copies`` and ``copy_copies``.

    The comparison is null-safe and covers all columns. The search descends ``level_bits`` at a time until
    the differing nodes average at most ``leaf_rows`` rows, and only those rows are shuffled for
    comparison. Identical inputs cost one scan. Both size parameters affect performance only.
    """
    if not 1 <= level_bits < 64:
        raise InvalidArgument("a level takes from 1 to 63 bits of the hash")
    require_matching_columns(source.schema, copy.schema, "the source")

    def to_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        row_struct = F.struct(*(column(name).alias(name) for name in source.columns))
        return df.select(
            column(day_column), row_struct, F.lit(sign), *row_hashes(df)
        ).toDF("day", "row", "sign", "a", "b")

    candidates_df = combined_df = to_signed_hashes(source, 1).union(
        to_signed_hashes(copy, -1)
    )
    for prefix_bits in range(level_bits, 64, level_bits):
        prefix = F.shiftrightunsigned(F.col("a").cast("long"), 64 - prefix_bits)
        differing_nodes_df = materialize(
            _find_differing_nodes(candidates_df.withColumn("prefix", prefix)),
            "hash-tree",
        )
        n_nodes, n_rows = differing_nodes_df.agg(F.count("*"), F.sum("rows")).first()
        if not n_nodes:
            candidates_df = combined_df.limit(0)
            break
        leaves_df = combined_df.withColumn("prefix", prefix)
        candidates_df = leaves_df.filter(
            may_match(leaves_df, differing_nodes_df, _NODE_KEY)
        )
        if n_rows <= n_nodes * leaf_rows:
            break
    return _diff_candidate_rows(candidates_df)


def _find_differing_nodes(leaves_df: DataFrame) -> DataFrame:
    """Return the nodes with non-zero sums and their ``rows`` count.

    A node holding only duplicates of one row counts as a single row, since aggregation collapses them.
    """
    signed_sums = [
        F.sum(F.col("sign") * term) for term in (F.lit(1), F.col("a"), F.col("b"))
    ]
    row_count = F.when(F.min("a") == F.max("a"), 1).otherwise(F.count("*"))
    nodes_df = leaves_df.groupBy(*_NODE_KEY).agg(
        any_of(total != 0 for total in signed_sums).alias("differs"),
        row_count.alias("rows"),
    )
    return nodes_df.filter("differs").drop("differs")


def _diff_candidate_rows(candidates_df: DataFrame) -> DataFrame:
    def count_occurrences(sign: int) -> Column:
        return F.count_if(F.col("sign") == sign)

    row_type = candidates_df.schema["row"].dataType
    original_row_aggs = (
        [] if is_comparable(row_type) else [F.any_value("row").alias("row")]
    )
    counts_df = candidates_df.groupBy(to_comparable(F.col("row"), row_type)).agg(
        count_occurrences(1).alias("source_copies"),
        count_occurrences(-1).alias("copy_copies"),
        *original_row_aggs
    )
    return counts_df.filter(F.col("source_copies") != F.col("copy_copies")).select(
        "row.*", "source_copies", "copy_copies"
    )
