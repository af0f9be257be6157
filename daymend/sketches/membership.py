"""A blocked Bloom filter of an index's ids, stored as a table so it can scale beyond one machine.

The filter is split into blocks of eight 64-bit words (Putze, Sanders and Singler, "Cache-, hash-
and space-efficient Bloom filters", 2007). An id sets one bit in each word of one block, so
building is an aggregation by block and probing is a join on block. With 32 ids per block, the
filter uses 2.25 bytes per id and has a false positive rate of about 0.1%.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymend.errors import TableNotFoundError
from daymend.functions.columns import all_of
from daymend.sources.journal import Journal

_IDS_PER_BLOCK = 32
_WORD_COLUMNS = [f"word_{word_index}" for word_index in range(8)]


class IdBloomFilter:
    """A persisted Bloom filter of ids. Lookups may return false positives but never false negatives."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def build(self, index_df: DataFrame) -> None:
        """Build the filter from the ``id`` column of ``index_df``. The output location must not exist yet."""
        num_blocks = index_df.count() // _IDS_PER_BLOCK + 1
        word_aggs = (
            F.bit_or(_bit_mask(word_index)).alias(word)
            for word_index, word in enumerate(_WORD_COLUMNS)
        )
        index_df.groupBy(_block(num_blocks)).agg(*word_aggs).write.parquet(
            self.location
        )
        self._journal().append({"blocks": num_blocks})

    def probe(self, ids_df: DataFrame) -> DataFrame:
        """Add a ``maybe_stored`` column to ``ids_df``, whose ``id`` values must be distinct and non-null."""
        metadata = self._journal().last()
        if metadata is None:
            raise TableNotFoundError(f"there is no id filter at {self.location}")
        schema = ", ".join(f"{name} long" for name in ["block", *_WORD_COLUMNS])
        blocks_df = self.spark.read.schema(schema).parquet(self.location)
        all_bits_set = all_of(
            F.col(word).bitwiseAND(_bit_mask(word_index)) != 0
            for word_index, word in enumerate(_WORD_COLUMNS)
        )
        return (
            ids_df.select("*", _block(metadata["blocks"]))
            .join(blocks_df, "block", "left")
            .select(
                *ids_df.columns,
                F.coalesce(all_bits_set, F.lit(False)).alias("maybe_stored"),
            )
        )

    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.location}/_journal")


def screen_batch(batch: DataFrame, bloom_filter: IdBloomFilter) -> DataFrame:
    """Return each batch id with its row count, first ``seq`` and whether it may exist in the index.

    An id that is definitely new can be inserted directly, without first attempting an update.
    """
    grouped_by_id = batch.filter(F.col("id").isNotNull()).groupBy("id")
    return bloom_filter.probe(
        grouped_by_id.agg(
            F.count("*").alias("batch_rows"), F.min("seq").alias("first_seq")
        )
    )


def _block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_blocks)).alias("block")


def _bit_mask(word_index: int) -> Column:
    """Return an id's single-bit mask for the given word, selected by six bits of a second hash."""
    bit_position = (
        F.shiftright(F.xxhash64(F.lit("bits"), "id"), 6 * word_index)
        .bitwiseAND(63)
        .cast("int")
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
