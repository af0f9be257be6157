"""Blocks of dictionary-encoded words, and exact corpus-wide counts of the keys in those blocks.

Shuffling one row per word or n-gram would move many times the size of the text. Instead, each block pre-aggregates
and sorts its keys, then sends them as packed requests, via a :class:`Route`, to range-partitioned shards. A shard
aggregates its requests and responds to each in that request's key order. A block sends each key once, however frequent.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from daymend.llm.arrays import (
    distinct_rows,
    lengths_to_offsets,
    pack_arrays,
    stable_argsort,
    sum_by_index,
    unpack_arrays,
    unpack_sorted,
)
from daymend.llm.memory import release_memory
from daymend.llm.texts import to_bytes_array, iter_slices, split_words

HASH_BITS = 62
REQUEST_SCHEMA = "block long, shard long, request binary"
RESPONSE_SCHEMA = "block long, shard long, answer binary"

Lookup = Callable[[list[np.ndarray]], list[np.ndarray]]


@dataclass(frozen=True)
class TaskSizeConfig:
    """Limits on how much data a task holds in memory and how many messages it sends. These never affect results."""

    block_bytes: int = 8 * 2**20
    shard_keys: int = 1_200_000
    fan_out: int = 256

    def shards(self, df: DataFrame, n_keys: int) -> int:
        """Return enough shards to hold ``n_keys`` keys and, unless there are very few keys, to use all cores."""
        parallelism = min(
            df.sparkSession.sparkContext.defaultParallelism,
            16 * n_keys // self.shard_keys,
        )
        return max(1, parallelism, -(-n_keys // self.shard_keys))


def build_word_blocks(
    docs_df: DataFrame, text: Column, tag: Column, size_config: TaskSizeConfig
) -> DataFrame:
    """Encode the ASCII-lowercased words of all documents into blocks. Materialise the result before reusing it.

    Each row is a ``block`` of consecutive documents with their ``tags``. ``words`` packs each
    document's word count and every word's dictionary code. ``vocabulary`` packs the :data:`HASH_BITS`-bit
    hash of each code's word, followed by a 0, which no word hashes to and can be used as an end sentinel.
    """
    input_df = docs_df.select(tag.alias("tag"), text.alias("text"))
    schema = StructType.fromDDL(
        "block long, n_words long, n_distinct long, words binary, vocabulary binary"
    )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 16)
        for batch in batches:
            for row_slice in iter_slices(batch["text"], size_config.block_bytes):
                words = split_words(pc.ascii_lower(batch["text"][row_slice]))
                tags = batch["tag"][row_slice]
                hashes = np.fromiter(
                    map(xxhash.xxh3_64_intdigest, to_bytes_array(words.vocabulary)),
                    np.uint64,
                )
                yield pa.record_batch(
                    {
                        "block": [next(block_ids)],
                        "n_words": [len(words.codes)],
                        "n_distinct": [len(hashes)],
                        "words": [pack_arrays(words.lengths, words.codes)],
                        "vocabulary": [
                            pack_arrays(
                                np.append(
                                    np.maximum(hashes >> 64 - HASH_BITS, 1).astype(
                                        np.int64
                                    ),
                                    0,
                                )
                            )
                        ],
                        "tags": pa.ListArray.from_arrays([0, len(tags)], tags),
                    }
                )
                del words, hashes
                release_memory()

    return input_df.mapInArrow(
        encode_blocks, schema.add("tags", ArrayType(input_df.schema["tag"].dataType))
    )


def sum_column(df: DataFrame, col: Column | str) -> int:
    """Return the sum of a column, or 0 if there are no rows."""
    return df.agg(F.sum(col)).first()[0] or 0


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """Yield each row as a dict of Arrow scalars, so that large values stay in Arrow memory."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield dict(zip(batch.column_names, values))
    release_memory()


def get_single_row(table: pa.Table) -> dict[str, pa.Scalar]:
    """Return the row of a single-row group."""
    return next(iter_rows(table.to_batches()))


def aggregate_requests(
    requests: pa.Table,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, list[int]]:
    """Return the sorted distinct keys, their totals, each requested key's index among them, and each request's length."""
    unpacked = [
        unpack_sorted(request)
        for request in to_bytes_array(requests["request"].combine_chunks())
    ]
    keys, key_indices = distinct_rows(
        [np.concatenate(parts) for parts in zip(*(columns for columns, _ in unpacked))]
    )
    totals = sum_by_index(
        key_indices, np.concatenate([counts for _, counts in unpacked]), len(keys[0])
    )
    return keys, totals, key_indices, [len(counts) for _, counts in unpacked]


def build_responses(
    requests: pa.Table,
    results: list[np.ndarray],
    key_indices: np.ndarray,
    lengths: list[int],
) -> pa.Table:
    """Build a :data:`RESPONSE_SCHEMA` row per request from arrays aligned with the keys of :func:`aggregate_requests`."""
    bounds = pairwise(lengths_to_offsets(lengths))
    responses = [
        pack_arrays(*(values[key_indices[start:stop]] for values in results))
        for start, stop in bounds
    ]
    return pa.table(
        {"block": requests["block"], "shard": requests["shard"], "answer": responses}
    )


def assign_ids_by_frequency(
    totals: np.ndarray, shard: int, n_shards: int
) -> np.ndarray:
    """Assign globally unique ids to a shard's keys, with the smallest ids for the most frequent keys."""
    ranks = np.empty(len(totals), np.int64)
    ranks[stable_argsort(totals.max() - totals)] = np.arange(len(totals))
    return ranks * n_shards + shard


def serve_count_requests(
    requests_df: DataFrame, id_stride: int | None = None
) -> DataFrame:
    """Respond to each request with each key's total count across all blocks.

    ``n_counted`` sums to the number of distinct keys with a total above 0. If ``id_stride`` is set to
    the number of shards, responses also include an id per key. The ids are nearly dense, and more
    frequent keys get smaller ids.
    """

    def serve_shard(requests: pa.Table) -> pa.Table:
        _, totals, key_indices, lengths = aggregate_requests(requests)
        results = [totals]
        if id_stride:
            results.append(
                assign_ids_by_frequency(totals, requests["shard"][0].as_py(), id_stride)
            )
        n_counted = pa.array(
            [np.count_nonzero(totals), *[0] * (len(lengths) - 1)], pa.int64()
        )
        return build_responses(requests, results, key_indices, lengths).append_column(
            "n_counted", n_counted
        )

    by_shard = requests_df.groupBy("shard")
    return by_shard.applyInArrow(
        lambda requests: _run_and_release_memory(serve_shard, requests),
        f"{RESPONSE_SCHEMA}, n_counted long",
    )


def serve_requests_from_files(
    requests_df: DataFrame,
    files_df: DataFrame,
    directory: str,
    open_shard: Callable[[str | None], Lookup],
) -> DataFrame:
    """Serve each request from the ``file`` in ``directory`` that the stored ``files_df`` lists for its ``shard``, if any.

    Requests are partitioned and sorted by shard, so a task memory-maps one file at a time. They are
    processed individually, so a few shards can serve any number of requests.
    """

    def serve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_lookup = lru_cache(maxsize=1)(
            lambda file_name: open_shard(file_name and f"{directory}/{file_name}")
        )
        for batch in batches:
            file_requests = zip(
                batch["file"].to_pylist(), to_bytes_array(batch["request"])
            )
            responses = [
                pack_arrays(*get_lookup(file_name)(unpack_sorted(request)[0]))
                for file_name, request in file_requests
            ]
            yield batch.select(["block", "shard"]).append_column(
                "answer", pa.array(responses, pa.binary())
            )

    joined_df = requests_df.join(files_df.select("shard", "file"), "shard", "left")
    return (
        joined_df.hint("rebalance", "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(serve_partition, RESPONSE_SCHEMA)
    )


def combine_with_responses(
    blocks_df: DataFrame,
    responses_df: DataFrame,
    combine: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup each block with its responses and apply ``combine``."""
    cogrouped = blocks_df.groupBy("block").cogroup(responses_df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, responses: _run_and_release_memory(combine, block, responses),
        schema,
    )


def concat_responses(responses: pa.Table, n_arrays: int) -> list[np.ndarray]:
    """Concatenate the arrays in one block's responses so that they align with the rows the block sent."""
    parts = [
        unpack_arrays(response.as_py())
        for response in responses.sort_by("shard")["answer"]
    ]
    return [
        np.concatenate([np.zeros(0, np.int64), *(part[i] for part in parts)])
        for i in range(n_arrays)
    ]


def _run_and_release_memory(
    func: Callable[..., pa.Table], *groups: pa.Table
) -> pa.Table:
    result = func(*groups)
    release_memory()
    return result
