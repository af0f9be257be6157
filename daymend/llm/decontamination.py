"""Detect and remove passages of training documents that also occur in a benchmark.

:func:`index_documents` builds an FM-index for each corpus shard without a shuffle. The indexes
form an ordinary table, which can be persisted once and searched for any later benchmark.
:func:`search_index` broadcasts the benchmark in blocks of bounded size, and only hits are
shuffled. Words are compared as exact strings, so there are no false positives.

A word is a run of digits, letters and non-ASCII characters, with A to Z lowercased.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from daymend.errors import InvalidArgument
from daymend.functions.columns import column
from daymend.llm.arrays import (
    distinct_rows,
    lengths_to_offsets,
    lengths_to_run_ids,
    pack_arrays,
    mark_run_starts,
    spans,
    stable_argsort,
    unpack_arrays,
)
from daymend.llm.blocks import iter_rows, sum_column
from daymend.llm.fm_index import END_SENTINEL, BitVector, FmIndex, WaveletTree
from daymend.llm.memory import SMALL_BATCH_CONF, release_memory
from daymend.llm.stored import materialize_as_parquet, locator
from daymend.llm.texts import (
    TokenizedTexts,
    iter_slices,
    make_temp_column_name,
    split_words,
    text_or_empty,
    translate_texts,
)
from daymend.operators.screening import may_match, exclude_matching_rows
from daymend.session import scoped_settings
from daymend.sources.scratch import ScratchSpace, materialize

WORD_PATTERN = r"[0-9A-Za-z\x80-\U0010FFFF]+"
WINDOW_WORDS = 10
# Number of initial removal passes that remove only the matched words, with no margin.
EXACT_PASSES = 3

_NORMALIZATION_TABLE = bytes(
    byte if re.fullmatch(WORD_PATTERN, chr(byte)) else ord(" ") for byte in range(256)
).lower()
# :data:`WORD_PATTERN` in the Java regex syntax used by Spark.
_JVM_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# Approximate number of hash buckets per benchmark block, and the ratio of block size (bytes) to chunk size (words).
_CELLS_PER_BLOCK = 16
_BLOCK_BYTES_PER_PIECE_WORD = 256
_SHARD_SCHEMA = "first_row long, n_words array<long>, vocabulary binary, levels array<binary>, sampled binary, samples binary"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_HIT_SCHEMA = f"row long, spans {_SPANS_TYPE}, item_ids array<string>"

# Each shard is one large row, and by default Spark reads thousands of rows per batch.
_SHARD_READ_CONF = SMALL_BATCH_CONF | {"spark.sql.parquet.columnarReaderBatchSize": "1"}


@dataclass(frozen=True)
class SearchSizeConfig:
    """Bytes of text per corpus shard and per benchmark block, and the suffix array sampling interval.

    These settings trade memory and storage against run time and never affect results.
    """

    shard_bytes: int = 5 * 2**20
    block_bytes: int = 16 * 2**20
    sample_every: int = 16


def index_documents(
    docs: DataFrame,
    sizes: SearchSizeConfig = SearchSizeConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build one FM-index row per shard of whole documents. Materialize the result before searching it."""
    input_df = docs.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for shard_slice in iter_slices(batch["text"], sizes.shard_bytes):
                words = _tokenize_words(batch["text"][shard_slice])
                doc_ids = batch["doc_id"][shard_slice]
                index = FmIndex.of(
                    np.insert(
                        words.codes + 1,
                        lengths_to_offsets(words.lengths)[1:],
                        END_SENTINEL,
                    ),
                    sizes.sample_every,
                )
                yield pa.record_batch(
                    {
                        "first_row": [first_row],
                        "n_words": _to_single_list_array(pa.array(words.lengths)),
                        "vocabulary": pc.binary_join(
                            _to_single_list_array(words.vocabulary.view(pa.binary())),
                            b" ",
                        ),
                        "levels": _to_single_list_array(
                            pa.array(
                                [bits.packed for bits in index.preceding.levels],
                                pa.binary(),
                            )
                        ),
                        "sampled": [index.sampled.packed],
                        "samples": [pack_arrays(index.samples)],
                        "doc_ids": _to_single_list_array(doc_ids),
                    }
                )
                first_row += len(doc_ids)
        release_memory()

    return input_df.mapInArrow(
        build_shards,
        StructType.fromDDL(_SHARD_SCHEMA).add(
            "doc_ids", ArrayType(input_df.schema["doc_id"].dataType)
        ),
    )


def search_index(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    sizes: SearchSizeConfig = SearchSizeConfig(),
) -> DataFrame:
    """Search the materialized output of :func:`index_documents` for the ``text`` of each benchmark ``item_id``.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. A
    document word is a hit if it falls within an occurrence of any window. Returns one row per document:
    ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, the matching ``item_ids`` as sorted strings,
    and the ``spans`` to remove, as 0-based, end-exclusive word offsets. Overlapping or adjacent
    occurrences are merged into one span.

    Null and empty texts have no words, so such items have no windows. Long texts are searched in full.
    Every document row gets an output row, including duplicate rows and duplicate or null IDs. Items that
    share an ID count as one item; an item with a null ID produces hits but is not listed. An empty corpus
    gives no rows, and an empty benchmark gives no hits. Other columns are never read.
    """
    if window_words < 1:
        raise InvalidArgument("a window needs at least one word")
    spark = index.sparkSession
    with ScratchSpace(spark, "hits") as scratch, scoped_settings(
        spark, _SHARD_READ_CONF
    ):
        blocks = _iter_benchmark_blocks(
            benchmark, window_words, sizes.block_bytes, scratch
        )
        block_hits = [
            _search_block(index, block, window_words, scratch) for block in blocks
        ]
        hits = (
            reduce(DataFrame.union, block_hits)
            .groupBy("row")
            .agg(
                *(
                    F.sort_array(F.flatten(F.collect_list(name))).alias(name)
                    for name in ("spans", "item_ids")
                )
            )
            .withColumns(
                {
                    "spans": _merge_spans_column(F.col("spans")),
                    "item_ids": F.array_distinct("item_ids"),
                }
            )
        )
        exploded = index.select(
            "first_row",
            F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("number", "doc"),
        )
        documents = exploded.select(F.col("first_row") + F.col("number"), "doc.*").toDF(
            "row", "doc_id", "n_words"
        )
        hit_spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
        n_hit = F.aggregate(
            hit_spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        report = documents.join(hits, "row", "left").select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.col("spans").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            hit_spans.alias("spans"),
        )
        return materialize(report, "contamination")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    sizes: SearchSizeConfig = SearchSizeConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build a temporary index and search it. See :func:`search_index` for the output and edge cases."""
    with ScratchSpace(docs.sparkSession, "fm-index") as scratch, scoped_settings(
        docs.sparkSession, SMALL_BATCH_CONF
    ):
        index = scratch.keep(index_documents(docs, sizes, id_col, text_col))
        return search_index(index, benchmark, window_words, sizes)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans reported by :func:`find_contamination` from the texts, keeping all rows and columns.

    Each span is removed from its first character to its last. Other texts, including nulls, are
    unchanged, and a fully contaminated text remains as a row with no words. Very few texts without
    a hit are shuffled.

    Removing a span makes the words on either side adjacent, which can create a new match, so modified
    texts are searched again until none has a hit. After :data:`EXACT_PASSES` passes, a margin of words
    around each span is also removed. It doubles on every pass, so deeply nested passages converge quickly.
    """
    locator_col = make_temp_column_name("locator")
    spans_col = make_temp_column_name("spans")
    clean_dfs = []
    pending_df = materialize_as_parquet(docs)
    for pass_index in count():
        keyed_df = pending_df.withColumn(locator_col, locator(pending_df))
        report = find_contamination(
            keyed_df, benchmark, window_words, id_col=locator_col, text_col=text_col
        )
        spans_df = report.where("contaminated").select(
            F.col("doc_id").alias(locator_col), F.col("spans").alias(spans_col)
        )
        if spans_df.isEmpty():
            break
        clean_dfs.append(
            exclude_matching_rows(keyed_df, spans_df, [locator_col]).drop(locator_col)
        )
        contaminated_df = keyed_df.where(
            may_match(keyed_df, spans_df, [locator_col])
        ).join(spans_df, locator_col)
        cleaned_text = _remove_spans_column(
            column(text_col), F.col(spans_col), margin=2**pass_index // 2**EXACT_PASSES
        )
        pending_df = materialize(
            contaminated_df.withColumn(text_col, cleaned_text).drop(
                locator_col, spans_col
            ),
            "cut-texts",
        )
    return reduce(DataFrame.union, clean_dfs, pending_df)


@dataclass(frozen=True)
class _Windows:
    """A tokenized benchmark block: its ``words``, and each window's end offset, length and item index."""

    words: TokenizedTexts
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, block: pa.Table, width: int) -> "_Windows":
        words = _tokenize_words(block["text"].combine_chunks())
        widths = np.minimum(words.lengths, width)
        window_counts = np.where(widths > 0, words.lengths - widths + 1, 0)
        ends = spans(lengths_to_offsets(words.lengths)[:-1] + widths, window_counts)
        items = lengths_to_run_ids(window_counts)
        return cls(words, ends, widths[items], items, block["item_id"].to_pylist())


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    return split_words(translate_texts(texts, _NORMALIZATION_TABLE))


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _iter_benchmark_blocks(
    benchmark: DataFrame, width: int, block_bytes: int, scratch: ScratchSpace
) -> Iterator[pa.Table]:
    """Iterate over the deduplicated benchmark chunks, packed into one or more blocks.

    Chunks are hashed into small buckets, whose sizes are computed before any text is collected. Each
    block takes as many buckets as fit in ``block_bytes``, and exceeds that only if a single bucket does.
    """
    chunks = _pieces(
        benchmark, width, max(block_bytes // _BLOCK_BYTES_PER_PIECE_WORD, width)
    )
    chunks = scratch.keep(chunks.distinct())
    chunk_bytes = F.octet_length(F.concat_ws("", "item_id", "text"))
    n_buckets = _CELLS_PER_BLOCK * sum_column(chunks, chunk_bytes) // block_bytes + 1
    bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_buckets)).cast("int")
    bucket_to_block, current_block, used_bytes = [0] * n_buckets, 0, 0
    for bucket_id, bucket_bytes in sorted(
        chunks.groupBy(bucket).agg(F.sum(chunk_bytes)).collect()
    ):
        if used_bytes and used_bytes + bucket_bytes > block_bytes:
            current_block, used_bytes = current_block + 1, 0
        bucket_to_block[bucket_id], used_bytes = (
            current_block,
            used_bytes + bucket_bytes,
        )
    partitioned = scratch.keep(
        chunks.withColumn("block", F.lit(bucket_to_block)[bucket]), "block"
    )
    return (
        partitioned.where(F.col("block") == block_id).toArrow()
        for block_id in range(current_block + 1)
    )


def _pieces(benchmark: DataFrame, width: int, n_windows: int) -> DataFrame:
    """Split items into overlapping chunks of up to ``n_windows`` windows, so that a long item can span blocks."""
    words = F.regexp_extract_all(text_or_empty("text"), F.lit(_JVM_WORD_PATTERN), 0)
    items = benchmark.select(F.col("item_id").cast("string"), words.alias("words"))
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - width, F.lit(0)), F.lit(n_windows)
    )
    texts = F.transform(
        starts,
        lambda start: F.array_join(
            F.slice("words", start + 1, n_windows + width - 1), " "
        ),
    )
    return items.select("item_id", F.explode(texts).alias("text"))


def _search_block(
    index: DataFrame, block: pa.Table, width: int, scratch: ScratchSpace
) -> DataFrame:
    broadcast_block = index.sparkSession.sparkContext.broadcast(block)
    schema = to_arrow_schema(StructType.fromDDL(_HIT_SCHEMA))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows.of(broadcast_block.value, width)
        for shard in iter_rows(batches):
            yield pa.RecordBatch.from_pylist(
                list(_search_shard(shard, windows)), schema
            )

    try:
        return scratch.keep(
            index.drop("doc_ids").mapInArrow(search_partition, _HIT_SCHEMA)
        )
    finally:
        broadcast_block.destroy()


def _search_shard(shard: dict[str, pa.Scalar], windows: _Windows) -> Iterator[dict]:
    """Yield the merged spans and matching item IDs for each document in the shard that contains a window."""
    doc_starts = lengths_to_offsets(shard["n_words"].values.to_numpy() + 1)
    tree = WaveletTree(
        int(doc_starts[-1]), [BitVector(level) for level in shard["levels"].as_py()]
    )
    index = FmIndex(
        tree,
        BitVector(shard["sampled"].as_py()),
        *unpack_arrays(shard["samples"].as_py()),
    )
    vocabulary = pc.split_pattern(pa.array([shard["vocabulary"].as_py()]), b" ").values
    shard_codes = (
        pc.add(pc.index_in(windows.words.vocabulary.view(pa.binary()), vocabulary), 1)
        .fill_null(-1)
        .to_numpy()
    )
    range_starts, range_ends = index.search(
        shard_codes[windows.words.codes], windows.ends, windows.lengths
    )

    # Identical windows share a suffix array range, so deduplicate them and locate each only once.
    matched = np.flatnonzero(range_starts < range_ends)
    (range_starts, range_ends, lengths), match_to_phrase = distinct_rows(
        [range_starts[matched], range_ends[matched], windows.lengths[matched]]
    )
    (pair_to_phrase, items), _ = distinct_rows(
        [match_to_phrase, windows.items[matched]]
    )
    item_counts = np.bincount(pair_to_phrase)
    item_offsets = lengths_to_offsets(item_counts)

    positions = index.locate(spans(range_starts, range_ends - range_starts))
    order = stable_argsort(positions)
    positions = positions[order]
    phrases = lengths_to_run_ids(range_ends - range_starts)[order]
    doc_indices = np.searchsorted(doc_starts, positions, "right") - 1
    for begin, end in pairwise(
        [*np.flatnonzero(mark_run_starts(doc_indices)).tolist(), len(doc_indices)]
    ):
        starts, doc_phrases = positions[begin:end] - doc_starts[
            doc_indices[begin]
        ], np.unique(phrases[begin:end])
        item_ids = (
            windows.item_ids[item]
            for item in np.unique(
                items[spans(item_offsets[doc_phrases], item_counts[doc_phrases])]
            )
        )
        yield {
            "row": shard["first_row"].as_py() + int(doc_indices[begin]),
            "spans": _merge_spans(starts, starts + lengths[phrases[begin:end]]),
            "item_ids": [item_id for item_id in item_ids if item_id is not None],
        }


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be non-empty and sorted by start."""
    running_max_ends = np.maximum.accumulate(ends)
    gaps = starts[1:] > running_max_ends[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(),
            running_max_ends[np.append(gaps, True)].tolist(),
        )
    )


def _merge_spans_column(sorted_spans: Column) -> Column:
    """Apply :func:`_merge_spans` to a document's spans from all benchmark blocks."""

    @F.arrow_udf(_SPANS_TYPE)
    def merge_spans_udf(span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _merge_spans(
                    *(bounds.to_numpy() for bounds in doc_spans.values.flatten())
                )
                for doc_spans in span_lists
            ],
            span_lists.type,
        )

    return merge_spans_udf(sorted_spans)


def _remove_spans_column(text: Column, word_spans: Column, margin: int) -> Column:
    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [_remove_word_spans(*pair, margin) for pair in pairs], pa.string()
        )

    return remove_spans_udf(text, word_spans)


def _remove_word_spans(text: str, word_spans: list[dict[str, int]], margin: int) -> str:
    word_offsets = [match.span() for match in re.finditer(WORD_PATTERN, text)]
    padded_spans = (
        (max(span["start"] - margin, 0), min(span["end"] + margin, len(word_offsets)))
        for span in word_spans
    )
    boundaries = [
        0,
        *(
            offset
            for first, stop in padded_spans
            for offset in (word_offsets[first][0], word_offsets[stop - 1][1])
        ),
        len(text),
    ]
    return "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
