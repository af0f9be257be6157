"""Exact counts of all frequent phrases, computed with a single external merge sort.

Each word starts a window of the maximum phrase length. Once the windows are sorted, all occurrences
of a phrase are contiguous, so one pass counts phrases of every length without a hash table. Each
text block becomes a sorted run, which is range-partitioned, compressed, shuffled and merged per range.
Range boundaries are chosen to balance partition sizes and may split a frequent word or bigram;
only phrases that touch a boundary need their partial counts summed afterwards.

A key is a language followed by words, each terminated by a space. A phrase's key is therefore a
prefix of the keys of its extensions, and sorts immediately before them.
"""

import re
import string
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymend.errors import InvalidArgument
from daymend.functions.columns import column
from daymend.llm.arrays import distinct_rows, lengths_to_offsets, mark_run_starts
from daymend.llm.blocks import REQUEST_SCHEMA, TaskSizeConfig, sum_column
from daymend.llm.memory import SMALL_BATCH_CONF, release_memory
from daymend.llm.routing import (
    SAMPLES_PER_SHARD,
    Ranges,
    Route,
    compute_range_boundaries,
    build_range_requests,
)
from daymend.llm.texts import iter_slices, split_words, text_or_empty, translate_texts
from daymend.session import scoped_settings
from daymend.sources.scratch import ScratchSpace, materialize

UNKNOWN_LANGUAGE = "und"

# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + PHRASE_DELIMITERS).encode(),
    (string.ascii_lowercase + "\n" * len(PHRASE_DELIMITERS)).encode(),
)
# Sizing estimates: a window's memory cost in numeric keys, and the bytes of typical prose per window.
_KEYS_PER_WINDOW, _BYTES_PER_WINDOW = 2, 6
_SAMPLE_BYTES = 256
_WINDOW_PATTERN = re.compile(rb"(?<!\S)\S[^\n]*")


def count_phrases(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    sizes: TaskSizeConfig = TaskSizeConfig(),
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Return ``lang``, ``words`` and ``count`` for phrases of up to ``max_words`` seen at least ``min_count`` times.

    ASCII letters are lowercased, words are split on spaces and tabs, and phrases end at
    :data:`PHRASE_DELIMITERS`. Overlapping occurrences are all counted. Each language with at least
    one word also gets a row for the empty phrase, which holds its total word count.

    A null language becomes ``und``. Null and empty texts are ignored, long texts are not truncated,
    and duplicate rows are each counted. Empty input returns no rows. Other columns are never read.
    """
    if max_words < 1 or min_count < 1:
        raise InvalidArgument("a phrase needs at least one word and one occurrence")
    language = F.url_encode(
        F.coalesce(column(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    )
    texts = docs.select(language.alias("lang"), text_or_empty(text_col).alias("text"))
    n_windows = sum_column(texts, F.octet_length("text")) // _BYTES_PER_WINDOW
    n_shards = sizes.shards(docs, n_windows * _KEYS_PER_WINDOW)
    with ScratchSpace(docs.sparkSession, "windows") as scratch, scoped_settings(
        docs.sparkSession, SMALL_BATCH_CONF
    ):
        sample = _sample_window_keys(
            texts, min(1, SAMPLES_PER_SHARD * n_shards / max(n_windows, 1))
        )
        route = Route.along(
            compute_range_boundaries(sample, n_shards, sizes.fan_out, scratch),
            sizes.fan_out,
        )
        ranges = route.first_ranges

        def build_sorted_runs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                batch[part]
                for batch in batches
                for part in iter_slices(batch["text"], sizes.block_bytes)
            )
            for block_id, block in enumerate(
                blocks, TaskContext.get().partitionId() << 16
            ):
                yield _partition_run(
                    block_id,
                    _count_sorted_windows(block["lang"], block["text"], max_words),
                    ranges,
                )
            release_memory()

        def count_shard_phrases(messages: pa.Table) -> pa.Table:
            phrase_counts = _sum_phrase_counts(
                _merged_runs(messages), max_words, min_count
            )
            release_memory()
            return pa.table(phrase_counts)

        runs = route.send(
            texts.mapInArrow(build_sorted_runs, REQUEST_SCHEMA),
            n_shards,
            scratch,
            _merge_and_partition,
        ).arrived
        partial_counts = runs.groupBy("shard").applyInArrow(
            count_shard_phrases, "key binary, count long"
        )
        parts = F.split(F.col("key").cast("string"), " ")
        phrases = (
            partial_counts.groupBy("key")
            .agg(F.sum("count").alias("count"))
            .select(
                F.url_decode(parts[0]).alias("lang"),
                F.slice(parts, 2, F.size(parts) - 2).alias("words"),
                "count",
            )
        )
        return materialize(
            phrases.filter((F.col("count") >= min_count) | (F.size("words") == 0)),
            "phrases",
        )


def _sample_window_keys(texts: DataFrame, rate: float) -> DataFrame:
    """Sample approximate keys for about ``rate`` of the windows by drawing random byte offsets.

    Every window is equally likely, regardless of word or text length. The keys are only used as range boundaries.
    """

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            keys, n_draws = [], rng.binomial(
                pc.binary_length(batch["text"]).to_numpy(), rate
            )
            for row in np.flatnonzero(n_draws):
                lang, text = (
                    batch[name][row].as_buffer().to_pybytes()
                    for name in ("lang", "text")
                )
                text = text.translate(_NORMALIZATION_TABLE)
                matches = (
                    _WINDOW_PATTERN.match(text, pos, pos + _SAMPLE_BYTES)
                    for pos in rng.integers(0, len(text), n_draws[row])
                )
                keys += (
                    b" ".join([lang, *window[0].split(), b""])
                    for window in matches
                    if window
                )
            yield pa.record_batch({"key": pa.array(keys, pa.binary())})

    return texts.mapInArrow(sample_keys, "key binary")


def _count_sorted_windows(
    languages: pa.Array, texts: pa.Array, max_words: int
) -> pa.RecordBatch:
    """Return the sorted, distinct window keys of the texts with their occurrence counts."""
    segments = pc.split_pattern(translate_texts(texts, _NORMALIZATION_TABLE), "\n")
    words = split_words(segments.flatten())
    languages = languages.cast(pa.string()).dictionary_encode()
    tokens = pc.binary_join_element_wise(
        pa.concat_arrays([words.vocabulary, languages.dictionary]), "", " "
    )
    # Encode each token as its rank in byte order so windows can be sorted numerically. 0 pads short windows.
    order = pc.sort_indices(tokens).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(1, len(order) + 1)

    segment_languages = np.repeat(
        languages.indices.to_numpy(), pc.list_value_length(segments).to_numpy()
    )
    words_remaining = np.repeat(
        lengths_to_offsets(words.lengths)[1:], words.lengths
    ) - np.arange(len(words.codes))
    word_ranks = ranks[words.codes]
    columns = [
        np.repeat(ranks[len(words.vocabulary) + segment_languages], words.lengths)
    ]
    columns += [
        np.where(offset < words_remaining, np.roll(word_ranks, -offset), 0)
        for offset in range(max_words)
    ]
    windows, inverse = distinct_rows(columns)

    windows = np.column_stack(windows)
    is_token = windows > 0
    decoded = tokens.take(order).take(windows[is_token] - 1)
    keys = pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(is_token.sum(axis=1)).astype(np.int32), decoded
        ),
        "",
    )
    return pa.record_batch(
        {"key": keys.view(pa.binary()), "count": np.bincount(inverse)}
    )


def _partition_run(block: int, run: pa.RecordBatch, ranges: Ranges) -> pa.RecordBatch:
    """Split a sorted run into one compressed message per non-empty range."""

    def serialize(part: slice) -> bytes:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, run.schema, options=options) as writer:
            writer.write_batch(run[part])
        return sink.getvalue().to_pybytes()

    keys = run["key"]
    return build_range_requests(
        block,
        ranges,
        lambda bound: bisect_left(keys, bound, key=pa.BinaryScalar.as_py),
        len(keys),
        serialize,
    )


def _merged_runs(messages: pa.Table) -> pa.RecordBatch:
    """Merge the messages into one sorted run, summing the counts of duplicate keys."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    runs = [
        pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()
        for payload in messages["request"]
    ]
    keys, counts = pa.concat_batches(runs).sort_by("key").columns
    starts = np.flatnonzero(
        np.append(
            True, pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
        )
    )
    return pa.record_batch(
        {"key": keys.take(starts), "count": np.add.reduceat(counts.to_numpy(), starts)}
    )


def _merge_and_partition(
    relay: int, messages: pa.Table, ranges: Ranges
) -> pa.RecordBatch:
    return _partition_run(relay, _merged_runs(messages), ranges)


def _sum_phrase_counts(
    windows: pa.RecordBatch, max_words: int, min_count: int
) -> pa.RecordBatch:
    """Count the prefixes of sorted windows, keeping those that reach ``min_count`` or may span a range boundary."""
    counts = windows["count"].to_numpy()
    parts = pc.split_pattern(windows["key"], b" ")
    offsets = parts.offsets.to_numpy()[:-1]
    n_tokens = pc.list_value_length(parts).to_numpy() - 1
    rows = np.arange(len(counts))
    prefix_ids = np.zeros(len(counts), np.int64)
    keys, batches = pa.array([b""]), []
    for depth in range(max_words + 1):
        has_token = n_tokens[rows] > depth
        rows = rows[has_token]
        parents = prefix_ids[has_token]
        if not len(rows):
            break
        tokens = parts.values.take(offsets[rows] + depth)
        is_run_start = mark_run_starts(parents)
        is_run_start[1:] |= pc.not_equal(tokens[1:], tokens[:-1]).to_numpy(
            zero_copy_only=False
        )
        starts = np.flatnonzero(is_run_start)
        run_ids = np.cumsum(is_run_start) - 1
        totals = np.add.reduceat(counts[rows], starts)
        keep_mask = totals >= min_count
        keep_mask[0] |= rows[0] == 0
        keep_mask[-1] |= rows[-1] == len(counts) - 1
        keys = pc.binary_join_element_wise(
            keys.take(parents[starts[keep_mask]]),
            tokens.take(starts[keep_mask]),
            b" ",
            b"",
        )
        batches.append(pa.record_batch({"key": keys, "count": totals[keep_mask]}))
        rows = rows[keep_mask[run_ids]]
        prefix_ids = (np.cumsum(keep_mask) - 1)[run_ids[keep_mask[run_ids]]]
    return pa.concat_batches(batches)
