"""Repetition-based quality filters: how much of a text consists of duplicate n-grams and lines.

Word windows are compared by a 64-bit rolling hash. A window can repeat only if its prefix does,
so each window size checks only the positions that repeated at the previous size.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.functions.columns import names_where
from daymend.llm.arrays import (
    distinct_rows,
    lengths_to_offsets,
    lengths_to_run_ids,
    mark_run_starts,
    splitmix64,
    sum_by_index,
)
from daymend.llm.texts import (
    TokenizedTexts,
    to_bytes_array,
    split_words,
    text_or_empty,
    with_computed_columns,
)

WINDOW_SIZES = range(3, 11)
SYMBOLS = b"#*$%&|<>"

REPETITION_SCHEMA = ", ".join(
    f"{name} long"
    for name in (
        *("n_words", "word_chars", "n_symbols", "n_repeat_words"),
        *("n_lines", "line_chars", "n_dup_lines", "dup_line_chars"),
        *(f"dup_{size}gram_chars" for size in WINDOW_SIZES),
    )
)

_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionLimits:
    """Filter thresholds: a minimum word count and the maximum proportions of repeated content.

    The line and n-gram thresholds are from Rae et al., "Scaling Language Models" (2021).
    """

    min_words: int = 50
    repeat_words_percent: int = 50
    dup_lines: float = 0.30
    dup_line_chars: float = 0.20
    dup_ngram_chars: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def with_repetition_verdict(
    docs: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    text_col: str = "text",
) -> DataFrame:
    """Add the counts from :func:`measure_repetition` and the filter result to every row, without a shuffle.

    ``base_failed`` flags texts that are too short or consist mostly of repeated 3-word windows,
    ``broken_rules`` lists the coverage limits exceeded, and ``kept`` is true if neither applies.

    Null and empty texts have all counts 0 and fail as too short. Long texts are not truncated.
    Rows are evaluated independently, including duplicates and null ids, and a value equal to its
    limit passes. Existing columns are preserved unless an output column has the same name.
    """
    metrics_df = with_computed_columns(
        docs, text_or_empty(text_col), lambda: _measure_texts, REPETITION_SCHEMA
    )
    n_words = F.col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.repeat_words_percent * n_words
    )
    violations = {
        "dup_lines": safe_ratio("n_dup_lines", "n_lines") > limits.dup_lines,
        "dup_line_chars": safe_ratio("dup_line_chars", "line_chars")
        > limits.dup_line_chars,
    } | {
        f"dup_{size}gram_chars": safe_ratio(f"dup_{size}gram_chars", "word_chars")
        > limit
        for size, limit in limits.dup_ngram_chars.items()
    }
    flagged_df = metrics_df.withColumns(
        {"base_failed": base_failed, "broken_rules": names_where(violations)}
    )
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )


def safe_ratio(numerator_col: str, denominator_col: str) -> Column:
    """Divide two count columns, clamping the denominator to at least 1 so that 0 / 0 is 0."""
    return F.col(numerator_col) / F.greatest(F.col(denominator_col), F.lit(1))


def count_bytes(texts: pa.Array, chars: bytes) -> list[int]:
    """Count the occurrences of any of the given ASCII characters in each text."""
    return [
        len(text) - len(text.translate(None, chars)) for text in to_bytes_array(texts)
    ]


def measure_repetition(texts: pa.Array, words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the :data:`REPETITION_SCHEMA` counts for each text, measuring characters in code points.

    ``n_repeat_words`` counts the words inside any occurrence of a repeated 3-word window. The
    ``dup`` counts exclude the first occurrence. Blank lines are not counted.
    """
    text_indices = lengths_to_run_ids(words.lengths)
    char_offsets = lengths_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    )
    metrics = {
        "n_words": words.lengths,
        "word_chars": np.diff(char_offsets[lengths_to_offsets(words.lengths)]),
        "n_symbols": count_bytes(texts, SYMBOLS),
    }
    for size, starts, dup_starts in _find_repeated_windows(words, text_indices):
        if size == WINDOW_SIZES[0]:
            metrics["n_repeat_words"] = sum_by_index(
                text_indices[starts],
                _clip_window_ends(starts, size) - starts,
                len(texts),
            )
        dup_chars = (
            char_offsets[_clip_window_ends(dup_starts, size)] - char_offsets[dup_starts]
        )
        metrics[f"dup_{size}gram_chars"] = sum_by_index(
            text_indices[dup_starts], dup_chars, len(texts)
        )
    return metrics | _measure_lines(texts)


def _measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    return measure_repetition(texts, split_words(texts))


def _find_repeated_windows(
    words: TokenizedTexts, text_indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size with the sorted start offsets of repeated windows, with and without first occurrences."""
    word_hashes = splitmix64(words.codes)
    text_ends = lengths_to_offsets(words.lengths)[1:][text_indices]
    starts = np.arange(len(text_indices))
    hashes = splitmix64(~text_indices) * _ROLLING_HASH_MULTIPLIER + word_hashes
    for size in range(2, WINDOW_SIZES.stop):
        in_bounds = starts + size <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = (
            hashes[in_bounds] * _ROLLING_HASH_MULTIPLIER
            + word_hashes[starts + size - 1]
        )
        if size not in WINDOW_SIZES:
            continue
        order = np.argsort(hashes)
        is_run_start = mark_run_starts(hashes[order])
        is_repeated = ~(is_run_start & np.roll(is_run_start, -1))
        order = order[is_repeated]
        is_run_start = is_run_start[is_repeated]
        first_indices = np.minimum.reduceat(order, np.flatnonzero(is_run_start))
        dup_indices = np.sort(
            order[order != first_indices[np.cumsum(is_run_start) - 1]]
        )
        dup_starts = starts[dup_indices]
        repeated_indices = np.sort(order)
        starts = starts[repeated_indices]
        hashes = hashes[repeated_indices]
        yield size, starts, dup_starts


def _clip_window_ends(starts: np.ndarray, size: int) -> np.ndarray:
    """Return each window's end, clipped to the next window's start so that no word is counted twice."""
    ends = starts + size
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends


def _measure_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = lengths_to_run_ids(pc.list_value_length(lines_per_text).to_numpy())[
        has_word
    ]
    encoded = lines.dictionary_encode()
    codes = encoded.indices.to_numpy()[has_word]
    line_lengths = pc.utf8_length(encoded.dictionary).to_numpy()
    (distinct_text_indices, distinct_codes), _ = distinct_rows([text_indices, codes])
    n_lines = np.bincount(text_indices, minlength=len(texts))
    line_chars = sum_by_index(text_indices, line_lengths[codes], len(texts))
    return {
        "n_lines": n_lines,
        "line_chars": line_chars,
        "n_dup_lines": n_lines
        - np.bincount(distinct_text_indices, minlength=len(texts)),
        "dup_line_chars": line_chars
        - sum_by_index(distinct_text_indices, line_lengths[distinct_codes], len(texts)),
    }
