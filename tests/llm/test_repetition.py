"""Tests that repetition counts match a pure Python reference and that the thresholds flag the right documents."""

import random
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from daymend.llm.repetition import (
    WINDOW_SIZES,
    measure_repetition,
    with_repetition_verdict,
)
from daymend.llm.texts import split_words
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words_of
from tests.support import bag


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    dup_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    counts = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "line_chars": sum(map(len, lines)),
        "n_dup_lines": len(dup_lines),
        "dup_line_chars": sum(map(len, dup_lines)),
    }
    for size in WINDOW_SIZES:
        ngrams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        freq, first_seen = Counter(ngrams), {
            ngram: i for i, ngram in reversed(list(enumerate(ngrams)))
        }
        dup_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if first_seen[ngram] < i
            for n in range(size)
        }
        counts[f"dup_{size}gram_chars"] = sum(len(words[i]) for i in dup_positions)
        if size == 3:
            counts["n_repeat_words"] = len(
                {
                    i + n
                    for i, ngram in enumerate(ngrams)
                    if freq[ngram] > 1
                    for n in range(3)
                }
            )
    return counts


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "é# ", "a\n", "\n", "\r", " "])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_counts_match_reference(texts):
    actual = measure_repetition(pa.array(texts), split_words(pa.array(texts)))
    assert [
        {name: values[row] for name, values in actual.items()}
        for row in range(len(texts))
    ] == [reference_counts(text) for text in texts]


def test_verdicts_for_clean_repetitive_long_and_edge_case_rows(spark):
    rng = random.Random(0)
    clean_text = generate_text(rng, 200, 10**5)
    unique_words = [f"w{i}" for i in range(100)]
    passing = [
        (1, clean_text),
        (2, generate_text(rng, 120_000, 10**6)),
        (3, " ".join(unique_words[:50])),
    ]
    repetitive = [
        (4, clean_text + "\n" + " ".join(words_of(clean_text)[:45])),
        (5, clean_text + "\nhome" * 2 + "\nx\ny\nhome" * 4),
    ]
    base_failures = [
        (6, " ".join(unique_words[:49])),
        (7, "again " * 60),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(
        spark,
        [*passing, *repetitive, *base_failures],
        clashing=["kept", "n_words", "other"],
    )
    result_df = with_repetition_verdict(docs)
    assert bag(
        result_df.select("doc_id", "n_words", "base_failed", "kept", "other")
    ) == bag(
        (doc_id, len(words_of(text)), rows is base_failures, rows is passing, "extra")
        for rows in (passing, repetitive, base_failures)
        for doc_id, text in rows
    )
    assert with_repetition_verdict(documents(spark, [])).count() == 0


def test_base_rule_passes_when_exactly_half_the_words_are_repeated(spark):
    passage = " ".join(f"p{i}" for i in range(15))
    rows = [
        (n_unique, f"{passage} {' '.join(f'w{i}' for i in range(n_unique))} {passage}")
        for n_unique in (30, 29)
    ]
    result_df = with_repetition_verdict(documents(spark, rows)).select(
        "n_words", "n_repeat_words", "base_failed"
    )
    assert bag(result_df) == bag([(60, 30, False), (59, 30, True)])
