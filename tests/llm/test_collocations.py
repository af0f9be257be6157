"""Tests for phrase counts and collocations against an in-memory reference implementation."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from daymend.errors import InvalidArgument
from daymend.llm import collocations, phrase_counts
from daymend.llm.blocks import TaskSizeConfig
from daymend.llm.collocations import find_collocations, get_top_collocations
from daymend.llm.phrase_counts import count_phrases
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, words_of
from tests.support import bag, make_df, get_plan_metric, make_recorder

CORPUS_SCHEMA = "lang string, text string"


def reference_counts(rows, max_words=5) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = words_of(segment, lower=True)
            for start in range(len(words)):
                stops = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, tuple(words[start:stop]))
                    for stop in stops
                )
    return counts


def reference_collocations(counts, min_count, percent=100) -> list[tuple]:
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    results = []
    for (lang, words), phrase_count in candidates.items():
        padded_phrase, total_words = f" {' '.join(words)} ", counts[lang, ()]
        frequent_phrases = (
            other
            for (other_lang, other), other_count in candidates.items()
            if other_lang == lang and 100 * other_count >= percent * phrase_count
        )
        if not any(
            len(other) > len(words) and padded_phrase in f" {' '.join(other)} "
            for other in frequent_phrases
        ):
            splits = [
                (k, counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            score, k, left, right = min(
                (1000 * phrase_count * total_words // (left * right), k, left, right)
                for k, left, right in splits
            )
            results.append(
                (
                    lang,
                    " ".join(words),
                    phrase_count,
                    left,
                    right,
                    total_words,
                    score,
                    k,
                )
            )
    return results


def make_corpus() -> list[tuple]:
    rng = random.Random(3)
    languages = ["en", "de", None, "und", "", "pt BR+%", "en en"]
    rows = [
        (rng.choice(languages), generate_text(rng, rng.randint(1, 120), vocabulary=9))
        for _ in range(80)
    ]
    edge_case_texts = [
        "New\tYORK  city hall;new york",
        "a a a a a a a a",
        "x\x01 y x y x\x01y. é É é É",
        "und und, en en",
    ]
    rows += [("en", text) for _, text in EDGE_CASE_ROWS] * 3
    return rows + [(lang, text) for lang in languages for text in edge_case_texts] * 3


@pytest.mark.parametrize(
    "sizes", [TaskSizeConfig(2000, 250, fan_out=4), TaskSizeConfig()]
)
def test_phrase_counts_are_exact_regardless_of_task_size(spark, sizes):
    rows = make_corpus()
    counts_df = count_phrases(
        make_df(spark, CORPUS_SCHEMA, rows).coalesce(3), min_count=3, sizes=sizes
    )
    assert bag(counts_df) == bag(
        (*key, count)
        for key, count in reference_counts(rows).items()
        if count >= 3 or not key[1]
    )


@pytest.mark.parametrize(
    ("shard_keys", "percent"), [(150, 100), (10**6, 100), (450, 60)]
)
def test_collocations_match_reference(spark, shard_keys, percent):
    rows = make_corpus()
    docs = make_df(spark, CORPUS_SCHEMA, rows).withColumns(
        {name: F.lit("extra") for name in ("key", "count", "words", "a")}
    )
    result_df = find_collocations(
        docs,
        min_count=3,
        subsuming_share=percent / 100,
        sizes=TaskSizeConfig(shard_keys=shard_keys),
    )
    expected = reference_collocations(reference_counts(rows), 3, percent)
    assert len(expected) > 300 and bag(result_df) == bag(expected)


def test_ranking_breaks_ties_by_count_then_byte_order(spark):
    rows = [
        ("en", "é b", 5, 9),
        ("en", "z b", 5, 9),
        ("en", "zz b", 6, 9),
        ("en", "a b", 9, 8),
        ("de", "a b", 1, 1),
    ]
    top_df = get_top_collocations(
        make_df(spark, "lang string, phrase string, a long, score long", rows), 3
    )
    expected = [("en", 1, "zz b"), ("en", 2, "z b"), ("en", 3, "é b"), ("de", 1, "a b")]
    assert bag(top_df.select("lang", "rank", "phrase")) == bag(expected)


def test_top_k_tree_reduction_shuffles_fewer_rows_at_each_level(spark):
    rows = [("en", f"phrase {i}", i % 7, i % 101) for i in range(20_000)]
    top_df = get_top_collocations(
        make_df(spark, "lang string, phrase string, a long, score long", rows), fan_in=2
    )
    expected = sorted(rows, key=lambda row: (-row[3], -row[2], row[1]))[:2000]
    assert bag(top_df) == bag(
        ("en", rank, *row[1:]) for rank, row in enumerate(expected, 1)
    )
    assert get_plan_metric(top_df, "Exchange", "shuffleRecordsWritten") == [
        4000,
        8000,
        16_000,
        20_000,
    ]


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    large_counts = {"": 10**15 + 7, "a": 10**13 + 1, "b": 10**13 + 3, "a b": 10**13}
    counts = {
        ("en", tuple(phrase.split())): count for phrase, count in large_counts.items()
    }
    counts_df = make_df(
        spark,
        "lang string, words array<string>, count long",
        [(*key, n) for key, n in counts.items()],
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    assert bag(find_collocations(counts_df)) == bag(reference_collocations(counts, 100))


def test_long_text_with_hot_bigram_matches_reference(spark):
    rows = [("en", " ".join(f"of the w{i % 900}" for i in range(200_000)))]
    result_df = find_collocations(
        make_df(spark, CORPUS_SCHEMA, rows),
        max_words=3,
        sizes=TaskSizeConfig(shard_keys=5000),
    )
    assert bag(result_df) == bag(reference_collocations(reference_counts(rows, 3), 100))


def test_key_ranges_are_balanced_with_hot_bigrams_single_words_and_non_ascii_uppercase(
    spark, tmp_path, monkeypatch
):
    rows = [("ru", f"Я{i}") for i in range(6000)]
    rows.append(("en", "".join(f"Of the w{i}." for i in range(3000))))
    (record, get_lengths), original_merged_runs = (
        make_recorder(tmp_path / "lengths"),
        phrase_counts._merged_runs,
    )

    def merge_and_record_length(messages):
        record((run := original_merged_runs(messages)).num_rows)
        return run

    monkeypatch.setattr(phrase_counts, "_merged_runs", merge_and_record_length)
    count_phrases(
        make_df(spark, CORPUS_SCHEMA, rows), sizes=TaskSizeConfig(shard_keys=1000)
    )
    assert max(get_lengths()) < 1000


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", " .\t,")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert (
        get_top_collocations(
            find_collocations(make_df(spark, CORPUS_SCHEMA, rows))
        ).collect()
        == []
    )


def test_rejects_invalid_options(spark):
    for options in ({"max_words": 0}, {"min_count": 0}, {"subsuming_share": 0}):
        with pytest.raises(InvalidArgument):
            find_collocations(make_df(spark, CORPUS_SCHEMA, []), **options)
