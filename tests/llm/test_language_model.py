"""Tests that language model scores match an in-memory reference model regardless of partitioning."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from daymend.errors import InvalidArgument
from daymend.llm import language_model
from daymend.llm.blocks import TaskSizeConfig
from daymend.llm.language_model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from daymend.llm.ngram_trie import PROBABILITY_CODEBOOK, quantise
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_documents, words_of

END_TOKEN = " "
DISCOUNT = 0.8


def stored(probability):
    return PROBABILITY_CODEBOOK[quantise(np.array([probability]))[0]]


def expected_scores(rows, is_held_out, order):
    tokenized_docs = [
        [END_TOKEN, *words_of(text, lower=True), END_TOKEN] for _, text in rows
    ]
    training_docs = [
        tokens
        for tokens, (doc_id, _) in zip(tokenized_docs, rows)
        if not is_held_out(doc_id)
    ]
    unigrams = Counter(token for tokens in training_docs for token in tokens[1:])
    ngrams = Counter(
        tuple(tokens[i : i + size])
        for tokens in training_docs
        for size in range(2, order + 1)
        for i in range(len(tokens) - size + 1)
    )
    context_totals = Counter()
    child_counts = Counter(ngram[:-1] for ngram in ngrams)
    for ngram, count in ngrams.items():
        context_totals[ngram[:-1]] += count
    n_tokens = unigrams.total()
    vocab_size = len(unigrams)

    def probability(ngram):
        if len(ngram) == 1:
            return (
                (
                    max(unigrams[ngram[0]] - DISCOUNT, 0)
                    + DISCOUNT * vocab_size / (vocab_size + 1)
                )
                / n_tokens
                if n_tokens
                else 1
            )
        if not (total := context_totals[ngram[:-1]]):
            return probability(ngram[1:])
        discounted_prob = max(ngrams[ngram] - DISCOUNT, 0) / total
        backoff = DISCOUNT * child_counts[ngram[:-1]] / total
        return min(
            1, stored(discounted_prob) + stored(backoff) * probability(ngram[1:])
        )

    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens) - 1,
            sum(token in unigrams for token in tokens[1:]),
            n_tokens,
            sum(
                math.log10(
                    (unigrams[token] + 0.1) / (n_tokens + 0.1 * (vocab_size + 1))
                )
                for token in tokens[1:]
            ),
            sum(
                math.log10(probability(tuple(tokens[max(0, end - order) : end])))
                for end in range(2, len(tokens) + 1)
            ),
        )
        for tokens, (doc_id, _) in zip(tokenized_docs, rows)
    ]


def assert_scores(actual, expected):
    def sort_rows(rows):
        return sorted(
            map(tuple, rows), key=lambda row: (row[0] is None, row[0] or 0, row[2])
        )

    actual, expected = sort_rows(actual), sort_rows(expected)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert np.allclose(
        [row[5:] for row in actual],
        [(*row[5:], row[6] / row[2]) for row in expected],
        rtol=1e-9,
    )


@pytest.mark.parametrize(
    "order, sizes",
    [
        (3, TaskSizeConfig()),
        (3, TaskSizeConfig(4000, 250, 3)),
        (4, TaskSizeConfig(9000, 700)),
    ],
)
def test_scores_match_reference_with_hot_keys_across_shards(spark, order, sizes):
    skewed_rows = [
        (500 + n, " ".join(f"of THE {word}" for word in words_of(text)))
        for n, text in generate_documents(10, seed=1)
    ]
    rows = [
        *generate_documents(40),
        *skewed_rows,
        (600, "again " * 900),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows, clashing=["score", "block", "held_out", "tag"])
    actual = score_documents(
        docs, F.col("doc_id") % 4 == 0, order, DISCOUNT, sizes
    ).collect()
    assert_scores(
        actual,
        expected_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 4 == 0, order
        ),
    )


def test_scores_are_zero_without_training_documents(spark):
    actual = score_documents(documents(spark, EDGE_CASE_ROWS), F.lit(True)).collect()
    assert_scores(actual, expected_scores(EDGE_CASE_ROWS, lambda _: True, 3))
    assert {row.score for row in actual} == {0}


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), F.lit(False)).count() == 0


def collect_as_held_out(scores_df):
    return scores_df.select("doc_id", F.lit(True), *scores_df.columns[1:]).collect()


@pytest.mark.parametrize(
    "sizes", [TaskSizeConfig(), TaskSizeConfig(4000, 250, fan_out=4)]
)
def test_saved_model_scores_new_texts_after_directory_is_moved(spark, tmp_path, sizes):
    training_rows = [
        (1000 + n, text)
        for n, (_, text) in enumerate([*generate_documents(30), *EDGE_CASE_ROWS])
    ]
    new_rows = [
        *generate_documents(8, seed=2),
        (600, training_rows[0][1]),
        (601, f"unheard {training_rows[1][1]} of of"),
        *EDGE_CASE_ROWS,
    ]
    train_language_model(
        documents(spark, training_rows),
        str(tmp_path / "model"),
        discount=DISCOUNT,
        sizes=sizes,
    )
    model = LanguageModel.load(
        spark, str((tmp_path / "model").rename(tmp_path / "moved away"))
    )
    docs = documents(spark, new_rows, clashing=["score", "block", "held_out", "tag"])
    scores_df = model.score(docs, replace(sizes, block_bytes=3000))
    expected = expected_scores(
        [*training_rows, *new_rows],
        lambda doc_id: doc_id is None or doc_id not in dict(training_rows),
        3,
    )
    assert_scores(collect_as_held_out(scores_df), expected[len(training_rows) :])


def test_interrupted_training_leaves_no_model_and_completed_model_is_not_overwritten(
    spark, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    empty_df = documents(spark, [])
    location = str(tmp_path / "model")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(language_model, "write_trie", raise_interrupt)
        train_language_model(documents(spark, generate_documents(3)), location)
    with pytest.raises(InvalidArgument, match="no finished"):
        LanguageModel.load(spark, location)

    model = train_language_model(empty_df, location)
    assert_scores(
        collect_as_held_out(model.score(documents(spark, EDGE_CASE_ROWS))),
        expected_scores(EDGE_CASE_ROWS, lambda _: True, 3),
    )
    assert model.score(empty_df).count() == 0
    with pytest.raises(InvalidArgument, match="already"):
        train_language_model(empty_df, location)


def test_8_bit_quantisation_has_bounded_relative_error():
    probabilities = 10.0 ** -np.linspace(0, 6, 500)
    assert (
        np.abs(PROBABILITY_CODEBOOK[quantise(probabilities)] / probabilities - 1).max()
        < 0.09
    )
