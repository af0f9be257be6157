"""Tests for the toxicity and quality classifiers: held-out accuracy and fallbacks for insufficient training data.

The insults and corrupted texts are synthetic.
"""

import math
import random
import string
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from daymend.llm.labelled import in_fold, sample_labelled_docs
from daymend.llm.quality_classifier import (
    FEATURE_NAMES,
    Rule,
    RuleEnsemble,
    fit_rule_ensemble,
    parse_tree_paths,
    with_quality_score,
)
from daymend.llm.toxicity import (
    ToxicityOptions,
    drop_toxic,
    fit_toxicity_model,
    split_subwords,
    with_toxicity_score,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words_of
from tests.llm.test_repetition import reference_counts
from tests.support import bag, make_df


def labels(spark, rows):
    return make_df(spark, "doc_id long, label int", rows)


def inject_insults(rng, text, suffixes):
    words = words_of(text)
    for _ in range(3):
        words.insert(
            rng.randrange(len(words)),
            rng.choice([f"Grum{rng.choice(suffixes)}!", "snarfle", "go away"]),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, 80) + " go on away" for _ in range(300)]
    suffixes = [f"{vowel}{consonant}" for vowel in "aeiou" for consonant in "bdfgklmnp"]
    rows = [
        (n, inject_insults(rng, text, suffixes) if n % 5 == 0 else text)
        for n, text in enumerate(texts)
    ]
    # Duplicates of a toxic text, however many, must not cause its benign words to be learned as toxic.
    rows += [(1000 + 5 * n, "snarfle quince orchard lantern") for n in range(40)]
    label_rows = [
        *((n, int(n % 5 == 0)) for n, _ in rows),
        (None, 1),
        (1, None),
        (2, 7),
        (5000, 1),
    ]
    return fit_toxicity_model(
        documents(spark, [*rows, *EDGE_CASE_ROWS]), labels(spark, label_rows), "label"
    )


def test_detects_held_out_toxic_texts_with_unseen_word_forms(spark, toxicity):
    rng = random.Random(1)
    toxic = [
        (n, inject_insults(rng, generate_text(rng, 80), ["ster", "oid"]))
        for n in range(30)
    ]
    clean = [
        *((100 + n, generate_text(rng, 80)) for n in range(30)),
        (200, "quince orchard lantern"),
        (201, generate_text(rng, 10**5)),
    ]
    docs = documents(
        spark, [*toxic, *clean, *EDGE_CASE_ROWS], clashing=["score", "predicted", "row"]
    )
    assert bag(drop_toxic(docs, toxicity)) == bag(
        (*row, *["extra"] * 3) for row in [*clean, *EDGE_CASE_ROWS]
    )
    scores = {
        row.doc_id: row.score for row in with_toxicity_score(docs, toxicity).collect()
    }
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[901] == scores[902] == scores[903] == 0


def test_probabilities_sum_to_one_for_both_language_models(toxicity):
    token_ids = np.arange(len(toxicity.vocabulary))
    assert len(toxicity.pairs) > 1
    for context in ("<start>", "<unknown>", "grum", "go"):
        context_ids = np.full(len(token_ids), toxicity.vocabulary.index(context))
        assert [
            probs.sum() for probs in toxicity.probabilities(context_ids, token_ids)
        ] == pytest.approx([1, 1])


@pytest.mark.parametrize(
    "rows, marks", [([], []), (EDGE_CASE_ROWS, [(904, 1), (901, 0)])]
)
def test_toxicity_score_is_zero_when_a_class_has_no_words(spark, rows, marks):
    docs = documents(spark, rows)
    model = fit_toxicity_model(
        docs, labels(spark, marks), "label", ToxicityOptions(max_docs_per_class=5)
    )
    assert [row.score for row in with_toxicity_score(docs, model).collect()] == [
        0
    ] * len(rows)


def test_sampling_limits_rows_per_class_and_skips_invalid_labels(spark):
    docs = documents(spark, [(n, "text") for n in range(50)])
    labels_df = labels(
        spark, [*((n, 0) for n in range(40)), (0, 1), (40, None), (41, 2), (None, 1)]
    )
    sample = sample_labelled_docs(
        docs, labels_df, "label", 5, "doc_id", "text", per_class=True
    ).collect()
    assert sorted(row.label for row in sample) == [0] * 5 + [1]


def test_sampling_deduplicates_by_doc_id(spark):
    labels_df = labels(spark, [(1, 0), (2, 1)])
    base_rows = [(1, "a"), (1, "b"), (2, "c")]
    base_sample, skewed_sample = (
        bag(
            sample_labelled_docs(
                documents(spark, rows), labels_df, "label", 5, "doc_id", "text"
            )
        )
        for rows in (base_rows, [(1, "b")] * 25_000 + base_rows)
    )
    assert base_sample == skewed_sample and base_sample.total() == 2


def test_fold_is_crc32_of_id_modulo_fold_count(spark):
    ids = range(-20, 60)
    fold_df = (
        documents(spark, [(None, ""), *((n, "") for n in ids)])
        .filter(in_fold(1, 3))
        .select("doc_id")
    )
    assert bag(fold_df) == bag(
        (n,) for n in ids if zlib.crc32(str(n).encode()) % 3 == 1
    )


def test_log_likelihoods_match_reference_kneser_ney(spark):
    rng = random.Random(2)
    discount = ToxicityOptions.discount
    rows = [(n, generate_text(rng, 40, 12) + "snarfle" * (n % 2)) for n in range(8)]
    unpruned_options = ToxicityOptions(
        min_ratio=0, min_context_evidence=-1, min_document_evidence=-1
    )
    docs = documents(spark, rows)
    model = fit_toxicity_model(
        docs, labels(spark, [(n, n % 2) for n, _ in rows]), "label", unpruned_options
    )

    padded = {n: ["<start>"] * 2 + split_subwords(text.encode()) for n, text in rows}
    trigrams = {
        (n % 2, *tokens[i : i + 3])
        for n, tokens in padded.items()
        for i in range(len(tokens) - 2)
    }
    bigrams = Counter((label, context, token) for label, _, context, token in trigrams)
    unigrams = Counter((label, None, token) for label, _, token in bigrams)
    base_counts = Counter({"<start>": 1, "<unknown>": 1})
    for _, _, token in unigrams:
        base_counts[token] += discount

    def interpolate(counts, label, context, token, lower_order_prob):
        context_counts = [
            count for key, count in counts.items() if key[:2] == (label, context)
        ]
        discounted = max(counts[label, context, token] - discount, 0)
        return (
            (discounted + discount * len(context_counts) * lower_order_prob)
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    def log_likelihood(label, context, token):
        unigram_prob = interpolate(
            unigrams, label, None, token, base_counts[token] / base_counts.total()
        )
        return math.log(interpolate(bigrams, label, context, token, unigram_prob))

    for row in with_toxicity_score(docs, model).collect():
        doc_bigrams = list(pairwise(padded[row.doc_id][1:]))
        expected = [
            np.mean([log_likelihood(label, *bigram) for bigram in doc_bigrams])
            for label in (0, 1)
        ]
        assert [row.ordinary_log_likelihood, row.toxic_log_likelihood] == pytest.approx(
            expected
        )
    boundary_row = with_toxicity_score(
        docs, replace(model, slope=0.0, intercept=0.0)
    ).first()
    assert (boundary_row.score, boundary_row.predicted) == (0.5, 1)


def test_compiled_quality_score_matches_rules_applied_to_reference_features(spark):
    rows = [
        (1, "WOW! 12 # of of of the, déjà?"),
        (2, generate_text(random.Random(0), 90)),
        (3, "ab cd ef\n" * 9),
        (4, None),
    ]

    def reference_features(text):
        words = words_of(text)
        counts = reference_counts(text)
        n_words, n_chars, n_lines = (
            max(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
        )
        char_classes = (
            string.ascii_uppercase,
            string.digits,
            string.punctuation,
            "#*$%&|<>",
            "!?",
        )
        return [
            *(
                len(words),
                counts["word_chars"] / n_words,
                sum(len(word) <= 3 for word in words) / n_words,
            ),
            *(len(set(words)) / n_words, len(words) / n_lines),
            *(
                sum(map(char_class.__contains__, text or "")) / n_chars
                for char_class in char_classes
            ),
            *(counts["n_repeat_words"] / n_words, counts["n_dup_lines"] / n_lines),
            counts["dup_line_chars"] / max(counts["line_chars"], 1),
            *(counts[f"dup_{size}gram_chars"] / n_chars for size in (5, 10)),
        ]

    features_by_doc = {
        n: set(zip(FEATURE_NAMES, reference_features(text), strict=True))
        for n, text in rows
    }
    weights = {
        feature: math.sin(i)
        for i, feature in enumerate(sorted(set.union(*features_by_doc.values())), 1)
    }
    rules = {
        Rule(((name, ">", value - 1e-9), (name, "<=", value + 1e-9))): weight
        for (name, value), weight in weights.items()
    }
    scored_df = with_quality_score(
        documents(spark, rows), RuleEnsemble(0.3, rules)
    ).select("doc_id", "score")
    expected = {
        n: 1 / (1 + math.exp(-0.3 - sum(map(weights.get, features))))
        for n, features in features_by_doc.items()
    }
    assert dict(scored_df.collect()) == pytest.approx(expected)


def test_small_rule_ensemble_classifies_held_out_documents(spark):
    rng = random.Random(0)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ### "),
        lambda text: text[:40] * 12,
    ]
    texts = [generate_text(rng, rng.randint(30, 150), 5000) for _ in range(360)]
    rows = [
        (n, corruptions[n % 3](text) if n % 4 == 0 else text)
        for n, text in enumerate(texts)
    ]
    docs = documents(
        spark,
        [*rows, (1001, generate_text(rng, 10**5, 10**6)), *EDGE_CASE_ROWS],
        clashing=["score", "statistics"],
    )
    model = fit_rule_ensemble(
        docs, labels(spark, [(n, int(n % 4 > 0)) for n in range(240)]), "label", trees=8
    )
    assert 0 < len(model.weights) < 25
    scored = with_quality_score(docs, model).collect()
    assert len(scored) == docs.count() and all(0 < row.score < 1 for row in scored)
    held_out = [row for row in scored if row.doc_id in range(240, 360)]
    assert sum(row.predicted == (row.doc_id % 4 > 0) for row in held_out) >= 0.95 * len(
        held_out
    )


@pytest.mark.parametrize(
    "rows, marks, score",
    [([], [], None), (EDGE_CASE_ROWS, [], 0.5), (EDGE_CASE_ROWS, [(904, 0)], 1 / 3)],
)
def test_quality_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, rows, marks, score
):
    docs = documents(spark, rows)
    scored = with_quality_score(
        docs, fit_rule_ensemble(docs, labels(spark, marks), "label")
    ).collect()
    assert [(row.score, row.predicted) for row in scored] == [
        (pytest.approx(score), score == 0.5) for _ in rows
    ]


def test_parse_tree_paths_yields_one_rule_per_path():
    tree = """
      If (feature 0 <= 9.5)
       If (feature 0 <= 1.0E-4)
        Predict: 0.0
       Else (feature 0 > 1.0E-4)
        Predict: 1.0
      Else (feature 0 > 9.5)
       Predict: 1.0
    """
    left, left_left, left_right, right = (
        ("words", *condition)
        for condition in (("<=", 9.5), ("<=", 1e-4), (">", 1e-4), (">", 9.5))
    )
    assert list(parse_tree_paths(tree)) == [
        Rule((left,)),
        Rule((left_left,)),
        Rule((left, left_right)),
        Rule((right,)),
    ]
