"""Quality scoring with a sparse rule ensemble over text features (RuleFit; Friedman and Popescu, 2008).

Candidate rules come from a random forest of shallow trees: every root-to-node path is a conjunction
of threshold conditions. Lasso-penalized logistic regression then selects a small subset. The model is
a short, human-readable rule list, and scoring is a single Spark expression.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.llm.arrays import distinct_rows, lengths_to_run_ids, sum_runs
from daymend.llm.labelled import sample_labelled_docs, with_prediction
from daymend.llm.lasso import fit_lasso
from daymend.llm.repetition import count_bytes, measure_repetition
from daymend.llm.texts import (
    make_temp_column_name,
    split_words,
    text_or_empty,
    with_computed_columns,
)
from daymend.session import cached
from daymend.sources.scratch import ScratchSpace

FEATURE_NAMES = (
    *("words", "mean_word_length", "short_words", "distinct_words", "words_per_line"),
    *("capitals", "digits", "punctuation", "symbols", "exclamations"),
    *(
        "repeat_words",
        "dup_lines",
        "dup_line_chars",
        "dup_5gram_chars",
        "dup_10gram_chars",
    ),
)

_BRANCH_PATTERN = re.compile(r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of ``(feature, operator, threshold)`` conditions, where the operator is ``<=`` or ``>``."""

    conditions: tuple[tuple[str, str, float], ...]

    def holds(self, features: Column | np.ndarray) -> Column | np.ndarray:
        """Evaluate the rule on an array column or a matrix with one row per feature, in :data:`FEATURE_NAMES` order."""
        comparisons = (
            (features[FEATURE_NAMES.index(name)], op, threshold)
            for name, op, threshold in self.conditions
        )
        return reduce(
            and_,
            (
                value > threshold if op == ">" else value <= threshold
                for value, op, threshold in comparisons
            ),
        )

    def __str__(self) -> str:
        return " and ".join(
            f"{name} {op} {threshold:.4g}" for name, op, threshold in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of good quality are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a column expression over an array in :data:`FEATURE_NAMES` order."""
        terms = [
            F.when(rule.holds(features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        lines = (f"{weight:+.3f} if {rule}" for rule, weight in self.weights.items())
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_docs: int = 20_000,
    trees: int = 24,
    depth: int = 3,
    penalty: float = 0.002,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``max_training_docs`` documents selected by :func:`sample_labelled_docs`.

    Feature extraction and forest training run in Spark. The lasso is fitted on the driver, which
    collects only the sample's labels and features: at most ``max_training_docs`` short numeric rows.

    If the sample is missing either class, the model has no rules and predicts the smoothed
    proportion of label 1, which is 0.5 when there are no labels at all.
    """
    sample = sample_labelled_docs(
        docs, labels, label_col, max_training_docs, id_col, text_col
    )
    with ScratchSpace(docs.sparkSession, "quality") as scratch:
        features_df = scratch.keep(
            _with_features(sample, "text", "statistics").select("label", "statistics")
        )
        # Sort the bounded sample deterministically, because the forest's random sampling depends on row order.
        sorted_df = features_df.coalesce(1).sortWithinPartitions("statistics", "label")
        with cached(sorted_df) as train_df:
            n_positive, n_total = train_df.agg(
                F.count_if(F.col("label") == 1), F.count("*")
            ).first()
            rules = (
                _generate_candidate_rules(train_df, trees, depth)
                if 0 < n_positive < n_total
                else []
            )
            if not rules:
                return RuleEnsemble(
                    math.log((n_positive + 1) / (n_total - n_positive + 1)), {}
                )
            return _select_rules(train_df, rules, penalty)


def with_quality_score(
    docs: DataFrame, model: RuleEnsemble, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` to every row, using only its text and without a shuffle.

    Null and empty texts are scored with all features set to 0, and long texts are not truncated.
    Duplicate rows and rows with null ids are scored independently. A score of exactly 0.5
    predicts 1. Existing columns are preserved unless an output column has the same name.
    """
    features_col = make_temp_column_name("statistics")
    return with_prediction(
        _with_features(docs, text_col, features_col),
        model.probability(F.col(features_col)),
    ).drop(features_col)


def _with_features(docs: DataFrame, text_col: str, output_col: str) -> DataFrame:
    def extract_features(texts: pa.Array) -> dict[str, list]:
        features = _compute_features(texts)
        return {
            output_col: np.column_stack(
                [features[name] for name in FEATURE_NAMES]
            ).tolist()
        }

    return with_computed_columns(
        docs,
        text_or_empty(text_col),
        lambda: extract_features,
        f"{output_col} array<double>",
    )


def _compute_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute :data:`FEATURE_NAMES`. All but the lengths are fractions of a text's words, characters or lines."""
    words = split_words(texts)
    counts = measure_repetition(texts, words)
    n_words, word_chars, n_lines, line_chars = (
        np.maximum(counts[name], 1)
        for name in ("n_words", "word_chars", "n_lines", "line_chars")
    )
    is_short = pc.utf8_length(words.vocabulary).to_numpy() <= 3
    (text_indices, _), _ = distinct_rows(
        [lengths_to_run_ids(words.lengths), words.codes]
    )
    char_classes = {
        "capitals": ascii_uppercase,
        "digits": digits,
        "punctuation": punctuation,
        "exclamations": "!?",
    }
    return {
        "words": words.lengths,
        "mean_word_length": counts["word_chars"] / n_words,
        "short_words": sum_runs(is_short[words.codes], words.lengths) / n_words,
        "distinct_words": np.bincount(text_indices, minlength=len(texts)) / n_words,
        "words_per_line": words.lengths / n_lines,
        **{
            name: count_bytes(texts, chars.encode()) / word_chars
            for name, chars in char_classes.items()
        },
        "symbols": counts["n_symbols"] / word_chars,
        "repeat_words": counts["n_repeat_words"] / n_words,
        "dup_lines": counts["n_dup_lines"] / n_lines,
        "dup_line_chars": counts["dup_line_chars"] / line_chars,
        "dup_5gram_chars": counts["dup_5gram_chars"] / word_chars,
        "dup_10gram_chars": counts["dup_10gram_chars"] / word_chars,
    }


def _generate_candidate_rules(
    train_df: DataFrame, trees: int, depth: int
) -> list[Rule]:
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=64, minInstancesPerNode=3, seed=0
    )
    forest = classifier.fit(
        train_df.select("label", array_to_vector(F.col("statistics")).alias("features"))
    )
    return sorted(
        {rule for tree in forest.trees for rule in parse_tree_paths(tree.toDebugString)}
    )


def parse_tree_paths(debug_string: str) -> Iterator[Rule]:
    """Yield a rule for each root-to-node path in a tree's ``toDebugString``, where indentation encodes depth."""
    path: dict[int, tuple[str, str, float]] = {}
    for indent, feature, op, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = FEATURE_NAMES[int(feature)], op, float(threshold)
        # For the same feature and operator, the deeper threshold is the tighter one.
        tightest = {condition[:2]: condition for condition in path.values()}
        yield Rule(tuple(sorted(tightest.values())))


def _select_rules(
    train_df: DataFrame, rules: Sequence[Rule], penalty: float
) -> RuleEnsemble:
    sample = train_df.toArrow()
    features = (
        pc.list_flatten(sample["statistics"])
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
        .T
    )
    # Among rules that match the same rows the lasso keeps the first, so put shorter rules first.
    rules = sorted(rules, key=lambda rule: len(rule.conditions))
    indicators = np.column_stack(
        [sample["label"].to_numpy() == 1, *(rule.holds(features) for rule in rules)]
    )
    # Collapse rows with the same label and rule matches into one weighted example.
    examples, counts = np.unique(indicators, axis=0, return_counts=True)
    intercept, weights = fit_lasso(examples[:, 1:], examples[:, 0], counts, penalty)
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights.tolist()) if weight},
    )
