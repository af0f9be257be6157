"""Toxicity scoring with two Kneser-Ney language models, one for toxic and one for non-toxic text.

Words are lower-cased and split into stem and suffix tokens, so that an insult seen in many
inflections is recognised in an unseen one. Both models are pruned, interpolated bigram models over
these subword tokens (``piece`` in column names). For each class:

    P(w | h) = max(n(h, w) - D, 0) / n(h, .) + backoff(h) P(w)
    P(w)     = max(n(w) - D, 0) / n(.)       + backoff S(w)

Every n is a continuation count, the number of distinct tokens that precede an n-gram, so duplicate
texts count only once. An n-gram keeps its class-specific counts only if they differ significantly
between the classes. All other counts, and the discounted mass, go to the shared distribution S.
Rare n-grams are therefore about equally likely in both models and cannot dominate the score.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.llm.arrays import lengths_to_offsets, sum_runs
from daymend.llm.labelled import sample_labelled_docs, get_valid_labels, with_prediction
from daymend.llm.texts import (
    BoundedCache,
    to_bytes_array,
    iter_slices,
    text_or_empty,
    with_computed_columns,
)
from daymend.sources.scratch import ScratchSpace

CLASSES = (0, 1)
UNKNOWN, START = "<unknown>", "<start>"

_STEM_LENGTH = 4
_WORD_PATTERN = re.compile(r"[^\W_]+")
_OCCURRENCE_SCHEMA = "label int, before string, context string, piece string, new_pair boolean, new_piece boolean"


@dataclass(frozen=True)
class ToxicityOptions:
    """Training options for the toxicity model.

    At most ``max_docs_per_class`` labelled documents are read per class. An n-gram keeps its
    class-specific counts if it is at least ``min_ratio`` times as frequent in one class, by both
    continuation count and document frequency, and the log-likelihood ratio statistics reach their
    thresholds. The defaults correspond to p = 0.0001 and p = 0.001. The model is serialised with
    each task and holds every such n-gram in the sample, plus every token whose continuation count
    is greater than one.
    """

    max_docs_per_class: int = 3000
    discount: float = 0.75
    min_ratio: float = 6.0
    min_context_evidence: float = 15.1
    min_document_evidence: float = 10.8


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models, as arrays with one row per class, and the logistic calibration parameters."""

    vocabulary: Sequence[str]
    unigrams: np.ndarray
    backoffs: np.ndarray
    pairs: np.ndarray
    pair_shares: np.ndarray
    slope: float = 0.0
    intercept: float = float("-inf")

    def probabilities(
        self, context_ids: np.ndarray, token_ids: np.ndarray
    ) -> list[np.ndarray]:
        """Return P(token | context) for each class. Both arguments hold vocabulary indices."""
        keys = context_ids * len(self.vocabulary) + token_ids
        positions = np.searchsorted(self.pairs, keys)
        matched = np.flatnonzero(self.pairs[positions] == keys)
        probs = [
            self.backoffs[label][context_ids] * self.unigrams[label][token_ids]
            for label in CLASSES
        ]
        for label in CLASSES:
            probs[label][matched] += self.pair_shares[label][positions[matched]]
        return probs

    def scorer(self) -> Callable[[pa.Array], dict[str, np.ndarray]]:
        """Build a function that computes the mean log-likelihoods of texts. Call this once per task."""
        token_to_id = {
            token: token_id.to_bytes(4, "little")
            for token_id, token in enumerate(self.vocabulary)
        }
        unknown_id = token_to_id[UNKNOWN]
        start_id = self.vocabulary.index(START)
        word_cache = BoundedCache(
            lambda word: b"".join(
                [token_to_id.get(token, unknown_id) for token in split_subwords(word)]
            )
        )

        def score_texts(texts: pa.Array) -> dict[str, np.ndarray]:
            encoded = [
                b"".join(map(word_cache.__getitem__, text.split()))
                for text in to_bytes_array(texts)
            ]
            lengths = np.array([len(text) // 4 for text in encoded])
            token_ids = np.frombuffer(b"".join(encoded), "<u4").astype(np.int64)
            context_ids = np.roll(token_ids, 1)
            context_ids[lengths_to_offsets(lengths)[:-1][lengths > 0]] = start_id
            ordinary, toxic = (
                sum_runs(np.log(probs), lengths) / np.maximum(lengths, 1)
                for probs in self.probabilities(context_ids, token_ids)
            )
            return {
                "n_pieces": lengths,
                "ordinary_log_likelihood": ordinary,
                "toxic_log_likelihood": toxic,
            }

        return score_texts


def split_subwords(text: bytes) -> list[str]:
    """Split the alphanumeric words of UTF-8 text into stems and suffixes. Suffixes start with a hyphen."""
    tokens = []
    for word in _WORD_PATTERN.findall(text.decode(errors="replace").lower()):
        tokens += (
            (word[:_STEM_LENGTH], "-" + word[_STEM_LENGTH:])
            if len(word) > _STEM_LENGTH
            else (word,)
        )
    return tokens


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    options: ToxicityOptions = ToxicityOptions(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit and calibrate the model on a bounded per-class sample drawn by :func:`sample_labelled_docs`.

    If either class has no text that contains a word, the model stays uncalibrated and every score is 0.
    """
    labelled_docs = sample_labelled_docs(
        docs,
        labels,
        label_col,
        options.max_docs_per_class,
        id_col,
        text_col,
        per_class=True,
    )
    with ScratchSpace(docs.sparkSession, "toxicity") as scratch:
        sample = scratch.keep(labelled_docs.select("label", "text"))
        sample_counts = _count_per_class(sample)
        model = _fit_language_models(scratch, sample, sample_counts, options)
        scored = _with_likelihoods(sample, model, "text").filter(F.col("n_pieces") > 0)
        calibration_data = (
            scored.select("label", _log_likelihood_ratio().alias("contrast"))
            .toArrow()
            .sort_by("contrast")
        )
    sample_labels = calibration_data["label"].to_numpy()
    log_ratios = calibration_data["contrast"].to_numpy()
    if len(np.unique(sample_labels)) < len(CLASSES):
        return model
    # Reweight the class-balanced sample to match the original class distribution.
    weights = (
        _count_per_class(get_valid_labels(labels, label_col, id_col)) / sample_counts
    )[sample_labels]
    slope, intercept = _fit_platt_scaling(log_ratios, sample_labels, weights)
    return replace(model, slope=slope, intercept=intercept)


def with_toxicity_score(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` to every row, using only its text and without a shuffle.

    Also adds the diagnostic columns ``n_pieces`` (the token count), ``toxic_log_likelihood`` and
    ``ordinary_log_likelihood`` (both per-token means).

    Text that is null, empty or has no letters or digits scores 0. Long texts are not truncated.
    Duplicate rows and rows with null ids are scored independently, and a score of exactly 0.5
    predicts 1. Input columns are preserved unless an output column of the same name overwrites them.
    """
    probability = 1 / (
        1 + F.exp(-(model.slope * _log_likelihood_ratio() + model.intercept))
    )
    scored = _with_likelihoods(docs, model, text_col)
    return with_prediction(
        scored, F.when(F.col("n_pieces") > 0, probability).otherwise(0.0)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Drop rows predicted to be toxic, preserving the input columns regardless of their names.

    Null and empty texts are kept, and long texts are not truncated. A score of exactly 0.5 is dropped.
    Duplicate rows and rows with null ids are evaluated independently. Empty input gives an empty result.
    """
    wrapped = docs.select(
        F.struct("*").alias("row"), text_or_empty(text_col).alias("text")
    )
    return (
        with_toxicity_score(wrapped, model)
        .filter(F.col("predicted") == 0)
        .select("row.*")
    )


def _with_likelihoods(
    docs: DataFrame, model: ToxicityModel, text_col: str
) -> DataFrame:
    output_schema = (
        "n_pieces long, toxic_log_likelihood double, ordinary_log_likelihood double"
    )
    return with_computed_columns(
        docs, text_or_empty(text_col), model.scorer, output_schema
    )


def _log_likelihood_ratio() -> Column:
    return F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood")


def _count_per_class(df: DataFrame) -> np.ndarray:
    return np.array(
        df.agg(*(F.count_if(F.col("label") == label) for label in CLASSES)).first()
    )


def _extract_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one trigram per token, flagging the first occurrence of each bigram and token in a document."""
    column_names = [field.split()[0] for field in _OCCURRENCE_SCHEMA.split(", ")]
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            columns = {name: [] for name in column_names}
            for label, text in zip(
                batch["label"][row_slice].to_pylist(),
                to_bytes_array(batch["text"][row_slice]),
            ):
                tokens = split_subwords(text)
                padded = [START, START, *tokens]
                columns["label"] += [label] * len(tokens)
                columns["before"] += padded[:-2]
                columns["context"] += padded[1:-1]
                columns["piece"] += tokens
                columns["new_pair"] += _flag_first_occurrences(zip(padded[1:], tokens))
                columns["new_piece"] += _flag_first_occurrences(tokens)
            if columns["label"]:
                yield pa.record_batch(
                    columns | {"label": pa.array(columns["label"], pa.int32())}
                )


def _flag_first_occurrences(values) -> list[bool]:
    first_index = {}
    return [first_index.setdefault(value, i) == i for i, value in enumerate(values)]


def _fit_language_models(
    scratch: ScratchSpace,
    sample: DataFrame,
    n_docs: np.ndarray,
    options: ToxicityOptions,
) -> ToxicityModel:
    """Count n-grams in Spark and build both language models.

    Columns ``n0`` and ``n1`` are continuation counts; ``docs0`` and ``docs1`` are document frequencies.
    """

    def sum_by_class(
        prefix: str, value_for_label: Callable[[int], Column]
    ) -> list[Column]:
        return [
            F.sum(value_for_label(label)).alias(f"{prefix}{label}") for label in CLASSES
        ]

    def mask_by_label(value: Column) -> Callable[[int], Column]:
        return lambda label: F.when(F.col("label") == label, value).otherwise(0)

    bigrams = scratch.keep(
        sample.mapInArrow(_extract_occurrences, _OCCURRENCE_SCHEMA)
        .groupBy("label", "before", "context", "piece")
        .agg(
            F.count_if("new_pair").alias("pair_docs"),
            F.count_if("new_piece").alias("piece_docs"),
        )
        .groupBy("context", "piece")
        .agg(
            *sum_by_class("n", mask_by_label(F.lit(1))),
            *sum_by_class("docs", mask_by_label(F.col("pair_docs"))),
            *sum_by_class("piece_docs", mask_by_label(F.col("piece_docs"))),
        )
    )
    unigrams = scratch.keep(
        bigrams.groupBy("piece").agg(
            *sum_by_class("n", lambda label: F.least(F.col(f"n{label}"), F.lit(1))),
            *sum_by_class("docs", lambda label: F.col(f"piece_docs{label}")),
            *sum_by_class("pairs", lambda label: F.col(f"n{label}")),
        )
    )
    totals = unigrams.agg(
        *(
            F.coalesce(F.sum(name), F.lit(0))
            for name in ("n0", "n1", "pairs0", "pairs1")
        )
    ).first()
    unigram_totals, bigram_totals = np.array(totals).reshape(2, 2)

    selected_unigrams, selected_bigrams = (
        _select_discriminative_ngrams(counts, ngram_totals, n_docs, options)
        for counts, ngram_totals in (
            (unigrams, unigram_totals),
            (bigrams, bigram_totals),
        )
    )
    context_bigrams = bigrams.filter(
        F.col("context").isin(selected_bigrams["context"].unique().to_pylist())
    )
    context_totals = (
        context_bigrams.groupBy("context")
        .agg(*sum_by_class("n", lambda label: F.col(f"n{label}")))
        .toArrow()
    )
    pooled = unigrams.select("piece", (F.col("n0") + F.col("n1")).alias("n")).filter(
        F.col("n") > 1
    )
    return _build_interpolated_model(
        pooled.toArrow(),
        selected_unigrams,
        selected_bigrams,
        context_totals,
        unigram_totals,
        options.discount,
    )


def _select_discriminative_ngrams(
    counts: DataFrame, totals: np.ndarray, n_docs: np.ndarray, options: ToxicityOptions
) -> pa.Table:
    """Return the n-grams that differ significantly between classes in both continuation count and document frequency."""

    def g_statistic(prefix: str, class_totals: np.ndarray) -> Column:
        observed = [F.col(f"{prefix}{label}") for label in CLASSES]
        rates = [
            count / float(max(total, 1)) for count, total in zip(observed, class_totals)
        ]
        pooled_rate = (observed[0] + observed[1]) / float(max(class_totals.sum(), 1))
        statistic = 2 * sum(
            F.coalesce(count * F.log(rate / pooled_rate), F.lit(0))
            for count, rate in zip(observed, rates)
        )
        return F.when(
            F.greatest(*rates) >= options.min_ratio * F.least(*rates), statistic
        ).otherwise(0)

    significant = counts.filter(
        (g_statistic("n", totals) >= options.min_context_evidence)
        & (g_statistic("docs", n_docs) >= options.min_document_evidence)
    )
    return significant.toArrow().sort_by(
        [(name, "ascending") for name in counts.columns]
    )


def _build_interpolated_model(
    pooled: pa.Table,
    unigrams: pa.Table,
    bigrams: pa.Table,
    contexts: pa.Table,
    totals: np.ndarray,
    discount: float,
) -> ToxicityModel:
    token_columns = (
        pooled["piece"],
        unigrams["piece"],
        bigrams["piece"],
        bigrams["context"],
    )
    vocabulary = sorted(
        {UNKNOWN, START}.union(*(tokens.to_pylist() for tokens in token_columns))
    )
    vocab_size = len(vocabulary)

    def to_token_ids(tokens: pa.ChunkedArray) -> np.ndarray:
        return (
            pc.index_in(tokens, pa.array(vocabulary, tokens.type))
            .to_numpy()
            .astype(np.int64)
        )

    def get_counts(table: pa.Table) -> np.ndarray:
        return np.array([table[f"n{label}"].to_numpy() for label in CLASSES], float)

    class_mass = np.zeros((len(CLASSES), vocab_size))
    class_mass[:, to_token_ids(unigrams["piece"])] = np.maximum(
        get_counts(unigrams) - discount, 0
    )
    shared_mass = np.ones(vocab_size)
    shared_mass[to_token_ids(pooled["piece"])] = pooled["n"].to_numpy()
    shared_mass[to_token_ids(unigrams["piece"])] = np.minimum(
        get_counts(unigrams), discount
    ).sum(axis=0)
    shared_mass[vocabulary.index(UNKNOWN)] += max(
        0, totals.sum() - class_mass.sum() - shared_mass.sum()
    )
    class_mass /= np.maximum(totals, 1)[:, None]
    unigram_probs = (
        class_mass
        + (1 - class_mass.sum(axis=1, keepdims=True)) * shared_mass / shared_mass.sum()
    )

    context_totals = np.ones((len(CLASSES), vocab_size))
    context_totals[:, to_token_ids(contexts["context"])] = np.maximum(
        get_counts(contexts), 1
    )
    context_ids = to_token_ids(bigrams["context"])
    discounted_probs = (
        np.maximum(get_counts(bigrams) - discount, 0) / context_totals[:, context_ids]
    )
    backoffs = np.array(
        [
            1 - np.bincount(context_ids, discounted_probs[label], vocab_size)
            for label in CLASSES
        ],
        float,
    )
    keys = context_ids * vocab_size + to_token_ids(bigrams["piece"])
    order = np.argsort(keys)
    # Append a sentinel greater than any key, so that searchsorted always returns a valid index.
    return ToxicityModel(
        vocabulary,
        unigram_probs,
        backoffs,
        np.append(keys[order], vocab_size * vocab_size),
        discounted_probs[:, order],
    )


def _fit_platt_scaling(
    log_ratios: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept with damped Newton steps. Label smoothing keeps them finite for separable classes."""
    class_sizes = np.bincount(labels, weights)
    targets = np.where(
        labels, (class_sizes[1] + 1) / (class_sizes[1] + 2), 1 / (class_sizes[0] + 2)
    )
    features = np.column_stack([log_ratios, np.ones(len(log_ratios))])

    def loss(params: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ params) - targets * (features @ params)
        )

    params = np.zeros(2)
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -features @ params))
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (probs - targets)))
        params = min(
            (params - step * scale for scale in (1, 0.5, 0.1, 0.01, 0)), key=loss
        )
    return float(params[0]), float(params[1])
