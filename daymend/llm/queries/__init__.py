"""Predefined queries that run each operator on a directory's ``documents``, ``labels`` and ``benchmark`` tables.

Each query takes ``(spark, data_dir)``. Token ids are returned as checksums to keep results small
and comparable. Vocabulary files are loaded from the directory set by ``TOKENIZER_DIR``.
Queries that can be expressed in plain SQL have an equivalent ``NAME.sql`` alongside, in DuckDB's dialect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymend.llm.byte_bpe import encode_texts, read_ranks
from daymend.llm.collocations import find_collocations, get_top_collocations
from daymend.llm.decontamination import find_contamination
from daymend.llm.exact_dedup import find_exact_duplicates
from daymend.llm.jaccard import find_near_duplicate_groups
from daymend.llm.labelled import in_fold
from daymend.llm.language_model import score_documents
from daymend.llm.packing import chunk_documents, pack_pieces
from daymend.llm.quality_classifier import fit_rule_ensemble, with_quality_score
from daymend.llm.repetition import with_repetition_verdict
from daymend.llm.secret_scan import (
    PATTERN_KINDS,
    SecretScanner,
    format_spans,
    with_secret_spans,
)
from daymend.llm.token_files import read_token_files, write_token_files
from daymend.llm.tokenizing import ID_BYTES, DocumentTokenizer, tokenizer_file
from daymend.llm.toxicity import ToxicityModel, fit_toxicity_model, with_toxicity_score
from daymend.sources.scratch import create_scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, stored as either a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_word_tokenizer() -> DocumentTokenizer:
    """Build the tokenizer for sequence packing and token files, with 1 as the end-of-document id."""
    return DocumentTokenizer(tokenizer_file("word_bpe_49k.json"), end_id=1)


def build_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model, holding out the labels of one fifth of the ids."""
    return fit_toxicity_model(docs, labels.filter(~_is_toxicity_holdout()))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of at most 4,096 tokens."""
    chunks = chunk_documents(_read_texts(spark, data_dir), build_word_tokenizer())
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with a 10% holdout."""
    return score_documents(_read_texts(spark, data_dir), held_out=in_fold(0, 10))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained with one third of the ids held out."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(1, 3)
    model = fit_rule_ensemble(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return with_quality_score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at 0.85 Jaccard similarity of 4-word shingles."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=4, threshold=0.85
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE ids and of the decoded bytes."""
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encode_texts(_read_texts(spark, data_dir), ranks, decode=True).select(
        "doc_id",
        (F.length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files to a scratch directory and read back each document's offset, length and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    write_token_files(_read_texts(spark, data_dir), output_dir, build_word_tokenizer())
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its mean log-likelihood under each class."""
    docs = _read_texts(spark, data_dir)
    scored = with_toxicity_score(
        docs, build_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        "predicted",
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest of known secret pattern matches, plus the spans of all findings.

    A known pattern's span covers the whole match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return with_secret_spans(
        _read_texts(spark, data_dir), SecretScanner(whole_matches=True)
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the copy retained when deduplicating texts that differ only in whitespace."""
    decisions = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return decisions.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the repetition filter."""
    verdicts = with_repetition_verdict(_read_texts(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "broken_rules")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2 to 5 words that occur at least 100 times."""
    return get_top_collocations(
        find_collocations(read_table(spark, data_dir, "documents"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a digest of the matched item ids."""
    return find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_toxicity_holdout() -> Column:
    return in_fold(0, 5)
