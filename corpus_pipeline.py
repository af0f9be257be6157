"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents.parquet`` and ``labels.parquet``. Its output is written to Parquet and read back as the
next stage's ``docs``. All stages except the last preserve the input columns, including extra ones.
Every stage reads long texts without truncation, treats each row as a separate document regardless of
its id, and returns no rows for empty input. See each stage for how it handles nulls, empty texts and ties.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymend.llm.exact_dedup import drop_exact_duplicates
from daymend.llm.jaccard import drop_near_duplicates
from daymend.llm.packing import chunk_documents, pack_pieces
from daymend.llm.queries import read_table, build_toxicity_model, build_word_tokenizer
from daymend.llm.secret_scan import mask_secrets
from daymend.llm.toxicity import drop_toxic
from daymend.sources.scratch import ScratchSpace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop scores >= 0.5. Texts without words are kept."""
    return drop_toxic(
        docs, build_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest. One null or blank text is kept."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles).

    Texts without words are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping rows. Null texts stay null, and ``n_chars`` is updated for modified texts."""
    return mask_secrets(
        docs, length_col="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ids and its position in a sequence of at most 4,096 tokens.

    A null or empty text yields one chunk containing only the EOS token. Length ties are broken by content.
    """
    return pack_pieces(
        chunk_documents(docs, build_word_tokenizer()).withColumn(
            "ids_crc32", F.crc32("ids")
        )
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, cleaning up each stage's output once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = ScratchSpace(spark, name)
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.close()
        previous_scratch = scratch
    return docs
