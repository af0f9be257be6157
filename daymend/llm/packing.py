"""Pack tokenised documents into as few training sequences as possible, without splitting short documents.

The planner only needs the length histogram, so the whole corpus is packed as one bin-packing problem.
The plan assigns the n-th piece of each length to a sequence, and Spark ranks the pieces within each length.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymend.errors import InvalidArgument
from daymend.functions.columns import column
from daymend.llm.memory import SMALL_BATCH_CONF
from daymend.llm.packing_plan import Pattern, plan_sequences
from daymend.llm.tokenizing import ID_BYTES, DocumentTokenizer, with_token_ids
from daymend.operators.ordered import BLOCK, with_row_number
from daymend.session import create_report_df, scoped_settings, get_shuffle_partitions
from daymend.sources.scratch import materialize

MAX_LENGTH = 4096

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, times long, first_sequence long, first_offset long"


def chunk_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    max_length: int = MAX_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents and split those longer than ``max_length`` into full-length pieces and a remainder.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``.
    A null or empty text yields one piece containing only the end token. Each row is treated as a
    separate document, even if its id is null or duplicated. Other columns are dropped.
    """
    if max_length < 1:
        raise InvalidArgument("a sequence must have room for a token")
    texts = docs.select(column(id_col).alias("doc_id"), column(text_col).alias("text"))
    n_tokens = (F.length("ids") / ID_BYTES).cast("long")
    starts = F.posexplode(F.sequence(F.lit(0), n_tokens - 1, F.lit(max_length))).alias(
        "piece", "start"
    )
    return (
        with_token_ids(texts, tokenizer)
        .select("doc_id", "ids", starts)
        .select(
            "doc_id",
            "piece",
            "start",
            F.least(n_tokens - F.col("start"), F.lit(max_length)).alias("length"),
            F.substring(
                "ids",
                (F.col("start") * ID_BYTES + 1).cast("int"),
                max_length * ID_BYTES,
            ).alias("ids"),
        )
    )


def pack_pieces(pieces: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each piece. ``length`` must be between 1 and ``max_length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length
    are ranked by content, so the result does not depend on row order, and duplicate rows each get
    their own slot. Empty input returns no rows. Other columns are preserved and must be sortable.
    """
    # Materialising triggers tokenisation if the pieces come from chunk_documents.
    with scoped_settings(pieces.sparkSession, SMALL_BATCH_CONF):
        pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    is_valid_length = F.col("length").between(1, max_length)
    counts = dict(
        pieces.groupBy(F.when(is_valid_length, F.col("length"))).count().collect()
    )
    if None in counts:
        raise InvalidArgument(
            f"{counts[None]} pieces have no length from 1 to {max_length}"
        )
    slots = create_report_df(
        pieces.sparkSession,
        _iter_slots(plan_sequences(counts, max_length)),
        _SLOT_SCHEMA,
    )

    # Most pieces may share one length, so rank each length across many hash buckets to avoid skew.
    piece_struct = F.struct(*map(column, pieces.columns))
    hashed = pieces.select(
        "length", piece_struct.alias("piece"), F.xxhash64(piece_struct).alias("hash")
    )
    bucketed = hashed.withColumn(
        BLOCK, F.pmod("hash", F.lit(get_shuffle_partitions(pieces.sparkSession)))
    )
    ranked = with_row_number(bucketed, ["length"], ["hash", "piece"], "rank")

    # The plan is safe to broadcast: it has only a few rows per length, regardless of the number of pieces.
    slot_index = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter((slot_index >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "piece.*",
            (
                F.col("first_sequence")
                + F.call_function("div", slot_index, F.col("times"))
            ).alias("sequence_id"),
            (
                F.col("first_offset") + slot_index % F.col("times") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces.

    Null and duplicate document ids are preserved, and an empty text contributes only its end token. Row size is bounded
    by the sequence length, regardless of document length. Empty input returns no rows. Other columns are dropped.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        F.col("parts.ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _iter_slots(plan: Sequence[tuple[Pattern, int]]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_SCHEMA`` row per length in each pattern, mapping a range of piece ranks to sequences and offsets."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, repeats in pattern:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += repeats * n_sequences
            yield length, first_rank, assigned_counts[
                length
            ] + 1, repeats, first_sequence, offset
            offset += repeats * length
        first_sequence += n_sequences
