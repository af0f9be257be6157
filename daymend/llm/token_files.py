"""Store token ids as Arrow files of fixed-length sequences for zero-copy random access during training.

A folder contains one file per range of document ids and a ``manifest`` table that lists the files in
order. Within a file, documents are concatenated and split into rows with these columns:

* ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary;
* ``attention_mask``: a fixed-size list of booleans, false for the padding in a file's last row;
* ``doc_ids`` and ``doc_ends``: the ids and end offsets of the documents that end in the row.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymend.errors import InvalidArgument
from daymend.functions.columns import column
from daymend.llm.arrays import lengths_to_offsets
from daymend.llm.shared_files import (
    open_arrow_reader,
    arrow_writer,
    make_attempt_filename,
)
from daymend.llm.texts import to_bytes_array, iter_slices, text_or_empty
from daymend.llm.tokenizing import (
    ENCODE_BYTES,
    ID_BYTES,
    DocumentTokenizer,
    pack_id_sequences,
)
from daymend.sources.storage import Folder

_MANIFEST_SCHEMA = (
    "shard long, name string, n_documents long, n_sequences long, n_tokens long"
)
_BATCH_TOKENS = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: DocumentTokenizer,
    sequence_length: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write the token ids of all documents in ascending order of integer document id, and return the manifest.

    The texts are range-partitioned in a single shuffle, and each task streams its file in batches.
    The files are committed only once the manifest is written, and a folder that already has a
    manifest is rejected.

    A null or empty text produces only the end id, and a long text spans as many rows as it needs.
    Null document ids sort first. Rows with duplicate ids are all written, ordered by a hash of their
    text. Empty input produces no token files. Other columns are not stored.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if sequence_length < 1 or target.exists("manifest"):
        raise InvalidArgument(
            f"sequences need a length, and {folder} must not hold token files yet"
        )
    target.create()
    location = target.location
    schema = _file_schema(sequence_length, tokenizer.id_limit)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        encode = tokenizer.encoder()
        documents = (
            document
            for batch in chain([first_batch], batches)
            for row_slice in iter_slices(batch["text"], ENCODE_BYTES)
            for document in zip(
                batch["doc_id"][row_slice].to_pylist(),
                to_bytes_array(encode(batch["text"][row_slice])),
            )
        )
        entry = {"shard": shard, "name": make_attempt_filename(f"tokens-{shard:06}")}
        totals = np.zeros(3, np.int64)
        with arrow_writer(f"{location}/{entry['name']}", schema) as writer:
            for sequences in _sequence_batches(documents, schema):
                writer.write_batch(sequences)
                totals += (
                    len(sequences["doc_ids"].values),
                    len(sequences),
                    sequences["attention_mask"].values.true_count,
                )
        yield pa.RecordBatch.from_pylist(
            [entry | dict(zip(("n_documents", "n_sequences", "n_tokens"), totals))]
        )

    texts = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shard, _MANIFEST_SCHEMA)
    )
    # The unpartitioned window is cheap because there is only one row per file.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    shards.withColumn("start", cumulative_tokens - F.col("n_tokens")).write.parquet(
        target.path("manifest")
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per file with its shard number, name, counts and global token offset (``start``)."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        Folder(spark, folder).path("manifest")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents in a folder as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, excluding padding.
    """
    location = Folder(spark, folder).location
    manifest = read_manifest(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from TokenFile(f"{location}/{entry['name']}").documents(
                entry["start"]
            )

    repartitioned_df = manifest.repartition(max(1, manifest.count()))
    return repartitioned_df.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for one file of sequences, for use in a Spark task or a training data loader."""

    def __init__(self, location: str):
        self._reader = open_arrow_reader(location)
        self._length = self._reader.schema.field("input_ids").type.list_size
        self._batch_rows = _batch_rows(self._length)

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return last_batch_index * self._batch_rows + len(
            self._reader.get_batch(last_batch_index)
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the file."""
        batch_index, row = divmod(range(len(self))[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches of the file's documents and their token ids, with offsets counted from ``start``."""
        carryover = np.zeros(0, "<u4")
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            rows = batch["doc_ends"].value_parent_indices().to_numpy()
            ends = (
                len(carryover)
                + rows * self._length
                + batch["doc_ends"].flatten().to_numpy()
            )
            bounds = np.append(0, ends)
            tokens = np.concatenate(
                [carryover, batch["input_ids"].flatten().to_numpy()], dtype="<u4"
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pack_id_sequences(tokens, np.diff(bounds)),
                }
            )
            start = start + bounds[-1]
            carryover = tokens[bounds[-1] :]


def _file_schema(sequence_length: int, id_limit: int) -> pa.Schema:
    return pa.schema(
        {
            "input_ids": pa.list_(
                pa.uint16() if id_limit <= 2**16 else pa.uint32(), sequence_length
            ),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
    )


def _batch_rows(sequence_length: int) -> int:
    return max(1, _BATCH_TOKENS // sequence_length)


def _sequence_batches(
    documents: Iterable[tuple[int | None, bytes]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of documents into equal-sized record batches. The last batch may be smaller."""
    sequence_length = schema.field("input_ids").type.list_size
    batch_tokens = sequence_length * _batch_rows(sequence_length)
    buffer, doc_ids, ends = bytearray(), [], []
    for doc_id, ids in documents:
        buffer += ids
        doc_ids.append(doc_id)
        ends.append(len(buffer) // ID_BYTES)
        while len(buffer) >= batch_tokens * ID_BYTES:
            n_complete = bisect_right(ends, batch_tokens)
            yield _build_sequence_batch(
                buffer[: batch_tokens * ID_BYTES],
                doc_ids[:n_complete],
                ends[:n_complete],
                schema,
            )
            del buffer[: batch_tokens * ID_BYTES]
            doc_ids, ends = doc_ids[n_complete:], [
                end - batch_tokens for end in ends[n_complete:]
            ]
    if buffer:
        yield _build_sequence_batch(buffer, doc_ids, ends, schema)


def _build_sequence_batch(
    ids: bytearray, doc_ids: list[int | None], ends: list[int], schema: pa.Schema
) -> pa.RecordBatch:
    list_type = schema.field("input_ids").type
    tokens = np.frombuffer(ids, "<u4").astype(list_type.value_type.to_pandas_dtype())
    padding = (0, -len(tokens) % list_type.list_size)
    tokens, mask = np.pad(tokens, padding), np.pad(np.ones(len(tokens), bool), padding)
    rows, last_positions = np.divmod(np.array(ends, np.int64) - 1, list_type.list_size)
    row_offsets = lengths_to_offsets(
        np.bincount(rows, minlength=len(tokens) // list_type.list_size)
    ).astype(np.int32)
    columns = [
        pa.FixedSizeListArray.from_arrays(pa.array(tokens), list_type.list_size),
        pa.FixedSizeListArray.from_arrays(pa.array(mask), list_type.list_size),
        pa.ListArray.from_arrays(row_offsets, pa.array(doc_ids, pa.int64())),
        pa.ListArray.from_arrays(row_offsets, pa.array(last_positions + 1, pa.int32())),
    ]
    return pa.record_batch(columns, schema=schema)
