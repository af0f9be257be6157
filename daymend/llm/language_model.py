"""Score documents with an n-gram language model.

:func:`score_documents` trains on some or all of the documents it scores and does not persist the model.
:func:`train_language_model` saves a model to a folder so that later jobs can score other texts.

Every word and n-gram in the training data is stored in a sharded trie, so the model never has to
fit on a single machine; even the shard listings are tables. Each stage exchanges serialised
requests and responses between document blocks and key shards:

1. Count words and assign ids by frequency. This also yields the unigram scores.
2. Count the paths in the training documents and write them as a trie.
3. Look up each block's distinct paths and combine the responses into document scores.

A path starts at every token and holds the ids of the next ``order`` tokens. The end token also
precedes a document's first word and pads paths that extend past its last word.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymend.errors import InvalidArgument
from daymend.functions.columns import column
from daymend.llm.arrays import (
    distinct_rows,
    lengths_to_offsets,
    pack_arrays,
    sum_runs,
    sum_by_index,
    unpack_arrays,
)
from daymend.llm.blocks import (
    HASH_BITS,
    REQUEST_SCHEMA,
    TaskSizeConfig,
    serve_count_requests,
    iter_rows,
    concat_responses,
    get_single_row,
    sum_column,
    combine_with_responses,
    build_word_blocks,
)
from daymend.llm.ngram_trie import PROBABILITY_CODEBOOK, look_up_paths, write_trie
from daymend.llm.routing import (
    SAMPLES_PER_SHARD,
    Ranges,
    Route,
    compute_range_boundaries,
    split_requests,
)
from daymend.llm.texts import text_or_empty
from daymend.llm.vocabulary import look_up_words, write_vocabulary
from daymend.sources.scratch import ScratchSpace, materialize
from daymend.sources.storage import Folder

BASE_PSEUDO_COUNT = 0.1

_MANIFEST_FILE = "model.json"
_MODEL_TABLES = ("word_files", "cuts", "trie_files")
_SCORE_SCHEMA = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    discount: float = 0.8,
    sizes: TaskSizeConfig = TaskSizeConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score all documents.

    Tokens are the words, with A-Z lowercased, plus one end token. Returns one row per document:

    * ``doc_id``, ``held_out`` and ``n_tokens``;
    * ``n_known``: the number of its tokens that occur in the training data;
    * ``train_tokens``: the total number of training tokens;
    * ``base_score``: log10 probability under a unigram model with add-0.1 smoothing;
    * ``score``: log10 probability under the n-gram model with interpolated absolute discounting;
    * ``score_per_token``: the length-normalised score, for comparing texts of different lengths.

    A null or empty text consists of only the end token. Long texts are not truncated. Duplicate
    rows and rows with duplicate or null ids are trained on and scored like any other. With no
    training documents all scores are 0, and empty input returns no rows. Other columns are dropped.
    """
    _validate_options(order, discount)
    spark = docs.sparkSession
    word_blocks = build_word_blocks(
        docs, text_or_empty(text_col), _build_doc_tag(column(id_col), held_out), sizes
    )
    with ScratchSpace(spark, "language-model") as scratch:
        blocks, unigrams = _assign_word_ids(word_blocks, order, sizes, scratch)
        n_shards = sizes.shards(docs, unigrams.n_tokens)
        route, blocks = _build_path_route(
            blocks, n_shards, sizes, scratch
        ), blocks.drop("sample")
        with ScratchSpace(spark, "trie") as trie_scratch:
            with ScratchSpace(spark, "ngrams") as ngram_scratch:
                routed_counts = route.send(
                    _build_path_requests(
                        blocks, order, route.first_ranges, training=True
                    ),
                    n_shards,
                    ngram_scratch,
                )
                trie_files = trie_scratch.keep(
                    write_trie(
                        routed_counts.arrived,
                        route.cuts,
                        discount,
                        trie_scratch.location,
                        ngram_scratch,
                    )
                )
            routed = route.send(
                _build_path_requests(blocks, order, route.first_ranges, training=False),
                blocks.count(),
                trie_scratch,
            )
            responses = scratch.keep(
                routed.returned(
                    look_up_paths(routed.arrived, trie_files, trie_scratch.location)
                )
            )
        return _compute_scores(blocks, responses, order, unigrams, discount)


@dataclass(frozen=True)
class LanguageModel:
    """A saved model. ``folder`` must remain readable by executors; its ``tables`` subfolder lists the shards."""

    folder: Folder
    tables: str
    order: int
    discount: float
    train_tokens: int
    word_shards: int

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "LanguageModel":
        """Load a model saved by :func:`train_language_model`. The folder may have been moved since training."""
        folder = Folder(spark, location)
        if not folder.exists(_MANIFEST_FILE):
            raise InvalidArgument(f"there is no finished language model in {location}")
        return cls(folder, **json.loads(folder.read_text(_MANIFEST_FILE)))

    def score(
        self,
        docs: DataFrame,
        sizes: TaskSizeConfig = TaskSizeConfig(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Score documents as :func:`score_documents` scores held-out ones, including edge cases, but omit ``held_out``."""
        spark = docs.sparkSession
        order = self.order
        location = self.folder.location
        word_files, boundaries, trie_files = (
            spark.read.parquet(f"{location}/{self.tables}/{name}")
            for name in _MODEL_TABLES
        )
        unigrams = _UnigramStats(self.train_tokens, sum_column(word_files, "n_words"))
        with ScratchSpace(spark, "language-model") as scratch:
            word_blocks = scratch.keep(
                build_word_blocks(
                    docs,
                    text_or_empty(text_col),
                    _build_doc_tag(column(id_col), F.lit(True)),
                    sizes,
                )
            )
            route, n_relays = (
                Route.over_hashes(spark, HASH_BITS, self.word_shards, sizes.fan_out),
                word_blocks.count(),
            )
            routed = route.send(
                _build_word_requests(word_blocks, route.first_ranges), n_relays, scratch
            )
            word_responses = routed.returned(
                look_up_words(routed.arrived, word_files, location)
            )
            blocks = scratch.keep(
                _with_word_ids(word_blocks, word_responses, order, sample_rate=0).drop(
                    "sample"
                )
            )

            route = Route.along(boundaries, sizes.fan_out)
            routed = route.send(
                _build_path_requests(blocks, order, route.first_ranges, training=False),
                n_relays,
                scratch,
            )
            path_responses = scratch.keep(
                routed.returned(look_up_paths(routed.arrived, trie_files, location))
            )
            return _compute_scores(
                blocks, path_responses, order, unigrams, self.discount
            ).drop("held_out")


def train_language_model(
    docs: DataFrame,
    location: str,
    order: int = 3,
    discount: float = 0.8,
    sizes: TaskSizeConfig = TaskSizeConfig(),
    text_col: str = "text",
) -> LanguageModel:
    """Train on all documents and save the model to a folder on shared storage.

    Texts are handled as in :func:`score_documents`, and a model trained on no documents scores
    everything 0. Raises if the folder already contains a model. The manifest is written last, so an
    interrupted run leaves no loadable model and can be retried in the same folder.
    """
    _validate_options(order, discount)
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, location)
    if folder.exists(_MANIFEST_FILE):
        raise InvalidArgument(f"{location} holds a language model already")
    folder.create()
    tables_dir = f"tables-{uuid.uuid4().hex}"
    word_files_path, boundaries_path, trie_files_path = (
        folder.path(f"{tables_dir}/{name}") for name in _MODEL_TABLES
    )
    with ScratchSpace(spark, "language-model") as scratch:
        word_blocks = scratch.keep(
            build_word_blocks(
                docs,
                text_or_empty(text_col),
                _build_doc_tag(F.lit(0), F.lit(False)),
                sizes,
            )
        )
        n_tokens, n_shards, sample_rate = _plan_shards(word_blocks, sizes)
        route = Route.over_hashes(spark, HASH_BITS, n_shards, sizes.fan_out)
        routed = route.send(
            _build_word_requests(word_blocks, route.first_ranges), n_shards, scratch
        )
        write_vocabulary(routed.arrived, n_shards, folder.location).write.parquet(
            word_files_path
        )
        word_responses = routed.returned(
            look_up_words(
                routed.arrived, spark.read.parquet(word_files_path), folder.location
            )
        )
        blocks = scratch.keep(
            _with_word_ids(word_blocks, word_responses, order, sample_rate)
        )

        route = _build_path_route(blocks, sizes.shards(docs, n_tokens), sizes, scratch)
        route.cuts.write.parquet(boundaries_path)
        path_requests = _build_path_requests(
            blocks.drop("sample"), order, route.first_ranges, training=True
        )
        routed_counts = route.send(path_requests, route.shards, scratch)
        write_trie(
            routed_counts.arrived, route.cuts, discount, folder.location, scratch
        ).write.parquet(trie_files_path)
    manifest = {
        "tables": tables_dir,
        "order": order,
        "discount": discount,
        "train_tokens": n_tokens,
        "word_shards": n_shards,
    }
    folder.write_new_text(_MANIFEST_FILE, json.dumps(manifest))
    return LanguageModel.load(spark, location)


@dataclass(frozen=True)
class _UnigramStats:
    """Total and distinct token counts of the training data."""

    n_tokens: int
    n_types: int

    def base_log10(self, counts: np.ndarray) -> np.ndarray:
        return np.log10(
            (counts + BASE_PSEUDO_COUNT)
            / (self.n_tokens + BASE_PSEUDO_COUNT * (self.n_types + 1))
        )

    def smoothed(self, counts: np.ndarray, discount: float) -> np.ndarray:
        """Return unigram probabilities, spreading the discounted mass evenly over all words plus one unknown word."""
        if not self.n_tokens:
            return np.ones(len(counts))
        return (
            np.maximum(counts - discount, 0)
            + discount * self.n_types / (self.n_types + 1)
        ) / self.n_tokens


@dataclass(frozen=True)
class _Block:
    """Dictionary-encoded documents. The last vocabulary entry is the end token."""

    lengths: np.ndarray
    tokens: np.ndarray
    vocabulary: list[np.ndarray]

    @classmethod
    def read(cls, row: dict[str, pa.Scalar], training: bool = False) -> "_Block":
        """Deserialise a block and append an end token to each document. Skip held-out documents if ``training``."""
        (lengths, codes), vocabulary = unpack_arrays(
            row["words"].as_py()
        ), unpack_arrays(row["vocabulary"].as_py())
        if training:
            is_training = (
                ~row["tags"].values.field("held_out").to_numpy(zero_copy_only=False)
            )
            lengths, codes = (
                lengths[is_training],
                codes[np.repeat(is_training, lengths)],
            )
        return cls(
            lengths + 1,
            np.insert(codes, lengths_to_offsets(lengths)[1:], len(vocabulary[0]) - 1),
            vocabulary,
        )

    def paths(self, order: int) -> list[np.ndarray]:
        """Return the word ids of all paths, one array per position. Token ``i`` is the second element of path ``i``."""
        ids = self.vocabulary[0]
        columns = [np.roll(ids[self.tokens], 1), ids[self.tokens]]
        for _ in range(order - 2):
            columns.append(
                np.where(columns[-1] == ids[-1], ids[-1], np.roll(columns[-1], -1))
            )
        return columns

    def distinct_paths(self, order: int) -> tuple[list[np.ndarray], np.ndarray]:
        return distinct_rows(self.paths(order))


def _validate_options(order: int, discount: float) -> None:
    if order < 2 or not 0 < discount < 1:
        raise InvalidArgument(
            "the order must be at least 2, and the discount between 0 and 1"
        )


def _build_doc_tag(doc_id: Column, held_out: Column) -> Column:
    return F.struct(
        doc_id.alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )


def _plan_shards(words: DataFrame, sizes: TaskSizeConfig) -> tuple[int, int, float]:
    """Return the token count, the vocabulary shard count, and the path sample rate for the trie's range boundaries."""
    n_tokens = sum_column(words, F.col("n_words") + F.size("tags"))
    sample_rate = min(
        1, SAMPLES_PER_SHARD * sizes.shards(words, n_tokens) / max(n_tokens, 1)
    )
    return n_tokens, sizes.shards(words, sum_column(words, "n_distinct")), sample_rate


def _assign_word_ids(
    words: DataFrame, order: int, sizes: TaskSizeConfig, output_scratch: ScratchSpace
) -> tuple[DataFrame, _UnigramStats]:
    """Count the words in the blocks' training documents and materialise the result of :func:`_with_word_ids`."""
    with ScratchSpace(words.sparkSession, "vocabulary") as scratch:
        blocks = scratch.keep(words)
        _, n_shards, sample_rate = _plan_shards(blocks, sizes)
        route = Route.over_hashes(
            words.sparkSession, HASH_BITS, n_shards, sizes.fan_out
        )
        routed = route.send(
            _build_word_requests(blocks, route.first_ranges), n_shards, scratch
        )
        responses = scratch.keep(
            serve_count_requests(routed.arrived, id_stride=n_shards)
        )
        blocks_with_ids = output_scratch.keep(
            _with_word_ids(blocks, routed.returned(responses), order, sample_rate)
        )
        return blocks_with_ids, _UnigramStats(
            sum_column(blocks_with_ids, "n_training"),
            sum_column(responses, "n_counted"),
        )


def _build_word_requests(blocks: DataFrame, ranges: Ranges) -> DataFrame:
    """Build requests holding each block's distinct word hashes and their counts in its training documents."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            block = _Block.read(row, training=True)
            (hashes,), inverse = distinct_rows(block.vocabulary)
            counts = sum_by_index(
                inverse, np.bincount(block.tokens, minlength=len(inverse)), len(hashes)
            )
            yield split_requests(row["block"].as_py(), [hashes], counts, ranges)

    return blocks.mapInArrow(build_requests, REQUEST_SCHEMA)


def _with_word_ids(
    blocks: DataFrame, responses: DataFrame, order: int, sample_rate: float
) -> DataFrame:
    """Replace each block's ``vocabulary`` with word ids and training counts, and add a random ``sample`` of training paths."""

    def assign_ids(block_table: pa.Table, response_table: pa.Table) -> pa.Table:
        row = get_single_row(block_table)
        block = _Block.read(row, training=True)
        _, inverse = distinct_rows(block.vocabulary)
        counts, ids = (
            values[inverse] for values in concat_responses(response_table, 2)
        )
        sample_mask = (
            np.random.default_rng(row["block"].as_py()).random(len(block.tokens))
            < sample_rate
        )
        paths = _Block(block.lengths, block.tokens, [ids]).paths(order)
        sample = np.column_stack([word_ids[sample_mask] for word_ids in paths]).tolist()
        return (
            block_table.select(["block", "words", "tags"])
            .append_column("vocabulary", pa.array([pack_arrays(ids, counts)]))
            .append_column("n_training", pa.array([len(block.tokens)]))
            .append_column("sample", pa.array([sample], pa.list_(pa.list_(pa.int64()))))
        )

    added_fields = StructType.fromDDL(
        "vocabulary binary, n_training long, sample array<array<long>>"
    )
    return combine_with_responses(
        blocks,
        responses,
        assign_ids,
        StructType([*blocks.select("block", "words", "tags").schema, *added_fields]),
    )


def _build_path_requests(
    blocks: DataFrame, order: int, ranges: Ranges, training: bool
) -> DataFrame:
    """Build requests for each block's distinct paths: training paths with counts if ``training``, otherwise all paths."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            paths, inverse = _Block.read(row, training).distinct_paths(order)
            counts = (
                np.bincount(inverse) if training else np.zeros(len(paths[0]), np.int64)
            )
            yield split_requests(row["block"].as_py(), paths, counts, ranges)

    return blocks.mapInArrow(build_requests, REQUEST_SCHEMA)


def _compute_scores(
    blocks: DataFrame,
    responses: DataFrame,
    order: int,
    unigrams: _UnigramStats,
    discount: float,
) -> DataFrame:
    def score(block_table: pa.Table, response_table: pa.Table) -> pa.Table:
        return _score_block(
            get_single_row(block_table),
            concat_responses(response_table, 2 * (order - 1)),
            unigrams,
            discount,
        )

    schema = StructType(
        [
            blocks.schema["tags"].dataType.elementType["doc_id"],
            *StructType.fromDDL(_SCORE_SCHEMA),
        ]
    )
    scores = materialize(
        combine_with_responses(blocks, responses, score, schema), "scores"
    )
    return scores.withColumn("score_per_token", F.col("score") / F.col("n_tokens"))


def _build_path_route(
    blocks: DataFrame, n_shards: int, sizes: TaskSizeConfig, scratch: ScratchSpace
) -> Route:
    """Build a route that range-partitions paths at the sample's quantiles. The boundaries do not affect scores."""
    return Route.along(
        compute_range_boundaries(
            blocks.select(F.explode("sample")), n_shards, sizes.fan_out, scratch
        ),
        sizes.fan_out,
    )


def _score_block(
    row: dict[str, pa.Scalar],
    codes: list[np.ndarray],
    unigrams: _UnigramStats,
    discount: float,
) -> pa.Table:
    block = _Block.read(row)
    order = len(codes) // 2 + 1
    _, inverse = block.distinct_paths(order)
    counts = block.vocabulary[1]
    positions = np.arange(len(inverse)) - np.repeat(
        lengths_to_offsets(block.lengths)[:-1], block.lengths
    )
    probability = unigrams.smoothed(counts, discount)[block.tokens]
    for lag, (backoffs, shares) in enumerate(zip(codes[::2], codes[1::2])):
        # The next higher-order n-gram ending at a token is on the path of the token `lag` positions earlier in its document.
        path_indices = np.roll(inverse, lag)
        interpolated = (
            PROBABILITY_CODEBOOK[shares][path_indices]
            + PROBABILITY_CODEBOOK[backoffs][path_indices] * probability
        )
        probability = np.where(
            positions >= lag, np.minimum(interpolated, 1), probability
        )
    tags = row["tags"].values
    return pa.table(
        {
            "doc_id": tags.field("doc_id"),
            "held_out": tags.field("held_out"),
            "n_tokens": block.lengths,
            "n_known": sum_runs((counts > 0)[block.tokens], block.lengths),
            "train_tokens": np.full(len(tags), unigrams.n_tokens),
            "base_score": sum_runs(
                unigrams.base_log10(counts)[block.tokens], block.lengths
            ),
            "score": sum_runs(np.log10(probability), block.lengths),
        }
    )
