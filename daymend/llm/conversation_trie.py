"""Build a trie of shared conversation prefixes and compute the tokens saved by training on it.

Conversations are deduplicated first: identical ones become a single sequence with a weight and a list
of conversation IDs, so a conversation with a million duplicates is aggregated once. A sequence is a
leaf unless it is a proper prefix of another, which is checked with an anti-join. All other node
statistics are aggregates over the weighted prefixes, so no step traverses the trie level by level.

Each prefix has a 128-bit key: the XOR of the hashes of its (depth, turn) pairs. XOR is associative
and commutative, so a very long conversation can be split into blocks. Texts are replaced by their
SHA-256 digests on read, so building the trie never shuffles them.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daymend.functions.days import to_epoch_period
from daymend.llm.texts import text_or_empty
from daymend.operators.joins import null_safe_join
from daymend.operators.ordered import BLOCK, SUM_AGGREGATOR, Aggregator
from daymend.session import get_shuffle_partitions
from daymend.sources.scratch import ScratchSpace, materialize

BLOCK_TURNS = 4096
LIST_SPAN = 2**16

_TURN_ORDER = ("turn", "role", "turn_digest")
_HASH_HALVES = ("high", "low")
_XOR_FOLD = Aggregator(F.bit_xor, lambda a, b: F.coalesce(a.bitwiseXOR(b), a, b))


@dataclass(frozen=True)
class ConversationTrie:
    """A trie stored as two materialized tables that identify nodes by the binary ``node`` column.

    ``nodes`` has one row per distinct prefix, starting with the root at ``depth`` 0:

    * ``n_convs`` and ``conv_id``: the number of conversations with this prefix and their minimum ID;
    * ``parent`` and ``parent_conv_id``: the parent's ``node`` and ``conv_id``;
    * ``turn_digest`` and ``n_words``: the digest and word count of the last turn (the root has no turn);
    * ``n_children`` and ``n_leaves``: the number of children and of leaves in the subtree;
    * ``leaf_conv_id``: the minimum ID of the conversations that end at one of those leaves;
    * ``saved_tokens``: the sum of ``n_words * (n_convs - 1)`` over the subtree, including this node.

    ``ends`` lists the sorted ``conv_ids`` that end at each node, split into rows of bounded length that are
    numbered by ``part``.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-separated IDs that end at each.

        Hashing is sequential, so a long list is streamed through a single task one row at a time.
        """

        def compute_digests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
            )
            digests = (
                (node, _hash_parts(ids for _, ids in parts))
                for node, parts in groupby(rows, itemgetter(0))
            )
            return (
                pa.record_batch(list(zip(*chunk)), ["node", "ends_sha256"])
                for chunk in batched(digests, 10_000)
            )

        ids = F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids")
        sorted_ends = (
            self.ends.select("node", "part", ids)
            .repartition("node")
            .sortWithinPartitions("node", "part")
        )
        digests = sorted_ends.mapInArrow(
            compute_digests, "node binary, ends_sha256 string"
        )
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn, given the trie's source ``turns``."""
        distinct_turns = turns.select(
            _turn_digest(),
            text_or_empty("role").alias("role"),
            text_or_empty("text").alias("text"),
        ).distinct()
        return null_safe_join(self.nodes, distinct_turns, ["turn_digest"], "left")

    def fates(self) -> DataFrame:
        """Return each ``conv_id`` with its ``fate`` and the ``leaf_conv_id`` of a conversation that starts with all its turns.

        Of the conversations that end at a leaf, the one with the minimum ID is a ``leaf`` and any other
        is a ``copy``. A conversation that is a proper prefix of another is a ``prefix``.
        """
        end_nodes = null_safe_join(
            self.ends, self.nodes.select("node", "n_children", "leaf_conv_id"), ["node"]
        )
        fate = F.when(F.col("n_children") > 0, "prefix").when(
            F.col("conv_id") == F.col("leaf_conv_id"), "leaf"
        )
        conversations = end_nodes.withColumn("conv_id", F.explode("conv_ids"))
        return conversations.select(
            "conv_id", fate.otherwise("copy").alias("fate"), "leaf_conv_id"
        )

    def training_turns(
        self, turns: DataFrame, block_turns: int = BLOCK_TURNS
    ) -> DataFrame:
        """Return ``conv_id``, ``depth``, ``role``, ``text`` and ``loss_weight`` for the turns of one conversation per leaf.

        ``turns`` must be the rows the trie was built from; nulls and duplicates are handled as in the build.
        A shared turn is weighted by its node's ``n_convs`` in one conversation and by 0 in the others, where
        it is only context. The weighted loss therefore equals the loss over all turns of all conversations.
        """
        leaves = self.nodes.filter(F.col("n_children") == 0).select("conv_id")
        normalized_turns = turns.select(
            F.col("conv_id").cast("long"),
            "turn",
            *(text_or_empty(c).alias(c) for c in ("role", "text")),
        )
        blocks = TurnBlocks.of(turns, block_turns)
        leaf_turns = null_safe_join(
            normalized_turns, leaves, ["conv_id"], "left_semi"
        ).select("*", _turn_digest(), blocks.block)
        numbered = blocks.fold(
            leaf_turns.withColumn("step", F.lit(1)),
            _TURN_ORDER,
            {"step": SUM_AGGREGATOR},
        )
        weights = self.nodes.select("leaf_conv_id", "depth", "n_convs").toDF(
            "conv_id", "depth", "loss_weight"
        )
        paths = numbered.select(
            "conv_id", F.col("step_so_far").alias("depth"), "role", "text"
        )
        return paths.join(weights, ["conv_id", "depth"], "left").fillna(
            {"loss_weight": 0}
        )


@dataclass(frozen=True)
class TurnBlocks:
    """Bucketing of turn numbers into blocks.

    ``block`` is a row's block number, and ``several`` is whether any conversation may span multiple blocks.
    """

    block: Column
    several: bool

    @classmethod
    def of(cls, turns: DataFrame, block_turns: int = BLOCK_TURNS) -> "TurnBlocks":
        """Derive the blocks from the range of turn numbers. Null turn numbers go in the first block."""
        block = to_epoch_period(F.col("turn").cast("long"), block_turns)
        min_block, max_block = turns.agg(F.min(block), F.max(block)).first()
        return cls(
            F.coalesce(block, F.lit(min_block or 0)).alias(BLOCK),
            min_block != max_block,
        )

    def fold(
        self,
        df: DataFrame,
        order_cols: Sequence[str],
        aggregators: Mapping[str, Aggregator],
    ) -> DataFrame:
        """Add each named column's running aggregate ``NAME_so_far`` and total ``NAME_all`` per conversation.

        Row-level windows are partitioned by block; conversation-level windows only see one summary row per block.
        """
        block_window = Window.partitionBy("conv_id", BLOCK).orderBy(*order_cols)
        conversation_window = Window.partitionBy("conv_id").orderBy(BLOCK)
        frame_start = Window.unboundedPreceding

        def aggregate_over(
            window: WindowSpec, frame_end: int, suffix: str
        ) -> dict[str, Column]:
            frame = window.rowsBetween(frame_start, frame_end)
            return {
                f"{name}_{suffix}": aggregator.aggregate(F.col(name)).over(frame)
                for name, aggregator in aggregators.items()
            }

        running_aggs = aggregate_over(block_window, 0, "so_far")
        if not self.several:
            return df.withColumns(
                running_aggs
                | aggregate_over(block_window, Window.unboundedFollowing, "all")
            )
        block_aggs = (
            aggregator.aggregate(F.col(name)).alias(name)
            for name, aggregator in aggregators.items()
        )
        summaries = df.groupBy("conv_id", BLOCK).agg(*block_aggs)
        cross_block_aggs = aggregate_over(
            conversation_window, -1, "before"
        ) | aggregate_over(conversation_window, Window.unboundedFollowing, "all")
        joined = df.join(
            summaries.withColumns(cross_block_aggs).drop(*aggregators),
            ["conv_id", BLOCK],
        )
        return joined.withColumns(
            {
                f"{c}_so_far": aggregator.merge(
                    F.col(f"{c}_before"), running_aggs[f"{c}_so_far"]
                )
                for c, aggregator in aggregators.items()
            }
        )


def build_conversation_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    block_turns: int = BLOCK_TURNS,
    list_span: int = LIST_SPAN,
) -> ConversationTrie:
    """Build the trie from rows with an integer ``conv_id`` and ``turn``, a ``role`` and a ``text``.

    Two turns are equal if their role and text match. ``conv_ids`` may list additional conversations
    in its ``conv_id`` column; those without turns end at the root.

    A null role or text is treated as empty, and long texts are compared in full. Null turn numbers
    sort first, and ties are broken by role and then by digest. Duplicate rows count as separate turns.
    Rows with a null ``conv_id`` are ignored. Empty input gives no nodes, not even a root, and other
    columns are never read. ``block_turns`` and ``list_span`` bound task memory and do not affect results.
    """
    with ScratchSpace(turns.sparkSession, "conversation-trie") as scratch:
        prefixes = scratch.keep(
            _build_prefixes(turns, conv_ids, TurnBlocks.of(turns, block_turns))
        )
        part = to_epoch_period(F.col("conv_id"), list_span).alias("part")
        grouped_ends = prefixes.filter(F.col("node") == F.col("sequence")).groupBy(
            "node", "total_words", part
        )
        ends = materialize(
            grouped_ends.agg(F.sort_array(F.collect_set("conv_id")).alias("conv_ids")),
            "trie-ends",
        )
        sequences = ends.groupBy(F.col("node").alias("sequence"), "total_words").agg(
            F.min(F.col("conv_ids")[0]).alias("conv_id"),
            F.sum(F.size("conv_ids")).alias("weight"),
        )
        weighted_prefixes = scratch.keep(_build_weighted_prefixes(prefixes, sequences))
        nodes = scratch.keep(
            weighted_prefixes.groupBy(
                "node", "parent", "depth", "turn_digest", "n_words"
            )
            .agg(
                F.min(F.struct("conv_id", "sequence")).alias("least"),
                F.sum("weight").alias("n_convs"),
            )
            .select("*", "least.*")
            .drop("least")
        )
        nodes_with_stats = scratch.keep(_with_subtree_stats(nodes, weighted_prefixes))
        return ConversationTrie(
            materialize(_with_parent_ids(nodes_with_stats), "trie-nodes"),
            ends.drop("total_words"),
        )


def _turn_digest() -> Column:
    role = text_or_empty("role")
    return F.unhex(
        F.sha2(F.concat_ws(":", F.octet_length(role), role, text_or_empty("text")), 256)
    ).alias("turn_digest")


def _node_key(high: Column, low: Column) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in (high, low))))


def _salt(nodes: DataFrame) -> Column:
    return F.pmod(
        F.xxhash64("node"), F.lit(get_shuffle_partitions(nodes.sparkSession))
    ).alias("salt")


def _build_prefixes(
    turns: DataFrame, conv_ids: DataFrame | None, blocks: TurnBlocks
) -> DataFrame:
    """Return one row per turn, with its prefix key as ``node`` and its conversation's final node as ``sequence``."""
    steps = turns.select(
        F.col("conv_id").cast("long"),
        F.lit(1).alias("step"),
        "turn",
        text_or_empty("role").alias("role"),
        _turn_digest(),
        F.regexp_count(text_or_empty("text"), F.lit(r"[^\x20\x09-\x0D]+"))
        .cast("long")
        .alias("n_words"),
    )
    if conv_ids is not None:
        placeholder_rows = conv_ids.select(
            F.col("conv_id").cast("long"),
            F.lit(0).alias("step"),
            F.lit(0).alias("n_words"),
        )
        steps = steps.unionByName(placeholder_rows, allowMissingColumns=True)
    steps = steps.filter(F.col("conv_id").isNotNull()).select("*", blocks.block)
    running_counts = blocks.fold(
        steps,
        ["step", *_TURN_ORDER],
        {"step": SUM_AGGREGATOR, "n_words": SUM_AGGREGATOR},
    )
    turn_hashes = {
        half: F.xxhash64(F.lit(half), "step_so_far", "turn_digest") * F.col("step")
        for half in _HASH_HALVES
    }
    prefix_hashes = blocks.fold(
        running_counts.withColumns(turn_hashes),
        ["step_so_far"],
        dict.fromkeys(_HASH_HALVES, _XOR_FOLD),
    )
    return prefix_hashes.select(
        "conv_id",
        F.col("step_so_far").alias("depth"),
        _node_key(*(F.col(f"{half}_so_far") for half in _HASH_HALVES)).alias("node"),
        _node_key(
            *(F.col(f"{half}_so_far").bitwiseXOR(F.col(half)) for half in _HASH_HALVES)
        ).alias("parent"),
        _node_key(*(F.col(f"{half}_all") for half in _HASH_HALVES)).alias("sequence"),
        "turn_digest",
        "n_words",
        F.col("n_words_all").alias("total_words"),
        (F.col("n_words_all") - F.col("n_words_so_far") + F.col("n_words")).alias(
            "words_ahead"
        ),
    )


def _build_weighted_prefixes(prefixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return one row per sequence and depth from 0, with ``words_ahead`` counting from that turn to the end."""
    zero = F.lit(0).cast("long")
    roots = sequences.withColumnRenamed("total_words", "words_ahead")
    roots = roots.withColumns(
        {"depth": zero, "n_words": zero, "node": _node_key(zero, zero)}
    )
    non_roots = null_safe_join(
        prefixes.filter(F.col("depth") > 0),
        sequences.select("conv_id", "weight"),
        ["conv_id"],
    )
    return non_roots.drop("total_words").unionByName(roots, allowMissingColumns=True)


def _with_subtree_stats(nodes: DataFrame, weighted_prefixes: DataFrame) -> DataFrame:
    """Add ``n_children``, the children's ``salts``, and aggregates over the sequences that pass through each node.

    Saved tokens are the words of all of a node's conversations from that node on, minus each subtree
    node's words counted once. A node's words are attributed to the sequence with its minimum ``conv_id``,
    and the nodes attributed to a sequence always form a suffix of it.
    """
    proper_prefixes = nodes.select(F.col("parent").alias("sequence")).distinct()
    leaves = weighted_prefixes.filter(F.col("depth") == 0).join(
        proper_prefixes, "sequence", "left_anti"
    )
    sequence_stats = (
        nodes.select(
            "sequence", F.col("n_words").alias("charged"), F.lit(0).alias("leaf")
        )
        .union(leaves.select("sequence", F.lit(0), F.lit(1)))
        .groupBy("sequence")
        .agg(F.sum("charged").alias("charged"), F.sum("leaf").alias("leaf"))
    )
    saved_tokens = F.col("weight") * F.col("words_ahead") - F.least(
        F.coalesce("charged", F.lit(0)), "words_ahead"
    )
    leaf_id = F.when(F.col("leaf") > 0, F.col("conv_id")).alias("leaf_id")
    prefix_stats = null_safe_join(
        weighted_prefixes, sequence_stats, ["sequence"], "left"
    ).select("node", leaf_id, saved_tokens.alias("saved"))
    children = nodes.filter(F.col("depth") > 0).select(
        F.col("parent").alias("node"), _salt(nodes)
    )
    node_attributes = nodes.drop("sequence")
    return (
        node_attributes.unionByName(prefix_stats, allowMissingColumns=True)
        .unionByName(children, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in node_attributes.drop("node").columns),
            F.count("salt").alias("n_children"),
            F.count("leaf_id").alias("n_leaves"),
            F.min("leaf_id").alias("leaf_conv_id"),
            F.sum("saved").alias("saved_tokens"),
            F.collect_set("salt").alias("salts"),
        )
    )


def _with_parent_ids(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``. The join is salted to avoid skew from parents with many children."""
    parents = nodes.select("node", "conv_id", F.explode("salts")).toDF(
        "parent", "parent_conv_id", "salt"
    )
    return (
        nodes.select("*", _salt(nodes))
        .join(parents, ["parent", "salt"], "left")
        .drop("salt", "salts")
    )


def _hash_parts(parts: Iterator[str]) -> str:
    digest = hashlib.sha256(next(parts).encode())
    for part in parts:
        digest.update(f",{part}".encode())
    return digest.hexdigest()
