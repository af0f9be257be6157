"""Tests for the conversation trie against an in-memory, tuple-based reference. All turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from daymend.llm.conversation_trie import build_conversation_trie
from tests.llm.corpus import words_of
from tests.support import bag, make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TRIE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_trie(rows, extra_conv_ids=()):
    turns_by_conv = defaultdict(list, {conv_id: [] for conv_id in extra_conv_ids})
    for conv_id, turn, role, text in rows:
        role, text = role or "", text or ""
        turns_by_conv[conv_id].append(
            (
                turn is not None,
                turn,
                role,
                sha256(f"{len(role.encode())}:{role}:{text}"),
                text,
            )
        )
    turns_by_conv.pop(None, None)
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in turns_by_conv.items():
        path = tuple((role, text) for _, _, role, _, text in sorted(turns))
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    child_counts = {
        path: sum(other[:-1] == path for other in ids_by_prefix if other)
        for path in ids_by_prefix
    }
    for path, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(path)] == path]
        yield (
            min(ids),
            len(path),
            min(ids_by_prefix[path[:-1]]) if path else None,
            len(ids),
            child_counts[path],
            sum(not child_counts[other] for other in subtree),
            sum(
                (len(ids_by_prefix[other]) - 1) * len(words_of(other[-1][1]))
                for other in subtree
                if other
            ),
            sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in sorted(ids)
                    if len(turns_by_conv[conv_id]) == len(path)
                )
            ),
        )


@pytest.mark.parametrize("sizes", [{}, {"block_turns": 2, "list_span": 5}])
def test_trie_nodes_match_reference(spark, sizes):
    rng = random.Random(1)
    texts = ["hi", "hi there\tyou\n", None, ""]
    roles = ["user", "user", "user", None]
    rows = [
        (conv_id, 3 * turn - 4, rng.choice(roles), rng.choice(texts))
        for conv_id in range(-20, 130)
        for turn in range(rng.randrange(6))
    ]
    rows += [
        (200, None, "a", "late"),
        (200, 0, "a:1", "b"),
        (201, None, "a", "late"),
        (201, 0, "a", "1:b"),
    ]
    rows += [
        (202, 1, "b", "x"),
        (202, 1, "a", "y"),
        (202, 1, "a", "z é"),
        (203, 0, "a", "y"),
        (203, 0, "a", "y"),
    ]
    rows += [
        (204, 0, "a", "x"),
        (204, 1, "a", "y"),
        (205, 0, "a", "y"),
        (205, 1, "a", "x"),
        (None, 0, "a", "lost"),
    ]
    extra_conv_ids = [-99, 0, 7, 7, 300, None]
    turns_df = make_df(spark, TURN_SCHEMA, rng.sample(rows, len(rows))).repartition(3)
    turns_df = turns_df.withColumns(
        {name: F.lit("extra") for name in ("node", "depth", "weight", "_block")}
    )
    trie = build_conversation_trie(
        turns_df, make_df(spark, "conv_id long", zip(extra_conv_ids)), **sizes
    )
    assert bag(trie.with_end_digests().select(*TRIE_COLUMNS)) == bag(
        reference_trie(rows, extra_conv_ids)
    )


def test_splits_heavily_duplicated_and_long_conversations(spark):
    long_text = "word " * 400_000
    rows = [
        (conv_id, turn, "user", "the same")
        for conv_id in range(3000)
        for turn in range(2)
    ]
    rows += [
        (n, turn, "user", f"turn {turn}")
        for n, size in ((5000, 150), (5001, 90))
        for turn in range(size)
    ]
    rows += [
        (6000, 0, "user", long_text),
        (6001, 0, "user", long_text),
        (6002, 0, "user", long_text + "!"),
    ]
    trie = build_conversation_trie(
        make_df(spark, TURN_SCHEMA, rows), block_turns=16, list_span=100
    )
    assert bag(trie.with_end_digests().select(*TRIE_COLUMNS)) == bag(
        reference_trie(rows)
    )
    assert trie.ends.agg(F.max(F.size("conv_ids"))).first()[0] == 100


def test_with_texts_adds_role_and_text_to_nodes(spark):
    turns_df = make_df(
        spark,
        TURN_SCHEMA,
        [
            (1, 0, "user", "hi"),
            (2, 0, "user", "hi"),
            (2, 1, None, "yes"),
            (2, 2, "user", "hi"),
        ],
    )
    nodes_df = (
        build_conversation_trie(turns_df)
        .with_texts(turns_df)
        .select("depth", "n_convs", "role", "text")
    )
    assert bag(nodes_df) == bag(
        [
            (0, 2, None, None),
            (1, 2, "user", "hi"),
            (2, 1, "", "yes"),
            (3, 1, "user", "hi"),
        ]
    )


def test_leaf_loss_weights_account_for_all_input_turns(spark):
    rng = random.Random(2)
    choices = [("user", "hi"), ("user", ""), ("", "yes")]
    paths = {
        conv_id: tuple(rng.choices(choices, k=rng.randrange(5)))
        for conv_id in range(120)
    }
    rows = [
        (conv_id, 3 * turn or None, role or None, text or None)
        for conv_id, path in paths.items()
        for turn, (role, text) in enumerate(path)
    ]
    turns_df = make_df(
        spark, TURN_SCHEMA, [*rows, (None, 0, "user", "lost")]
    ).withColumn("loss_weight", F.lit("extra"))
    trie = build_conversation_trie(turns_df, make_df(spark, "conv_id long", zip(paths)))

    prefix_counts = Counter(
        path[: depth + 1] for path in paths.values() for depth in range(len(path))
    )
    internal_nodes = {path[:-1] for path in prefix_counts}
    expected = []
    for conv_id, path in paths.items():
        leaf_id = min(
            n
            for n, other in paths.items()
            if other not in internal_nodes and other[: len(path)] == path
        )
        expected.append(
            (
                conv_id,
                (
                    "prefix"
                    if path in internal_nodes
                    else "leaf" if leaf_id == conv_id else "copy"
                ),
                leaf_id,
            )
        )
    assert (
        bag(trie.fates()) == bag(expected)
        and len({status for _, status, _ in expected}) == 3
    )

    for block_turns in (4, 4096):
        leaf_paths = defaultdict(tuple)
        weights = Counter()
        for conv_id, _, role, text, weight in sorted(
            trie.training_turns(turns_df, block_turns).collect()
        ):
            leaf_paths[conv_id] += ((role, text),)
            weights[leaf_paths[conv_id]] += weight
        assert (leaf_paths, weights) == (
            {leaf_id: paths[leaf_id] for _, _, leaf_id in expected},
            prefix_counts,
        )


def test_empty_input_returns_no_nodes(spark):
    turns_df = make_df(spark, TURN_SCHEMA, [])
    trie = build_conversation_trie(turns_df)
    assert (
        trie.with_end_digests().collect()
        == trie.fates().collect()
        == trie.training_turns(turns_df).collect()
        == []
    )
