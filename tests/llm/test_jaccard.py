"""Tests that the Jaccard similarity join finds the same links and groups as a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from daymend.llm import jaccard
from daymend.llm.blocks import TaskSizeConfig
from daymend.llm.components import least_members
from daymend.llm.jaccard import (
    TileSizeConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from daymend.llm.sparse_product import IncidenceMatrix, overlaps
from daymend.sources.scratch import ScratchSpace
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    generate_documents,
    words_of,
)
from tests.support import bag, make_df


def brute_force_dedup(rows, width, threshold):
    shingle_sets = []
    for _, text in rows:
        words = words_of(text, lower=True)
        shingle_sets.append(
            {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
            - {()}
        )
    groups = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and len(shingle_sets[a] & shingle_sets[b]) >= Fraction(
            str(threshold)
        ) * len(shingle_sets[a] | shingle_sets[b]):
            link_counts[a] += 1
            link_counts[b] += 1
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    member_ids = [
        [rows[member][0] for member in group if rows[member][0] is not None]
        for group in groups
    ]
    return [
        (row[0], len(shingles), min(ids, default=None), n_links)
        for row, shingles, ids, n_links in zip(
            rows, shingle_sets, member_ids, link_counts
        )
    ]


def make_edge_case_corpus():
    """Build a corpus with a large near-duplicate group, a transitive chain, duplicates and a widely shared passage."""
    rng = random.Random(3)
    template, chain, passage = (
        words_of(generate_text(rng, count, 5000)) for count in (90, 200, 60)
    )
    texts = []
    for _ in range(40):
        edited = list(template)
        for _ in range(rng.randint(1, 2)):
            edited[rng.randrange(len(edited))] = f"edit{rng.randrange(9)}"
        texts.append(" ".join(edited))
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 100, 4)]
    texts += [
        " ".join(template).upper(),
        *["\n".join(template)] * 12,
        "again " * 3000,
        "again " * 7,
    ]
    texts += [
        " ".join(passage) + " " + generate_text(rng, rng.randint(1, 40))
        for _ in range(25)
    ]
    rng.shuffle(texts)
    return [*generate_documents(20), *enumerate(texts, 100), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "width, threshold, sizes, tiles",
    [
        (4, 0.85, TaskSizeConfig(), TileSizeConfig()),
        (5, 0.8, TaskSizeConfig(9000, 2000, 3), TileSizeConfig(rows=8, entries=700)),
    ],
)
def test_links_and_groups_match_brute_force(spark, width, threshold, sizes, tiles):
    rows = make_edge_case_corpus()
    docs = documents(spark, rows, clashing=["node", "component_id", "signature"])
    expected = brute_force_dedup(rows, width, threshold)
    assert max(n_links for *_, n_links in expected) > 20
    assert bag(find_near_duplicate_groups(docs, width, threshold, sizes, tiles)) == bag(
        expected
    )


def test_groups_without_link_counts_match_brute_force(spark, monkeypatch):
    least_members_spy = Mock(wraps=least_members)
    monkeypatch.setattr(jaccard, "least_members", least_members_spy)
    # These two pairs share all their rarest shingles, so a single block for those shingles cannot link both pairs.
    prefix = " ".join(f"stem{i}" for i in range(30))
    suffixes = [" ".join(f"{name}{i}" for i in range(30)) for name in ("left", "right")]
    texts = [
        f"{prefix} apart{side}{copy} {suffix}"
        for side, suffix in enumerate(suffixes)
        for copy in range(2)
    ] + suffixes * 5
    rows = [*make_edge_case_corpus(), *enumerate(texts, 1000)]
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), 5, 0.8, tiles=TileSizeConfig(1, 60), count_links=False
    )
    assert bag(groups_df) == bag(row[:3] for row in brute_force_dedup(rows, 5, 0.8))
    assert least_members_spy.call_count == 2


def test_dense_group_needs_about_two_block_multiplications_per_row(spark, monkeypatch):
    template = generate_text(random.Random(0), 100, 5000)
    docs = documents(spark, [(i, f"{template} ending{i}") for i in range(400)])
    original_multiply = jaccard._multiply
    row_counts = []

    def multiply_spy(rows, assignments, threshold):
        row_counts.append(assignments.count())
        return original_multiply(rows, assignments, threshold)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    groups_df = find_near_duplicate_groups(
        docs, tiles=TileSizeConfig(rows=8, entries=800), count_links=False
    )
    assert bag(groups_df.select("component_id")) == bag([(0,)] * 400)
    # Comparing every row against all 50 blocks would require 20,000 rows.
    assert row_counts[0] < 1200 and row_counts[1:] == [0]


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    words = [f"w{i}" for i in range(14)]
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(["x", *words[3:]])
    rows = [
        (3, " ".join(words)),
        (2, at_threshold),
        (1, below_threshold),
        (None, at_threshold),
        (7, "same"),
        (7, "same"),
        (8, None),
        (9, None),
    ]
    docs = documents(spark, rows, clashing=["locator", "_metadata"])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert bag(deduped_df.select("doc_id")) == bag([(1,), (2,), (7,), (8,), (9,)])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_overlaps_match_matrix_product_with_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    density = rng.choice([0.01, 0.6], 2600)
    left, right = (rng.random((n_rows, 2600)) < density for n_rows in (70, 50))
    operands = (
        IncidenceMatrix(len(matrix), *np.nonzero(matrix.T)[::-1])
        for matrix in (left, right)
    )
    assert (overlaps(*operands, 2600) == left.astype(int) @ right.astype(int).T).all()


def test_connected_components_map_path_and_star_graphs_to_min_node(spark):
    path = random.Random(1).sample(range(24), 24)
    edges = [
        *zip(path, path[1:]),
        *((130, leaf) for leaf in range(100, 130)),
        (200, 200),
    ]
    with ScratchSpace(spark, "test") as scratch:
        roots = dict(
            least_members(make_df(spark, "a long, b long", edges), scratch).collect()
        )
    assert roots == dict.fromkeys(range(1, 24), 0) | dict.fromkeys(range(101, 131), 100)
