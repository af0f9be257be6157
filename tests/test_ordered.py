"""Test block-wise ordered operators and connected components against plain Python implementations."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from daymend.operators.components import connected_components
from daymend.operators.ordered import (
    BLOCK,
    MAX_AGGREGATOR,
    aggregate_preceding,
    merge_intervals,
    with_row_number,
    with_quantile_blocks,
)
from daymend.session import get_shuffle_partitions
from tests.support import bag, make_df

INT64_BOUNDS = [-(2**63), 2**63 - 1]


def test_blocks_are_balanced_despite_outliers(spark):
    positions = [*INT64_BOUNDS, *range(4000)]
    rows = (
        with_quantile_blocks(
            make_df(spark, "seq long", [(seq,) for seq in positions]), "seq"
        )
        .orderBy("seq")
        .collect()
    )
    block_ids = [row[BLOCK] for row in rows]
    assert block_ids == sorted(block_ids)
    assert max(map(block_ids.count, set(block_ids))) <= len(
        positions
    ) / get_shuffle_partitions(spark)


def test_running_aggregates_span_block_boundaries(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaabc"), seq, rng.choice([None, rng.randrange(999)]))
        for seq in [*INT64_BOUNDS, *range(300)]
    ]
    expected, preceding_by_key = [], defaultdict(list)
    for key, seq, value in sorted(rows):
        preceding_max = max(
            (x for x in preceding_by_key[key] if x is not None), default=None
        )
        expected.append((seq, preceding_max, len(preceding_by_key[key]) + 1))
        preceding_by_key[key].append(value)

    blocked_df = with_quantile_blocks(
        make_df(spark, "key string, seq long, value long", rows), "seq"
    )
    aggregated_df = aggregate_preceding(
        blocked_df, ["key"], ["seq"], F.col("value"), MAX_AGGREGATOR, "greatest"
    )
    numbered_df = with_row_number(blocked_df, ["key"], ["seq"], "number")
    assert bag(
        aggregated_df.join(numbered_df, "seq").select("seq", "greatest", "number")
    ) == bag(expected)


@pytest.mark.parametrize("max_gap", [0, 3])
def test_intervals_merge_across_block_boundaries(spark, max_gap):
    rng = random.Random(max_gap)
    block_width = 4096 * (max_gap + 1)
    starts = [
        block * block_width + rng.randrange(-12, 12)
        for block in range(-20, 20)
        for _ in range(4)
    ]
    intervals = [
        (rng.choice("ab"), start, start + rng.choice([0, 0, 1, 5]), 1)
        for start in starts
    ]
    intervals += [
        ("a", block_width // 2, 4 * block_width + 99, 1),
        ("a", 2 * block_width + 500, 2 * block_width + 501, 1),
    ]
    intervals += [
        (None, time, time, 1) for time in [*INT64_BOUNDS, INT64_BOUNDS[1] - max_gap]
    ]

    expected = []
    for key, start, end, _ in sorted(intervals, key=lambda row: (str(row[0]), row[1])):
        if expected and expected[-1][0] == key and start - expected[-1][2] <= max_gap:
            expected[-1][2:] = max(expected[-1][2], end), expected[-1][3] + 1
        else:
            expected.append([key, start, end, 1])

    intervals_df = make_df(
        spark, "key string, first long, last long, n long", intervals
    )
    assert bag(
        merge_intervals(
            intervals_df, ["key"], "first", "last", max_gap, {"n": F.sum("n")}
        )
    ) == bag(expected)


@pytest.mark.parametrize("max_edges_per_task", [10**6, 60])
def test_components_are_exact_in_single_task_or_by_contraction(
    spark, max_edges_per_task
):
    rng = random.Random(0)
    chain = [str(node) for node in rng.sample(range(999), 200)]
    edges = [(1, a, b) for a, b in zip(chain, chain[1:])]
    edges += [(1, "hub", f"spoke {node}") for node in range(100)]
    edges += [(2, rng.choice(chain), rng.choice(chain)) for _ in range(120)] + [
        (3, "", "")
    ]

    component_by_node = {
        (scope, node): {(scope, node)}
        for scope, *endpoints in edges
        for node in endpoints
    }
    for scope, a, b in edges:
        merged = component_by_node[scope, a] | component_by_node[scope, b]
        component_by_node |= dict.fromkeys(merged, merged)

    nodes_by_label = defaultdict(list)
    for scope, node, label in connected_components(
        make_df(spark, "scope long, a string, b string", edges), max_edges_per_task
    ).collect():
        nodes_by_label[scope, label].append((scope, node))
    assert bag(map(sorted, nodes_by_label.values())) == bag(
        map(sorted, {frozenset(nodes) for nodes in component_by_node.values()})
    )
