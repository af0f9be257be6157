"""Tests that multi-hop routing keeps the message count linear in corpus size without changing results."""

import numpy as np
import pyarrow as pa

from daymend.llm.blocks import serve_count_requests, concat_responses
from daymend.llm.routing import Route, split_requests
from daymend.sources.scratch import ScratchSpace

FAN_OUT, KEY_BITS = 4, 12


def max_messages_per_level(spark, size: int) -> int:
    """Count keys from ``size`` blocks on ``size`` shards and return the maximum message count at any routing level."""
    route = Route.over_hashes(spark, KEY_BITS, size, FAN_OUT)
    block_keys = [
        np.unique(np.random.default_rng(block).integers(2**KEY_BITS, size=600))
        for block in range(size)
    ]
    totals = np.bincount(np.concatenate(block_keys))
    requests = [
        split_requests(block, [keys], np.ones_like(keys), route.first_ranges)
        for block, keys in enumerate(block_keys)
    ]
    with ScratchSpace(spark, "test") as scratch:
        delivered = route.send(
            spark.createDataFrame(pa.Table.from_batches(requests).combine_chunks()),
            size,
            scratch,
        )
        responses = delivered.returned(
            serve_count_requests(delivered.arrived)
        ).toArrow()
        for block, keys in enumerate(block_keys):
            (actual,) = concat_responses(
                responses.filter(responses["block"].to_numpy() == block), 1
            )
            assert actual.tolist() == totals[keys].tolist()
        assert len(route.first_ranges) <= FAN_OUT
        return max(
            messages.count() for messages in (*delivered.hops, delivered.arrived)
        )


def test_messages_per_level_scale_linearly_with_corpus_size(spark):
    assert [max_messages_per_level(spark, size) for size in (16, 64)] == [
        16 * FAN_OUT,
        64 * FAN_OUT,
    ]
