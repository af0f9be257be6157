"""Multi-level shuffle with bounded fan-out that routes requests from blocks to shards, and responses back.

Block and shard counts both grow with the corpus, so an all-to-all shuffle would need quadratically
many messages. Instead, a block writes to at most ``fan_out`` shard ranges. A range that spans several
shards is handled by intermediate relays: each merges about one block's worth of messages and then acts
as a block itself, writing to the next level's narrower ranges. Every level thus has ``fan_out`` messages
per block's worth of keys, and with the default of 256, three levels reach 16 million shards.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daymend.errors import InvalidArgument
from daymend.llm.arrays import pack_sorted, unpack_arrays
from daymend.llm.blocks import (
    RESPONSE_SCHEMA,
    REQUEST_SCHEMA,
    build_responses,
    concat_responses,
    aggregate_requests,
)
from daymend.operators.ordered import BLOCK, with_row_number
from daymend.sources.scratch import ScratchSpace

SAMPLES_PER_SHARD = 48

Ranges = Mapping[int, Sequence[int] | bytes]
"""Consecutive key ranges in order, mapping first shard to lower bound. The first range is unbounded below."""


def build_range_requests(
    block: int,
    ranges: Ranges,
    find_position: Callable,
    n_keys: int,
    serialize: Callable[[slice], bytes],
) -> pa.RecordBatch:
    """Partition sorted keys into :data:`REQUEST_SCHEMA` rows, one for the first shard of each non-empty range.

    ``find_position`` returns the number of keys below a boundary, and ``serialize`` encodes a slice of the keys.
    """
    bounds = pairwise([0, *map(find_position, list(ranges.values())[1:]), n_keys])
    payloads = {
        shard: serialize(slice(start, stop))
        for shard, (start, stop) in zip(ranges, bounds)
        if start < stop
    }
    return pa.record_batch(
        {
            "block": pa.array([block] * len(payloads), pa.int64()),
            "shard": pa.array(list(payloads), pa.int64()),
            "request": pa.array(list(payloads.values()), pa.binary()),
        }
    )


def split_requests(
    block: int, columns: list[np.ndarray], counts: np.ndarray, ranges: Ranges
) -> pa.RecordBatch:
    """Partition sorted composite numeric keys and their counts with :func:`build_range_requests`."""

    def find_position(boundary: Sequence[int]) -> int:
        start, stop = 0, len(counts)
        for values, value in zip(columns, boundary):
            start, stop = start + np.searchsorted(
                values[start:stop], [value, value + 1]
            )
        return int(start)

    def serialize(part: slice) -> bytes:
        return pack_sorted([values[part] for values in columns], counts[part])

    return build_range_requests(block, ranges, find_position, len(counts), serialize)


def merge_and_split(relay: int, messages: pa.Table, ranges: Ranges) -> pa.RecordBatch:
    """Sum the counts in :func:`split_requests` messages by key and repartition them; the default relay step."""
    keys, totals, _, _ = aggregate_requests(messages)
    return split_requests(relay, keys, totals, ranges)


def compute_range_boundaries(
    sample: DataFrame, n_shards: int, fan_out: int, scratch: ScratchSpace
) -> DataFrame:
    """Compute :class:`Route` boundaries from a column of about :data:`SAMPLES_PER_SHARD` sampled keys per shard."""
    keys = sample.toDF("cut")
    if n_shards <= fan_out:
        ranked = (
            keys.repartition(1)
            .distinct()
            .withColumn("rank", F.row_number().over(Window.orderBy("cut")))
        )
    else:
        partitioned = keys.distinct().repartitionByRange(n_shards // fan_out + 1, "cut")
        ranked = with_row_number(
            scratch.keep(partitioned.withColumn(BLOCK, F.spark_partition_id())),
            [],
            ["cut"],
            "rank",
        )
    shard = F.call_function("div", F.col("rank"), F.lit(SAMPLES_PER_SHARD)).alias(
        "shard"
    )
    return scratch.keep(
        ranked.where(F.col("rank") % SAMPLES_PER_SHARD == 0).select(shard, "cut")
    )


@dataclass(frozen=True)
class RoutedRequests:
    """The requests delivered to the shards (``arrived``) and the materialized input of each relay level (``hops``)."""

    arrived: DataFrame
    hops: list[DataFrame]

    def returned(self, responses: DataFrame) -> DataFrame:
        """Route the shards' responses back through the relays to match the blocks' original requests."""
        for incoming in reversed(self.hops):
            responses = (
                incoming.groupBy("relay")
                .cogroup(responses.groupBy("block"))
                .applyInArrow(_relay_responses, RESPONSE_SCHEMA)
            )
        return responses


class Route:
    """A routing plan for ``n_shards`` key ranges. ``boundaries`` has the lower bound, ``cut``, of each ``shard`` from 1.

    Only the first level's :data:`Ranges`, ``first_ranges``, are collected to the driver and shipped with tasks.
    """

    def __init__(self, boundaries: DataFrame, n_shards: int, fan_out: int):
        if fan_out < 2:
            raise InvalidArgument(
                "a block must be allowed to write to at least two ranges"
            )
        self.cuts = boundaries
        self.shards = n_shards
        self._widths = [1]
        while self._widths[0] * fan_out < n_shards:
            self._widths.insert(0, self._widths[0] * fan_out)
        first_level = (
            boundaries.where(F.col("shard") % self._widths[0] == 0)
            .select("shard", "cut")
            .collect()
        )
        self.first_ranges: Ranges = {0: ()} | dict(sorted(first_level))

    @classmethod
    def over_hashes(
        cls, spark: SparkSession, key_bits: int, n_shards: int, fan_out: int
    ) -> "Route":
        """Create a route that splits a uniformly distributed key space into equal-width ranges."""
        boundary = F.array(F.col("id") * ((1 << key_bits) // n_shards))
        return cls(
            spark.range(1, n_shards, numPartitions=1)
            .select("id", boundary)
            .toDF("shard", "cut"),
            n_shards,
            fan_out,
        )

    @classmethod
    def along(cls, boundaries: DataFrame, fan_out: int) -> "Route":
        """Create a route from materialized range boundaries."""
        return cls(boundaries, boundaries.count() + 1, fan_out)

    def send(
        self,
        requests: DataFrame,
        n_relays: int,
        scratch: ScratchSpace,
        relay_fn: Callable = merge_and_split,
    ) -> RoutedRequests:
        """Forward requests addressed to ``first_ranges`` to their shards, using about ``n_relays`` relays per level.

        Requests that are not in the :func:`split_requests` format need a custom ``relay_fn``.
        """
        hops = []
        for parent_width, child_width in pairwise(self._widths):
            relays_per_range = max(1, -(-n_relays * parent_width // self.shards))
            first_relay = (
                F.call_function("div", F.col("shard"), F.lit(parent_width))
                * relays_per_range
            )
            relay = first_relay + F.pmod(F.xxhash64("block"), F.lit(relays_per_range))
            hops.append(scratch.keep(requests.withColumn("relay", relay)))
            ranges = (
                self.cuts.where(
                    (F.col("shard") % child_width == 0)
                    & (F.col("shard") % parent_width > 0)
                )
                .groupBy(first_relay.alias("first"))
                .agg(
                    F.sort_array(F.collect_list(F.struct("shard", "cut"))).alias(
                        "ranges"
                    )
                )
                .select(
                    F.explode(
                        F.sequence("first", F.col("first") + relays_per_range - 1)
                    ).alias("relay"),
                    "ranges",
                )
            )
            requests = _forward_requests(hops[-1], ranges, relay_fn)
        return RoutedRequests(requests, hops)


def _forward_requests(
    incoming: DataFrame, ranges: DataFrame, relay_fn: Callable
) -> DataFrame:
    empty_table = to_arrow_schema(StructType.fromDDL(REQUEST_SCHEMA)).empty_table()

    def run_relay(messages: pa.Table, child_ranges: pa.Table) -> pa.Table:
        if not messages.num_rows:
            return empty_table
        boundaries = {
            entry["shard"]: entry["cut"]
            for entries in child_ranges["ranges"].to_pylist()
            for entry in entries
        }
        return pa.table(
            relay_fn(
                messages["relay"][0].as_py(),
                messages,
                {messages["shard"][0].as_py(): ()} | boundaries,
            )
        )

    return (
        incoming.groupBy("relay")
        .cogroup(ranges.groupBy("relay"))
        .applyInArrow(run_relay, REQUEST_SCHEMA)
    )


def _relay_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
    _, _, inverse, lengths = aggregate_requests(messages)
    results = concat_responses(
        responses, len(unpack_arrays(responses["answer"][0].as_py()))
    )
    return build_responses(messages, results, inverse, lengths)
