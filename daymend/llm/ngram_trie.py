"""An Elias-Fano encoded n-gram trie (Pibiri and Venturini, 2017), split into shards that tasks memory-map.

The n-grams, called paths here, are sorted and range-partitioned into shards of roughly equal size,
regardless of prefix. The successors of a frequent word are therefore spread over many shards, and
shard size does not grow with the corpus. Only nodes on a shard boundary are shared, and their counts
are summed across shards before any probability is stored.

Each level has these arrays:

* ``words``: each node's word id plus one, offset by the last value of the previous sibling group,
  so that the whole level is increasing and a child can be found by successor search;
* ``pointers``: the offset of each node's first child in the next level;
* ``shares`` and ``backoffs``: the two terms of interpolated absolute discounting, quantised to one
  byte each, ``P(w | h) = share(h, w) + backoff(h) P(w | shorter h)``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daymend.llm.arrays import (
    lengths_to_offsets,
    pack_sorted,
    mark_run_starts,
    unpack_sorted,
)
from daymend.llm.blocks import serve_requests_from_files, iter_rows, aggregate_requests
from daymend.llm.elias_fano import EliasFano, encode_elias_fano
from daymend.llm.shared_files import (
    open_arrow_reader,
    arrow_writer,
    make_attempt_filename,
)
from daymend.operators.joins import null_safe_join
from daymend.sources.scratch import ScratchSpace

# A code is the scaled square root of -log10(p). Resolution is finest near 1, and the range extends to 1e-14.
_CODE_SCALE = 68
_CERTAIN, _NEVER = 0, 255
PROBABILITY_CODEBOOK = np.append(10.0 ** -((np.arange(_NEVER) / _CODE_SCALE) ** 2), 0.0)

_RUN_SCHEMA = "shard long, run binary, edges array<struct<prefix: array<long>, total: long, children: long>>"


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Return the index of the nearest :data:`PROBABILITY_CODEBOOK` entry for each probability."""
    neg_logs = -np.log10(np.clip(probabilities, 1e-30, 1), dtype=np.float32)
    codes = np.minimum(np.rint(_CODE_SCALE * np.sqrt(np.abs(neg_logs))), _NEVER - 1)
    return np.where(probabilities > 0, codes, _NEVER).astype(np.uint8)


def look_up_paths(requests: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Look up the backoff and share codes of each requested path, for every n-gram length from 2 up.

    The backoff for length ``n`` belongs to the context, that is, the path's first ``n - 1`` words.
    """
    return serve_requests_from_files(
        requests, files, folder, lambda location: _TrieShard(location).codes
    )


def write_trie(
    path_counts: DataFrame,
    boundaries: DataFrame,
    discount: float,
    folder: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Write a trie of the counted paths and return the ``file`` name of each ``shard``.

    The write is lazy, so the caller must materialise the result. ``boundaries`` must come from the
    route that partitioned ``path_counts``, and each boundary must be one of those paths.
    """
    run_schema = to_arrow_schema(StructType.fromDDL(_RUN_SCHEMA))

    def merge_counts(requests: pa.Table, next_boundary: pa.Table) -> pa.Table:
        paths, counts, _, _ = aggregate_requests(requests)
        # Append the next shard's first path with a zero count, so this shard has every prefix in its range.
        if boundary := tuple(
            next_boundary["cut"][0].as_py() if next_boundary.num_rows else ()
        ):
            paths, counts = [
                np.append(word_ids, word_id)
                for word_ids, word_id in zip(paths, boundary)
            ], np.append(counts, 0)
        # The child on a boundary appears in both shards; count it only in the next one.
        boundary_nodes = [
            (
                prefix,
                level.totals[node],
                level.children[node] - (prefix == boundary[: len(prefix)]),
            )
            for level in _build_levels(paths, counts)[:-1]
            for prefix, node in level.edges.items()
        ]
        run = {
            "shard": requests["shard"][:1],
            "run": [pack_sorted(paths, counts)],
            "edges": [boundary_nodes],
        }
        return pa.table(run, run_schema)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            levels = _build_levels(*unpack_sorted(row["run"].as_py()))
            for boundary_node in row["edges"].as_py():
                level = levels[len(boundary_node["prefix"]) - 1]
                node = level.edges[tuple(boundary_node["prefix"])]
                level.totals[node], level.children[node] = (
                    boundary_node["total"],
                    boundary_node["children"],
                )
            shard = row["shard"].as_py()
            filename = make_attempt_filename(f"trie-{shard:06}")
            _write_shard(levels, discount, f"{folder}/{filename}")
            yield pa.record_batch({"shard": [shard], "file": [filename]})

    next_boundaries = boundaries.withColumn("shard", F.col("shard") - 1).groupBy(
        "shard"
    )
    runs = scratch.keep(
        path_counts.groupBy("shard")
        .cogroup(next_boundaries)
        .applyInArrow(merge_counts, _RUN_SCHEMA)
    )
    boundary_nodes = runs.select("shard", F.inline("edges"))
    prefix_totals = boundary_nodes.groupBy("prefix").agg(
        F.sum("total").alias("total"), F.sum("children").alias("children")
    )
    totals_by_shard = null_safe_join(
        boundary_nodes.select("shard", "prefix"), prefix_totals, ["prefix"]
    ).groupBy("shard")
    boundary_totals = scratch.keep(
        totals_by_shard.agg(
            F.collect_list(F.struct("prefix", "total", "children")).alias("edges")
        )
    )
    return (
        runs.drop("edges")
        .join(boundary_totals, "shard")
        .mapInArrow(write_shards, "shard long, file string")
    )


@dataclass
class _TrieLevel:
    """The nodes at one depth of a shard.

    ``edges`` maps prefix to index for the first and last node, which other shards may share.
    """

    words: np.ndarray
    totals: np.ndarray
    pointers: np.ndarray
    children: np.ndarray
    edges: dict[tuple[int, ...], int]


def _build_levels(paths: list[np.ndarray], counts: np.ndarray) -> list[_TrieLevel]:
    start_masks = [
        mark_run_starts(*paths[:depth]) for depth in range(1, len(paths) + 1)
    ]
    levels = []
    for depth, starts in enumerate(map(np.flatnonzero, start_masks), 1):
        child_mask = start_masks[min(depth, len(paths) - 1)]
        pointers = np.append(
            np.flatnonzero(start_masks[depth - 1][child_mask]),
            np.count_nonzero(child_mask),
        )
        boundary_nodes = {
            tuple(int(word_ids[starts[node]]) for word_ids in paths[:depth]): node
            for node in (0, -1)
        }
        totals = np.add.reduceat(counts, starts)
        levels.append(
            _TrieLevel(
                paths[depth - 1][starts],
                totals,
                pointers,
                np.diff(pointers),
                boundary_nodes,
            )
        )
    return levels


def _write_shard(levels: list[_TrieLevel], discount: float, location: str) -> None:
    arrays = {"words_1": encode_elias_fano(levels[0].words + 1)}
    for depth, (parents, level) in enumerate(zip(levels, levels[1:]), 1):
        child_counts = np.diff(parents.pointers)
        group_offsets = lengths_to_offsets(level.words[parents.pointers[1:] - 1] + 1)[
            :-1
        ]
        shares = np.maximum(level.totals - discount, 0) / np.repeat(
            parents.totals, child_counts
        )
        arrays |= {
            f"pointers_{depth}": encode_elias_fano(parents.pointers),
            f"backoffs_{depth}": quantise(discount * parents.children / parents.totals),
            f"words_{depth + 1}": encode_elias_fano(
                np.repeat(group_offsets, child_counts) + level.words + 1
            ),
            f"shares_{depth + 1}": quantise(shares),
        }
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(data)], data)
            for name, data in arrays.items()
        }
    )
    with arrow_writer(location, batch.schema) as writer:
        writer.write_batch(batch)


class _TrieShard:
    """A memory-mapped trie shard. Without a file, the shard is empty and every lookup misses."""

    def __init__(self, location: str | None):
        batch = (
            open_arrow_reader(location).get_batch(0)
            if location
            else pa.record_batch({})
        )
        self._arrays = {
            name: batch[name].values.to_numpy() for name in batch.column_names
        }
        encoded_names = (
            name for name in self._arrays if name.startswith(("words", "pointers"))
        )
        self._rising = {name: EliasFano(self._arrays[name]) for name in encoded_names}

    def codes(self, paths: list[np.ndarray]) -> list[np.ndarray]:
        """Return the backoff and share codes along each path. Missing nodes get the codes for backoff 1 and share 0."""
        n_paths = len(paths[0])
        codes = [
            np.full(n_paths, code, np.uint8)
            for _ in paths[1:]
            for code in (_CERTAIN, _NEVER)
        ]
        if not self._arrays:
            return codes
        start = np.zeros(n_paths, np.int64)
        end = np.full(n_paths, len(self._rising["words_1"]))
        active = np.arange(n_paths)
        for depth, word_ids in enumerate(paths, 1):
            nodes, found = self._children(depth, start, end, word_ids[active])
            active, nodes = active[found], nodes[found]
            if depth > 1:
                codes[2 * depth - 3][active] = self._arrays[f"shares_{depth}"][nodes]
            if depth < len(paths):
                codes[2 * depth - 2][active] = self._arrays[f"backoffs_{depth}"][nodes]
                pointers = self._rising[f"pointers_{depth}"]
                start, end = pointers[nodes], pointers[nodes + 1]
        return codes

    def _children(
        self, depth: int, start: np.ndarray, end: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Search for each word among the siblings in ``[start, end)``, deduplicating consecutive identical lookups."""
        level = self._rising[f"words_{depth}"]
        is_run_start = mark_run_starts(start, word_ids)
        start = start[is_run_start]
        end = end[is_run_start]
        word_ids = word_ids[is_run_start]
        targets = np.where(start > 0, level[np.maximum(start - 1, 0)], 0) + word_ids + 1
        nodes = np.minimum(level.successors(targets), end - 1)
        inverse = np.cumsum(is_run_start) - 1
        return nodes[inverse], (level[nodes] == targets)[inverse]
