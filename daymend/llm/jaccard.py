"""An exact Jaccard similarity self-join on word shingles, computed as a blocked sparse matrix product.

If A is the document-shingle incidence matrix, the overlaps are A times its transpose. Almost all of
that product is zero or below the threshold, and prefix and size filters avoid computing those parts:

1. Count each shingle's document frequency. At threshold t, a document with n shingles needs an
   overlap of ``t n``, so it can only match documents that share one of its ``n - t n + 1`` rarest
   shingles. If all of those are unique to it, it has no match. This prunes most documents, and
   widely quoted passages are never rare enough to generate candidates.
2. Deduplicate identical sets and partition the rows into blocks of bounded size, colocating similar rows.
3. A tile is the product of two blocks. It receives only the rows that share a rare shingle with a row
   of compatible size in the other block, so most tiles are never computed.
4. Each tile accumulates its overlaps and discards those below the bound implied by the two set sizes. It
   returns counts and a spanning forest, never pairs. The forests are merged into connected components.

Counting links requires every tile of a group of similar texts. When only the groups are needed, tiles
between already connected rows of a large group are skipped, so a dense group takes linear time.

Shingles are compared by 64-bit hashes. The ``least`` parameter is the threshold as a fraction.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daymend.errors import InvalidArgument
from daymend.functions.columns import column
from daymend.llm.arrays import (
    distinct_rows,
    lengths_to_offsets,
    lengths_to_run_ids,
    mark_run_starts,
    sum_runs,
    splitmix64,
    spans,
    unpack_arrays,
)
from daymend.llm.blocks import (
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
from daymend.llm.components import least_members
from daymend.llm.memory import SMALL_BATCH_CONF, release_memory
from daymend.llm.routing import Route, split_requests
from daymend.llm.sparse_product import (
    IncidenceMatrix,
    find_min_reachable_rows,
    overlaps,
)
from daymend.llm.stored import materialize_as_parquet, locator, exclude_rows
from daymend.llm.texts import to_bytes_array, make_temp_column_name, text_or_empty
from daymend.operators.joins import null_safe_join
from daymend.session import scoped_settings
from daymend.sources.scratch import ScratchSpace, materialize

_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROW_BITS = 22
# If no group spans more blocks than this, computing all tiles is cheaper than a second pass over the rows.
_SINGLE_PASS_BLOCKS = 16
_MATRIX_ROW_SCHEMA = "node long, n_shingles long, signature binary, anchor long, rarest array<long>, shared binary"


@dataclass(frozen=True)
class TileSizeConfig:
    """Target number of rows and entries per matrix block. These settings never affect results."""

    rows: int = 1000
    entries: int = 400_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sizes: TaskSizeConfig = TaskSizeConfig(),
    tiles: TileSizeConfig = TileSizeConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Shingles are word n-grams with A to Z lowercased; a text shorter than ``shingle_words`` is one shingle.
    Returns one row per document: ``doc_id``, ``n_shingles``, ``n_links`` to other documents, and
    ``component_id``, the smallest id in its connected component, including its own. If
    ``count_links`` is false, the groups are the same and ``n_links`` is omitted.

    A null or empty text, or one without words, has no shingles and no links. Long texts are not
    truncated, and the threshold is inclusive. Each row is treated as a separate document, so
    duplicate rows link to each other. Ids may be of any orderable type; ``component_id`` is null
    only if all ids in the component are null. Empty input gives an empty result, and other columns
    are dropped.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise InvalidArgument(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    least = Fraction(threshold).limit_denominator(10**6)
    with ScratchSpace(docs.sparkSession, "jaccard") as scratch:
        blocks = build_word_blocks(docs, text_or_empty(text_col), column(id_col), sizes)
        rows = _build_matrix_rows(blocks, shingle_words, least, sizes, scratch)
        is_candidate = F.col("signature").isNotNull()
        payload = F.first(F.struct("n_shingles", "anchor", "rarest", "shared")).alias(
            "set"
        )
        distinct_sets = scratch.keep(
            rows.where(is_candidate)
            .groupBy("signature")
            .agg(
                F.min("node").alias("node"),
                F.min("doc_id").alias("least_id"),
                F.count("*").alias("copies"),
                payload,
            )
            .select("signature", "node", "least_id", "copies", "set.*")
        )
        partitioned = _with_home_blocks(distinct_sets, tiles, scratch)
        members = distinct_sets.select(
            "signature", "node", "least_id", (F.col("copies") - 1).alias("n_links")
        )
        if (
            count_links
            or partitioned.where(F.col("parts") > _SINGLE_PASS_BLOCKS).isEmpty()
        ):
            links = scratch.keep(
                _multiply(
                    partitioned,
                    _find_candidate_blocks(_build_postings(partitioned), least),
                    least,
                )
            )
            roots = least_members(links.select("node", "root"), scratch)
            with_counts = members.join(
                links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            members = with_counts.withColumn(
                "n_links", F.col("n_links") + F.coalesce("links", F.lit(0))
            )
        else:
            roots = _find_component_roots(partitioned, least, scratch)

        members = members.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        component_ids = members.groupBy("root").agg(
            F.min("least_id").alias("component_id")
        )
        groups = null_safe_join(members, component_ids, ["root"]).select(
            "signature", "component_id", "n_links"
        )
        columns = [
            "doc_id",
            "n_shingles",
            "component_id",
            *(["n_links"] if count_links else []),
        ]
        grouped = null_safe_join(
            rows.where(is_candidate), groups, ["signature"]
        ).select(*columns)
        singletons = rows.where(~is_candidate).withColumns(
            {"component_id": F.col("doc_id"), "n_links": F.lit(0)}
        )
        return materialize(grouped.union(singletons.select(*columns)), "groups")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, with its original columns.

    The row with the smallest id is kept (nulls last), with ties broken by file and row index.
    """
    stored_df = materialize_as_parquet(docs)
    doc_id = column(id_col)
    key_col = make_temp_column_name("id")
    sort_key = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        locator(stored_df).alias("locator"),
    )
    keyed_df = stored_df.withColumn(key_col, sort_key)
    groups = find_near_duplicate_groups(
        keyed_df,
        shingle_words,
        threshold,
        id_col=key_col,
        text_col=text_col,
        count_links=False,
    )
    return exclude_rows(
        stored_df,
        groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id.locator"),
    )


def _compute_shingle_sets(
    block: dict[str, pa.Scalar], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's shingle set size, and the concatenation of each set's sorted hashes."""
    (lengths, codes), (vocabulary,) = unpack_arrays(
        block["words"].as_py()
    ), unpack_arrays(block["vocabulary"].as_py())
    # Pad each document so that one shorter than the shingle width still yields a single shingle.
    padded = np.insert(
        codes,
        np.repeat(lengths_to_offsets(lengths)[1:], width - 1),
        len(vocabulary) - 1,
    )
    word_hashes = splitmix64(vocabulary)[padded]
    hashes = word_hashes.copy()
    for offset in range(1, width):
        hashes[:-offset] *= _ROLLING_HASH_MULTIPLIER
        hashes[:-offset] += word_hashes[offset:]
    n_windows = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    hashes = splitmix64(
        hashes[spans(lengths_to_offsets(lengths + width - 1)[:-1], n_windows)]
    )
    for start, stop in pairwise(lengths_to_offsets(n_windows).tolist()):
        hashes[start:stop].sort()
    is_first = mark_run_starts(lengths_to_run_ids(n_windows), hashes)
    return sum_runs(is_first, n_windows), hashes[is_first]


def _build_matrix_rows(
    words: DataFrame,
    width: int,
    least: Fraction,
    sizes: TaskSizeConfig,
    output_scratch: ScratchSpace,
) -> DataFrame:
    """Build one matrix row per document. Documents that cannot match get only ``doc_id``, ``node`` and ``n_shingles``.

    Candidates also get their set's ``signature``, the ``shared`` shingles that may occur in other documents,
    the smallest of those as their ``anchor``, and the ``rarest`` of those for prefix filtering.
    """
    with ScratchSpace(words.sparkSession, "shingles") as scratch:
        with scoped_settings(words.sparkSession, SMALL_BATCH_CONF):
            blocks = scratch.keep(words)
        n_words = sum_column(blocks, "n_words")
        # Frequencies are keyed by the hash's high bits. An occasional collision only overestimates a frequency.
        key_bits = min(62, n_words.bit_length() + 7)
        shards = sizes.shards(words, n_words)
        route = Route.over_hashes(words.sparkSession, key_bits, shards, sizes.fan_out)
        ranges = route.first_ranges
        row_schema = to_arrow_schema(StructType.fromDDL(_MATRIX_ROW_SCHEMA))

        def get_distinct_keys(
            hashes: np.ndarray,
        ) -> tuple[list[np.ndarray], np.ndarray]:
            return distinct_rows([(hashes >> 64 - key_bits).astype(np.int64)])

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_rows(batches):
                keys, key_indices = get_distinct_keys(
                    _compute_shingle_sets(block, width)[1]
                )
                yield split_requests(
                    block["block"].as_py(), keys, np.bincount(key_indices), ranges
                )

        def build_block_rows(
            block_table: pa.Table, response_table: pa.Table
        ) -> pa.Table:
            block = get_single_row(block_table)
            set_sizes, hashes = _compute_shingle_sets(block, width)
            frequencies = concat_responses(response_table, 1)[0][
                get_distinct_keys(hashes)[1]
            ]
            offsets = lengths_to_offsets(set_sizes).tolist()
            first_node = block["block"].as_py() << _ROW_BITS
            rows = [
                {"node": first_node + i}
                | _build_matrix_row(hashes[start:stop], frequencies[start:stop], least)
                for i, (start, stop) in enumerate(pairwise(offsets))
            ]
            return pa.Table.from_pylist(rows, row_schema).append_column(
                "doc_id", block["tags"].values
            )

        routed = route.send(
            blocks.mapInArrow(build_requests, REQUEST_SCHEMA), shards, scratch
        )
        responses = scratch.keep(routed.returned(serve_count_requests(routed.arrived)))
        schema = StructType.fromDDL(_MATRIX_ROW_SCHEMA).add(
            "doc_id", blocks.schema["tags"].dataType.elementType
        )
        return output_scratch.keep(
            combine_with_responses(blocks, responses, build_block_rows, schema)
        )


def _build_matrix_row(
    hashes: np.ndarray, frequencies: np.ndarray, least: Fraction
) -> dict:
    size, is_shared = len(hashes), frequencies > 1
    n_shared = np.count_nonzero(is_shared)
    min_overlap = -(-size * least.numerator // least.denominator)
    if not size or n_shared < min_overlap:
        return {"n_shingles": size}
    shared = hashes[is_shared].view(np.int64)
    return {
        "n_shingles": size,
        "signature": xxhash.xxh3_128_digest(hashes),
        "anchor": shared[0],
        "rarest": shared[
            np.argsort(frequencies[is_shared], kind="stable")[
                : n_shared - min_overlap + 1
            ]
        ],
        "shared": shared.tobytes(),
    }


def _with_home_blocks(
    rows: DataFrame, tiles: TileSizeConfig, scratch: ScratchSpace
) -> DataFrame:
    """Assign each row a ``home`` block by bucketing on its anchor, splitting oversized buckets into ``parts``."""
    weight = F.greatest(F.col("n_shingles"), F.lit(-(-tiles.entries // tiles.rows)))
    n_buckets = 2 * sum_column(rows, weight) // tiles.entries + 1
    bucket = F.pmod("anchor", F.lit(n_buckets)).alias("bucket")
    bucketed = rows.select("node", "copies", "n_shingles", "rarest", "shared", bucket)
    part_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.sum(weight) / tiles.entries).alias("parts")
    )
    home_block = F.col("bucket") + n_buckets * F.pmod(F.xxhash64("node"), "parts")
    return scratch.keep(
        null_safe_join(bucketed, part_counts, ["bucket"])
        .withColumn("home", home_block)
        .drop("bucket")
    )


def _build_postings(rows: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Explode each row into one posting per rarest ``shingle``, with its known component ``root`` (default: itself)."""
    with_roots = (
        rows.withColumn("root", F.col("node"))
        if roots is None
        else rows.join(roots, "node", "left")
    )
    root = F.coalesce("root", "node").alias("root")
    return with_roots.select(
        "node", "home", "n_shingles", root, F.explode("rarest").alias("shingle")
    )


def _find_component_roots(
    rows: DataFrame, least: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Find the connected component roots in two passes that skip most tiles of a dense group.

    Pass one compares each shingle's rows with those in one of its blocks (the hub). Pass two compares them with
    those outside its most common component. Any pair still disconnected includes such a row, so no group is split.
    """
    postings = _build_postings(rows)
    block_ranges = scratch.keep(
        postings.groupBy("shingle").agg(
            F.min("home").alias("hub"), F.max("home").alias("last")
        )
    )
    with_hubs = null_safe_join(postings, block_ranges, ["shingle"]).withColumn(
        "seeks", F.col("home") == F.col("hub")
    )
    links = _multiply(
        rows, _find_probe_candidate_blocks(scratch.keep(with_hubs), least), least
    )
    roots = least_members(links.select("node", "root"), scratch)

    # If a shingle occurs in only one block, all of its rows were already compared in pass one.
    multi_block_shingles = block_ranges.where(F.col("hub") != F.col("last")).select(
        "shingle"
    )
    with_roots = scratch.keep(
        null_safe_join(
            _build_postings(rows, roots), multi_block_shingles, ["shingle"], "left_semi"
        )
    )
    root_counts = with_roots.groupBy("shingle", "root").count()
    top_roots = root_counts.groupBy("shingle").agg(
        F.max(F.struct("count", "root"))["root"].alias("commonest")
    )
    with_probes = null_safe_join(with_roots, top_roots, ["shingle"]).withColumn(
        "seeks", F.col("root") != F.col("commonest")
    )
    new_links = scratch.keep(
        _multiply(
            rows, _find_probe_candidate_blocks(scratch.keep(with_probes), least), least
        )
    )
    return (
        roots
        if new_links.isEmpty()
        else least_members(roots.union(new_links.select("node", "root")), scratch)
    )


def _find_probe_candidate_blocks(postings: DataFrame, least: Fraction) -> DataFrame:
    """Run :func:`_find_candidate_blocks` on the posting pairs in which at least one is a probe (``seeks`` is true)."""
    # A probe can match any posting, while a non-probe can only match probes.
    probe_join_key = F.explode(
        F.when(F.col("seeks"), F.lit([True, False])).otherwise(F.lit([True]))
    )
    return _find_candidate_blocks(
        postings,
        least,
        postings.withColumn("seeks", probe_join_key),
        ("shingle", "seeks"),
    )


def _find_candidate_blocks(
    postings: DataFrame,
    least: Fraction,
    targets: DataFrame | None = None,
    join_keys: Sequence[str] = ("shingle",),
) -> DataFrame:
    """Pair each ``node`` with each ``other`` block where a target of compatible size and another root shares a shingle."""
    size, root = F.col("n_shingles"), F.col("root")
    by_block = (postings if targets is None else targets).groupBy(
        *join_keys, F.col("home").alias("other")
    )
    only_root = F.when(F.min(root) == F.max(root), F.min(root)).alias("only_root")
    block_stats = by_block.agg(
        F.min(size).alias("smallest"), F.max(size).alias("largest"), only_root
    )
    size_filter = (F.col("largest") * least.denominator >= size * least.numerator) & (
        size * least.denominator >= F.col("smallest") * least.numerator
    )
    has_other_root = ~root.eqNullSafe(F.col("only_root"))
    return (
        postings.join(block_stats, list(join_keys))
        .where(size_filter & has_other_root)
        .select("node", "other")
        .distinct()
    )


def _multiply(
    rows: DataFrame, candidate_blocks: DataFrame, least: Fraction
) -> DataFrame:
    """Compute each tile, returning the ``node``, ``links`` count and tile-local ``root`` of every linked row."""
    tiled = null_safe_join(
        candidate_blocks, rows.drop("rarest", "parts"), ["node"]
    ).withColumns(
        {"upper": F.least("home", "other"), "lower": F.greatest("home", "other")}
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        links = _link_tile(tile, least)
        release_memory()
        return links

    return tiled.groupBy("upper", "lower").applyInArrow(
        process_tile, "node long, links long, root long"
    )


def _link_tile(tile: pa.Table, least: Fraction) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, copies, sizes, home_blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "n_shingles", "home")
    )
    shared = to_bytes_array(tile["shared"].combine_chunks())
    hashes, row_ids = np.frombuffer(b"".join(shared), np.int64), lengths_to_run_ids(
        [len(buf) // 8 for buf in shared]
    )
    order = np.argsort(hashes)
    row_ids, col_ids = row_ids[order], np.cumsum(mark_run_starts(hashes[order])) - 1

    def build_submatrix(is_member: np.ndarray) -> tuple[np.ndarray, IncidenceMatrix]:
        entry_mask = is_member[row_ids]
        members = np.flatnonzero(is_member)
        return members, IncidenceMatrix(
            len(members),
            (np.cumsum(is_member) - 1)[row_ids[entry_mask]],
            col_ids[entry_mask],
        )

    upper = tile["upper"][0].as_py()
    lower = tile["lower"][0].as_py()
    (left, left_matrix), (right, right_matrix) = build_submatrix(
        home_blocks == upper
    ), build_submatrix(home_blocks == lower)
    overlap = overlaps(left_matrix, right_matrix, col_ids[-1] + 1)
    # Jaccard similarity >= t if and only if overlap >= t / (1 + t) times the sum of the two set sizes.
    adjacency = overlap * (
        least.numerator + least.denominator
    ) >= least.numerator * np.add.outer(sizes[left], sizes[right])
    if upper == lower:
        adjacency = np.triu(adjacency, 1)
    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[left] += adjacency @ copies[right]
    link_counts[right] += copies[left] @ adjacency
    roots = nodes[find_min_reachable_rows(adjacency, left, right, len(nodes))]
    return pa.table({"node": nodes, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )
