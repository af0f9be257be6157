"""Divide-and-conquer byte-level BPE: encode each half of a text, then join the tokens (a monoid).

A text is split recursively at its midpoint until the leaves are short. A join re-encodes a window of
tokens around the split point, expanding it until the tokens outside cannot change. This relies on two properties:

* Under the split pattern, a space before a non-whitespace character always starts a new piece.
  Tokens beyond such a leading space are unaffected by the split.
* Within one piece, a token sequence is the encoding of its bytes if and only if every adjacent pair is
  the encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So a
  window is wide enough once re-encoding leaves its outermost tokens unchanged.

The second property handles long spans without spaces, which would otherwise be re-encoded at
every level of the tree.
"""

import base64
import heapq
import re
import string
from collections.abc import Callable, Mapping
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymend.errors import InvalidArgument
from daymend.functions.columns import column
from daymend.llm.arrays import lengths_to_offsets, spans
from daymend.llm.texts import (
    BoundedCache,
    to_bytes_array,
    text_or_empty,
    with_computed_columns,
)
from daymend.llm.tokenizing import ID_BYTES, pack_ids

# Pre-tokenisation pattern: each match is a piece that is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A space followed by a byte that cannot start a whitespace character in UTF-8.
_LEADING_SPACE_PATTERN = re.compile(rb" [\x21-\x7e\xc3-\xe0\xe4-\xf4]")

LEAF_BYTES = 1024
_PIECE_LEAF_BYTES = 8
_FAN_IN = 16

Ranks = Mapping[bytes, int]
Tokens = tuple[bytes, ...]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the vocabulary from a rank file with one Base64-encoded token and its id per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InvalidArgument(f"{path} lacks a token for some byte")
    return ranks


def encode_texts(
    docs_df: DataFrame, ranks: Ranks, text_col: str = "text", decode: bool = False
) -> DataFrame:
    """Add each text's token ``ids``, without special tokens and without a shuffle.

    If ``decode`` is set, the same pass adds ``decoded``, the bytes that those ids decode to.

    A null or empty text has no ids. Texts and unbroken pieces may be of any length. Merges of equal
    rank are applied leftmost first. Rows are encoded independently, so duplicate rows and null ids
    need no special handling. Other columns are preserved unless an output column has the same name.
    """

    def make_batch_encoder():
        encode = TreeEncoder(ranks).encode
        decode_batch = _make_decoder(ranks)

        def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
            ids = pa.array(
                [pack_ids(encode(text)) for text in to_bytes_array(texts)], pa.binary()
            )
            return {"ids": ids, "decoded": decode_batch(ids) if decode else None}

        return encode_batch

    return with_computed_columns(
        docs_df,
        text_or_empty(text_col),
        make_batch_encoder,
        "ids binary, decoded binary" if decode else "ids binary",
    )


def decode_ids(df: DataFrame, ranks: Ranks, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that each row's ids decode to: empty for null input, null if any id is unknown."""

    def make_batch_decoder():
        decode_batch = _make_decoder(ranks)
        return lambda ids: {"decoded": decode_batch(ids)}

    return with_computed_columns(
        df,
        F.coalesce(column(ids_col), F.lit(b"")),
        make_batch_decoder,
        "decoded binary",
    )


class TreeEncoder:
    """Divide-and-conquer text encoder. Uses ``tiktoken`` for leaves and for windows between leading spaces."""

    def __init__(self, ranks: Ranks, leaf_bytes: int = LEAF_BYTES):
        self._leaf_bytes = max(leaf_bytes, 8)
        self._leaves = tiktoken.Encoding(
            "leaves", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._openers = {
            rank for token, rank in ranks.items() if _LEADING_SPACE_PATTERN.match(token)
        }
        self._pieces = PieceEncoder(ranks)

    def encode(self, text: bytes) -> list[int]:
        """Encode UTF-8 text into token ids."""
        if len(text) <= self._leaf_bytes:
            return self._leaves.encode_ordinary(text.decode(errors="replace"))
        middle = len(text) // 2
        if not _LEADING_SPACE_PATTERN.search(text, middle, middle + self._leaf_bytes):
            return self._encode_around_stretch(text, middle)
        while text[middle] & 0xC0 == 0x80:
            middle += 1
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Combine the token ids of two texts into the token ids of their concatenation."""
        if not left or not right:
            return left + right
        start, stop = len(left) - 1, 0
        while start and left[start] not in self._openers:
            start -= 1
        while stop < len(right) and right[stop] not in self._openers:
            stop += 1
        window = self._leaves.decode_bytes(left[start:] + right[:stop])
        return left[:start] + self._encode_window(window) + right[stop:]

    def _encode_window(self, window: bytes) -> list[int]:
        text = window.decode(errors="replace")
        return (
            self._leaves.encode_ordinary(text)
            if len(window) <= self._leaf_bytes
            else self._pieces.encode(text)
        )

    def _encode_around_stretch(self, text: bytes, position: int) -> list[int]:
        """Encode the span between the leading spaces around ``position`` once, and the text on each side separately."""
        start = max(
            (
                match.start()
                for match in _LEADING_SPACE_PATTERN.finditer(text, 0, position + 1)
            ),
            default=0,
        )
        stop = (
            match.start()
            if (match := _LEADING_SPACE_PATTERN.search(text, position))
            else len(text)
        )
        return (
            self.encode(text[:start])
            + self._encode_window(text[start:stop])
            + self.encode(text[stop:])
        )


class PieceSplitter:
    """Reproduces ``tiktoken``'s pre-tokenisation, which the library does not expose.

    Regex engines differ in their Unicode tables, so each character is classified with ``tiktoken``
    and the pattern runs on a copy of the text with an ASCII placeholder for each character class.
    """

    def __init__(self):
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        self._classes = {
            placeholder: tiktoken.Encoding(
                "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
            )
            for placeholder, pattern in (
                ("x", r"\p{L}"),
                ("0", r"\p{N}"),
                ("\t", r"\s"),
            )
        }

    def split(self, text: str) -> list[str]:
        """Split text into the matches of :data:`SPLIT_PATTERN`."""
        chars_to_classify = "".join(set(text).difference(string.ascii_letters, " '"))
        placeholders = dict.fromkeys(map(ord, chars_to_classify), "#")
        for placeholder, encoding in self._classes.items():
            placeholders |= dict.fromkeys(
                map(ord, encoding.decode(encoding.encode_ordinary(chars_to_classify))),
                placeholder,
            )
        offsets = accumulate(
            map(len, regex.findall(SPLIT_PATTERN, text.translate(placeholders))),
            initial=0,
        )
        return [text[start:stop] for start, stop in pairwise(offsets)]


class PieceEncoder:
    """Divide-and-conquer encoder for pieces of any length, with a bounded cache of encoded windows."""

    def __init__(self, ranks: Ranks):
        self._ranks, self._splitter, self._windows = (
            ranks,
            PieceSplitter(),
            BoundedCache(self.merge, max_entries=100_000),
        )

    def encode(self, text: str) -> list[int]:
        """Encode text into token ids, piece by piece. A piece that is already a token is not split."""
        ranks = self._ranks
        pieces = map(str.encode, self._splitter.split(text))
        return [
            ranks[token]
            for piece in pieces
            for token in ((piece,) if piece in ranks else self.tokens(piece))
        ]

    def tokens(self, data: bytes) -> Tokens:
        """Tokenise the bytes of a single piece."""
        if len(data) <= _PIECE_LEAF_BYTES:
            return self._windows[data]
        middle = len(data) // 2
        return self.join(self.tokens(data[:middle]), self.tokens(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine the tokens of two adjacent parts of a piece into the tokens of their concatenation."""
        n_left = n_right = 1
        while True:
            window = self._windows[b"".join(left[-n_left:] + right[:n_right])]
            if n_left < len(left) and window[0] != left[-n_left]:
                n_left *= 2
            elif n_right < len(right) and window[-1] != right[n_right - 1]:
                n_right *= 2
            else:
                return left[:-n_left] + window + right[n_right:]

    def merge(self, data: bytes) -> Tokens:
        """Apply standard BPE to a leaf or window: merge the lowest-rank adjacent pair until no merges remain."""
        size, get_rank = len(data), self._ranks.get
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = token_ends[start]
            if not 0 < middle < end or token_ends[middle] != end:
                continue
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_starts[start], end))
            if (
                end < size
                and (rank := get_rank(data[start : token_ends[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, token_ends[end]))
        return tuple([data[start:end] for start, end in enumerate(token_ends) if end])


def _make_decoder(ranks: Ranks) -> Callable[[pa.Array], pa.Array]:
    """Return a batch decoder that looks up each row's tokens and concatenates them with a tree reduction."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    unknown_id = max(tokens_by_id) + 1
    vocabulary = pa.array(
        [tokens_by_id.get(rank) for rank in range(unknown_id + 1)], pa.binary()
    )

    def decode(ids: pa.Array) -> pa.Array:
        nodes = vocabulary.take(
            np.minimum(np.frombuffer(b"".join(to_bytes_array(ids)), "<u4"), unknown_id)
        )
        node_counts = pc.binary_length(ids).to_numpy() // ID_BYTES
        while (node_counts != 1).any():
            parent_counts = np.maximum(1, -(-node_counts // _FAN_IN))
            child_offsets = np.repeat(
                lengths_to_offsets(node_counts)[:-1], parent_counts
            ) + _FAN_IN * spans(np.zeros_like(parent_counts), parent_counts)
            children = pa.ListArray.from_arrays(
                np.append(child_offsets, len(nodes)).astype(np.int32), nodes
            )
            nodes = pc.binary_join(children, b"")
            node_counts = parent_counts
        return nodes

    return decode
