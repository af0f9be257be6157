"""A word-level FM-index over one shard (Ferragina and Manzini, 2000), with batched phrase search.

The text is the shard's documents encoded as word ids starting at 1, each document followed by the
end sentinel 0. The index does not store the text itself. It stores the Burrows-Wheeler transform
(BWT) as a wavelet tree, along with a sampled suffix array.
"""

from dataclasses import dataclass

import numpy as np

from daymend.llm.arrays import mark_run_starts, stable_argsort

END_SENTINEL = 0


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, packed: bytes):
        self.packed = packed
        self._words = np.frombuffer(packed, "<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitVector":
        """Pack a boolean array, padded so that a rank query one past the end is valid."""
        return cls(
            np.packbits(bits, bitorder="little")
            .tobytes()
            .ljust(8 * (len(bits) // 64 + 1), b"\0")
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


@dataclass(frozen=True)
class WaveletTree:
    """A sequence stored as one bit vector per symbol bit, with each level's nodes concatenated.

    Each level stably partitions zeros before ones, least significant bit first. The leaves are therefore
    in sorted order, and a traversal ends at a symbol's rank plus the number of smaller symbols.
    """

    size: int
    levels: list[BitVector]

    @classmethod
    def of(cls, symbols: np.ndarray) -> "WaveletTree":
        """Build the tree from non-negative integers."""
        levels = []
        for bit in range(int(symbols.max(initial=0)).bit_length()):
            is_one = symbols & 1 << bit > 0
            levels.append(BitVector.of(is_one))
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )
        return cls(len(symbols), levels)

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the symbols smaller than each query symbol, plus the equal ones before its position.

        If ``symbols`` is omitted, the symbol stored at each position is used (the LF mapping).
        """
        for bit, level in enumerate(self.levels):
            is_one = level[positions] if symbols is None else symbols & 1 << bit > 0
            n_zeros = self.size - level.rank(np.array([self.size]))
            ones_before = level.rank(positions)
            positions = np.where(is_one, n_zeros + ones_before, positions - ones_before)
        return positions


@dataclass(frozen=True)
class FmIndex:
    """The BWT (``preceding``), a mask of the ``sampled`` suffixes, and their text positions (``samples``)."""

    preceding: WaveletTree
    sampled: BitVector
    samples: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray, sample_interval: int) -> "FmIndex":
        """Index a text ending in :data:`END_SENTINEL`. Document starts are always sampled, so LF steps never cross them."""
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        is_sampled = (suffix_array % sample_interval == 0) | (bwt == END_SENTINEL)
        return cls(
            WaveletTree.of(bwt), BitVector.of(is_sampled), suffix_array[is_sampled]
        )

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array range of each phrase ``symbols[end - length : end]``, as start and stop rows.

        Uses backward search. A negative symbol denotes an out-of-vocabulary word, and a phrase
        containing one gets an empty range.
        """
        ranges = np.tile([[0], [self.preceding.size]], len(ends))
        active = np.arange(len(ends))
        for step in range(1, int(lengths.max(initial=0)) + 1):
            active = active[
                (lengths[active] >= step) & (ranges[0, active] < ranges[1, active])
            ]
            step_symbols = symbols[ends[active] - step]
            ranges[:, active[step_symbols < 0]] = 0
            active = active[step_symbols >= 0]
            step_symbols = step_symbols[step_symbols >= 0]
            ranges[:, active] = self.preceding.sorted_rank(
                ranges[:, active], step_symbols
            )
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self.sampled[rows]
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self.preceding.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. End sentinels are ordered by position."""
    suffixes = stable_argsort(text)
    sa_indices = np.arange(len(text))
    positions = suffixes
    ranks = np.empty(len(text), np.int64)
    is_group_start = mark_run_starts(text[suffixes]) | (text[suffixes] == END_SENTINEL)
    prefix_len = 1
    while True:
        ranks[positions] = np.maximum.accumulate(
            np.where(is_group_start, sa_indices, 0)
        )
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        sa_indices = sa_indices[is_tied]
        positions = positions[is_tied]
        if not len(sa_indices):
            return suffixes
        keys = ranks[positions] * len(text) + ranks[positions + prefix_len]
        order = stable_argsort(keys)
        suffixes[sa_indices] = positions = positions[order]
        is_group_start = mark_run_starts(keys[order])
        prefix_len = 2 * prefix_len
