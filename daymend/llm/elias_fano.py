"""Elias-Fano encoding of a non-decreasing sequence, using about ``2 + log2(max_value / length)`` bits per value."""

from functools import cached_property

import numpy as np

from daymend.llm.arrays import lengths_to_offsets

_HEADER_BYTES = 16
_WORD_BYTES = 8


def encode_elias_fano(values: np.ndarray) -> np.ndarray:
    """Encode sorted values as bytes, with the low bits bit-packed and the high bits as unary-coded gaps."""
    length = len(values)
    low_width = min(56, max(0, (int(values[-1]) // length).bit_length() - 1))
    value_bytes = (
        np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(length, _WORD_BYTES)
    )
    low_bits = np.unpackbits(value_bytes, axis=1, count=low_width, bitorder="little")
    high_bits = np.zeros(length + (int(values[-1]) >> low_width) + 1, bool)
    high_bits[(values >> low_width) + np.arange(length)] = True
    return np.concatenate(
        [
            np.array([length, low_width], "<i8").view(np.uint8),
            np.packbits(low_bits, bitorder="little"),
            np.zeros(_WORD_BYTES, np.uint8),
            np.packbits(high_bits, bitorder="little"),
        ]
    )


class EliasFano:
    """In-place reader for an encoded sequence, with vectorized lookups by position or value.

    The low bits, which make up most of the data, are never copied. The index for select queries on
    the high bits is built lazily.
    """

    def __init__(self, data: np.ndarray):
        self._length, self._width = np.frombuffer(
            data[:_HEADER_BYTES].tobytes(), "<i8"
        ).tolist()
        low_bytes = (self._length * self._width + 7) // 8
        # View the buffer as overlapping 64-bit words with a 1-byte stride, so any value's low bits take a single read.
        self._low_words = np.ndarray((low_bytes + 1,), "<i8", data, _HEADER_BYTES, (1,))
        self._high = data[_HEADER_BYTES + low_bytes + _WORD_BYTES :]

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._buckets[positions].astype(np.int64) << self._width) | self._lows(
            positions
        )

    def successors(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of the first value >= each target, or the sequence length if there is none."""
        starts = self._bucket_starts
        bucket = np.minimum(targets >> self._width, len(starts) - 2)
        left = starts[bucket].astype(np.int64)
        right = starts[bucket + 1].astype(np.int64)
        target_lows = targets & ((1 << self._width) - 1)
        active = np.flatnonzero(left < right)
        while len(active):
            mid = (left[active] + right[active]) >> 1
            is_below = self._lows(mid) < target_lows[active]
            left[active[is_below]] = mid[is_below] + 1
            right[active[~is_below]] = mid[~is_below]
            active = active[left[active] < right[active]]
        return left

    def _lows(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return (self._low_words[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self._width) - 1
        )

    @cached_property
    def _buckets(self) -> np.ndarray:
        """The high bits of each value, decoded as the number of zeros before its set bit."""
        set_bit_positions = np.flatnonzero(
            np.unpackbits(self._high, bitorder="little").view(bool)
        )
        return (set_bit_positions - np.arange(self._length)).astype(np.uint32)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        """The start offset of each high-bits bucket, including an empty sentinel bucket after the last."""
        return lengths_to_offsets(
            np.bincount(self._buckets, minlength=int(self._buckets[-1]) + 2)
        ).astype(np.uint32)
