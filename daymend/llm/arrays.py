"""NumPy helpers for ragged and sorted integer arrays, and a compact serialisation format for shuffles."""

from collections.abc import Sequence

import numpy as np
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of every element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each consecutive run, or 0 for an empty run."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = lengths > 0
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(
            values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
        )
    return sums


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always marked."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct rows of the columns in ascending order, and each input row's index among them."""
    order = stable_argsort(columns[-1])
    for values in reversed(columns[:-1]):
        order = order[stable_argsort(values[order])]
    sorted_columns = [values[order] for values in columns]
    is_run_start = mark_run_starts(*sorted_columns)
    inverse_indices = np.empty(len(order), np.int64)
    inverse_indices[order] = np.cumsum(is_run_start) - 1
    return [values[is_run_start] for values in sorted_columns], inverse_indices


def sum_by_index(indices: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Sum integer weights by index into an array of length ``size``."""
    return np.bincount(indices, weights, size).astype(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijective 64-bit mix in which every output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialise arrays of non-negative integers into one compressed binary value.

    Each byte plane is compressed separately, so small numbers take little space.
    """
    byte_widths = [
        (int(values.max(initial=0)).bit_length() + 7) // 8 for values in arrays
    ]
    header = np.array([len(arrays), *map(len, arrays), *byte_widths], "<i8").tobytes()
    raw_size = len(header) + sum(
        len(values) * width for values, width in zip(arrays, byte_widths)
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(raw_size)
    chunks = [compressor.compress(header)]
    for values, width in zip(arrays, byte_widths):
        raw_bytes = np.ascontiguousarray(values, "<i8").view(np.uint8)
        for plane in range(width):
            chunks += compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            ), compressor.compress(raw_bytes[plane::8].tobytes())
    return b"".join([*chunks, compressor.flush()])


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Deserialise the output of :func:`pack_arrays` into 64-bit integer arrays."""
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    n_arrays = int(data[:8].view("<i8")[0])
    offset = 8 + 16 * n_arrays
    arrays = []
    for length, width in data[8:offset].view("<i8").reshape(2, n_arrays).T.tolist():
        arrays.append(np.zeros(length, "<i8"))
        for plane in range(width):
            arrays[-1].view(np.uint8)[plane::8] = data[offset : offset + length]
            offset += length
    return arrays


def pack_sorted(columns: Sequence[np.ndarray], counts: np.ndarray) -> bytes:
    """Serialise sorted rows and their counts, delta-encoding a column while the preceding columns are unchanged."""
    same_prefix = np.arange(len(counts)) > 0
    encoded_columns = []
    for values in columns:
        deltas = np.diff(values, prepend=0)
        encoded_columns.append(np.where(same_prefix, deltas, values))
        same_prefix &= deltas == 0
    return pack_arrays(*encoded_columns, counts)


def unpack_sorted(packed: bytes) -> tuple[list[np.ndarray], np.ndarray]:
    """Deserialise the output of :func:`pack_sorted` into columns and counts."""
    *encoded_columns, counts = unpack_arrays(packed)
    positions = np.arange(len(counts))
    same_prefix = positions > 0
    columns = []
    for deltas in encoded_columns:
        running_sum = np.cumsum(deltas)
        run_starts = np.maximum.accumulate(np.where(same_prefix, 0, positions))
        columns.append(running_sum - (running_sum - deltas)[run_starts])
        same_prefix &= deltas == 0
    return columns, counts
