"""Tests that the array helpers and Elias-Fano encoding match reference implementations."""

from bisect import bisect_left

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from daymend.llm.arrays import (
    distinct_rows,
    pack_arrays,
    pack_sorted,
    unpack_arrays,
    unpack_sorted,
)
from daymend.llm.elias_fano import EliasFano, encode_elias_fano

NUMBERS = st.integers(0, 3) | st.integers(0, 1000) | st.integers(0, 2**62)
quick_settings = settings(deadline=None, max_examples=60)


@quick_settings
@given(st.lists(st.lists(NUMBERS), max_size=3))
def test_pack_arrays_round_trip(arrays):
    assert [
        values.tolist()
        for values in unpack_arrays(
            pack_arrays(*(np.array(a, np.int64) for a in arrays))
        )
    ] == arrays


@quick_settings
@given(st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS)))
def test_distinct_rows_are_sorted_and_round_trip_through_packing(rows):
    columns, inverse_indices = distinct_rows(
        list(np.array(rows, np.int64).reshape(-1, 3).T)
    )
    distinct = list(zip(*(values.tolist() for values in columns)))
    assert distinct == sorted(set(rows))
    assert [distinct[index] for index in inverse_indices] == rows
    unpacked_columns, counts = unpack_sorted(
        pack_sorted(columns, np.bincount(inverse_indices))
    )
    assert list(zip(*unpacked_columns)) == distinct
    assert counts.tolist() == [rows.count(row) for row in distinct]


@quick_settings
@given(st.lists(NUMBERS, min_size=1).map(sorted), st.lists(NUMBERS))
def test_elias_fano_supports_random_access_and_successor_queries(values, targets):
    sequence = EliasFano(encode_elias_fano(np.array(values)))
    assert sequence[np.arange(len(values))].tolist() == values
    targets = [*targets, *values, values[-1] + 1]
    assert sequence.successors(np.array(targets)).tolist() == [
        bisect_left(values, target) for target in targets
    ]


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 10_000))
    assert 8 * len(encode_elias_fano(values)) / len(values) < 2.1 + 10
