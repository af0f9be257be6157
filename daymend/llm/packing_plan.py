"""Plan how to bin-pack pieces into sequences, given a histogram of piece lengths.

Planning cost depends only on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

Pattern = tuple[tuple[int, int], ...]
"""The contents of one sequence, as ``(length, repeats)`` pairs."""


class _PieceInventory:
    """Counts of unassigned pieces by length, with an index for subset-sum lookups.

    ``_ways[k][total]`` is the number of ordered choices of ``k`` available lengths that sum to
    ``total``. ``_ways[k]`` is the k-th power of the generating polynomial of the available lengths,
    so an exhausted length can be removed from the index with a few shifted subtractions.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add pieces to the inventory, or remove them if ``count`` is negative."""
        was_available = self.counts[length] > 0
        self.counts[length] += count
        if was_available != (self.counts[length] > 0):
            sign = -1 if was_available else 1
            for k, binomials in ((3, (3, 3, 1)), (2, (2, 1)), (1, (1,))):
                for power, binomial in enumerate(binomials, 1):
                    if (shift := power * length) < len(self.counts):
                        self._ways[k, shift:] += (
                            sign**power * binomial * self._ways[k - power, :-shift]
                        )

    def longest(self, max_length: int) -> int:
        """Return the longest available length up to ``max_length``, or 0 if there is none."""
        available = np.flatnonzero(self.counts[: max_length + 1])
        return int(available[-1]) if len(available) else 0

    def take_complement(self, gap: int) -> list[int]:
        """Remove the fewest pieces (at most three) that fill ``gap`` exactly and return their lengths, or ``[]`` if none do."""
        return next(
            filter(None, (self._take(gap, n_pieces) for n_pieces in (1, 2, 3))), []
        )

    def _take(self, gap: int, n_pieces: int) -> list[int]:
        if not self._ways[n_pieces, gap]:
            return []
        candidates = np.flatnonzero(
            (self._ways[1, : gap + 1] > 0) & (self._ways[n_pieces - 1, gap::-1] > 0)
        )
        # Try the most even splits first, to save short pieces for filling other gaps.
        for length in candidates[
            np.argsort(np.abs(candidates * n_pieces - gap), kind="stable")
        ].tolist():
            self.add(length, -1)
            if n_pieces == 1:
                return [length]
            if rest := self._take(gap - length, n_pieces - 1):
                return [length, *rest]
            self.add(length, 1)
        return []


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return ``(pattern, sequence count)`` pairs that pack every piece in the length histogram ``counts``.

    Pieces are processed longest first. The gap left by each is filled exactly with one to three other
    pieces, and the pattern is repeated as often as the inventory allows. While a gap is too large for
    an exact fit, it is reduced with the longest piece that fits. Pieces with no exact fit are packed
    by best-fit decreasing at the end.

    Exact fits can consume short pieces that would otherwise fill unused space next to long ones. So
    unless the plan reaches the lower bound on the sequence count, two alternatives are tried: one that
    accepts inexact fits instead of deferring them, and one that uses only best-fit decreasing. The
    plan with the fewest sequences is returned, with ties going to the earliest.
    """

    def count_sequences(plan: list[tuple[Pattern, int]]) -> int:
        return sum(n_sequences for _, n_sequences in plan)

    plan = _pack_exact_fit(counts, capacity, accept_gaps=False)
    if (count_sequences(plan) - 1) * capacity < sum(
        length * count for length, count in counts.items()
    ):
        return plan
    return min(
        plan,
        _pack_exact_fit(counts, capacity, accept_gaps=True),
        _pack_best_fit(counts, capacity),
        key=count_sequences,
    )


def _pack_exact_fit(
    counts: Mapping[int, int], capacity: int, accept_gaps: bool
) -> list[tuple[Pattern, int]]:
    inventory = _PieceInventory(counts, capacity)
    plan = []
    residual = Counter()
    while longest := inventory.longest(capacity):
        pattern_counts, gap = Counter(), capacity
        selected = [longest]
        inventory.add(longest, -1)
        while selected:
            pattern_counts.update(selected)
            gap -= sum(selected)
            selected = inventory.take_complement(gap) if gap else []
            if not selected and (filler_length := inventory.longest(gap)):
                # Leave room for three pieces, so the subset-sum index can still find an exact fit.
                selected = [filler_length] * int(
                    min(
                        inventory.counts[filler_length],
                        max(1, gap // filler_length - 3),
                    )
                )
                inventory.add(filler_length, -len(selected))
        if gap and not accept_gaps:
            for length, repeats in pattern_counts.items():
                inventory.add(length, repeats)
            residual[longest] = int(inventory.counts[longest])
            inventory.add(longest, -residual[longest])
        else:
            extra_sequences = min(
                int(inventory.counts[length]) // repeats
                for length, repeats in pattern_counts.items()
            )
            for length, repeats in pattern_counts.items():
                inventory.add(length, -extra_sequences * repeats)
            plan.append(
                (
                    tuple(sorted(pattern_counts.items(), reverse=True)),
                    extra_sequences + 1,
                )
            )
    return plan + _pack_best_fit(residual, capacity)


def _pack_best_fit(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Pack pieces by best-fit decreasing, processing sequences with the same pattern as one batch."""
    patterns_by_gap: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    gaps: list[int] = []

    def add_pattern(gap: int, pattern: Pattern, n_sequences: int) -> None:
        if n_sequences:
            patterns_by_gap[gap].append((pattern, n_sequences))
            insort(gaps, gap)

    add_pattern(capacity, (), sum(counts.values()))
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap = gaps.pop(bisect_left(gaps, length))
            pattern, n_sequences = patterns_by_gap[gap].pop()
            repeats = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // repeats)
            add_pattern(gap, pattern, n_sequences - n_filled)
            add_pattern(gap - repeats * length, (*pattern, (length, repeats)), n_filled)
            remaining -= n_filled * repeats
    return [
        entry
        for gap in sorted(patterns_by_gap)
        for entry in patterns_by_gap[gap]
        if entry[0]
    ]
