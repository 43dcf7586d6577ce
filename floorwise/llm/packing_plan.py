"""Bin packing on a length histogram: pair the large pieces, then best-fit the small ones.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. The
plan handles them in bulk, so its size depends only on the capacity, while the result is the same
as placing every piece in the corpus individually.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of `pieces` pieces of one `length`, starting at rank `first_rank`.

    They fill consecutive sequences starting at `first_sequence`, with `per_sequence` pieces in
    each, beginning at token `offset`.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRange(NamedTuple):
    """A run of `count` consecutive sequences, each with `gap` tokens of remaining capacity."""

    gap: int
    first: int
    count: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Return placements for all pieces, given the count for each length from 1 to `capacity`."""
    plan = _PackingPlan(histogram, capacity)
    lengths = sorted(histogram)
    first_large_idx = bisect_right(lengths, capacity // 3)
    plan.match(lengths[first_large_idx:])
    for length in reversed(lengths[:first_large_idx]):
        plan.best_fit(length)
    return plan.placements


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._left = dict(histogram)
        self._capacity = capacity
        self._opened = 0
        self._by_gap: list[_SequenceRange] = []

    def match(self, large_lengths: list[int]) -> None:
        """Greedily pair the longest piece with the longest that still fits; three never fit."""
        while large_lengths:
            length = large_lengths[-1]
            num_candidates = len(large_lengths) - (self._left[length] == 1)
            num_fitting = bisect_right(
                large_lengths, self._capacity - length, hi=num_candidates
            )
            group = (
                [length, large_lengths[num_fitting - 1]] if num_fitting else [length]
            )
            sequences = self._open(
                min(self._left[size] // group.count(size) for size in group)
            )
            for size in group:
                sequences = self._place(size, 1, sequences)
                if not self._left[size]:
                    del large_lengths[bisect_left(large_lengths, size)]
            self._keep(sequences)

    def best_fit(self, length: int) -> None:
        """Place each piece of `length` in the smallest gap that fits it.

        That gap remains the best fit until it has no room for another piece, so it is filled in
        bulk.
        """
        while remaining := self._left[length]:
            idx = bisect_left(self._by_gap, (length,))
            if idx < len(self._by_gap):
                gap, first, count = self._by_gap.pop(idx)
            else:
                gap, first, count = self._open(
                    max(remaining // (self._capacity // length), 1)
                )
            per_sequence = min(gap // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            self._keep(
                self._place(
                    length, per_sequence, _SequenceRange(gap, first, num_filled)
                )
            )
            self._keep(_SequenceRange(gap, first + num_filled, count - num_filled))

    def _open(self, count: int) -> _SequenceRange:
        self._opened += count
        return _SequenceRange(self._capacity, self._opened - count, count)

    def _place(
        self, length: int, per_sequence: int, sequences: _SequenceRange
    ) -> _SequenceRange:
        rank = self._histogram[length] - self._left[length]
        num_pieces = per_sequence * sequences.count
        offset = self._capacity - sequences.gap
        self.placements.append(
            Placement(length, rank, num_pieces, sequences.first, per_sequence, offset)
        )
        self._left[length] -= num_pieces
        return sequences._replace(gap=sequences.gap - per_sequence * length)

    def _keep(self, sequences: _SequenceRange) -> None:
        if sequences.gap and sequences.count:
            insort(self._by_gap, sequences)
