"""Build a bin-packing plan for sequences from a histogram of piece lengths.

Each sequence starts with the longest remaining piece, and the planner searches for one, two or
three lengths that sum to the remaining capacity. An exact fit is reused for as many sequences as
the counts allow. Leftover pieces are packed with best-fit decreasing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from itertools import product
from typing import NamedTuple

import numpy as np

MAX_PIECES_PER_GAP = 3


class Pattern(NamedTuple):
    """A combination of piece ``lengths``, repeated for ``copies`` sequences."""

    lengths: tuple[int, ...]
    copies: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that hold exactly ``counts[length]`` pieces of each length.

    No single search order suits every corpus. In a small one, pairs and triples can even use up a
    gap that a long piece would nearly have filled. Planning is cheap, so several strategies are
    tried and the first plan with the fewest sequences is returned.
    """
    longest_first = list(
        product(sorted(counts, reverse=True), range(MAX_PIECES_PER_GAP + 1))
    )
    fewest_first = sorted(longest_first, key=lambda attempt: attempt[1])
    singles = [attempt for attempt in fewest_first if attempt[1] <= 1]
    strategies = [
        *product((fewest_first, longest_first), (True, False)),
        (singles, True),
    ]
    plans = (
        _build_plan(_PieceInventory(counts, capacity, even_splits), attempts, capacity)
        for attempts, even_splits in strategies
    )
    return min(plans, key=lambda plan: sum(pattern.copies for pattern in plan))


def _build_plan(
    inventory: _PieceInventory, attempts: list[tuple[int, int]], capacity: int
) -> list[Pattern]:
    """Exhaust the exact fits for each (length, extra piece count), then best-fit the remainder."""
    plan = []
    for length, num_pieces in attempts:
        while lengths := inventory.complete((length,), capacity - length, num_pieces):
            plan.append(inventory.take(lengths))
    return plan + _pack_best_fit(inventory.left, capacity)


class _PieceInventory:
    """Counts of unassigned pieces, with an index from each target sum to its candidate lengths."""

    def __init__(
        self, counts: Mapping[int, int], capacity: int, even_splits: bool
    ) -> None:
        self._direction = 1 if even_splits else -1
        self.left = np.zeros(capacity + 1, np.int64)
        self.left[list(counts)] = list(counts.values())
        self._index: dict[tuple[int, int], np.ndarray] = {}

    def complete(
        self, selected: tuple[int, ...], gap: int, num_pieces: int
    ) -> tuple[int, ...] | None:
        """Extend ``selected`` with ``num_pieces`` lengths summing to ``gap``; None if unavailable."""
        if not self._copies(selected):
            return None
        if not num_pieces:
            return None if gap else selected
        for length in self._longest_parts(gap, num_pieces)[:: self._direction].tolist():
            if combination := self.complete(
                (*selected, length), gap - length, num_pieces - 1
            ):
                return combination
        return None

    def take(self, lengths: tuple[int, ...]) -> Pattern:
        """Allocate as many copies of a combination as the remaining counts allow."""
        copies = self._copies(lengths)
        np.subtract.at(self.left, list(lengths), copies)
        return Pattern(lengths, copies)

    def _copies(self, lengths: tuple[int, ...]) -> int:
        return min(
            int(self.left[length]) // count
            for length, count in Counter(lengths).items()
        )

    def _longest_parts(self, total: int, num_pieces: int) -> np.ndarray:
        """Return candidates for the longest of ``num_pieces`` lengths that sum to ``total``.

        Index entries are built lazily, and exhausted lengths are pruned on each lookup.
        """
        candidates = self._index.get((total, num_pieces))
        if candidates is None:
            candidates = np.arange(
                max(-(-total // num_pieces), 1), total - num_pieces + 2
            )
        candidates = candidates[self.left[candidates] > 0]
        if num_pieces == 2:
            candidates = candidates[self.left[total - candidates] > 0]
        elif num_pieces > 2:
            remainder_entries = (
                self._index.get((total - length, num_pieces - 1))
                for length in candidates.tolist()
            )
            candidates = candidates[
                [entry is None or len(entry) > 0 for entry in remainder_entries]
            ]
        self._index[total, num_pieces] = candidates
        return candidates


def _pack_best_fit(remaining_counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Pack pieces with best-fit decreasing, processing identical sequences as one pattern."""
    by_gap: list[tuple[int, Pattern]] = [
        (capacity, Pattern((), int(remaining_counts.sum())))
    ]
    for length in np.flatnonzero(remaining_counts)[::-1].tolist():
        count = int(remaining_counts[length])
        while count:
            gap, (lengths, copies) = by_gap.pop(bisect_left(by_gap, (length,)))
            per_sequence = min(gap // length, count)
            used_copies = min(copies, count // per_sequence)
            count -= per_sequence * used_copies
            insort(
                by_gap,
                (
                    gap - per_sequence * length,
                    Pattern(lengths + (length,) * per_sequence, used_copies),
                ),
            )
            if copies > used_copies:
                insort(by_gap, (gap, Pattern(lengths, copies - used_copies)))
    return [pattern for _, pattern in by_gap if pattern.lengths]
