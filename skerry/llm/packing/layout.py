"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), using only a histogram of piece lengths.

1. Sort the large pieces, split them into groups of equal cardinality, and round lengths up to each group's maximum.
2. Solve a linear programme over these few sizes to find the best mix of bin configurations.
3. Replace the rounded lengths with the actual lengths.
4. Add the small pieces, and the few large ones left over from fractional bins, by best fit.

Identical bins are run-length encoded. There are a few runs per distinct length, so the layout of a
trillion pieces is no larger than that of a million.
"""

from __future__ import annotations

import bisect
import itertools
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from skerry.llm.packing.configurations import solve_configuration_lp

GROUPS = 256
# Pieces up to this fraction of the bin capacity are treated as small.
SMALL_SHARE = 1 / 5


class Run(NamedTuple):
    """A run of `bins` identical bins, each with pieces of the given `lengths` and remaining capacity `room`."""

    room: int
    lengths: tuple[int, ...]
    bins: int

    def adding(self, length: int, pieces_per_bin: int, num_bins: int) -> Run:
        return Run(
            self.room - length * pieces_per_bin,
            self.lengths + (length,) * pieces_per_bin,
            num_bins,
        )


class PieceGroup:
    """A queue of pieces, longest first, stored as a count per length."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = Counter(counts)
        self._lengths = deque(sorted(counts, reverse=True))

    @property
    def longest(self) -> int:
        return self._lengths[0]

    def take(self, num_pieces: int) -> dict[int, int]:
        """Remove up to `num_pieces` of the longest pieces and return their counts by length."""
        taken = {}
        while num_pieces and self._lengths:
            length = self.longest
            taken[length] = min(num_pieces, self.counts[length])
            num_pieces -= taken[length]
            self.counts[length] -= taken[length]
            if not self.counts[length]:
                self._lengths.popleft()
        return taken


def linear_groups(counts: Mapping[int, int], num_groups: int) -> list[PieceGroup]:
    """Split the pieces, longest first, into up to `num_groups` groups whose cardinalities differ by at most one."""
    queue = PieceGroup(counts)
    total = sum(counts.values())
    num_groups = min(num_groups, total)
    return [
        PieceGroup(queue.take(total * (i + 1) // num_groups - total * i // num_groups))
        for i in range(num_groups)
    ]


def _merge_by_rounded_size(groups: list[PieceGroup]) -> list[PieceGroup]:
    """Merge the groups that round up to the same length."""
    groups_by_size = itertools.groupby(groups, lambda group: group.longest)
    return [
        PieceGroup(sum((group.counts for group in members), Counter()))
        for _, members in groups_by_size
    ]


def _fill_bins(slots: list[PieceGroup], num_bins: int, capacity: int) -> Iterator[Run]:
    """Fill each of `num_bins` bins with one piece from each slot's group, using the actual piece lengths."""
    slot_queues = [PieceGroup(group.take(num_bins)) for group in slots]
    while slot_queues := [queue for queue in slot_queues if queue.counts.total()]:
        lengths = tuple(queue.longest for queue in slot_queues)
        bins_in_run = min(queue.counts[queue.longest] for queue in slot_queues)
        for queue in slot_queues:
            queue.take(bins_in_run)
        yield Run(capacity - sum(lengths), lengths, bins_in_run)


def best_fit(runs: list[Run], counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Pack by best-fit decreasing: place each piece, longest first, in the fullest bin it fits or in a new bin.

    A bin that receives a piece remains the best fit for that length while it has space, so whole
    runs of bins can be filled at once.
    """
    runs = sorted(runs)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect.bisect_left(runs, length, key=lambda run: run.room)
            if index < len(runs):
                run = runs.pop(index)
            else:
                run = Run(capacity, (), -(-remaining // (capacity // length)))
            pieces_per_bin = min(run.room // length, remaining)
            filled_bins = min(run.bins, remaining // pieces_per_bin)
            remaining -= pieces_per_bin * filled_bins
            bisect.insort(runs, run.adding(length, pieces_per_bin, filled_bins))
            if filled_bins < run.bins:
                bisect.insort(runs, run._replace(bins=run.bins - filled_bins))
    return runs


def plan_bins(
    counts: Mapping[int, int], capacity: int, num_groups: int = GROUPS
) -> list[Run]:
    """Return runs of bins that hold exactly the pieces in `counts`, a mapping from length to piece count."""
    large_counts = Counter(
        {
            length: count
            for length, count in counts.items()
            if length > SMALL_SHARE * capacity
        }
    )
    rounded_groups = _merge_by_rounded_size(linear_groups(large_counts, num_groups))
    runs = []
    if rounded_groups:
        sizes = np.array([group.longest for group in rounded_groups])
        demands = np.array([group.counts.total() for group in rounded_groups], float)
        for configuration, num_bins in zip(
            *solve_configuration_lp(sizes, demands, capacity)
        ):
            slots = [
                group
                for group, num_pieces in zip(rounded_groups, configuration)
                for _ in range(num_pieces)
            ]
            runs += _fill_bins(slots, int(num_bins + 1e-6), capacity)
    remaining_counts = sum(
        (group.counts for group in rounded_groups), Counter(counts) - large_counts
    )
    return best_fit(runs, remaining_counts, capacity)
