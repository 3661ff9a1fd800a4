"""A single island of an island-model grouping genetic algorithm for bin packing.

Based on Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996): genes are whole bins, not items.
A packing is an array that maps each item to its bin index. Bins are numbered consecutively from 0.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

_UNASSIGNED = -1
_MAX_BINS_MOVED = 12


class Island:
    """Evolves packings of items with the given lengths. Deterministic for a given seed and input packings."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]):
        self.lengths = lengths
        self.capacity = capacity
        self._random = np.random.default_rng(seed)

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the used capacity of each bin."""
        return np.bincount(packing - _UNASSIGNED, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then uneven fills, as nearly empty bins are easiest to eliminate."""
        fills = self.fills(packing)
        return len(fills), -int(fills @ fills)

    def lower_bound(self) -> int:
        """Return the Martello-Toth L2 lower bound on the number of bins."""
        counts = np.bincount(self.lengths, minlength=self.capacity + 1)
        sizes = np.arange(self.capacity + 1)
        # For each size threshold, ignore smaller items and round up those that leave room only for such items.
        volume_deltas = counts[::-1] * sizes - counts * sizes
        volume = (
            self.lengths.sum()
            + np.cumsum(volume_deltas[: (self.capacity + 1) // 2]).max()
        )
        return -(-int(volume) // self.capacity)

    def founders(self) -> list[np.ndarray]:
        """Build the initial population: a best-fit decreasing packing and a greedy bin-by-bin packing.

        Including best-fit decreasing guarantees that the best evolved packing is at least as good.
        """
        empty_packing = np.full(len(self.lengths), _UNASSIGNED)
        return [
            self._best_fit(empty_packing.copy(), may_open=True),
            self._fill_new_bins(empty_packing),
        ]

    def evolve(
        self, packings: Sequence[np.ndarray], population: int, generations: int
    ) -> list[np.ndarray]:
        """Return the fittest packings, best first, after `generations` rounds or once one is provably optimal."""
        packings_by_cost, lower_bound = {
            self.cost(packing): packing for packing in sorted(packings, key=bytes)
        }, self.lower_bound()
        for _ in range(generations):
            costs = sorted(packings_by_cost)[:population]
            if costs[0][0] <= lower_bound:
                break
            packings_by_cost = {cost: packings_by_cost[cost] for cost in costs}
            *tournament, donor_index = self._random.integers(len(costs), size=3)
            parent = packings_by_cost[costs[min(tournament)]]
            for child in self.crossover(
                parent, packings_by_cost[costs[donor_index]]
            ), self.mutation(parent):
                packings_by_cost[self.cost(child)] = child
        return [
            packings_by_cost[cost] for cost in sorted(packings_by_cost)[:population]
        ]

    def crossover(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove parent bins that share items with them, and repair the result."""
        parent_fills = self.fills(parent)
        donor_fills = self.fills(donor)
        is_well_filled = donor_fills[donor] >= np.median(donor_fills)
        improves_fill = is_well_filled & (donor_fills[donor] > parent_fills[parent])
        is_injected = np.isin(
            donor,
            self._some(donor[improves_fill if improves_fill.any() else is_well_filled]),
        )
        child = np.where(np.isin(parent, parent[is_injected]), _UNASSIGNED, parent)
        child[is_injected] = len(parent_fills) + donor[is_injected]
        return self._repaired(child)

    def mutation(self, parent: np.ndarray) -> np.ndarray:
        """Empty the least-filled bin, some underfilled bins and some random bins, then repair the result."""
        fills = self.fills(parent)
        underfilled_bins = np.flatnonzero(fills <= fills.mean())
        bins_to_empty = np.concatenate(
            [[fills.argmin()], self._some(underfilled_bins), self._some(parent)]
        )
        return self._repaired(
            np.where(np.isin(parent, bins_to_empty), _UNASSIGNED, parent)
        )

    def _some(self, bins: np.ndarray) -> np.ndarray:
        return self._random.choice(bins, self._random.integers(1, _MAX_BINS_MOVED + 1))

    def _repaired(self, packing: np.ndarray) -> np.ndarray:
        packing = self._fill_new_bins(self._best_fit(packing, may_open=False))
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _best_fit(self, packing: np.ndarray, may_open: bool) -> np.ndarray:
        """Place unassigned items using best-fit decreasing, opening new bins only if `may_open` is set."""
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        fills = self.fills(packing)
        unassigned = unassigned[np.argsort(-self.lengths[unassigned], kind="stable")]
        usable_bins = np.flatnonzero(
            (fills > 0)
            & (
                fills + self.lengths[unassigned].min(initial=self.capacity)
                <= self.capacity
            )
        )
        open_bins = sorted(
            zip((self.capacity - fills[usable_bins]).tolist(), usable_bins.tolist())
        )
        num_bins = len(fills)
        for item, length in zip(unassigned.tolist(), self.lengths[unassigned].tolist()):
            if (best_index := bisect_left(open_bins, (length, 0))) < len(open_bins):
                free_space, target_bin = open_bins.pop(best_index)
            elif may_open:
                free_space = self.capacity
                target_bin = num_bins
                num_bins = num_bins + 1
            else:
                continue
            packing[item] = target_bin
            insort(open_bins, (free_space - length, target_bin))
        return packing

    def _fill_new_bins(self, packing: np.ndarray) -> np.ndarray:
        """Open a bin for the longest unassigned item and fill it greedily, repeating until all items are assigned."""
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        items_by_length = defaultdict(list)
        for item, length in zip(unassigned.tolist(), self.lengths[unassigned].tolist()):
            items_by_length[length].append(item)
        length_counts = np.bincount(
            self.lengths[unassigned], minlength=self.capacity + 1
        )
        target_bin = packing.max()
        for longest in sorted(items_by_length, reverse=True):
            while length_counts[longest]:
                free_space = self.capacity
                selected_lengths = [longest]
                target_bin = target_bin + 1
                while selected_lengths:
                    for length in selected_lengths:
                        packing[items_by_length[length].pop()] = target_bin
                        length_counts[length] -= 1
                    free_space -= sum(selected_lengths)
                    selected_lengths = (
                        self._tightest(length_counts, free_space) if free_space else []
                    )
        return packing

    def _tightest(self, length_counts: np.ndarray, free_space: int) -> list[int]:
        """Return up to two available lengths that best fill `free_space`. Ties favour more frequent lengths."""
        if length_counts[free_space]:
            return [free_space]
        candidates = np.flatnonzero(length_counts[:free_space])
        if not len(candidates):
            return []
        complements = np.append(0, candidates)[
            np.searchsorted(candidates, free_space - candidates, "right")
        ]
        complements[(complements == candidates) & (length_counts[candidates] < 2)] = 0
        best_indices = np.flatnonzero(
            candidates + complements == (candidates + complements).max()
        )
        tie_scores = np.minimum(
            length_counts[candidates[best_indices]],
            length_counts[complements[best_indices]],
        ) + self._random.random(len(best_indices))
        selected_index = best_indices[tie_scores.argmax()]
        return [
            int(length)
            for length in (candidates[selected_index], complements[selected_index])
            if length
        ]
