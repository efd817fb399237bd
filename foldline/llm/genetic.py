"""A single island of an island-model grouping genetic algorithm for bin packing (Falkenauer 1996).

A packing maps each item to a bin index; indices are contiguous and start at 0. Each gene is a whole bin.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_UNASSIGNED = -1
_BIN_BITS = 32
# Maximum number of bins injected by a crossover and emptied by a mutation.
_INJECTED_BINS, _MUTATED_BINS = 12, 6
# Standard deviation of the multiplicative noise applied to item sizes to vary the insertion order.
_ORDER_NOISE = 0.05


class Island:
    """Evolves packings of items with the given ``sizes`` into bins of ``capacity``; deterministic for a ``seed``."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: Sequence[int]):
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self._random = np.random.default_rng(seed)
        self.fewest_bins = max(
            -(-self.sizes.sum() // capacity),
            np.count_nonzero(2 * self.sizes > capacity),
        )

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then uneven loads, which are closer to freeing a bin."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def best_fit(self, packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Place unassigned items by best-fit decreasing: largest first, each into the tightest bin that fits."""
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        is_assigned = packing != _UNASSIGNED
        packing = packing.copy()
        packing[is_assigned] = (np.cumsum(np.bincount(packing[is_assigned]) > 0) - 1)[
            packing[is_assigned]
        ]
        free_space = self.capacity - self._fills(packing)
        n_bins = len(free_space)
        sorted_bin_keys = np.sort(
            (free_space << _BIN_BITS | np.arange(n_bins))[free_space > 0]
        ).tolist()
        unassigned = unassigned[
            np.argsort(
                -self.sizes[unassigned]
                * self._random.normal(1, noise, len(unassigned)),
                kind="stable",
            )
        ]
        assigned_bins = []
        for size_key in (self.sizes[unassigned] << _BIN_BITS).tolist():
            index = bisect_left(sorted_bin_keys, size_key)
            if index < len(sorted_bin_keys):
                bin_key = sorted_bin_keys.pop(index)
            else:
                bin_key = self.capacity << _BIN_BITS | n_bins
                n_bins = n_bins + 1
            assigned_bins.append(bin_key & (1 << _BIN_BITS) - 1)
            insort(sorted_bin_keys, bin_key - size_key)
        packing[unassigned] = assigned_bins
        return packing

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population from the best-fit decreasing packing and randomized variants of it.

        Elitism guarantees that the best packing of later generations is never worse than best-fit decreasing.
        """
        empty_packing = np.full(len(self.sizes), _UNASSIGNED)
        return [
            self.best_fit(empty_packing, _ORDER_NOISE if index else 0.0)
            for index in range(count)
        ]

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of 1 to ``max_bins`` bins, chosen by weighted sampling without replacement."""
        sampling_keys = self._random.exponential(size=len(weights)) / (weights + 1e-9)
        kth = self._random.integers(min(max_bins, len(weights)))
        return sampling_keys <= np.partition(sampling_keys, kth)[kth]

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by crossover and mutation: inject well-filled donor bins into the recipient, remove its
        bins that now hold duplicate items, empty a few underfilled bins, and reinsert all displaced items.
        """
        recipient_free_space = self.capacity - self._fills(recipient)
        donor_loads = self._fills(donor)
        # Prefer injecting full bins whose items are poorly packed in the recipient.
        weights = (donor_loads >= np.median(donor_loads)) * (
            1 + np.bincount(donor, recipient_free_space[recipient])
        )
        injected_items = self._draw(weights, _INJECTED_BINS)[donor]
        removed_bins = self._draw(recipient_free_space, _MUTATED_BINS)
        removed_bins[recipient[injected_items]] = True
        child = np.where(
            injected_items,
            donor + len(recipient_free_space),
            np.where(removed_bins[recipient], _UNASSIGNED, recipient),
        )
        return self.best_fit(child, _ORDER_NOISE)

    def evolve(
        self, packings: Sequence[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve for up to ``generations`` and return the best distinct packings, best first.

        Stops early once the bin count reaches its lower bound.
        """
        packings_by_cost = {
            self.cost(packing): packing
            for packing in sorted(packings, key=np.ndarray.tobytes)
        }
        for _ in range(generations):
            packings_by_cost = {
                cost: packings_by_cost[cost]
                for cost in sorted(packings_by_cost)[:population_size]
            }
            if min(packings_by_cost)[0] <= self.fewest_bins:
                break
            parents = list(packings_by_cost.values())
            *tournament_indices, donor_index = self._random.integers(
                len(parents), size=3
            )
            child = self.cross(parents[min(tournament_indices)], parents[donor_index])
            packings_by_cost[self.cost(child)] = child
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]
