"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, Journal of Heuristics 1996).

A packing is an array that maps each item to its bin. Genes are whole bins: a child inherits well-filled bins from one
parent, plus the other parent's bins that share no items with them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 12
_MAX_EMPTIED_BINS = 4
# Items are placed in descending order of length, scaled by log-normal noise with this sigma.
_JITTER = 0.1


class Island:
    """Evolves packings of items with the given ``lengths`` into bins of size ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]) -> None:
        self.lengths, self.capacity = lengths, capacity
        self._random = np.random.default_rng(seed)
        self._fewest_bins = max(
            -(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum()), 1
        )

    def evolve(
        self, packings: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Produce one child per generation and return the top ``population_size`` packings, best first.

        An undersized population is filled first. If a packing reaches the lower bound on the bin count, the search
        stops early and returns only that packing.
        """
        empty_packing = np.full(len(self.lengths), _UNPLACED)
        # Keying by cost deduplicates the population.
        population = {
            self.cost(packing): packing
            for packing in packings or [self.best_fit(empty_packing, jitter=0)]
        }
        for _ in range(generations):
            if min(population)[0] == self._fewest_bins:
                return [population[min(population)]]
            if len(population) < population_size:
                child = self.best_fit(empty_packing, _JITTER)
            else:
                ranked = sorted(population)
                # Select the receiver by binary tournament and the donor uniformly at random.
                first_rank, second_rank, donor_rank = self._random.integers(
                    len(ranked), size=3
                )
                child = self.crossover(
                    population[ranked[min(first_rank, second_rank)]],
                    population[ranked[donor_rank]],
                )
                child = self.best_fit(
                    self._mutated(child), _JITTER * self._random.random()
                )
            population[self.cost(child)] = child
            while len(population) > population_size:
                del population[max(population)]
        return [population[cost] for cost in sorted(population)]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then uneven loads, which are closer to eliminating a bin."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some of the donor's fuller bins into a copy of the receiver, emptying any bins that overlap them."""
        loads = self._loads(donor)
        well_filled_bins = self._random.permutation(
            np.flatnonzero(loads >= np.median(loads))
        )
        is_injected = np.isin(
            donor, well_filled_bins[: self._random.integers(_MAX_INJECTED_BINS) + 1]
        )
        child = np.where(np.isin(receiver, receiver[is_injected]), _UNPLACED, receiver)
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return child

    def best_fit(self, partial_packing: np.ndarray, jitter: float) -> np.ndarray:
        """Assign unplaced items to bins using best-fit decreasing. Bins are renumbered from 0."""
        is_placed = partial_packing != _UNPLACED
        packing = partial_packing.astype(np.int32)
        packing[is_placed] = np.unique(partial_packing[is_placed], return_inverse=True)[
            1
        ]
        free_space = (self.capacity - self._loads(packing)).tolist()
        n_bins = len(free_space)
        open_bins = sorted(
            (space, bin_id) for bin_id, space in enumerate(free_space) if space
        )

        items = np.flatnonzero(~is_placed)
        items = items[
            np.argsort(
                -self.lengths[items] * self._random.lognormal(0, jitter, len(items)),
                kind="stable",
            )
        ]
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            best_idx = bisect_left(open_bins, (length, 0))
            space, bin_id = (
                open_bins.pop(best_idx)
                if best_idx < len(open_bins)
                else (self.capacity, n_bins)
            )
            n_bins = max(n_bins, bin_id + 1)
            packing[item] = bin_id
            insort(open_bins, (space - length, bin_id))
        return packing

    def _mutated(self, packing: np.ndarray) -> np.ndarray:
        """Return a copy of the packing with a few bins emptied, sampled at random and weighted by free space."""
        loads = self._loads(packing)
        weights = np.where(loads > 0, self.capacity - loads + 1, 0)
        sample_order = np.argsort(
            -weights / self._random.exponential(size=len(weights))
        )
        bins_to_empty = sample_order[: self._random.integers(_MAX_EMPTIED_BINS) + 1]
        return np.where(np.isin(packing, bins_to_empty), _UNPLACED, packing)

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        is_placed = packing != _UNPLACED
        return np.bincount(packing[is_placed], self.lengths[is_placed]).astype(np.int64)
