"""Falkenauer's grouping genetic algorithm for bin packing, applied to a single island's population.

A *packing* maps each item to its bin index, with bins numbered consecutively from zero. Genes are whole bins: a
child inherits some of a donor's fullest bins intact.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_MAX_CROSSOVER_BINS = 12
_MAX_MUTATION_BINS = 4
# Scale of the noise that perturbs the longest-first item order in the initial population.
_ORDER_NOISE = 0.1


@dataclass(frozen=True)
class GeneticBinPacker:
    """Evolves packings of items with the given ``lengths``, none of which may exceed ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    @property
    def fewest_bins(self) -> int:
        """Lower bound on the number of bins in any packing."""
        return max(
            1,
            -(-int(self.lengths.sum()) // self.capacity),
            int((2 * self.lengths > self.capacity).sum()),
        )

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus a fractional reward for uneven loads, which are closer to freeing a bin."""
        fill_ratios = self._fills(packing) / self.capacity
        return len(fill_ratios) - float(np.mean(fill_ratios * fill_ratios)) / 2

    def founders(self, size: int) -> list[np.ndarray]:
        """Build the initial population with best-fit decreasing, perturbing the item order for all but the first."""
        empty_packing = np.full(len(self.lengths), _UNPLACED)
        return [
            self._best_fit(empty_packing, _ORDER_NOISE * i / size) for i in range(size)
        ]

    def evolve(
        self, packings: Iterable[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Return the ``size`` best packings, best first, after ``generations`` or once the best is provably optimal."""
        population = self._fittest(packings, size)
        for _ in range(generations):
            # Binary tournament selection: each parent is the fitter of two random candidates.
            parents = self.random.integers(len(population), size=(size, 2, 2)).min(
                axis=2
            )
            children = [
                self.crossover(population[receiver], population[donor])
                for receiver, donor in parents
            ]
            population = self._fittest([*population, *children], size)
            if population[0].max() + 1 == self.fewest_bins:
                break
        return population

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins, drop overlapping ``receiver`` bins and repack the rest with best fit.

        As a mutation, also drop the receiver's emptiest bin and a few others with spare capacity.
        """
        donor_loads = self._fills(donor)
        receiver_loads = self._fills(receiver)
        fullest_bins = np.flatnonzero(donor_loads >= np.median(donor_loads))
        is_injected = np.isin(donor, self._some(fullest_bins, _MAX_CROSSOVER_BINS))
        is_dropped = np.zeros(len(receiver_loads), bool)
        is_dropped[receiver[is_injected]] = True
        is_dropped[receiver_loads.argmin()] = True
        is_dropped[
            self._some(
                np.flatnonzero(receiver_loads < self.capacity), _MAX_MUTATION_BINS
            )
        ] = True
        child = np.where(
            is_injected,
            donor + len(receiver_loads),
            np.where(is_dropped[receiver], _UNPLACED, receiver),
        )
        return self._best_fit(child, self.random.exponential(_ORDER_NOISE))

    def _best_fit(self, partial_packing: np.ndarray, noise: float) -> np.ndarray:
        """Assign each unplaced item, roughly longest first, to the bin where it leaves the least free space."""
        packing = partial_packing.copy()
        is_placed = partial_packing != _UNPLACED
        bins, packing[is_placed] = np.unique(
            partial_packing[is_placed], return_inverse=True
        )
        free_space = self.capacity - np.bincount(
            packing[is_placed], self.lengths[is_placed]
        ).astype(int)
        sorted_bins = sorted(zip(free_space.tolist(), range(len(bins))))
        unplaced = np.flatnonzero(~is_placed)
        unplaced = unplaced[
            np.argsort(
                -self.lengths[unplaced] * self.random.lognormal(0, noise, len(unplaced))
            )
        ]
        assignments = []
        for length in self.lengths[unplaced].tolist():
            index = bisect_left(sorted_bins, (length, 0))
            space, bin_id = (
                sorted_bins.pop(index)
                if index < len(sorted_bins)
                else (self.capacity, len(sorted_bins))
            )
            insort(sorted_bins, (space - length, bin_id))
            assignments.append(bin_id)
        packing[unplaced] = assignments
        return packing

    def _fittest(self, packings: Iterable[np.ndarray], size: int) -> list[np.ndarray]:
        """Select the ``size`` lowest-cost packings, keeping only the latest per cost to preserve diversity."""
        by_cost = {self.cost(packing): packing for packing in packings}
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths)

    def _some(self, bins: np.ndarray, max_count: int) -> np.ndarray:
        return self.random.permutation(bins)[: self.random.integers(max_count) + 1]
