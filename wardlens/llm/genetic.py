"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to a bin id; bin ids are contiguous. Items are sorted by descending length.
"""

import random
from collections import defaultdict

import numpy as np

_MAX_PAIR_ATTEMPTS = 3
_MAX_INJECTION_SIZE = 24
_MAX_MUTATION_SIZE = 12


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class _SizeIndex:
    """Item or bin ids indexed by size, with the available sizes tracked in a bitset and a bit-reversed copy."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._by_size: dict[int, list[int]] = defaultdict(list)
        self.sizes = self._mirrored = 0

    def put(self, size: int, entry_id: int) -> None:
        if not self._by_size[size]:
            self._flip(size)
        self._by_size[size].append(entry_id)

    def take(self, size: int) -> int:
        entry_id = self._by_size[size].pop()
        if not self._by_size[size]:
            self._flip(size)
        return entry_id

    def _flip(self, size: int) -> None:
        self.sizes ^= 1 << size
        self._mirrored ^= 1 << (self._capacity - size)

    def smallest_from(self, min_size: int) -> int | None:
        return (
            min_size + _lowest_set_bit(candidate_bits)
            if (candidate_bits := self.sizes >> min_size)
            else None
        )

    def largest_up_to(self, max_size: int) -> int:
        """Return the largest available size that is at most ``max_size``, or -1 if there is none."""
        return (self.sizes & ((2 << max_size) - 1)).bit_length() - 1

    def pair_summing_to(self, total: int, preferred_min: int) -> int | None:
        """Return the larger of two distinct available sizes that sum to ``total``, or None if there is no such pair.

        Picks the smallest candidate that is at least ``preferred_min``, falling back to the smallest overall.
        """
        pair_bits = self.sizes & (self._mirrored >> (self._capacity - total))
        for min_size in (preferred_min, total // 2 + 1):
            if pair_bits >> min_size:
                return min_size + _lowest_set_bit(pair_bits >> min_size)
        return None


class Island:
    """A small population of packings of the same items, sorted by fitness with the best first."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: str):
        self._lengths, self._capacity = lengths, capacity
        self._chance = random.Random(seed)
        self.population: list[np.ndarray] = []

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        is_assigned = packing >= 0
        return np.bincount(packing[is_assigned], self._lengths[is_assigned]).astype(
            np.int64
        )

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost favouring fewer bins, then uneven loads, since a nearly empty bin is easiest to eliminate."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def fewest_bins(self) -> int:
        """Return a lower bound on the bin count that accounts for unusable space (Martello and Toth, 1990)."""
        sorted_lengths = self._lengths[::-1]
        prefix_sums = np.concatenate([[0], np.cumsum(sorted_lengths)])
        min_sizes = np.arange(1, self._capacity // 2 + 2)
        small_end = np.searchsorted(sorted_lengths, min_sizes)
        large_start = np.maximum(
            np.searchsorted(sorted_lengths, self._capacity - min_sizes, side="right"),
            small_end,
        )
        return int(
            (
                len(sorted_lengths)
                - large_start
                - (prefix_sums[small_end] - prefix_sums[large_start]) // self._capacity
            ).max()
        )

    def best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Place the unassigned items (bin -1) using best-fit decreasing."""
        loads = self._fills(packing)
        unassigned = np.flatnonzero(packing < 0)
        lengths = self._lengths[unassigned].tolist()
        bins_by_free_space = _SizeIndex(self._capacity)
        num_bins = len(loads)
        assignments = []
        open_bins = np.flatnonzero(
            (loads > 0)
            & (loads + min(lengths, default=self._capacity) <= self._capacity)
        )
        for bin_id, load in zip(open_bins.tolist(), loads[open_bins].tolist()):
            bins_by_free_space.put(self._capacity - load, bin_id)
        for length in lengths:
            if free_space := bins_by_free_space.smallest_from(length):
                bin_id = bins_by_free_space.take(free_space)
            else:
                free_space = self._capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            bins_by_free_space.put(free_space - length, bin_id)
            assignments.append(bin_id)
        packing[unassigned] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _fill_exactly(self) -> np.ndarray:
        """Build a randomised initial packing with many full bins.

        Each bin starts with the longest remaining item and, where possible, is filled exactly with one or two more.
        """
        items = _SizeIndex(self._capacity)
        for item_id, length in enumerate(self._lengths.tolist()):
            items.put(length, item_id)
        packing, bin_id = [0] * len(self._lengths), 0
        while items.sizes:
            free_space = self._capacity
            while (size := items.largest_up_to(free_space)) > 0:
                if size < free_space < self._capacity:
                    preferred_min = max(
                        self._chance.randint(free_space // 2 + 1, free_space)
                        for _ in range(_MAX_PAIR_ATTEMPTS)
                    )
                    size = items.pair_summing_to(free_space, preferred_min) or size
                packing[items.take(size)] = bin_id
                free_space -= size
            bin_id += 1
        return np.array(packing)

    def crossover(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some well-filled donor bins into a copy of the host, unassigning items left in the affected bins."""
        loads = self._fills(donor)
        well_filled_bins = np.flatnonzero(loads >= loads.mean()).tolist()
        num_injected = self._chance.randint(
            1, min(_MAX_INJECTION_SIZE, len(well_filled_bins))
        )
        is_injected = np.isin(
            donor, self._chance.sample(well_filled_bins, num_injected), kind="table"
        )
        child = np.where(np.isin(host, host[is_injected], kind="table"), -1, host)
        child[is_injected] = donor[is_injected] + host.max() + 1
        return child

    def _mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign the items in the least-loaded bin and in a few random partially filled bins."""
        loads = self._fills(packing)
        partial_bins = np.flatnonzero((loads > 0) & (loads < self._capacity))
        if len(partial_bins):
            sampled_bins = self._chance.sample(
                partial_bins.tolist(),
                self._chance.randint(0, min(_MAX_MUTATION_SIZE, len(partial_bins))),
            )
            packing[
                np.isin(
                    packing,
                    [partial_bins[loads[partial_bins].argmin()], *sampled_bins],
                    kind="table",
                )
            ] = -1
        return packing

    def admit(self, packings: list[np.ndarray], population_size: int) -> None:
        """Merge ``packings`` into the population and keep the fittest distinct ones, independent of input order."""
        distinct = {
            packing.tobytes(): packing for packing in [*self.population, *packings]
        }
        self.population = sorted(
            (distinct[key] for key in sorted(distinct)), key=self.cost
        )[:population_size]

    def found(self, population_size: int) -> None:
        """Initialise the population with best-fit decreasing, so that no result is worse than that baseline.

        Randomised exact-fill packings are added unless the baseline already reaches the lower bound.
        """
        self.admit([self.best_fit(np.full(len(self._lengths), -1))], population_size)
        if self.population[0].max() >= self.fewest_bins():
            self.admit(
                [self._fill_exactly() for _ in range(population_size - 1)],
                population_size,
            )

    def evolve(self, num_offspring: int) -> None:
        """Generate offspring, each replacing its host parent if it is no worse. Stop early at the lower bound."""
        costs = [self.cost(packing) for packing in self.population]
        lower_bound = self.fewest_bins()
        for _ in range(num_offspring):
            if min(costs)[0] <= lower_bound:
                break
            host_idx = min(
                self._chance.choices(range(len(costs)), k=2), key=costs.__getitem__
            )
            donor = self._chance.choice(self.population)
            child = self.best_fit(
                self._mutate(self.crossover(self.population[host_idx], donor))
            )
            if (cost := self.cost(child)) <= costs[host_idx]:
                self.population[host_idx], costs[host_idx] = child, cost
        self.admit([], len(self.population))
