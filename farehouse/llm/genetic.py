"""A single island of the grouping genetic algorithm for bin packing (Falkenauer, 1996).

A *packing* is an array that maps each item to a bin ID. Bin IDs are contiguous and start at 0.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNASSIGNED = -1

_MAX_INJECTED_BINS = 12
_MUTATED_BINS = 6


@dataclass(frozen=True)
class Island:
    """A bin packing instance and the random number generator for one round of evolution."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founder(self, disorder: float) -> np.ndarray:
        """Build an initial best-fit decreasing packing, with relative sort noise ``disorder``."""
        return self.best_fit(np.full(len(self.lengths), UNASSIGNED), disorder)

    def evolve(
        self, population: list[np.ndarray], size: int, children: int
    ) -> list[np.ndarray]:
        """Generate up to ``children`` offspring and return the top ``size`` packings, best first.

        Stops early once the best packing reaches the lower bound on the number of bins.
        """
        by_cost = {self.cost(packing): packing for packing in population}
        lower_bound = self.fewest_bins()
        for _ in range(children):
            costs = sorted(by_cost)[:size]
            if costs[0][0] <= lower_bound:
                break
            donor_rank, *tournament_ranks = self.random.integers(len(costs), size=3)
            child = self.best_fit(
                self.mutate(
                    self.inject(
                        by_cost[costs[min(tournament_ranks)]],
                        by_cost[costs[donor_rank]],
                    )
                ),
                disorder=self.random.choice([0, 0.2]),
            )
            by_cost = {cost: by_cost[cost] for cost in costs} | {
                self.cost(child): child
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def inject(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover by copying well-filled bins from the donor into the host.

        To avoid duplicates, host bins containing a copied item are removed and their other items
        become unassigned. Selection favours bins whose items are poorly packed in the host.
        """
        donor_loads = self.fills(donor)
        host_loads = self.fills(host)
        gain = np.bincount(donor, np.maximum(donor_loads[donor] - host_loads[host], 0))
        scores = (
            (donor_loads >= donor_loads.mean())
            * (gain + 1)
            * self.random.random(len(donor_loads))
        )
        num_to_inject = self.random.integers(1, _MAX_INJECTED_BINS + 1)
        is_selected = (scores >= np.sort(scores)[-num_to_inject:][0]) & (scores > 0)
        is_injected = is_selected[donor]
        is_removed = np.bincount(host[is_injected], minlength=len(host_loads)) > 0
        return np.select(
            [is_injected, is_removed[host]], [donor + len(host_loads), UNASSIGNED], host
        )

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign the items of a few random bins, favouring the least loaded bins."""
        loads = self.fills(packing)
        scores = (
            (loads > 0)
            * (self.capacity - loads)
            * self.random.exponential(size=len(loads))
        )
        is_removed = (scores >= np.sort(scores)[-_MUTATED_BINS:][0]) & (scores > 0)
        return np.where(is_removed[packing], UNASSIGNED, packing)

    def best_fit(self, packing: np.ndarray, disorder: float) -> np.ndarray:
        """Place unassigned items, by decreasing noisy length, in the tightest bin that fits."""
        loads = self.fills(packing)
        unassigned = np.flatnonzero(packing == UNASSIGNED)
        noisy_lengths = self.lengths[unassigned] * (
            1 + disorder * self.random.standard_normal(len(unassigned))
        )
        unassigned = unassigned[np.argsort(-noisy_lengths, kind="stable")]

        # Encode each open bin as one integer (free capacity * radix + bin ID) for fast bisection.
        radix = len(loads) + len(unassigned)
        next_bin_id = len(loads)
        open_bin_ids = np.flatnonzero((loads > 0) & (loads < self.capacity))
        bin_keys = np.sort(
            (self.capacity - loads[open_bin_ids]) * radix + open_bin_ids
        ).tolist()
        assignments = []
        for scaled_length in (self.lengths[unassigned] * radix).tolist():
            if (idx := bisect_left(bin_keys, scaled_length)) < len(bin_keys):
                bin_key = bin_keys.pop(idx) - scaled_length
            else:
                bin_key = self.capacity * radix + next_bin_id - scaled_length
                next_bin_id = next_bin_id + 1
            assignments.append(bin_key % radix)
            if bin_key >= radix:
                insort(bin_keys, bin_key)
        packing = packing.astype(np.int64)
        packing[unassigned] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the load (total item length) of each bin."""
        return np.bincount(packing - UNASSIGNED, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by bin count, then prefer uneven loads, as a near-empty bin is easier to remove."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def fewest_bins(self) -> int:
        """Return a lower bound on the number of bins (Martello and Toth, 1990).

        For each threshold up to half the capacity, shorter items are ignored, and any item that
        leaves less free capacity than the threshold counts as a full bin.
        """
        counts = np.bincount(self.lengths, minlength=self.capacity + 1)
        cum_counts = np.concatenate([[0], np.cumsum(counts)])
        cum_lengths = np.concatenate([[0], np.cumsum(counts * np.arange(len(counts)))])
        thresholds = np.arange((self.capacity + 1) // 2 + 1)
        large_cutoffs = self.capacity - thresholds + 1
        shared_bins = -(
            (cum_lengths[thresholds] - cum_lengths[large_cutoffs]) // self.capacity
        )
        num_over_half = cum_counts[-1] - cum_counts[self.capacity // 2 + 1]
        return int(
            max(
                (cum_counts[-1] - cum_counts[large_cutoffs] + shared_bins).max(),
                num_over_half,
            )
        )
