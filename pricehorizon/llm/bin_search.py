"""Bin packing for a single shard of items, using swap-based local search.

The objective is to maximize the sum of squared bin loads. That sum is largest when free capacity is
concentrated in few bins, so load shifts from the emptier of two bins to the fuller until the former is empty.
"""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_NO_ITEM = -1


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Build the initial packing by assigning each item, largest first, to the bin it fits most tightly."""
    bins = np.empty(len(sizes), np.int64)
    open_bins = []
    num_bins = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        idx = bisect_left(open_bins, (size, 0))
        remaining, bin_id = (
            open_bins.pop(idx) if idx < len(open_bins) else (capacity, num_bins)
        )
        bins[item], num_bins = bin_id, max(num_bins, bin_id + 1)
        if remaining > size:
            insort(open_bins, (remaining - size, bin_id))
    return bins


def swap_search(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin once no move, one-for-one swap or two-for-one swap improves the objective."""
    search = _SwapSearch(sizes, np.unique(bins, return_inverse=True)[1], capacity)
    while sum(map(search.exhaust, search.underfull_bins())):
        continue
    return search.bins


class _SwapSearch:
    def __init__(self, sizes: np.ndarray, bins: np.ndarray, capacity: int):
        self.sizes = np.append(sizes, 0).astype(np.int64)
        self.bins = bins
        self.capacity = capacity
        self.fills = np.bincount(bins, sizes).astype(np.int64)
        self.members = defaultdict(set)
        for item, bin_id in enumerate(bins.tolist()):
            self.members[bin_id].add(item)
        self._list_offers()

    def underfull_bins(self) -> list[int]:
        """Return the bins that are neither full nor empty, in ascending order of load."""
        bin_ids = np.flatnonzero(self.fills % self.capacity)
        return bin_ids[np.argsort(self.fills[bin_ids], kind="stable")].tolist()

    def exhaust(self, bin_id: int) -> int:
        """Apply this bin's best swap repeatedly until none improves the objective; return the swap count."""
        num_swaps = 0
        while self.fills[bin_id] % self.capacity and self._exchange(bin_id):
            num_swaps += 1
        return num_swaps

    def _list_offers(self) -> None:
        """Rebuild the swap candidates: each item in an underfull bin, plus a no-item entry for each such bin."""
        is_underfull = self.fills % self.capacity > 0
        items = np.flatnonzero(is_underfull[self.bins])
        underfull_ids = np.flatnonzero(is_underfull)
        self.offers = np.concatenate([items, np.full(len(underfull_ids), _NO_ITEM)])
        self.offering_bins = np.concatenate([self.bins[items], underfull_ids])

    def _groups(self, bin_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct total sizes of up to two of a bin's items, and an item pair for each."""
        items = np.array(
            [
                _NO_ITEM,
                _NO_ITEM,
                *sorted(
                    self.members[bin_id], key=lambda item: (self.sizes[item], item)
                ),
            ]
        )
        sizes = self.sizes[items]
        # Keep at most two items per size, since a third adds no new total.
        items = items[np.concatenate([[True, True], sizes[2:] != sizes[:-2]])]
        pairs = items[np.column_stack(np.triu_indices(len(items), 1))]
        totals, pair_idx = np.unique(self.sizes[pairs].sum(axis=1), return_index=True)
        return totals, pairs[pair_idx]

    def _exchange(self, bin_id: int) -> bool:
        """Swap up to two of this bin's items for the best candidate, if that improves the objective.

        The gain is convex in the load transferred, so for each candidate only the largest and smallest
        groups that keep both bins within capacity need to be evaluated.
        """
        totals, pairs = self._groups(bin_id)
        candidate_sizes = self.sizes[self.offers]
        loads = self.fills[self.offering_bins]
        bin_load = self.fills[bin_id]
        largest = (
            np.searchsorted(totals, candidate_sizes + (self.capacity - loads), "right")
            - 1
        )
        smallest = np.minimum(
            np.searchsorted(totals, candidate_sizes - (self.capacity - bin_load)),
            len(totals) - 1,
        )
        groups = np.stack([largest, smallest])
        delta = totals[groups] - candidate_sizes
        fits = (
            (loads + delta <= self.capacity)
            & (bin_load - delta <= self.capacity)
            & (self.offering_bins != bin_id)
        )
        gains = delta * (loads - bin_load + delta) * fits
        bound_idx, candidate_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[bound_idx, candidate_idx] <= 0:
            return False
        for item in pairs[groups[bound_idx, candidate_idx]]:
            self._move(item, self.offering_bins[candidate_idx])
        self._move(self.offers[candidate_idx], bin_id)
        self._list_offers()
        return True

    def _move(self, item: int, target: int) -> None:
        if item != _NO_ITEM:
            source, self.bins[item] = self.bins[item], target
            self.members[source].remove(item)
            self.members[target].add(item)
            self.fills[source] -= self.sizes[item]
            self.fills[target] += self.sizes[item]
