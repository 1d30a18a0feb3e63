"""Suffix array construction by induced sorting (SA-IS) and the permuted LCP array for a single shard.

Based on Nong, Zhang and Chan (2009) and Kärkkäinen, Manzini and Puglisi (2009).
``symbols`` must be a signed integer array of positive values terminated by a single 0 sentinel.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pricehorizon.llm.arrays import concat_ranges, find_runs, lengths_to_offsets

_PENDING = -1
# Below this many suffixes, a scalar loop is faster than vectorised induction.
_SMALL_BATCH_SIZE = 32
_MAX_COMPARISON_WIDTH = 256


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    counts = np.bincount(symbols)
    if counts.max() == 1:
        return np.argsort(symbols)
    starts, lengths = find_runs(symbols)
    is_s_type = np.repeat(np.append(np.diff(symbols[starts]) > 0, True), lengths)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    sorter = _InducedSorter(symbols, counts, is_s_type)
    initial_order = sorter.sort_from(
        lms_positions[np.argsort(symbols[lms_positions], kind="stable")]
    )
    ranks = _rank_lms_substrings(
        symbols,
        lms_positions,
        np.cumsum(is_lms)[initial_order[is_lms[initial_order]]] - 1,
    )
    return sorter.sort_from(lms_positions[suffix_array(ranks)])


def permuted_lcp(
    symbols: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in ``order`` and their longest common prefix (LCP) length, in text order.

    Only irreducible pairs, those preceded by different symbols, are compared. The LCP of any other
    pair is one less than that of the pair at the previous text position.
    """
    predecessors = np.empty(len(order), np.int64)
    predecessors[order] = np.append(order[0], order[:-1])
    padded = np.pad(symbols, (0, _MAX_COMPARISON_WIDTH))
    positions = np.arange(len(symbols))
    match_ends = positions.copy()
    active = np.flatnonzero(np.roll(symbols, 1) != symbols[predecessors - 1])
    match_length = 0
    width = 8
    while len(active):
        windows = sliding_window_view(padded[match_length:], width)
        mismatches = windows[active] != windows[predecessors[active]]
        first_mismatch = mismatches.argmax(axis=1)
        match_ends[active] = active + match_length + first_mismatch
        active = active[(first_mismatch == 0) & ~mismatches[:, 0]]
        match_length = match_length + width
        width = min(2 * width, _MAX_COMPARISON_WIDTH)
    return predecessors, np.maximum.accumulate(match_ends) - positions


class _InducedSorter:
    """Induces the order of all suffixes from the order of the LMS (leftmost S-type) suffixes."""

    def __init__(self, symbols: np.ndarray, counts: np.ndarray, is_s_type: np.ndarray):
        self.symbols = symbols
        self.bucket_edges = lengths_to_offsets(counts)
        l_type_counts = np.bincount(symbols[~is_s_type], minlength=len(counts))
        sub_bucket_sizes = np.column_stack(
            [l_type_counts, counts - l_type_counts]
        ).ravel()
        self.is_larger_slot = np.repeat(
            np.tile([True, False], len(counts)), sub_bucket_sizes
        )
        # For suffix i, the bucket of suffix i - 1 if it is L-type (larger_left) or S-type (smaller_left), else -1.
        self.larger_left, self.smaller_left = np.full(
            (2, len(symbols)), -1, np.min_scalar_type(-len(counts))
        )
        self.larger_left[1:] = np.where(is_s_type[:-1], -1, symbols[:-1])
        self.smaller_left[1:] = np.where(is_s_type[:-1], symbols[:-1], -1)

    def sort_from(self, lms_suffixes: np.ndarray) -> np.ndarray:
        # Unused slots hold suffix 0, which has no left neighbour and so induces nothing.
        order = np.where(self.is_larger_slot, _PENDING, 0)
        buckets = self.symbols[lms_suffixes]
        run_starts, run_lengths = find_runs(buckets)
        order[
            concat_ranges(
                self.bucket_edges[1:][buckets[run_starts]] - run_lengths, run_lengths
            )
        ] = lms_suffixes
        _induce(order, self.larger_left, self.bucket_edges[:-1].copy())
        reversed_order = np.where(self.is_larger_slot[::-1], order[::-1], _PENDING)
        reversed_order[-1] = len(order) - 1
        _induce(reversed_order, self.smaller_left, len(order) - self.bucket_edges[1:])
        return reversed_order[::-1]


def _induce(order: np.ndarray, left_buckets: np.ndarray, heads: np.ndarray) -> None:
    """Scan ``order`` once, inserting each suffix's left neighbour at the head of its bucket.

    All slots before the next pending one are already filled, so they are processed as one batch.
    """
    slot, batch_size = 0, _SMALL_BATCH_SIZE
    while slot < len(order):
        lookahead = order[slot : slot + 4 * batch_size]
        min_index = int(lookahead.argmin())
        batch_size = min_index if lookahead[min_index] == _PENDING else len(lookahead)
        if batch_size < _SMALL_BATCH_SIZE:
            batch_size = _SMALL_BATCH_SIZE
            for suffix in memoryview(lookahead[:batch_size]):
                if (bucket := left_buckets.item(suffix)) >= 0:
                    head = heads.item(bucket)
                    order[head], heads[bucket] = suffix - 1, head + 1
        else:
            buckets = left_buckets.take(lookahead[:batch_size])
            active = (buckets >= 0).nonzero()[0]
            active = active.take(buckets.take(active).argsort(kind="stable"))
            buckets = buckets.take(active).astype(np.intp)
            run_starts, run_lengths = find_runs(buckets)
            buckets = buckets.take(run_starts)
            free_slots = heads.take(buckets)
            order[
                (free_slots - run_starts).repeat(run_lengths) + np.arange(len(active))
            ] = (lookahead.take(active) - 1)
            heads[buckets] = free_slots + run_lengths
        slot += batch_size


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each substring between consecutive LMS positions; equal substrings share a rank."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=len(symbols) - 1)[lms_order] + 1
    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    positions = concat_ranges(starts[same_length], lengths[same_length])
    mismatches = (
        symbols[positions]
        != symbols[
            positions + np.repeat(np.diff(starts)[same_length], lengths[same_length])
        ]
    )
    differs[same_length] = np.logical_or.reduceat(
        mismatches, lengths_to_offsets(lengths[same_length])[:-1]
    )
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_order] = lengths_to_offsets(differs)
    return ranks
