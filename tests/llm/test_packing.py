import math
import zlib
from itertools import accumulate, combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricehorizon.llm import queries
from pricehorizon.llm.bin_search import best_fit_decreasing, swap_search
from tests.llm.support import group_rows_by, table

SPACES = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", " ", " ", "　"]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*SPACES, "a", "'s", "é", "漢", "7", "!", "—", "<|endoftext|>"])
).map("".join)


def assert_contiguous_packing(rows, capacity):
    for segments in group_rows_by(rows, "sequence_id").values():
        segments.sort(key=lambda segment: segment.offset)
        *offsets, total = accumulate(
            (segment.length for segment in segments), initial=0
        )
        assert [segment.offset for segment in segments] == offsets and total <= capacity


def test_swap_search_uses_fewer_bins_than_best_fit():
    sizes = np.array([4, 4, 3, 3, 3, 3])
    initial_assignment = best_fit_decreasing(sizes, 10)
    assert (
        len(set(initial_assignment)),
        len(set(swap_search(sizes, initial_assignment, 10))),
    ) == (3, 2)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=14), st.booleans())
def test_swap_search_reaches_local_maximum_of_squared_bin_loads(
    sizes, one_item_per_bin
):
    initial_assignment = (
        np.arange(len(sizes))
        if one_item_per_bin
        else best_fit_decreasing(np.array(sizes), 30)
    )
    assignment = swap_search(np.array(sizes), initial_assignment, 30)
    bins = [
        np.array(sizes)[assignment == bin_id].tolist() for bin_id in set(assignment)
    ]
    assert len(bins) <= len(set(initial_assignment)) and max(map(sum, bins)) <= 30
    for bin_a, bin_b in permutations(bins, 2):
        for size_out in (
            sum(group)
            for group_size in range(3)
            for group in combinations(bin_a, group_size)
        ):
            for size_in in [0, *bin_b]:
                loads = sum(bin_a) - size_out + size_in, sum(bin_b) + size_out - size_in
                assert (
                    max(loads) > 30
                    or loads[0] ** 2 + loads[1] ** 2
                    <= sum(bin_a) ** 2 + sum(bin_b) ** 2
                )
