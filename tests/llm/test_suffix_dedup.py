import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricehorizon.llm.queries import read_documents, suffix_array_dedup
from pricehorizon.llm.suffix_array import permuted_lcp, suffix_array
from pricehorizon.llm.suffix_dedup import remove_duplicate_bytes
from tests.llm.support import (
    preserves_conflicting_columns,
    generate_text,
    repeated_bytes,
    table,
    with_conflicting_columns,
    without_repeated_bytes,
)


def assert_matches_naive_suffix_sort(values):
    values = [*values, 0]
    symbols = np.array(values, np.int16)
    order = suffix_array(symbols)
    assert order.tolist() == sorted(
        range(len(values)), key=lambda start: values[start:]
    )
    predecessors, lcp_lengths = permuted_lcp(symbols, order)
    for prev_suffix, suffix in zip(order, order[1:]):
        assert predecessors[suffix] == prev_suffix
        assert lcp_lengths[suffix] == len(
            os.path.commonprefix([values[prev_suffix:], values[suffix:]])
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 4))
def test_induced_sorting_matches_naive_sort(values, repeats):
    assert_matches_naive_suffix_sort(values * repeats)


@pytest.mark.parametrize(
    "values",
    [
        [1] * 700,
        [1, 2] * 400,
        list(range(300, 0, -1)),
        list(range(1, 300)),
        random.Random(1).choices([1, 2], k=2500),
        random.Random(2).choices(range(1, 30), k=1200) * 2,
    ],
    ids=["constant", "periodic", "falling", "rising", "binary", "doubled"],
)
def test_induced_sorting_of_long_and_degenerate_strings(values):
    assert_matches_naive_suffix_sort(values)


@pytest.mark.parametrize("pieces_per_anchor", [512, 2])
def test_dedup_matches_brute_force_regardless_of_hot_anchor_splitting(
    spark, pieces_per_anchor
):
    long_passage = generate_text("passage", 20)
    short_passage = generate_text("stub", 4)
    texts = [
        f"{generate_text(i, 6)} {long_passage if i % 2 else short_passage} {generate_text(-i - 99, 6)}"
        for i in range(40)
    ]
    texts += [
        None,
        "",
        "short",
        "short",
        "a" * 40,
        "b" * 41,
        "é" * 500,
        "xy" * 300,
        generate_text("long", 30_000, 40),
    ]
    texts += [
        "".join(random.Random(seed).choices("ab", [9, 1], k=300)) for seed in range(10)
    ]
    result_df = remove_duplicate_bytes(
        table(spark, enumerate(texts)),
        min_bytes=40,
        pieces_per_anchor=pieces_per_anchor,
    )
    rows = sorted(result_df.collect())
    assert [row.kept_bytes for row in rows] == without_repeated_bytes(texts, 40)
    assert all(row.n_bytes - row.n_removed == len(row.kept_bytes) for row in rows)
    assert all(
        a.end < b.start
        for row in rows
        for a, b in zip(row.removed_spans, row.removed_spans[1:])
    )


def test_edge_case_rows(spark):
    duplicate_text = generate_text(1, 10)
    split_text = generate_text(2, 10)[:40]
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (None, duplicate_text),
        (2, split_text[:20]),
        (3, split_text[20:]),
        (4, split_text),
    ]
    rows += [
        (5, "<" + "0123456789" * 3 + "abcdefghi" + "é"),
        (6, ">" + "0123456789" * 3 + "abcdefghi" + "è"),
    ]
    result = remove_duplicate_bytes(
        with_conflicting_columns(table(spark, rows)), min_bytes=40
    ).collect()
    assert len(result) == len(rows) and preserves_conflicting_columns(result)
    unchanged = {
        None: duplicate_text,
        2: split_text[:20],
        3: split_text[20:],
        4: split_text,
    }
    assert {row.doc_id: row.text for row in result} == unchanged | {
        1: "",
        5: "<�",
        6: ">�",
    }


def test_empty_table(spark):
    assert remove_duplicate_bytes(table(spark, [])).collect() == []


def test_report_matches_brute_force(spark, small_data):
    documents = sorted(read_documents(spark, small_data).collect())
    expected = without_repeated_bytes([row.text for row in documents], 400)
    report = sorted(suffix_array_dedup(spark, small_data).collect())
    assert [row.kept_sha256 for row in report] == [
        hashlib.sha256(kept_bytes).hexdigest() for kept_bytes in expected
    ]
    span_counts = [
        len(re.findall(b"\1+", duplicate_mask))
        for duplicate_mask in repeated_bytes([row.text for row in documents], 400)
    ]
    assert [row.n_spans for row in report] == span_counts and any(span_counts)
