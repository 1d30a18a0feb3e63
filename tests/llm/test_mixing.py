from collections import Counter

import pytest

from pricehorizon.llm.mixing import Mixture, cyclic_weights
from pricehorizon.llm.queries import source_mix
from tests.llm.support import (
    group_rows_by,
    preserves_conflicting_columns,
    generate_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"


def weights(spark, weights_by_source):
    return table(spark, weights_by_source.items(), "source string, weight int")


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"tiny": 1, "small": 9, "large": 90}
    rows = [
        (i, generate_text(i, 10), source)
        for i, source in enumerate(Counter(sizes).elements())
    ]
    mixture = Mixture(weights(spark, {"tiny": 2, "small": 1, "large": 1}))
    plan = mixture.plan(table(spark, rows, SCHEMA)).collect()
    by_source = group_rows_by(plan, "source")
    assert {source: group[0].target for source, group in by_source.items()} == {
        "tiny": 30,
        "small": 270,
        "large": 700,
    }
    assert Counter(row.copies for row in by_source["large"]) == {1: 70, 0: 20}

    mixed = mixture.apply(table(spark, rows[::-1], SCHEMA).repartition(5)).collect()
    expected = [(row.doc_id, copy) for row in plan for copy in range(row.copies)]
    assert sorted((row.doc_id, row.copy) for row in mixed) == sorted(expected)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    rows = [(1, "", source) for source in ("b", None, "é", "B", "a10", "a2", "b", "")]
    actual = dict(cyclic_weights(table(spark, rows, SCHEMA)).collect())
    assert actual == {"": 1, "B": 2, "a10": 3, "a2": 1, "b": 2, "é": 3, None: 1}


def test_edge_case_rows(spark):
    rows = [(1, "a b", None), (1, "a b", None), (None, "c", None), (2, None, "blank")]
    rows += [(3, generate_text(3, 100_000), "unweighted")]
    documents_df = with_conflicting_columns(table(spark, rows, SCHEMA))
    mixture = Mixture(weights(spark, {None: 1, "blank": 1, "absent": 5}))
    assert Counter(
        (row.doc_id, row.size, row.target, row.copies)
        for row in mixture.plan(documents_df).collect()
    ) == {
        (1, 2, 15, 3): 2,
        (None, 1, 15, 3): 1,
        (2, 0, 0, 0): 1,
        (3, 100_000, 0, 0): 1,
    }
    mixed = mixture.apply(documents_df).collect()
    assert Counter(row.doc_id for row in mixed) == {
        1: 6,
        None: 3,
    } and preserves_conflicting_columns(mixed)


def test_empty_table(spark):
    documents_df = table(spark, [], SCHEMA)
    assert Mixture(cyclic_weights(documents_df)).apply(documents_df).collect() == []


def test_sampled_size_per_source_is_within_one_document_of_target(spark, data):
    report = source_mix(spark, data).collect()
    by_source = group_rows_by(report, "source")
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(
        sum(row.size for row in report)
    )
    for rows in by_source.values():
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= max(
            row.size for row in rows
        )
        assert all(
            abs(row.copies - row.target / row.source_size) < 1 and row.copies <= 3
            for row in rows
        )
