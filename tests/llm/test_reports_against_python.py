"""Compare reports from the DataFrame-only operators with pure-Python reference implementations."""

import hashlib
from collections import defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from pricehorizon.llm import queries
from pricehorizon.llm.line_dedup import remove_repeated_lines
from pricehorizon.llm.substring_dedup import RepeatedPassageDetector
from pricehorizon.llm.suffix_dedup import remove_duplicate_bytes
from pricehorizon.sources.folders import InputError
from tests.llm.support import group_rows_by, table


@pytest.fixture(scope="module")
def documents(spark, data):
    return queries.read_documents(spark, data).fillna({"text": ""}).collect()


def digest(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_exact_dedup(spark, data, documents):
    groups = defaultdict(list)
    for row in documents:
        groups[row.text.encode().lower()].append(row.doc_id)
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids), digest(text))
        for text, ids in groups.items()
        for doc_id in ids
    ]
    assert sorted(queries.exact_dedup(spark, data).collect()) == sorted(expected)


def test_line_dedup(spark, data, documents):
    ids_by_line = defaultdict(set)
    lines_by_id = {row.doc_id: row.text.encode().split(b"\n") for row in documents}
    for doc_id, lines in lines_by_id.items():
        for line in lines:
            ids_by_line[line.strip().lower()].add(doc_id)
    keep_id_by_line = {
        key: max(ids)
        for key, ids in ids_by_line.items()
        if len(key.decode()) >= 40 and len(ids) >= 5
    }
    expected = []
    for doc_id, lines in lines_by_id.items():
        retained_lines = [
            line
            for line in lines
            if keep_id_by_line.get(line.strip().lower(), doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                digest(b"\n".join(retained_lines)),
            )
        )
    assert keep_id_by_line and sorted(
        queries.line_dedup(spark, data).collect()
    ) == sorted(expected)


def test_source_mix(spark, data, documents):
    sizes = {row.doc_id: len(row.text.encode().split()) for row in documents}
    totals = {
        source: sum(sizes[row.doc_id] for row in rows)
        for source, rows in group_rows_by(documents, "source").items()
    }
    weights, capped = dict(zip(sorted(totals), cycle([1, 2, 3]))), {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        size_per_weight = Fraction(
            sum(totals.values()) - sum(capped.values()), uncapped_weight
        )
        over_cap = {
            source: 3 * total
            for source, total in totals.items()
            if size_per_weight * weights[source] > 3 * total
        }
        if over_cap == capped:
            break
        capped = over_cap
    report = queries.source_mix(spark, data).collect()
    assert {row.doc_id: row.size for row in report} == sizes
    for source, rows in group_rows_by(report, "source").items():
        target = float(capped.get(source, size_per_weight * weights[source]))
        assert all(
            (row.source_size, row.target) == pytest.approx((totals[source], target))
            for row in rows
        )
        assert all(abs(row.copies - target / totals[source]) < 1 for row in rows)
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )


@pytest.mark.parametrize(
    "cut",
    [remove_repeated_lines, remove_duplicate_bytes, RepeatedPassageDetector().remove],
)
def test_rejects_duplicate_id_with_conflicting_texts(spark, cut):
    with pytest.raises(InputError, match="The id 7 "):
        cut(table(spark, [(1, "same"), (1, "same"), (7, "one"), (7, "other")]))
