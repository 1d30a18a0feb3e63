import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricehorizon.llm import queries
from pricehorizon.llm.importance import HashedNgrams, ImportanceSampler
from tests.llm.support import (
    preserves_conflicting_columns,
    generate_text,
    table,
    with_conflicting_columns,
)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def hash_ngrams(text, max_words=2, n_buckets=10_000):
    words = tokenize(text)
    ngrams = [
        words[i : i + size]
        for size in range(1, max_words + 1)
        for i in range(len(words) - size + 1)
    ]
    return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]


def compute_expected_importance(texts, target_texts):
    features = {doc_id: hash_ngrams(text) for doc_id, text in texts.items()}
    corpus_counts = Counter(
        bucket for buckets in features.values() for bucket in buckets
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = [
        (target_counts[bucket] + 1)
        * corpus_total
        / ((corpus_counts[bucket] + 1) * target_total)
        for bucket in range(10_000)
    ]
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    rows = {}
    for doc_id, buckets in features.items():
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        uniform = (
            int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        rows[doc_id] = (
            len(buckets),
            weight,
            weight + math.floor(-1000 * math.log(-math.log(uniform))),
        )
    eligible_ids = [
        doc_id for doc_id, text in texts.items() if len(tokenize(text)) >= 20
    ]
    sampled_ids = sorted(eligible_ids, key=lambda doc_id: (-rows[doc_id][2], doc_id))[
        : len(eligible_ids) * 25 // 100
    ]
    ranks = {doc_id: rank for rank, doc_id in enumerate(sampled_ids, 1)}
    return {doc_id: (*metrics, ranks.get(doc_id)) for doc_id, metrics in rows.items()}


def test_report_matches_brute_force(spark, data):
    texts = dict(queries.read_documents(spark, data).select("doc_id", "text").collect())
    target_texts = [
        row.text for row in spark.read.parquet(f"{data}/benchmark.parquet").collect()
    ]
    report_df = queries.importance_resampling(spark, data)
    assert {dtype for _, dtype in report_df.dtypes} == {"bigint"}
    assert {
        row[0]: row[1:] for row in report_df.collect()
    } == compute_expected_importance(texts, target_texts)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("aZé9 _\0\n", max_size=25), min_size=1, max_size=6),
    st.integers(1, 4),
    st.integers(1, 40),
)
def test_ngrams_span_slices_but_not_documents(texts, max_words, slice_bytes):
    groups = HashedNgrams(max_words, 97, slice_bytes).of_batch(
        [text.encode() for text in texts]
    )
    actual = [
        pair
        for _, doc_indices, buckets in groups
        for pair in zip(doc_indices.tolist(), buckets.tolist())
    ]
    expected = [
        (i, bucket)
        for i, text in enumerate(texts)
        for bucket in hash_ngrams(text, max_words, 97)
    ]
    assert sorted(actual) == sorted(expected)


def test_null_empty_and_very_long_texts(spark):
    texts = dict(
        enumerate(
            [
                None,
                "",
                "?!",
                "One",
                "ÉCOLE_École no\xa0break",
                generate_text("long", 300_000),
            ],
            -3,
        )
    )
    texts |= {100 + i: generate_text(i, 15 + i, 50) for i in range(24)}
    target_texts = [None, "", generate_text("target", 200, 10)]
    documents_df = table(spark, texts.items()).repartition(3)
    scored_df = (
        ImportanceSampler.learn(documents_df, table(spark, enumerate(target_texts)))
        .draw(documents_df)
        .drop("n_words")
    )
    assert {
        row[0]: row[1:] for row in scored_df.collect()
    } == compute_expected_importance(texts, target_texts)


def test_ties_are_broken_by_smallest_id(spark):
    sampler = ImportanceSampler(np.zeros(10_000, np.int64), percent=100, min_words=0)
    rows = sorted(
        sampler.draw(table(spark, [(i, "same") for i in range(400)])).collect(),
        key=lambda row: row.rank,
    )
    assert len({row.score for row in rows}) < len(rows)
    assert [(-row.score, row.doc_id) for row in rows] == sorted(
        (-row.score, row.doc_id) for row in rows
    )


def test_resampling_favours_target_distribution_and_preserves_other_columns(spark):
    rows = [
        (i, generate_text(i, 60, 5) if i < 20 else generate_text(i, 3000))
        for i in range(80)
    ]
    documents_df = with_conflicting_columns(table(spark, rows))
    target_df = table(spark, [(1, generate_text("target", 200_000, 5))])
    sampled = (
        ImportanceSampler.learn(documents_df, target_df)
        .resample(documents_df)
        .collect()
    )
    assert sorted(row.rank for row in sampled) == list(
        range(1, 21)
    ) and preserves_conflicting_columns(sampled)
    assert sum(row.doc_id < 20 for row in sampled) >= 18


def test_duplicate_rows_and_null_ids(spark):
    documents_df = table(
        spark, [(1, generate_text(1, 30))] * 3 + [(None, generate_text(2, 30))]
    )
    rows = (
        ImportanceSampler.learn(documents_df, table(spark, []), percent=70)
        .draw(documents_df)
        .collect()
    )
    assert Counter((row.doc_id, row.rank) for row in rows) == Counter(
        [(1, 1), (1, 2), (1, None), (None, None)]
    )
    assert [(row.n_features, row.score) for row in rows if row.doc_id is None] == [
        (59, None)
    ]


@pytest.mark.parametrize("step", ["draw", "resample"])
def test_empty_table(spark, step):
    empty_df = table(spark, [])
    assert (
        getattr(ImportanceSampler.learn(empty_df, empty_df), step)(empty_df).collect()
        == []
    )
