import math
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from pricehorizon.llm.piece_lattice import DEFAULT_MODEL, Vocabulary
from pricehorizon.llm.segmentation import decode, sample_segmentations
from tests.llm.support import generate_text, table, with_conflicting_columns


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def flattened(vocabulary):
    """The same vocabulary with a flatter distribution, so that rare segmentations are sampled too."""
    return Vocabulary(
        vocabulary.surfaces, vocabulary.log_probs / 10, vocabulary.byte_ids
    )


def all_segmentations(vocabulary, text):
    """Map every segmentation of the text to its probability, excluding special and byte-fallback pieces."""
    piece_ids = {
        surface: piece_id
        for piece_id, surface in enumerate(vocabulary.surfaces)
        if piece_id > vocabulary.byte_ids.max()
    }

    def segment(suffix):
        prefixes = [
            suffix[:end]
            for end in range(1, len(suffix) + 1)
            if suffix[:end] in piece_ids
        ]
        return (
            [
                (piece_ids[prefix], *tail)
                for prefix in prefixes
                for tail in segment(suffix[len(prefix) :])
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(vocabulary.log_probs[list(ids)].sum())
        for ids in segment(f" {text}".encode())
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_oversized_sample_returns_each_segmentation_once(spark, vocabulary):
    expected = all_segmentations(vocabulary, "the ox")
    sampled_df = sample_segmentations(
        table(spark, [(1, "the ox")]), vocabulary, samples=len(expected) + 5
    )
    actual = sampled_df.first().segmentations
    assert len(actual) == len(expected) > 10 and all(
        sample.log_inclusion == 0 for sample in actual
    )
    assert {
        tuple(sample.ids): math.exp(sample.log_prob) for sample in actual
    } == pytest.approx(expected)


def test_samples_without_replacement_with_unbiased_inclusion_weights(spark, flattened):
    probs = all_segmentations(flattened, "in a")
    num_trials = 6000
    documents_df = spark.range(num_trials).select(
        F.col("id").alias("doc_id"), F.lit("in a").alias("text")
    )
    rows = sample_segmentations(documents_df, flattened, samples=3).collect()
    first_counts, second_counts = (
        Counter(tuple(row.segmentations[rank].ids) for row in rows) for rank in (0, 1)
    )
    estimated_probs = Counter()
    for sample in (sample for row in rows for sample in row.segmentations):
        estimated_probs[tuple(sample.ids)] += (
            math.exp(sample.log_prob - sample.log_inclusion) / num_trials
        )
    for ids, prob in probs.items():
        second_prob = sum(
            first_prob * prob / (1 - first_prob)
            for other_ids, first_prob in probs.items()
            if other_ids != ids
        )
        assert first_counts[ids] / num_trials == pytest.approx(prob, abs=0.02)
        assert second_counts[ids] / num_trials == pytest.approx(second_prob, abs=0.02)
        assert estimated_probs[ids] == pytest.approx(prob, abs=0.02)


def test_edge_case_texts_round_trip_and_match_sentencepiece(spark, vocabulary):
    texts = [
        None,
        "",
        " ",
        "  two  spaces \t\r\n",
        "naïve 漢字 \U0001f9ec \U00013000",
        "<s> <unk> \0",
    ]
    texts += ["a" * 5000, generate_text(1, 200_000), "a literal ▁ mark"]
    documents_df = with_conflicting_columns(table(spark, enumerate(texts)))
    sampled_df = sample_segmentations(documents_df, vocabulary, samples=3).withColumn(
        "ids", F.explode("segmentations.ids")
    )
    rows = sampled_df.select(
        "doc_id", "round_trip", "ids", decode(F.col("ids"), vocabulary).alias("text")
    ).collect()
    assert Counter(row.doc_id for row in rows) == {0: 1, 1: 1, 2: 2} | dict.fromkeys(
        range(3, 9), 3
    )
    assert len({(row.doc_id, *row.ids) for row in rows}) == len(rows) and all(
        row.round_trip for row in rows
    )
    model = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    assert all(
        row.text == model.decode(row.ids) == (texts[row.doc_id] or "") for row in rows
    )


def test_sampling_is_deterministic_per_row_and_seed(spark, flattened):
    text = generate_text(1, 300)
    rows = [(1, text), (1, text), (2, text), (None, text), (3, "something else")]

    def collect_samples(documents_df, seed=0):
        sampled_rows = sample_segmentations(
            documents_df, flattened, seed=seed
        ).collect()
        return {
            (row.doc_id, *(tuple(sample.ids) for sample in row.segmentations))
            for row in sampled_rows
        }

    baseline = collect_samples(table(spark, rows).coalesce(1))
    assert (
        baseline
        == collect_samples(table(spark, rows[::-1]).repartition(4))
        != collect_samples(table(spark, rows), seed=1)
    )
    assert len(baseline) == len({samples[1:] for samples in baseline}) == 4


def test_empty_table_and_null_ids(spark, vocabulary):
    assert sample_segmentations(table(spark, []), vocabulary).collect() == []
    ids_df = table(spark, [(None,), ([],), ([1, 272, 2],)], "ids array<int>").coalesce(
        1
    )
    assert [
        row[0] for row in ids_df.select(decode(F.col("ids"), vocabulary)).collect()
    ] == [None, "", "the"]
