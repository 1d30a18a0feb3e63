import pytest
from pyspark.sql import functions as F

from pricehorizon.llm.fingerprints import BottomKSketcher, from_hex, to_hex
from tests.llm.support import (
    apply_random_edits,
    generate_text,
    shingles,
    table,
    generate_words,
)

SKETCHER = BottomKSketcher(size=256)


def estimate_overlap(spark, pairs):
    sketches_df = table(spark, pairs, "a string, b string").select(
        *(SKETCHER.sketch(name).alias(name) for name in "ab")
    )
    a, b = F.col("a"), F.col("b")
    estimates_df = sketches_df.select(
        SKETCHER.resemblance(a, b),
        SKETCHER.containment(a, b),
        SKETCHER.distinct_count(a),
    )
    return [tuple(row) for row in estimates_df.collect()]


def compute_exact_overlap(text_a, text_b):
    a, b = shingles(text_a), shingles(text_b)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def test_short_text_estimates_are_exact(spark):
    pairs = [
        (generate_text(1, 80), apply_random_edits(generate_text(1, 80), 1, 4)),
        (generate_text(2, 30), generate_text(2, 90)),
    ]
    pairs += [("Few words", "few\nwords"), ("a", "b")]
    assert estimate_overlap(spark, pairs) == [
        pytest.approx(compute_exact_overlap(*pair)) for pair in pairs
    ]


def test_long_text_estimates_are_within_four_standard_errors(spark):
    pairs = [
        (
            generate_text(seed, 4000),
            apply_random_edits(generate_text(seed, 4000), seed, 100 * seed),
        )
        for seed in range(6)
    ]
    pairs.append((generate_text("long", 100_000), generate_text("long", 200_000)))
    for (*ratios, count), pair in zip(estimate_overlap(spark, pairs), pairs):
        *exact_ratios, exact_count = compute_exact_overlap(*pair)
        assert ratios == pytest.approx(
            exact_ratios, abs=0.125
        ) and count == pytest.approx(exact_count, rel=0.25)


def test_null_and_empty_texts_and_undefined_containment(spark):
    pairs = [
        (None, " "),
        ("", "word"),
        ("word", None),
        ("word", generate_text(1, 100_000)),
    ]
    assert estimate_overlap(spark, pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (0, None, 1),
    ]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_words(1, 3000)
    chunks = [("book", " ".join(words[i : i + 504])) for i in range(0, 3000, 500)]
    rows = [*chunks, chunks[0], (None, " ".join(words)), ("blank", None)]
    sketches_df = table(spark, rows, "hash string, text string").withColumn(
        "sketch", SKETCHER.sketch("text")
    )
    merged_df = SKETCHER.merge_groups(sketches_df, ["hash"])
    actual = dict(merged_df.collect())
    assert (
        actual["book"] == actual[None]
        and len(actual["book"]) == 256
        and actual["blank"] == []
    )
    assert (
        dict(
            merged_df.withColumn("sketch", from_hex(to_hex(F.col("sketch")))).collect()
        )
        == actual
    )


def test_empty_table(spark):
    assert estimate_overlap(spark, []) == []
