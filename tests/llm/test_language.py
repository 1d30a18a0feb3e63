import re
from collections import Counter

import pytest

from pricehorizon.llm.language import LanguageProfiles
from pricehorizon.llm.queries import language_id, read_documents
from tests.llm.support import (
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)

SCHEMA = "text string, lang string"
TRAINING_SAMPLES = [
    (
        "The weather is fine, and the children are playing with the other children.",
        "en",
    ),
    ("They think that nothing is worth the wait.", "en"),
    (
        "Das Wetter ist schön, und die Kinder spielen draußen mit den anderen Kindern.",
        "de",
    ),
    ("Погода хорошая, и дети играют с другими детьми.", "ru"),
    ("This row has no label.", None),
    (None, "fr"),
]


def build_ngram_profile(texts, size):
    padded = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.fixture(scope="module")
def profiles(spark):
    return LanguageProfiles.learn(table(spark, TRAINING_SAMPLES, SCHEMA), size=60)


def test_profiles_contain_top_ngrams_in_frequency_order(profiles):
    expected = {
        lang: build_ngram_profile(
            [text for text, label in TRAINING_SAMPLES if label == lang], 60
        )
        for lang in ("de", "en", "ru")
    }
    assert profiles.grams == expected


def test_score_uses_out_of_place_distance(spark, profiles):
    texts = {
        "the other thing": "en",
        "Die KINDER sind draußen": "de",
        "дети и погода 12": "ru",
    }
    rows = (
        LanguageProfiles(profiles.grams, document_grams=25)
        .identify(table(spark, texts.items(), SCHEMA))
        .collect()
    )
    for row in rows:
        profile, ngrams = profiles.grams[row.lang], build_ngram_profile([row.text], 25)
        distance = sum(
            abs(profile.index(ngram) - rank) if ngram in profile else 60
            for rank, ngram in enumerate(ngrams)
        )
        assert (row.lang_pred, row.score) == (
            row.lang,
            pytest.approx(1 - distance / (60 * len(ngrams))),
        )


def test_edge_case_rows(spark, profiles):
    mostly_german = "the thing " * 2000 + "die Kinder spielen " * 100_000
    rows = [(None, "und"), ("", "und"), ("12 + 3 = 15 ²", "und"), ("漢字", "de")]
    rows += [("the", "en"), ("the", "en"), (mostly_german, "de")]
    result = profiles.identify(
        with_conflicting_columns(table(spark, rows, SCHEMA))
    ).collect()
    assert len(result) == len(rows) and preserves_conflicting_columns(result)
    assert all(row.lang_pred == row.lang for row in result)
    assert [row.score > 0 for row in result] == [False] * 4 + [True] * 3


def test_empty_table(spark, profiles):
    assert profiles.identify(table(spark, [], SCHEMA)).collect() == []
    empty_profiles = LanguageProfiles.learn(table(spark, [], SCHEMA))
    assert empty_profiles.identify(table(spark, [("some text", None)], SCHEMA)).first()[
        2:
    ] == ("und", 0)


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageProfiles.learn(table(spark, TRAINING_SAMPLES, SCHEMA), max_languages=2)


def test_held_out_accuracy(spark, data):
    rows = (
        language_id(spark, data)
        .where("held_out")
        .join(read_documents(spark, data), "doc_id")
        .collect()
    )
    assert len(rows) > 200 and sum(
        row.lang_pred == row.lang for row in rows
    ) >= 0.98 * len(rows)
