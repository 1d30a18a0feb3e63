"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters in descending order of frequency.
N-grams are extracted from lowercased runs of letters padded with a space on each side. Ties are broken
by length, then by code point, both ascending. The distance between a document and a language is the
out-of-place measure: the sum of the rank differences of the n-grams in the document's profile.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricehorizon.llm.arrays import CHUNK_BYTES, chunk_slices, iter_chunks, find_runs
from pricehorizon.llm.documents import document_field, unnest_document, to_utf8_bytes

UNDETERMINED = "und"

# Each n-gram is packed into a single integer, using this many bits per code point.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
# Long texts are split before a non-letter ASCII byte, so no n-gram crosses a slice boundary.
_SLICE_PATTERN = re.compile(rb".{1,%d}[A-Za-z\x80-\xff]*" % CHUNK_BYTES, re.DOTALL)


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranked n-grams for each language. A document's profile uses its top ``document_grams`` n-grams."""

    grams: Mapping[str, Sequence[str]]
    document_grams: int = 300

    @classmethod
    def learn(
        cls,
        documents: DataFrame,
        *,
        size: int = 1000,
        max_languages: int = 1000,
        text_col: str = "text",
        label_col: str = "lang",
    ) -> "LanguageProfiles":
        """Count the n-grams in all labelled documents and keep the ``size`` most frequent per language.

        Rows with a null label or no letters are ignored; duplicate rows are each counted. The profiles
        are sent to every task, so more than ``max_languages`` labels raises a ``ValueError``.
        """
        labelled_df = documents.select(
            F.col(label_col).cast("string").alias("label"),
            to_utf8_bytes(text_col).alias("text"),
        )
        counts_df = labelled_df.dropna(subset="label").mapInArrow(
            _count_ngrams_by_label, "label string, gram long, count long"
        )
        totals_df = counts_df.groupBy("label", "gram").agg(
            F.sum("count").alias("count")
        )
        rank = F.row_number().over(
            Window.partitionBy("label").orderBy(F.desc("count"), "gram")
        )
        top_ngrams_df = totals_df.withColumn("rank", rank).where(F.col("rank") <= size)
        ranked_ngrams = F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
        profiles = (
            top_ngrams_df.groupBy("label").agg(ranked_ngrams).take(max_languages + 1)
        )
        if len(profiles) > max_languages:
            raise ValueError(
                f"The column {label_col} has more than {max_languages} languages."
            )
        return cls(
            {
                label: [_decode_ngram(ngram) for ngram in ngrams]
                for label, ngrams in sorted(profiles)
            }
        )

    def identify(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the nearest language as ``lang_pred`` and its ``score``, based only on each row's full text.

        The score is 1 when all n-gram ranks match and 0 when the language profile has none of the n-grams.
        Ties are broken by language name. Null texts and texts without letters get ``und`` with score 0,
        as do all texts if there are no profiles. Duplicate rows get the same prediction, long texts are
        processed in bounded slices, and empty input produces an empty result.
        """

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = _RankTable(self)
            for texts in batches:
                yield pa.concat_arrays(
                    [
                        table.nearest(texts[rows].to_pylist())
                        for rows in chunk_slices(texts)
                    ]
                )

        # Mark the UDF as non-deterministic so a downstream filter on the prediction does not re-evaluate it.
        prediction = predict_language.asNondeterministic()(
            to_utf8_bytes(document_field(text_col))
        )
        predictions_df = documents.select(F.struct("*").alias("document")).withColumn(
            "verdict", prediction
        )
        return unnest_document(
            predictions_df,
            {name: F.col("verdict")[name] for name in ("lang_pred", "score")},
        )


class _RankTable:
    """Rank lookup table with one row per language and one column per n-gram, in ascending n-gram order."""

    def __init__(self, profiles: LanguageProfiles):
        self.languages = sorted(profiles.grams)
        self.document_grams = profiles.document_grams
        self.penalty = max(
            [profiles.document_grams, *map(len, profiles.grams.values())]
        )
        encoded = [
            [_encode_ngram(ngram) for ngram in profiles.grams[language]]
            for language in self.languages
        ]
        # The last column is a sentinel for out-of-vocabulary n-grams.
        self.grams = np.array([*sorted(set().union(*encoded)), np.iinfo(np.int64).max])
        self.ranks = np.full(
            (len(encoded), len(self.grams)),
            2 * self.penalty,
            np.min_scalar_type(2 * self.penalty),
        )
        for ranks, ngrams in zip(self.ranks, encoded):
            ranks[np.searchsorted(self.grams, ngrams)] = np.arange(len(ngrams))

    def nearest(self, texts: list[bytes]) -> pa.StructArray:
        text_ids, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
        order = np.argsort(
            text_ids * (counts.max(initial=0) + 1) - counts, kind="stable"
        )
        ranks = np.arange(len(order)) - np.repeat(*find_runs(text_ids[order]))
        in_profile = ranks < self.document_grams
        text_ids, ngrams, ranks = (
            text_ids[order[in_profile]],
            ngrams[order[in_profile]],
            ranks[in_profile],
        )

        columns = np.searchsorted(self.grams, ngrams)
        columns[self.grams[columns] != ngrams] = -1
        max_distances = np.bincount(text_ids, minlength=len(texts)) * self.penalty
        rank_diffs = (
            np.minimum(np.abs(lang_ranks[columns] - ranks), self.penalty)
            for lang_ranks in self.ranks
        )
        distances = np.array(
            [
                *(np.bincount(text_ids, diffs, len(texts)) for diffs in rank_diffs),
                max_distances,
            ]
        )
        best_indices = np.where(
            max_distances > 0, distances.argmin(axis=0), len(self.languages)
        )
        scores = (max_distances - distances.min(axis=0)) / np.maximum(max_distances, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def _count_ngrams_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        labels = chunk["label"].dictionary_encode()
        label_ids, ngrams, counts = _count_ngrams(
            chunk["text"].to_pylist(), labels.indices.to_numpy()
        )
        yield pa.record_batch(
            {
                "label": labels.dictionary.take(label_ids),
                "gram": ngrams,
                "count": counts,
            }
        )


def _count_ngrams(texts: list[bytes], group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of group ids, n-grams and counts, with n-grams ascending within each group."""
    if len(texts) > 1 or len(texts[0]) <= CHUNK_BYTES:
        return _count_ngrams_in_batch(texts, group_ids)
    ngrams = counts = np.empty(0, np.int64)
    for slice_match in _SLICE_PATTERN.finditer(texts[0]):
        _, slice_ngrams, slice_counts = _count_ngrams_in_batch(
            [slice_match[0]], group_ids
        )
        ngrams, inverse = np.unique(
            np.concatenate([ngrams, slice_ngrams]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, slice_counts])).astype(
            np.int64
        )
    return np.full(len(ngrams), group_ids[0], np.int64), ngrams, counts


def _count_ngrams_in_batch(
    texts: list[bytes], group_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    padded = [" " + text.decode(errors="replace") for text in texts]
    alphabet, symbols = _encode_characters("".join(padded) + "  ")
    bits = len(alphabet).bit_length()
    keys = np.repeat(group_ids.astype(np.int64), [len(text) for text in padded])
    for offset in range(3):
        keys = keys << bits | symbols[offset : offset + len(keys)]
    keys.sort()

    # Keys sorted by trigram are also sorted by their bigram and unigram prefixes.
    starts, counts = find_runs(keys)
    keys, results = keys[starts], []
    for length in (3, 2, 1):
        parts = [
            (keys >> (bits * shift)) & ((1 << bits) - 1) for shift in range(length)
        ]
        valid_indices = np.flatnonzero(parts[1] if length == 3 else sum(parts))
        ngrams = sum(
            alphabet[part[valid_indices]] << (_CODE_POINT_BITS * shift)
            for shift, part in enumerate(parts)
        )
        results.insert(
            0, (keys[valid_indices] >> (bits * length), ngrams, counts[valid_indices])
        )
        starts, _ = find_runs(keys >> bits)
        keys, counts = keys[starts] >> bits, np.add.reduceat(counts, starts)
    return tuple(np.concatenate(column) for column in zip(*results))


def _encode_characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the lowercased text as ``(alphabet, indices)``. Non-letters map to index 0."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    unique_points = np.flatnonzero(np.bincount(code_points))
    lowercased = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE
        for char in map(chr, unique_points)
    ]
    lookup = np.zeros(unique_points[-1] + 1, np.int64)
    alphabet, lookup[unique_points] = np.unique(lowercased, return_inverse=True)
    return alphabet, lookup[code_points]


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(char) << (_CODE_POINT_BITS * shift)
        for shift, char in enumerate(reversed(ngram))
    )


def _decode_ngram(ngram: int) -> str:
    code_points = (
        (ngram >> (_CODE_POINT_BITS * shift)) % (1 << _CODE_POINT_BITS)
        for shift in (2, 1, 0)
    )
    return "".join(chr(code_point) for code_point in code_points if code_point)
