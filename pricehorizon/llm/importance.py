"""Select documents similar to a target corpus by hashed n-gram importance resampling (Xie et al., 2023).

Word n-grams from both corpora are counted in a fixed number of hash buckets. A bucket's gain is the log ratio
of its smoothed frequencies in the two corpora, and a document's weight is the mean gain of its n-grams.
Adding Gumbel noise and taking the top scores gives a weighted sample without replacement.
All values are fixed-point integers in thousandths, so results do not depend on summation order.

Texts are scanned twice, for counting and for weighting, and are not shuffled until the sample is selected.
"""

import math
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehorizon.llm.arrays import CHUNK_BYTES, iter_chunks, lengths_to_offsets
from pricehorizon.llm.documents import (
    nest_document,
    sha256,
    unnest_document,
    to_utf8_bytes,
)
from pricehorizon.llm.steps import settle
from pricehorizon.operators.skew import add_global_rank

SCALE = 1000

# Words are runs of digits, ASCII letters and non-ASCII bytes.
_WORD_PATTERN = re.compile(rb"([0-9A-Za-z\x80-\xff]+)")
_SENTINEL = b"\0"
_TEXTS_PER_BATCH = 10_000
# To extend a CRC-32 with a space, look up its low byte in this table and XOR with the remaining bytes.
_SPACE_CRC_TABLE = np.array(
    [zlib.crc32(b" ", low_byte) for low_byte in range(256)], np.uint32
)


@dataclass(frozen=True)
class HashedNgrams:
    """N-gram features of 1 to ``max_words`` words, ASCII-lowercased, space-joined and hashed with CRC-32."""

    max_words: int = 2
    buckets: int = 10_000
    slice_bytes: int = CHUNK_BYTES

    def count(self, documents: DataFrame, text_col: str = "text") -> np.ndarray:
        """Count the n-grams in each bucket across all rows. Each task emits at most one row per bucket."""
        partial_df = documents.select(to_utf8_bytes(text_col).alias("text")).mapInArrow(
            self._count, "bucket long, count long"
        )
        counts = np.zeros(self.buckets, np.int64)
        for bucket, count in partial_df.groupBy("bucket").agg(F.sum("count")).collect():
            counts[bucket] = count
        return counts

    def of_batch(
        self, texts: list[bytes]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, text indices, buckets)`` for each group of equal-length n-grams.

        Texts are joined with sentinels and tokenised in one regex pass. Each word is mapped to its text by
        offset, and n-grams that span two texts are skipped. The input is processed in slices of about
        ``slice_bytes``, with trailing words carried over, to bound array sizes for very long texts.
        """
        joined = _SENTINEL.join(texts)
        text_ends = lengths_to_offsets([len(text) + 1 for text in texts])[1:]
        words, text_ids = [], np.empty(0, np.int64)
        for start, stop in _slice_at_word_boundaries(joined, self.slice_bytes):
            segments = _WORD_PATTERN.split(joined[start:stop].lower())
            offsets = start + np.fromiter(map(len, segments), np.int64).cumsum()[:-1:2]
            overlap = min(len(words), self.max_words - 1)
            text_ids = np.concatenate(
                [
                    text_ids[len(words) - overlap :],
                    np.searchsorted(text_ends, offsets, "right"),
                ]
            )
            words = words[len(words) - overlap :] + segments[1::2]
            checksums = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
            for length in range(1, min(self.max_words, len(words)) + 1):
                if length > 1:
                    prefix_crcs = _SPACE_CRC_TABLE[checksums & 0xFF] ^ (checksums >> 8)
                    checksums = np.fromiter(
                        map(zlib.crc32, words[length - 1 :], prefix_crcs.tolist()),
                        np.uint32,
                    )
                is_valid = text_ids[: len(checksums)] == text_ids[length - 1 :]
                is_valid[: max(overlap - length + 1, 0)] = False
                yield length, text_ids[length - 1 :][is_valid], checksums[
                    is_valid
                ] % self.buckets

    def _count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(self.buckets, np.int64)
        for chunk in iter_chunks(batches, self.slice_bytes, _TEXTS_PER_BATCH):
            for _, _, buckets in self.of_batch(chunk["text"].to_pylist()):
                counts += np.bincount(buckets, minlength=self.buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )


def _slice_at_word_boundaries(text: bytes, size: int) -> Iterator[tuple[int, int]]:
    """Yield the bounds of consecutive slices of at least ``size`` bytes without splitting words."""
    start = 0
    while start < len(text):
        rest_of_word = _WORD_PATTERN.match(text, start + size)
        stop = rest_of_word.end() if rest_of_word else start + size
        yield start, stop
        start = stop


@dataclass(frozen=True)
class ImportanceSampler:
    """Samples ``percent`` of the documents with at least ``min_words`` words, favouring n-grams with high ``gains``.

    Null or empty text has no n-grams and weight 0. Long texts are processed in full, in bounded slices. Ties
    are broken by ascending id. Duplicate rows are each counted and get the same score and consecutive ranks.
    Rows with a null id are counted and weighted, but have a null score and are never sampled. Empty input
    produces an empty result. With an empty target corpus, the rarest n-grams have the highest gain.
    """

    gains: np.ndarray
    ngrams: HashedNgrams = HashedNgrams()
    percent: int = 25
    min_words: int = 20
    seed: int = 7
    id_col: str = "doc_id"
    text_col: str = "text"

    @classmethod
    def learn(
        cls,
        documents: DataFrame,
        target_df: DataFrame,
        ngrams: HashedNgrams = HashedNgrams(),
        **settings,
    ) -> "ImportanceSampler":
        """Fit bucket gains from the n-gram counts of ``documents`` and ``target_df``, with add-one smoothing."""
        text_col = settings.get("text_col", cls.text_col)
        source_counts, target_counts = (
            ngrams.count(df, text_col) + 1 for df in (documents, target_df)
        )
        ratios = (
            target_counts
            * float(source_counts.sum())
            / (source_counts * float(target_counts.sum()))
        )
        return cls(
            np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios]),
            ngrams,
            **settings,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` (weight plus noise) per row."""
        texts_df = documents.select(
            F.col(self.id_col).cast("long").alias("doc_id"),
            to_utf8_bytes(self.text_col).alias("text"),
        )
        weighted_df = texts_df.mapInArrow(
            self._weigh, "doc_id long, n_words long, n_features long, weight long"
        )
        return weighted_df.withColumn("score", F.col("weight") + self._noise("doc_id"))

    def draw(self, documents: DataFrame) -> DataFrame:
        """Return the output of ``score`` with a 1-based ``rank`` for sampled rows and null for the rest."""
        scored_df = settle(
            self.score(documents).withColumn("row", F.monotonically_increasing_id())
        )
        is_eligible = F.isnotnull("score") & (F.col("n_words") >= self.min_words)
        sample_size = scored_df.where(is_eligible).count() * self.percent // 100
        # The row id is a tiebreaker that lets the sort spread duplicate rows across tasks.
        ranked_df = add_global_rank(
            scored_df.where(is_eligible),
            [F.desc("score"), F.col("doc_id"), F.col("row")],
            "rank",
        )
        sampled_df = ranked_df.withColumn(
            "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
        )
        return sampled_df.unionByName(
            scored_df.where(~is_eligible), allowMissingColumns=True
        ).drop("row")

    def resample(self, documents: DataFrame) -> DataFrame:
        """Return the sampled rows with their original columns plus ``weight``, ``score`` and ``rank``."""
        sampled_df = self.draw(documents).where(F.isnotnull("rank"))
        joined_df = (
            nest_document(documents, self.id_col)
            .dropDuplicates(["doc_id"])
            .join(sampled_df, "doc_id")
        )
        return unnest_document(
            joined_df, {name: F.col(name) for name in ("weight", "score", "rank")}
        )

    def _noise(self, id_col: str) -> Column:
        """Derive Gumbel noise from only the seed and the id, so task retries are deterministic."""
        digest = sha256(F.concat(F.lit(f"{self.seed}:"), F.col(id_col).cast("string")))
        uniform = (
            F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5
        ) / 2**32
        return F.floor(-SCALE * F.ln(-F.ln(uniform)))

    def _weigh(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, self.ngrams.slice_bytes, _TEXTS_PER_BATCH):
            counts = np.zeros((self.ngrams.max_words, len(chunk)), np.int64)
            gain_sums = np.zeros(len(chunk), np.int64)
            for length, text_ids, buckets in self.ngrams.of_batch(
                chunk["text"].to_pylist()
            ):
                counts[length - 1] += np.bincount(text_ids, minlength=len(chunk))
                gain_sums += np.bincount(
                    text_ids, self.gains[buckets], len(chunk)
                ).astype(np.int64)
            n_features = counts.sum(axis=0)
            metrics = {
                "n_words": counts[0],
                "n_features": n_features,
                "weight": gain_sums // np.maximum(n_features, 1),
            }
            yield pa.record_batch({"doc_id": chunk["doc_id"]} | metrics)
