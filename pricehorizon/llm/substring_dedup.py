"""Passage-level deduplication using fixed-size blocks as anchors.

Each text is indexed in non-overlapping blocks of half the window size, so every window of an earlier
text contains a full block. The index is probed with every block-sized sliding window. Each hit is
paired with the earliest matching block. Hits are then grouped into runs by diagonal (same source
and offset) and extended to maximal exact matches by comparing the actual words.

A high-frequency block (``is_crowded``) also has later occurrences whose context may differ. Pairing a hit
with all of them would be quadratic. As a fallback, full windows around these hits that no known match
covers are matched by hash and extended in the same way.

The full texts are shuffled twice: to extract the words around the hits, and to remove the duplicates.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricehorizon.llm.arrays import iter_chunks, rolling_hashes, word_hashes
from pricehorizon.llm.block_index import BlockIndex
from pricehorizon.llm.documents import (
    WHITESPACE,
    WORD_PATTERN,
    document_field,
    select_texts_with_id,
    null_to_empty,
    require_one_text_per_id,
    unnest_document,
)
from pricehorizon.llm.spans import (
    map_span_gaps,
    total_span_length,
    merge_spans,
    with_spans,
)
from pricehorizon.llm.steps import settle, settle_as_table
from pricehorizon.runtime import spread

# Hits on the same diagonal are grouped into buckets of this many words and compared as one run.
_MATCH_RUN_WORDS = 128
# Ranges that start in the same bucket of this many words are fetched and hashed as one region.
_REGION_WORDS = 32
# Placeholder for words omitted from an excerpt. It cannot collide with a real word.
_MASK_TOKEN = b"\t"


@dataclass(frozen=True)
class RepeatedPassageDetector:
    """Finds every window of ``min_words`` that also occurs earlier in the same text or under a smaller id.

    Words are compared without normalisation, and the first occurrence is always kept. Null text is treated as empty.
    Duplicate rows count as one document and get the same result. Rows with a null id are neither searched
    nor modified, and an id with conflicting texts raises an error. Texts are never truncated; a worker needs
    memory of about 25 times the size of the longest text. Empty input returns an empty result.
    ``max_references`` and ``direct_partitions`` tune the ``BlockIndex`` and do not affect what is removed.
    """

    min_words: int = 20
    max_references: int = 16
    direct_partitions: int = 2048
    id_col: str = "doc_id"
    text_col: str = "text"

    def find(self, documents: DataFrame) -> DataFrame:
        """Return the duplicate spans and their sources.

        Words ``start`` to ``end`` of ``doc_id`` match those starting at ``source_start`` in ``source_id``.
        A passage with many earlier occurrences is not reported against all of them.
        """
        texts = require_one_text_per_id(
            select_texts_with_id(documents, self.id_col, self.text_col)
        )
        index = BlockIndex(
            (self.min_words + 1) // 2, self.max_references, self.direct_partitions
        )
        runs = settle_as_table(
            self._mark_surplus(
                _group_hits_into_runs(index.probe(texts), index.block_words)
            )
        )
        excerpts = self._excerpts(runs, texts)
        matches = settle(
            self._extend(
                runs.dropna(subset="source_id").where("NOT is_surplus"), excerpts
            )
        )
        fallback_runs = settle(
            _group_hits_into_runs(
                self._window_hits(runs, matches, excerpts), self.min_words
            )
        )
        return merge_spans(
            matches.union(self._extend(fallback_runs, excerpts)),
            ["doc_id", "source_id", "shift"],
        ).select(
            "doc_id",
            "start",
            "end",
            "source_id",
            (F.col("start") + F.col("shift")).alias("source_start"),
        )

    def remove(self, documents: DataFrame) -> DataFrame:
        """Remove duplicate passages from each row and add ``n_removed`` and ``removed_spans``, both in words.

        Remaining words keep their trailing whitespace, and texts without duplicates are unchanged.
        """
        df = with_spans(documents, self.id_col, self.find(documents))
        text = null_to_empty(document_field(self.text_col))
        has_spans = F.size("spans") > 0
        df = df.withColumn(
            "words",
            F.when(
                has_spans,
                F.regexp_extract_all(text, F.lit(f"{WORD_PATTERN}[{WHITESPACE}]*"), 0),
            ),
        )
        segments = map_span_gaps(
            F.col("spans"),
            F.size("words"),
            lambda *gap: F.array_join(F.slice("words", *gap), ""),
        )
        return unnest_document(
            df,
            {
                self.text_col: F.when(has_spans, F.array_join(segments, "")).otherwise(
                    text
                ),
                "n_removed": total_span_length(F.col("spans")),
                "removed_spans": F.col("spans"),
            },
        )

    @property
    def _margin(self) -> int:
        """Maximum number of words a window can extend beyond a block it contains."""
        return self.min_words // 2

    def _mark_surplus(self, runs: DataFrame) -> DataFrame:
        """Add ``is_surplus`` to flag runs that end at most ``_margin`` words past the preceding runs.

        A passage shared by many texts aligns differently with their blocks, so it matches on many diagonals.
        """
        window = Window.partitionBy("doc_id", "stretch").orderBy("start")
        paired_end = F.when(F.isnotnull("source_id"), F.col("end"))
        covered_end = (
            F.max(paired_end).over(window.rowsBetween(Window.unboundedPreceding, -1))
            + self._margin
        )
        return runs.withColumn(
            "is_surplus", F.coalesce(F.col("end") <= covered_end, F.lit(False))
        )

    def _excerpts(self, runs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return one space-joined excerpt per text referenced by a run, masking the words no later step needs."""
        range_pair = F.array(
            _word_range("doc_id", margin=self._margin),
            _word_range("source_id", F.col("shift"), self._margin),
        )
        ranges_by_doc = _group_ranges_by_document(_merge_into_regions(runs, range_pair))
        deduplicated = texts.join(ranges_by_doc, "doc_id").dropDuplicates(["doc_id"])
        return settle_as_table(
            deduplicated.mapInArrow(_mask_outside_ranges, "doc_id long, text binary")
        )

    def _window_hits(
        self, runs: DataFrame, matches: DataFrame, excerpts: DataFrame
    ) -> DataFrame:
        """Pair each unmatched window around a high-frequency or surplus hit with an earlier one of the same hash.

        Prefer the nearest occurrence in the same text, which keeps periodic text on one diagonal, and otherwise
        use the first in the corpus. Windows inside a known match are skipped, since they are already resolved
        and cannot be a first occurrence.
        """
        target_range = F.when(
            F.col("is_crowded") | F.col("is_surplus"),
            _word_range("doc_id", margin=self._margin),
        )
        source_range = F.when(
            F.col("is_surplus"), _word_range("source_id", F.col("shift"), self._margin)
        )
        candidates = _merge_into_regions(
            runs, F.array(target_range, source_range)
        ).withColumn("is_repeat", F.lit(False))
        ranges_by_doc = _group_ranges_by_document(
            candidates.union(matches.select("doc_id", "start", "end", F.lit(True)))
        )
        schema = "key long, doc_id long, position int, nearest int"
        windows = settle_as_table(
            excerpts.join(ranges_by_doc, "doc_id").mapInArrow(
                self._hash_windows, schema
            )
        )
        same_doc_hits = windows.where("nearest >= 0").selectExpr(
            "doc_id", "position", "doc_id", "nearest"
        )
        first_per_doc = windows.where("nearest < 0")
        first_occurrence = F.min(F.struct("doc_id", "position")).alias("first")
        key_stats = first_per_doc.groupBy("key").agg(
            first_occurrence, F.count("*").alias("n")
        )
        earliest = (
            key_stats.where("n > 1")
            .select("key", "first.*")
            .toDF("key", "source_id", "source_position")
        )
        cross_doc_hits = first_per_doc.join(settle_as_table(earliest), "key").where(
            "doc_id != source_id"
        )
        return (
            cross_doc_hits.drop("key", "nearest")
            .union(same_doc_hits)
            .withColumn("is_crowded", F.lit(False))
        )

    def _hash_windows(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            columns = zip(*(self._windows_around(**row) for row in chunk.to_pylist()))
            yield pa.record_batch(
                list(map(np.concatenate, columns)),
                ["key", "doc_id", "position", "nearest"],
            )

    def _windows_around(
        self, doc_id: int, text: bytes, places: list[dict]
    ) -> tuple[np.ndarray, ...]:
        words = text.split(b" ")
        is_candidate, is_matched = np.zeros((2, len(words)), bool)
        for span in places:
            last_start = min(span["end"], len(words)) - self.min_words
            (is_matched if span["is_repeat"] else is_candidate)[
                max(span["start"], 0) : max(last_start + 1, 0)
            ] = True
        is_unresolved = is_candidate & ~is_matched
        word_mask = np.convolve(is_unresolved, np.ones(self.min_words, bool))[
            : len(words)
        ]
        keys = rolling_hashes(
            word_hashes(list(compress(words, word_mask.tobytes()))), self.min_words
        ).view(np.int64)
        keys = keys[is_unresolved[word_mask][: len(keys)]]
        places = np.flatnonzero(is_unresolved).astype(np.int32)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        places = places[order]
        nearest = np.full(len(order), -1, np.int32)
        np.copyto(nearest[1:], places[:-1], where=keys[1:] == keys[:-1])
        return keys, np.full(len(keys), doc_id), places, nearest

    def _extend(self, runs: DataFrame, excerpts: DataFrame) -> DataFrame:
        """Compare each run and its margins against the source and return exact matches of at least ``min_words``."""
        start = F.greatest(F.col("start") - self._margin, -F.col("shift"), F.lit(0))
        padded_runs = runs.withColumns(
            {"start": start, "end": F.col("end") + self._margin}
        )
        range_pairs = padded_runs.withColumns(
            {
                "own": _word_range("doc_id"),
                "source": _word_range("source_id", F.col("shift")),
            }
        )
        passages = _extract_passages(
            range_pairs.select(F.inline(F.array("own", "source"))), excerpts
        )
        for side in ("own", "source"):
            range_pairs = range_pairs.join(passages.toDF(side, f"{side}_words"), side)
        passage_pairs = range_pairs.select(
            "doc_id", "source_id", "shift", "start", "own_words", "source_words"
        )
        return passage_pairs.mapInArrow(
            self._equal_runs,
            "doc_id long, source_id long, shift int, start int, end int",
        )

    def _equal_runs(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        run_pattern = re.compile(rb"\x01{%d,}" % self.min_words)
        for batch in batches:
            matches = [
                (row_index, *run.span())
                for row_index, (target, source) in enumerate(
                    zip(batch["own_words"], batch["source_words"])
                )
                for run in run_pattern.finditer(
                    _word_match_mask(target.as_py(), source.as_py())
                )
            ]
            row_indices, starts, ends = np.array(matches, np.int32).reshape(-1, 3).T
            offsets = batch["start"].to_numpy()[row_indices]
            diagonals = batch.select(["doc_id", "source_id", "shift"])
            yield diagonals.take(row_indices).append_column(
                "start", offsets + starts
            ).append_column("end", offsets + ends)


def _group_hits_into_runs(hits: DataFrame, hit_length: int) -> DataFrame:
    """Group hits of ``hit_length`` words into runs by diagonal; ``shift`` is the offset from a hit to its source."""
    shift = F.col("source_position") - F.col("position")
    bucket = F.floor(F.col("position") / _MATCH_RUN_WORDS)
    # A diagonal's hits are spread over all partitions, so map-side aggregation would not help.
    partitioned = spread(
        hits.withColumns({"shift": shift, "stretch": bucket}), ["doc_id", "stretch"]
    )
    grouped = partitioned.groupBy("doc_id", "stretch", "source_id", "shift")
    bounds = F.min("position").alias("start"), (F.max("position") + hit_length).alias(
        "end"
    )
    return grouped.agg(*bounds, F.max("is_crowded").alias("is_crowded"))


def _word_range(doc_id: str, shift: Column | int = 0, margin: int = 0) -> Column:
    start = F.col("start") + shift - margin
    end = F.col("end") + shift + margin
    return F.struct(
        F.col(doc_id).alias("doc_id"), start.alias("start"), end.alias("end")
    )


def _merge_into_regions(runs: DataFrame, ranges: Column) -> DataFrame:
    """Explode each run's ``ranges`` array and merge ranges with nearby starts into covering regions."""
    grouped = (
        runs.select(F.inline(ranges))
        .dropna()
        .groupBy("doc_id", F.floor(F.col("start") / _REGION_WORDS))
    )
    return grouped.agg(F.min("start").alias("start"), F.max("end").alias("end")).select(
        "doc_id", "start", "end"
    )


def _group_ranges_by_document(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("doc_id").agg(
        F.collect_list(F.struct(*ranges.columns)).alias("places")
    )


def _mask_outside_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        excerpts = []
        for text, spans in zip(chunk["text"].to_pylist(), chunk["places"].to_pylist()):
            words = text.split()[: max(span["end"] for span in spans)]
            masked_words = [_MASK_TOKEN] * len(words)
            for word_slice in (
                slice(max(span["start"], 0), span["end"]) for span in spans
            ):
                masked_words[word_slice] = words[word_slice]
            excerpts.append(b" ".join(masked_words))
        yield pa.record_batch({"doc_id": chunk["doc_id"], "text": excerpts})


def _extract_passages(ranges: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Return the space-joined words of each distinct range, splitting each text only once."""
    excerpts_with_ranges = excerpts.join(
        _group_ranges_by_document(ranges.distinct()), "doc_id"
    )
    return settle_as_table(
        excerpts_with_ranges.mapInArrow(
            _slice_passages, f"place {ranges.schema.simpleString()}, words binary"
        )
    )


def _slice_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        passages = []
        for text, spans in zip(chunk["text"].to_pylist(), chunk["places"].to_pylist()):
            words = text.split(b" ")
            passages += [
                b" ".join(words[span["start"] : span["end"]]) for span in spans
            ]
        yield pa.record_batch({"place": chunk["places"].flatten(), "words": passages})


def _word_match_mask(target: bytes, source: bytes) -> bytes:
    """Return one byte per word position, set to 1 where the passages match. Masked words never match."""
    return bytes(
        map(eq, target.replace(_MASK_TOKEN, b"").split(b" "), source.split(b" "))
    )
