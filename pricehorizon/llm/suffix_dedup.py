"""Exact byte-level substring deduplication using suffix arrays over shards of the corpus.

A suffix array only finds duplicates within its shard, so equal strings must be co-located. Every window
of ``min_bytes`` has an anchor, or minimizer: its fixed-length substring with the lowest hash. Equal windows
have equal anchors. Texts are split into overlapping pieces, each containing the consecutive windows that
share an anchor, and the pieces are partitioned by anchor. Pieces whose anchor occurs only once are dropped.
If an anchor has too many distinct pieces for one shard, they are split recursively using longer anchors.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricehorizon.llm.arrays import (
    iter_chunks,
    rolling_hashes,
    find_runs,
    lengths_to_offsets,
    find_true_runs,
)
from pricehorizon.llm.documents import (
    document_field,
    select_texts_with_id,
    require_one_text_per_id,
    short_digest,
    unnest_document,
    to_utf8_bytes,
)
from pricehorizon.llm.spans import (
    map_span_gaps,
    total_span_length,
    merge_spans,
    with_spans,
)
from pricehorizon.llm.steps import settle
from pricehorizon.llm.suffix_array import permuted_lcp, suffix_array
from pricehorizon.runtime import spread

SHARD_BYTES = 1 << 20
PIECES_PER_ANCHOR = 64
_BYTES_PER_BATCH = 1 << 17
# Terminates each piece in a shard. 0 is the end-of-shard sentinel, and byte values are shifted above both.
_SEPARATOR = 1


def remove_duplicate_bytes(
    documents: DataFrame,
    *,
    min_bytes: int = 400,
    pieces_per_anchor: int = PIECES_PER_ANCHOR,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    All occurrences are removed, including within one document, so no tie-breaking is needed. Matches never cross
    document boundaries. Adds ``n_bytes`` (original length), ``n_removed``, ``removed_spans`` (maximal spans) and
    ``kept_bytes`` (exact remaining bytes). Partially removed characters become U+FFFD in the output text.

    Null text is treated as empty. Duplicate rows count as separate occurrences. Rows with a null id are neither
    searched nor modified, and an id with conflicting texts raises an error. Long texts are read in bounded slices
    and distributed across shards. Empty input returns an empty result.
    ``pieces_per_anchor`` limits shard size and does not affect the result.
    """
    texts = require_one_text_per_id(select_texts_with_id(documents, id_col, text_col))
    texts = texts.selectExpr("doc_id AS owner", "text", "1L AS copies")
    spans = _find_repeated_spans(
        texts, min_bytes, min_bytes * 3 // 4, pieces_per_anchor
    ).toDF("doc_id", "start", "end")
    df = with_spans(documents, id_col, spans).withColumn(
        "bytes", to_utf8_bytes(document_field(text_col))
    )
    segments = map_span_gaps(
        F.col("spans"),
        F.length("bytes"),
        lambda *gap: F.substring("bytes", *gap).cast("string"),
    )
    df = df.withColumn("kept", F.array_join(segments, ""))
    return unnest_document(
        df,
        {
            text_col: F.make_valid_utf8("kept"),
            "n_bytes": F.length("bytes").cast("long"),
            "n_removed": total_span_length(F.col("spans")),
            "removed_spans": F.col("spans"),
            "kept_bytes": F.col("kept").cast("binary"),
        },
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, slack: int, pieces_per_anchor: int
) -> DataFrame:
    """Return possibly overlapping spans (``owner``, ``start``, ``end``) that cover all duplicate windows.

    In ``texts``, ``owner`` identifies the text and ``copies`` is the number of occurrences the row represents.
    """
    pieces = _extract_shared_anchor_pieces(texts, window, slack)
    distinct_pieces = pieces.groupBy("anchor", "variants", "text").agg(
        F.sum("copies").alias("copies")
    )
    # With zero slack the anchor is the whole window, so its pieces differ only in length.
    is_skewed = (F.col("variants") > pieces_per_anchor) & F.lit(slack > 0)
    digest = short_digest("text")

    shards = (
        spread(distinct_pieces.where(~is_skewed), ["anchor"])
        .sortWithinPartitions("anchor")
        .withColumn("digest", digest)
    )
    piece_spans = shards.mapInArrow(
        partial(_search_shards, window=window), "digest binary, first int, end int"
    )
    if not pieces.where(is_skewed).isEmpty():
        skewed_pieces = settle(
            distinct_pieces.where(is_skewed).select(
                digest.alias("owner"), "text", "copies"
            )
        )
        piece_spans = piece_spans.union(
            merge_spans(
                _find_repeated_spans(
                    skewed_pieces, window, slack // 8, pieces_per_anchor
                ),
                ["owner"],
            )
        )
    matched_pieces = pieces.withColumn("digest", digest).join(
        settle(piece_spans), "digest"
    )
    return matched_pieces.selectExpr(
        "owner", "offset + first AS start", "offset + end AS end"
    )


def _extract_shared_anchor_pieces(
    texts: DataFrame, window: int, slack: int
) -> DataFrame:
    """Split ``texts`` around anchors of ``window - slack`` bytes, extracting only pieces whose anchor repeats."""
    schema = f"{texts.select('owner').schema.toDDL()}, offset int, length int, anchor long, variant int, sites long"
    splits = settle(
        texts.mapInArrow(
            partial(_split_around_anchors, window=window, slack=slack), schema
        )
    )
    anchor_stats = splits.groupBy("anchor").agg(
        F.sum("sites").alias("sites"), F.count_distinct("variant").alias("variants")
    )
    shared_anchors = settle(anchor_stats.where(F.col("sites") > 1).drop("sites"))
    splits_agg = F.collect_set(
        F.struct("offset", "length", "anchor", "variants")
    ).alias("cuts")
    splits_by_owner = (
        splits.join(shared_anchors, "anchor").groupBy("owner").agg(splits_agg)
    )
    exploded = texts.join(splits_by_owner, "owner").select(
        "owner", "text", "copies", F.inline("cuts")
    )
    return settle(
        exploded.withColumn(
            "text", F.substring("text", F.col("offset") + 1, F.col("length"))
        ).drop("length")
    )


def _iter_text_slices(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[tuple[pa.RecordBatch, int, list[bytes]]]:
    """Yield (chunk, byte offset, text slices). Slices overlap by ``window - 1`` bytes so that no window is lost."""
    for chunk in iter_chunks(batches, _BYTES_PER_BATCH):
        texts = chunk["text"].to_pylist()
        for start in range(0, max(map(len, texts)), _BYTES_PER_BATCH):
            yield chunk, start, [
                text[start : start + _BYTES_PER_BATCH + window - 1] for text in texts
            ]


def _split_around_anchors(
    batches: Iterable[pa.RecordBatch], window: int, slack: int
) -> Iterator[pa.RecordBatch]:
    """Yield each piece's byte range, anchor, content hash and a lower bound on the anchor's occurrences in it."""
    for chunk, slice_offset, texts in _iter_text_slices(batches, window):
        buffer, offsets = b"".join(texts), lengths_to_offsets(
            [len(text) for text in texts]
        )
        hashes = rolling_hashes(np.frombuffer(buffer, np.uint8), window - slack)
        anchor_positions = _minimizer_positions(hashes, slack)
        start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])

        # A piece ends when its anchor changes or its text ends. Periodic text can keep one anchor indefinitely,
        # so also split at the first change of anchor position in each window-sized block.
        run_starts, _ = find_runs(anchor_positions)
        is_boundary = (np.diff(hashes[anchor_positions[run_starts]]) != 0) | (
            np.diff(run_starts // window) != 0
        )
        bounds = np.union1d(
            run_starts[1:][is_boundary], np.concatenate([offsets, start_limits])
        )
        row_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
        has_full_window = bounds[:-1] < start_limits[row_indices]
        row_indices, starts, stops = (
            row_indices[has_full_window],
            bounds[:-1][has_full_window],
            bounds[1:][has_full_window],
        )
        ends = stops + window - 1
        content_hashes = [
            xxhash.xxh32_intdigest(buffer[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "owner": chunk["owner"].take(row_indices),
                "offset": (slice_offset + starts - offsets[row_indices]).astype(
                    np.int32
                ),
                "length": (ends - starts).astype(np.int32),
                "anchor": hashes[anchor_positions[starts]].view(np.int64),
                "variant": np.array(content_hashes, np.uint32).view(np.int32),
                "sites": np.where(
                    anchor_positions[starts] == anchor_positions[stops - 1], 1, 2
                )
                * chunk["copies"].to_numpy()[row_indices],
            }
        )


def _minimizer_positions(hashes: np.ndarray, slack: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of ``slack + 1`` hashes, leftmost on ties."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    lookahead = 0
    while lookahead < slack:
        step = min(lookahead + 1, slack - lookahead)
        minima = np.minimum(minima[:-step], minima[step:])
        lookahead = lookahead + step
    return minima.astype(np.uint32)


def _search_shards(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Pack pieces into shards, keeping each anchor's pieces together, and search each shard for duplicates."""
    shard, shard_size = [], 0
    for _, group in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("anchor")
    ):
        if shard_size >= SHARD_BYTES:
            yield _search_shard(shard, window)
            shard, shard_size = [], 0
        anchor_pieces = list(group)
        shard += anchor_pieces
        shard_size += sum(len(piece["text"]) for piece in anchor_pieces)
    if shard:
        yield _search_shard(shard, window)


def _search_shard(pieces: list[dict], window: int) -> pa.RecordBatch:
    """Return the spans of each piece covered by windows that occur more than once in the shard.

    Each distinct piece is indexed once. If it has multiple copies, all its windows are marked as duplicates:
    indexing the copies would give each suffix a neighbour that matches to the end of the piece.
    """
    lengths = np.array([len(piece["text"]) + 1 for piece in pieces])
    offsets = lengths_to_offsets(lengths)
    buffer = b"".join(piece["text"] + b"\0" for piece in pieces) + b"\0"
    symbols = np.frombuffer(buffer, np.uint8).astype(np.int16) + _SEPARATOR + 1
    symbols[offsets[1:] - 1], symbols[-1] = _SEPARATOR, 0

    predecessors, lcp = permuted_lcp(symbols, suffix_array(symbols))
    remaining_bytes = np.repeat(offsets[1:] - 1, lengths) - np.arange(offsets[-1])
    has_full_window = remaining_bytes >= window
    is_duplicate = has_full_window & (lcp[:-1] >= window)
    is_duplicate[predecessors[:-1][is_duplicate]] = True
    is_duplicate |= has_full_window & np.repeat(
        [piece["copies"] > 1 for piece in pieces], lengths
    )
    starts, stops = find_true_runs(is_duplicate)
    piece_indices = np.searchsorted(offsets, starts, "right") - 1
    spans = {
        "digest": pa.array(
            [pieces[index]["digest"] for index in piece_indices], pa.binary()
        ),
        "first": (starts - offsets[piece_indices]).astype(np.int32),
        "end": (stops - offsets[piece_indices] + window - 1).astype(np.int32),
    }
    return pa.record_batch(spans)
