"""Pack tokenised documents into few training sequences, splitting only those that exceed the capacity.

A document longer than a sequence is split into full-length pieces, each a sequence of its own, and one
shorter piece. The short pieces are hash-partitioned into shards of bounded size, and each shard is packed by
swap-based local search. The search concentrates a shard's free space in its emptiest sequence, so those
sequences are repartitioned and repacked in progressively fewer shards. Packing uses only the lengths;
the token ids are joined back at the end.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricehorizon.llm.arrays import (
    binary_column,
    iter_chunks,
    concat_ranges,
    find_runs,
    lengths_to_offsets,
)
from pricehorizon.llm.bin_search import best_fit_decreasing, swap_search
from pricehorizon.llm.byte_pairs import BytePairEncoder
from pricehorizon.llm.documents import to_utf8_bytes
from pricehorizon.llm.steps import settle, settle_as_table
from pricehorizon.runtime import spread

_TEXT_BYTES_PER_CHUNK = 8 << 20
_PLACEMENT_SCHEMA = (
    "piece_id long, length long, sequence_id long, offset long, is_leftover boolean"
)


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of at most ``capacity`` tokens, appending ``end_id`` to each document.

    A null or empty text yields only the end id. A long text is split without truncation, with the short piece
    first; a worker needs memory of about ten times its size. Every row is a separate document, including
    duplicates and rows with a null id, and other columns are ignored. Pieces of equal length are placed in row
    order. Empty input produces an empty result. ``shard_pieces`` is the mean number of pieces per shard.
    """

    encoder: BytePairEncoder
    capacity: int = 2048
    end_id: int = 0
    shard_pieces: int = 2048
    id_col: str = "doc_id"
    text_col: str = "text"

    def pack(self, documents: DataFrame) -> DataFrame:
        """Return one row per sequence: ``sequence_id``, ``length``, token ``ids`` and source metadata in ``pieces``."""
        parts = F.sort_array(
            F.collect_list(
                F.struct("offset", "length", "doc_id", "piece", "start", "ids")
            )
        )
        grouped = self.place(self.cut(documents)).groupBy("sequence_id")
        return grouped.agg(
            F.sum("length").alias("length"), parts.alias("parts")
        ).select(
            "sequence_id",
            "length",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )

    def cut(self, documents: DataFrame) -> DataFrame:
        """Tokenise the documents and split them into pieces of at most ``capacity`` tokens.

        Returns ``doc_id``, a zero-based ``piece`` index, the ``start`` within the document, ``length`` and ``ids``.
        Token ids are stored as little-endian uint32, as in a flat token file.
        """
        encoder = documents.sparkSession.sparkContext.broadcast(self.encoder)
        capacity, end_id = self.capacity, self.end_id

        def encode_and_split(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches, _TEXT_BYTES_PER_CHUNK, max_rows=10_000):
                yield _split_into_pieces(
                    chunk["doc_id"],
                    *encoder.value.encode(chunk["text"]),
                    capacity,
                    end_id,
                )

        texts = documents.select(
            F.col(self.id_col).cast("long").alias("doc_id"),
            to_utf8_bytes(self.text_col).alias("text"),
        )
        return texts.mapInArrow(
            encode_and_split,
            "doc_id long, piece int, start long, length long, ids binary",
        )

    def place(self, pieces: DataFrame) -> DataFrame:
        """Assign each row a ``sequence_id`` and ``offset``. Rows need only a ``length`` from 1 to ``capacity``."""
        with_ids = settle_as_table(
            pieces.withColumn("piece_id", F.monotonically_increasing_id())
        )
        is_full = F.col("length") == self.capacity
        full_pieces = with_ids.where(is_full).withColumns(
            {"sequence_id": F.col("piece_id"), "offset": F.expr("0L")}
        )
        placements = _pack_in_shards(
            with_ids.where(~is_full), self.capacity, self.shard_pieces
        )
        return (
            with_ids.where(~is_full)
            .join(placements, "piece_id")
            .unionByName(full_pieces)
            .drop("piece_id")
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids = np.insert(ids, offsets[1:], end_id)
    sizes = np.diff(offsets) + 1
    counts = -(-sizes // capacity)
    rows = np.repeat(np.arange(len(sizes)), counts)
    piece_indices = concat_ranges(np.zeros_like(counts), counts)
    ends = sizes[rows] - (counts[rows] - 1 - piece_indices) * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": binary_column(ids, lengths_to_offsets(lengths)).cast(pa.binary()),
        }
    )


def _pack_in_shards(pieces: DataFrame, capacity: int, shard_pieces: int) -> DataFrame:
    """Return ``sequence_id`` and ``offset`` for each ``piece_id``. A sequence takes the id of its first piece."""

    def sort_and_pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard.sort_by("piece_id"), capacity)

    pending = pieces.select(
        "piece_id", "length", F.lit(None).cast("long").alias("sequence_id")
    )
    finished, max_shards = [], math.inf
    while max_shards:
        n_shards = max(min(math.ceil(pending.count() / shard_pieces), max_shards), 1)
        sharded = pending.withColumn(
            "shard", F.pmod(F.xxhash64(F.coalesce("sequence_id", "piece_id")), n_shards)
        )
        packed = settle(
            spread(sharded, ["shard"])
            .groupBy("shard")
            .applyInArrow(sort_and_pack, _PLACEMENT_SCHEMA)
        )
        needs_repack = F.col("is_leftover") & F.lit(n_shards > 1)
        finished.append(
            packed.where(~needs_repack).select("piece_id", "sequence_id", "offset")
        )
        pending = packed.where(needs_repack).select(*pending.columns)
        max_shards = n_shards // 2
    return reduce(DataFrame.union, finished)


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    piece_ids = shard["piece_id"].to_numpy()
    lengths = shard["length"].to_numpy()
    prev_bins = shard["sequence_id"]
    bins = swap_search(
        lengths,
        (
            best_fit_decreasing(lengths, capacity)
            if prev_bins.null_count
            else prev_bins.to_numpy()
        ),
        capacity,
    )
    order = np.argsort(bins, kind="stable")
    bin_starts, counts = find_runs(bins[order])
    offsets = lengths_to_offsets(lengths[order])
    bin_loads = offsets[bin_starts + counts] - offsets[bin_starts]
    is_leftover = (np.arange(len(bin_loads)) == bin_loads.argmin()) & (
        bin_loads < capacity
    )
    return pa.table(
        {
            "piece_id": piece_ids[order],
            "length": lengths[order],
            "sequence_id": piece_ids[order[bin_starts]].repeat(counts),
            "offset": offsets[:-1] - offsets[bin_starts].repeat(counts),
            "is_leftover": is_leftover.repeat(counts),
        }
    )
