"""An index of fixed-size word blocks, probed with every rolling window of the same length.

There is one probe per word in the corpus, too many to represent as rows. Probes are shuffled in
compressed batches instead, at about six bytes per probe. Each partition first loads its index shard,
whose size is bounded by the choice of partition count, and then streams its probes against it.

With very many partitions, a chunk of text would produce tiny batches. In that case batches are first
routed to a partition group, where batches from many chunks are merged and forwarded to their final partitions.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricehorizon.llm.arrays import (
    iter_chunks,
    concat_ranges,
    rolling_hashes,
    find_runs,
    mix64,
    lengths_to_offsets,
    find_true_runs,
)
from pricehorizon.llm.steps import estimate_partition_count

_TEXT_BYTES_PER_PARTITION = 32 << 20
_TEXT_BYTES_PER_CHUNK = 4 << 20
_ENTRIES_PER_BATCH = 1 << 19
# Lookup tables indexed by this many key bits prune most windows before sorting and most probes before searching.
_COUNTED_BITS, _FILTER_BITS = 18, 22
_ENTRY_DTYPE = np.dtype([("key", "<u4"), ("position", "<i4"), ("doc_id", "<i8")])
_SHUFFLE_BATCH_SCHEMA = "partition int, is_probe boolean, entries binary, shares binary"
# Sentinel position for an index entry that only marks its key as hot.
_HOT_KEY_MARKER = -1


@dataclass(frozen=True)
class BlockIndex:
    """Indexes blocks of ``block_words`` words. A key is hot if one chunk probes it over ``max_references`` times.

    Batches are shuffled directly to their partition when there are at most ``direct_partitions`` partitions.
    """

    block_words: int
    max_references: int
    direct_partitions: int

    def probe(self, texts: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``position`` and earliest source of each window whose hash matches an earlier block.

        ``is_crowded`` is true when the key has multiple blocks. Every window of a hot key gets a row, with null
        ``source_id`` and ``source_position`` if necessary, and its source may not be the globally earliest block.
        """
        num_partitions = estimate_partition_count(
            texts, F.length("text"), _TEXT_BYTES_PER_PARTITION
        )
        route = Route(
            num_partitions,
            (
                1
                if num_partitions <= self.direct_partitions
                else math.isqrt(num_partitions) + 1
            ),
        )

        def repartition_and_sort(df: DataFrame) -> DataFrame:
            return df.repartitionById(num_partitions, "partition").sortWithinPartitions(
                "is_probe"
            )

        # Sort for determinism: a retried task must form the same chunks and emit the same batches.
        packed_df = texts.sortWithinPartitions("doc_id").mapInArrow(
            lambda batches: self.pack(batches, route), _SHUFFLE_BATCH_SCHEMA
        )
        if route.group_size > 1:
            packed_df = repartition_and_sort(packed_df).mapInArrow(
                route.repack, _SHUFFLE_BATCH_SCHEMA
            )
        hit_schema = "doc_id long, position int, source_id long, source_position int, is_crowded boolean"
        return repartition_and_sort(packed_df).mapInArrow(_probe_index, hit_schema)

    def pack(
        self, batches: Iterable[pa.RecordBatch], route: "Route"
    ) -> Iterator[pa.RecordBatch]:
        """Yield the shuffle batches of index blocks and of probes for each chunk of texts."""
        for chunk in iter_chunks(batches, _TEXT_BYTES_PER_CHUNK, max_rows=10_000):
            counts, hashes = _window_hashes(chunk["text"].to_pylist(), self.block_words)
            entries = np.empty(len(hashes), _ENTRY_DTYPE)
            entries["key"], entries["position"] = hashes, concat_ranges(
                np.zeros_like(counts), counts
            )
            entries["doc_id"] = np.repeat(chunk["doc_id"].to_numpy(), counts)
            partition_ids = ((hashes >> 32) * route.partitions >> 32).astype(np.int32)
            salt = int(hashes.sum() >> 34)

            # Salt hot keys to avoid partition skew. Repeats go to a partition chosen by this chunk's salt. Both the
            # original and salted partitions get a hot-key marker, plus the key's first window in the chunk as a block.
            buckets = entries["key"] >> (32 - _COUNTED_BITS)
            candidates = np.flatnonzero(
                (np.bincount(buckets) > self.max_references)[buckets]
            )
            order = candidates[np.argsort(hashes[candidates])]
            run_starts, run_lengths = find_runs(hashes[order])
            is_hot = run_lengths > self.max_references
            hot_idx = order[np.repeat(is_hot, run_lengths)]
            first_idx = np.minimum.reduceat(hot_idx, find_runs(hashes[hot_idx])[0])
            base_ids = partition_ids[first_idx]
            salted_ids = (partition_ids[first_idx] + salt) % route.partitions
            partition_ids[hot_idx], partition_ids[first_idx] = (
                salted_ids.repeat(run_lengths[is_hot]),
                base_ids,
            )
            markers = entries[first_idx]
            markers["doc_id"], markers["position"] = (
                np.iinfo(np.int64).min,
                _HOT_KEY_MARKER,
            )

            is_block = entries["position"] % self.block_words == 0
            is_block[hot_idx] = False
            blocks = np.concatenate(
                [entries[is_block], *[markers, entries[first_idx]] * 2]
            )
            yield route.parcels(
                blocks,
                np.concatenate(
                    [
                        partition_ids[is_block],
                        base_ids,
                        base_ids,
                        salted_ids,
                        salted_ids,
                    ]
                ),
                False,
                salt,
            )
            yield route.parcels(entries, partition_ids, True, salt)


@dataclass(frozen=True)
class Route:
    """Routes entries to ``partitions`` partitions via groups of ``group_size``; a size of 1 routes directly."""

    partitions: int
    group_size: int = 1

    def parcels(
        self,
        entries: np.ndarray,
        partition_ids: np.ndarray,
        is_probe: bool,
        salt: int = 0,
    ) -> pa.RecordBatch:
        """Encode the entries as one row per destination group; ``salt`` selects the partition within the group."""
        groups = (partition_ids // self.group_size).astype(
            np.min_scalar_type(self.partitions // self.group_size)
        )
        order = np.argsort(groups, kind="stable")
        starts, counts = find_runs(groups[order])
        first_partitions = groups[order[starts]].astype(np.int32) * self.group_size
        packed_ids = (
            _compress_runs(partition_ids[order], starts, counts)
            if self.group_size > 1
            else pa.nulls(len(starts), pa.binary())
        )
        return pa.record_batch(
            {
                "partition": first_partitions
                + salt
                % np.minimum(self.partitions - first_partitions, self.group_size),
                "is_probe": np.full(len(starts), is_probe),
                "entries": _compress_runs(entries.take(order), starts, counts),
                "shares": packed_ids,
            }
        )

    def repack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rebatch a group's entries by their final partition."""
        for is_probe, entries, id_buffers in _decode_shuffle_batches(batches):
            partition_ids = np.concatenate(
                [_decompress_run(packed, np.dtype(np.int32)) for packed in id_buffers]
            )
            yield Route(self.partitions).parcels(entries, partition_ids, is_probe)


class _PartitionIndex:
    """Maps each key in one partition to its earliest block."""

    def __init__(self, blocks: np.ndarray):
        blocks = blocks.take(
            np.lexsort((blocks["position"], blocks["doc_id"], blocks["key"]))
        )
        starts, counts = find_runs(blocks["key"])
        marker_counts = np.add.reduceat(blocks["position"] == _HOT_KEY_MARKER, starts)
        self.keys = blocks["key"][starts]
        self.earliest = blocks.take(starts + marker_counts)
        self.is_crowded = counts > 1
        self.is_hot = marker_counts > 0
        self.may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self.may_hold[self.keys >> (32 - _FILTER_BITS)] = True

    def hits(self, probes: np.ndarray) -> pa.RecordBatch:
        probes = probes.take(
            np.flatnonzero(self.may_hold[probes["key"] >> (32 - _FILTER_BITS)])
        )
        key_idx = np.searchsorted(self.keys, probes["key"])
        match_idx = np.flatnonzero(key_idx < len(self.keys))
        match_idx = match_idx[self.keys[key_idx[match_idx]] == probes["key"][match_idx]]
        probes = probes.take(match_idx)
        key_idx = key_idx[match_idx]
        blocks = self.earliest.take(key_idx)
        is_same_doc = blocks["doc_id"] == probes["doc_id"]
        is_earlier = np.where(
            is_same_doc,
            blocks["position"] < probes["position"],
            blocks["doc_id"] < probes["doc_id"],
        )
        columns = {
            "doc_id": probes["doc_id"],
            "position": probes["position"],
            "source_id": pa.array(blocks["doc_id"], mask=~is_earlier),
            "source_position": pa.array(blocks["position"], mask=~is_earlier),
            "is_crowded": self.is_crowded[key_idx],
        }
        return pa.record_batch(columns).filter(is_earlier | self.is_hot[key_idx])


def _window_hashes(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window count of each text and the concatenated hashes of all windows.

    Hits are only candidate matches, so a word is hashed by its length and first and last eight bytes to avoid a loop.
    """
    joined = b" ".join([*texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    starts, ends = find_true_runs(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )
    lengths = (ends - starts).astype(np.uint64)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    head = uint64_view[starts] << excess_bits
    tail = uint64_view[np.maximum(ends - 8, starts)] << excess_bits
    word_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    counts = np.maximum(np.diff(word_offsets) - width + 1, 0)
    return (
        counts,
        rolling_hashes(mix64(mix64(head + lengths) + tail), width)[
            concat_ranges(word_offsets[:-1], counts)
        ],
    )


def _probe_index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks, index = [np.empty(0, _ENTRY_DTYPE)], None
    for is_probe, entries, _ in _decode_shuffle_batches(batches):
        if is_probe:
            index = index or _PartitionIndex(np.concatenate(blocks))
            yield index.hits(entries)
        else:
            blocks.append(entries)


def _decode_shuffle_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[bool, np.ndarray, list]]:
    """Merge consecutive shuffle batches of one type, yielding ``is_probe``, entries and compressed partition ids."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.drop_columns("partition").to_pydict().values())
    )
    for is_probe, group_rows in groupby(rows, itemgetter(0)):
        entries, id_buffers, num_entries = [], [], 0
        for _, packed_entries, packed_ids in group_rows:
            if num_entries >= _ENTRIES_PER_BATCH:
                yield is_probe, np.concatenate(entries), id_buffers
                entries, id_buffers, num_entries = [], [], 0
            entries.append(_decompress_run(packed_entries, _ENTRY_DTYPE))
            id_buffers.append(packed_ids)
            num_entries += len(entries[-1])
        yield is_probe, np.concatenate(entries), id_buffers


def _compress_runs(
    values: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> pa.Array:
    """Compress each run of values, first transposing it into byte planes for a better compression ratio."""
    byte_matrix = values.view(np.uint8).reshape(-1, values.itemsize)
    compressor = zstandard.ZstdCompressor(1)
    planes = (
        byte_matrix[start : start + count].T.tobytes()
        for start, count in zip(starts, counts)
    )
    return pa.array(map(compressor.compress, planes), pa.binary())


def _decompress_run(packed: bytes, dtype: np.dtype) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return np.frombuffer(planes.T.tobytes(), dtype)
