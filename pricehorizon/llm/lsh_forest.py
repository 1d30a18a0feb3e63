"""MinHash signatures and an LSH forest index over them (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by a path of MinHash labels. Documents that share the first
``ROOT_DEPTH`` labels form a region. A small region is a single leaf. A large region is split
recursively until its branches fit in a leaf, so leaves group neighbours by longest common prefix.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricehorizon.llm.arrays import iter_chunks, mix64, shingle_set
from pricehorizon.runtime import get_shuffle_partitions

ROOT_DEPTH = 4
FULL_DEPTH = 10
# A path is the tree index followed by its labels, two bytes each.
_PATH_BYTES = 2 * (1 + FULL_DEPTH)
_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class LshForest:
    """An LSH forest with ``trees`` prefix trees and at most ``leaf_size`` documents per leaf."""

    trees: int
    leaf_size: int
    shingle_words: int

    @staticmethod
    def trees_for(similarity: float, miss_rate: float) -> int:
        """Return the tree count at which a pair this similar shares no region with probability <= ``miss_rate``."""
        return (
            1
            if similarity >= 1
            else math.ceil(math.log(miss_rate) / math.log1p(-(similarity**ROOT_DEPTH)))
        )

    def sign(self, texts_df: DataFrame) -> DataFrame:
        """Compute MinHash signatures: ``doc_id``, ``n_shingles``, a ``digest`` of the shingle set and ``paths``.

        A text with no words gets null paths and a unique digest, so it matches no other document.
        """
        return texts_df.mapInArrow(
            self._sign, "doc_id long, n_shingles long, digest binary, paths binary"
        )

    def place(self, signatures_df: DataFrame) -> DataFrame:
        """Assign each document, per tree, a ``leaf`` (if shared) and a ``region`` (if it may span several leaves).

        Leaf ids are derived from their members, so identical leaves in different trees have the same id.
        """
        tree = F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1))).alias("tree")
        path = F.substring("paths", F.col("tree") * _PATH_BYTES + 1, _PATH_BYTES).alias(
            "path"
        )
        paths_df = (
            signatures_df.dropna(subset="paths")
            .select("doc_id", "paths", tree)
            .select("doc_id", path)
        )
        # The hash orders equal paths differently in each tree and lets range partitioning split skewed paths.
        sort_keys = [F.col("path"), F.xxhash64("path", "doc_id")]
        partitioned_df = paths_df.repartitionByRange(
            get_shuffle_partitions(signatures_df.sparkSession), *sort_keys
        )
        return partitioned_df.sortWithinPartitions(sort_keys).mapInArrow(
            self._walk, "doc_id long, leaf long, region long"
        )

    def _sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = (
            mix64(np.arange(self.trees * FULL_DEPTH, dtype=np.uint64)).astype(np.uint32)
            | 1
        )

        def build_paths(shingles: np.ndarray) -> bytes:
            hashes = shingles.astype(np.uint32)
            blocks = (
                hashes[i : i + _SHINGLES_PER_BATCH]
                for i in range(0, len(hashes), _SHINGLES_PER_BATCH)
            )
            minhashes = np.minimum.reduce(
                [np.multiply.outer(block, multipliers).min(axis=0) for block in blocks]
            )
            return (
                np.column_stack(
                    [np.arange(self.trees), minhashes.reshape(self.trees, -1)]
                )
                .astype(np.uint16)
                .tobytes()
            )

        for chunk in iter_chunks(batches):
            shingle_sets = [
                shingle_set(text, self.shingle_words)
                for text in chunk["text"].to_pylist()
            ]
            digests = [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else doc_id.tobytes()
                for doc_id, shingles in zip(chunk["doc_id"].to_numpy(), shingle_sets)
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": digests,
                    "paths": pa.array(
                        [
                            build_paths(shingles) if len(shingles) else None
                            for shingles in shingle_sets
                        ],
                        pa.binary(),
                    ),
                }
            )

    def _walk(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = np.frombuffer(
                b"".join(batch["path"].to_pylist()), np.uint16
            ).reshape(len(batch), -1)
            prefix_lengths = (
                np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1)
                - 1
            )
            is_boundary = np.concatenate([[True], prefix_lengths < ROOT_DEPTH, [True]])
            region_offsets = np.flatnonzero(is_boundary)
            is_split = np.diff(region_offsets) > self.leaf_size
            for i in np.flatnonzero(is_split):
                is_boundary[
                    list(
                        self._descend(
                            prefix_lengths, region_offsets[i], region_offsets[i + 1]
                        )
                    )
                ] = True
            # The first and last regions may continue in an adjacent batch.
            is_split[[0, -1]] = True

            leaf_offsets = np.flatnonzero(is_boundary)
            sizes = np.diff(leaf_offsets)
            leaf_ids = np.add.reduceat(
                mix64(batch["doc_id"].to_numpy().view(np.uint64)), leaf_offsets[:-1]
            )
            region_ids = np.zeros(len(batch), np.uint64)
            for labels in paths.T[: 1 + ROOT_DEPTH]:
                region_ids = mix64(region_ids ^ labels)
            is_singleton = np.repeat(sizes == 1, sizes)
            covers_region = np.repeat(~is_split, np.diff(region_offsets))
            assignments = {
                "doc_id": batch["doc_id"],
                "leaf": pa.array(
                    np.repeat(leaf_ids, sizes).view(np.int64), mask=is_singleton
                ),
                "region": pa.array(region_ids.view(np.int64), mask=covers_region),
            }
            yield pa.record_batch(assignments).filter(~(is_singleton & covers_region))

    def _descend(
        self, prefix_lengths: np.ndarray, start: int, stop: int
    ) -> Iterator[int]:
        """Yield the start offsets of a branch's leaves, merging small sub-branches and recursing into large ones."""
        branch_prefix_lengths = prefix_lengths[start : stop - 1]
        split_points = (
            start
            + 1
            + np.flatnonzero(branch_prefix_lengths == branch_prefix_lengths.min())
        )
        leaf_start = start
        for child_start, child_stop in pairwise([start, *split_points.tolist(), stop]):
            if child_stop - leaf_start > self.leaf_size:
                yield (leaf_start := child_start)
            if child_stop - child_start > self.leaf_size:
                yield from self._descend(prefix_lengths, child_start, child_stop)
