"""Near-duplicate clustering: an LSH forest generates candidates, which are verified on full shingle sets.

Documents with identical sets are deduplicated first. Each leaf of the forest is then verified in one
task, which emits a spanning set of edges rather than all pairs. Leaves are small, so a large region spans
several. If such a region still contains more than one cluster, it is resolved exactly: documents with
too many unique shingles are filtered out, and the rest are partitioned further by their rarest shingles.
That comparison does not need the texts. Two sets differ exactly where their diffs against a third set do,
so each document carries only the few hashes that differ from its candidate group's majority set.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricehorizon.llm.arrays import iter_chunks, list_column, find_runs, shingle_set
from pricehorizon.llm.components import connected_components
from pricehorizon.llm.crowd_tiles import CandidateGroupTiler
from pricehorizon.llm.documents import (
    nest_document,
    document_field,
    select_texts_with_id,
    unnest_document,
)
from pricehorizon.llm.lsh_forest import LshForest
from pricehorizon.llm.steps import settle
from pricehorizon.runtime import spread

_COLUMNS_PER_BATCH = 4096


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters documents whose word shingle sets have a Jaccard similarity of at least ``similarity``.

    Words are compared after ASCII lowercasing, and a text shorter than a shingle counts as one shingle. There
    are no false positives. A pair at the threshold is missed with probability ``miss_chance``, and more similar
    pairs less often. ``leaf_size`` and ``tile_size`` limit the documents per task and do not affect the result.

    Null texts, texts without words and rows with a null id never match. The threshold is inclusive.
    Duplicate rows count as one document. Texts are never truncated, so a worker needs memory of about
    25 times the size of the longest text. Empty input produces an empty result.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-6
    leaf_size: int = 32
    tile_size: int = 512
    id_col: str = "doc_id"
    text_col: str = "text"

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept`` for each id."""
        texts = select_texts_with_id(documents, self.id_col, self.text_col)
        forest = LshForest(
            LshForest.trees_for(self.similarity, self.miss_chance),
            self.leaf_size,
            self.shingle_words,
        )
        signatures = settle(forest.sign(texts))
        unique_signatures = settle(
            signatures.groupBy("digest", "paths").agg(F.min("doc_id").alias("doc_id"))
        )
        components = self._components(settle(forest.place(unique_signatures)), texts)

        by_digest = _relabel_components(
            unique_signatures.select("digest", F.col("doc_id").alias("component")),
            components,
        )
        members = signatures.join(by_digest, "digest").groupBy("doc_id")
        return members.agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min("component").alias("component_id"),
        ).select(
            F.col("doc_id").alias(self.id_col),
            "n_shingles",
            "component_id",
            (F.col("doc_id") == F.col("component_id")).alias("kept"),
        )

    def drop(self, documents: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the row with the smallest id in each cluster with its columns unchanged.

        Among rows that share an id, the one with the lowest text hash is kept. All rows with a null id are kept.
        """
        duplicate_ids = (
            self.classes(documents)
            .where(~F.col("kept"))
            .select(F.col(self.id_col).alias("doc_id"))
        )
        rows = nest_document(documents, self.id_col)
        has_id = F.col("doc_id").isNotNull()
        row_num = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(
                F.xxhash64(document_field(self.text_col))
            )
        )
        # Spark also applies this window limit before the shuffle, so each task emits only one row per id.
        deduped = (
            rows.where(has_id)
            .withColumn("repeat", row_num)
            .where(F.col("repeat") == 1)
            .drop("repeat")
        )
        return unnest_document(
            deduped.join(settle(duplicate_ids), "doc_id", "anti").unionByName(
                rows.where(~has_id)
            ),
            {},
        )

    def _components(self, placements: DataFrame, texts: DataFrame) -> DataFrame:
        texts = settle(
            texts.join(placements.select("doc_id").distinct(), "doc_id").dropDuplicates(
                ["doc_id"]
            )
        )
        leaves = (
            placements.select(F.col("leaf").alias("block"), "doc_id")
            .dropna()
            .distinct()
        )
        components = connected_components(
            self._confirm(leaves.join(texts, "doc_id"), self._compare_texts)
        )
        groups = _find_unresolved_groups(placements, components)
        if groups.isEmpty():
            return components
        blocks = CandidateGroupTiler(self.tile_size, self._reaches).blocks(
            self._contenders(groups, texts)
        )
        return connected_components(
            components.union(self._confirm(blocks, _intersection_sizes_from_diffs))
        )

    def _reaches(self, intersection, union):
        """Check whether ``intersection / union`` meets the threshold, using integer arithmetic on arrays or columns."""
        threshold = Fraction(self.similarity).limit_denominator(10**6)
        return intersection * threshold.denominator >= union * threshold.numerator

    def _compare_texts(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents' shingle set sizes and pairwise intersection sizes."""
        sets = [
            shingle_set(text, self.shingle_words) for text in block["text"].to_pylist()
        ]
        return np.array([len(shingles) for shingles in sets]), _intersection_sizes(sets)

    def _confirm(
        self,
        blocks: DataFrame,
        compare: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Verify the pairs in each block and return edges that span the resulting connected components."""

        def find_spanning_edges(block: pa.Table) -> pa.Table:
            block = block.sort_by("doc_id")
            ids, (sizes, overlaps) = block["doc_id"].to_numpy(), compare(block)
            min_ids = ids[
                _label_components(
                    self._reaches(overlaps, np.add.outer(sizes, sizes) - overlaps)
                )
            ]
            return pa.table({"doc_id": ids, "smallest": min_ids}).filter(ids != min_ids)

        return (
            spread(blocks, ["block"])
            .groupBy("block")
            .applyInArrow(find_spanning_edges, "doc_id long, smallest long")
        )

    def _contenders(self, groups: DataFrame, texts: DataFrame) -> DataFrame:
        """Return members that share enough shingles with their group, with ``size`` and diffs from its majority set.

        A group's majority set has fewer than twice as many shingles as its longest text.
        """

        def compute_shingles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                sets = [
                    shingle_set(text, self.shingle_words)
                    for text in chunk["text"].to_pylist()
                ]
                yield chunk.drop_columns("text").append_column(
                    "shingles", list_column(sets)
                )

        with_counts = groups.join(
            settle(groups.groupBy("crowd").agg(F.count("*").alias("members"))), "crowd"
        )
        schema = "crowd long, members long, doc_id long, component long, shingles array<long>"
        with_texts = with_counts.join(texts, "doc_id").select(
            "crowd", "members", "doc_id", "component", "text"
        )
        members = settle(with_texts.mapInArrow(compute_shingles, schema))
        doc_freqs = members.withColumn("shingle", F.explode("shingles")).groupBy(
            "crowd", "members", "shingle"
        )
        doc_freqs = doc_freqs.agg(
            F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
        )
        unique_or_majority = settle(
            doc_freqs.where("holders = 1 OR 2 * holders > members")
        )
        unique_counts = (
            unique_or_majority.where("holders = 1")
            .groupBy("crowd", "doc_id")
            .agg(F.count("*").alias("own"))
        )
        majority_sets = settle(
            unique_or_majority.where("holders > 1")
            .groupBy("crowd")
            .agg(F.collect_list("shingle").alias("usual"))
        )

        with_sizes = members.withColumn("size", F.size("shingles").cast("long")).join(
            unique_counts, ["crowd", "doc_id"], "left"
        )
        candidates = with_sizes.fillna({"own": 0}).where(
            self._reaches(F.col("size") - F.col("own"), F.col("size"))
        )
        majority = F.coalesce("usual", F.array())
        diff_cols = {
            "extra": F.array_except("shingles", majority),
            "lacking": F.array_except(majority, "shingles"),
        }
        return settle(
            candidates.join(majority_sets, "crowd", "left")
            .withColumns(diff_cols)
            .drop("shingles", "usual")
        )


def _intersection_sizes_from_diffs(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the full shingle set sizes and pairwise intersection sizes, using diffs instead of the full sets."""
    sizes = block["size"].to_numpy()
    diffs = list(block["departures"].to_numpy())
    adjusted_sizes = sizes - [len(shingles) for shingles in diffs]
    return sizes, np.add.outer(
        adjusted_sizes, adjusted_sizes
    ) // 2 + _intersection_sizes(diffs)


def _find_unresolved_groups(placements: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``crowd`` (the group id), ``doc_id`` and ``component`` for members of split regions with several clusters.

    A set of similar texts fills a region in every tree. To resolve it only once, each region is assigned
    to the candidate group of the largest region that it overlaps.
    """
    split_regions = placements.dropna(subset="region").select(
        "region", "doc_id", F.col("doc_id").alias("component")
    )
    members = settle(_relabel_components(split_regions, components))
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    region_stats = members.groupBy("region").agg(
        F.struct(F.count("*"), "region").alias("rank"), is_mixed
    )
    # Materialise, because Spark cannot split a skewed region across two consecutive joins.
    members = settle(
        members.join(settle(region_stats.where("is_mixed").drop("is_mixed")), "region")
    )
    max_rank = F.max("rank").over(Window.partitionBy("doc_id"))
    groups = (
        members.withColumn("rank", max_rank)
        .groupBy("region")
        .agg(F.max("rank")["region"].alias("crowd"))
    )
    return settle(
        members.join(settle(groups), "region")
        .select("crowd", "doc_id", "component")
        .distinct()
    )


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each node id in the ``component`` column with the smallest id in its connected component."""
    joined = df.join(components.toDF("component", "smallest"), "component", "left")
    return joined.withColumn("component", F.coalesce("smallest", "component")).drop(
        "smallest"
    )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of incidence matrices. Only off-diagonal entries are valid."""
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    _, doc_freqs = find_runs(values[order])
    rows = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    offset = 0
    for batch_start in range(0, len(doc_freqs), _COLUMNS_PER_BATCH):
        counts = doc_freqs[batch_start : batch_start + _COLUMNS_PER_BATCH]
        columns = np.repeat(np.arange(len(counts)), counts)
        incidence = np.zeros((len(sets), len(counts)), np.float32)
        incidence[rows[offset : offset + len(columns)], columns] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
        offset += len(columns)
    return overlaps


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its connected component."""
    adjacency, labels = adjacency | np.eye(len(adjacency), dtype=bool), np.arange(
        len(adjacency)
    )
    while not np.array_equal(
        new_labels := labels[np.where(adjacency, labels, len(labels)).min(axis=1)],
        labels,
    ):
        labels = new_labels
    return labels
