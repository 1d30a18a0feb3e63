"""Bounded-size blocks that cover all similar pairs in a candidate group (``crowd``) without comparing all pairs.

Large groups are split by recursive prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). With shingles ordered
by ascending frequency, two sets go to the branch of their first shared shingle. A set enters only the branches it
can reach without skipping more shingles than the threshold allows, and the skip count carries over to deeper levels.
Shingles that occur in the same documents, such as those covering one field of a template, form one equivalence
class (``trait``) and one branch. A branch that contains a single connected component needs no comparisons.

Groups that are small, or that branching would not make cheaper, are hashed into tiles that are compared pairwise.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehorizon.llm.steps import settle, settle_as_table

# A document takes one tile slot (``seats``), plus another for every this many shingle diffs (``departures``).
_DIFFS_PER_SLOT = 512
# Try splitting a group when tiling it would exceed this average replication factor.
_LOW_REPLICATION_LIMIT = 4
# Keep the split only if its branches need at most this fraction of the copies, so the depth is logarithmic.
_BREAK_EVEN_RATIO = 0.75


@dataclass(frozen=True)
class CandidateGroupTiler:
    """Builds blocks of two tiles of about ``tile_size`` documents. ``reaches(shared, union)`` tests the threshold."""

    tile_size: int
    reaches: Callable[[Column, Column], Column]

    def blocks(self, members: DataFrame) -> DataFrame:
        """Assign members to blocks so that similar members of different components share a block.

        ``members`` must be materialized, with columns ``crowd``, ``doc_id``, ``component``, ``size`` (shingle count),
        ``own`` (unshared shingle count), and ``extra`` and ``lacking`` (shingle diffs against the group's majority).
        The result has ``block``, ``doc_id``, ``size`` and ``departures``.
        """
        diffs = F.concat("extra", "lacking")
        slots = F.floor(F.size(diffs) / _DIFFS_PER_SLOT) + 1
        initial_cols = {
            "departures": diffs,
            "seats": slots,
            "rest": F.col("extra"),
            "skipped": F.lit(0),
        }
        members = members.withColumns(initial_cols).drop("extra", "lacking")
        return reduce(DataFrame.union, map(_build_tile_pairs, self._leaves(members)))

    def _leaves(self, members: DataFrame) -> Iterator[DataFrame]:
        """Yield, level by level, the members of groups that are not split further, joined to their group's tiling."""
        tilings = self._tilings(members, "crowd")
        while True:
            candidates = members.join(tilings, "crowd").where(
                self._may_link(F.col("own"))
            )
            costly_groups = tilings.where("is_costly").select(
                F.col("crowd").alias("parent"), "copies"
            )
            if costly_groups.isEmpty():
                yield candidates
                return
            candidates = settle_as_table(candidates)
            ranked = _rank_shingles(candidates.where("is_costly"))
            assignments = settle(self._forks(ranked))
            branch_tilings = self._tilings(assignments, "parent", "crowd")
            split_costs = branch_tilings.groupBy("parent").agg(
                F.sum("copies").alias("needed")
            )
            should_split = F.zeroifnull("needed") <= _BREAK_EVEN_RATIO * F.col("copies")
            split_groups = settle_as_table(
                costly_groups.join(split_costs, "parent", "left")
                .where(should_split)
                .select("parent")
            )
            yield candidates.join(split_groups.toDF("crowd"), "crowd", "anti")

            tilings = settle(
                branch_tilings.join(split_groups, "parent", "semi").drop("parent")
            )
            members = _descend(
                settle(assignments.join(tilings, "crowd", "semi")), ranked
            )

    def _tilings(self, members: DataFrame, *keys: str) -> DataFrame:
        """Compute each multi-component group's largest component (``main``), tile counts and total slot ``copies``."""
        aggs = (
            F.sum("seats").alias("seats"),
            F.min("size").alias("size"),
            F.min("own").alias("own"),
        )
        component_stats = members.groupBy(*keys, "component").agg(*aggs)
        main_slots = F.max("seats")
        other_slots = F.sum("seats") - F.max("seats")
        main_tiles = F.ceil(main_slots / self.tile_size)
        other_tiles = F.ceil(other_slots / self.tile_size)
        copies = main_slots.cast("double") * other_tiles + other_slots.cast(
            "double"
        ) * (other_tiles + main_tiles - 1)
        group_stats = component_stats.groupBy(*keys).agg(
            F.max(F.struct("seats", "component"))["component"].alias("main"),
            main_tiles.alias("main_tiles"),
            other_tiles.alias("other_tiles"),
            copies.alias("copies"),
            (copies > _LOW_REPLICATION_LIMIT * F.sum("seats")).alias("is_costly"),
            F.min("size").alias("least_size"),
            F.min("own").alias("least_own"),
        )
        return settle(group_stats.where(F.col("other_tiles") > 0))

    def _may_link(self, num_unshared: Column) -> Column:
        """Check whether a member can meet the threshold with a group member lacking this many of its shingles."""
        min_union = F.greatest(
            F.col("size") + F.col("least_own"), F.col("least_size") + num_unshared
        )
        return self.reaches(F.col("size") - num_unshared, min_union)

    def _forks(self, ranked: DataFrame) -> DataFrame:
        """Return one narrow row per member and branch, with ``place`` as the start index of a shared shingle class.

        The index past the last shingle maps to the branch for pairs that share no further class.
        """

        def get_shingle_class(idx: Column) -> Column:
            return F.get("ranked", idx)["trait"]

        def is_branch_start(idx: Column) -> Column:
            is_class_start = (idx == 0) | ~get_shingle_class(idx).eqNullSafe(
                get_shingle_class(idx - 1)
            )
            return (
                is_class_start
                & ~get_shingle_class(idx)["holders"].eqNullSafe(1)
                & self._may_link(F.col("skipped") + idx)
            )

        def build_branch(idx: Column) -> Column:
            return F.struct(
                idx.alias("place"),
                F.xxhash64("parent", get_shingle_class(idx)).alias("crowd"),
            )

        branches = F.transform(
            F.filter(F.sequence(F.lit(0), F.size("ranked")), is_branch_start),
            build_branch,
        )
        assignments = ranked.select(
            "parent",
            "doc_id",
            "component",
            "seats",
            "size",
            "own",
            "skipped",
            F.inline(branches),
        )
        num_skipped = F.col("skipped") + F.col("place")
        return assignments.withColumns(
            {"skipped": num_skipped, "own": F.greatest("own", num_skipped)}
        )


def _rank_shingles(members: DataFrame) -> DataFrame:
    """Sort each member's ``rest`` shingles by in-group frequency into ``ranked``; rename ``crowd`` to ``parent``."""
    postings = members.select("crowd", "doc_id", F.explode("rest").alias("shingle"))
    shingle_class = F.struct(
        F.count("*").alias("holders"), F.bit_xor(F.xxhash64("doc_id")).alias("name")
    )
    shingle_classes = settle(
        postings.groupBy("crowd", "shingle").agg(shingle_class.alias("trait"))
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("trait", "shingle"))).alias(
        "ranked"
    )
    rankings = (
        postings.join(shingle_classes, ["crowd", "shingle"])
        .groupBy("crowd", "doc_id")
        .agg(sorted_shingles)
    )
    ranked = members.drop("rest").join(rankings, ["crowd", "doc_id"], "left")
    return settle(
        ranked.withColumn("ranked", F.coalesce("ranked", F.array())).withColumnRenamed(
            "crowd", "parent"
        )
    )


def _descend(assignments: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return the members of each branch, with ``rest`` set to the shingles ranked after the branch's class."""
    branch_members = assignments.join(
        ranked.select("parent", "doc_id", "departures", "ranked"), ["parent", "doc_id"]
    )
    suffix = F.filter(
        "ranked",
        lambda entry: entry["trait"] > F.get("ranked", F.col("place"))["trait"],
    )
    return settle(
        branch_members.withColumn("rest", suffix["shingle"]).drop(
            "parent", "place", "ranked"
        )
    )


def _build_tile_pairs(members: DataFrame) -> DataFrame:
    """Build two-tile blocks that pair each member outside its group's largest component with every other member."""
    in_main = F.col("component") == F.col("main")
    other_tiles = F.col("other_tiles")
    doc_hash = F.xxhash64("doc_id")
    tile = F.when(in_main, other_tiles + F.pmod(doc_hash, "main_tiles")).otherwise(
        F.pmod(doc_hash, other_tiles)
    )
    partners = F.sequence(
        F.lit(0),
        F.when(in_main, other_tiles).otherwise(other_tiles + F.col("main_tiles")) - 1,
    )
    replicated = members.select(
        "*", tile.alias("tile"), F.explode(partners).alias("partner")
    ).where("tile != partner")
    block_id = F.xxhash64(
        "crowd", F.least("tile", "partner"), F.greatest("tile", "partner")
    )
    return replicated.select(block_id.alias("block"), "doc_id", "size", "departures")
