"""Search for highly correlated series using locality-sensitive hashing (LSH) instead of comparing all pairs.

The correlation of two centred series is their cosine similarity, so random hyperplanes hash
similar series to the same bucket (Charikar, 2002). Only series that share buckets become candidates,
and each candidate pair is verified exactly: there are no false positives, but false negatives are possible.

Missing months distort the cosine, and every series would need more signatures to collide with a sparse one.
Series are therefore grouped into coverage classes. Classes that cost more to hash than to compare with all
series use an exact tiled comparison on their observed months instead, which has no false negatives.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, batched, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH
from pricehorizon.functions.months import month_number
from pricehorizon.functions.statistics import pair_statistics, has_variation
from pricehorizon.operators.monthly import add_missing_months
from pricehorizon.operators.skew import salted_join
from pricehorizon.operators.tiled_correlation import find_candidate_pairs
from pricehorizon.runtime import materialize, spread

# A bucket's self-join is quadratic in its size, so the salting threshold is low.
_MEMBERS_PER_SALT = 200
_SERIES_PER_BATCH = 200
# Buckets are grouped into shards of about this many members, few enough for 32-bit keys to distinguish them.
_MEMBERS_PER_SHARD = 2_000_000
# Unrelated series often collide in one bucket by chance, but rarely in two.
_MIN_BUCKET_COLLISIONS = 2
_COVERAGE_CLASSES = 20
# Below this coverage too few segments have enough values for a signature, so the tiled comparison is always used.
_MIN_HASHABLE_COVERAGE = 0.5
# Per series, one extra LSH band costs about as much as this many tiled comparisons.
COMPARISONS_PER_BAND = 50


@dataclass(frozen=True)
class _LshHasher:
    """Computes LSH signatures of ``bits`` bits over overlapping segments of months.

    Series cover different years, so segments are spaced such that any range of ``min_months`` contains one.
    ``least_coverage`` is the coverage of the sparsest hashed series, which all others must be able to collide with.
    """

    min_months: int
    min_correlation: float
    recall: float
    seed: int
    bits: int = 0
    least_coverage: float = 1.0

    @property
    def step(self) -> int:
        return max(1, self.min_months * 2 // 5)

    @property
    def span(self) -> int:
        return self.min_months - self.step

    def bands(self, coverage: float) -> int:
        """Return the number of bands a series needs for a borderline pair to reach the target recall.

        Months present in only one series scale the cosine by the geometric mean of the two coverages. However,
        such pairs need a longer date range to share ``min_months``, so they have more segments in common.
        """
        joint_coverage = coverage * self.least_coverage
        collision_probability = (
            1 - math.acos(self.min_correlation * math.sqrt(joint_coverage)) / math.pi
        ) ** self.bits
        num_segments = (self.min_months / joint_coverage - self.span) / self.step
        expected_collisions = next(
            mean
            for mean in count(1, 0.1)
            if 1 - _poisson_probability_below(_MIN_BUCKET_COLLISIONS, mean)
            >= self.recall
        )
        return math.ceil(expected_collisions / (collision_probability * num_segments))

    def buckets(
        self, history_batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        """Yield each history's buckets per segment, and for the full history (``stretch`` -1) to support sparse series."""
        max_bands = self.bands(self.least_coverage)

        @functools.cache
        def get_hyperplane_row(month: int) -> np.ndarray:
            return np.random.default_rng([self.seed, month]).standard_normal(
                max_bands * self.bits, np.float32
            )

        bit_weights = 1 << np.arange(self.bits)
        band_offsets = np.arange(max_bands) << self.bits
        for rows in batched(
            (row for batch in history_batches for row in batch.itertuples(index=False)),
            _SERIES_PER_BATCH,
        ):
            bucket_rows = []
            for history_id, first_month, values, coverage in rows:
                valid_indices, num_bands = np.flatnonzero(~np.isnan(values)), min(
                    self.bands(coverage), max_bands
                )
                months, values = first_month + valid_indices, values[valid_indices]
                hyperplanes = np.stack(
                    [
                        get_hyperplane_row(int(month))[: num_bands * self.bits]
                        for month in months
                    ],
                    dtype=float,
                )
                segments = {-1: slice(None)}
                for start in range(
                    (first_month - self.span) // self.step * self.step,
                    months[-1],
                    self.step,
                ):
                    segments[start] = slice(
                        *np.searchsorted(months, [start, start + self.span])
                    )
                for segment_id, segment in segments.items():
                    if (
                        3 * len(values[segment]) > self.span
                        and np.ptp(values[segment]) > 0
                    ):
                        sign_bits = (
                            values[segment] - values[segment].mean()
                        ) @ hyperplanes[segment] > 0
                        bucket_rows.append(
                            (
                                history_id,
                                segment_id,
                                sign_bits.reshape(num_bands, -1) @ bit_weights
                                + band_offsets[:num_bands],
                            )
                        )
            yield pd.DataFrame(
                bucket_rows, columns=["history_no", "stretch", "buckets"]
            )


def _poisson_probability_below(limit: int, mean: float) -> float:
    return math.exp(-mean) * sum(mean**k / math.factorial(k) for k in range(limit))


def _coverage(values_col: str) -> Column:
    """Return the fraction of non-null months or the fraction of values followed by another, whichever is lower."""
    consecutive_values = F.filter(
        values_col,
        lambda value, index: value.isNotNull()
        & F.get(values_col, index + 1).isNotNull(),
    )
    non_null_count = F.size(F.array_compact(values_col))
    return F.least(
        (F.size(consecutive_values) + 1) / non_null_count,
        non_null_count / F.size(values_col),
    )


def _select_lowest_cost_hasher(
    distinct_df: DataFrame, hasher: _LshHasher, comparisons_per_band: float
) -> _LshHasher:
    """Return the hasher whose coverage threshold minimises the combined cost of LSH bands and tiled comparisons."""
    class_stats_df = distinct_df.groupBy(
        F.floor(F.col("coverage") * _COVERAGE_CLASSES)
    ).agg(F.min("coverage"), F.count("*"))
    coverages, class_sizes = zip(
        *sorted(row[1:] for row in class_stats_df.collect()) or [(1.0, 0)]
    )
    # Use enough bits to keep the buckets nearly empty.
    bits = math.ceil(math.log2(max(sum(class_sizes), 2))) + 5
    candidates = [
        replace(hasher, bits=bits, least_coverage=coverage)
        for coverage in (*coverages, 1.0)
    ]
    costs = [
        (
            comparisons_per_band * candidate.bands(candidate.least_coverage)
            + unhashed_count,
            candidate,
        )
        for candidate, unhashed_count in zip(
            candidates, accumulate(class_sizes, initial=0)
        )
        if candidate.least_coverage >= _MIN_HASHABLE_COVERAGE
    ]
    return min(costs, key=lambda item: item[0])[1]


def _build_histories(
    monthly_df: DataFrame, key: str, value_col: str, min_months: int
) -> DataFrame:
    """Return the monthly values and their fingerprint for each non-constant series with at least ``min_months`` values."""
    return (
        add_missing_months(
            monthly_df.where(F.isnotnull(value_col)), [key], blank=[value_col]
        )
        .groupBy(key)
        .agg(
            month_number(F.min(MONTH)).alias("first"),
            F.sort_array(F.collect_list(F.struct(MONTH, value_col)))[value_col].alias(
                "values"
            ),
            ((F.count(value_col) >= min_months) & has_variation(value_col)).alias(
                "is_usable"
            ),
        )
        .where("is_usable")
        .select(
            key,
            "first",
            "values",
            F.sha2(F.to_json(F.struct("first", "values")), 256).alias("fingerprint"),
        )
    )


def _pack_buckets_by_shard(
    bucket_batches: Iterator[pd.DataFrame], num_shards: int
) -> Iterator[pd.DataFrame]:
    """Hash-partition each batch's ``buckets`` into one row per shard, with members and bucket keys packed as bytes."""
    for batch in bucket_batches:
        if batch.empty:
            continue
        bucket_counts = batch["buckets"].map(len).to_numpy()
        segment_hashes = pd.util.hash_array(batch["stretch"].to_numpy(np.int64)).repeat(
            bucket_counts
        )
        keys = pd.util.hash_array(
            segment_hashes ^ np.concatenate(batch["buckets"].tolist()).astype(np.uint64)
        )
        members, shard_ids = (
            batch["history_no"].to_numpy(np.int64).repeat(bucket_counts),
            (keys >> 32) % num_shards,
        )
        sort_order = shard_ids.argsort(kind="stable")
        indices_by_shard = np.split(
            sort_order, np.flatnonzero(np.diff(shard_ids[sort_order])) + 1
        )
        packed_rows = [
            (
                int(shard_ids[idx[0]]),
                members[idx].tobytes(),
                keys[idx].astype(np.uint32).tobytes(),
            )
            for idx in indices_by_shard
        ]
        yield pd.DataFrame(packed_rows, columns=["shard", "members", "keys"])


def _find_shared_buckets(parcels: pa.Table) -> pa.Table:
    """Return the buckets with multiple members in one shard's packed rows. Key collisions only add extra candidates."""
    keys = np.frombuffer(b"".join(parcels["keys"].to_pylist()), np.uint32)
    members = np.frombuffer(b"".join(parcels["members"].to_pylist()), np.int64)[
        keys.argsort()
    ]
    keys, bucket_sizes = np.unique(keys, return_counts=True)
    is_shared = bucket_sizes > 1
    offsets = np.append(0, bucket_sizes[is_shared].cumsum()).astype(np.int32)
    bucket_ids = keys[is_shared].astype(np.int64) + (parcels["shard"][0].as_py() << 32)
    return pa.table(
        {
            "bucket": bucket_ids,
            "members": pa.ListArray.from_arrays(
                offsets, members[is_shared.repeat(bucket_sizes)]
            ),
        }
    )


def _find_lsh_candidates(distinct_df: DataFrame, hasher: _LshHasher) -> DataFrame:
    """Find pairs of histories that share buckets. Most buckets are singletons and are dropped within their shard."""
    num_segments = (
        distinct_df.agg(F.sum(F.size("values") / hasher.step + 2)).first()[0] or 1
    )
    num_shards = math.ceil(
        num_segments * hasher.bands(hasher.least_coverage) / _MEMBERS_PER_SHARD
    )
    packed_df = spread(
        distinct_df.select("history_no", "first", "values", "coverage"), ["history_no"]
    ).mapInPandas(
        lambda batches: _pack_buckets_by_shard(hasher.buckets(batches), num_shards),
        "shard int, members binary, keys binary",
    )
    by_shard = spread(packed_df, ["shard"]).groupBy("shard")
    buckets_df = materialize(
        by_shard.applyInArrow(
            _find_shared_buckets, "bucket bigint, members array<bigint>"
        )
    )
    member_a, member_b = (
        F.explode("members").alias(f"history_no_{side}") for side in "ab"
    )
    is_hot_bucket = F.size("members") > _MEMBERS_PER_SALT
    join_sides = (
        buckets_df.where(is_hot_bucket).select("bucket", member)
        for member in (member_a, member_b)
    )
    hot_pairs_df = salted_join(
        *join_sides,
        ["bucket"],
        spread_by="history_no_a",
        rows_per_salt=_MEMBERS_PER_SALT,
    )
    collisions_df = (
        buckets_df.where(~is_hot_bucket)
        .select("members", member_a)
        .select("history_no_a", member_b)
        .union(hot_pairs_df.drop("bucket"))
    )
    collision_counts_df = (
        collisions_df.where("history_no_a < history_no_b")
        .groupBy("history_no_a", "history_no_b")
        .count()
    )
    return collision_counts_df.where(F.col("count") >= _MIN_BUCKET_COLLISIONS).drop(
        "count"
    )


def _correlate_candidates(
    candidates_df: DataFrame, distinct_df: DataFrame
) -> DataFrame:
    """Compute the exact ``pair_count`` and ``correlation`` of each candidate pair."""
    for side in "ab":
        histories_df = distinct_df.toDF(
            *[f"{name}_{side}" for name in distinct_df.columns]
        )
        candidates_df = spread(candidates_df, [f"history_no_{side}"]).join(
            histories_df, f"history_no_{side}"
        )
    return (
        candidates_df.selectExpr("*", "posexplode(values_a) AS (place, a)")
        .withColumn(
            "b", F.get("values_b", F.col("place") + F.col("first_a") - F.col("first_b"))
        )
        .where("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("history_no_a", "history_no_b")
        .agg(*pair_statistics("a", "b"))
    )


def find_correlated_pairs(
    monthly_df: DataFrame,
    key: str,
    value_col: str,
    min_months: int = 60,
    min_correlation: float = 0.9,
    recall: float = 0.95,
    seed: int = 42,
    comparisons_per_band: float = COMPARISONS_PER_BAND,
) -> DataFrame:
    """Find pairs ``key_a < key_b`` with at least ``min_correlation`` over at least ``min_months`` shared months.

    ``recall`` is the probability of finding a borderline pair, regardless of its gaps; it is higher for pairs with
    stronger correlation or longer overlap. Identical histories are deduplicated before hashing and comparison.
    """
    histories_df = materialize(_build_histories(monthly_df, key, value_col, min_months))
    distinct_df = materialize(
        histories_df.groupBy("fingerprint")
        .agg(
            F.first("first").alias("first"),
            F.first("values").alias("values"),
            F.count("*").alias("copies"),
        )
        .withColumns(
            {
                "history_no": F.monotonically_increasing_id(),
                "coverage": _coverage("values"),
            }
        )
    )
    hasher = _select_lowest_cost_hasher(
        distinct_df,
        _LshHasher(min_months, min_correlation, recall, seed),
        comparisons_per_band,
    )
    is_hashed = F.col("coverage") >= hasher.least_coverage
    candidates_df = (
        _find_lsh_candidates(distinct_df.where(is_hashed), hasher)
        .union(
            find_candidate_pairs(
                distinct_df.where(~is_hashed), distinct_df, min_months, min_correlation
            )
        )
        .union(distinct_df.where("copies > 1").select("history_no", "history_no"))
    )
    pairs_df = _correlate_candidates(candidates_df, distinct_df).where(
        (F.col("pair_count") >= min_months) & (F.col("correlation") >= min_correlation)
    )
    key_mapping_df = salted_join(
        histories_df.select(key, "fingerprint"),
        distinct_df,
        ["fingerprint"],
        spread_by=key,
    )
    for side in "ab":
        history_id_col = f"history_no_{side}"
        pairs_df = salted_join(
            key_mapping_df.select(
                F.col(key).alias(side), F.col("history_no").alias(history_id_col)
            ),
            pairs_df,
            [history_id_col],
            spread_by=side,
            loads=distinct_df.selectExpr(
                f"history_no AS {history_id_col}", "copies AS load"
            ),
            rows_per_salt=_MEMBERS_PER_SALT,
        )
    return pairs_df.where("history_no_a != history_no_b OR a < b").select(
        F.least("a", "b").alias("key_a"),
        F.greatest("a", "b").alias("key_b"),
        "pair_count",
        "correlation",
    )
