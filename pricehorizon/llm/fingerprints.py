"""Document fingerprints as bottom-k sketches (Broder, 1997; Beyer et al., 2007)."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricehorizon.llm.arrays import list_column, shingle_set
from pricehorizon.llm.documents import to_utf8_bytes


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds and compares sketches: sorted arrays of the ``size`` smallest distinct hashes of a text's word shingles.

    Estimates have a standard error of at most about ``1 / sqrt(size)`` and are exact when the texts have
    fewer than ``size`` shingles combined. A text shorter than a shingle counts as one shingle. Null or empty
    text produces an empty sketch, which is similar only to itself and is contained in every sketch. Identical
    texts have identical sketches, and a sketch never exceeds ``size`` hashes. All methods except
    ``merge_groups`` return column expressions, so they are independent of other columns and the row count.
    """

    size: int = 128
    shingle_words: int = 5

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of the full text after ASCII lowercasing."""

        @F.arrow_udf("array<long>")
        def compute_sketches(texts: pa.Array) -> pa.Array:
            return list_column(
                [
                    shingle_set(text.as_py(), self.shingle_words)[: self.size].copy()
                    for text in texts
                ]
            )

        return compute_sketches(to_utf8_bytes(text))

    def merge(self, left: Column, right: Column) -> Column:
        """Return the union sketch. Chunks overlapping by ``shingle_words - 1`` words give the full text's sketch."""
        return F.slice(F.sort_array(F.array_union(left, right)), 1, self.size)

    def merge_groups(
        self, df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge sketches by key, including null keys. Null sketches are treated as empty.

        Each task emits at most ``size`` distinct hashes per key, so skewed keys are safe.
        """
        hashes_df = df.select(
            F.struct(*keys).alias("key"), F.explode_outer(sketch_col).alias("hash")
        ).distinct()
        rank = F.row_number().over(
            Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
        )
        bottom_k_df = hashes_df.withColumn("rank", rank).where(
            F.col("rank") <= self.size
        )
        merged_df = bottom_k_df.groupBy("key").agg(
            F.sort_array(F.collect_list("hash")).alias("hashes")
        )
        return merged_df.select("key.*", F.col("hashes").alias(sketch_col))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets."""
        sample = self.merge(left, right)
        return _share(F.array_intersect(sample, F.array_intersect(left, right)), sample)

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

        Only hashes in the range covered by both sketches are compared. The result is null if ``reference``
        is so much larger that a non-empty ``query`` has no hashes in that range.
        """
        threshold = F.get(reference, self.size - 1)
        sample = F.filter(
            query, lambda value: threshold.isNull() | (value <= threshold)
        )
        return F.when(
            (F.size(sample) > 0) | (F.size(query) == 0),
            _share(F.array_intersect(sample, reference), sample),
        )

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles."""
        range_fraction = (
            F.get(sketch, self.size - 1).cast("double") + 2.0**63
        ) / 2.0**64
        return F.coalesce(
            F.try_divide(F.lit(self.size - 1), range_fraction), F.size(sketch)
        )


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def from_hex(text: Column) -> Column:
    """Decode a sketch encoded by ``to_hex``."""
    hex_hashes = F.regexp_extract_all(text, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, -10).cast("long"))


def _share(subset: Column, sample: Column) -> Column:
    return F.when(F.size(sample) == 0, 1.0).otherwise(F.size(subset) / F.size(sample))
