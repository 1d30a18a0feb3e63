"""Mix sources to target weights by systematic sampling. Uses only built-in DataFrame functions.

A source's documents are assigned consecutive intervals, each as long as its expected number of copies.
The intervals are shifted by one random offset, and a document is emitted once per integer in its interval.
Each copy count is therefore the expected count rounded up or down. Because documents are sorted by size,
a source's sampled word count differs from its target by at most the size of its largest document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehorizon.llm.documents import (
    nest_document,
    document_field,
    unnest_document,
    word_count,
)
from pricehorizon.llm.steps import settle, with_prefix_sums

# Fixed-point scale for expected copy counts, so their sums are exact in any order.
_UNITS_PER_COPY = 10**12


@dataclass(frozen=True)
class Mixture:
    """Samples a corpus according to per-source weights.

    ``weights`` has the columns ``source`` and ``weight``. A budget of ``total_share`` times the corpus word
    count is allocated by weight. Each source is capped at ``max_repeats`` times its own word count, and
    any excess is redistributed to the other sources.

    Null is treated as a regular source. A source with no positive weight or no words contributes
    nothing. Null text has zero words, and null ids are allowed. Documents of equal size are
    ordered by a seeded hash. Duplicate rows are each counted but sampled as one unit, so they get the
    same number of copies. Long texts are counted in one scan and never truncated. Empty input produces an
    empty result. Results are deterministic regardless of partitioning.
    """

    weights: DataFrame
    total_share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def plan(self, documents: DataFrame) -> DataFrame:
        """Return each row's id, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``."""
        exploded_df = self._sample(documents).withColumn(
            "row", F.explode(F.sequence(F.lit(1), "rows"))
        )
        return exploded_df.select(
            F.col("identity.doc_id").alias(self.id_col),
            F.col("source.name").alias("source"),
            "size",
            "source_size",
            "target",
            "copies",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy and a 0-based ``copy`` index."""
        sampled_df = (
            self._sample(documents)
            .where(F.col("copies") > 0)
            .select("identity", "copies")
        )
        joined_df = self._identified(documents).join(sampled_df, "identity")
        replicated_df = joined_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        )
        return unnest_document(replicated_df, {"copy": F.col("copy")})

    def _identified(self, documents: DataFrame) -> DataFrame:
        content_hash = F.xxhash64(
            F.lit(self.seed),
            "doc_id",
            _source_key(document_field(self.source_col)),
            document_field(self.text_col),
        )
        return nest_document(documents, self.id_col).withColumn(
            "identity", F.struct(content_hash.alias("content"), "doc_id")
        )

    def _sample(self, documents: DataFrame) -> DataFrame:
        """Return one row per distinct document, with its input row count (``rows``) and sampled ``copies``."""
        sizes_df = self._identified(documents).select(
            "identity",
            _source_key(document_field(self.source_col)).alias("source"),
            word_count(document_field(self.text_col)).alias("size"),
        )
        row_counts_df = sizes_df.groupBy("identity", "source", "size").agg(
            F.count("*").alias("rows")
        )
        unique_docs_df = settle(
            row_counts_df.withColumn("words", F.col("size") * F.col("rows"))
        )
        targets_df = settle(
            self._targets(
                unique_docs_df.groupBy("source").agg(
                    F.sum("words").alias("source_size")
                )
            )
        )

        sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        expected_units = F.round(sampling_rate * _UNITS_PER_COPY).cast("decimal(20, 0)")
        expected_df = unique_docs_df.join(
            targets_df.withColumn("expected", expected_units), "source"
        )
        cumulative_df = with_prefix_sums(
            expected_df, ["source"], ["words", "identity"], ["expected"]
        )
        start = F.col("expected_before") + F.pmod(
            F.xxhash64(F.lit(self.seed), "source"), F.lit(_UNITS_PER_COPY)
        )
        return cumulative_df.withColumn(
            "copies", _whole_copies(start + F.col("expected")) - _whole_copies(start)
        )

    def _targets(self, sizes_df: DataFrame) -> DataFrame:
        """Compute each source's ``target`` as ``min(cap, weight * scale)`` by water-filling.

        When sorted by cap per weight, the capped sources form a prefix. Assuming any given prefix is capped
        yields a scale no larger than the correct one, so the shared scale is the maximum over all prefixes.
        """
        by_source = self.weights.groupBy(_source_key(F.col("source")).alias("source"))
        weights_df = by_source.agg(F.sum("weight").cast("double").alias("weight"))
        sources_df = settle(
            sizes_df.join(weights_df, "source", "left").withColumns(
                {
                    "weight": F.greatest("weight", F.lit(0.0)),
                    "cap": F.col("source_size") * self.max_repeats,
                }
            )
        )
        n_words, total_weight = (
            total or 0
            for total in sources_df.agg(F.sum("source_size"), F.sum("weight")).first()
        )
        active_df = sources_df.where(F.col("weight") > 0).withColumn(
            "fills_at", F.col("cap") / F.col("weight")
        )
        scales = (n_words * self.total_share - F.col("cap_before")) / F.nullifzero(
            total_weight - F.col("weight_before")
        )
        scale = (
            with_prefix_sums(active_df, [], ["fills_at", "source"], ["cap", "weight"])
            .agg(F.max(scales))
            .first()[0]
        )
        return sources_df.select(
            "source",
            "source_size",
            F.least("cap", F.col("weight") * (scale or 0.0)).alias("target"),
        )


def cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3), source_col: str = "source"
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in code point order, with the null source last."""
    sources_df = settle(
        documents.select(
            _source_key(F.col(source_col)).alias("source"), F.lit(1).alias("one")
        ).distinct()
    )
    index = (F.col("one_before") % len(cycle)).cast("int")
    ranked_df = with_prefix_sums(sources_df, [], ["source"], ["one"])
    return ranked_df.select(
        F.col("source.name").alias("source"),
        F.get(F.lit(list(cycle)), index).alias("weight"),
    )


def _source_key(source: Column) -> Column:
    """Build a null-safe join key that sorts the null source last."""
    return F.struct(
        source.isNull().alias("unnamed"), source.cast("string").alias("name")
    )


def _whole_copies(units: Column) -> Column:
    return F.call_function("div", units, F.lit(_UNITS_PER_COPY))
