"""Helpers for text spans, represented by ``start`` and exclusive ``end`` columns or struct fields."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricehorizon.llm.documents import nest_document
from pricehorizon.llm.steps import settle


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans for each key."""
    window = Window.partitionBy(*keys).orderBy("start")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.withColumn(
        "opens",
        F.when(F.coalesce(F.col("start") > max_prev_end, F.lit(True)), F.col("start")),
    )
    with_merged_start = marked.select(
        *keys, F.max("opens").over(window).alias("start"), "end"
    )
    return with_merged_start.groupBy(*keys, "start").agg(F.max("end").alias("end"))


def with_spans(documents: DataFrame, id_col: str, spans: DataFrame) -> DataFrame:
    """Return the nested documents, each with a sorted and possibly empty array of its merged ``spans``."""
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    # Materialise so that the join reads two plain shuffles and Spark can split partitions skewed by a hot or null id.
    by_document = settle(
        merge_spans(spans, ["doc_id"])
        .groupBy("doc_id")
        .agg(sorted_spans.alias("spans"))
    )
    joined = nest_document(documents, id_col).join(by_document, "doc_id", "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans in an array."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def map_span_gaps(
    spans: Column, size: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``slice_fn(position, length)`` for each gap outside ``spans``; ``position`` is 1-based."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], size)
    return F.zip_with(
        starts,
        ends,
        lambda start, end: slice_fn(start + 1, F.greatest(end - start, F.lit(0))),
    )
