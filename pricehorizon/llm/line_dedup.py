"""Remove boilerplate by deduplicating lines shared by many documents. Uses only built-in DataFrame functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricehorizon.llm.documents import (
    WHITESPACE,
    ascii_lower,
    nest_document,
    document_field,
    select_texts_with_id,
    null_to_empty,
    require_one_text_per_id,
    short_digest,
    unnest_document,
)
from pricehorizon.llm.steps import settle


def remove_repeated_lines(
    documents: DataFrame,
    *,
    min_chars: int = 40,
    min_documents: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Remove boilerplate lines from each row's text and add ``n_lines`` (the original count) and ``n_dropped``.

    Lines are compared after trimming whitespace and ASCII lowercasing. A line of at least ``min_chars``
    code points that occurs in ``min_documents`` or more documents is removed from all of them except
    the one with the largest id. The remaining lines keep their original order and content.

    Null or empty text counts as one empty line and is returned as an empty string. Duplicate rows count as one
    document and get the same result. Rows with a null id are neither counted nor modified, and an id with two
    different texts raises an error. Runtime is linear in text length. Empty input produces an empty result.
    """
    lines_df = settle(
        _line_digests(
            require_one_text_per_id(select_texts_with_id(documents, id_col, text_col)),
            min_chars,
        )
    )
    by_digest = lines_df.select("digest", "doc_id").distinct().groupBy("digest")
    doc_counts_df = by_digest.agg(
        F.count("*").alias("documents"), F.max("doc_id").alias("keeper")
    )
    # Materialise both aggregates so each join reads two plain shuffles, letting Spark split skewed partitions.
    boilerplate_df = settle(
        doc_counts_df.where(F.col("documents") >= min_documents).drop("documents")
    )
    duplicates_df = lines_df.join(boilerplate_df, "digest").where(
        F.col("doc_id") != F.col("keeper")
    )
    drop_positions_df = settle(
        duplicates_df.groupBy("doc_id").agg(F.collect_set("position").alias("dropped"))
    )

    df = nest_document(documents, id_col).join(drop_positions_df, "doc_id", "left")
    df = df.withColumn("lines", F.split(null_to_empty(document_field(text_col)), "\n"))
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    df = df.withColumn(
        "kept",
        F.coalesce(
            F.transform(keep_positions, lambda pos: F.get("lines", pos)), "lines"
        ),
    )
    return unnest_document(
        df,
        {
            text_col: F.array_join("kept", "\n"),
            "n_lines": F.size("lines").cast("long"),
            "n_dropped": (F.size("lines") - F.size("kept")).cast("long"),
        },
    )


def _line_digests(texts_df: DataFrame, min_chars: int) -> DataFrame:
    """Return the position and digest of each normalised line with at least ``min_chars`` code points."""
    lines_df = texts_df.select(
        "doc_id",
        F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias(
            "position", "line"
        ),
    )
    trimmed_df = lines_df.withColumn("line", F.btrim("line", F.lit(WHITESPACE))).where(
        F.length("line") >= min_chars
    )
    return trimmed_df.select(
        "doc_id", "position", short_digest(ascii_lower(F.col("line"))).alias("digest")
    )
