"""Column expressions and projections shared by the corpus operators."""

import os
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehorizon.sources.folders import InputError

# Word delimiters: space and the ASCII control characters from tab to carriage return.
WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def vocabulary_path(file_name: str) -> str:
    """Return the default path of a tokenizer file, in the directory set by ``TOKENIZER_DIR``."""
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir or not os.path.isfile(
        path := os.path.join(tokenizer_dir, file_name)
    ):
        raise InputError(
            f"Cannot find {file_name}: set TOKENIZER_DIR to its folder, or pass the file's path."
        )
    return path


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast the text to UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses ``lower``, which is equivalent there and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def sha256(content: Column | str) -> Column:
    """Return the SHA-256 digest as lowercase hex."""
    return F.sha2(content, 256)


def short_digest(content: Column | str) -> Column:
    """Return the first 16 bytes of the SHA-256 digest, for use as a compact join key."""
    return F.unhex(F.substring(sha256(content), 1, 32))


def select_texts_with_id(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and binary ``text``, dropping rows with a null id."""
    texts = documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        to_utf8_bytes(text_col).alias("text"),
    )
    return texts.where(F.col("doc_id").isNotNull())


def require_one_text_per_id(texts: DataFrame) -> DataFrame:
    """Return the output of ``select_texts_with_id`` unchanged, or raise if an id has conflicting texts.

    Without this check, one text would be cut at offsets computed for another.
    """
    text_hash = F.xxhash64("text")
    by_id = texts.groupBy("doc_id").agg(
        (F.min(text_hash) != F.max(text_hash)).alias("differs")
    )
    if conflict := by_id.where("differs").first():
        raise InputError(f"The id {conflict.doc_id} belongs to different texts.")
    return texts


def nest_document(documents: DataFrame, id_col: str) -> DataFrame:
    """Select ``doc_id`` and nest the whole row in a ``document`` struct to avoid column name collisions."""
    return documents.select(
        F.col(id_col).cast("long").alias("doc_id"), F.struct("*").alias("document")
    )


def document_field(name: str) -> Column:
    """Return a field of the nested ``document`` struct."""
    return F.col("document")[name]


def unnest_document(df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``document`` struct and add ``result_cols``, replacing columns of the same name."""
    doc_cols = {
        name.lower(): document_field(name).alias(name)
        for name in df.schema["document"].dataType.names
    }
    return df.select(
        *(
            doc_cols
            | {name.lower(): value.alias(name) for name, value in result_cols.items()}
        ).values()
    )
