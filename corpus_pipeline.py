"""Five-stage pipeline from raw documents to sampled token ids. Each stage writes Parquet for the next to read.

spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehorizon.llm.language import UNDETERMINED, LanguageProfiles
from pricehorizon.llm.line_dedup import remove_repeated_lines
from pricehorizon.llm.mixing import Mixture, cyclic_weights
from pricehorizon.llm.near_dedup import NearDuplicateDetector
from pricehorizon.llm.piece_lattice import Vocabulary
from pricehorizon.llm.queries import read_documents
from pricehorizon.llm.segmentation import sample_segmentations
from pricehorizon.runtime import get_session, new_work_dir
from pricehorizon.sources.folders import exists, write_text
from pricehorizon.sources.tables import list_table_files

# Prose in a profiled language scores at least 0.7; other languages and encoded data score about 0.3.
MIN_LANGUAGE_SCORE = 0.6


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that have no letters or match no language profile learned from the labelled rows.

    Null and empty texts are dropped; null labels and ids are allowed. Long texts are scored without truncation,
    duplicate rows are kept or dropped together, and a text with a tie between two languages is kept.
    """
    profiles = LanguageProfiles.learn(docs)
    scored_df = profiles.identify(_with_original_row(docs))
    matched_df = scored_df.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return _restore_columns(matched_df, docs)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long lines that occur in five or more documents. All rows are kept, with updated text and length.

    The document with the largest id retains the line. Duplicate rows count once, rows with a null id are
    unchanged, and null text becomes an empty string.
    """
    cleaned_df = _restore_columns(remove_repeated_lines(_with_original_row(docs)), docs)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *map(_quote_identifier, docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per cluster of exact and near duplicates.

    The similarity threshold is inclusive. Texts without words and rows with a null id are always kept.
    """
    return NearDuplicateDetector().drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input's word count with source weights 1, 2, 3, 1, ... A row may appear up to three times.

    Null counts as a separate source. A seeded hash breaks ties in size, and duplicate rows are sampled together.
    """
    mixed_df = Mixture(cyclic_weights(docs)).apply(_with_original_row(docs, "source"))
    return _restore_columns(mixed_df, docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two SentencePiece encodings per row and check that they decode to the original text.

    Null text is treated as empty, long texts are encoded without truncation, and extra columns are dropped.
    """
    return sample_segmentations(docs, Vocabulary.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to its own subdirectory of ``output_dir``, which defaults to a new directory in the shared
    folder. Stages that a previous run completed there from the same input files are skipped.

    The first stage drops null and empty texts, or all rows if none has a language label. See each operator
    for how it handles nulls in other columns, long texts, ties and duplicate rows. Extra columns of any
    name pass through unchanged to the final stage, and empty input produces empty output.
    """
    # Fail fast if the vocabulary is missing, even though only the final stage needs it.
    Vocabulary.load()
    output_dir = output_dir or new_work_dir(spark, "corpus")
    fingerprint = _input_fingerprint(spark, sf_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        if not exists(spark, marker_path := f"{stage_dir}/_made_from_{fingerprint}"):
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(stage_dir)
            write_text(spark, marker_path, sf_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the names, sizes and modification times of the document files."""
    return (
        list_table_files(spark, sf_dir, "documents")
        .agg(F.hex(F.bit_xor(F.xxhash64("file", "revision"))))
        .first()[0]
    )


def _with_original_row(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's inputs and pack all non-text columns into a struct so its output cannot overwrite them."""
    return docs.select(
        "doc_id", "text", *extra_columns, F.struct("*").dropFields("text").alias("rest")
    )


def _restore_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select("rest.*", "text").select(
        *map(_quote_identifier, docs.columns)
    )


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn the documents of a data folder into sampled token ids."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.data_dir, arguments.output_dir)
