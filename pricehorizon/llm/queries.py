"""Predefined reports on the ``documents``, ``benchmark`` and ``embeddings`` tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pricehorizon.llm.documents import WORD_PATTERN, sha256
from pricehorizon.llm.exact_dedup import ExactDeduplicator
from pricehorizon.llm.importance import ImportanceSampler
from pricehorizon.llm.language import LanguageProfiles
from pricehorizon.llm.line_dedup import remove_repeated_lines
from pricehorizon.llm.mixing import Mixture, cyclic_weights
from pricehorizon.llm.near_dedup import NearDuplicateDetector
from pricehorizon.llm.packing import SequencePacker
from pricehorizon.llm.piece_lattice import Vocabulary
from pricehorizon.llm.segmentation import sample_segmentations
from pricehorizon.llm.substring_dedup import RepeatedPassageDetector
from pricehorizon.llm.suffix_dedup import remove_duplicate_bytes
from pricehorizon.llm.whitening import Whitening
from pricehorizon.runtime import new_work_dir
from pricehorizon.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def held_out() -> Column:
    """Flag a deterministic 25% of documents, held out of language profile training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of profile training."""
    documents = read_documents(spark, data_dir)
    profiles = LanguageProfiles.learn(documents.where(~held_out()))
    predictions = profiles.identify(documents.select("doc_id", "text"))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mixture with source weights 1, 2, 3, 1, ..."""
    documents = read_documents(spark, data_dir)
    plan = Mixture(cyclic_weights(documents)).plan(documents)
    n_sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "source",
        "copies",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates."""
    deduplicator = ExactDeduplicator(
        spark, table_path(data_dir, "documents"), new_work_dir(spark, "exact-dedup")
    )
    decisions = deduplicator.catch_up().decisions()
    return decisions.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines removed from each document and hash the remaining text."""
    cleaned = remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha256("text").alias("kept_sha256")
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a Jaccard similarity threshold of 0.85."""
    return NearDuplicateDetector(similarity=0.85).classes(
        read_documents(spark, data_dir)
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed from each document as duplicate spans of 400+ bytes and hash the remaining bytes."""
    return remove_duplicate_bytes(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha256("kept_bytes").alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeats of earlier passages of 20+ words and hash the rest."""
    cleaned = RepeatedPassageDetector().remove(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.withColumn(
        "kept", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        sha256(F.array_join("kept", " ")).alias("kept_sha256"),
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to two distinct SentencePiece segmentations per document, with scores and a round-trip check."""
    return sample_segmentations(read_documents(spark, data_dir), Vocabulary.load())


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if it is in the 25% sample."""
    documents = read_documents(spark, data_dir)
    sampler = ImportanceSampler.learn(
        documents, spark.read.parquet(table_path(data_dir, "benchmark"))
    )
    return sampler.draw(documents).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each valid embedding, one row for each of the first 32 components. ``deviation`` is null on overflow."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", "embedding"
    )
    whitening = Whitening.fit(embeddings)
    explained_variance = F.lit(whitening.explained.tolist()).cast("array<double>")
    by_component = whitening.transform(embeddings).select(
        "vec_id",
        F.col("deviation").try_cast("long"),
        F.posexplode("whitened").alias("place", "whitened"),
    )
    return by_component.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitening.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained_variance, "place").alias("explained"),
        F.lit(whitening.identity_error(embeddings)).alias("identity_error"),
    )
