"""Exact deduplication of a growing corpus as a stateful stream. Only DataFrame functions are used.

The keyed state is stored in RocksDB and never expires. For each digest it holds the row count, the row
to keep, and the locator (file and row number) of the first text seen, its reference text (``witness``).
No text is stored in the state. A row with a known digest is compared with the reference text byte for
byte, so hash collisions never merge distinct texts.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pricehorizon.llm.documents import (
    ascii_lower,
    null_to_empty,
    sha256,
    unnest_document,
)
from pricehorizon.llm.steps import session_settings, settle
from pricehorizon.sources.folders import exists

_LOCATOR_TYPE = "struct<file: string, row: bigint>"
_LOG_SCHEMAS = {
    "rows": f"doc_id bigint, locator {_LOCATOR_TYPE}, digest string",
    "groups": f"digest string, group_size bigint, keeper struct<doc_id: bigint, locator: {_LOCATOR_TYPE}>",
    "collisions": f"locator {_LOCATOR_TYPE}, digest string, variant string",
}
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition's state store preallocates megabytes of disk, however little it holds.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}
# When fetching texts, filter by path for up to this many files; above that, scan all files.
_MAX_NAMED_FILES = 1000


@dataclass(frozen=True)
class ExactDeduplicator:
    """Finds duplicate texts in the Parquet file or directory ``source``, storing its state under ``store``.

    Texts are duplicates if they are identical after ASCII lowercasing, with null treated as empty. The row
    with the largest id is kept, regardless of arrival order. Null ids rank lowest, and ties, such as
    repeated rows, go to the last row in file order. State size is independent of text length. Other
    columns are not read. An empty table produces no decisions.
    Files may be added to ``source`` at any time, but must not be modified or deleted.
    """

    spark: SparkSession
    source: str
    store: str
    id_col: str = "doc_id"
    text_col: str = "text"
    digest: Callable[[Column], Column] = sha256
    bytes_per_batch: int = 256 << 30

    def start(self, **trigger) -> StreamingQuery:
        """Start the stream with the given trigger options, resuming from the checkpoint if there is one."""
        parent_dir, _, name = self.source.rstrip("/").rpartition("/")
        reader = self.spark.readStream.schema(self._schema).option(
            "maxBytesPerTrigger", self.bytes_per_batch
        )
        # Moved files keep their modification times, and by default the stream skips files older than a week.
        reader = reader.option("maxFileAge", "36500d")
        # A glob pattern allows the path to be a single file, which the file source otherwise rejects.
        texts = self._located(reader.parquet(f"{parent_dir or '.'}/{{{name}}}"))
        rows = texts.select(
            "doc_id", "locator", self.digest(F.col("text")).alias("digest")
        )
        groups = (
            rows.withColumn("batch_time", F.current_timestamp())
            .groupBy("digest")
            .agg(
                F.count("*").alias("group_size"),
                F.max(F.struct("doc_id", "locator")).alias("keeper"),
                F.min(F.struct("batch_time", "locator"))["locator"].alias("witness"),
            )
        )
        writer = rows.unionByName(
            groups, allowMissingColumns=True
        ).writeStream.outputMode("update")
        writer = writer.option(
            "checkpointLocation", f"{self.store}/state"
        ).foreachBatch(self._record)
        with session_settings(self.spark, _STATE_STORE_CONF):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> "ExactDeduplicator":
        """Process all files that have arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return each ingested row's id, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``."""
        # Deduplicate, since a micro-batch replayed after a restart appends the same entries again.
        rows = self._log("rows").distinct()
        latest_aggs = [F.max(name).alias(name) for name in ("group_size", "keeper")]
        groups = self._log("groups").groupBy("digest").agg(*latest_aggs)
        join_keys = ["digest"]
        collisions = self._log("collisions")
        if not collisions.isEmpty():
            with_variants = rows.join(
                collisions.distinct(), ["locator", "digest"], "left"
            )
            rows = with_variants.withColumn("variant", F.struct("variant"))
            join_keys = ["digest", "variant"]
            groups = rows.groupBy(*join_keys).agg(
                F.count("*").alias("group_size"),
                F.max(F.struct("doc_id", "locator")).alias("keeper"),
            )
        return rows.join(settle(groups), join_keys).select(
            F.col("doc_id").alias(self.id_col),
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("locator") == F.col("keeper.locator")).alias("kept"),
            "digest",
            "locator",
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated rows with all their columns unchanged."""
        documents = self.spark.read.parquet(self.source).select(
            _row_locator(), F.struct("*").alias("document")
        )
        return unnest_document(
            documents.join(self.decisions().where("kept"), "locator", "semi"), {}
        )

    @cached_property
    def _schema(self) -> StructType:
        return (
            self.spark.read.parquet(self.source)
            .select(self.id_col, self.text_col)
            .schema
        )

    def _located(self, source_df: DataFrame) -> DataFrame:
        text = ascii_lower(null_to_empty(self.text_col))
        return source_df.select(
            F.col(self.id_col).cast("long").alias("doc_id"),
            _row_locator(),
            text.alias("text"),
        )

    def _record(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Check a micro-batch of new rows and updated digest states for collisions, then append it to the logs."""
        batch_df = settle(batch_df)
        rows = batch_df.where(F.col("locator").isNotNull()).select(
            "doc_id", "locator", "digest"
        )
        groups = batch_df.where(F.col("locator").isNull()).select(
            "digest", "group_size", "keeper", "witness"
        )
        references = groups.where(F.col("group_size") > 1).select("digest", "witness")
        # Stateful streaming disables adaptive query execution; re-enable it to split skewed joins on hot digests.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            matches = settle(
                rows.join(references, "digest").where(
                    F.col("locator") != F.col("witness")
                )
            )
            logs = {
                "collisions": self._collisions(matches),
                "groups": groups.drop("witness"),
                "rows": rows,
            }
            for name, entries in logs.items():
                entries.write.mode("append").parquet(f"{self.store}/{name}")

    def _collisions(self, matches: DataFrame) -> DataFrame:
        """Return the digest matches whose bytes differ from the reference text, with their text as ``variant``."""
        texts = self._fetch(
            matches.select(
                F.explode(F.array("locator", "witness")).alias("locator")
            ).distinct()
        )
        pairs = matches.join(texts, "locator", "left").join(
            texts.toDF("witness", "witness_text"), "witness", "left"
        )
        missing_text_error = F.raise_error(
            F.concat(F.lit("Cannot read an earlier text from "), F.col("witness.file"))
        )
        collisions = pairs.where(
            F.coalesce(F.col("text") != F.col("witness_text"), missing_text_error)
        )
        return collisions.select("locator", "digest", F.col("text").alias("variant"))

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Read the normalized text at each locator."""
        source_df = locators.sparkSession.read.schema(self._schema).parquet(self.source)
        file_paths = [
            row.file
            for row in locators.select("locator.file")
            .distinct()
            .take(_MAX_NAMED_FILES + 1)
        ]
        if len(file_paths) <= _MAX_NAMED_FILES:
            source_df = source_df.where(F.col("_metadata.file_path").isin(file_paths))
        texts = source_df.select(
            _row_locator(), null_to_empty(self.text_col).alias("text")
        ).join(locators, "locator", "semi")
        return settle(texts.withColumn("text", ascii_lower(F.col("text"))))

    def _log(self, name: str) -> DataFrame:
        path = f"{self.store}/{name}"
        return self.spark.read.schema(_LOG_SCHEMAS[name]).parquet(
            *([path] if exists(self.spark, path) else [])
        )


def _row_locator() -> Column:
    metadata = F.col("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    ).alias("locator")
