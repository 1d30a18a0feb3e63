"""Recover document boundaries and token counts from flat token files that have no index."""

from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricehorizon.llm.arrays import list_column
from pricehorizon.llm.steps import settle
from pricehorizon.runtime import get_shuffle_partitions


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    *,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document at ``path``: ``file``, ``ordinal``, ``start``, ``n_tokens``, ``terminated``.

    Each file is a raw array of token ids of NumPy type ``dtype``, with ``separator`` after each document.
    Files of any size are split into blocks that are scanned independently. A prefix scan over one summary row
    per block then gives each block the number of preceding documents and the end position of the last one.

    Counts exclude the separator, so a null or empty text, stored as just a separator, has 0 tokens. A
    document may span any number of blocks, and duplicate documents get separate rows. Tokens after a
    file's last separator form a document with ``terminated`` set to false; a trailing partial token is
    ignored. Empty files and directories produce no rows.
    """
    files = spark.read.format("binaryFile").load(path)
    file_sizes = files.select(
        F.col("path").alias("file"),
        F.floor(F.col("length") / np.dtype(dtype).itemsize).alias("size"),
    )
    block_starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_tokens))
    blocks = file_sizes.where(F.col("size") > 0).withColumn(
        "block", F.explode(block_starts)
    )
    scan_blocks = partial(
        _find_document_ends,
        separator=separator,
        dtype=np.dtype(dtype),
        block_tokens=block_tokens,
    )
    schema = "file string, size long, block long, ends array<long>"
    scanned = settle(
        blocks.repartition(get_shuffle_partitions(spark)).mapInArrow(
            scan_blocks, schema
        )
    )

    summaries = scanned.select(
        "file",
        "block",
        F.size("ends").alias("found"),
        F.array_max("ends").alias("last_end"),
    )
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = summaries.select(
        "file",
        "block",
        F.coalesce(F.sum("found").over(preceding_blocks), F.lit(0)).alias(
            "found_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_blocks), F.lit(-1)).alias(
            "end_before"
        ),
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.size("ends")
    )
    bounds = F.arrays_zip(previous_ends.alias("after"), F.col("ends").alias("end"))
    with_offsets = scanned.join(block_offsets, ["file", "block"])
    return with_offsets.select(
        "file", "size", "found_before", F.posexplode(bounds).alias("place", "bounds")
    ).select(
        "file",
        (F.col("found_before") + F.col("place")).alias("ordinal"),
        (F.col("bounds.after") + 1).alias("start"),
        (F.col("bounds.end") - F.col("bounds.after") - 1).alias("n_tokens"),
        (F.col("bounds.end") < F.col("size")).alias("terminated"),
    )


def resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path or URI (local, HDFS, S3 or GCS) to an Arrow file system and path."""
    uri = (
        f"file:{location}"
        if location.startswith("/")
        else location.replace("s3a://", "s3://", 1)
    )
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def _find_document_ends(
    batches: Iterable[pa.RecordBatch],
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each block with its document end positions, as token offsets from the start of the file."""
    for batch in batches:
        for index, row in enumerate(batch.to_pylist()):
            n_tokens = min(block_tokens, row["size"] - row["block"])
            file_system, path = resolve_file_system(row["file"])
            with file_system.open_input_file(path) as file:
                tokens = np.frombuffer(
                    file.read_at(
                        n_tokens * dtype.itemsize, row["block"] * dtype.itemsize
                    ),
                    dtype,
                )
            ends = row["block"] + np.flatnonzero(tokens == separator)
            if row["block"] + n_tokens == row["size"] and tokens[-1] != separator:
                ends = np.append(ends, row["size"])
            yield batch.slice(index, 1).append_column("ends", list_column([ends]))
