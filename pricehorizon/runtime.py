"""Session setup, shared scratch directories and Spark execution helpers."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 25
TASK_ROWS = 250_000

# Recommended for any session; these settings do not affect results.
SESSION_SETTINGS = {
    # The JVM does not JIT-compile larger methods, so Spark should split the wide feature projections.
    "spark.sql.codegen.hugeMethodLimit": 8000,
    # The feature table's window functions alone nearly fill the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": 2000,
    # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
}


def get_session(name: str = "pricehorizon") -> SparkSession:
    """Get or create the session for CLI jobs; master, memory and directories come from spark-submit."""
    return SparkSession.builder.appName(name).config(map=SESSION_SETTINGS).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. Only local sessions may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="pricehorizon-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory, for runs with no output path."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` within a ``with`` block. Unlike ``materialize``, this preserves partitioning."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, keys: Sequence[str], size: int = 0) -> DataFrame:
    """Repartition by ``keys`` before compute-intensive work.

    Adaptive query execution coalesces partitions by size, which would leave cores idle here.
    Pass the row count as ``size`` to limit each partition to roughly ``TASK_ROWS`` rows.
    """
    return rows.repartition(
        max(get_shuffle_partitions(rows.sparkSession), math.ceil(size / TASK_ROWS)),
        *keys,
    )


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of model parameters or report metrics via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


class SingleFlightCache:
    """Thread-safe cache in which the first caller computes a key's value while concurrent callers wait."""

    def __init__(self):
        self._locks, self._results = {}, {}

    def get(self, key: Hashable, compute: Callable):
        """Return the value for ``key``, computing it on a cache miss. After a failure, the next caller retries."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]
