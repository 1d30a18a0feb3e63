"""Array files in the shared directory, which tasks memory-map to avoid copying data from the JVM."""

import os
import shutil
import uuid
import weakref

import numpy as np
from pyspark.sql import SparkSession

from pricehorizon.runtime import get_shared_dir


def is_mounted(spark: SparkSession) -> bool:
    """Return whether the shared directory is on a mounted file system rather than a store such as HDFS or S3."""
    get_shared_dir(spark)
    return spark.sparkContext.getCheckpointDir().startswith("file:")


class ScratchFolder:
    """A temporary directory in Spark's mounted checkpoint directory, deleted on ``remove`` or garbage collection."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/{prefix}-{uuid.uuid4().hex}"
        os.makedirs(self.path)
        self.remove = weakref.finalize(
            self, shutil.rmtree, self.path, ignore_errors=True
        )


def save_array(path: str, array: np.ndarray) -> None:
    """Write an array atomically, even if several task attempts write to the same path."""
    with open(f"{path}.{uuid.uuid4().hex}", "wb") as tmp_file:
        np.save(tmp_file, array)
    os.replace(tmp_file.name, path)


def mmap_array(path: str) -> np.ndarray:
    """Memory-map a saved array as read-only. All workers on a machine share one copy."""
    return np.asarray(np.lib.format.open_memmap(path, "r"))
