"""Detect changes to the studies and series catalog tables while a stream is running."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from pricehorizon.jobs.ingest import read_catalog_entries
from pricehorizon.runtime import materialize
from pricehorizon.sources.folders import InputError, is_write_in_progress
from pricehorizon.sources.tables import list_table_files, table_path

_CATALOG_TABLES = ("studies", "series_catalog")
_READ_ERRORS = (InputError, PySparkException, Py4JJavaError)

log = logging.getLogger(__name__)


class WatchedCatalog:
    """Snapshot of the catalog ``entries`` in ``input_dir`` that stays readable while the source is overwritten.

    A table that is missing, has no files or is still being written is treated as mid-overwrite rather than
    empty, so the last complete snapshot stays in use. To remove all entries, write a table with zero rows.
    """

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark, self.input_dir = spark, input_dir
        self._seen = self._revision()
        self.entries = self._read()

    def poll(self) -> DataFrame:
        """Return the current entries. If no file has changed, only list the files and return the same object."""
        revision = self._revision()
        if revision is None or revision == self._seen:
            return self.entries
        try:
            entries = self._read()
        except _READ_ERRORS:
            if self._revision() == revision:
                raise
            return self.entries
        if self._revision() == revision:
            self._seen, self.entries = revision, entries
        return self.entries

    def _read(self) -> DataFrame:
        return materialize(read_catalog_entries(self.spark, self.input_dir))

    def _revision(self) -> tuple | None:
        """Return a digest of each table's file names, sizes and modification times, or None during an overwrite."""
        if any(
            is_write_in_progress(self.spark, table_path(self.input_dir, name))
            for name in _CATALOG_TABLES
        ):
            return None
        try:
            listings = [
                list_table_files(self.spark, self.input_dir, name)
                for name in _CATALOG_TABLES
            ]
            digests = tuple(
                files.selectExpr("bit_xor(xxhash64(file, revision))").first()[0]
                for files in listings
            )
        except _READ_ERRORS as error:
            log.warning(
                "Keeping the last catalog, since its files cannot be listed: %s", error
            )
            return None
        return None if None in digests else digests
