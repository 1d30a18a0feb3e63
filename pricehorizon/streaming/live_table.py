"""Write a stream to a stored table using ``foreachBatch``."""

import threading
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricehorizon.sources.stored_table import StoredTable

MAINTENANCE_INTERVAL_SECONDS = 30


@dataclass(frozen=True)
class LiveTable:
    """A ``table`` updated by calling ``merge(batch_name, batch_df)`` for each micro-batch of ``stream``.

    The checkpoint is stored next to the table. A batch replayed after a restart keeps its name,
    which the stored tables use to make writes idempotent, so no row is lost or applied twice.

    ``upkeep`` is a maintenance callback for changes from outside the stream. It runs at startup, before each
    batch and periodically during ``attend``, but never concurrently with a batch.
    """

    table: StoredTable
    stream: DataFrame
    merge: Callable[[str, DataFrame], None]
    bookkeeping: tuple[str, ...] = ()
    upkeep: Callable[[], None] = lambda: None
    _writing: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the stream; ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        self._keep_up()
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self._apply)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.table.folder}_checkpoint")

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the table without its ``bookkeeping`` columns."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read().drop(*self.bookkeeping)

    def attend(
        self,
        query: StreamingQuery,
        interval_seconds: int = MAINTENANCE_INTERVAL_SECONDS,
    ) -> None:
        """Await termination, running ``upkeep`` every ``interval_seconds``. Stop the query if ``upkeep`` fails."""
        try:
            while not query.awaitTermination(interval_seconds):
                self._keep_up()
        finally:
            query.stop()

    def _keep_up(self) -> None:
        with self._writing:
            self.upkeep()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            if batch_df.count():
                with self._writing:
                    self.upkeep()
                    self.merge(f"batch{batch_id}", batch_df)
        finally:
            batch_df.unpersist()
