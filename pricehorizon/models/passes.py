"""Scheduling of short passes over row blocks. A booster runs about a thousand, so per-job overhead matters."""

import gc
import socket
import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import suppress
from dataclasses import dataclass, field
from functools import partial

from pyspark import RDD, SparkContext

from pricehorizon.runtime import SingleFlightCache

# Enough concurrent jobs to hide startup and teardown latency. Further passes are queued and batched into one job.
_MAX_CONCURRENT_JOBS = 2
# Up to this many tasks, all blocks fit in any node's page cache, so tasks can ignore locality and use any free core.
_ROAMING_TASKS = 12


def prepare_worker() -> None:
    """Remove two sources of Python worker latency, each of which costs more than aggregating a block.

    Garbage collection after every task scans all numpy, pandas and Arrow objects. On the worker's connection to the
    JVM, Nagle's algorithm buffers a small message until the previous one is acknowledged, and delayed ACKs add 40 ms.
    """
    # This function is serialized with each task, so cache the sockets on the worker thread.
    thread = threading.current_thread()
    if not hasattr(thread, "pricehorizon_connections"):
        gc.collect()
        thread.pricehorizon_connections = [
            obj for obj in gc.get_objects() if type(obj) is socket.socket
        ]
        gc.freeze()
    for connection in thread.pricehorizon_connections:
        with suppress(OSError, AttributeError):
            connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, 1)
            connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_QUICKACK, 1)


def _run_steps(
    steps: Sequence[Callable], tasks: int, task_no: int, no_records: Iterator
) -> Iterator[tuple]:
    prepare_worker()
    # Spark only reuses a worker that has fully consumed its input.
    list(no_records)
    return ((index, steps[index]()) for index in range(task_no, len(steps), tasks))


@dataclass(eq=False)
class _PassRequest:
    steps: Sequence[Callable]
    size: int
    results: Future = field(default_factory=Future)


class Passes:
    """Runs passes whose steps read their own blocks, batching concurrent fits' passes into jobs up to ``job_size``."""

    def __init__(self, sc: SparkContext, job_size: int):
        self._context = sc
        self._job_size = job_size
        self._starts = SingleFlightCache()
        self._changed = threading.Condition()
        self._waiting = []
        self._jobs = 0
        self._job_cores = sc.defaultParallelism // _MAX_CONCURRENT_JOBS

    def spread(self, steps: Sequence[Callable], tasks: int) -> RDD:
        """Distribute the steps across ``tasks`` tasks and return an RDD of (step index, result) pairs."""

        def create_base_rdd() -> RDD:
            empty_rdd = self._context.parallelize([], tasks)
            # Cache for locality: a task is scheduled on the executor holding its partition, which has read its block.
            return empty_rdd.cache() if tasks > _ROAMING_TASKS else empty_rdd

        return self._starts.get(tasks, create_base_rdd).mapPartitionsWithIndex(
            partial(_run_steps, steps, tasks)
        )

    def collect(self, steps: Sequence[Callable], result_size: int) -> list:
        """Run a pass, one step per task, and return its results. ``result_size`` uses the same unit as ``job_size``."""
        request = _PassRequest(steps, result_size)
        if batch := self._take_turn(request):
            try:
                self._run(batch)
            except BaseException as error:
                for failed_request in batch:
                    failed_request.results.set_exception(error)
            finally:
                with self._changed:
                    self._jobs -= 1
                    self._changed.notify_all()
        return request.results.result()

    def _take_turn(self, request: _PassRequest) -> list[_PassRequest]:
        """Wait for a job slot and return the batch to run, which is empty if another thread claimed ``request``."""
        with self._changed:
            self._waiting.append(request)
            self._changed.wait_for(
                lambda: request not in self._waiting
                or self._jobs < _MAX_CONCURRENT_JOBS
            )
            if request not in self._waiting:
                return []
            self._waiting.remove(request)
            batch = [request]
            while (
                self._waiting
                and sum(item.size for item in batch) + self._waiting[0].size
                <= self._job_size
            ):
                batch.append(self._waiting.pop(0))
            self._jobs += 1
            self._changed.notify_all()
            return batch

    def _run(self, batch: Sequence[_PassRequest]) -> None:
        steps = [step for request in batch for step in request.steps]
        num_tasks = max(
            min(len(steps), self._job_cores), *(len(request.steps) for request in batch)
        )
        results_by_index = dict(self.spread(steps, num_tasks).collect())
        results = map(results_by_index.get, range(len(steps)))
        for request in batch:
            request.results.set_result([next(results) for _ in request.steps])
