"""Utilities for submitting independent Spark jobs concurrently."""

import threading
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from functools import cache
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    Threads inherit the caller's job group, so cancelling the group also cancels their jobs. The
    first exception cancels any pending items and is re-raised.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def lazy_once(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Return a lazy, memoized wrapper for ``compute``. Concurrent calls wait for the first."""
    lock = threading.Lock()
    cached_compute = cache(compute)

    def get_result() -> Result:
        with lock:
            return cached_compute()

    return get_result


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)


class WeightedSemaphore:
    """Semaphore where each thread acquires a fraction of the capacity, blocking until it fits."""

    def __init__(self):
        self._held: list[float] = []
        self._released = threading.Condition()
        self._thread = threading.local()

    def seconds_queued(self) -> float:
        """Return the calling thread's cumulative wait time in seconds."""
        return getattr(self._thread, "seconds", 0.0)

    @contextmanager
    def hold(self, weight: float) -> Iterator[None]:
        """Acquire a fraction of the capacity. A weight above 1 waits for exclusive access."""
        wait_start = time.monotonic()
        with self._released:
            self._released.wait_for(
                lambda: not self._held or sum(self._held) + weight <= 1
            )
            self._held.append(weight)
        try:
            self._thread.seconds = self.seconds_queued() + time.monotonic() - wait_start
            yield
        finally:
            with self._released:
                self._held.remove(weight)
                self._released.notify_all()
