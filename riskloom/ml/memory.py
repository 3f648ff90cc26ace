"""Limit concurrent training jobs to the cluster's cache capacity.

MLlib caches a separate copy of the data for each job and scans it hundreds of times. If the copies
exceed storage memory, they evict each other to disk and must be deserialised on every pass.
"""

from contextlib import AbstractContextManager
from statistics import median_low

from pyspark.sql import SparkSession

from riskloom.concurrency import WeightedSemaphore

# Leave headroom for concurrent sorts and joins, and for unevenly distributed partitions.
_SHARE_FOR_FITS = 2 / 3

FIT_CACHE = WeightedSemaphore()


def cache_bytes(spark: SparkSession) -> float:
    """Return the training cache budget in bytes across the currently active executors."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = [executor.totalOnHeapStorageMemory() for executor in executors]
    # The executor list includes the driver, which only caches data in local mode.
    return (
        _SHARE_FOR_FITS
        * median_low(storage_bytes or [0])
        * max(1, len(storage_bytes) - 1)
    )


def reserve_cache_memory(
    spark: SparkSession, size: float
) -> AbstractContextManager[None]:
    """Block until ``size`` bytes of cache are available and reserve them until the context exits."""
    return FIT_CACHE.hold(size / max(1, cache_bytes(spark)))
