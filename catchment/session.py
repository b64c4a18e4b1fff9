"""Spark session defaults, configurable size limits, and helpers for running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Duplicates can arrive arbitrarily late, so keep the deduplication state on disk in RocksDB.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs run many short queries, so planning and codegen overhead is significant.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **STREAM_DEFAULTS,
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName("catchment")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


@dataclass(frozen=True)
class ConfigLimit:
    """A size limit configurable per session. Limits affect plan selection but never drop rows."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum row count for broadcasting a narrow table of IDs and numbers.
BROADCAST_ROWS = ConfigLimit("spark.catchment.broadcastRows", 1_000_000)
# Number of points, road nodes or links that one task holds in memory at a time.
TILE_ROWS = ConfigLimit("spark.catchment.tileRows", 50_000)
# Road nodes per tile, capped at TILE_ROWS. With n nodes, a tile's shortcuts cost sqrt(n) per node.
ROAD_TILE_NODES = ConfigLimit("spark.catchment.roadTileNodes", 4_096)
# Number of road tiles whose shortcuts are searched together in one task.
REGION_TILES = ConfigLimit("spark.catchment.regionTiles", 64)
# Maximum iterations, after which a job fails instead of returning a partial result.
MAX_PASSES = ConfigLimit("spark.catchment.maxPasses", 2_000)


class NotConverged(RuntimeError):
    """Raised when an iterative job reaches its iteration limit without converging."""


def broadcast_if_small(table: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast or sort-merge join for a narrow table.

    The choice uses the actual row count, ``rows``, instead of Spark's size estimate.
    """
    return table.hint(
        "broadcast" if rows <= BROADCAST_ROWS.of(table.sparkSession) else "merge"
    )


def task_count(spark: SparkSession, rows: int = 0) -> int:
    """Return the number of tasks for work that is compute-heavy relative to its size in bytes.

    The count is high enough to use all cores and split ``rows`` into about ``TILE_ROWS`` or
    fewer per task.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(
        cores, min(shuffle_partitions(spark), 4 * cores), rows // TILE_ROWS.of(spark)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(table: DataFrame) -> DataFrame:
    """Repartition round-robin, counting rows only if the session is configured for large tables."""
    spark = table.sparkSession
    is_large_scale = shuffle_partitions(spark) > task_count(spark)
    return table.repartition(task_count(spark, table.count() if is_large_scale else 0))


def at_most_once(job: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe wrapper that runs ``job`` on first call and caches the result."""
    lock, cached_job = Lock(), cache(job)

    def get_result() -> T:
        with lock:
            return cached_job()

    return get_result


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently. All finish before the first failure is raised."""
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
