"""SparkSession creation, configuration and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

PARQUET_SETTINGS = {
    # The default, INT96, is slow and has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A task can write up to this many day partitions without first sorting and spilling its rows.
    # Spark assigns files to tasks by size, so with late-arriving polls a task can span weeks.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
}

SETTINGS = {
    **PARQUET_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("slotcast")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings to the session, restoring the previous values on exit.

    Settings that already have the requested value are skipped, so blocks may nest or run
    concurrently.
    """
    current = {key: spark.conf.get(key) for key in settings}
    to_restore = {
        key: value for key, value in current.items() if value != settings[key]
    }
    try:
        for key in to_restore:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in to_restore.items():
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured partition count, for shuffles whose rows fan out downstream.

    Passing an explicit count stops AQE from coalescing partitions based on their pre-fan-out size.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent steps in a thread pool to make use of otherwise idle cores."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inherit_properties(step)) for step in steps]
        return [future.result() for future in futures]
