"""Spark session setup tuned for these jobs. The settings do not affect results."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Input = TypeVar("Input")
Result = TypeVar("Result")

# Static settings, which can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A job runs dozens of similar queries. Share the codegen cache between them and across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs about twenty Py4J calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults, applied unless overridden by the cluster or the caller.
DEFAULT_SETTINGS = {
    # Join keys are long random IDs that are expensive to sort, so prefer shuffled hash joins for small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state retains every key seen, so an in-memory store would eventually exhaust the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("tillmark").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set in the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession,
    action: Callable[[str, Input], Result],
    inputs: Mapping[str, Input],
) -> dict[str, Result]:
    """Run ``action(name, input)`` concurrently for a few tables, so small ones do not leave the cluster idle.

    Waits for all actions to finish, then raises the first failure in the order of ``inputs``.
    """
    with ThreadPoolExecutor(max_workers=max(len(inputs), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(action),
                name,
                value,
            )
            for name, value in inputs.items()
        }
    return {name: future.result() for name, future in futures.items()}
