"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import ConfigurationError
from tillmark.session import setting
from tillmark.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Output path of each DataFrame returned by materialize. Only these paths can be released.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[DataFrame]] = ContextVar("tables_of_block")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is accessible to all executors for the lifetime of the application."""
    return f"{_get_run_folder(spark, _get_shared_folder(spark))}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to temporary Parquet files and return a DataFrame that reads them.

    Unlike a cache, the files survive executor loss. They also allow column pruning and give the planner
    accurate size statistics. They are retained until they are released or the application ends.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with eager_shuffle_cleanup(spark):
        df.write.parquet(path, compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _scoped_tables.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            FileSystem(df.sparkSession, path).remove_temporary(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Release all tables materialized in a block or function on exit. Write any durable output before then."""
    token = _scoped_tables.set(tables := [])
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        release(*tables)


def materialize_step(
    label: str, step: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize the result of ``step(*args)`` and release the step's intermediate tables."""
    with temporary_tables():
        materialized_df = materialize(step(*args), label)
        _scoped_tables.get().remove(materialized_df)
    _scoped_tables.get([]).append(materialized_df)
    return materialized_df


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files as soon as each action completes.

    By default they stay on the executors' disks until garbage collection triggers their cleanup.
    """
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for a short-lived operation, such as processing one micro-batch.

    The cache is populated eagerly so the planner has accurate size statistics. Lost blocks are recomputed.
    """
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ConfigurationError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _get_run_folder(spark: SparkSession, shared_folder: str) -> str:
    return FileSystem(spark, shared_folder).new_temporary_folder(
        shared_folder, "tillmark"
    )
