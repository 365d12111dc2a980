"""Run vectorized Python functions on the executors over size-bounded blocks of rows."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillmark
from tillmark.llm.arrays import lengths_to_offsets, run_offsets
from tillmark.sources.files import FileSystem
from tillmark.sources.scratch import new_scratch_path

Columns = Mapping[str, np.ndarray | pa.Array | list]

MEGABYTE = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@cache
def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors, so it need not be installed there, and limit the Arrow batch size.

    Several copies of each batch are held off-heap. A batch size already set on the session is left unchanged.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 8 * MEGABYTE)
    package_dir = Path(tillmark.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark, 'library')}.zip"
    FileSystem(spark, path).create(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields mappings of column name to array."""
    prepare_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Python workers are reused and would otherwise retain their peak memory through all later stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with about ``block_bytes`` in ``column``. Rows are never split, even if larger."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // block_bytes)
        ):
            yield batch.slice(start, end - start)


def map_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to one row at a time. Intended for tables where each row holds a block of documents."""
    return map_partitions(
        df,
        lambda batches: (func(b.slice(i, 1)) for b in batches for i in range(len(b))),
        schema,
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the numeric ``keys`` so that no group is split across batches."""
    buffered, buffered_key = [], None
    for batch in filter(len, batches):
        key_columns = [batch[key].to_numpy() for key in keys]
        last_key = [column[-1] for column in key_columns]
        last_group_start = run_offsets(*key_columns)[-2]
        if last_key != buffered_key and (buffered or last_group_start):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
        buffered_key = last_key
    if buffered:
        yield pa.concat_batches(buffered)


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *sort_cols: str,
) -> DataFrame:
    """Repartition by ``keys``, sort by ``keys`` and ``sort_cols``, and apply ``func`` to batches of complete groups."""
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *sort_cols)
    return map_partitions(
        sorted_df, lambda batches: map(func, rebatch_by_group(batches, *keys)), schema
    )


def numbers(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named numeric columns as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to blocks of about ``block_bytes`` of ``text``. Columns it does not return are passed through."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks(batches, block_bytes):
            yield {**dict(zip(block.column_names, block.columns)), **func(block)}

    return map_partitions(df, process_partition, schema)
