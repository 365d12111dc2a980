"""Helpers for document tables: DataFrames with an integer ``doc_id`` column and a ``text`` column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.expressions import named_columns


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of a corpus's Parquet tables: ``documents``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Return a predicate for the one fold in ``n_folds`` excluded from training. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, for cross-document operators that need a unique key.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    The id column is checked first, so no text is shuffled if the ids are already unique.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if (
        docs_with_id.groupBy("doc_id")
        .agg(*named_columns(n_rows="count(*)"))
        .filter("n_rows > 1")
        .isEmpty()
    ):
        return docs_with_id
    return (
        docs_with_id.groupBy("doc_id")
        .agg(*named_columns(row="max_by(struct(*), struct(text))"))
        .select("row.*")
    )
