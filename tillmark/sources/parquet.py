"""Read Parquet source tables."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import DataQualityError
from tillmark.schema import TableSpec
from tillmark.sources.files import exact_pattern


def read_typed_parquet(
    spark: SparkSession, paths: Sequence[str], spec: TableSpec
) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job.

    Spark would fill a misnamed column with nulls, so column names are validated against one file's footer.
    """
    df = spark.read.schema(spec.ddl).parquet(*map(exact_pattern, paths))
    files = df._jdf.inputFiles()
    missing = _find_missing_columns(spark, files[0], spec) if files else []
    if missing:
        raise DataQualityError(f"{files[0]} has no column {', '.join(missing)}")
    return df


def _find_missing_columns(spark: SparkSession, uri: str, spec: TableSpec) -> list[str]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(uri)
    )
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(
        reader_class.open(spark._jsc.hadoopConfiguration(), hadoop_path)
    ) as reader:
        file_schema = reader.getFileMetaData().getSchema()
    return [column for column in spec.columns if not file_schema.containsField(column)]
