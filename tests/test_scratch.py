"""Test that scratch tables are cleaned up after use and that no other data is deleted."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tillmark.session import run_concurrently
from tillmark.sources.files import FileSystem
from tillmark.sources.scratch import (
    materialize,
    materialize_step,
    release,
    temporary_tables,
)


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_temporary_tables_cleans_up_only_its_own_tables_across_threads(spark):
    existing = materialize(spark.range(3), "earlier")
    with temporary_tables():
        temp_tables = run_concurrently(
            spark, lambda name, n: materialize(spark.range(n), name), {"a": 1, "b": 2}
        )
        assert all(get_table_dir(table).exists() for table in temp_tables.values())
    assert [
        get_table_dir(table).exists() for table in (existing, *temp_tables.values())
    ] == [True, False, False]


def test_materialize_step_keeps_result_and_deletes_intermediate_tables(spark):
    intermediate_tables = []

    def compute_total(n):
        intermediate_tables.append(materialize(spark.range(n), "inner"))
        return intermediate_tables[0].selectExpr("sum(id) AS total")

    assert materialize_step("outer", compute_total, 4).collect() == [(6,)]
    assert not get_table_dir(intermediate_tables[0]).exists()


def test_input_table_is_never_deleted(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_table = spark.read.parquet(str(tmp_path / "input"))
    release(input_table)
    with pytest.raises(PermissionError):
        FileSystem(spark, str(tmp_path)).remove_temporary(str(tmp_path / "input"))
    assert input_table.count() == 3
