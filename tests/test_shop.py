"""Test reading shop tables from an input directory."""

import pytest

from tests.shops import write_csv_file, write_rows
from tillmark.errors import DataQualityError
from tillmark.sources.shop import open_shop


def test_reads_parquet_and_csv_from_path_with_special_characters(spark, tmp_path):
    data_dir = tmp_path / "the shop's 100% data"
    write_rows(
        data_dir / "shop_sellers.parquet/part-0.parquet", "shop_sellers", [("s1",)]
    )
    write_csv_file(
        data_dir / "csv_records.csv",
        ["record_id", "source_table", "csv_text"],
        [(1, "t", "a,b")],
    )
    (data_dir / "shop_orders.parquet").mkdir()
    shop = open_shop(spark, str(data_dir))
    assert shop.sellers.collect() == [("s1", None, None, None)]
    assert shop.table("csv_records").collect() == [(1, "t", "a,b")]
    assert shop.orders.isEmpty()


def test_missing_parquet_column_raises_instead_of_reading_nulls(
    spark, example_dir, tmp_path
):
    sellers = open_shop(spark, example_dir).sellers.withColumnRenamed(
        "seller_state", "state"
    )
    sellers.write.parquet(str(tmp_path / "shop_sellers.parquet"))
    with pytest.raises(DataQualityError, match="no column seller_state"):
        open_shop(spark, str(tmp_path)).table("shop_sellers")


def test_translation_file_without_line_numbers_is_numbered_in_file_order(
    spark, tmp_path
):
    header = ["\ufeffproduct_category_name", "product_category_name_english"]
    write_csv_file(
        tmp_path / "names.csv", header, [("casa", "house"), ("casa", "home")], "\r\n"
    )
    shop = open_shop(spark, str(tmp_path), {"category_translation": "names.csv"})
    assert shop.translation.collect() == [(1, "casa", "house"), (2, "casa", "home")]
