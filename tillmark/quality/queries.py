"""Data quality queries over a directory of raw shop tables."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.quality import products
from tillmark.schema import CLEAN_TABLES, CSV_RECORDS, PAYMENTS, REVIEWS
from tillmark.sources.scratch import new_scratch_path
from tillmark.sources.shop import open_shop


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct products with corrected column names, integer measures, a category and its English name."""
    shop = open_shop(spark, data_dir)
    return products.clean_products(shop.products.distinct(), shop.translation)


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories that still need an English name in the translation file."""
    shop = open_shop(spark, data_dir)
    return products.find_untranslated_categories(shop.products, shop.translation)
