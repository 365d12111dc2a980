"""Profiling queries over a directory of raw shop tables."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.profiling import orders, tables
from tillmark.segmentation.purchases import (
    get_purchases,
    compute_delivered_order_values,
)
from tillmark.sources.shop import open_shop


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, missing value percentage and duplicate row count of each raw table."""
    return tables.table_overview(orders.get_raw_tables(open_shop(spark, data_dir)))


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns with missing values across all raw tables."""
    return tables.missing_by_column(orders.get_raw_tables(open_shop(spark, data_dir)))


def missing_delivery_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with and without a delivery date per status."""
    return orders.missing_delivery_by_status(open_shop(spark, data_dir).orders)


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cardinality of customer and review identifiers to show which are unique."""
    return orders.compute_identifier_cardinality(open_shop(spark, data_dir))


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per month to show growth and sparse periods in the export."""
    return orders.monthly_orders(open_shop(spark, data_dir).orders)


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's coverage per month, flagging partial and empty months."""
    return orders.compute_month_coverage(open_shop(spark, data_dir).orders)


def order_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of orders by status."""
    return orders.order_status_shares(open_shop(spark, data_dir).orders)


def order_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for delivered order values."""
    return orders.order_value_summary(
        orders.materialize_order_values(open_shop(spark, data_dir))
    )


def order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-value order outliers and zero-value payments."""
    shop = open_shop(spark, data_dir)
    return orders.order_value_outliers(
        orders.materialize_order_values(shop), shop.payments
    )


def order_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a log-scale histogram of delivered order values."""
    shop = open_shop(spark, data_dir)
    return orders.order_value_histogram(
        compute_delivered_order_values(shop.orders, shop.payments)
    )


def orders_per_customer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of customers with 1, 2, 3 and 4+ orders."""
    shop = open_shop(spark, data_dir)
    return orders.orders_per_customer_shares(get_purchases(shop))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per month and overall in a single pass."""
    shop = open_shop(spark, data_dir)
    return orders.approx_order_value_quantiles(
        compute_delivered_order_values(shop.orders, shop.payments)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers by month and state, with subtotals and a grand total."""
    shop = open_shop(spark, data_dir)
    return orders.approx_active_customers(get_purchases(shop, with_payments=False))
