"""Profiling of a shop's orders. Outliers are not filtered out."""

from decimal import Decimal

from pyspark.sql import DataFrame

from tillmark.functions.binning import geometric_edges
from tillmark.functions.dates import months_between, period_label, period_start
from tillmark.functions.expressions import case_when, named_columns, over, stack
from tillmark.operators import distributions
from tillmark.operators.reshaping import concat_columns, union_with_label
from tillmark.profiling import tables
from tillmark.schema import (
    CUSTOMERS,
    PAYMENTS,
    CUSTOMER_KEY,
    RAW_TABLES,
    REVIEWS,
    TRANSLATION,
)
from tillmark.segmentation.purchases import PURCHASED_AT, compute_delivered_order_values
from tillmark.segmentation.rfm import customer_totals
from tillmark.sources.scratch import materialize
from tillmark.sources.shop import Shop

# Log-scale bin edges starting at 10, each 12% above the previous one.
ORDER_VALUE_EDGES = geometric_edges(10, 10 * Decimal("1.12") ** 64, bins=64)


def get_raw_tables(shop: Shop) -> dict[str, DataFrame]:
    """Return the eight raw tables, dropping the ``line_no`` metadata column from the translation table."""
    return shop.tables(RAW_TABLES) | {
        TRANSLATION.name: shop.translation.drop("line_no")
    }


def compute_identifier_cardinality(shop: Shop) -> DataFrame:
    """Compute the cardinality of customer and review identifiers to show which can serve as unique keys."""
    return union_with_label(
        {
            CUSTOMERS.name: tables.key_cardinality(
                shop.customers, ["customer_id", CUSTOMER_KEY]
            ),
            REVIEWS.name: tables.key_cardinality(shop.reviews, ["review_id"]),
        }
    )


def missing_delivery_by_status(orders: DataFrame) -> DataFrame:
    """Count orders with and without a delivery date per status. Only delivered orders are expected to have one."""
    return tables.count_missing_by_group(
        orders, "order_status", "order_delivered_customer_date"
    )


def monthly_orders(orders: DataFrame) -> DataFrame:
    """Count order rows by purchase month, regardless of status."""
    return distributions.count_by_period(orders, PURCHASED_AT).withColumnRenamed(
        "n", "n_orders"
    )


def compute_month_coverage(orders: DataFrame, min_coverage: float = 0.9) -> DataFrame:
    """Count orders and days with orders for each month from the first purchase to the last, including empty months.

    A month is flagged ``is_partial`` if the fraction of days with orders is below ``min_coverage``. In a busy shop
    this indicates an incomplete export rather than lower demand, so such months should be excluded from trends.
    """
    months = (
        orders.filter(f"{PURCHASED_AT} IS NOT NULL")
        .groupBy(*named_columns(month=period_start(PURCHASED_AT)))
        .agg(
            *named_columns(
                n_orders="count(*)", n_days=f"count(DISTINCT day({PURCHASED_AT}))"
            )
        )
        .selectExpr(
            "*",
            f"coalesce(add_months(lead(month) {over(order='month')}, -1), month) AS until",
        )
    )
    # Fill gaps by generating a zero-count row for each empty month up to the next month with orders.
    return (
        months.selectExpr(
            "*", f"explode(sequence(0, {months_between('month', 'until')})) AS later"
        )
        .selectExpr(
            "add_months(month, later) AS month_start",
            "IF(later = 0, n_orders, 0) AS n_orders",
            "IF(later = 0, n_days, 0) AS n_days_with_orders",
        )
        .selectExpr(
            "*",
            f"n_days_with_orders < {min_coverage} * day(last_day(month_start)) AS is_partial",
        )
    )


def order_status_shares(orders: DataFrame) -> DataFrame:
    """Return the count and percentage of order rows per status, largest first."""
    shares = distributions.compute_value_shares(orders, "order_status")
    return shares.withColumnsRenamed({"n": "n_orders", "pct": "pct_orders"})


def materialize_order_values(shop: Shop) -> DataFrame:
    """Materialize the ``order_value`` of each paid, delivered order for reports that need two passes."""
    return materialize(
        compute_delivered_order_values(shop.orders, shop.payments).select(
            "order_value"
        ),
        "order_values",
    )


def order_value_summary(order_values: DataFrame) -> DataFrame:
    """Compute the count, mean, spread and exact percentiles of order values."""
    return distributions.describe_numeric(
        order_values, "order_value"
    ).withColumnRenamed("n", "n_orders")


def order_value_outliers(order_values: DataFrame, payments: DataFrame) -> DataFrame:
    """Count order values above the upper IQR fence and payments of exactly zero."""
    outliers = distributions.count_iqr_outliers(
        order_values, "order_value"
    ).withColumnRenamed("n", "n_orders")
    zero_payments = payments.filter("payment_value = 0").dropDuplicates(
        list(PAYMENTS.key)
    )
    return concat_columns(
        outliers, zero_payments.agg(*named_columns(n_zero_payments="count(*)"))
    )


def order_value_histogram(order_values: DataFrame) -> DataFrame:
    """Build a log-scale histogram of order values."""
    return distributions.histogram(
        order_values, "order_value", ORDER_VALUE_EDGES
    ).withColumnRenamed("n", "n_orders")


def orders_per_customer_shares(purchases: DataFrame) -> DataFrame:
    """Return the distribution of purchases per customer, for all delivered purchases and for paid ones only."""
    unpivot_expr = stack(
        ["basis", "n_orders"], [("'delivered'", "n_purchases"), ("'paid'", "frequency")]
    )
    counts = customer_totals(purchases).selectExpr(unpivot_expr).filter("n_orders > 0")
    shares = distributions.compute_capped_distribution(
        counts, "n_orders", cap=4, by=["basis"]
    )
    return shares.withColumnsRenamed({"n": "n_customers", "pct": "pct_customers"})


def approx_order_value_quantiles(
    order_values: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate order value quantiles per month and overall (``all``), with a rank error of 1 / ``accuracy``."""
    percentiles = (25, 50, 75, 90, 99)
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        order_values.filter(f"{PURCHASED_AT} IS NOT NULL")
        .selectExpr(f"{period_start(PURCHASED_AT)} AS month_start", "order_value")
        .rollup("month_start")
        .agg(
            *named_columns(
                n_orders="count(*)",
                cuts=f"percentile_approx(order_value, array({quantiles}), {accuracy})",
            )
        )
        .selectExpr(
            f"coalesce({period_label('month_start')}, 'all') AS period_label",
            "n_orders",
            *(
                f"cuts[{i}] AS p{percentile}"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_active_customers(
    purchases: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct active customers per month and state, per month, per state and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the totals, which avoids
    double-counting customers. The default precision gives a standard error under 1%.
    """
    grains = ("month_state", "month", "state", "all")
    return (
        purchases.groupBy(
            *named_columns(month_start=period_start(PURCHASED_AT)), "customer_state"
        )
        .agg(
            *named_columns(
                n="count(*)",
                buyers=f"hll_sketch_agg(xxhash64({CUSTOMER_KEY}), {precision_bits})",
            )
        )
        .cube("month_start", "customer_state")
        .agg(
            *named_columns(
                grain=case_when(
                    (f"grouping_id() = {i}", grain) for i, grain in enumerate(grains)
                ),
                n_orders="sum(n)",
                approx_customers="hll_sketch_estimate(hll_union_agg(buyers))",
            )
        )
        .select(
            "grain", "month_start", "customer_state", "n_orders", "approx_customers"
        )
    )
