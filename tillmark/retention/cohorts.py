"""Repeat purchase analysis by acquisition cohort. Includes both paid and unpaid purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.arithmetic import percent
from tillmark.functions.dates import (
    days_between,
    months_between,
    period_label,
    period_start,
)
from tillmark.functions.expressions import named_columns, over
from tillmark.operators.reshaping import in_order
from tillmark.schema import CUSTOMER_KEY
from tillmark.segmentation.purchases import PURCHASED_AT

REPEAT_WINDOW_DAYS = 90


def summarize_customer_orders(purchases: DataFrame) -> DataFrame:
    """Return each customer's first order, order count, days to second order and last purchase time.

    Timestamp ties are broken by the lowest order id. ``days_to_second`` is null for one-time buyers.

    Uses a single aggregation with mergeable buffers, the largest being a set of calendar days, so partial
    aggregation prevents skew from high-volume customers such as resellers. Spark prunes any aggregates that
    the caller does not select.
    """
    purchase_day = f"unix_date(date({PURCHASED_AT}))"
    return (
        purchases.groupBy(CUSTOMER_KEY)
        .agg(
            *named_columns(
                earliest=f"min(struct({PURCHASED_AT}, order_id))",
                last_of_first_day=f"max(struct(-{purchase_day}, {PURCHASED_AT}, order_id))",
                days=f"sort_array(collect_set({purchase_day}))",
                n_orders="count(*)",
                last_purchase=f"max({PURCHASED_AT})",
            )
        )
        .selectExpr(
            CUSTOMER_KEY,
            "earliest.order_id AS first_order_id",
            f"earliest.{PURCHASED_AT} AS first_purchase",
            "n_orders",
            "IF(last_of_first_day.order_id = earliest.order_id, get(days, 1) - days[0], 0) AS days_to_second",
            "last_purchase",
        )
    )


def cohort_repeat_rate(
    customers: DataFrame, period: str = "quarter", min_size: int = 100
) -> DataFrame:
    """Compute the repeat rate by ``period`` of first purchase from :func:`summarize_customer_orders` output.

    Cohorts with fewer than ``min_size`` customers are excluded as too noisy.
    """
    start_column = f"{period}_start"
    return (
        customers.groupBy(
            *named_columns(**{start_column: period_start("first_purchase", period)})
        )
        .agg(*named_columns(n_customers="count(*)", n_repeat="count_if(n_orders > 1)"))
        .filter(f"n_customers >= {min_size}")
        .selectExpr(
            f"{period_label(start_column, period)} AS cohort",
            "*",
            f"{percent('n_repeat', 'n_customers')} AS pct_repeat",
        )
        .transform(in_order, start_column)
    )


def compute_repeat_rate_within(
    customers: DataFrame, days: int = REPEAT_WINDOW_DAYS
) -> DataFrame:
    """Compute each monthly cohort's repeat rate within ``days`` from :func:`summarize_customer_orders` output.

    The rate includes only customers observed for the full window, so recent and older cohorts are comparable.
    """
    daily_cohorts = customers.groupBy(
        *named_columns(first_date="date(first_purchase)")
    ).agg(
        *named_columns(
            n="count(*)",
            n_back=f"count_if(days_to_second <= {days})",
            latest="max(last_purchase)",
        )
    )
    return (
        daily_cohorts.selectExpr(
            "*",
            f"{days_between('first_date', f'max(latest) {over()}')} >= {days} AS observed",
        )
        .groupBy(*named_columns(month_start=period_start("first_date")))
        .agg(
            *named_columns(
                n_customers="sum(n)",
                n_observed="sum(IF(observed, n, 0))",
                n_repeat="sum(IF(observed, n_back, 0))",
            )
        )
        .selectExpr("*", f"{percent('n_repeat', 'n_observed')} AS pct_repeat")
        .orderBy("month_start")
    )


def cohort_retention_matrix(purchases: DataFrame) -> DataFrame:
    """Count the active customers in each monthly cohort by months since first purchase."""
    active_counts = (
        purchases.groupBy(CUSTOMER_KEY)
        .agg(*named_columns(months=f"collect_set({period_start(PURCHASED_AT)})"))
        .selectExpr(
            "array_min(months) AS cohort_month", "explode(months) AS active_month"
        )
        .groupBy(
            "cohort_month",
            *named_columns(months_since=months_between("cohort_month", "active_month")),
        )
        .agg(*named_columns(n_active="count(*)"))
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = f"max(n_active) {over(['cohort_month'])}"
    return in_order(active_counts, "cohort_month", "months_since").selectExpr(
        "cohort_month",
        "months_since",
        f"{cohort_size} AS cohort_size",
        "n_active",
        f"{percent('n_active', cohort_size)} AS pct_active",
    )


def second_order_survival(customers: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve for days to second order from :func:`summarize_customer_orders` output.

    One-time buyers are censored at the latest purchase in the dataset. Customers are pre-aggregated by day,
    so the unpartitioned windows scale with the number of days rather than the number of customers.
    """
    daily_counts = customers.groupBy(
        "days_to_second",
        *named_columns(
            waiting_since="IF(days_to_second IS NULL, date(first_purchase), NULL)"
        ),
    ).agg(*named_columns(n="count(*)", latest="max(last_purchase)"))
    days_observed = days_between("waiting_since", f"max(latest) {over()}")
    return (
        daily_counts.selectExpr(
            "*", f"coalesce(days_to_second, {days_observed}) AS n_days"
        )
        .groupBy("n_days")
        .agg(
            *named_columns(
                n_all="sum(n)", n_repeat="sum(IF(days_to_second IS NULL, 0, n))"
            )
        )
        .selectExpr(
            "n_days",
            f"sum(n_all) {over(order='n_days DESC')} AS n_at_risk",
            "n_repeat",
            "n_all - n_repeat AS n_censored",
        )
        .withColumn(
            "survival",
            F.product(F.expr("1 - n_repeat / n_at_risk")).over(
                Window.orderBy("n_days")
            ),
        )
    )
