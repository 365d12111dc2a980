"""Data quality checks to run on RFM scores before they are used downstream."""

from pyspark.sql import DataFrame

from tillmark.errors import DataQualityError
from tillmark.functions.arithmetic import money_sum
from tillmark.functions.expressions import named_columns
from tillmark.operators.reshaping import concat_columns
from tillmark.schema import CUSTOMER_KEY
from tillmark.segmentation.purchases import (
    PURCHASED_AT,
    order_value,
    filter_orders,
    join_customers,
)
from tillmark.segmentation.rfm import N_SCORES
from tillmark.sources.shop import Shop

ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-5


def check_rfm_invariants(segments: DataFrame) -> DataFrame:
    """Return one row with total revenue and counts of customers, duplicates and rows with invalid scores."""
    in_range = " AND ".join(
        f"{score} BETWEEN 1 AND {N_SCORES}"
        for score in ("r_score", "f_score", "m_score")
    )
    return segments.agg(
        *named_columns(
            n_customers="count(*)",
            n_surplus_rows=f"count(*) - count(DISTINCT struct({CUSTOMER_KEY}))",
            n_bad_scores=f"count(*) - count_if({in_range})",
            revenue=money_sum("monetary"),
        )
    )


def sum_delivered_payments(shop: Shop) -> DataFrame:
    """Return one row with total payments for delivered orders and the amount missing a customer or purchase time."""
    paid_orders = (
        filter_orders(shop.orders)
        .select("order_id", "customer_id", PURCHASED_AT)
        .join(order_value(shop.payments), "order_id")
    )
    return join_customers(paid_orders, shop.customers, shop.orders, how="left").agg(
        *named_columns(
            payments_total=money_sum("order_value"),
            unattributed=money_sum(
                f"IF({CUSTOMER_KEY} IS NULL OR {PURCHASED_AT} IS NULL, order_value, NULL)"
            ),
        )
    )


def check_rfm_results(segments: DataFrame, shop: Shop) -> DataFrame:
    """Return one row indicating whether the scores are valid and their revenue reconciles with payments."""
    tolerance = f"{ABSOLUTE_TOLERANCE} + {RELATIVE_TOLERANCE} * abs(payments_total)"
    return (
        concat_columns(check_rfm_invariants(segments), sum_delivered_payments(shop))
        .selectExpr(
            "*",
            f"abs(revenue + unattributed - payments_total) <= {tolerance} AS revenue_matches",
        )
        .selectExpr(
            "*", "revenue_matches AND n_surplus_rows = 0 AND n_bad_scores = 0 AS passed"
        )
    )


def require_valid_scores(segments: DataFrame, shop: Shop) -> None:
    """Raise :class:`DataQualityError` with the check metrics unless :func:`check_rfm_results` passes."""
    result = check_rfm_results(segments, shop).first()
    if not result.passed:
        raise DataQualityError(
            f"the customer scores failed their checks: {result.asDict()}"
        )
