"""Association between a customer's first-order review score and repeat purchasing."""

from pyspark.sql import DataFrame

from tillmark.delivery.reviews import aggregate_reviews_by_order
from tillmark.functions.arithmetic import percent, ratio
from tillmark.functions.expressions import named_columns
from tillmark.operators.contingency import chi_square, crosstab
from tillmark.operators.reshaping import in_order
from tillmark.schema import CUSTOMER_KEY
from tillmark.segmentation.purchases import PURCHASED_AT


def first_review_score(customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the mean review score, rounded half up, for each customer's ``first_order_id``.

    Customers whose first order has no review are dropped; there is no fallback to a later order.
    """
    scores = aggregate_reviews_by_order(reviews).selectExpr(
        "order_id AS first_order_id",
        "n_reviews",
        f"int({ratio('score_sum', 'n_reviews', places=0)}) AS first_review_score",
    )
    return customers.join(scores, "first_order_id")


def compute_first_review_outcomes(
    purchases: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return ``first_review_score`` and ``is_repeat_customer`` for paying customers with a reviewed first order.

    The first order may be unpaid, but a repeat customer must have at least two paid orders, as in RFM scoring.
    """
    customers = purchases.groupBy(CUSTOMER_KEY).agg(
        *named_columns(
            first_order_id=f"min(struct({PURCHASED_AT}, order_id)).order_id",
            frequency="count_if(n_payments > 0)",
        )
    )
    return first_review_score(customers.filter("frequency > 0"), reviews).selectExpr(
        CUSTOMER_KEY, "first_review_score", "frequency > 1 AS is_repeat_customer"
    )


def repeat_by_first_review(outcomes: DataFrame) -> DataFrame:
    """Count one-time and repeat buyers by first review score from :func:`compute_first_review_outcomes` output."""
    counts = crosstab(
        outcomes,
        "first_review_score",
        "is_repeat_customer",
        {False: "n_one_time", True: "n_repeat"},
    )
    return (
        in_order(counts, "first_review_score")
        .withColumnRenamed("n", "n_customers")
        .selectExpr(
            "*", f"{percent('n_repeat', 'n_customers', places=2)} AS pct_repeat"
        )
    )


def first_review_chi_square(outcomes: DataFrame) -> DataFrame:
    """Test whether repeat purchasing is independent of first review score, with Cramer's V as the effect size."""
    return chi_square(
        outcomes, "first_review_score", "is_repeat_customer"
    ).withColumnRenamed("n", "n_customers")
