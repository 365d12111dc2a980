"""Review filtering, deduplication and aggregation for reports.

The grain is one row per (review, order) pair: a review may cover several orders, and an order may have
multiple reviews. Out-of-range scores are ignored.
"""

from pyspark.sql import DataFrame

from tillmark.functions.arithmetic import percent, ratio
from tillmark.functions.expressions import named_columns
from tillmark.operators.reshaping import deduplicate
from tillmark.schema import REVIEW_SCORE_RANGE, REVIEWS

# Scores at or below this threshold are classified as negative.
MAX_NEGATIVE_SCORE = 2

# Aggregate expressions that roll up aggregate_reviews_by_order output into a report row.
REVIEW_METRICS = {
    "n_reviews": "sum(n_reviews)",
    "avg_score": ratio("sum(score_sum)", "sum(n_reviews)"),
    "pct_negative": percent("sum(n_negative)", "sum(n_reviews)"),
}


def select_valid_scores(reviews: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the key columns, score and any ``extra_exprs`` from reviews with an in-range score."""
    min_score, max_score = REVIEW_SCORE_RANGE
    valid_reviews = reviews.filter(f"review_score BETWEEN {min_score} AND {max_score}")
    return valid_reviews.selectExpr(
        *REVIEWS.key, "int(review_score) AS review_score", *extra_exprs
    )


def get_scored_reviews(
    reviews: DataFrame, negative_max: int = MAX_NEGATIVE_SCORE, has_copies: bool = True
) -> DataFrame:
    """Return deduplicated (review, order) pairs with a valid score and an ``is_negative`` flag."""
    deduplicated_reviews = deduplicate(select_valid_scores(reviews), has_copies)
    return deduplicated_reviews.selectExpr(
        "*", f"review_score <= {negative_max} AS is_negative"
    )


def aggregate_reviews_by_order(
    reviews: DataFrame, negative_max: int = MAX_NEGATIVE_SCORE, has_copies: bool = True
) -> DataFrame:
    """Aggregate reviews to one row per order, so heavily reviewed orders cannot skew downstream joins."""
    return (
        get_scored_reviews(reviews, negative_max, has_copies)
        .groupBy("order_id")
        .agg(
            *named_columns(
                n_reviews="count(*)",
                score_sum="sum(review_score)",
                n_negative="count_if(is_negative)",
            )
        )
    )
