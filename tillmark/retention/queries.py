"""Retention queries over a directory of shop tables."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.retention import cohorts, first_review
from tillmark.schema import CUSTOMER_KEY
from tillmark.segmentation.purchases import get_purchases
from tillmark.sources.shop import Shop, open_shop


def customer_first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first purchase and total order count."""
    return _summarize_customers(open_shop(spark, data_dir)).select(
        CUSTOMER_KEY, "first_order_id", "first_purchase", "n_orders"
    )


def cohort_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifetime repeat purchase rate for each quarterly cohort."""
    return cohorts.cohort_repeat_rate(_summarize_customers(open_shop(spark, data_dir)))


def repeat_rate_90_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 90-day repeat purchase rate for each monthly cohort."""
    return cohorts.compute_repeat_rate_within(
        _summarize_customers(open_shop(spark, data_dir)), days=90
    )


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly cohort's retention rate by months since first purchase."""
    shop = open_shop(spark, data_dir)
    return cohorts.cohort_retention_matrix(get_purchases(shop, with_payments=False))


def second_order_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival curve for time to second order, treating one-time buyers as right-censored."""
    return cohorts.second_order_survival(
        _summarize_customers(open_shop(spark, data_dir))
    )


def first_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review score for each customer's first purchase."""
    shop = open_shop(spark, data_dir)
    return first_review.first_review_score(
        _summarize_customers(shop), shop.reviews
    ).select(CUSTOMER_KEY, "first_order_id", "n_reviews", "first_review_score")


def repeat_by_first_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat purchase rate by first-order review score."""
    return first_review.repeat_by_first_review(_outcomes(open_shop(spark, data_dir)))


def first_review_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between first-order review score and repeat purchasing."""
    return first_review.first_review_chi_square(_outcomes(open_shop(spark, data_dir)))


def _summarize_customers(shop: Shop) -> DataFrame:
    return cohorts.summarize_customer_orders(get_purchases(shop, with_payments=False))


def _outcomes(shop: Shop) -> DataFrame:
    return first_review.compute_first_review_outcomes(get_purchases(shop), shop.reviews)
