"""Delivery queries over a directory of shop tables."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.delivery import delays, logistics, wording
from tillmark.sources.shop import open_shop


def review_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review of a delivered order with the order's delay in days."""
    shop = open_shop(spark, data_dir)
    return delays.review_delays(shop.orders, shop.reviews)


def reviews_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay bin."""
    shop = open_shop(spark, data_dir)
    return delays.reviews_by_delay(
        delays.aggregate_review_delays(shop.orders, shop.reviews)
    )


def late_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of reviews whose order was delivered after the promised date."""
    shop = open_shop(spark, data_dir)
    return delays.late_share(delays.aggregate_review_delays(shop.orders, shop.reviews))


def delay_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between late delivery and negative reviews, controlling for state or seller."""
    return delays.delay_effect_adjusted(open_shop(spark, data_dir))


def negative_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score words by association with negative reviews and count their co-occurrence with late deliveries."""
    shop = open_shop(spark, data_dir)
    return wording.negative_review_words(shop.orders, shop.reviews)


def seller_late_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late delivery and negative review metrics for each seller."""
    return logistics.seller_late_scorecard(open_shop(spark, data_dir))


def route_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare promised and actual delivery times for each state-to-state route."""
    return logistics.route_delivery_times(open_shop(spark, data_dir))


def delivery_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payment approval, seller handling and carrier transit times for on-time and late orders."""
    return logistics.delivery_stage_times(open_shop(spark, data_dir).orders)
