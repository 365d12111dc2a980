"""Queries that fit a model on a directory of shop tables, save it to scratch space, and return its results."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.models import (
    clustering,
    complaints,
    promises,
    propensity,
    recommendations,
    thresholds,
    value,
)
from tillmark.segmentation.queries import rfm_customer_segments, rfm_values
from tillmark.sources.scratch import new_scratch_path
from tillmark.sources.shop import open_shop


def kmeans_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's k-means cluster and rule-based segment."""
    return clustering.train_customer_clusters(
        open_shop(spark, data_dir), new_scratch_path(spark, "clusters")
    )


def kmeans_from_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per segment and cluster, with k-means initialised from the segment means."""
    return clustering.cluster_from_segments(rfm_customer_segments(spark, data_dir))


def tune_segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency and spend thresholds that best separate customers, alongside the manually chosen ones."""
    return thresholds.tune_segment_thresholds(rfm_values(spark, data_dir))


def negative_review_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of delivery delay and order size on the odds of a negative review."""
    return complaints.fit_negative_review_model(
        complaints.review_cells(open_shop(spark, data_dir))
    )


def repeat_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of a repeat purchase within 90 days of their first order."""
    return propensity.train_repeat_propensity(
        open_shop(spark, data_dir), new_scratch_path(spark, "propensity")
    )


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend over the last six months."""
    return value.train_customer_value(
        open_shop(spark, data_dir), new_scratch_path(spark, "value")
    )


def delivery_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated delivery days at the target service level for each delivered order."""
    return promises.train_delivery_estimates(
        open_shop(spark, data_dir), new_scratch_path(spark, "promises")
    )


def category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three categories for each customer."""
    shop = open_shop(spark, data_dir)
    return recommendations.train_category_recommendations(
        shop, new_scratch_path(spark, "recommendations")
    )
