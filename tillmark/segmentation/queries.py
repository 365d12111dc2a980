"""Segmentation queries over a directory of shop tables."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.schema import CUSTOMER_KEY
from tillmark.segmentation import (
    categories,
    checks,
    geography,
    history,
    purchases,
    reports,
    rfm,
    views,
)
from tillmark.sources.shop import open_shop

# One tenth of the 0.001 rank error that the approximate scores guarantee.
_APPROX_SCORING = rfm.ScoringConfig(rank_error=0.0001)


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases used by all customer analyses, with customer, state and amount paid."""
    return purchases.get_purchases(open_shop(spark, data_dir))


def payment_item_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered orders whose payment revenue and item revenue differ."""
    shop = open_shop(spark, data_dir)
    return purchases.find_payment_item_mismatches(
        shop.orders, shop.payments, shop.items
    )


def rfm_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's raw recency, frequency and monetary value, with the dates used for recency."""
    return rfm.compute_rfm_values(
        rfm.materialize_totals(delivered_orders(spark, data_dir))
    ).select(
        CUSTOMER_KEY,
        "customer_state",
        "last_purchase_date",
        "anchor_date",
        "recency",
        "frequency",
        "monetary",
    )


def rfm_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM scores and segment."""
    return rfm.get_segments(open_shop(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM scores from approximate quintile boundaries, each with a rank error of at most 0.1%."""
    scored = rfm.rfm_customer_segments(
        delivered_orders(spark, data_dir), _APPROX_SCORING
    )
    return scored.select(
        CUSTOMER_KEY,
        "recency",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        "segment",
    )


def check_rfm_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the scores have one row per customer, are in range and reconcile with the payments."""
    return checks.check_rfm_results(
        rfm_customer_segments(spark, data_dir), open_shop(spark, data_dir)
    )


def segment_category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and item revenue per segment and product category."""
    return views.CustomerBase(open_shop(spark, data_dir)).category_analysis


def segment_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review score metrics per segment."""
    return views.CustomerBase(open_shop(spark, data_dir)).satisfaction


def segment_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and revenue per segment and state."""
    return views.segment_geography(rfm_customer_segments(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, revenue and repeat rate per segment."""
    return reports.summarize_segments(rfm_customer_segments(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median recency, mean and median spend, and repeat rate per segment."""
    return reports.segment_profile(rfm_customer_segments(spark, data_dir))


def frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by number of paid orders, showing how rare repeat purchases are."""
    return reports.compute_frequency_distribution(
        _get_paying_customers(spark, data_dir)
    )


def score_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of customers at each recency and monetary score, expected to be about 20%."""
    return reports.score_balance(rfm_customer_segments(spark, data_dir))


def recency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of customers by days since their last purchase."""
    return reports.recency_histogram(rfm_values(spark, data_dir))


def monetary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a log-scale histogram of customers by total spend."""
    return reports.monetary_histogram(_get_paying_customers(spark, data_dir))


def rfm_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, revenue and segment for each pair of recency and monetary scores."""
    return reports.rfm_grid(rfm_customer_segments(spark, data_dir))


def rfm_grid_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score grid pivoted into a matrix for a heat map."""
    return reports.pivot_grid(rfm_grid(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative revenue share at or above each spend percentile."""
    return reports.compute_revenue_concentration(_get_paying_customers(spark, data_dir))


def state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, revenue and revenue per customer for each state."""
    return geography.state_revenue(_get_paying_customers(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by revenue."""
    return geography.get_top_states(_get_paying_customers(spark, data_dir))


def freight_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the freight share of customer spend per state."""
    return geography.compute_freight_share_by_state(
        delivered_orders(spark, data_dir), open_shop(spark, data_dir).items
    )


def state_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on customers with orders in multiple states, whose revenue is attributed to only one."""
    return geography.state_movers(
        purchases.materialize_purchases(open_shop(spark, data_dir), with_payments=False)
    )


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's revenue breakdown by product category."""
    return categories.compute_category_mix(segment_category_analysis(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories and their share in four contrasting segments."""
    return categories.top_categories(segment_category_analysis(spark, data_dir))


def category_value_tilt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories that distinguish high spenders from low spenders, with average order value."""
    return categories.compute_category_value_tilt(
        segment_category_analysis(spark, data_dir)
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment transitions over the last six months."""
    return history.compute_segment_migration(_get_segment_transitions(spark, data_dir))


def reactivation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reactivated customer counts and spend, by segment as of six months ago."""
    return history.compute_reactivation_rates(_get_segment_transitions(spark, data_dir))


def _get_paying_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unscored totals of paying customers, for reports that need no ranking and read them once."""
    return rfm.customer_totals(delivered_orders(spark, data_dir)).filter(
        "frequency > 0"
    )


def _get_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases_df = purchases.materialize_purchases(
        open_shop(spark, data_dir), without=["order_id", "customer_state"]
    )
    return history.then_and_now(purchases_df)
