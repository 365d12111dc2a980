"""Marketing queries over a directory of shop tables."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.marketing import audiences, cross_sell, experiments
from tillmark.schema import CAMPAIGN_CONTACTS, CUSTOMER_KEY
from tillmark.segmentation import rfm
from tillmark.segmentation.purchases import get_purchases, materialize_purchases
from tillmark.segmentation.queries import (
    delivered_orders,
    reactivation_rates,
    rfm_customer_segments,
)
from tillmark.segmentation.views import CustomerBase
from tillmark.sources.scratch import materialize
from tillmark.sources.shop import open_shop


def second_order_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-time buyers who are due for an offer, 30 to 60 days after their purchase."""
    totals = materialize(
        rfm.customer_totals(delivered_orders(spark, data_dir)), rfm.TOTALS
    )
    return audiences.select_second_order_audience(
        rfm.score_customers(rfm.compute_rfm_values(totals))
    )


def champion_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return champions who are about to leave the segment and should be offered perks first."""
    return audiences.build_champion_watchlist(rfm_customer_segments(spark, data_dir))


def reactivation_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each at-risk customer's purchased categories by spend, for targeting reactivation offers."""
    base = CustomerBase(open_shop(spark, data_dir))
    return audiences.reactivation_targets(base.segments, base.purchases, base.shop)


def category_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category pairs that share buyers, with confidence and lift."""
    shop = open_shop(spark, data_dir)
    categories = cross_sell.get_purchased_categories(
        get_purchases(shop, with_payments=False), shop
    )
    matrix = cross_sell.co_purchases(
        cross_sell.collect_category_sets(categories),
        cross_sell.list_category_names(shop),
    )
    return cross_sell.compute_category_cross_sell(matrix)


def campaign_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split scored customers into a treatment group and a 10% control group."""
    customers = rfm_customer_segments(spark, data_dir).select(CUSTOMER_KEY, "segment")
    return experiments.assign_holdout_arms(customers, campaign="retention")


def campaign_detectable_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum detectable uplift per segment for a test with a 10% holdout."""
    return experiments.compute_min_detectable_uplift(
        reactivation_rates(spark, data_dir)
    )


def campaign_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each campaign increased the 90-day purchase rate relative to its control group."""
    shop = open_shop(spark, data_dir)
    purchases = materialize_purchases(
        shop, with_payments=False, without=["order_id", "customer_state"]
    )
    return experiments.evaluate_ab_test(shop.table(CAMPAIGN_CONTACTS.name), purchases)
