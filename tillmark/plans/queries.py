"""Entry points that run a job on a directory of shop tables, using scratch storage, and return its result."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.plans import backfill, campaigns, incremental, order_merge, reporting
from tillmark.schema import CAMPAIGN_CONTACTS, ORDER_UPDATES, ORDERS
from tillmark.segmentation import history
from tillmark.segmentation.rfm import SCORES
from tillmark.segmentation.views import CustomerBase, register_views
from tillmark.sources.scratch import new_scratch_path
from tillmark.sources.shop import open_shop
from tillmark.sources.snapshots import Snapshot


def query_published_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four SQL views and query them for a segment overview."""
    register_views(open_shop(spark, data_dir))
    return reporting.query_segment_overview(spark)


def data_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full profile of the raw tables and return its summary metrics."""
    return reporting.data_profile_report(
        open_shop(spark, data_dir), new_scratch_path(spark, "profile")
    )


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full retention report and return its summary metrics."""
    return reporting.publish_retention_report(
        open_shop(spark, data_dir), new_scratch_path(spark, "retention")
    )


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monthly segments and return their size and value over time."""
    monthly_segments = backfill.backfill_segments(
        open_shop(spark, data_dir), new_scratch_path(spark, "history")
    )
    return history.segment_history(monthly_segments)


def merge_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full change feed and return the updated orders table."""
    snapshot = order_merge.merge_order_updates(
        open_shop(spark, data_dir), new_scratch_path(spark, "orders")
    )
    return snapshot.read(ORDERS.name).drop("updated_at")


def incremental_rfm_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scores, refresh them from the change feed and return them with previous and current segments."""
    shop = open_shop(spark, data_dir)
    store_dir = new_scratch_path(spark, "scores")
    incremental.build_scores(shop, store_dir)
    return incremental.refresh_scores(
        shop, shop.table(ORDER_UPDATES.name), store_dir
    ).read(SCORES)


def launch_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch the three campaigns and return the newly assigned customers with their experiment arm."""
    shop = open_shop(spark, data_dir)
    output_dir = new_scratch_path(spark, "campaigns")
    return campaigns.launch_campaigns(
        shop, shop.table(CAMPAIGN_CONTACTS.name), output_dir
    ).read(campaigns.ASSIGNMENTS)
