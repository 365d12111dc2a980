"""Queries that run a stream over all available input, write to a scratch directory and return the final result."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillmark.segmentation.rfm import SCORES
from tillmark.sources.scratch import new_scratch_path
from tillmark.sources.snapshots import Snapshot
from tillmark.streaming import customers, orders, payments
from tillmark.streaming.runner import RunningStream, Stream


def stream_payment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of stored, duplicate and rejected payment records."""
    return payments.summarize_ingest_outcomes(
        _run_stream_to_completion(payments.start_payment_ingest, spark, data_dir)
    )


def stream_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and the late-delivery rate per purchase date."""
    return _run_stream_to_completion(orders.start_daily_orders, spark, data_dir).read(
        orders.DAILY_ORDERS
    )


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that are late or overdue according to the change feed."""
    return _run_stream_to_completion(orders.start_order_states, spark, data_dir).read(
        orders.DELIVERY_ALERTS
    )


def stream_reviews_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review score metrics per delivery month and delay bin."""
    return _run_stream_to_completion(
        orders.start_reviews_by_delay, spark, data_dir
    ).read(orders.REVIEWS_BY_DELAY)


def stream_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM scores and segment after all payments have been processed."""
    return _run_stream_to_completion(
        customers.start_rfm_segments, spark, data_dir
    ).read(SCORES)


def stream_second_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat buyer's first two purchases."""
    return _run_stream_to_completion(
        customers.start_second_purchases, spark, data_dir
    ).read(customers.REPEAT_BUYERS)


def _run_stream_to_completion(
    start: Callable[[Stream], RunningStream], spark: SparkSession, data_dir: str
) -> Snapshot:
    return start(Stream(spark, data_dir, new_scratch_path(spark, "stream"))).wait()
