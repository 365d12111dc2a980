"""Streaming jobs for orders: daily volume, overdue deliveries, and reviews by delay."""

from pyspark.sql import DataFrame

from tillmark.delivery.delays import DELAY_DAYS, DELAY_EDGES, DELIVERED_AT, PROMISED_AT
from tillmark.delivery.reviews import (
    MAX_NEGATIVE_SCORE,
    REVIEW_METRICS,
    select_valid_scores,
)
from tillmark.functions.arithmetic import percent
from tillmark.functions.binning import cut
from tillmark.functions.dates import days_between, period_start
from tillmark.functions.expressions import is_in, literal, named_columns
from tillmark.plans.order_merge import get_latest_updates
from tillmark.schema import ORDER_UPDATES, ORDERS, REVIEWS
from tillmark.segmentation.purchases import (
    DELIVERED,
    OPEN_STATUSES,
    PURCHASED_AT,
    filter_status,
)
from tillmark.sources.snapshots import Snapshot
from tillmark.streaming.runner import RunningStream, Stream, UpsertTarget
from tillmark.streaming.state import deduplicate_stream, delta_expr, join_running_totals

DAILY_ORDERS = "daily_orders"
ORDER_STATES = "order_states"
DELIVERY_ALERTS = "delivery_alerts"
REVIEWS_BY_DELAY = "reviews_by_delay"

_IS_DELIVERED = f"order_status = {literal(DELIVERED)}"


def start_daily_orders(stream: Stream) -> RunningStream:
    """Start a stream that maintains ``daily_orders``: deduplicated order and late-delivery counts per purchase date."""
    orders = (
        stream.read(ORDERS)
        .filter(f"{PURCHASED_AT} IS NOT NULL")
        .selectExpr(
            "order_id",
            f"date({PURCHASED_AT}) AS purchase_date",
            f"{_IS_DELIVERED} AS is_delivered",
            f"{_IS_DELIVERED} AND {DELAY_DAYS} > 0 AS is_late",
        )
    )
    daily_metrics = (
        deduplicate_stream(orders, ORDERS.key)
        .groupBy("purchase_date")
        .agg(
            *named_columns(
                n_orders="count(*)",
                n_delivered="count_if(is_delivered)",
                n_late="count_if(is_late)",
            )
        )
        .selectExpr("*", f"{percent('n_late', 'n_delivered')} AS pct_late")
    )
    return stream.publish(
        daily_metrics, {DAILY_ORDERS: UpsertTarget(["purchase_date"])}
    )


def start_order_states(stream: Stream) -> RunningStream:
    """Start a stream that upserts each order's latest update into ``order_states`` and derives ``delivery_alerts``."""
    states = get_latest_updates(stream.read(ORDER_UPDATES))
    return stream.publish(
        states,
        {ORDER_STATES: UpsertTarget(ORDERS.key)},
        {DELIVERY_ALERTS: _build_delivery_alerts},
    )


def _build_delivery_alerts(published: Snapshot) -> DataFrame:
    """Return the orders in ``order_states`` that were delivered late or are still open past their promised date.

    The as-of time is the latest ``updated_at`` across all orders, so an order can become overdue without being updated.
    """
    states = published.read(ORDER_STATES)
    end_ts = f"CASE WHEN {_IS_DELIVERED} THEN {DELIVERED_AT} WHEN {is_in('order_status', OPEN_STATUSES)} THEN clock END"
    return (
        states.withColumn("clock", states.selectExpr("max(updated_at)").scalar())
        .selectExpr(
            "order_id",
            "order_status",
            f"date({PROMISED_AT}) AS estimated_date",
            f"IF({_IS_DELIVERED}, 'delivered_late', 'overdue') AS alert",
            f"{days_between(PROMISED_AT, end_ts)} AS days_late",
        )
        .filter("days_late > 0")
    )


def start_reviews_by_delay(stream: Stream) -> RunningStream:
    """Join the order and review streams to maintain ``reviews_by_delay`` per delivery month and delay bin."""
    deliveries = (
        filter_status(stream.read(ORDERS))
        .selectExpr(
            "order_id",
            f"{period_start(DELIVERED_AT)} AS delivery_month",
            f"{cut(DELAY_DAYS, DELAY_EDGES)} AS delay_bin",
        )
        .filter("delay_bin IS NOT NULL")
    )
    reviews = deduplicate_stream(select_valid_scores(stream.read(REVIEWS)), REVIEWS.key)
    review_aggs = {
        "n_reviews": "count(review_score)",
        "score_sum": "sum(review_score)",
        "n_negative": f"count_if(review_score <= {MAX_NEGATIVE_SCORE})",
    }
    group_columns = ["delivery_month", "delay_bin"]
    review_metrics = (
        join_running_totals(
            reviews, deliveries, "order_id", *named_columns(**review_aggs)
        )
        .select(
            *group_columns,
            *named_columns(**{name: delta_expr(name) for name in review_aggs}),
        )
        .filter("n_reviews > 0")
        .groupBy(*group_columns)
        .agg(*named_columns(**REVIEW_METRICS))
    )
    return stream.publish(
        review_metrics, {REVIEWS_BY_DELAY: UpsertTarget(group_columns)}
    )
