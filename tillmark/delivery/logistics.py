"""Delivery performance by seller, route and fulfilment stage."""

from itertools import pairwise

from pyspark.sql import DataFrame

from tillmark.delivery.delays import DELAY_DAYS, DELIVERED_AT, PROMISED_AT, order_delays
from tillmark.delivery.reviews import aggregate_reviews_by_order
from tillmark.functions.arithmetic import percent, ratio
from tillmark.functions.dates import days_between, elapsed_days
from tillmark.functions.expressions import literal, named_columns, stack
from tillmark.operators.joins import lookup_join
from tillmark.operators.reshaping import in_order
from tillmark.segmentation.purchases import PURCHASED_AT, filter_orders
from tillmark.sources.shop import Shop

# Order lifecycle timestamp columns, and the stages between consecutive milestones.
MILESTONES = (
    PURCHASED_AT,
    "order_approved_at",
    "order_delivered_carrier_date",
    DELIVERED_AT,
)
STAGES = ("payment_approval", "seller_handling", "carrier_transit")


def get_known_states(addresses: DataFrame, entity: str) -> DataFrame:
    """Return the ID and state of each ``seller`` or ``customer`` with a non-null state, deduplicated by ID."""
    id_col = f"{entity}_id"
    state_col = f"{entity}_state"
    return (
        addresses.filter(f"{state_col} IS NOT NULL")
        .select(id_col, state_col)
        .dropDuplicates([id_col])
    )


def get_order_sellers(items: DataFrame) -> DataFrame:
    """Return the distinct (order, seller) pairs, excluding null sellers."""
    return (
        items.filter("seller_id IS NOT NULL").select("order_id", "seller_id").distinct()
    )


def seller_late_scorecard(shop: Shop) -> DataFrame:
    """Compute the late delivery rate, average days late and review metrics for each seller."""
    order_outcomes = (
        order_delays(shop.orders)
        .filter("delay_days IS NOT NULL")
        .join(aggregate_reviews_by_order(shop.reviews), "order_id", "left")
        .select("order_id", "delay_days", "n_reviews", "n_negative")
    )
    metrics = {
        "n_orders": "count(*)",
        "n_late": "count_if(delay_days > 0)",
        "pct_late": percent("count_if(delay_days > 0)", "count(*)"),
        "avg_days_late": "avg(delay_days) FILTER (WHERE delay_days > 0)",
        "n_reviews": "coalesce(sum(n_reviews), 0)",
        "pct_negative": percent("sum(n_negative)", "sum(n_reviews)"),
    }
    # Join states after aggregating to one row per seller, so high-volume sellers cannot skew the join.
    return (
        lookup_join(
            get_order_sellers(shop.items),
            order_outcomes,
            "order_id",
            keys_from=shop.items,
        )
        .groupBy("seller_id")
        .agg(*named_columns(**metrics))
        .join(get_known_states(shop.sellers, "seller"), "seller_id", "left")
        .select("seller_id", "seller_state", *metrics)
    )


def route_delivery_times(shop: Shop) -> DataFrame:
    """Aggregate promised and actual days from purchase to delivery by seller state and customer state.

    An order is counted once per origin state. Percentiles are exact and computed from a frequency table
    of delivery days, which stays small regardless of a route's order volume.
    """
    durations = filter_orders(
        shop.orders, [PURCHASED_AT, DELIVERED_AT, PROMISED_AT]
    ).selectExpr(
        "order_id",
        "customer_id",
        f"{days_between(PURCHASED_AT, DELIVERED_AT)} AS actual_days",
        f"{days_between(PURCHASED_AT, PROMISED_AT)} AS promised_days",
    )
    destinations = lookup_join(
        durations,
        get_known_states(shop.customers, "customer"),
        "customer_id",
        keys_from=shop.orders,
    )
    origins = lookup_join(
        get_order_sellers(shop.items),
        get_known_states(shop.sellers, "seller"),
        "seller_id",
        keys_from=shop.items,
    )
    return (
        origins.select("order_id", "seller_state")
        .distinct()
        .join(destinations, "order_id")
        .groupBy("seller_state", "customer_state", "actual_days")
        .agg(
            *named_columns(
                n="count(*)",
                n_late="count_if(actual_days > promised_days)",
                promised="sum(promised_days)",
            )
        )
        .groupBy("seller_state", "customer_state")
        .agg(
            *named_columns(
                n_orders="sum(n)",
                pct_late=percent("sum(n_late)", "sum(n)"),
                avg_promised_days=ratio("sum(promised)", "sum(n)"),
                median_days="percentile(actual_days, 0.5, n)",
                p90_days="percentile(actual_days, 0.9, n)",
            )
        )
    )


def delivery_stage_times(orders: DataFrame) -> DataFrame:
    """Compare the mean days per stage for on-time and late orders to show where delays occur.

    Only orders with every milestone and a promised date are included, so the stages sum to the total delivery time.
    """
    durations = [
        (str(position), literal(stage), elapsed_days(start, end))
        for position, (stage, (start, end)) in enumerate(
            zip(STAGES, pairwise(MILESTONES)), start=1
        )
    ]
    return (
        filter_orders(orders, [*MILESTONES, PROMISED_AT])
        .selectExpr(
            f"{DELAY_DAYS} > 0 AS is_late",
            stack(["position", "stage", "days"], durations),
        )
        .groupBy("position", "stage")
        .agg(
            *named_columns(
                avg_days_on_time="avg(days) FILTER (WHERE NOT is_late)",
                avg_days_late="avg(days) FILTER (WHERE is_late)",
            )
        )
        .selectExpr("*", "avg_days_late - avg_days_on_time AS days_lost")
        .transform(in_order, "position")
    )
