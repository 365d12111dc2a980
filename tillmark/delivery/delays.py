"""Review metrics by delivery delay. Delays are in calendar days and are negative for early deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillmark.delivery.reviews import (
    MAX_NEGATIVE_SCORE,
    REVIEW_METRICS,
    aggregate_reviews_by_order,
    get_scored_reviews,
)
from tillmark.functions.arithmetic import percent, ratio
from tillmark.functions.binning import cut
from tillmark.functions.dates import days_between
from tillmark.functions.expressions import literal, named_columns, stack
from tillmark.operators.joins import lookup_join
from tillmark.operators.reshaping import in_order, order_by_list
from tillmark.segmentation.purchases import filter_orders
from tillmark.sources.shop import Shop

DELIVERED_AT = "order_delivered_customer_date"
PROMISED_AT = "order_estimated_delivery_date"
DELAY_DAYS = days_between(PROMISED_AT, DELIVERED_AT)

# Inclusive upper bounds of the delay bins, and the bin labels used by the French-language dashboard.
DELAY_EDGES = (-8, -1, 0, 7)
DELAY_LABELS = (
    "> 7 j d'avance",
    "1-7 j d'avance",
    "à la date",
    "1-7 j de retard",
    "> 7 j de retard",
)


def order_delays(orders: DataFrame) -> DataFrame:
    """Return ``delay_days`` for delivered orders with a delivery date; null if there is no promised date."""
    return filter_orders(orders, [DELIVERED_AT]).selectExpr(
        "order_id", "customer_id", f"{DELAY_DAYS} AS delay_days"
    )


def review_delays(
    orders: DataFrame, reviews: DataFrame, negative_max: int = MAX_NEGATIVE_SCORE
) -> DataFrame:
    """Join each review of a delivered order to that order's delay."""
    delays = order_delays(orders).drop("customer_id")
    return lookup_join(
        get_scored_reviews(reviews, negative_max), delays, "order_id", keys_from=reviews
    ).select("review_id", "order_id", "review_score", "delay_days", "is_negative")


def aggregate_review_delays(
    orders: DataFrame, reviews: DataFrame, negative_max: int = MAX_NEGATIVE_SCORE
) -> DataFrame:
    """Return :func:`review_delays` aggregated by order, the grain required by the reports below."""
    return order_delays(orders).join(
        aggregate_reviews_by_order(reviews, negative_max), "order_id"
    )


def reviews_by_delay(
    deliveries: DataFrame,
    edges: Sequence[int] = DELAY_EDGES,
    labels: Sequence[str] = DELAY_LABELS,
) -> DataFrame:
    """Compute the mean score and negative review rate per delay bin from :func:`aggregate_review_delays` output."""
    bin_metrics = (
        deliveries.filter("delay_days IS NOT NULL")
        .groupBy(
            *named_columns(
                delay_bin=cut("delay_days", edges),
                label=cut("delay_days", edges, labels),
            )
        )
        .agg(*named_columns(**REVIEW_METRICS))
    )
    return in_order(bin_metrics, "delay_bin")


def late_share(deliveries: DataFrame) -> DataFrame:
    """Compute the percentage of reviews whose order was late from :func:`aggregate_review_delays` output.

    Orders without a promised date are treated as not late.
    """
    return deliveries.agg(
        *named_columns(
            n_reviews="coalesce(sum(n_reviews), 0)",
            n_late="coalesce(sum(n_reviews) FILTER (WHERE delay_days > 0), 0)",
        )
    ).selectExpr("*", f"{percent('n_late', 'n_reviews')} AS pct_late")


def delay_effect_adjusted(shop: Shop) -> DataFrame:
    """Compute the odds ratio of a negative review after a late delivery, unadjusted and stratified by state or seller.

    Customer state and seller are potential confounders: either could drive both delays and negative reviews.
    The Mantel-Haenszel odds ratio controls for each by comparing orders only within the same stratum.
    Each order is attributed to the seller of its first item.
    """
    states = shop.customers.select("customer_id", "customer_state").dropDuplicates(
        ["customer_id"]
    )
    sellers = shop.items.groupBy("order_id").agg(
        *named_columns(seller_id="min_by(seller_id, order_item_id)")
    )
    deliveries = (
        aggregate_review_delays(shop.orders, shop.reviews)
        .filter("delay_days IS NOT NULL")
        .join(sellers, "order_id", "left")
        .selectExpr(
            "*", "int(delay_days > 0) AS late", "n_reviews - n_negative AS n_content"
        )
    )
    stratum_exprs = {"none": "'all'", "state": "customer_state", "seller": "seller_id"}
    stratum_rows = [
        (literal(adjustment), column) for adjustment, column in stratum_exprs.items()
    ]
    strata = (
        lookup_join(deliveries, states, "customer_id", "left", keys_from=shop.orders)
        .selectExpr("*", stack(["adjusted_for", "stratum"], stratum_rows))
        .filter("stratum IS NOT NULL")
        .groupBy("adjusted_for", "stratum")
        .agg(
            *named_columns(
                n="sum(n_reviews)",
                concordant="double(sum(late * n_negative)) * sum((1 - late) * n_content)",
                discordant="double(sum(late * n_content)) * sum((1 - late) * n_negative)",
            )
        )
    )
    effects = strata.groupBy("adjusted_for").agg(
        *named_columns(
            n_strata="count(*)",
            n_reviews="sum(n)",
            odds_ratio=ratio("sum(concordant / n)", "sum(discordant / n)"),
        )
    )
    ordered_effects = order_by_list(effects, "adjusted_for", list(stratum_exprs))
    return ordered_effects.drop("position").fillna(0, ["n_strata", "n_reviews"])
