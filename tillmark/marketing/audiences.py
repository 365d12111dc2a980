"""Audience selection for marketing campaigns."""

from pyspark.sql import DataFrame

from tillmark.functions.arithmetic import position
from tillmark.functions.expressions import is_in, literal
from tillmark.marketing.cross_sell import compute_category_spend
from tillmark.schema import CUSTOMER_KEY
from tillmark.segmentation.rfm import (
    AT_RISK,
    CHAMPIONS,
    NEW_CUSTOMERS,
    POTENTIAL_LOYALISTS,
    SEGMENT_RULES,
)
from tillmark.sources.shop import Shop


def select_second_order_audience(
    scored_customers: DataFrame, min_days: int = 30, max_days: int = 60
) -> DataFrame:
    """Select new customers and potential loyalists whose only purchase was ``min_days`` to ``max_days`` days ago.

    Expects the output of ``score_customers``. Customers with a second purchase are excluded, even if it is unpaid.
    """
    return (
        scored_customers.filter(is_in("segment", (NEW_CUSTOMERS, POTENTIAL_LOYALISTS)))
        .filter(f"n_purchases = 1 AND recency BETWEEN {min_days} AND {max_days}")
        .selectExpr(
            CUSTOMER_KEY,
            "segment",
            "last_order_id AS order_id",
            "last_purchase_date AS purchase_date",
            "recency",
            "monetary",
            "customer_state",
        )
    )


def build_champion_watchlist(segments: DataFrame, days: int = 30) -> DataFrame:
    """Return champions who will leave the segment within ``days`` unless they buy, assuming fixed quintiles.

    ``days_left`` is the number of days until a customer's recency exceeds the maximum that still earns a champion's
    recency score. That maximum is taken across all segments.
    """
    min_r_score = next(
        rule.r_scores[0] for rule in SEGMENT_RULES if rule.segment == CHAMPIONS
    )
    max_recency = segments.filter(f"r_score >= {min_r_score}").selectExpr(
        "max(recency)"
    )
    return (
        segments.filter(f"segment = {literal(CHAMPIONS)}")
        .withColumn("longest_recency", max_recency.scalar())
        .selectExpr(
            CUSTOMER_KEY,
            "customer_state",
            "recency",
            "monetary",
            "longest_recency + 1 - recency AS days_left",
        )
        .filter(f"days_left <= {days}")
    )


def reactivation_targets(
    segments: DataFrame, purchases: DataFrame, shop: Shop, segment: str = AT_RISK
) -> DataFrame:
    """Rank the categories purchased by each customer in ``segment`` by descending spend.

    Customers with no known category still get one row, so the campaign covers the whole segment.
    """
    targets = segments.filter(f"segment = {literal(segment)}")
    return targets.join(
        compute_category_spend(targets, purchases, shop), CUSTOMER_KEY, "left"
    ).selectExpr(
        CUSTOMER_KEY,
        f"{position('spend DESC, category', by=[CUSTOMER_KEY])} AS position",
        "category",
        "spend",
        "last_bought",
        "recency",
        "monetary",
    )
