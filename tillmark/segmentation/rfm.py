"""Score customers on recency, frequency and monetary value (RFM), and assign them to segments.

Recency and spend are scored by quintile. Nearly all customers buy only once, so frequency quintiles would be
uninformative. Frequency is scored by fixed thresholds instead, and segments use only the other two scores.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillmark.functions.arithmetic import money_sum
from tillmark.functions.binning import cut
from tillmark.functions.dates import days_between
from tillmark.functions.expressions import literal, named_columns
from tillmark.operators.ranking import with_quantile_scores
from tillmark.schema import CUSTOMER_KEY
from tillmark.segmentation.purchases import PURCHASED_AT, anchor_date, get_purchases
from tillmark.sources.scratch import materialize
from tillmark.sources.shop import Shop

# Published table names for the per-customer totals and the scored customers.
TOTALS = "customer_totals"
SCORES = "rfm_customer_segments"

N_SCORES = 5

CHAMPIONS = "Champions"
POTENTIAL_LOYALISTS = "Potential Loyalists"
AT_RISK = "At Risk"
NEED_ATTENTION = "Need Attention"
NEW_CUSTOMERS = "New Customers"
LOST = "Lost"

# The order in which reports list the segments.
SEGMENTS = (
    CHAMPIONS,
    POTENTIAL_LOYALISTS,
    AT_RISK,
    NEED_ATTENTION,
    NEW_CUSTOMERS,
    LOST,
)


class SegmentRule(NamedTuple):
    """A segment and the inclusive recency and monetary score ranges that map to it."""

    segment: str
    r_scores: tuple[int, int]
    m_scores: tuple[int, int]


# Rules are evaluated in order; the first match determines the segment.
SEGMENT_RULES = (
    SegmentRule(CHAMPIONS, r_scores=(4, 5), m_scores=(4, 5)),
    SegmentRule(POTENTIAL_LOYALISTS, r_scores=(3, 5), m_scores=(3, 5)),
    SegmentRule(NEW_CUSTOMERS, r_scores=(4, 5), m_scores=(1, 2)),
    SegmentRule(AT_RISK, r_scores=(1, 2), m_scores=(4, 5)),
    SegmentRule(LOST, r_scores=(1, 2), m_scores=(1, 2)),
    SegmentRule(NEED_ATTENTION, r_scores=(1, 5), m_scores=(1, 5)),
)


@dataclass(frozen=True)
class ScoringConfig:
    """Business rules and thresholds for RFM scoring.

    By default one order scores 1, two score 3, three or four score 4 and more score 5. Quintiles are exact
    unless ``rank_error``, a fraction of the customer count, allows them to be approximated with a sketch.
    """

    rules: Sequence[SegmentRule] = SEGMENT_RULES
    frequency_edges: Sequence[int] = (1, 2, 4)
    frequency_scores: Sequence[int] = (1, 3, 4, 5)
    rank_error: float = 0.0


DEFAULT_SCORING = ScoringConfig()

SEGMENT_COLUMNS = (
    CUSTOMER_KEY,
    "customer_state",
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_total",
    "rfm_code",
    "segment",
    "is_repeat_customer",
)


def customer_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases into one row of scoring inputs per customer, in a single mergeable aggregation.

    ``frequency``, ``monetary`` and the last purchase (ties broken by highest order ID) cover paid
    purchases only. ``n_purchases`` and ``last_seen_date`` also include unpaid ones.
    """
    purchase_struct = f"struct({PURCHASED_AT}, order_id, customer_state)"
    return (
        purchases.groupBy(CUSTOMER_KEY)
        .agg(
            *named_columns(
                latest=f"max({purchase_struct}) FILTER (WHERE n_payments > 0)",
                frequency="count_if(n_payments > 0)",
                monetary=money_sum("order_value"),
                n_purchases="count(*)",
                last_seen_date=f"date(max({PURCHASED_AT}))",
            )
        )
        .selectExpr(
            "* EXCEPT (latest)",
            f"date(latest.{PURCHASED_AT}) AS last_purchase_date",
            "latest.order_id AS last_order_id",
            "latest.customer_state",
        )
    )


def materialize_totals(purchases: DataFrame) -> DataFrame:
    """Eagerly materialize the :func:`customer_totals` columns needed for scoring to scratch storage."""
    return materialize(
        customer_totals(purchases).drop("last_order_id", "n_purchases"), TOTALS, "zstd"
    )


def compute_rfm_values(totals: DataFrame) -> DataFrame:
    """Filter :func:`customer_totals` to paying customers and add their recency.

    Recency is relative to the latest purchase across all customers, paid or not. Finding that date takes an
    extra scan of ``totals``, so it should be materialized.
    """
    return with_recency(
        totals.filter("frequency > 0"), anchor_date(totals, "last_seen_date")
    )


def with_recency(totals: DataFrame, anchor: dt.date | None) -> DataFrame:
    """Add ``anchor_date`` and ``recency``, the number of days from ``last_purchase_date`` to the anchor."""
    anchor_expr = f"date({literal(anchor)})"
    return totals.select(
        "*",
        *named_columns(
            anchor_date=anchor_expr,
            recency=days_between("last_purchase_date", anchor_expr),
        ),
    )


def find_segment(
    r_score: int, m_score: int, rules: Sequence[SegmentRule] = SEGMENT_RULES
) -> str | None:
    """Return the segment of the first rule that matches the scores, or None if no rule matches."""
    for segment, (r_low, r_high), (m_low, m_high) in rules:
        if r_low <= r_score <= r_high and m_low <= m_score <= m_high:
            return segment
    return None


def assign_segment(
    r_score: str = "r_score",
    m_score: str = "m_score",
    rules: Sequence[SegmentRule] = SEGMENT_RULES,
) -> str:
    """Build a SQL expression that looks up the segment for two score columns; null if either is null."""
    scores = range(1, N_SCORES + 1)
    segment_literals = ", ".join(
        literal(find_segment(r, m, rules)) for r in scores for m in scores
    )
    # In ANSI mode, element_at is treated as non-nullable and would return a spurious segment for a null score.
    return f"try_element_at(array({segment_literals}), {N_SCORES} * ({r_score} - 1) + {m_score})"


def score_customers(
    rfm_df: DataFrame, config: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Add the RFM scores, their sum and code, the segment and the repeat flag to :func:`compute_rfm_values`.

    Equal values always get equal scores.
    """
    return (
        with_quantile_scores(
            rfm_df,
            {"r_score": "-recency", "m_score": "monetary"},
            N_SCORES,
            config.rank_error,
        )
        .selectExpr(
            "*",
            f"{cut('frequency', config.frequency_edges, config.frequency_scores)} AS f_score",
        )
        .selectExpr(
            "*",
            "r_score + f_score + m_score AS rfm_total",
            "concat(r_score, f_score, m_score) AS rfm_code",
            f"{assign_segment(rules=config.rules)} AS segment",
            "frequency > 1 AS is_repeat_customer",
        )
    )


def rfm_customer_segments(
    purchases: DataFrame, config: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Return one scored row per customer with a paid purchase.

    The totals are materialized and the quintiles computed eagerly. The result is a plain scan of the
    materialized table, so it is cheap to reuse across reports.
    """
    return score_customers(
        compute_rfm_values(materialize_totals(purchases)), config
    ).select(*SEGMENT_COLUMNS)


def get_segments(shop: Shop) -> DataFrame:
    """A shop's :func:`rfm_customer_segments`: as published with it, or else computed now."""
    return (
        shop.table(SCORES)
        if SCORES in shop.published
        else rfm_customer_segments(get_purchases(shop))
    )
