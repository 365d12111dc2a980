"""Point-in-time customer segmentation.

Each snapshot is scored on the purchases made up to its date, using its own quintiles. Ranking customers by
last purchase day is equivalent to ranking by recency, so scoring needs no anchor date.
"""

import datetime as dt
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.arithmetic import cast_money, money_sum, percent, share_of_total
from tillmark.functions.dates import months_between, period_start
from tillmark.functions.expressions import is_in, literal, named_columns, over
from tillmark.operators.ranking import (
    compute_quantile_cuts,
    with_quantile_scores,
    score_from_cuts,
)
from tillmark.operators.reshaping import in_order
from tillmark.schema import CUSTOMER_KEY
from tillmark.segmentation.purchases import PURCHASED_AT, anchor_date
from tillmark.segmentation.rfm import N_SCORES, assign_segment
from tillmark.sources.scratch import materialize

NOT_SCORED = "Not Scored"

_DAY = f"unix_date(date({PURCHASED_AT}))"


def list_purchase_months(purchases: DataFrame) -> list[dt.date]:
    """Return the first day of each calendar month that has a purchase, in chronological order."""
    return sorted(
        month
        for (month,) in purchases.selectExpr(period_start(PURCHASED_AT))
        .distinct()
        .collect()
    )


def _build_validity_intervals(purchases: DataFrame) -> DataFrame:
    """Compute running totals per customer, valid from each month with a paid purchase until the next such month."""
    customer_window = over([CUSTOMER_KEY], "valid_from")
    return (
        purchases.filter("n_payments > 0")
        .groupBy(CUSTOMER_KEY, *named_columns(valid_from=period_start(PURCHASED_AT)))
        .agg(*named_columns(last_day=f"max({_DAY})", spent=money_sum("order_value")))
        .selectExpr(
            CUSTOMER_KEY,
            "valid_from",
            f"lead(valid_from) {customer_window} AS valid_until",
            "last_day",
            f"{cast_money(f'sum(spent) {customer_window}')} AS monetary",
            f"lag(last_day) {customer_window} AS earlier_day",
            "spent",
        )
    )


def _expand_intervals_by_month(
    intervals: DataFrame, months: Sequence[dt.date]
) -> DataFrame:
    """Explode each validity interval into one row per month it covers in ``months``, which must be sorted."""
    first_month, last_month = (
        f"date({literal(month)})"
        for month in ((months[0], months[-1]) if months else (None, None))
    )
    start = f"greatest(valid_from, {first_month})"
    end = f"least(add_months(valid_until, -1), {last_month})"
    return (
        intervals.filter(f"{start} <= {end}")
        .selectExpr("*", f"explode(sequence(0, {months_between(start, end)})) AS later")
        .selectExpr("*", f"add_months({start}, later) AS month_start")
        .filter(is_in("month_start", months))
    )


def _segment_from_cuts(cuts_column: str, last_day_expr: str, monetary_expr: str) -> str:
    r_score, m_score = (
        score_from_cuts(
            value, [f"{cuts_column}.{measure}[{i}]" for i in range(N_SCORES - 1)]
        )
        for measure, value in (("r", last_day_expr), ("m", monetary_expr))
    )
    return assign_segment(r_score, m_score)


def monthly_segments(
    purchases: DataFrame, months: Sequence[dt.date], target_months: Sequence[dt.date]
) -> DataFrame:
    """Return each customer's ``monetary``, ``segment`` and ``previous_segment`` for each of ``target_months``.

    ``months`` must list all purchase months in order. A customer's totals change only in months with a paid
    purchase, so only those rows are shuffled and materialized. The months in between are forward-filled
    during the ranking and scoring scans.
    """
    previous_months = [
        previous for previous, month in pairwise(months) if month in target_months
    ]
    months_to_rank = [
        month for month in months if month in target_months or month in previous_months
    ]
    monthly_totals = _expand_intervals_by_month(
        materialize(_build_validity_intervals(purchases), "spend_spells"),
        months_to_rank,
    )
    cut_fields = ", ".join(
        f"max(cuts) FILTER (WHERE measure = '{measure}') AS {measure}"
        for measure in "rm"
    )
    cuts = (
        compute_quantile_cuts(
            monthly_totals,
            {"r": "last_day", "m": "monetary"},
            N_SCORES,
            by=["month_start"],
        )
        .groupBy("month_start")
        .agg(*named_columns(cuts=f"struct({cut_fields})"))
        .selectExpr("*", f"lag(cuts) {over(order='month_start')} AS cuts_before")
    )
    paid_in_month = "month_start = valid_from"
    previous_totals = (
        f"IF({paid_in_month}, earlier_day, last_day)",
        f"IF({paid_in_month}, monetary - spent, monetary)",
    )
    # The cut points are small enough to broadcast: one row of sixteen numbers per month.
    return (
        monthly_totals.filter(is_in("month_start", target_months))
        .join(F.broadcast(cuts), "month_start")
        .selectExpr(
            "month_start",
            CUSTOMER_KEY,
            "monetary",
            f"{_segment_from_cuts('cuts', 'last_day', 'monetary')} AS segment",
            f"{_segment_from_cuts('cuts_before', *previous_totals)} AS previous_segment",
        )
    )


def segment_history(snapshots: DataFrame) -> DataFrame:
    """Aggregate :func:`monthly_segments` output into customers, revenue and new entrants per month and segment."""
    history = snapshots.groupBy("month_start", "segment").agg(
        *named_columns(
            n_customers="count(*)",
            revenue=money_sum("monetary"),
            n_entered="count_if(segment IS DISTINCT FROM previous_segment)",
        )
    )
    return in_order(history, "month_start", "segment")


def then_and_now(purchases: DataFrame, months_back: int = 6) -> DataFrame:
    """Return each scored customer's current segment and their segment as of an earlier cutoff date.

    The cutoff is ``months_back`` calendar months before the latest purchase. ``earlier_segment`` is null for
    customers with no paid purchase by the cutoff, and ``spent_since`` is null for those with none after it.
    Reads ``purchases`` twice.
    """
    on_or_before_cutoff = f"date({PURCHASED_AT}) <= add_months({literal(anchor_date(purchases))}, {-months_back})"
    totals = (
        purchases.filter("n_payments > 0")
        .groupBy(CUSTOMER_KEY)
        .agg(
            *named_columns(
                day_then=f"max({_DAY}) FILTER (WHERE {on_or_before_cutoff})",
                spent_then=cast_money(
                    f"sum(order_value) FILTER (WHERE {on_or_before_cutoff})"
                ),
                day_now=f"max({_DAY})",
                spent_now=cast_money("sum(order_value)"),
            )
        )
    )
    score_columns = {
        "r_then": "day_then",
        "m_then": "spent_then",
        "r_now": "day_now",
        "m_now": "spent_now",
    }
    return with_quantile_scores(
        materialize(totals, "then_and_now"), score_columns, N_SCORES
    ).selectExpr(
        CUSTOMER_KEY,
        f"{assign_segment('r_then', 'm_then')} AS earlier_segment",
        f"{assign_segment('r_now', 'm_now')} AS segment",
        "IF(day_now = day_then, NULL, spent_now - coalesce(spent_then, 0)) AS spent_since",
    )


def compute_segment_migration(transitions: DataFrame) -> DataFrame:
    """Count customers for each pair of earlier and current segments in :func:`then_and_now` output."""
    return (
        transitions.groupBy(
            *named_columns(
                from_segment=f"coalesce(earlier_segment, {literal(NOT_SCORED)})",
                to_segment="segment",
            )
        )
        .agg(*named_columns(n_customers="count(*)"))
        .selectExpr(
            "*", f"{share_of_total('n_customers', by=['from_segment'])} AS pct_of_from"
        )
    )


def compute_reactivation_rates(transitions: DataFrame) -> DataFrame:
    """Compute the reactivation rate and post-cutoff revenue per earlier segment from :func:`then_and_now` output."""
    return (
        transitions.filter("earlier_segment IS NOT NULL")
        .groupBy(*named_columns(segment="earlier_segment"))
        .agg(
            *named_columns(
                n_customers="count(*)",
                n_returned="count(spent_since)",
                pct_returned=percent("count(spent_since)", "count(*)"),
                revenue_since=money_sum("spent_since"),
            )
        )
    )
