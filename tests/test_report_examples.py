"""Small hand-calculated test cases for reports not covered by the 14-order worked example."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows
from tillmark.delivery.logistics import delivery_stage_times
from tillmark.marketing.audiences import build_champion_watchlist
from tillmark.marketing.experiments import compute_min_detectable_uplift
from tillmark.operators.reshaping import create_literal_table
from tillmark.profiling.orders import compute_month_coverage
from tillmark.schema import ORDERS, CUSTOMER_KEY
from tillmark.segmentation.categories import compute_category_value_tilt


def test_watchlist_derives_recency_threshold_from_all_segments(spark):
    # The highest recency with r_score 4 is 300 days and comes from the New Customers segment.
    segments = create_literal_table(
        spark,
        [CUSTOMER_KEY, "customer_state", "recency", "monetary", "r_score", "segment"],
        [
            ("today", "SP", 0, 900, 5, "Champions"),
            ("safe", "SP", 270, 800, 4, "Champions"),
            ("slipping", "RJ", 271, 700, 4, "Champions"),
            ("boundary", "MG", 300, 10, 4, "New Customers"),
            ("beyond", "MG", 301, 999, 3, "Potential Loyalists"),
        ],
    )
    assert build_champion_watchlist(segments).collect() == [
        ("slipping", "RJ", 271, 700, 30)
    ]


def test_min_detectable_uplift_matches_normal_approximation(spark):
    # A 90/10 split of 10,000 has effective size 900, so a 10% rate has standard error sqrt(10 * 90 / 900) = 1 point.
    rates = create_literal_table(
        spark,
        ["segment", "n_customers", "pct_returned"],
        [("a", 10_000, 10.0), ("b", 50, 0.0)],
    )
    assert [
        row.detectable_points for row in compute_min_detectable_uplift(rates).collect()
    ] == [
        pytest.approx(1.95996 + 0.84162, abs=1e-4),
        None,
    ]


def test_category_value_tilt_compares_revenue_shares_of_high_and_low_spenders(spark):
    category_sales = [
        ("Champions", "watches", 1, 200),
        ("At Risk", "watches", 1, 100),
        ("Lost", "watches", 2, 20),
        ("Champions", "socks", 5, 100),
        ("New Customers", "socks", 4, 60),
        ("Need Attention", "socks", 1, 40),
        ("Champions", None, 1, 999),
    ]
    rows = [(*row[:3], Decimal(row[3])) for row in category_sales]
    result = compute_category_value_tilt(
        create_literal_table(
            spark, ["segment", "category", "n_orders", "revenue"], rows
        )
    )
    assert_same_rows(
        result.collect(),
        [("watches", 80.0, 75.0, 25.0, 3.0), ("socks", 20.0, 25.0, 75.0, 1 / 3)],
    )


def test_delivery_stage_times_compare_late_and_on_time_orders(spark):
    def order_row(order_id, *days):
        return (
            order_id,
            "c",
            "delivered",
            *(day and dt.datetime(2024, 1, day) for day in days),
        )

    # Day of month for purchase, approval, carrier handoff, delivery and estimated delivery.
    rows = [
        order_row("a", 1, 2, 3, 5, 10),
        order_row("b", 1, 2, 5, 9, 10),
        order_row("late", 1, 2, 12, 16, 10),
    ]
    orders = spark.createDataFrame(
        [*rows, rows[0], order_row("gap", 1, None, 20, 30, 10)], ORDERS.ddl
    )
    assert [row[2:] for row in delivery_stage_times(orders).collect()] == [
        (1, 1, 0),
        (2, 10, 8),
        (3, 4, 1),
    ]


def test_empty_and_sparse_months_are_flagged_as_partial(spark):
    # A complete month needs orders on 90% of its days. 27 days is enough for February (26.1 of 29) but not for March.
    days = [dt.datetime(2023, 12, 31)] * 2 + [
        dt.datetime(2024, m, day) for m in (2, 3) for day in range(1, 28)
    ]
    orders = create_literal_table(
        spark, ["order_purchase_timestamp"], [(day,) for day in days]
    )
    assert sorted(compute_month_coverage(orders).collect()) == [
        (dt.date(2023, 12, 1), 2, 1, True),
        (dt.date(2024, 1, 1), 0, 0, True),
        (dt.date(2024, 2, 1), 27, 27, False),
        (dt.date(2024, 3, 1), 27, 27, True),
    ]
