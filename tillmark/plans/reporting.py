"""Data profile and retention reports. Each publishes its sections as tables and derives a summary from them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillmark.delivery import delays
from tillmark.functions.expressions import literal, named_columns
from tillmark.operators.reshaping import order_by_list, concat_columns
from tillmark.profiling import fitness, orders, tables
from tillmark.quality.deliveries import Delivery
from tillmark.retention import cohorts, first_review
from tillmark.schema import CUSTOMER_KEY, RAW_TABLES, RECORD_TABLES
from tillmark.segmentation import categories, geography, reports
from tillmark.segmentation.checks import require_valid_scores
from tillmark.segmentation.purchases import DELIVERED, get_purchases
from tillmark.segmentation.rfm import SEGMENTS
from tillmark.segmentation.views import CustomerBase
from tillmark.session import run_concurrently
from tillmark.sources.scratch import materialize, temporary_tables
from tillmark.sources.shop import Shop
from tillmark.sources.snapshots import Snapshot

COLUMN_FITNESS = "column_fitness"
UNFIT_VALUES = "unfit_values"

SEGMENT_OVERVIEW_SQL = """
    WITH sizes AS (
        SELECT segment, sum(n_customers) AS n_customers, CAST(sum(revenue) AS DECIMAL(20, 2)) AS revenue
        FROM segment_geography
        GROUP BY segment
    ), loyalty AS (
        SELECT segment, count_if(is_repeat_customer) AS n_repeat
        FROM rfm_customer_segments
        GROUP BY segment
    ), favourites AS (
        SELECT segment, min_by(category, struct(-revenue, category)) AS top_category
        FROM segment_category_analysis
        WHERE category IS NOT NULL
        GROUP BY segment
    )
    SELECT segment, n_customers, revenue, n_repeat, avg_score, pct_negative, top_category
    FROM sizes
    LEFT JOIN loyalty USING (segment)
    LEFT JOIN segment_satisfaction USING (segment)
    LEFT JOIN favourites USING (segment)
"""


def query_segment_overview(spark: SparkSession) -> DataFrame:
    """Return one row per segment from the four SQL views, which must be registered in the session."""
    return order_by_list(spark.sql(SEGMENT_OVERVIEW_SQL), "segment", SEGMENTS)


def _publish(
    spark: SparkSession, sections: Mapping[str, DataFrame], output_dir: str
) -> Snapshot:
    draft = Snapshot.current(spark, output_dir).draft()
    draft.tables.clear()
    run_concurrently(spark, draft.replace, sections)
    return draft.publish()


def _build_profile_sections(shop: Shop) -> dict[str, DataFrame]:
    raw_tables = orders.get_raw_tables(shop)
    order_values = orders.materialize_order_values(shop)
    purchases = get_purchases(shop)
    return {
        "table_overview": tables.table_overview(raw_tables),
        "missing_by_column": tables.missing_by_column(raw_tables),
        "missing_delivery_by_status": orders.missing_delivery_by_status(shop.orders),
        "key_cardinality": orders.compute_identifier_cardinality(shop),
        "monthly_orders": orders.monthly_orders(shop.orders),
        "order_status_shares": orders.order_status_shares(shop.orders),
        "order_value_summary": orders.order_value_summary(order_values),
        "order_value_outliers": orders.order_value_outliers(
            order_values, shop.payments
        ),
        "order_value_histogram": orders.order_value_histogram(order_values),
        "orders_per_customer_shares": orders.orders_per_customer_shares(purchases),
    }


@temporary_tables()
def data_profile_report(shop: Shop, output_dir: str) -> DataFrame:
    """Profile the raw tables without modifying them, publish ten sections and return a one-row summary.

    Malformed CSV records and invalid values do not fail the job. The sections cover well-formed records, treating
    values that fail to cast as null. ``column_fitness`` and ``unfit_values`` report the parse and cast failures.
    """
    delivery = Delivery(shop, RAW_TABLES | RECORD_TABLES, keeps_text=False)
    parsed = run_concurrently(
        shop.spark, lambda name, _: delivery.records(name), RECORD_TABLES
    )
    sections = _build_profile_sections(delivery)
    if csv_tables := {
        name: records for name, records in parsed.items() if records is not None
    }:
        outcomes = materialize(
            fitness.count_cast_outcomes(fitness.count_values(csv_tables)), "outcomes"
        )
        sections |= {
            COLUMN_FITNESS: fitness.column_fitness(outcomes),
            UNFIT_VALUES: fitness.unfit_values(outcomes),
        }
    return _summarize_profile(_publish(shop.spark, sections, output_dir))


def _summarize_profile(report: Snapshot) -> DataFrame:
    metrics = {
        "table_overview": {
            "n_rows": "sum(n_rows)",
            "n_duplicate_rows": "sum(n_duplicate_rows)",
        },
        "missing_by_column": {"n_columns_with_missing": "count(*)"},
        "key_cardinality": {
            "n_persons": f"max(n_distinct) FILTER (WHERE column_name = {literal(CUSTOMER_KEY)})"
        },
        "monthly_orders": {
            "busiest_month": "min_by(month_start, struct(-n_orders, month_start))"
        },
        "order_status_shares": {
            "pct_delivered": f"max(pct_orders) FILTER (WHERE order_status = {literal(DELIVERED)})"
        },
        "order_value_summary": {"median_order_value": "max(p50)"},
        "order_value_outliers": {"pct_outliers": "max(pct_above)"},
        "orders_per_customer_shares": {
            "pct_one_time": "max(pct_customers) FILTER (WHERE basis = 'delivered' AND bucket = '1')"
        },
    }
    return concat_columns(
        *(
            report.read(name).agg(*named_columns(**exprs))
            for name, exprs in metrics.items()
        )
    )


def publish_retention_report(shop: Shop, output_dir: str) -> DataFrame:
    """Score customers once, validate the scores, publish thirteen sections and return summary metrics."""
    base = CustomerBase(shop)
    segments = base.segments
    require_valid_scores(segments, shop)

    outcomes = materialize(
        first_review.compute_first_review_outcomes(base.purchases, shop.reviews).drop(
            CUSTOMER_KEY
        ),
        "outcomes",
    )
    deliveries = delays.aggregate_review_delays(shop.orders, shop.reviews).drop(
        "order_id", "customer_id"
    )
    deliveries = materialize(deliveries, "deliveries")
    sections = {
        "score_balance": reports.score_balance(segments),
        "recency_histogram": reports.recency_histogram(segments),
        "monetary_histogram": reports.monetary_histogram(segments),
        "rfm_grid": reports.rfm_grid(segments),
        "segment_profile": reports.segment_profile(segments),
        "cohort_repeat_rate": cohorts.cohort_repeat_rate(
            cohorts.summarize_customer_orders(base.purchases)
        ),
        "repeat_by_first_review": first_review.repeat_by_first_review(outcomes),
        "first_review_chi_square": first_review.first_review_chi_square(outcomes),
        "segment_satisfaction": base.satisfaction,
        "reviews_by_delay": delays.reviews_by_delay(deliveries),
        "late_share": delays.late_share(deliveries),
        "state_revenue": geography.state_revenue(segments),
        "top_categories": categories.top_categories(base.category_analysis),
    }
    report = _publish(shop.spark, sections, output_dir)
    return concat_columns(
        reports.compute_rfm_totals(segments),
        report.read("late_share").select("pct_late"),
        report.read("first_review_chi_square").select("p_value", "cramers_v"),
    )
