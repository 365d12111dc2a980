"""Reports on segment size and value, computed from the scored customers."""

from pyspark.sql import DataFrame

from tillmark.functions.arithmetic import (
    money_sum,
    percent,
    position,
    ratio,
    share_of_total,
)
from tillmark.functions.binning import geometric_edges
from tillmark.functions.expressions import is_in, literal, named_columns, over, stack
from tillmark.operators.distributions import compute_equal_width_histogram, histogram
from tillmark.operators.ranking import (
    compute_cumulative_counts,
    compute_exact_percentiles,
    quantile_from_counts,
)
from tillmark.operators.reshaping import order_by_list
from tillmark.segmentation.rfm import AT_RISK, CHAMPIONS, N_SCORES, SEGMENTS

RECENCY_BINS = 40
MONETARY_EDGES = geometric_edges(9, 14_000, bins=49)

# These segments account for most of the revenue, so marketing prioritizes them.
PRIORITY_SEGMENTS = (CHAMPIONS, AT_RISK)

_SUMMARY_AGGREGATES = {
    "n_customers": "count(*)",
    "revenue": money_sum("monetary"),
    "n_repeat": "count_if(is_repeat_customer)",
}


def compute_rfm_totals(segments: DataFrame) -> DataFrame:
    """Return a single row with the customer count, total revenue and revenue concentration metrics."""

    def share_of_customers(condition: str) -> str:
        return percent(f"count_if({condition})", "count(*)")

    def share_of_revenue(condition: str) -> str:
        return percent(f"sum(IF({condition}, monetary, 0))", "sum(monetary)")

    is_priority = is_in("segment", PRIORITY_SEGMENTS)
    return segments.agg(
        *named_columns(
            n_customers="count(*)",
            revenue=money_sum("monetary"),
            pct_one_time=share_of_customers("frequency = 1"),
            pct_revenue_top_fifth=share_of_revenue(f"m_score = {N_SCORES}"),
            pct_customers_priority=share_of_customers(is_priority),
            pct_revenue_priority=share_of_revenue(is_priority),
            n_at_risk=f"count_if(segment = {literal(AT_RISK)})",
        )
    )


def summarize_segments(segments: DataFrame) -> DataFrame:
    """Return customer count, revenue and repeat rate per segment, sorted by revenue descending."""
    return (
        segments.groupBy("segment")
        .agg(*named_columns(**_SUMMARY_AGGREGATES))
        .selectExpr(
            f"{position('revenue DESC, segment')} AS position",
            "segment",
            "n_customers",
            f"{share_of_total('n_customers', places=1)} AS pct_customers",
            f"{ratio('revenue', 'n_customers', places=2)} AS avg_monetary",
            "revenue",
            f"{share_of_total('revenue', places=1)} AS pct_revenue",
            f"{percent('n_repeat', 'n_customers', places=1)} AS pct_repeat",
        )
        .orderBy("position")
    )


def segment_profile(segments: DataFrame) -> DataFrame:
    """Return summary statistics for each of the six segments, with exact medians."""
    # Recency has low cardinality (one value per day), so the built-in median's buffer stays small; spend does not.
    summary = segments.groupBy("segment").agg(
        *named_columns(**_SUMMARY_AGGREGATES, median_recency="median(recency)")
    )
    median_spend = compute_exact_percentiles(
        segments, "monetary", {"median_monetary": 0.5}, by=["segment"]
    )
    profile = summary.join(median_spend, "segment", "left").selectExpr(
        "segment",
        "n_customers",
        "median_recency",
        f"{ratio('revenue', 'n_customers')} AS avg_monetary",
        "double(median_monetary) AS median_monetary",
        f"{percent('n_repeat', 'n_customers')} AS pct_repeat",
        "revenue",
        f"{share_of_total('n_customers')} AS pct_customers",
        f"{share_of_total('revenue')} AS pct_revenue",
    )
    return order_by_list(profile, "segment", SEGMENTS)


def compute_frequency_distribution(segments: DataFrame) -> DataFrame:
    """Count customers by their exact number of paid orders."""
    return (
        segments.groupBy("frequency")
        .agg(*named_columns(n_customers="count(*)"))
        .selectExpr("*", f"{share_of_total('n_customers', places=2)} AS pct_customers")
        .orderBy("frequency")
    )


def score_balance(segments: DataFrame) -> DataFrame:
    """Count customers at each recency and monetary score. Barring ties, each score should have 20%."""

    def share(count_col: str) -> str:
        return f"IF({count_col} > 0, {share_of_total(count_col, places=1, half_even=True)}, NULL)"

    return (
        segments.selectExpr(
            stack(["is_recency", "score"], [("true", "r_score"), ("false", "m_score")])
        )
        .groupBy("score")
        .agg(*named_columns(n_r="count_if(is_recency)", n_m="count_if(NOT is_recency)"))
        .selectExpr(
            "score",
            "n_r",
            f"{share('n_r')} AS pct_r",
            "n_m",
            f"{share('n_m')} AS pct_m",
        )
        .orderBy("score")
    )


def recency_histogram(segments: DataFrame) -> DataFrame:
    """Return an equal-width histogram of customers by days since their last purchase."""
    return compute_equal_width_histogram(
        segments, "recency", RECENCY_BINS
    ).withColumnRenamed("n", "n_customers")


def monetary_histogram(segments: DataFrame) -> DataFrame:
    """Return a log-scale histogram of customers by total spend."""
    return histogram(segments, "monetary", MONETARY_EDGES).withColumnRenamed(
        "n", "n_customers"
    )


def rfm_grid(segments: DataFrame) -> DataFrame:
    """Return customer count and revenue for each non-empty cell of the recency by monetary score grid."""
    return (
        segments.groupBy("r_score", "m_score", "segment")
        .agg(*named_columns(n_customers="count(*)", revenue=money_sum("monetary")))
        .selectExpr("*", f"{share_of_total('revenue')} AS pct_revenue")
    )


def pivot_grid(grid: DataFrame) -> DataFrame:
    """Pivot :func:`rfm_grid` on monetary score for a heat map, ranking the highest recency score first."""
    metrics = ("pct_revenue", "n_customers", "segment")
    scores = list(range(1, N_SCORES + 1))
    return (
        grid.groupBy("r_score")
        .pivot("m_score", scores)
        .agg(*named_columns(**{metric: f"max({metric})" for metric in metrics}))
        .selectExpr(
            f"{position('r_score DESC')} AS position",
            "r_score",
            *(
                f"`{score}_{metric}` AS {metric}_m{score}"
                for metric in metrics
                for score in scores
            ),
        )
    )


def compute_revenue_concentration(segments: DataFrame) -> DataFrame:
    """Return each exact spend percentile's customer count, revenue and the revenue share at or above it."""
    cumulative_revenue = f"sum(revenue) {over(order='spend_percentile DESC')}"
    return (
        compute_cumulative_counts(segments, "monetary")
        .groupBy(*named_columns(spend_percentile=quantile_from_counts(100)))
        .agg(
            *named_columns(
                n_customers="sum(n)",
                min_monetary="min(value)",
                max_monetary="max(value)",
                revenue=money_sum("value * n"),
            )
        )
        .selectExpr(
            "*",
            f"{percent(cumulative_revenue, f'sum(revenue) {over()}')} AS pct_revenue_at_or_above",
        )
        .orderBy("spend_percentile")
    )
