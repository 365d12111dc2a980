"""Category revenue by segment. Reports read the segment and category view and exclude untranslated products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillmark.functions.arithmetic import (
    cast_money,
    percent,
    position,
    ratio,
    share_of_total,
)
from tillmark.functions.expressions import is_in, literal, named_columns, over, stack
from tillmark.segmentation.rfm import AT_RISK, CHAMPIONS, LOST, NEW_CUSTOMERS, SEGMENTS

# The segments for the four combinations of high and low recency and monetary scores.
CONTRASTING_SEGMENTS = (CHAMPIONS, AT_RISK, NEW_CUSTOMERS, LOST)


def _segment_column_name(segment: str) -> str:
    return segment.lower().replace(" ", "_")


def _build_revenue_matrix(
    segment_categories: DataFrame, segments: Sequence[str]
) -> DataFrame:
    """Pivot category revenue into a ``total`` and one column per segment, null where the segment has no sales."""
    pivot_exprs = {
        _segment_column_name(
            name
        ): f"sum(revenue) FILTER (WHERE segment = {literal(name)})"
        for name in segments
    }
    return (
        segment_categories.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(*named_columns(total="sum(revenue)", **pivot_exprs))
    )


def _segment_share_expr(segment: str, places: int | None = None) -> str:
    column = _segment_column_name(segment)
    return percent(
        f"coalesce({column}, 0)", f"sum({column}) {over()}", places, half_even=True
    )


def compute_category_mix(
    segment_categories: DataFrame, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Compute each category's share of segment and overall revenue, filling missing combinations with 0."""
    segment_columns = [
        (literal(segment), _segment_column_name(segment)) for segment in segments
    ]
    segment_total = f"sum(revenue) {over(['segment'])}"
    return (
        _build_revenue_matrix(segment_categories, segments)
        .selectExpr("*", f"{share_of_total('total')} AS pct_overall")
        .selectExpr(
            "category", "pct_overall", stack(["segment", "revenue"], segment_columns)
        )
        .selectExpr("*", f"{segment_total} AS segment_total")
        .filter("segment_total IS NOT NULL")
        .selectExpr(
            "category",
            "segment",
            f"{cast_money('coalesce(revenue, 0)')} AS revenue",
            f"{percent('coalesce(revenue, 0)', 'segment_total')} AS pct_of_segment",
            "pct_overall",
        )
    )


def top_categories(
    segment_categories: DataFrame,
    k: int = 10,
    segments: Sequence[str] = CONTRASTING_SEGMENTS,
) -> DataFrame:
    """Return the top ``k`` categories by revenue, with their revenue share overall and in each of ``segments``."""
    return (
        _build_revenue_matrix(segment_categories, segments)
        .selectExpr(
            f"{position('total DESC, category')} AS position",
            "category",
            f"{share_of_total('total', places=1, half_even=True)} AS pct_total",
            *(
                f"{_segment_share_expr(segment, places=1)} AS pct_{_segment_column_name(segment)}"
                for segment in segments
            ),
        )
        .orderBy("position")
        .limit(k)
    )


def compute_category_value_tilt(segment_categories: DataFrame) -> DataFrame:
    """Compute each category's revenue per order and its revenue share in high-value and low-value segments.

    ``tilt`` is the high-value share divided by the low-value share. Categories well above 1 are upsell targets.
    """

    def revenue_expr(*segments: str) -> str:
        return f"sum(IF({is_in('segment', segments)}, revenue, 0))"

    return (
        segment_categories.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(
            *named_columns(
                revenue_per_order=ratio("sum(revenue)", "sum(n_orders)"),
                high=revenue_expr(CHAMPIONS, AT_RISK),
                low=revenue_expr(NEW_CUSTOMERS, LOST),
            )
        )
        .selectExpr(
            "category",
            "revenue_per_order",
            f"{share_of_total('high')} AS pct_of_high_value",
            f"{share_of_total('low')} AS pct_of_low_value",
        )
        .selectExpr("*", f"{ratio('pct_of_high_value', 'pct_of_low_value')} AS tilt")
    )
