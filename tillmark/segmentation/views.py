"""The four segmentation views used by the dashboard and ad hoc SQL."""

from functools import cached_property

from pyspark.sql import DataFrame

from tillmark.delivery.reviews import aggregate_reviews_by_order
from tillmark.functions.arithmetic import money_sum, percent, ratio
from tillmark.functions.expressions import any_of, is_in, named_columns
from tillmark.operators.joins import fits_broadcast, find_hot_keys, lookup_join
from tillmark.operators.reshaping import union_all, deduplicate
from tillmark.quality.products import get_product_categories
from tillmark.schema import ITEMS, CUSTOMER_KEY
from tillmark.segmentation.purchases import materialize_purchases
from tillmark.segmentation.rfm import SCORES, rfm_customer_segments
from tillmark.sources.shop import Shop


def compute_order_category_spend(
    items: DataFrame, categories: DataFrame, has_duplicates: bool = True
) -> DataFrame:
    """Sum item prices, excluding freight, into ``spend`` per order and ``category``, for known products only.

    Deduplication, aggregation and a downstream join on the order share one shuffle by order ID. Only hot keys
    (orders with very many rows, or very many duplicates of one row) are pre-aggregated before that shuffle.
    """

    def aggregate_spend(df: DataFrame) -> DataFrame:
        return (
            deduplicate(df, has_duplicates)
            .groupBy("order_id", "category")
            .agg(*named_columns(spend=money_sum("spend")))
        )

    item_spend = items.selectExpr(*ITEMS.key, "product_id", "price AS spend")
    categorized = lookup_join(item_spend, categories, "product_id").drop("product_id")
    if hot_orders := (
        {} if fits_broadcast(item_spend) else find_hot_keys(item_spend, "order_id")
    ):
        is_hot = any_of([is_in("order_id", hot_orders)])
        categorized = union_all(
            [
                categorized.filter(f"NOT {is_hot}"),
                aggregate_spend(categorized.filter(is_hot)),
            ]
        )
    return aggregate_spend(categorized.repartition("order_id"))


def build_segment_orders(segments: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return every purchase by a scored customer, paid or not, with that customer's segment."""
    joined = lookup_join(
        purchases.select("order_id", CUSTOMER_KEY),
        segments.select(CUSTOMER_KEY, "segment"),
        CUSTOMER_KEY,
    )
    return joined.select("order_id", "segment")


def segment_category_analysis(
    segments: DataFrame, purchases: DataFrame, category_spend: DataFrame
) -> DataFrame:
    """Return order count and item revenue per segment and category.

    ``category_spend`` is the output of :func:`compute_order_category_spend`. An order is counted in each of
    its categories and revenue excludes freight, so neither metric reconciles with the other views.
    """
    return (
        build_segment_orders(segments, purchases)
        .join(category_spend, "order_id")
        .groupBy("segment", "category")
        .agg(*named_columns(n_orders="count(*)", revenue=money_sum("spend")))
    )


def segment_satisfaction(
    segments: DataFrame, purchases: DataFrame, review_totals: DataFrame
) -> DataFrame:
    """Return mean score and share of negative reviews per segment, from :func:`aggregate_reviews_by_order` totals."""
    return (
        build_segment_orders(segments, purchases)
        .join(review_totals, "order_id")
        .groupBy("segment")
        .agg(
            *named_columns(
                avg_score=ratio("sum(score_sum)", "sum(n_reviews)", places=2),
                n_reviews="sum(n_reviews)",
                pct_negative=percent("sum(n_negative)", "sum(n_reviews)", places=1),
            )
        )
    )


def segment_geography(segments: DataFrame) -> DataFrame:
    """Return customer count and revenue per segment and state, attributed to each customer's latest state."""
    return segments.groupBy("segment", "customer_state").agg(
        *named_columns(n_customers="count(*)", revenue=money_sum("monetary"))
    )


class CustomerBase:
    """A shop's purchases and RFM scores, computed once and shared by downstream views and reports."""

    def __init__(self, shop: Shop):
        self.shop = shop
        self.purchases = materialize_purchases(shop)
        self.segments = (
            shop.table(SCORES)
            if SCORES in shop.published
            else rfm_customer_segments(self.purchases)
        )

    @cached_property
    def baskets(self) -> DataFrame:
        return compute_order_category_spend(
            self.shop.items, get_product_categories(self.shop), self.shop.has_copies
        )

    @cached_property
    def category_analysis(self) -> DataFrame:
        return segment_category_analysis(self.segments, self.purchases, self.baskets)

    @cached_property
    def satisfaction(self) -> DataFrame:
        review_totals = aggregate_reviews_by_order(
            self.shop.reviews, has_copies=self.shop.has_copies
        )
        return segment_satisfaction(self.segments, self.purchases, review_totals)

    @cached_property
    def geography(self) -> DataFrame:
        return segment_geography(self.segments)

    def views(self) -> dict[str, DataFrame]:
        """Return the four views, keyed by published name."""
        return {
            SCORES: self.segments,
            "segment_category_analysis": self.category_analysis,
            "segment_satisfaction": self.satisfaction,
            "segment_geography": self.geography,
        }


def register_views(shop: Shop) -> dict[str, DataFrame]:
    """Register the four views as temporary views in this session, replacing existing definitions."""
    views = CustomerBase(shop).views()
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views
