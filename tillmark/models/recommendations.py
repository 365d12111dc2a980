"""Recommend categories that a customer has not bought yet, using item-based collaborative filtering."""

import logging

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.expressions import named_columns
from tillmark.marketing.cross_sell import (
    list_category_names,
    collect_category_sets,
    co_purchases,
    get_valid_categories,
    get_purchased_categories,
)
from tillmark.models.training import Metrics, is_held_out
from tillmark.operators.joins import lookup_join
from tillmark.schema import CUSTOMER_KEY
from tillmark.segmentation.purchases import PURCHASED_AT, get_purchases
from tillmark.sources.scratch import materialize
from tillmark.sources.shop import Shop
from tillmark.sources.snapshots import Snapshot

logger = logging.getLogger(__name__)

CO_PURCHASES = "co_purchases"


def build_category_histories(shop: Shop) -> DataFrame:
    """Return each customer's input ``categories`` and the ``later`` categories reserved for evaluation.

    For holdout customers, only the first purchase is model input; the rest are used as ground truth.
    """
    order_baskets = (
        lookup_join(
            shop.items.select("order_id", "order_item_id", "product_id"),
            get_valid_categories(shop),
            "product_id",
        )
        .groupBy("order_id")
        .agg(*named_columns(basket="sort_array(collect_set(category))"))
    )
    return (
        get_purchases(shop, with_payments=False)
        .join(order_baskets, "order_id", "left")
        .selectExpr("*", "explode_outer(basket) AS category")
        .groupBy(CUSTOMER_KEY)
        .agg(
            *named_columns(
                held_out=is_held_out(CUSTOMER_KEY),
                at_first=f"min_by(basket, struct({PURCHASED_AT}, order_id))",
                ever="sort_array(collect_set(category))",
            )
        )
        .selectExpr(
            CUSTOMER_KEY,
            "held_out",
            "IF(held_out, at_first, ever) AS categories",
            "IF(held_out, array_except(ever, at_first), array()) AS later",
        )
        .filter("size(categories) > 0")
    )


def rank_candidate_categories(
    category_sets: DataFrame, matrix: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` ``recommended`` and ``popular`` new categories for each distinct set of ``categories``.

    A candidate's score is the sum, over the categories in the set, of the share of their buyers who also bought it,
    taken from the co-purchase ``matrix``. This gives one score vector per set. Ties are broken by popularity.
    """

    def top_k_expr(sort_keys: str) -> str:
        candidates = f"zip_with(candidates, scores, (candidate, score) -> struct({sort_keys}, candidate.to_category))"
        unpurchased = f"filter({candidates}, candidate -> NOT array_contains(categories, candidate.to_category))"
        return f"slice(sort_array({unpurchased}), 1, {k}).to_category"

    cells = (
        "sort_array(collect_list(struct(to_category, n_to, n_both / n_from AS share)))"
    )
    matrix_rows = (
        matrix.filter("n_to > 0")
        .groupBy("from_category")
        .agg(*named_columns(cells=cells))
    )
    exploded_sets = (
        category_sets.select("categories")
        .distinct()
        .selectExpr("*", "explode(categories) AS from_category")
    )
    scores = vector_to_array(Summarizer.normL1(array_to_vector(F.col("cells.share"))))
    return (
        lookup_join(exploded_sets, matrix_rows, "from_category")
        .groupBy("categories")
        .agg(scores.alias("scores"), *named_columns(candidates="any_value(cells)"))
        .select(
            "categories",
            *named_columns(
                recommended=top_k_expr("-round(score, 12), -candidate.n_to"),
                popular=top_k_expr("-candidate.n_to"),
            ),
        )
    )


def recommend(histories: DataFrame, matrix: DataFrame, k: int = 3) -> DataFrame:
    """Join the output of :func:`rank_candidate_categories` to each customer. Most category sets are widely shared."""
    join_key_expr = "to_json(categories) AS set_key"
    recommendations = rank_candidate_categories(histories, matrix, k).selectExpr(
        join_key_expr, "recommended", "popular"
    )
    return lookup_join(
        histories.selectExpr("*", join_key_expr),
        materialize(recommendations, "advice"),
        "set_key",
    ).drop("set_key")


def evaluate_holdout(recommendations: DataFrame) -> Metrics:
    """Compute model and popularity-baseline hit rates for holdout customers who later bought a new category."""
    metrics = recommendations.filter("size(later) > 0").agg(
        *named_columns(
            n_persons="count(*)",
            hit_rate="avg(int(arrays_overlap(later, recommended)))",
            popular_hit_rate="avg(int(arrays_overlap(later, popular)))",
        )
    )
    return metrics.first().asDict()


def train_category_recommendations(shop: Shop, model_dir: str) -> DataFrame:
    """Publish the co-purchase matrix with its holdout metrics, and return three recommendations per customer."""
    histories = materialize(build_category_histories(shop), "histories")
    draft = Snapshot.current(shop.spark, model_dir).draft()
    draft.replace(CO_PURCHASES, co_purchases(histories, list_category_names(shop)))
    recommendations = recommend(histories, draft.read(CO_PURCHASES))
    metrics = evaluate_holdout(recommendations)
    draft.publish(quality=metrics)
    logger.info(
        "saved the co-purchases to %s; on held-out persons: %s", model_dir, metrics
    )
    return _explode_recommendations(recommendations).select(
        CUSTOMER_KEY, "position", "held_out", "category"
    )


def predict_category_recommendations(shop: Shop, model_dir: str) -> DataFrame:
    """Recommend three categories per customer using the saved matrix and their full purchase history."""
    purchased_categories = get_purchased_categories(
        get_purchases(shop, with_payments=False), shop
    )
    matrix = Snapshot.current(shop.spark, model_dir).read(CO_PURCHASES)
    recommendations = recommend(
        materialize(collect_category_sets(purchased_categories), "histories"), matrix
    )
    return _explode_recommendations(recommendations).select(
        CUSTOMER_KEY, "position", "category"
    )


def _explode_recommendations(recommendations: DataFrame) -> DataFrame:
    ranked = recommendations.selectExpr(
        "*", "posexplode(recommended) AS (place, category)"
    )
    return ranked.selectExpr("*", "place + 1 AS position")
