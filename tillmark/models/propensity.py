"""Repeat-purchase propensity model for new customers, using only first-order features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tillmark.functions.dates import days_between
from tillmark.functions.expressions import literal, named_columns, over
from tillmark.models.training import (
    Metrics,
    is_held_out,
    load_model,
    log_bucket,
    publish_model,
    tokens,
)
from tillmark.operators.joins import lookup_join
from tillmark.operators.reshaping import create_literal_table
from tillmark.quality.products import get_product_categories
from tillmark.retention.cohorts import REPEAT_WINDOW_DAYS, summarize_customer_orders
from tillmark.schema import ITEMS, PAYMENTS, CUSTOMER_KEY
from tillmark.segmentation.purchases import anchor_date, get_purchases
from tillmark.sources.scratch import materialize
from tillmark.sources.shop import Shop

_N_FEATURES = 2**13
# Precision of the normal prior on each coefficient. It regularises rare tokens and matters less as the data grows.
_PRIOR_PRECISION = 10.0


def build_first_order_features(shop: Shop) -> DataFrame:
    """Build feature ``tokens`` from the items and payments of each customer's first order.

    The result also includes the purchase history columns needed for labelling.
    """
    items = shop.items.select(*ITEMS.key, "product_id", "price").distinct()
    item_features = (
        lookup_join(
            items,
            get_product_categories(shop),
            "product_id",
            "left",
            keys_from=shop.items,
        )
        .groupBy(*named_columns(first_order_id="order_id"))
        .agg(
            *named_columns(
                lead_category="min_by(category, order_item_id)",
                categories="sort_array(collect_set(category))",
                goods="sum(price)",
            )
        )
    )
    payment_features = shop.payments.groupBy(
        *named_columns(first_order_id="order_id")
    ).agg(
        *named_columns(
            lead_method=f"min_by(payment_type, {PAYMENTS.key[1]})",
            methods="sort_array(collect_set(payment_type))",
        )
    )
    tokens_expr = tokens(
        {
            "lead_category": "lead_category",
            "lead_method": "lead_method",
            "goods": log_bucket("goods"),
        },
        {"category": "categories", "method": "methods"},
    )
    return (
        summarize_customer_orders(get_purchases(shop, with_payments=False))
        .join(item_features, "first_order_id", "left")
        .join(payment_features, "first_order_id", "left")
        .selectExpr(
            CUSTOMER_KEY,
            f"{tokens_expr} AS tokens",
            "first_purchase",
            "days_to_second",
            "last_purchase",
        )
    )


def with_labels(features: DataFrame, days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Add ``held_out`` and the ``repeated`` label, which is null for customers observed for under ``days`` days."""
    has_full_window = f"{days_between('first_purchase', literal(anchor_date(features, 'last_purchase')))} >= {days}"
    return features.selectExpr(
        CUSTOMER_KEY,
        "tokens",
        f"{is_held_out(CUSTOMER_KEY)} AS held_out",
        f"IF({has_full_window}, coalesce(days_to_second <= {days}, false), NULL) AS repeated",
    )


def fit(labelled: DataFrame) -> PipelineModel:
    """Fit a logistic regression on labelled, non-holdout customers, grouping identical examples into weighted rows."""
    # A pseudo-count of 0.5 per class keeps the fit well defined when the data is empty or has only one class.
    prior = create_literal_table(
        labelled.sparkSession, ["label", "weight"], [(0.0, 0.5), (1.0, 0.5)]
    )
    examples = materialize(
        labelled.filter("NOT held_out AND repeated IS NOT NULL")
        .groupBy("tokens", *named_columns(label="double(repeated)"))
        .agg(*named_columns(weight="double(count(*))"))
        .union(prior.selectExpr("array()", "*")),
        "examples",
    )
    reg_param = _PRIOR_PRECISION / examples.selectExpr("sum(weight)").first()[0]
    stages = [
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=_N_FEATURES),
        LogisticRegression(
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=40,
            tol=1e-5,
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the repeat-purchase ``probability`` to the output of :func:`build_first_order_features`."""
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(features).select(*features.columns, probability)


def evaluate_holdout(predictions: DataFrame) -> Metrics:
    """Compute ROC AUC and the predicted and actual repeat rates for labelled holdout customers.

    For AUC, probabilities equal to four decimal places are treated as ties, which bounds the number of ROC points.
    """
    score_bins = (
        predictions.filter("held_out AND repeated IS NOT NULL")
        .groupBy(*named_columns(level="round(probability, 4)"))
        .agg(
            *named_columns(
                hits="count_if(repeated)",
                misses="count_if(NOT repeated)",
                expected="sum(probability)",
            )
        )
        .selectExpr("*", f"sum(misses) {over(order='level')} - misses / 2 AS outranked")
    )
    metrics = score_bins.agg(
        *named_columns(
            n_repeaters="sum(hits)",
            auc="try_divide(sum(hits * outranked), double(sum(hits)) * sum(misses))",
            mean_probability="sum(expected) / sum(hits + misses)",
            repeat_rate="sum(hits) / sum(hits + misses)",
        )
    )
    return metrics.first().asDict()


def train_repeat_propensity(shop: Shop, model_dir: str) -> DataFrame:
    """Fit the model, save it with its holdout metrics, and return each customer's label and probability."""
    labelled = with_labels(
        materialize(build_first_order_features(shop), "first_orders")
    )
    model = publish_model(
        shop.spark,
        fit(labelled),
        model_dir,
        lambda m: evaluate_holdout(score(m, labelled)),
    )
    return score(model, labelled).drop("tokens")


def predict_repeat_propensity(shop: Shop, model_dir: str) -> DataFrame:
    """Predict the repeat-purchase probability for every one-time buyer using the saved model."""
    features = build_first_order_features(shop).filter("days_to_second IS NULL")
    return score(load_model(shop.spark, model_dir), features).select(
        CUSTOMER_KEY, "first_purchase", "probability"
    )
