"""Delivery time estimates calibrated to a 90% service level.

The spread of delivery times is proportional to their duration, so a regression predicts log delivery time from
features known at purchase. A single margin, the residual quantile at the service level, is added to get the estimate.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tillmark.delivery.delays import DELIVERED_AT
from tillmark.delivery.logistics import get_known_states
from tillmark.functions.dates import days_between
from tillmark.functions.expressions import literal, named_columns
from tillmark.models.training import (
    Metrics,
    is_held_out,
    load_model,
    log_bucket,
    publish_model,
    tokens,
)
from tillmark.operators.joins import lookup_join
from tillmark.schema import ITEMS
from tillmark.segmentation.purchases import OPEN_STATUSES, PURCHASED_AT, filter_orders
from tillmark.sources.scratch import cached, materialize
from tillmark.sources.shop import Shop

SERVICE_LEVEL = 0.9

_N_FEATURES = 2**13
# Regularisation strength: each token's coefficient is shrunk as if this many extra orders had shown no effect.
_PRIOR_ORDERS = 30.0


def with_order_features(orders: DataFrame, shop: Shop) -> DataFrame:
    """Add feature ``tokens`` for route, season, size and freight. Expects one row per order.

    An order is complete only when its last shipment arrives, so the highest-freight shipment determines its origin.
    """
    items = shop.items.select(
        *ITEMS.key, "seller_id", "freight_value", "shipping_limit_date"
    ).distinct()
    shipment_stats = (
        lookup_join(
            items,
            get_known_states(shop.sellers, "seller"),
            "seller_id",
            "left",
            keys_from=shop.items,
        )
        .groupBy("order_id")
        .agg(
            *named_columns(
                dearest="max(struct(freight_value, seller_state))",
                n_items="count(*)",
                several_sellers="min(seller_id) <> max(seller_id)",
                ship_by="max(shipping_limit_date)",
            )
        )
    )
    tokens_expr = tokens(
        {
            "origin": "dearest.seller_state",
            "destination": "customer_state",
            "route": "concat(dearest.seller_state, '>', customer_state)",
            "local": "dearest.seller_state = customer_state",
            "month": f"month({PURCHASED_AT})",
            "items": log_bucket("n_items", 2),
            "several_sellers": "several_sellers",
            "freight": log_bucket("dearest.freight_value", 4),
            "handling": log_bucket(days_between(PURCHASED_AT, "ship_by"), 4),
        }
    )
    joined = orders.join(shipment_stats, "order_id", "left")
    enriched = lookup_join(
        joined,
        get_known_states(shop.customers, "customer"),
        "customer_id",
        "left",
        shop.orders,
    )
    return enriched.selectExpr(*orders.columns, f"{tokens_expr} AS tokens")


def build_delivery_dataset(shop: Shop) -> DataFrame:
    """Return ``held_out``, ``actual_days`` and ``tokens`` for each delivered order with a non-negative duration."""
    orders = (
        filter_orders(shop.orders, [PURCHASED_AT, DELIVERED_AT])
        .select(
            "order_id",
            "customer_id",
            PURCHASED_AT,
            *named_columns(actual_days=days_between(PURCHASED_AT, DELIVERED_AT)),
        )
        .filter("actual_days >= 0")
    )
    return with_order_features(orders, shop).selectExpr(
        "order_id", f"{is_held_out('order_id')} AS held_out", "actual_days", "tokens"
    )


def aggregate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Group identical examples from :func:`build_delivery_dataset` into rows with a count ``n``.

    This keeps the training cost from scaling with the number of orders.
    """
    return deliveries.groupBy("held_out", "tokens", "actual_days").agg(
        *named_columns(n="count(*)")
    )


def _build_promised_days_transformer(days_expr: str) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {days_expr} AS promised_days FROM __THIS__"
    )


def fit(training: DataFrame, service_level: float = SERVICE_LEVEL) -> PipelineModel:
    """Fit a model that adds ``promised_days`` to rows with ``tokens``.

    Expects the output of :func:`aggregate_deliveries`. If it is empty, the model always predicts 0.
    """
    (n_orders,) = training.selectExpr("sum(n)").first()
    if not n_orders:
        return PipelineModel([_build_promised_days_transformer("0D")])
    hasher = HashingTF(inputCol="tokens", outputCol="features", numFeatures=_N_FEATURES)
    estimator = LinearRegression(
        weightCol="n",
        regParam=_PRIOR_ORDERS / n_orders,
        standardization=False,
        solver="l-bfgs",
        maxIter=25,
        tol=1e-4,
    )
    with cached(
        hasher.transform(training).selectExpr(
            "features", "log1p(actual_days) AS label", "n"
        )
    ) as examples:
        model = estimator.fit(examples)
        # Round residuals up to three decimals so that percentile() buffers only a few thousand distinct values.
        residuals = model.transform(examples).selectExpr(
            "ceil(1000 * (label - prediction)) / 1000 AS error", "n"
        )
        (margin,) = residuals.selectExpr(
            f"percentile(error, {service_level}D, n)"
        ).first()
    # Round so that floating-point error in the inverse log transform does not turn 7 days into 6.999...
    days_expr = f"round(greatest(expm1(prediction + {literal(margin)}), 0D), 6)"
    return PipelineModel([hasher, model, _build_promised_days_transformer(days_expr)])


def evaluate_holdout(
    predictions: DataFrame, service_level: float = SERVICE_LEVEL
) -> Metrics:
    """Compute holdout coverage and pinball loss, along with the loss of a constant baseline.

    Expects the output of :func:`aggregate_deliveries` with ``promised_days`` added.
    """

    def weighted_mean(expr: str) -> str:
        return f"sum(n * {expr}) / sum(n)"

    def pinball_loss(estimate: str) -> str:
        return weighted_mean(
            f"(actual_days - {estimate}) * ({service_level}D - int(actual_days < {estimate}))"
        )

    (baseline,) = (
        predictions.filter("NOT held_out")
        .selectExpr(f"percentile(actual_days, {service_level}D, n)")
        .first()
    )
    metrics = predictions.filter("held_out").agg(
        *named_columns(
            n_orders="sum(n)",
            coverage=weighted_mean("int(actual_days <= promised_days)"),
            pinball_loss=pinball_loss("promised_days"),
            flat_pinball_loss=pinball_loss(literal(baseline)),
        )
    )
    return metrics.first().asDict()


def train_delivery_estimates(shop: Shop, model_dir: str) -> DataFrame:
    """Fit the model, save it with its holdout metrics, and return the estimate for every past delivery."""
    deliveries = materialize(build_delivery_dataset(shop), "deliveries")
    counts = materialize(aggregate_deliveries(deliveries), "delivery_tally")
    fitted_model = fit(counts.filter("NOT held_out"))
    model = publish_model(
        shop.spark,
        fitted_model,
        model_dir,
        lambda m: evaluate_holdout(m.transform(counts)),
    )
    return model.transform(deliveries).select(
        "order_id", "held_out", "actual_days", "promised_days"
    )


def predict_delivery_estimates(shop: Shop, model_dir: str) -> DataFrame:
    """Predict the promised delivery days and date for every open order using the saved model."""
    open_orders = filter_orders(shop.orders, [PURCHASED_AT], OPEN_STATUSES)
    features = with_order_features(
        open_orders.select("order_id", "customer_id", PURCHASED_AT), shop
    )
    promised_date = (
        f"date_add(date({PURCHASED_AT}), int(ceil(promised_days))) AS promised_date"
    )
    return (
        load_model(shop.spark, model_dir)
        .transform(features)
        .selectExpr("order_id", "promised_days", promised_date)
    )
