"""Forecast each customer's six-month spend as repeat-purchase probability times spend conditional on returning.

Training uses features as of six months before the latest purchase, with subsequent spend as the target.
"""

import datetime as dt
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tillmark.functions.arithmetic import money_sum
from tillmark.functions.dates import days_between
from tillmark.functions.expressions import literal, named_columns
from tillmark.models import propensity
from tillmark.models.training import (
    Metrics,
    is_held_out,
    load_model,
    log_bucket,
    publish_model,
    tokens,
)
from tillmark.schema import CUSTOMER_KEY
from tillmark.segmentation.purchases import (
    PURCHASED_AT,
    anchor_date,
    materialize_purchases,
)
from tillmark.sources.scratch import materialize
from tillmark.sources.shop import Shop
from tillmark.sources.snapshots import Snapshot

FORECAST = "forecast"
HORIZON_MONTHS = 6

# Customers with more purchases are treated as resellers and excluded so they do not bias the spend estimate.
_IS_CONSUMER = "frequency <= 20"


class SpendModel(NamedTuple):
    """The mean order value and a factor that calibrates returning customers' baseline spend to actual spend."""

    mean_order: float
    factor: float = 1.0

    def if_returning(self) -> str:
        """Return SQL for conditional spend: smoothed mean order value times recent repeat orders (at least one)."""
        smoothed_order_value = f"(greatest(double(monetary), 0) + {literal(self.mean_order)}) / (frequency + 1)"
        return f"{literal(self.factor)} * {smoothed_order_value} * greatest(n_recent - 1, 1)"


def standings(
    purchases: DataFrame,
    first_orders: DataFrame,
    anchor: dt.date | None,
    months_back: int,
) -> DataFrame:
    """Build features for paying customers as of ``months_back`` months before ``anchor``, labelled with later spend."""

    def purchased_on_or_before(months_ago: int) -> str:
        return f"date({PURCHASED_AT}) <= add_months({literal(anchor)}, {-months_ago})"

    is_observed = purchased_on_or_before(months_back)
    cutoff_date = f"add_months({literal(anchor)}, {-months_back})"
    totals = (
        purchases.filter("n_payments > 0")
        .groupBy(CUSTOMER_KEY)
        .agg(
            *named_columns(
                recency=days_between(
                    f"max({PURCHASED_AT}) FILTER (WHERE {is_observed})", cutoff_date
                ),
                frequency=f"count_if({is_observed})",
                n_recent=f"count_if({is_observed} AND NOT {purchased_on_or_before(months_back + HORIZON_MONTHS)})",
                monetary=money_sum(f"IF({is_observed}, order_value, 0)"),
                repeated=f"any(NOT {is_observed})",
                actual_spend=money_sum(f"IF({is_observed}, 0, order_value)"),
            )
        )
        .filter("frequency > 0")
    )
    history_tokens = tokens(
        {
            "recency": log_bucket("recency / 30", 2),
            "frequency": log_bucket("frequency - 1"),
        }
    )
    return totals.join(
        first_orders.select(CUSTOMER_KEY, "tokens"), CUSTOMER_KEY
    ).selectExpr(
        *totals.columns,
        f"concat(tokens, {history_tokens}) AS tokens",
        f"{is_held_out(CUSTOMER_KEY)} AS held_out",
    )


def fit_spend_model(labelled_df: DataFrame) -> SpendModel:
    """Calibrate a spend model to the total spend of returning consumers in the training set."""
    consumers = labelled_df.filter(f"NOT held_out AND {_IS_CONSUMER}")
    baseline = SpendModel(
        consumers.selectExpr(
            "greatest(double(sum(monetary)) / sum(frequency), 0D)"
        ).first()[0]
    )
    factor = f"greatest(coalesce(try_divide(double(sum(actual_spend)), sum({baseline.if_returning()})), 1D), 0D)"
    return baseline._replace(
        factor=consumers.filter("repeated").selectExpr(factor).first()[0]
    )


def forecast(
    model: PipelineModel, spend_model: SpendModel, features: DataFrame
) -> DataFrame:
    """Add the repeat-purchase ``probability`` and ``expected_spend`` to the output of :func:`standings`."""
    return propensity.score(model, features).selectExpr(
        "*", f"probability * {spend_model.if_returning()} AS expected_spend"
    )


def held_out_quality(predictions: DataFrame) -> Metrics:
    """Compute holdout propensity metrics, plus total expected and actual spend excluding resellers."""
    totals = named_columns(
        expected_spend="sum(expected_spend)", actual_spend="double(sum(actual_spend))"
    )
    spend = predictions.filter(f"held_out AND {_IS_CONSUMER}").agg(*totals)
    return propensity.evaluate_holdout(predictions) | spend.first().asDict()


def train_customer_value(shop: Shop, model_dir: str) -> DataFrame:
    """Publish the model, its holdout metrics and the ``forecast`` table, and return the six-month backtest."""
    purchases = materialize_purchases(shop, without=["order_id", "customer_state"])
    first_orders = materialize(
        propensity.build_first_order_features(shop), "first_orders"
    )
    anchor = anchor_date(purchases)
    labelled_df = materialize(
        standings(purchases, first_orders, anchor, HORIZON_MONTHS), "standings"
    )
    spend_model = fit_spend_model(labelled_df)
    model = publish_model(
        shop.spark,
        propensity.fit(labelled_df),
        model_dir,
        lambda m: held_out_quality(forecast(m, spend_model, labelled_df)),
        spend=spend_model,
    )
    draft = Snapshot.current(shop.spark, model_dir).draft()
    draft.replace(
        FORECAST,
        _predict_customer_value(
            model, spend_model, standings(purchases, first_orders, anchor, 0)
        ),
    )
    draft.publish()
    return forecast(model, spend_model, labelled_df).selectExpr(
        CUSTOMER_KEY,
        "held_out",
        "repeated AS returned",
        "actual_spend",
        "probability",
        "expected_spend",
    )


def predict_customer_value(shop: Shop, model_dir: str) -> DataFrame:
    """Forecast spend for the six months after the shop's latest purchase using the saved model."""
    model = load_model(shop.spark, model_dir)
    purchases = materialize_purchases(shop)
    spend_model = SpendModel(*Snapshot.current(shop.spark, model_dir).progress["spend"])
    first_orders = propensity.build_first_order_features(shop)
    return _predict_customer_value(
        model,
        spend_model,
        standings(purchases, first_orders, anchor_date(purchases), 0),
    )


def _predict_customer_value(
    model: PipelineModel, spend_model: SpendModel, features: DataFrame
) -> DataFrame:
    return forecast(model, spend_model, features).select(
        CUSTOMER_KEY, "probability", "expected_spend"
    )
