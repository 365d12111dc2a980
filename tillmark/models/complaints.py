"""Estimate the effect of late delivery, early delivery and order size on the odds of a negative review."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.delivery.delays import aggregate_review_delays
from tillmark.functions.expressions import named_columns, stack
from tillmark.operators.reshaping import create_literal_table
from tillmark.schema import ITEMS
from tillmark.sources.scratch import materialize
from tillmark.sources.shop import Shop

REGRESSION_TERMS = {
    "log_days_late": "log1p(greatest(delay_days, 0))",
    "log_days_early": "log1p(greatest(-delay_days, 0))",
    "log_items": "log1p(coalesce(n_items, 0))",
}


def review_cells(shop: Shop) -> DataFrame:
    """Count total and negative reviews by delay and item count, as compact sufficient statistics for the regression."""
    item_counts = (
        shop.items.select(*ITEMS.key)
        .distinct()
        .groupBy("order_id")
        .agg(*named_columns(n_items="count(*)"))
    )
    return (
        aggregate_review_delays(shop.orders, shop.reviews)
        .filter("delay_days IS NOT NULL")
        .join(item_counts, "order_id", "left")
        .groupBy("delay_days", "n_items")
        .agg(*named_columns(n_reviews="sum(n_reviews)", n_negative="sum(n_negative)"))
    )


def fit_negative_review_model(counts: DataFrame) -> DataFrame:
    """Fit an unregularised logistic regression on :func:`review_cells` and return one row per term.

    Weighting each group by its review count gives exactly the same likelihood as fitting individual reviews.
    Coefficients are null unless both negative and non-negative reviews are present.
    """
    counts = materialize(counts, "review_cells")
    n_reviews, n_negative = counts.selectExpr(
        "coalesce(sum(n_reviews), 0)", "coalesce(sum(n_negative), 0)"
    ).first()
    coefficients = [None] * (1 + len(REGRESSION_TERMS))
    if 0 < n_negative < n_reviews:
        weighted_labels = stack(
            ["label", "weight"],
            [("1D", "n_negative"), ("0D", "n_reviews - n_negative")],
        )
        features = array_to_vector(
            F.expr(f"array({', '.join(REGRESSION_TERMS.values())})")
        ).alias("features")
        estimator = LogisticRegression(
            weightCol="weight", regParam=0, maxIter=200, tol=1e-14
        )
        model = estimator.fit(
            counts.select(features, F.expr(weighted_labels)).filter("weight > 0")
        )
        coefficients = [model.intercept, *map(float, model.coefficients)]
    terms = create_literal_table(
        counts.sparkSession,
        ["term", "estimate"],
        zip(["intercept", *REGRESSION_TERMS], coefficients),
    )
    return terms.selectExpr(
        "term",
        "double(estimate) AS coefficient",
        "exp(estimate) AS odds_ratio",
        f"{n_reviews}L AS n_reviews",
    )
