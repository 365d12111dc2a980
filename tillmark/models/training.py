"""Shared training utilities: holdout split, feature tokens and model persistence."""

import logging
from collections.abc import Callable, Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillmark.functions.expressions import is_in
from tillmark.sources.snapshots import Snapshot

logger = logging.getLogger(__name__)

_MODEL = "model"

Metrics = dict[str, float | None]

# IDs are random hexadecimal strings, so these trailing digits give a deterministic 25% holdout.
HELD_OUT_DIGITS = ("0", "1", "2", "3")


def is_held_out(id_column: str) -> str:
    """Return a SQL predicate that is true for rows in the holdout set."""
    return is_in(f"right({id_column}, 1)", HELD_OUT_DIGITS)


def log_bucket(amount: str, steps_per_doubling: int = 1) -> str:
    """Return a SQL expression for an amount's log-scale bucket. Nulls are preserved and negatives count as 0."""
    return (
        f"floor({steps_per_doubling} * log2(1 + IF({amount} < 0, 0, double({amount}))))"
    )


def tokens(
    scalar_features: Mapping[str, str], array_features: Mapping[str, str] | None = None
) -> str:
    """Build a SQL array of ``name=value`` tokens: one per scalar feature and one per array feature element.

    Feature hashing needs no fitted vocabulary, and a missing or unseen value is simply another token.
    """
    scalar_tokens = ", ".join(
        f"concat('{name}=', coalesce(string({value}), '?'))"
        for name, value in scalar_features.items()
    )
    array_tokens = (
        f"transform(coalesce({elements}, array('?')), element -> concat('{name}=', element))"
        for name, elements in (array_features or {}).items()
    )
    return f"concat({', '.join([f'array({scalar_tokens})', *array_tokens])})"


def publish_model(
    spark: SparkSession,
    model: PipelineModel,
    model_dir: str,
    evaluate: Callable[[PipelineModel], Metrics],
    **metadata: object,
) -> PipelineModel:
    """Save, reload and ``evaluate`` a model, publish it with its holdout metrics, and return the reloaded copy.

    Reloading ensures the metrics describe exactly what scoring jobs will load; they use the previous model until
    this one is published. Any ``metadata``, such as model constants, is published in the same commit.
    """
    draft = Snapshot.current(spark, model_dir).draft()
    path = draft.new_path(_MODEL)
    model.save(path)
    saved_model = PipelineModel.load(path)
    metrics = evaluate(saved_model)
    draft.attach(_MODEL, StructType(), [path])
    draft.publish(quality=metrics, **metadata)
    logger.info("saved a model to %s; on held-out rows: %s", model_dir, metrics)
    return saved_model


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest model published by :func:`publish_model`."""
    return PipelineModel.load(Snapshot.current(spark, model_dir).path(_MODEL))
