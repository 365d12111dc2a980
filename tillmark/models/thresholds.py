"""Grid search for segment thresholds that separate customers better than the quintile rules.

The rules split recency and spend into low, middle and high bands at the 40th and 60th percentiles.
The search keeps the six segments and varies those four thresholds in steps of 5% to maximise the explained
variance of standardised recency and log spend. One pass aggregates the customers into sufficient statistics on
a 20 by 20 grid, from which the objective is computed exactly for every candidate.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillmark.functions.arithmetic import percent
from tillmark.functions.binning import cut
from tillmark.functions.expressions import literal, named_columns, over, stack
from tillmark.models.clustering import Scaling
from tillmark.models.training import is_held_out
from tillmark.operators.ranking import with_quantile_scores
from tillmark.schema import CUSTOMER_KEY
from tillmark.segmentation.rfm import SEGMENTS, assign_segment, find_segment
from tillmark.sources.scratch import materialize

GRID_STEPS = 20

# Representative scores for the low, middle and high bands, used to apply the segment rules.
_BAND_SCORES = (1, 3, 5)


class Thresholds(NamedTuple):
    """The last grid step of the low and middle bands on each axis. Higher steps indicate better customers."""

    recency: tuple[int, int]
    monetary: tuple[int, int]


BASELINE_THRESHOLDS = Thresholds(recency=(8, 12), monetary=(8, 12))


def aggregate_grid(customers: DataFrame) -> DataFrame:
    """Aggregate customer counts, feature sums and cell bounds by recency step, spend step and ``held_out``."""
    scaled_df = Scaling.fit(customers).apply(customers)
    return (
        with_quantile_scores(
            scaled_df, {"r_step": "-recency", "m_step": "monetary"}, GRID_STEPS
        )
        .groupBy("r_step", "m_step", *named_columns(held_out=is_held_out(CUSTOMER_KEY)))
        .agg(
            *named_columns(
                n="count(*)",
                x="sum(x)",
                y="sum(y)",
                squares="sum(x * x + y * y)",
                max_recency="max(recency)",
                min_monetary="min(monetary)",
            )
        )
    )


def find_best_thresholds(grid: DataFrame) -> Thresholds:
    """Return the thresholds that maximise explained variance on the training rows of :func:`aggregate_grid`."""
    cells = np.zeros((3, GRID_STEPS, GRID_STEPS))
    for cell in grid.filter("NOT held_out").collect():
        cells[:, cell.r_step - 1, cell.m_step - 1] = cell.n, cell.x, cell.y

    cut_pairs = list(combinations(range(1, GRID_STEPS), 2))
    steps = np.arange(1, GRID_STEPS + 1)
    # One-hot mappings from step to band for each pair of cut points, and from band pair to segment.
    in_band = np.array(
        [np.eye(len(_BAND_SCORES))[np.searchsorted(pair, steps)] for pair in cut_pairs]
    )
    in_segment = np.array(
        [
            [[find_segment(r, m) == s for s in SEGMENTS] for m in _BAND_SCORES]
            for r in _BAND_SCORES
        ]
    )
    # Sum the cells (r, m) through bands (a, b) into segments s, for all recency cuts p and spend cuts q.
    n, x, y = np.einsum(
        "vrm,pra,qmb,abs->vpqs", cells, in_band, in_band, in_segment, optimize=True
    )
    explained = ((x**2 + y**2) / np.maximum(n, 1)).sum(axis=-1)
    recency_idx, monetary_idx = np.unravel_index(explained.argmax(), explained.shape)
    return Thresholds(cut_pairs[recency_idx], cut_pairs[monetary_idx])


def compare_thresholds(grid: DataFrame, candidates: dict[str, Thresholds]) -> DataFrame:
    """Report each candidate's thresholds in days and spend, with its training and holdout explained variance."""
    bands = [
        (
            literal(name),
            cut("r_step", thresholds.recency, _BAND_SCORES),
            cut("m_step", thresholds.monetary, _BAND_SCORES),
        )
        for name, thresholds in candidates.items()
    ]
    bounds = {
        "recent_up_to_days": "max(IF(r_score = 5, max_recency, NULL))",
        "lapsed_after_days": "max(IF(r_score >= 3, max_recency, NULL))",
        "middle_spend_from": "min(IF(m_score >= 3, min_monetary, NULL))",
        "high_spend_from": "min(IF(m_score = 5, min_monetary, NULL))",
    }
    mean_correction = "(pow(sum(x), 2) + pow(sum(y), 2)) / sum(n)"
    return (
        grid.selectExpr("*", stack(["rule_set", "r_score", "m_score"], bands))
        .select(
            "*",
            *named_columns(
                **{
                    name: f"{bound} {over(['rule_set'])}"
                    for name, bound in bounds.items()
                }
            ),
        )
        .groupBy(
            "rule_set", *bounds, "held_out", *named_columns(segment=assign_segment())
        )
        .agg(*named_columns(n="sum(n)", x="sum(x)", y="sum(y)", squares="sum(squares)"))
        .groupBy("rule_set", *bounds, "held_out")
        .agg(
            *named_columns(
                pct=percent(
                    f"sum((x * x + y * y) / n) - {mean_correction}",
                    f"sum(squares) - {mean_correction}",
                )
            )
        )
        .groupBy("rule_set", *bounds)
        .agg(
            *named_columns(
                pct_explained="max(pct) FILTER (WHERE NOT held_out)",
                pct_explained_held_out="max(pct) FILTER (WHERE held_out)",
            )
        )
    )


def tune_segment_thresholds(customers: DataFrame) -> DataFrame:
    """Tune thresholds on the ``recency`` and ``monetary`` columns and compare them with the baseline."""
    grid = materialize(aggregate_grid(customers), "threshold_grid")
    return compare_thresholds(
        grid, {"hand_chosen": BASELINE_THRESHOLDS, "tuned": find_best_thresholds(grid)}
    )
