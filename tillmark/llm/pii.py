"""Detect and redact PII in a single scan using built-in functions, without a shuffle.

Four strict formats are always redacted. In addition, permissive patterns generate overlapping candidate spans.
Boosted trees score each one from its format and context, and a calibrated threshold is applied per PII kind.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.expressions import case_when, literal, named_columns
from tillmark.llm import boosted_trees
from tillmark.llm.pii_candidates import (
    FEATURES,
    KINDS,
    base_spans,
    candidate_spans,
    with_preconditions,
)
from tillmark.llm.sql_text import let, prefix_scan

# Never redact candidates below this probability, even if the precision target would allow it.
_MIN_THRESHOLD = 0.3
_SPAN_FEATURES = [f"span.{name}" for name in FEATURES]


class Detector(NamedTuple):
    """Boosted trees, the linear calibration of their log odds, and the redaction threshold for each PII kind."""

    trees: list
    slope: float
    intercept: float
    thresholds: dict[str, float]


def fit_detector(
    examples: DataFrame, target_precision: float = 0.98, max_examples: int = 20_000
) -> Detector:
    """Train on two thirds of at most ``max_examples`` examples and calibrate on the rest to reach ``target_precision``.

    An example is a short ``text`` with one annotated span: ``start``, ``end`` and ``kind``, which is null for non-PII.
    A candidate that overlaps this span is labelled positive if it matches exactly, and negative otherwise.
    """
    is_exact_match = "span.kind <=> kind AND span.start = start AND span.end = `end`"
    grouped_counts = sorted(
        examples.orderBy(F.xxhash64("text"), "start")
        .limit(max_examples)
        .selectExpr("*", f"explode({with_preconditions(candidate_spans())}) AS span")
        .filter("span.start < `end` AND span.end > start")
        .groupBy(
            *named_columns(fold="pmod(hash(text), 3)", kind_number=_kind_index("span")),
            *_SPAN_FEATURES,
        )
        .agg(*named_columns(n_rows="count(*)", n_true=f"count_if({is_exact_match})"))
        .collect()
    )
    dataset = np.array(grouped_counts, np.int64).reshape(-1, len(FEATURES) + 4)
    train = dataset[dataset[:, 0] > 0]
    holdout = dataset[dataset[:, 0] == 0]
    trees = boosted_trees.fit_trees(train[:, 2:-2], *train[:, -2:].T)
    log_odds = boosted_trees.predict(trees, holdout[:, 2:-2])
    slope, intercept = boosted_trees.calibrate(log_odds, *holdout[:, -2:].T)
    probabilities = boosted_trees.probability(slope * log_odds + intercept)
    kind_masks = {kind: holdout[:, 1] == index for index, kind in enumerate(KINDS)}
    thresholds = {
        kind: _find_threshold(
            probabilities[mask], *holdout[mask, -2:].T, target_precision
        )
        for kind, mask in kind_masks.items()
    }
    return Detector(trees, slope, intercept, thresholds)


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return each row's ``doc_id``, PII ``spans`` sorted by start, and text ``redacted`` with tags such as ``<EMAIL>``.

    A span has ``start`` and ``end`` in code points, ``kind``, ``is_base`` and ``probability``. Base spans are always
    kept, while a candidate span is dropped if another span contains it. Null text is treated as empty. Duplicate rows
    and rows with a null id get no special handling, and other columns are ignored.
    """
    texts = docs.selectExpr("doc_id", "make_valid_utf8(coalesce(text, '')) AS text")
    annotated = texts.selectExpr(
        "*", f"{with_preconditions(_select_spans(detector))} AS spans"
    )
    return annotated.selectExpr(
        "doc_id", "spans", f"IF(size(spans) = 0, text, {_redact_text()}) AS redacted"
    )


def format_spans(spans_expr: str) -> str:
    """Build SQL that formats spans as comma-separated ``kind:start:end``, ordered by :data:`KINDS`, then by start."""
    sortable_spans = f"transform({spans_expr}, span -> struct({_kind_index('span')} AS rank, span.start, span.end, span.kind))"
    return f"array_join(transform(sort_array({sortable_spans}), span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def _kind_index(span_expr: str) -> str:
    return case_when(
        (f"{span_expr}.kind = {literal(kind)}", index)
        for index, kind in enumerate(KINDS)
    )


def _find_threshold(
    probabilities: np.ndarray,
    n_rows: np.ndarray,
    n_positives: np.ndarray,
    target_precision: float,
) -> float:
    """Return the lowest threshold at which the accepted candidates reach ``target_precision``."""
    for threshold in np.linspace(_MIN_THRESHOLD, 1, 71):
        if (
            n_positives[probabilities >= threshold].sum()
            >= target_precision * n_rows[probabilities >= threshold].sum()
        ):
            return float(threshold)
    return 1.0


def _select_spans(detector: Detector) -> str:
    def to_sort_keys(spans_expr: str, is_base: bool, probability: str) -> str:
        """Build SQL that maps spans to structs whose field order sets the precedence of overlapping spans."""
        fields = f"'start', span.start, 'shortness', -span.end, 'is_proposed', {not is_base}, 'doubt', -({probability})"
        return f"transform({spans_expr}, span -> named_struct({fields}, 'kind', span.kind))"

    log_odds = boosted_trees.trees_to_sql(detector.trees, _SPAN_FEATURES)
    probability = f"1 / (1 + exp(-({literal(detector.slope)} * {log_odds} + {literal(detector.intercept)})))"
    threshold = case_when(
        (f"span.kind = {literal(kind)}", cutoff)
        for kind, cutoff in detector.thresholds.items()
    )
    accepted = f"filter({to_sort_keys(candidate_spans(), False, probability)}, span -> -span.doubt >= {threshold})"
    outermost = "filter(found, (span, k) -> NOT span.is_proposed OR reach[k] > coalesce(get(reach, k - 1), 0))"
    fields = "'start', span.start, 'end', -span.shortness, 'kind', span.kind, 'is_base', NOT span.is_proposed"
    return let(
        f"transform({outermost}, span -> named_struct({fields}, 'probability', -span.doubt))",
        found=f"sort_array(concat({to_sort_keys(base_spans(), True, '1D')}, {accepted}))",
        reach=prefix_scan(
            "transform(found, span -> -span.shortness)", "greatest(own, earlier)"
        ),
    )


def _redact_text() -> str:
    """Build SQL that replaces each group of overlapping ``spans`` in ``text`` with one tag.

    The text is encoded as UTF-32 so that seeking to an offset takes constant time.
    """
    gap_expr = "substring(wide, 4 * done + 1, 4 * (coalesce(get(spans, k).start, length(text)) - done))"
    segment_expr = let(
        f"decode({gap_expr}, 'UTF-32') || IF(get(spans, k).start >= done, '<' || upper(get(spans, k).kind) || '>', '')",
        done="coalesce(get(reach, k - 1), 0)",
    )
    return let(
        f"array_join(transform(sequence(0, size(spans)), k -> {segment_expr}), '')",
        wide="encode(text, 'UTF-32')",
        reach=prefix_scan("spans.end", "greatest(own, earlier)"),
    )
