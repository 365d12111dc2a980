"""Helpers for binning values and computing bin edges."""

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from tillmark.functions.expressions import case_when, literal


def cut(
    column: str,
    edges: Sequence[float],
    labels: Sequence[object] | None = None,
    right: bool = True,
) -> str:
    """Map each value to its bin label, which defaults to the 1-based bin number. Nulls are preserved.

    ``edges`` are the inner edges in ascending order; the outer bins are unbounded. Bins include their upper
    edge, or their lower edge if ``right=False``.
    """
    labels = range(1, len(edges) + 2) if labels is None else labels
    if len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError("cut needs ascending edges and one more label than edges")
    conditions = [
        f"{column} {'<=' if right else '<'} {literal(edge)}" for edge in edges
    ]
    return case_when(zip([*conditions, f"{column} IS NOT NULL"], labels))


def linear_edges(low: float, high: float, bins: int) -> list[float]:
    """Return equal-width bin edges. A zero-width range is expanded by 0.5 on each side."""
    first, last = Fraction(low), Fraction(high)
    if first == last:
        first, last = first - Fraction(1, 2), last + Fraction(1, 2)
    return [float(first + (last - first) * step / bins) for step in range(bins + 1)]


def geometric_edges(low: int | Decimal, high: int | Decimal, bins: int) -> list[float]:
    """Return logarithmically spaced bin edges.

    Edges are computed with decimal arithmetic and rounded once, so an amount exactly on an edge
    compares equal to it. In floating point, 10 * 1.12 exceeds 11.20.
    """
    range_ratio = Decimal(high) / low
    return [
        float(low * range_ratio ** (Decimal(step) / bins)) for step in range(bins + 1)
    ]
