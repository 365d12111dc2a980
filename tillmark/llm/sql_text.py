"""Helpers for building SQL expressions over arrays."""


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in SQL that evaluates each of ``bindings`` once. A binding may reference earlier ones.

    Spark otherwise inlines a column's definition into the lambdas that use it and re-evaluates it per element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def prefix_scan(array_expr: str, combine: str = "own + earlier") -> str:
    """Build a prefix scan over an array of non-negative integers in O(log n) passes. ``combine`` defaults to a sum."""
    step = combine.replace(
        "earlier", "coalesce(get(totals, at - shiftleft(1, pass)), 0)"
    )
    passes = "sequence(0, int(log2(size(terms) + 1)))"
    return let(
        f"aggregate({passes}, terms, (totals, pass) -> transform(totals, (own, at) -> {step}))",
        terms=array_expr,
    )
