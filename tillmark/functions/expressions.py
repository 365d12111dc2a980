"""Helpers for building Spark SQL expressions from Python values and keyword arguments."""

import datetime as dt
from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``agg`` or ``groupBy``: ``df.agg(*named_columns(n_orders="count(*)"))``."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def literal(value: object) -> str:
    """Format a value as an escaped SQL literal of the matching type. Datetimes map to ``TIMESTAMP_NTZ``."""
    match value:
        case None:
            return "NULL"
        case str():
            return (
                "'"
                + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
                + "'"
            )
        case bool() | int():
            return str(value)
        case float():
            return f"CAST('{value}' AS DOUBLE)"
        case Decimal():
            return f"{value:f}BD"
        case dt.datetime():
            return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"
        case dt.date():
            return f"DATE'{value.isoformat()}'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def is_in(column: str, values: Iterable[object]) -> str:
    """Build a predicate that checks whether ``column`` exactly matches one of ``values``."""
    literals = ", ".join(map(literal, values))
    return f"{column} IN ({literals})" if literals else "false"


def case_when(cases: Iterable[tuple[str, object]], otherwise: object = None) -> str:
    """Build a ``CASE`` expression that returns the value for the first matching condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in cases
    )
    return (
        f"CASE {branches} ELSE {literal(otherwise)} END"
        if branches
        else literal(otherwise)
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``OR``, coalescing a null result to false."""
    return f"coalesce({' OR '.join(f'({condition})' for condition in conditions) or 'false'}, false)"


def stack(columns: Sequence[str], rows: Sequence[Sequence[str]]) -> str:
    """Unpivot each input row into ``rows``, each containing one expression per entry in ``columns``."""
    structs = (
        ", ".join(
            f"'{column}', {expr}" for column, expr in zip(columns, row, strict=True)
        )
        for row in rows
    )
    return (
        f"inline(array({', '.join(f'named_struct({struct})' for struct in structs)}))"
    )


def over(by: Sequence[str] = (), order: str = "") -> str:
    """Build a window ``OVER`` clause. If ``order`` is set, aggregates over the window are cumulative."""
    partition = f"PARTITION BY {', '.join(by)}" if by else ""
    return f"OVER ({partition} ORDER BY {order})" if order else f"OVER ({partition})"
