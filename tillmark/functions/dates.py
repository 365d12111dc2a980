"""Date arithmetic on ``TIMESTAMP_NTZ`` values. Results are independent of the session time zone."""

from tillmark.functions.expressions import literal

_SECONDS_PER_DAY = 86_400
_PERIOD_LABELS = {"month": "yyyy-MM", "quarter": "yyyy'Q'Q", "year": "yyyy"}


def days_between(start: str, end: str) -> str:
    """Count the calendar days from ``start`` to ``end``, ignoring the time of day."""
    return f"datediff(date({end}), date({start}))"


def elapsed_days(start: str, end: str) -> str:
    """Compute fractional days between two timestamps. Avoids ``timestampdiff``, which is affected by DST changes."""
    return f"CAST({end} - {start} AS BIGINT) / {_SECONDS_PER_DAY}"


def period_start(timestamp: str, period: str = "month") -> str:
    """Truncate ``timestamp`` to the first day of its month, quarter or year."""
    if period not in _PERIOD_LABELS:
        raise ValueError(
            f"period must be one of {', '.join(_PERIOD_LABELS)}, not {period!r}"
        )
    return f"trunc(date({timestamp}), '{period}')"


def period_label(timestamp: str, period: str = "month") -> str:
    """Format ``timestamp`` as a period label, such as 2024-02, 2024Q1 or 2024."""
    return f"date_format({period_start(timestamp, period)}, {literal(_PERIOD_LABELS[period])})"


def months_between(start: str, end: str) -> str:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return f"(12 * (year({end}) - year({start})) + month({end}) - month({start}))"
