"""SQL expressions for monetary totals, ratios and percentages with exact rounding."""

from collections.abc import Sequence

from tillmark.functions.expressions import over

MONEY_TOTAL_TYPE = "decimal(20,2)"


def cast_money(amount: str) -> str:
    """Cast an amount to the decimal type used for all monetary totals."""
    return f"CAST({amount} AS {MONEY_TOTAL_TYPE})"


def money_sum(amount: str) -> str:
    """Sum an amount exactly, treating nulls and empty input as 0."""
    return cast_money(f"coalesce(sum({amount}), 0)")


def ratio(
    numerator: str, denominator: str, places: int | None = None, half_even: bool = False
) -> str:
    """Compute ``numerator / denominator`` as a double, or null if the denominator is 0.

    If ``places`` is set, the exact quotient of two integers or decimals is rounded once, with ties away from
    zero, or to even if ``half_even`` is set. Rounding a floating-point quotient would mishandle ties such as 1.005.
    """
    if places is None:
        return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    divisor = f"abs({denominator})"
    dividend = f"({2 * 10**places}L * abs({numerator}) + {divisor})"
    scaled_quotient = f"{dividend} div (2L * {divisor})"
    if half_even:
        scaled_quotient += (
            f" - IF({dividend} % (4L * {divisor}) = 2L * {divisor}, 1, 0)"
        )
    sign = f"IF((({numerator}) < 0) = (({denominator}) < 0), 1, -1)"
    return f"CASE WHEN ({denominator}) <> 0 THEN {sign} * ({scaled_quotient}) / {10**places}D END"


def percent(
    part: str, total: str, places: int | None = None, half_even: bool = False
) -> str:
    """Compute ``part`` as a percentage of ``total``, rounded as in :func:`ratio`."""
    return ratio(f"100L * ({part})", total, places, half_even)


def share_of_total(
    column: str,
    by: Sequence[str] = (),
    places: int | None = None,
    half_even: bool = False,
) -> str:
    """Compute each row's percentage of its group total. Uses a window, so it is intended for aggregated data."""
    return percent(column, f"sum({column}) {over(by)}", places, half_even)


def position(order: str, by: Sequence[str] = ()) -> str:
    """Compute the 1-based row number within each group. Uses a window, so it is intended for aggregated data."""
    return f"row_number() {over(by, order)}"
