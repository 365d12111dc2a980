"""Chi-square test statistics and p-values."""


def chi_square_p_value(statistic: str, dof: str) -> str:
    """Compute the upper-tail chi-square p-value using Apache Commons Math, which ships with Spark."""
    upper_tail = (
        "java_method('org.apache.commons.math3.special.Gamma', 'regularizedGammaQ', "
        f"({dof}) / 2D, ({statistic}) / 2D)"
    )
    return f"CASE WHEN ({statistic}) = 0 THEN 1D WHEN ({statistic}) > 0 THEN CAST({upper_tail} AS DOUBLE) END"


def two_proportion_chi_square(
    successes_a: str, n_a: str, successes_b: str, n_b: str
) -> str:
    """Compute Pearson's chi-square statistic for two proportions, with Yates' continuity correction.

    The result is 0 if all trials succeed or all fail, and null if either group is empty.
    """
    n = f"double({n_a} + {n_b})"
    successes = f"double({successes_a} + {successes_b})"
    corrected_diff = f"greatest(abs(double({successes_a}) * {n_b} - double({successes_b}) * {n_a}) - {n} / 2, 0)"
    statistic = f"try_divide({n} * pow({corrected_diff}, 2), {successes} * ({n} - {successes}) * {n_a} * {n_b})"
    return f"IF({n_a} > 0 AND {n_b} > 0, coalesce({statistic}, 0D), NULL)"
