"""Test scalar expressions against exact Python arithmetic."""

import datetime as dt
import math
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest

from tillmark.functions.arithmetic import percent, ratio
from tillmark.functions.binning import cut, geometric_edges, linear_edges
from tillmark.functions.casting import (
    MISSING_MARKERS,
    null_if_missing,
    parse,
    cast_exact_int,
)
from tillmark.functions.dates import days_between, months_between, period_start
from tillmark.functions.expressions import literal
from tillmark.functions.statistics import chi_square_p_value, two_proportion_chi_square
from tillmark.schema import MONEY, TIMESTAMP


@pytest.fixture
def evaluate(spark):
    return lambda expressions: list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip(spark, evaluate):
    values = [
        "it's",
        "back\\slash",
        '"',
        "a\nb",
        "${env:HOME}",
        "",
        None,
        True,
        -3,
        2**40,
        0.1,
        -math.inf,
    ]
    values += [
        Decimal("-1.50"),
        dt.date(2024, 2, 29),
        dt.datetime(2024, 3, 31, 2, 30, 0, 5),
    ]
    assert evaluate(map(literal, values)) == values
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )


@pytest.mark.parametrize(
    ("half_even", "mode"), [(False, ROUND_HALF_UP), (True, ROUND_HALF_EVEN)]
)
def test_ratio_matches_decimal_without_double_rounding(spark, half_even, mode):
    pairs = [
        (Decimal(n) / 100, Decimal(d))
        for n in range(-300, 301)
        for d in ("2", "-2", "3", "0.4", "8")
    ]
    pairs.append((Decimal("100499999999999999.99"), Decimal("100000000000000000")))
    df = spark.createDataFrame(pairs, "n decimal(20,2), d decimal(20,2)")
    rounded = [row[0] for row in df.selectExpr(ratio("n", "d", 2, half_even)).collect()]
    assert rounded == [float((n / d).quantize(Decimal("0.01"), mode)) for n, d in pairs]
    assert "-0.0" not in map(str, rounded)


def test_percent_returns_null_for_zero_denominator(evaluate):
    assert evaluate(
        [percent("1", "0"), percent("1", "0", places=1), percent("1", "8")]
    ) == [None, None, 12.5]


def test_cut_supports_right_and_left_closed_bins(evaluate):
    values = ["-9", "-8", "-7", "0", "1", "int(NULL)"]
    assert evaluate(cut(value, [-8, 0]) for value in values) == [1, 1, 2, 2, 3, None]
    assert evaluate(cut(value, [-8, 0], "abc", right=False) for value in values) == [
        *"abbcc",
        None,
    ]


def test_cut_rejects_unsorted_edges_and_wrong_label_count():
    for edges, labels in [([2, 1], None), ([1, 2], "ab")]:
        with pytest.raises(ValueError):
            cut("x", edges, labels)


def test_bin_edges_are_exact_when_representable():
    assert geometric_edges(10, 10 * Decimal("1.12") ** 64, 64)[:3] == [
        10.0,
        11.2,
        12.544,
    ]
    assert geometric_edges(9, 14_000, 49)[::49] == [9.0, 14_000.0]
    assert linear_edges(3, 3, 2) == [2.5, 3.0, 3.5]


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (
            "int",
            {"2.0": 2, "+7": 7, "-0012": -12},
            ["2.5", "2.", ".0", "1e3", " 1", "1\n", "٣", "2147483648"],
        ),
        ("smallint", {"32767": 32767}, ["32768"]),
        (
            MONEY,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0." + "0" * 50 + "1": 0,
                "7": 7,
            },
            ["99999999.995", "1,50", "$ 1", "1e2", "9" * 50],
        ),
        (
            TIMESTAMP,
            {"2024-02-29 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59)},
            [
                "2023-02-29 10:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01 23:59:60",
                "2024-01-01",
                "2024-1-1 1:1:1",
            ],
        ),
    ],
)
def test_parse_accepts_only_declared_formats(evaluate, data_type, fitting, unfit):
    parsed = evaluate(parse(literal(text), data_type) for text in [*fitting, *unfit])
    assert parsed == [*fitting.values(), *[None] * len(unfit)]


def test_missing_markers_require_exact_match(evaluate):
    values = ["na", " NA", "NONE", " "]
    actual = evaluate(
        null_if_missing(literal(text)) for text in [*values, *MISSING_MARKERS]
    )
    assert actual == [*values, *[None] * len(MISSING_MARKERS)]


def test_cast_exact_int_returns_null_for_lossy_casts(evaluate):
    numbers = [225.0, -(2.0**31), 2.5, 2.0**31, math.inf, math.nan]
    assert evaluate(cast_exact_int(literal(number)) for number in numbers) == [
        225,
        -(2**31),
        None,
        None,
        None,
        None,
    ]


def test_date_arithmetic_ignores_time_of_day(evaluate):
    start = literal(dt.datetime(2023, 12, 31, 23, 59))
    end = literal(dt.datetime(2024, 1, 1, 0, 1))
    results = evaluate(
        [
            days_between(start, end),
            months_between(start, end),
            period_start(start, "quarter"),
        ]
    )
    assert results == [1, 1, dt.date(2023, 10, 1)]


def test_chi_square_p_value_matches_closed_forms(evaluate):
    statistics = [0.0, 0.3, 3.84, 50.0, 1200.0]
    p_values_dof1, p_values_dof2 = (
        evaluate(chi_square_p_value(literal(x), dof) for x in statistics)
        for dof in "12"
    )
    assert p_values_dof1 == pytest.approx(
        [math.erfc(math.sqrt(x / 2)) for x in statistics], rel=1e-9, abs=0
    )
    assert p_values_dof2 == pytest.approx(
        [math.exp(-x / 2) for x in statistics], rel=1e-9, abs=0
    )


def test_two_proportion_chi_square_handles_degenerate_groups(evaluate):
    tables = [(10, 30, 30, 70), (0, 5, 0, 9), (5, 5, 9, 9), (1, 5, 0, 0)]
    statistics = evaluate(
        two_proportion_chi_square(*map(str, table)) for table in tables
    )
    assert statistics == [pytest.approx(0.446429, abs=1e-6), 0, 0, None]
