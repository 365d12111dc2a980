"""Test how much intermediate data profiling materializes and shuffles."""

from tests.comparison import count_shuffled_rows
from tillmark.profiling.tables import table_overview
from tillmark.schema import PAYMENTS


def test_table_overview_shuffles_only_candidate_duplicates(fixed_plans):
    df = fixed_plans.range(2005).selectExpr(
        "id % 2000 AS a", "IF(id % 2 = 0, double('NaN'), 1) AS b"
    )
    overview = table_overview({"t": df})
    assert count_shuffled_rows(overview) < 100
    assert overview.drop("pct_missing").collect() == [("t", 2005, 2, 5)]
    assert round(overview.first().pct_missing) == 25
