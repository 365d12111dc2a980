"""Test the jobs that must tolerate dirty CSV input. Records are synthetic and deliberately corrupted."""

import datetime as dt
from decimal import Decimal

import pytest

from tests import shops
from tests.comparison import count_shuffled_rows
from tillmark.plans import ingestion, reporting
from tillmark.schema import CLEAN_TABLES, PAYMENTS
from tillmark.sources.shop import open_shop
from tillmark.sources.snapshots import Snapshot

EXAMPLE = shops.worked_example()


@pytest.fixture(scope="module")
def dirty_dir(tmp_path_factory):
    """Write the example dataset plus an extra payments part file with reversed columns and two invalid records."""
    input_dir = tmp_path_factory.mktemp("dirty")
    shops.write_raw_csvs(input_dir, EXAMPLE)
    shops.write_csv_file(
        input_dir / "payments/1.csv", PAYMENTS.columns, EXAMPLE[PAYMENTS.name]
    )
    invalid_rows = [
        ("12,50", 1, "voucher", 7, "o01"),
        (1, 1, "voucher", 8, "o01", "extra"),
    ]
    shops.write_csv_file(
        input_dir / "payments/2.csv",
        PAYMENTS.columns[::-1],
        [*invalid_rows, (5, "1.0", "voucher", 9, "o01")],
    )
    return str(input_dir)


@pytest.fixture
def dirty_shop(spark, dirty_dir):
    return open_shop(spark, dirty_dir, {PAYMENTS.name: "payments"})


def test_profile_reports_invalid_values_without_failing(spark, dirty_shop, tmp_path):
    reporting.data_profile_report(dirty_shop, str(tmp_path))
    report = Snapshot.current(spark, str(tmp_path))
    column_stats = {row[1]: row[2:] for row in report.read("column_fitness").collect()}
    assert len(report.tables) == 12
    assert column_stats["payment_value"] == (17, 1, 0, 1, 13, "12,50")
    assert column_stats["payment_installments"] == (17, 1, 0, 0, 1, None)
    assert report.read("unfit_values").collect() == [
        ("order_payments", "payment_value", "12,50", 1)
    ]


def test_existing_rows_without_matching_keys_are_not_shuffled(fixed_plans, tmp_path):
    fixed_plans.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    payments = [(f"o{index}", 1, "voucher", 1, Decimal(1)) for index in range(2000)]
    existing_df = open_shop(
        fixed_plans, shops.write_parquet(tmp_path, {PAYMENTS.name: payments})
    ).payments
    records = [
        payments[0],
        ("o1", 1, "voucher", 1, Decimal(2)),
        ("o1", 2, "voucher", 1, Decimal(1)),
    ]
    incoming_df = fixed_plans.createDataFrame(
        [(record_id, *record, None) for record_id, record in enumerate(records)],
        f"record_id long, {PAYMENTS.ddl}, verdict string",
    )
    resolved_df = ingestion._resolve_key_conflicts(
        incoming_df, PAYMENTS, existing_df
    ).select("record_id", "verdict")
    assert count_shuffled_rows(resolved_df) < 50
    assert sorted(resolved_df.collect()) == [
        (0, "copy"),
        (1, "conflict"),
        (2, "accepted"),
    ]
