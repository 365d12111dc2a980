"""End-to-end CLI tests, from raw files to a report."""

import datetime as dt

import pytest

from tests import shops
from tillmark.catalog import get_all_queries
from tillmark.cli import MODELS, main
from tillmark.session import run_concurrently

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_all_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and query.__doc__ in stdout
        for name, query in get_all_queries().items()
    )


def test_dirty_input_fails_validation_but_loads_after_quarantine(tmp_path, capsys):
    tables = shops.worked_example()
    tables["shop_orders"] *= 2
    raw, accepted, clean, warehouse, exports = (
        str(tmp_path / name) for name in "raw ok clean wh exports".split()
    )
    shops.write_raw_csvs(tmp_path / "raw", tables)

    assert main(["clean", raw, clean]) == 1
    assert (
        "shop_orders fails the primary_key check on order_id in 14 row(s)"
        in capsys.readouterr().err
    )

    steps = [
        ["quarantine", raw, accepted],
        ["clean", accepted, clean],
        ["load", clean, warehouse],
        ["export", warehouse, exports],
        ["locate", exports],
        ["show", accepted, "shop_orders_rejected"],
        [
            "sql",
            warehouse,
            "SELECT sum(monetary) + (SELECT count(*) FROM shop_orders) FROM rfm_customer_segments",
        ],
    ]
    assert [main(step) for step in steps] == [0] * len(steps)
    stdout = capsys.readouterr().out
    assert f"segment_geography\t{exports}/v00000001-" in stdout
    assert stdout.count("|copy ") == 1 + 14
    assert "2339.00" in stdout


def test_query_writes_parquet_output(spark, example_dir, tmp_path):
    assert (
        main(["query", "late_share", example_dir, "--output", str(tmp_path / "out")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [(12, 3, 25)]


@pytest.mark.parametrize(
    "command",
    [
        "history --month 2018-07-01",
        "merge-orders",
        "refresh-scores",
        "stream daily-orders",
    ],
)
def test_jobs_publish_to_output_dir(example_dir, tmp_path, command):
    assert main(["locate", str(tmp_path)]) == 1
    assert main([*command.split(), example_dir, str(tmp_path)]) == 0
    assert main(["locate", str(tmp_path)]) == 0


def test_saved_models_predict_on_unseen_orders(spark, example_dir, tmp_path):
    tables = shops.worked_example()
    purchased = dt.datetime(2018, 9, 1)
    tables["shop_customers"] += [("c-new", "Z", "01151", "town", "??")]
    tables["shop_orders"] += [
        ("done", "c-new", "delivered", purchased),
        ("open", "c-new", "shipped", purchased),
    ]
    tables["order_items"] += [("done", 1, "p2", "s1")]
    tables["order_payments"] += [("done", 1, "never seen", 1, 75)]
    inference_dir = shops.write_parquet(tmp_path / "later", tables)

    def train_and_predict(name, _):
        model_dir = str(tmp_path / name)
        output = str(tmp_path / f"{name}.parquet")
        assert main(["predict", name, inference_dir, model_dir]) == 1
        assert main(["train", name, example_dir, model_dir]) == 0
        assert (
            main(["predict", name, inference_dir, model_dir, "--output", output]) == 0
        )
        return {row[0]: row for row in spark.read.parquet(output).collect()}

    results = run_concurrently(spark, train_and_predict, MODELS)
    assert results["clusters"]["Z"].cluster_id in range(1, 7)
    assert (
        0 < results["repeat-propensity"]["Z"].probability < 1
        and "A" not in results["repeat-propensity"]
    )
    assert results["recommendations"]["Z"].category == "home"
    assert list(results["delivery-estimates"]) == ["open"]
    assert (
        10
        <= (results["delivery-estimates"]["open"].promised_date - purchased.date()).days
        <= 30
    )
