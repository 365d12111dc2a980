"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from tests import shops
from tests.comparison import get_physical_plan
from tillmark.catalog import get_all_queries
from tillmark.marketing.cross_sell import co_purchases
from tillmark.models.recommendations import rank_candidate_categories
from tillmark.operators.ranking import compute_cumulative_counts
from tillmark.plans.loading import publish_snapshot
from tillmark.quality.products import get_product_categories
from tillmark.schema import CLEAN_TABLES, ITEMS, ORDERS, PAYMENTS, REVIEWS
from tillmark.segmentation.history import monthly_segments, list_purchase_months
from tillmark.segmentation.purchases import materialize_purchases
from tillmark.segmentation.views import (
    CustomerBase,
    compute_order_category_spend,
    build_segment_orders,
)
from tillmark.sources.scratch import materialize
from tillmark.sources.shop import Shop, open_shop


def get_shuffle_keys(plan):
    """Return the partitioning columns of each hash shuffle in a physical plan."""
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


@pytest.fixture
def plan_of(cluster_spark, example_dir):
    return lambda name: get_physical_plan(
        get_all_queries()[name](cluster_spark, example_dir)
    )


def test_status_filter_is_pushed_down_and_review_comments_are_pruned(plan_of):
    plan = plan_of("reviews_by_delay")
    assert "EqualTo(order_status,delivered)" in plan
    assert "review_comment" not in plan


def test_purchases_reuse_deduplication_partitioning(plan_of):
    assert plan_of("delivered_orders").count("Exchange") == 5


def test_scores_use_plain_scan_without_executor_cache(plan_of):
    assert not re.search(
        "Exchange|Window|Join|InMemoryRelation|ExistingRDD",
        plan_of("rfm_customer_segments"),
    )


@pytest.mark.parametrize(
    "name",
    ["customer_first_orders", "second_order_survival", "cohort_retention_matrix"],
)
def test_customer_queries_use_partial_aggregation_instead_of_windows(plan_of, name):
    plan = plan_of(name)
    assert re.search(
        r"Exchange hashpartitioning\(customer_unique_id.*\n.*Aggregate.*partial_", plan
    )
    assert "windowspecdefinition(customer_unique_id" not in plan


def test_only_band_totals_are_shuffled_to_single_partition(cluster_spark):
    plan = get_physical_plan(
        compute_cumulative_counts(
            cluster_spark.range(10).selectExpr("id % 7 AS v"), "v"
        )
    )
    assert re.findall(r"Exchange SinglePartition.*\n.*?\(keys=\[(\w+)#\d+\]", plan) == [
        "band"
    ]
    assert plan.count("SinglePartition") == 1


def test_items_are_shuffled_once_by_product_and_once_by_order(
    cluster_spark, example_dir
):
    base = CustomerBase(open_shop(cluster_spark, example_dir))
    products = materialize(get_product_categories(base.shop), "products")
    orders = materialize(build_segment_orders(base.segments, base.purchases), "orders")
    plan = get_physical_plan(
        orders.join(compute_order_category_spend(base.shop.items, products), "order_id")
    )
    assert sorted(get_shuffle_keys(plan)) == [
        "order_id",
        "order_id",
        "product_id",
        "product_id",
    ]


def test_skewed_order_is_aggregated_before_shuffle_by_order(cluster_spark, awkward_dir):
    shop = open_shop(cluster_spark, awkward_dir)
    plan = get_physical_plan(
        compute_order_category_spend(shop.items, get_product_categories(shop))
    )
    assert "order_id, category" in get_shuffle_keys(plan)


def test_validated_warehouse_skips_deduplication(cluster_spark, tmp_path):
    clean_dir = shops.write_cleaned_csvs(tmp_path / "clean", shops.worked_example())
    base = CustomerBase(
        Shop.of(publish_snapshot(cluster_spark, clean_dir, str(tmp_path / "warehouse")))
    )
    for view, n_shuffles in ((base.category_analysis, 7), (base.satisfaction, 5)):
        assert "functions=[]" not in get_physical_plan(view)
        assert len(get_shuffle_keys(get_physical_plan(view))) == n_shuffles


def test_items_are_filtered_to_targets_before_aggregation(cluster_spark, example_dir):
    targets = get_all_queries()["reactivation_targets"](cluster_spark, example_dir)
    purchases = cluster_spark.read.parquet(
        *(file for file in targets.inputFiles() if "/purchases-" in file)
    )
    assert sorted(row.order_id for row in purchases.collect()) == ["o08", "o09", "o11"]
    item_shuffle_pattern = (
        r"Exchange hashpartitioning\(order_id#\d+, \d.*\n.*Filter.*\n.*order_item_id"
    )
    assert re.search(item_shuffle_pattern, get_physical_plan(targets))


def test_only_purchases_of_state_movers_are_sorted(cluster_spark, example_dir):
    movers = get_all_queries()["state_movers"](cluster_spark, example_dir)
    assert cluster_spark.read.parquet(*movers.inputFiles()).count() == 4


def test_monthly_history_is_not_shuffled_by_customer(
    cluster_spark, example_dir, plan_of
):
    purchases = materialize_purchases(open_shop(cluster_spark, example_dir))
    months = list_purchase_months(purchases)
    monthly_plan = get_physical_plan(monthly_segments(purchases, months, months))
    assert "explode(sequence(" in monthly_plan
    assert not any(
        "customer_unique_id" in keys for keys in get_shuffle_keys(monthly_plan)
    )
    assert get_shuffle_keys(plan_of("segment_history")) == ["month_start, segment"]


def test_category_sets_join_one_matrix_row_per_category(cluster_spark):
    baskets = cluster_spark.createDataFrame(
        [(["a", "b"],), (["a", "c"],), (["a", "c"],), (["d"],)], ["categories"]
    )
    recommendations = rank_candidate_categories(
        baskets, materialize(co_purchases(baskets, "abcd"), "matrix"), k=2
    )
    assert (
        "collect_list(struct(to_category"
        in get_physical_plan(recommendations).partition("Join")[2]
    )
    assert sorted(recommendations.collect()) == [
        (["a", "b"], ["c", "d"], ["c", "d"]),
        (["a", "c"], ["b", "d"], ["b", "d"]),
        (["d"], ["a", "c"], ["a", "c"]),
    ]
