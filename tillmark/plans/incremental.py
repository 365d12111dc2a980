"""Incrementally refresh stored customer scores after order updates.

The joins and per-customer aggregation, which dominate a full scoring run, are recomputed only for affected
customers. Scores are relative, so all customers are re-ranked, but that only needs a scan of the stored totals.
"""

from pyspark.sql import DataFrame

from tillmark.operators.joins import lookup_join
from tillmark.plans.order_merge import (
    STORED_COLUMNS,
    get_effective_updates,
    build_initial_orders,
)
from tillmark.schema import ORDERS, CUSTOMER_KEY
from tillmark.segmentation.purchases import delivered_orders, get_purchases
from tillmark.segmentation.rfm import (
    SCORES,
    SEGMENT_COLUMNS,
    TOTALS,
    customer_totals,
    compute_rfm_values,
    score_customers,
)
from tillmark.session import run_concurrently
from tillmark.sources.scratch import materialize, temporary_tables
from tillmark.sources.shop import Shop
from tillmark.sources.snapshots import DELETED, Snapshot


def _rescore(snapshot: Snapshot) -> DataFrame:
    return score_customers(compute_rfm_values(snapshot.read(TOTALS))).select(
        *SEGMENT_COLUMNS
    )


@temporary_tables()
def build_scores(shop: Shop, store_dir: str) -> Snapshot:
    """Publish the baseline orders, per-customer totals and scores for later incremental refreshes."""
    draft = Snapshot.current(shop.spark, store_dir).draft()
    totals = customer_totals(get_purchases(shop))
    run_concurrently(
        shop.spark,
        draft.replace,
        {ORDERS.name: build_initial_orders(shop.orders), TOTALS: totals},
    )
    draft.replace(
        SCORES, _rescore(draft).selectExpr("*", "string(NULL) AS previous_segment")
    )
    return draft.publish()


def _get_affected_accounts(
    changed_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return all accounts of the current and previous customers of ``changed_orders``."""
    ids = changed_orders.selectExpr(
        "explode(array(customer_id, previous_customer_id)) AS customer_id"
    ).distinct()
    customer_keys = (
        lookup_join(customers, ids, "customer_id").select(CUSTOMER_KEY).distinct()
    )
    accounts = lookup_join(
        customers, materialize(customer_keys, "touched_persons"), CUSTOMER_KEY
    )
    return accounts.select("customer_id", CUSTOMER_KEY, "customer_state").distinct()


@temporary_tables()
def refresh_scores(shop: Shop, updates: DataFrame, store_dir: str) -> Snapshot:
    """Apply order updates to the output of :func:`build_scores` and atomically publish orders, totals and scores.

    ``shop`` supplies customers and payments, which are assumed unchanged for unaffected customers. Each filtered
    intermediate result is materialized so that its actual size is known and the large tables can be filtered
    with broadcast joins. Customers left with only unpaid purchases lose their scores but keep their totals,
    which can still determine the anchor date.
    """
    snapshot = Snapshot.current(shop.spark, store_dir)
    draft = snapshot.draft()
    changed_orders = materialize(
        get_effective_updates(snapshot, updates), "changed_orders"
    )
    draft.upsert(ORDERS.name, changed_orders.select(*STORED_COLUMNS), ORDERS.key)

    accounts = materialize(
        _get_affected_accounts(changed_orders, shop.customers), "touched_accounts"
    )
    orders = lookup_join(
        draft.read(ORDERS.name),
        accounts.select("customer_id"),
        "customer_id",
        keys_from=shop.orders,
    )
    orders = materialize(orders, "touched_orders")
    payments = lookup_join(shop.payments, orders.select("order_id"), "order_id")
    totals = (
        accounts.select(CUSTOMER_KEY)
        .distinct()
        .join(
            customer_totals(delivered_orders(orders, accounts, payments)),
            CUSTOMER_KEY,
            "left",
        )
        .selectExpr("*", f"n_purchases IS NULL AS {DELETED}")
    )
    draft.upsert(TOTALS, totals, [CUSTOMER_KEY])

    previous_segments = snapshot.read(SCORES).selectExpr(
        CUSTOMER_KEY, "segment AS previous_segment"
    )
    draft.replace(SCORES, _rescore(draft).join(previous_segments, CUSTOMER_KEY, "left"))
    return draft.publish()
