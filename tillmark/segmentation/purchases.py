"""Derive purchases from orders and attribute them to customers.

Exports overlap, so any input may contain duplicates, meaning rows that share a primary key. Each function
filters first to allow predicate pushdown, then deduplicates with an aggregation, which combines duplicates
map-side before the shuffle.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillmark.functions.arithmetic import cast_money, money_sum
from tillmark.functions.expressions import is_in, named_columns
from tillmark.operators.joins import lookup_join
from tillmark.operators.reshaping import deduplicate
from tillmark.schema import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, CUSTOMER_KEY
from tillmark.sources.scratch import materialize
from tillmark.sources.shop import Shop

PURCHASES = "purchases"
PURCHASED_AT = "order_purchase_timestamp"

DELIVERED = "delivered"
# Statuses of orders that are still awaiting delivery.
OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")


def filter_status(
    orders: DataFrame, statuses: Sequence[str] = (DELIVERED,)
) -> DataFrame:
    """Return orders whose status is in ``statuses``. Matching is case- and whitespace-sensitive."""
    return orders.filter(is_in("order_status", statuses))


def filter_orders(
    orders: DataFrame,
    required_columns: Sequence[str] = (),
    statuses: Sequence[str] = (DELIVERED,),
    has_copies: bool = True,
) -> DataFrame:
    """Return deduplicated orders with a status in ``statuses`` and no nulls in ``required_columns``."""
    not_null_condition = (
        " AND ".join(f"{column} IS NOT NULL" for column in required_columns) or "true"
    )
    return deduplicate(
        filter_status(orders, statuses).filter(not_null_condition),
        has_copies,
        ORDERS.key,
    )


def order_value(payments: DataFrame, has_copies: bool = True) -> DataFrame:
    """Aggregate payments per order into ``n_payments`` and ``order_value`` (freight included), treating null as 0."""
    return (
        deduplicate(payments.select(*PAYMENTS.key, "payment_value"), has_copies)
        .groupBy("order_id")
        .agg(
            *named_columns(
                n_payments="count(*)", order_value=money_sum("payment_value")
            )
        )
    )


def aggregate_order_items(items: DataFrame) -> DataFrame:
    """Aggregate items per order into ``n_items`` and the ``goods`` and ``freight`` totals, treating null as 0."""
    return (
        items.select(*ITEMS.key, "price", "freight_value")
        .distinct()
        .groupBy("order_id")
        .agg(
            *named_columns(
                n_items="count(*)",
                goods=money_sum("price"),
                freight=money_sum("freight_value"),
            )
        )
    )


def compute_delivered_order_values(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the value and purchase time of each delivered order with payments, even if its customer is unknown."""
    return (
        filter_orders(orders)
        .select("order_id", PURCHASED_AT)
        .join(order_value(payments), "order_id")
    )


def join_customers(
    facts: DataFrame,
    customers: DataFrame,
    orders: DataFrame | None = None,
    how: str = "inner",
    has_copies: bool = True,
) -> DataFrame:
    """Add the customer key and state by joining on ``customer_id``. ``orders`` is the source table of those ids."""
    valid_customers = deduplicate(
        customers.filter(f"{CUSTOMER_KEY} IS NOT NULL"), has_copies, CUSTOMERS.key
    )
    return lookup_join(
        facts,
        valid_customers.select("customer_id", CUSTOMER_KEY, "customer_state"),
        "customer_id",
        how,
        orders,
    )


def build_customer_orders(
    orders: DataFrame, customers: DataFrame, statuses: Sequence[str] = (DELIVERED,)
) -> DataFrame:
    """Return purchases: delivered orders, paid or unpaid, with a purchase time and a known customer."""
    valid_orders = filter_orders(orders, [PURCHASED_AT], statuses).select(
        "order_id", "customer_id", PURCHASED_AT
    )
    return join_customers(valid_orders, customers, orders).select(
        "order_id", CUSTOMER_KEY, "customer_state", PURCHASED_AT
    )


def delivered_orders(
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    statuses: Sequence[str] = (DELIVERED,),
    has_copies: bool = True,
) -> DataFrame:
    """Return the rows of :func:`build_customer_orders` with ``n_payments`` and ``order_value`` (null if unpaid)."""
    # Join payments while orders are still partitioned by order id from deduplication, to avoid a shuffle.
    orders_with_payments = (
        filter_orders(orders, [PURCHASED_AT], statuses, has_copies)
        .select("order_id", "customer_id", PURCHASED_AT)
        .join(order_value(payments, has_copies), "order_id", "left")
    )
    return join_customers(
        orders_with_payments, customers, orders, has_copies=has_copies
    ).selectExpr(
        "order_id",
        CUSTOMER_KEY,
        "customer_state",
        PURCHASED_AT,
        "coalesce(n_payments, 0) AS n_payments",
        "order_value",
    )


def get_purchases(shop: Shop, with_payments: bool = True) -> DataFrame:
    """Read purchases from the warehouse if published; otherwise derive them, joining payments only if requested."""
    if PURCHASES in shop.published:
        return shop.table(PURCHASES)
    if with_payments:
        return delivered_orders(shop.orders, shop.customers, shop.payments)
    return build_customer_orders(shop.orders, shop.customers)


def materialize_purchases(
    shop: Shop, with_payments: bool = True, without: Sequence[str] = ()
) -> DataFrame:
    """Drop the ``without`` columns from :func:`get_purchases` and materialize it for reuse, unless already published."""
    purchases = get_purchases(shop, with_payments).drop(*without)
    return (
        purchases if PURCHASES in shop.published else materialize(purchases, PURCHASES)
    )


def anchor_date(df: DataFrame, column: str = PURCHASED_AT) -> dt.date | None:
    """Return the latest purchase date, used instead of the current date to keep results reproducible."""
    return df.selectExpr(f"date(max({column}))").first()[0]


def find_payment_item_mismatches(
    orders: DataFrame, payments: DataFrame, items: DataFrame
) -> DataFrame:
    """Return delivered orders whose payments do not reconcile with items plus freight, classified by ``issue``."""
    issue_expr = """CASE
        WHEN paid IS NULL AND billed IS NULL THEN 'empty'
        WHEN paid IS NULL THEN 'no_payments'
        WHEN billed IS NULL THEN 'no_items'
        WHEN paid > billed THEN 'overpaid'
        WHEN paid < billed THEN 'underpaid'
    END"""
    return (
        filter_orders(orders)
        .join(order_value(payments), "order_id", "left")
        .join(aggregate_order_items(items), "order_id", "left")
        .selectExpr(
            "order_id",
            "order_value AS paid",
            f"{cast_money('goods + freight')} AS billed",
        )
        .selectExpr(
            "*",
            f"{cast_money('coalesce(paid, 0) - coalesce(billed, 0)')} AS difference",
            f"{issue_expr} AS issue",
        )
        .filter("issue IS NOT NULL")
    )
