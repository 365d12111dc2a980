"""Streaming jobs that maintain one row per customer.

Static customer lookup tables are loaded into the state store once, to avoid rescanning them in every micro-batch.
"""

from pyspark.sql import DataFrame

from tillmark.functions.arithmetic import money_sum
from tillmark.functions.dates import days_between
from tillmark.functions.expressions import named_columns
from tillmark.schema import ORDERS, PAYMENTS, CUSTOMER_KEY
from tillmark.segmentation.purchases import (
    PURCHASED_AT,
    anchor_date,
    filter_status,
    get_purchases,
)
from tillmark.segmentation.rfm import (
    SCORES,
    SEGMENT_COLUMNS,
    TOTALS,
    score_customers,
    with_recency,
)
from tillmark.sources.shop import open_shop
from tillmark.sources.snapshots import Snapshot
from tillmark.streaming.runner import RunningStream, Stream, UpsertTarget
from tillmark.streaming.state import (
    deduplicate_stream,
    delta_expr,
    join_running_totals,
    two_smallest,
)

KNOWN_PURCHASES = "known_purchases"
ACCOUNTS = "accounts"
REPEAT_BUYERS = "repeat_buyers"


def start_rfm_segments(stream: Stream) -> RunningStream:
    """Start a stream that updates ``customer_totals`` as payments arrive for known purchases.

    Scores are relative, so ``rfm_customer_segments`` is recomputed from all totals whenever the stream has caught up.
    """

    def load_known_purchases() -> DataFrame:
        purchases = get_purchases(
            open_shop(stream.spark, stream.data_dir), with_payments=False
        )
        return purchases.select(
            "order_id", CUSTOMER_KEY, "customer_state", PURCHASED_AT
        )

    def compute_scores(snapshot: Snapshot) -> DataFrame:
        rfm_metrics = with_recency(
            snapshot.read(TOTALS), anchor_date(snapshot.read(KNOWN_PURCHASES))
        )
        return score_customers(rfm_metrics).select(*SEGMENT_COLUMNS)

    payments = deduplicate_stream(
        stream.read(PAYMENTS).select(*PAYMENTS.key, "payment_value"), PAYMENTS.key
    )
    order_aggs = named_columns(
        n_payments="count(payment_sequential)", paid="sum(payment_value)"
    )
    customer_totals = (
        join_running_totals(
            payments,
            stream.read_fixed(KNOWN_PURCHASES, load_known_purchases),
            "order_id",
            *order_aggs,
        )
        .filter(f"{delta_expr('n_payments')} > 0")
        .groupBy(CUSTOMER_KEY)
        .agg(
            *named_columns(
                # If an order's payments span several micro-batches, count the order only in the first.
                frequency=f"count_if({delta_expr('n_payments')} = now.n_payments)",
                monetary=money_sum(delta_expr("paid")),
                latest=f"max(struct({PURCHASED_AT}, order_id, customer_state))",
            )
        )
        .selectExpr(
            "* EXCEPT (latest)",
            f"date(latest.{PURCHASED_AT}) AS last_purchase_date",
            "latest.customer_state",
        )
    )
    return stream.publish(
        customer_totals,
        {TOTALS: UpsertTarget([CUSTOMER_KEY])},
        {SCORES: compute_scores},
    )


def start_second_purchases(stream: Stream) -> RunningStream:
    """Start a stream that maintains ``repeat_buyers``, the customers to exclude from second-order offers.

    The state holds each customer's purchase count and two earliest purchases, which is enough to correct the
    pair when an older purchase arrives late.
    """

    def load_accounts() -> DataFrame:
        customers = open_shop(stream.spark, stream.data_dir).customers
        return customers.filter(f"{CUSTOMER_KEY} IS NOT NULL").select(
            "customer_id", CUSTOMER_KEY
        )

    delivered = filter_status(stream.read(ORDERS)).filter(f"{PURCHASED_AT} IS NOT NULL")
    purchases = deduplicate_stream(
        delivered.select("order_id", "customer_id", PURCHASED_AT), ORDERS.key
    ).selectExpr("customer_id", f"struct({PURCHASED_AT}, order_id) AS purchase")
    earliest_agg = two_smallest("purchase").alias("earliest")
    earliest_delta = "array_except(now.earliest, coalesce(before.earliest, array()))"
    first_purchased_at = f"earliest[0].{PURCHASED_AT}"
    second_purchased_at = f"earliest[1].{PURCHASED_AT}"
    accounts = stream.read_fixed(ACCOUNTS, load_accounts)
    repeat_buyers = (
        join_running_totals(
            purchases,
            accounts,
            "customer_id",
            *named_columns(n="count(purchase)"),
            earliest_agg,
        )
        .filter(f"{delta_expr('n')} > 0")
        .selectExpr(
            CUSTOMER_KEY,
            f"{delta_expr('n')} AS n",
            f"posexplode_outer({earliest_delta}) AS (place, purchase)",
        )
        .groupBy(CUSTOMER_KEY)
        .agg(*named_columns(n_orders="sum(IF(place > 0, 0, n))"), earliest_agg)
        .filter("n_orders > 1")
        .selectExpr(
            CUSTOMER_KEY,
            "earliest[0].order_id AS first_order_id",
            "earliest[1].order_id AS second_order_id",
            f"{second_purchased_at} AS second_purchase",
            f"{days_between(first_purchased_at, second_purchased_at)} AS days_between",
            "n_orders",
        )
    )
    return stream.publish(repeat_buyers, {REPEAT_BUYERS: UpsertTarget([CUSTOMER_KEY])})
