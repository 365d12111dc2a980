"""Revenue by state. All of a customer's revenue is attributed to the state of their latest paid purchase."""

from pyspark.sql import DataFrame

from tillmark.functions.arithmetic import (
    money_sum,
    percent,
    position,
    ratio,
    share_of_total,
)
from tillmark.functions.expressions import named_columns, over
from tillmark.operators.joins import lookup_join
from tillmark.schema import CUSTOMER_KEY
from tillmark.segmentation.purchases import PURCHASED_AT, aggregate_order_items
from tillmark.session import get_shuffle_partitions
from tillmark.sources.scratch import materialize

_CHUNKS_PER_PARTITION = 4
_BY_REVENUE = "revenue DESC, customer_state NULLS LAST"


def _aggregate_by_state(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_state").agg(
        *named_columns(n_customers="count(*)", revenue=money_sum("monetary"))
    )


def state_revenue(customers: DataFrame) -> DataFrame:
    """Aggregate paying customers and revenue by state, excluding null states from both the rows and the total."""
    return _aggregate_by_state(
        customers.filter("customer_state IS NOT NULL")
    ).selectExpr(
        f"{position(_BY_REVENUE)} AS position",
        "*",
        f"{share_of_total('revenue')} AS pct_revenue",
        f"{ratio('revenue', 'n_customers')} AS revenue_per_customer",
    )


def get_top_states(customers: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` states by revenue. Customers with a null state are ranked as a separate group."""
    return (
        _aggregate_by_state(customers)
        .selectExpr(
            f"{position(_BY_REVENUE)} AS position",
            "*",
            f"{ratio('revenue', 'n_customers', places=2)} AS revenue_per_customer",
        )
        .filter(f"position <= {k}")
    )


def compute_freight_share_by_state(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Compute freight as a share of the amount billed for paid purchases, by customer state."""
    amount_sums = named_columns(
        revenue=money_sum("revenue"),
        goods=money_sum("goods"),
        freight=money_sum("freight"),
    )
    return (
        purchases.filter("n_payments > 0")
        .withColumnRenamed("order_value", "revenue")
        .join(aggregate_order_items(items), "order_id", "left")
        .groupBy(CUSTOMER_KEY)
        .agg(
            *named_columns(
                customer_state=f"max_by(customer_state, struct({PURCHASED_AT}, order_id))"
            ),
            *amount_sums,
        )
        .groupBy("customer_state")
        .agg(*named_columns(n_customers="count(*)"), *amount_sums)
        .selectExpr(
            "*",
            f"{percent('freight', 'goods + freight')} AS pct_freight",
            f"{ratio('freight', 'n_customers')} AS freight_per_customer",
        )
    )


def _summarize_history_chunks(purchases: DataFrame) -> DataFrame:
    """Range-partition each customer's history into chunks (usually one) and summarize state changes per chunk."""
    order_by = f"{PURCHASED_AT}, order_id"
    n_chunks = _CHUNKS_PER_PARTITION * get_shuffle_partitions(purchases.sparkSession)
    return (
        purchases.repartitionByRange(n_chunks, CUSTOMER_KEY, PURCHASED_AT, "order_id")
        .selectExpr("*", "spark_partition_id() AS stretch")
        .selectExpr(
            "*",
            f"lag(customer_state) {over([CUSTOMER_KEY, 'stretch'], order_by)} AS state_before",
            f"lead(customer_state) {over([CUSTOMER_KEY, 'stretch'], order_by)} AS state_after",
        )
        .groupBy(CUSTOMER_KEY, "stretch")
        .agg(
            *named_columns(
                n_orders="count(*)",
                states="collect_set(customer_state)",
                first_state="max(customer_state) FILTER (WHERE state_before IS NULL)",
                latest_state="max(customer_state) FILTER (WHERE state_after IS NULL)",
                n_moves="count_if(customer_state <> state_before)",
            )
        )
    )


def state_movers(purchases: DataFrame) -> DataFrame:
    """Find customers with purchases in multiple states and count state changes between consecutive purchases.

    An aggregation first identifies these few customers, so only their purchases are sorted. A window
    partitioned by customer would be skewed by resellers, so long histories are range-partitioned into chunks.
    Changes are counted within each chunk and then across chunk boundaries. ``purchases`` is read twice and
    should be materialized.
    """
    purchases_with_state = purchases.filter("customer_state IS NOT NULL").select(
        CUSTOMER_KEY, "customer_state", PURCHASED_AT, "order_id"
    )
    movers = (
        purchases_with_state.groupBy(CUSTOMER_KEY)
        .agg(*named_columns(moved="min(customer_state) <> max(customer_state)"))
        .filter("moved")
    )
    mover_purchases = lookup_join(
        purchases_with_state,
        materialize(movers.select(CUSTOMER_KEY), "movers"),
        CUSTOMER_KEY,
    )
    return (
        _summarize_history_chunks(materialize(mover_purchases, "moves"))
        .selectExpr(
            "*",
            f"first_state <> lag(latest_state) {over([CUSTOMER_KEY], 'stretch')} AS moved",
        )
        .groupBy(CUSTOMER_KEY)
        .agg(
            *named_columns(
                n_orders="sum(n_orders)",
                n_states="bigint(size(array_distinct(flatten(collect_list(states)))))",
                first_state="min_by(first_state, stretch)",
                latest_state="max_by(latest_state, stretch)",
                n_moves="sum(n_moves) + count_if(moved)",
            )
        )
    )
