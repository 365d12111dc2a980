"""Backfill historical customer segments as of each month end."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillmark.segmentation.history import monthly_segments, list_purchase_months
from tillmark.segmentation.purchases import materialize_purchases
from tillmark.sources.scratch import temporary_tables
from tillmark.sources.shop import Shop
from tillmark.sources.snapshots import Snapshot

MONTHLY_SEGMENTS = "monthly_segments"


@temporary_tables()
def backfill_segments(
    shop: Shop, history_dir: str, months: Sequence[dt.date] | None = None
) -> DataFrame:
    """Write each customer's segment for every month with purchases, or recompute only ``months``.

    The table is partitioned by month. If ``months`` is given, other partitions are untouched. Returns the full table.
    """
    purchases = materialize_purchases(shop, without=["order_id", "customer_state"])
    purchase_months = list_purchase_months(purchases)
    target_months = (
        purchase_months
        if months is None
        else [month.replace(day=1) for month in months]
    )

    draft = Snapshot.current(shop.spark, history_dir).draft()
    if months is None:
        draft.tables.pop(MONTHLY_SEGMENTS, None)
    draft.replace_partitions(
        MONTHLY_SEGMENTS,
        monthly_segments(purchases, purchase_months, target_months),
        "month_start",
        target_months,
    )
    return draft.publish().read(MONTHLY_SEGMENTS)
