"""Merge a change feed with late, duplicate and out-of-order updates into a stored orders table.

An order's latest update is determined by ``updated_at``, with ties broken by the highest ``update_id``. Both are
stored on each row, so stale updates are ignored whenever they arrive and applying a batch is idempotent.
"""

import datetime as dt
import hashlib
import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame

from tillmark.functions.expressions import literal, named_columns
from tillmark.schema import ORDER_UPDATES, ORDERS, TIMESTAMP
from tillmark.sources.files import FileSystem
from tillmark.sources.scratch import materialize, temporary_tables
from tillmark.sources.shop import Shop, read_table
from tillmark.sources.snapshots import Snapshot

logger = logging.getLogger(__name__)

STORED_COLUMNS = (*ORDERS.columns, "last_update_id", "updated_at")


def build_initial_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate the exported orders and add null update metadata to match the stored schema."""
    return orders.distinct().selectExpr(
        *ORDERS.columns,
        "bigint(NULL) AS last_update_id",
        f"CAST(NULL AS {TIMESTAMP}) AS updated_at",
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order in the stored schema. ``updates`` may be a streaming DataFrame."""
    update_struct = f"struct(updated_at, update_id AS last_update_id, {', '.join(ORDERS.columns[1:])})"
    latest_updates = updates.groupBy("order_id").agg(
        *named_columns(winner=f"max({update_struct})")
    )
    return latest_updates.select("order_id", "winner.*").select(*STORED_COLUMNS)


def get_effective_updates(snapshot: Snapshot, updates: DataFrame) -> DataFrame:
    """Return each order's latest update with its ``previous_customer_id``, unless stale or already applied."""
    latest_updates = materialize(get_latest_updates(updates), "order_updates")
    existing = snapshot.read(
        ORDERS.name, keys=latest_updates.select("order_id")
    ).selectExpr(
        "order_id",
        "customer_id AS previous_customer_id",
        "struct(updated_at, last_update_id) AS known",
    )
    return (
        latest_updates.join(existing, "order_id", "left")
        .filter(
            "known.updated_at IS NULL OR struct(updated_at, last_update_id) > known"
        )
        .drop("known")
    )


def _split_into_batches(
    updates: DataFrame, n_batches: int
) -> Iterator[tuple[DataFrame, dt.datetime]]:
    """Yield batches of roughly equal size in arrival order, each with its maximum ``received_at``."""
    quantiles = ", ".join(literal(i / n_batches) for i in range(1, n_batches + 1))
    cutoffs = updates.selectExpr(
        f"percentile_approx(received_at, array({quantiles}))"
    ).first()[0]
    remaining = updates
    for cutoff in sorted(set(cutoffs or [])):
        yield remaining.filter(f"received_at <= {literal(cutoff)}"), cutoff
        remaining = updates.filter(f"received_at > {literal(cutoff)}")


def _fingerprint(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:20]


def merge_order_updates(shop: Shop, table_dir: str, n_batches: int = 3) -> Snapshot:
    """Upsert unprocessed change feed files in batches, initializing a new table from ``shop.orders``.

    Progress is tracked per file, so a new or rewritten file is merged in full regardless of the age of its rows.
    Each batch is published atomically with its maximum ``received_at`` as a checkpoint. A run resumes from that
    checkpoint only if the pending files are exactly the same.
    """
    if n_batches < 1:
        raise ValueError("n_batches must be at least 1")
    spark = shop.spark
    feed_path = shop.path(ORDER_UPDATES.name)
    if feed_path is None:
        raise FileNotFoundError(
            f"{ORDER_UPDATES.name} must be delivered as a file or a folder of files"
        )
    snapshot = Snapshot.current(spark, table_dir)
    if not snapshot.version:
        draft = snapshot.draft()
        draft.replace(ORDERS.name, build_initial_orders(shop.orders))
        snapshot = draft.publish()

    files = {
        _fingerprint(file): file.path
        for file in FileSystem(spark, feed_path).data_files(feed_path)
    }
    pending = sorted(files.keys() - set(snapshot.progress.get("merged_files", [])))
    if not pending:
        return snapshot
    updates = read_table(
        spark, feed_path, ORDER_UPDATES, [files[fingerprint] for fingerprint in pending]
    )
    if snapshot.progress.get("merging") == _fingerprint(pending):
        high_watermark = dt.datetime.fromisoformat(
            snapshot.progress["received_through"]
        )
        updates = updates.filter(f"received_at > {literal(high_watermark)}")

    for batch, cutoff in _split_into_batches(updates, n_batches):
        draft = snapshot.draft()
        with temporary_tables():
            draft.upsert(
                ORDERS.name,
                get_effective_updates(snapshot, batch).select(*STORED_COLUMNS),
                ORDERS.key,
            )
        snapshot = draft.publish(
            merging=_fingerprint(pending), received_through=cutoff.isoformat()
        )
        logger.info("merged the updates received through %s", cutoff)
    return snapshot.draft().publish(merging=None, merged_files=sorted(files))
