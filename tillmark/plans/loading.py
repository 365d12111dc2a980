"""Load cleaned CSV files into a warehouse of typed Parquet tables and four views."""

import hashlib
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.arithmetic import cast_money
from tillmark.functions.expressions import literal, named_columns
from tillmark.operators.reshaping import union_with_label
from tillmark.plans.cleaning import clean_file_paths, read_clean_files
from tillmark.quality.constraints import validate
from tillmark.schema import CLEAN_TABLES, ITEMS, LOAD_LEVELS, PAYMENTS, REVIEWS
from tillmark.segmentation.purchases import PURCHASES, delivered_orders
from tillmark.segmentation.rfm import SCORES, rfm_customer_segments
from tillmark.segmentation.views import register_views
from tillmark.session import run_concurrently, setting
from tillmark.sources.files import FileSystem
from tillmark.sources.scratch import temporary_tables
from tillmark.sources.shop import Shop
from tillmark.sources.snapshots import Draft, Snapshot

logger = logging.getLogger(__name__)

# The column summed as a control total to check each table or view for completeness.
CONTROL_COLUMNS = {
    ITEMS.name: "price",
    PAYMENTS.name: "payment_value",
    REVIEWS.name: "review_score",
    "rfm_customer_segments": "monetary",
    "segment_category_analysis": "revenue",
    "segment_satisfaction": "n_reviews",
    "segment_geography": "revenue",
}


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count (``n_rows``) for each ``table_name``."""
    return union_with_label(
        {name: df.agg(*named_columns(n_rows="count(*)")) for name, df in tables.items()}
    )


def _log_progress(table: str) -> None:
    logger.info("%s is written", table)


def publish_snapshot(
    spark: SparkSession,
    clean_dir: str,
    warehouse_dir: str,
    on_written: Callable[[str], None] = _log_progress,
) -> Snapshot:
    """Write the seven typed tables in dependency order, validate all constraints and publish atomically.

    The CSV is parsed once; validation then reads only the columns it needs from the unpublished Parquet.
    Purchases and scores, which all views and reports depend on, are published along with the tables.
    An interrupted load is safe to rerun: tables already written from the same source files are reused.
    """
    paths = clean_file_paths(spark, clean_dir)
    typed_tables = read_clean_files(spark, paths)
    draft = Snapshot.current(spark, warehouse_dir).draft()
    fs = FileSystem(spark, clean_dir)

    def write_table(name: str, df: DataFrame) -> None:
        source_metadata = repr((CLEAN_TABLES[name], fs.data_files(paths[name])))
        draft.replace_or_resume(
            name, df, fingerprint=hashlib.sha256(source_metadata.encode()).hexdigest()
        )
        on_written(name)

    for level in LOAD_LEVELS:
        run_concurrently(
            spark, write_table, {spec.name: typed_tables[spec.name] for spec in level}
        )
    validate({name: draft.read(name) for name in CLEAN_TABLES})
    return publish_with_scores(draft)


@temporary_tables()
def publish_with_scores(draft: Draft) -> Snapshot:
    """Compute purchases and scores, then publish the draft. Its tables must already satisfy all constraints."""
    shop = Shop.of(draft)
    # Spark chooses broadcast joins by file size, and these files hold about twice as much data per byte as Snappy.
    with setting(draft.spark, "spark.sql.sources.fileCompressionFactor", "2"):
        draft.replace(
            PURCHASES,
            delivered_orders(
                shop.orders, shop.customers, shop.payments, has_copies=False
            ),
        )
    draft.replace(SCORES, rfm_customer_segments(draft.read(PURCHASES)))
    row_counts = dict(count_rows(shop.tables(CLEAN_TABLES)).collect())
    logger.info("version %d of %s: %s", draft.version, draft.root, row_counts)
    return draft.publish(row_counts=row_counts, keys_checked=True)


def load_warehouse(
    spark: SparkSession, clean_dir: str, warehouse_dir: str
) -> dict[str, DataFrame]:
    """Publish the cleaned tables, register the four views and return them keyed by name."""
    return register_views(Shop.of(publish_snapshot(spark, clean_dir, warehouse_dir)))


def audit_warehouse(
    spark: SparkSession, warehouse_dir: str, views: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the row count and control total for each published table and view."""

    def audit_relation(name: str, df: DataFrame) -> DataFrame:
        total = f"sum({CONTROL_COLUMNS[name]})" if name in CONTROL_COLUMNS else "NULL"
        kind = literal("view" if name in views else "table")
        return df.agg(
            *named_columns(
                kind=kind, n_rows="count(*)", control_total=cast_money(total)
            )
        )

    snapshot = Snapshot.current(spark, warehouse_dir)
    relations = {**{name: snapshot.read(name) for name in CLEAN_TABLES}, **views}
    return union_with_label(
        {name: audit_relation(name, df) for name, df in relations.items()},
        label="relation_name",
    )
