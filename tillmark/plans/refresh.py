"""End-to-end pipeline from raw files to dashboard exports."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillmark.plans.cleaning import clean_raw_files
from tillmark.plans.exporting import export_views
from tillmark.plans.loading import load_warehouse
from tillmark.sources.snapshots import Snapshot


def run_full_refresh(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    file_names: Mapping[str, str] | None = None,
) -> Snapshot:
    """Clean, load and export into ``clean``, ``warehouse`` and ``exports`` under ``output_dir``.

    Each stage reads the previous stage's published output, and a failure stops the pipeline. Every run is a
    full rebuild, so the refresh is idempotent. Returns the published export snapshot.
    """
    clean_dir, warehouse_dir, export_dir = (
        f"{output_dir}/{stage}" for stage in ("clean", "warehouse", "exports")
    )
    clean_raw_files(spark, raw_dir, clean_dir, file_names)
    views = load_warehouse(spark, clean_dir, warehouse_dir)
    export_views(spark, views, export_dir)
    return Snapshot.current(spark, export_dir)
