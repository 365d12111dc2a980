"""Customer analytics for online marketplaces. Folders may be any URI that Spark can read."""

import argparse
import datetime as dt
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmark import catalog
from tillmark.errors import ConfigurationError, DataQualityError
from tillmark.models import clustering, promises, propensity, recommendations, value
from tillmark.plans import (
    backfill,
    campaigns,
    cleaning,
    database,
    exporting,
    incremental,
    ingestion,
    loading,
    order_merge,
    refresh,
    reporting,
)
from tillmark.quality import quarantine
from tillmark.quality.products import get_cleaned_tables
from tillmark.schema import CAMPAIGN_CONTACTS, INPUT_TABLES, ORDER_UPDATES
from tillmark.segmentation.history import segment_history
from tillmark.segmentation.views import CustomerBase, register_views
from tillmark.session import build_session
from tillmark.sources.jdbc import Database
from tillmark.sources.shop import Shop, open_shop
from tillmark.sources.snapshots import Snapshot
from tillmark.streaming import customers, orders, payments
from tillmark.streaming.runner import Stream

STREAMS = {
    "payment-ingest": payments.start_payment_ingest,
    "daily-orders": orders.start_daily_orders,
    "order-states": orders.start_order_states,
    "reviews-by-delay": orders.start_reviews_by_delay,
    "segments": customers.start_rfm_segments,
    "second-purchases": customers.start_second_purchases,
}

# How to fit each model, and how to apply it once saved.
MODELS = {
    "clusters": (
        clustering.train_customer_clusters,
        clustering.predict_customer_clusters,
    ),
    "repeat-propensity": (
        propensity.train_repeat_propensity,
        propensity.predict_repeat_propensity,
    ),
    "customer-value": (value.train_customer_value, value.predict_customer_value),
    "delivery-estimates": (
        promises.train_delivery_estimates,
        promises.predict_delivery_estimates,
    ),
    "recommendations": (
        recommendations.train_category_recommendations,
        recommendations.predict_category_recommendations,
    ),
}


def _folder(text: str) -> str:
    return text.rstrip("/") or text


def _file_name(text: str) -> tuple[str, str]:
    table, _, file_name = text.partition("=")
    if table not in INPUT_TABLES or not file_name:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=FILE with a table out of {', '.join(INPUT_TABLES)}"
        )
    return table, file_name


_ARGUMENTS = {
    "data_dir": {
        "type": _folder,
        "help": "a folder of <table>.parquet or <table>.csv, or a published warehouse",
    },
    "clean_dir": {"type": _folder, "help": "the output folder of `clean`"},
    "output_dir": {"type": _folder, "help": "the folder that the job publishes to"},
    "model_dir": {"type": _folder, "help": "the folder of the saved model"},
    "table": {"help": "the name of a published table, as `locate` lists it"},
    "statement": {"help": "a Spark SQL query"},
    "--file": {
        "type": _file_name,
        "action": "append",
        "default": [],
        "metavar": "TABLE=FILE",
        "help": "the file of a table that is called otherwise",
    },
    "--contacts": {
        "type": _folder,
        "help": "the folder that holds campaign_contacts, if data_dir does not",
    },
    "--month": {
        "type": dt.date.fromisoformat,
        "action": "append",
        "help": "redo only this date's month",
    },
    "--batches": {
        "type": int,
        "default": 3,
        "help": "how many steps to split the new updates into",
    },
    "--interval": {
        "help": "keep running, with a batch every so often, such as '1 minute'"
    },
    "--superseded": {
        "action": "store_true",
        "help": "print the folders that are no longer needed instead",
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--rows": {
        "type": int,
        "default": 50,
        "help": "how many rows to print without --output",
    },
}


def _open_shop_from_args(spark: SparkSession, args: Namespace) -> Shop:
    return open_shop(spark, args.data_dir, dict(args.file))


def _show(result: DataFrame, rows: int = 200) -> None:
    result.show(rows, truncate=False)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result, args.rows)


def run_profile(spark: SparkSession, args: Namespace) -> None:
    """Profile raw tables, however dirty, and save every section."""
    _show(
        reporting.data_profile_report(
            _open_shop_from_args(spark, args), args.output_dir
        )
    )
    report = Snapshot.current(spark, args.output_dir)
    if reporting.COLUMN_FITNESS in report.tables:
        _show(
            report.read(reporting.COLUMN_FITNESS)
            .filter("n_malformed + n_unfit > 0")
            .orderBy("table_name")
        )


def run_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split raw tables into accepted and rejected rows."""
    published = quarantine.quarantine(
        _open_shop_from_args(spark, args), args.output_dir
    )
    _show(
        quarantine.verdict_counts(published)
        .filter("n_rows > 0")
        .orderBy("table_name", "verdict")
    )


def run_clean(spark: SparkSession, args: Namespace) -> None:
    """Clean a delivery, check it and publish seven CSV tables."""
    cleaning.clean_raw_files(spark, args.data_dir, args.output_dir, dict(args.file))


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Load cleaned CSV into the Parquet warehouse, all or nothing."""
    loading.publish_snapshot(spark, args.clean_dir, args.output_dir)


def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Add the sound records of a dirty CSV delivery to a warehouse and set the others aside."""
    published = ingestion.ingest_files(
        _open_shop_from_args(spark, args), args.output_dir
    )
    _show(ingestion.verdict_counts(published).orderBy("source_table", "verdict"))


def run_load_database(spark: SparkSession, args: Namespace) -> None:
    """Load cleaned CSV and the four views into the database at TILLMARK_JDBC_URL, all or nothing."""
    target = Database.from_environment(spark)
    database.load_database(target, args.clean_dir)
    _show(database.orders_by_status(database.open_database(target)))


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Export the four views as CSV for the dashboard."""
    exporting.export_views(
        spark, CustomerBase(_open_shop_from_args(spark, args)).views(), args.output_dir
    )


def run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Clean, load and export in one go."""
    refresh.run_full_refresh(spark, args.data_dir, args.output_dir, dict(args.file))


def run_report(spark: SparkSession, args: Namespace) -> None:
    """Score the customers and save the thirteen sections of the retention report."""
    _show(
        reporting.publish_retention_report(
            _open_shop_from_args(spark, args), args.output_dir
        )
    )


def run_campaigns(spark: SparkSession, args: Namespace) -> None:
    """Draw the audiences and control groups of the three campaigns, and extend the contact log."""
    shop = _open_shop_from_args(spark, args)
    log = open_shop(spark, args.contacts) if args.contacts else shop
    campaigns.launch_campaigns(shop, log.table(CAMPAIGN_CONTACTS.name), args.output_dir)


def run_history(spark: SparkSession, args: Namespace) -> None:
    """Store each person's segment at every month end."""
    _show(
        segment_history(
            backfill.backfill_segments(
                _open_shop_from_args(spark, args), args.output_dir, args.month
            )
        )
    )


def run_merge_orders(spark: SparkSession, args: Namespace) -> None:
    """Merge new order updates into a stored orders table."""
    order_merge.merge_order_updates(
        _open_shop_from_args(spark, args), args.output_dir, args.batches
    )


def run_refresh_scores(spark: SparkSession, args: Namespace) -> None:
    """Apply order updates to stored scores, building those first if there are none."""
    shop = _open_shop_from_args(spark, args)
    if not Snapshot.current(spark, args.output_dir).version:
        incremental.build_scores(shop, args.output_dir)
    incremental.refresh_scores(shop, shop.table(ORDER_UPDATES.name), args.output_dir)


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a stream."""
    STREAMS[args.name](
        Stream(spark, args.data_dir, args.output_dir, args.interval)
    ).wait()


def run_train(spark: SparkSession, args: Namespace) -> None:
    """Fit a model and save it."""
    train, _ = MODELS[args.name]
    train(_open_shop_from_args(spark, args), args.model_dir)


def run_predict(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model to a shop's customers or open orders."""
    _, predict = MODELS[args.name]
    _write_or_show(predict(_open_shop_from_args(spark, args), args.model_dir), args)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries that `list` shows."""
    _write_or_show(catalog.get_all_queries()[args.name](spark, args.data_dir), args)


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the seven tables and the four views."""
    shop = _open_shop_from_args(spark, args)
    for name, table in get_cleaned_tables(shop).items():
        table.createOrReplaceTempView(name)
    register_views(shop)
    _write_or_show(spark.sql(args.statement), args)


def run_show(spark: SparkSession, args: Namespace) -> None:
    """Print a Parquet table that a job or stream has published, such as a section of a report."""
    _write_or_show(Snapshot.current(spark, args.output_dir).read(args.table), args)


def run_locate(spark: SparkSession, args: Namespace) -> None:
    """Print where the current version of each table in an output folder lies."""
    published = Snapshot.current(spark, args.output_dir)
    if not published.version:
        raise FileNotFoundError(f"nothing has been published in {args.output_dir}")
    if args.superseded:
        for path in published.superseded_paths():
            print(path)
        return
    for name, table in sorted(published.tables.items()):
        for folder in [*table.folders, *table.changes]:
            print(f"{name}\t{published.root}/{folder}")


def _list_queries() -> None:
    for area in catalog.AREAS:
        print(area)
        for name, query in catalog.get_area_queries(area).items():
            print(f"  {name:30}{inspect.getdoc(query)}")


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands; each names the function that runs it as ``run``."""
    parser = argparse.ArgumentParser(prog="tillmark", description=__doc__)
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(run: Callable, *arguments: str, names: Sequence[str] = ()) -> None:
        name = run.__name__.removeprefix("run_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        if names:
            sub.add_argument(
                "name", choices=names, metavar="NAME", help=", ".join(names)
            )
        for argument in arguments:
            sub.add_argument(argument, **_ARGUMENTS[argument])

    job = ("data_dir", "output_dir", "--file")
    for run in (run_profile, run_quarantine, run_clean, run_ingest):
        command(run, *job)
    command(run_load, "clean_dir", "output_dir")
    command(run_load_database, "clean_dir")
    for run in (run_export, run_refresh, run_report, run_refresh_scores):
        command(run, *job)
    command(run_campaigns, *job, "--contacts")
    command(run_history, *job, "--month")
    command(run_merge_orders, *job, "--batches")
    command(run_stream, "data_dir", "output_dir", "--interval", names=list(STREAMS))
    command(run_train, "data_dir", "model_dir", "--file", names=list(MODELS))
    command(
        run_predict,
        "data_dir",
        "model_dir",
        "--file",
        "--output",
        "--rows",
        names=list(MODELS),
    )
    command(
        run_query,
        "data_dir",
        "--output",
        "--rows",
        names=list(catalog.get_all_queries()),
    )
    command(run_sql, "data_dir", "statement", "--file", "--output", "--rows")
    command(run_show, "output_dir", "table", "--output", "--rows")
    command(run_locate, "output_dir", "--superseded")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command; returns 1 if it refused its input or settings."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillmark").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (DataQualityError, ConfigurationError, FileNotFoundError) as error:
        print(f"tillmark: {error}", file=sys.stderr)
        return 1
    return 0
