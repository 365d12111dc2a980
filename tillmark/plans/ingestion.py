"""Append a raw CSV delivery to an existing warehouse, rejecting records that would violate a constraint.

Each record gets the first matching verdict: ``malformed``, ``bad_value``, ``missing``, ``domain`` or ``orphan``
as in quarantine; ``copy`` if it duplicates an existing row or an earlier accepted record; ``conflict`` if it has
the same key as such a row but different values; otherwise ``accepted``. Existing rows are never updated, so
rerunning the same delivery adds no rows.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillmark.errors import DataQualityError
from tillmark.functions.expressions import case_when, literal, named_columns
from tillmark.operators.joins import prefilter_by_keys, lookup_join
from tillmark.operators.reshaping import union_all
from tillmark.plans.loading import publish_with_scores
from tillmark.quality.deliveries import Delivery
from tillmark.quality.products import CATEGORY, ENGLISH_CATEGORY, clean_products
from tillmark.quality.quarantine import row_faults, with_known_parents
from tillmark.quality.records import BAD_VALUE, MALFORMED, split_records, type_fields
from tillmark.schema import LOAD_LEVELS, PRODUCTS, RAW_TABLES, RECORD_TABLES, TableSpec
from tillmark.session import run_concurrently
from tillmark.sources.scratch import materialize, temporary_tables
from tillmark.sources.shop import Shop
from tillmark.sources.snapshots import Snapshot

logger = logging.getLogger(__name__)

# Audit tables for the latest run: the verdict for each record, and the raw text of rejected records.
RECORD_VERDICTS = "record_verdicts"
REFUSED_RECORDS = "refused_records"
ACCEPTED = "accepted"


@temporary_tables()
def ingest_files(shop: Shop, warehouse_dir: str) -> Snapshot:
    """Ingest seven CSV tables with headers, using the accompanying translation file for product categories."""
    delivery = Delivery(shop, RAW_TABLES | RECORD_TABLES)
    records = run_concurrently(
        shop.spark, lambda name, _: delivery.records(name), RECORD_TABLES
    )
    if non_csv_tables := [name for name, df in records.items() if df is None]:
        raise DataQualityError(
            f"only CSV can be ingested, which {', '.join(non_csv_tables)} is not"
        )
    return _ingest(records, delivery.translation, warehouse_dir)


@temporary_tables()
def ingest_records(
    records: DataFrame, translation: DataFrame, warehouse_dir: str
) -> Snapshot:
    """Ingest a table of unparsed CSV records, each with its ``record_id`` and ``source_table``."""
    typed = {
        name: type_fields(split_records(records, spec), spec)
        for name, spec in RECORD_TABLES.items()
    }
    parsed = run_concurrently(
        records.sparkSession, lambda name, df: materialize(df, name, "zstd"), typed
    )
    return _ingest(parsed, translation, warehouse_dir)


def verdict_counts(snapshot: Snapshot) -> DataFrame:
    """Count the records of the latest ingestion run by table and verdict."""
    return (
        snapshot.read(RECORD_VERDICTS)
        .groupBy("source_table", "verdict")
        .agg(*named_columns(n_records="count(*)"))
    )


def _ingest(
    records: Mapping[str, DataFrame], translation: DataFrame, warehouse_dir: str
) -> Snapshot:
    draft = Snapshot.current(translation.sparkSession, warehouse_dir).draft()
    is_accepted = f"verdict = {literal(ACCEPTED)}"

    def ingest_table(name: str, spec: TableSpec) -> DataFrame:
        df = (
            clean_products(records[name], translation)
            if spec == PRODUCTS
            else records[name]
        )
        checked = materialize(_check_constraints(df, spec, draft), "checked", "zstd")
        resolved = materialize(
            _resolve_key_conflicts(checked, spec, draft.read(name)), "judged", "zstd"
        )
        draft.append(name, resolved.filter(is_accepted).select(*spec.columns))
        return resolved.select(
            "record_id",
            *named_columns(source_table=literal(name)),
            "verdict",
            "bad_column",
            "csv_text",
        )

    verdicts = {}
    for level in LOAD_LEVELS:
        verdicts |= run_concurrently(
            draft.spark, ingest_table, {spec.name: spec for spec in level}
        )
    all_verdicts = union_all(verdicts.values())
    draft.replace(RECORD_VERDICTS, all_verdicts.drop("csv_text"))
    draft.replace(REFUSED_RECORDS, all_verdicts.filter(f"NOT {is_accepted}"))
    logger.info(
        "records for %s: %s",
        warehouse_dir,
        sorted(map(tuple, verdict_counts(draft).collect())),
    )
    return publish_with_scores(draft)


def _check_constraints(
    df: DataFrame, spec: TableSpec, warehouse: Snapshot
) -> DataFrame:
    """Set ``verdict`` and ``bad_column`` for records that fail a row-level or foreign key check."""
    parents = {
        field.references: prefilter_by_keys(
            warehouse.read(field.references), df.select(field.name)
        )
        for field in spec.foreign_keys
    }
    joined, orphan_conditions = with_known_parents(df, spec, parents, keys_from=df)
    rules = {
        MALFORMED: {None: "is_malformed"},
        BAD_VALUE: {
            column: f"unfit.{column} IS NOT NULL"
            for column in RECORD_TABLES[spec.name].columns
        },
        **row_faults(spec),
        "orphan": orphan_conditions,
    }
    cases = [
        (condition, verdict, column)
        for verdict, checks in rules.items()
        for column, condition in checks.items()
    ]
    # The English category is not a source column, so report a missing translation against the source category.
    column_cases = [
        (condition, CATEGORY if column == ENGLISH_CATEGORY else column)
        for condition, _, column in cases
    ]
    return joined.selectExpr(
        "record_id",
        "csv_text",
        *spec.columns,
        f"{case_when(case[:2] for case in cases)} AS verdict",
        f"{case_when(column_cases)} AS bad_column",
    )


def _resolve_key_conflicts(
    checked: DataFrame, spec: TableSpec, existing: DataFrame
) -> DataFrame:
    """Classify valid records as accepted, duplicate or conflicting.

    For each key, an existing row takes precedence, followed by the record with the lowest ``record_id``.
    """
    match_exprs = (
        f"to_json(struct({', '.join(spec.key)})) AS row_key",
        f"struct({', '.join(spec.columns)}) AS row",
    )
    valid = checked.filter("verdict IS NULL")
    keys = valid.select(*spec.key)
    candidates = union_all(
        [
            valid,
            prefilter_by_keys(existing, keys).join(
                keys.distinct(), list(spec.key), "left_semi"
            ),
        ]
    )
    by_key = candidates.selectExpr("record_id", *match_exprs).groupBy("row_key")
    first_per_key = by_key.agg(*named_columns(holder="min(struct(record_id, row))"))
    key_verdict = case_when(
        [("holder.record_id = record_id", ACCEPTED), ("holder.row = row", "copy")],
        "conflict",
    )
    return lookup_join(
        checked.selectExpr("*", *match_exprs), first_per_key, "row_key", "left"
    ).selectExpr(
        *(
            (
                f"coalesce(verdict, {key_verdict}) AS verdict"
                if column == "verdict"
                else column
            )
            for column in checked.columns
        )
    )
