"""Streaming ingestion of payment CSV records into a typed table."""

from pyspark.sql import DataFrame

from tillmark.functions.arithmetic import cast_money, money_sum
from tillmark.functions.expressions import literal, named_columns, stack
from tillmark.operators.reshaping import concat_columns, union_all
from tillmark.quality.records import BAD_VALUE, MALFORMED, MISSING, OK, conform_records
from tillmark.schema import CSV_RECORDS, PAYMENTS
from tillmark.sources.snapshots import Snapshot
from tillmark.streaming.runner import RunningStream, Stream, UpsertTarget

REJECTED_RECORDS = "refused_records"


def start_payment_ingest(stream: Stream) -> RunningStream:
    """Stream deduplicated payments into ``order_payments`` and quarantine invalid records in ``refused_records``.

    For each payment key, the record with the lowest ``record_id`` is kept, regardless of arrival order.
    """
    records = conform_records(stream.read(CSV_RECORDS), PAYMENTS)
    rejected_df = records.filter(f"status <> {literal(OK)}").select(
        "record_id", "status", "bad_column", "csv_text"
    )
    non_key_columns = ", ".join(
        column for column in PAYMENTS.columns if column not in PAYMENTS.key
    )
    valid_df = (
        records.filter(f"status = {literal(OK)}")
        .groupBy(*PAYMENTS.key)
        .agg(
            *named_columns(
                kept=f"min(struct(record_id, {non_key_columns}))", n_records="count(*)"
            )
        )
        .select(*PAYMENTS.key, "kept.*", "n_records")
        .select(*PAYMENTS.columns, "record_id", "n_records")
    )
    targets = {
        PAYMENTS.name: UpsertTarget(
            PAYMENTS.key,
            lambda df: df.filter("status IS NULL").select(*valid_df.columns),
        ),
        REJECTED_RECORDS: UpsertTarget(
            CSV_RECORDS.key,
            lambda df: df.filter("status IS NOT NULL").select(*rejected_df.columns),
        ),
    }
    return stream.publish(union_all([valid_df, rejected_df]), targets)


def summarize_ingest_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return cumulative record counts by ingestion outcome, with the total value of the stored payments."""
    rejected_statuses = (MALFORMED, BAD_VALUE, MISSING)
    metrics = concat_columns(
        snapshot.read(PAYMENTS.name).agg(
            *named_columns(
                n_stored="count(*)",
                n_resent="coalesce(sum(n_records - 1), 0)",
                value=money_sum("payment_value"),
            )
        ),
        snapshot.read(REJECTED_RECORDS).agg(
            *named_columns(
                **{
                    f"n_{status}": f"count_if(status = {literal(status)})"
                    for status in rejected_statuses
                }
            )
        ),
    )
    outcome_rows = [
        ("'stored'", "n_stored", "value"),
        ("'duplicate'", "n_resent", cast_money("NULL")),
        *(
            (literal(status), f"n_{status}", cast_money("NULL"))
            for status in rejected_statuses
        ),
    ]
    return metrics.selectExpr(
        stack(["outcome", "n_records", "total_value"], outcome_rows)
    )
