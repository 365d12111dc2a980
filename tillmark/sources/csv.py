"""Read and write CSV files with headers, preserving values on a round trip.

Fields are comma-separated and may be enclosed in double quotes, with embedded quotes escaped by doubling. Records
end with LF or CRLF. Backslashes are literal and whitespace is not trimmed. A "file" may also be a directory of part
files, each with its own header.

All files are parsed by Spark's CSV reader with the same dialect, regardless of size. A file is splittable if every
line is a complete record. A file that is gzipped or has multiline records is read by a single task, so large tables
of that kind should be supplied as part files, as written by :func:`write_csv`.
"""

import csv
import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession

from tillmark.errors import DataQualityError
from tillmark.functions.casting import (
    TIMESTAMP_FORMAT,
    null_if_missing,
    parse,
    split_record,
)
from tillmark.functions.expressions import literal, named_columns
from tillmark.operators.reshaping import union_all
from tillmark.schema import TIMESTAMP, TableSpec
from tillmark.session import run_concurrently
from tillmark.sources.files import FileSystem, exact_pattern
from tillmark.sources.snapshots import Snapshot

logger = logging.getLogger(__name__)

# Longer fields raise an error, so an unclosed quote cannot consume the rest of a large file as one value.
MAX_FIELD_CHARACTERS = 4_000_000
_RECORDS_PER_PART = 1_000_000

# Nearly every CSV reader supports gzip, and Spark can write it without native libraries.
CSV_CODEC = "gzip"
_COMPRESSION_LEVEL = {"zlib.compress.level": "FOUR"}

_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "header": True,
}

_QUOTED_TAIL_PATTERN = r'(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?>"{_QUOTED_TAIL_PATTERN}|[^",][^,]*+|)'
_FULL_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
_RECORD_END_PATTERN = rf"\A{_QUOTED_TAIL_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


class _Layout(NamedTuple):
    """Format properties that files must share to be read together."""

    header: str
    spans_lines: bool
    quotes_final_return: bool


def read_csv_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    optional: Collection[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Read ``columns`` as strings, with the raw ``record_text`` and an ``is_malformed`` flag for wrong field counts.

    Columns are matched against each file's header, ignoring order and case. Unknown or duplicate columns raise an
    error, as do missing ones that are not ``optional``. A ``strict`` read also fails on invalid quoting, and avoids
    the cost of retaining the raw text of well-formed records.
    """
    paths = [paths] if isinstance(paths, str) else paths
    if missing_path := next(
        (path for path in paths if not FileSystem(spark, path).exists(path)), None
    ):
        raise FileNotFoundError(f"{missing_path} does not exist")
    dfs = [
        _read_files(
            spark,
            files,
            layout,
            _parse_header(layout.header, files[0], columns, optional),
            strict,
        )
        for layout, files in _group_files_by_layout(spark, paths, strict).items()
    ]
    empty_df = spark.range(0).selectExpr(
        "string(NULL) AS record_text",
        "false AS is_malformed",
        *(f"string(NULL) AS {column}" for column in columns),
    )
    return union_all([empty_df.limit(0), *dfs])


def read_text_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    optional: Collection[str] = (),
) -> DataFrame:
    """Read ``columns`` as strings using :func:`read_csv_records`, failing on any malformed record."""
    records = read_csv_records(spark, paths, columns, optional, strict=True)
    error_expr = "raise_error(concat_ws(': ', 'malformed record', record_text))"
    return records.filter(f"IF(is_malformed, {error_expr}, true)").select(*columns)


def _group_files_by_layout(
    spark: SparkSession, paths: Sequence[str], strict: bool
) -> dict[_Layout, list[str]]:
    """Group files by layout, detected in a single splittable scan of all their lines."""
    has_quote = """contains(value, '"')"""
    lines = (
        spark.read.text(list(map(exact_pattern, paths)), lineSep="\n")
        .filter(r"value NOT IN ('', '\r')")
        .selectExpr(
            "value",
            "_metadata.file_path AS file",
            "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
            # Without multiLine, the CSV reader would skip lines containing only spaces and control characters.
            rf"IF({has_quote}, value RLIKE {literal(_FULL_RECORD_PATTERN)}, value RLIKE r'[^\x00- ]') AS is_whole",
        )
    )
    has_odd_quotes = (
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
    )
    may_end_record = f"({has_quote} AND value RLIKE {literal(_RECORD_END_PATTERN)})"
    ends_with_quoted_cr = r"""endswith(value, '\r"') OR endswith(value, '\r"\r')"""
    candidates = lines.filter(
        f"place.file_block_start = 0 OR NOT is_whole OR {may_end_record} OR {ends_with_quoted_cr}"
    )
    file_stats = candidates.groupBy("file").agg(
        *named_columns(
            header="min_by(value, place)",
            # collect_set makes Spark use hash aggregation. It would otherwise sort all these lines.
            spans_lines="array_contains(collect_set(is_whole), false)",
            quotes_final_return=f"any({ends_with_quoted_cr})",
            ends_closed=f"max_by({may_end_record}, place) FILTER (WHERE NOT is_whole AND {has_odd_quotes} OR {may_end_record})",
        )
    )
    files_by_layout = defaultdict(list)
    for file, *layout, quotes_closed in sorted(file_stats.collect()):
        if quotes_closed is False:
            if strict:
                raise DataQualityError(f"{file} ends inside a quoted field")
            logger.warning(
                "%s ends inside a quoted field, which has swallowed its last lines",
                file,
            )
        files_by_layout[_Layout(*layout)].append(unquote(file))
    return files_by_layout


def _parse_header(
    header: str, file: str, columns: Sequence[str], optional: Collection[str]
) -> list[str]:
    names = [name.lower() for name in next(csv.reader([header.replace("\r", "")]))]
    errors = {
        "unknown": [name for name in names if name not in list(columns)],
        "repeated": [column for column in columns if names.count(column) > 1],
        "absent": [
            column
            for column in columns
            if column not in names and column not in optional
        ],
    }
    if any(errors.values()):
        details = "; ".join(
            f"{error_type}: {', '.join(cols)}"
            for error_type, cols in errors.items()
            if cols
        )
        raise DataQualityError(f"the header of {file} does not conform ({details})")
    return names


def _read_files(
    spark: SparkSession,
    files: list[str],
    layout: _Layout,
    columns: list[str],
    strict: bool,
) -> DataFrame:
    # Spark only exposes raw text for records that do not match the schema, so dummy columns force a mismatch.
    keep_raw_text = layout.quotes_final_return or not strict
    dummy_cols = [f"spare_{i} boolean" for i in range(3 if keep_raw_text else 0)]
    records = (
        spark.read.schema(
            ", ".join(
                [
                    *(f"{name} string" for name in columns),
                    *dummy_cols,
                    "record_text string",
                ]
            )
        )
        .options(
            **_CSV_OPTIONS,
            multiLine=layout.spans_lines,
            columnNameOfCorruptRecord="record_text",
            columnPruning=False,
            maxCharsPerColumn=MAX_FIELD_CHARACTERS,
            unescapedQuoteHandling="RAISE_ERROR" if strict else "STOP_AT_DELIMITER",
        )
        .csv(list(map(exact_pattern, files)))
        .filter(rf"NOT (record_text <=> '' AND {columns[0]} <=> '\r')")
    )
    *leading_cols, last_col = columns
    # An unquoted last field retains the CR of a CRLF line ending. A CR inside quotes is part of the value.
    has_trailing_cr = (
        rf"""endswith({last_col}, '\r') AND endswith(record_text, '\r"') IS NOT TRUE"""
    )
    has_wrong_field_count = (
        f"size({split_record('record_text')}) IS DISTINCT FROM {len(columns)}"
    )
    return records.selectExpr(
        "record_text",
        f"{has_wrong_field_count if keep_raw_text else 'record_text IS NOT NULL'} AS is_malformed",
        *leading_cols,
        f"IF({has_trailing_cr}, nullif(left({last_col}, length({last_col}) - 1), ''), {last_col}) AS {last_col}",
    )


def cast_to_schema(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast string columns to their declared types. Missing-value markers become null; invalid values fail the job."""

    def cast_or_fail(column: str, data_type: str) -> str:
        if data_type == "string":
            return column
        error_prefix = literal(f"{spec.name}.{column} is not a valid {data_type}: ")
        error_expr = (
            f"IF({column} IS NULL, NULL, raise_error(concat({error_prefix}, {column})))"
        )
        return f"coalesce({parse(column, data_type)}, {error_expr}) AS {column}"

    normalized_df = raw_df.selectExpr(
        *(f"{null_if_missing(column)} AS {column}" for column in spec.columns)
    )
    return normalized_df.selectExpr(
        *(cast_or_fail(field.name, field.type) for field in spec.fields)
    )


def read_typed_csv(
    spark: SparkSession, paths: str | Sequence[str], spec: TableSpec
) -> DataFrame:
    """Read a table with its declared types. Without schema inference, zip prefixes keep their leading zeros."""
    return cast_to_schema(
        read_text_csv(spark, paths, spec.columns, spec.optional_columns), spec
    )


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> int:
    """Write part files with headers to a new directory, with nulls as empty fields, and return the row count.

    Timestamps are truncated to whole seconds. Truncated values are counted and logged as a warning.
    """
    observation = Observation()
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == TIMESTAMP]
    truncation_metrics = {
        name: f"count_if(extract(SECOND FROM {name}) % 1 > 0)"
        for name in timestamp_cols
    }
    df.observe(
        observation, *named_columns(n_rows="count(*)", **truncation_metrics)
    ).write.options(
        **_CSV_OPTIONS,
        **_COMPRESSION_LEVEL,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat=TIMESTAMP_FORMAT,
        maxRecordsPerFile=_RECORDS_PER_PART,
    ).csv(
        path, compression=compression
    )
    counts = observation.get
    for name in filter(counts.get, truncation_metrics):
        logger.warning(
            "%s: cut the fraction of a second from %d value(s) of %s",
            path,
            counts[name],
            name,
        )
    return counts["n_rows"]


def publish_csv(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    compression: str | None = None,
) -> dict[str, int]:
    """Atomically publish tables as CSV, replacing previous versions, and return the row count per table."""
    draft = Snapshot.current(spark, root).draft()

    def write(name: str, df: DataFrame) -> int:
        draft.attach(name, df.schema, [draft.new_path(name)])
        return write_csv(df, draft.new_path(name), compression)

    row_counts = run_concurrently(spark, write, tables)
    draft.publish(row_counts=row_counts)
    return row_counts
