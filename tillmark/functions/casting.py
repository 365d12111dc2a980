"""Strict conversion of CSV text to typed values."""

from tillmark.functions.expressions import is_in
from tillmark.schema import TIMESTAMP

# Values treated as null in source CSV files. Matching is case-sensitive and applies to the entire field.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+)'

# Spark's casts also accept padding, exponents, partial dates and time zone suffixes; these patterns reject them.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_INTEGER_PATTERN = r"\A[+-]?\d+(\.0+)?\z"
_NUMBER_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def split_record(record: str) -> str:
    """Split a CSV record into an array of fields, preserving quotes.

    Unlike ``from_csv``, this needs no schema and is stateless, so a malformed record cannot affect the next one.
    """
    quote_aware_split = (
        f"regexp_extract_all(concat({record}, ','), r'{_FIELD_PATTERN},', 1)"
    )
    return f"""IF(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def unquote(field: str) -> str:
    """Strip enclosing quotes and unescape doubled quotes in a field from :func:`split_record`."""
    inner = f"substring({field}, 2, char_length({field}) - 2)"
    return f"""IF(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def null_if_missing(text: str) -> str:
    """Replace missing-value markers with null."""
    return f"IF({is_in(text, MISSING_MARKERS)}, NULL, {text})"


def parse(text: str, data_type: str) -> str:
    """Parse text as ``data_type``, returning null for invalid values.

    ``2.0`` is a valid integer but ``2.5`` is not. Decimals are rounded half away from zero and must then fit
    the target precision. Timestamps must have a valid date and time.
    """
    if data_type == "string":
        return text
    if data_type in _INTEGER_TYPES:
        pattern = _INTEGER_PATTERN
        cast_input = f"substring_index({text}, '.', 1)"
    else:
        pattern = _TIMESTAMP_PATTERN if data_type == TIMESTAMP else _NUMBER_PATTERN
        cast_input = text
    return f"IF({text} RLIKE r'{pattern}', try_cast({cast_input} AS {data_type}), NULL)"


def cast_exact_int(number: str) -> str:
    """Cast a number to a 32-bit integer without rounding, returning null if the cast would be lossy."""
    return f"IF(try_cast({number} AS INT) = {number}, try_cast({number} AS INT), NULL)"
