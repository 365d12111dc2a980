"""Test that CSV I/O preserves values with every read strategy. All test data is synthetic."""

import csv
import datetime as dt
import random
from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows
from tests.shops import write_csv_file
from tillmark.schema import CUSTOMERS, PAYMENTS, REVIEWS
from tillmark.sources.csv import (
    read_csv_records,
    read_text_csv,
    read_typed_csv,
    write_csv,
)

BASE_ALPHABET = ["a", " ", ",", '"', "\\", "#", "é", "😀", "\t", "\0", "\uffff"]
ALPHABET_WITH_CR = [*BASE_ALPHABET, "\r"]
ALPHABET_WITH_NEWLINES = [*ALPHABET_WITH_CR, "\n", "\r\n"]


def random_rows(alphabet, n=1500):
    rng = random.Random(0)
    return [
        tuple("".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in "abc")
        for _ in range(n)
    ]


@pytest.fixture(params=["spark", "small_splits"])
def session(request):
    return request.getfixturevalue(request.param)


def read_csv_bytes(session, tmp_path, content):
    (tmp_path / "t.csv").write_bytes(content.encode())
    return read_text_csv(session, str(tmp_path / "t.csv"), "abc")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
@pytest.mark.parametrize(
    "alphabet",
    [BASE_ALPHABET, ALPHABET_WITH_CR, ALPHABET_WITH_NEWLINES],
    ids=["plain", "returns", "multiline"],
)
def test_read_preserves_arbitrary_text(session, tmp_path, alphabet, line_end):
    rows = [
        *random_rows(alphabet),
        ("one field longer than a split", "".join(alphabet) * 900, "end"),
    ]
    path = write_csv_file(tmp_path / "t.csv", "abc", rows, line_end)
    assert_same_rows(read_text_csv(session, path, "abc").collect(), rows)


def test_file_without_multiline_records_is_splittable(small_splits, tmp_path):
    path = write_csv_file(tmp_path / "t.csv", "abc", random_rows(ALPHABET_WITH_CR))
    assert read_text_csv(small_splits, path, "abc").rdd.getNumPartitions() > 4


@pytest.mark.parametrize(
    ("header", "record", "row"),
    [
        (
            "a,b,c",
            '1,2,"good\rfast, cheap, nice"',
            ("1", "2", "good\rfast, cheap, nice"),
        ),
        ("a,b,c", '1,5" screen,3', ("1", '5" screen', "3")),
        ("A,B,C", '1,"two\nlines",5" screen', ("1", "two\nlines", '5" screen')),
        ('\ufeff"c",b,a\r', "1,2,\r\n\r\n", (None, "2", "1")),
    ],
)
def test_parsed_rows_are_independent_of_split_size(
    session, tmp_path, header, record, row
):
    filler = "x,y,x\n" * 1000
    rows = read_csv_bytes(
        session, tmp_path, f"{header}\n{filler}{record}\n{filler}"
    ).collect()
    assert_same_rows(rows, [row, *[tuple("xyx")] * 2000])


def test_reads_part_files_with_different_headers_and_line_endings(session, tmp_path):
    write_csv_file(tmp_path / "t.csv/part [1].csv", "abc", [tuple("123")])
    write_csv_file(
        tmp_path / "t.csv/part%202.csv", "cab", [("x\r\ny", "4", "5")], "\r\n"
    )
    write_csv_file(tmp_path / "t.csv/part3.csv", "ba", [tuple("76")])
    (tmp_path / "t.csv/part4.csv").touch()
    rows = read_text_csv(
        session, str(tmp_path / "t.csv"), "abc", optional=["c"]
    ).collect()
    assert_same_rows(rows, [tuple("123"), ("4", "5", "x\r\ny"), ("6", "7", None)])


@pytest.mark.parametrize(
    ("records", "complaint"),
    [
        ('1,2,"stray\n' + "x,y,z\n" * 3000, "ends inside a quoted field"),
        (
            '1,2,"stray\nx,y,z\n1,2,"quoted"\n1,"two\nlines",3\n',
            "(?i)malformed|unescaped quote",
        ),
        ('1,2,"stray\n' + "x,y,z\n" * 3000 + '1,2,5"\n', "(?i)malformed|exceeds"),
    ],
    ids=["unclosed", "closed by another field", "closed far away"],
)
def test_unmatched_quote_raises_without_unbounded_buffering(
    session, tmp_path, monkeypatch, records, complaint
):
    monkeypatch.setattr("tillmark.sources.csv.MAX_FIELD_CHARACTERS", 10_000)
    with pytest.raises(Exception, match=complaint):
        read_csv_bytes(session, tmp_path, f"a,b,c\n{records}").collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
@pytest.mark.parametrize("first", ['"1", 2,', '1,"two\nlines",'])
def test_permissive_read_preserves_raw_record_text(spark, tmp_path, first, line_end):
    malformed = ["1,2", "1,2,3,4", "1,2,3,", '"1,2,3"']
    (tmp_path / "t.csv").write_bytes(
        line_end.join(["a,b,c", first, *malformed]).encode()
    )
    records_df = read_csv_records(spark, str(tmp_path / "t.csv"), "abc").select(
        "record_text", "is_malformed"
    )
    assert records_df.collect() == [
        (first, False),
        *((text, True) for text in malformed),
    ]


def test_logs_truncated_fractional_seconds(spark, tmp_path, caplog):
    timestamps = [
        (dt.datetime(2024, 1, 1, microsecond=micros),) for micros in (0, 1, 500_000)
    ]
    assert (
        write_csv(
            spark.createDataFrame(timestamps, "sent timestamp_ntz"),
            str(tmp_path / "out"),
        )
        == 3
    )
    assert "fraction of a second from 2 value(s) of sent" in caplog.text


def test_written_files_are_standard_csv(spark, tmp_path):
    rows = random_rows(ALPHABET_WITH_NEWLINES)
    assert write_csv(
        spark.createDataFrame(rows, list("abc")), str(tmp_path / "out")
    ) == len(rows)
    written = []
    for part in (tmp_path / "out").glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as file:
            written += list(csv.reader(file))[1:]
    assert_same_rows(written, rows)


def test_typed_values_round_trip_regardless_of_time_zone(cluster_spark, tmp_path):
    dst_gap_timestamp = dt.datetime(2023, 9, 3, 0, 30)
    rows = [("r", "o", 5, None, " x ", dst_gap_timestamp, None)]
    write_csv(cluster_spark.createDataFrame(rows, REVIEWS.ddl), str(tmp_path / "out"))
    assert (
        read_typed_csv(cluster_spark, str(tmp_path / "out"), REVIEWS).collect() == rows
    )


def test_zip_prefixes_stay_strings_and_missing_markers_become_null(spark, tmp_path):
    path = write_csv_file(
        tmp_path / "t.csv", CUSTOMERS.columns, [("c", "u", "01151", "N/A", "na")]
    )
    assert read_typed_csv(spark, path, CUSTOMERS).collect() == [
        ("c", "u", "01151", None, "na")
    ]


def test_numbers_are_cast_to_their_declared_types(spark, tmp_path):
    path = write_csv_file(
        tmp_path / "t.csv", PAYMENTS.columns, [("o", "2.0", "voucher", "NA", "1.005")]
    )
    assert read_typed_csv(spark, path, PAYMENTS).collect() == [
        ("o", 2, "voucher", None, Decimal("1.01"))
    ]


@pytest.mark.parametrize("value", ["12,50", "123456789.00"])
def test_cast_error_reports_column_and_invalid_value(spark, tmp_path, value):
    path = write_csv_file(
        tmp_path / "t.csv", PAYMENTS.columns, [("o", 1, "voucher", 1, value)]
    )
    with pytest.raises(
        Exception, match=f"order_payments.payment_value is not a valid .*{value}"
    ):
        read_typed_csv(spark, path, PAYMENTS).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
@pytest.mark.parametrize(
    ("header", "row", "complaint"),
    [
        ("abd", "123", "unknown: d; absent: c"),
        ("abca", "1231", "repeated: a"),
        ("abc", "1234", "malformed record: 1,2,3,4"),
    ],
)
def test_read_fails_on_schema_mismatch(
    spark, tmp_path, header, row, complaint, line_end
):
    path = write_csv_file(
        tmp_path / "t.csv", header, [("x", "two\nlines", "z"), tuple(row)], line_end
    )
    with pytest.raises(Exception, match=complaint):
        read_text_csv(spark, path, "abc").collect()


@pytest.mark.parametrize(
    "alphabet", [ALPHABET_WITH_CR, ALPHABET_WITH_NEWLINES], ids=["returns", "multiline"]
)
def test_gzip_round_trip_preserves_arbitrary_text(session, tmp_path, alphabet):
    rows = random_rows(alphabet)
    path = str(tmp_path / "t")
    assert write_csv(session.createDataFrame(rows, list("abc")), path, "gzip") == len(
        rows
    )
    assert_same_rows(read_text_csv(session, path, "abc").collect(), rows)
