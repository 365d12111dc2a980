"""Synthetic shop datasets for tests. All rows, including the malformed text, are test data."""

import csv
import datetime as dt
import io
import random
from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillmark import schema

Tables = dict[str, list[tuple]]

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    schema.MONEY: pa.decimal128(10, 2),
    schema.TIMESTAMP: pa.timestamp("us"),
}

EDGE_CASE_TEXTS = (
    ' a, "b" ',
    "line\nbreak",
    "cr\r\nlf",
    "back\\",
    '\\"',
    "#tag",
    "ação 😀",
    '"',
    "\n",
    " \uffff",
)


def write_rows(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file, filling omitted trailing columns with nulls."""
    spec = schema.INPUT_TABLES[table]
    arrow_schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in spec.fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(spec.columns, row)) for row in rows], arrow_schema
        ),
        path,
    )


def write_parquet(folder: Path, tables: Tables) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    for name in schema.INPUT_TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_csv_file(
    path: Path, columns: Sequence[str], rows: Sequence[tuple], line_end: str = "\n"
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    padded_rows = ([*row, *[None] * (len(columns) - len(row))] for row in rows)
    path.write_bytes(
        "".join(csv_text(row) + line_end for row in [columns, *padded_rows]).encode()
    )
    return str(path)


def write_raw_csvs(folder: Path, tables: Tables) -> str:
    """Write the eight raw CSV files."""
    for name, spec in schema.RAW_TABLES.items():
        write_csv_file(folder / f"{name}.csv", spec.columns, tables.get(name, []))
    return str(folder)


def write_cleaned_csvs(folder: Path, tables: Tables) -> str:
    """Write the seven cleaned CSV files, giving every product a category and an English category name."""
    products = [
        (row[0], row[1] or "unknown", *[None] * 7, "things")
        for row in tables["shop_products"]
    ]
    for name, spec in schema.CLEAN_TABLES.items():
        write_csv_file(
            folder / f"{name}_clean.csv",
            spec.columns,
            {**tables, "shop_products": products}[name],
        )
    return str(folder)


def csv_text(fields: Sequence[object]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def worked_example() -> Tables:
    """Build a dataset of 14 orders from 11 unique customers that meets every constraint and covers all six segments."""
    # Order ID, unique customer ID, state, purchase time, payments, days late, review scores.
    order_specs = [
        ("o01", "A", "RJ", "2017-03-10 10:00", [100, 50], -8, [2, 3]),
        ("o02", "A", "SP", "2018-08-20 09:00", [350], -7, [5]),
        ("o03", "B", "SP", "2018-08-25 23:59", [20, 0], -1, [4]),
        ("o04", "C", "MG", "2018-07-01 12:00", [120], 0, [5]),
        ("o05", "D", "SP", "2018-07-01 08:00", [40], 1, [2]),
        ("o06", "E", "RJ", "2018-04-15 12:00", [120], 7, [1]),
        ("o07", "F", "BA", "2018-03-01 12:00", [30], 8, [1]),
        ("o08", "G", "SP", "2017-11-24 12:00", [200], -10, [5]),
        ("o09", "G", "MG", "2017-11-24 12:00", [200], -10, [5]),
        ("o10", "H", "RJ", "2017-09-01 12:00", [90], None, [3]),
        ("o11", "I", "MG", "2017-05-01 12:00", [1000], -3, []),
        ("o12", "J", "SP", "2017-02-01 12:00", [5], -2, [4]),
        ("o13", "J", "SP", "2018-08-29 15:00", [], -5, [5]),
        ("o14", "K", "SP", "2018-10-01 12:00", [999], None, [1]),
    ]
    items = [
        ("o01", "p1", 140),
        ("o02", "p1", 160),
        ("o02", "p1", 160),
        ("o04", "p2", 110),
        ("o12", "p3", 4),
        ("o13", "p3", 70),
        ("o14", "p1", 990),
    ]
    tables = {
        "shop_customers": [],
        "shop_orders": [],
        "order_payments": [],
        "order_reviews": [],
        "shop_sellers": [("s1", "00420", " far, away ", "SP")],
        "shop_products": [
            ("p1", "casa", 12.0, 80.0, 1.0, 225.0),
            ("p2", "pc_gamer"),
            ("p3", None),
        ],
        "category_translation": [(1, "casa", "house"), (2, "casa", "home")],
        "order_items": [
            (order, item_id, product, "s1", None, Decimal(price), Decimal(1))
            for item_id, (order, product, price) in enumerate(items, start=1)
        ],
    }
    for index, (
        order,
        customer_unique_id,
        state,
        purchase_time,
        payments,
        days_late,
        scores,
    ) in enumerate(order_specs):
        purchased_at = dt.datetime.fromisoformat(purchase_time)
        due_at = purchased_at.replace(hour=0, minute=0) + dt.timedelta(days=20)
        delivered_at = (
            None
            if days_late is None
            else due_at + dt.timedelta(days=days_late, hours=18)
        )
        status = "canceled" if order == "o14" else "delivered"
        comment = EDGE_CASE_TEXTS[index % len(EDGE_CASE_TEXTS)]
        tables["shop_customers"].append(
            (f"c-{order}", customer_unique_id, "01151", "town", state)
        )
        tables["shop_orders"].append(
            (
                order,
                f"c-{order}",
                status,
                purchased_at,
                None,
                None,
                delivered_at,
                due_at,
            )
        )
        tables["order_payments"] += [
            (order, n, "voucher", 1, Decimal(value))
            for n, value in enumerate(payments, 1)
        ]
        tables["order_reviews"] += [
            (f"r{customer_unique_id}{n}", order, score, None, comment)
            for n, score in enumerate(scores)
        ]
    return tables


def make_skewed_shop(n_orders: int = 12_000, seed: int = 1) -> Tables:
    """Generate skewed data with ties, nulls, duplicates and orphan records. Hot keys hold a third of the rows."""
    rng = random.Random(seed)

    def pick(*values: object) -> object:
        return None if rng.random() < 0.04 else rng.choice(values)

    def skewed_key(prefix: str, n: int) -> str:
        """Return the hot key a third of the time, otherwise one of ``n`` known keys or a few unmatched keys."""
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(n + n // 30):x}"

    def timestamp() -> dt.datetime:
        return dt.datetime(2023, 6, 1) + dt.timedelta(
            days=rng.randrange(458), seconds=rng.choice([0, 1800, 86_399])
        )

    def amount() -> Decimal | None:
        edge_case_cents = rng.choice([0, -150, 900, 1000, 1120, 1_400_000])
        return pick(
            *(
                Decimal(cents) / 100
                for cents in (
                    edge_case_cents,
                    4990,
                    rng.randrange(40_000),
                    rng.randrange(9_000),
                )
            )
        )

    def address() -> tuple:
        states = [
            *"AA AA AA AA BB CC DD EE FF GG HH II JJ".split(),
            "aa",
            "AAA",
            "NA",
            "",
            "éé",
        ]
        return (
            pick(*["01151"] * 20, "123456"),
            pick(*EDGE_CASE_TEXTS, "null"),
            pick(*states),
        )

    def make_order(order_id: str) -> tuple:
        purchased_at = timestamp()
        status = pick(
            *["delivered"] * 25,
            "shipped",
            "canceled",
            "created",
            "Delivered",
            "delivered ",
        )
        shipped_at, delivered_at, due_at = (
            pick(purchased_at + dt.timedelta(hours=rng.randrange(-24, 600)))
            for _ in range(3)
        )
        return (
            order_id,
            pick(skewed_key("c", n_orders)),
            status,
            pick(purchased_at),
            pick(purchased_at),
            shipped_at,
            delivered_at,
            due_at,
        )

    def measurement() -> float | None:
        return pick(*[1.0, 225.0, 2e9] * 30, 0.0, 2.5, 3e9, float("nan"), float("inf"))

    def make_review(index: int) -> tuple:
        comments = pick(*EDGE_CASE_TEXTS), pick(*EDGE_CASE_TEXTS, "", "NA")
        return (
            f"r{index // 2:x}",
            skewed_key("o", n_orders),
            pick(0, 1, 2, 3, 4, 5, 5, 6),
            *comments,
            pick(timestamp()),
            None,
        )

    categories = [f"cat{index}" for index in range(14)]
    translations = [
        *((name, f"english_{index % 13}") for index, name in enumerate(categories)),
        ("cat1", None),
    ]
    translations += [
        ("cat2", "corrected"),
        (None, "nameless"),
        ("pc_gamer", "overruled"),
        ("unknown", "overruled"),
    ]
    tables = {
        "shop_customers": [
            (f"c{n:x}", pick(skewed_key("u", 2 * n_orders)), *address())
            for n in range(n_orders)
        ],
        "shop_sellers": [(f"s{n:x}", *address()) for n in range(60)],
        "shop_products": [
            (
                f"p{n:x}",
                pick(*categories, "Cat1", "pc_gamer", "NA"),
                *(measurement() for _ in range(7)),
            )
            for n in range(150)
        ],
        "shop_orders": [make_order(f"o{n:x}") for n in range(n_orders)],
        "order_items": [
            (
                skewed_key("o", n_orders),
                n,
                pick(skewed_key("p", 150)),
                pick(skewed_key("s", 60)),
                pick(timestamp()),
                amount(),
                amount(),
            )
            for n in range(2 * n_orders)
        ],
        "order_payments": [
            (
                skewed_key("o", n_orders),
                n,
                pick("voucher", "credit_card"),
                pick(1, 3),
                amount(),
            )
            for n in range(2 * n_orders)
        ],
        "order_reviews": list(
            {row[:2]: row for row in map(make_review, range(2 * n_orders))}.values()
        ),
        "order_updates": [
            (
                n,
                *make_order(skewed_key("o", n_orders)),
                timestamp().replace(day=1),
                timestamp(),
            )
            for n in range(n_orders // 3)
        ],
        "campaign_contacts": [
            (
                pick(skewed_key("u", 2 * n_orders)),
                rng.choice("xyz"),
                pick("treatment", "control", "Control"),
                pick(timestamp()),
            )
            for _ in range(n_orders // 2)
        ],
    }
    # Hot keys must reference valid rows, or they would be filtered out before causing any skew.
    late = dt.datetime(2024, 1, 20)
    start = dt.datetime(2024, 1, 1)
    tables["shop_customers"][0] = ("c0", "u0", "01151", "town", "AA")
    tables["shop_sellers"][0] = ("s0", "01151", "town", "AA")
    tables["shop_products"][0] = ("p0", "cat0", *[1.0] * 7)
    tables["shop_orders"][0] = ("o0", "c0", "delivered", start, None, None, late, start)
    tables["campaign_contacts"] += [
        ("stranger", "one_arm", arm, start) for arm in ("treatment", "control")
    ]
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 20) * 2
        rng.shuffle(rows)

    def corrupt_record(row: tuple) -> str | None:
        numeric_cases = (
            "2.0",
            "2.5",
            "+7",
            " 1",
            "1e3",
            "1.",
            "1,5",
            "1.005",
            "-1.005",
            "99999999.995",
            "40000",
            "3000000000",
        )
        timestamp_cases = (
            "2023-02-29 10:00:00",
            "2024-02-29 24:00:00",
            "2024-02-29",
            "2024-02-29T10:00:00",
            "N/A",
            "٣",
        )
        fields = [
            (
                rng.choice(numeric_cases + timestamp_cases)
                if rng.random() < 0.08
                else field
            )
            for field in row
        ]
        return pick(
            *[csv_text(fields)] * 20, csv_text(fields[1:]), csv_text([*fields, ""]), ""
        )

    sampled = [
        (name, row)
        for name in schema.CLEAN_TABLES
        for row in rng.choices(tables[name][:100], k=200)
    ]
    tables["csv_records"] = [
        (n, name, corrupt_record(row)) for n, (name, row) in enumerate(sampled)
    ] + [(-1, "other", "x")]
    tables["category_translation"] = [
        (line, *names) for line, names in enumerate(translations, start=1)
    ]
    return tables
