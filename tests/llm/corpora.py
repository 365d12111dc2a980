"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

# Added to every test table to catch collisions with column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "start end length count rank parent path part block shard item seed repeats lines spans span score label host "
    "ids tokens starts fingerprint k value n_removed_lines class_id quality"
).split()

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "é",
    "ber",
    "no",
    "wü",
    "the",
    "ing",
)


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows() -> list[Row]:
    """Return rows covering nulls, blanks, duplicate rows and ids, extreme ids, unusual characters and a 1.2 MB text."""
    rng = random.Random(99)
    duplicate_row = (9003, "\n".join(random_text(rng, 12) for _ in range(9)))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \n\t\r\n"),
        duplicate_row,
        duplicate_row,
        (9004, "same id, " + random_text(rng, 30)),
        (9004, "the same id, " + random_text(rng, 30)),
        (9004, None),
        (None, random_text(rng, 60)),
        (None, None),
        (-(2**63), "one"),
        (2**63 - 1, "one"),
        (
            9005,
            "  É\x00 😀 梦𠀀 a\u00a0 b\u2003 c\x0b\x0c\x1c d\u0085 it's <s> <|endoftext|>    end \n",
        ),
        (9006, "x" * 3000),
        (9007, "\n".join(random_text(rng, 50) for _ in range(3400))),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a documents DataFrame, coalesced to three partitions, from (id, text[, source]) rows."""
    df = spark.createDataFrame(
        [(*row, None)[:3] for row in rows], "doc_id long, text string, source string"
    )
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return df.coalesce(3).selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars", *extra_columns
    )


def texts_by_id(rows: Iterable[Row]) -> dict[int, str | None]:
    """Map each non-null id to its text, ordered by id. For duplicate ids, keep the text that sorts last."""
    rows_with_id = [row for row in rows if row[0] is not None]
    return dict(
        sorted(rows_with_id, key=lambda row: (row[0], row[1] is not None, row[1] or ""))
    )
