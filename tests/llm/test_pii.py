"""Test PII detection against Python regular expressions and on unseen examples. All values are synthetic."""

import random
import re

import pytest

from tests.comparison import get_physical_plan
from tests.llm.corpora import documents, edge_case_rows
from tillmark.llm.documents import read_table
from tillmark.llm.pii import format_spans, find_personal_data, fit_detector
from tillmark.llm.pii_examples import generate_synthetic_examples


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_base_spans(text):
    return ",".join(
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def find(spark, typical_dir):
    detector = fit_detector(
        generate_synthetic_examples(read_table(spark, typical_dir, "documents"))
    )
    return lambda rows: find_personal_data(documents(spark, rows), detector)


def test_strict_format_spans_match_reference(find):
    rng = random.Random(0)
    parts = [
        *"@@...+-() é😀\n",
        "a",
        "b.c",
        "7",
        "255",
        "256",
        "0001",
        "4111111111111111",
        "+1 555 010 9999",
        "1.2.3",
    ]
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randrange(40)))) for n in range(2000)
    ] + edge_case_rows()
    result = find(rows).selectExpr(
        "doc_id", format_spans("filter(spans, span -> span.is_base)")
    )
    assert result.collect() == [
        (doc_id, reference_base_spans(text)) for doc_id, text in rows
    ]
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result))


def test_long_repetitive_input_avoids_quadratic_time_and_stack_overflow(find):
    n = 100_000
    texts = [
        "a" * n + " @",
        "a@" + "b." * n + "c",
        "7" * n,
        "1 " * n,
        "+1" + "(" * n,
        "é a@b.c " * 5000,
        "=a:" * n,
    ]
    assert [len(row.spans) for row in find(list(enumerate(texts))).collect()] == [
        0,
        1,
        0,
        0,
        0,
        5000,
        0,
    ]


def test_distinguishes_pii_from_similar_values_by_format_and_context(find):
    cases = {
        "😀 Write to jo@example.org or 10.0.0.7!": "😀 Write to <EMAIL> or <IP>!",
        "I am sam.k [at] example [dot] org here": "I am <EMAIL> here",
        "Ring (202) 555-0143 today": "Ring <PHONE> today",
        "my mobile: 2025550143, thanks": "my mobile: <PHONE>, thanks",
        "SSN 219-09-9999 on file": "SSN <NATIONAL_ID> on file",
        "pay to BE68 5390 0754 7034 now": "pay to <BANK_ACCOUNT> now",
        "from 2001:db8:85a3::8a2e:370:7334 again": "from <IP> again",
        "she was born on 1984-11-30 in town": "she was born on <BIRTH_DATE> in town",
        "use password=c0ffee17badc0de422 here": "use password=<SECRET> here",
        f'token = "{"5e" * 20}" ok': 'token = "<SECRET>" ok',
        "it is +1 (202) 555-0143 4012888888881881 so": "it is <PHONE> <CARD> so",
        "both +4222222222222 at once": "both <PHONE> at once",
    }
    non_pii_texts = [
        "your order 2025550143 has shipped",
        "last updated 1984-11-30 by the editor",
        f"fixed in commit {'5e' * 20} upstream",
        "from 1914-1918 some 9 500 000 people, see pages 12-48",
        "Licensed under the Apache License, Version 2.0. We met at 10:45:30; note: nothing happened",
    ]
    cases |= dict(zip(non_pii_texts, non_pii_texts))
    assert [row.redacted for row in find(list(enumerate(cases))).collect()] == list(
        cases.values()
    )


def test_redacts_emails_with_spelled_out_at_regardless_of_surrounding_text(find):
    # These email addresses are synthetic.
    cases = {
        "ask jane.doe at example.com today": "ask <EMAIL> today",
        "ask jane.doe AT example.com today": "ask <EMAIL> today",
        "reach me at jane.doe at example.com today": "reach me at <EMAIL> today",
        "email: jane at example.org, thanks": "email: <EMAIL>, thanks",
        "ask jane at example [dot] org today": "ask <EMAIL> today",
        "ask jane at example(dot)org today": "ask <EMAIL> today",
        "email me at jane.doe@example.com today": "email me at <EMAIL> today",
    }
    non_pii_texts = [
        "it is sold at example.com now",
        "contact us at example.com now",
        "we met at 10.30 sharp",
    ]
    cases |= dict(zip(non_pii_texts, non_pii_texts))
    cases |= {
        f"{text}; a dot here": f"{redacted}; a dot here"
        for text, redacted in cases.items()
    }
    assert [row.redacted for row in find(list(enumerate(cases))).collect()] == list(
        cases.values()
    )
