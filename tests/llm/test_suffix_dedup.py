"""Test substring deduplication against a brute-force sliding-window reference."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    texts_by_id,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
)
from tillmark.llm.suffix_dedup import remove_repeated_strings


def reference_substring_dedup(rows, min_bytes):
    seen = set()
    for doc_id, text in texts_by_id(rows).items():
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                duplicate_mask[start : start + min_bytes] = True
            seen.add(window)
        spans = [
            match.span() for match in re.finditer(b"\x01+", duplicate_mask.tobytes())
        ]
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def assert_matches_reference(spark, rows, min_bytes, **kwargs):
    actual = remove_repeated_strings(
        documents(spark, rows), min_bytes, **kwargs
    ).collect()
    assert sorted(actual) == list(reference_substring_dedup(rows, min_bytes))


def test_matches_reference_on_duplicates_periodic_text_and_edge_cases(cluster_spark):
    rng = random.Random(0)
    original = random_text(rng, 300)
    digits = "".join(rng.choices("0123456789", k=400))
    # Sharing one line across this many distinct texts turns its minimizers into hot keys.
    texts = [
        f"{random_text(rng, 3)} a line that nearly every page of this site has {random_text(rng, 12)}"
        for _ in range(3000)
    ]
    texts += [apply_random_edits(rng, original, n % 12) for n in range(60)] + [
        "ab" * 49,
        "é" * 51,
        "spam " * 300,
    ]
    texts += [
        digits,
        f"<{digits[:99]}>",
        f"<{digits[150:250]}>",
        digits[280:340],
        digits[340:],
    ]
    assert_matches_reference(
        cluster_spark,
        [*zip(rng.sample(range(8000), len(texts)), texts), *edge_case_rows()],
        100,
    )


@pytest.mark.parametrize(("min_bytes", "seed_bytes"), [(14, 3), (12, 32)])
def test_removes_dense_random_repeats_with_and_without_prefix_doubling(
    spark, min_bytes, seed_bytes
):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(120)]
    assert_matches_reference(
        spark, list(enumerate(texts)), min_bytes, seed_bytes=seed_bytes
    )
