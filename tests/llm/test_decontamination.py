"""Test greedy string tiling against a reference implementation, and the detection of benchmark leaks."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    texts_by_id,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
)
from tillmark.llm.arrays import splitmix64
from tillmark.llm.decontamination import ContaminationConfig, flag_contaminated
from tillmark.llm.tiling import greedy_tiles


def reference_tiles(item, doc, min_match):
    item, doc = list(item), list(doc)

    def match_length(i, j):
        return next(
            n
            for n, (a, b) in enumerate(zip([*item[i:], "end"], [*doc[j:], "END"]))
            if a != b
        )

    while True:
        matches = [
            (-match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(doc))
        ]
        neg_length, i, j = min(matches, default=(0, 0, 0))
        if -neg_length < min_match:
            return
        item[i : i - neg_length], doc[j : j - neg_length] = ["marked"] * -neg_length, [
            "MARKED"
        ] * -neg_length
        yield i, j, -neg_length


def test_greedy_tiles_match_reference():
    rng = random.Random(0)
    for _ in range(300):
        weights = rng.choice([[1, 1], [9, 1], [1, 1, 1]])
        item, doc = (
            rng.choices(range(len(weights)), weights, k=rng.randrange(45))
            for _ in range(2)
        )
        min_match = rng.randint(1, 5)
        actual = greedy_tiles(
            splitmix64(np.array(item)), splitmix64(np.array(doc)), min_match
        )
        assert actual == list(reference_tiles(item, doc, min_match))


@pytest.mark.parametrize(
    "settings",
    [ContaminationConfig(), ContaminationConfig(max_broadcast_seeds=0)],
    ids=["small", "large"],
)
def test_flags_copied_reordered_and_edited_items_but_not_incidental_overlap(
    cluster_spark, settings
):
    rng = random.Random(1)
    item = random_text(rng, 40)
    other_item = random_text(rng, 20)
    words = item.split()
    quarters = [" ".join(words[start : start + 10]) for start in range(0, 40, 10)]
    cases = [
        (item, (True, 1, 1, 1.0)),
        (f" {random_text(rng, 7)} ".join(reversed(quarters)), (True, 1, 1, 1.0)),
        (", ".join(f"«{word.upper()}”" for word in words), (True, 1, 1, 1.0)),
        (
            " ".join(
                "changed" if n % 10 == 9 else word for n, word in enumerate(words)
            ),
            (True, 1, 1, 0.9),
        ),
        (" ".join(words[:20]), (True, 1, 1, 0.5)),
        (f"{apply_random_edits(rng, item, 1)} {other_item}", (True, 3, 2, 1.0)),
        (" ".join(words[:19]), (False, 0, None, 0.0)),
        (" ".join(words[:10] * 5), (False, 0, None, 0.0)),
        (" ".join(reversed(words)), (False, 0, None, 0.0)),
    ]
    rows = [
        (n, f"{random_text(rng, 50)} and\n{leak} so {random_text(rng, 50)}")
        for n, (leak, _) in enumerate(cases)
    ] + edge_case_rows()
    items = [
        (1, item),
        (1, item),
        (3, other_item),
        (2, other_item),
        (4, None),
        (5, "one"),
        (None, random_text(rng, 20)),
    ]
    benchmark = cluster_spark.createDataFrame(items, "item_id long, text string")
    flags = flag_contaminated(
        documents(cluster_spark, rows), benchmark, settings
    ).collect()
    expected = dict.fromkeys(texts_by_id(rows), (False, 0, None, 0.0)) | {
        n: flag for n, (_, flag) in enumerate(cases)
    }
    assert sorted(flags) == [(doc_id, *flag) for doc_id, flag in expected.items()]


def test_boilerplate_counts_towards_coverage_without_generating_candidates(spark):
    rng = random.Random(2)
    short_prefix = random_text(rng, 9)
    long_prefix = random_text(rng, 12)
    item_words = [random_text(rng, 11).split() for _ in range(40)]
    items = [
        (n, " ".join([long_prefix if n >= 20 else short_prefix, *words]))
        for n, words in enumerate(item_words)
    ]
    texts = [
        short_prefix,
        f"{' '.join(item_words[3][2:6])} and {short_prefix}",
        long_prefix,
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    flags = flag_contaminated(documents(spark, list(enumerate(texts))), benchmark)
    assert sorted(flags.collect()) == [
        (0, False, 0, None, 0),
        (1, True, 1, 3, 13 / 20),
        (2, True, 20, 20, 12 / 23),
    ]
