"""Test rule signal counts against a Python reference, and the shrinkage of per-host failure rates."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, random_text
from tillmark.llm.host_rules import SIGNALS, apply_host_rules, fit_prior


def reference_signal_counts(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_signal_counts_match_reference_for_every_row(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab é#\n\t<", k=rng.randrange(60))) for _ in range(400)
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    signals = apply_host_rules(documents(spark, rows)).select("doc_id", *SIGNALS[:5])
    assert_same_rows(
        signals.collect(),
        [(doc_id, *reference_signal_counts(text or "")) for doc_id, text in rows],
    )


def test_blocks_only_hosts_with_high_failure_rate_and_enough_documents(cluster_spark):
    rng = random.Random(1)
    hosts = {f"blog{n}.example": (n % 4, 20) for n in range(40)}
    hosts |= {
        "https://www.Spam.example/page": (90, 5),
        "spam.example": (0, 5),
        "tiny.example": (2, 1),
        None: (50, 1),
    }
    hosts["hot.example"] = (300, 2700)
    good, spam = random_text(rng, 60), "buy now " * 40
    pages = [
        (text, host)
        for host, (n_spam, n_good) in hosts.items()
        for text in [spam] * n_spam + [good] * n_good
    ]
    results = apply_host_rules(
        documents(cluster_spark, [(n, *page) for n, page in enumerate(pages)])
    ).collect()

    assert {row.host for row in results if row.host_blocked} == {"spam.example"}
    assert all(
        row.kept == (not row.failed_rules and row.host != "spam.example")
        for row in results
    )
    rates = {row.host: row.host_failure_rate for row in results}
    assert (
        0.1 < rates["tiny.example"] < 0.5
        and 0.8 < rates["spam.example"] < 0.9
        and rates[None] is None
    )
    assert len(results) == len(pages)


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 60, 5000)
    counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist()
    )
    assert fit_prior(
        spark.createDataFrame(counts, ["n_docs", "n_failed"])
    ) == pytest.approx((2, 8), rel=0.15)
