"""Test Elias-Fano sequences against NumPy, and the sharded language model against an in-memory reference."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, random_text
from tillmark.llm import queries
from tillmark.llm.elias_fano import EliasFano, encode_sequence
from tillmark.llm.language_model import (
    fit_language_model,
    load_language_model,
    score_blocks,
    score_documents,
)
from tillmark.llm.ngram_trie import PROBABILITIES, SmoothingConfig, quantise
from tillmark.llm.stores import read_arrow
from tillmark.llm.varints import pack, decode_varints


class ReferenceModel:
    def __init__(
        self,
        texts,
        round_fn=lambda value: value and PROBABILITIES[quantise(np.float64(value))],
    ):
        streams = [[b"", *self.tokens(text)] for text in texts]
        self.rounded = round_fn
        self.words = Counter(word for stream in streams for word in stream[1:])
        self.pairs = Counter(
            bigram for stream in streams for bigram in zip(stream, stream[1:])
        )
        self.triples = Counter(
            trigram
            for stream in streams
            for trigram in zip(stream, stream[1:], stream[2:])
        )
        self.successors = Counter(trigram[:2] for trigram in self.triples)
        self.total = self.words.total() + 0.1 * (len(self.words) + 1)

    @staticmethod
    def tokens(text):
        return [*(text or "").encode().lower().split(), b""]

    def probability(self, u, v, w):
        bigram_weight = SmoothingConfig().trust(self.words[v])
        discount = SmoothingConfig().discount
        bigram_prob = self.rounded(
            bigram_weight * self.pairs[v, w] / max(self.words[v], 1)
        )
        bigram_prob += (1 - bigram_weight) * (self.words[w] + 0.1) / self.total
        if not (context_count := self.pairs[u, v]):
            return bigram_prob
        backoff = self.rounded(discount * self.successors[u, v] / context_count)
        return (
            self.rounded(max(self.triples[u, v, w] - discount, 0) / context_count)
            + backoff * bigram_prob
        )

    def scores(self, text):
        tokens = self.tokens(text)
        return (
            len(tokens),
            sum(word in self.words for word in tokens),
            math.fsum(
                math.log10((self.words[word] + 0.1) / self.total) for word in tokens
            ),
            math.fsum(
                map(
                    math.log10,
                    map(self.probability, [None, b"", *tokens], [b"", *tokens], tokens),
                )
            ),
        )


@pytest.mark.parametrize(
    ("n_values", "top"), [(1, 1), (500, 20), (500, 10**4), (3000, 10**15)]
)
def test_elias_fano_supports_random_access_and_successor_queries(n_values, top):
    rng = np.random.default_rng(0)
    values = np.sort((rng.random(n_values) ** 4 * top).astype(np.int64))
    encoded = encode_sequence(values)
    assert np.array_equal(EliasFano(encoded)[np.arange(n_values)], values)
    assert 64 * len(encoded) <= n_values * (3 + max(math.log2(top / n_values), 0)) + 400

    targets = np.concatenate([values, values + 1, rng.integers(1000 * top, size=100)])
    starts, ends = np.sort(rng.integers(n_values + 1, size=(2, len(targets))), axis=0)
    indices, is_equal = EliasFano(encoded).successor(targets, starts, ends)
    assert np.array_equal(
        indices, np.clip(np.searchsorted(values, targets), starts, ends)
    )
    assert np.array_equal(
        is_equal, (indices < ends) & (np.append(values, -1)[indices] == targets)
    )


def test_varints_round_trip():
    values = np.array([0, 127, 128, 2**14, 5, 2**62, 2**62])
    offsets = np.array([0, 4, 5, 7])
    for use_deltas in (False, True):
        assert all(
            map(
                np.array_equal,
                decode_varints(pack(values, offsets, use_deltas), use_deltas),
                (values, offsets),
            )
        )


def test_quantised_probabilities_sum_to_one_per_context():
    rng = random.Random(1)
    model = ReferenceModel(
        [" ".join(rng.choices("abcdefg", range(1, 8), k=20)) for _ in range(50)]
    )
    for context in (
        (None, b""),
        (b"", b"g"),
        (b"g", b"f"),
        (b"a", b"a"),
        (b"new", b"g"),
        (b"g", b"new"),
    ):
        assert sum(
            model.probability(*context, word) for word in [*model.words, b"new"]
        ) == pytest.approx(1, abs=0.03)


def test_sharded_model_matches_reference_before_and_after_reload(
    cluster_spark, tmp_path
):
    rng = random.Random(2)
    rows = [
        (n, random_text(rng, rng.randrange(40)).title()) for n in range(300)
    ] + edge_case_rows()
    docs = documents(cluster_spark, rows)
    model_dir = str(tmp_path / "the model")
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 5]
    )
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in rows]

    model, blocks = fit_language_model(
        docs, model_dir, F.expr("doc_id % 5 <> 0"), shard_rows=12_000, block_bytes=9000
    )
    assert min(
        model.n_shards, model.vocabulary.n_shards
    ) > 1 and model.n_bytes < 8 * len(reference.triples)
    assert (model.vocabulary.n_tokens, model.vocabulary.n_words) == (
        reference.words.total(),
        len(reference.words),
    )
    assert_same_rows(
        score_blocks(blocks, model).drop("is_training").collect(), expected
    )
    assert_same_rows(
        score_documents(docs, load_language_model(cluster_spark, model_dir)).collect(),
        expected,
    )

    allocated_before = pa.total_allocated_bytes()
    mapped_shard = read_arrow(model.path(0))
    assert (
        mapped_shard.nbytes > 10_000 and pa.total_allocated_bytes() <= allocated_before
    )


def test_skewed_context_is_balanced_across_shards_without_changing_scores(
    cluster_spark, tmp_path
):
    rng = random.Random(3)
    rows = [
        (n, " ".join(f"of the w{rng.randrange(20_000)}" for _ in range(40)))
        for n in range(300)
    ]
    # This context is also a hot key but has only one successor, so it is missing from most shards queried for it.
    rows += [
        (300, "and so on " * 3000),
        (301, " ".join(f"and so w{n}" for n in range(100))),
    ]
    reference = ReferenceModel([text for doc_id, text in rows if doc_id % 7])
    docs = documents(cluster_spark, rows)
    is_training = F.expr("doc_id % 7 <> 0")

    model, blocks = fit_language_model(
        docs, str(tmp_path), is_training, shard_rows=4000, block_bytes=20_000
    )
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    assert_same_rows(
        score_blocks(blocks, model).drop("is_training").collect(), expected
    )
    n_trigrams = [
        len(read_arrow(model.path(shard))["trigram"][0])
        for shard in range(model.n_shards)
    ]
    assert model.n_shards >= 10 and max(n_trigrams) < 1.2 * np.mean(n_trigrams)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, typical_dir):
    held_out_scores = (
        queries.language_model_scores(spark, typical_dir).where("held_out").toPandas()
    )
    assert held_out_scores.base_score.sum() < held_out_scores.score.sum() < 0
