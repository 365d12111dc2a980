"""Train a trigram language model on a corpus of any size and use it to score documents.

The model stores every trigram and grows with the corpus, so it is never broadcast. It is a directory of Elias-Fano
tries, sharded by the hash of a trigram's first two words (its context). Very common contexts are salted with the
third word to avoid skew. Each block of documents sends its distinct trigrams to their shards: with counts during
training, and as lookup requests during scoring, where the responses are aggregated per document.
"""

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.llm.arrays import (
    numpy_to_binary,
    binary_to_numpy,
    splitmix64,
    lengths_to_offsets,
    argsort_rows,
    run_offsets,
    segment_sums,
    is_run_start,
    list_array_to_numpy,
)
from tillmark.llm.common_contexts import count_common_contexts, find_contexts
from tillmark.llm.ngram_trie import (
    PROBABILITIES,
    SmoothingConfig,
    Trie,
    build_trie,
    context_codes,
)
from tillmark.llm.shards import map_shards, ensure_all_shards, join_shard_responses
from tillmark.llm.stores import read_arrow, write_arrow
from tillmark.llm.tasks import MEGABYTE, Columns, blocks, map_rows, numbers
from tillmark.llm.varints import pack, decode_varints
from tillmark.llm.vocabulary import (
    Vocabulary,
    build_vocabulary,
    assign_word_ids,
    get_training_mask,
    build_word_blocks,
)
from tillmark.sources.files import FileSystem
from tillmark.sources.scratch import materialize, release, eager_shuffle_cleanup

_TRIGRAM_SCHEMA = "shard int, first binary, second binary, third binary"
_SCORE_SCHEMA = "doc_id long, is_training boolean, n_tokens long, n_known long, unigram_score double, score double"
_BLOCK_BYTES = 8 * MEGABYTE


class LanguageModel(NamedTuple):
    """Model metadata: vocabulary (which holds the model directory), shard count, smoothing and total trie size."""

    vocabulary: Vocabulary
    n_shards: int
    smoothing: SmoothingConfig
    n_bytes: int = 0

    def path(self, shard: int) -> str:
        return f"{self.vocabulary.folder}/trie-{shard:07d}.arrow"

    @property
    def contexts_path(self) -> str:
        return f"{self.vocabulary.folder}/common-contexts.arrow"


def fit_language_model(
    docs: DataFrame,
    model_dir: str,
    is_training: Column | None = None,
    smoothing: SmoothingConfig = SmoothingConfig(),
    shard_rows: int = 1_000_000,
    block_bytes: int = _BLOCK_BYTES,
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows matching ``is_training`` (all by default) and write the model to a new ``model_dir``.

    Returns the model and all of ``docs`` as blocks of word ids, the input to :func:`score_blocks`. Null text is
    treated as empty, duplicate rows are each counted, and other columns are ignored. Without training rows, every
    token has probability 1. ``shard_rows`` determines the shard count; neither it nor ``block_bytes`` affects scores.
    """
    fs = FileSystem(docs.sparkSession, model_dir)
    if fs.exists(f"{model_dir}/model.json"):
        raise FileExistsError(f"{model_dir} already holds a model")
    with eager_shuffle_cleanup(docs.sparkSession):
        word_blocks = build_word_blocks(
            docs, F.lit(True) if is_training is None else is_training, block_bytes
        )
        vocabulary = build_vocabulary(
            word_blocks, fs.make_folder(model_dir), shard_rows
        )
        encoded_blocks = materialize(
            assign_word_ids(word_blocks, vocabulary), "numbered"
        )
        release(word_blocks)
        model = _build_tries(
            encoded_blocks,
            LanguageModel(vocabulary, 1 + vocabulary.n_tokens // shard_rows, smoothing),
        )
    metadata = {
        **model._asdict(),
        "vocabulary": vocabulary._asdict(),
        "smoothing": smoothing._asdict(),
    }
    fs.create(f"{model_dir}/model.json", json.dumps(metadata).encode())
    return model, encoded_blocks


def load_language_model(spark: SparkSession, model_dir: str) -> LanguageModel:
    """Load the model written to ``model_dir`` by a completed :func:`fit_language_model` run."""
    fs = FileSystem(spark, model_dir)
    metadata = json.loads(fs.read(f"{model_dir}/model.json"))
    vocabulary = Vocabulary(**metadata["vocabulary"])._replace(
        folder=fs.qualified(model_dir)
    )
    return LanguageModel(
        vocabulary,
        metadata["n_shards"],
        SmoothingConfig(**metadata["smoothing"]),
        metadata["n_bytes"],
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Score documents with :func:`score_blocks`, returning one row per input row. Null text is treated as empty."""
    word_blocks = build_word_blocks(docs, F.lit(False), block_bytes)
    encoded_blocks = materialize(
        assign_word_ids(word_blocks, model.vocabulary), "numbered"
    )
    release(word_blocks)
    return score_blocks(encoded_blocks, model).drop("is_training")


def score_blocks(encoded_blocks: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``n_tokens``, ``n_known`` and log10 probabilities ``score`` and ``unigram_score``."""

    def build_requests(block: pa.RecordBatch) -> Columns:
        message = _Trigrams(
            block, model.n_shards, read_arrow(model.contexts_path)
        ).message()
        return {**message, "block": pa.repeat(block["block"][0], len(message["shard"]))}

    def look_up_trigrams(
        shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        trie = Trie(read_arrow(model.path(shard)))
        common_contexts = read_arrow(model.contexts_path)
        bigrams, backoffs = numbers(common_contexts, "bigram", "backoff")
        for batch in blocks(batches, MEGABYTE // 8, "third"):
            words, offsets = _unpack_trigrams(batch)
            codes = trie.look_up(*words)
            salted_rows, context_indices = find_contexts(common_contexts, *words[:2])
            codes.bigram[salted_rows], codes.backoff[salted_rows] = (
                bigrams[context_indices],
                backoffs[context_indices],
            )
            code_columns = {
                name: numpy_to_binary(column, offsets)
                for name, column in codes._asdict().items()
            }
            yield {"block": batch["block"], "shard": batch["shard"], **code_columns}

    requests = map_rows(
        encoded_blocks.drop("doc_ids", "counts"),
        build_requests,
        f"block long, {_TRIGRAM_SCHEMA}",
    )
    schema = "block long, shard int, bigram binary, backoff binary, trigram binary"
    responses = materialize(
        map_shards(requests, model.n_shards, look_up_trigrams, schema), "answers"
    )
    return map_rows(
        join_shard_responses(encoded_blocks, responses),
        lambda block: _aggregate_block_scores(block, model),
        _SCORE_SCHEMA,
    )


class _Trigrams:
    """A block's distinct trigrams, sorted by shard. Each is centred on a token, with end tokens padding both sides."""

    def __init__(
        self,
        block: pa.RecordBatch,
        n_shards: int,
        common_contexts: pa.Table,
        only_training: bool = False,
    ):
        self.tokens = decode_varints(block["tokens"])[0]
        self._ids = decode_varints(block["ids"], rising=True)[0]
        end_token = self.tokens[-1]
        second = self.tokens[get_training_mask(block)] if only_training else self.tokens
        words = (
            np.roll(second, 1),
            second,
            np.where(second == end_token, end_token, np.roll(second, -1)),
        )
        hashes = splitmix64(self._ids).astype(np.uint32)
        shard_keys = 3 * hashes[words[0]] + hashes[second]
        salted_rows, _ = find_contexts(
            common_contexts, self._ids[words[0]], self._ids[second]
        )
        shard_keys[salted_rows] += 5 * hashes[words[2][salted_rows]]
        shards = shard_keys.astype(np.int64) * n_shards >> 32
        self.order = argsort_rows(shards, *words)
        words = [column[self.order] for column in words]
        runs = run_offsets(*words)
        self.counts = np.diff(runs)
        self.words = [column[runs[:-1]] for column in words]
        self._shards = shards[self.order[runs[:-1]]]
        self.offsets = run_offsets(self._shards)

    def message(self) -> Columns:
        first, second, third = (self._ids[column] for column in self.words)
        return {
            "shard": self._shards[self.offsets[:-1]],
            "first": pack(first, self.offsets, rising=True),
            "second": pack(second, self.offsets),
            "third": pack(third, self.offsets),
        }


def _unpack_trigrams(messages: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    first, offsets = decode_varints(messages["first"], rising=True)
    return [
        first,
        decode_varints(messages["second"])[0],
        decode_varints(messages["third"])[0],
    ], offsets


def _is_context_start(first_words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag the trigrams that start a new first word within their message. Only these carry that word's count."""
    is_start = is_run_start(first_words)
    is_start[offsets[offsets < len(first_words)]] = True
    return is_start


def _build_tries(encoded_blocks: DataFrame, model: LanguageModel) -> LanguageModel:
    common_contexts = count_common_contexts(
        encoded_blocks, model.vocabulary.n_tokens, model.n_shards
    )

    def emit_trigram_counts(block: pa.RecordBatch) -> Columns:
        trigrams = _Trigrams(block, model.n_shards, common_contexts, only_training=True)
        is_start = _is_context_start(trigrams.words[0], trigrams.offsets)
        first_counts = pack(
            decode_varints(block["counts"])[0][trigrams.words[0][is_start]],
            lengths_to_offsets(is_start)[trigrams.offsets],
        )
        return {
            **trigrams.message(),
            "counts": pack(trigrams.counts, trigrams.offsets),
            "first_counts": first_counts,
        }

    def build_shard(shard: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        *words, counts, first_counts = _merge_messages(batches)
        salted_rows, context_indices = find_contexts(common_contexts, *words[:2])
        context_totals = np.zeros_like(counts)
        context_totals[salted_rows] = common_contexts["count"].to_numpy()[
            context_indices
        ]
        trie = build_trie(words, counts, first_counts, context_totals, model.smoothing)
        write_arrow(model.path(shard), trie)
        context_indices, n_successors = np.unique(context_indices, return_counts=True)
        yield {
            "n_bytes": [trie.nbytes],
            "context": [context_indices],
            "n_successors": [n_successors],
        }

    messages = map_rows(
        encoded_blocks.drop("doc_ids"),
        emit_trigram_counts,
        f"{_TRIGRAM_SCHEMA}, counts binary, first_counts binary",
    )
    schema = "n_bytes long, context array<long>, n_successors array<long>"
    shard_stats = materialize(
        map_shards(
            ensure_all_shards(messages, model.n_shards),
            model.n_shards,
            build_shard,
            schema,
        ),
        "tries",
    )
    write_arrow(
        model.contexts_path,
        _add_context_codes(common_contexts, shard_stats, model.smoothing),
    )
    n_bytes = shard_stats.agg(F.sum("n_bytes")).first()[0]
    release(shard_stats)
    return model._replace(n_bytes=n_bytes)


def _merge_messages(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """Return a shard's sorted trigrams, their counts and ``c(u)``.

    Batches are merged incrementally, so memory use is bounded by the number of distinct trigrams.
    """
    merged = [np.empty(0, np.int64)] * 5
    for batch in blocks(batches, 4 * MEGABYTE, "third"):
        words, offsets = _unpack_trigrams(batch)
        first_counts = decode_varints(batch["first_counts"])[0][
            np.cumsum(_is_context_start(words[0], offsets)) - 1
        ]
        *words, counts, first_counts = map(
            np.append,
            merged,
            [*words, decode_varints(batch["counts"])[0], first_counts],
        )
        order = argsort_rows(*words)
        words = [column[order] for column in words]
        runs = run_offsets(*words)
        totals = segment_sums(counts[order], runs), first_counts[order[runs[:-1]]]
        merged = [*(column[runs[:-1]] for column in words), *totals]
    return merged


def _add_context_codes(
    common_contexts: pa.Table, shard_stats: DataFrame, smoothing: SmoothingConfig
) -> pa.Table:
    """Add ``bigram`` and ``backoff`` codes to the common contexts, summing successor counts across all shards."""
    partial_counts = shard_stats.selectExpr("inline(arrays_zip(context, n_successors))")
    totals = (
        partial_counts.groupBy("context")
        .agg(F.sum("n_successors").alias("n_successors"))
        .toArrow()
    )
    n_successors = np.bincount(
        *numbers(totals, "context", "n_successors"), minlength=len(common_contexts)
    )
    bigram, backoff = context_codes(
        *numbers(common_contexts, "count", "first_count"), n_successors, smoothing
    )
    return common_contexts.append_column("bigram", pa.array(bigram)).append_column(
        "backoff", pa.array(backoff)
    )


def _aggregate_block_scores(block: pa.RecordBatch, model: LanguageModel) -> Columns:
    trigrams = _Trigrams(block, model.n_shards, read_arrow(model.contexts_path))
    responses = block["answers"].flatten()
    tokens = trigrams.tokens
    counts = decode_varints(block["counts"])[0]
    lengths = list_array_to_numpy(block["lengths"])[0]
    offsets = lengths_to_offsets(lengths)
    pseudocount = model.smoothing.added_count

    def decode_token_probabilities(field_name: str) -> np.ndarray:
        codes = np.empty(len(tokens), np.uint8)
        codes[trigrams.order] = np.repeat(
            binary_to_numpy(responses.field(field_name))[0], trigrams.counts
        )
        return PROBABILITIES[codes]

    unigram = (counts + pseudocount) / (
        model.vocabulary.n_tokens + pseudocount * (model.vocabulary.n_words + 1)
    )
    bigram = (
        decode_token_probabilities("bigram")
        + (1 - model.smoothing.trust(counts))[np.roll(tokens, 1)] * unigram[tokens]
    )
    # Each token ends the trigram centred on the previous token, except a document's first, which uses the bigram.
    trigram = (
        np.roll(decode_token_probabilities("trigram"), 1)
        + np.roll(decode_token_probabilities("backoff"), 1) * bigram
    )
    trigram[offsets[:-1]] = bigram[offsets[:-1]]
    return {
        "doc_id": block["doc_ids"].flatten(),
        "is_training": block["is_training"].flatten(),
        "n_tokens": lengths,
        "n_known": segment_sums((counts > 0)[tokens], offsets),
        "unigram_score": segment_sums(np.log10(unigram)[tokens], offsets, np.float64),
        "score": segment_sums(np.log10(trigram), offsets, np.float64),
    }
