"""Train a document quality model on labelled examples and score a corpus in one scan, without a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.expressions import named_columns
from tillmark.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from tillmark.llm.signals import count_signals
from tillmark.llm.tasks import MEGABYTE, blocks, map_blocks, prepare_executors

# Every feature except the log word count is a ratio of two text counts: (numerator, denominator).
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "top_word": ("n_top_word", "n_words"),
    "short_words": ("n_short_words", "n_words"),
    "doubled_words": ("n_doubled_words", "n_words"),
    "repeated_phrases": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "sentence_ends": ("n_stops", "n_words"),
    "exclamations": ("n_exclamations", "n_words"),
    "symbols": ("n_symbols", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "capitals": ("n_upper", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "non_ascii": ("n_non_ascii", "word_chars"),
}
FEATURES = ("log_words", *_RATIOS)

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
MIN_SCORE = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a quality model on at most ``max_rows`` labelled documents, sampled by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for poor). Labels with any other value, a null id or
    no matching document are ignored. Multiple labels for the same document are averaged.
    """
    # The two limits bound the size of the broadcast and of the collected sample, even with duplicate ids.
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_columns(label="avg(quality)"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    examples = map_blocks(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        ),
        lambda block: dict(zip(FEATURES, _extract_features(block["text"]))),
        ", ".join(
            ["doc_id long", "label double", *(f"{name} double" for name in FEATURES)]
        ),
    )
    sample = examples.orderBy(F.xxhash64("doc_id"), *FEATURES).limit(max_rows).toArrow()
    features = np.array([sample[name].to_numpy() for name in FEATURES])
    return fit_additive_model(features, sample["label"].to_numpy(), boosting)


def quality_score(
    spark: SparkSession, model: AdditiveModel, text_col: str = "text"
) -> Column:
    """Return a column with the probability that each text is high quality. Null text is scored as empty."""
    prepare_executors(spark)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        text_blocks = blocks([pa.record_batch({"text": texts})], MEGABYTE)
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        model.predict(_extract_features(block["text"]))
                        for block in text_blocks
                    ),
                ]
            )
        )

    return score(text_col)


def filter_by_quality_score(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, with all their columns. A row's score depends only on its text."""
    return docs.filter(quality_score(docs.sparkSession, model) >= min_score)


def _extract_features(texts: pa.Array) -> np.ndarray:
    counts = count_signals(texts)
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in _RATIOS.values()
    ]
    return np.array([np.log1p(counts["n_words"]), *ratios])
