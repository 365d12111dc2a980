"""Run each corpus operator with default settings on a directory with ``documents``, ``labels`` and ``benchmark``."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.expressions import any_of, literal
from tillmark.llm import (
    decontamination,
    host_rules,
    jaccard_join,
    language_model,
    line_dedup,
    pii,
    quality_model,
    sentence_pieces,
    suffix_dedup,
    token_files,
)
from tillmark.llm.documents import held_out, read_table
from tillmark.llm.pii_candidates import BASE_RULES
from tillmark.llm.pii_examples import generate_synthetic_examples
from tillmark.llm.word_cache import get_tokenizer_path
from tillmark.sources.scratch import new_scratch_path

# Default tokenizer files, looked up in TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "byte_bpe_50k.json"


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    docs = read_table(spark, data_dir, "documents")
    return sentence_pieces.encode_documents(
        docs, get_tokenizer_path(PIECE_MODEL), verify=True
    )


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signal counts, failed rules, host block status and whether it is kept."""
    return host_rules.apply_host_rules(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{any_of(host_rules.BASE_RULES.values())} AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host",
        "host_failure_rate",
        "host_blocked",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with 10% of documents held out."""
    docs = read_table(spark, data_dir, "documents")
    model, encoded_blocks = language_model.fit_language_model(
        docs, new_scratch_path(spark, "model"), ~held_out(10)
    )
    return language_model.score_blocks(encoded_blocks, model).selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        f"{model.vocabulary.n_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a hash of the remaining text."""
    return suffix_dedup.remove_repeated_strings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark item, and which one."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, then read back each document's location, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        get_tokenizer_path(BYTE_PAIR_MODEL),
    )
    return token_files.read_token_files(spark, output_dir, with_ids=False)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that occur earlier in the corpus from each document."""
    return line_dedup.remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII: match counts and a digest for the four strict formats, and all spans to redact."""
    docs = read_table(spark, data_dir, "documents")
    base_spans = "filter(spans, span -> span.is_base)"
    return pii.find_personal_data(
        docs, pii.fit_detector(generate_synthetic_examples(docs))
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({base_spans}, span -> span.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in BASE_RULES
        ),
        f"sha2({pii.format_spans(base_spans)}, 256) AS base_sha256",
        f"{pii.format_spans('spans')} AS spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a model trained with the labels of 20% of documents held out."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_model.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(5))
    )
    score = quality_model.quality_score(spark, model)
    return docs.select(
        "doc_id", held_out(5).alias("held_out"), score.alias("score")
    ).selectExpr("*", f"int(score >= {literal(quality_model.MIN_SCORE)}) AS predicted")
