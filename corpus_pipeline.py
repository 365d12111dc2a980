"""From raw documents to training tokens: filter by quality, deduplicate, decontaminate and encode.

Each stage takes a session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All but the last preserve the input columns, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.llm.decontamination import drop_contaminated
from tillmark.llm.documents import held_out, read_table, unique_column_name
from tillmark.llm.jaccard_join import drop_near_duplicates
from tillmark.llm.line_dedup import remove_repeated_chunks
from tillmark.llm.quality_model import fit_quality_model, filter_by_quality_score
from tillmark.llm.queries import PIECE_MODEL
from tillmark.llm.sentence_pieces import encode_documents
from tillmark.llm.word_cache import get_tokenizer_path
from tillmark.sources.scratch import materialize_step, release


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality model. Null text is scored as empty; without labels, all rows are kept."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out(5))
    return filter_by_quality_score(docs, fit_quality_model(docs, labels))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate blocks of lines, update ``n_chars``, and drop documents left with no words.

    Texts that were already null or empty are kept. This stage and the next two drop rows with a null id and
    resolve duplicate ids to the row whose text sorts last.
    """
    removed_col = unique_column_name(docs, "n_removed_lines")
    deduped = remove_repeated_chunks(docs, count_as=removed_col).filter(
        rf"{removed_col} = 0 OR text RLIKE r'\S'"
    )
    if "n_chars" in docs.columns:
        deduped = deduped.withColumn(
            "n_chars", F.expr(f"IF({removed_col} = 0, n_chars, length(text))")
        )
    return deduped.drop(removed_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster of exact and near duplicates. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece token ids and a round-trip flag. Null and empty texts have no tokens."""
    return encode_documents(docs, get_tokenizer_path(PIECE_MODEL), verify=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize_step(name, stage, spark, docs, sf_dir)
        release(previous_docs)
    return docs
