"""Test the five pipeline stages end to end, and every query on empty tables."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, apply_random_edits, edge_case_rows, random_text
from tillmark.llm.__main__ import get_corpus_queries, main
from tillmark.session import run_concurrently
from tillmark.sources.scratch import materialize


def write_corpus(spark, corpus_dir, rows, labels, items):
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    good = ["\n".join(random_text(rng, 15) for _ in range(12)) for _ in range(60)] + [
        random_text(rng, 200)
    ]
    spam = [f"{random_text(rng, 2).upper()}!! $$$ " * 40 for _ in range(30)]
    item = random_text(rng, 30)
    injected = {
        200: good[0],
        201: f"{random_text(rng, 300)}\n{good[1]}",
        202: apply_random_edits(rng, good[60], 2),
    }
    injected[203] = f"{random_text(rng, 80)} {item} {random_text(rng, 80)}"
    rows = [
        *enumerate(good),
        *enumerate(spam, 100),
        *injected.items(),
        *edge_case_rows(),
    ]
    labels = [(n, 1) for n in range(50)] + [(n, 0) for n in range(100, 125)]
    corpus_dir = write_corpus(spark, tmp_path, rows, labels, [(1, item)])

    docs, dropped = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    ids = {row[0] for row in rows}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir), name)
        output = {row.doc_id: row for row in docs.collect()}
        dropped[name], ids = (ids - output.keys()) & set(range(1000)), output.keys()
        assert docs.dtypes == input_dtypes
    assert list(dropped.values()) == [set(range(100, 130)), {200}, {202}, {203}]
    assert (
        output[201].n_chars == len(output[201].text) < len(injected[201])
        and output[201].n_removed_lines == "extra"
    )

    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    assert sorted(row.doc_id for row in encoded) == sorted(output) and all(
        row.round_trip for row in encoded
    )


def test_removes_exact_duplicates_with_blank_lines_between_paragraphs(spark, tmp_path):
    rng = random.Random(0)
    layouts = [("", "\n\n"), ("\n", "\n \n\n"), ("\r\n", "\r\n\r\n")]
    texts = [
        pad + sep.join(random_text(rng, 60) for _ in range(n)) + pad
        for pad, sep in layouts
        for n in range(1, 11)
    ]
    docs = documents(spark, list(enumerate(texts * 2)))
    for stage in (
        corpus_pipeline.deduplicate_lines,
        corpus_pipeline.deduplicate_documents,
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), "stage")
    assert {row.doc_id: row.text for row in docs.collect()} == dict(enumerate(texts))


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"), [], [], [])


def test_empty_tables_produce_empty_results(spark, empty_corpus):
    queries = get_corpus_queries() | {"pipeline": corpus_pipeline.run}
    results = run_concurrently(
        spark, lambda _, query: query(spark, empty_corpus).collect(), queries
    )
    assert list(results.values()) == [[]] * 11


def test_cli_writes_all_result_rows(spark, typical_dir, tmp_path):
    main(["host_quality_verdicts", typical_dir, str(tmp_path / "verdicts")])
    n_documents = spark.read.parquet(f"{typical_dir}/documents.parquet").count()
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == n_documents
