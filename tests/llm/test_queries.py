"""Check the derived columns of the built-in queries on a representative corpus."""

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm import (
    test_host_rules,
    test_jaccard_join,
    test_language_model,
    test_pii,
    test_suffix_dedup,
)
from tillmark.llm import queries
from tillmark.llm.documents import read_table
from tillmark.llm.word_cache import read_tokenizer, get_tokenizer_path
from tillmark.session import run_concurrently


def host_quality_verdicts(spark, rows):
    for doc_id, text in rows:
        counts = test_host_rules.reference_signal_counts(text or "")
        yield doc_id, *counts, counts[0] < 50 or 2 * counts[-1] > counts[0]


def language_model_scores(spark, rows):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows
    }
    model = test_language_model.ReferenceModel(
        [text for doc_id, text in rows if not held_out[doc_id]]
    )
    for doc_id, text in rows:
        n_tokens, n_known, *scores = model.scores(text)
        yield doc_id, held_out[doc_id], n_tokens, n_known, model.words.total(), *scores


def near_duplicate_classes(spark, rows):
    return test_jaccard_join.reference_duplicate_classes(rows)


def personal_data_spans(spark, rows):
    for doc_id, text in rows:
        spans = test_pii.reference_base_spans(text)
        yield doc_id, *map(spans.count, test_pii.FORMATS), hashlib.sha256(
            spans.encode()
        ).hexdigest()


def repeated_strings(spark, rows):
    for (
        doc_id,
        n_bytes,
        spans,
        deduped_bytes,
    ) in test_suffix_dedup.reference_substring_dedup(rows, 100):
        yield doc_id, n_bytes, n_bytes - len(deduped_bytes), len(spans), hashlib.sha256(
            deduped_bytes
        ).hexdigest()


def token_file_contents(spark, rows):
    tokenizer = Tokenizer.from_buffer(
        read_tokenizer(spark, get_tokenizer_path(queries.BYTE_PAIR_MODEL))
    )
    offset = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        yield doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))
        offset += len(ids)


DOCUMENT_QUERIES = (
    host_quality_verdicts,
    language_model_scores,
    near_duplicate_classes,
    personal_data_spans,
    repeated_strings,
    token_file_contents,
)


@pytest.fixture(scope="module")
def corpus_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    queries_by_name = {
        reference.__name__: getattr(queries, reference.__name__)
        for reference in DOCUMENT_QUERIES
    }
    return run_concurrently(
        spark, lambda _, query: query(spark, corpus_dir).collect(), queries_by_name
    )


@pytest.mark.parametrize("plain", DOCUMENT_QUERIES)
def test_leading_columns_match_python_reference(spark, corpus_dir, results, plain):
    rows = sorted(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    expected = list(plain(spark, rows))
    assert_same_rows(
        [row[: len(expected[0])] for row in results[plain.__name__]], expected
    )
