"""Test the additive quality model's accuracy on held-out data."""

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpora import documents, edge_case_rows
from tillmark.llm import queries
from tillmark.llm.additive_model import BoostingConfig, fit_additive_model
from tillmark.llm.documents import read_table
from tillmark.llm.quality_model import (
    fit_quality_model,
    filter_by_quality_score,
    quality_score,
)


@pytest.mark.parametrize(("n_pairs", "accuracy"), [(0, 0.5), (1, 1.0)])
def test_learns_xor_only_with_pairwise_interaction_term(n_pairs, accuracy):
    features = np.random.default_rng(0).random((4, 6000))
    labels = (features[1] > 0.5) ^ (features[3] > 0.5)
    model = fit_additive_model(
        features[:, :4000], labels[:4000].astype(float), BoostingConfig(n_pairs=n_pairs)
    )
    assert [term for term in model.tables if len(term) == 2] == [(1, 3)] * n_pairs
    assert np.mean(
        (model.predict(features[:, 4000:]) > 0.5) == labels[4000:]
    ) == pytest.approx(accuracy, abs=0.05)


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, typical_dir, tmp_path
):
    scores = queries.quality_scores(spark, typical_dir).toPandas()
    labelled = scores.merge(pd.read_parquet(f"{typical_dir}/labels.parquet"))
    assert (labelled.predicted == labelled.quality)[labelled.held_out].mean() >= 0.97

    labelled["quality"] ^= labelled.held_out.astype(int)
    labelled[["doc_id", "quality"]].to_parquet(tmp_path / "labels.parquet")
    pd.read_parquet(f"{typical_dir}/documents.parquet")[["doc_id", "text"]].to_parquet(
        tmp_path / "documents.parquet"
    )
    assert queries.quality_scores(spark, str(tmp_path)).toPandas().equals(scores)


def test_scores_edge_case_rows_with_invalid_or_missing_labels(spark, typical_dir):
    docs = documents(spark, edge_case_rows())
    edge_case_labels = [
        (None, 1),
        (9000, 0),
        (9003, 1),
        (9003, 1),
        (9004, None),
        (9005, 7),
        (123, 1),
    ]
    model = fit_quality_model(
        docs, spark.createDataFrame(edge_case_labels, "doc_id long, quality int")
    )
    scores = docs.select("doc_id", quality_score(spark, model)).collect()
    assert len(scores) == len(edge_case_rows()) and all(
        0 < score < 1 for _, score in scores
    )
    assert dict(scores)[9000] == dict(scores)[9001]

    model_without_labels = fit_quality_model(
        docs, read_table(spark, typical_dir, "labels").limit(0)
    )
    filtered = filter_by_quality_score(docs, model_without_labels)
    assert (filtered.columns, filtered.count()) == (docs.columns, len(edge_case_rows()))
