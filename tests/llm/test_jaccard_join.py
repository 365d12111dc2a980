"""Test the Jaccard similarity join and connected components against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    texts_by_id,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
)
from tillmark.llm import group_links
from tillmark.llm.components import connected_components
from tillmark.llm.group_links import in_core
from tillmark.llm.jaccard_join import (
    ChosenPathConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tillmark.llm.shingles import jaccard_matrix, shingle_sets, sketches


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_similarity(left, right):
    n_shared = len(left & right)
    return n_shared and n_shared / (len(left) + len(right) - n_shared)


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_duplicate_classes(rows):
    sets = {doc_id: shingles(text) for doc_id, text in texts_by_id(rows).items()}
    links = [
        (a, b)
        for a, b in combinations(sets, 2)
        if jaccard_similarity(sets[a], sets[b]) >= 0.8
    ]
    n_links = Counter(node for link in links for node in link)
    return [
        (doc_id, class_id, n_links[doc_id])
        for doc_id, class_id in reference_components(sets, links).items()
    ]


def test_classes_and_link_counts_match_reference_for_large_groups_chains_and_edge_cases(
    cluster_spark,
):
    rng = random.Random(0)
    original = random_text(rng, 150)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = (
        [apply_random_edits(rng, original, n % 6) for n in range(300)]
        + chain
        + chain[:3]
    )
    texts += [f"{passage} {random_text(rng, 30)}" for _ in range(100)] + [
        "two words",
        "two  words\n",
        "two",
        "words two",
    ]
    rng.shuffle(texts)
    rows = [(-1, original), *enumerate(texts), *edge_case_rows()]
    config = ChosenPathConfig(bucket_limit=20, tile_docs=40)
    docs = documents(cluster_spark, rows)
    expected = reference_duplicate_classes(rows)
    assert_same_rows(near_duplicate_classes(docs, config).collect(), expected)
    deduped_ids = drop_near_duplicates(docs, config).select("doc_id").collect()
    assert_same_rows(deduped_ids, {(class_id,) for _, class_id, _ in expected})


def test_finds_all_links_between_templated_pages_with_varying_unique_text(
    cluster_spark,
):
    rng = random.Random(5)
    template = random_text(rng, 84)
    texts = [f"{template} {random_text(rng, n % 25)}" for n in range(300)]
    rows = list(
        enumerate(texts + [f"{text} again" for text in texts[:25]] + texts[10:20])
    )
    docs = documents(cluster_spark, rows)
    expected = reference_duplicate_classes(rows)
    config = ChosenPathConfig(tile_docs=12)
    assert_same_rows(near_duplicate_classes(docs, config).collect(), expected)
    deduped_ids = drop_near_duplicates(docs, config).select("doc_id").collect()
    assert_same_rows(deduped_ids, {(class_id,) for _, class_id, _ in expected})


def test_skips_pairwise_comparison_of_pages_sharing_only_a_template(
    cluster_spark, monkeypatch
):
    rng = random.Random(6)
    assignment_counts = []
    assign_to_tiles = group_links._deal_to_tiles

    def spy_assign_to_tiles(members):
        assignment_counts.append(assign_to_tiles(members).count())
        return assign_to_tiles(members)

    monkeypatch.setattr(group_links, "_deal_to_tiles", spy_assign_to_tiles)
    template = random_text(rng, 84)
    texts = [f"{template} {random_text(rng, 14)}" for _ in range(400)]
    rows = list(enumerate([*texts, f"{texts[0]} again"]))
    result = near_duplicate_classes(
        documents(cluster_spark, rows), ChosenPathConfig(tile_docs=20)
    )
    assert_same_rows(result.filter("n_links > 0").collect(), [(0, 0, 1), (400, 0, 1)])
    assert assignment_counts[0] < 2 * len(rows)


def test_links_pairs_at_threshold_but_not_just_below(spark):
    rng, texts = random.Random(1), []
    for prefix_length in [84] * 300 + [83] * 100:
        words = random_text(rng, 104).split()
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    linked = (
        near_duplicate_classes(documents(spark, list(enumerate(texts))))
        .filter("n_links > 0")
        .collect()
    )
    assert len(linked) >= 0.99 * 600 and max(row.doc_id for row in linked) < 600


@pytest.mark.parametrize("all_linked", [True, False])
def test_variants_of_missing_original_form_one_core_despite_unrelated_pivot(all_linked):
    rng = random.Random(4)
    original = random_text(rng, 220)
    unrelated_texts = [random_text(rng, 220) for _ in range(5)]
    texts = [
        unrelated_texts[0],
        *(apply_random_edits(rng, original, 2) for _ in range(200)),
    ]

    def get_core_mask(members, pivots):
        sets = (
            shingle_sets(pa.array(side, pa.string()), 5) for side in (members, pivots)
        )
        return in_core(*sets, 0.8, all_linked).tolist()

    assert get_core_mask(texts, texts[:5]) == [False] + [True] * 200
    assert all(
        jaccard_similarity(a, b) >= 0.8
        for a, b in combinations(map(shingles, texts[1:]), 2)
    )
    assert sum(get_core_mask(unrelated_texts, unrelated_texts)) <= 1
    assert get_core_mask([], texts[:5]) == []


def test_higher_recall_requires_more_runs():
    runs = [
        ChosenPathConfig(recall=recall).n_runs() for recall in (0.5, 0.9, 0.99, 0.999)
    ]
    assert runs == sorted(set(runs)) and ChosenPathConfig(threshold=1).n_runs() == 1


def test_sketches_approximate_jaccard_similarity():
    rng = random.Random(2)
    original = random_text(rng, 300)
    texts = [apply_random_edits(rng, original, n) for n in range(60)]
    sets = shingle_sets(pa.array(texts), 5)
    exact = [
        [jaccard_similarity(a, b) for a in map(shingles, texts)]
        for b in map(shingles, texts)
    ]
    signatures = sketches(sets)
    assert jaccard_matrix(sets, sets).tolist() == exact
    assert (
        np.abs((signatures[:, None] == signatures).mean(axis=2) - exact).mean() < 0.05
    )


def test_components_span_partitions(cluster_spark):
    rng = random.Random(3)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(100)),
    ]
    labels = reference_components({node for edge in edges for node in edge}, edges)
    result = connected_components(
        cluster_spark.createDataFrame(edges, ["doc_id", "parent"])
    )
    assert_same_rows(
        result.collect(), [pair for pair in labels.items() if pair[0] != pair[1]]
    )
