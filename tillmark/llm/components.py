"""Distributed connected components of a document graph. No component has to fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.functions.expressions import named_columns, stack
from tillmark.llm.tasks import Columns, map_partitions, numbers
from tillmark.operators.joins import lookup_join
from tillmark.sources.scratch import materialize, release

EDGE_SCHEMA = "doc_id long, parent long"
_MAX_BUFFERED_EDGES = 200_000


def spanning_edges(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce the edges to a spanning forest that links each ``doc_id`` to the minimum id in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(left))
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_child = nodes != nodes[roots]
    return {"doc_id": nodes[is_child], "parent": nodes[roots[is_child]]}


def connected_components(edges: DataFrame) -> DataFrame:
    """Given ``doc_id``-``parent`` edges, return one edge from each non-root node to its component's minimum node.

    Each task first contracts its edges locally. Small-star and large-star steps (Kiveris et al., 2014) then
    alternate until the graph is a star forest, which takes a logarithmic number of iterations.
    """
    edges = materialize(
        map_partitions(
            edges.select("doc_id", "parent").distinct(), _contract_edges, EDGE_SCHEMA
        ),
        "edges",
    )
    while not _is_star_forest(edges):
        min_parents = edges.groupBy("doc_id").agg(*named_columns(lowest="min(parent)"))
        small_stars = lookup_join(edges, min_parents, "doc_id").selectExpr(
            "IF(parent = lowest, doc_id, parent) AS doc_id", "lowest AS parent"
        )
        small_star_edges = materialize(small_stars, "edges")
        grandparents = (
            small_star_edges.groupBy("doc_id")
            .agg(*named_columns(lowest="min(parent)"))
            .withColumnRenamed("doc_id", "parent")
        )
        large_stars = lookup_join(
            small_star_edges, grandparents, "parent", "left"
        ).selectExpr("doc_id", "coalesce(lowest, parent) AS parent")
        previous_edges = edges
        edges = materialize(large_stars.distinct(), "edges")
        release(previous_edges, small_star_edges)
    return edges


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer = empty_edges = spanning_edges(*np.empty((2, 0), np.int64))
    for batch in batches:
        buffer = spanning_edges(
            *map(np.concatenate, zip(buffer.values(), numbers(batch, *buffer)))
        )
        if len(buffer["doc_id"]) > _MAX_BUFFERED_EDGES:
            yield buffer
            buffer = empty_edges
    yield buffer


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        stack(["node", "is_child"], [("doc_id", "true"), ("parent", "false")])
    )
    return (
        endpoints.groupBy("node")
        .agg(*named_columns(is_inner="any(is_child) AND count(*) > 1"))
        .filter("is_inner")
        .isEmpty()
    )
