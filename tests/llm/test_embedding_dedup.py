from __future__ import annotations

import numpy as np
import pytest

from clickloom.llm.embedding_dedup import link_embeddings, tune_beam_width
from clickloom.llm.hnsw import HnswGraph
from tests.comparing import assert_same_rows
from tests.llm.corpora import reference_connected_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_test_vectors():
    """Generate random vectors, near-threshold pairs, duplicates, a chain, and a cluster with a third of all vectors."""
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.standard_normal((1200, 32)))
    near_threshold = normalize_vectors(
        base[:300] + 0.085 * rng.standard_normal((300, 32))
    )
    cluster = normalize_vectors(base[500] + 0.05 * rng.standard_normal((800, 32)))
    angles = np.arange(8)[:, None] * 0.35
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    return rng.permutation(
        np.vstack(
            [
                base,
                near_threshold,
                base[290:320],
                base[:5] * 3,
                cluster,
                cluster[:20],
                chain,
            ]
        )
    )


@pytest.fixture(scope="module")
def graph():
    return HnswGraph.build(
        normalize_vectors(np.random.default_rng(1).standard_normal((3000, 48))).astype(
            np.float32
        )
    )


def test_layers_have_expected_sizes_and_no_duplicate_neighbours(graph):
    assert [len(layer) for layer in graph.layers] == [1, 12, 188, 3000]
    for layer in graph.layers:
        adjacency_lists = [row[row != node] for node, row in enumerate(layer)]
        assert layer.max() < len(layer) and all(
            len(set(row)) == len(row) for row in adjacency_lists
        )


def test_search_finds_nearest_neighbours(graph):
    queries = normalize_vectors(
        np.random.default_rng(2).standard_normal((100, 48))
    ).astype(np.float32)
    matches = set(zip(*graph.search(queries, beam=100, min_cosine=0), strict=True))
    nearest = np.argsort(-queries @ graph.vectors.T, axis=1)[:, :10]
    assert (
        np.mean(
            [
                (query, node) in matches
                for query, nodes in enumerate(nearest)
                for node in nodes
            ]
        )
        > 0.9
    )


def test_tuning_increases_beam_width_for_sparse_graph(graph):
    pruned_layer = graph.layers[-1].copy()
    pruned_layer[:, 5:] = np.arange(3000)[:, None]
    sparse_graph = HnswGraph(graph.vectors, [*graph.layers[:-1], pruned_layer])
    baseline_result, sparse_result = (
        tune_beam_width(index, graph.vectors, 0.9, 0.95)
        for index in (graph, sparse_graph)
    )
    assert baseline_result.beam < sparse_result.beam and sparse_result.recall >= 0.95


def test_links_and_components_match_brute_force(spark):
    vectors = make_test_vectors()
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    components = reference_connected_components(
        range(len(vectors)), zip(*adjacency.nonzero(), strict=True)
    )
    expected = [
        (n, int(row.sum()) - 1, components[n], components[n] == n)
        for n, row in enumerate(adjacency)
    ]
    actual = link_embeddings(
        spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA), shard_bytes=120_000
    ).collect()
    assert_same_rows([row[:4] for row in actual], expected)
    assert min(row.audit_recall for row in actual) >= 0.95


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    boundary = np.float32(np.tan(np.arccos(0.9)))
    inside = float(np.nextafter(boundary, 0))
    outside = float(np.nextafter(boundary, 1))
    rows = [(1, [1.0, 0.0]), (2, [1.0, inside]), (3, [1.0, -outside])]
    actual = link_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    assert_same_rows(
        actual.drop("audit_recall"),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e299]),
        (3, [1.0, -0.0]),
        (4, [1.0, 0.0, 0.0]),
        (5, [2.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    embeddings = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *((n, 0, n, True) for n in [4, 5, *range(10, 18)]),
    ]
    assert_same_rows(link_embeddings(embeddings).drop("audit_recall"), expected)
    assert link_embeddings(embeddings.limit(0)).collect() == []
