"""Tests for graph-based approximate nearest neighbour search against brute-force results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from refundery.llm.neighbours import VectorIndex, build_index
from refundery.llm.small_world import NO_NODE, Graph
from tests.compare import collect_sorted
from tests.llm.corpus import make_df, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbours(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple]:
    query = vectors[query_id]
    candidates = [
        (-float(np.cumsum(np.multiply(query, vector))[-1]), vec_id)
        for vec_id, vector in vectors.items()
        if vec_id != query_id and len(vector) == len(query)
    ]
    return [
        (query_id, rank, vec_id, -score)
        for rank, (score, vec_id) in enumerate(sorted(candidates)[:k], start=1)
    ]


def make_clustered_vectors(
    count: int, dimensions: int, norm_sigma: float
) -> np.ndarray:
    """Generate random vectors with log-normal norms, a third of them tightly clustered around five directions."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(count, dimensions))
    vectors[::3] = (
        vectors[1:6][rng.integers(5, size=len(vectors[::3]))] + 0.03 * vectors[::3]
    )
    return (
        vectors
        / np.linalg.norm(vectors, axis=1, keepdims=True)
        * rng.lognormal(0, norm_sigma, (count, 1))
    )


@pytest.mark.parametrize("spread_of_lengths", [0, 0.5])
def test_graph_has_high_recall_and_valid_links(spread_of_lengths):
    vectors = make_clustered_vectors(2100, 32, spread_of_lengths).astype(np.float32)
    queries = vectors[:100]
    graph = Graph.build(vectors[100:], degree=16, beam=64)
    ground_truth = np.argsort(-queries @ graph.vectors.T, axis=1)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual[:10])
                for expected, actual in zip(ground_truth, graph.search(queries, 128))
            ]
        )
        >= 0.9
    )

    slot_counts = np.diff(graph.offsets)
    assert (
        slot_counts[0] > 32
        and slot_counts[-1] == 32
        and (np.diff(slot_counts) <= 0).all()
    )
    for node, offset in enumerate(graph.offsets[:-1]):
        links = [
            link for link in graph.neighbours[offset : offset + 32] if link != NO_NODE
        ]
        assert links and node not in links and len(set(links)) == len(links)


def test_sharded_index_recall_matches_brute_force_measurement(spark, tmp_path):
    matrix = make_clustered_vectors(4200, 24, 0)
    matrix[1::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = make_df(spark, vectors.items(), SCHEMA)
    build_index(vectors_df).save(str(tmp_path / "index"))
    index = VectorIndex.load(spark, str(tmp_path / "index"))
    queries_df = vectors_df.filter(F.col("vec_id") % 100 == 0)
    neighbours_df = index.search(queries_df, 20, block_rows=15).cache()

    ground_truth = {
        (row[0], row[2])
        for query_id in range(0, 4200, 100)
        for row in exact_neighbours(vectors, query_id, 20)
    }
    recall = len(
        ground_truth & set(collect_sorted(neighbours_df.select("query_id", "vec_id")))
    ) / len(ground_truth)
    assert (
        index.shards == 3
        and index.nodes.agg(F.sum(F.size("vec_ids"))).first()[0] == 4200
    )
    assert neighbours_df.count() == len(ground_truth) and recall >= 0.95
    assert index.recall(queries_df, neighbours_df, 20) == pytest.approx(recall)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = {
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [0.0, 2.0],
        4: [1.0, 5.0],
        5: [-1e-3, 0.0],
        -6: [1e30, 1.0],
    }
    valid |= {20: [1.0, 1.0, 1.0], 21: [2.0, 0.0, 1.0], 30: [7.0]}
    invalid = [
        (7, None),
        (8, []),
        (9, [0.0, -0.0]),
        (10, [1.0, None]),
        (11, [math.nan, 1.0]),
        (12, [math.inf, 1.0]),
    ]
    bad_id_rows = [(1, [1.0, 0.0]), (4, [0.5, 9.0]), (None, [1.0, 1.0])]
    vectors_df = with_conflicting_columns(
        make_df(spark, [*valid.items(), *invalid, *bad_id_rows], SCHEMA)
    ).withColumn("vector", F.lit(1))
    expected = [
        row for query_id in valid for row in exact_neighbours(valid, query_id, 20)
    ]
    assert sorted(
        collect_sorted(build_index(vectors_df).search(vectors_df, 20))
    ) == sorted(expected)


def test_empty_index_or_queries_return_no_rows(spark):
    vectors_df = make_df(spark, [(1, [1.0]), (2, [2.0])], SCHEMA)
    empty_df = make_df(spark, [], SCHEMA)
    assert build_index(empty_df).search(vectors_df, 3).isEmpty()
    assert build_index(vectors_df).search(empty_df, 3).isEmpty()
