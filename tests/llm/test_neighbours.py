"""Test graph-based approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import input_file_name

from ticklake.llm import neighbours
from ticklake.llm.queries import nearest_embeddings, read
from ticklake.llm.small_world import NO_NODE, build_graph
from ticklake.session import settings


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "x") for row in rows],
        "vec_id long, embedding array<float>, shard string",
    )


def search(df, queries_df=None, k=20, **index_options) -> dict[int, list]:
    index = neighbours.build_index(df, **index_options)
    results = {}
    for row in (
        neighbours.search_index(index, queries_df or df, k, block_size=40)
        .orderBy("rank")
        .collect()
    ):
        results.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(results[row.query_id])
    return results


def test_each_layer_is_an_adjacency_array_with_in_range_node_ids():
    vectors = np.random.default_rng(0).normal(size=(700, 8)).astype(np.float32)
    graph = build_graph(vectors, degree=6, candidates=24)
    assert [layer.shape for layer in graph.layers()] == [
        (700, 12),
        (116, 6),
        (19, 6),
        (3, 6),
    ]
    assert all(
        NO_NODE <= layer.min() and layer.max() < len(layer) for layer in graph.layers()
    )
    assert sorted(graph.search(vectors, vectors[:1], beam=700)[0]) == list(range(700))


def test_inserted_nodes_link_to_nearest_neighbour_without_self_loops_or_duplicates():
    vectors = np.random.default_rng(2).normal(size=(3000, 16)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    base_layer = build_graph(vectors, degree=8, candidates=32).layers()[0][:, :-1]
    nearest = (vectors @ vectors.T - 2 * np.eye(len(vectors))).argmax(axis=1)
    assert (base_layer == nearest[:, None]).any(axis=1).mean() >= 0.98
    for node, links in enumerate(base_layer):
        neighbour_ids = links[links != NO_NODE]
        assert node not in neighbour_ids and len(set(neighbour_ids)) == len(
            neighbour_ids
        )


@pytest.mark.parametrize("spread_of_norms", [0.0, 0.5])
def test_recall_against_brute_force_with_a_third_of_the_rows_in_one_cluster(
    spark, spread_of_norms
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 48))
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    vectors *= np.exp(spread_of_norms * rng.normal(size=(6000, 1))) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors = vectors.astype(np.float32).astype(np.float64)
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    results = search(df, df.filter("vec_id % 20 = 0"), shard_size=3000)
    hits = 0
    assert sorted(results) == list(range(0, 6000, 20))
    for query_id, nearest in results.items():
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert [score for _, score in nearest] == pytest.approx(
            [scores[vec_id] for vec_id, _ in nearest], abs=1e-12
        )
        hits += len({vec_id for vec_id, _ in nearest} & set(np.argsort(-scores)[:20]))
    assert hits / (20 * len(results)) >= 0.95


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    results = search(
        make_embeddings_df(spark, [(vec_id, [1.0, 2.0]) for vec_id in range(300)]),
        k=3,
        shard_size=100,
    )
    assert results[1] == [(0, 5.0), (2, 5.0), (3, 5.0)] and results[299] == [
        (0, 5.0),
        (1, 5.0),
        (2, 5.0),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (3, [2.0**100, 0.0]),
        (4, [1.0]),
        (None, [1.0, 1.0]),
    ]
    assert search(
        make_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    ) == {
        1: [(3, 2.0**100), (2, -2.0)],
        2: [(1, -2.0), (3, -(2.0**101))],
        3: [(1, 2.0**100), (2, -(2.0**101))],
    }


def test_empty_input_returns_no_neighbours(spark):
    assert search(make_embeddings_df(spark, [])) == {}


def test_nearest_embeddings_query_has_at_least_90_percent_recall(spark, sample_dir):
    rows = (
        neighbours.filter_valid_vectors(read(spark, sample_dir, "embeddings"))
        .orderBy("vec_id")
        .collect()
    )
    ids = np.array([row.vec_id for row in rows])
    vectors = np.array([row.embedding for row in rows])
    ground_truth = set()
    for query_idx in np.flatnonzero(ids % 20 == 0):
        nearest = np.argsort(-vectors @ vectors[query_idx], kind="stable")
        ground_truth |= {
            (ids[query_idx], vec_id)
            for vec_id in ids[nearest[nearest != query_idx][:20]]
        }
    actual = [
        (row.query_id, row.vec_id)
        for row in nearest_embeddings(spark, sample_dir).collect()
    ]
    assert len(actual) == len(ground_truth) and len(
        ground_truth.intersection(actual)
    ) >= 0.9 * len(ground_truth)


def test_builds_one_shard_per_task_and_results_are_independent_of_block_and_batch_size(
    spark,
):
    rng = np.random.default_rng(3)
    df = make_embeddings_df(
        spark,
        [(vec_id, rng.normal(size=4 + vec_id % 2).tolist()) for vec_id in range(400)],
    )
    index = neighbours.build_index(df, shard_size=80)
    assert (
        index.select("shard", input_file_name()).distinct().count()
        == len(index.inputFiles())
        == 5
    )

    queries_df = df.union(
        make_embeddings_df(spark, [(400, [1.0] * 3), (401, [1.0] * 6)])
    )
    baseline = sorted(neighbours.search_index(index, queries_df, k=5).collect())
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert (
            sorted(
                neighbours.search_index(
                    index, queries_df, k=5, block_size=150
                ).collect()
            )
            == baseline
        )
    assert len(baseline) == 400 * 5 and all(
        row.query_id % 2 == row.vec_id % 2 for row in baseline
    )
