"""Test approximate nearest neighbour search against brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm.neighbours import build_index, search
from closebook.llm.reranking import rerank
from closebook.llm.router import balanced_partition, normalise_vectors, build_knn_graph
from tests.support.tables import collect_sorted_rows


def create_embeddings_df(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = [row[1] for row in rows]
    columns = dict.fromkeys(("vec_id", "id", "part", "vector"), ids)
    return spark.createDataFrame(
        pa.table({**columns, "embedding": pa.array(vectors, pa.list_(pa.float64()))})
    )


def make_clustered_points(count, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(40, 16))[rng.integers(40, size=count)] + 0.5 * rng.normal(
        size=(count, 16)
    )


def test_meets_recall_target_with_few_probes_despite_duplicate_vectors(spark):
    points = make_clustered_points(3000)
    points[2000:] = points[2000]
    embeddings = create_embeddings_df(spark, list(enumerate(points.tolist())))
    index = build_index(embeddings, parts=24, sample_rows=1500)
    results = search(
        index,
        embeddings.where("vec_id % 10 = 0"),
        k=10,
        calibration_queries=100,
        block_rows=90,
    ).toPandas()
    assert index.sizes.sum() == 3000
    assert results.probes.max() <= 8 and results.measured_recall.min() >= 0.96

    recalls = []
    for query_id, neighbours in results.sort_values("rank").groupby("query_id"):
        scores = (points * points[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert neighbours["rank"].tolist() == list(range(1, 11))
        assert neighbours.score.tolist() == pytest.approx(
            scores[neighbours.vec_id], rel=1e-12
        )
        assert list(zip(-neighbours.score, neighbours.vec_id)) == sorted(
            zip(-neighbours.score, neighbours.vec_id)
        )
        recalls.append(
            np.isin(np.argsort(-scores, kind="stable")[:10], neighbours.vec_id).mean()
        )
    assert len(recalls) == 300 and np.mean(recalls) >= 0.9


def compute_recall(results, points, k):
    recalls = []
    for query_id, neighbours in results.groupby("query_id"):
        scores = points @ points[query_id]
        scores[query_id] = -np.inf
        assert neighbours.vec_id.nunique() == k
        recalls.append(np.isin(np.argsort(-scores)[:k], neighbours.vec_id).mean())
    return np.mean(recalls)


def test_index_scales_beyond_one_sample_and_search_prunes_most_partitions(
    spark, as_on_a_cluster
):
    points = make_clustered_points(10_000)
    embeddings = create_embeddings_df(spark, list(enumerate(points.tolist())))
    index = build_index(embeddings, sample_rows=640)
    assert len(index.routers.regions) == 5 and len(index.sizes) == pytest.approx(
        100, rel=0.1
    )
    assert index.sizes.sum() == 10_000 and index.sizes.max() <= 400

    results = search(
        index, embeddings.where("vec_id % 20 = 0"), k=10, block_rows=450
    ).toPandas()
    assert results.query_id.nunique() == 500 and results.probes.max() <= 25
    assert compute_recall(results, points, 10) >= 0.9


def test_returns_lowest_ids_when_all_vectors_are_identical(spark):
    embeddings = create_embeddings_df(
        spark, [(vec_id, [1.0, 2.0]) for vec_id in range(400)]
    )
    results = search(
        build_index(embeddings, sample_rows=64),
        embeddings.where("vec_id = 1"),
        k=3,
        block_rows=50,
    )
    assert collect_sorted_rows(results, "rank", "vec_id", "score") == [
        (1, 0, 5.0),
        (2, 2, 5.0),
        (3, 3, 5.0),
    ]


def test_rerank_only_considers_probed_partitions():
    candidates = pa.table(
        {
            "id": [1, 2, 3, 4],
            "vector": [[1.0], [2.0], [3.0], [4.0]],
            "part": [7, 5, 7, 6],
        }
    )
    probes = [[5, 7], [9], [6]] * 100
    queries = pa.table({"id": range(10, 310), "vector": [[1.0]] * 300, "parts": probes})
    results = (
        rerank(queries, candidates, k=2)
        .to_pandas()
        .groupby("query_id")
        .vec_id.agg(list)
    )
    assert results.to_dict() == {
        **dict.fromkeys(range(10, 310, 3), [3, 2]),
        **dict.fromkeys(range(12, 310, 3), [4]),
    }


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (3, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    embeddings = create_embeddings_df(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    results = search(
        build_index(embeddings), embeddings.where("vec_id NOT IN (2, 3, 4)"), k=20
    )
    assert collect_sorted_rows(results, "query_id", "rank", "vec_id", "score") == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    embeddings = create_embeddings_df(spark, rows)
    assert collect_sorted_rows(search(build_index(embeddings), embeddings, k=3)) == []


def test_graph_partition_is_balanced_with_low_edge_cut():
    points = normalise_vectors(make_clustered_points(1200))
    graph = build_knn_graph(points, 10)
    labels = balanced_partition(graph, points @ points[:8].T)
    assert np.bincount(labels).max() <= 1.06 * 1200 / 8
    assert (labels[graph] != labels[:, None]).mean() < 0.15
