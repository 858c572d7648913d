import math

import numpy as np
import pandas as pd
import pytest

from stationqc.llm import neighbours, queries
from stationqc.llm.centroids import CentroidGraph, fit_balanced_centroids
from stationqc.llm.neighbours import build_index, search_index
from tests.builders import make_df, collect_sorted
from tests.llm.texts import add_conflicting_columns


def embeddings(spark, rows):
    df = make_df(spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>", rows)
    return add_conflicting_columns(df.repartition(3))


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_clustered_vectors(rng, count):
    centres = rng.normal(size=(40, 16))
    return normalize_rows(
        centres[rng.integers(0, 40, count)] + rng.normal(0, 0.3, (count, 16))
    )


def verify_and_compute_recall(results, matrix, query_ids):
    cosines = normalize_rows(matrix)[query_ids] @ normalize_rows(matrix).T
    cosines[np.arange(len(query_ids)), query_ids] = -np.inf
    assert [row[:2] for row in results] == [
        (id_, rank) for id_ in query_ids for rank in range(1, 6)
    ]
    ids, scores = (
        np.array([row[col] for row in results]).reshape(-1, 5) for col in (2, 3)
    )
    assert scores == pytest.approx(np.take_along_axis(cosines, ids, axis=1), abs=1e-12)
    assert (np.diff(scores) <= 0).all() and all(
        len(set(neighbour_ids)) == 5 for neighbour_ids in ids
    )
    return (scores >= np.sort(cosines)[:, -5, None] - 1e-12).mean()


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroid():
    vectors = make_clustered_vectors(np.random.default_rng(0), 6000)
    graph = CentroidGraph(fit_balanced_centroids(vectors, 300))
    nearest = (vectors @ graph.centroids.T).argmax(axis=1)
    assert np.bincount(nearest).max() < 4 * 20
    assert (graph.nearest(vectors)[0][:, 0] == nearest).mean() > 0.99
    _, reachable = graph.within(
        vectors[:1], np.zeros((1, 1), int), np.array([math.inf])
    )
    assert len(reachable) == 300


def test_skewed_clustered_vectors_probe_few_posting_lists(spark):
    matrix = make_clustered_vectors(np.random.default_rng(1), 4500)
    matrix[::3] = matrix[0]
    df = embeddings(spark, enumerate(matrix.tolist()))
    index = build_index(df)
    assert (
        index.postings.select("vec_id").distinct().count()
        == 4500
        < index.postings.count()
    )
    assert (
        neighbours._select_probe_lists(
            index.graph, index.sizes, matrix[1::3], index.ratio, 5
        ).mean()
        < 0.2
    )

    results = collect_sorted(
        search_index(index, df.where("vec_id % 20 = 0"), tile_rows=50)
    )
    assert verify_and_compute_recall(results, matrix, np.arange(0, 4500, 20)) >= 0.9
    assert [row[2] for row in results[:5]] == [3, 6, 9, 12, 15]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1e200, 0.0]),
        (5, [0.0, 1e-200]),
        (4, [0.0, 2.0]),
        (4, [0.0, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    assert collect_sorted(search_index(build_index(df), df)) == [
        (1, 1, 4, 0),
        (1, 2, 5, 0),
        (4, 1, 5, 1),
        (4, 2, 1, 0),
        (5, 1, 4, 1),
        (5, 2, 1, 0),
    ]


def test_float32_vectors_are_stored_as_float32_and_scored_as_float64(spark):
    matrix = (
        make_clustered_vectors(np.random.default_rng(2), 400)
        .astype(np.float32)
        .astype(float)
    )
    df = embeddings(spark, enumerate(matrix.tolist()))
    index = build_index(
        df.withColumn("embedding", df["embedding"].cast("array<float>"))
    )
    assert dict(index.postings.dtypes)["vector"] == "array<float>"
    results = collect_sorted(search_index(index, df.where("vec_id % 10 = 0")))
    assert verify_and_compute_recall(results, matrix, np.arange(0, 400, 10)) >= 0.9


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["no vector", "one vector"])
def test_returns_empty_result_without_neighbours(spark, rows):
    df = embeddings(spark, rows)
    result_df = search_index(build_index(df), df)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.count() == 0
    )


def test_recall_on_sample_data(spark, large_data_dir):
    embeddings_pdf = pd.read_parquet(
        f"{large_data_dir}/embeddings.parquet"
    ).sort_values("vec_id")
    matrix = np.stack(embeddings_pdf["embedding"]).astype(float)
    results = collect_sorted(queries.nearest_embeddings(spark, large_data_dir))
    assert (
        verify_and_compute_recall(results, matrix, np.arange(0, len(matrix), 50)) >= 0.9
    )
