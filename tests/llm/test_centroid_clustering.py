"""Test clustering against a brute-force nearest-centroid search. All vectors are synthetic."""

import math
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from carefold.definitions import build_sql_statement
from carefold.llm import queries
from carefold.llm.centroid_clustering import (
    Codebook,
    QuantizationGrid,
    assign_clusters,
    fit_codebook,
)
from tests.llm.corpora import make_embeddings, run_sql
from tests.support import assert_same_rows, rows_of

GRID_2D = QuantizationGrid(width=2)


def digest(text):
    return sha256(text.encode()).hexdigest()


def reference_nearest_centroid(point, centroids):
    """Return the squared distance and index of the nearest centroid, breaking ties by lowest index."""
    return min(
        (sum((x - c) ** 2 for x, c in zip(point, centroid, strict=True)), i)
        for i, centroid in enumerate(centroids)
    )


def reference_clustering(rows, num_clusters):
    points = [
        (vec_id, [math.floor(64 * Fraction(x)) for x in vector])
        for vec_id, vector in rows
    ]
    sorted_by_hash = sorted(
        points, key=lambda row: (row[0] is None, digest(f"1:{row[0]}"), row[1])
    )
    centroids = [point for _, point in sorted_by_hash[:num_clusters]]
    for _ in range(3):
        labels = [
            reference_nearest_centroid(point, centroids)[1] for _, point in points
        ]
        for cluster in set(labels):
            members = [
                point
                for (_, point), label in zip(points, labels, strict=True)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members, strict=True)
            ]
    nearest = [
        (vec_id, *reference_nearest_centroid(point, centroids))
        for vec_id, point in points
    ]
    inertias = [
        sum(distance for _, distance, label in nearest if label == cluster)
        for cluster in range(len(centroids))
    ]
    assignments = []
    for vec_id, distance, cluster in nearest:
        metrics = {
            "distance": distance,
            "cluster_inertia": inertias[cluster],
            "inertia": sum(inertias),
        }
        int64_metrics = {
            name: value if value < 2**63 else None for name, value in metrics.items()
        }
        assignments.append({"vec_id": vec_id, "cluster": cluster, **int64_metrics})
    return centroids, assignments


def assert_matches_reference_clustering(
    spark, valid_rows, num_clusters, invalid_rows=()
):
    embeddings_df = make_embeddings(spark, [*valid_rows, *invalid_rows])
    codebook = fit_codebook(embeddings_df, num_clusters, grid=GRID_2D)
    centroids, assignments = reference_clustering(valid_rows, num_clusters)
    assert codebook.centroids.tolist() == centroids
    assert_same_rows(
        assign_clusters(embeddings_df, codebook, GRID_2D).toArrow().to_pylist(),
        assignments,
    )


@pytest.mark.parametrize("width", [1, 2, 5])
def test_nearest_centroid_search_breaks_ties_by_lowest_index(width):
    rng = np.random.default_rng(width)
    for num_centroids in (1, 2, 3, 9, 40):
        centroids, points = rng.integers(-3, 4, (num_centroids, width)), rng.integers(
            -4, 5, (200, width)
        )
        result = Codebook(centroids).nearest(points)
        expected = [
            reference_nearest_centroid(point, centroids.tolist())
            for point in points.tolist()
        ]
        assert list(zip(result.distance, result.cluster, strict=True)) == expected


def test_centroid_at_exactly_twice_the_distance_is_not_pruned():
    result = Codebook(np.array([[0], [10], [20]])).nearest(np.array([[5], [6]]))
    assert (result.cluster.tolist(), result.compared.tolist()) == ([0, 1], [2, 1])


def test_search_prunes_most_centroids_for_clustered_points():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (256, 3))
    result = Codebook(centroids).nearest(
        centroids + rng.integers(-2, 3, centroids.shape)
    )
    assert result.cluster.tolist() == list(range(256))
    assert result.compared.mean() < 256 / 10


def test_matches_reference_with_invalid_duplicate_and_tied_rows(spark):
    values = np.random.default_rng(1).integers(-6, 7, (60, 2)) / 100
    valid_rows = [
        *enumerate(values.tolist()),
        *[(7, [0.5, -1e-300])] * 3,
        (None, [0.0, -0.0]),
        (-(2**62), [-1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    assert_matches_reference_clustering(
        spark, valid_rows, 5, list(enumerate(invalid_vectors, 100))
    )


def test_fewer_vectors_than_clusters_and_empty_clusters(spark):
    assert_matches_reference_clustering(
        spark, [(1, [1.0, 1.0]), (2, [1.0, 1.0]), (None, [-3.0, 0.1])], 16
    )


def test_large_magnitude_vectors_are_clustered_exactly(spark):
    vectors = [
        [1e308, -1e308],
        [1.7e308, 0.3],
        [3e38, 1.0],
        [-5e7, 0.0],
        [-5e7, 9.0],
        [0.1, 0.2],
        [0.3, 0.2],
    ]
    assert_matches_reference_clustering(spark, list(enumerate(vectors)), 4)


def test_table_without_valid_vectors_has_no_clusters(spark, tmp_path):
    make_embeddings(spark, [(1, None)]).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.embedding_clusters(spark, str(tmp_path)).collect() == []


def test_query_matches_reference(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.01"
    vectors = rows_of(
        queries.read_table(spark, corpus_dir, "embeddings"), "vec_id", "embedding"
    )
    centroids, assignments = reference_clustering(vectors, 16)
    expected = [
        {
            **row,
            "centroid_sha256": digest(",".join(map(str, centroids[row["cluster"]]))),
        }
        for row in assignments
    ]
    assert_same_rows(
        queries.embedding_clusters(spark, corpus_dir).toArrow().to_pylist(), expected
    )


def test_query_matches_sql_definition(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.01"
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet")
    expected = run_sql(
        corpus_dir, build_sql_statement("integer_clusters"), embeddings=table
    )
    assert_same_rows(
        queries.embedding_clusters(spark, corpus_dir).toArrow().to_pylist(), expected
    )
