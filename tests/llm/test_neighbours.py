"""Tests for approximate nearest neighbour search with a prefix forest, against a brute-force reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from carefold.llm.neighbours import (
    find_nearest_neighbours,
    compute_norm_bands,
    plan_trunks,
)
from carefold.llm.prefix_forest import PrefixForest
from carefold.llm.queries import nearest_embeddings
from tests.llm.corpora import make_embeddings
from tests.support import rows_of


def recall_of(neighbours_df, vectors, query_ids, k):
    """Return recall@k, asserting that ranks are complete and scores exact. Vector IDs are row indices."""
    rows, hits = rows_of(neighbours_df), 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        ids, actual_scores = zip(
            *(row[2:] for row in rows if row[0] == query_id), strict=True
        )
        assert (
            list(actual_scores)
            == sorted(actual_scores, reverse=True)
            == pytest.approx(scores[list(ids)], rel=1e-12)
        )
        hits += len(set(ids) & set(np.argsort(-scores)[:k]))
    return hits / len(rows)


def test_sample_data_meets_recall_target(spark, data_dir):
    table = pq.read_table(f"{data_dir}/sf0.1/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        recall_of(
            nearest_embeddings(spark, f"{data_dir}/sf0.1"),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.95
    )


def test_meets_recall_target_with_varying_norms_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 12)) * rng.lognormal(size=(900, 1))
    embeddings_df = make_embeddings(spark, enumerate(vectors))
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 2 = 0"), k=5, shard_rows=400
    )
    assert recall_of(neighbours_df, vectors, range(0, 900, 2), 5) >= 0.95


def test_clusters_use_prefix_partitions_and_outliers_fall_back_to_root(
    spark, monkeypatch
):
    def plan_trunks_spy(*args):
        plans.append(plan_trunks(*args))
        return plans[-1]

    rng, plans = np.random.default_rng(4), []
    clusters = np.repeat(rng.normal(size=(60, 24)), 10, axis=0) + rng.normal(
        scale=0.02, size=(600, 24)
    )
    vectors = np.vstack([clusters, rng.normal(size=(6, 24))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings_df = make_embeddings(spark, enumerate(vectors))
    monkeypatch.setattr("carefold.llm.neighbours.plan_trunks", plan_trunks_spy)
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df, k=4, trees=8, shard_rows=8
    )
    assert recall_of(neighbours_df, vectors, range(606), 4) >= 0.95
    assert plans[0].bits >= 5 and plans[-1].bits == 0


def test_shuffle_replication_is_bounded_for_a_billion_clustered_vectors():
    plan = plan_trunks(
        np.array([0.9, 0.95]),
        0.98,
        rows=10**9,
        queries=5 * 10**7,
        part_rows=16_384,
        longest=32,
    )
    assert plan.bits >= 12 and plan.groves <= 16 and plan.reach >= 0.98


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(100, 32)), 40, axis=0) + rng.normal(
        scale=0.2, size=(4000, 32)
    )
    ids = np.arange(4000)
    forest = PrefixForest(
        ids, vectors / np.linalg.norm(vectors, axis=1, keepdims=True), trees=32, seed=0
    )
    effort = forest.effort_for(ids[::80], vectors[::80], k=10, recall=0.95)
    for query_id, candidates in zip(
        ids[1::100],
        forest.candidates(ids[1::100], vectors[1::100], effort, 10),
        strict=True,
    ):
        assert 10 <= len(candidates) < 200
        assert set(forest.best(vectors[query_id], candidates, 10)[0] // 40) == {
            query_id // 40
        }


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(0, [1, 0]), (3, [2, 1]), (2, [2, 1]), (2, [2, 1]), (1, [-1, 0])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("-inf"), 1],
        [9, 9, 9],
    ]
    embeddings_df = make_embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [5, 5])]
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert rows_of(neighbours_df) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_matches_only_vectors_of_same_dimension(spark):
    embeddings_df = make_embeddings(
        spark,
        [
            (0, [1, 0]),
            (1, [2, 0]),
            (2, [0, 1]),
            (20, [1, 2, 3]),
            (21, [1, 2, 3]),
            (40, [1]),
        ],
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0")
    )
    assert rows_of(neighbours_df) == [(0, 1, 1, 2.0), (0, 2, 2, 0.0), (20, 1, 21, 14.0)]


def test_high_norm_vector_gets_own_band_and_low_norm_band_is_pruned(spark, monkeypatch):
    def plan_trunks_spy(agreement, recall, num_rows, *args):
        searched_band_sizes.append(num_rows)
        return plan_trunks(agreement, recall, num_rows, *args)

    rng = np.random.default_rng(5)
    searched_band_sizes = []
    vectors = np.repeat(rng.normal(size=(40, 16)), 20, axis=0) + rng.normal(
        scale=0.1, size=(800, 16)
    )
    vectors *= np.repeat([10, 1, 0.1], [1, 499, 300])[:, None] / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    embeddings_df = make_embeddings(spark, enumerate(vectors))
    assert [band.count for band in compute_norm_bands(embeddings_df)] == [1, 499, 300]
    monkeypatch.setattr("carefold.llm.neighbours.plan_trunks", plan_trunks_spy)
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id < 500 AND vec_id % 5 = 0"), k=5
    )
    assert recall_of(neighbours_df, vectors, range(0, 500, 5), 5) >= 0.95
    assert searched_band_sizes == [1, 499]


def test_duplicate_vectors_are_ranked_by_id(spark):
    embeddings_df = make_embeddings(
        spark, enumerate([np.random.default_rng(3).normal(size=37)] * 301)
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 1"), k=3, shard_rows=100
    )
    assert rows_of(neighbours_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    assert (
        find_nearest_neighbours(
            make_embeddings(spark, rows), make_embeddings(spark, rows)
        ).count()
        == 0
    )
