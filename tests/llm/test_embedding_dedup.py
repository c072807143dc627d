"""Test embedding deduplication within k-means cells against a brute-force reference."""

import numpy as np
import pytest

from carefold.llm.embedding_dedup import find_embedding_duplicates, iter_owned_strips
from carefold.llm.queries import embedding_groups
from carefold.llm.tiles import TILE_KEYS, replicate_to_tiles
from tests.llm.corpora import make_embeddings, reference_connected_components
from tests.support import rows_of


def brute_force(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )
    component_ids = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(normalized))
    ]


def test_tight_and_loose_clusters_match_brute_force_across_blocks(spark):
    rng = np.random.default_rng(0)

    def make_clusters(count, size, noise):
        return np.repeat(rng.normal(size=(count, 32)), size, axis=0) + rng.normal(
            0, noise, (count * size, 32)
        )

    clusters = [
        make_clusters(300, 1, 0),
        make_clusters(1, 350, 0.05),
        make_clusters(1, 40, 0),
        make_clusters(1, 120, 0.25),
        make_clusters(60, 3, 0.3),
    ]
    vectors = rng.permutation(np.vstack(clusters)) * rng.lognormal(size=(990, 1))
    result_df = find_embedding_duplicates(
        make_embeddings(spark, enumerate(vectors)), block_components=32 * 80
    )
    assert rows_of(result_df) == brute_force(vectors)


@pytest.mark.parametrize("block_rows", [70, 1000])
def test_preserves_edges_between_adjacent_near_duplicate_clusters(spark, block_rows):
    rng = np.random.default_rng(0)
    centres = np.zeros((2, 32))
    centres[:, :2] = [1, 0], [0.89, np.sqrt(1 - 0.89**2)]
    near_duplicates = np.repeat(centres, 200, axis=0) + rng.normal(0, 0.01, (400, 32))
    vectors = np.vstack([near_duplicates, rng.normal(size=(100, 32))])
    expected = brute_force(vectors)
    assert {component for _, _, component, _ in expected[:400]} == {0}
    result_df = find_embedding_duplicates(
        make_embeddings(spark, enumerate(vectors)), block_components=32 * block_rows
    )
    assert rows_of(result_df) == expected


def test_finds_pairs_at_similarity_threshold_across_many_cells(spark):
    anchors, orthogonal = np.random.default_rng(1).normal(size=(2, 20_000, 64))
    anchors /= np.linalg.norm(anchors, axis=1, keepdims=True)
    orthogonal -= (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    neighbours = 0.9001 * anchors + np.sqrt(
        1 - 0.9001**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
    result_df = find_embedding_duplicates(
        make_embeddings(spark, enumerate(np.vstack([anchors, neighbours])))
    )
    assert result_df.filter("n_links > 0").count() >= 0.998 * 40_000


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    vectors = [
        row[1]
        for row in rows_of(spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet"))
    ]
    assert rows_of(embedding_groups(spark, f"{data_dir}/sf0.01")) == brute_force(
        np.array(vectors)
    )


def test_groups_transitive_matches_and_isolates_edge_case_vectors(spark):
    chain = [
        (4, [1e200, 0]),
        (2, [0.94, 0.34]),
        (3, [0.77e-200, 0.64e-200]),
        (3, [0.77e-200, 0.64e-200]),
    ]
    edge_cases = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("inf"), 0],
        [1, 0, 0],
    ]
    result_df = find_embedding_duplicates(
        make_embeddings(spark, [*chain, *enumerate(edge_cases, 10), (None, [1, 0])])
    )
    linked_rows = [
        (2, 2, 2, True),
        (3, 1, 2, False),
        (3, 1, 2, False),
        (4, 1, 2, False),
    ]
    assert rows_of(result_df) == [
        (None, 0, None, True),
        *linked_rows,
        *((i, 0, i, True) for i in range(10, 18)),
    ]


def test_matches_only_vectors_of_same_dimension(spark):
    rows = [
        (0, [1, 0]),
        (1, [2, 0]),
        (2, [0, 1]),
        (20, [1, 2, 3]),
        (21, [1, 2, 3]),
        (40, [1]),
    ]
    result_df = find_embedding_duplicates(make_embeddings(spark, rows), iterations=1)
    assert rows_of(result_df, "n_links", "component_id") == [
        (0, 2),
        (0, 40),
        (1, 0),
        (1, 0),
        (1, 20),
        (1, 20),
    ]


def test_vectors_sharing_multiple_cells_are_compared_in_only_one():
    cells = np.tile([5, 3, 8], (4000, 1))
    rows = np.arange(4000)
    comparison_counts = [
        sum(len(a) * len(b) for a, b in iter_owned_strips(cells, cell, rows, None))
        for cell in (3, 5, 8)
    ]
    assert comparison_counts == [pytest.approx(4000 * 3999 / 2, rel=0.07), 0, 0]


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(make_embeddings(spark, [])).count() == 0


def test_tiles_skip_core_to_core_comparisons(spark):
    members_df = spark.range(900).selectExpr(
        "id", "0 AS cell", "id >= 100 AS is_core", "2 rim_blocks", "3 core_blocks"
    )
    tiles = rows_of(replicate_to_tiles(members_df, "id").select(*TILE_KEYS).distinct())
    assert tiles == [(0, low, high) for low in range(2) for high in range(low, 5)]
