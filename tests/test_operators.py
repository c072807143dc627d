"""Tests for the skew-resistant operators, checked against plain Python on synthetic data."""

import random
from collections import Counter
from functools import cache
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc_nulls_last,
    sort_array,
    spark_partition_id,
    when,
)

from carefold.operators import skew, totals
from carefold.operators.components import (
    connected_components_from_edges,
    connected_components,
)
from carefold.operators.ranking import rank_within
from carefold.operators.rows import (
    first_per_key,
    create_literal_df,
    repeat_rows,
    union_by_name,
)
from carefold.operators.similarity import edit_distance_self_join
from carefold.operators.skew import (
    broadcast_if_local,
    repartition_by_workload,
    fully_salted_join,
    find_hot_keys,
    find_rows_with_duplicate_keys,
    local_if_small,
    many_to_many_join,
    salted_join,
)
from carefold.runtime.scratch import materialize, get_checkpoint_folder
from tests.support import rows_of

ROWS = 9000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast and partition coalescing disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture
def skewed(cluster):
    """Return a DataFrame where key 0 has a third of the rows, other keys have two each, and a few keys are null."""
    return cluster.range(ROWS).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id div 3, 0)) AS key"
    )


def max_partition_rows(df):
    return max(
        Counter(rows_of(df.select(spark_partition_id().alias("task")), "task")).values()
    )


def test_salted_join_matches_plain_join_and_distributes_hot_key(cluster, skewed):
    lookup_df = cluster.range(0, ROWS, 2).selectExpr("id AS key", "-id AS value")
    plain_df = skewed.join(lookup_df, "key", "left")
    salted_df = salted_join(
        skewed, lookup_df, ["key"], find_hot_keys(skewed, ["key"]), "id", "left"
    )
    assert rows_of(salted_df) == rows_of(plain_df)
    assert max_partition_rows(plain_df) > ROWS / 3
    assert max_partition_rows(salted_df) < ROWS / 10


def test_fully_salted_join_matches_plain_join_and_distributes_hot_key(skewed):
    counts_df = skewed.groupBy("key").count().filter("key % 2 = 0")
    salted_df = fully_salted_join(skewed, counts_df, ["key"], "id", "left")
    assert rows_of(salted_df) == rows_of(skewed.join(counts_df, "key", "left"))
    assert max_partition_rows(salted_df) < ROWS / 8


def test_many_to_many_join_distributes_single_key_across_partitions(cluster):
    left_df, right_df = (
        cluster.range(300).selectExpr(f"id AS {name}", "id div 300 AS key")
        for name in "ab"
    )
    pairs_df = many_to_many_join(left_df, right_df, ["key"], "b")
    assert pairs_df.distinct().count() == pairs_df.count() == 300 * 300
    assert max_partition_rows(pairs_df) < 300 * 300 / 5


def test_duplicate_key_rows_get_group_aggregates_without_skew(skewed):
    duplicates_df = find_rows_with_duplicate_keys(
        skewed.filter("id != 4"), ["key"], "id", F.min("id").alias("first")
    )
    hot_key_rows = [(row_id, ROWS // 3, 0) for row_id in range(0, ROWS, 3)]
    paired_rows = [
        (row_id, 2, row_id - row_id % 3 + 1) for row_id in range(6, ROWS) if row_id % 3
    ]
    assert rows_of(duplicates_df, "id", "group_size", "first") == sorted(
        hot_key_rows + paired_rows
    )
    assert max_partition_rows(duplicates_df) < ROWS / 8


@pytest.fixture
def wide_shuffle(monkeypatch):
    """Simulate 64 salts over 512 partitions with 2 salts over 16 partitions."""
    monkeypatch.setattr(skew, "_BITS_IN_LONG", 2)
    monkeypatch.setattr(skew, "WIDE_SHUFFLE", 8)


def test_hot_key_spans_more_partitions_than_salts(cluster, wide_shuffle):
    df = cluster.range(ROWS).selectExpr(
        "id", "if(id % 10 > 0, 0, nullif(id div 20, 7)) AS key"
    )
    counts_df = df.groupBy("key").count().filter("key % 2 = 0")
    plain_df = df.join(counts_df, "key", "left")
    salted_df = fully_salted_join(df, counts_df, ["key"], "id", "left")
    assert (salted_df.columns, rows_of(salted_df)) == (
        plain_df.columns,
        rows_of(plain_df),
    )
    duplicates_df = find_rows_with_duplicate_keys(df, ["key"], "id")
    assert rows_of(duplicates_df) == rows_of(df.join(df.groupBy("key").count(), "key"))
    assert (
        max(max_partition_rows(salted_df), max_partition_rows(duplicates_df)) < ROWS / 4
    )


def test_connected_components_handles_source_and_target_hubs_in_wide_shuffle(
    cluster, wide_shuffle
):
    edges_df = cluster.range(2, 2000).selectExpr(
        "if(id % 2 = 0, 0, id) AS a", "if(id % 2 = 0, id, 1) AS b"
    )
    assert rows_of(connected_components_from_edges(edges_df)) == [
        (node, node % 2) for node in range(2000)
    ]


def test_broadcasts_only_within_row_limit_and_preserves_rows(cluster):
    for limit, expected in ((10, True), (9, False)):
        joined_df = cluster.range(100).join(
            broadcast_if_local(local_if_small(cluster.range(10), limit)), "id"
        )
        assert (
            "BroadcastHashJoin"
            in joined_df._jdf.queryExecution().executedPlan().toString()
        ) == expected
        assert joined_df.count() == 10


def test_allocates_partitions_in_proportion_to_workload(cluster):
    df = cluster.range(1000).selectExpr("id", "if(id < 500, 'heavy', 'light') AS key")
    result_df = repartition_by_workload(
        df, "key", {"heavy": 400, "light": 20}, 100, "id"
    ).withColumn("task", spark_partition_id())
    assert set(rows_of(result_df, "key", "task")) == {
        ("heavy", 0),
        ("heavy", 1),
        ("heavy", 2),
        ("heavy", 3),
        ("light", 4),
    }
    assert rows_of(result_df, "id") == list(range(1000))


def test_weighted_ranks_continue_across_range_partitions(cluster):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), place, rng.randint(1, 3)) for place in [None, *range(600)]
    ]
    group_weights, expected = Counter(), []
    for group, place, weight in reversed(rows):
        expected.append((group, group_weights[group] + 1, place))
        group_weights[group] += weight
    df = create_literal_df(cluster, rows, "site string, place int, weight bigint")
    ranked_df = rank_within(df, ["site"], [desc_nulls_last("place")], "weight")
    assert rows_of(ranked_df, "site", "rank", "place", "group_size") == sorted(
        (*row, group_weights[row[0]]) for row in expected
    )


def test_connected_components_handles_long_chains_and_large_groups(spark):
    chain = random.Random(2).sample(range(200), 200)
    links = [
        (node, f"step {step}")
        for step, pair in enumerate(pairwise(chain))
        for node in pair
    ]
    links += [(node, "placeholder") for node in range(1000, 4000)]
    links += [
        (5000, "twice"),
        (5000, "twice"),
        (5001, None),
        (5002, None),
        (5003, "pair"),
        (5004, "pair"),
    ]
    checkpoints_before = len(get_checkpoint_folder(spark).names())
    components_df = connected_components(
        create_literal_df(spark, links, "node bigint, key string")
    )
    groups_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert rows_of(groups_df) == [
        (0, list(range(200))),
        (1000, list(range(1000, 4000))),
        (5003, [5003, 5004]),
    ]
    assert len(get_checkpoint_folder(spark).names()) == checkpoints_before + 1


@cache
def edit_distance(one, other):
    if not one or not other:
        return len(one) + len(other)
    substitution_cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


@pytest.mark.parametrize(
    ("edits", "crowded_block"), [(2, 0), (2, 4), (2, 1000), (1, 4), (3, 4)]
)
def test_edit_distance_self_join_is_exact_for_each_blocking_strategy(
    spark, edits, crowded_block
):
    rng = random.Random(3)
    texts = sorted(
        {
            (rng.randrange(2), "".join(rng.choices("abç", k=rng.randrange(9))))
            for _ in range(250)
        }
    )
    expected = [
        (group, one, other, edit_distance(one, other))
        for (group, one), (other_group, other) in combinations(texts, 2)
        if group == other_group and edit_distance(one, other) <= edits
    ]
    assert (
        rows_of(
            edit_distance_self_join(
                create_literal_df(spark, texts, "group int, text string"),
                edits,
                crowded_block,
            )
        )
        == expected
    )


def test_first_per_key_preserves_nulls_in_first_row(spark):
    df = create_literal_df(
        spark,
        [(1, 2, "later", "x"), (1, 1, None, "y")],
        "key int, id int, a string, b string",
    )
    assert rows_of(first_per_key(df, ["key"], "id", ["a", "b"])) == [(1, None, "y")]


def test_union_by_name_aligns_columns_and_repeat_rows_replicates_by_count(spark):
    dfs = [
        create_literal_df(spark, [("a", 2)], "name string, n int"),
        create_literal_df(spark, [(1,), (0,)], "n int"),
    ]
    assert rows_of(repeat_rows(union_by_name(dfs), "n")) == [(None,), ("a",), ("a",)]


def test_repeat_rows_is_exact_for_large_counts(spark):
    counts = [65_535, 65_536, 65_537, 200_000]
    df = create_literal_df(
        spark,
        [(count, count) for count in [None, -1, *counts]],
        "wanted bigint, n bigint",
    )
    assert rows_of(repeat_rows(df, "n").groupBy("wanted").count()) == [
        (count, count) for count in counts
    ]


@pytest.mark.parametrize("observed_values", [0, 256])
@pytest.mark.parametrize("size", [0, 10])
def test_observed_totals_match_post_write_aggregation(
    spark, monkeypatch, observed_values, size
):
    def write(df):
        """Materialize the input. Return no rows when totals are observed, as those must not rely on a re-read."""
        stored_df = materialize(df)
        return stored_df.limit(0) if observed_values else stored_df

    monkeypatch.setattr(totals, "OBSERVED_VALUES", observed_values)
    df = (
        spark.range(size)
        .selectExpr("if(id < 4, 'it\\'s', '{b}') AS site", "id")
        .repartition(3)
    )
    measures = col("id"), when(col("id") > 7, 1)
    stored_df, site_totals = totals.write_with_totals(
        df, write, "site", ["absent", "it's", "{b}"], *measures
    )
    assert stored_df.columns == ["site", "id"]
    assert [list(sums.values()) for sums in site_totals] == (
        [[0, 6, 39], [0, 0, 2]] if size else [[0, 0, 0]] * 2
    )
