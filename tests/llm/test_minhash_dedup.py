"""Tests for MinHash deduplication with the Chosen Path similarity join, against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from carefold.definitions import build_sql_statement
from carefold.llm import minhash_dedup
from carefold.llm.chosen_path import ChosenPathForest, find_candidate_groups
from carefold.llm.minhash_dedup import drop_near_duplicates, find_near_duplicates
from carefold.llm.queries import near_duplicate_groups
from carefold.llm.shingles import (
    select_prefix_shingles,
    build_shingle_sets,
    compute_minhash_signatures,
    find_similar_set_pairs,
)
from carefold.llm.tiles import grouped
from carefold.runtime.scratch import staging
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    unique_words,
    lowered_words,
    reference_connected_components,
    run_sql,
)
from tests.support import assert_same_rows, rows_of


def brute_force(texts, shingle_size):
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(lowered_words, texts)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if (overlap := len(x & y)) and 5 * overlap >= 4 * len(x | y)
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(texts))
    ]


def apply_random_edits(rng, words, num_edits):
    edited = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        edited[position] = f"edit{rng.random()}"
    return " ".join(edited)


def test_sample_data_matches_sql_definition(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    actual = near_duplicate_groups(spark, folder).toArrow().to_pylist()
    assert_same_rows(
        actual, run_sql(folder, build_sql_statement("near_duplicate_groups"))
    )


def test_clusters_templates_and_chains_match_brute_force_across_blocks(spark):
    rng = random.Random(0)
    texts = [
        *(
            apply_random_edits(
                rng, unique_words("crowd", 100), rng.choice([0, 1, 1, 2, 2, 5, 7])
            )
            for _ in range(250)
        ),
        *(apply_random_edits(rng, unique_words("border", 100), 3) for _ in range(80)),
        *(
            " ".join(unique_words("template", 60) + unique_words(f"own{i}-", 25))
            for i in range(120)
        ),
        *(
            " ".join(unique_words("chain", 400)[start : start + 100])
            for start in range(0, 300, 8)
        ),
        *(apply_random_edits(rng, unique_words("long", 30_000), 50) for _ in range(2)),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "Two Words",
        "two\twords",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        make_documents(spark, enumerate(texts)),
        2,
        ChosenPathForest(leaf_size=24),
        block_bytes=40_000,
    )
    assert rows_of(result_df) == brute_force(texts, 2)


def test_finds_pairs_at_threshold_and_none_below(spark):
    rows = []
    for pair in range(600):
        words = unique_words(f"pair{pair}-", 104)
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 84 if pair < 500 else 83])),
        ]
    dropped_ids = rows_of(
        find_near_duplicates(make_documents(spark, rows)).filter("NOT kept"), "doc_id"
    )
    assert len(dropped_ids) >= 497 and max(dropped_ids) < 1000


def test_pairs_at_threshold_share_candidate_group_in_templated_corpus(spark):
    texts = [
        " ".join(
            unique_words("template", 72)
            + unique_words(f"pair{i // 2}-", 8)
            + unique_words(f"own{i}-", 10)
        )
        for i in range(10_000)
    ]
    signatures = [
        signature.tobytes()
        for signature in compute_minhash_signatures(
            build_shingle_sets(pa.array(texts), 1), 0
        )
    ]
    with staging(spark) as stage:
        signatures_df = stage(
            spark.createDataFrame(
                pa.table({"doc_id": range(len(texts)), "signature": signatures})
            )
        )
        groups_df = find_candidate_groups(
            signatures_df, stage, ChosenPathForest(leaf_size=32)
        ).selectExpr("group", "doc_id DIV 2 AS pair")
        num_pairs = (
            groups_df.groupBy("group", "pair")
            .count()
            .filter("count = 2")
            .select("pair")
            .distinct()
            .count()
        )
    assert num_pairs >= 4995


def test_prefix_filter_has_no_false_negatives():
    rng = random.Random(2)
    texts = [
        " ".join(rng.sample("abcdefghijklmno", rng.randint(1, 15))) for _ in range(400)
    ]
    shingle_sets = build_shingle_sets(pa.array(texts), 1)
    rows, hashes, is_leading = select_prefix_shingles(
        shingle_sets, np.arange(400) < 5, 0.8
    )
    prefix, leading = (
        [set(hashes[(rows == row) & mask]) for row in range(400)]
        for mask in (True, is_leading)
    )
    assert all(
        prefix[a] & leading[b] or prefix[b] & leading[a]
        for a, b in zip(*find_similar_set_pairs(shingle_sets, 0.8), strict=True)
    )


def test_finds_duplicates_in_templated_corpus_without_all_pairs_comparison(
    spark, monkeypatch
):
    def grouped_spy(df, *keys):
        shuffled_counts.append(df.count())
        return grouped(df, *keys)

    num_docs, shuffled_counts = 6000, []
    texts = [
        " ".join(unique_words("template", 120) + unique_words(f"own{i}-", 20))
        for i in range(num_docs)
    ]
    texts += [text + " more" for text in texts[:50]]
    monkeypatch.setattr(minhash_dedup, "grouped", grouped_spy)
    duplicates_df = find_near_duplicates(
        make_documents(spark, enumerate(texts)), 1
    ).filter("NOT kept")
    assert rows_of(duplicates_df, "doc_id", "component_id") == [
        (num_docs + i, i) for i in range(50)
    ]
    assert sum(shuffled_counts) < 2.5 * num_docs


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    rows = [
        (2, "a b", "x"),
        (1, "A b", None),
        (5, "c", "y"),
        (5, "c", "y"),
        (None, "c", "z"),
        (7, None),
        (8, None),
    ]
    docs = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows_of(deduplicated_df, "doc_id", "source") == [
        (None, "z"),
        (1, None),
        (5, "y"),
        (7, None),
        (8, None),
    ]


def test_heavily_duplicated_row_is_compared_once(spark):
    text = " ".join(unique_words("often", 40))
    docs = spark.range(200_000).selectExpr(
        "least(id, 1) AS doc_id", f"concat('{text}', if(id = 0, ' x', '')) AS text"
    )
    counts_df = find_near_duplicates(docs).groupBy("doc_id", "component_id").count()
    assert rows_of(counts_df) == [(0, 0, 1), (1, 0, 199_999)]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).count() == 0


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathForest(threshold=1).trees()
        < ChosenPathForest(recall=0.9).trees()
        < ChosenPathForest(recall=0.999).trees()
    )
    with pytest.raises(ValueError):
        ChosenPathForest(recall=1)
