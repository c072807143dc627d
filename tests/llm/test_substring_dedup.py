"""Tests for seed-and-extend substring deduplication, against a brute-force sliding window search."""

import random

import pytest

from carefold.definitions import build_sql_statement
from carefold.llm.queries import repeated_passages
from carefold.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    unique_words,
    run_sql,
    words_of,
)
from tests.support import assert_same_rows, rows_of


def brute_force(texts, window_size):
    first_doc_by_window, results = {}, []
    for doc_id, words in enumerate(map(words_of, texts)):
        removed = set()
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + window_size))
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return results


def deduplicated_rows(df):
    return [
        (*row[:3], words_of(row[3]))
        for row in rows_of(df, "doc_id", "n_words", "n_removed", "text")
    ]


def test_sample_data_matches_sql_definition(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    actual = repeated_passages(spark, folder).toArrow().to_pylist()
    assert_same_rows(actual, run_sql(folder, build_sql_statement("repeated_passages")))


@pytest.mark.parametrize(
    ("size", "anchor", "per_task"),
    [(14, 3, 7), (14, 6, 1000), (12, 12, 2), (13, 1, 20)],
)
def test_random_texts_from_two_word_vocabulary_match_brute_force(
    spark, size, anchor, per_task
):
    rng = random.Random(anchor)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(150)] + [
        "a " * 90,
        "a b " * 70,
    ] * 2
    rng.shuffle(texts)
    result_df = remove_repeated_passages(
        make_documents(spark, enumerate(texts)), size, anchor, per_task
    )
    assert deduplicated_rows(result_df) == brute_force(texts, size)


def test_common_passages_long_texts_and_edge_cases_match_brute_force(spark):
    passage = unique_words("shared", 70)
    long_doc = unique_words("long", 60_000)
    texts = [
        " ".join([f"a{i}", *passage[i % 7 : 55 + i % 13], f"b{i}"]) for i in range(300)
    ]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[-50:]),
        " ".join(long_doc[:49]),
        " ".join(long_doc),
        *EDGE_CASE_TEXTS * 2,
    ]
    result_df = remove_repeated_passages(
        make_documents(spark, enumerate(texts)), seeds_per_task=32
    )
    assert deduplicated_rows(result_df) == brute_force(texts, 50)


def test_frequent_passage_split_across_many_tasks_matches_brute_force(spark):
    texts = [f"a{i} b c d e f g h{i % 3} i" for i in range(300)]
    result_df = remove_repeated_passages(
        make_documents(spark, enumerate(texts)), 5, 2, seeds_per_task=1
    )
    assert deduplicated_rows(result_df) == brute_force(texts, 5)


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c a b c"),
        (2, "c d e"),
        (3, "x\ny a b c d e z\tw"),
        (3, "q c d e"),
        (None, "a b c"),
        (4, None),
    ]
    result_df = remove_repeated_passages(make_documents(spark, rows), min_words=3)
    assert rows_of(result_df, "doc_id", "text", "repeats") == [
        (None, "a b c", []),
        (1, "a b c a b c", []),
        (2, "c d e", []),
        (3, "q ", [(1, 4)]),
        (3, "x\ny z\tw", [(2, 7)]),
        (4, None, []),
    ]


def test_heavily_duplicated_row_emits_seeds_once(spark):
    docs = spark.range(100_000).selectExpr(
        "least(id, 1) AS doc_id", "'a b c d e f' AS text"
    )
    counts_df = (
        remove_repeated_passages(docs, min_words=3)
        .groupBy("doc_id", "n_removed")
        .count()
    )
    assert rows_of(counts_df) == [(0, 0, 1), (1, 6, 99_999)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
