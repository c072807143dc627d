"""Tests for source mixing: per-source targets, copy allocation and Pareto sampling."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, xxhash64

from carefold.llm.mixing import allocate_copies, cyclic_weights, mix_sources
from carefold.llm.queries import source_mix
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents
from tests.support import rows_of


def weights(spark, **source_weights):
    return spark.createDataFrame(
        list(source_weights.items()), "source string, weight long"
    )


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed(spark):
    sizes = {"Z": 10, "a": 100, "b": 0, "é": 95, None: 195}
    docs = make_documents(
        spark,
        [
            (doc_id, "w " * size, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    weights_df = cyclic_weights(docs, (3, 1, 2))
    assert rows_of(weights_df) == [(None, 1), ("Z", 3), ("a", 1), ("b", 2), ("é", 3)]
    assert rows_of(
        allocate_copies(docs, weights_df, 1.5, 2),
        "source",
        "source_size",
        "target",
        "copies",
    ) == [
        (None, 195, 195.0, 1),
        ("Z", 10, 20.0, 2),
        ("a", 100, 195.0, 2),
        ("b", 0, 0.0, 0),
        ("é", 95, 190.0, 2),
    ]


def test_sample_data_sources_are_within_half_a_document_of_target(spark, data_dir):
    mixed = source_mix(spark, f"{data_dir}/sf0.01").toPandas()
    source_stats = mixed.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert (
        abs(source_stats["taken"] - source_stats["target"]) <= source_stats["size"] / 2
    ).all()
    assert source_stats["target"].sum() == pytest.approx(1.5 * mixed["size"].sum())
    assert len(mixed) == 1000 and (mixed["taken"] <= 2 * mixed["size"]).all()


def test_sample_size_is_exact_and_inclusion_rate_follows_odds(spark):
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'hot' AS source"
    )
    allocated_df = allocate_copies(
        docs, weights(spark, hot=1), 1.5, 2, odds=expr("if(doc_id % 2 = 0, 9, 1)")
    )
    num_even, num_odd = (
        allocated_df.where(f"copies = 2 AND doc_id % 2 = {parity}").count()
        for parity in (0, 1)
    )
    assert num_even + num_odd == 100_000
    assert num_even / 100_000 == pytest.approx(0.75, abs=0.01)


def test_sampling_matches_reference_sort_by_pareto_rank(spark):
    sizes = random.Random(1).choices(range(1, 60), k=300)
    docs = make_documents(
        spark, [(doc_id, "w " * size, "a") for doc_id, size in enumerate(sizes)]
    )
    hashes = dict(
        docs.select("doc_id", xxhash64(lit(0), col("doc_id").cast("string"))).collect()
    )

    def pareto_rank(doc_id):
        uniform = hashes[doc_id] % 2**64 / 2**64
        return uniform / (1 - uniform) / math.log1p(sizes[doc_id])

    ranked_ids = sorted(range(300), key=pareto_rank)
    sample_size = min(
        range(301),
        key=lambda n: abs(
            sum(sizes[doc_id] for doc_id in ranked_ids[:n]) - 0.4 * sum(sizes)
        ),
    )
    allocated_df = allocate_copies(docs, weights(spark, a=1), 1.4, 2)
    assert rows_of(allocated_df.where("copies = 2"), "doc_id") == sorted(
        ranked_ids[:sample_size]
    )


def test_allocation_meets_target_with_duplicate_rows(spark):
    docs = make_documents(spark, [(1, "three more words", "a")] * 1000)
    weights_df = weights(spark, a=1)
    assert Counter(rows_of(allocate_copies(docs, weights_df, 1.5, 2), "copies")) == {
        1: 500,
        2: 500,
    }
    assert mix_sources(docs, weights_df, 1.5, 2).count() == 1500


def test_mix_replicates_rows_as_allocated_regardless_of_input_order(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * rng.randint(1, 30), rng.choice("aab")) for doc_id in range(200)
    ]
    rows += [(300 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "no id", "b"), rows[0], (400, "w", "c")]
    weights_df = weights(spark, a=1, b=1)
    docs = make_documents(spark, rows)
    mixed_df = mix_sources(docs, weights_df, 1.2, 3)
    expected = Counter()
    for row in allocate_copies(
        make_documents(spark, rows[::-1]), weights_df, 1.2, 3
    ).collect():
        expected[row.doc_id] += row.copies
    assert mixed_df.columns == docs.columns
    assert Counter(rows_of(mixed_df, "doc_id")) == expected and expected[400] == 0
    assert set(rows_of(mixed_df)) <= set(rows_of(docs))


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = make_documents(spark, rows)
    assert mix_sources(docs, cyclic_weights(docs, (3, 1, 2)), 1.5, 2).collect() == []
