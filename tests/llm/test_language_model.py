"""Test the distributed n-gram model against an in-memory, Counter-based reference."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from carefold.definitions import build_sql_statement
from carefold.llm.language_model import fit_weights, language_model_scores
from carefold.llm.ngram_counts import Hop
from carefold.llm.queries import text_likelihoods
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    lowered_words,
    random_prose,
    run_sql,
)
from tests.support import assert_same_rows, rows_of


def trigrams(texts):
    for text in texts:
        tokens = [" start", " start", *lowered_words(text), " end"]
        yield from zip(tokens, tokens[1:], tokens[2:], strict=False)


def estimates(train_texts, eval_texts, order):
    """Return the maximum-likelihood estimate and context-count bucket for each token in `eval_texts`."""
    ngram_counts = Counter(trigram[-order:] for trigram in trigrams(train_texts))
    context_counts = Counter(trigram[-order:-1] for trigram in trigrams(train_texts))
    counts = [
        (ngram_counts[trigram[-order:]], context_counts[trigram[-order:-1]])
        for trigram in trigrams(eval_texts)
    ]
    relative_frequencies = [count / max(total, 1) for count, total in counts]
    return np.array(relative_frequencies), np.array(
        [total.bit_length() for _, total in counts]
    )


def probabilities(train_texts, eval_texts, weights, vocabulary_size):
    interpolated = 1 / (vocabulary_size + 1)
    for order, order_weights in enumerate(weights, 1):
        estimate, bucket = estimates(train_texts, eval_texts, order)
        interpolated = (
            order_weights[bucket] * estimate
            + (1 - order_weights[bucket]) * interpolated
        )
    return interpolated


def test_scores_match_reference_and_beat_unigram_baseline(spark):
    rng, texts = random.Random(0), []
    for _ in range(400):
        states = [rng.randrange(30), rng.randrange(30)]
        for _ in range(rng.randrange(40)):
            states.append(
                rng.choice(
                    [sum(states[-2:]) % 30, states[-1] * 7 % 30, rng.randrange(300)]
                )
            )
        texts.append(" ".join(f"{rng.choice('Ww')}{state}" for state in states))
    docs_df = make_documents(
        spark, enumerate([*texts, *texts[:5], *EDGE_CASE_TEXTS * 2])
    )
    scores_df = language_model_scores(
        docs_df, expr("doc_id % 8 != 0"), chunk_bytes=2000, shard_tokens=500
    )

    train_rows = (
        docs_df.filter("doc_id % 8 != 0")
        .selectExpr("text", "pmod(xxhash64(text), 10) = 0 AS deleted")
        .collect()
    )
    train_texts, dev_texts = (
        [row.text for row in train_rows if row.deleted == is_dev]
        for is_dev in (False, True)
    )
    vocabulary_size = len(
        {trigram[-1] for trigram in trigrams(train_texts + dev_texts)}
    )
    weights = []
    for order in (1, 2, 3):
        estimate, bucket = estimates(train_texts, dev_texts, order)
        ratio = estimate / probabilities(
            train_texts, dev_texts, weights, vocabulary_size
        )
        weights.append(fit_weights(bucket, ratio, np.ones(len(ratio))))
    held_out = (
        scores_df.filter("doc_id % 8 = 0")
        .join(docs_df.select("doc_id", "text"), "doc_id")
        .collect()
    )
    expected = [
        np.log10(
            probabilities(train_texts + dev_texts, [row.text], weights, vocabulary_size)
        ).sum()
        for row in held_out
    ]
    assert [row.score for row in held_out] == pytest.approx(expected, rel=0.005)
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.unigram_score for row in held_out
    )


def test_multi_hop_shuffle_preserves_counts_and_scores(spark):
    rng = random.Random(1)
    docs_df = make_documents(
        spark,
        enumerate(
            [
                *(random_prose(rng, rng.randrange(80)) for _ in range(200)),
                *EDGE_CASE_TEXTS,
            ]
        ),
    )
    single_hop_df, multi_hop_df = (
        language_model_scores(
            docs_df,
            expr("doc_id % 8 != 0"),
            order=2,
            chunk_bytes=2000,
            shard_tokens=200,
            fan=fan,
        )
        for fan in (1000, 3)
    )
    assert rows_of(multi_hop_df) == rows_of(single_hop_df)


def test_fan_in_and_fan_out_stay_bounded_for_any_number_of_chunks():
    hops = [Hop(senders=12_000_000, shards=16_000_000, fan=2048)]
    while hops[-1].relays > 1:
        hops.append(hops[-1].onward())
    assert len(hops) == 3 and math.prod(hop.ranges for hop in hops) >= 16_000_000
    assert all(hop.ranges <= 2048 and hop.senders <= 2048 * hop.relays for hop in hops)
    with pytest.raises(ValueError):
        Hop(senders=2, shards=2, fan=1)


def test_expectation_maximisation_recovers_mixture_weight_per_bucket():
    higher_order = np.array([0.7, 0.3, 0.0])
    lower_order = np.array([0.1, 0.3, 0.6])
    token_counts = (
        np.concatenate(
            [
                weight * higher_order + (1 - weight) * lower_order
                for weight in (0.2, 0.9)
            ]
        )
        * 1e6
    )
    weights = fit_weights(
        np.repeat([1, 3], 3), np.tile(higher_order / lower_order, 2), token_counts
    )
    assert weights[:5] == pytest.approx([0, 0.2, 0.2, 0.9, 0.9], abs=1e-4)


def test_baseline_matches_sql_definition_on_sample_data(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.01"
    folds = pa.table(
        {
            "doc_id": range(1000),
            "held_out": [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in range(1000)],
        }
    )
    actual = (
        text_likelihoods(spark, corpus_dir)
        .drop("score", "perplexity")
        .toArrow()
        .to_pylist()
    )
    assert_same_rows(
        actual, run_sql(corpus_dir, build_sql_statement("add_one_scores"), folds=folds)
    )


def test_null_and_duplicate_ids_are_scored_per_row(spark):
    docs_df = make_documents(spark, [(1, "a A"), (1, "a A"), (None, "a b"), (2, None)])
    scores_df = language_model_scores(docs_df, expr("doc_id = 1"))
    assert rows_of(scores_df, "doc_id", "n_tokens", "n_known", "train_tokens") == [
        (None, 3, 2, 6),
        (1, 3, 3, 6),
        (1, 3, 3, 6),
        (2, 1, 1, 6),
    ]
    assert scores_df.filter("doc_id IS NULL").first().unigram_score == pytest.approx(
        math.log10(5 * 1 * 3 / 9**3)
    )


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_empty_training_set_returns_zero_scores(spark, rows):
    assert rows_of(
        language_model_scores(make_documents(spark, rows), lit(False)), "score"
    ) == [0.0] * len(rows)
