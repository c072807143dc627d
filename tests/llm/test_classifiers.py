"""Test the quality and toxicity classifiers on held-out data."""

import random
import re
from collections import Counter
from functools import reduce
from string import ascii_lowercase, punctuation

import numpy as np
import pytest
import xxhash

from carefold.llm.quality import (
    FEATURES,
    fit_quality_model,
    non_negative_gradient,
    train_quality_model,
)
from carefold.llm.queries import (
    QUALITY_THRESHOLD,
    quality_model,
    quality_scores,
    read_table,
    toxicity_scores,
)
from carefold.llm.toxicity import train_toxicity_model
from carefold.llm.training import sigmoid
from carefold.llm.words import combine
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, random_prose, words_of
from tests.support import rows_of

# Synthetic words that stand in for insults in these tests.
INSULTS = ["grumpkin", "zwobbler", "quaggmuck"]


def score_texts(spark, model, texts):
    scored_df = make_documents(spark, enumerate(texts)).withColumn(
        "score", model.score()
    )
    return [score for _, score in rows_of(scored_df, "doc_id", "score")]


def make_toxic_text(rng, insults):
    words = random_prose(rng, 80).split()
    for position in rng.sample(range(80), 3):
        words[position] = rng.choice(insults)
    return " ".join(words)


@pytest.fixture(scope="module")
def quality(spark):
    rng = random.Random(0)
    spam = [
        " ".join(word + "$$$" for word in random_prose(rng, 60).split())
        for _ in range(150)
    ] + ["buy " * 60] * 150
    trusted, web = (
        [random_prose(rng, rng.randint(20, 120)) for _ in range(700)] for _ in range(2)
    )
    unlabelled_df = make_documents(
        spark, [*enumerate(web + spam + EDGE_CASE_TEXTS), (None, "no id")]
    )
    return train_quality_model(
        make_documents(spark, enumerate(trusted)), unlabelled_df, max_examples=900
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(1)
    texts = [
        *(make_toxic_text(rng, INSULTS) for _ in range(60)),
        *(random_prose(rng, 80) for _ in range(300)),
        *EDGE_CASE_TEXTS,
    ]
    labels = [
        *((doc_id, int(doc_id < 60)) for doc_id in range(len(texts))),
        (0, 1),
        (None, 1),
        (70, None),
    ]
    docs_df = make_documents(spark, [*enumerate(texts), (None, "no id")])
    return train_toxicity_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )


@pytest.mark.parametrize(
    ("query", "label", "ones_found", "zeros_found"),
    [(quality_scores, "quality", 0.99, 0.95), (toxicity_scores, "toxic", 0.9, 0.98)],
)
def test_held_out_recall_and_specificity_on_sample_data(
    spark, data_dir, query, label, ones_found, zeros_found
):
    corpus_dir = f"{data_dir}/sf0.1"
    held_out_df = (
        query(spark, corpus_dir)
        .filter("held_out")
        .join(read_table(spark, corpus_dir, "labels"), "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy(label).avg("predicted").collect())
    assert positive_rates[1] >= ones_found and 1 - positive_rates[0] >= zeros_found


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_scores_are_independent_of_held_out_labels_and_extra_columns(
    spark, data_dir, tmp_path, query
):
    corpus_dir = f"{data_dir}/sf0.001"
    flip_exprs = (
        f"if(crc32(string(doc_id)) % 5 = 0, 1 - {name}, {name}) AS {name}"
        for name in ("quality", "toxic")
    )
    read_table(spark, corpus_dir, "labels").selectExpr(
        "doc_id", *flip_exprs
    ).write.parquet(f"{tmp_path}/labels.parquet")
    text_only_df = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    text_only_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    actual, expected = (
        np.array(rows_of(query(spark, path), "doc_id", "score"))
        for path in (str(tmp_path), corpus_dir)
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_estimates_prior_and_detects_spam_without_negative_labels(spark, quality):
    good_score, repetitive_score, spam_score = score_texts(
        spark,
        quality,
        [random_prose(random.Random(5), 70), "now " * 40, "a### b%%% cd&&& " * 9],
    )
    assert quality.prior == pytest.approx(0.7, abs=0.06)
    assert good_score > 0.8 and max(repetitive_score, spam_score) < 0.2


def test_rejects_spam_with_overestimated_prior(spark):
    rng = random.Random(6)
    trusted, web = (
        [random_prose(rng, rng.randint(20, 120)) for _ in range(300)] for _ in range(2)
    )
    unlabelled_df = make_documents(
        spark, enumerate(web + ["buy " * rng.randint(20, 120) for _ in range(50)])
    )
    model = train_quality_model(
        make_documents(spark, enumerate(trusted)), unlabelled_df, prior=0.9
    )
    good_score, spam_score = score_texts(
        spark, model, [random_prose(rng, 70), "now " * 40]
    )
    assert good_score > 0.8 and spam_score < 0.2


def test_good_documents_with_scrambled_letters_are_rejected(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.01"
    rng = random.Random(7)
    docs_df = read_table(spark, corpus_dir, "documents")
    good_texts = rows_of(
        docs_df.join(read_table(spark, corpus_dir, "labels"), "doc_id").filter(
            "quality = 1"
        ),
        "text",
    )
    scrambled = [
        re.sub("[a-z]", lambda _: rng.choice(ascii_lowercase), text)
        for text in good_texts
    ]
    passes = (
        np.array(
            score_texts(
                spark, quality_model(docs_df, corpus_dir), good_texts + scrambled
            )
        )
        >= QUALITY_THRESHOLD
    )
    assert (
        passes[: len(good_texts)].mean() > 0.99
        and passes[len(good_texts) :].mean() < 0.05
    )


@pytest.mark.parametrize(("prior", "is_negative"), [(0.3, False), (1.0, True)])
def test_non_negative_risk_gradient_matches_finite_differences(prior, is_negative):
    def compute_risks(weights):
        negative_risk = (
            sigmoid(unlabelled @ weights).mean()
            - prior * sigmoid(positives @ weights).mean()
        )
        return (
            prior * sigmoid(-positives @ weights).mean() + negative_risk,
            -negative_risk,
        )

    rng = np.random.default_rng(0)
    positives = rng.normal(1, 1, (50, 3))
    unlabelled = rng.normal(0, 1, (80, 3))
    weights = np.array([0.5, 0.2, 0.4])
    assert (compute_risks(weights)[1] > 0.1) == is_negative
    deltas = [
        np.subtract(compute_risks(weights + step), compute_risks(weights - step))[
            int(is_negative)
        ]
        for step in np.eye(3) * 1e-6
    ]
    assert non_negative_gradient(
        positives, unlabelled, prior, weights
    ) == pytest.approx(np.divide(deltas, 2e-6))


def test_toxicity_scores_match_reference_subword_average(spark, toxicity):
    def embed_word(word):
        code_points = [
            np.array([ord(character)], dtype=np.uint64) for character in f" {word} "
        ]
        ngrams = [
            code_points[start : start + size]
            for size in range(3, 7)
            for start in range(len(code_points) - size + 1)
        ]
        hashes = [
            xxhash.xxh3_64_intdigest(word.encode()),
            *(int(reduce(combine, ngram)[0]) for ngram in ngrams),
        ]
        return sum(
            vectors.get(hash_value % 2**21, np.zeros(16)) for hash_value in hashes
        )

    def reference_score(text):
        counts = Counter(word.lower().strip(punctuation) for word in words_of(text))
        mean = np.average(
            [embed_word(word) for word in counts],
            axis=0,
            weights=np.sqrt(list(counts.values())),
        )
        return sigmoid(np.diff(mean @ toxicity.output + toxicity.bias)[0])

    rng = random.Random(8)
    vectors = dict(zip(toxicity.buckets.tolist(), toxicity.vectors, strict=True))
    texts = [
        make_toxic_text(rng, INSULTS),
        random_prose(rng, 40),
        random_prose(rng, 300) + " Grumpkin!",
        "zwob, été -- a a a",
    ]
    assert score_texts(spark, toxicity, texts) == pytest.approx(
        [reference_score(text) for text in texts], abs=1e-9
    )


def test_estimated_prior_is_near_one_for_clean_corpus():
    trusted, web = np.random.default_rng(0).normal(size=(2, 500, len(FEATURES)))
    assert fit_quality_model(trusted, web).prior > 0.95


def test_detects_unseen_insult_misspellings_via_subwords(spark, toxicity):
    rng = random.Random(2)
    misspelled_texts = [
        make_toxic_text(rng, [word])
        for word in ("Grumpkinn!", "zwobbller", "quaggmucks")
    ]
    scores = score_texts(
        spark,
        toxicity,
        [*misspelled_texts, *(random_prose(rng, 80) for _ in range(20))],
    )
    assert min(scores[:3]) > 0.5 > max(scores[3:])


def test_detects_rare_insults_in_large_lexicon(spark):
    rng = random.Random(4)
    # Random strings stand in for insults. The last 200 occur a third as often as the others.
    lexicon = ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(500)]
    occurrences = rng.sample(lexicon[:300] * 36 + lexicon[300:] * 12, 13_200)
    toxic_texts = [
        " ".join([random_prose(rng, 40), *occurrences[i::1100]]) for i in range(1100)
    ]
    docs_df = make_documents(
        spark, enumerate(toxic_texts + [random_prose(rng, 40) for _ in toxic_texts])
    )
    model = train_toxicity_model(
        docs_df, spark.range(2200).selectExpr("id AS doc_id", "int(id < 1100) AS toxic")
    )
    scores = np.array(
        score_texts(
            spark, model, [*lexicon[300:], *(random_prose(rng, 40) for _ in range(100))]
        )
    )
    assert ((scores[:200] > 0.5).sum(), (scores[200:] > 0.5).sum()) == (200, 0)


def test_distributed_training_matches_driver_training(spark):
    rng = random.Random(5)
    texts = [
        *(make_toxic_text(rng, INSULTS) for _ in range(100)),
        *(random_prose(rng, 80) for _ in range(500)),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents(spark, enumerate(texts))
    labels_df = spark.range(len(texts)).selectExpr(
        "id AS doc_id", "int(id < 100) AS toxic"
    )
    driver_model, distributed_model = (
        train_toxicity_model(docs_df, labels_df, max_collected=limit, epochs=4)
        for limit in (10**6, 0)
    )
    for name in ("buckets", "vectors", "output", "bias"):
        assert getattr(distributed_model, name) == pytest.approx(
            getattr(driver_model, name), abs=1e-3
        )


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_edge_case_texts_get_valid_and_consistent_probabilities(spark, request, name):
    scores = score_texts(spark, request.getfixturevalue(name), EDGE_CASE_TEXTS * 2)
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :]
    )


def test_long_text_is_not_truncated(spark, toxicity):
    clean_text = random_prose(random.Random(3), 20_000)
    clean_score, toxic_score = score_texts(
        spark, toxicity, [clean_text, clean_text + " " + " ".join(INSULTS * 3000)]
    )
    assert clean_score < 0.5 < toxic_score


def test_empty_training_set_warns_and_scores_one_half(spark, caplog):
    empty_docs_df = make_documents(spark, [])
    empty_labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    models = train_quality_model(empty_docs_df, empty_docs_df), train_toxicity_model(
        empty_docs_df, empty_labels_df
    )
    assert (
        "quality score 0.5" in caplog.text
        and "toxicity scores mean nothing" in caplog.text
    )
    for model, blank_score in zip(models, (0, 0.5), strict=True):
        assert score_texts(spark, model, [None, " ", "a text"]) == pytest.approx(
            [blank_score, blank_score, 0.5]
        )
        assert score_texts(spark, model, []) == []
