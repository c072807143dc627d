"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Each order's maximum-likelihood estimate is interpolated with the next lower order, down to a uniform
distribution. The weight depends on the context count, bucketed by powers of two. Weights are fitted
by expectation maximisation on a held-out tenth of the training texts, whose counts are excluded
from the estimates during fitting.

The model includes every n-gram in the training texts and is never collected on one machine. Texts are
encoded once, in chunks, and for each order :mod:`carefold.llm.ngram_counts` looks up the corpus-wide
counts of each chunk's n-grams.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from carefold.llm.arrays import (
    limit_arrow_batch_size,
    sizes_to_offsets,
    segment_sums,
    iter_text_chunks,
)
from carefold.llm.ngram_counts import (
    DELETED,
    REQUEST_SCHEMA,
    RETAINED,
    ROLES,
    UNSEEN,
    Hop,
    count_ngrams,
    pack,
    unpack,
    unpack_all,
)
from carefold.llm.words import combine, hash_values, split_words
from carefold.operators.rows import union_by_name
from carefold.operators.totals import sum_if
from carefold.runtime.scratch import materialize, staging
from carefold.runtime.session import shuffle_partitions

_START, _END = np.uint64(1), np.uint64(2)
_HOLDOUT_MODULUS = 10
_NUM_CONTEXT_BUCKETS = 64
_STEPS_PER_OCTAVE = 16

_CHUNK_SCHEMA = "role long, n_docs long, n_tokens long, doc_ids array<long>, lengths binary, vocabulary binary, codes binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class _NgramModel:
    """Totals for the counted texts, and the interpolation weights per context bucket for each order fitted so far."""

    counts_column: str
    n_docs: int
    n_tokens: int
    vocabulary_size: int
    weights: tuple[np.ndarray, ...] = ()


def _encode(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    by_role = (
        batch.filter(pc.equal(batch["role"], role))
        for batch in batches
        for role in ROLES
    )
    for chunk in iter_text_chunks(by_role, chunk_bytes):
        words = split_words(pc.ascii_lower(chunk["text"]))
        codes = np.insert(words.codes + 1, words.offsets[1:], 0)
        yield pa.record_batch(
            {
                "role": chunk["role"][:1],
                "n_docs": [len(chunk)],
                "n_tokens": [len(codes)],
                "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
                "lengths": [pack(words.counts + 1)],
                "vocabulary": [
                    np.append(_END, hash_values(words.vocabulary)).tobytes()
                ],
                "codes": [pack(codes)],
            }
        )


def _doc_offsets(chunk: dict) -> np.ndarray:
    return sizes_to_offsets(unpack(chunk["lengths"]))


def _lag_within_document(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    """Return the previous token's value for each token, or ``fill_value`` at the start of a document."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _hash_ngrams(chunk: dict, order: int) -> np.ndarray:
    """Hash the n-gram that ends at each token of a chunk."""
    ngrams = tokens = np.frombuffer(chunk["vocabulary"], np.uint64)[
        unpack(chunk["codes"])
    ]
    for _ in range(order - 1):
        ngrams = combine(
            _lag_within_document(ngrams, _doc_offsets(chunk), _START), tokens
        )
    return ngrams


def _build_count_requests(
    order: int, hop: Hop, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        yield hop.requests(
            chunk["chunk"],
            chunk["role"],
            *np.unique(_hash_ngrams(chunk, order), return_counts=True)
        )


def _iter_ngram_estimates(
    chunk: dict, replies: pa.Table, model: _NgramModel
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each token's n-gram count, maximum-likelihood estimate and context bucket, one order at a time."""
    context_counts = np.full(chunk["n_tokens"], float(model.n_tokens))
    for order in range(1, pc.max(replies["order"]).as_py() + 1):
        packed_counts = replies.filter(pc.field("order") == order).sort_by("shard")[
            model.counts_column
        ]
        _, inverse_indices = np.unique(_hash_ngrams(chunk, order), return_inverse=True)
        counts = unpack_all(packed_counts).astype(float)[inverse_indices]
        yield counts, counts / np.maximum(context_counts, 1), np.frexp(context_counts)[
            1
        ]
        context_counts = _lag_within_document(counts, _doc_offsets(chunk), model.n_docs)


def _interpolate(
    estimate: np.ndarray, lower_order_prob: np.ndarray | float, weight: np.ndarray
) -> np.ndarray:
    return weight * estimate + (1 - weight) * lower_order_prob


def _build_ratio_histogram(
    model: _NgramModel, chunk: dict, replies: pa.Table
) -> pa.Table:
    """Count tokens by context bucket and by the rounded ratio of the next order's estimate to the model's probability."""
    estimates = _iter_ngram_estimates(chunk, replies, model)
    lower_order_prob = 1 / (model.vocabulary_size + 1)
    for weights, (_, estimate, bucket) in zip(model.weights, estimates, strict=False):
        lower_order_prob = _interpolate(estimate, lower_order_prob, weights[bucket])
    _, estimate, bucket = next(estimates)
    mantissa, exponent = np.frexp(estimate / lower_order_prob)
    ratio = np.ldexp(
        np.round(mantissa * 2 * _STEPS_PER_OCTAVE) / (2 * _STEPS_PER_OCTAVE), exponent
    )
    tokens = pa.table({"bucket": bucket.astype(np.int64), "ratio": ratio})
    return tokens.group_by(["bucket", "ratio"], use_threads=False).aggregate(
        [([], "count_all")]
    )


def fit_weights(
    bucket: np.ndarray, ratio: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's higher-order weight by expectation maximisation on held-out ``token_counts``.

    A pseudocount of 0.5 on each side keeps weights strictly between 0 and 1. Unseen contexts
    (bucket 0) get zero weight, and an empty bucket inherits the weight of the one below.
    """
    bucket_totals = np.bincount(bucket, token_counts, _NUM_CONTEXT_BUCKETS)
    weights = np.full(_NUM_CONTEXT_BUCKETS, 0.5)
    prev_weights = np.zeros(_NUM_CONTEXT_BUCKETS)
    while np.abs(weights - prev_weights).max() > 1e-7:
        posterior = weights[bucket] * ratio / _interpolate(ratio, 1.0, weights[bucket])
        prev_weights = weights
        weights = (
            np.bincount(bucket, token_counts * posterior, _NUM_CONTEXT_BUCKETS) + 0.5
        ) / (bucket_totals + 1)
    last_nonempty = np.maximum.accumulate(
        np.where(bucket_totals > 0, np.arange(_NUM_CONTEXT_BUCKETS), 0)
    )
    return np.append(0.0, weights[np.maximum(last_nonempty[1:], 1)])


def _score_chunk(model: _NgramModel, chunk: dict, replies: pa.Table) -> pa.Table:
    offsets = _doc_offsets(chunk)
    estimates = _iter_ngram_estimates(chunk, replies, model)
    counts, estimate, bucket = next(estimates)
    probability = _interpolate(
        estimate, 1 / (model.vocabulary_size + 1), model.weights[0][bucket]
    )
    for weights, (_, estimate, bucket) in zip(
        model.weights[1:], estimates, strict=True
    ):
        probability = _interpolate(estimate, probability, weights[bucket])
    add_one_prob = (counts + 1) / (model.n_tokens + model.vocabulary_size + 1)
    return pa.table(
        {
            "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums(counts > 0, offsets).astype(np.int64),
            "unigram_score": segment_sums(np.log10(add_one_prob), offsets),
            "score": segment_sums(np.log10(probability), offsets),
        }
    )


def _apply_per_chunk(
    chunks: DataFrame,
    replies: Sequence[DataFrame],
    function: Callable[[dict, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    def apply(chunk: pa.Table, chunk_replies: pa.Table) -> pa.Table:
        return function(chunk.to_pylist()[0], chunk_replies)

    return (
        chunks.groupBy("chunk")
        .cogroup(union_by_name(replies).groupBy("chunk"))
        .applyInArrow(apply, schema)
    )


def _init_model(
    chunks: DataFrame, counts_column: str, is_counted: Column, vocabulary_size: int
) -> _NgramModel:
    totals = chunks.agg(
        sum_if(is_counted, col("n_docs")), sum_if(is_counted, col("n_tokens"))
    ).first()
    return _NgramModel(counts_column, totals[0] or 0, totals[1] or 0, vocabulary_size)


def _fit_model(
    chunks: DataFrame, replies: Sequence[DataFrame], vocabulary_size: int
) -> _NgramModel:
    """Fit the weights one order at a time. Only a histogram is collected: 64 buckets by about 2,000 ratios."""
    role = col("role")
    model = _init_model(chunks, "retained", role == RETAINED, vocabulary_size)
    holdout_chunks, *holdout_replies = (
        df.filter(role == DELETED) for df in (chunks, *replies)
    )
    for order in range(1, len(replies) + 1):
        schema = "bucket long, ratio double, count_all long"
        chunk_histograms = _apply_per_chunk(
            holdout_chunks,
            holdout_replies[:order],
            partial(_build_ratio_histogram, model),
            schema,
        )
        histogram = (
            chunk_histograms.groupBy("bucket", "ratio").sum("count_all").toArrow()
        )
        columns = histogram.sort_by(
            [("bucket", "ascending"), ("ratio", "ascending")]
        ).columns
        model = replace(
            model,
            weights=(
                *model.weights,
                fit_weights(*(column.to_numpy() for column in columns)),
            ),
        )
    return replace(
        _init_model(chunks, "trained", role != UNSEEN, vocabulary_size),
        weights=model.weights,
    )


def _plan_first_hop(chunks: DataFrame, shard_tokens: int, fan: int) -> Hop:
    per_role = chunks.groupBy("role").agg(
        count("*").alias("chunks"), F.sum("n_tokens").alias("tokens")
    )
    n_senders, n_tokens = (
        total or 0 for total in per_role.agg(F.max("chunks"), F.sum("tokens")).first()
    )
    return Hop(
        n_senders,
        max(n_tokens // shard_tokens, shuffle_partitions(chunks.sparkSession)),
        fan,
    )


def language_model_scores(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    chunk_bytes: int = 8 << 20,
    shard_tokens: int = 1 << 20,
    fan: int = 2048,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score the full text of every row.

    Tokens are ASCII-lowercased words followed by one end token. For every row, returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``unigram_score`` (baseline log10
    probability under add-one smoothing), ``score`` (log10 probability under the model) and ``perplexity``.
    All out-of-vocabulary words share one unknown token. Other columns are used only by ``is_training``.

    A null text has only the end token. Ids are passed through, so they may be null; duplicate rows are
    counted and scored each time. With no training data, every token is unknown and scores 0.
    ``chunk_bytes``, ``shard_tokens`` and ``fan`` (roughly the maximum number of chunks per role whose
    counts are merged at once) control task size and do not affect the scores.
    """
    limit_arrow_batch_size(docs.sparkSession)
    text = col("text").cast("string")
    # Split by text hash so that exact duplicates never leak across the holdout split.
    is_holdout = pmod(xxhash64(text), lit(_HOLDOUT_MODULUS)) == 0
    role = when(is_training, when(is_holdout, DELETED).otherwise(RETAINED)).otherwise(
        UNSEEN
    )
    texts = docs.select(
        col("doc_id").cast("long"), text, role.cast("long").alias("role")
    )
    with staging(docs.sparkSession) as stage:
        encoded = texts.mapInArrow(partial(_encode, chunk_bytes), _CHUNK_SCHEMA)
        chunks = stage(encoded.withColumn("chunk", monotonically_increasing_id()))
        hop = _plan_first_hop(chunks, shard_tokens, fan)
        counts_by_order = []
        for ngram_order in range(1, order + 1):
            requests = chunks.drop("doc_ids").mapInArrow(
                partial(_build_count_requests, ngram_order, hop), REQUEST_SCHEMA
            )
            counts_by_order.append(count_ngrams(requests, hop, stage))
        replies = [
            counts.replies.withColumn("order", lit(ngram_order))
            for ngram_order, counts in enumerate(counts_by_order, 1)
        ]
        model = _fit_model(chunks, replies, counts_by_order[0].n_distinct())
        scores = materialize(
            _apply_per_chunk(
                chunks, replies, partial(_score_chunk, model), _SCORE_SCHEMA
            )
        )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return scores.withColumns(
        {"train_tokens": lit(model.n_tokens).cast("long"), "perplexity": perplexity}
    )
