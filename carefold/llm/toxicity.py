"""A bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A word's embedding is the sum of its own vector and those of its character n-grams. A text's
embedding is the average over its words and feeds a linear softmax layer. Embeddings and softmax are
trained jointly. A misspelling unseen in training still shares most n-grams with the word it obfuscates.

Only a few words make a text toxic, and the thousands of others would let the model overfit.
Therefore only subwords associated with the label get an embedding, with a learning rate that
grows with the strength of the association.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, sqrt, xxhash64

from carefold.llm.arrays import (
    limit_arrow_batch_size,
    numbers,
    sizes_to_offsets,
    sizes_to_segment_ids,
    apply_text_udf,
    ranges,
    iter_text_chunks,
)
from carefold.llm.training import Adam, sample_labelled_texts
from carefold.llm.words import combine, hash_values, split_words
from carefold.runtime.scratch import staged

_HASH_BUCKETS = 1 << 21
_NGRAM_LENGTHS = (3, 4, 5, 6)
_NUM_CLASSES = 2
_EXPANSION_CHUNK_SIZE = 1 << 18
_EXAMPLES_PER_TASK = 500
_VECTOR_RATE = 1.0
_OUTPUT_RATE = 0.01
_BIAS_RATE = 0.1
_MIN_Z_SCORE = 2.5
# ASCII punctuation to trim from both ends of a word.
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Maps per-subword logits and the bias to prediction errors summed per subword, with the total in the last row.
_ErrorSums = Callable[[np.ndarray, np.ndarray], np.ndarray]

log = logging.getLogger(__name__)


class _SparseMatrix(NamedTuple):
    """A sparse matrix with ``height`` rows in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float
    height: int

    def times(self, matrix: np.ndarray) -> np.ndarray:
        products = (
            np.bincount(self.rows, vector[self.columns] * self.values, self.height)
            for vector in matrix.T
        )
        return np.column_stack(list(products))


def _hash_subwords(vocabulary: pa.Array) -> _SparseMatrix:
    """Build a word-by-bucket matrix by hashing each word and the character n-grams of its space-padded form."""
    sizes = pc.utf8_length(vocabulary).to_numpy() + 2
    padded = "".join(f" {word} " for word in vocabulary.to_numpy(zero_copy_only=False))
    ngrams = characters = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    word_ids = sizes_to_segment_ids(sizes)
    remaining = np.repeat(sizes_to_offsets(sizes)[1:], sizes) - np.arange(
        len(characters)
    )
    rows = [np.arange(len(sizes))]
    hashes = [hash_values(vocabulary).astype(np.uint32)]
    for length in range(2, max(_NGRAM_LENGTHS) + 1):
        ngrams = combine(ngrams[:-1], characters[length - 1 :])
        if length in _NGRAM_LENGTHS:
            valid_starts = np.flatnonzero(remaining >= length)
            rows.append(word_ids[valid_starts])
            hashes.append(ngrams[valid_starts].astype(np.uint32))
    return _SparseMatrix(
        np.concatenate(rows), np.concatenate(hashes) % _HASH_BUCKETS, 1.0, len(sizes)
    )


def _build_bags(
    texts: pa.Array, buckets: np.ndarray | None = None
) -> tuple[_SparseMatrix, _SparseMatrix]:
    """Build the normalised text-by-word weight matrix and the word-by-subword matrix.

    If ``buckets`` is given, only those subwords are included, indexed by their position in it.
    Words are weighted by the square root of their count so that a repeated word does not dominate.
    """
    words = split_words(texts)
    terms = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), _PUNCTUATION
    ).dictionary_encode()
    pairs, counts = np.unique(
        sizes_to_segment_ids(words.counts) << 32
        | terms.indices.to_numpy()[words.codes],
        return_counts=True,
    )
    rows, weights = pairs >> 32, np.sqrt(counts)
    word_weights = _SparseMatrix(
        rows,
        pairs.astype(np.int32),
        weights / np.bincount(rows, weights)[rows],
        len(texts),
    )
    subwords = _hash_subwords(terms.dictionary)
    if buckets is not None:
        bucket_to_index = np.full(_HASH_BUCKETS, -1, dtype=np.int32)
        bucket_to_index[buckets] = np.arange(len(buckets))
        indices = bucket_to_index[subwords.columns]
        subwords = subwords._replace(
            rows=subwords.rows[indices >= 0], columns=indices[indices >= 0]
        )
    return word_weights, subwords


def _multiply_bag_matrices(
    word_weights: _SparseMatrix, subwords: _SparseMatrix
) -> _SparseMatrix:
    """Multiply the two :func:`_build_bags` matrices, returning entries sorted by text."""
    sizes = np.bincount(subwords.rows, minlength=subwords.height)
    by_word = subwords.columns[np.argsort(subwords.rows, kind="stable")]
    repeats = sizes[word_weights.columns]
    pairs = (
        np.repeat(word_weights.rows, repeats) << 32
        | by_word[ranges(sizes_to_offsets(sizes)[word_weights.columns], repeats)]
    )
    pairs, inverse = np.unique(pairs, return_inverse=True)
    values = np.bincount(inverse, np.repeat(word_weights.values, repeats))
    return _SparseMatrix(
        pairs >> 32, pairs.astype(np.int32), values, word_weights.height
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


@dataclass(frozen=True)
class ToxicityModel:
    """Embedding ``vectors`` for subwords that hash to ``buckets``, plus the softmax layer. Other subwords are zero."""

    buckets: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each full text is toxic, assuming equal class priors.

        The score depends only on the text, so duplicates score the same. Null or blank texts embed as the zero vector.
        """
        return apply_text_udf(self._score, "double", make_valid_utf8(text))

    def _score(self, texts: pa.Array) -> pa.Array:
        word_weights, subwords = _build_bags(texts, self.buckets)
        return pa.array(
            _softmax(
                word_weights.times(subwords.times(self.vectors @ self.output))
                + self.bias
            )[:, 1]
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts that contain each hash bucket."""
    doc_freqs = np.zeros((_NUM_CLASSES, _HASH_BUCKETS), dtype=np.int32)
    for chunk in iter_text_chunks(batches, _EXPANSION_CHUNK_SIZE):
        bags = _multiply_bag_matrices(*_build_bags(chunk["text"]))
        np.add.at(
            doc_freqs.ravel(),
            chunk["label"].to_numpy()[bags.rows] * _HASH_BUCKETS + bags.columns,
            np.int32(1),
        )
    buckets = np.flatnonzero(doc_freqs.any(axis=0))
    yield pa.record_batch(
        {
            "bucket": buckets,
            "clean": doc_freqs[0, buckets],
            "toxic": doc_freqs[1, buckets],
        }
    )


def _find_discriminative_subwords(
    examples: DataFrame, sizes: np.ndarray
) -> list[np.ndarray]:
    """Return the buckets that pass a two-proportion z-test between classes, with z-scores and document frequencies."""
    n_clean, n_toxic = sizes.tolist()
    by_bucket = examples.mapInArrow(
        _count_document_frequencies, "bucket long, clean int, toxic int"
    ).groupBy("bucket")
    pooled = (F.sum("clean") + F.sum("toxic") + 2) / (n_clean + n_toxic + 4)
    z_score = F.abs(F.sum("toxic") / n_toxic - F.sum("clean") / n_clean) / sqrt(
        pooled * (1 - pooled) * (1 / n_clean + 1 / n_toxic)
    )
    bucket_stats = by_bucket.agg(
        z_score.alias("deviations"), (F.sum("clean") + F.sum("toxic")).alias("holders")
    )
    significant = (
        bucket_stats.filter(col("deviations") >= _MIN_Z_SCORE)
        .toArrow()
        .sort_by("bucket")
    )
    return numbers(significant, "bucket", "deviations", "holders")


def _build_bag_batches(
    buckets: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _EXPANSION_CHUNK_SIZE):
        bags = _multiply_bag_matrices(*_build_bags(chunk["text"], buckets))
        to_list_array = partial(
            pa.ListArray.from_arrays,
            np.searchsorted(bags.rows, np.arange(len(chunk) + 1)),
        )
        yield pa.record_batch(
            {
                "digest": hash_values(chunk["text"]).view(np.int64),
                "label": chunk["label"],
                "places": to_list_array(bags.columns),
                "shares": to_list_array(bags.values.astype(np.float32)),
            }
        )


def _make_local_error_sums(
    bags: pa.Table | pa.RecordBatch, sizes: np.ndarray
) -> _ErrorSums:
    """Return a function that sums errors over in-memory bags, using the class ``sizes`` to balance the classes."""
    labels = bags["label"].to_numpy()
    rows = pc.list_parent_indices(bags["places"]).to_numpy()
    columns, values = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("places", "shares")
    )
    sample_weights = 1 / (_NUM_CLASSES * sizes[labels, None])

    def sum_errors(weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
        predicted = _softmax(
            _SparseMatrix(rows, columns, values, len(labels)).times(weights) + bias
        )
        errors = (predicted - np.eye(_NUM_CLASSES)[labels]) * sample_weights
        return np.vstack(
            [
                _SparseMatrix(columns, rows, values, len(weights)).times(errors),
                errors.sum(axis=0),
            ]
        )

    return sum_errors


def _compute_distributed_error_sums(
    bags: DataFrame, sizes: np.ndarray, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Compute the sums of :func:`_make_local_error_sums` on the executors, for bags too large to collect."""

    def sum_partition_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(weights.size + _NUM_CLASSES)
        for batch in batches:
            sums += _make_local_error_sums(batch, sizes)(weights, bias).ravel()
        yield pa.record_batch({"entry": np.flatnonzero(sums), "value": sums[sums != 0]})

    totals = (
        bags.mapInArrow(sum_partition_errors, "entry long, value double")
        .groupBy("entry")
        .agg(F.sum("value").alias("sum"))
    )
    indices, values = numbers(totals.toArrow(), "entry", "sum")
    return np.bincount(indices, values, weights.size + _NUM_CLASSES).reshape(
        -1, _NUM_CLASSES
    )


def _fit(
    model: ToxicityModel, error_sums: _ErrorSums, lr_scale: np.ndarray, epochs: int
) -> None:
    """Fit the model in place by minimising the cross-entropy loss."""
    optimiser = Adam([model.vectors, model.output, model.bias])
    for _ in range(epochs):
        sums = error_sums(model.vectors @ model.output, model.bias)
        gradients = sums[:-1] @ model.output.T, model.vectors.T @ sums[:-1], sums[-1]
        optimiser.step(
            gradients, [_VECTOR_RATE * lr_scale[:, None], _OUTPUT_RATE, _BIAS_RATE]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 3000,
    max_collected: int = 1 << 24,
    dimensions: int = 16,
    epochs: int = 100,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the ``docs`` (``doc_id, text``) labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    Samples at most ``max_per_class`` documents per class, without truncation, and converts them to bags
    of discriminative subwords on the executors. Bags totalling up to ``max_collected`` entries are
    collected to the driver; above that, executors sum the gradients, which yields the same model.
    Texts are deduplicated. Null texts, ids and labels are ignored, as are all other columns. With no
    examples, a warning is logged and every text scores 0.5, which a 0.5 threshold classifies as toxic.
    """
    labelled = sample_labelled_texts(docs, labels, "toxic", max_per_class).dropna()
    deduplicated = labelled.select(
        make_valid_utf8("text").alias("text"), col("label").cast("int")
    ).distinct()
    with staged(deduplicated) as staged_df:
        max_examples = _NUM_CLASSES * max_per_class
        count = staged_df.count()
        # The limit can only be exceeded when an id has multiple texts.
        capped_df = (
            staged_df
            if count <= max_examples
            else staged_df.orderBy(xxhash64("text"), "label").limit(max_examples)
        )
        examples = capped_df.repartition(
            min(count, max_examples) // _EXAMPLES_PER_TASK + 1
        )
        sizes = examples.selectExpr(
            "count_if(label = 0)", "count_if(label = 1)"
        ).first()
        if not all(sizes):
            log.warning(
                "%d clean and %d toxic examples: the toxicity scores mean nothing",
                *sizes,
            )
        sizes = np.maximum(tuple(sizes), 1)
        buckets, z_scores, doc_freqs = _find_discriminative_subwords(examples, sizes)
        output = np.random.default_rng(seed).normal(
            scale=dimensions**-0.5, size=(dimensions, _NUM_CLASSES)
        )
        model = ToxicityModel(
            buckets,
            np.zeros((len(buckets), dimensions)),
            output,
            np.zeros(_NUM_CLASSES),
        )
        lr_scale = np.square(z_scores / z_scores.max(initial=1))
        schema = "digest long, label int, places array<int>, shares array<float>"
        bags = examples.mapInArrow(partial(_build_bag_batches, buckets), schema)
        if doc_freqs.sum() <= max_collected:
            collected = bags.toArrow().sort_by(
                [("digest", "ascending"), ("label", "ascending")]
            )
            _fit(model, _make_local_error_sums(collected, sizes), lr_scale, epochs)
        else:
            limit_arrow_batch_size(docs.sparkSession)
            with staged(bags) as staged_bags:
                _fit(
                    model,
                    partial(_compute_distributed_error_sums, staged_bags, sizes),
                    lr_scale,
                    epochs,
                )
    return model
