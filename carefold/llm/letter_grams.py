"""Byte 4-gram features, which capture a text's vocabulary and spelling in any language."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from carefold.llm.arrays import (
    from_binary,
    limit_arrow_batch_size,
    numbers,
    sizes_to_segment_ids,
    run_offsets,
    iter_text_chunks,
    to_binary,
)

NUM_HASHED_FEATURES = 64

_NGRAM_BYTES = 4
_BUCKET_BITS = 21
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MIN_DOC_FREQUENCY = 0.001
# Smooth the out-of-vocabulary (OOV) rate of short texts by adding this many in-vocabulary n-grams.
_SMOOTHING_PSEUDOCOUNT = 16


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every n-gram in the ASCII-lowercased texts."""
    data, offsets = from_binary(pc.ascii_lower(texts.fill_null("")), np.uint8)
    rows = sizes_to_segment_ids(np.diff(offsets))
    n_windows = max(len(data) - _NGRAM_BYTES + 1, 0)
    is_within_text = rows[:n_windows] == rows[_NGRAM_BYTES - 1 :]
    ngrams = np.ndarray(n_windows, "<u4", data, strides=1)[is_within_text]
    return rows[:n_windows][is_within_text], (
        ngrams ^ ngrams >> 15
    ) * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS)


@dataclass(frozen=True)
class Lexicon:
    """Hash buckets found in enough trusted texts (``familiar``), and their leave-one-out subset (``without_any_one``)."""

    familiar: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.int32))
    without_any_one: np.ndarray = field(
        default_factory=lambda: np.empty(0, dtype=np.int32)
    )

    def features(self, texts: pa.Array, is_trusted: bool = False) -> np.ndarray:
        """Return each text's n-gram OOV rate and a unit vector of ``NUM_HASHED_FEATURES`` signed n-gram counts.

        Texts that the lexicon was fitted on (``is_trusted``) are scored leave-one-out. Otherwise
        their OOV rate would be biased low compared with other good texts.
        """
        is_oov = np.ones(1 << _BUCKET_BITS, dtype=bool)
        is_oov[self.without_any_one if is_trusted else self.familiar] = False
        rows, buckets = _hash_ngrams(texts)
        slot_counts = np.bincount(
            rows * 2 * NUM_HASHED_FEATURES + buckets % (2 * NUM_HASHED_FEATURES)
        )
        positive, negative = (
            np.pad(
                slot_counts,
                (0, len(texts) * 2 * NUM_HASHED_FEATURES - len(slot_counts)),
            )
            .reshape(-1, 2)
            .T
        )
        signed_counts = (positive - negative).reshape(len(texts), -1)
        total_counts = (positive + negative).reshape(len(texts), -1)
        oov_rate = np.bincount(rows[is_oov[buckets]], minlength=len(texts)) / (
            total_counts.sum(axis=1) + _SMOOTHING_PSEUDOCOUNT
        )
        return np.column_stack(
            [
                oov_rate,
                signed_counts
                / np.maximum(np.linalg.norm(signed_counts, axis=1, keepdims=True), 1),
            ]
        )


def _count_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_counts = np.zeros(1 << _BUCKET_BITS, dtype=np.int64)
    for chunk in iter_text_chunks(batches):
        rows, buckets = _hash_ngrams(chunk["text"])
        row_bucket_keys = np.sort(rows << _BUCKET_BITS | buckets)
        doc_counts += np.bincount(
            row_bucket_keys[run_offsets(row_bucket_keys)[:-1]] % len(doc_counts),
            minlength=len(doc_counts),
        )
    yield pa.record_batch(
        {
            "bucket": np.flatnonzero(doc_counts).astype(np.int32),
            "holders": doc_counts[doc_counts > 0],
        }
    )


def fit_lexicon(trusted: DataFrame) -> Lexicon:
    """Select n-grams found in at least 0.1% of ``trusted`` texts (minimum two). The bucket count bounds the collected data."""
    limit_arrow_batch_size(trusted.sparkSession)
    min_doc_count = max(round(_MIN_DOC_FREQUENCY * trusted.count()), 2)
    partial_counts = trusted.select(make_valid_utf8("text").alias("text")).mapInArrow(
        _count_doc_frequencies, "bucket int, holders long"
    )
    frequent_buckets = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("holders").alias("holders"))
        .filter(col("holders") >= min_doc_count)
    )
    buckets, doc_counts = numbers(frequent_buckets.toArrow(), "bucket", "holders")
    return Lexicon(buckets, buckets[doc_counts > min_doc_count])


def randomize_letters(texts: pa.Array) -> pa.Array:
    """Replace each lowercase ASCII letter with a random one, using a seed derived only from the text."""
    data, offsets = from_binary(texts.fill_null(""), np.uint8)
    noise = np.empty_like(data)
    for start, end in pairwise(offsets):
        noise[start:end] = np.random.default_rng(zlib.crc32(data[start:end])).integers(
            26, size=end - start
        ) + ord("a")
    return to_binary(
        np.where((data >= ord("a")) & (data <= ord("z")), noise, data), offsets
    ).cast(pa.string())
