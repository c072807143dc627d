"""Shared training utilities for the classifiers: bounded sampling and an optimiser."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

_DECAY, _SQUARE_DECAY = 0.9, 0.99


def lot(seed: int) -> Column:
    """Hash each document's id, or its text if the id is null, to a deterministic sampling value in [0, 1)."""
    hash_key = coalesce(col("doc_id").cast("string"), col("text").cast("string"))
    return shiftrightunsigned(xxhash64(lit(seed), hash_key), 11) / 2**53


def sample_documents(docs: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample about ``sample_size`` documents using :func:`lot`. Inputs within that size are returned in full."""
    return docs.filter(lot(seed) < sample_size / max(docs.count(), 1))


def collect_bounded_sample(
    docs: DataFrame, example: Column, max_rows: int, seed: int
) -> pa.Array:
    """Collect ``example`` for a deterministic sample of at most ``max_rows`` documents, or for all if they fit."""
    examples = sample_documents(docs, max_rows, seed).select(
        lot(seed).alias("lot"), example.alias("example")
    )
    return (
        examples.orderBy("lot", "example")
        .limit(max_rows)
        .toArrow()["example"]
        .combine_chunks()
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_per_class: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for a deterministic sample of at most ``max_per_class`` ids per class.

    Ids are sampled first and broadcast to avoid shuffling the texts. Labels other than 0 and 1 are ignored.
    """
    labelled = labels.select("doc_id", col(label_col).alias("label")).dropna()
    negatives, positives = (
        labelled.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    return docs.select("doc_id", "text").join(
        broadcast(negatives.union(positives)), "doc_id"
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self.parameters = parameters
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = [np.zeros_like(param) for param in parameters]
        self.steps = 0

    def step(
        self,
        gradients: Sequence[np.ndarray],
        learning_rates: Sequence[float | np.ndarray],
    ) -> None:
        """Apply one descent step, moving each parameter by roughly its learning rate."""
        self.steps += 1
        bias_correction = (1 - _SQUARE_DECAY**self.steps) ** 0.5 / (
            1 - _DECAY**self.steps
        )
        states = zip(
            self.parameters,
            self.means,
            self.squares,
            gradients,
            learning_rates,
            strict=True,
        )
        for param, first_moment, second_moment, gradient, lr in states:
            first_moment += (1 - _DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            param -= (
                lr * bias_correction * first_moment / (np.sqrt(second_moment) + 1e-12)
            )
