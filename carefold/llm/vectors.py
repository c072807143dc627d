"""Validate and stage embeddings, and convert them to matrices for comparison."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    exists,
    isnotnull,
    isnull,
    size,
)

from carefold.runtime.scratch import Stage


class VectorTable(NamedTuple):
    """A staged table of ``count`` distinct ``vec_id`` values, each with an ``embedding`` of dimension ``width``."""

    rows: DataFrame
    count: int
    width: int


def stage_valid_vectors(embeddings: DataFrame, stage: Stage) -> dict[int, VectorTable]:
    """Stage the rows with a non-null id and a valid vector, returning one table per dimension.

    Drops vectors that are null, empty or all zero, or that contain a null or non-finite component.
    Duplicate ids are resolved by keeping the smallest vector in array sort order.
    """
    vector = col("embedding")
    infinity = float("inf")
    min_value = array_min(vector)
    max_value = array_max(vector)
    is_finite = (
        (min_value > -infinity) & (max_value < infinity) & ~exists(vector, isnull)
    )
    valid_df = embeddings.filter(
        isnotnull("vec_id") & is_finite & ((min_value != 0) | (max_value != 0))
    )
    staged_df = stage(
        valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
            F.min(vector).alias("embedding")
        )
    )
    counts = sorted(staged_df.groupBy(size(vector)).count().collect())
    return {
        dim: VectorTable(staged_df.filter(size(vector) == dim), count, dim)
        for dim, count in counts
    }


def as_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length vectors as the rows of a float64 matrix."""
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows, scaling them first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
