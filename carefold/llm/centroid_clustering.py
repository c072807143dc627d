"""K-means in exact integer arithmetic, using Orchard's nearest-centroid search (1991).

Each centroid has a neighbour list sorted by distance. The search scans the current best centroid's
list and switches lists whenever it finds a closer centroid. It stops at the first neighbour more than
twice as far from that centroid as the vector is: by the triangle inequality, no later one can even tie.

Each iteration is a single pass that shuffles only per-cluster partial sums, never the vectors.
Arithmetic is exact once the vectors are quantized, so the result is independent of partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    col,
    concat,
    every,
    exists,
    isnotnull,
    isnull,
    lit,
    sha2,
    size,
    try_sum,
    when,
)

from carefold.llm.arrays import limit_arrow_batch_size, numbers
from carefold.llm.vectors import as_matrix
from carefold.runtime.scratch import materialize

MAX_CLUSTERS = 2048
"""Maximum number of clusters. Every task holds the neighbour lists, whose size is quadratic in the cluster count."""

_INT64_MAX = 2**63 - 1
_DIGIT_BITS = 32


def _to_overflow_safe_ints(matrix: np.ndarray) -> np.ndarray:
    """Cast integral values to int64 if four times any squared distance fits in it, or to Python ints otherwise."""
    fits_int64 = np.abs(matrix).max(initial=0) <= math.isqrt(
        _INT64_MAX // (16 * matrix.shape[1])
    )
    return matrix.astype(np.int64) if fits_int64 else np.frompyfunc(int, 1, 1)(matrix)


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return (differences * differences).sum(axis=1)


@dataclass(frozen=True)
class QuantizationGrid:
    """Fixed-point grid for ``width``-dimensional vectors. Components round down to multiples of ``2 ** -fraction_bits``."""

    width: int = 64
    fraction_bits: int = 6

    def members(self, embeddings: DataFrame) -> DataFrame:
        """Select ``vec_id`` and ``embedding`` from rows with exactly ``width`` components, all non-null and finite."""
        limit_arrow_batch_size(embeddings.sparkSession)
        vector = col("embedding")
        is_finite = (
            (array_min(vector) > -math.inf)
            & (array_max(vector) < math.inf)
            & ~exists(vector, isnull)
        )
        return embeddings.filter((size(vector) == self.width) & is_finite).select(
            col("vec_id").cast("long"), vector
        )

    def points(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Quantize one or more vectors. Integer parts are scaled as integers, so even the largest double is exact."""
        frac_parts, int_parts = np.modf(as_matrix(embeddings))
        scale = 2**self.fraction_bits
        return _to_overflow_safe_ints(
            _to_overflow_safe_ints(int_parts) * scale
            + np.floor(frac_parts * scale).astype(np.int64)
        )


class NearestCentroids(NamedTuple):
    """Per-point search results: nearest ``cluster``, squared ``distance`` and number of centroids ``compared``."""

    cluster: np.ndarray
    distance: np.ndarray
    compared: np.ndarray


class Codebook:
    """Integer centroids, each with its ``neighbours`` sorted by squared distance (stored in ``gaps``)."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = _to_overflow_safe_ints(centroids)
        k = len(centroids)
        distances = np.array(
            [_squared_norms(self.centroids - centroid) for centroid in self.centroids]
        ).reshape(k, k)
        self.neighbours = np.argsort(distances, axis=1, kind="stable").astype(np.int16)
        self.gaps = np.take_along_axis(distances, self.neighbours, axis=1)

    def nearest(self, points: np.ndarray) -> NearestCentroids:
        """Run a vectorized nearest-centroid search from the most central centroid. Ties go to the lowest index."""
        k = len(self.centroids)
        start = self.gaps[:, -1].argmin()
        best = np.full(len(points), start, np.int32)
        distance = _squared_norms(points - self.centroids[start])
        visited = np.zeros((len(points), k), dtype=bool)
        visited[:, start] = True
        active = np.arange(len(points))
        cursor = np.zeros(len(points), dtype=np.int64)
        while len(active := active[cursor[active] < k]):
            active = active[
                self.gaps[best[active], cursor[active]] <= 4 * distance[active]
            ]
            candidates = self.neighbours[best[active], cursor[active]]
            cursor[active] += 1
            is_new = ~visited[active, candidates]
            rows = active[is_new]
            candidates = candidates[is_new]
            visited[rows, candidates] = True
            new_distance = _squared_norms(points[rows] - self.centroids[candidates])
            is_better = (new_distance < distance[rows]) | (
                (new_distance == distance[rows]) & (candidates < best[rows])
            )
            improved = rows[is_better]
            best[improved], distance[improved], cursor[improved] = (
                candidates[is_better],
                new_distance[is_better],
                0,
            )
        return NearestCentroids(best, distance, visited.sum(axis=1))


def _cluster_sums(
    grid: QuantizationGrid, codebook: Codebook, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's per-cluster sums and counts, split into digits that Spark can sum without overflow."""
    totals = np.zeros((len(codebook.centroids), grid.width + 1), dtype=object)
    for batch in batches:
        points = grid.points(batch["embedding"])
        sums = np.zeros(totals.shape, dtype=points.dtype)
        np.add.at(
            sums,
            codebook.nearest(points).cluster,
            np.column_stack([points, np.ones(len(points), points.dtype)]),
        )
        totals += sums
    signs = np.sign(totals.ravel())
    remaining = np.abs(totals.ravel())
    shift = 0
    while len(indices := np.flatnonzero(remaining)):
        digits = (signs * (remaining % 2**_DIGIT_BITS))[indices].astype(np.int64)
        yield pa.record_batch(
            {"entry": indices, "shift": np.full(len(indices), shift), "digit": digits}
        )
        remaining = remaining >> _DIGIT_BITS
        shift = shift + _DIGIT_BITS


def _update_centroids(
    vectors: DataFrame, grid: QuantizationGrid, codebook: Codebook
) -> Codebook:
    """Move each centroid to the mean of its vectors, rounded down. Centroids of empty clusters are unchanged."""
    partial_sums = vectors.mapInArrow(
        partial(_cluster_sums, grid, codebook), "entry long, shift long, digit long"
    )
    digit_sums = (
        partial_sums.groupBy("entry", "shift")
        .agg(F.sum("digit").alias("digit"))
        .toArrow()
    )
    indices, shifts, digits = numbers(digit_sums, "entry", "shift", "digit")
    totals = np.zeros(len(codebook.centroids) * (grid.width + 1), dtype=object)
    np.add.at(totals, indices, digits.astype(object) << shifts.astype(object))
    sums, counts = np.hsplit(totals.reshape(-1, grid.width + 1), [grid.width])
    return Codebook(
        np.where(counts > 0, sums // np.maximum(counts, 1), codebook.centroids)
    )


def fit_codebook(
    embeddings: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    grid: QuantizationGrid = QuantizationGrid(),
    seed: int = 1,
) -> Codebook:
    """Fit centroids with ``rounds`` iterations of Lloyd's algorithm, each scanning :meth:`QuantizationGrid.members`.

    Centroids are initialized from the first vectors ordered by SHA-256 of ``seed:vec_id``, with null ids
    last and ties broken by embedding. With fewer vectors than ``clusters`` there are fewer centroids,
    and none for empty input. Duplicate rows are counted each time they occur.
    """
    if not 1 <= clusters <= MAX_CLUSTERS:
        raise ValueError(f"clusters must be from 1 to {MAX_CLUSTERS}")
    vectors = grid.members(embeddings)
    sort_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    initial = (
        vectors.withColumn("lot", sort_key)
        .orderBy(asc_nulls_last("lot"), "embedding")
        .limit(clusters)
        .toArrow()
    )
    if not len(initial):
        return Codebook(np.zeros((0, grid.width)))
    codebook = Codebook(grid.points(initial["embedding"]))
    for _ in range(rounds):
        codebook = _update_centroids(vectors, grid, codebook)
    return codebook


def assign_clusters(
    embeddings: DataFrame,
    codebook: Codebook,
    grid: QuantizationGrid = QuantizationGrid(),
) -> DataFrame:
    """Return ``vec_id, cluster, distance, cluster_inertia, inertia`` for each row of :meth:`QuantizationGrid.members`.

    Other rows and columns are ignored, and rows with null or duplicate ids are kept. ``distance`` is
    squared; ``cluster_inertia`` sums it per cluster and ``inertia`` over all rows. The cluster
    assignment is always exact, but a distance or inertia that overflows a long is null.
    """

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance, _ = codebook.nearest(grid.points(batch["embedding"]))
            distance = pa.array(
                np.minimum(distance, _INT64_MAX).astype(np.int64),
                mask=distance > _INT64_MAX,
            )
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "cluster": cluster, "distance": distance}
            )

    assigned = materialize(
        grid.members(embeddings).mapInArrow(
            assign_partition, "vec_id long, cluster int, distance long"
        )
    )
    distance_sum = when(every(isnotnull("distance")), try_sum("distance"))
    inertias = dict(assigned.rollup("cluster").agg(distance_sum).collect())
    cluster_inertias = lit(
        [inertias.get(cluster) for cluster in range(len(codebook.centroids))]
    ).cast("array<long>")
    return assigned.withColumns(
        {
            "cluster_inertia": cluster_inertias[col("cluster")],
            "inertia": lit(inertias.get(None)).cast("long"),
        }
    )
