"""Near-duplicate detection by embedding cosine similarity within spherical k-means cells (Abbas et al., "SemDeDup", 2023).

Each vector is assigned to its nearest cells, with the number of probes calibrated on synthetic pairs
at the threshold. A pair is counted only in the lowest-numbered cell that contains both vectors.
Vectors within half the threshold angle of a centroid form that cell's core. By the triangle inequality
they are all linked to each other, so their links are counted without pairwise comparison. The cores
of two centroids are compared wherever that inequality cannot rule out a link.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from carefold.llm.arrays import iter_groups, numbers, sizes_to_offsets, ranges
from carefold.llm.tiles import (
    TILE_KEYS,
    block_counts,
    grouped,
    replicate_to_tiles,
    union_components,
)
from carefold.llm.vectors import (
    VectorTable,
    as_matrix,
    normalise_rows,
    stage_valid_vectors,
)
from carefold.operators.components import connected_components_from_edges
from carefold.operators.rows import create_literal_df, union_by_name
from carefold.runtime.scratch import Stage, materialize, staging

_MAX_CENTROID_COMPONENTS = 1 << 22
_PRODUCTS_PER_BATCH = 1 << 20
_ROUNDING_TOLERANCE = 1e-9
_CALIBRATION_PAIRS = 20_000
_STRIP_ROWS = 256
_COMMON_CELLS = 8
_LINKS_SCHEMA = "vec_id long, n_links long, root long"
# Cell id for tiles that pair two cores. It is lower than any real cell id, so their links are always counted.
_CROSS_CORE_CELL = -1


def _iter_inner_products(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the inner product matrix in strips of rows, as ``(start_row, strip)`` pairs."""
    step = max(_PRODUCTS_PER_BATCH // max(len(right), 1), 1)
    return (
        (start, left[start : start + step] @ right.T)
        for start in range(0, len(left), step)
    )


def _cell_sums(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros_like(centroids)
    for batch in batches:
        vectors = normalise_rows(as_matrix(batch["embedding"]))
        np.add.at(
            sums,
            np.concatenate(
                [
                    strip.argmax(axis=1)
                    for _, strip in _iter_inner_products(vectors, centroids)
                ]
            ),
            vectors,
        )
    nonzero_indices = np.flatnonzero(sums)
    yield pa.record_batch(
        {"entry": nonzero_indices, "value": sums.ravel()[nonzero_indices]}
    )


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near duplicates of earlier centroids, since they would split a duplicate group across cells."""
    strips = _iter_inner_products(centroids, centroids)
    return centroids[
        ~np.concatenate(
            [
                np.tril(strip >= threshold, start - 1).any(axis=1)
                for start, strip in strips
            ]
        )
    ]


def fit_centroids(
    vectors: VectorTable,
    stage: Stage,
    threshold: float,
    sample_per_cell: int,
    iterations: int,
    seed: int,
) -> np.ndarray:
    """Fit about ``sqrt(row count) / 2`` unit-length centroids by running Lloyd's algorithm on Spark.

    The centroids have at most ``2 ** 22`` components in total, which bounds the data collected to the driver.
    """
    n_cells = max(
        min(math.isqrt(vectors.count) // 2, _MAX_CENTROID_COMPONENTS // vectors.width),
        1,
    )
    sample_key = pmod(xxhash64(lit(seed), "vec_id"), lit(vectors.count))
    sample = stage(vectors.rows.filter(sample_key < n_cells * sample_per_cell))
    initial_centroids = (
        sample.orderBy(sample_key, "vec_id").limit(n_cells).toArrow()["embedding"]
    )
    centroids = _deduplicate_centroids(
        normalise_rows(as_matrix(initial_centroids)), threshold
    )
    for _ in range(iterations):
        partial_sums = sample.mapInArrow(
            partial(_cell_sums, centroids), "entry long, value double"
        )
        totals = (
            partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
        )
        sums = np.zeros_like(centroids)
        sums.flat[totals["entry"].to_numpy()] = totals["value"].to_numpy()
        centroids = _deduplicate_centroids(
            normalise_rows(np.where(sums.any(axis=1, keepdims=True), sums, centroids)),
            threshold,
        )
    return centroids


def _count_required_probes(
    centroids: np.ndarray, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the minimum ``probes`` for each vector to share a cell with a copy rotated by the threshold angle."""
    for batch in batches:
        vectors, seeds = normalise_rows(as_matrix(batch["embedding"])), batch[
            "lot"
        ].to_numpy().view(np.uint64)
        directions = np.array(
            [
                np.random.default_rng(seed).normal(size=vectors.shape[1])
                for seed in seeds
            ]
        )
        directions = normalise_rows(
            directions - (directions * vectors).sum(axis=1, keepdims=True) * vectors
        )
        rotated = threshold * vectors + math.sqrt(1 - threshold**2) * directions
        for strips in zip(
            _iter_inner_products(vectors, centroids),
            _iter_inner_products(rotated, centroids),
            strict=True,
        ):
            ranks = ((-strip).argsort(axis=1).argsort(axis=1) for _, strip in strips)
            yield pa.record_batch({"probes": np.maximum(*ranks).min(axis=1) + 1})


def choose_probes(
    vectors: VectorTable,
    centroids: np.ndarray,
    threshold: float,
    recall: float,
    seed: int,
) -> int:
    """Return the minimum number of cells to probe to reach ``recall`` on synthetic pairs at the threshold."""
    if min(centroids.shape) == 1:
        return len(centroids)
    sample = vectors.rows.filter(
        pmod(xxhash64("vec_id", lit(seed)), lit(vectors.count)) < _CALIBRATION_PAIRS
    )
    trial_index = explode(
        sequence(lit(1), lit(math.ceil(_CALIBRATION_PAIRS / vectors.count)))
    )
    trials = sample.withColumn("turn", trial_index).withColumn(
        "lot", xxhash64("vec_id", "turn", lit(seed))
    )
    required_probes = trials.mapInArrow(
        partial(_count_required_probes, centroids, threshold), "probes long"
    )
    probes, pair_counts = numbers(
        required_probes.groupBy("probes").count().toArrow().sort_by("probes"),
        "probes",
        "count",
    )
    return int(
        probes[np.searchsorted(pair_counts.cumsum(), recall * pair_counts.sum())]
    )


def _assign_cells(
    centroids: np.ndarray,
    threshold: float,
    probes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each vector's nearest ``cells``, the closest one (``home``), its ``cosine`` to that centroid, and ``is_core``."""
    probes = min(probes, len(centroids))
    core_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    for batch in batches:
        for start, strip in _iter_inner_products(
            normalise_rows(as_matrix(batch["embedding"])), centroids
        ):
            cells = np.argpartition(strip, -probes, axis=1)[:, -probes:].astype(
                np.int32
            )
            cosines = strip.max(axis=1)
            yield (
                batch.slice(start, len(strip))
                .append_column(
                    "cells",
                    pa.ListArray.from_arrays(
                        np.arange(len(cells) + 1) * probes, cells.ravel()
                    ),
                )
                .append_column("home", pa.array(strip.argmax(axis=1), pa.int32()))
                .append_column("cosine", pa.array(cosines))
                .append_column("is_core", pa.array(cosines >= core_cosine))
            )


def _find_neighbouring_cores(
    centroids: np.ndarray,
    least_cosines: np.ndarray,
    blocks: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each core vector's ``block`` and its ``partners``: all blocks of the other cores it could link to."""
    block_offsets = sizes_to_offsets(blocks)
    for batch in batches:
        for start, strip in _iter_inner_products(
            normalise_rows(as_matrix(batch["embedding"])), centroids
        ):
            rows = batch.slice(start, len(strip))
            home_cells, id_hashes = numbers(rows, "home", "lot")
            is_candidate = (strip >= least_cosines) & (
                np.arange(len(centroids)) != home_cells[:, None]
            )
            cores = np.nonzero(is_candidate)[1]
            partners = pa.ListArray.from_arrays(
                sizes_to_offsets(is_candidate @ blocks),
                ranges(block_offsets[cores], blocks[cores]),
            )
            block_ids = pa.array(
                block_offsets[home_cells] + id_hashes % blocks[home_cells]
            )
            yield rows.append_column("block", block_ids).append_column(
                "partners", partners
            )


def _build_cross_core_tiles(
    assigned: DataFrame, centroids: np.ndarray, threshold: float, block_rows: int
) -> DataFrame:
    """Build tiles pairing each core vector with every other core within the threshold angle plus that core's radius."""
    core_vectors = assigned.filter("is_core").withColumn("lot", xxhash64("vec_id"))
    core_stats = core_vectors.groupBy("home").agg(
        count("*").alias("size"), F.min("cosine").alias("cosine")
    )
    home_cells, sizes, cosines = numbers(core_stats.toArrow(), "home", "size", "cosine")
    least_cosines = np.full(len(centroids), np.inf)
    blocks = np.zeros(len(centroids), dtype=np.int64)
    max_angles = math.acos(threshold) + np.arccos(cosines - _ROUNDING_TOLERANCE)
    least_cosines[home_cells], blocks[home_cells] = np.cos(
        np.minimum(max_angles, math.pi)
    ) - _ROUNDING_TOLERANCE, np.ceil(sizes / block_rows)
    schema = (
        f"{core_vectors.schema.toNullable().toDDL()}, block long, partners array<long>"
    )
    return (
        core_vectors.mapInArrow(
            partial(_find_neighbouring_cores, centroids, least_cosines, blocks), schema
        )
        .withColumns({"cell": lit(_CROSS_CORE_CELL), "partner": explode("partners")})
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
    )


def iter_owned_strips(
    cells: np.ndarray, cell: int, left: np.ndarray, right: np.ndarray | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of row index arrays covering the pairs ``cell`` owns between ``left`` and ``right``, or within ``left``.

    Members of a loose cluster are all assigned to the same ``cells``, and only the lowest-numbered one counts
    their pairs. Rows that share one of the tile's most frequent lower cells therefore skip the multiplication.
    """
    cell_sizes = np.bincount(cells[cells < cell])
    common_cells = [
        cell_id
        for cell_id in np.argsort(-cell_sizes)[:_COMMON_CELLS]
        if cell_sizes[cell_id] * _COMMON_CELLS >= len(cells)
    ]
    bitmasks = (cells[:, :, None] == np.array(common_cells, dtype=np.int64)).any(
        axis=1
    ) @ (1 << np.arange(len(common_cells)))
    for bitmask in np.unique(bitmasks[left]):
        left_rows = left[bitmasks[left] == bitmask]
        right_rows = left if right is None else right
        right_rows = right_rows[bitmasks[right_rows] & bitmask == 0]
        step = min(max(_PRODUCTS_PER_BATCH // max(len(right_rows), 1), 1), _STRIP_ROWS)
        for start in range(0, len(left_rows), step):
            yield left_rows[start : start + step], (
                right_rows[right_rows > left_rows[start]]
                if right is None
                else right_rows
            )


def _find_tile_links(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Return the link count and local component root of each vector that has links in the tile."""
    ids, block, cell, low_block, high_block = numbers(
        tile, "vec_id", "block", *TILE_KEYS
    )
    vectors = normalise_rows(as_matrix(tile["embedding"]))
    cells = tile["cells"].flatten().to_numpy().reshape(len(ids), -1)
    left = np.flatnonzero(block == low_block)
    right = (
        None if low_block[0] == high_block[0] else np.flatnonzero(block == high_block)
    )
    n_links = np.zeros(len(ids), dtype=np.int64)
    roots = np.arange(len(ids))
    for left_rows, right_rows in iter_owned_strips(cells, cell[0], left, right):
        rows, columns = np.nonzero(
            vectors[left_rows] @ vectors[right_rows].T >= threshold
        )
        left_rows = left_rows[rows]
        right_rows = right_rows[columns]
        is_owned = (left_rows < right_rows) | (low_block[0] != high_block[0])
        right_cells = cells[right_rows]
        for probed_cells in cells.T:
            is_owned &= (probed_cells[left_rows] >= cell[0]) | (
                probed_cells[left_rows, None] != right_cells
            ).all(axis=1)
        left_rows = left_rows[is_owned]
        right_rows = right_rows[is_owned]
        np.add.at(n_links, np.concatenate([left_rows, right_rows]), 1)
        roots = union_components(roots, left_rows, right_rows)
    return pa.record_batch(
        {"vec_id": ids, "n_links": n_links, "root": ids[roots]}
    ).filter(n_links > 0)


def _find_links(
    assigned: DataFrame,
    centroids: np.ndarray,
    stage: Stage,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    members = assigned.withColumn("cell", explode("cells"))
    is_own_core = col("is_core") & (col("cell") == col("home"))
    core_id = when(is_own_core, col("vec_id"))
    core_aggs = [(count(core_id) - 1).alias("n_links"), F.min(core_id).alias("root")]
    # Safe to broadcast: there is at most one row per centroid, and the centroid count is bounded.
    cell_stats = broadcast(
        stage(
            members.groupBy("cell").agg(*block_counts(lit(1 / block_rows)), *core_aggs)
        )
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_tile_links(tile, threshold)
            for tile in iter_groups(batches, *TILE_KEYS)
        )

    columns = "vec_id", "embedding", "cells", "block", *TILE_KEYS
    cell_tiles = replicate_to_tiles(
        members.join(cell_stats.drop("n_links", "root"), "cell"), "vec_id"
    ).select(*columns)
    tiles = cell_tiles.unionByName(
        _build_cross_core_tiles(assigned, centroids, threshold, block_rows).select(
            *columns
        )
    )
    tile_links = grouped(tiles, *TILE_KEYS).mapInArrow(compare_tiles, _LINKS_SCHEMA)
    return tile_links.unionByName(
        members.filter(is_own_core).join(cell_stats, "cell").select(tile_links.columns)
    )


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    probes: int = 4,
    sample_per_cell: int = 256,
    iterations: int = 5,
    block_components: int = 1 << 21,
    seed: int = 0,
    recall: float = 0.999,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` and keep the lowest id of each connected component.

    Returns ``vec_id, n_links, component_id, kept`` for every row of ``embeddings``. Columns other
    than ``vec_id`` and ``embedding`` are ignored. Rows rejected by :func:`stage_valid_vectors` have
    no links and are kept; a null id is its own null component. Rows with a duplicate id all get
    that id's result. Only vectors of the same dimension are linked, and never when their
    double-precision similarity is below the threshold.

    Centroids are fitted on about ``sample_per_cell`` vectors per cell. Each vector is then assigned to
    its ``probes`` nearest cells, or more if needed to reach ``recall`` on synthetic pairs exactly at the
    threshold. A cell with more than ``block_components`` vector components is split across several tasks.
    """
    with staging(embeddings.sparkSession) as stage:
        link_dfs = [create_literal_df(embeddings.sparkSession, [], _LINKS_SCHEMA)]
        for vectors in (
            table
            for table in stage_valid_vectors(embeddings, stage).values()
            if table.count > 1
        ):
            centroids = fit_centroids(
                vectors, stage, threshold, sample_per_cell, iterations, seed
            )
            n_probes = max(
                probes, choose_probes(vectors, centroids, threshold, recall, seed)
            )
            schema = f"{vectors.rows.schema.toDDL()}, cells array<int>, home int, cosine double, is_core boolean"
            assigned = stage(
                vectors.rows.mapInArrow(
                    partial(_assign_cells, centroids, threshold, n_probes), schema
                )
            )
            link_dfs.append(
                _find_links(
                    assigned,
                    centroids,
                    stage,
                    threshold,
                    math.ceil(block_components / vectors.width),
                )
            )
        links = stage(union_by_name(link_dfs))
        components = connected_components_from_edges(
            links.selectExpr("root AS a", "vec_id AS b")
        ).toDF("vec_id", "component")
        degrees = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
        linked = materialize(degrees.join(components, "vec_id"))
    return (
        embeddings.select(col("vec_id").cast("long"))
        .join(linked, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )
