"""Tiled pairwise comparison of the rows in a cell of any size.

A cell's rows are hash-partitioned into blocks of bounded size, and a tile is a pair of blocks. Rows
marked ``is_core`` are already known to be in the same group, so core blocks are never paired with each
other. This keeps the cost linear in the size of a large duplicate group. Non-core rows go in rim blocks.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from carefold.operators.skew import spread
from carefold.operators.totals import sum_if

TILE_KEYS = ("cell", "low_block", "high_block")


def block_counts(row_weight: Column) -> list[Column]:
    """Return aggregate expressions for a cell's ``rim_blocks`` and ``core_blocks``.

    ``row_weight`` is the fraction of a block that each row occupies.
    """
    is_core = col("is_core")
    return [
        ceil(sum_if(~is_core, row_weight)).alias("rim_blocks"),
        ceil(sum_if(is_core, row_weight)).alias("core_blocks"),
    ]


def replicate_to_tiles(df: DataFrame, id_column: str) -> DataFrame:
    """Assign each row a ``block`` and replicate it to every tile of that block, identified by ``TILE_KEYS``.

    Each row must include its cell's :func:`block_counts` columns.
    """
    is_core = col("is_core")
    n_rim = col("rim_blocks")
    n_core = col("core_blocks")
    id_hash = xxhash64(id_column)
    n_partners = when(is_core, n_rim).otherwise(n_rim + n_core)
    return (
        df.filter(n_rim > 0)
        .withColumn(
            "block",
            when(is_core, n_rim + pmod(id_hash, n_core)).otherwise(
                pmod(id_hash, n_rim)
            ),
        )
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("partner", "rim_blocks", "core_blocks")
    )


def grouped(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort by ``keys`` so that each bounded-size group is contiguous within one partition."""
    return spread(df, *keys).sortWithinPartitions(*keys)


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component after adding edges to a union-find forest.

    ``roots`` is the initial forest, and the edges connect ``src`` to ``dst`` elementwise.
    """
    roots = roots.copy()
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
