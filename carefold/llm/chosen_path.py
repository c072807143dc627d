"""Candidate generation for set similarity joins using chosen-path trees (Christiani, Pagh and Sivertsen, 2018).

Each node samples ``1 / threshold`` signature positions on average and, for each position, partitions
its documents into child nodes by their token there. A pair at the threshold therefore shares one node
per level in expectation, while less similar pairs quickly diverge. A node stops branching when it is
small enough for all-pairs comparison, or when its documents are too similar for a split to shrink it.
Recall decays with depth, so documents that reach deep nodes (e.g. many generated from one template)
are also assigned to a leaf for each token that is rare among them.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    substring,
    xxhash64,
)

from carefold.llm.arrays import (
    from_binary,
    numbers,
    sizes_to_offsets,
    run_offsets,
    rebatch_by_group,
)
from carefold.llm.shingles import SIGNATURE_TOKENS, TOKEN_DTYPE
from carefold.llm.tiles import grouped, union_components
from carefold.operators.rows import union_by_name
from carefold.operators.skew import (
    fully_salted_join,
    find_rows_with_duplicate_keys,
    spread,
)
from carefold.runtime.scratch import Stage

_LEVELS_PER_SHUFFLE = 4
_SIMILARITY_SAMPLE_SIZE = 32
_SIMILARITY_RATIO = 0.9
_MARGIN_STDDEVS = 4


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized so that a pair exactly at ``threshold`` shares a node at ``depth`` with probability ``recall``.

    Recall is higher for more similar pairs and for nodes that stop earlier. ``depth`` does not cap the tree depth.
    """

    threshold: float = 0.8
    recall: float = 0.999
    depth: int = 8
    leaf_size: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    def trees(self) -> int:
        """Return the number of trees needed, based on the probability that every tree misses a pair.

        All trees use the same signature, so they are only independent given the pair's number of matching tokens.
        """
        matches = np.arange(1, SIGNATURE_TOKENS + 1)
        binomial_coeffs = np.array(
            [math.comb(SIGNATURE_TOKENS, k) for k in matches], dtype=float
        )
        pmf = (
            binomial_coeffs
            * self.threshold**matches
            * (1 - self.threshold) ** (SIGNATURE_TOKENS - matches)
        )
        min_branches, p_extra_branch = divmod(1 / self.threshold, 1)
        p_miss = np.zeros(len(matches))
        for _ in range(self.depth):
            p_branch_miss = 1 - matches / SIGNATURE_TOKENS * (1 - p_miss)
            p_miss = p_branch_miss**min_branches * (
                1 - p_extra_branch + p_extra_branch * p_branch_miss
            )
        return bisect_left(
            range(1 << 31),
            True,
            1,
            key=lambda num_trees: pmf @ p_miss**num_trees <= 1 - self.recall,
        )

    def least_agreement(self) -> float:
        """Return a high-probability lower bound on the fraction of matching tokens for pairs at the threshold."""
        stddev = math.sqrt(self.threshold * (1 - self.threshold) / SIGNATURE_TOKENS)
        return self.threshold - _MARGIN_STDDEVS * stddev


def _tokens(signatures: pa.Array) -> np.ndarray:
    return from_binary(signatures, TOKEN_DTYPE)[0].reshape(-1, SIGNATURE_TOKENS)


def _expand_nodes(members: DataFrame, threshold: float) -> DataFrame:
    uniform_draw = shiftrightunsigned(xxhash64("node"), 11) / 2**53
    branch = explode(sequence(lit(1), floor(1 / threshold + uniform_draw).cast("int")))
    position = pmod(xxhash64("node", "branch"), lit(SIGNATURE_TOKENS)).cast("int")
    token = substring(
        "signature", position * TOKEN_DTYPE.itemsize + 1, TOKEN_DTYPE.itemsize
    )
    return (
        members.withColumn("branch", branch)
        .withColumn("node", xxhash64("node", "branch", token))
        .drop("branch")
    )


def _mean_agreement(samples: pa.Array) -> pa.Array:
    tokens, means = _tokens(samples.flatten()), []
    for start, end in pairwise(
        sizes_to_offsets(pc.list_value_length(samples).to_numpy())
    ):
        left, right = np.triu_indices(end - start, 1)
        means.append(
            (tokens[start + left] == tokens[start + right]).mean() if len(left) else 0.0
        )
    return pa.array(means, pa.float64())


def _flag_similar_nodes(
    large: DataFrame, signatures: DataFrame, stage: Stage, threshold: float
) -> DataFrame:
    """Flag members of nodes with high sampled similarity as ``are_alike``. This only selects the search strategy."""
    sample = large.filter(
        pmod(xxhash64("node", "doc_id"), "group_size") < _SIMILARITY_SAMPLE_SIZE
    ).join(signatures, "doc_id")
    is_similar = (
        arrow_udf(_mean_agreement, "double")("sample") >= _SIMILARITY_RATIO * threshold
    )
    nodes = sample.groupBy("node").agg(collect_list("signature").alias("sample"))
    return fully_salted_join(
        large,
        stage(nodes.select("node", is_similar.alias("are_alike"))),
        ["node"],
        "doc_id",
    )


def _rare_token_leaves(signatures: DataFrame, leaf_size: int) -> DataFrame:
    """Build leaves by branching on every position. Tokens in more than ``leaf_size`` documents are left to the trees."""
    positions = spread(signatures, "doc_id").withColumn(
        "at", explode(sequence(lit(0), lit(SIGNATURE_TOKENS - 1)))
    )
    token = substring(
        "signature", col("at") * TOKEN_DTYPE.itemsize + 1, TOKEN_DTYPE.itemsize
    )
    members = positions.select(xxhash64("at", token).alias("node"), "doc_id")
    nodes = find_rows_with_duplicate_keys(
        members, ["node"], "doc_id", F.min("doc_id").alias("first")
    )
    return nodes.filter(col("group_size") <= leaf_size)


def _grow_forest(
    signatures: DataFrame, stage: Stage, forest: ChosenPathForest
) -> DataFrame:
    """Return the members of each terminal ``node``, with its ``group_size`` and minimum document id (``first``)."""
    roots = explode(
        array(
            *(xxhash64(lit(forest.seed), lit(tree)) for tree in range(forest.trees()))
        )
    )
    members = spread(signatures, "doc_id").withColumn("node", roots)
    terminal_nodes = []
    for depth in count(_LEVELS_PER_SHUFFLE, _LEVELS_PER_SHUFFLE):
        for _ in range(_LEVELS_PER_SHUFFLE):
            members = _expand_nodes(members, forest.threshold)
        min_doc_id = F.min("doc_id").alias("first")
        nodes = stage(
            find_rows_with_duplicate_keys(
                members.select("node", "doc_id"), ["node"], "doc_id", min_doc_id
            )
        )
        terminal_nodes.append(nodes.filter(col("group_size") <= forest.leaf_size))
        large_nodes = nodes.filter(col("group_size") > forest.leaf_size)
        if large_nodes.isEmpty():
            return union_by_name(terminal_nodes)
        large_nodes = _flag_similar_nodes(
            large_nodes, signatures, stage, forest.threshold
        )
        terminal_nodes.append(large_nodes.filter("are_alike").drop("are_alike"))
        frontier = large_nodes.filter("NOT are_alike").select("node", "doc_id")
        if frontier.isEmpty():
            return union_by_name(terminal_nodes)
        if depth - _LEVELS_PER_SHUFFLE < forest.depth <= depth:
            terminal_nodes.append(
                stage(
                    _rare_token_leaves(
                        signatures.join(frontier, "doc_id", "left_semi"),
                        forest.leaf_size,
                    )
                )
            )
        members = frontier.join(signatures, "doc_id")


def _compare_leaves(
    least_agreement: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all signatures within each leaf, and yield the connected components of matching documents."""
    for rows, offsets in rebatch_by_group(batches, "leaf"):
        (ids,), tokens = numbers(rows, "doc_id"), _tokens(rows["signature"])
        leaf_ends = np.repeat(offsets[1:], np.diff(offsets))
        roots = left = np.arange(len(ids))
        for shift in range(1, np.diff(offsets).max()):
            left = left[left + shift < leaf_ends[left]]
            unmerged = left[roots[left] != roots[left + shift]]
            matched = unmerged[
                (tokens[unmerged] == tokens[unmerged + shift]).mean(axis=1)
                >= least_agreement
            ]
            roots = union_components(roots, matched, matched + shift)
        order = np.lexsort((ids, roots))
        bounds = run_offsets(roots[order])
        yield pa.record_batch(
            {
                "ids": pa.ListArray.from_arrays(bounds, ids[order]).filter(
                    np.diff(bounds) > 1
                )
            }
        )


def find_candidate_groups(
    signatures: DataFrame, stage: Stage, forest: ChosenPathForest
) -> DataFrame:
    """Return overlapping candidate groups covering the similar pairs in ``signatures`` (``doc_id, signature``).

    Each row assigns a ``doc_id`` to a ``group`` whose minimum id is ``first``. A group comes either
    from a leaf or, if ``is_crowd``, from an arbitrarily large node of similar documents. Leaves and
    their groups are deduplicated when multiple paths reach them.
    """
    nodes = _grow_forest(signatures, stage, forest)
    is_leaf = col("group_size") <= forest.leaf_size
    leaves = (
        nodes.filter(is_leaf)
        .groupBy("node")
        .agg(sort_array(collect_list("doc_id")).alias("ids"))
    )
    distinct_leaves = (
        leaves.select("ids").distinct().selectExpr("xxhash64(ids) AS leaf", "ids")
    )
    members = distinct_leaves.selectExpr("leaf", "explode(ids) AS doc_id").join(
        signatures, "doc_id"
    )
    groups = grouped(members, "leaf").mapInArrow(
        partial(_compare_leaves, forest.least_agreement()), "ids array<long>"
    )
    leaf_groups = groups.distinct().selectExpr(
        "xxhash64(ids) AS group", "ids[0] AS first", "ids"
    )
    large_groups = nodes.filter(~is_leaf).selectExpr(
        "node AS group", "first", "doc_id", "TRUE AS is_crowd"
    )
    return leaf_groups.selectExpr(
        "group", "first", "explode(ids) AS doc_id", "FALSE AS is_crowd"
    ).unionByName(large_groups)
