"""Maximum inner product search using a hash-prefix forest (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Trees are organised into groups. The trees in a group share a hash prefix, which Spark uses to
partition rows and queries. Within a prefix, each task builds its own
:class:`~carefold.llm.prefix_forest.PrefixForest`. An oversized node's rows are split into shards
and its queries into blocks, and every block is searched against every shard.

Recall is calibrated rather than assumed. The prefix length, the number of tree groups and the search
effort within a prefix are tuned on sample queries solved by brute force. Clustered embeddings get
long prefixes and few candidates; small or unstructured tables get short prefixes and many.

Angles approximate inner products only among vectors of similar norm. Rows are therefore indexed in
norm bands, largest first, and a query skips bands whose norms are too small to improve its results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    count_if,
    desc,
    explode,
    hypot,
    inline,
    isnull,
    lit,
    log2,
    pmod,
    rint,
    row_number,
    sequence,
    when,
    xxhash64,
)

from carefold.llm.prefix_forest import (
    PrefixForest,
    compute_hash_keys,
    augment_queries,
    augment_vectors,
)
from carefold.llm.vectors import (
    VectorTable,
    as_matrix,
    normalise_rows,
    stage_valid_vectors,
)
from carefold.operators.rows import create_literal_df, union_by_name
from carefold.operators.skew import find_rows_with_duplicate_keys, spread
from carefold.runtime.scratch import Stage, materialize, staging

_SHARD_COMPONENTS = 1 << 23
_QUERIES_PER_BATCH = 1024
_CALIBRATION_QUERIES = 64
_TRUNK_CALIBRATION_QUERIES = 256
_MAX_TRUNK_LENGTH = 32
_MAX_TREE_GROUPS = 512
_VISIT_KEY = ("node", "shard", "block")
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_NORM_RATIO = 2
_MIN_BAND_ROWS = 256
_ROUNDING_TOLERANCE = 1e-9


class PrefixPartitioning(NamedTuple):
    """The prefix length (``bits``), number of tree groups (``groves``) and expected recall (``reach``) of a partitioning."""

    bits: int
    groves: int
    reach: float


def plan_trunks(
    collision_probs: np.ndarray,
    target_recall: float,
    rows: int,
    queries: int,
    part_rows: int,
    longest: int,
) -> PrefixPartitioning:
    """Choose the partitioning that shuffles the fewest vectors, given each sampled neighbour's per-bit collision probability."""

    def estimate_shuffle_cost(partitioning: PrefixPartitioning) -> int:
        shards, blocks = (
            math.ceil(count / 2**partitioning.bits / part_rows)
            for count in (rows, queries)
        )
        return partitioning.groves * (rows * blocks + queries * shards)

    options = [PrefixPartitioning(0, 1, 1.0)]
    for bits in range(1, longest + 1) if len(collision_probs) else ():
        miss_probs = 1 - collision_probs**bits
        candidates = (
            PrefixPartitioning(
                bits, num_groups, 1 - float(np.mean(miss_probs**num_groups))
            )
            for num_groups in range(1, _MAX_TREE_GROUPS)
        )
        if not (
            feasible := next(
                (
                    partitioning
                    for partitioning in candidates
                    if partitioning.reach >= target_recall
                ),
                None,
            )
        ):
            break
        options.append(feasible)
    return min(options, key=estimate_shuffle_cost)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    k: int
    recall: float
    trees: int
    part_rows: int
    seed: int
    radius: float = 1.0

    def lot(self) -> Column:
        return xxhash64(lit(self.seed), "vec_id")

    def trial_agreement(self, indexed: VectorTable, queries: DataFrame) -> np.ndarray:
        """Return the per-bit hash collision probabilities between a random sample of queries and their true neighbours."""
        sample = queries.orderBy(self.lot()).limit(_TRUNK_CALIBRATION_QUERIES).toArrow()
        if not len(sample) or indexed.count <= self.part_rows:
            return np.empty(0)
        query_ids = sample["vec_id"].to_numpy()
        unit_queries = normalise_rows(as_matrix(sample["embedding"]))

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cosines = unit_queries @ as_matrix(batch["embedding"]).T / self.radius
                top_n = min(self.k + 1, len(batch))
                top_indices = np.argpartition(cosines, -top_n, axis=1)[:, -top_n:]
                scores = np.take_along_axis(cosines, top_indices, axis=1).ravel()
                ids = batch["vec_id"].take(top_indices.ravel())
                yield pa.record_batch(
                    {
                        "query_id": query_ids.repeat(top_n),
                        "vec_id": ids,
                        "score": scores,
                    }
                )

        candidates = indexed.rows.mapInArrow(
            brute_force_search, "query_id long, vec_id long, score double"
        )
        cosines = (
            _select_top_k(candidates.filter("query_id != vec_id"), self.k)
            .toArrow()["score"]
            .to_numpy()
        )
        return 1 - np.arccos(np.clip(np.sort(cosines), -1, 1)) / np.pi

    def _with_nodes(
        self, rows: DataFrame, partitioning: PrefixPartitioning, is_query: bool
    ) -> DataFrame:
        @arrow_udf("array<long>")
        def compute_node_keys(embeddings: pa.Array) -> pa.Array:
            vectors = as_matrix(embeddings)
            points = (
                augment_queries(vectors)
                if is_query
                else augment_vectors(vectors, self.radius)
            )
            shape = (partitioning.groves, points.shape[1], partitioning.bits)
            keys = compute_hash_keys(
                points,
                np.random.default_rng([self.seed, 1]).standard_normal(
                    shape, dtype=np.float32
                ),
            )
            return pa.ListArray.from_arrays(
                np.arange(len(points) + 1) * partitioning.groves, keys.T.ravel()
            )

        return rows.withColumns(
            {
                "nodes": compute_node_keys("embedding"),
                "is_query": lit(is_query),
                "lot": self.lot(),
            }
        )

    def _visit(self, shard: pa.Table, block: pa.Table, recall: float) -> Iterator[dict]:
        forest = PrefixForest(
            shard["vec_id"].to_numpy(),
            as_matrix(shard["embedding"]),
            self.trees,
            self.seed,
        )
        block = block.sort_by("lot")
        ids = block["vec_id"].to_numpy()
        queries = as_matrix(block["embedding"])
        effort = forest.effort_for(
            ids[:_CALIBRATION_QUERIES], queries[:_CALIBRATION_QUERIES], self.k, recall
        )
        for start in range(0, len(ids), _QUERIES_PER_BATCH):
            query_batch = (
                ids[start : start + _QUERIES_PER_BATCH],
                queries[start : start + _QUERIES_PER_BATCH],
            )
            for query_id, query, candidates in zip(
                *query_batch,
                forest.candidates(*query_batch, effort, self.k),
                strict=True,
            ):
                rows, scores = forest.best(query, candidates, self.k)
                yield {
                    "query_id": query_id,
                    "vec_id": forest.ids[rows],
                    "score": scores,
                }

    def run(
        self,
        rows: DataFrame,
        queries: DataFrame,
        partitioning: PrefixPartitioning,
        stage: Stage,
    ) -> DataFrame:
        """Return each query's top ``k`` rows among those that share a hash prefix with it."""
        combined = stage(
            union_by_name(
                [
                    self._with_nodes(rows, partitioning, False),
                    self._with_nodes(queries, partitioning, True),
                ]
            )
        )
        is_query = col("is_query")
        row_counts = {"shards": count_if(~is_query), "blocks": count_if(is_query)}
        members = find_rows_with_duplicate_keys(
            combined.withColumn("node", explode("nodes")).drop("nodes"),
            ["node"],
            "vec_id",
            *(
                ceil(count / self.part_rows).alias(name)
                for name, count in row_counts.items()
            ),
        ).filter("shards > 0 AND blocks > 0")
        for bucket_column, is_bucketed in (("shard", ~is_query), ("block", is_query)):
            assigned_bucket = array(pmod("lot", f"{bucket_column}s"))
            all_buckets = sequence(lit(0), col(f"{bucket_column}s") - 1)
            members = members.withColumn(
                bucket_column,
                explode(when(is_bucketed, assigned_bucket).otherwise(all_buckets)),
            )

        def search_group(group: pa.Table) -> pa.Table:
            shard, block = (
                group.filter(group["is_query"].to_numpy() == side)
                for side in (False, True)
            )
            matches = (
                list(self._visit(shard, block, self.recall / partitioning.reach))
                if len(shard) and len(block)
                else []
            )
            types = {
                "query_id": pa.int64(),
                "vec_id": pa.list_(pa.int64()),
                "score": pa.list_(pa.float64()),
            }
            return pa.Table.from_pylist(matches, pa.schema(types))

        matches = (
            spread(members.drop("group_size", *row_counts), *_VISIT_KEY)
            .groupBy(*_VISIT_KEY)
            .applyInArrow(
                search_group, "query_id long, vec_id array<long>, score array<double>"
            )
            .select("query_id", inline(arrays_zip("vec_id", "score")))
        )
        return _select_top_k(
            matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")),
            self.k,
        )


def _norm() -> Column:
    return aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))


class NormBand(NamedTuple):
    """A band of ``count`` rows with norms between ``low`` and ``high``, inclusive."""

    low: float
    high: float
    count: int


def compute_norm_bands(rows: DataFrame) -> list[NormBand]:
    """Group rows into norm bands, largest first. A band spans at most a factor of two unless it has very few rows.

    Bands are merged from histogram bins of width 0.25 in log2 space. Double precision allows fewer
    than 10,000 such bins.
    """
    norms = rows.select(_norm().alias("norm"))
    bins = (
        norms.groupBy(rint(4 * log2("norm")))
        .agg(F.min("norm"), F.max("norm"), F.count("*"))
        .collect()
    )
    bands = []
    for _, low, high, count in sorted(bins, reverse=True):
        if bands and (
            _NORM_RATIO * low >= bands[-1].high
            or bands[-1].count + count <= _MIN_BAND_ROWS
        ):
            bands[-1] = NormBand(low, bands[-1].high, bands[-1].count + count)
        else:
            bands.append(NormBand(low, high, count))
    return bands


def _search_band(
    search: _NeighbourSearch,
    indexed: VectorTable,
    pending_queries: DataFrame,
    stage: Stage,
) -> DataFrame:
    """Search one norm band, retrying queries that have fewer than ``k`` results with shorter prefixes, down to the empty prefix."""
    collision_probs = search.trial_agreement(indexed, pending_queries)
    max_bits = _MAX_TRUNK_LENGTH
    results = []
    prefix_recall = math.sqrt(search.recall)
    while (
        partitioning := plan_trunks(
            collision_probs,
            prefix_recall,
            indexed.count,
            pending_queries.count(),
            search.part_rows,
            max_bits,
        )
    ).bits:
        matches = stage(search.run(indexed.rows, pending_queries, partitioning, stage))
        completed_ids = matches.filter(col("rank") == search.k).select("query_id")
        results.append(matches.join(completed_ids, "query_id", "left_semi"))
        pending_queries = stage(
            pending_queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        max_bits = partitioning.bits // 2
    return union_by_name(
        [*results, search.run(indexed.rows, pending_queries, partitioning, stage)]
    )


def _search_bands(
    search: _NeighbourSearch,
    indexed: VectorTable,
    pending_queries: DataFrame,
    stage: Stage,
) -> DataFrame:
    top_k = None
    for band in compute_norm_bands(indexed.rows):
        if top_k is not None:
            kth_scores = top_k.filter(col("rank") == search.k).selectExpr(
                "query_id AS vec_id", "score"
            )
            can_improve = isnull("score") | (
                col("score") <= _norm() * band.high * (1 + _ROUNDING_TOLERANCE)
            )
            pending_queries = stage(
                pending_queries.join(kth_scores, "vec_id", "left")
                .filter(can_improve)
                .drop("score")
            )
            if pending_queries.isEmpty():
                break
        band_vectors = VectorTable(
            indexed.rows.filter(_norm().between(band.low, band.high)),
            band.count,
            indexed.width,
        )
        matches = _search_band(
            replace(search, radius=band.high), band_vectors, pending_queries, stage
        )
        top_k = stage(
            matches
            if top_k is None
            else _select_top_k(union_by_name([top_k, matches]), search.k)
        )
    return top_k


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    trees: int = 96,
    shard_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` rows by inner product, as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id. Scores are exact in double precision, ties are broken by the smaller id, and a query
    with fewer than ``k`` candidates returns them all. Both inputs are filtered by
    :func:`stage_valid_vectors`, so duplicate ids count once and an empty input gives an empty
    result. A query is only compared with rows of the same dimension.

    Every row is indexed, using ``trees`` trees per tree group. ``recall`` is the fraction of true
    neighbours that the calibration queries must find: 256 queries for the prefix partitioning, and
    64 in each task. Each shard or block holds at most roughly ``shard_rows`` rows.
    """
    with staging(embeddings.sparkSession) as stage:
        vectors_by_dim = stage_valid_vectors(embeddings, stage)
        queries_by_dim = stage_valid_vectors(queries, stage)
        results = [create_literal_df(embeddings.sparkSession, [], _RESULT_SCHEMA)]
        for dim in sorted(vectors_by_dim.keys() & queries_by_dim.keys()):
            search = _NeighbourSearch(
                k,
                recall,
                trees,
                min(shard_rows, math.ceil(_SHARD_COMPONENTS / dim)),
                seed,
            )
            results.append(
                _search_bands(
                    search, vectors_by_dim[dim], queries_by_dim[dim].rows, stage
                )
            )
        return materialize(union_by_name(results))
