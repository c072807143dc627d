"""Near-duplicate document detection using the Jaccard similarity of word shingles.

Documents with identical shingle sets are linked directly. Distinct sets are passed to
:mod:`carefold.llm.chosen_path` to generate candidate groups. Overlapping groups are merged into
cells so that each text is shuffled about once, and each cell is verified on the full sets. Tasks
emit only connected components, never all pairs. Oversized cells, such as pages generated from one
template, are first split by an exact prefix filter into partitions that no matching pair spans.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bool_or,
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from carefold.llm.arrays import iter_groups, numbers, iter_text_chunks, to_binary
from carefold.llm.chosen_path import ChosenPathForest, find_candidate_groups
from carefold.llm.shingles import (
    SIGNATURE_TOKENS,
    select_prefix_shingles,
    build_shingle_sets,
    compute_minhash_signatures,
    find_similar_set_pairs,
)
from carefold.llm.tiles import TILE_KEYS, grouped, replicate_to_tiles, union_components
from carefold.llm.words import deduplicate_texts, hash_values, select_id_and_text
from carefold.operators.components import connected_components_from_edges
from carefold.operators.rows import union_by_name
from carefold.operators.skew import fully_salted_join, find_rows_with_duplicate_keys
from carefold.runtime.scratch import Stage, materialize, staging

_SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint long, signature binary"
_BLOCK_DOCUMENTS = 512
_POOLED_DOCUMENTS = 4096
_NUM_PIVOTS = 8
_MAX_UNFILTERED_BLOCKS = 3


def _compute_sketches(
    shingle_words: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingle_sets = build_shingle_sets(chunk["text"], shingle_words)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "fingerprint": hash_values(to_binary(*shingle_sets)).view(np.int64),
                "signature": to_binary(
                    compute_minhash_signatures(shingle_sets, seed).ravel(),
                    np.arange(len(chunk) + 1) * SIGNATURE_TOKENS,
                ),
            }
        )


def _assign_cells(groups: DataFrame, stage: Stage) -> DataFrame:
    """Return ``cell, doc_id`` assignments such that every candidate group is fully contained in a cell.

    Groups are pooled by the lowest document id that shares a group with any of their members.
    Groups in a large pool are cheaper to process separately, so they are only merged if
    ``is_crowd`` indicates that they are duplicates.
    """
    propagated = stage(
        groups.withColumn("first", F.min("first").over(Window.partitionBy("doc_id")))
    )
    pooled = stage(
        find_rows_with_duplicate_keys(
            propagated, ["group"], "doc_id", F.min("first").alias("pool")
        ).drop("group_size")
    )
    should_merge = bool_or("is_crowd") | (
        approx_count_distinct("doc_id", 0.2) <= _POOLED_DOCUMENTS
    )
    flagged = find_rows_with_duplicate_keys(
        pooled, ["pool"], "doc_id", should_merge.alias("is_cell")
    )
    return flagged.selectExpr("if(is_cell, pool, group) AS cell", "doc_id").distinct()


def _with_texts(cells: DataFrame, texts: DataFrame, block_bytes: int) -> DataFrame:
    """Add each member's ``text`` and its ``share`` of a block's capacity. This is the only shuffle of the full corpus."""
    block_fraction = greatest(
        octet_length("text") / block_bytes, lit(1 / _BLOCK_DOCUMENTS)
    )
    return texts.join(cells.hint("shuffle_hash"), "doc_id").withColumn(
        "share", block_fraction
    )


def _verify_candidates(
    members: DataFrame, *keys: str, shingle_words: int, threshold: float
) -> DataFrame:
    """Compare full shingle sets within each size-bounded group and add each document's component ``root``.

    If a component contains a pivot, its root is a pivot.
    """
    candidates = members.select(*keys, "doc_id", "share", "blocks", "is_pivot", "text")

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in iter_groups(batches, *keys):
            group = group.sort_by([("is_pivot", "descending"), ("doc_id", "ascending")])
            roots = union_components(
                np.arange(len(group)),
                *find_similar_set_pairs(
                    build_shingle_sets(group["text"], shingle_words), threshold
                ),
            )
            yield group.drop_columns("text").append_column(
                "root", group["doc_id"].take(roots)
            )

    return grouped(candidates, *keys).mapInArrow(
        assign_roots, candidates.drop("text").schema.toNullable().add("root", "long")
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each cell into blocks, replicating a few pivots to every block to link duplicates across blocks."""
    member_hash = xxhash64("cell", "doc_id")
    is_pivot = (col("doc_id") == col("first")) | (
        pmod(xxhash64(member_hash), "group_size") < _NUM_PIVOTS
    )
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_block = array(pmod(member_hash, "blocks"))
    flagged = members.withColumn(
        "is_pivot", is_pivot & (col("share") * _NUM_PIVOTS <= 1)
    )
    return flagged.withColumn(
        "block", explode(when(col("is_pivot"), all_blocks).otherwise(assigned_block))
    )


def _compute_prefixes(
    shingle_words: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's prefix shingles. A cell's blocks share the same pivots, so they agree on which shingles are rare."""
    for group in iter_groups(batches, "cell", "block"):
        is_pivot, block = numbers(group, "is_pivot", "block")
        row_indices, hashes, is_leading = select_prefix_shingles(
            build_shingle_sets(group["text"], shingle_words), is_pivot, threshold
        )
        prefixes = (
            group.select(["cell", "doc_id"])
            .take(row_indices)
            .append_column("shingle", pa.array(hashes.view(np.int64)))
        )
        yield prefixes.append_column("leads", pa.array(is_leading)).filter(
            ~is_pivot[row_indices] | (block[row_indices] == 0)
        )


def _apply_prefix_filter(
    multi_block_rows: DataFrame,
    blocks: DataFrame,
    stage: Stage,
    shingle_words: int,
    threshold: float,
) -> DataFrame:
    """Keep rows that still have a candidate match under :func:`select_prefix_shingles`, and split their cells.

    Each row's ``cell`` is replaced by its partition of that cell. Documents with no shared leading
    shingle cannot match each other. Like already connected documents, they need no comparison with
    each other, so they all get the same ``root``: null.
    """
    texts = grouped(
        blocks.select("cell", "block", "doc_id", "is_pivot", "text"), "cell", "block"
    )
    schema = "cell long, doc_id long, shingle long, leads boolean"
    prefixes = stage(
        texts.mapInArrow(partial(_compute_prefixes, shingle_words, threshold), schema)
    )
    aggregations = F.min("doc_id").alias("first"), bool_or("leads").alias("is_led")
    shared_shingles = find_rows_with_duplicate_keys(
        prefixes, ["shingle", "cell"], "doc_id", *aggregations
    ).filter("is_led")
    edges = stage(
        shared_shingles.groupBy("cell", "doc_id", "first").agg(
            bool_or("leads").alias("leads")
        )
    )
    components = connected_components_from_edges(
        edges.selectExpr(
            "struct(cell, first AS doc_id) AS a", "struct(cell, doc_id) AS b"
        )
    )
    return (
        multi_block_rows.join(
            components.selectExpr("node.*", "xxhash64(component) AS part"),
            ["cell", "doc_id"],
        )
        .join(
            edges.groupBy("cell", "doc_id").agg(bool_or("leads").alias("leads")),
            ["cell", "doc_id"],
        )
        .withColumns({"cell": col("part"), "root": when(col("leads"), col("root"))})
        .select(multi_block_rows.columns)
    )


def _find_cores(multi_block_rows: DataFrame) -> DataFrame:
    """Find multi-block cells that are not yet fully connected. ``core`` is the root of each cell's largest component."""
    component_sizes = multi_block_rows.groupBy("cell", "root").agg(
        F.sum("share").alias("share")
    )
    cells = component_sizes.groupBy("cell").agg(
        max_by("root", struct("share", "root")).alias("core"),
        ceil(F.max("share")).alias("core_blocks"),
        ceil(F.sum("share") - F.max("share")).alias("rim_blocks"),
    )
    return cells.filter("rim_blocks > 0")


def _build_tiles(
    multi_block_rows: DataFrame, cores: DataFrame, members: DataFrame
) -> DataFrame:
    flagged = (
        fully_salted_join(multi_block_rows, cores, ["cell"], "doc_id")
        .groupBy("cell", "whole_cell", "doc_id", "blocks", "core_blocks", "rim_blocks")
        .agg(bool_or(expr("root <=> core")).alias("is_core"))
    )
    with_texts = flagged.join(
        members.withColumnRenamed("cell", "whole_cell"), ["whole_cell", "doc_id"]
    )
    return replicate_to_tiles(with_texts, "doc_id").withColumnRenamed(
        "is_core", "is_pivot"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    forest: ChosenPathForest = ChosenPathForest(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Cluster documents connected by a similarity of at least ``forest.threshold``, marking each cluster's lowest id as kept.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row of ``docs``. Only the ``doc_id``
    and ``text`` columns are read. Full texts are compared as described in :func:`build_shingle_sets`,
    and the threshold is inclusive. Null or blank texts and null ids never match and are kept. Rows
    with the same id share one component, which can be linked through any of their texts. Each task
    compares about twice ``block_bytes`` of text at a time.
    """
    verify = partial(
        _verify_candidates, shingle_words=shingle_words, threshold=forest.threshold
    )
    with staging(docs.sparkSession) as stage:
        sketches = stage(
            select_id_and_text(docs).mapInArrow(
                partial(_compute_sketches, shingle_words, forest.seed), _SKETCH_SCHEMA
            )
        )
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        fingerprints = valid_sketches.select(
            "doc_id", "fingerprint", xxhash64("signature").alias("digest")
        )
        edge_dfs = [
            find_rows_with_duplicate_keys(
                fingerprints,
                ["fingerprint", "digest"],
                "doc_id",
                F.min("doc_id").alias("root"),
            )
        ]

        distinct_sets = stage(
            valid_sketches.groupBy("fingerprint", "signature").agg(
                F.min("doc_id").alias("doc_id")
            )
        )
        cells = _assign_cells(
            find_candidate_groups(distinct_sets.drop("fingerprint"), stage, forest),
            stage,
        )
        members = stage(_with_texts(cells, deduplicate_texts(docs), block_bytes))
        aggregations = ceil(F.sum("share")).alias("blocks"), F.min("doc_id").alias(
            "first"
        )
        blocks = _assign_blocks(
            find_rows_with_duplicate_keys(members, ["cell"], "doc_id", *aggregations)
        )
        edge_dfs.append(stage(verify(blocks, "cell", "block")))
        multi_block_rows = (
            edge_dfs[-1].filter("blocks > 1").withColumn("whole_cell", col("cell"))
        )
        if (
            not multi_block_rows.isEmpty()
            and not (cores := stage(_find_cores(multi_block_rows))).isEmpty()
        ):
            oversized_cells = cores.filter(
                col("rim_blocks") > _MAX_UNFILTERED_BLOCKS
            ).select("cell")
            if not oversized_cells.isEmpty():
                filtered_rows = _apply_prefix_filter(
                    multi_block_rows,
                    blocks.join(oversized_cells, "cell"),
                    stage,
                    shingle_words,
                    forest.threshold,
                )
                multi_block_rows = stage(
                    multi_block_rows.join(
                        oversized_cells, "cell", "left_anti"
                    ).unionByName(filtered_rows)
                )
                cores = stage(_find_cores(multi_block_rows))
            edge_dfs.append(
                verify(_build_tiles(multi_block_rows, cores, members), *TILE_KEYS)
            )

        components = connected_components_from_edges(
            union_by_name(
                edges.selectExpr("root AS a", "doc_id AS b") for edges in edge_dfs
            )
        )
        labelled = sketches.join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        )
        groups = materialize(
            labelled.selectExpr(
                "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
            )
        )
    return groups.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    forest: ChosenPathForest = ChosenPathForest(),
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with all their columns.

    If a kept id has several rows, the one whose text sorts first is retained. All rows with a null id are retained.
    """
    id_counts = (
        find_near_duplicates(docs, shingle_words, forest)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(id_counts.filter("NOT kept OR count > 1"))
    deduplicated = docs.join(
        duplicate_ids.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti"
    )
    repeated_kept_ids = duplicate_ids.filter("kept").select("doc_id")
    if not repeated_kept_ids.isEmpty():
        first_row = min_by(struct("*"), struct("text", to_json(struct("*")))).alias(
            "row"
        )
        representatives = (
            docs.join(repeated_kept_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(first_row)
        )
        deduplicated = deduplicated.unionByName(representatives.select("row.*"))
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))
