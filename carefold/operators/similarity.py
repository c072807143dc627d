"""An exact edit-distance self-join that uses blocking to avoid all-pairs comparison within a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    when,
    xxhash64,
)

from carefold.operators.skew import spread
from carefold.runtime.scratch import materialize

HOT_BLOCK_THRESHOLD = 1024
"""Maximum number of texts sharing a segment that are compared directly. Larger blocks use deletion variants."""

Placement = tuple[int, int, int]


def _placements(max_edits: int) -> list[Placement]:
    """List where a similar text's segments can occur in a text, as (length difference, segment index, shift).

    See Li, Deng, Wang and Feng, "Pass-Join: a partition-based method for similarity joins", 2011.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _block_by_segments(
    texts: DataFrame, placements: Sequence[Placement], num_segments: int
) -> DataFrame:
    structs_sql = ", ".join(
        f"struct({a} AS longer_by, {b} AS piece, {c} AS moved_by)"
        for a, b, c in placements
    )
    length = col("size") - col("longer_by")
    start, stop = (
        (length * (col("piece") + offset) / num_segments).cast("int")
        for offset in (0, 1)
    )
    segment_text = substring("text", start + col("moved_by") + 1, stop - start)
    exploded = texts.select("*", expr(f"inline(array({structs_sql}))"))
    return exploded.select(
        *texts.columns, xxhash64("group", length, "piece", segment_text).alias("block")
    )


def _block_by_deletions(texts: DataFrame, max_edits: int) -> DataFrame:
    variants = texts.withColumns({"rest": col("text"), "position": lit(1)})
    for _ in range(max_edits):
        # Deleting past the end is a no-op, which keeps the variants with fewer deletions.
        positions = explode(sequence("position", F.length("rest") + 1))
        shortened = overlay("rest", lit(""), "position", 1)
        variants = variants.withColumn("position", positions).withColumn(
            "rest", shortened
        )
    return variants.select(*texts.columns, xxhash64("group", "rest").alias("block"))


def _with_length_and_parity(texts: DataFrame) -> DataFrame:
    """Add each text's length and a parity bit mask of the characters that occur an odd number of times."""
    parity = "aggregate(split(text, ''), 0L, (bits, letter) -> bits ^ shiftleft(1L, ascii(letter)))"
    return texts.selectExpr(
        "group", "text", "length(text) AS size", f"{parity} AS parity"
    )


def _verify_candidate_pairs(
    longer: DataFrame, shorter: DataFrame, max_edits: int
) -> DataFrame:
    other_texts = shorter.withColumnsRenamed(
        {"text": "other", "size": "other_size", "parity": "other_parity"}
    )
    # An edit flips at most two parity bits, which rules out most pairs before the expensive Levenshtein call.
    is_candidate = expr(
        f"bit_count(parity ^ other_parity) <= {2 * max_edits} AND (size > other_size OR size = other_size AND text > other)"
    )
    # Force a sort-merge join: Spark's size estimates ignore that both sides were exploded, so broadcasting is unsafe.
    return (
        longer.join(other_texts.hint("merge"), ["block", "group"])
        .select(
            "group",
            least("text", "other").alias("text_a"),
            greatest("text", "other").alias("text_b"),
            when(is_candidate, levenshtein("text", "other", max_edits)).alias(
                "distance"
            ),
        )
        .filter("distance > 0")
    )


def edit_distance_self_join(
    texts: DataFrame, max_edits: int, hot_block_threshold: int = HOT_BLOCK_THRESHOLD
) -> DataFrame:
    """Return all pairs of distinct texts in the same group with an edit distance of at most ``max_edits``.

    ``texts`` must have distinct rows of ``group`` and ``text``. The result has ``group``, ``text_a``,
    ``text_b`` and ``distance``, where ``text_a < text_b``.

    If a text is split into ``max_edits + 1`` segments, at least one appears unchanged in any match,
    so only texts that share a segment are compared. Hot blocks, such as a common given name, are
    matched by symmetric deletion instead: similar texts become equal after deleting up to
    ``max_edits`` characters from each, and few texts can share a deletion variant.
    """
    texts = materialize(_with_length_and_parity(texts))
    num_segments = max_edits + 1
    index_df = _block_by_segments(
        texts, [(0, segment, 0) for segment in range(num_segments)], num_segments
    )
    probe_df = _block_by_segments(texts, _placements(max_edits), num_segments)
    hot_blocks = materialize(
        index_df.groupBy("block").count().filter(col("count") > hot_block_threshold)
    )
    pairs = _verify_candidate_pairs(
        probe_df, index_df.join(hot_blocks, "block", "left_anti"), max_edits
    )
    if not hot_blocks.isEmpty():
        hot_block_texts = (
            probe_df.join(hot_blocks, "block", "left_semi").drop("block").distinct()
        )
        variants = _block_by_deletions(
            spread(hot_block_texts, "group", "text"), max_edits
        )
        pairs = pairs.union(_verify_candidate_pairs(variants, variants, max_edits))
    return pairs.distinct()
