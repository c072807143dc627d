"""Substring deduplication: remove passages that occur in an earlier document, using seed-and-extend matching.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects one anchor per window of words: the n-gram
   with the minimum hash. Identical windows have identical anchors, so no duplicate is missed.
2. Documents are joined on their anchors. Only shared anchors become seeds, which include the context
   words on either side.
3. Each seed is extended in both directions against the anchor's earliest seed. Windows this does not
   cover may still match a later seed, so they are matched by full-window hash. Pairs are never enumerated.
4. Overlapping matches are merged into each document's maximal repeats.

To handle skew, a frequent anchor is split across tasks and its earliest seed is replicated to each.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    exists,
    explode,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from carefold.llm.arrays import (
    from_binary,
    numbers,
    sizes_to_offsets,
    sizes_to_segment_ids,
    apply_text_udf,
    ranges,
    run_offsets,
    iter_text_chunks,
    to_binary,
    rebatch_by_group,
)
from carefold.llm.words import (
    WORD_PATTERN,
    combine,
    count_words,
    deduplicate_texts,
    select_id_and_text,
    rolling_hashes,
    split_words,
)
from carefold.operators.pruning import apply_bloom_filter
from carefold.operators.skew import find_rows_with_duplicate_keys, spread
from carefold.runtime.scratch import materialize, staging

_SEED_SCHEMA = (
    "anchor long, part long, copies long, is_divided boolean, doc_id long, version long, start long, lead long,"
    " words binary"
)
_MATCH_SCHEMA = "doc_id long, version long, start long, windows long, unsettled long"
_RESULT_SCHEMA = "struct<n_words: long, n_removed: long, repeats: array<struct<start: long, end: long>>, cut_text: string>"
_MAX_LOCAL_COPIES = 64
_WORD_AND_GAP = re.compile(WORD_PATTERN.encode() + rb"\s*")


@dataclass(frozen=True)
class _MatchLengths:
    window: int
    anchor: int

    @property
    def flank(self) -> int:
        """The maximum number of words a window can extend past its anchor on one side."""
        return self.window - self.anchor


class _Seeds(NamedTuple):
    """Parallel arrays of each seed's text row, anchor, and the word span of all windows that selected the anchor."""

    row: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    lead: np.ndarray
    length: np.ndarray


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    if length == 1:
        return values
    half_minima = _sliding_minimum(values, (length + 1) // 2)
    shift = length // 2
    return np.minimum(half_minima[:-shift], half_minima[shift:])


def _winnow(hashes: np.ndarray, offsets: np.ndarray, lengths: _MatchLengths) -> _Seeds:
    ngram_hashes = rolling_hashes(hashes, lengths.anchor)
    n_windows = np.maximum(np.diff(offsets) - lengths.window + 1, 0)
    starts = ranges(offsets[:-1], n_windows)
    # Pack the position into the low bits, so the minimum also gives its index and the leftmost wins ties.
    packed = (ngram_hashes >> 32 << 32) | np.arange(len(ngram_hashes), dtype=np.uint64)
    anchor_idx = _sliding_minimum(packed, lengths.flank + 1)[starts].astype(np.uint32)
    bounds = run_offsets(anchor_idx)
    seed_start = starts[bounds[:-1]]
    position = anchor_idx[bounds[:-1]]
    row = sizes_to_segment_ids(n_windows)[bounds[:-1]]
    return _Seeds(
        row,
        ngram_hashes[position],
        seed_start,
        position - seed_start,
        np.diff(bounds) + lengths.window - 1,
    )


def _row_scoped_hashes(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Combine each hash with its row index so that hashes only match within a row."""
    return combine(hashes.view(np.uint64), rows.astype(np.uint64))


def _extract_anchors(
    lengths: _MatchLengths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        seeds = _winnow(words.hashes(), words.offsets, lengths)
        _, unique_idx = np.unique(
            _row_scoped_hashes(seeds.row, seeds.anchor), return_index=True
        )
        doc_ids = chunk["doc_id"].take(seeds.row[unique_idx])
        yield pa.record_batch(
            {"anchor": seeds.anchor[unique_idx].view(np.int64), "doc_id": doc_ids}
        )


def _extract_shared_seeds(
    lengths: _MatchLengths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct seeds of each text's ``shared`` anchors. ``copies`` is the number of parts to replicate to."""
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        hashes = words.hashes()
        seeds, window_hashes = _winnow(hashes, words.offsets, lengths), rolling_hashes(
            hashes, lengths.window
        )
        seed_hashes = combine(
            window_hashes[seeds.start],
            window_hashes[seeds.start + seeds.length - lengths.window],
        )
        _, unique_idx = np.unique(
            _row_scoped_hashes(
                seeds.row, _row_scoped_hashes(seeds.length, seed_hashes)
            ),
            return_index=True,
        )

        shared = pa.RecordBatch.from_struct_array(chunk["shared"].flatten())
        anchor, n_parts, part, is_first = numbers(
            shared, "anchor", "parts", "part", "is_first"
        )
        shared_keys = _row_scoped_hashes(
            sizes_to_segment_ids(pc.list_value_length(chunk["shared"]).to_numpy()),
            anchor,
        )
        shared_idx = (
            pc.index_in(
                _row_scoped_hashes(seeds.row, seeds.anchor)[unique_idx],
                pa.array(shared_keys),
            )
            .fill_null(-1)
            .to_numpy()
        )
        unique_idx, shared_idx = (
            unique_idx[shared_idx >= 0],
            shared_idx[shared_idx >= 0],
        )
        shared_seeds = _Seeds(*(field[unique_idx] for field in seeds))
        yield pa.record_batch(
            {
                "anchor": shared_seeds.anchor.view(np.int64),
                "part": np.where(is_first, 0, part)[shared_idx],
                "copies": np.where(is_first, n_parts, 1)[shared_idx],
                "is_divided": n_parts[shared_idx] > 1,
                "doc_id": chunk["doc_id"].take(shared_seeds.row),
                "version": chunk["version"].take(shared_seeds.row),
                "start": shared_seeds.start - words.offsets[shared_seeds.row],
                "lead": shared_seeds.lead,
                "words": to_binary(
                    hashes[ranges(shared_seeds.start, shared_seeds.length)],
                    sizes_to_offsets(shared_seeds.length),
                ),
            }
        )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the leading-axis indices, start and end of each run of true values along the last axis."""
    *leading_indices, edges = np.nonzero(np.diff(mask, prepend=False, append=False))
    return *(index[::2] for index in leading_indices), edges[::2], edges[1::2]


def _extend_seeds(
    lengths: _MatchLengths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows, and ``unsettled`` windows that may occur earlier in another part of their anchor."""
    flank = lengths.flank
    width = lengths.window + lengths.flank
    for seeds, offsets in rebatch_by_group(batches, "anchor", "part"):
        doc_id, start, anchor_offset, is_divided = numbers(
            seeds, "doc_id", "start", "lead", "is_divided"
        )
        words, bounds = from_binary(seeds["words"], np.uint64)
        columns = np.arange(width) - (flank - anchor_offset)[:, None]
        has_word = (columns >= 0) & (columns < np.diff(bounds)[:, None])
        aligned = np.zeros(has_word.shape, dtype=np.uint64)
        aligned[has_word] = words

        earliest = np.repeat(offsets[:-1], np.diff(offsets))
        is_match = (aligned == aligned[earliest]) & has_word & has_word[earliest]
        matches_left = np.logical_and.accumulate(is_match[:, flank::-1], axis=1)[
            :, ::-1
        ]
        matches_right = np.logical_and.accumulate(is_match[:, flank:], axis=1)[
            :, lengths.anchor - 1 :
        ]
        is_covered = matches_left & matches_right
        is_duplicate = is_covered & (doc_id > doc_id[earliest])[:, None]

        rows, shifts = np.nonzero(
            has_word[:, : flank + 1] & has_word[:, lengths.window - 1 :] & ~is_covered
        )
        hashes = rolling_hashes(words, lengths.window)[
            bounds[rows] + columns[rows, shifts]
        ]
        _, group_ids = np.unique(hashes, return_inverse=True)
        min_doc_ids = np.full(len(hashes), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_id[rows])
        is_duplicate[rows, shifts] = doc_id[rows] > min_doc_ids[group_ids]
        is_pending = is_divided[rows] & ~is_duplicate[rows, shifts]

        confirmed = *_find_true_runs(is_duplicate), None
        pending = (
            rows[is_pending],
            shifts[is_pending],
            shifts[is_pending] + 1,
            hashes[is_pending].view(np.int64),
        )
        for row, run_start, run_end, window_hashes in (confirmed, pending):
            yield pa.record_batch(
                {
                    "doc_id": doc_id[row],
                    "version": seeds["version"].take(row),
                    "start": start[row] + columns[row, run_start],
                    "windows": run_end - run_start,
                    "unsettled": (
                        pa.nulls(len(row), pa.int64())
                        if window_hashes is None
                        else window_hashes
                    ),
                }
            )


def _replicate_seeds(
    texts: DataFrame, shared: DataFrame, lengths: _MatchLengths
) -> DataFrame:
    """Replicate each seed to every ``part`` of its anchor that needs it.

    Spark explodes the copies row by row. The seeds of a text with high fan-out are repartitioned first.
    """

    def extract_seeds(routes: DataFrame) -> DataFrame:
        routed_texts = apply_bloom_filter(texts, routes.select("doc_id")).join(
            routes.hint("shuffle_hash"), "doc_id"
        )
        return routed_texts.withColumn("version", xxhash64("text")).mapInArrow(
            partial(_extract_shared_seeds, lengths), _SEED_SCHEMA
        )

    has_high_fanout = exists(
        "shared", lambda route: route.is_first & (route.parts > _MAX_LOCAL_COPIES)
    )
    seeds = extract_seeds(shared.filter(~has_high_fanout))
    if not shared.filter(has_high_fanout).isEmpty():
        seeds = seeds.union(
            spread(extract_seeds(shared.filter(has_high_fanout)), "anchor", "start")
        )
    return seeds.withColumn(
        "part", explode(sequence("part", col("part") + col("copies") - 1))
    ).drop("copies")


def _find_repeated_windows(
    docs: DataFrame, lengths: _MatchLengths, seeds_per_task: int
) -> DataFrame:
    """Return the runs of duplicate windows (``matches``) for each document ``version`` that repeats an earlier document."""
    texts = deduplicate_texts(docs)
    with staging(docs.sparkSession) as stage:
        anchors = stage(
            texts.mapInArrow(
                partial(_extract_anchors, lengths), "anchor long, doc_id long"
            )
        )
        n_parts = ceil(col("group_size") / seeds_per_task)
        route = struct(
            "anchor",
            n_parts.alias("parts"),
            pmod(xxhash64("doc_id"), n_parts).alias("part"),
            (col("doc_id") == col("first")).alias("is_first"),
        )
        min_doc_id = F.min("doc_id").alias("first")
        duplicate_anchors = find_rows_with_duplicate_keys(
            anchors, ["anchor"], "doc_id", min_doc_id
        )
        shared = stage(
            duplicate_anchors.groupBy("doc_id").agg(collect_list(route).alias("shared"))
        )
        seeds = spread(_replicate_seeds(texts, shared, lengths), "anchor", "part")
        seeds = seeds.sortWithinPartitions(
            "anchor", "part", "doc_id", "version", "start"
        )
        candidates = stage(
            seeds.mapInArrow(partial(_extend_seeds, lengths), _MATCH_SCHEMA)
        )
        cross_part_matches = find_rows_with_duplicate_keys(
            candidates.filter("unsettled IS NOT NULL"),
            ["unsettled"],
            "doc_id",
            min_doc_id,
        )
        matches = candidates.filter("unsettled IS NULL").unionByName(
            cross_part_matches.filter("doc_id > first").select(candidates.columns)
        )
        runs = collect_list(struct("start", "windows")).alias("matches")
        return materialize(matches.groupBy("doc_id", "version").agg(runs))


def _build_removal_masks(
    texts: pa.Array, matches: pa.Array, window: int
) -> list[np.ndarray]:
    """Return a mask per text, marking the words in a matched window or in an identical window of the same text."""
    words = split_words(texts)
    rows = sizes_to_segment_ids(words.counts)
    window_hashes = rolling_hashes(words.hashes(), window)
    keys = _row_scoped_hashes(rows[: len(window_hashes)], window_hashes)
    start, n_windows = numbers(
        pa.RecordBatch.from_struct_array(matches.flatten()), "start", "windows"
    )
    matched_idx = ranges(
        np.repeat(words.offsets[:-1], pc.list_value_length(matches).to_numpy()) + start,
        n_windows,
    )
    starts = ranges(words.offsets[:-1], words.counts - window + 1)
    starts = starts[
        pc.is_in(keys[starts], pa.array(keys[matched_idx])).to_numpy(
            zero_copy_only=False
        )
    ]
    window_ends = np.zeros(len(rows), dtype=np.int64)
    window_ends[starts] = starts + window
    return np.split(
        np.maximum.accumulate(window_ends) > np.arange(len(rows)), words.offsets[1:-1]
    )


def _remove_matches(window: int, texts: pa.Array, matches: pa.Array) -> pa.Array:
    results = [
        {"n_words": count, "n_removed": 0, "repeats": []}
        for count in count_words(texts).tolist()
    ]
    rows = np.flatnonzero(matches.is_valid())
    for row, is_removed in zip(
        rows,
        _build_removal_masks(texts.take(rows), matches.take(rows), window),
        strict=False,
    ):
        results[row].update(
            n_removed=is_removed.sum(),
            repeats=list(zip(*_find_true_runs(is_removed), strict=True)),
            cut_text=b"".join(
                compress(_WORD_AND_GAP.findall(texts[row].as_buffer()), ~is_removed)
            ).decode(errors="replace"),
        )
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    fields = {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "repeats": spans_type,
        "cut_text": pa.string(),
    }
    return pa.array(results, pa.struct(fields))


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    anchor_words: int = 12,
    seeds_per_task: int = 1024,
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal ``repeats``
    as word index ranges, and the remaining ``text`` with its whitespace preserved. Other columns
    are ignored. Words are compared without normalisation and always against the original input, so
    the first document to contain a passage keeps every occurrence. Null texts stay null and have no
    words. Rows with a null id never match other rows, and rows that share an id never match each other.

    ``anchor_words`` and ``seeds_per_task`` affect performance only, not the result.
    """
    lengths = _MatchLengths(min_words, min(anchor_words, min_words))
    repeated_windows = _find_repeated_windows(docs, lengths, seeds_per_task)
    return (
        select_id_and_text(docs)
        .withColumn("version", xxhash64("text"))
        .join(repeated_windows.hint("shuffle_hash"), ["doc_id", "version"], "left")
        .withColumn(
            "cut",
            apply_text_udf(
                partial(_remove_matches, min_words), _RESULT_SCHEMA, "text", "matches"
            ),
        )
        .selectExpr(
            "doc_id",
            "cut.n_words",
            "cut.n_removed",
            "cut.repeats",
            "coalesce(cut.cut_text, text) AS text",
        )
    )
