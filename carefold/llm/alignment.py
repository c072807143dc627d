"""Token alignment between two tokenizers, A and B, applied to the same texts.

Token boundaries shared by both tokenizers split a text into alignment groups. A link is a pair of
tokens whose byte spans overlap. Link counts over a corpus identify the best A token for each B
token, which is needed to transfer embeddings or teacher logits between vocabularies.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from carefold.llm.arrays import (
    from_binary,
    limit_arrow_batch_size,
    numbers,
    sizes_to_offsets,
    apply_text_udf,
    run_offsets,
    iter_text_chunks,
    to_binary,
)
from carefold.llm.byte_level import (
    SPACE,
    WHITE_SPACE,
    decode_characters,
    read_tokenizer_config,
    read_vocabulary_file,
)
from carefold.llm.token_spans import (
    TOKEN_DTYPE,
    ByteLevelSpans,
    SentencePieceSpans,
    exact_spans,
    unpack_tokens,
    word_spans,
)
from carefold.llm.words import select_id_and_text
from carefold.runtime.scratch import materialize, staging

MAX_COMMON_PAIRS = 1 << 19
"""Maximum number of id pairs whose counts are copied to every task, at 17 bytes per pair."""

TOKEN_COLUMNS = ("a_tokens", "b_tokens")

_ALIGNMENT_SCHEMA = "a_tokens binary, b_tokens binary, n_a long, n_b long, n_groups long, n_links long, groups string"
_CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 1 << 16
_REMEMBERED_BYTES = 48 << 20
_ID_BITS = 32
# Delimiters in the serialized groups: between ids, between sides, between groups, and after the last id.
_SEPARATORS = (",", "|", ";", "")


class TokenLinks(NamedTuple):
    """Links in text order: token indices ``a`` and ``b``, and an ``ends_group`` flag on each group's last link."""

    a: np.ndarray
    b: np.ndarray
    ends_group: np.ndarray


def find_links(a_widths: np.ndarray, b_widths: np.ndarray) -> TokenLinks:
    """Return the links between two token sequences covering the same bytes, one per distinct token end offset."""
    ends_a, ends_b = np.zeros((2, a_widths.sum() + 1), dtype=bool)
    ends_a[a_widths.cumsum()] = ends_b[b_widths.cumsum()] = True
    boundaries = np.flatnonzero(ends_a | ends_b)
    ends_a = ends_a[boundaries]
    ends_b = ends_b[boundaries]
    return TokenLinks(
        sizes_to_offsets(ends_a)[:-1], sizes_to_offsets(ends_b)[:-1], ends_a & ends_b
    )


class TokenAligner:
    """Aligns the tokens of two tokenizers over batches of texts.

    Computing spans is slow and words repeat. If both tokenizers end a token before every space
    that follows a word, texts are split at those spaces and the spans of recent words are cached.
    """

    def __init__(self, a_config: str, b_model: bytes) -> None:
        self.sides = ByteLevelSpans(a_config), SentencePieceSpans(b_model)
        self.works_by_word = all(side.cuts_before_spaces for side in self.sides)
        self._known = pa.record_batch(
            dict.fromkeys(["word", "a", "b"], pa.array([], pa.binary()))
        )
        ids = range(max(len(side.spellings) for side in self.sides))
        self._marked_ids = pa.array(
            [f"{token_id}{separator}" for token_id in ids for separator in _SEPARATORS]
        )

    def _word_offsets(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[bounds] = True
        if self.works_by_word:
            code_points, char_classes, offsets = decode_characters(data)
            spaces = offsets[1:-1][
                (code_points[1:] == SPACE) & (char_classes[:-1] != WHITE_SPACE)
            ]
            # Keep a text's trailing space with the preceding word, since B emits no token for a lone space.
            is_boundary[spaces[~is_boundary[spaces + 1]]] = True
        return np.flatnonzero(is_boundary)

    def _spans_of(self, words: pa.Array) -> pa.RecordBatch:
        """Return the ``a`` and ``b`` tokens for distinct ``words``, tokenizing only the cache misses."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._known = self._known[: len(self._known) // 2]
        cache_indices = (
            pc.index_in(words, self._known["word"]).fill_null(-1).to_numpy().copy()
        )
        misses = words.filter(cache_indices < 0)
        cache_batches = [self._known]
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        compute_spans = word_spans if self.works_by_word else exact_spans
        _, starts = np.unique(
            sizes_to_offsets(pc.binary_length(misses).to_numpy())[:-1] // _BATCH_BYTES,
            return_index=True,
        )
        for start, end in pairwise([*starts, len(misses)]):
            word_batch = misses[start:end]
            a, b = (compute_spans(side, word_batch) for side in self.sides)
            cache_batches.append(pa.record_batch({"word": word_batch, "a": a, "b": b}))
        self._known = pa.concat_batches(cache_batches)
        return self._known.take(cache_indices)

    def _tokens(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a flat ``TOKEN_DTYPE`` array and its per-text offsets for each tokenizer."""
        prefixed = pc.binary_join_element_wise(
            pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
        )
        data, bounds = from_binary(prefixed.fill_null(""), np.uint8)
        offsets = self._word_offsets(data, bounds)
        words = to_binary(data, offsets).dictionary_encode()
        first_words = np.searchsorted(offsets, bounds)
        spans = self._spans_of(words.dictionary)
        codes = words.indices.to_numpy()

        is_invalid_word = pc.or_(
            pc.equal(spans["a"], b""), pc.equal(spans["b"], b"")
        ).to_numpy(zero_copy_only=False)
        is_valid_text = (
            np.diff(sizes_to_offsets(is_invalid_word[codes])[first_words]) == 0
        )
        counts = np.diff(first_words)
        for side in ("a", "b"):
            tokens, token_offsets = from_binary(
                spans[side].take(codes[np.repeat(is_valid_text, counts)]), TOKEN_DTYPE
            )
            yield tokens, token_offsets[sizes_to_offsets(counts * is_valid_text)]

    def _listed(
        self, a: np.ndarray, b: np.ndarray, links: TokenLinks, group_offsets: np.ndarray
    ) -> pa.Array:
        """Serialize each text's alignment groups to a string."""
        a_bounds, b_bounds = (
            np.append(0, side[links.ends_group] + 1) for side in (links.a, links.b)
        )
        bounds = a_bounds + b_bounds
        ids = np.empty(len(a) + len(b), dtype=np.int32)
        ids[np.arange(len(a)) + np.repeat(b_bounds[:-1], np.diff(a_bounds))] = a
        ids[np.arange(len(b)) + np.repeat(a_bounds[1:], np.diff(b_bounds))] = b
        separator_indices = np.zeros_like(ids)
        separator_indices[a_bounds[1:] + b_bounds[:-1] - 1] = _SEPARATORS.index("|")
        separator_indices[bounds[1:] - 1] = _SEPARATORS.index(";")
        separator_indices[bounds[group_offsets[group_offsets > 0]] - 1] = (
            _SEPARATORS.index("")
        )
        data, offsets = from_binary(
            self._marked_ids.take(ids * len(_SEPARATORS) + separator_indices), np.uint8
        )
        return to_binary(data, offsets[bounds[group_offsets]]).cast(pa.string())

    def align(self, texts: pa.Array) -> pa.RecordBatch:
        """Compute the alignment columns of :func:`align_tokens`. Texts must be valid UTF-8."""
        (a, a_offsets), (b, b_offsets) = self._tokens(texts.cast(pa.string()))
        (a_ids, a_widths), (b_ids, b_widths) = unpack_tokens(a), unpack_tokens(b)
        links = find_links(a_widths, b_widths)
        link_offsets = np.searchsorted(links.a, a_offsets)
        group_offsets = sizes_to_offsets(links.ends_group)[link_offsets]
        return pa.record_batch(
            {
                "a_tokens": to_binary(a, a_offsets),
                "b_tokens": to_binary(b, b_offsets),
                "n_a": np.diff(a_offsets),
                "n_b": np.diff(b_offsets),
                "n_groups": np.diff(group_offsets),
                "n_links": np.diff(link_offsets),
                "groups": self._listed(a_ids, b_ids, links, group_offsets),
            }
        )


def align_tokens(
    docs: DataFrame,
    a_tokenizer: str = "byte_bpe_50k.json",
    b_tokenizer: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Align byte-level BPE (A) and SentencePiece (B) tokens over each row's full text, prefixed with a space.

    Returns ``doc_id``; ``a_tokens`` and ``b_tokens``, which :func:`token_spans` unpacks; ``n_a``,
    ``n_b``, ``n_groups`` and ``n_links``; and ``groups``, the ids serialized as ``a1,a2|b1;a3|b2,b3``.
    Relative paths are resolved against ``TOKENIZER_DIR``.

    A text gets no tokens and zero counts if it is null or empty, or does not round-trip through both
    tokenizers (e.g. it contains U+2581). Special token strings are treated as plain text, and invalid
    UTF-8 is replaced with U+FFFD. Other columns are ignored. Rows with null or duplicate ids are kept.
    """
    a_config = json.dumps(read_tokenizer_config(a_tokenizer))
    b_model = read_vocabulary_file(b_tokenizer)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            aligner = aligner or TokenAligner(a_config, b_model)
            yield aligner.align(chunk["text"]).add_column(0, "doc_id", chunk["doc_id"])

    texts = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    return texts.mapInArrow(align_partition, f"doc_id long, {_ALIGNMENT_SCHEMA}")


def token_spans(tokens: Column | str) -> Column:
    """Unpack a token column into an array of ``id, start, end``, with byte offsets into the space-prefixed text."""

    def unpack(packed: pa.Array) -> pa.Array:
        values, offsets = from_binary(packed.fill_null(b""), TOKEN_DTYPE)
        ids, widths = unpack_tokens(values)
        ends = widths.cumsum() - np.repeat(
            sizes_to_offsets(widths)[offsets[:-1]], np.diff(offsets)
        )
        spans = pa.StructArray.from_arrays(
            [ids.astype(np.int32), ends - widths, ends], ["id", "start", "end"]
        )
        return pa.ListArray.from_arrays(offsets, spans)

    return apply_text_udf(
        unpack, "array<struct<id: int, start: long, end: long>>", tokens
    )


def _pack_linked_pairs(aligned: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's id pair packed into one int64, and the per-row offsets into that array."""
    (a, a_offsets), (b, _) = (
        from_binary(aligned[name], TOKEN_DTYPE) for name in TOKEN_COLUMNS
    )
    (a_ids, a_widths), (b_ids, b_widths) = unpack_tokens(a), unpack_tokens(b)
    links = find_links(a_widths, b_widths)
    return a_ids[links.a].astype(np.int64) << _ID_BITS | b_ids[
        links.b
    ], np.searchsorted(links.a, a_offsets)


def count_links(aligned: DataFrame) -> DataFrame:
    """Return the link ``count`` for each ``a_id, b_id`` pair in the output of :func:`align_tokens`.

    ``is_best`` flags the most frequent pair for each B id, including ties. Counts are pre-aggregated
    before the shuffle, and each B id has at most one row per A id.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = np.sort(_pack_linked_pairs(batch)[0])
            runs = run_offsets(pairs)
            a_ids, b_ids = np.divmod(pairs[runs[:-1]], 1 << _ID_BITS)
            yield pa.record_batch(
                {"a_id": a_ids, "b_id": b_ids, "count": np.diff(runs)}
            )

    limit_arrow_batch_size(aligned.sparkSession)
    partial_counts = aligned.select(*TOKEN_COLUMNS).mapInArrow(
        count_pairs, "a_id long, b_id long, count long"
    )
    counts = partial_counts.groupBy("b_id", "a_id").agg(F.sum("count").alias("count"))
    return counts.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def _score_common_pairs(
    common: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score each row's links against the ``common`` lookup table, and collect unmatched pairs in ``_rare``."""
    counts, is_best = (
        np.append(values, 0) for values in numbers(common, "count", "is_best")
    )
    for batch in batches:
        pairs, offsets = _pack_linked_pairs(batch)
        indices = pc.index_in(pairs, common["pair"]).fill_null(len(common)).to_numpy()
        is_rare = indices == len(common)
        yield (
            batch.drop_columns(list(TOKEN_COLUMNS))
            .append_column(
                "n_best", pa.array(np.diff(sizes_to_offsets(is_best[indices])[offsets]))
            )
            .append_column(
                "count_sum",
                pa.array(np.diff(sizes_to_offsets(counts[indices])[offsets])),
            )
            .append_column(
                "_rare",
                pa.ListArray.from_arrays(
                    sizes_to_offsets(is_rare)[offsets], pairs[is_rare]
                ),
            )
        )


def score_link_support(
    aligned: DataFrame, counts: DataFrame, common_pairs: int = MAX_COMMON_PAIRS
) -> DataFrame:
    """Replace the token columns from :func:`align_tokens` with link frequency scores based on ``counts``.

    ``n_best`` is the number of a row's links that :func:`count_links` flags as ``is_best``, and
    ``count_sum`` sums the counts of all its links. Pairs missing from ``counts`` contribute zero.

    The ``common_pairs`` most frequent pairs are looked up map-side. Only the remaining pairs are
    joined, which keeps hot keys out of the join. ``common_pairs`` does not affect the result.
    """
    limit_arrow_batch_size(aligned.sparkSession)
    with staging(aligned.sparkSession) as stage:
        counts = stage(
            counts.selectExpr(
                f"shiftleft(a_id, {_ID_BITS}) + b_id AS pair", "count", "is_best"
            )
        )
        common = (
            counts.orderBy(desc("count"), "pair")
            .limit(common_pairs)
            .toArrow()
            .combine_chunks()
        )
        aligned = aligned.drop("n_best", "count_sum", "_rare", "_row")
        passthrough = aligned.drop(*TOKEN_COLUMNS)
        schema = f"{passthrough.schema.toNullable().toDDL()}, n_best long, count_sum long, _rare array<long>"
        scored = aligned.mapInArrow(partial(_score_common_pairs, common), schema)
        scored = stage(scored.withColumn("_row", monotonically_increasing_id()))
        rare_scores = (
            scored.select("_row", explode("_rare").alias("pair"))
            .join(counts, "pair")
            .groupBy("_row")
            .agg(
                struct(
                    count_if("is_best").alias("n_best"),
                    F.sum("count").alias("count_sum"),
                ).alias("_rare")
            )
        )
        totals = {
            name: col(name) + zeroifnull(col("_rare")[name])
            for name in ("n_best", "count_sum")
        }
        return materialize(
            scored.drop("_rare")
            .join(rare_scores, "_row", "left")
            .withColumns(totals)
            .drop("_row", "_rare")
        )
