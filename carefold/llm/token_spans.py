"""Compute the exact byte span of each token for ``tokenizers`` and SentencePiece vocabularies.

Both libraries report coarse spans that end on character boundaries. When several tokens share a
character, the boundaries between them are refined using their decoded byte lengths.
"""

import json
from collections.abc import Iterable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carefold.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    sizes_to_segment_ids,
    to_binary,
)
from carefold.llm.byte_level import character_offsets, token_bytes

TOKEN_DTYPE = np.dtype("<u4")
"""A packed token: the id in the high bits and the byte length in the lowest ten bits."""

_WIDTH_BITS = 10
_PHRASE_WORDS = 32
_SPACE_MARK = "▁"
_WINDOW_BYTES = 1 << 16
_OVERLAP_BYTES = 1 << 10
# Distance within which a window edge can affect the word boundaries a tokenizer detects.
_EDGE_BYTES = 32
# Absorbs the required leading space so that it does not merge with the window's first characters.
_WINDOW_LEAD = b" \0"


class CoarseSpans(NamedTuple):
    """Token ``counts``, ``ids`` and byte ``ends`` for a batch of texts. Ends are only reliable where ``is_exact``."""

    counts: np.ndarray
    ids: np.ndarray
    ends: np.ndarray
    is_exact: np.ndarray


def unpack_tokens(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``TOKEN_DTYPE`` values into token ids and byte lengths."""
    return tokens >> _WIDTH_BITS, (tokens & (1 << _WIDTH_BITS) - 1).astype(np.int64)


def _validate_spellings(spellings: Sequence[bytes]) -> pa.Array:
    if len(spellings) >> (32 - _WIDTH_BITS) or max(map(len, spellings)) >> _WIDTH_BITS:
        raise ValueError(
            "a vocabulary must have under four million tokens, each of under 1,024 bytes"
        )
    return pa.array(spellings, pa.binary())


def _flatten_tokens(
    ids: Sequence[Sequence[int]], spans: Iterable[Sequence[tuple[int, int]]]
) -> tuple[np.ndarray, ...]:
    """Return the token count per text and the flattened ids, start offsets and end offsets."""
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    bounds = np.fromiter(
        chain.from_iterable(chain.from_iterable(spans)), np.int64, 2 * counts.sum()
    )
    return (
        counts,
        np.fromiter(chain.from_iterable(ids), np.int64, counts.sum()),
        bounds[::2],
        bounds[1::2],
    )


class ByteLevelSpans:
    """A byte-level BPE tokenizer that treats special token strings as plain text."""

    merges_pairs = True

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self.spellings = _validate_spellings(token_bytes(config))
        self.cuts_before_spaces = all(
            token["special"] for token in config["added_tokens"]
        )
        minimal_config = {
            **config,
            "post_processor": None,
            "padding": None,
            "truncation": None,
        }
        self._tokenizer = Tokenizer.from_str(json.dumps(minimal_config))
        self._tokenizer.encode_special_tokens = True

    def coarse(self, texts: pa.Array) -> CoarseSpans:
        """Build spans from character offsets. A token ends mid-character if the next starts on that character."""
        encodings = [
            self._tokenizer.encode(text.decode(), add_special_tokens=False)
            for text in texts.to_pylist()
        ]
        counts, ids, starts, ends = _flatten_tokens(
            [enc.ids for enc in encodings], (enc.offsets for enc in encodings)
        )
        data, bounds = from_binary(texts, np.uint8)
        offsets = character_offsets(data)
        rows = sizes_to_segment_ids(counts)
        first_char = np.searchsorted(offsets, bounds)[rows]
        is_exact = np.ones(len(ids), dtype=bool)
        is_exact[:-1] = (first_char + starts)[1:] >= (first_char + ends)[:-1]
        return CoarseSpans(
            counts, ids, offsets[first_char + ends] - bounds[rows], is_exact
        )


class SentencePieceSpans:
    """A SentencePiece tokenizer that prepends a space to each text."""

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(self._processor.get_piece_size()))
        pieces = self._processor.id_to_piece(ids)
        self._is_byte = np.array(self._processor.is_byte(ids))
        spellings = [
            (
                bytes([int(piece.strip("<>"), 16)])
                if is_byte
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for piece, is_byte in zip(pieces, self._is_byte, strict=True)
        ]
        self.spellings = _validate_spellings(spellings)
        self.cuts_before_spaces = not any(
            b" " in spelling.lstrip(b" ") for spelling in spellings
        )

    @property
    def merges_pairs(self) -> bool:
        """False for a unigram model, the only type that scores whole encodings and so supports n-best encoding."""
        try:
            self._processor.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return True
        return False

    def coarse(self, texts: pa.Array) -> CoarseSpans:
        """Build spans from piece offsets, which exclude the leading space.

        With byte fallback, the last byte of a character is assigned the character's entire span.
        """
        unprefixed = [text[1:] for text in texts.to_pylist()]
        encodings = self._processor.encode(
            unprefixed, return_type="offset_mapping", return_bytes=True, num_threads=1
        )
        counts, ids, starts, ends = _flatten_tokens(
            [enc["ids"] for enc in encodings], (enc["offsets"] for enc in encodings)
        )
        return CoarseSpans(counts, ids, ends + 1, ~self._is_byte[ids] | (ends > starts))


def exact_spans(
    tokenizer: ByteLevelSpans | SentencePieceSpans, texts: pa.Array
) -> pa.Array:
    """Return the ``TOKEN_DTYPE`` tokens of each space-prefixed binary text, or no tokens if it does not round-trip."""
    counts, ids, ends, is_exact = tokenizer.coarse(texts)
    decoded, offsets = from_binary(tokenizer.spellings.take(ids), np.uint8)
    is_lossless = pc.equal(
        to_binary(decoded, offsets[sizes_to_offsets(counts)]), texts
    ).to_numpy(zero_copy_only=False)
    token_mask = np.repeat(is_lossless, counts)
    counts = counts * is_lossless
    text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() * is_lossless)[
        :-1
    ]

    coarse_bounds = np.append(0, ends[token_mask] + np.repeat(text_starts, counts))
    decoded_bounds = sizes_to_offsets(np.diff(offsets)[token_mask])
    last_exact = np.maximum.accumulate(
        np.arange(len(coarse_bounds)) * np.append(True, is_exact[token_mask])
    )
    bounds = coarse_bounds[last_exact] + decoded_bounds - decoded_bounds[last_exact]
    return to_binary(
        (ids[token_mask] << _WIDTH_BITS | np.diff(bounds)).astype(TOKEN_DTYPE),
        sizes_to_offsets(counts),
    )


def _window_spans(tokenizer: ByteLevelSpans | SentencePieceSpans, word: bytes) -> bytes:
    """Compute :func:`exact_spans` for an oversized word using overlapping windows joined at a shared token.

    BPE produces a token sequence if and only if it produces each adjacent pair, and every pair lies within
    one window. Falls back to encoding the whole word if two windows share no token or one does not round-trip.
    """
    is_char_start = np.append(np.frombuffer(word, np.uint8) & 0xC0 != 0x80, True)

    def encode_window(start: int) -> tuple[np.ndarray, np.ndarray]:
        prefix = _WINDOW_LEAD if start else b""
        end = min(start + _WINDOW_BYTES, len(word))
        text = prefix + word[start : end + is_char_start[end : end + 4].argmax()]
        tokens = from_binary(exact_spans(tokenizer, pa.array([text])), TOKEN_DTYPE)[0]
        return tokens, start - len(prefix) + sizes_to_offsets(unpack_tokens(tokens)[1])

    chunks, (tokens, bounds) = [], encode_window(0)
    while bounds[-1] < len(word):
        start = bounds[
            is_char_start[bounds] & (bounds <= bounds[-1] - _OVERLAP_BYTES)
        ].max(initial=bounds[0])
        next_tokens, next_bounds = encode_window(start)
        _, idx, next_idx = np.intersect1d(
            bounds[:-1] << 32 | tokens,
            next_bounds[:-1] << 32 | next_tokens,
            return_indices=True,
        )
        is_interior = (bounds[idx] >= start + _EDGE_BYTES) & (
            bounds[idx + 1] <= bounds[-1] - _EDGE_BYTES
        )
        if not is_interior.any():
            return exact_spans(tokenizer, pa.array([word]))[0].as_py()
        idx = idx[is_interior][0]
        next_idx = next_idx[is_interior][0]
        chunks.append(tokens[:idx])
        tokens, bounds = next_tokens[next_idx:], next_bounds[next_idx:]
    return np.concatenate([*chunks, tokens]).tobytes()


def word_spans(
    tokenizer: ByteLevelSpans | SentencePieceSpans, words: pa.Array
) -> pa.Array:
    """Compute :func:`exact_spans` for words of any length.

    Oversized words are windowed where possible, as the libraries use about 250 bytes of memory per input byte.
    """
    is_oversized = pc.greater(pc.binary_length(words), _WINDOW_BYTES)
    if not is_oversized.true_count or not tokenizer.merges_pairs:
        return _phrase_spans(tokenizer, words)
    spans = pa.array(
        [
            _window_spans(tokenizer, word)
            for word in words.filter(is_oversized).to_pylist()
        ],
        pa.binary(),
    )
    return pc.replace_with_mask(
        _phrase_spans(tokenizer, pc.if_else(is_oversized, _WINDOW_LEAD, words)),
        is_oversized,
        spans,
    )


def _phrase_spans(
    tokenizer: ByteLevelSpans | SentencePieceSpans, words: pa.Array
) -> pa.Array:
    """Compute :func:`exact_spans` for many short texts, batched into phrases to reduce per-call overhead.

    A word gets the same tokens as it would in isolation unless a token crosses its boundary. Such
    words, and those whose phrase does not round-trip, are re-encoded individually.
    """
    data, bounds = from_binary(words, np.uint8)
    phrase_starts = np.append(np.arange(0, len(words), _PHRASE_WORDS), len(words))
    tokens, offsets = from_binary(
        exact_spans(tokenizer, to_binary(data, bounds[phrase_starts])), TOKEN_DTYPE
    )
    is_lossless = np.repeat(np.diff(offsets) > 0, np.diff(phrase_starts))
    token_bounds = sizes_to_offsets(unpack_tokens(tokens)[1])
    word_bounds = sizes_to_offsets(np.diff(bounds) * is_lossless)
    token_indices = np.searchsorted(token_bounds, word_bounds)
    is_misaligned = token_bounds[token_indices] != word_bounds
    spans = to_binary(tokens, token_indices)
    needs_reencoding = ~is_lossless | is_misaligned[:-1] | is_misaligned[1:]
    if not needs_reencoding.any():
        return spans
    return pc.replace_with_mask(
        spans, needs_reencoding, exact_spans(tokenizer, words.filter(needs_reencoding))
    )
