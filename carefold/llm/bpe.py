"""Byte-level BPE encoding and decoding of a corpus, exactly matching the ``tokenizers`` library.

Each task splits a chunk of texts into words and encodes each distinct word once, using speculative encoding
from :mod:`carefold.llm.merge_rules`. There is no shuffle, and executors do not need the vocabulary file.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from carefold.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    ranges,
    release_memory,
    iter_text_chunks,
    to_binary,
)
from carefold.llm.byte_level import read_tokenizer_config, token_bytes, word_offsets
from carefold.llm.merge_rules import NO_TOKEN, MergeRules
from carefold.llm.words import select_id_and_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


class SpeculativeEncoder:
    """Encodes batches of texts using a config loaded by :func:`~carefold.llm.byte_level.read_tokenizer_config`."""

    def __init__(self, tokenizer: str = DEFAULT_TOKENIZER) -> None:
        config = read_tokenizer_config(tokenizer)
        vocabulary = config["model"]["vocab"]
        id_to_bytes = token_bytes(config)
        byte_ids = sorted(
            (i for i in vocabulary.values() if len(id_to_bytes[i]) == 1),
            key=id_to_bytes.__getitem__,
        )
        if len(byte_ids) != 256:
            raise ValueError(f"{tokenizer} lacks a token for some bytes")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self.rules = MergeRules(id_to_bytes, byte_ids, merges)
        self.added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

    def _word_offsets(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return word offsets. An added token (e.g. end-of-text) is one word, and each side is split independently."""
        raw = data.tobytes()
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
        )
        if not self.added or not pattern.search(raw):
            return word_offsets(data, bounds)
        spans = [
            match.span()
            for text_span in pairwise(bounds.tolist())
            for match in pattern.finditer(raw, *text_span)
        ]
        starts, ends = np.array(spans, dtype=np.int64).reshape(-1, 2).T
        offsets = word_offsets(data, np.concatenate([bounds, starts, ends]))
        return offsets[~np.isin(offsets, ranges(starts + 1, ends - starts - 1))]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = from_binary(words, np.uint8)
        tokens = self.rules.encode(data, bounds)
        for word_index in np.flatnonzero(
            pc.is_in(words, pa.array(list(self.added), pa.binary()))
        ):
            tokens[bounds[word_index] : bounds[word_index + 1]] = NO_TOKEN
            tokens[bounds[word_index]] = self.added[words[word_index].as_py()]
        token_starts = np.flatnonzero(tokens != NO_TOKEN)
        return tokens[token_starts].astype(np.int32), np.searchsorted(
            token_starts, bounds
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for null. Texts must be valid UTF-8."""
        data, bounds = from_binary(texts.fill_null(""), np.uint8)
        offsets = self._word_offsets(data, bounds)
        words = to_binary(data, offsets).dictionary_encode()
        ids, id_offsets = from_binary(
            to_binary(*self._encode_words(words.dictionary)).take(words.indices),
            np.int32,
        )
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(offsets, bounds)], ids
        )


def encode_documents(docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text, without truncation, padding or extra tokens.

    Other columns are ignored, and rows with null or duplicate ids are kept. Null or empty text
    produces no ids, invalid UTF-8 is replaced with U+FFFD, and special token strings in the text
    are encoded as those tokens. Merges of equal rank are applied left to right.
    """
    encoder = SpeculativeEncoder(tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": encoder.encode(chunk["text"])}
            )

    texts = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    return texts.mapInArrow(encode_partition, "doc_id long, ids array<int>")


def decode_token_lists(id_to_bytes: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids to a string using the ``id_to_bytes`` lookup."""
    ids = id_lists.flatten().fill_null(NO_TOKEN).to_numpy()
    is_known = (ids >= 0) & (ids < len(id_to_bytes))
    data, offsets = from_binary(id_to_bytes.take(ids[is_known]), np.uint8)
    bounds = sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    text_bytes = to_binary(data, offsets[sizes_to_offsets(is_known)[bounds]])
    try:
        return text_bytes.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [raw.decode(errors="replace") for raw in text_bytes.to_pylist()],
            pa.string(),
        )


def decode_tokens(ids: Column | str, tokenizer: str = DEFAULT_TOKENIZER) -> Column:
    """Decode a column of token id arrays to text, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and truncated
    UTF-8 sequences are replaced with U+FFFD.
    """
    id_to_bytes = pa.array(token_bytes(read_tokenizer_config(tokenizer)), pa.binary())

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        release_memory()
        return decode_token_lists(id_to_bytes, id_lists)

    return decode(ids)
