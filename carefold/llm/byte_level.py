"""Byte-level vocabulary loading and pre-tokenization, compatible with the ``tokenizers`` library."""

import json
import os
from collections.abc import Mapping
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

LETTER, NUMBER, OTHER, WHITE_SPACE = range(4)
SPACE = ord(" ")

# A representative character for each non-whitespace character class.
_CHAR_CLASS_EXAMPLES = {LETTER: "a", NUMBER: "1", OTHER: "!"}
# Suffixes that form a single word with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes that the vocabulary maps to code points starting at U+0100.
_UNPRINTABLE = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_LATIN_1_TRANSLATION = dict(enumerate(_UNPRINTABLE, 0x100))

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def read_vocabulary_file(path: str) -> bytes:
    """Read a vocabulary file as bytes. A relative ``path`` is resolved against ``TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def read_tokenizer_config(path: str) -> dict[str, Any]:
    """Load a tokenizer config via :func:`read_vocabulary_file`, rejecting anything but plain byte-level BPE."""
    config = json.loads(read_vocabulary_file(path))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += [model.get(name) for name in _MODEL_OPTIONS]
    options += [
        token[name] for token in config["added_tokens"] for name in _ADDED_TOKEN_OPTIONS
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError(f"{path} does not define plain byte-level BPE")
    return config


def token_bytes(config: Mapping[str, Any]) -> list[bytes]:
    """Return each token's bytes, indexed by id. Unused ids map to empty bytes."""
    vocab = config["model"]["vocab"]
    by_id = {token["id"]: token["content"].encode() for token in config["added_tokens"]}
    by_id |= {
        i: token.translate(_LATIN_1_TRANSLATION).encode("latin-1")
        for token, i in vocab.items()
        if i not in by_id
    }
    return [by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)]


class DecodedCharacters(NamedTuple):
    """Code points (``points``), character classes (``kinds``) and byte ``offsets`` of a decoded text."""

    points: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray


def character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character in valid UTF-8, followed by the final end offset."""
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def decode_characters(data: np.ndarray) -> DecodedCharacters:
    """Decode valid UTF-8 and classify each character.

    What counts as a letter depends on the Unicode version, so each distinct character is
    classified using the library's own pre-tokenizer.
    """
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    counts = np.bincount(code_points)
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    char_classes = np.zeros(len(counts), dtype=np.uint8)
    for code_point in np.flatnonzero(counts).tolist():
        matches = (
            class_id
            for class_id, char in _CHAR_CLASS_EXAMPLES.items()
            if len(split(char + chr(code_point))) == 1
        )
        char_classes[code_point] = next(matches, WHITE_SPACE)
    return DecodedCharacters(
        code_points, char_classes[code_points], character_offsets(data)
    )


def word_offsets(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the words in ``data``, whose texts are delimited by ``bounds``.

    A word is a contraction or a run of characters of the same class. The last whitespace character
    before a word is split from its run, and is attached to that word if it is a plain space.
    """
    code_points, char_classes, offsets = decode_characters(data)
    is_boundary = np.zeros(len(offsets), dtype=bool)
    is_boundary[np.searchsorted(offsets, bounds)] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    before_word = np.flatnonzero(
        (char_classes[:-1] == WHITE_SPACE)
        & (char_classes[1:] != WHITE_SPACE)
        & ~is_boundary[1:-1]
    )
    is_start[before_word] = True
    is_start[before_word[code_points[before_word] == SPACE] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + step]]
            matches = matches[code_points[matches + step] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return offsets[is_start]
