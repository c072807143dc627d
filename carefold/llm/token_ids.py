"""Encode full texts as token ids using a ``tokenizers`` vocabulary file."""

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from carefold.llm.arrays import from_binary, to_binary
from carefold.llm.words import Words, split_words

ID_DTYPE = np.dtype("<u4")

_LETTERS = "^[a-zß-öø-ÿ]+$"
_LETTERS_THEN_PUNCTUATION = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[!-&(-/:;?]*$"
_TRAILING_PUNCTUATION = "[!-&(-/:;?]+$"
_STEM_CACHE_SIZE = 400_000

# Byte-level vocabularies map non-printable bytes to characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = {byte: 0x100 + rank for rank, byte in enumerate(_UNPRINTABLE)}

_PROBE_TEXT = " The  QUICK fox,\tit's Été!!\n\nStraße; À propos: aquí (2.5%) ΟΔΟΣ é 汉字 a b zqxjkv... "


def _concat_word_ids(ids: pa.Array, words: Words) -> pa.Array:
    """Concatenate the token ids of each text's words, given the ids of every vocabulary word."""
    values, offsets = from_binary(ids.take(words.codes), ID_DTYPE)
    return to_binary(values, offsets[words.offsets])


class Encoder:
    """Encodes texts without adding special tokens.

    Tokenization is slow and words repeat, so token ids are cached per distinct stem when a probe
    text shows that the tokenizer ignores case and whitespace and splits off punctuation.
    Otherwise, texts are passed to the tokenizer unchanged.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[str, bytes] = {}
        probe = pa.array([_PROBE_TEXT])
        self.works_by_word = self._by_word(probe) == self._whole(probe)

    def _encode(self, text: str) -> bytes:
        return array(
            "I", self.tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._encode(text or "") for text in texts.to_pylist()], pa.binary()
        )

    def _stem_ids(self, stems: pa.Array) -> pa.Array:
        if len(self.known) > _STEM_CACHE_SIZE:
            self.known.clear()
        tokenize = self.tokenizer.model.tokenize
        cache = self.known
        stem_ids = []
        alphabetic_mask = (
            pc.match_substring_regex(stems, _LETTERS)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        for stem, is_alphabetic in zip(
            stems.to_numpy(zero_copy_only=False), alphabetic_mask, strict=True
        ):
            ids = cache.get(stem)
            if ids is None and is_alphabetic:
                byte_chars = (
                    stem
                    if stem.isascii()
                    else stem.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
                )
                ids = cache[stem] = array(
                    "I", [token.id for token in tokenize(byte_chars)]
                ).tobytes()
            elif ids is None:
                ids = cache[stem] = self._encode(stem)
            stem_ids.append(ids)
        return pa.array(stem_ids, pa.binary())

    def _by_word(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), _TRAILING_PUNCTUATION, r" \0"
        )
        is_simple_word = pc.match_substring_regex(
            words.vocabulary, _LETTERS_THEN_PUNCTUATION
        )
        stems = split_words(pc.if_else(is_simple_word, normalised, words.vocabulary))
        return _concat_word_ids(
            _concat_word_ids(self._stem_ids(stems.vocabulary), stems), words
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text. Null texts produce no ids."""
        return from_binary(
            self._by_word(texts) if self.works_by_word else self._whole(texts), ID_DTYPE
        )
