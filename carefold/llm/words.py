"""Word splitting and n-gram hashing. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carefold.llm.arrays import limit_arrow_batch_size, sizes_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The odd multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


class Words(NamedTuple):
    """The flattened words of a batch of texts, dictionary-encoded as ``codes`` into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word of every text."""
        return hash_values(self.vocabulary)[self.codes]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select and cast ``doc_id`` and ``text``, and limit the session's Arrow batch size."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def max_rows_per_id(docs: DataFrame) -> int:
    """Return the maximum row count for any ``doc_id``, including null, without reading the text column."""
    return docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 0


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_id_and_text` and drop nulls and duplicate rows, which would fan out a join on the id.

    Texts are only shuffled if some id occurs more than once.
    """
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    return (texts.distinct() if max_rows_per_id(texts) > 1 else texts).dropna()


def _word_lists(texts: pa.Array) -> pa.ListArray:
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, returning 0 for nulls."""
    return (
        pc.list_value_length(_word_lists(texts))
        .fill_null(0)
        .to_numpy()
        .astype(np.int64)
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts into words. Null and blank texts produce no words."""
    word_lists = _word_lists(texts)
    encoded = word_lists.flatten().dictionary_encode()
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(counts)
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    raw = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned integers."""
    mixed = first * _GOLDEN + second
    mixed ^= mixed >> 32
    mixed *= _SCRAMBLE
    mixed ^= mixed >> 29
    return mixed


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of ``window_size`` values."""
    if window_size == 1:
        return hashes
    half_hashes = rolling_hashes(hashes, (window_size + 1) // 2)
    shift = window_size // 2
    return combine(half_hashes[:-shift], half_hashes[shift:])
