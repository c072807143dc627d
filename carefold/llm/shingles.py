"""Word shingle sets, MinHash signatures and exact Jaccard similarity."""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carefold.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    run_offsets,
)
from carefold.llm.words import rolling_hashes, split_words

SIGNATURE_TOKENS = 128
TOKEN_DTYPE = np.dtype("<u2")

_MAX_MATRIX_ENTRIES = 1 << 21


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes for each text, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of distinct shingles in each text."""
        return np.diff(self.offsets)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Build the set of word shingles for each full text, lowercasing ASCII letters.

    A text with fewer than ``shingle_words`` words produces one shingle, and a blank text produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    padded_offsets = sizes_to_offsets(words.counts + shingle_words - 1)
    padded = np.zeros(padded_offsets[-1], dtype=np.uint64)
    padded[ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    hashes = rolling_hashes(padded, shingle_words)[ranges(padded_offsets[:-1], counts)]
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    unique_idx = run_offsets(sizes_to_segment_ids(counts), hashes)[:-1]
    return ShingleSets(hashes[unique_idx], np.searchsorted(unique_idx, offsets))


def compute_minhash_signatures(sets: ShingleSets, seed: int) -> np.ndarray:
    """Return one MinHash signature per set. The fraction of matching tokens estimates Jaccard similarity."""
    hashes = sets.hashes.astype(np.uint32)
    is_non_empty = sets.sizes > 0
    starts = sets.offsets[:-1][is_non_empty]
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 32, size=SIGNATURE_TOKENS, dtype=np.uint32
        )
        | 1
    )
    signatures = np.zeros((len(is_non_empty), SIGNATURE_TOKENS), dtype=TOKEN_DTYPE)
    signatures[is_non_empty] = np.column_stack(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )
    return signatures


def find_similar_set_pairs(
    sets: ShingleSets, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of non-empty sets whose exact Jaccard similarity is at least ``threshold``.

    Intersection sizes come from multiplying the membership matrix by its transpose, in chunks of shared shingles.
    """
    n_sets = len(sets.sizes)
    order = np.argsort(sets.hashes)
    doc_freqs = np.diff(run_offsets(sets.hashes[order]))
    rows = sizes_to_segment_ids(sets.sizes)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    columns = sizes_to_segment_ids(doc_freqs[doc_freqs > 1])
    overlap = np.zeros((n_sets, n_sets), dtype=np.int64)
    for start, end in pairwise(run_offsets(columns * n_sets // _MAX_MATRIX_ENTRIES)):
        membership = np.zeros(
            (n_sets, columns[end - 1] - columns[start] + 1), dtype=np.float32
        )
        membership[rows[start:end], columns[start:end] - columns[start]] = 1
        overlap += (membership @ membership.T).astype(np.int64)
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    is_similar = (
        overlap * ratio.denominator
        >= (sets.sizes[:, None] + sets.sizes - overlap) * ratio.numerator
    )
    return np.nonzero(np.triu(is_similar & (overlap > 0), 1))


def select_prefix_shingles(
    sets: ShingleSets, is_sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Select each set's rarest shingles for prefix filtering.

    Returns the row and hash of each shingle in the probing prefix, and whether it is also in the shorter
    indexing prefix. Two sets that meet ``threshold`` share one of these shingles that is in the smaller
    set's indexing prefix (Xiao et al., 2008). This holds for any global ordering; here shingles are
    ordered by document frequency in the sample.
    """
    rows = sizes_to_segment_ids(sets.sizes)
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    sample_hashes = np.sort(sets.hashes[is_sample[rows]])
    doc_freqs = np.searchsorted(
        sample_hashes, sets.hashes, side="right"
    ) - np.searchsorted(sample_hashes, sets.hashes)
    hashes = sets.hashes[np.lexsort((doc_freqs, rows))]
    sizes = sets.sizes[rows]
    remaining = sets.offsets[rows + 1] - np.arange(len(rows))
    in_probe_prefix = remaining * ratio.denominator >= sizes * ratio.numerator
    in_index_prefix = (
        remaining * (ratio.denominator + ratio.numerator) >= sizes * 2 * ratio.numerator
    )
    return (
        rows[in_probe_prefix],
        hashes[in_probe_prefix],
        in_index_prefix[in_probe_prefix],
    )
