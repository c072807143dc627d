"""Vectorised byte-pair encoding (BPE) using speculative tokenisation and verification.

A token sequence is a word's encoding if and only if every adjacent pair is the encoding of its own
bytes (van Antwerpen and Neubeck, 2024). A cheap greedy longest-match tokenisation can therefore be
verified pair by pair, and only the words that fail verification need to be merged.
The same property allows a word of any length to be merged in small segments.

Words are concatenated in a single byte array. Their tokens are stored in an array of the same length,
each at the position of its first byte.
"""

import heapq
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

from carefold.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, ranges

NO_TOKEN = -1

_ID_BITS = 21
_MISSING_ID = (1 << _ID_BITS) - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Words are processed in lockstep, one token or merge per pass, so they are split into segments of this size.
_STRETCH_BYTES = 64
# Lockstep merging takes one pass per merge; heap merging takes about 200 bytes of memory per input byte.
_IN_STEP_BYTES = 256
_SPANS_PER_BATCH = 2048
_HEAP_BYTES = 1 << 14


class PairHashTable:
    """A hash table from integer pairs to integers, all below ``_MISSING_ID``, with vectorised lookups."""

    def __init__(
        self, firsts: np.ndarray, seconds: np.ndarray, values: np.ndarray
    ) -> None:
        self._bits = (4 * len(values) + 1).bit_length()
        self._slots = np.full(1 << self._bits, -1)
        keys = firsts << _ID_BITS | seconds
        entries = keys << _ID_BITS | values
        slot_indices = self._homes(keys)
        while len(entries):
            is_free = self._slots[slot_indices] < 0
            self._slots[slot_indices[is_free]] = entries[is_free]
            is_pending = self._slots[slot_indices] != entries
            entries = entries[is_pending]
            slot_indices = (slot_indices[is_pending] + 1) % len(self._slots)

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _HASH_MULTIPLIER >> (64 - self._bits)).view(
            np.int64
        )

    def get(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        """Return each pair's value, or ``_MISSING_ID`` if the pair is not in the table."""
        keys = firsts << _ID_BITS | seconds
        slot_indices = self._homes(keys)
        entries = self._slots[slot_indices]
        probing = np.flatnonzero((entries >= 0) & (entries >> _ID_BITS != keys))
        while len(probing):
            slot_indices[probing] += 1
            entries[probing] = candidates = self._slots.take(
                slot_indices[probing], mode="wrap"
            )
            probing = probing[
                (candidates >= 0) & (candidates >> _ID_BITS != keys[probing])
            ]
        return entries & _MISSING_ID


class MergeRules:
    """BPE rules built from ``merges``, a sequence of ``(left_id, right_id, merged_id)`` in rank order.

    ``token_bytes`` maps each token id to its bytes, and ``byte_ids`` maps each single byte to its token id.
    """

    def __init__(
        self,
        token_bytes: Sequence[bytes],
        byte_ids: Sequence[int],
        merges: Sequence[Sequence[int]],
    ) -> None:
        self.byte_ids = np.array(byte_ids)
        self.widths = np.array([len(token) for token in token_bytes])
        self.lefts, self.rights, self.products = (
            np.array(merges, dtype=np.int64).reshape(-1, 3).T.copy()
        )
        merge_ranks = np.arange(len(merges))
        self.made_at = np.full(len(token_bytes), -1)
        self.made_at[self.products] = merge_ranks
        max_input_ranks = np.maximum(
            self.made_at[self.lefts], self.made_at[self.rights]
        )
        if (self.made_at[self.products] != merge_ranks).any() or (
            max_input_ranks >= merge_ranks
        ).any():
            raise ValueError(
                "every token must be made by one merge, before any merge uses it"
            )
        self.ranks = PairHashTable(self.lefts, self.rights, merge_ranks)

        # Never propose an unreachable token, which merging cannot produce even from the token's own bytes.
        reachable = set(byte_ids)
        for (left, right, merged_id), is_valid in zip(
            merges, self._stay_apart(self.lefts, self.rights, merge_ranks), strict=True
        ):
            if is_valid and left in reachable and right in reachable:
                reachable.add(merged_id)
        self.branches, self.node_tokens = _build_trie(
            {token_bytes[token_id]: token_id for token_id in reachable}
        )

    def propose(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Tokenise each segment of each word from left to right by greedy longest match."""
        (starts, ends), tokens = _split_into_segments(word_offsets), np.full(
            len(data), NO_TOKEN
        )
        while len(starts):
            tokens[starts] = self._longest_tokens(data, starts, ends)
            starts = starts + self.widths[tokens[starts]]
            starts, ends = starts[starts < ends], ends[starts < ends]
        return tokens

    def _longest_tokens(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        nodes = data[starts].astype(np.int64)
        longest = self.byte_ids[nodes]
        active = np.arange(len(starts))
        depth = 1
        while len(active):
            positions = starts[active] + depth
            nodes = self.branches.get(nodes, data.take(positions, mode="clip"))
            matched = np.flatnonzero(
                (nodes != _MISSING_ID) & (positions < ends[active])
            )
            active = active[matched]
            nodes = nodes[matched]
            depth = depth + 1
            candidates = self.node_tokens[nodes]
            longest[active] = np.where(
                candidates == NO_TOKEN, longest[active], candidates
            )
        return longest

    def are_compatible(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Return whether encoding each token pair's concatenated bytes produces that same pair."""
        return self._stay_apart(lefts, rights, np.full(len(lefts), _MISSING_ID))

    def _stay_apart(
        self, lefts: np.ndarray, rights: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        """Undo each pair's merges, latest first, and check that no merge across their boundary would apply earlier."""
        is_compatible = np.ones(len(lefts), dtype=bool)
        pair_indices = np.arange(len(lefts))
        while len(pair_indices):
            crosses_boundary = self.ranks.get(lefts, rights) < rank_limits
            is_compatible[pair_indices[crosses_boundary]] = False
            left_ranks = self.made_at[lefts]
            right_ranks = self.made_at[rights]
            pending = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_ranks, right_ranks) >= 0)
            )
            pair_indices = pair_indices[pending]
            left_ranks = left_ranks[pending]
            right_ranks = right_ranks[pending]
            # Equal-rank merges apply leftmost first, so a boundary merge wins a tie only against the right token.
            undo_left = left_ranks > right_ranks
            rank_limits = np.where(undo_left, left_ranks, right_ranks + 1)
            lefts = np.where(undo_left, self.rights[left_ranks], lefts[pending])
            rights = np.where(undo_left, rights[pending], self.lefts[right_ranks])
        return is_compatible

    def failing_words(self, tokens: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words that contain an incompatible pair of adjacent tokens."""
        positions = np.flatnonzero(tokens != NO_TOKEN)
        ids = tokens[positions]
        word_indices = sizes_to_segment_ids(np.diff(word_offsets))[positions]
        pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        return np.flatnonzero(
            np.bincount(
                word_indices[
                    pair_starts[
                        ~self.are_compatible(ids[pair_starts], ids[pair_starts + 1])
                    ]
                ]
            )
        )

    def _merge_in_step(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        tokens: np.ndarray,
    ) -> None:
        """Repeatedly apply each word's leftmost lowest-rank merge and write the results to ``tokens``."""
        positions = ranges(starts, sizes)
        ids, tokens[positions] = self.byte_ids[data[positions]], NO_TOKEN
        while len(ids):
            offsets = sizes_to_offsets(sizes)
            ranks = self.ranks.get(ids, np.roll(ids, -1))
            ranks[offsets[1:] - 1] = _MISSING_ID
            min_ranks, merge_indices = np.divmod(
                np.minimum.reduceat(
                    ranks * len(ids) + np.arange(len(ids)), offsets[:-1]
                ),
                len(ids),
            )
            has_merge = min_ranks != _MISSING_ID
            is_active = np.repeat(has_merge, sizes)
            tokens[positions[~is_active]] = ids[~is_active]
            ids[merge_indices[has_merge]], is_active[merge_indices[has_merge] + 1] = (
                self.products[min_ranks[has_merge]],
                False,
            )
            ids = ids[is_active]
            positions = positions[is_active]
            sizes = sizes[has_merge] - 1

    @cached_property
    def _merge_of(self) -> dict[tuple[int, int], tuple[int, int]]:
        pairs = zip(self.lefts.tolist(), self.rights.tolist(), strict=True)
        return dict(zip(pairs, enumerate(self.products.tolist()), strict=True))

    def _merge_by_queue(self, word: np.ndarray) -> list[int]:
        """Encode one long word, using a priority queue of merges to avoid quadratic cost."""
        tokens = [*self.byte_ids[word].tolist(), NO_TOKEN]
        merge_by_pair = self._merge_of
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        queue = sorted(
            (merge_by_pair[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in merge_by_pair
        )
        while queue:
            merge, pos = heapq.heappop(queue)
            right_pos = next_pos[pos]
            if merge_by_pair.get((tokens[pos], tokens[right_pos])) != merge:
                continue
            tokens[pos], tokens[right_pos] = merge[1], NO_TOKEN
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if merge := merge_by_pair.get((tokens[left], tokens[right])):
                    heapq.heappush(queue, (merge, left))
        return tokens[:-1]

    def _merge_from_left(self, word: np.ndarray) -> np.ndarray:
        """Encode a long word in chunks to keep the heap small, backtracking until each chunk boundary is compatible."""
        tokens = np.full(len(word), NO_TOKEN)

        def find_token_start(max_pos: int) -> int:
            return next(
                (pos for pos in range(max_pos, 0, -1) if tokens[pos] != NO_TOKEN), 0
            )

        for chunk_start in range(0, len(word), _HEAP_BYTES):
            start = chunk_start
            backtrack_bytes = _STRETCH_BYTES
            is_compatible = False
            while not is_compatible:
                start = find_token_start(start - backtrack_bytes)
                backtrack_bytes = 2 * backtrack_bytes
                tokens[start : chunk_start + _HEAP_BYTES] = self._merge_by_queue(
                    word[start : chunk_start + _HEAP_BYTES]
                )
                is_compatible = (
                    not start
                    or self.are_compatible(
                        tokens[[find_token_start(start - 1)]], tokens[[start]]
                    )[0]
                )
        return tokens

    def _merge_spans(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Encode each span independently and write the results to ``tokens``."""
        is_long = ends - starts > _IN_STEP_BYTES
        for start, end in zip(starts[is_long], ends[is_long], strict=True):
            tokens[start:end] = self._merge_from_left(data[start:end])
        short_spans = np.flatnonzero(~is_long)
        for batch in np.split(
            short_spans, range(_SPANS_PER_BATCH, len(short_spans), _SPANS_PER_BATCH)
        ):
            self._merge_in_step(
                data, starts[batch], ends[batch] - starts[batch], tokens
            )

    def merge(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the exact BPE tokens of each word without the speculative pass.

        Segments are merged independently. Where the tokens at a segment boundary are incompatible, a window
        around the boundary is merged again, doubling in size each time, until every boundary is compatible.
        """
        (starts, ends), tokens, radius = (
            _split_into_segments(word_offsets),
            np.full(len(data), NO_TOKEN),
            2,
        )
        while len(starts):
            self._merge_spans(data, starts, ends, tokens)
            token_offsets = np.append(np.flatnonzero(tokens != NO_TOKEN), len(data))
            boundaries = np.searchsorted(
                token_offsets, np.setdiff1d(np.append(starts, ends), word_offsets)
            )
            boundaries = boundaries[
                ~self.are_compatible(
                    tokens[token_offsets[boundaries - 1]],
                    tokens[token_offsets[boundaries]],
                )
            ]
            next_words = np.searchsorted(word_offsets, token_offsets[boundaries])
            starts = np.maximum(
                token_offsets.take(boundaries - radius, mode="clip"),
                word_offsets[next_words - 1],
            )
            ends = np.minimum(
                token_offsets.take(boundaries + radius, mode="clip"),
                word_offsets[next_words],
            )
            overlaps = np.flatnonzero(starts[1:] < ends[:-1])
            starts = np.delete(starts, overlaps + 1)
            ends = np.delete(ends, overlaps)
            radius = 2 * radius
        return tokens

    def encode(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the exact BPE tokens of the words in ``data``, delimited by ``word_offsets``."""
        tokens = self.propose(data, word_offsets)
        failed_words = self.failing_words(tokens, word_offsets)
        sizes = np.diff(word_offsets)[failed_words]
        positions = ranges(word_offsets[failed_words], sizes)
        tokens[positions] = self.merge(data[positions], sizes_to_offsets(sizes))
        return tokens


def _split_into_segments(word_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split words into segments of at most ``_STRETCH_BYTES`` and return their start and end offsets."""
    segment_counts = -(-np.diff(word_offsets) // _STRETCH_BYTES)
    word_indices = sizes_to_segment_ids(segment_counts)
    starts = (
        word_offsets[word_indices]
        + ranges(np.zeros_like(segment_counts), segment_counts) * _STRETCH_BYTES
    )
    return starts, np.minimum(starts + _STRETCH_BYTES, word_offsets[word_indices + 1])


def _build_trie(tokens: dict[bytes, int]) -> tuple[PairHashTable, np.ndarray]:
    """Build the ``(node, byte) -> child`` table and the token ending at each node. Nodes 0-255 are the single bytes."""
    prefixes = sorted(
        {token[:size] for token in tokens for size in range(2, len(token) + 1)}
    )
    nodes = {
        prefix: node
        for node, prefix in enumerate(
            [*(bytes([byte]) for byte in range(256)), *prefixes]
        )
    }
    if len(nodes) >= _MISSING_ID:
        raise ValueError("the vocabulary is too large")
    edges = np.array(
        [(nodes[prefix[:-1]], prefix[-1], nodes[prefix]) for prefix in prefixes],
        dtype=np.int64,
    )
    return PairHashTable(*edges.reshape(-1, 3).T), np.array(
        [tokens.get(prefix, NO_TOKEN) for prefix in nodes]
    )
