"""Task-local LSH prefix forest: candidate generation, top-k ranking and search budget calibration."""

from collections.abc import Iterator

import numpy as np

from carefold.llm.arrays import ranges
from carefold.llm.vectors import normalise_rows

_HASH_BITS = 48


def compute_hash_keys(points: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return a key per tree and point: the tree index in the high bits, then one sign bit per hyperplane."""
    points, bit_weights = points.astype(np.float32), 2.0 ** np.arange(planes.shape[2])
    hashes = np.stack(
        [
            ((points @ tree_planes > 0) @ bit_weights).astype(np.int64)
            for tree_planes in planes
        ]
    )
    return hashes + (np.arange(len(hashes))[:, None] << _HASH_BITS)


def augment_vectors(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Scale vectors and append a coordinate to give them unit norm, reducing inner product search to angular search.

    Queries use 0 for the extra coordinate (Neyshabur and Srebro, 2015).
    """
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def augment_queries(queries: np.ndarray) -> np.ndarray:
    """Normalise queries and append a zero coordinate to match :func:`augment_vectors`."""
    return np.column_stack([normalise_rows(queries), np.zeros(len(queries))])


class PrefixForest:
    """An LSH forest with one sorted array of hash keys per tree. A node is a range of keys with a common prefix.

    The arrays are concatenated so that a single binary search covers all trees.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int
    ) -> None:
        self.ids, self.vectors = ids, vectors
        shape = (trees, vectors.shape[1] + 1, _HASH_BITS)
        self.planes = np.random.default_rng(seed).standard_normal(
            shape, dtype=np.float32
        )
        scaled = vectors / np.abs(vectors).max()
        keys = compute_hash_keys(
            augment_vectors(scaled, np.linalg.norm(scaled, axis=1).max()), self.planes
        )
        order = np.argsort(keys, axis=1)
        self.keys = np.take_along_axis(keys, order, axis=1).ravel()
        self.rows = order.astype(np.int32).ravel()

    def _query_keys(self, queries: np.ndarray) -> np.ndarray:
        return compute_hash_keys(augment_queries(queries), self.planes).T

    def _nodes(
        self, keys: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of the range that shares a ``depth``-bit prefix with each key."""
        width = 1 << (_HASH_BITS - depth)
        starts, ends = np.searchsorted(
            self.keys, [keys & -width, (keys & -width) + width]
        )
        return starts, ends - starts

    def _descend(self, keys: np.ndarray, query_ids: np.ndarray) -> np.ndarray:
        """Return the length of the longest prefix each query shares with another row in any tree."""
        adjacent = np.clip(
            np.searchsorted(self.keys, keys)[..., None] + np.arange(-2, 2),
            0,
            len(self.keys) - 1,
        )
        prefix_lengths = _common_prefix_length(self.keys[adjacent], keys[..., None])
        return np.where(
            self.ids[self.rows[adjacent]] == query_ids[:, None, None], 0, prefix_lengths
        ).max(axis=(1, 2))

    def _members(
        self, starts: np.ndarray, sizes: np.ndarray, query_id: int
    ) -> np.ndarray:
        is_member = np.zeros(len(self.ids), dtype=bool)
        is_member[self.rows[ranges(starts, sizes)]] = True
        members = np.flatnonzero(is_member)
        return members[self.ids[members] != query_id]

    def candidates(
        self, query_ids: np.ndarray, queries: np.ndarray, budget: int, k: int
    ) -> Iterator[np.ndarray]:
        """Yield the candidate rows for each query.

        Prefixes are shortened across all trees together until the query's nodes contain at least
        ``budget`` entries and ``k`` other rows, or the root is reached.
        """
        keys = self._query_keys(queries)
        depths = self._descend(keys, query_ids)
        starts, sizes = self._nodes(keys, depths[:, None])
        while (is_active := (sizes.sum(axis=1) < budget) & (depths > 0)).any():
            depths[is_active] -= 1
            starts[is_active], sizes[is_active] = self._nodes(
                keys[is_active], depths[is_active, None]
            )
        for query_id, key, depth, *nodes in zip(
            query_ids, keys, depths, starts, sizes, strict=True
        ):
            while len(members := self._members(*nodes, query_id)) < k and depth > 0:
                depth -= 1
                nodes = self._nodes(key, depth)
            yield members

    def best(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` of ``rows`` by inner product, and their scores. Identical vectors tie exactly."""
        scores = np.einsum("rc,c->r", self.vectors.take(rows, axis=0), query)
        if len(rows) > k:
            is_top_k = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[is_top_k], scores[is_top_k]
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[order], scores[order]

    def effort_for(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, recall: float
    ) -> int:
        """Return the smallest search budget that reaches the target ``recall`` on these queries."""
        positions = np.argsort(self.rows.reshape(len(self.planes), -1), axis=1)
        row_keys = np.take_along_axis(
            self.keys.reshape(positions.shape), positions, axis=1
        ).T
        required_budgets = []
        for query_id, query, key in zip(
            query_ids, queries, self._query_keys(queries), strict=True
        ):
            nearest, _ = self.best(query, np.flatnonzero(self.ids != query_id), k)
            match_depths = _common_prefix_length(row_keys[nearest], key).max(
                axis=1, keepdims=True
            )
            _, child_sizes = self._nodes(key, np.minimum(match_depths + 1, _HASH_BITS))
            required_budgets.extend(
                (child_sizes * (match_depths < _HASH_BITS)).sum(axis=1) + 1
            )
        return int(np.quantile(required_budgets or [0], recall, method="higher"))


def _common_prefix_length(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    _, suffix_lengths = np.frexp(keys ^ other_keys)
    return np.maximum(_HASH_BITS - suffix_lengths.astype(np.int64), 0)
