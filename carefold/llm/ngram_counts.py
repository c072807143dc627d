"""Telling every chunk of a corpus how often its n-grams occur in the whole.

A chunk sends its distinct n-grams and their counts to the shards that own their ranges of hashes,
in one packed request per shard, and gets the totals back in the same order.

With very many chunks, requests would become tiny, and the shard of a frequent n-gram would get one
from each. Relays then aggregate first: each merges the requests of a bounded number of senders
for one wide range, and asks for narrower ranges in their place.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from carefold.llm.arrays import sizes_to_offsets
from carefold.runtime.scratch import Stage

UNSEEN, RETAINED, DELETED = ROLES = (0, 1, 2)
"""A chunk's texts are not counted at all, always counted, or left out of the counts that weights are tuned on."""

REQUEST_SCHEMA = "shard long, chunk long, role long, ngrams binary, counts binary"
_REPLY_SCHEMA = "chunk long, role long, shard long, trained binary, retained binary"


def pack(values: np.ndarray) -> bytes:
    """Unsigned numbers, compressed byte position by byte position, which halves what is shuffled."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Undo :func:`pack`."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    for position, plane in enumerate(planes):
        values[:, position] = plane
    return values.view("<u8").ravel()


def unpack_all(column: pa.ChunkedArray) -> np.ndarray:
    """The numbers of all rows, end to end. A null has none."""
    return np.concatenate(
        [
            np.empty(0, np.uint64),
            *(unpack(packed.as_py()) for packed in column.drop_null()),
        ]
    )


@dataclass(frozen=True)
class Hop:
    """A step towards the shards, from at most ``senders`` of each role. A relay serves about ``fan`` of them.

    A sender's hashes span ``width``, and that span is still to be divided among ``shards``.
    """

    senders: int
    shards: int
    fan: int
    width: int = 2**64 - 1

    def __post_init__(self) -> None:
        if self.fan < 2:
            raise ValueError("a relay must serve at least two senders")

    @property
    def relays(self) -> int:
        """How many tasks share a range's requests of one role. Where one is enough, it is the shard itself."""
        return max(math.ceil(self.senders / self.fan), 1)

    @property
    def ranges(self) -> int:
        """Into how many ranges a sender divides its hashes."""
        return self.shards if self.relays == 1 else min(self.shards, self.fan)

    def onward(self) -> "Hop":
        """The step that this one's relays take."""
        return Hop(
            self.relays,
            math.ceil(self.shards / self.ranges),
            self.fan,
            self.width // self.ranges,
        )

    def requests(
        self,
        chunk: int,
        role: int,
        ngrams: np.ndarray,
        counts: np.ndarray,
        span: int = 0,
    ) -> pa.RecordBatch:
        """One sender's sorted, distinct hashes by range, as gaps from the range's start on."""
        starts = np.arange(self.ranges, dtype=np.uint64) * np.uint64(
            self.width // self.ranges
        )
        bounds = pairwise([*np.searchsorted(ngrams, starts), len(ngrams)])
        return pa.RecordBatch.from_pylist(
            [
                {
                    "shard": span * self.ranges + number,
                    "chunk": chunk,
                    "role": role,
                    "ngrams": pack(np.diff(ngrams[start:end], prepend=starts[number])),
                    "counts": pack(counts[start:end]),
                }
                for number, (start, end) in enumerate(bounds)
                if start < end
            ]
        )


class _MergedRequests:
    """The distinct ``ngrams`` of some requests for one range."""

    def __init__(self, requests: pa.Table) -> None:
        asked = [np.cumsum(unpack(packed.as_py())) for packed in requests["ngrams"]]
        self.requests = requests
        self.roles = requests["role"].to_numpy()
        self.sizes = [len(own) for own in asked]
        self.ngrams, self.places = np.unique(np.concatenate(asked), return_inverse=True)

    def totals(self) -> np.ndarray:
        """A row of the n-grams' counts for each role."""
        slots = np.repeat(self.roles * len(self.ngrams), self.sizes) + self.places
        sums = np.bincount(
            slots, unpack_all(self.requests["counts"]), len(ROLES) * len(self.ngrams)
        )
        return sums.reshape(len(ROLES), -1)

    def replies(self, trained: np.ndarray, retained: np.ndarray) -> pa.Table:
        """Each request's counts, in the order of its n-grams. Only deleted texts need the ``retained`` ones."""
        entries = list(
            zip(
                np.split(self.places, sizes_to_offsets(self.sizes)[1:-1]),
                self.roles,
                strict=True,
            )
        )
        for_tuning = [
            pack(retained[own]) if role == DELETED else None for own, role in entries
        ]
        return pa.table(
            {
                **{name: self.requests[name] for name in ("chunk", "role", "shard")},
                "trained": [pack(trained[own]) for own, _ in entries],
                "retained": pa.array(for_tuning, pa.binary()),
            }
        )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    merged = _MergedRequests(requests)
    totals = merged.totals()
    trained = totals[RETAINED] + totals[DELETED]
    n_distinct = pa.repeat(int(np.count_nonzero(trained)), len(requests))
    return merged.replies(trained, totals[RETAINED]).append_column(
        "n_distinct", n_distinct
    )


def _relay_requests(hop: Hop, requests: pa.Table) -> pa.Table:
    merged = _MergedRequests(requests)
    relay, role, span = (
        requests[name][0].as_py() for name in ("relay", "role", "shard")
    )
    return pa.table(
        hop.requests(relay, role, merged.ngrams, merged.totals()[role], span)
    )


def _relay_replies(requests: pa.Table, answers: pa.Table) -> pa.Table:
    answers = answers.sort_by("shard")
    return _MergedRequests(requests).replies(
        unpack_all(answers["trained"]), unpack_all(answers["retained"])
    )


class NgramCounts(NamedTuple):
    """The ``replies`` to the chunks, and the rows that the ``shards`` themselves answered with."""

    replies: DataFrame
    shards: DataFrame

    def n_distinct(self) -> int:
        """The number of different n-grams in the counted texts."""
        return (
            self.shards.select("shard", "n_distinct")
            .distinct()
            .agg(F.sum("n_distinct"))
            .first()[0]
            or 0
        )


def count_ngrams(requests: DataFrame, hop: Hop, stage: Stage) -> NgramCounts:
    """Answer what :meth:`Hop.requests` made. Behind relays the requests are read twice, so they must be repeatable."""
    if hop.relays == 1:
        answers = stage(
            requests.groupBy("shard").applyInArrow(
                _aggregate_shard_counts, f"{_REPLY_SCHEMA}, n_distinct long"
            )
        )
        return NgramCounts(answers.drop("n_distinct"), answers)
    onward = hop.onward()
    relay = pmod(xxhash64("chunk"), lit(hop.relays))
    relays = requests.withColumn("relay", relay).groupBy("shard", "role", "relay")
    counts = count_ngrams(
        relays.applyInArrow(
            lambda asked: _relay_requests(onward, asked), REQUEST_SCHEMA
        ),
        onward,
        stage,
    )
    answers = counts.replies.withColumn(
        "span", expr(f"shard div {onward.ranges}")
    ).groupBy("span", "role", "chunk")
    return counts._replace(
        replies=stage(
            relays.cogroup(answers).applyInArrow(_relay_replies, _REPLY_SCHEMA)
        )
    )
