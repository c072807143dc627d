"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. The pieces are randomly assigned to
groups of bounded size, and each group is packed independently. A random group has the same length
distribution as the corpus, so it packs about as efficiently as the full dataset would. Duplicate
rows are numbered and assigned independently, so they do not skew one group or end up adjacent in
its sequences.
"""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    repeat,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from carefold.llm.arrays import (
    sizes_to_segment_ids,
    ranges,
    release_memory,
    iter_text_chunks,
    to_binary,
)
from carefold.llm.token_ids import ID_DTYPE, Encoder
from carefold.llm.words import select_id_and_text, max_rows_per_id
from carefold.operators.skew import spread

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_BUNDLE_SCHEMA = "bundle struct<row_hash: long, first: long, last: long>"
_COPIES_PER_BUNDLE = 1024
_BYTES_PER_TOKEN = 3
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. A relative ``tokenizer`` path is resolved against ``TOKENIZER_DIR``."""

    tokenizer: str = "word_bpe_49k.json"
    sequence_length: int = 2048
    end_id: int = 1
    group_pieces: int = 8192
    seed: int = 0


class CapacityTree:
    """A tournament tree over bins, where each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self.capacity = capacity
        self.first_leaf = 1 << (num_bins - 1).bit_length()
        self.room = [capacity] * (2 * self.first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin with enough capacity, and return the bin index and the item's offset."""
        remaining, node = self.room, 1
        while node < self.first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self.first_leaf, self.capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Pack items first-fit in the given order, and return each item's bin index and offset."""
    tree = CapacityTree(len(sizes), capacity)
    return [tree.place(size) for size in sizes]


def _bundle_duplicates(docs: DataFrame) -> DataFrame:
    """Collapse duplicate rows into one row per ``bundle``, a bounded range of copy numbers.

    Texts are shuffled only if there are duplicate ids, and a second time only if a row may need multiple bundles.
    """
    texts = select_id_and_text(docs)
    max_copies = max_rows_per_id(texts)
    counted = (
        texts.groupBy("doc_id", "text").count()
        if max_copies > 1
        else texts.withColumn("count", lit(1).cast("long"))
    )
    bundled = counted.withColumn(
        "first", explode(sequence(lit(1), "count", lit(_COPIES_PER_BUNDLE)))
    )
    if max_copies > _COPIES_PER_BUNDLE:
        bundled = spread(bundled, "doc_id", "text", "first")
    last_copy = least("count", col("first") + _COPIES_PER_BUNDLE - 1).alias("last")
    bundle = struct(
        xxhash64("doc_id", "text").alias("row_hash"), "first", last_copy
    ).alias("bundle")
    return bundled.select("doc_id", make_valid_utf8("text").alias("text"), bundle)


def _tokenize_and_split(
    definition: str, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition)
    max_length = packing.sequence_length
    for chunk in iter_text_chunks(batches):
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], packing.end_id)
        offsets = offsets + np.arange(len(offsets))
        token_counts = np.diff(offsets)
        piece_counts = (token_counts + max_length - 1) // max_length
        row_indices = sizes_to_segment_ids(piece_counts)
        starts = ranges(np.zeros_like(piece_counts), piece_counts) * max_length
        piece_offsets = np.append(offsets[row_indices] + starts, len(ids))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "start": starts,
                "length": np.diff(piece_offsets),
                "doc_tokens": token_counts[row_indices],
                "ids": to_binary(ids, piece_offsets),
                "bundle": chunk["bundle"].take(row_indices),
            }
        )


def split_into_pieces(docs: DataFrame, packing: PackingConfig) -> DataFrame:
    """Tokenize each document, append the end id, and split it into pieces no longer than a sequence.

    Each piece gets a seeded hash, ``lot``, used for random group assignment.
    """
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.tokenizer)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    return (
        _bundle_duplicates(docs)
        .mapInArrow(
            partial(_tokenize_and_split, definition, packing),
            f"{_PIECE_SCHEMA}, {_BUNDLE_SCHEMA}",
        )
        .withColumn("copy", explode(sequence("bundle.first", "bundle.last")))
        .withColumn(
            "lot", xxhash64(lit(packing.seed), "bundle.row_hash", "start", "copy")
        )
        .drop("bundle", "copy")
    )


def estimate_group_count(docs: DataFrame, packing: PackingConfig) -> int:
    """Estimate the group count for about ``packing.group_pieces`` pieces each, from byte sizes without tokenizing."""
    row_count, total_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    return (
        row_count + (total_bytes or 0) // (_BYTES_PER_TOKEN * packing.sequence_length)
    ) // packing.group_pieces + 1


def assign_pieces_to_sequences(
    pieces: DataFrame, num_groups: int, packing: PackingConfig
) -> DataFrame:
    """Pack pieces by group, replacing ``lot`` with ``sequence_id`` and ``offset``.

    Any sortable payload can be used in place of the token ids.
    """
    columns = pieces.drop("lot").columns
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in ("lot", *columns)),
    ]

    def pack_group(group: pa.Table) -> pa.Table:
        release_memory()
        order = pc.sort_indices(group, sort_keys).to_numpy()
        placements = np.array(
            first_fit(group["length"].take(order).to_pylist(), packing.sequence_length)
        )
        bins, offsets = placements[np.argsort(order)].T
        sequence_ids = pa.array((group["group"].to_numpy() << _SEQUENCE_BITS) + bins)
        return (
            group.select(columns)
            .append_column("sequence_id", sequence_ids)
            .append_column("offset", pa.array(offsets))
        )

    return (
        pieces.withColumn("group", pmod("lot", lit(num_groups)))
        .groupBy("group")
        .applyInArrow(
            pack_group,
            f"{pieces.select(columns).schema.toDDL()}, sequence_id long, offset long",
        )
    )


def pack_documents(
    docs: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize whole documents and assign every token to exactly one sequence.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``ids`` as little-endian unsigned 32-bit integers, its ``sequence_id``, and
    its ``offset`` in that sequence, where pieces are contiguous from 0. Input columns other than
    ``doc_id`` and ``text`` are ignored.

    A null or empty text produces only the end id. Every row is packed, even if its id is null or
    duplicated. Ties in length are broken by a seeded hash, so the output is deterministic. Empty
    input returns an empty DataFrame.
    """
    return assign_pieces_to_sequences(
        split_into_pieces(docs, packing), estimate_group_count(docs, packing), packing
    )


def assemble_sequences(
    pieces: DataFrame, packing: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``ids``, ``n_tokens`` before padding, and its pieces' ``doc_ids`` and ``offsets``.

    A sequence is padded to the full length, unless its length is a power of two.
    """
    parts = col("parts")
    n_tokens = col("n_tokens")
    pad_length = (
        when(bit_count(n_tokens) == 1, 0)
        .otherwise(packing.sequence_length - n_tokens)
        .cast("int")
    )
    pad_hex = repeat(lit(np.array(pad_id, ID_DTYPE).tobytes().hex()), pad_length)
    sorted_parts = sort_array(
        collect_list(struct("offset", "doc_id", F.hex("ids").alias("ids")))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            unhex(concat(array_join(parts["ids"], ""), pad_hex)).alias("ids"),
            "n_tokens",
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
        )
    )
