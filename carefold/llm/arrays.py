"""Utilities for flat arrays of variable-length segments and for size-bounded Arrow batches."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2 << 20
"""Bytes of text that a task splits into words at a time. A longer document is still processed whole."""

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, unless it is already configured.

    Each batch is copied several times off-heap. Spark reads the setting only at execution time,
    so it must remain set after the plan is built.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS. Workers outlive tasks, and Arrow and NumPy would each retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal values in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, dtype=bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis as floats. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]))
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=float)
    return sums


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one Arrow binary value."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.Array, dtype: type | str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and offsets. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def numbers(batch: pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in columns]


def slice_texts_by_size(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of similar byte size. Every text starts within the first ``chunk_bytes`` of its slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    num_chunks = math.ceil(offsets[-1] / chunk_bytes)
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(offsets[:-1] * num_chunks // offsets[-1]).tolist()
        )
    ]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        yield from (
            batch[chunk] for chunk in slice_texts_by_size(batch["text"], chunk_bytes)
        )
        release_memory()


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded chunks of ``text`` and ``extra_cols``."""

    @arrow_udf(return_type)
    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in slice_texts_by_size(columns[0])
        ]
        release_memory()
        return pa.concat_arrays(results)

    limit_arrow_batch_size(SparkSession.active())
    return apply_in_chunks(text, *extra_cols)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by numeric ``keys`` so no group is split, yielding each batch with its group offsets.

    For millions of small groups this is far cheaper than one call per group. The caller must bound the group size.
    """
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = run_offsets(*numbers(rows, *keys))[:-1]
        if len(offsets) > 1:
            yield rows[: offsets[-1]], offsets
        pending = rows[offsets[-1] :]
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def iter_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield each group from :func:`rebatch_by_group` as its own batch."""
    return (
        rows[start:end]
        for rows, offsets in rebatch_by_group(batches, *keys)
        for start, end in pairwise(offsets)
    )
