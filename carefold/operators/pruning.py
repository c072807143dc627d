"""Prune a large table by join key before the shuffle, or at scan time.

Spark broadcasts the small side of a join, and only injects its own Bloom filter if the keys are
also under 10 MB. These functions cover smaller and larger key sets: predicate pushdown for a few
keys, Bloom filters for up to about thirty million, and blocks of sequential ids beyond that.
None of them changes the join result.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    try_validate_utf8,
    xxhash64,
)

from carefold.operators.skew import below_broadcast_threshold, fully_salted_join

MAX_PUSHDOWN_KEYS = 1024
"""Maximum number of keys to collect and push down as a scan filter."""

MAX_BLOOM_WORDS = 1 << 21
"""Maximum number of 64-bit words in a Bloom filter, which also caps the rows broadcast."""

_KEYS_PER_WORD = 6
_MAX_KEYS_PER_WORD = 16
_BITS_PER_KEY = 4
_BLOCK_BITS = range(2, 26, 2)


def coarsen_key(key_cols: Sequence[Column], bits: int) -> list[Column]:
    """Coarsen a key's leading sequential id so that each block of ``2 ** bits`` consecutive ids has one value."""
    return [shiftright(key_cols[0], bits), *key_cols[1:]] if bits else list(key_cols)


def _choose_block_bits(
    keys_df: DataFrame, key_cols: Sequence[Column], capacity: int
) -> tuple[int, int] | None:
    """Return the smallest :func:`coarsen_key` shift that fits ``capacity`` and its estimated block count, or None."""
    counts = keys_df.agg(
        *(
            approx_count_distinct(xxhash64(*coarsen_key(key_cols, bits)))
            for bits in _BLOCK_BITS
        )
    ).first()
    return next(
        (
            (bits, count)
            for bits, count in zip(_BLOCK_BITS, counts, strict=True)
            if count <= capacity
        ),
        None,
    )


def _bloom_word_and_mask(
    keys: Sequence[Column], num_words: int
) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. All its bits are in one word, so a probe is a single lookup."""
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    return pmod(shiftright(key_hash, 32), lit(num_words)), mask


def _build_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    max_words: int = MAX_BLOOM_WORDS,
    is_serial: bool = False,
) -> tuple[DataFrame, Column] | None:
    """Return a Bloom filter table for ``keys_df`` and the condition to join ``df`` to it, or None if it would saturate."""
    key_count = keys_df.count()
    dtypes = dict(df.dtypes)
    key_cols = [col(name).try_cast(dtypes[name]) for name in keys_df.columns]
    block_bits = 0
    if key_count > _MAX_KEYS_PER_WORD * max_words:
        if not (
            is_serial
            and (
                coarsening := _choose_block_bits(
                    keys_df, key_cols, _KEYS_PER_WORD * max_words
                )
            )
        ):
            return None
        block_bits, key_count = coarsening
    num_words = min(math.ceil(key_count / _KEYS_PER_WORD) or 1, max_words)
    word_index, mask = _bloom_word_and_mask(
        coarsen_key(key_cols, block_bits), num_words
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = _bloom_word_and_mask(
        coarsen_key([col(name) for name in keys_df.columns], block_bits), num_words
    )
    return broadcast(bloom_df), (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    max_words: int = MAX_BLOOM_WORDS,
    is_serial: bool = False,
) -> DataFrame:
    """Filter ``df`` to rows that match ``keys_df`` on all its columns, with a false positive rate of about 2%.

    The filter is a table of words, built by an aggregation and probed by a broadcast join, so it
    stays in generated code. ``df`` is returned unchanged if either side is small enough to
    broadcast, or if the keys would saturate the filter. ``keys_df`` should already be materialized.

    Set ``is_serial`` if the first key column is an auto-incrementing id. Ids from the same period are clustered,
    so if there are too many, the filter stores blocks of ids and also passes the other ids in those blocks.
    """
    if below_broadcast_threshold(keys_df) or below_broadcast_threshold(df):
        return df
    bloom = _build_bloom_filter(df, keys_df, max_words, is_serial)
    return df.join(*bloom, "left_semi") if bloom else df


def likely_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter like :func:`apply_bloom_filter`, even for small inputs. Use when no broadcast join will prune ``df``."""
    bloom = _build_bloom_filter(df, keys_df)
    return df.join(*bloom, "left_semi") if bloom else df


def sparse_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Run a left :func:`~carefold.operators.skew.fully_salted_join` of two materialized tables with few matches.

    Rows rejected by a Bloom filter of the lookup keys are padded with nulls without being shuffled.
    """
    bloom = (
        None
        if below_broadcast_threshold(lookup)
        else _build_bloom_filter(df, lookup.select(*keys))
    )
    if bloom is None:
        return fully_salted_join(df, lookup, keys, spread_by, "left")
    joined = fully_salted_join(
        df.join(*bloom, "left_semi"), lookup, keys, spread_by, "left"
    )
    return joined.unionByName(df.join(*bloom, "left_anti"), allowMissingColumns=True)


def _collect_pushdown_values(keys_df: DataFrame) -> list[str | int] | None:
    """Collect the first column's non-null values if they fit ``MAX_PUSHDOWN_KEYS`` and convert to Python losslessly."""
    name, dtype = keys_df.dtypes[0]
    if dtype not in ("string", "bigint", "int"):
        return None
    key_col = try_validate_utf8(name) if dtype == "string" else col(name)
    values = [
        value
        for (value,) in keys_df.filter(isnotnull(name))
        .select(key_col)
        .take(MAX_PUSHDOWN_KEYS + 1)
    ]
    return None if len(values) > MAX_PUSHDOWN_KEYS or None in values else values


def pruned_semi_join(
    df: DataFrame, keys_df: DataFrame, is_serial: bool = False
) -> DataFrame:
    """Semi-join ``df`` to the materialized ``keys_df`` on all columns of ``keys_df``. Null keys never match.

    Small key sets are pushed down to the scan, which skips row groups whose min/max statistics or stored
    Bloom filters exclude all values of the first column. Larger sets use :func:`apply_bloom_filter`.
    """
    values = _collect_pushdown_values(keys_df)
    first_col = col(keys_df.columns[0])
    pruned = (
        apply_bloom_filter(df, keys_df, is_serial=is_serial)
        if values is None
        else df.filter(first_col.isin(values))
    )
    return pruned.join(keys_df, keys_df.columns, "left_semi").select(df.columns)
