"""Salted joins for skewed keys, and size-checked broadcasts."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from carefold.operators.rows import create_literal_df
from carefold.runtime.session import shuffle_partitions

MAX_BROADCAST_ROWS = 100_000
"""Maximum number of rows to broadcast from a narrow table."""

KEY_SHARES = 4096
"""A key is hot if it accounts for more than ``1 / KEY_SHARES`` of the rows."""

WIDE_SHUFFLE = 256
"""With this many shuffle partitions or more, 1/64 of a hot key may far exceed the average partition size."""

_SAMPLE_ROWS = 1_000_000
_PART = "_salt_part"
_PARTS = "_salt_parts"
_SALT = "_salt"
_SALTS = "_salts"
_BITS_IN_LONG = 64


def local_if_small(rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Collect ``rows`` once into a local DataFrame if within ``max_rows``; otherwise return it unchanged."""
    head = rows.limit(max_rows + 1).toArrow()
    return (
        rows
        if head.num_rows > max_rows
        else rows.sparkSession.createDataFrame(head, rows.schema)
    )


def broadcast_if_local(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is local (see :func:`local_if_small`); otherwise leave it to a shuffle join."""
    return broadcast(rows) if rows.isLocal() else rows


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``, based on the files and columns scanned."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def below_broadcast_threshold(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within Spark's auto-broadcast threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], shares: int = KEY_SHARES
) -> DataFrame:
    """Find the keys that account for more than ``1 / shares`` of ``rows``, for use in :func:`salted_join`.

    There are fewer than ``shares`` such keys. They are estimated from a sample, which only
    affects a join's load balancing and never its result.
    """
    row_count = max(rows.count(), 1)
    sample_size = min(row_count, _SAMPLE_ROWS)
    num_buckets = ceil(count("*") * (shares / sample_size)).cast("int").alias(_PARTS)
    buckets_per_key = (
        rows.select(*keys)
        .sample(sample_size / row_count, seed=0)
        .groupBy(*keys)
        .agg(num_buckets)
    )
    return broadcast_if_local(local_if_small(buckets_per_key.filter(col(_PARTS) > 1)))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left equi-join that salts the ``hot`` keys returned by :func:`find_hot_keys`.

    ``spread_by`` names a column that varies within a key. Only the lookup rows of hot keys are
    replicated, once per salt bucket. ``hot`` may be keyed on a subset of ``keys``.
    """
    num_buckets = coalesce(_PARTS, lit(1))
    hot_cols = [key for key in keys if key in hot.columns]
    salted = rows.join(hot, hot_cols, "left").withColumn(
        _PART, pmod(xxhash64(spread_by), num_buckets).cast("int")
    )
    replicated = lookup.join(hot, hot_cols, "left").withColumn(
        _PART, explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        salted.drop(_PARTS)
        .join(replicated.drop(_PARTS), [*keys, _PART], how)
        .drop(_PART)
    )


def salt_for_mask(spread_by: str) -> Column:
    """Hash ``spread_by`` to one of the 64 salts that a :func:`salt_mask` can represent."""
    return pmod(F.hash(spread_by), lit(_BITS_IN_LONG))


def salt_mask(salt: Column) -> Column:
    """Aggregate the salts present in a group into a bit mask."""
    return bit_or(call_function("shiftleft", lit(1).cast("long"), salt)).alias(_SALTS)


def replicate_per_salt(groups: DataFrame, salt_col: str) -> DataFrame:
    """Replicate each group once per salt in its :func:`salt_mask`, with that salt in ``salt_col``."""
    salts = explode(sequence(lit(0), lit(_BITS_IN_LONG - 1)))
    return (
        groups.withColumn(salt_col, salts)
        .filter(bit_get(_SALTS, salt_col) == 1)
        .drop(_SALTS)
    )


def join_on_salt(
    salted: DataFrame,
    copies: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    spread_by: str,
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join rows with a :func:`salt_for_mask` value in ``salt_col`` to the output of :func:`replicate_per_salt`.

    With at least ``WIDE_SHUFFLE`` partitions, the rows are first counted and sampled, and hot keys are
    salted again to reach the average partition size. Other keys are not replicated further. ``counted``
    can supply the same keys from a table that is cheaper to read.
    """
    num_partitions = shuffle_partitions(salted.sparkSession)
    if num_partitions < WIDE_SHUFFLE:
        return salted.join(copies, [*keys, salt_col], how).drop(salt_col)
    hot_keys = find_hot_keys(
        salted if counted is None else counted,
        keys,
        min(num_partitions // _BITS_IN_LONG, KEY_SHARES),
    )
    return salted_join(
        salted, copies, [*keys, salt_col], hot_keys, spread_by, how
    ).drop(salt_col)


def fully_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left equi-join that salts every key using :func:`join_on_salt`. This rescans ``rows``.

    Unlike :func:`salted_join`, it needs no list of hot keys. Salting is skipped if ``lookup`` can be broadcast.
    """
    if below_broadcast_threshold(lookup):
        return rows.join(lookup, list(keys), how)
    lookup_with_mask = (
        rows.groupBy(*keys)
        .agg(salt_mask(salt_for_mask(spread_by)))
        .join(lookup, list(keys))
    )
    salted = rows.withColumn(_SALT, salt_for_mask(spread_by))
    return join_on_salt(
        salted, replicate_per_salt(lookup_with_mask, _SALT), keys, _SALT, spread_by, how
    )


def find_rows_with_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], spread_by: str, *agg_exprs: Column
) -> DataFrame:
    """Return rows with duplicate non-null ``keys``, adding ``group_size`` and the group's ``agg_exprs``.

    A window would shuffle each group into one task. Instead, groups are summarised by partial
    aggregation, which also records in a bit mask which of 64 salts their rows use. Each summary is
    replicated to only those salts, so large groups are split without needlessly replicating small ones.
    """
    salted = rows.withColumn(_SALT, salt_for_mask(spread_by))
    groups = salted.groupBy(*keys).agg(
        count("*").alias("group_size"), salt_mask(col(_SALT)), *agg_exprs
    )
    return join_on_salt(
        salted,
        replicate_per_salt(groups.filter("group_size > 1"), _SALT),
        keys,
        _SALT,
        spread_by,
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of a fan-out, using an explicit partition count so that AQE does not coalesce the result."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def many_to_many_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Run an inner equi-join for keys with many rows on both sides. One key's cross product can span all tasks."""
    num_salts = max(shuffle_partitions(rows.sparkSession), _BITS_IN_LONG)
    salted = other.withColumn(_SALT, pmod(F.hash(spread_by), lit(num_salts)))
    replicated = rows.join(salted.select(*keys, _SALT).distinct(), list(keys))
    return spread(replicated, *keys, _SALT).join(salted, [*keys, _SALT]).drop(_SALT)


def repartition_by_workload(
    rows: DataFrame,
    key: str,
    workloads: Mapping[str, int],
    work_per_task: int,
    spread_by: str,
) -> DataFrame:
    """Give each value of the string column ``key`` dedicated partitions, in proportion to its workload.

    Use this when processing cost is not reflected in data size, so AQE cannot detect the skew.
    ``workloads`` must include every key value.
    """
    task_counts = [
        max(math.ceil(workload / work_per_task), 1) for workload in workloads.values()
    ]
    allocations = zip(
        workloads, accumulate(task_counts, initial=0), task_counts, strict=False
    )
    allocation_df = create_literal_df(
        rows.sparkSession, allocations, f"{key} string, _first int, _tasks int"
    )
    partition_id = col("_first") + pmod(F.hash(spread_by), col("_tasks"))
    assigned = rows.join(
        (
            broadcast(allocation_df)
            if len(workloads) <= MAX_BROADCAST_ROWS
            else allocation_df
        ),
        key,
    )
    return assigned.repartitionById(max(sum(task_counts), 1), partition_id).select(
        rows.columns
    )
