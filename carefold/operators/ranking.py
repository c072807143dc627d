"""Distributed ranking within groups that are too large for one task, such as all patients of a site."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from carefold.runtime.scratch import Stage, materialize

RANGE_COLUMN = "_range"


def partition_by_range(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition on ``order_by`` into roughly equal partitions and add the partition id as ``RANGE_COLUMN``.

    The boundaries are sampled. Materialize the result before using it, so that a recomputed task
    cannot see different boundaries.
    """
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_COLUMN, spark_partition_id()
    )


def rank_within(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weight_col: str | None = None,
    stage: Stage = materialize,
) -> DataFrame:
    """Add a 1-based ``rank`` and the ``group_size`` for each group with non-null ``group_by`` keys.

    ``order_by`` must be unique within a group. To give ties the same rank, pass one row per set
    of tied rows, with their count in ``weight_col``.

    Rows are split into evenly sized range partitions and ranked locally; only one total per
    partition is accumulated across a group.
    """
    weight = col(weight_col) if weight_col else lit(1)
    partitioned = stage(partition_by_range(df, *group_by, *order_by))
    group_window = Window.partitionBy(*group_by)
    offsets = (
        partitioned.groupBy(RANGE_COLUMN, *group_by)
        .agg(F.sum(weight).alias("size"))
        .select(
            RANGE_COLUMN,
            *group_by,
            (
                F.sum("size").over(group_window.orderBy(RANGE_COLUMN)) - col("size")
            ).alias("_offset"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    running_window = (
        Window.partitionBy(RANGE_COLUMN, *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank = col("_offset") + F.sum(weight).over(running_window) - weight + 1
    return partitioned.join(offsets, [RANGE_COLUMN, *group_by]).select(
        *df.columns, rank.alias("rank"), "group_size"
    )
