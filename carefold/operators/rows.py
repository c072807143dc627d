"""Helpers for filtering, deduplicating, unioning and generating rows."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    explode,
    isnotnull,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_COPIES_PER_BUNDLE = 1 << 16


def drop_soft_deleted(df: DataFrame) -> DataFrame:
    """Drop soft-deleted rows. Rows with a null ``voided`` flag are also dropped."""
    return df.where("voided = 0")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping ``columns`` from the row with the lowest ``order_by`` value.

    Partial aggregation means each task shuffles only one row per key, however many it reads.
    """
    first_row = min_by(struct(*columns), order_by).alias("first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "first.*")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def multiset_difference(left: DataFrame, right: DataFrame, diff_col: str) -> DataFrame:
    """Return each distinct row whose counts differ, with its ``left`` count minus its ``right`` count in ``diff_col``."""
    signed = left.withColumn(diff_col, lit(1)).unionByName(
        right.withColumn(diff_col, lit(-1))
    )
    return (
        signed.groupBy(left.columns)
        .agg(F.sum(diff_col).alias(diff_col))
        .where(col(diff_col) != 0)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as log lines. It needs one task and no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    return df.coalesce(1) if records else df


def explode_labels(
    df: DataFrame, label_col: str, conditions: dict[str, Column]
) -> DataFrame:
    """Emit each row once per label whose condition is true, with that label in ``label_col``."""
    labels = explode(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )
    return (
        df.where(reduce(or_, conditions.values()))
        .withColumn(label_col, labels)
        .where(isnotnull(label_col))
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Copies are generated in batches to limit the size of the exploded arrays.
    """
    batches = array_repeat(
        lit(True), ceil(col(count_col) / _COPIES_PER_BUNDLE).cast("int")
    )
    batch_size = least(
        col(count_col) - col("_bundle").cast("long") * _COPIES_PER_BUNDLE,
        lit(_COPIES_PER_BUNDLE),
    ).cast("int")
    return (
        df.select("*", posexplode(batches).alias("_bundle", "_copy"))
        .withColumn("_copy", explode(array_repeat(lit(True), batch_size)))
        .drop(count_col, "_bundle", "_copy")
    )
