"""Erase patient data from the index, for example after consent is withdrawn."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit

from carefold.operators.rows import union_by_name
from carefold.runtime.concurrency import map_concurrently
from carefold.runtime.scratch import materialize
from carefold.sinks.index import Index
from carefold.sinks.schemas import DATA_TABLES
from carefold.sinks.tables import PartitionedTable


def _erase_from_table(index: Index, table: PartitionedTable) -> list[str]:
    """Rewrite the partitions that contain erased patients, and return leftover paths that may still contain any."""
    incomplete = [
        f"the _temporary or .spark-staging folders in {table.folder.path}"
    ] * table.has_unfinished_files()
    if not table.exists() or not table.schema.names:
        return incomplete
    table.recover()
    if affected_partitions := table.partitions_of(index.only_erased(table.read())):
        table.rewrite(index.without_erased, affected_partitions)
    return incomplete + [
        copy.folder.path
        for copy in table.leftovers()
        if not index.only_erased(copy.read()).isEmpty()
    ]


def erase(index: Index, request_df: DataFrame) -> None:
    """Delete all rows for each ``patient_uuid`` in ``request_df``, and exclude those patients from future loads.

    UUIDs are matched exactly and nulls are ignored. The request is persisted first, and every call
    applies all persisted requests, so retrying an interrupted call completes it.

    This is the only job that modifies existing files. Instead of publishing a version, it rewrites the loads
    shared by all versions, so reading or rolling back to an earlier version cannot restore erased data.

    Files left behind by killed jobs are not removed. If a copy in ``_pending`` contains an erased patient, or
    partially written files might, the tables are still cleaned, and then a ``ValueError`` lists those paths.
    """
    new_erasures_df = index.without_erased(
        request_df.selectExpr("CAST(patient_uuid AS string)").dropna().distinct()
    )
    index.erasures.append(f"request-{uuid4().hex}", new_erasures_df)
    results = map_concurrently(
        index.spark,
        lambda table: _erase_from_table(index, table),
        index.tables_of_people(),
    )
    if leftover_paths := [path for paths in results for path in paths]:
        raise ValueError(
            f"to complete the erasure, delete what stopped jobs left behind: {', '.join(leftover_paths)}"
        )


def count_rows_per_facility(index: Index, count_column: str) -> DataFrame:
    """Count current rows per data table and facility into ``count_column``. A null facility becomes an empty string."""
    index = index.at()
    df = union_by_name(
        index[table].read().withColumn("table_name", lit(table))
        for table in DATA_TABLES
    )
    keys_df = df.select(
        "table_name", coalesce("location_uuid", lit("")).alias("location_uuid")
    )
    return materialize(
        keys_df.groupBy(keys_df.columns).agg(count("*").alias(count_column))
    )
