"""Fault injection for verifying, on real data, that a refresh recovers from an interruption."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from carefold.jobs.refresh import refresh
from carefold.jobs.run import Run
from carefold.operators.rows import union_by_name
from carefold.sinks import audit
from carefold.sinks.index import Index
from carefold.sinks.schemas import DATA_TABLES, INDEX_TABLES


class _SimulatedFailure(Exception):
    """Raised to deliberately abort a refresh."""


def refresh_until(run: Run, last_table: str) -> None:
    """Run the jobs sequentially and abort after ``last_table`` is written but before its audit rows are logged."""

    def inject_failure(table: str) -> None:
        if table == last_table:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        refresh(replace(run, on_written=inject_failure), at_once=1)


def count_index_rows(index: Index) -> DataFrame:
    """Count stored rows and "Finished" audit rows per data table and facility, omitting groups with no stored rows.

    ``location_uuid`` is an empty string if it is null or the table has no such column.
    """
    tables_without_facility = [
        table
        for table in DATA_TABLES
        if "location_uuid" not in INDEX_TABLES[table].types
    ]
    table_dfs = [
        index[table].read().withColumns({"table_name": lit(table), "is_row": lit(True)})
        for table in DATA_TABLES
    ]
    finished_audit_df = index.transfer_log.read().filter(
        col("process_status") == audit.FINISHED
    )
    facility = when(
        ~col("table_name").isin(tables_without_facility), col("location_uuid")
    )
    return (
        union_by_name([*table_dfs, finished_audit_df])
        .groupBy("table_name", coalesce(facility, lit("")).alias("location_uuid"))
        .agg(
            count("is_row").alias("row_count"),
            count("process_status").alias("finished_entries"),
        )
        .filter("row_count > 0")
    )
