"""Audit trail records for loads, failed databases and rejected rows."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from carefold.functions.dates import to_local_timestamp
from carefold.functions.text import first_matching_label
from carefold.operators.pruning import likely_rows, sparse_left_join
from carefold.operators.rows import create_literal_df
from carefold.operators.skew import find_rows_with_duplicate_keys
from carefold.runtime.scratch import Stage
from carefold.sinks.schemas import ERROR_LOG, REJECTS, TRANSFER_LOG, index_schema

# Log consumers match on these exact statuses, process types and messages, including misspellings.
INITIATED = "Initiated"
FINISHED = "Finished"
FAILED = "Failed"
UNCHANGED = "Unchanged"
ROLLED_BACK = "Taken back"
PROCESS_TYPES = {
    "patient": "Fetch Patients",
    "drug_pickup": "Fetch drug info",
    "patient_visit": "Fetch Seguimento info",
    "viral_load": "Fetch Viral load info",
    "patient_program": "Fetch patient program info",
    "person_attribute": "Fetch patient attribute info",
}
CONNECTING = "Get Database Conection"
LOCATING = "get location info"
LOADING_PATIENTS = "Load Patient Data"
NO_LOCATION = "Unable to get location info from table Location, aborting"
NO_PATIENTS = "Unknown"
CHECKING_KEYS = "Check source keys"
CHECKING_SIZES = "Check load sizes"
CHECKING_CHANGES = "Check for changes"
ROLLING_BACK = "Take back load"
ALL_REJECTED = "All rows were rejected"

ROW_ID = "_offer"
"""Column that uniquely identifies each row in a batch, including exact duplicates."""


class Failure(NamedTuple):
    """The reason a database was skipped in a run."""

    source_db: str
    process_type: str
    error_message: str
    table_name: str
    location_uuid: str


def unreachable_failure(database: str, message: str) -> Failure:
    """Build a failure for an unreadable database, using its name for the unknown table and location."""
    return Failure(database, CONNECTING, message, database, database)


def unresolved_location_failure(database: str) -> Failure:
    """Build a failure for a database whose default location matches none of its locations."""
    return Failure(database, LOCATING, NO_LOCATION, "location", database)


def no_patients_failure(database: str, location_uuid: str) -> Failure:
    """Build a failure for a site with an empty roster."""
    return Failure(database, LOADING_PATIENTS, NO_PATIENTS, "patient", location_uuid)


def with_null_keys(database: str, table: str, location_uuid: str) -> Failure:
    """Build a failure for a site whose source table has null primary or join keys."""
    return Failure(
        database, CHECKING_KEYS, f"{table} has nulls in its keys", table, location_uuid
    )


def entry_name(run_time: datetime, *step_parts: str) -> str:
    """Build the log entry name for one step of a run."""
    return "-".join([f"{run_time:%Y%m%dT%H%M%S.%f}", *step_parts])


def error_rows(
    spark: SparkSession, run_time: datetime, failures: Iterable[Failure]
) -> DataFrame:
    """Build one ``error_logs`` row per failure."""
    rows = [
        (
            f.source_db,
            run_time,
            f.process_type,
            0,
            FAILED,
            f.error_message,
            f.table_name,
            f.location_uuid,
        )
        for f in failures
    ]
    return create_literal_df(spark, rows, ERROR_LOG.ddl)


def transfer_rows(
    spark: SparkSession,
    run_time: datetime,
    table: str,
    status: str,
    counts: Mapping[str, int],
    elapsed_seconds: float | None = None,
) -> DataFrame:
    """Build one ``data_transfer_logs`` row per location in ``counts``.

    All sites are loaded together, so each row records the elapsed minutes of the whole job.
    """
    elapsed_minutes = (
        None if elapsed_seconds is None else round(elapsed_seconds / 60, 2)
    )
    rows = [
        (
            run_time,
            PROCESS_TYPES[table],
            count,
            status,
            "",
            table,
            location,
            elapsed_minutes,
        )
        for location, count in counts.items()
    ]
    return create_literal_df(spark, rows, TRANSFER_LOG.ddl)


def facility_rows(
    spark: SparkSession,
    run_time: datetime,
    process_type: str,
    status: str,
    facilities: Iterable[str],
    message: str = "",
) -> DataFrame:
    """Build facility-level ``data_transfer_logs`` rows that cover all tables and have a zero record count."""
    rows = [
        (run_time, process_type, 0, status, message, "", location, None)
        for location in facilities
    ]
    return create_literal_df(spark, rows, TRANSFER_LOG.ddl)


def reject_reason(table: str, max_lengths: Mapping[str, int] | None = None) -> Column:
    """Return a row's validation error (a missing key or text over its length limit), or null if it is valid."""
    null_checks = {
        f"missing {name}": isnull(name) for name in index_schema(table).required
    }
    length_checks = {
        f"{name} too long": length(name) > limit
        for name, limit in (max_lengths or {}).items()
    }
    return first_matching_label({**null_checks, **length_checks})


def with_reject_reason(
    df: DataFrame, table: str, max_lengths: Mapping[str, int] | None = None
) -> DataFrame:
    """Add each row's :func:`reject_reason`."""
    return df.withColumn("reject_reason", reject_reason(table, max_lengths))


def stage_with_row_ids(df: DataFrame, stage: Stage) -> DataFrame:
    """Add a unique ``ROW_ID`` column and stage the result, unless ``df`` already has that column."""
    return (
        df
        if ROW_ID in df.columns
        else stage(df.withColumn(ROW_ID, monotonically_increasing_id()))
    )


def reject_duplicates(
    df: DataFrame, unique_key: Sequence[str], order_by: Sequence[str], stage: Stage
) -> DataFrame:
    """Set ``reject_reason`` on all but the first valid row for each unique key, ordered by ``order_by``.

    As in a SQL unique constraint, keys containing nulls are never duplicates. A key may have any number of rows.
    Key hashes identify candidate duplicates, and only those rows are shuffled to compare the actual keys.
    """
    staged_df = stage_with_row_ids(df, stage)
    is_eligible = expr(
        " AND ".join(
            ["reject_reason IS NULL", *(f"{name} IS NOT NULL" for name in unique_key)]
        )
    )
    eligible_df = staged_df.filter(is_eligible).withColumn(
        "_digest", xxhash64(*unique_key)
    )
    dup_hashes_df = stage(
        eligible_df.groupBy("_digest").count().filter("count > 1").select("_digest")
    )
    first_id = min_by(ROW_ID, struct(*order_by, ROW_ID)).alias("_winner")
    dup_rows_df = find_rows_with_duplicate_keys(
        likely_rows(eligible_df, dup_hashes_df), unique_key, ROW_ID, first_id
    )
    dup_reason = lit(f"duplicate {', '.join(unique_key)}").alias("_lost")
    rejected_df = stage(
        dup_rows_df.filter(col(ROW_ID) != col("_winner")).select(ROW_ID, dup_reason)
    )
    flagged_df = sparse_left_join(staged_df, rejected_df, [ROW_ID], ROW_ID)
    return flagged_df.withColumn(
        "reject_reason", coalesce("reject_reason", "_lost")
    ).select(df.drop(ROW_ID).columns)


def select_rejects(df: DataFrame, table: str, run_time: datetime) -> DataFrame:
    """Return the rows that have a ``reject_reason``, with all columns of the rejects log."""
    audit_cols = {
        "process_date": to_local_timestamp(run_time),
        "table_name": lit(table),
    }
    missing_cols = {name: lit(None) for name in REJECTS.names if name not in df.columns}
    return df.filter("reject_reason IS NOT NULL").withColumns(
        {**missing_cols, **audit_cols}
    )


def split_rejects(
    df: DataFrame, table: str, run_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into unchanged rows that are valid for an index table and rejected rows with their reason."""
    return df.filter(reject_reason(table).isNull()), select_rejects(
        with_reject_reason(df, table), table, run_time
    )
