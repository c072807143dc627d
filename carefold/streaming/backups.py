"""Streaming ingestion of full clinic backups, which may arrive out of order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnull,
    lit,
    regexp_extract,
    row_number,
    struct,
)

from carefold.functions.text import first_matching_label
from carefold.operators.skew import broadcast_if_local, local_if_small
from carefold.runtime.folders import Folder
from carefold.sinks.tables import Journal
from carefold.sinks.versioned import SingleTable
from carefold.sources.schemas import Schema
from carefold.streaming.runner import StreamJob, read_inbox_stream

BACKUP = Schema.of(
    source_db="string",
    encounter_id="bigint",
    patient_id="bigint",
    encounter_type="int",
    encounter_datetime="timestamp_ntz",
    location_id="bigint",
    backup_date="date",
)
"""Schema of a backup's rows. A backup with no encounters can be sent as a row with a null encounter ID."""

BACKUP_LOG = Schema.of(
    batch="bigint",
    source_db="string",
    backup_date="date",
    delivery="string",
    encounters="bigint",
    outcome="string",
)
APPLIED = "applied"
CONTINUED = "continued"
"""Outcome for additional files from the currently applied delivery."""

_BACKUP_KEY = ["source_db", "backup_date", "delivery"]


def backup_log(home: Folder) -> Journal:
    """Return the log of outcomes for every backup processed by the job at ``home``."""
    return Journal(home / "backup_log", BACKUP_LOG)


def backup_outcomes(
    batch_df: DataFrame, site_db: DataFrame, previous_log: DataFrame
) -> DataFrame:
    """Return one row per backup in ``batch_df`` with its outcome, given the log of previous batches."""
    backups = batch_df.groupBy(_BACKUP_KEY).agg(
        count("encounter_id").alias("encounters")
    )
    backup = struct("backup_date", "delivery")
    latest_applied = (
        previous_log.filter(col("outcome") == APPLIED)
        .groupBy("source_db")
        .agg(F.max(backup).alias("stored"))
    )
    is_empty = col("encounters") == 0
    is_continuation = backup.eqNullSafe(col("stored"))
    priority_window = Window.partitionBy("source_db").orderBy(
        is_empty, desc("backup_date"), ~is_continuation, "delivery"
    )
    is_top_ranked = row_number().over(priority_window) == 1
    outcome = first_matching_label(
        {
            "unlisted": isnull("listed"),
            "empty": is_empty,
            "undated": isnull("backup_date"),
            CONTINUED: is_top_ranked & is_continuation,
            "not_newer": (col("backup_date") <= col("stored.backup_date"))
            | ~is_top_ranked,
            APPLIED: lit(True),
        }
    )
    return (
        backups.join(
            site_db.selectExpr("source_db", "TRUE AS listed"), "source_db", "left"
        )
        .join(latest_applied, "source_db", "left")
        .select(*backups.columns, outcome.alias("outcome"))
    )


def follow_backups(inbox: Folder, site_db: DataFrame, home: Folder) -> StreamJob:
    """Build a job that syncs each listed database's encounters with its latest non-empty backup.

    A delivery is a folder under ``inbox``; its path distinguishes a backup from a duplicate copy. Its files
    may span several batches: the first batch overwrites the database's rows and later ones append to them.
    Each batch is one table version, so its rows are written once and published atomically, and replays are idempotent.
    """
    store = SingleTable(home, "encounters", BACKUP, "source_db")
    log = backup_log(home)
    backup_stream = read_inbox_stream(inbox, BACKUP).withColumn(
        "delivery", regexp_extract("_metadata.file_path", "^.*/", 0)
    )

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        outcomes = local_if_small(
            backup_outcomes(batch_df, site_db, log.read().filter(col("batch") < batch))
        )
        encounters = batch_df.filter("encounter_id IS NOT NULL")
        with store.change(f"batch-{batch}", resumable=True) as draft:
            for outcome, write in {
                APPLIED: draft.table.replace,
                CONTINUED: draft.table.append,
            }.items():
                matching_backups = broadcast_if_local(outcomes).filter(
                    col("outcome") == outcome
                )
                if (
                    not draft.state.is_published
                    and not outcomes.filter(col("outcome") == outcome).isEmpty()
                ):
                    write(encounters.join(matching_backups, _BACKUP_KEY, "left_semi"))
        log.append(
            str(batch), outcomes.withColumn("batch", lit(batch)).hint("rebalance")
        )

    return StreamJob(home, backup_stream, process_batch, store.table.read)
