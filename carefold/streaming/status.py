"""Streaming aggregations: retention status, daily activity and episodes of care."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    to_date,
)

from carefold import codes
from carefold.functions.clinical import retention_label
from carefold.functions.dates import to_local_timestamp
from carefold.keys import ENCOUNTER_KEY, PATIENT_KEY
from carefold.operators.rows import drop_soft_deleted, union_by_name
from carefold.operators.totals import sum_columns
from carefold.plans.cohort import APPOINTMENT_CONCEPTS, home_encounters
from carefold.plans.people import live_patients
from carefold.quality.entry import LATE_ENTRY_DAYS
from carefold.runtime.folders import Folder
from carefold.runtime.scratch import staged, staging
from carefold.sinks.keyed import KeyedFiles
from carefold.sources.landed import Sources
from carefold.sources.schemas import Schema
from carefold.streaming.changelog import ChangeLog, newest_per_key
from carefold.streaming.runner import StreamJob, pin_setting

EPISODE_GAP_DAYS = 210

STATUSES = Schema.of(
    source_db="string",
    patient_id="bigint",
    appointments="bigint",
    last_scheduled="date",
    estado="string",
)
DAILY_ACTIVITY = Schema.of(
    source_db="string",
    activity_date="date",
    encounter_type="int",
    encounters="bigint",
    entered_late="bigint",
    last_entry="timestamp_ntz",
)
EPISODES = Schema.of(
    source_db="string",
    patient_id="bigint",
    first_day="date",
    last_day="date",
    encounters="bigint",
)


def track_retention(
    observations: DataFrame, src: Sources, cut_off: date, home: Folder
) -> StreamJob:
    """Build a job that upserts each patient's latest scheduled appointment and retention status as of ``cut_off``.

    Each batch looks up, shuffles and writes only the affected encounters and patients. ``cut_off``
    determines which appointments are included, so a job cannot be resumed with a different value.
    """
    pin_setting(home, "cut_off", cut_off)
    table = ChangeLog(
        home / "statuses",
        STATUSES,
        PATIENT_KEY,
        partial(newest_per_key, keys=PATIENT_KEY),
    )
    eligible_encounters = home_encounters(src, *codes.CARE_ENCOUNTERS).filter(
        col("encounter_datetime") <= to_local_timestamp(cut_off)
    )
    encounter_files = KeyedFiles(ENCOUNTER_KEY, is_serial=True)
    patient_files = KeyedFiles(PATIENT_KEY)
    encounters = encounter_files.materialize(
        eligible_encounters.select(*ENCOUNTER_KEY, "patient_id")
    )
    patients = patient_files.materialize(live_patients(src).select(PATIENT_KEY))
    last_scheduled = F.max("last_scheduled").alias("last_scheduled")

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        with staging(batch_df.sparkSession) as stage:
            encounter_totals = stage(
                batch_df.groupBy(ENCOUNTER_KEY).agg(
                    count("*").alias("appointments"), last_scheduled
                )
            )
            batch_totals = encounter_totals.join(
                encounter_files.likely_rows(encounters, encounter_totals), ENCOUNTER_KEY
            )
            batch_totals = stage(
                batch_totals.groupBy(PATIENT_KEY).agg(
                    *sum_columns("appointments"), last_scheduled
                )
            )
            updates = stage(
                batch_totals.join(
                    patient_files.likely_rows(patients, batch_totals), PATIENT_KEY
                )
            )
            existing = newest_per_key(table.before(batch, updates), PATIENT_KEY)
            totals = (
                union_by_name([updates, existing])
                .groupBy(PATIENT_KEY)
                .agg(*sum_columns("appointments"), last_scheduled)
            )
            table.append(
                batch,
                totals.withColumn(
                    "estado", retention_label(col("last_scheduled"), lit(cut_off))
                ),
            )

    valid_obs = drop_soft_deleted(observations).filter(
        col("concept_id").isin(*APPOINTMENT_CONCEPTS) & isnotnull("value_datetime")
    )
    appointments = valid_obs.select(
        *ENCOUNTER_KEY, to_date("value_datetime").alias("last_scheduled")
    )
    return StreamJob(home, appointments, process_batch, table.read)


def count_daily_activity(encounters: DataFrame, home: Folder) -> StreamJob:
    """Build a job that counts encounters per database, day and type. Late arrivals update the day they occurred."""
    group_keys = ["source_db", "activity_date", "encounter_type"]
    daily_counts = (
        drop_soft_deleted(encounters)
        .withColumn("activity_date", to_date("encounter_datetime"))
        .dropna(subset=group_keys)
        .groupBy(group_keys)
        .agg(
            count("*").alias("encounters"),
            count_if(datediff("date_created", "activity_date") > LATE_ENTRY_DAYS).alias(
                "entered_late"
            ),
            F.max("date_created").alias("last_entry"),
        )
    )
    table = ChangeLog(
        home / "daily_activity",
        DAILY_ACTIVITY,
        group_keys,
        partial(newest_per_key, keys=group_keys),
    )
    return StreamJob(
        home,
        daily_counts,
        lambda batch_df, batch: table.append(batch, batch_df),
        table.read,
        "update",
    )


def merge_episodes(intervals: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Merge each patient's date intervals that overlap or are at most ``gap_days`` apart."""
    patient_window = Window.partitionBy(PATIENT_KEY).orderBy("first_day")
    previous_max_end = F.max("last_day").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "follows_gap", datediff("first_day", previous_max_end) > gap_days
        )
        .withColumn("episode", count_if("follows_gap").over(patient_window))
        .groupBy(*PATIENT_KEY, "episode")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            *sum_columns("encounters")
        )
        .select(EPISODES.names)
    )


def track_episodes(
    encounters: DataFrame, home: Folder, gap_days: int = EPISODE_GAP_DAYS
) -> StreamJob:
    """Build a job that sessionizes each patient's encounters into continuous episodes of care.

    New encounters never shrink or split an episode, so the stored episodes are the only state
    needed. Each batch rewrites episodes only for the patients it contains.
    """
    pin_setting(home, "gap_days", gap_days)
    table = ChangeLog(
        home / "episodes",
        EPISODES,
        PATIENT_KEY,
        partial(newest_per_key, keys=PATIENT_KEY),
    )
    care_encounters = (
        drop_soft_deleted(encounters)
        .filter(
            col("encounter_type").isin(*codes.CARE_ENCOUNTERS)
            & isnotnull("encounter_datetime")
        )
        .select(*PATIENT_KEY, to_date("encounter_datetime").alias("first_day"))
    )

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        daily_counts = batch_df.groupBy(*PATIENT_KEY, "first_day").agg(
            count("*").alias("encounters")
        )
        with staged(
            daily_counts.withColumn("last_day", col("first_day"))
        ) as new_intervals:
            existing = newest_per_key(table.before(batch, new_intervals), PATIENT_KEY)
            table.append(
                batch,
                merge_episodes(union_by_name([new_intervals, existing]), gap_days),
            )

    return StreamJob(home, care_encounters, process_batch, table.read)
