"""Entry points for the streaming jobs, backfilled from a folder of landed source tables.

The first call replays historical data into a new job under ``job_dir``, which defaults to a scratch
folder. Later calls resume that job and process new files in ``job_dir/inbox/<table>``. Each call
returns the job's output table.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carefold.codes import VIRAL_LOAD_COPIES
from carefold.defaults import CUT_OFF
from carefold.operators.rows import drop_soft_deleted
from carefold.plans.cohort import APPOINTMENT_CONCEPTS
from carefold.plans.facts import PICKUP, has_type
from carefold.runtime.folders import Folder
from carefold.runtime.scratch import scratch_path
from carefold.sources.landed import Sources
from carefold.sources.schemas import SOURCE_TABLES
from carefold.streaming import alerts, loads, status
from carefold.streaming.replay import assign_deliveries, replay
from carefold.streaming.runner import StreamJob, read_inbox_stream


def _run_backfill(
    spark: SparkSession,
    job_dir: str | None,
    build: Callable[..., StreamJob],
    **history: DataFrame
) -> DataFrame:
    """Backfill a job from each table's ``history``, which only needs the rows and columns the job reads."""
    home = Folder(spark, job_dir or scratch_path(spark, "stream"))
    inbox = home / "inbox"
    job = build(
        *(read_inbox_stream(inbox / table, SOURCE_TABLES[table]) for table in history),
        home=home
    )
    replay(
        job,
        inbox,
        list(history),
        lambda table: assign_deliveries(drop_soft_deleted(history[table])),
    )
    return job.read()


def _select_observations(
    src: Sources, concepts: Sequence[int], *columns: str
) -> DataFrame:
    observations = src["obs"].filter(col("concept_id").isin(*concepts))
    return observations.select(
        "source_db", "concept_id", "voided", "date_created", *columns
    )


def _select_encounters(encounters: DataFrame, *columns: str) -> DataFrame:
    return encounters.select(
        "source_db",
        "encounter_type",
        "encounter_datetime",
        "voided",
        "date_created",
        *columns
    )


def stream_pickups_to_index(
    spark: SparkSession, source_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Load pickups exactly once as their encounters and observations arrive, in either order."""
    src = Sources(spark, source_dir)
    encounters = _select_encounters(
        src["encounter"].filter(has_type(PICKUP)),
        "encounter_id",
        "patient_id",
        "location_id",
    )
    observations = _select_observations(
        src, PICKUP.concepts, "encounter_id", "obs_id", "uuid", "value_datetime"
    )
    return _run_backfill(
        spark,
        job_dir,
        partial(loads.load_pickups, src=src),
        encounter=encounters,
        obs=observations,
    )


def stream_distinct_observations(
    spark: SparkSession, source_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Deduplicate observations, which electronic transfers can redeliver from other databases."""
    deduplicated = _run_backfill(
        spark,
        job_dir,
        loads.load_distinct_observations,
        obs=Sources(spark, source_dir)["obs"],
    )
    return deduplicated.select(
        "source_db",
        "obs_id",
        "uuid",
        "person_id",
        "concept_id",
        "obs_datetime",
        "date_created",
    )


def stream_retention_status(
    spark: SparkSession,
    source_dir: str,
    job_dir: str | None = None,
    cut_off: date = CUT_OFF,
) -> DataFrame:
    """Update each patient's latest scheduled appointment and retention status as observations arrive."""
    src = Sources(spark, source_dir)
    observations = _select_observations(
        src, APPOINTMENT_CONCEPTS, "encounter_id", "value_datetime"
    )
    return _run_backfill(
        spark,
        job_dir,
        partial(status.track_retention, src=src, cut_off=cut_off),
        obs=observations,
    )


def stream_daily_site_activity(
    spark: SparkSession, source_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Count encounters per database, day and type, updating past days for late-arriving encounters."""
    encounters = _select_encounters(Sources(spark, source_dir)["encounter"])
    return _run_backfill(
        spark, job_dir, status.count_daily_activity, encounter=encounters
    )


def stream_care_episodes(
    spark: SparkSession, source_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Track each patient's episodes of care, merging two when a late-arriving encounter closes the gap."""
    encounters = _select_encounters(
        Sources(spark, source_dir)["encounter"], "patient_id"
    )
    return _run_backfill(spark, job_dir, status.track_episodes, encounter=encounters)


def stream_viral_load_alerts(
    spark: SparkSession, source_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a new result shows that a viral load has become high or been resuppressed."""
    src = Sources(spark, source_dir)
    observations = _select_observations(
        src, [VIRAL_LOAD_COPIES], "obs_id", "person_id", "obs_datetime", "value_numeric"
    )
    return _run_backfill(spark, job_dir, alerts.watch_viral_loads, obs=observations)
