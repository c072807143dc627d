"""Incremental merge of pickups created or voided since the last load."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from carefold.functions.dates import to_local_timestamp
from carefold.jobs.run import Run
from carefold.keys import ENCOUNTER_KEY
from carefold.operators.pruning import pruned_semi_join
from carefold.operators.rows import create_literal_df, union_by_name
from carefold.plans.facts import PICKUP, has_concept, has_type
from carefold.plans.people import live_people
from carefold.runtime.scratch import staging
from carefold.sinks.audit import split_rejects
from carefold.sinks.index import Index
from carefold.sinks.schemas import CHANGE_WATERMARKS
from carefold.sources.landed import Sources

_MERGE_KEY = ["uuid", "location_uuid"]


def _watermark_column(watermarks: Mapping[str, datetime]) -> Column:
    map_args = (
        arg
        for name, watermark in watermarks.items()
        for arg in (lit(name), to_local_timestamp(watermark))
    )
    return create_map(*map_args).cast("map<string, timestamp_ntz>")[col("source_db")]


def changed_encounters(src: Sources, watermarks: Mapping[str, datetime]) -> DataFrame:
    """Return the keys of pharmacy encounters changed at or after their database's watermark.

    An encounter counts as changed if it or its appointment observation was created or voided.
    """

    def changed_since(watermark: Column) -> Column:
        return (col("date_created") >= watermark) | (col("date_voided") >= watermark)

    # The literal lower bound is pushed down to the Parquet scans, which can then skip older row groups.
    is_recent = changed_since(
        to_local_timestamp(min(watermarks.values(), default=datetime.min))
    )
    is_recent &= changed_since(_watermark_column(watermarks))
    source_dfs = src["obs"].filter(has_concept(PICKUP)), src["encounter"].filter(
        has_type(PICKUP)
    )
    return union_by_name(
        df.filter(is_recent).select(ENCOUNTER_KEY) for df in source_dfs
    ).distinct()


def pickup_changes(
    src: Sources, watermarks: Mapping[str, datetime], changed_keys_df: DataFrame
) -> DataFrame:
    """Return pickup observations changed at or after their database's watermark.

    An observation counts as changed if it or its encounter was created or voided. Only rows matching
    the keys from :func:`changed_encounters` are joined. ``stands`` indicates whether the observation
    is still a valid pickup; if false, the change is a delete.
    """
    obs_df, encounter_df = (
        pruned_semi_join(src[table], changed_keys_df, is_serial=True)
        for table in ("obs", "encounter")
    )
    last_modified = greatest("date_created", "date_voided")
    pickup_obs_df = obs_df.filter(has_concept(PICKUP) & isnotnull("uuid")).select(
        *ENCOUNTER_KEY,
        "obs_id",
        "uuid",
        "date_created",
        "voided",
        to_date("value_datetime").alias("next_scheduled"),
        last_modified.alias("obs_touched"),
    )
    pickup_encounters_df = src.at_home(encounter_df.filter(has_type(PICKUP))).select(
        *ENCOUNTER_KEY,
        "patient_id",
        when(col("voided") == 0, to_date("encounter_datetime")).alias("pickup_date"),
        last_modified.alias("encounter_touched"),
    )
    changes_df = (
        pickup_obs_df.join(pickup_encounters_df, ENCOUNTER_KEY)
        .withColumn("changed_at", greatest("obs_touched", "encounter_touched"))
        .filter(col("changed_at") >= _watermark_column(watermarks))
    )
    people_df = live_people(src).withColumn("person_is_live", lit(True))
    is_valid_pickup = (
        (col("voided") == 0) & isnotnull("pickup_date") & col("person_is_live")
    )
    return src.tag_site(
        src.join_by_patient(changes_df, people_df, "obs_id", "left")
    ).select(
        *_MERGE_KEY,
        "patient_uuid",
        "pickup_date",
        "next_scheduled",
        "date_created",
        "source_db",
        "obs_id",
        "changed_at",
        coalesce(is_valid_pickup, lit(False)).alias("stands"),
    )


def get_watermarks(index: Index) -> dict[str, datetime]:
    """Return the timestamp of the latest merged change for each previously merged database."""
    return dict(
        index.change_marks.read()
        .groupBy("source_db")
        .agg(F.max("applied_to"))
        .collect()
    )


def merge_pickup_changes(run: Run, since: datetime | None = None) -> None:
    """Merge pickup changes made at or after ``since``, which defaults to each database's watermark.

    Databases deliver on different schedules, so each has its own watermark, committed with the rows.
    A change dated after the run is applied but does not advance the watermark: one mistyped year would
    otherwise cause all later changes to be skipped. For each changed key, existing rows are deleted and
    the most recently created valid pickup is inserted. Write volume scales with the size of the change set.
    """
    locations = run.src.site_locations
    entry = run.entry(PICKUP.table, "changes")
    with staging(run.src.spark) as stage, run.index.change(entry) as index:
        stored_watermarks = {} if since else get_watermarks(index)
        watermarks = {
            name: since or stored_watermarks.get(name, datetime.min)
            for name in locations
        }
        changes_df = stage(
            pickup_changes(
                run.src, watermarks, stage(changed_encounters(run.src, watermarks))
            )
        )
        valid_df, rejected_df = split_rejects(
            index.without_erased(changes_df.filter("stands")),
            PICKUP.table,
            run.run_time,
        )
        index.rejects.append(entry, rejected_df)
        latest_pickup = max_by(
            struct("pickup_date", "next_scheduled", "patient_uuid"),
            struct("date_created", "source_db", "obs_id"),
        )
        upserts_df = (
            valid_df.groupBy(_MERGE_KEY)
            .agg(latest_pickup.alias("newest"))
            .select(*_MERGE_KEY, "newest.*")
        )
        index[PICKUP.table].delete_and_insert(changes_df.select(_MERGE_KEY), upserts_df)
        past_changes_df = changes_df.filter(
            col("changed_at") <= to_local_timestamp(run.run_time)
        )
        new_watermarks = dict(
            past_changes_df.groupBy("source_db").agg(F.max("changed_at")).collect()
        )
        watermark_rows = [
            (name, locations[name], start, new_watermarks.get(name, start))
            for name, start in watermarks.items()
        ]
        index.change_marks.replace(
            create_literal_df(run.src.spark, watermark_rows, CHANGE_WATERMARKS.ddl),
            rebalance=False,
        )
