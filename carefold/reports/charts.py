"""Denormalized views of patient records for analysts and clinicians."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    isnotnull,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)

from carefold import codes
from carefold.keys import ENCOUNTER_KEY
from carefold.operators.rows import drop_soft_deleted
from carefold.plans.facts import (
    ALL_KINDS,
    PICKUP,
    VIRAL_LOAD,
    VISIT,
    home_facts,
    with_form_name,
    with_patient_uuid,
)
from carefold.sources.landed import Sources

RECENT_EVENTS = 10

# Maps each pivoted column to its concept ID and the obs column that holds its value.
FLAT_COLUMNS = {
    "next_visit": (codes.NEXT_VISIT, "value_datetime"),
    "next_pickup": (codes.NEXT_PICKUP, "value_datetime"),
    "recorded_start": (codes.ART_START_DATE, "value_datetime"),
    "plan_code": (codes.TREATMENT_PLAN, "value_coded"),
    "viral_load_code": (codes.VIRAL_LOAD_QUALITATIVE, "value_coded"),
    "viral_load_copies": (codes.VIRAL_LOAD_COPIES, "value_numeric"),
}


def flat_encounters(src: Sources) -> DataFrame:
    """Return one row per non-deleted encounter, with the last entered value for each of the ``FLAT_COLUMNS``."""

    def latest_value(concept_id: int, value_col: str) -> Column:
        return max_by(
            value_col,
            when(
                (col("concept_id") == concept_id) & isnotnull(value_col), col("obs_id")
            ),
        )

    pivoted_obs = (
        drop_soft_deleted(src["obs"])
        .groupBy(ENCOUNTER_KEY)
        .agg(
            count("*").alias("observations"),
            *(latest_value(*spec).alias(name) for name, spec in FLAT_COLUMNS.items()),
        )
    )
    encounters = with_form_name(
        src,
        drop_soft_deleted(src["encounter"]).join(pivoted_obs, ENCOUNTER_KEY, "left"),
        "form_name",
    )
    return encounters.fillna({"observations": 0}).select(
        "source_db",
        "encounter_id",
        "patient_id",
        "encounter_type",
        "encounter_datetime",
        "form_name",
        "observations",
        *FLAT_COLUMNS,
    )


def patient_chart(src: Sources, max_recent_events: int = RECENT_EVENTS) -> DataFrame:
    """Return one row per patient UUID across all sites, with event counts, facilities and the latest events.

    Each patient's events are deduplicated by day, kind and facility.
    """
    facts = with_patient_uuid(src, home_facts(src, *ALL_KINDS)).filter(
        "patient_uuid IS NOT NULL"
    )
    events = facts.select("patient_uuid", "day", "kind", "location_uuid").distinct()
    recency_window = Window.partitionBy("patient_uuid").orderBy(
        desc("day"), "kind", "location_uuid"
    )
    event = struct("day", "kind", "location_uuid").alias("event")
    recent_event = when(col("place") <= max_recent_events, struct("place", event))
    kinds_by_column = {"pickups": PICKUP, "visits": VISIT, "tests": VIRAL_LOAD}
    return (
        events.withColumn("place", row_number().over(recency_window))
        .groupBy("patient_uuid")
        .agg(
            *(
                count_if(col("kind") == kind.name).alias(name)
                for name, kind in kinds_by_column.items()
            ),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
            sort_array(collect_set("location_uuid")).alias("locations"),
            sort_array(collect_list(recent_event))["event"].alias("recent"),
        )
    )
