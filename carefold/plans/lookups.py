"""Index lookups for a DataFrame of patients, from a single patient to millions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from carefold import codes
from carefold.functions.dates import to_local_timestamp
from carefold.keys import ENROLMENT_KEY, PERSON_KEY
from carefold.operators.rows import drop_soft_deleted
from carefold.plans.people import as_person, death_records
from carefold.sources.landed import Sources

# Columns returned by a lookup, per index table.
OUTPUT_COLUMNS = {
    "drug_pickup": [
        "pickup_date",
        "next_scheduled",
        "patient_uuid",
        "location_uuid",
        "uuid",
    ],
    "patient_visit": [
        "date_visit",
        "next_scheduled",
        "uuid",
        "patient_uuid",
        "location_uuid",
    ],
    "viral_load": [
        "uuid",
        "viral_load_value",
        "viral_load_type",
        "data_cv",
        "origem_result",
        "location_uuid",
        "patient_uuid",
    ],
    "patient_program": [
        "estado",
        "data_admissao",
        "data_fim_tratamento",
        "patient_uuid",
        "location_uuid",
        "uuid",
    ],
}


def rows_for_patients(
    table: str, index_df: DataFrame, requested_patients: DataFrame
) -> DataFrame:
    """Return index rows from all sites whose ``patient_uuid`` is in ``requested_patients``.

    Duplicate UUIDs in the request do not produce duplicate rows.
    """
    return index_df.join(
        requested_patients.select("patient_uuid"), "patient_uuid", "left_semi"
    ).select(OUTPUT_COLUMNS[table])


def _lookup_patient_uuids(src: Sources, df: DataFrame) -> DataFrame:
    person_keys = as_person(df).select(PERSON_KEY).distinct()
    return (
        src["person"]
        .join(person_keys, PERSON_KEY, "left_semi")
        .selectExpr("uuid AS patient_uuid")
    )


def ever_unsuppressed(src: Sources) -> DataFrame:
    """Return the UUIDs of patients who have ever had a high viral load."""
    is_quantitative = col("concept_id") == codes.VIRAL_LOAD_COPIES
    return _lookup_patient_uuids(
        src,
        drop_soft_deleted(src["obs"]).filter(
            is_quantitative & (col("value_numeric") >= codes.HIGH_VIRAL_LOAD)
        ),
    )


def with_completed_enrolment(src: Sources) -> DataFrame:
    """Return the UUIDs of patients with a completed enrolment in the treatment programme."""
    is_completed = (col("program_id") == codes.ART_PROGRAM) & isnotnull(
        "date_completed"
    )
    return _lookup_patient_uuids(
        src, drop_soft_deleted(src["patient_program"]).filter(is_completed)
    )


def seen_between(src: Sources, start: date, end: date) -> DataFrame:
    """Return the UUIDs of patients with an encounter from ``start`` (inclusive) to ``end`` (exclusive)."""
    encounter_time = col("encounter_datetime")
    return _lookup_patient_uuids(
        src,
        drop_soft_deleted(src["encounter"]).filter(
            (encounter_time >= to_local_timestamp(start))
            & (encounter_time < to_local_timestamp(end))
        ),
    )


def with_death_record(src: Sources) -> DataFrame:
    """Return the UUIDs of patients with a recorded cause of death."""
    return _lookup_patient_uuids(src, death_records(src))


def ever_exited(src: Sources) -> DataFrame:
    """Return the UUIDs of patients ever marked transferred, suspended, lost to follow-up or dead in any programme."""
    exit_states = drop_soft_deleted(src["patient_state"]).filter(
        col("state").isin(*codes.EXIT_STATES)
    )
    exited_enrolments = drop_soft_deleted(src["patient_program"]).join(
        exit_states.select(ENROLMENT_KEY).distinct(), ENROLMENT_KEY, "left_semi"
    )
    return _lookup_patient_uuids(src, exited_enrolments)
