"""Source integrity checks and a breakdown of the observations excluded from the extracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, to_date

from carefold.functions.text import first_matching_label, code_to_label
from carefold.keys import ENCOUNTER_KEY, ENROLMENT_KEY, PATIENT_KEY
from carefold.operators.rows import union_by_name, explode_labels
from carefold.operators.skew import broadcast_if_local
from carefold.operators.totals import sum_columns
from carefold.plans.facts import ALL_KINDS, has_concept, type_matches_concept
from carefold.plans.people import as_patient
from carefold.sources.landed import Sources


def _rule_violations(
    df: DataFrame, key_col: str, rules: dict[str, Column]
) -> DataFrame:
    violations = explode_labels(df, "rule", rules)
    return violations.select(
        "source_db", "rule", lit(key_col).alias("key_column"), col(key_col).alias("key")
    )


def integrity_failures(src: Sources) -> DataFrame:
    """Return one row per source row and violated rule, with the row's key. Voided rows are checked too."""
    match_flag = "TRUE AS found"
    is_unmatched = isnull("found")

    people = as_patient(src["person"]).selectExpr(*PATIENT_KEY, "birthdate", match_flag)
    encounter_date = to_date("encounter_datetime")
    encounter_violations = _rule_violations(
        src.join_by_patient(src["encounter"], people, "encounter_id", "left"),
        "encounter_id",
        {
            "encounter_without_person": is_unmatched,
            "encounter_before_birth": encounter_date < col("birthdate"),
            "encounter_after_entry": encounter_date > to_date("date_created"),
        },
    )
    encounters = src["encounter"].selectExpr(
        *ENCOUNTER_KEY, "patient_id", "voided AS encounter_voided", match_flag
    )
    obs_violations = _rule_violations(
        src["obs"]
        .filter("encounter_id IS NOT NULL")
        .join(encounters, ENCOUNTER_KEY, "left"),
        "obs_id",
        {
            "obs_without_encounter": is_unmatched,
            "obs_person_mismatch": col("person_id") != col("patient_id"),
            "live_obs_in_voided_encounter": (col("voided") == 0)
            & (col("encounter_voided") == 1),
        },
    )
    state_violations = _rule_violations(
        src["patient_state"].join(
            src["patient_program"].selectExpr(*ENROLMENT_KEY, match_flag),
            ENROLMENT_KEY,
            "left",
        ),
        "patient_program_id",
        {
            "state_without_enrolment": is_unmatched,
            "state_ends_before_start": col("end_date") < col("start_date"),
        },
    )
    return union_by_name([encounter_violations, obs_violations, state_violations])


def extract_loss_funnel(src: Sources) -> DataFrame:
    """Count appointment and viral load observations per database by the first extract filter they fail."""
    is_voided = "voided IS DISTINCT FROM 0"
    # Pre-aggregating also avoids join skew from the many observations with a null encounter ID.
    obs_counts = (
        src["obs"]
        .filter(has_concept(*ALL_KINDS))
        .groupBy(*ENCOUNTER_KEY, "concept_id", expr(f"{is_voided} AS obs_voided"))
        .agg(count("*").alias("observations"))
    )
    encounters = src["encounter"].withColumn("encounter_voided", expr(is_voided))
    home_locations = broadcast_if_local(src.sites).selectExpr(
        "source_db", "location_id AS home_id"
    )
    obs_drop_reason = first_matching_label(
        {
            "no_site": isnull("home_id"),
            "obs_voided": col("obs_voided"),
            "no_encounter": isnull("encounter_voided"),
            "encounter_voided": col("encounter_voided"),
            "wrong_type": isnull("encounter_type") | ~type_matches_concept(*ALL_KINDS),
            "not_at_home": expr("location_id IS DISTINCT FROM home_id"),
            "no_time": isnull("encounter_datetime"),
        }
    )
    dataset_by_concept = {
        concept: kind.dataset for kind in ALL_KINDS for concept in kind.concepts
    }
    counts_by_patient = (
        obs_counts.join(encounters, ENCOUNTER_KEY, "left")
        .join(home_locations, "source_db", "left")
        .groupBy(
            *PATIENT_KEY,
            code_to_label(col("concept_id"), dataset_by_concept).alias("dataset"),
            obs_drop_reason.alias("lost_early"),
        )
        .agg(*sum_columns("observations"))
    )
    people = as_patient(src["person"]).selectExpr(
        *PATIENT_KEY, f"{is_voided} AS person_voided"
    )
    person_drop_reason = first_matching_label(
        {"no_person": isnull("person_voided"), "person_voided": col("person_voided")}
    )
    outcome = coalesce("lost_early", person_drop_reason, lit("extracted")).alias(
        "outcome"
    )
    return (
        counts_by_patient.join(people, PATIENT_KEY, "left")
        .groupBy("source_db", "dataset", outcome)
        .agg(*sum_columns("observations"))
    )
