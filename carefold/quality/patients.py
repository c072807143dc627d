"""Patients whose records should be checked against the paper charts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat_ws, isnotnull, lit, sha2

from carefold import codes
from carefold.functions.clinical import is_active
from carefold.keys import PATIENT_KEY
from carefold.operators.ranking import rank_within
from carefold.operators.rows import explode_labels
from carefold.plans.facts import PICKUP, home_facts, aggregate_per_patient
from carefold.plans.roster import patient_outcomes
from carefold.sources.landed import Sources

AUDIT_ONE_IN = 20


def status_conflicts(src: Sources, cut_off: date) -> DataFrame:
    """Return one row per treated patient and conflict between retention status, exit state, death and pickups."""
    last_pickups = aggregate_per_patient(
        src, home_facts(src, PICKUP), [], F.max("day").alias("last_pickup")
    )
    has_death_record = col("death") == 1
    has_death_state = col("state").eqNullSafe(codes.DIED)
    conflict_rules = {
        "dead_but_active": has_death_record & is_active(),
        "exited_but_active": isnotnull("state") & is_active(),
        "death_without_state": has_death_record & ~has_death_state,
        "state_without_death": has_death_state & ~has_death_record,
        "pickup_after_death": col("last_pickup") > col("death_date"),
    }
    patients = patient_outcomes(src, cut_off).join(last_pickups, PATIENT_KEY, "left")
    return explode_labels(patients, "conflict", conflict_rules).select(
        "source_db", "patient_id", "conflict", "estado", "state", "death_date"
    )


def audit_sample(
    statuses: DataFrame, seed: str, one_in_n: int = AUDIT_ONE_IN
) -> DataFrame:
    """Return a deterministic sample stratified by site and status, with at least one patient per stratum.

    Patients are selected in order of a hash of ``seed`` and their key, so the sample can be verified
    and a new seed gives a new sample. ``weight`` scales a finding up to its stratum.
    """
    sample_hash = sha2(concat_ws(":", lit(seed), "source_db", "patient_id"), 256).alias(
        "lot"
    )
    ranked = rank_within(
        statuses.select(*PATIENT_KEY, "estado", sample_hash),
        ["source_db", "estado"],
        ["lot", "patient_id"],
    )
    sample_size = ceil(col("group_size") / one_in_n)
    return ranked.filter(col("rank") <= sample_size).select(
        "source_db",
        "patient_id",
        "estado",
        col("rank").alias("draw_order"),
        col("group_size").alias("stratum_size"),
        (col("group_size") / sample_size).alias("weight"),
    )
