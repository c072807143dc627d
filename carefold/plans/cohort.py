"""The cohort of patients who have started antiretroviral therapy (ART) at each site, and their retention status."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, isnotnull, lit, to_date, when

from carefold import codes
from carefold.functions.clinical import retention_label
from carefold.functions.dates import to_local_timestamp
from carefold.keys import ENCOUNTER_KEY, PATIENT_KEY
from carefold.operators.rows import drop_soft_deleted, union_by_name
from carefold.plans.people import live_patients
from carefold.plans.programs import enrolments
from carefold.sources.landed import Sources

EVIDENCE_COLUMNS = ["by_regimen", "by_recorded_date", "by_enrolment", "by_pickup"]
START_CONCEPTS = (codes.TREATMENT_PLAN, codes.ART_START_DATE)
APPOINTMENT_CONCEPTS = (codes.NEXT_VISIT, codes.NEXT_PICKUP)


def home_encounters(src: Sources, *encounter_types: int) -> DataFrame:
    """Return the non-voided encounters of the given types at each site's home location."""
    encounters = drop_soft_deleted(src["encounter"]).filter(
        col("encounter_type").isin(*encounter_types)
    )
    return src.at_home(encounters).select(
        *ENCOUNTER_KEY, "patient_id", "encounter_type", "encounter_datetime"
    )


def observed_events(
    src: Sources, obs: DataFrame, concepts: tuple[int, ...]
) -> DataFrame:
    """Return the :func:`care_events` derived from observations."""
    concept = col("concept_id")
    is_plan = concept == codes.TREATMENT_PLAN
    is_started = is_plan & (col("value_coded") == codes.PLAN_STARTED)
    has_date = ~is_plan & isnotnull("value_datetime")
    relevant_obs = drop_soft_deleted(obs).filter(
        concept.isin(*concepts) & (is_started | has_date)
    )
    encounters = home_encounters(
        src, *codes.CARE_ENCOUNTERS, codes.SUMMARY_CARD_ENCOUNTER
    )
    visit_time = when(
        col("encounter_type").isin(*codes.CARE_ENCOUNTERS), col("encounter_datetime")
    )
    is_appointment = concept.isin(*APPOINTMENT_CONCEPTS)
    return relevant_obs.join(encounters, ENCOUNTER_KEY).select(
        *PATIENT_KEY,
        when(is_plan, visit_time).alias("by_regimen"),
        when(concept == codes.ART_START_DATE, col("value_datetime")).alias(
            "by_recorded_date"
        ),
        when(is_appointment, visit_time).alias("booked_at"),
        when(is_appointment, to_date("value_datetime")).alias("appointment"),
    )


def care_events(
    src: Sources,
    cut_off: date,
    concepts: tuple[int, ...] = START_CONCEPTS + APPOINTMENT_CONCEPTS,
) -> DataFrame:
    """Return all events up to the cut-off that affect a patient's ART start date or retention status.

    Each row is either evidence of therapy, timestamped in ``started_at`` and in one of the
    ``EVIDENCE_COLUMNS``, or an ``appointment``. ``known_at`` is the event's effective time.
    All event types share one join of observations to encounters, the library's most expensive step.
    """
    pickups = home_encounters(src, codes.PHARMACY_ENCOUNTER)
    events = union_by_name(
        [
            observed_events(src, src["obs"], concepts),
            enrolments(src).select(
                *PATIENT_KEY, col("date_enrolled").alias("by_enrolment")
            ),
            pickups.select(*PATIENT_KEY, col("encounter_datetime").alias("by_pickup")),
        ]
    )
    timestamps = {
        "started_at": coalesce(*EVIDENCE_COLUMNS),
        "known_at": coalesce(*EVIDENCE_COLUMNS, "booked_at"),
    }
    return events.withColumns(timestamps).filter(
        col("known_at") <= to_local_timestamp(cut_off)
    )


def summarise_cohort(src: Sources, events: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return demographics, ``data_inicio`` and ``agg_exprs`` for each non-voided patient with evidence of therapy.

    Events are aggregated to one row per patient before the person join, so a catch-all patient
    record cannot skew the join.
    """
    start_date = to_date(F.min("started_at")).alias("data_inicio")
    treated = (
        events.groupBy(PATIENT_KEY)
        .agg(start_date, *agg_exprs)
        .filter("data_inicio IS NOT NULL")
    )
    return treated.join(
        live_patients(src).select(*PATIENT_KEY, "uuid", "gender", "birthdate"),
        PATIENT_KEY,
    )


def art_cohort(src: Sources, cut_off: date) -> DataFrame:
    """Return treated patients with the earliest timestamp of each evidence type and the earliest date overall.

    The evidence types are a treatment plan recorded as "started", a start date entered on a form,
    a programme enrolment, and a pharmacy encounter.
    """
    earliest_times = [F.min(name).alias(name) for name in EVIDENCE_COLUMNS]
    cohort = summarise_cohort(
        src, care_events(src, cut_off, START_CONCEPTS), *earliest_times
    )
    return cohort.select("source_db", "patient_id", *EVIDENCE_COLUMNS, "data_inicio")


def treated_patients(
    src: Sources, cut_off: date, grace_days: int = codes.GRACE_DAYS
) -> DataFrame:
    """Return the cohort with each patient's demographics and retention status (``estado``).

    The status is based on the latest appointment date ever scheduled, which is not necessarily
    the most recently booked. Deaths and transfers do not affect it.
    """
    last_scheduled = F.max("appointment").alias("last_scheduled")
    return summarise_cohort(src, care_events(src, cut_off), last_scheduled).withColumns(
        {
            "days_overdue": datediff(lit(cut_off), "last_scheduled"),
            "estado": retention_label(col("last_scheduled"), lit(cut_off), grace_days),
        }
    )


def retention_status(
    src: Sources, cut_off: date, grace_days: int = codes.GRACE_DAYS
) -> DataFrame:
    """Return :func:`treated_patients` without personal details."""
    return treated_patients(src, cut_off, grace_days).select(
        "source_db",
        "patient_id",
        "data_inicio",
        "last_scheduled",
        "days_overdue",
        "estado",
    )
