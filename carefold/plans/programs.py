"""Treatment programme enrolments and their state history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    to_date,
    unix_date,
)

from carefold import codes
from carefold.functions.text import code_to_label
from carefold.keys import ENROLMENT_KEY, PATIENT_KEY
from carefold.operators.ranking import rank_within
from carefold.operators.rows import drop_soft_deleted
from carefold.plans.people import live_patients
from carefold.runtime.scratch import materialize
from carefold.sources.landed import Sources


def enrolments(src: Sources) -> DataFrame:
    """Return non-voided treatment programme enrolments at each site's home location."""
    return src.at_home(
        drop_soft_deleted(src["patient_program"]).filter(
            col("program_id") == codes.ART_PROGRAM
        )
    )


def with_enrolment(src: Sources, states: DataFrame) -> DataFrame:
    """Join states to :func:`enrolments` whose person and patient records are both non-voided."""
    people = drop_soft_deleted(live_patients(src)).select(
        *PATIENT_KEY, col("uuid").alias("patient_uuid")
    )
    return states.join(
        enrolments(src).drop("voided").join(people, PATIENT_KEY), ENROLMENT_KEY
    )


def program_history(src: Sources) -> DataFrame:
    """Return one row per state in the index format. States of one enrolment share its ``uuid``."""
    return src.tag_site(
        with_enrolment(src, drop_soft_deleted(src["patient_state"]))
    ).select(
        "source_db",
        "patient_id",
        code_to_label(col("state"), codes.STATE_LABELS).alias("estado"),
        to_date("date_enrolled").alias("data_admissao"),
        col("end_date").alias("data_saida"),
        to_date("date_completed").alias("data_fim_tratamento"),
        "uuid",
        "patient_uuid",
        "location_uuid",
    )


def order_program_history(history: DataFrame) -> DataFrame:
    """Add ``sort_rank``, the rank within each site by patient, then enrolment date descending.

    Rows with the same patient and enrolment date tie, so they are ranked as one weighted row.
    """
    nulls_last_key = 2**31
    recency = coalesce(-unix_date("data_admissao"), lit(nulls_last_key))
    staged = materialize(history.withColumn("recency", recency))
    rank_keys = [*PATIENT_KEY, "recency"]
    ranks = rank_within(
        staged.groupBy(rank_keys).count(),
        ["source_db"],
        ["patient_id", "recency"],
        "count",
    )
    detail_cols = [name for name in history.columns if name not in PATIENT_KEY]
    return staged.join(ranks, rank_keys).select(
        "source_db", "patient_id", col("rank").alias("sort_rank"), *detail_cols
    )


def open_exits(src: Sources, cut_off: date) -> DataFrame:
    """Return each enrolled person's latest transfer, suspension, abandonment or death with no end date.

    States closed after ``cut_off`` are excluded too, so a past cut-off is not a point-in-time snapshot.
    """
    exits = drop_soft_deleted(src["patient_state"]).filter(
        col("state").isin(*codes.EXIT_STATES)
        & isnull("end_date")
        & (col("start_date") <= cut_off)
    )
    latest = F.max(struct("start_date", "state"))
    return (
        exits.join(enrolments(src), ENROLMENT_KEY)
        .groupBy(PATIENT_KEY)
        .agg(
            code_to_label(latest["state"], codes.STATE_LABELS).alias("state"),
            latest["start_date"].alias("start_date"),
            count("*").alias("open_exits"),
        )
    )


def open_exit_states(src: Sources, cut_off: date) -> DataFrame:
    """Return :func:`open_exits` for non-voided patients."""
    exits = open_exits(src, cut_off).join(live_patients(src), PATIENT_KEY, "left_semi")
    return exits.select("source_db", "patient_id", "state", "start_date", "open_exits")
