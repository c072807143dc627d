"""Use linked records to deduplicate patients and distinguish transfers from drop-outs."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    min_by,
    struct,
    when,
)

from carefold import codes
from carefold.functions.clinical import is_active, is_expected_in_care
from carefold.keys import PATIENT_KEY
from carefold.linkage.identity import MASTER_KEY
from carefold.operators.rows import union_by_name
from carefold.plans.facts import PICKUP, home_facts
from carefold.plans.people import as_patient
from carefold.plans.roster import patient_outcomes
from carefold.runtime.scratch import materialize
from carefold.sources.landed import Sources


def deduplicate_patients(statuses: DataFrame, identities: DataFrame) -> DataFrame:
    """Return one row per treated person, using their record with the latest scheduled appointment."""
    current = min_by(
        expr(
            "struct(source_db AS current_db, patient_id AS current_id, last_scheduled, estado)"
        ),
        struct(isnull("days_overdue"), "days_overdue", "source_db", "patient_id"),
    )
    return (
        statuses.join(as_patient(identities), PATIENT_KEY)
        .groupBy(MASTER_KEY)
        .agg(
            count("*").alias("records"),
            F.min("data_inicio").alias("data_inicio"),
            current.alias("current"),
        )
        .select("master_db", "master_id", "records", "data_inicio", "current.*")
    )


def _get_pickup_events(src: Sources, linked: DataFrame) -> DataFrame:
    """Return one pickup event per cluster, day and facility, with the lowest patient key as ``record``."""
    pickup_days = home_facts(src, PICKUP).select(*PATIENT_KEY, "day").distinct()
    return (
        src.tag_site(pickup_days.join(as_patient(linked), PATIENT_KEY))
        .groupBy(*MASTER_KEY, "day", "location_uuid")
        .agg(F.min(struct("source_db", "patient_id")).alias("record"))
    )


def transfer_flows(src: Sources, linked: DataFrame) -> DataFrame:
    """Aggregate transfers (a person's consecutive pickups at different facilities) by origin and destination."""
    window = Window.partitionBy(MASTER_KEY).orderBy("day", "location_uuid")
    transitions = _get_pickup_events(src, linked).select(
        *MASTER_KEY,
        lag("location_uuid").over(window).alias("from_location"),
        col("location_uuid").alias("to_location"),
        datediff("day", lag("day").over(window)).alias("gap"),
    )
    return (
        transitions.filter("from_location != to_location")
        .groupBy("from_location", "to_location")
        .agg(
            count("*").alias("moves"),
            count_distinct(*MASTER_KEY).alias("people"),
            avg("gap").alias("mean_gap_days"),
        )
    )


def _find_next_pickup_elsewhere(lookups: DataFrame, pickups: DataFrame) -> DataFrame:
    """Match each lookup row to its cluster's first pickup at another facility on or after its ``day``.

    This is a forward as-of join. Lookups and pickups are unioned and scanned per cluster in descending
    date order. The match is the next pickup or, if that is at the lookup's own facility, the next pickup
    where the facility changes. This avoids joining each lookup to every pickup in its cluster.
    """
    pickup = when(isnotnull("record"), struct("day", "record", "location_uuid"))
    desc_window = Window.partitionBy(MASTER_KEY).orderBy(
        desc("day"), desc_nulls_last("record")
    )
    lookahead_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    next_if_elsewhere = when(
        col("next.location_uuid") != col("location_uuid"), col("next")
    )
    next_change = last(
        when(isnotnull("record"), next_if_elsewhere), ignorenulls=True
    ).over(lookahead_window)
    return (
        union_by_name([pickups, lookups])
        .withColumn("next", last(pickup, ignorenulls=True).over(lookahead_window))
        .withColumn("found", coalesce(next_if_elsewhere, next_change))
        .filter("record IS NULL AND found IS NOT NULL")
        .select(*lookups.columns, "found")
    )


def silent_transfers(src: Sources, linked: DataFrame, cut_off: date) -> DataFrame:
    """Find patients apparently lost to follow-up (LTFU) with a pickup elsewhere around or after their last appointment."""
    ltfu = patient_outcomes(src, cut_off).filter(
        ~is_active() & is_expected_in_care() & isnotnull("last_scheduled")
    )
    join_key = [*MASTER_KEY, "day", "location_uuid"]
    linked_ltfu = materialize(
        ltfu.join(as_patient(linked), PATIENT_KEY)
        .withColumn("day", date_sub("last_scheduled", codes.GRACE_DAYS))
        .select(*PATIENT_KEY, "last_scheduled", *join_key)
    )
    pickups = _get_pickup_events(src, linked).filter(col("day") < cut_off)
    return linked_ltfu.join(
        _find_next_pickup_elsewhere(linked_ltfu.select(join_key).distinct(), pickups),
        join_key,
    ).selectExpr(
        "source_db",
        "patient_id",
        "last_scheduled",
        "found.record.source_db AS found_db",
        "found.record.patient_id AS found_id",
        "found.day AS found_on",
    )
