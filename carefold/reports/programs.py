"""Programme state transition and mortality reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    dense_rank,
    desc,
    explode,
    lead,
    lit,
    rank,
    struct,
    year,
)

from carefold.keys import ENROLMENT_KEY, PATIENT_KEY
from carefold.operators.rows import drop_soft_deleted, union_by_name
from carefold.plans.facts import PICKUP, home_facts
from carefold.plans.people import as_patient, live_people
from carefold.plans.programs import with_enrolment
from carefold.runtime.scratch import materialize
from carefold.sources.landed import Sources

EARLY_DEATH_DAYS = 180


def _dated_states(src: Sources) -> DataFrame:
    """Deduplicate by enrolment, state and start date, keeping the latest end date, before joining to enrolments."""
    valid_states = drop_soft_deleted(src["patient_state"]).filter(
        "state IS NOT NULL AND start_date IS NOT NULL"
    )
    max_end_date = F.max(coalesce("end_date", lit(date.max))).alias("end_date")
    return with_enrolment(
        src,
        valid_states.groupBy(*ENROLMENT_KEY, "state", "start_date").agg(max_end_date),
    )


def state_transitions(src: Sources) -> DataFrame:
    """Count enrolment state transitions per site, with the mean days to each transition."""
    window = Window.partitionBy(ENROLMENT_KEY).orderBy("start_date", "state")
    transitions = _dated_states(src).select(
        *PATIENT_KEY,
        col("state").alias("from_state"),
        lead("state").over(window).alias("to_state"),
        datediff(lead("start_date").over(window), "start_date").alias("days"),
    )
    return (
        transitions.filter("to_state IS NOT NULL")
        .groupBy("source_db", "from_state", "to_state")
        .agg(
            count("*").alias("transitions"),
            count_distinct("patient_id").alias("patients"),
            avg("days").alias("mean_days"),
        )
    )


def _active_spell_at_boundaries(spells: DataFrame) -> DataFrame:
    """Return the maximum ``spell`` covering each date on which one of a patient's spells starts or ends.

    Uses a segment tree: boundaries are ranked, and each spell is assigned to the aligned segments of
    size 1, 2, 4, ... at either end. Each boundary then joins to one segment per level instead of every spell.
    """
    boundaries = spells.select(
        *PATIENT_KEY,
        "spell",
        explode(array("spell.start_date", "end_date")).alias("span_start"),
    )
    ranked = boundaries.withColumn(
        "edge", dense_rank().over(Window.partitionBy(PATIENT_KEY).orderBy("span_start"))
    )
    segment_tree = (
        ranked.groupBy(*PATIENT_KEY, "spell")
        .agg(F.min("edge").alias("first"), F.max("edge").alias("end"))
        .selectExpr("*", "explode(sequence(0, int(log2(end - first + 0.5)))) AS level")
        .selectExpr(
            "*",
            "shiftright(first - 1, level) + 1 AS low",
            "shiftright(end, level) - 1 AS high",
        )
        .filter("low <= high")
        .selectExpr(
            *PATIENT_KEY, "level", "explode(array(low, high)) AS stretch", "spell"
        )
        .groupBy(*PATIENT_KEY, "level", "stretch")
        .agg(F.max("spell").alias("spell"))
    )
    return (
        ranked.select(
            *PATIENT_KEY,
            "span_start",
            "edge",
            F.max("edge").over(Window.partitionBy(PATIENT_KEY)).alias("edges"),
        )
        .selectExpr("*", "explode(sequence(0, int(log2(edges)))) AS level")
        .selectExpr("*", "shiftright(edge, level) AS stretch")
        .join(segment_tree, [*PATIENT_KEY, "level", "stretch"], "left")
        .groupBy(*PATIENT_KEY, "span_start")
        .agg(F.max("spell").alias("spell"))
    )


def state_timeline(src: Sources) -> DataFrame:
    """Split each non-deleted person's full timeline into intervals with at most one active programme state.

    Intervals run from ``span_start`` (inclusive) to ``span_end`` (exclusive); null means unbounded.
    Overlapping states are resolved by latest start date, then by highest state code.
    """
    spells = (
        _dated_states(src)
        .filter("start_date < end_date")
        .groupBy(*PATIENT_KEY, struct("start_date", "state").alias("spell"))
        .agg(F.max("end_date").alias("end_date"))
    )
    people = live_people(src).select(PATIENT_KEY)
    boundaries = _active_spell_at_boundaries(
        spells.join(people, PATIENT_KEY, "left_semi")
    )
    return (
        union_by_name([people, boundaries])
        .selectExpr(
            *PATIENT_KEY,
            "span_start",
            "spell.state AS state_code",
            "spell.start_date AS state_since",
        )
        .withColumn(
            "span_end",
            lead("span_start").over(
                Window.partitionBy(PATIENT_KEY).orderBy("span_start")
            ),
        )
    )


def state_at_pickup(src: Sources) -> DataFrame:
    """Join each pickup to the programme state as of its date. Each pickup matches exactly one interval."""
    joined = src.join_by_patient(
        home_facts(src, PICKUP), materialize(state_timeline(src)), spread_by="obs_id"
    )
    return joined.filter(
        "(span_start IS NULL OR span_start <= day) AND (span_end IS NULL OR day < span_end)"
    ).selectExpr(
        "source_db",
        "obs_id",
        "patient_id",
        "day AS pickup_date",
        "state_code",
        "state_since",
    )


def mortality_by_cause(cohort: DataFrame, deaths: DataFrame) -> DataFrame:
    """Rank causes of death among treated patients within each year."""
    valid_deaths = as_patient(deaths).filter(
        "cause_of_death IS NOT NULL AND death_date IS NOT NULL"
    )
    is_early_death = datediff("death_date", "data_inicio").between(0, EARLY_DEATH_DAYS)
    cause_counts = (
        cohort.join(valid_deaths, PATIENT_KEY)
        .groupBy(year("death_date").alias("death_year"), "cause_of_death")
        .agg(count("*").alias("deaths"), count_if(is_early_death).alias("early_deaths"))
    )
    year_window = Window.partitionBy("death_year")
    return cause_counts.withColumns(
        {
            "year_share": col("deaths") / F.sum("deaths").over(year_window),
            "cause_rank": rank().over(year_window.orderBy(desc("deaths"))),
        }
    )
