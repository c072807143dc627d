"""Viral load monitoring reports: testing coverage, suppression and tests due."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    try_divide,
    unix_date,
    when,
)

from carefold.functions.clinical import (
    is_active,
    is_high_viral_load,
    is_valid_result,
    result_value,
)
from carefold.functions.dates import add_months
from carefold.keys import PATIENT_KEY
from carefold.operators.totals import sum_columns, with_subtotals
from carefold.plans.cohort import retention_status
from carefold.plans.facts import (
    VIRAL_LOAD,
    VISIT,
    FactKind,
    has_concept,
    home_facts,
    aggregate_per_patient,
)
from carefold.sources.landed import Sources

# Days until a test is due: after starting therapy, after a high result, after a suppressed one.
FIRST_TEST_DAYS = 180
REPEAT_TEST_DAYS = 90
ROUTINE_TEST_DAYS = 365
# A test counts as a follow-up if it falls within this range of days after a high result.
FOLLOWUP_DAYS = (60, 365)


def _is_usable() -> Column:
    return has_concept(VIRAL_LOAD) & is_valid_result(
        col("value_numeric"), col("value_coded")
    )


def latest_results(src: Sources, cut_off: date) -> DataFrame:
    """Return each patient's latest valid result before the cut-off, breaking same-day ties by highest value."""
    results_df = home_facts(src, VIRAL_LOAD).filter(
        _is_usable() & (col("day") < cut_off)
    )
    daily_df = aggregate_per_patient(
        src,
        results_df,
        ["day"],
        F.max(struct("value_numeric", "obs_id", "value_coded")).alias("result"),
    )
    latest = max_by("result", "day")
    return daily_df.groupBy("source_db", "patient_id").agg(
        latest["obs_id"].alias("obs_id"),
        F.max("day").alias("data_cv"),
        result_value(latest["value_numeric"], latest["value_coded"]).alias(
            "viral_load_value"
        ),
        (~is_high_viral_load(latest["value_numeric"])).alias("suppressed"),
        count("*").alias("test_days"),
    )


def _cohort_with_results(src: Sources, cut_off: date) -> DataFrame:
    return retention_status(src, cut_off).join(
        latest_results(src, cut_off), PATIENT_KEY, "left"
    )


def care_cascade(src: Sources, cut_off: date) -> DataFrame:
    """Compute the care cascade per facility and overall.

    Each stage is a subset of the previous one: started, active, tested within a year, suppressed.
    """
    is_tested = is_active() & (col("data_cv") >= add_months(cut_off, -12))
    counts_df = (
        src.tag_site(_cohort_with_results(src, cut_off))
        .groupBy("location_uuid")
        .agg(
            count("*").alias("started"),
            count_if(is_active()).alias("active"),
            count_if(is_tested).alias("tested"),
            count_if(is_tested & col("suppressed")).alias("suppressed"),
        )
    )
    # Add a row of zeros with a null facility so the grand total appears even for an empty cohort.
    zeros_df = src.spark.sql("VALUES (NULL, 0, 0, 0, 0)")
    totals_df = with_subtotals(
        counts_df.union(zeros_df),
        ["location_uuid"],
        *sum_columns(*counts_df.columns[1:])
    )
    return totals_df.filter("location_uuid IS NOT NULL").withColumns(
        {
            "coverage": try_divide("tested", "active"),
            "suppression": try_divide("suppressed", "tested"),
        }
    )


def tests_due(src: Sources, cut_off: date) -> DataFrame:
    """Return active patients whose next test is due by the cut-off, with the reason."""

    def schedule_test(reason: str, date_col: str, days: int) -> Column:
        return struct(
            lit(reason).alias("reason"), date_add(date_col, days).alias("due_date")
        )

    next_test = (
        when(
            isnull("data_cv"),
            schedule_test("never_tested", "data_inicio", FIRST_TEST_DAYS),
        )
        .when(col("suppressed"), schedule_test("routine", "data_cv", ROUTINE_TEST_DAYS))
        .otherwise(schedule_test("repeat_after_high", "data_cv", REPEAT_TEST_DAYS))
    )
    return (
        _cohort_with_results(src, cut_off)
        .filter(is_active())
        .withColumn("next_test", next_test)
        .withColumnsRenamed(
            {"data_cv": "last_test", "last_scheduled": "next_appointment"}
        )
        .select(
            "source_db", "patient_id", "next_test.*", "last_test", "next_appointment"
        )
        .filter(col("due_date") <= cut_off)
    )


def days_with_tests(src: Sources, other_kind: FactKind) -> DataFrame:
    """Return one row per patient and ``day`` with a valid result or a fact of ``other_kind``.

    ``high`` is null on days without a result. ``attended`` and ``due_date`` come from ``other_kind``.
    """
    is_other_kind = has_concept(other_kind)
    return aggregate_per_patient(
        src,
        home_facts(src, VIRAL_LOAD, other_kind).filter(is_other_kind | _is_usable()),
        ["day"],
        F.max(when(~is_other_kind, is_high_viral_load(col("value_numeric")))).alias(
            "high"
        ),
        F.max(is_other_kind).alias("attended"),
        F.max(when(is_other_kind, col("next_scheduled"))).alias("due_date"),
    )


def high_result_followup(src: Sources) -> DataFrame:
    """Return the follow-up test, outcome and intervening visit count for each patient-day with a high result."""
    patient_window = Window.partitionBy(PATIENT_KEY).orderBy(unix_date("day"))
    visit_flag = col("attended").cast("long")
    test = when(
        isnotnull("high"),
        struct("day", "high", (col("visits") - visit_flag).alias("earlier_visits")),
    )
    outcome = (
        when(isnull("repeat"), "no_followup")
        .when(col("repeat.high"), "still_high")
        .otherwise("resuppressed")
    )
    return (
        days_with_tests(src, VISIT)
        .withColumn("visits", F.sum(visit_flag).over(patient_window))
        .filter("high IS NOT NULL")
        .withColumn(
            "repeat", F.min(test).over(patient_window.rangeBetween(*FOLLOWUP_DAYS))
        )
        .filter("high")
        .select(
            "source_db",
            "patient_id",
            col("day").alias("high_date"),
            col("repeat.day").alias("followup_date"),
            outcome.alias("outcome"),
            (col("repeat.earlier_visits") - col("visits")).alias("visits_between"),
        )
    )
