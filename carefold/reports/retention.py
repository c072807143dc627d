"""Reports on treatment initiation, retention in care and dropout."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    greatest,
    inline,
    isnull,
    lit,
    product,
    struct,
    to_date,
    trunc,
    when,
    year,
)

from carefold import codes
from carefold.functions import clinical
from carefold.functions.dates import explode_months, next_midnight, to_local_timestamp
from carefold.keys import PATIENT_KEY
from carefold.operators.ranking import rank_within
from carefold.operators.totals import sum_columns, with_subtotals
from carefold.plans.cohort import care_events, summarise_cohort
from carefold.plans.roster import patient_outcomes, with_personal_details
from carefold.sinks.tables import from_folder_name, to_folder_name
from carefold.sources.landed import Sources

MILESTONE_MONTHS = (6, 12, 24)


def retention_summary(outcomes_df: DataFrame) -> DataFrame:
    """Count patients, active patients, deaths and unexplained dropouts by facility, sex and age band."""
    dimensions = {
        "location_uuid": col("location_uuid"),
        "sex": coalesce(clinical.sex(col("gender")), lit("unknown")),
        "age_band": coalesce(clinical.age_band(col("idade_actual")), lit("unknown")),
    }
    counts_df = (
        outcomes_df.withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(
            count("*").alias("patients"),
            count_if(clinical.is_active()).alias("active"),
            F.sum("death").alias("dead"),
            count_if(clinical.is_unexplained_dropout()).alias("unexplained"),
        )
    )
    totals_df = with_subtotals(
        counts_df,
        list(dimensions),
        *sum_columns("patients", "active", "dead", "unexplained")
    )
    return totals_df.withColumn("active_share", col("active") / col("patients"))


def monthly_starts(
    cohort_df: DataFrame, sites_df: DataFrame, first_month: date, cut_off: date
) -> DataFrame:
    """Count new and cumulative treatment starts for every site and month before the cut-off."""
    start = lit(first_month)
    months_df = sites_df.select(
        "source_db",
        explode_months(start, date_sub(lit(cut_off), 1)).alias("month_start"),
    )
    # Starts before the first month count towards its running total, but not towards its new starts.
    report_month = greatest(trunc("data_inicio", "month"), start).alias("month_start")
    starts_df = cohort_df.groupBy("source_db", report_month).agg(
        count_if(col("data_inicio") >= start).alias("starts"), count("*").alias("added")
    )
    cumulative = F.sum("added").over(
        Window.partitionBy("source_db").orderBy("month_start")
    )
    return (
        months_df.join(starts_df, ["source_db", "month_start"], "left")
        .fillna(0)
        .select("source_db", "month_start", "starts", cumulative.alias("cumulative"))
    )


def cohort_retention(
    src: Sources, cut_off: date, milestones: Sequence[int] = MILESTONE_MONTHS
) -> DataFrame:
    """Compute the retention rate by site and start year at each milestone, in months since treatment start."""
    daily_df = (
        care_events(src, cut_off)
        .groupBy(*PATIENT_KEY, next_midnight(col("known_at")).alias("known_on"))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("appointment").alias("appointment"),
        )
        .withColumn(
            "start", to_date(F.min("started_at").over(Window.partitionBy(PATIENT_KEY)))
        )
    )

    def snapshot_at(months: int) -> Column:
        known_appointment = when(
            col("known_on") <= add_months("start", months), col("appointment")
        )
        return struct(
            lit(months).alias("months_after"),
            F.max(known_appointment).alias("furthest"),
        )

    patients_df = summarise_cohort(
        src, daily_df, array(*map(snapshot_at, milestones)).alias("standings")
    )
    milestone_date = add_months("data_inicio", col("months_after"))
    is_retained = (
        clinical.retention_label(col("furthest"), milestone_date) == codes.ACTIVE
    )
    return (
        patients_df.select("source_db", "data_inicio", inline("standings"))
        .filter(milestone_date <= cut_off)
        .groupBy("source_db", year("data_inicio").alias("start_year"), "months_after")
        .agg(count("*").alias("patients"), count_if(is_retained).alias("retained"))
        .withColumn("retained_share", col("retained") / col("patients"))
    )


def roster_changes(src: Sources, before: date, after: date) -> DataFrame:
    """Find patients who were new, lost or returned between two cut-offs, in a single pass over the events."""
    was_known_before = col("known_at") <= to_local_timestamp(before)
    last_scheduled_before = F.max(when(was_known_before, col("appointment")))
    was_in_cohort = F.min("started_at") <= to_local_timestamp(before)
    patients_df = summarise_cohort(
        src,
        care_events(src, after),
        when(
            was_in_cohort, clinical.retention_label(last_scheduled_before, lit(before))
        ).alias("estado_before"),
        clinical.retention_label(F.max("appointment"), lit(after)).alias(
            "estado_after"
        ),
        F.max("appointment").alias("last_scheduled"),
    )
    movement = (
        when(isnull("estado_before"), "new")
        .when(col("estado_after") == codes.ACTIVE, "returned")
        .otherwise("lost")
    )
    return patients_df.filter("estado_before IS DISTINCT FROM estado_after").select(
        "source_db",
        "patient_id",
        movement.alias("movement"),
        "estado_before",
        "estado_after",
        "last_scheduled",
    )


def tracing_list(src: Sources, cut_off: date) -> DataFrame:
    """List unexplained dropouts with contact details, ranked within each site by fewest days overdue."""
    dropouts_df = with_personal_details(
        patient_outcomes(src, cut_off).filter(clinical.is_unexplained_dropout()), src
    )
    detail_cols = [
        "days_overdue",
        "nid",
        "nome_completo",
        "telefone",
        "bairro",
        "ponto_referencia",
    ]
    sort_cols = [asc_nulls_last("days_overdue"), "patient_id"]
    ranked_df = rank_within(
        dropouts_df.select(*PATIENT_KEY, *detail_cols), ["source_db"], sort_cols
    )
    return ranked_df.select(
        "source_db", "patient_id", col("rank").alias("call_order"), *detail_cols
    )


def write_tracing_lists(tracing_df: DataFrame, path: str) -> DataFrame:
    """Write the lists partitioned by site and read them back. File name order matches call order."""
    sort_cols = ["source_db", "call_order"]
    site = col("source_db")
    sorted_df = tracing_df.withColumn("source_db", to_folder_name(site)).orderBy(
        sort_cols
    )
    sorted_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("source_db").parquet(path)
    written_df = tracing_df.sparkSession.read.schema(tracing_df.schema).parquet(path)
    return written_df.withColumn("source_db", from_folder_name(site)).select(
        tracing_df.columns
    )


def time_to_dropout(outcomes_df: DataFrame, cut_off: date) -> DataFrame:
    """Compute each site's Kaplan-Meier retention curve, by days since treatment start.

    Active patients are censored at the cut-off. Deceased, transferred and suspended patients are
    censored at their last appointment.
    """
    followup_end = when(clinical.is_active(), lit(cut_off)).otherwise(
        col("last_scheduled")
    )
    duration = greatest(datediff(followup_end, "data_inicio"), lit(0))
    durations_df = outcomes_df.groupBy(
        "source_db", duration.alias("duration_days")
    ).agg(
        count("*").alias("patients"),
        count_if(~clinical.is_active() & clinical.is_expected_in_care()).alias(
            "dropouts"
        ),
    )
    site_window = Window.partitionBy("source_db")
    conditional_survival = 1 - col("dropouts") / col("at_risk")
    return (
        durations_df.withColumn(
            "at_risk",
            F.sum("patients").over(site_window.orderBy(desc("duration_days"))),
        )
        .filter("dropouts > 0")
        .withColumn(
            "survival",
            product(conditional_survival).over(site_window.orderBy("duration_days")),
        )
        .select("source_db", "duration_days", "at_risk", "dropouts", "survival")
    )
