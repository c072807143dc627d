"""Caseload projections and pharmacy demand forecasts per site."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    months_between,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from carefold.functions.clinical import is_active
from carefold.functions.dates import add_months
from carefold.operators.totals import sum_if
from carefold.reports.adherence import patient_window, pickup_days
from carefold.reports.history import status_periods
from carefold.sources.landed import Sources

TRAINING_MONTHS = 12
PROJECTED_MONTHS = 24
FORECAST_MONTHS = 3
_RECENT_MONTHS = 6


def caseload_projection(
    src: Sources, cut_off: date, months: int = PROJECTED_MONTHS
) -> DataFrame:
    """Project each site's monthly counts of patients in and out of care from last year's transition rates.

    Assumes constant monthly rates of loss to follow-up and return to care, and a constant number
    of patients entering the cohort.
    """
    training_start = add_months(cut_off, -TRAINING_MONTHS).replace(day=1)
    has_ended = isnotnull("valid_to")
    months_in_status = months_between(
        coalesce("valid_to", lit(cut_off.replace(day=1))), "valid_from"
    )
    is_new_entry = col("is_entry") & (col("valid_from") > training_start)

    def aggregate_transitions(has_status: Column) -> Column:
        exit_rate = try_divide(
            count_if(has_status & has_ended), sum_if(has_status, months_in_status)
        )
        return struct(
            count_if(has_status & ~has_ended).cast("double").alias("now"),
            coalesce(exit_rate, lit(0.0)).alias("leaving"),
            (count_if(has_status & is_new_entry) / TRAINING_MONTHS).alias("entering"),
        )

    in_care = col("in_care")
    out_of_care = col("out_of_care")

    def project_next_month(caseload: Column, _: Column) -> Column:
        active = (
            caseload.active * (1 - in_care.leaving)
            + caseload.lost * out_of_care.leaving
            + in_care.entering
        )
        lost = (
            caseload.lost * (1 - out_of_care.leaving)
            + caseload.active * in_care.leaving
            + out_of_care.entering
        )
        return struct(active.alias("active"), lost.alias("lost"))

    initial_caseload = struct(
        in_care.now.alias("active"), out_of_care.now.alias("lost")
    )
    return (
        status_periods(src, training_start, cut_off)
        .groupBy("source_db")
        .agg(
            aggregate_transitions(is_active()).alias("in_care"),
            aggregate_transitions(~is_active()).alias("out_of_care"),
        )
        .withColumn("months_ahead", explode(sequence(lit(1), lit(months))))
        .withColumn(
            "patients",
            aggregate(
                sequence(lit(1), "months_ahead"), initial_caseload, project_next_month
            ),
        )
        .select("source_db", "months_ahead", "patients.*")
    )


def _attendance_patterns(src: Sources, first_month: date, months: int) -> DataFrame:
    """Count pickups by site, pickup month, due month and next pickup month.

    Months are offsets from ``first_month``. Next pickups from that month onwards are masked as null.
    """

    def to_month_offset(date_col: Column | str) -> Column:
        return months_between(trunc(date_col, "month"), lit(first_month)).cast("int")

    next_pickup_month = to_month_offset(
        lead("pickup_date").over(patient_window("pickup_date"))
    )
    pickups = pickup_days(
        src, add_months(first_month, months) - timedelta(days=1)
    ).select(
        "source_db",
        to_month_offset("pickup_date").alias("came"),
        to_month_offset("due_date").alias("due"),
        when(next_pickup_month < 0, next_pickup_month).alias("came_next"),
    )
    return pickups.groupBy(pickups.columns).count()


def _explode_horizons(months: int) -> Column:
    return explode(sequence(lit(0), lit(months - 1))).alias("ahead")


def _build_forecast_inputs(patterns: DataFrame, months: int) -> DataFrame:
    """Build point-in-time features and actuals per site, forecast ``origin`` (month start) and horizon (``ahead``)."""
    origin = col("origin")
    pickup_month = col("came")
    count = col("count")
    target_month = origin + col("ahead")
    is_latest = (pickup_month < origin) & (coalesce("came_next", origin) >= origin)
    is_booked = is_latest & (col("due") == target_month)
    return (
        patterns.withColumn("origin", explode(sequence(lit(-TRAINING_MONTHS), lit(0))))
        .select("*", _explode_horizons(months))
        .groupBy("source_db", "origin", "ahead")
        .agg(
            sum_if(
                pickup_month.between(origin - _RECENT_MONTHS, origin - 1), count
            ).alias("recent"),
            sum_if(is_booked, count).alias("booked"),
            sum_if(is_booked & (col("came_next") == target_month), count).alias("kept"),
            sum_if(pickup_month == target_month, count).alias("actual"),
        )
    )


def demand_forecast(
    src: Sources, first_month: date, months: int = FORECAST_MONTHS
) -> DataFrame:
    """Forecast each site's monthly pharmacy attendance from ``first_month`` using prior data, alongside actuals.

    Attendance has two components: booked appointments that are kept, and all other visits, which
    are proportional to the site's recent attendance. Both rates are estimated per horizon, pooled
    across sites, using a rolling forecast origin at the start of each month of the past year.
    """
    first_month = first_month.replace(day=1)
    is_training_row = expr("origin + ahead < 0 AND recent > 0")

    def pooled_sum(col_name: str) -> Column:
        return F.sum(when(is_training_row, col(col_name))).over(
            Window.partitionBy("ahead")
        )

    show_rate = coalesce(try_divide(pooled_sum("kept"), pooled_sum("booked")), lit(0.0))
    unbooked_rate = coalesce(
        try_divide(pooled_sum("actual") - pooled_sum("kept"), pooled_sum("recent")),
        lit(1 / _RECENT_MONTHS),
    )
    forecasts = (
        _build_forecast_inputs(_attendance_patterns(src, first_month, months), months)
        .withColumn(
            "forecast", show_rate * col("booked") + unbooked_rate * col("recent")
        )
        .filter("origin = 0")
    )
    month_start = F.add_months(lit(first_month), col("ahead")).alias("month_start")
    return (
        src.sites.select("source_db", _explode_horizons(months))
        .join(forecasts, ["source_db", "ahead"], "left")
        .select("source_db", month_start, "actual", "forecast")
        .fillna(0)
    )
