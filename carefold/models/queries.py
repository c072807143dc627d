"""Entry points that run each model on a directory of landed source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carefold.defaults import CUT_OFF, LAST_OBSERVED_DAY, TRAINING_END
from carefold.functions.dates import add_months
from carefold.models import planning, risk, segments
from carefold.reports.queries import pickup_punctuality
from carefold.sources.landed import Sources


def missed_pickup_risk(
    spark: SparkSession,
    source_dir: str,
    training_end: date = TRAINING_END,
    cut_off: date = CUT_OFF,
    last_observed: date = LAST_OBSERVED_DAY,
) -> DataFrame:
    """Score each pickup for the risk that the patient misses the next one by more than 28 days."""
    return risk.missed_pickup_risk(
        Sources(spark, source_dir), training_end, cut_off, last_observed
    )


def high_viral_load_risk(
    spark: SparkSession, source_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Score the risk of a high viral load before each test, to prioritise scarce tests and counselling."""
    return risk.high_viral_load_risk(Sources(spark, source_dir), training_end)


def dropout_odds(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Estimate dropout odds ratios for sex, age, phone availability and time on treatment."""
    return risk.dropout_odds(Sources(spark, source_dir), cut_off)


def caseload_projection(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Project each site's caseload two years ahead using last year's entry, loss and return rates."""
    return planning.caseload_projection(Sources(spark, source_dir), cut_off)


def pickup_demand_forecast(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Return forecast and actual attendance per pharmacy for the three months before the cut-off."""
    return planning.demand_forecast(
        Sources(spark, source_dir), add_months(cut_off, -planning.FORECAST_MONTHS)
    )


def attendance_segments(
    spark: SparkSession, source_dir: str, last_observed: date = LAST_OBSERVED_DAY
) -> DataFrame:
    """Segment patients by appointment adherence to determine how much follow-up they need."""
    return segments.assign_segments(
        segments.attendance_profiles(
            pickup_punctuality(spark, source_dir, last_observed)
        )
    )
