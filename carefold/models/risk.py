"""Risk models for missed pickups and high viral load, and odds ratios for dropout."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    datediff,
    greatest,
    isnull,
    last,
    struct,
    when,
)

from carefold import codes
from carefold.functions.clinical import is_active, is_expected_in_care, sex
from carefold.functions.dates import age_years, add_months
from carefold.keys import PATIENT_KEY
from carefold.models.scorecard import Factor, fit_scorecard
from carefold.operators.rows import create_literal_df
from carefold.plans.facts import PICKUP
from carefold.plans.people import as_patient, first_phones
from carefold.plans.roster import patient_outcomes
from carefold.reports.adherence import (
    FINAL_OUTCOMES,
    patient_window,
    pickup_days,
    punctuality,
)
from carefold.reports.viral_load import days_with_tests
from carefold.runtime.scratch import materialize
from carefold.sources.landed import Sources

_SHARE_EDGES = (0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.47, 0.53, 0.6, 0.66, 0.72, 0.8)


def _demographic_factors(age: Column) -> dict[str, Factor]:
    return {
        "male": Factor(sex(col("gender")) == "M"),
        "child": Factor(age < 15),
        "youth": Factor(age.between(15, 24)),
    }


def _with_person(src: Sources, df: DataFrame) -> DataFrame:
    return df.join(
        as_patient(src["person"]).select(*PATIENT_KEY, "gender", "birthdate"),
        PATIENT_KEY,
    )


def _smoothed_share(
    condition: Column, window: WindowSpec, usual: float, weight: float
) -> Column:
    """Return the rate of ``condition`` over a patient's history, smoothed towards the prior rate ``usual``."""
    return (count_if(condition).over(window) + usual * weight) / (
        F.count(condition).over(window) + weight
    )


def _attendance_shares(days_late: Column, window: WindowSpec) -> dict[str, Column]:
    return {
        "late_share": _smoothed_share(days_late > 0, window, usual=0.5, weight=3),
        "missed_share": _smoothed_share(
            days_late > codes.GRACE_DAYS, window, usual=0.2, weight=3
        ),
    }


def _attendance_factors() -> dict[str, Factor]:
    return {
        "late_share": Factor(col("late_share"), _SHARE_EDGES),
        "missed_share": Factor(col("missed_share"), (0.03, 0.17, 0.3, 0.45)),
    }


def missed_pickup_risk(
    src: Sources, training_end: date, cut_off: date, last_observed: date
) -> DataFrame:
    """Score pickups from ``training_end`` to the cut-off for the risk of missing the next beyond the grace period.

    Features are demographics, the scheduled appointment and prior attendance. Training only uses
    appointments whose grace period ended before ``training_end``. Later ones are right-censored:
    only those attended were known by then, so including them would understate the miss rate.
    """
    history_window = patient_window("pickup_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    pickups = (
        punctuality(pickup_days(src, last_observed), last_observed)
        .withColumns(
            {
                **_attendance_shares(col("days_late"), history_window),
                "missed": col("outcome") == "missed",
            }
        )
        .filter(col("outcome").isin(*FINAL_OUTCOMES) & (col("pickup_date") < cut_off))
    )
    examples = materialize(_with_person(src, pickups))
    factors = {
        **_attendance_factors(),
        **_demographic_factors(age_years(col("birthdate"), col("pickup_date"))),
        "supply": Factor(
            datediff("due_date", "pickup_date"), (-codes.GRACE_DAYS, 46, 136, 367)
        ),
    }
    outcome_known_date = greatest("pickup_date", date_add("due_date", codes.GRACE_DAYS))
    model = fit_scorecard(
        examples.filter(outcome_known_date < training_end), factors, col("missed")
    )
    return examples.filter(col("pickup_date") >= training_end).select(
        "source_db",
        "patient_id",
        "pickup_date",
        "missed",
        model.probability().alias("risk"),
    )


def high_viral_load_risk(src: Sources, training_end: date) -> DataFrame:
    """Score test days from ``training_end`` onwards for the risk of a high result, training on earlier tests.

    Features are demographics and data from before the test day only: prior results, pharmacy
    attendance and whether the patient is overdue.
    """
    history_window = patient_window("day").rowsBetween(Window.unboundedPreceding, -1)
    last_due = last(when(col("attended"), struct("due_date")), ignorenulls=True).over(
        history_window
    )["due_date"]
    tests = (
        days_with_tests(src, PICKUP)
        .withColumn("overdue", datediff("day", last_due))
        .withColumns(
            {
                **_attendance_shares(
                    when(col("attended"), col("overdue")), history_window
                ),
                "was_high": last("high", ignorenulls=True).over(history_window),
                "high_share": _smoothed_share(
                    col("high"), history_window, usual=0.2, weight=1
                ),
            }
        )
        .filter("high IS NOT NULL")
        .drop("patient_uuid")
    )
    examples = materialize(_with_person(src, tests))
    factors = {
        **_attendance_factors(),
        **_demographic_factors(age_years(col("birthdate"), col("day"))),
        "overdue": Factor(col("overdue"), (1, codes.GRACE_DAYS + 1)),
        "last_result": Factor(col("was_high"), (0, 1)),
        "high_share": Factor(col("high_share"), (0.35, 0.65)),
    }
    model = fit_scorecard(
        examples.filter(col("day") < training_end), factors, col("high")
    )
    return examples.filter(col("day") >= training_end).select(
        "source_db",
        "patient_id",
        col("day").alias("data_cv"),
        "high",
        model.probability().alias("risk"),
    )


def dropout_odds(src: Sources, cut_off: date) -> DataFrame:
    """Estimate adjusted odds ratios of being out of care for sex, age, lack of a phone and first year of treatment.

    Excludes deceased, transferred and suspended patients, and those with implausible ages. The
    ratios are null unless both outcomes (in care and out of care) are present.
    """
    age = col("idade_actual")
    patients = patient_outcomes(src, cut_off).filter(
        is_expected_in_care() & age.between(0, 110)
    )
    factors = {
        **_demographic_factors(age),
        "no_phone": Factor(isnull("telefone")),
        "first_year": Factor(col("data_inicio") >= add_months(cut_off, -12)),
    }
    model = fit_scorecard(
        patients.join(as_patient(first_phones(src)), PATIENT_KEY, "left"),
        factors,
        ~is_active(),
    )
    terms = [("intercept", sum(model.examples["male"]), model.intercept)]
    terms += [
        (name, model.examples[name][1], model.points[name][1]) for name in factors
    ]
    rows = [
        (name, count, math.exp(coefficient) if model.is_fitted else None)
        for name, count, coefficient in terms
    ]
    return create_literal_df(
        src.spark, rows, "term string, patients bigint, odds_ratio double"
    )
