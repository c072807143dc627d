"""Appointment adherence and medication supply reports."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    percentile,
    sequence,
    struct,
    trunc,
    when,
)

from carefold import codes
from carefold.functions.dates import add_months
from carefold.keys import PATIENT_KEY
from carefold.operators.totals import sum_if
from carefold.plans.facts import PICKUP, VISIT, home_facts, aggregate_per_patient
from carefold.sources.landed import Sources

# Days-of-supply range for each dispensing schedule. Values outside these ranges are data entry errors.
SUPPLY_BANDS = {"monthly": (1, 45), "quarterly": (46, 135), "longer": (136, 366)}
MAX_SUPPLY_DAYS = 366
# The outcomes of appointments that are known to have been kept or missed.
FINAL_OUTCOMES = ("on_time", "late", "missed")


def patient_window(day: str) -> WindowSpec:
    """Return a window partitioned by patient and ordered by the given date column."""
    return Window.partitionBy(PATIENT_KEY).orderBy(day)


def pickup_days(src: Sources, end_date: date) -> DataFrame:
    """Return one row per patient and ``pickup_date``, with the latest ``due_date`` scheduled that day."""
    pickups = home_facts(src, PICKUP).filter(col("day") <= end_date)
    daily_pickups = aggregate_per_patient(
        src,
        pickups,
        [col("day").alias("pickup_date")],
        F.max("next_scheduled").alias("due_date"),
    )
    return daily_pickups.select("source_db", "patient_id", "pickup_date", "due_date")


def supply_days() -> Column:
    """Return the days from a pickup to its due date, or null if missing or out of range."""
    days = datediff("due_date", "pickup_date")
    return when(days.between(1, MAX_SUPPLY_DAYS), days)


def punctuality(days: DataFrame, last_observed: date) -> DataFrame:
    """Classify the appointment outcome of each :func:`pickup_days` row using the patient's next pickup."""
    days_late = col("days_late")
    outcome = (
        when(isnull("due_date"), "no_appointment")
        .when(
            coalesce(days_late, datediff(lit(last_observed), "due_date"))
            > codes.GRACE_DAYS,
            "missed",
        )
        .when(days_late > 0, "late")
        .when(days_late <= 0, "on_time")
        .otherwise("pending")
    )
    return (
        days.withColumn(
            "next_pickup", lead("pickup_date").over(patient_window("pickup_date"))
        )
        .withColumn("days_late", datediff("next_pickup", "due_date"))
        .withColumn("outcome", outcome)
    )


def medicine_runout(days: DataFrame) -> DataFrame:
    """Compute the medication run-out date after each pickup, carrying unused supply forward.

    Each run-out date depends on the previous one, but the recurrence has a closed form: the
    cumulative supply plus the running maximum of (pickup date - cumulative supply before that pickup).
    """
    window = patient_window("pickup_date")
    with_supply = (
        days.withColumn("supply_days", supply_days())
        .filter("supply_days IS NOT NULL")
        .withColumn("total", F.sum("supply_days").over(window).cast("int"))
    )
    base_date = F.max(date_sub("pickup_date", col("total") - col("supply_days"))).over(
        window
    )
    remaining_days = datediff(lag("runout_date").over(window), "pickup_date")
    return with_supply.withColumn(
        "runout_date", date_add(base_date, col("total"))
    ).select(
        "source_db",
        "patient_id",
        "pickup_date",
        "supply_days",
        greatest(remaining_days, lit(0)).alias("carried_days"),
        greatest(-remaining_days, lit(0)).alias("days_without"),
        "runout_date",
    )


def dispensing_intervals(days: DataFrame) -> DataFrame:
    """Count pickups per site and quarter by dispensing schedule, with the exact median days of supply."""
    quarter = trunc("pickup_date", "quarter").alias("quarter_start")
    histogram = days.groupBy(
        "source_db", quarter, supply_days().alias("supply")
    ).count()
    supply, count = col("supply"), col("count")
    return histogram.groupBy("source_db", "quarter_start").agg(
        F.sum("count").alias("pickups"),
        *(
            sum_if(supply.between(*band), count).alias(name)
            for name, band in SUPPLY_BANDS.items()
        ),
        sum_if(supply.isNull(), count).alias("not_known"),
        percentile(supply, 0.5, count).alias("median_days"),
    )


def days_covered(src: Sources, cut_off: date) -> DataFrame:
    """Compute each patient's proportion of days covered (PDC) for the year before the cut-off.

    A pickup covers the days up to its due date. Overlaps count once and are not carried over.
    For patients who started during the year, the period begins at their first pickup.
    """
    end = lit(cut_off)
    window = patient_window("pickup_date")
    start = greatest("pickup_date", lit(add_months(cut_off, -12)))
    coverage_end = when(col("due_date") > col("pickup_date"), col("due_date"))
    # Split the period at each pickup. Each interval is covered up to the running maximum due date.
    intervals = pickup_days(src, cut_off - timedelta(days=1)).select(
        *PATIENT_KEY,
        start.alias("start"),
        coalesce(lead(start).over(window), end).alias("stop"),
        greatest(F.max(coverage_end).over(window), F.min(start).over(window)).alias(
            "reach"
        ),
    )
    period_days = datediff(end, F.min("start"))
    covered_days = F.sum(
        greatest(datediff(least("reach", "stop"), "start"), lit(0))
    ).cast("int")
    return intervals.groupBy("source_db", "patient_id").agg(
        period_days.alias("period_days"),
        covered_days.alias("covered_days"),
        (covered_days / period_days).alias("covered_share"),
        greatest(F.max(datediff("stop", "reach")), lit(0)).alias("longest_gap"),
    )


def treatment_interruptions(src: Sources, cut_off: date) -> DataFrame:
    """Find gaps in care that exceed the grace period of every appointment scheduled so far."""
    contacts = home_facts(src, PICKUP, VISIT).filter(col("day") < cut_off)
    daily_contacts = aggregate_per_patient(
        src, contacts, ["day"], F.max("next_scheduled").alias("due_date")
    )
    window = patient_window("day")
    gaps = daily_contacts.select(
        "source_db",
        "patient_id",
        col("day").alias("last_contact"),
        greatest("day", F.max("due_date").over(window)).alias("expected_on"),
        lead("day").over(window).alias("returned_on"),
    )
    days_away = datediff(coalesce("returned_on", lit(cut_off)), "expected_on")
    return gaps.withColumn("days_away", days_away).filter(
        col("days_away") > codes.GRACE_DAYS
    )


def upcoming_appointments(src: Sources, cut_off: date) -> DataFrame:
    """Count patients due per day at each site's pharmacy and clinic in the month starting at the cut-off.

    Only the appointment scheduled at a patient's latest pickup or visit is counted.
    """
    contacts = home_facts(src, PICKUP, VISIT).filter(col("day") < cut_off)
    current_due_date = F.max(struct("day", "next_scheduled"))["next_scheduled"].alias(
        "due_date"
    )
    join_keys = ["source_db", "kind", "due_date"]
    due_counts = (
        aggregate_per_patient(src, contacts, ["kind"], current_due_date)
        .groupBy(join_keys)
        .agg(F.count("*").alias("patients"))
    )
    month_dates = sequence(
        lit(cut_off), lit(add_months(cut_off, 1) - timedelta(days=1))
    )
    site_services = src.sites.select(
        "source_db", explode(lit([PICKUP.name, VISIT.name])).alias("kind")
    )
    return (
        site_services.withColumn("due_date", explode(month_dates))
        .join(due_counts, join_keys, "left")
        .fillna(0)
    )
