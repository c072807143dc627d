"""Programme reports. Each query reads from a directory of landed source tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carefold.defaults import (
    CUT_OFF,
    REPORT_DATES,
    FIRST_MONTH,
    LAST_OBSERVED_DAY,
    DRY_RUN_SECRET,
)
from carefold.functions.dates import add_months
from carefold.operators.rows import union_by_name
from carefold.plans.cohort import art_cohort
from carefold.plans.people import death_records
from carefold.plans.roster import patient_outcomes
from carefold.reports import (
    adherence,
    charts,
    estimates,
    history,
    programs,
    retention,
    viral_load,
)
from carefold.reports.editions import ReportSnapshots
from carefold.reports.release import deidentified_histories
from carefold.runtime.folders import Folder
from carefold.runtime.scratch import scratch_path, staging, write_and_read
from carefold.sources.landed import Sources


def retention_summary(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Count active patients and unexplained dropouts by facility, sex and age, with all subtotals."""
    return retention.retention_summary(
        patient_outcomes(Sources(spark, source_dir), cut_off)
    )


def monthly_art_starts(
    spark: SparkSession,
    source_dir: str,
    first_month: date = FIRST_MONTH,
    cut_off: date = CUT_OFF,
) -> DataFrame:
    """Count new and cumulative treatment starts per site and month."""
    src = Sources(spark, source_dir)
    return retention.monthly_starts(
        art_cohort(src, cut_off), src.sites, first_month, cut_off
    )


def monthly_active_patients(
    spark: SparkSession,
    source_dir: str,
    first_month: date = FIRST_MONTH,
    cut_off: date = CUT_OFF,
) -> DataFrame:
    """Return each site's cohort size and active patient count at the end of every month."""
    periods = history.status_periods(
        Sources(spark, source_dir), add_months(first_month, 1), cut_off
    )
    return history.monthly_caseload(periods, cut_off)


def retention_history(
    spark: SparkSession,
    source_dir: str,
    history_dir: str | None = None,
    first_month: date = FIRST_MONTH,
    cut_off: date = CUT_OFF,
) -> DataFrame:
    """Incrementally load the retention status history up to the cut-off, backfilling any missing months."""
    status_history = history.StatusHistory(
        Folder(spark, history_dir or scratch_path(spark, "history"))
    )
    status_history.extend_to(
        Sources(spark, source_dir), add_months(first_month, 1), cut_off
    )
    return status_history.read()


def cohort_retention(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Compute the 6, 12 and 24 month retention rates for each treatment start cohort."""
    return retention.cohort_retention(Sources(spark, source_dir), cut_off)


def roster_changes(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF, months: int = 3
) -> DataFrame:
    """Find patients who entered the cohort, dropped out or returned in the months before the cut-off."""
    return retention.roster_changes(
        Sources(spark, source_dir), add_months(cut_off, -months), cut_off
    )


def tracing_list(
    spark: SparkSession,
    source_dir: str,
    lists_dir: str | None = None,
    cut_off: date = CUT_OFF,
) -> DataFrame:
    """Write each site's call list of patients who dropped out without a known reason."""
    call_list = retention.tracing_list(Sources(spark, source_dir), cut_off)
    target = (
        Folder(spark, lists_dir or scratch_path(spark, "tracing"))
        / f"tracing_list_{cut_off}"
    )
    return retention.write_tracing_lists(call_list, target.path)


def time_to_dropout(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Compute each site's retention curve by days since treatment start."""
    return retention.time_to_dropout(
        patient_outcomes(Sources(spark, source_dir), cut_off), cut_off
    )


def pickup_punctuality(
    spark: SparkSession, source_dir: str, last_observed: date = LAST_OBSERVED_DAY
) -> DataFrame:
    """Classify the outcome of each pharmacy appointment, such as on time, late or missed."""
    return adherence.punctuality(
        adherence.pickup_days(Sources(spark, source_dir), last_observed), last_observed
    )


def medicine_runout(
    spark: SparkSession, source_dir: str, last_observed: date = LAST_OBSERVED_DAY
) -> DataFrame:
    """Compute the medication run-out date after each pickup, carrying unused supply forward."""
    return adherence.medicine_runout(
        adherence.pickup_days(Sources(spark, source_dir), last_observed)
    )


def dispensing_intervals(
    spark: SparkSession, source_dir: str, last_observed: date = LAST_OBSERVED_DAY
) -> DataFrame:
    """Compare monthly and multi-month dispensing per site and quarter."""
    return adherence.dispensing_intervals(
        adherence.pickup_days(Sources(spark, source_dir), last_observed)
    )


def days_covered(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Compute each patient's adherence as the proportion of days covered (PDC) in the past year."""
    return adherence.days_covered(Sources(spark, source_dir), cut_off)


def treatment_interruptions(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Find gaps in care of more than 28 days past all appointments, and whether the patient returned."""
    return adherence.treatment_interruptions(Sources(spark, source_dir), cut_off)


def upcoming_appointments(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Count patients due per day at each pharmacy and clinic over the next month."""
    return adherence.upcoming_appointments(Sources(spark, source_dir), cut_off)


def program_state_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count programme state transitions per site, with the mean days to each transition."""
    return programs.state_transitions(Sources(spark, source_dir))


def state_at_pickup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the programme state as of each pickup, to detect dispensing to patients recorded as exited."""
    return programs.state_at_pickup(Sources(spark, source_dir))


def mortality_by_cause(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Rank causes of death among treated patients within each year."""
    src = Sources(spark, source_dir)
    return programs.mortality_by_cause(art_cohort(src, cut_off), death_records(src))


def flat_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot the observation table to one wide row per encounter."""
    return charts.flat_encounters(Sources(spark, source_dir))


def patient_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate pickups, visits and tests across all sites into one row per patient."""
    return charts.patient_chart(Sources(spark, source_dir))


def latest_viral_load(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Return each patient's latest valid viral load and its suppression status."""
    return viral_load.latest_results(Sources(spark, source_dir), cut_off)


def care_cascade(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Count patients per facility who started treatment, remain in care, were tested and are suppressed."""
    return viral_load.care_cascade(Sources(spark, source_dir), cut_off)


def viral_load_due(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Find active patients who are due for a viral load test."""
    return viral_load.tests_due(Sources(spark, source_dir), cut_off)


def high_viral_load_followup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each high viral load with its follow-up test result, if any."""
    return viral_load.high_result_followup(Sources(spark, source_dir))


def approx_patients_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct patients per facility and month, with totals that avoid double counting."""
    return estimates.patients_seen(Sources(spark, source_dir))


def approx_viral_load_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate quantiles of numeric viral loads per facility and year."""
    return estimates.viral_load_quantiles(Sources(spark, source_dir))


def publish_reports_as_of(
    spark: SparkSession,
    source_dir: str,
    editions_dir: str | None = None,
    as_of: Sequence[date] = REPORT_DATES,
) -> DataFrame:
    """Publish retention and pharmacy report snapshots for the given dates and return their summary metrics per site."""
    src = Sources(spark, source_dir)
    snapshots = ReportSnapshots(
        Folder(spark, editions_dir or scratch_path(spark, "editions"))
    )
    for snapshot_date in as_of:
        snapshots.publish(src, snapshot_date)
    return union_by_name(
        snapshots.headlines(snapshot_date, src.sites) for snapshot_date in set(as_of)
    )


def deidentified_release(
    spark: SparkSession,
    source_dir: str,
    release_dir: str | None = None,
    secret: str | None = None,
    least_group: int = 5,
    cut_off: date = CUT_OFF,
) -> DataFrame:
    """Write pseudonymized care histories for research, without exact dates or rare quasi-identifier combinations."""
    if release_dir and not secret:
        raise ValueError("a release that is kept needs a secret of its own")
    target = (
        Folder(spark, release_dir or scratch_path(spark, "release"))
        / f"release_{cut_off}"
    )
    with staging(spark) as stage:
        histories = deidentified_histories(
            Sources(spark, source_dir),
            cut_off,
            secret or DRY_RUN_SECRET,
            least_group,
            stage,
        )
        # Sort by pseudonym so the output files do not leak the order of patient IDs.
        return write_and_read(
            histories.repartition("pseudonym").sortWithinPartitions("pseudonym"),
            target.path,
        )
