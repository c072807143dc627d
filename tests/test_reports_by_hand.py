"""Boundary-case tests for reports, using synthetic patients and hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from carefold.codes import ACTIVE, LOST_TO_FOLLOW_UP
from carefold.models.queries import caseload_projection
from carefold.reports import queries
from tests.support import day, parse_datetime, rows_of

# Appointment dates just inside and just outside the 28-day grace period at the cut-off.
JUST_ACTIVE = "2022-03-04"
JUST_LOST = "2022-03-03"


@pytest.fixture
def report(spark, clinics):
    return lambda query, *columns, **options: rows_of(
        query(spark, clinics.folder(), **options), *columns
    )


def test_retention_summary_includes_all_subtotals(clinics, report):
    clinics.treated(1, "2021-01-01", JUST_ACTIVE, gender=" f ", birthdate="2007-10-05")
    clinics.treated(2, "2021-01-01", JUST_LOST, gender="F", birthdate="2007-10-04")
    clinics.treated(3, "2021-01-01", JUST_LOST, gender="F", birthdate="2007-10-04")
    clinics.death(3, "2022-03-01")
    assert report(queries.retention_summary) == [
        (location, sex, *counts)
        for location in ("ALL", "at-north")
        for sex in ("ALL", "F")
        for counts in (
            ("0-14", 1, 1, 0, 0, 1.0),
            ("15-24", 2, 0, 1, 1, 0.0),
            ("ALL", 3, 1, 1, 1, 1 / 3),
        )
    ]


def test_cumulative_art_starts_include_starts_before_first_month(clinics, report):
    for patient_id, start_date in enumerate(
        ["2015-06-01", "2022-02-28 23:59", "2022-04-01"]
    ):
        clinics.treated(patient_id, start_date, None)
    assert report(queries.monthly_art_starts, first_month=day("2022-02-01")) == [
        ("north", day("2022-02-01"), 1, 2),
        ("north", day("2022-03-01"), 0, 2),
        ("south", day("2022-02-01"), 0, 0),
        ("south", day("2022-03-01"), 0, 0),
    ]


def test_cohort_milestone_is_clamped_to_month_end(clinics, report):
    clinics.treated(1, "2021-08-31", "2022-01-31")
    clinics.treated(2, "2021-08-31", "2022-01-30")
    clinics.treated(3, "2021-10-02", "2022-06-01")
    assert report(queries.cohort_retention) == [("north", 2021, 6, 2, 1, 0.5)]


def test_roster_changes_exclude_unchanged_statuses(clinics, report):
    clinics.treated(1, "2022-01-01 00:00:01", None)
    clinics.treated(2, "2021-01-01", "2021-12-04")
    clinics.treated(3, "2021-01-01", "2021-12-03")
    clinics.pickup(3, "2022-02-01", JUST_ACTIVE)
    clinics.treated(4, "2021-01-01", "2021-12-03")
    assert report(
        queries.roster_changes,
        "patient_id",
        "movement",
        "estado_before",
        "estado_after",
    ) == [
        (1, "new", None, LOST_TO_FOLLOW_UP),
        (2, "lost", ACTIVE, LOST_TO_FOLLOW_UP),
        (3, "returned", LOST_TO_FOLLOW_UP, ACTIVE),
    ]


def test_transfer_is_censored_but_at_risk_on_last_day(clinics, report):
    for patient_id, due_date in enumerate(
        ["2021-01-11", "2021-01-11", "2021-01-21", JUST_ACTIVE]
    ):
        clinics.treated(patient_id, "2021-01-01", due_date)
    clinics.enrol(1, "2021-01-01", (7, "2021-01-05", None))
    curve = report(
        queries.time_to_dropout, "duration_days", "at_risk", "dropouts", "survival"
    )
    assert curve == [(10, 4, 1, pytest.approx(0.75)), (20, 2, 1, pytest.approx(0.375))]


def test_pickup_is_late_up_to_28_days_then_missed(clinics, report):
    for patient_id, pickup_date in enumerate(
        ["2021-02-01", "2021-02-02", "2021-03-01", "2021-03-02"]
    ):
        clinics.treated(patient_id, "2021-01-01", "2021-02-01")
        clinics.pickup(patient_id, pickup_date, None)
    clinics.pickup(0, "2021-01-01 09:00", "2021-01-15")
    clinics.treated(4, "2022-05-01", "2022-06-02")
    clinics.treated(5, "2022-05-01", "2022-06-01")
    clinics.pickup(4, "2022-07-01", None)
    rows = report(queries.pickup_punctuality, "patient_id", "days_late", "outcome")
    assert [row for row in rows if row[2] != "no_appointment"] == [
        (0, 0, "on_time"),
        (1, 1, "late"),
        (2, 28, "late"),
        (3, 29, "missed"),
        (4, None, "pending"),
        (5, None, "missed"),
    ]
    assert len(rows) == 10


def test_dispensing_interval_bounds_are_inclusive(clinics, report):
    for patient_id, days in enumerate([0, 1, 45, 46, 135, 136, 366, 367]):
        clinics.treated(
            patient_id, "2021-03-31", str(date(2021, 3, 31) + timedelta(days))
        )
    assert report(queries.dispensing_intervals) == [
        ("north", day("2021-01-01"), 8, 2, 2, 2, 2, 90.5)
    ]


def test_interruption_starts_29_days_after_max_appointment_date(clinics, report):
    clinics.treated(1, "2021-01-01", "2021-02-01")
    clinics.pickup(1, "2021-03-01", "2021-06-01")
    clinics.visit(1, "2021-03-10", "2021-03-20")
    clinics.pickup(1, "2021-06-30", JUST_LOST)
    assert report(
        queries.treatment_interruptions,
        "last_contact",
        "expected_on",
        "returned_on",
        "days_away",
    ) == [
        (day("2021-03-10"), day("2021-06-01"), day("2021-06-30"), 29),
        (day("2021-06-30"), day(JUST_LOST), None, 29),
    ]


def test_upcoming_appointments_use_only_latest_encounter_date(clinics, report):
    clinics.treated(1, "2022-02-01", "2022-04-20")
    clinics.pickup(1, "2022-03-01", "2022-04-10")
    clinics.visit(1, "2022-03-01", "2022-04-30")
    clinics.treated(2, "2022-02-01", "2022-04-10")
    clinics.pickup(2, "2022-03-01", None)
    rows = report(
        queries.upcoming_appointments, "source_db", "kind", "due_date", "patients"
    )
    assert [row for row in rows if row[3]] == [
        ("north", "pickup", day("2022-04-10"), 1),
        ("north", "visit", day("2022-04-30"), 1),
    ]
    assert len(rows) == 2 * 2 * 30


def test_state_transitions_break_ties_by_code_and_stay_within_enrolment(
    clinics, report
):
    clinics.person(1)
    first_state = (6, "2021-01-01", None)
    same_day_states = [(9, "2021-01-11", None), (8, "2021-01-11", None)]
    clinics.enrol(
        1, "2021-01-01", first_state, first_state, *same_day_states, (7, None, None)
    )
    clinics.enrol(1, "2021-06-01", (6, "2021-06-01", None), (8, "2021-06-06", None))
    assert report(queries.program_state_transitions) == [
        ("north", 6, 8, 2, 1, 7.5),
        ("north", 8, 9, 1, 1, 0.0),
    ]


def test_state_end_date_is_exclusive_and_previous_state_resumes(clinics, report):
    clinics.person(1)
    clinics.enrol(
        1, "2021-01-01", (6, "2021-01-02", None), (10, "2021-01-05", "2021-01-04")
    )
    clinics.enrol(
        1,
        "2021-01-01",
        (8, "2021-01-03", "2021-01-06"),
        (9, "2021-01-03", "2021-01-04"),
    )
    for day_of_month in range(1, 8):
        clinics.pickup(1, f"2021-01-0{day_of_month}", None)
    codes = [
        code for _, code in report(queries.state_at_pickup, "pickup_date", "state_code")
    ]
    assert codes == [None, 6, 9, 8, 8, 6, 6]


def test_nested_states_resolve_to_innermost_active_state(clinics, report):
    dates = [date(2021, 1, 1) + timedelta(offset) for offset in range(81)]
    clinics.person(1)
    clinics.enrol(
        1,
        "2021-01-01",
        *((depth, dates[depth], dates[80 - depth]) for depth in range(40)),
    )
    for pickup_date in dates:
        clinics.pickup(1, str(pickup_date), None)
    codes = [
        code for _, code in report(queries.state_at_pickup, "pickup_date", "state_code")
    ]
    assert codes == [*range(40), *reversed(range(40)), None]


def test_mortality_ranks_ties_equally_and_counts_day_180_as_early(clinics, report):
    deaths = [
        ("2021-06-30", "TB"),
        ("2021-07-01", "TB"),
        ("2021-01-01", "Malaria"),
        ("2021-12-31", "Anemia"),
    ]
    for patient_id, death in enumerate(deaths):
        clinics.treated(patient_id, "2021-01-01", None)
        clinics.death(patient_id, *death)
    assert report(queries.mortality_by_cause) == [
        (2021, "Anemia", 1, 0, 0.25, 2),
        (2021, "Malaria", 1, 1, 0.25, 2),
        (2021, "TB", 2, 1, 0.5, 1),
    ]


def test_flat_encounters_use_last_non_voided_non_null_value(clinics, report):
    values = [
        {"value_numeric": 9.0},
        {"value_numeric": 5.0},
        {},
        {"value_numeric": 7.0, "voided": 1},
    ]
    appointment = {"concept_id": 1410, "value_datetime": "2021-02-01"}
    clinics.encounter(
        1,
        6,
        "2021-01-01",
        appointment,
        *({"concept_id": 856, **value} for value in values),
    )
    clinics.encounter(2, 5, None)
    assert report(
        queries.flat_encounters,
        "patient_id",
        "observations",
        "viral_load_copies",
        "next_visit",
    ) == [
        (1, 4, 5.0, parse_datetime("2021-02-01")),
        (2, 0, None, None),
    ]


def test_patient_chart_merges_sites_and_deduplicates_same_day_events(clinics, report):
    for database in ("south", "north"):
        clinics.person(1, database, uuid="one")
        clinics.pickup(1, "2021-01-01", None, database)
    clinics.pickup(1, "2021-01-01 10:00", None)
    clinics.result(1, "2021-03-01", 40.0)
    first, last = day("2021-01-01"), day("2021-03-01")
    recent_events = [
        (last, "viral_load", "at-north"),
        (first, "pickup", "at-north"),
        (first, "pickup", "at-south"),
    ]
    assert report(queries.patient_chart) == [
        ("one", 2, 0, 1, first, last, ["at-north", "at-south"], recent_events)
    ]


def test_latest_viral_load_is_max_valid_result_on_latest_date(clinics, report):
    for patient_id in (1, 2):
        clinics.person(patient_id)
        clinics.result(patient_id, "2021-01-01", 999.0)
    for time, copies in [
        ("2021-02-01", 1000.0),
        ("2021-02-01 12:00", 20.0),
        ("2021-03-01", -1.0),
        ("2022-04-01", 5.0),
    ]:
        clinics.result(1, time, copies)
    latest = report(
        queries.latest_viral_load,
        "patient_id",
        "data_cv",
        "viral_load_value",
        "suppressed",
        "test_days",
    )
    assert latest == [
        (1, day("2021-02-01"), "1000", False, 2),
        (2, day("2021-01-01"), "999", True, 1),
    ]


def test_care_cascade_stage_requires_previous_stage(clinics, report):
    results = [
        ("2021-04-01", 999.0),
        ("2021-04-01", 1000.0),
        ("2021-03-31", 20.0),
        ("2022-01-01", 20.0),
    ]
    for patient_id, result in enumerate(results):
        clinics.treated(
            patient_id, "2021-01-01", JUST_LOST if patient_id == 3 else JUST_ACTIVE
        )
        clinics.result(patient_id, *result)
    clinics.treated(1, "2021-01-01", None, "south")
    assert report(queries.care_cascade) == [
        ("ALL", 5, 3, 2, 1, 2 / 3, 0.5),
        ("at-north", 4, 3, 2, 1, 2 / 3, 0.5),
        ("at-south", 1, 0, 0, 0, None, None),
    ]


def test_viral_load_becomes_due_on_exact_due_date(clinics, report):
    clinics.treated(1, "2021-10-03", JUST_ACTIVE)
    clinics.treated(2, "2021-10-04", JUST_ACTIVE)
    clinics.treated(3, "2020-01-01", JUST_LOST)
    results = [
        ("2022-01-01", 1e3),
        ("2022-01-02", 1e3),
        ("2021-04-01", 9.0),
        ("2021-04-02", 9.0),
    ]
    for patient_id, result in enumerate(results, 4):
        clinics.treated(patient_id, "2020-01-01", JUST_ACTIVE)
        clinics.result(patient_id, *result)
    due_date = day("2022-04-01")
    assert report(queries.viral_load_due, "patient_id", "reason", "due_date") == [
        (1, "never_tested", due_date),
        (4, "repeat_after_high", due_date),
        (6, "routine", due_date),
    ]


def test_high_viral_load_followup_window_is_60_to_365_days(clinics, report):
    retests = [
        ("2021-03-01", 20.0),
        ("2021-03-02", 20.0),
        ("2022-01-01", 1e3),
        ("2022-01-02", 20.0),
    ]
    for patient_id, retest in enumerate(retests):
        clinics.person(patient_id)
        clinics.result(patient_id, "2021-01-01", 5e3)
        clinics.result(patient_id, *retest)
    for visit_time in ("2021-01-01", "2021-02-01", "2021-02-01 10:00", "2021-03-02"):
        clinics.visit(1, visit_time, None)
    assert report(
        queries.high_viral_load_followup, "patient_id", "outcome", "visits_between"
    ) == [
        (0, "no_followup", None),
        (1, "resuppressed", 1),
        (2, "no_followup", None),
        (2, "still_high", 0),
        (3, "no_followup", None),
    ]


def test_caseload_projection_applies_prior_year_monthly_rates(clinics, report):
    clinics.treated(1, "2020-01-01", JUST_ACTIVE)
    clinics.treated(2, "2020-01-01", JUST_LOST)
    clinics.treated(3, "2022-03-15", "2022-05-01")
    projection = report(caseload_projection, "months_ahead", "active", "lost")
    # One loss in 24 active patient-months offsets one new patient in 12 months, so the active count is constant.
    assert projection == [
        (month, pytest.approx(2), pytest.approx(1 + month / 12))
        for month in range(1, 25)
    ]


def test_incremental_history_over_skipped_months_matches_full_rebuild(
    clinics, report, tmp_path
):
    clinics.treated(1, "2021-12-01", "2022-01-03")
    options = {"history_dir": str(tmp_path), "first_month": day("2021-11-01")}
    report(queries.retention_history, cut_off=day("2022-01-01"), **options)
    assert report(
        queries.retention_history, "valid_from", "valid_to", "estado", **options
    ) == [
        (day("2021-12-01"), day("2022-02-01"), ACTIVE),
        (day("2022-02-01"), None, LOST_TO_FOLLOW_UP),
    ]
    with pytest.raises(ValueError, match="already reaches 2022-04-01"):
        report(queries.retention_history, cut_off=day("2022-03-01"), **options)
