"""Test lookups, data quality checks and record linkage on synthetic rows with hand-computed results."""

import hashlib

import pytest

from carefold.catalog import QUERIES
from carefold.codes import ACTIVE, LOST_TO_FOLLOW_UP
from tests.support import day, rows_of


@pytest.fixture
def result(spark, clinics):
    return lambda name, *columns: rows_of(
        QUERIES[name](spark, clinics.folder()), *columns
    )


def add_legacy_rows(clinics, table, *patient_uuids, **values):
    for uuid in patient_uuids:
        clinics.add(
            "old_index",
            table_name=table,
            patient_uuid=uuid,
            location_uuid="elsewhere",
            **values,
        )


def test_visit_lookup_filters_by_completed_enrolment_without_fanout(clinics, result):
    for person_id, date_completed in [(1, "2021-01-01"), (2, None)]:
        clinics.person(person_id, voided=1)
        for _ in range(2):
            clinics.enrol(person_id, "2020-01-01")
            clinics.tables["patient_program"][-1]["date_completed"] = date_completed
    add_legacy_rows(
        clinics,
        "patient_visit",
        "north-1",
        "north-1",
        "NORTH-1",
        "north-2",
        None,
        next_scheduled="2000-01-01",
    )
    assert (
        result("visits_for_patients")
        == [(None, day("2000-01-01"), None, "north-1", "elsewhere")] * 2
    )


def test_viral_load_lookup_filters_by_encounter_in_last_month(clinics, result):
    for person_id, encounter_time in enumerate(
        ["2022-02-28 23:59", "2022-03-01", "2022-03-31 23:59", "2022-04-01"]
    ):
        clinics.person(person_id)
        clinics.encounter(person_id, 5, encounter_time)
        add_legacy_rows(
            clinics, "viral_load", f"north-{person_id}", viral_load_value="40"
        )
    actual = result("viral_loads_for_patients", "patient_uuid", "viral_load_value")
    assert actual == [("north-1", "40"), ("north-2", "40")]


def test_program_lookup_filters_by_any_past_exit_and_omits_exit_date(clinics, result):
    for person_id, state in [(1, 7), (2, 29)]:
        clinics.person(person_id)
        clinics.enrol(person_id, "2020-01-01", (state, "2020-01-01", "2020-02-01"))
        for exit_date in ("2019-01-01", "2019-02-01"):
            add_legacy_rows(
                clinics,
                "patient_program",
                f"north-{person_id}",
                estado="SUSPENSO",
                data_saida=exit_date,
            )
    assert (
        result("programs_for_patients")
        == [("SUSPENSO", None, None, "north-1", "elsewhere", None)] * 2
    )


def test_conform_patients_maps_roster_row_to_index_schema(spark, clinics):
    clinics.treated(
        7, "2021-01-01 08:00", "2022-03-03", gender="F", birthdate="1990-01-01"
    )
    clinics.add(
        "person_name",
        person_name_id=1,
        person_id=7,
        given_name=b"In\xeas",
        family_name="João".encode(),
    )
    clinics.add(
        "person_address",
        person_address_id=1,
        person_id=7,
        county_district="D",
        address5="B",
        address1="P",
    )
    clinics.add(
        "patient_identifier", patient_identifier_id=1, patient_id=7, identifier="T/1"
    )
    clinics.enrol(7, "2021-02-01", (10, "2022-03-05", None))
    clinics.death(7, "2022-03-05")
    assert QUERIES["conform_patients"](
        spark, clinics.folder()
    ).toArrow().to_pylist() == [
        {
            "patientid": 7,
            "uuid": "north-7",
            "given_name": "Inês",
            "middle_name": None,
            "family_name": "João",
            "full_name": "Inês  João",
            "birth_date": day("1990-01-01"),
            "gender": "F",
            "idade_actual": 32,
            "programa_tarv": "OBITOU",
            "activo_33_dia": LOST_TO_FOLLOW_UP,
            "dead": 1,
            "death_date": day("2022-03-05"),
            "cause_of_death": "TB",
            "identifier": "T/1 ",
            "distrito": "D",
            "bairro": "B",
            "ponto_referencia": "P",
            "consentimento": "",
            "data_inicio_tarv": day("2021-01-01"),
            "location_uuid": "at-north",
        }
    ]


def test_facts_with_unknown_or_null_patient_are_orphans(clinics, result):
    add_legacy_rows(clinics, "patient", None, None, uuid="known")
    add_legacy_rows(clinics, "drug_pickup", "known", "stranger", "stranger", None)
    assert result("facts_without_patient") == [("drug_pickup", "elsewhere", 4, 3, 1)]


def test_service_is_stale_from_29th_day_without_entries(clinics, result):
    for encounter_type, date_created in [
        (9, "2022-03-04"),
        (18, "2022-03-03 23:59"),
        (13, "2022-04-01"),
    ]:
        clinics.encounter(1, encounter_type, "2020-01-01", date_created=date_created)
    assert result(
        "silent_services", "source_db", "service", "days_silent", "is_silent"
    )[:3] == [
        ("north", "clinic", 28, False),
        ("north", "laboratory", None, True),
        ("north", "pharmacy", 29, True),
    ]


def test_loss_funnel_assigns_first_matching_drop_reason(clinics, result):
    obs = {"concept_id": 5096}
    clinics.person(1)
    clinics.person(2, voided=None)
    clinics.pickup(1, None, None, "unlisted", voided=1)
    clinics.pickup(1, None, None, voided=1)
    clinics.pickup(1, None, None, encounter_id=None)
    clinics.encounter(1, 6, None, obs, voided=1)
    clinics.encounter(1, 6, None, obs, location_id=9)
    clinics.encounter(1, 18, None, obs, location_id=None)
    for patient_id, pickup_time in [
        (3, None),
        (3, "2021-01-01"),
        (2, "2021-01-01"),
        (1, "2021-01-01"),
    ]:
        clinics.pickup(patient_id, pickup_time, None)
    outcomes = [
        "no_site",
        "obs_voided",
        "no_encounter",
        "encounter_voided",
        "wrong_type",
        "not_at_home",
        "no_time",
        "no_person",
        "person_voided",
        "extracted",
    ]
    assert dict(
        result("extract_loss_funnel", "outcome", "observations")
    ) == dict.fromkeys(outcomes, 1)


def test_entry_delay_quantiles_are_not_interpolated(clinics, result):
    # The entry date is 2022-01-01, giving delays of -1, 0, 28, 29 and 365 days.
    obs_times = [
        "2022-01-02",
        "2022-01-01 23:00",
        "2021-12-04",
        "2021-12-03",
        "2021-01-01",
        None,
    ]
    clinics.encounter(
        1,
        6,
        None,
        *({"concept_id": 856, "obs_datetime": time, "voided": 1} for time in obs_times),
    )
    assert result("approx_entry_delay") == [("north", 856, 5, 2, 28, 365, 365)]


def test_patient_record_is_flagged_as_overused_at_two_percent_of_database(
    clinics, result
):
    for person_id in [0, *range(99)]:
        clinics.pickup(person_id, None, None)
    clinics.pickup(0, None, None, "south")
    assert result("overused_patient_records") == [
        ("north", 0, 2, 100),
        ("south", 0, 1, 1),
    ]


def test_reports_all_status_conflicts_per_patient(clinics, result):
    clinics.treated(1, "2021-01-02", "2022-03-04")
    clinics.treated(2, "2021-01-01", "2022-03-04")
    clinics.treated(3, "2021-01-01", "2022-03-03")
    for patient_id in (1, 3):
        clinics.death(patient_id, "2021-01-01")
    for patient_id in (2, 3):
        clinics.enrol(patient_id, "2021-01-01", (10, "2021-01-01", None))
    assert result("status_conflicts", "patient_id", "conflict") == [
        (1, "dead_but_active"),
        (1, "death_without_state"),
        (1, "pickup_after_death"),
        (2, "exited_but_active"),
        (2, "state_without_death"),
    ]


def test_audit_sample_size_rounds_up_at_21_patients(clinics, result):
    for patient_id in range(41):
        clinics.treated(
            patient_id, "2021-01-01", "2022-03-04" if patient_id < 21 else None
        )
    active, lost = (
        sorted(
            stratum,
            key=lambda patient_id: hashlib.sha256(
                b"2022Q1:north:%d" % patient_id
            ).hexdigest(),
        )
        for stratum in (range(21), range(21, 41))
    )
    assert result(
        "chart_audit_sample",
        "estado",
        "draw_order",
        "patient_id",
        "stratum_size",
        "weight",
    ) == [
        (LOST_TO_FOLLOW_UP, 1, lost[0], 20, 20.0),
        (ACTIVE, 1, active[0], 21, 10.5),
        (ACTIVE, 2, active[1], 21, 10.5),
    ]


def test_shared_identifiers_match_after_normalisation(clinics, result):
    by_patient = {
        ("north", 1): ["t-11", "T 11", "000", "5"],
        ("north", 2): ["T11", "0-00"],
        ("south", 1): ["t/11"],
    }
    for (source_db, person_id), identifiers in by_patient.items():
        clinics.person(
            person_id, source_db, birthdate="1990-01-01" if person_id == 1 else None
        )
        for identifier in identifiers:
            key = {"patient_identifier_id": next(clinics.ids), "source_db": source_db}
            clinics.add(
                "patient_identifier", **key, patient_id=person_id, identifier=identifier
            )
    assert result("shared_identifiers") == [("T11", 3, 2, 1)]


def test_transferred_patient_is_deduplicated_and_active(clinics, result):
    clinics.treated(1, "2020-01-01", "2020-02-01", uuid="one")
    clinics.treated(5, "2021-01-01", "2022-03-04", "south", uuid="one")
    clinics.treated(2, "2021-06-01", None)
    assert result("unduplicated_patients") == [
        ("north", 1, 2, day("2020-01-01"), "south", 5, day("2022-03-04"), ACTIVE),
        ("north", 2, 1, day("2021-06-01"), "north", 2, None, LOST_TO_FOLLOW_UP),
    ]


def test_transfer_flows_count_returns_and_ignore_database_changes_within_facility(
    clinics, result
):
    clinics.site("annex", 1, facility="north")
    for source_db, days in {
        "north": ["01", "20"],
        "annex": ["03"],
        "south": ["10", "30"],
    }.items():
        clinics.person(1, source_db, uuid="one")
        for day_of_month in days:
            clinics.pickup(1, f"2021-01-{day_of_month}", None, source_db)
    assert result("transfer_flows") == [
        ("at-north", "at-south", 2, 1, 8.5),
        ("at-south", "at-north", 1, 1, 10.0),
    ]
