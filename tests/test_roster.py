"""Tests for site locations, the cohort and the roster, using synthetic patients and hand-calculated results."""

from carefold import codes
from carefold.defaults import CUT_OFF
from carefold.plans.cohort import art_cohort, retention_status
from carefold.plans.roster import patient_roster
from tests.support import day, rows_of

STARTED = {"concept_id": 1255, "value_coded": 1256}


def recorded_start(start_date):
    return {"concept_id": 1190, "value_datetime": start_date}


def test_default_location_match_ignores_case_accents_and_trailing_but_not_leading_spaces(
    clinics,
):
    for database, location in {
        "loose": "SAO JOAO  ",
        "indented": " São João",
        "unset": None,
    }.items():
        clinics.add("site_db", source_db=database, default_location=location)
        for entry_id, name, uuid in [
            (1, "São João", None),
            (2, "São João", "x"),
            (3, "sao joao", "y"),
            (4, None, "z"),
        ]:
            clinics.add(
                "site_metadata",
                source_db=database,
                entry_id=entry_id,
                kind="location",
                name=name,
                uuid=uuid,
            )
    assert clinics.sources().site_locations == {
        "loose": "x",
        "north": "at-north",
        "south": "at-south",
    }


def test_art_start_date_is_earliest_evidence_up_to_cut_off(clinics):
    for patient_id in range(1, 10):
        clinics.person(
            patient_id, voided=int(patient_id == 2), patient_voided=int(patient_id == 9)
        )
    clinics.encounter(1, 6, "2020-03-01", STARTED, recorded_start("2019-12-15"))
    clinics.enrol(1, "2020-02-01")
    clinics.encounter(2, 9, "2020-03-01", STARTED)
    clinics.encounter(3, 53, "2022-05-01", recorded_start("2021-01-10"))
    clinics.enrol(4, "2020-02-01")
    clinics.encounter(5, 18, "2022-04-01 00:00")
    clinics.encounter(6, 18, "2022-04-01 09:00")
    clinics.encounter(7, 18, "2020-01-01", location_id=2)
    clinics.encounter(8, 53, "2020-01-01", STARTED)
    clinics.encounter(9, 18, "2020-01-01")
    assert dict(
        rows_of(art_cohort(clinics.sources(), CUT_OFF), "patient_id", "data_inicio")
    ) == {
        1: day("2019-12-15"),
        2: day("2020-03-01"),
        3: day("2021-01-10"),
        4: day("2020-02-01"),
        5: day("2022-04-01"),
    }


def test_retention_status_uses_max_appointment_date_per_site(clinics):
    clinics.person(1)
    clinics.encounter(
        1, 6, "2022-01-05", {"concept_id": 1410, "value_datetime": "2022-07-01"}
    )
    clinics.pickup(1, "2022-02-01", "2022-03-01")
    clinics.person(1, "south")
    clinics.pickup(1, "2022-02-01", "2022-03-03", "south")
    clinics.pickup(1, "2022-04-02", "2022-05-01", "south")
    sources = clinics.sources()
    assert rows_of(
        retention_status(sources, CUT_OFF), "source_db", "days_overdue", "estado"
    ) == [
        ("north", -91, codes.ACTIVE),
        ("south", 29, codes.LOST_TO_FOLLOW_UP),
    ]
    assert (
        rows_of(retention_status(sources, CUT_OFF, grace_days=29), "estado")
        == [codes.ACTIVE] * 2
    )


def test_roster_joins_do_not_drop_or_duplicate_patients(clinics):
    for patient_id in (1, 2):
        clinics.person(patient_id)
        clinics.pickup(patient_id, "2022-03-20", "2022-04-20")
    for row_id, given_name in enumerate([b"Voided", b"In\xeas", b"Later"]):
        common_fields = {"person_id": 1, "patient_id": 1, "voided": int(row_id == 0)}
        clinics.add(
            "person_name",
            person_name_id=row_id,
            given_name=given_name,
            family_name=b"Sitoe",
            **common_fields,
        )
        clinics.add(
            "patient_identifier",
            patient_identifier_id=row_id,
            identifier=f"0{row_id}/22",
            **common_fields,
        )
    for phone in ("841", "821", "", "  ", None):
        clinics.add(
            "person_attribute", person_id=1, person_attribute_type_id=9, value=phone
        )
    for patient_id, locale in ((1, "PT"), (2, "en")):
        clinics.add(
            "site_metadata",
            entry_id=patient_id,
            kind="concept_name",
            name="TB",
            locale=locale,
        )
        clinics.add(
            "obs",
            obs_id=-patient_id,
            person_id=patient_id,
            concept_id=5002,
            value_coded_name_id=patient_id,
        )
    clinics.enrol(
        1,
        "2021-01-01",
        (7, "2021-05-01", None),
        (8, "2021-05-01", None),
        (10, "2021-04-01", None),
    )
    clinics.enrol(
        2, "2021-01-01", (9, "2021-05-01", "2023-01-01"), (6, "2021-06-01", None)
    )

    columns = (
        "patient_id",
        "nome_completo",
        "nid",
        "telefone",
        "state",
        "death",
        "estado",
    )
    assert rows_of(patient_roster(clinics.sources(), CUT_OFF), *columns) == [
        (1, "Inês  Sitoe", "01/22 ", "821", "SUSPENSO", 1, codes.ACTIVE),
        (2, "  ", None, None, None, 0, codes.ACTIVE),
    ]
