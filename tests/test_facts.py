"""Test fact extraction on synthetic patients with hand-computed results."""

from carefold.operators.skew import KEY_SHARES
from carefold.plans.facts import PICKUP, VIRAL_LOAD, VISIT, extract, extract_with_copies
from carefold.plans.programs import order_program_history, program_history
from carefold.sources.landed import Sources
from tests.support import collect_with_metrics, rows_of

NEXT_VISIT = {"concept_id": 1410}


def test_extract_filters_on_person_voided_flag_and_keeps_null_appointments(clinics):
    clinics.person(1, voided=1)
    clinics.person(2, patient_voided=1)
    for patient_id in (1, 2, 3):
        clinics.pickup(patient_id, "2030-01-01", None)
    assert rows_of(
        extract(clinics.sources(), PICKUP), "patient_uuid", "next_scheduled"
    ) == [("north-2", None)]


def test_extract_counts_one_copy_per_entry_with_same_timestamp(clinics):
    clinics.person(1)
    clinics.pickup(1, "2021-01-01", "2021-02-01")
    clinics.encounter(1, 18, "2021-01-01", location_id=9)
    clinics.encounter(1, 18, "2021-01-01 00:00:01")
    clinics.encounter(1, 6, "2021-01-01", NEXT_VISIT)
    clinics.encounter(1, 9, "2021-01-01")
    clinics.encounter(1, 6, "2021-02-01", NEXT_VISIT)
    clinics.encounter(1, 9, "2021-02-01", NEXT_VISIT, NEXT_VISIT, location_id=9)
    clinics.encounter(
        1,
        13,
        "2021-01-01",
        {"concept_id": 856, "value_numeric": 40.0},
        {"concept_id": 1305},
    )
    src = clinics.sources()
    assert rows_of(extract_with_copies(src, PICKUP), "copies") == [2]
    assert rows_of(extract_with_copies(src, VISIT), "copies") == [1, 3]
    assert rows_of(
        extract_with_copies(src, VIRAL_LOAD), "viral_load_value", "copies"
    ) == [("", 2), ("40", 2)]


def test_fact_with_unique_timestamp_is_shuffled_only_for_patient_join(cluster, clinics):
    clinics.person(1)
    for year in [*range(1001, 2001), 2020, 2020, 2020]:
        clinics.visit(1, f"{year}-01-01", None)
    rows, metrics = collect_with_metrics(
        extract_with_copies(Sources(cluster, clinics.folder()), VISIT)
    )
    assert sorted(row.copies for row in rows) == [1] * 1000 + [3] * 3
    # The only patient is a hot key, so their row is replicated to every salt bucket.
    assert metrics.shuffled - KEY_SHARES < 1.2 * len(rows)


def test_program_history_is_ranked_per_site_with_ties(clinics):
    clinics.person(1)
    clinics.person(2)
    clinics.person(9, "south")
    clinics.enrol(1, None, (29, None, None))
    clinics.enrol(1, "2019-01-01", (10, None, None))
    clinics.enrol(1, "2021-01-01", (9, None, None), (9, None, None), (99, None, None))
    clinics.enrol(2, "2022-01-01", (8, None, None))
    clinics.enrol(9, "2020-01-01", (7, None, None), source_db="south")
    assert rows_of(
        order_program_history(program_history(clinics.sources())),
        "source_db",
        "sort_rank",
        "estado",
    ) == [
        ("north", 1, None),
        ("north", 1, "ABANDONO"),
        ("north", 1, "ABANDONO"),
        ("north", 4, "OBITOU"),
        ("north", 5, "TRANSFERIDO DE"),
        ("north", 6, "SUSPENSO"),
        ("south", 1, "TRANSFERIDO PARA"),
    ]
