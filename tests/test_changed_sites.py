"""Tests for the incremental refresh of changed sites. All data is synthetic."""

from dataclasses import replace

import pytest

from carefold import cli
from carefold.jobs import refresh
from carefold.jobs.changed_sites import SourceChanges, refresh_changed
from carefold.sinks.index import Index
from carefold.sources.profiles import source_digests
from tests.support import data_rows, day, rows_of, make_run


def run_refresh(run, **options):
    changes = SourceChanges(run)
    refresh_changed(run, changes, **options)
    return changes


@pytest.fixture
def loaded(clinics, index):
    """Return an index loaded with one person who has a record and a phone number at both sites."""
    for source_db in ("north", "south"):
        clinics.treated(1, "2022-01-05", "2022-04-05", source_db, uuid="shared")
        clinics.phone(1, f"{source_db} phone", source_db)
    assert run_refresh(make_run(clinics.sources(), index)).stale == {
        "at-north",
        "at-south",
    }
    return index


def test_digest_reflects_columns_nulls_and_duplicates_but_not_row_order(clinics):
    row_a = {"person_attribute_type_id": 0, "voided": None}
    row_b = {"value": "84"}
    rows_by_db = {
        "plain": [row_a, row_b],
        "reordered": [row_b, row_a],
        "value_in_the_next_column": [
            {"person_attribute_type_id": None, "voided": 0},
            row_b,
        ],
        "empty_text": [{**row_a, "value": ""}, row_b],
        "one_thrice": [row_a, row_a, row_a, row_b],
        "other_thrice": [row_a, row_b, row_b, row_b],
    }
    for source_db, rows in rows_by_db.items():
        for row in rows:
            clinics.add("person_attribute", source_db=source_db, person_id=1, **row)
    digests_by_db = source_digests(
        clinics.sources(), [*rows_by_db, "empty"], ["person_attribute"]
    )
    assert (
        digests_by_db.pop("empty") == {}
        and digests_by_db.pop("reordered") == digests_by_db["plain"]
    )
    assert len(
        {digests["person_attribute"] for digests in digests_by_db.values()}
    ) == len(digests_by_db)


def test_changed_row_reloads_only_its_site_and_matches_full_refresh(
    spark, clinics, loaded
):
    full_refresh_index = Index(spark)
    refresh.refresh(make_run(clinics.sources(), full_refresh_index))
    before = loaded["drug_pickup"].contents()
    clinics.tables["person"][0]["uuid"] = "someone else after all"
    run = make_run(clinics.sources(), loaded, 1)
    assert run_refresh(run).tables == {"north": ["person"], "south": []}
    refresh.refresh(replace(run, index=full_refresh_index))
    assert data_rows(loaded) == data_rows(full_refresh_index)
    assert [
        loaded["drug_pickup"].contents()[partition] == before[partition]
        for partition in sorted(before)
    ] == [False, True]
    audit_entries = set(
        rows_of(run.rows_in(loaded.transfer_log), "location_uuid", "process_status")
    )
    assert audit_entries == {
        ("at-north", "Initiated"),
        ("at-north", "Finished"),
        ("at-south", "Unchanged"),
    }

    options = [
        "--source",
        clinics.folder(),
        "--index",
        loaded.root.path,
        "--cut-off",
        "2022-04-01",
    ]
    assert cli.main(["refresh", *options, "--changed-only"]) == 0
    assert loaded.history.numbers() == [0, 1]


def test_new_cut_off_refreshes_all_patients_but_not_fact_tables(clinics, loaded):
    before = loaded["drug_pickup"].contents()
    run = replace(make_run(clinics.sources(), loaded, 1), cut_off=day("2022-09-01"))
    assert run_refresh(run).outdated == {"at-north", "at-south"}
    assert (
        rows_of(loaded["patient"].read(), "activo_33_dia")
        == ["ABANDONO NAO NOTIFICADO"] * 2
    )
    assert loaded["drug_pickup"].contents() == before
    assert SourceChanges(run).unchanged == {"at-north", "at-south"}


def test_facility_is_stale_when_its_rows_or_source_databases_change(clinics, loaded):
    loaded["drug_pickup"].clear(["at-south"])
    assert SourceChanges(make_run(clinics.sources(), loaded)).stale == {"at-south"}
    clinics.site("annex", 1, facility="north")
    run_refresh(make_run(clinics.sources(), loaded, 1))
    clinics.tables["site_db"].pop()
    changes = SourceChanges(make_run(clinics.sources(), loaded))
    assert (changes.stale, changes.tables) == ({"at-north"}, {"north": [], "south": []})


def test_restores_phone_numbers_overwritten_by_another_job(clinics, loaded):
    refresh.refresh(
        make_run(clinics.sources().only(["north"]), loaded, 1), ["person_attribute"]
    )
    assert rows_of(loaded["person_attribute"].read(), "value") == ["north phone"]
    assert run_refresh(make_run(clinics.sources(), loaded, 2)).stale == set()
    assert rows_of(loaded["person_attribute"].read(), "value") == [
        "north phone",
        "south phone",
    ]
    assert not SourceChanges(make_run(clinics.sources(), loaded, 3)).is_due
    clinics.tables["site_db"].pop()
    assert SourceChanges(make_run(clinics.sources(), loaded, 3)).is_due
