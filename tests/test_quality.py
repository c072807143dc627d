"""Tests for data quality checks and index lookups, using synthetic data and hand-computed expected results."""

from carefold.jobs.queries import refresh_drug_pickups
from carefold.plans.queries import patients_at_site, pickups_for_patients
from carefold.quality import entry, queries
from tests.support import rows_of


def test_duplicate_encounter_detection_ignores_observation_order_and_repeats(clinics):
    weight_obs = {"concept_id": 9001, "value_numeric": 60.0}
    plan_obs = {"concept_id": 1255, "value_coded": 60}
    encounters = [
        [weight_obs, plan_obs],
        [plan_obs, weight_obs, weight_obs, {"concept_id": 1, "voided": 1}],
        [weight_obs, {"concept_id": 1255, "value_numeric": 60.0}],
        [weight_obs, weight_obs],
        [],
        [],
    ]
    for observations in encounters:
        clinics.encounter(1, 6, "2021-01-01", *observations)
    ids = [row["encounter_id"] for row in clinics.tables["encounter"]]
    duplicates = rows_of(
        entry.find_duplicate_encounters(clinics.sources()),
        "encounter_id",
        "original_id",
        "group_size",
    )
    assert duplicates == [(ids[1], ids[0], 2), (ids[5], ids[4], 2)]


def test_integrity_report_writes_key_of_each_failing_row(spark, clinics, tmp_path):
    clinics.person(1, birthdate="2040-01-01")
    clinics.add(
        "encounter", encounter_id=7, patient_id=1, encounter_datetime="2030-01-01"
    )
    clinics.add("obs", obs_id=8, encounter_id=99, person_id=1, concept_id=1)
    clinics.add("obs", obs_id=9, encounter_id=None, person_id=1, concept_id=1)
    queries.source_integrity_report(spark, clinics.folder(), str(tmp_path))
    assert rows_of(
        spark.read.parquet(str(tmp_path / "integrity_failures")), "rule", "key"
    ) == [
        ("encounter_after_entry", 7),
        ("encounter_before_birth", 7),
        ("obs_without_encounter", 8),
    ]


def test_stored_index_supports_checks_and_lookups_between_refreshes(
    spark, clinics, tmp_path
):
    index_dir = str(tmp_path)
    clinics.person(1)
    clinics.encounter(1, 13, "2021-01-01", {"concept_id": 856, "value_numeric": 1000.0})
    clinics.pickup(1, "2021-01-01", None, uuid="kept")
    clinics.pickup(1, "2021-02-01", None, uuid="lost from the backup")
    refresh_drug_pickups(spark, clinics.folder(), index_dir)

    clinics.tables["obs"].pop()
    truncated_dir = clinics.folder()
    assert rows_of(queries.refresh_preview(spark, truncated_dir, index_dir)) == [
        ("drug_pickup", "at-north", 2, 1, 0, "shrinks"),
        ("viral_load", "at-north", 0, 1, 0, "added"),
    ]
    drift_df = queries.reconcile_index(spark, truncated_dir, index_dir)
    assert rows_of(
        drift_df, "table_name", "only_source", "only_index", "unchanged"
    ) == [
        ("drug_pickup", 0, 1, 1),
        ("viral_load", 1, 0, 0),
    ]
    refresh_drug_pickups(spark, truncated_dir, index_dir)
    assert rows_of(pickups_for_patients(spark, truncated_dir, index_dir), "uuid") == [
        "kept"
    ]
    assert patients_at_site(spark, truncated_dir, index_dir, ["north"]).isEmpty()
