"""Tests for dated report snapshots and the de-identified research release, using synthetic data and a dummy secret."""

import hmac
from datetime import date
from unittest.mock import Mock

import pytest

from carefold import cli
from carefold.codes import LOST_TO_FOLLOW_UP
from carefold.reports import adherence, queries
from carefold.reports.editions import ReportSnapshots
from carefold.runtime.folders import Folder
from tests.support import day, rows_of


def test_snapshots_are_point_in_time_and_unaffected_by_other_runs(
    spark, clinics, tmp_path, monkeypatch
):
    clinics.treated(1, "2021-07-01", "2021-07-31")
    clinics.pickup(1, "2021-09-01", "2021-11-30")
    clinics.pickup(1, "2022-08-01", "2022-08-31")
    earlier = day("2021-09-15")
    later = day("2022-12-15")
    assert rows_of(
        queries.publish_reports_as_of(
            spark, clinics.folder(), str(tmp_path), [later, earlier]
        )
    ) == [
        (earlier, "north", 1, 1, 2, 1, 1, 32, 1),
        (earlier, "south", 0, 0, 0, 0, 0, 0, 0),
        (later, "north", 1, 0, 3, 3, 0, 276, 1),
        (later, "south", 0, 0, 0, 0, 0, 0, 0),
    ]

    snapshots = ReportSnapshots(Folder(spark, str(tmp_path)))
    assert (
        cli.main(["reports", "--source", clinics.folder(), "--target", str(tmp_path)])
        == 0
    )
    assert rows_of(snapshots.read("retention_status", date.today()), "estado") == [
        LOST_TO_FOLLOW_UP
    ]
    monkeypatch.setattr(adherence, "dispensing_intervals", Mock(side_effect=OSError))
    with pytest.raises(OSError):
        snapshots.publish(clinics.sources(), earlier)
    assert rows_of(snapshots.read("pickup_punctuality", earlier), "outcome") == [
        "missed",
        "pending",
    ]


def test_release_generalizes_facility_then_suppresses_remaining_small_groups(
    spark, clinics
):
    patients = [
        ("north", "F"),
        ("north", "F"),
        ("north", "M"),
        ("south", "M"),
        ("south", "F"),
    ]
    for patient_id, (database, gender) in enumerate(patients):
        clinics.treated(patient_id, "2021-01-10", None, database, gender=gender)
    clinics.pickup(0, "2021-01-10 09:00", None)
    clinics.pickup(0, "2022-04-01", None)
    for result_date, viral_load in [
        ("2021-01-20", 1000.0),
        ("2021-01-05", 999.0),
        ("2021-01-30", -1.0),
    ]:
        clinics.result(0, result_date, viral_load)
    release_df = queries.deidentified_release(
        spark, clinics.folder(), secret="made-up", least_group=2
    )
    assert (
        rows_of(release_df, "location_uuid", "sex")
        == [("OTHER", "M")] * 2 + [("at-north", "F")] * 2
    )
    pseudonym = hmac.digest(b"made-up", b"north:0", "sha256").hex()
    assert (
        pseudonym,
        "at-north",
        "F",
        "unknown",
        2021,
        LOST_TO_FOLLOW_UP,
        [0],
        [],
        [-5, 10],
        [10],
    ) in rows_of(release_df)


def test_writing_release_requires_explicit_secret(spark, clinics, tmp_path):
    with pytest.raises(ValueError, match="secret"):
        queries.deidentified_release(spark, clinics.folder(), str(tmp_path))
