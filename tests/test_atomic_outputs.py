"""Tests for atomic updates to report snapshots, status history and streamed backups. All patient data is synthetic."""

import pyarrow.parquet as pq
import pytest

from carefold.codes import ACTIVE, LOST_TO_FOLLOW_UP
from carefold.operators.rows import create_literal_df
from carefold.reports.editions import ReportSnapshots
from carefold.reports.history import StatusHistory
from carefold.runtime.folders import Folder
from carefold.sinks.tables import PartitionedTable
from carefold.sources.schemas import Schema
from carefold.streaming import backups
from tests.support import day, rows_of

MARCH = day("2022-03-01")
APRIL = day("2022-04-01")


@pytest.fixture
def home(spark, tmp_path):
    return Folder(spark, str(tmp_path))


def make_status_df(spark, status):
    return create_literal_df(
        spark,
        [("north", 1, status)],
        "source_db string, patient_id bigint, estado string",
    )


def collect_periods(history_df):
    return rows_of(history_df, "valid_from", "valid_to", "estado")


def test_existing_reader_keeps_old_snapshot_after_republish(clinics, home):
    snapshots = ReportSnapshots(home)
    clinics.treated(1, "2022-01-01", "2022-04-01")
    snapshots.publish(clinics.sources(), APRIL)
    old_snapshot_df = snapshots.read("retention_status", APRIL)
    clinics.treated(2, "2022-01-01", "2022-04-01")
    snapshots.publish(clinics.sources(), APRIL)
    assert rows_of(old_snapshot_df, "patient_id") == [1]
    assert rows_of(snapshots.read("retention_status", APRIL), "patient_id") == [1, 2]


def test_single_month_history_includes_events_just_before_cut_off(clinics, home):
    clinics.treated(1, "2021-01-01", "2021-02-01")
    clinics.pickup(1, "2022-03-15", "2022-04-15")
    history = StatusHistory(home)
    history.extend_to(clinics.sources(), APRIL, APRIL)
    assert collect_periods(history.read()) == [(APRIL, None, ACTIVE)]


def test_unversioned_history_is_migrated_and_extended(spark, home):
    schema = Schema.of(
        source_db="string",
        patient_id="bigint",
        valid_from="date",
        estado="string",
        closed_by="string",
    )
    unversioned_df = create_literal_df(
        spark, [("north", 1, MARCH, ACTIVE, "open")], schema.ddl
    )
    PartitionedTable(home / "periods", schema, "closed_by").replace(unversioned_df)
    assert StatusHistory(home).last_cut_off() == MARCH
    StatusHistory(home).add_month(make_status_df(spark, LOST_TO_FOLLOW_UP), APRIL)
    assert collect_periods(StatusHistory(home).read()) == [
        (MARCH, APRIL, ACTIVE),
        (APRIL, None, LOST_TO_FOLLOW_UP),
    ]
