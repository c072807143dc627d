"""Tests for committing a refresh as a single version and rolling it back. All data is synthetic."""

from dataclasses import replace

import pytest

from carefold import cli
from carefold.defaults import RUN_TIME
from carefold.jobs import changes, refresh
from carefold.jobs.erasure import erase
from carefold.jobs.rollback import roll_back_facilities
from carefold.operators.rows import create_literal_df
from carefold.runtime.folders import Folder
from carefold.sinks.schemas import DATA_TABLES, INDEX_TABLES
from carefold.sinks.tables import PartitionedTable
from tests.support import data_rows, rows_of, make_run, parquet_file_sizes


@pytest.fixture
def inherited(clinics, index):
    """Give each site a new patient with a phone number. Only north has legacy rows for a former patient."""
    for database in ("north", "south"):
        clinics.treated(1, "2022-01-05", "2022-02-05", database)
        clinics.phone(1, "new", database)
    clinics.add(
        "old_index", table_name="patient", location_uuid="at-north", uuid="left"
    )
    clinics.add(
        "old_index",
        table_name="viral_load",
        location_uuid="at-north",
        patient_uuid="left",
        uuid="test",
    )
    for patient_uuid in ("left", "north-1", "south-1", None):
        clinics.add(
            "old_index",
            table_name="person_attribute",
            patient_uuid=patient_uuid,
            value="old",
        )
    sources = clinics.sources()
    index.inherit(sources["old_index"], DATA_TABLES)
    return sources


def collect_phones(index):
    return rows_of(index["person_attribute"].read(), "patient_uuid", "value")


def test_refresh_is_atomic_and_can_be_rolled_back_per_facility(
    index, inherited, capsys
):
    versions = []
    refresh.refresh(
        replace(
            make_run(inherited, index),
            on_written=lambda _: versions.append(index.at().state.number),
        )
    )
    assert (versions, index.history.numbers()) == ([0] * 7, [0, 1])
    assert collect_phones(index) == [
        (None, "old"),
        ("left", "old"),
        ("north-1", "new"),
        ("south-1", "new"),
    ]
    files_before = parquet_file_sizes(index.root.path)
    log_count_before = index.transfer_log.read().count()

    command = [
        "take-back",
        "--index",
        index.root.path,
        "--facilities",
        "at-north",
        "--run-time",
        "2022-04-02",
    ]
    assert [cli.main([*command, "--to-version", version]) for version in "009"] == [
        0,
        0,
        2,
    ]
    assert (
        index.history.numbers() == [0, 1, 2]
        and files_before.items() < parquet_file_sizes(index.root.path).items()
    )
    assert rows_of(index["patient"].read(), "location_uuid", "uuid") == [
        ("at-north", "left"),
        ("at-south", "south-1"),
    ]
    assert rows_of(index["drug_pickup"].read(), "location_uuid") == ["at-south"]
    assert collect_phones(index) == [
        (None, "old"),
        ("left", "old"),
        ("north-1", "old"),
        ("south-1", "new"),
    ]
    assert rows_of(index.at(1)["drug_pickup"].read(), "location_uuid") == [
        "at-north",
        "at-south",
    ]
    log_df = index.transfer_log.read()
    assert rows_of(log_df.filter("process_status = 'Taken back'"), "location_uuid") == [
        "at-north"
    ]
    assert log_df.count() == log_count_before + 1

    assert cli.main(["versions", index.root.path]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "0",
        "1",
        "2",
    ]


def test_erasure_applies_to_all_versions_and_persists_after_rollback(
    spark, index, inherited
):
    refresh.refresh(make_run(inherited, index))
    snapshots = [data_rows(index.at(version)) for version in (0, 1)]
    erase(
        index,
        create_literal_df(spark, [("left",), ("south-1",)], "patient_uuid string"),
    )
    roll_back_facilities(index, ["at-north", "at-south"], 0, RUN_TIME)
    expected = [
        [row for row in rows if not {"left", "south-1"} & set(row)]
        for rows in snapshots
    ]
    assert [data_rows(index.at(version)) for version in (0, 1, 2)] == [
        *expected,
        expected[0],
    ]


def test_rolled_back_changes_are_merged_again(clinics, index):
    clinics.treated(1, "2022-01-05", None)
    changes.merge_pickup_changes(make_run(clinics.sources(), index))
    for date_created in ("2022-02-01", "2022-03-01"):
        clinics.pickup(1, date_created, None, date_created=date_created)
    changes.merge_pickup_changes(make_run(clinics.sources(), index, 1))
    roll_back_facilities(index, ["at-north"], 0, RUN_TIME)
    assert index["drug_pickup"].read().count() == 1
    changes.merge_pickup_changes(make_run(clinics.sources(), index, 2))
    assert index["drug_pickup"].read().count() == 3


def test_unversioned_index_requires_upgrade_before_export(spark, tmp_path):
    schema = INDEX_TABLES["drug_pickup"]
    root = f"{tmp_path}/index"
    df = create_literal_df(
        spark,
        [(None, None, "p", location, "old") for location in ("here", None)],
        schema.ddl,
    )
    PartitionedTable(
        Folder(spark, f"{root}/drug_pickup"), schema, "location_uuid"
    ).replace(df)
    export = [
        "export",
        "--index",
        root,
        "--tables",
        "drug_pickup",
        "--output",
        f"{tmp_path}/plain",
    ]
    upgrade = ["upgrade", "--index", root]
    assert [cli.main(command) for command in (export, upgrade, upgrade, export)] == [
        2,
        0,
        2,
        0,
    ]
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/plain/drug_pickup"), *schema.names
    ) == rows_of(df)
