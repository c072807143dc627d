"""Tests for refresh job output, audit logging and failure handling. All data is synthetic."""

from dataclasses import replace
from datetime import date
from inspect import signature
from unittest.mock import Mock

import pytest

from carefold import cli
from carefold.catalog import QUERIES
from carefold.defaults import RUN_TIME
from carefold.definitions import build_sql_statement
from carefold.jobs import changes, drill, exchange, queries, refresh
from carefold.runtime.folders import Folder
from carefold.sources.landed import SchemaError, Sources, table_path
from tests.support import (
    assert_same_rows,
    day,
    parse_datetime,
    rows_of,
    make_run,
    run_sql,
)


def assert_logs_are_complete(index, source_dir):
    logs = {
        "transfer_log": index.transfer_log.read().drop("elapsed_time"),
        "site_error_log": index.error_log.read(),
        "rejected_rows": index.rejects.read(),
    }
    for name, log_df in logs.items():
        assert_same_rows(
            log_df.toArrow().to_pylist(), run_sql(source_dir, build_sql_statement(name))
        )


def test_full_refresh_writes_complete_audit_trail(spark, awkward_dir, index):
    log_df = queries.refresh_whole_index(spark, awkward_dir, index.root.path, RUN_TIME)
    assert_logs_are_complete(index, awkward_dir)
    for status, minutes in rows_of(log_df, "process_status", "elapsed_time"):
        assert (
            minutes is None
            if status == "Initiated"
            else minutes == round(minutes, 2) >= 0
        )


def test_restart_skips_completed_tables_and_is_idempotent(spark, awkward_dir, index):
    drill.refresh_until(make_run(Sources(spark, awkward_dir), index), "patient_visit")
    assert (
        index.history.numbers() == []
        and index.transfer_log.read().filter("process_status = 'Finished'").isEmpty()
    )
    written_tables = []
    for _ in range(2):
        refresh.refresh(
            replace(
                make_run(Sources(spark, awkward_dir), index),
                on_written=written_tables.append,
            )
        )
    assert index.history.numbers() == [0]
    assert sorted(written_tables) == [
        "patient_program",
        "patient_visit",
        "person_attribute",
        "viral_load",
    ]
    assert_logs_are_complete(index, awkward_dir)


def test_site_with_empty_load_keeps_existing_rows_and_rerun_leaves_data_unchanged(
    clinics, index
):
    for database in ("north", "south"):
        clinics.person(1, database)
        clinics.add(
            "old_index",
            table_name="drug_pickup",
            location_uuid=f"at-{database}",
            uuid="old",
        )
    clinics.pickup(1, "2021-01-01", None, uuid="new")
    clinics.pickup(1, "2021-01-01", None, "south", uuid=None)
    src = clinics.sources()
    index.inherit(src["old_index"], ["drug_pickup"])
    for days_later in (0, 1):
        refresh.refresh(make_run(src, index, days_later), ["drug_pickup"])
        stored_rows = rows_of(index["drug_pickup"].read(), "location_uuid", "uuid")
        assert stored_rows == [("at-north", "new"), ("at-south", "old")]
    assert (
        rows_of(index.rejects.read(), "location_uuid", "reject_reason")
        == [("at-south", "missing uuid")] * 2
    )
    assert (
        rows_of(index.transfer_log.read(), "location_uuid", "record_count")
        == [("at-north", 1)] * 2
    )
    assert (
        rows_of(index.error_log.read(), "source_db", "error_message")
        == [("south", "All rows were rejected")] * 2
    )


def test_rerun_does_not_duplicate_phone_numbers_outside_cohort(clinics, index):
    clinics.person(1, patient_voided=None)
    clinics.add("person_attribute", person_id=1, person_attribute_type_id=9, value="84")
    src = clinics.sources()
    for days_later in (0, 1):
        refresh.refresh(make_run(src, index, days_later), ["person_attribute"])
    assert rows_of(index["person_attribute"].read()) == [("north-1", "telefone", "84")]


def test_unresolved_database_keeps_existing_location(clinics, index):
    refresh.refresh(make_run(clinics.sources(), index), ["location"])
    north, south = clinics.tables["site_metadata"]
    north["description"], south["name"] = "rebuilt", "renamed"
    refresh.refresh(make_run(clinics.sources(), index, 1), ["location"])
    assert rows_of(index["location"].read(), "db_name", "description") == [
        ("north", "rebuilt"),
        ("south", None),
    ]
    assert rows_of(index.error_log.read(), "source_db", "process_type") == [
        ("south", "get location info")
    ]


def test_rejects_unknown_jobs_and_invalid_source_schemas(spark, clinics):
    source_dir = clinics.folder()
    spark.range(1).selectExpr("'one' AS obs_id").write.mode("overwrite").parquet(
        table_path(source_dir, "obs")
    )
    with pytest.raises(ValueError, match="unknown jobs pharmacy"):
        refresh.validate_request(Sources(spark, source_dir), ["pharmacy"])
    with pytest.raises(SchemaError, match=r"obs\.obs_id must be bigint, but is string"):
        refresh.validate_request(Sources(spark, source_dir), ["drug_pickup"])


def test_null_keys_reject_only_affected_site(clinics, index):
    for database in ("north", "south", "unlisted"):
        clinics.treated(1, "2021-01-01", None, database)
    clinics.person(None, "south")
    clinics.pickup(1, "2021-01-01", None, "unlisted", concept_id=None)
    assert (
        cli.main(
            [
                "refresh",
                "--source",
                clinics.folder(),
                "--index",
                index.root.path,
                "--jobs",
                "drug_pickup",
            ]
        )
        == 0
    )
    assert rows_of(index["drug_pickup"].read(), "location_uuid") == ["at-north"]
    assert rows_of(index.error_log.read(), "source_db", "error_message") == [
        ("south", "person has nulls in its keys")
    ]


def test_row_count_drop_over_ten_percent_blocks_facility_load_including_phone_numbers(
    spark, clinics, index
):
    for database, source_count in {"north": 9, "south": 8}.items():
        clinics.person(1, database)
        clinics.add(
            "person_attribute",
            source_db=database,
            person_id=1,
            person_attribute_type_id=9,
            value="84",
        )
        clinics.pickup(1, "2021-02-01", None, database, uuid=None)
        for i in range(10):
            clinics.add(
                "old_index", table_name="drug_pickup", location_uuid=f"at-{database}"
            )
            if i < source_count:
                clinics.pickup(1, f"2021-01-1{i}", None, database)
    index.inherit(clinics.sources()["old_index"], ["drug_pickup"])
    report_df = queries.hold_shrinking_loads(
        spark, clinics.folder(), index.root.path, RUN_TIME
    )
    assert rows_of(report_df.filter("table_name = 'drug_pickup'")) == [
        ("at-north", "drug_pickup", 10, 9, 1, False, False, 9),
        ("at-south", "drug_pickup", 10, 8, 1, True, True, 10),
    ]
    assert rows_of(index["person_attribute"].read(), "patient_uuid") == ["north-1"]
    assert rows_of(index.error_log.read(), "error_message") == [
        "drug_pickup would shrink from 10 to 8 rows"
    ]
    assert set(rows_of(index.transfer_log.read(), "location_uuid")) == {"at-north"}
    assert rows_of(index.rejects.read(), "location_uuid") == ["at-north"]

    command = [
        "refresh",
        "--source",
        clinics.folder(),
        "--index",
        index.root.path,
        "--jobs",
        "drug_pickup",
    ]
    override = ["--regardless", "at-south"]
    for run_time, options, expected in [
        ("2022-05-01", [], 10),
        ("2022-05-01", override, 10),
        ("2022-05-02", override, 8),
    ]:
        assert cli.main([*command, "--run-time", run_time, *options]) == 0
        assert index["drug_pickup"].read(["at-south"]).count() == expected
    assert rows_of(
        index.transfer_log.read().filter("location_uuid = 'at-south'"), "record_count"
    ) == [8]


def test_resume_after_post_publish_failure_only_writes_audit_logs(
    clinics, index, monkeypatch
):
    clinics.treated(1, "2021-01-01", None)
    run = make_run(clinics.sources(), index)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(index.transfer_log, "append", Mock(side_effect=OSError))
        refresh.refresh(run, ["drug_pickup"])
    refresh.refresh(replace(run, on_written=pytest.fail), ["drug_pickup"])
    assert (
        index.history.numbers(),
        rows_of(index.transfer_log.read(), "record_count"),
    ) == ([0], [1])


def test_replaces_site_phone_numbers_without_rewriting_other_sites(clinics, index):
    for database, num_people in {"north": 2, "south": 30}.items():
        for person_id in range(num_people):
            clinics.person(person_id, database)
            clinics.phone(person_id, "old", database)
    refresh.refresh(make_run(clinics.sources(), index), ["person_attribute"])
    clinics.tables["person_attribute"][0]["value"] = "new"
    refresh.refresh(
        make_run(clinics.sources().only(["north"]), index, 1), ["person_attribute"]
    )
    assert rows_of(index["person_attribute"].read(), "value") == ["new", *["old"] * 31]
    assert sorted(
        load.read().count() for load in index["person_attribute"].loads()
    ) == [2, 32]


def test_workload_log_has_one_row_per_database_and_run(clinics, index):
    clinics.site("annex", 1, facility="north")
    clinics.treated(1, "2021-01-01", None, "annex")
    clinics.treated(1, "2021-01-01", None)
    clinics.pickup(1, "2021-01-01", None, uuid=None)
    clinics.pickup(1, "2021-02-01", None, voided=1)
    command = [
        "refresh",
        "--source",
        clinics.folder(),
        "--index",
        index.root.path,
        "--jobs",
        "drug_pickup",
    ]
    for run_time in ("2022-05-01", "2022-05-02", "2022-05-02"):
        assert cli.main([*command, "--log-workload", "--run-time", run_time]) == 0
    log_df = index.workload_log.read().selectExpr("*", "source_bytes > 0 AS has_bytes")
    expected = [
        ("annex", 3, True, 1, 0),
        ("north", 7, True, 2, 2),
        ("south", 0, False, 0, 0),
    ]
    metrics = rows_of(
        log_df, "source_db", "source_rows", "has_bytes", "loaded_rows", "rejected_rows"
    )
    assert metrics == sorted(expected * 2)


def test_incremental_merge_resumes_from_watermark(clinics, index):
    clinics.person(1)
    clinics.pickup(1, "2021-01-01", "2021-02-01", uuid="corrected")
    clinics.pickup(1, "2021-02-01", "2021-03-01", uuid="withdrawn")
    changes.merge_pickup_changes(make_run(clinics.sources(), index))
    assert changes.get_watermarks(index)["north"] == parse_datetime("2022-01-01")

    for observation in clinics.tables["obs"]:
        observation.update(voided=1, date_voided="2022-02-01")
    clinics.pickup(
        1, "2021-01-01", "2021-04-01", uuid="corrected", date_created="2022-02-02"
    )
    changes.merge_pickup_changes(make_run(clinics.sources(), index, 1))
    assert rows_of(index["drug_pickup"].read(), "uuid", "next_scheduled") == [
        ("corrected", day("2021-04-01"))
    ]
    assert changes.get_watermarks(index)["north"] == parse_datetime("2022-02-02")


def test_merges_older_changes_from_late_arriving_database(spark, clinics, index):
    def add_and_merge_pickup(database, date_created):
        clinics.person(1, database)
        clinics.pickup(1, "2022-03-01", None, database, date_created=date_created)
        return rows_of(
            queries.upsert_pickup_changes(spark, clinics.folder(), index.root.path),
            "location_uuid",
        )

    assert add_and_merge_pickup("north", "2022-03-20") == ["at-north"]
    assert add_and_merge_pickup("south", "2022-03-10") == ["at-north", "at-south"]
    assert parse_datetime("2022-03-20") in rows_of(
        index.change_marks.read().filter("source_db = 'north'"), "applied_from"
    )


def test_future_dated_record_does_not_block_subsequent_changes(clinics, index):
    clinics.person(1)
    for days_later, date_created in enumerate(["2099-01-01", "2022-03-20"]):
        clinics.pickup(
            1, "2022-03-01", None, uuid=date_created, date_created=date_created
        )
        changes.merge_pickup_changes(make_run(clinics.sources(), index, days_later))
    assert rows_of(index["drug_pickup"].read(), "uuid") == ["2022-03-20", "2099-01-01"]


def test_export_overwrites_previous_export(spark, clinics, tmp_path):
    for database in ("north", "south"):
        clinics.add(
            "old_index",
            table_name="drug_pickup",
            location_uuid=database,
            pickup_date="2021-03-09",
            uuid="",
        )
    df = clinics.sources()["old_index"]
    target = Folder(spark, str(tmp_path))
    exchange.write_export(df, "drug_pickup", target)
    exchange.write_export(df.filter("location_uuid = 'south'"), "drug_pickup", target)
    exported_rows = rows_of(exchange.read_export(target, "drug_pickup"))
    assert exported_rows == [("2021/03/09", "2000/01/01", "2000/01/01", "south", "")]


def test_cli_refreshes_selected_sites_and_others_at_same_facility(clinics, index):
    clinics.site("annex", 1, facility="north")
    for database in ("north", "annex", "south"):
        clinics.person(1, database)
        clinics.pickup(1, "2021-01-01", None, database)
    path_options = ["--source", clinics.folder(), "--index", index.root.path]
    assert (
        cli.main(
            [
                "refresh",
                *path_options,
                "--jobs",
                "drug_pickup",
                "--sites",
                "north",
                "nowhere",
            ]
        )
        == 0
    )
    assert rows_of(index["drug_pickup"].read(), "patient_uuid") == [
        "annex-1",
        "north-1",
    ]
    assert rows_of(index.error_log.read(), "source_db") == ["nowhere"]


def test_cli_writes_nothing_when_source_is_missing(index, tmp_path):
    assert (
        cli.main(["refresh", "--source", str(tmp_path), "--index", index.root.path])
        == 2
    )
    assert not index.root.exists()


def test_cli_lists_and_runs_queries(spark, clinics, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "art_cohort" in capsys.readouterr().out
    clinics.person(1)
    clinics.pickup(1, "2023-01-01", None)
    output_dir = str(tmp_path / "cohort")
    options = [
        "--source",
        clinics.folder(),
        "--cut-off",
        "2023-01-01",
        "--output",
        output_dir,
    ]
    assert cli.main(["query", "art_cohort", *options]) == 0
    assert rows_of(spark.read.parquet(output_dir), "patient_id") == [1]

    folder_options = ["--source", clinics.folder(), "--folder", str(tmp_path)]
    assert cli.main(["query", "source_integrity_report", *folder_options]) == 0
    assert (tmp_path / "integrity_failures").exists()
    assert cli.main(["query", "art_cohort", *folder_options]) == 2


def test_cli_exposes_all_query_date_parameters(spark, clinics, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    parameters = (
        parameter
        for query in QUERIES.values()
        for parameter in signature(query).parameters.values()
    )
    date_params = {
        parameter.name
        for parameter in parameters
        if isinstance(parameter.default, date)
    }
    assert all(
        f"--{name.replace('_', '-')}" in help_text
        for name in {*date_params, "since", "databases"}
    )

    clinics.treated(1, "2023-01-01", "2023-02-01")
    options = [
        "--source",
        clinics.folder(),
        "--last-observed",
        "2023-01-31",
        "--output",
        str(tmp_path / "kept"),
    ]
    assert cli.main(["query", "pickup_punctuality", *options]) == 0
    assert rows_of(spark.read.parquet(str(tmp_path / "kept")), "outcome") == ["pending"]
