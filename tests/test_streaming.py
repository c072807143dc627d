"""Tests for streaming jobs on synthetic input, replaying every micro-batch to check idempotency."""

import random
from dataclasses import replace
from datetime import datetime
from functools import partial
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from carefold.codes import ACTIVE, LOST_TO_FOLLOW_UP
from carefold.defaults import CUT_OFF
from carefold.operators.ranking import RANGE_COLUMN
from carefold.operators.rows import create_literal_df
from carefold.runtime.folders import Folder
from carefold.sources.schemas import SOURCE_TABLES
from carefold.streaming import alerts, backups, changelog, loads, queries, status
from carefold.streaming.replay import assign_deliveries
from carefold.streaming.runner import StreamJob, batch_time, read_inbox_stream
from tests.support import arrow_table, day, rows_of

SCHEMAS = {**SOURCE_TABLES, "backup": backups.BACKUP}


class Crash(Exception):
    """Simulated failure after a batch is applied but before Spark commits it."""


@pytest.fixture
def home(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def stream(home):
    return lambda table: read_inbox_stream(home / "inbox" / table, SCHEMAS[table])


@pytest.fixture
def run(tmp_path, monkeypatch):
    """Return a runner that feeds deliveries to a job, crashing after each and restarting from persisted state.

    Changelog tables are compacted as early as possible so that compactions are also replayed.
    """
    monkeypatch.setattr(changelog, "MERGED_EVERY", 2)

    def apply_and_crash(job, batch_df, batch_id, applied_ids):
        job.apply_batch(batch_df, batch_id)
        applied_ids.append(batch_id)
        if applied_ids.count(batch_id) == 1:
            raise Crash

    def run_with_restarts(build_job, *deliveries):
        applied_ids = []

        def restart():
            job = build_job()
            replace(
                job, apply_batch=partial(apply_and_crash, job, applied_ids=applied_ids)
            ).catch_up()

        for batch_id, delivery in enumerate(deliveries):
            for table, rows in delivery.items():
                folder = tmp_path / "inbox" / table / str(batch_id)
                folder.mkdir(parents=True)
                defaults = {
                    "source_db": "north",
                    "voided": 0,
                    "date_created": f"2022-01-0{batch_id + 1}",
                }
                pq.write_table(
                    arrow_table(SCHEMAS[table], [{**defaults, **row} for row in rows]),
                    folder / "rows.parquet",
                )
            with pytest.raises(StreamingQueryException, match="Crash"):
                restart()
        restart()
        assert applied_ids == sorted([*range(len(deliveries))] * 2)
        return build_job().read()

    return run_with_restarts


def encounter(encounter_id, encounter_datetime, **overrides):
    defaults = {"patient_id": 1, "encounter_type": 18, "location_id": 1}
    return {
        **defaults,
        "encounter_id": encounter_id,
        "encounter_datetime": encounter_datetime,
        **overrides,
    }


def make_observation(obs_id, encounter_id, due_date=None, **overrides):
    defaults = {"person_id": 1, "concept_id": 5096, "uuid": f"obs-{obs_id}"}
    return {
        **defaults,
        "obs_id": obs_id,
        "encounter_id": encounter_id,
        "value_datetime": due_date,
        **overrides,
    }


def test_pickup_is_loaded_once_regardless_of_arrival_order(
    spark, clinics, home, stream, run
):
    clinics.person(1)
    sources = clinics.sources()
    pickups_df = run(
        lambda: loads.load_pickups(stream("encounter"), stream("obs"), sources, home),
        {
            "encounter": [encounter(1, "2040-01-01")],
            "obs": [make_observation(2, 2), make_observation(3, 99)],
        },
        {
            "encounter": [encounter(2, "2019-01-01")],
            "obs": [make_observation(1, 1), make_observation(4, 1, uuid=None)],
        },
    )
    assert rows_of(pickups_df, "obs_id", "pickup_date") == [
        (1, day("2040-01-01")),
        (2, day("2019-01-01")),
    ]
    rejects_df = spark.read.parquet((home / "rejects").path)
    assert rows_of(rejects_df, "reject_reason", "process_date") == [
        ("missing uuid", batch_time(home, 1))
    ]
    assert not (home / "checkpoint" / "state").exists()


def test_observation_deduplication_keeps_first_occurrence(home, stream, run):
    def make_delivery(*uuids, start):
        return {
            "obs": [
                make_observation(obs_id, 1, uuid=uuid)
                for obs_id, uuid in enumerate(uuids, start)
            ][::-1]
        }

    deduplicated_df = run(
        lambda: loads.load_distinct_observations(stream("obs"), home),
        make_delivery("a", "a", None, None, start=1),
        make_delivery("a", "A", "A", None, start=5),
    )
    assert rows_of(deduplicated_df, "obs_id") == [1, 3, 4, 6, 8]
    assert not (home / "checkpoint" / "state").exists()


def test_late_arriving_earlier_appointment_does_not_downgrade_status(
    clinics, home, stream, run
):
    for patient_id in (1, 2):
        clinics.person(patient_id)
        clinics.add(
            "encounter", **encounter(patient_id, "2022-01-01", patient_id=patient_id)
        )
    sources = clinics.sources()
    status_df = run(
        lambda: status.track_retention(stream("obs"), sources, CUT_OFF, home),
        {
            "obs": [
                make_observation(1, 1, "2022-03-04"),
                make_observation(2, 2, "2022-03-03"),
            ]
        },
        {"obs": [make_observation(3, 1, "2022-02-01")]},
    )
    assert rows_of(status_df, "patient_id", "appointments", "estado") == [
        (1, 2, ACTIVE),
        (2, 1, LOST_TO_FOLLOW_UP),
    ]


def test_far_future_event_time_does_not_drop_late_encounters(home, stream, run):
    activity_df = run(
        lambda: status.count_daily_activity(stream("encounter"), home),
        {"encounter": [encounter(1, "2021-12-04 10:00"), encounter(2, "2041-01-01")]},
        {"encounter": [encounter(3, "2021-12-04"), encounter(4, None)]},
    )
    assert rows_of(activity_df, "activity_date", "encounters", "entered_late") == [
        (day("2021-12-04"), 2, 1),
        (day("2041-01-01"), 1, 0),
    ]


def test_late_encounter_merges_adjacent_episodes(home, stream, run):
    episodes_df = run(
        lambda: status.track_episodes(stream("encounter"), home, gap_days=10),
        {
            "encounter": [
                encounter(1, "2021-01-01"),
                encounter(2, "2021-01-21"),
                encounter(3, "2021-02-01"),
            ]
        },
        {"encounter": [encounter(4, "2021-01-11"), encounter(5, "2021-01-01")]},
    )
    assert rows_of(episodes_df, "first_day", "last_day", "encounters") == [
        (day("2021-01-01"), day("2021-01-21"), 4),
        (day("2021-02-01"), day("2021-02-01"), 1),
    ]


def test_alerts_fire_on_threshold_crossings_and_ignore_stale_results(home, stream, run):
    def make_delivery(*results, start):
        rows = [
            make_observation(
                obs_id,
                None,
                concept_id=856,
                obs_datetime=f"2021-0{month}-01",
                value_numeric=copies,
            )
            for obs_id, (month, copies) in enumerate(results, start)
        ]
        return {"obs": rows}

    alerts_df = run(
        lambda: alerts.watch_viral_loads(stream("obs"), home),
        make_delivery((3, 1000.0), (2, 10.0), (5, 2000.0), start=1),
        make_delivery((4, 20.0), (5, 999.0), (6, -1.0), (7, 5000.0), start=4),
    )
    assert rows_of(alerts_df, "obs_id", "alert", "previous_copies") == [
        (1, "turned_high", None),
        (5, "resuppressed", 2000.0),
        (7, "turned_high", 999.0),
    ]


def test_range_partitioned_alerts_match_sequential_scan(spark):
    rng = random.Random(5)
    date_created = datetime(2022, 1, 1)
    results = [
        (
            1,
            "north",
            datetime(2000 + obs_id // 9 + rng.randrange(3), 1, 1),
            date_created,
            obs_id,
            rng.choice([9.0, 1e3]),
        )
        for obs_id in range(200)
    ]
    expected = []
    latest_time = datetime.min
    was_high = False
    for _, _, obs_time, _, obs_id, copies in results:
        if obs_time >= latest_time:
            expected += [obs_id] if (copies >= 1000) != was_high else []
            latest_time, was_high = obs_time, copies >= 1000

    df = create_literal_df(spark, results, alerts.RESULTS.ddl)
    alerts_df = alerts.raise_alerts(
        df.withColumn(RANGE_COLUMN, expr("obs_id div 7")), df.limit(0)
    )
    assert rows_of(alerts_df, "obs_id") == expected


def test_only_newer_non_empty_backup_replaces_listed_database(clinics, home, run):
    def make_backup(database, backup_date, *ids):
        return [
            encounter(encounter_id, None, source_db=database, backup_date=backup_date)
            for encounter_id in ids
        ]

    site_db = clinics.sources()["site_db"]
    stored_df = run(
        lambda: backups.follow_backups(home / "inbox" / "backup", site_db, home),
        {
            "backup": [
                row
                for database in ("north", "south", "other")
                for row in make_backup(database, "2021-01-01", 1)
            ]
        },
        {
            "backup": make_backup("north", "2022-01-01", 2, 3)
            + make_backup("south", "2022-01-01", None)
        },
        {
            "backup": make_backup("north", "2022-01-01", 4)
            + make_backup("south", "2020-01-01", 5)
        },
    )
    assert rows_of(stored_df, "source_db", "encounter_id") == [
        ("north", 2),
        ("north", 3),
        ("south", 1),
    ]
    assert rows_of(
        backups.backup_log(home).read(), "batch", "source_db", "outcome"
    ) == [
        (0, "north", "applied"),
        (0, "other", "unlisted"),
        (0, "south", "applied"),
        (1, "north", "applied"),
        (1, "south", "empty"),
        (2, "north", "not_newer"),
        (2, "south", "not_newer"),
    ]


def test_backup_split_across_batches_is_fully_loaded(clinics, home, tmp_path):
    def ingest_file(folder, encounter_id):
        (tmp_path / "inbox" / folder).mkdir(parents=True, exist_ok=True)
        rows = [
            encounter(encounter_id, None, source_db="north", backup_date="2022-01-01")
        ]
        pq.write_table(
            arrow_table(backups.BACKUP, rows),
            tmp_path / "inbox" / folder / f"{encounter_id}.parquet",
        )
        job = backups.follow_backups(home / "inbox", site_db, home)
        replace(
            job, apply_batch=lambda *args: [job.apply_batch(*args) for _ in range(2)]
        ).catch_up()
        return rows_of(job.read(), "encounter_id")

    site_db = clinics.sources()["site_db"]
    assert [
        ingest_file("original", 1),
        ingest_file("original", 2),
        ingest_file("copy", 3),
    ] == [[1], [1, 2], [1, 2]]


def test_retention_job_rejects_changed_cut_off(clinics, home, stream):
    status.track_retention(stream("obs"), clinics.sources(), CUT_OFF, home)
    with pytest.raises(ValueError, match="built with cut_off 2022-04-01"):
        status.track_retention(
            stream("obs"), clinics.sources(), day("2022-12-01"), home
        )


def test_delivery_count_grows_when_input_exceeds_target_size(spark):
    df = spark.range(1000).selectExpr(
        "timestamp_ntz '2020-01-01' + make_dt_interval(int(id)) AS date_created"
    )
    assert assign_deliveries(df).select("delivery").distinct().count() == 3
    assert (
        assign_deliveries(df, delivery_bytes=400).select("delivery").distinct().count()
        >= 20
    )


def test_interrupted_backfill_resumes_then_processes_new_files(
    spark, clinics, tmp_path, monkeypatch
):
    for encounter_id in range(1, 7):
        clinics.add(
            "encounter",
            **encounter(
                encounter_id, "2021-01-01", date_created=f"2021-01-0{encounter_id}"
            ),
        )
    run_query = partial(
        queries.stream_daily_site_activity, spark, clinics.folder(), str(tmp_path)
    )
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(StreamJob, "catch_up", Mock(side_effect=Crash))
        run_query()
    assert rows_of(run_query(), "encounters") == [6]

    late_row = {**clinics.tables["encounter"][0], "encounter_id": 7}
    pq.write_table(
        arrow_table(SCHEMAS["encounter"], [late_row]),
        tmp_path / "inbox" / "encounter" / "late.parquet",
    )
    assert rows_of(run_query(), "encounters") == [7]
