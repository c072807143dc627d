"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from carefold.catalog import QUERIES
from carefold.jobs.bucketing import bucket_sources
from carefold.jobs.refresh import build_extracts
from carefold.plans.facts import VISIT, extract_with_copies
from carefold.runtime.scratch import materialize
from carefold.sinks.schemas import FACT_TABLES
from carefold.sources.landed import Sources
from tests.support import rows_of

LAZY_QUERIES = [
    "conform_patients",
    "viral_loads",
    "monthly_active_patients",
    "cohort_retention",
    "days_covered",
    "upcoming_appointments",
    "patient_chart",
    "care_cascade",
    "reconcile_index",
    "extract_loss_funnel",
    "pickup_demand_forecast",
    "time_to_dropout",
]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan_of(cluster, data_dir):
    return lambda name: physical_plan(QUERIES[name](cluster, f"{data_dir}/sf0.001"))


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_avoids_single_partitions_python_udfs_and_cross_joins(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|Python|Pandas", plan
    )
    assert set(re.findall(r"BroadcastExchange.*\n\W*(\w+)", plan)) <= {"LocalTableScan"}


@pytest.mark.parametrize(
    "name",
    ["retention_status", "monthly_active_patients", "roster_changes", "patient_chart"],
)
def test_observations_are_scanned_once_with_predicate_pushdown_and_column_pruning(
    plan_of, name
):
    (scan,) = [line for line in plan_of(name).splitlines() if "obs.parquet" in line]
    pushed_filters, read_schema = scan.split("PushedFilters:")[1].split("ReadSchema:")
    assert "EqualTo(voided,0)" in pushed_filters and "In(concept_id" in pushed_filters
    assert "uuid" not in read_schema and "date_created" not in read_schema


def test_patient_timeline_windows_share_one_shuffle(plan_of):
    patient_shuffle_pattern = (
        r"Exchange hashpartitioning\(patient_id#\w+, source_db#\d+, \d+\)"
    )
    pickup_and_person_shuffles = 2
    assert (
        len(re.findall(patient_shuffle_pattern, plan_of("medicine_runout")))
        == pickup_and_person_shuffles
    )


def test_fact_to_person_join_is_salted(plan_of):
    assert re.search(
        r"Join \[patient_id#\w+, source_db#\d+, _salt", plan_of("drug_pickups")
    )


def test_fact_refreshes_share_one_observation_scan(cluster, data_dir):
    def stage(df):
        plans.append(physical_plan(df))
        return materialize(df)

    src, plans = Sources(cluster, f"{data_dir}/sf0.001"), []
    plans += [
        physical_plan(extract(src))
        for extract in build_extracts(FACT_TABLES, stage).values()
    ]
    assert "".join(plans).count("obs.parquet") == 1


def test_fact_join_on_patient_and_timestamp_is_salted(cluster, clinics):
    clinics.person(1)
    for _ in range(400):
        clinics.visit(1, "2021-01-01", None)
    visits_df = extract_with_copies(Sources(cluster, clinics.folder()), VISIT)
    assert re.search(
        r"Join \[patient_id#\w+, source_db#\d+, encounter_datetime#\d+, _salt",
        physical_plan(visits_df),
    )
    assert rows_of(visits_df, "copies") == [400] * 400


@pytest.mark.parametrize("name", ["conform_patients", "viral_loads"])
def test_bucketed_snapshot_returns_same_rows_without_shuffling_observations(
    cluster, awkward_dir, tmp_path, name
):
    cluster.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}'")
    snapshot = bucket_sources(Sources(cluster, awkward_dir), name, 4)
    snapshot.validate(["obs"])
    unbucketed_df, bucketed_df = (
        QUERIES[name](cluster, source) for source in (awkward_dir, snapshot.root)
    )
    assert "Exchange hashpartitioning(encounter_id" in physical_plan(unbucketed_df)
    assert "Exchange hashpartitioning(encounter_id" not in physical_plan(bucketed_df)
    assert rows_of(bucketed_df) == rows_of(unbucketed_df)


def test_materialize_writes_to_cluster_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file
