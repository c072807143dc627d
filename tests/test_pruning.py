"""Tests that data skipping does not change lookup or join results. All data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from carefold import cli
from carefold.operators.pruning import (
    MAX_PUSHDOWN_KEYS,
    apply_bloom_filter,
    pruned_semi_join,
    sparse_left_join,
)
from carefold.operators.rows import create_literal_df
from carefold.plans import facts
from carefold.plans.queries import programs_for_patients
from carefold.runtime.folders import Folder
from carefold.runtime.scratch import materialize
from carefold.sinks import tables
from carefold.sinks.index import Index
from carefold.sources.landed import Sources
from carefold.sources.schemas import Schema
from carefold.streaming.changelog import ChangeLog
from tests.support import day, collect_with_metrics, rows_of, parquet_file_sizes

PICKUPS = 120_000
PEOPLE = 12_000
GROUP_ROWS = 2000


@pytest.fixture(scope="module")
def index(cluster, tmp_path_factory):
    """Build an index from unsorted pickups, ten per patient, with each patient at one of three facilities."""
    index = Index(cluster, str(tmp_path_factory.mktemp("index")))
    pickups_df = cluster.range(PICKUPS).selectExpr(
        "NULL AS pickup_date",
        "NULL AS next_scheduled",
        f"md5(string(id % {PEOPLE})) AS patient_uuid",
        "id % 3 AS location_uuid",
        "id AS uuid",
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "ROW_GROUP_ROWS", GROUP_ROWS)
        index["drug_pickup"].replace(pickups_df)
    return index


def lookup_pickups(index, num_patients):
    request_df = index.spark.range(2 * num_patients).selectExpr(
        f"md5(string(id % {num_patients})) AS patient_uuid"
    )
    return index.rows_of_people(request_df, ["drug_pickup"])["drug_pickup"]


def test_files_are_sorted_by_patient_in_small_row_groups(index):
    files = [pq.ParquetFile(file) for file in parquet_file_sizes(index.root.path)]
    assert sum(file.num_row_groups for file in files) == PICKUPS // GROUP_ROWS
    for file in files:
        patient_uuids = file.read(["patient_uuid"])["patient_uuid"].to_pylist()
        assert patient_uuids == sorted(patient_uuids)


@pytest.mark.parametrize("people", [1, 12])
def test_small_lookup_scans_one_row_group_per_patient(index, people):
    """Sorting alone would leave one row group per facility; dictionary filtering skips the other two."""
    rows, metrics = collect_with_metrics(lookup_pickups(index, people))
    assert sorted(int(row.uuid) for row in rows) == [
        n for n in range(PICKUPS) if n % PEOPLE < people
    ]
    assert metrics.scanned <= people * (GROUP_ROWS + 1)


def test_single_patient_lookup_skips_pages_in_large_row_group(cluster, index, tmp_path):
    large_group_index = Index(cluster, str(tmp_path))
    large_group_index["drug_pickup"].replace(index["drug_pickup"].read())
    rows, metrics = collect_with_metrics(lookup_pickups(large_group_index, 1))
    assert len(rows) == 10 and metrics.scanned <= 2 * tables.PAGE_ROWS + 2


def test_parquet_bloom_filters_skip_row_groups_without_dictionary(
    cluster, tmp_path, monkeypatch
):
    """Each patient has one row, so Parquet writes no dictionary, and the request overlaps every min/max UUID range."""
    monkeypatch.setattr(tables, "ROW_GROUP_ROWS", GROUP_ROWS)
    index = Index(cluster, str(tmp_path))
    patients_df = cluster.range(PICKUPS + 300).selectExpr("id", "md5(string(id)) uuid")
    index.inherit(
        patients_df.filter(col("id") < PICKUPS).withColumn(
            "table_name", lit("patient")
        ),
        ["patient"],
    )
    request_df = patients_df.filter(col("id") >= PICKUPS - 1).selectExpr(
        "uuid AS patient_uuid"
    )
    rows, metrics = collect_with_metrics(
        index.rows_of_people(request_df, ["patient"])["patient"]
    )
    assert len(rows) == 1 and metrics.scanned < PICKUPS / 10


def test_stored_index_lookup_matches_legacy_index_lookup(
    cluster, awkward_dir, tmp_path
):
    Index(cluster, str(tmp_path)).inherit(
        Sources(cluster, awkward_dir)["old_index"], ["patient_program"]
    )
    stored_df, legacy_df = (
        programs_for_patients(cluster, awkward_dir, folder)
        for folder in (str(tmp_path), None)
    )
    assert (
        stored_df.columns == legacy_df.columns
        and rows_of(stored_df) == rows_of(legacy_df) != []
    )


def test_large_lookup_returns_matches_and_shuffles_few_unmatched_rows(index):
    rows, metrics = collect_with_metrics(lookup_pickups(index, MAX_PUSHDOWN_KEYS + 1))
    assert sorted(int(row.uuid) for row in rows) == [
        n for n in range(PICKUPS) if n % PEOPLE <= MAX_PUSHDOWN_KEYS
    ]
    assert len(rows) < metrics.shuffled < len(rows) + 0.05 * PICKUPS


def test_cli_looks_up_patients(spark, index, tmp_path):
    spark.range(1).selectExpr("md5('7') AS patient_uuid").write.parquet(
        f"{tmp_path}/request"
    )
    options = [
        "--index",
        index.root.path,
        "--request",
        f"{tmp_path}/request",
        "--output",
        f"{tmp_path}/found",
    ]
    assert (
        cli.main(
            [
                "look-up",
                *options,
                "--version",
                "0",
                "--tables",
                "drug_pickup",
                "patient",
            ]
        )
        == 0
    )
    assert [
        spark.read.parquet(f"{tmp_path}/found/{table}").count()
        for table in ("drug_pickup", "patient")
    ] == [10, 0]


@pytest.mark.parametrize(
    "wanted", [[], [None], [b"", b"a", b"a", None], [b"a", b"\xe9"]]
)
def test_pruned_semi_join_matches_plain_join_on_edge_case_keys(cluster, wanted):
    def create_keys_df(values):
        return materialize(
            create_literal_df(cluster, zip(values), "key binary").selectExpr(
                "string(key) AS key"
            )
        )

    stored_keys = [None, b"", b"A", b"a", b"a", b"\xe9"]
    matched_df = pruned_semi_join(
        create_keys_df(stored_keys), create_keys_df(wanted)
    ).selectExpr("binary(key) AS key")
    assert rows_of(matched_df, "key") == [
        key for key in stored_keys if key is not None and key in wanted
    ]


def test_bloom_filter_has_no_false_negatives_and_is_skipped_when_undersized(cluster):
    df = cluster.range(100_000).selectExpr("id AS number", "string(id % 2) AS side")
    keys_df = cluster.range(0, 100_000, 20).selectExpr(
        "int(id) AS number", "'0' AS side"
    )
    candidates = rows_of(apply_bloom_filter(df, keys_df), "number")
    assert (
        set(candidates) >= set(range(0, 100_000, 20))
        and len(candidates) < 5000 + 0.03 * 95_000
    )
    assert apply_bloom_filter(df, keys_df, max_words=100) is df
    assert apply_bloom_filter(df, keys_df.filter(lit(False))).count() == 0


def test_sparse_left_join_preserves_duplicates_and_nulls_and_shuffles_few_unmatched_rows(
    cluster,
):
    df = cluster.range(20_000).selectExpr("id", "nullif(id div 2, 0) AS key")
    lookup_df = cluster.range(200).selectExpr(
        "nullif(id div 2 * 100, 0) AS key", "id AS partner"
    )
    rows, metrics = collect_with_metrics(sparse_left_join(df, lookup_df, ["key"], "id"))
    assert sorted(rows, key=repr) == sorted(
        df.join(lookup_df, "key", "left").collect(), key=repr
    )
    assert metrics.shuffled < 4000


def test_bloom_filter_groups_sequential_ids_into_blocks_to_avoid_saturation(cluster):
    df = cluster.range(-100_000, 100_000).selectExpr(
        "id div 2 AS number", "string(id & 1) AS side"
    )
    predicate = "side = '0' AND number >= 40000 OR number < -45000 OR number % 9973 = 0"
    keys_df = df.filter(predicate).selectExpr("int(number)", "side")
    filtered_df = apply_bloom_filter(df, keys_df, max_words=100, is_serial=True)
    assert rows_of(filtered_df.filter(predicate)) == rows_of(keys_df)
    assert filtered_df.count() < keys_df.count() + 0.04 * df.count()


def test_date_range_fact_join_avoids_shuffling_out_of_range_observations(
    cluster, data_dir
):
    src = Sources(cluster, f"{data_dir}/sf0.01")
    start = day("2022-01-01")
    end = day("2022-04-01")
    baseline_df = facts.home_facts(src, *facts.ALL_KINDS).filter(
        (col("day") >= start) & (col("day") < end)
    )
    expected, baseline_metrics = collect_with_metrics(baseline_df)
    rows, pruned_metrics = collect_with_metrics(
        facts.home_facts_between(src, start, end, *facts.ALL_KINDS)
    )
    assert rows and sorted(rows, key=repr) == sorted(expected, key=repr)
    assert pruned_metrics.shuffled < baseline_metrics.shuffled / 2


def test_large_batch_shuffle_size_is_nearly_independent_of_history_size(
    cluster, tmp_path
):
    batch_df = materialize(cluster.range(10_000))
    shuffle_counts = []
    for history_size in (20_000, 200_000):
        log = ChangeLog(
            Folder(cluster, f"{tmp_path}/{history_size}"),
            Schema.of(id="bigint"),
            ["id"],
        )
        log.append(0, cluster.range(history_size))
        rows, metrics = collect_with_metrics(log.before(1, batch_df))
        assert len(rows) == 10_000
        shuffle_counts.append(metrics.shuffled)
    assert shuffle_counts[1] < 1.25 * shuffle_counts[0]
