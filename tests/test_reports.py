"""Tests for reports against hand-computed results on synthetic data, and for approximation error bounds."""

import pyarrow.parquet as pq
import pytest

from carefold.codes import ACTIVE, LOST_TO_FOLLOW_UP
from carefold.defaults import CUT_OFF, LAST_OBSERVED_DAY
from carefold.definitions import build_sql_statement
from carefold.operators.rows import create_literal_df
from carefold.reports import adherence, history, queries
from carefold.reports.estimates import QUANTILES
from carefold.runtime.folders import Folder
from tests.support import day, rows_of, run_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{data_dir}/sf0.1"


def test_leftover_supply_carries_forward_without_backfilling_gaps(clinics):
    clinics.person(1)
    for pickup_day, due_day in [
        ("01-01", "01-31"),
        ("01-21", "02-20"),
        ("03-12", "03-22"),
        ("03-13", "03-13"),
    ]:
        clinics.pickup(1, f"2021-{pickup_day}", f"2021-{due_day}")
    runout_df = adherence.medicine_runout(
        adherence.pickup_days(clinics.sources(), LAST_OBSERVED_DAY)
    )
    assert rows_of(runout_df, "runout_date", "carried_days", "days_without") == [
        (day("2021-01-31"), 0, 0),
        (day("2021-03-02"), 10, 0),
        (day("2021-03-22"), 0, 10),
    ]


def test_pickup_without_supply_does_not_split_coverage_gap(clinics):
    clinics.person(1)
    clinics.pickup(1, "2021-03-01", "2021-04-11")
    clinics.pickup(1, "2021-04-05", "2021-04-08")
    clinics.pickup(1, "2021-09-01", None)
    clinics.pickup(1, "2022-03-27", "2023-01-01")
    coverage_df = adherence.days_covered(clinics.sources(), CUT_OFF)
    assert rows_of(coverage_df, "period_days", "covered_days", "longest_gap") == [
        (365, 15, 350)
    ]


def test_active_status_expires_in_months_without_events(clinics):
    clinics.person(1)
    clinics.pickup(1, "2021-01-10", "2021-02-01")
    clinics.pickup(1, "2021-07-01", "2021-07-20")
    periods_df = history.status_periods(
        clinics.sources(), day("2021-01-01"), day("2021-12-01")
    )
    months_df = periods_df.selectExpr(
        "month(valid_from) AS first", "month(valid_to) AS next", "estado"
    )
    assert rows_of(months_df) == [
        (2, 4, ACTIVE),
        (4, 7, LOST_TO_FOLLOW_UP),
        (7, 9, ACTIVE),
        (9, None, LOST_TO_FOLLOW_UP),
    ]


def test_status_history_add_month_is_idempotent(spark, tmp_path):
    status_history = history.StatusHistory(Folder(spark, str(tmp_path / "periods")))
    march = day("2022-03-01")
    april = CUT_OFF
    snapshots = {
        march: {1: ACTIVE, 2: ACTIVE, 3: LOST_TO_FOLLOW_UP},
        april: {1: ACTIVE, 2: LOST_TO_FOLLOW_UP, 4: ACTIVE},
    }
    for month in (march, april, april):
        statuses = [("north", *status) for status in snapshots[month].items()]
        status_history.add_month(
            create_literal_df(
                spark, statuses, "source_db string, patient_id bigint, estado string"
            ),
            month,
        )
    assert rows_of(status_history.read().drop("source_db")) == [
        (1, march, None, ACTIVE),
        (2, march, april, ACTIVE),
        (2, april, None, LOST_TO_FOLLOW_UP),
        (3, march, None, LOST_TO_FOLLOW_UP),
        (4, april, None, ACTIVE),
    ]


def test_tracing_list_is_written_in_call_order_per_site(spark, awkward_dir, tmp_path):
    counts_df = (
        queries.tracing_list(spark, awkward_dir, str(tmp_path))
        .groupBy("source_db")
        .count()
    )
    call_orders = []
    for partition_dir in tmp_path.glob("*/source_db=*"):
        tables = [
            pq.ParquetFile(file).read()
            for file in sorted(partition_dir.glob("*.parquet"))
        ]
        call_orders.append(
            [order for table in tables for order in table["call_order"].to_pylist()]
        )
    assert sorted(call_orders) == [
        list(range(1, count + 1)) for count in rows_of(counts_df, "count")
    ]


def test_approx_patient_counts_are_within_five_percent(spark, folder):
    estimates = {
        row[:2]: row[2:] for row in rows_of(queries.approx_patients_seen(spark, folder))
    }
    assert estimates == {
        (row["location_uuid"], row["period"]): (
            row["contacts"],
            pytest.approx(row["patients"], rel=0.05),
        )
        for row in run_sql(folder, build_sql_statement("exact_patients_seen"))
    }


def test_approx_quantiles_are_input_values_within_rank_error_bound(spark, folder):
    estimates = {
        row[:2]: row
        for row in queries.approx_viral_load_quantiles(spark, folder).collect()
    }
    exact_rows = run_sql(folder, build_sql_statement("viral_load_counts"))
    values_by_group = {
        (row["location_uuid"], row["test_year"]): row["counts"] for row in exact_rows
    }
    assert estimates.keys() == values_by_group.keys()
    for key, values in values_by_group.items():
        row = estimates[key]
        assert (row.results, row.high_results) == (
            len(values),
            sum(value >= 1000 for value in values),
        )
        for name, quantile in QUANTILES.items():
            assert row[name] in values
            assert sum(value < row[name] for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= row[name] for value in values) >= (
                quantile - 0.005
            ) * len(values)
