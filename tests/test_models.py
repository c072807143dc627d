"""Test models for accuracy on held-out months, temporal leakage and handling of degenerate training data."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from carefold.definitions import build_sql_statement
from carefold.linkage import scoring
from carefold.models import queries, scorecard, segments
from carefold.models.scorecard import Factor, fit_scorecard
from carefold.models.segments import SHARE_COLUMNS, assign_segments
from carefold.operators.rows import create_literal_df
from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, rows_of, run_sql, write_tables


def area_under_curve(scored, label):
    ranks = scored["risk"].rank()
    positives = scored[label].sum()
    return (ranks[scored[label]].sum() - positives * (positives + 1) / 2) / (
        positives * (len(scored) - positives)
    )


def write_tables_before(cutoff, folder):
    tables = generate_edge_case_tables()
    tables["encounter"] = [
        row
        for row in tables["encounter"]
        if (row["encounter_datetime"] or cutoff) < cutoff
    ]
    return write_tables(folder, tables)


@pytest.mark.parametrize(
    ("query", "examples", "label", "least_area"),
    [
        (queries.missed_pickup_risk, "missed_pickup_examples", "missed", 0.60),
        (queries.high_viral_load_risk, "high_viral_load_examples", "high", 0.65),
    ],
)
def test_risk_scores_meet_min_auc_and_are_calibrated_on_holdout(
    spark, data_dir, query, examples, label, least_area
):
    scored = query(spark, f"{data_dir}/sf0.1").toArrow()
    assert_same_rows(
        scored.drop_columns("risk").to_pylist(),
        run_sql(f"{data_dir}/sf0.1", build_sql_statement(examples)),
    )
    scored = scored.to_pandas()
    assert scored["risk"].between(0, 1).all()
    assert area_under_curve(scored, label) >= least_area
    assert scored["risk"].mean() == pytest.approx(scored[label].mean(), abs=0.03)


@pytest.mark.parametrize(
    "query", [queries.missed_pickup_risk, queries.high_viral_load_risk]
)
def test_future_encounters_do_not_leak_into_risk_scores(
    spark, awkward_dir, tmp_path, query
):
    truncated_dir = write_tables_before(datetime(2022, 1, 2), tmp_path)
    full, truncated = (
        {row[:3]: row.risk for row in query(spark, folder).collect()}
        for folder in (awkward_dir, truncated_dir)
    )
    common_keys = full.keys() & truncated.keys()
    assert len(common_keys) >= 10
    assert {key: truncated[key] for key in common_keys} == {
        key: full[key] for key in common_keys
    }


def test_demand_forecast_error_is_within_tolerance(spark, data_dir):
    forecasts = queries.pickup_demand_forecast(spark, f"{data_dir}/sf0.1").toArrow()
    demand = run_sql(f"{data_dir}/sf0.1", build_sql_statement("monthly_demand"))
    assert_same_rows(forecasts.drop_columns("forecast").to_pylist(), demand)
    forecasts = forecasts.to_pandas()
    assert (forecasts["forecast"] >= 0).all()
    assert (
        forecasts["forecast"] - forecasts["actual"]
    ).abs().sum() <= 0.12 * forecasts["actual"].sum()


def test_holdout_months_do_not_leak_into_forecast(spark, awkward_dir, tmp_path):
    full_df, truncated_df = (
        queries.pickup_demand_forecast(spark, folder).drop("actual")
        for folder in (awkward_dir, write_tables_before(datetime(2022, 1, 1), tmp_path))
    )
    forecasts = rows_of(full_df)
    assert forecasts == rows_of(truncated_df)
    assert [forecast for site, _, forecast in forecasts if site == "only_metadata"] == [
        0,
        0,
        0,
    ]


def test_dropout_odds_minimise_regularised_loss(spark, awkward_dir):
    def build_features(row):
        age = row["idade_actual"]
        is_male = (row["gender"] or "").strip(" ").upper() == "M"
        return [
            1,
            is_male,
            age < 15,
            15 <= age <= 24,
            row["telefone"] is None,
            row["data_inicio"] >= date(2021, 4, 1),
        ]

    roster = run_sql(awkward_dir, build_sql_statement("consolidated_roster"))
    expected_in_care = [
        row for row in roster if not row["death"] and row["state"] in (None, "ABANDONO")
    ]
    examples = [row for row in expected_in_care if row["idade_actual"] in range(111)]
    design_matrix = np.array([build_features(row) for row in examples], dtype=float)
    labels = np.array([row["estado"] != "ACTIVO EM TARV" for row in examples])

    odds = queries.dropout_odds(spark, awkward_dir).collect()
    coefficients = np.log([row.odds_ratio for row in odds])
    gradient = design_matrix.T @ (
        1 / (1 + np.exp(-design_matrix @ coefficients)) - labels
    ) + [0, *coefficients[1:]]
    assert [row.term for row in odds] == [
        "intercept",
        "male",
        "child",
        "youth",
        "no_phone",
        "first_year",
    ]
    assert [row.patients for row in odds] == design_matrix.sum(axis=0).tolist()
    assert gradient == pytest.approx(0, abs=1e-8)


@pytest.mark.parametrize(("rows", "rate"), [(0, 1 / 2), (8, 9 / 10)])
def test_scorecard_falls_back_to_smoothed_base_rate_without_both_classes(
    spark, rows, rate
):
    model = fit_scorecard(
        spark.range(rows), {"large": Factor(col("id"), [4])}, lit(True)
    )
    assert not model.is_fitted
    assert spark.range(1).select(model.probability()).first()[0] == pytest.approx(rate)


def test_scorecard_points_are_finite_under_perfect_separation(spark):
    model = fit_scorecard(
        spark.range(10**6), {"large": Factor(col("id"), [10])}, col("id") >= 10
    )
    # At the optimum, the penalty gradient equals the summed predicted probability of the ten negative examples.
    assert model.points["large"][1] == pytest.approx(
        10 / (1 + math.exp(-model.intercept))
    )


def test_segments_have_low_inertia_and_match_nearest_centroid(spark, data_dir):
    patients = queries.attendance_segments(spark, f"{data_dir}/sf0.01").toArrow()
    profiles = run_sql(f"{data_dir}/sf0.01", build_sql_statement("attendance_profiles"))
    assert_same_rows(patients.drop_columns("segment").to_pylist(), profiles)
    patients = patients.to_pandas()
    points = patients[SHARE_COLUMNS].to_numpy()
    centroids = patients.groupby("segment")[SHARE_COLUMNS].mean()
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), patients["segment"]]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert (
        assigned_sq_distances.sum()
        <= 0.45 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_segment_count_is_capped_by_distinct_profiles(spark):
    schema = ", ".join(f"{name} double" for name in SHARE_COLUMNS)
    profiles_df = create_literal_df(
        spark, [(0.0, 1.0, 0.0)] * 3 + [(0.5, 0.0, 1.0)], schema
    )
    assert rows_of(assign_segments(profiles_df), "missed_share", "segment") == [
        (0, 0),
        (1, 1),
        (1, 1),
        (1, 1),
    ]


def test_models_log_non_convergence_at_iteration_limit(spark, monkeypatch, caplog):
    for module, limit_name in (
        (scorecard, "_MAX_STEPS"),
        (segments, "_MAX_ITERATIONS"),
        (scoring, "_MAX_ITERATIONS"),
    ):
        monkeypatch.setattr(module, limit_name, 1)
    df = spark.range(30)
    fit_scorecard(df, {"late": Factor(col("id"), [20])}, expr("id > 15"))
    assign_segments(df.withColumns(dict.fromkeys(SHARE_COLUMNS, col("id") / 30)))
    comparison_levels = dict.fromkeys(scoring.FIELDS, expr("int(id % 3)"))
    scoring.fit_match_model(
        df.withColumns({**comparison_levels, "is_candidate": expr("id < 15")}), 30
    )
    assert caplog.text.count("not converged") == 3
