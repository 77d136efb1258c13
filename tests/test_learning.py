"""Tests for model accuracy against baselines on holdout years, data leakage and reproducibility."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotach import model
from isotach.functions.times import is_before
from isotach.learning import forecasts
from isotach.learning.regimes import cluster_wind_regimes
from isotach.model import FACT_KEY, SPEED_100M, U_100M, V_100M
from isotach.plans import prospecting, weather
from isotach.sources.tables import WEATHER_FACTS
from tests.builders import START, facts, collect_sorted_tuples

FEATURES = ["mean_u", "mean_v", "mean_speed"]


@pytest.fixture
def awkward_facts(spark, data_dirs):
    return WEATHER_FACTS.read(spark, data_dirs["awkward"])


def compute_rmse(predicted, actual) -> float:
    return np.sqrt(np.mean((predicted.to_numpy(float) - actual.to_numpy(float)) ** 2))


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
def test_hub_wind_model_outperforms_power_law_baseline(spark, data_dirs, data):
    predictions = (
        prospecting.hub_wind_model(spark, data_dirs[data]).toArrow().to_pandas()
    )
    assert len(predictions) >= 1000 and predictions.predicted_speed.ge(0).all()
    baseline_rmse = compute_rmse(predictions.baseline_speed, predictions.actual_speed)
    assert (
        compute_rmse(predictions.predicted_speed, predictions.actual_speed)
        <= 0.9 * baseline_rmse
    )


@pytest.mark.parametrize(("data", "factor"), [("sf0.01", 1.15), ("sf0.1", 0.98)])
def test_wind_forecast_rmse_is_within_factor_of_persistence_baseline(
    spark, data_dirs, data, factor
):
    predictions = (
        prospecting.wind_speed_forecast(spark, data_dirs[data]).toArrow().to_pandas()
    )
    assert len(predictions) >= 1000 and predictions.forecast_speed.ge(0).all()
    baseline_rmse = compute_rmse(predictions.current_speed, predictions.actual_speed)
    assert (
        compute_rmse(predictions.forecast_speed, predictions.actual_speed)
        <= factor * baseline_rmse
    )


def test_frost_risk_model_outperforms_constant_baseline(spark, data_dirs):
    predictions = (
        weather.frost_risk_model(spark, data_dirs["sf0.1"]).toArrow().to_pandas()
    )
    assert (
        predictions.frost.sum() >= 100
        and predictions.frost_probability.between(0, 1).all()
    )
    assert (
        compute_rmse(predictions.frost_probability, predictions.frost) ** 2
        <= 0.8 * predictions.frost.var()
    )


@pytest.mark.parametrize(
    ("forecast", "measure"),
    [
        (forecasts.forecast_wind, SPEED_100M),
        (forecasts.forecast_frost, model.TEMPERATURE),
    ],
)
def test_forecasts_score_all_holdout_samples_without_leakage(
    awkward_facts, tmp_path, forecast, measure
):
    valid_keys_df = awkward_facts.where(F.abs(measure) < float("inf")).select(*FACT_KEY)
    shifted_keys_df = valid_keys_df.withColumn("ts", F.expr("ts - INTERVAL 6 HOURS"))
    holdout_df = valid_keys_df.join(shifted_keys_df, list(FACT_KEY)).where(
        ~is_before("ts", forecasts.TRAINING_CUTOFF)
    )
    scored_df = forecast(awkward_facts, str(tmp_path / "plain"))
    assert collect_sorted_tuples(scored_df, *FACT_KEY) == collect_sorted_tuples(
        holdout_df
    )

    is_past = is_before("ts", datetime(2020, 6, 19))
    columns = [*FACT_KEY, scored_df.columns[-1]]
    perturbed_df = awkward_facts.withColumn(
        measure, F.col(measure) + F.when(is_past, 0).otherwise(9)
    )
    rescored_df = forecast(perturbed_df.repartition(5), str(tmp_path / "altered"))
    assert collect_sorted_tuples(
        rescored_df.where(is_past), *columns
    ) == collect_sorted_tuples(scored_df.where(is_past), *columns)


def test_hub_wind_predictions_ignore_holdout_100m_values(awkward_facts, tmp_path):
    shift = F.when(is_before("ts", forecasts.TRAINING_CUTOFF), 0).otherwise(9)
    columns_100m = (U_100M, V_100M, SPEED_100M, model.DIRECTION_100M)
    perturbed_df = awkward_facts.withColumns(
        {name: F.col(name) + shift for name in columns_100m}
    )
    original_predictions, perturbed_predictions = (
        collect_sorted_tuples(
            forecasts.estimate_hub_wind(facts_df, str(tmp_path / name)).drop(
                "actual_speed"
            )
        )
        for name, facts_df in [("plain", awkward_facts), ("altered", perturbed_df)]
    )
    assert original_predictions and original_predictions == perturbed_predictions


def test_models_fall_back_to_baseline_without_training_data(awkward_facts, tmp_path):
    holdout_df = awkward_facts.where(~is_before("ts", forecasts.TRAINING_CUTOFF))
    hub_rows = forecasts.estimate_hub_wind(holdout_df, str(tmp_path / "hub")).collect()
    wind_rows = forecasts.forecast_wind(holdout_df, str(tmp_path / "wind")).collect()
    frost_rows = forecasts.forecast_frost(holdout_df, str(tmp_path / "frost")).collect()
    assert hub_rows and all(
        row.predicted_speed == row.baseline_speed for row in hub_rows
    )
    assert wind_rows and all(
        row.forecast_speed == row.current_speed for row in wind_rows
    )
    assert frost_rows and all(0 <= row.frost_probability <= 1 for row in frost_rows)


@pytest.mark.parametrize(
    "years", [[2000], [2000, 2001, 2002]], ids=["one case", "equal cases"]
)
def test_model_trains_on_zero_variance_data(spark, tmp_path, years):
    base_row = {"lat": 0, "lon": 100, model.SPEED_10M: 4, SPEED_100M: 7}
    facts_df = facts(
        spark, [{**base_row, "ts": datetime(year, 1, 1)} for year in [*years, 2020]]
    )
    (row,) = forecasts.estimate_hub_wind(facts_df, str(tmp_path / "hub")).collect()
    assert row.predicted_speed == pytest.approx(7)


def assert_regimes_converged(facts_df) -> None:
    points = (
        cluster_wind_regimes(facts_df)
        .toArrow()
        .to_pandas()
        .sort_values(["mean_u", "lat", "lon"])
    )
    x = points[FEATURES].to_numpy()
    labels = points.regime.to_numpy()
    assert sorted(set(labels)) == list(range(min(4, len(np.unique(x, axis=0)))))
    if len(x):
        centroids = points.groupby("regime")[FEATURES].mean().to_numpy()
        sq_distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(x)), labels]
        assert (
            np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.99
        )
        quartile_means = points.groupby(4 * np.arange(len(x)) // len(x))[
            FEATURES
        ].transform("mean")
        assert (
            assigned_sq_distances.sum()
            <= 1.05 * ((x - quartile_means.to_numpy()) ** 2).sum() + 1e-12
        )
        assert np.all(np.diff(centroids[:, 2]) >= -1e-12)


def make_wind_points_df(spark, winds):
    rows = [dict(zip((U_100M, V_100M, SPEED_100M), map(float, wind))) for wind in winds]
    return facts(
        spark, [{"ts": START, "lat": 0, "lon": n, **row} for n, row in enumerate(rows)]
    )


@pytest.mark.parametrize("data", ["sf0.1", "awkward", "empty"])
def test_regimes_converge_on_dataset(spark, data_dirs, data):
    assert_regimes_converged(WEATHER_FACTS.read(spark, data_dirs[data]))


@pytest.mark.parametrize("others", [0, 2, 3, 5])
def test_regimes_converge_when_most_points_are_identical(spark, others):
    winds = [(1, 1, 2)] * 40 + [(1, 2 + n, 2) for n in range(others)]
    assert_regimes_converged(make_wind_points_df(spark, winds))


@pytest.mark.usefixtures("spread_out")
def test_regimes_are_independent_of_partitioning(spark):
    facts_df = make_wind_points_df(
        spark, np.random.default_rng(16).normal(5, 2, (60, 3))
    )
    assert collect_sorted_tuples(
        cluster_wind_regimes(facts_df.coalesce(1))
    ) == collect_sorted_tuples(cluster_wind_regimes(facts_df.repartition(7)))
