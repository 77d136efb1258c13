"""Tests for side outputs that jobs write to the warehouse: quarantined rows, products and models."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.ml.feature import SQLTransformer

from isotach import model
from isotach.functions.values import select_measures
from isotach.plans import checks, loads, prospecting, weather
from isotach.sources.tables import WEATHER_FACTS
from tests.builders import collect_sorted_tuples


@pytest.fixture
def run(spark, data_dirs, warehouse):
    return lambda job: job(spark, data_dirs["awkward"], output=warehouse.root)


def count_by_column(df, column: str) -> dict:
    return dict(df.groupBy(column).count().collect())


def test_invalid_slices_are_quarantined_with_verdict(run, warehouse):
    invalid_df = run(checks.slice_validation).filter("verdict != 'ok'")
    reported_counts = dict(invalid_df.groupBy("verdict").sum("slice_count").collect())
    assert len(reported_counts) == 5
    assert (
        count_by_column(warehouse.read("quarantine/slices"), "verdict")
        == reported_counts
    )


def test_rows_without_storage_range_are_quarantined(run, warehouse):
    reported_counts = dict(
        run(checks.range_routing).groupBy("destination").sum("row_count").collect()
    )
    quarantined_counts = count_by_column(
        warehouse.read("quarantine/unrouted_readings"), "destination"
    )
    rejection_reasons = ("no_time", "too_early", "gap", "too_late")
    assert quarantined_counts == {
        reason: reported_counts[reason] for reason in rejection_reasons
    }


def test_insert_reports_rejected_rows_and_is_idempotent(run, warehouse):
    assert not run(loads.assemble_and_insert).filter("is_new").isEmpty()
    rejected_counts = count_by_column(warehouse.read("quarantine/readings"), "reason")
    assert set(rejected_counts) == {"null_key", "unknown_variable"}
    assert set(count_by_column(warehouse.facts.rejected(), "reason")) == {"unrouted"}
    assert run(loads.assemble_and_insert).filter("is_new").isEmpty()


def test_partitioned_write_is_idempotent(run):
    assert collect_sorted_tuples(
        run(loads.fact_partitioned_write)
    ) == collect_sorted_tuples(run(loads.fact_partitioned_write))


@pytest.mark.parametrize(
    ("job", "folder", "condition"),
    [
        (
            loads.fact_to_grid_tiles,
            "wind_tiles/version=1-*/cal_year=2000",
            "year(ts) = 2000",
        ),
        (
            weather.map_pyramid,
            "map_pyramid/version=1-*/square_size=4.0",
            "square_size = 4",
        ),
    ],
)
def test_product_partition_can_be_read_independently(
    spark, run, warehouse, job, folder, condition
):
    expected = run(job).filter(condition).count()
    assert (
        spark.read.parquet(warehouse.path(f"products/{folder}")).count() == expected > 0
    )


def test_saved_model_reproduces_predictions_when_loaded(
    spark, data_dirs, run, warehouse
):
    scored_df = run(prospecting.hub_wind_model)
    (model_path,) = Path(warehouse.path("models/hub_wind")).iterdir()
    facts_df = WEATHER_FACTS.read(spark, data_dirs["awkward"])
    features_df = select_measures(
        facts_df, low=model.SPEED_10M, snow=model.SNOW_DENSITY
    )
    rescored_df = SQLTransformer.load(str(model_path)).transform(features_df)
    columns = [*model.FACT_KEY, "predicted_speed"]
    assert (
        set()
        < set(collect_sorted_tuples(scored_df, *columns))
        <= set(collect_sorted_tuples(rescored_df, *columns))
    )
