"""Scaling the grid step to 0.25 degrees leaves scale-invariant result columns unchanged."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from isotach.cli import jobs
from isotach.model import POINT_KEY, SPEED_100M
from isotach.operators.grid import pack_tiles
from isotach.workspace import run_concurrently
from tests.builders import START, facts, collect_sorted_tuples
from tests.comparison import assert_same_table

# The columns of each job's result that do not depend on the grid step.
SCALE_INVARIANT_COLUMNS = {
    "neighbour_outliers": ["ts", "temp", "neighbour_median"],
    "neighbour_wind_correlation": ["shared_count", "mean_difference"],
    "vorticity_divergence": ["ts"],
    "storm_objects": ["start_ts", "cell_count", "peak_speed"],
    "pressure_low_tracks": ["ts", "step_no", "track_length"],
    "spatial_gap_fill": ["ts", "patch_size", "filled_temp"],
    "spaced_point_selection": ["chosen", "mean_speed"],
    "wind_map_contours": ["wind_class", "hole_count"],
    "site_interpolated_wind": ["site_id", "ts", "speed"],
    "site_energy_yield": ["site_id", "annual_mwh"],
    "site_request_answers": ["request_id", "status"],
}


@pytest.fixture(scope="module")
def stretched(data_dirs, tmp_path_factory) -> str:
    scaled_dir = tmp_path_factory.mktemp("stretched")
    for name in ("weather_facts", "wind_sites", "turbine_curves", "site_requests"):
        table = pq.read_table(f"{data_dirs['sf0.01']}/{name}.parquet")
        columns = dict(zip(table.column_names, table.columns))
        for axis in columns.keys() & POINT_KEY:
            # Offset by whole map tiles to keep latitudes within the valid range.
            columns[axis] = pc.add(pc.multiply(columns[axis], 2), 48)
        pq.write_table(pa.table(columns), scaled_dir / f"{name}.parquet")
    return str(scaled_dir)


@pytest.mark.parametrize("name", SCALE_INVARIANT_COLUMNS)
def test_job_respects_grid_step(spark, data_dirs, stretched, name):
    job = jobs()[name]
    columns = SCALE_INVARIANT_COLUMNS[name]
    actual, expected = run_concurrently(
        spark,
        lambda: job(spark, stretched, grid_step=0.25).select(columns).toArrow(),
        lambda: job(spark, data_dirs["sf0.01"]).select(columns).toArrow(),
    )
    assert len(expected)
    assert_same_table(actual, expected)


def test_grid_step_determines_tile_cell_count(spark):
    facts_df = facts(spark, [{"ts": START, "lat": 1.25, "lon": 100.5, SPEED_100M: 7}])
    cells = collect_sorted_tuples(pack_tiles(facts_df, SPEED_100M, 0.25), "cells")
    assert cells == [([7 if index == 6 else None for index in range(16)],)]


def test_rejects_grid_step_that_is_not_exactly_representable(spark, data_dirs):
    with pytest.raises(ValueError, match="multiple of 1/1024"):
        jobs()["vorticity_divergence"](spark, data_dirs["sf0.001"], grid_step=0.1)
