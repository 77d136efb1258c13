"""Physical plan properties that determine how the core jobs scale to large tables."""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.cli import jobs
from isotach.model import SPEED_100M, TEMPERATURE, Box, FileMonth
from isotach.operators.deliveries import KEEP_LATEST
from isotach.operators.grid import flatten, filter_by_file_month
from isotach.operators.readings import pivot_readings
from isotach.plans.loads import warehouse_with_facts
from isotach.quality.slice_audits import summarize_fields
from isotach.sinks.ledger import CellStateStore
from isotach.sinks.versioned import VersionedTable
from isotach.sources.tables import GRID_SLICES
from isotach.streaming.loads import SliceStaging
from isotach.workspace import session_settings
from tests.builders import (
    START,
    make_deliveries_df,
    facts,
    slices,
    collect_sorted_tuples,
    make_cell_deliveries,
)

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def plan_of(capsys) -> Callable[[DataFrame], str]:
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch, plan_of) -> list[str]:
    """Capture the plan of every DataFrame passed to `replace_partitions` during the test."""
    plans = []
    original_replace = VersionedTable.replace_partitions

    def capture_plan(
        table: VersionedTable, df: DataFrame, *args, **kwargs
    ) -> DataFrame:
        plans.append(plan_of(df))
        return original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "replace_partitions", capture_plan)
    return plans


def get_shuffled_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle in a plan, from the scan upwards."""
    return re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE)


def get_operator_names(plan: str) -> list[str]:
    """Return the operator names in a plan, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("grid_to_rows", 0),
        ("bbox_filter", 0),
        ("humidity_air_density", 0),
        ("time_slice", 1),
        ("wide_pivot", 1),
        ("wind_components", 1),
        ("daily_point_summary", 1),
        ("rolling_day_stats", 1),
        ("temperature_gap_fill", 1),
        ("neighbour_outliers", 1),
        ("vorticity_divergence", 1),
    ],
)
def test_jobs_have_expected_shuffles_and_no_python_udfs(
    spark, data_dirs, plan_of, job, shuffles
):
    operators = get_operator_names(plan_of(jobs()[job](spark, data_dirs["sf0.001"])))
    assert operators.count("Exchange") == shuffles
    assert not [name for name in operators if re.search("Python|Arrow|Pandas", name)]


@pytest.mark.parametrize(
    "job",
    [
        "wide_pivot",
        "key_violations",
        "revision_diff",
        "join_loss_report",
        "batch_dedupe",
    ],
)
def test_duplicate_deliveries_are_aggregated_before_shuffle(
    spark, data_dirs, plan_of, job
):
    operators = get_operator_names(plan_of(jobs()[job](spark, data_dirs["sf0.001"])))
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


@pytest.mark.parametrize(
    "job",
    [
        "area_coverage",
        "area_daily_means",
        "windiest_points_by_area",
        "fact_hour_gaps",
        "neighbour_wind_correlation",
        "site_nearest_points",
        "site_interpolated_wind",
        "site_energy_yield",
        "site_request_answers",
    ],
)
def test_range_and_distance_joins_are_equi_joins(spark, data_dirs, plan_of, job):
    operators = get_operator_names(plan_of(jobs()[job](spark, data_dirs["sf0.001"])))
    assert {"CartesianProduct", "BroadcastNestedLoopJoin"}.isdisjoint(operators)


def test_pivot_splits_skewed_key_across_tasks(spark, plan_of):
    staged_df = spark.range(200_000, numPartitions=8).select(
        F.lit(TEMPERATURE).alias("var_name"),
        F.lit("2020-09-01").cast("timestamp_ntz").alias("time0"),
        F.expr("double(if(id % 3 = 0, 0, id % 500)) AS lat"),
        F.lit(100.0).alias("lon"),
        F.col("id").cast("float").alias("reading"),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        pivoted_df = pivot_readings(staged_df, stored_apart=True)
        assert len(pivoted_df.collect()) == 500
    assert "Arguments: skewed" in plan_of(pivoted_df)


def test_scan_prunes_columns_and_pushes_down_filters(spark, data_dirs, plan_of):
    plan = plan_of(jobs()["extreme_wind_return_level"](spark, data_dirs["sf0.001"]))
    assert (
        f"ReadSchema: struct<ts:timestamp_ntz,lat:double,lon:double,{SPEED_100M}:float>"
        in plan
    )
    month_df = filter_by_file_month(
        GRID_SLICES.read(spark, data_dirs["sf0.001"]), FileMonth(2020, 10)
    )
    assert "EqualTo(file_year,2020), EqualTo(file_month,10)" in plan_of(
        flatten(month_df)
    )


def test_range_read_prunes_partitions_and_pushes_down_bounding_box(
    spark, data_dirs, plan_of
):
    table = warehouse_with_facts(spark, data_dirs["sf0.001"], None).facts
    plan = plan_of(
        table.read_between(datetime(2020, 9, 3), datetime(2021, 1, 1), Box(0, 1, 2, 3))
    )
    assert re.search(r"PartitionFilters: .*day#\d+ >= 2020-09-03", plan)
    assert "LessThanOrEqual(lon,3.0)" in plan


@pytest.mark.parametrize(
    ("job", "year"),
    [("climate_normals", 2020), ("revision_diff", 2020), ("fact_range_read", 1990)],
)
def test_warehouse_jobs_read_only_required_day_partitions(
    spark, warehouse, tmp_path, job, year
):
    timestamps = [datetime(fact_year, 9, 1) for fact_year in (1980, 1990, 2020, 2025)]
    warehouse.facts.adopt(facts(spark, [(ts, -30, 120) for ts in timestamps]))
    staged_df = make_deliveries_df(spark, make_cell_deliveries(START, START))
    staged_df.write.parquet(warehouse.path("staged_readings.parquet"))
    fact_files = [
        file
        for file in jobs()[job](spark, warehouse.root).inputFiles()
        if "/facts/" in file
    ]
    assert [file.split("/")[-2] for file in fact_files] == [f"day={year}-09-01"]
    assert warehouse.root in fact_files[0]


def test_streamed_slices_are_shuffled_as_arrays(spark, warehouse, written_plans):
    job = SliceStaging(warehouse)
    slice_key = (2020, 9, TEMPERATURE, START)
    duplicate = (*slice_key, [0.0, 1.0], [100.0, 101.0], [1.0, 2.0, 3.0, None])
    overlapping = (*slice_key, [1.0, -0.0], [101.0, 151.0], [4.0, 5.0, 0.5, 6.0])
    job.write(slices(spark, [duplicate, duplicate, overlapping]), "batch-0")
    staged_rows = collect_sorted_tuples(job.cells.read(), "lat", "lon", "reading")
    assert staged_rows == [(0, 100, 1), (0, 101, 0.5), (1, 100, 3), (1, 101, 4)]
    assert [
        "cells#" in columns for columns in get_shuffled_columns(written_plans[0])
    ] == [True, True]


def test_field_summary_does_not_shuffle_individual_cells(spark, plan_of):
    tile = (2020, 9, TEMPERATURE, START, [0.0], [100.0, 101.0])
    summary_df = summarize_fields(
        slices(spark, [(*tile, [1.0, 5.0]), (*tile, [2.0, 3.0])])
    )
    shuffles = get_shuffled_columns(plan_of(summary_df))
    assert shuffles and not [columns for columns in shuffles if "lon#" in columns]
    assert collect_sorted_tuples(summary_df) == [(TEMPERATURE, START, 2, 0, 1, 3, 2)]


def test_state_store_merge_shuffles_existing_rows_once(spark, tmp_path, written_plans):
    store = CellStateStore(spark, str(tmp_path), KEEP_LATEST.schema, KEEP_LATEST.settle)
    for reading in (2.0, 1.0):
        store.merge(
            KEEP_LATEST.spread(
                make_deliveries_df(spark, make_cell_deliveries(START, START, reading))
            )
        )
    assert collect_sorted_tuples(KEEP_LATEST.readings(store.read()), TEMPERATURE) == [
        (2.0,)
    ]
    plan_after_scan = re.split(r"\(\d+\) Scan parquet", written_plans[1])[1]
    assert get_operator_names(plan_after_scan).count("Exchange") == 1
