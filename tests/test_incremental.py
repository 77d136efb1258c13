"""Tests for incremental table updates and partitioned table layouts."""

from __future__ import annotations

from datetime import datetime
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.analytics.monthly_summary import MonthlyWindSummary
from isotach.functions.values import missing_as_null
from isotach.loading import layouts
from isotach.loading.daily import apply_deliveries
from isotach.model import (
    MEASURES,
    PRESSURE,
    SPEED_10M,
    SPEED_100M,
    U_10M,
    V_10M,
    VARIABLES,
    FileMonth,
)
from isotach.plans import live
from isotach.plans.loads import warehouse_with_facts
from isotach.plans.sql import load_statements
from isotach.plans.weather import monthly_summary_refresh
from isotach.sources.tables import STAGED_READINGS
from tests.builders import (
    NAN,
    START,
    cube_to_fact_rows,
    make_deliveries_df,
    facts,
    hour,
    collect_sorted_tuples,
    make_cell_deliveries,
)
from tests.comparison import assert_matches_sql

OLD_TIMESTAMP = datetime(1990, 1, 1)


def test_upsert_updates_one_variable_and_recomputes_wind_speed(spark, warehouse):
    existing_row = {
        "lat": 0,
        "lon": 100,
        U_10M: 1,
        V_10M: 4,
        SPEED_10M: 9,
        SPEED_100M: 9,
    }
    warehouse.facts.adopt(
        facts(spark, [{**existing_row, "ts": ts} for ts in (OLD_TIMESTAMP, START)])
    )
    old_files = warehouse.facts.read([OLD_TIMESTAMP.date()]).inputFiles()
    batch = [
        *make_cell_deliveries(START, hour(30), 3, [U_10M]),
        *make_cell_deliveries(START, hour(31), NAN),
        *make_cell_deliveries(OLD_TIMESTAMP, hour(31), NAN),
    ]
    apply_deliveries(warehouse, make_deliveries_df(spark, batch))
    facts_df = warehouse.facts.read(also=["outcome"])
    actual = collect_sorted_tuples(
        facts_df, "ts", U_10M, SPEED_10M, SPEED_100M, "outcome"
    )
    assert actual == [(OLD_TIMESTAMP, 1, 9, 9, "kept"), (START, 3, 5, None, "updated")]
    assert warehouse.facts.read([OLD_TIMESTAMP.date()]).inputFiles() == old_files


def test_incomplete_cell_is_deferred_and_failed_batch_reruns_idempotently(
    spark, warehouse, monkeypatch
):
    early_df, late_df = (
        make_deliveries_df(
            spark, make_cell_deliveries(START, hour(30), variables=subset)
        )
        for subset in (VARIABLES[:7], VARIABLES[7:])
    )
    apply_deliveries(warehouse, early_df)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.facts, "upsert", Mock(side_effect=OSError))
        apply_deliveries(warehouse, late_df)
    assert warehouse.facts.read().isEmpty()

    apply_deliveries(warehouse, late_df)
    version = warehouse.facts.files.version()
    apply_deliveries(warehouse, late_df)
    assert collect_sorted_tuples(
        warehouse.facts.read(also=["outcome"]), "ts", "outcome"
    ) == [(START, "inserted")]
    assert warehouse.facts.files.version() == version


def test_upserts_daily_directory_and_compacts_month(spark, warehouse, tmp_path):
    rows = [
        *make_cell_deliveries(START, hour(30)),
        (PRESSURE, NAN, 100, START, 1, hour(30)),
    ]
    make_deliveries_df(spark, rows).write.parquet(str(tmp_path / "day"))
    rejected_df = live.upsert_deliveries(spark, str(tmp_path / "day"), warehouse.root)
    assert collect_sorted_tuples(rejected_df, "reason") == [("null_key",)]
    assert collect_sorted_tuples(
        live.compact_facts(spark, warehouse.root, FileMonth(2020, 9)), "ts"
    ) == [(START,)]


def test_upserts_are_order_independent(spark, data_dirs):
    data_dir = data_dirs["awkward"]
    warehouse = warehouse_with_facts(spark, data_dir, None)
    staged_df = STAGED_READINGS.read(spark, data_dir)
    for bucket in (2, 0, 1, 2):
        apply_deliveries(
            warehouse, staged_df.filter(F.pmod(F.hash("*"), F.lit(3)) == bucket)
        )
    assert_matches_sql(
        warehouse.facts.read(also=["outcome"]),
        load_statements()["daily_upsert"],
        data_dir,
    )


def test_updated_reading_rewrites_only_its_day_partition(spark, warehouse):
    month_rows = [
        row
        for day in range(30)
        for row in make_cell_deliveries(hour(24 * day), hour(800))
    ]
    apply_deliveries(warehouse, make_deliveries_df(spark, month_rows))

    def list_data_files() -> set[str]:
        latest_readings_df = warehouse.read("staging/latest_readings")
        return {*warehouse.facts.read().inputFiles(), *latest_readings_df.inputFiles()}

    files_before = list_data_files()
    apply_deliveries(
        warehouse,
        make_deliveries_df(
            spark, make_cell_deliveries(hour(48), hour(900), 2, [U_10M])
        ),
    )
    assert [file.split("/")[-2] for file in list_data_files() - files_before] == [
        "day=2020-09-03"
    ] * 2


def test_incremental_summary_refresh_matches_full_recompute(spark, warehouse):
    speeds = 1e6 + np.random.default_rng(6).integers(0, 4, 30)
    rows = cube_to_fact_rows(SPEED_100M, speeds.reshape(-1, 1, 1), (0, 100))
    summary_table = MonthlyWindSummary(warehouse).table

    def insert_and_refresh(new_rows: list, new_from: datetime) -> DataFrame:
        warehouse.facts.insert(facts(spark, new_rows))
        return monthly_summary_refresh(spark, warehouse.root, new_from, warehouse.root)

    insert_and_refresh([{**rows[0], "ts": OLD_TIMESTAMP}, *rows[:10]], hour(5))
    old_files = summary_table.read(month=[OLD_TIMESTAMP.date()]).inputFiles()
    assert collect_sorted_tuples(
        insert_and_refresh(rows[10:20], hour(5)), "row_count"
    ) == [(1,), (20,)]
    actual = (
        insert_and_refresh(rows[20:], datetime(2020, 10, 1))
        .filter("cal_year = 2020")
        .first()
    )
    assert (actual.row_count, actual.value_count, actual.max_speed) == (
        30,
        30,
        speeds.max(),
    )
    assert actual.mean_speed == pytest.approx(speeds.mean(), abs=1e-9)
    assert actual.stddev_speed == pytest.approx(speeds.std(ddof=1), abs=1e-9)
    assert summary_table.read(month=[OLD_TIMESTAMP.date()]).inputFiles() == old_files


def test_partitioned_facts_round_trip_and_mismatches_are_detected(spark, warehouse):
    rows = [
        (START, 0, 100),
        (hour(1), 0, 100, *range(12)),
        (OLD_TIMESTAMP, 0, 100, NAN, 1),
    ]
    facts_df = facts(spark, rows)
    partitioned_df = layouts.partition_by_year_and_measure(warehouse, facts_df)
    assert collect_sorted_tuples(
        layouts.reassemble_facts(partitioned_df)
    ) == collect_sorted_tuples(missing_as_null(facts_df, *MEASURES))
    assert len(
        {file.rpartition("/")[0] for file in partitioned_df.inputFiles()}
    ) == 2 * len(MEASURES)

    modified_df = partitioned_df.withColumn(
        "value", F.expr("if(value = 4, float(5), value)")
    )
    for invalid_df in (
        modified_df,
        partitioned_df.filter(F.col("measure_name") != PRESSURE),
    ):
        with pytest.raises(layouts.LayoutMismatchError, match=PRESSURE):
            layouts.validate_and_summarize_partitions(invalid_df, facts_df)
