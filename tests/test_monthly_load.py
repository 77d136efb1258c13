"""End-to-end tests for the monthly load from files and slices, including failure handling."""

from __future__ import annotations

import calendar
import operator
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import DEFAULT, Mock

import numpy as np
import pytest

from isotach.loading.monthly import (
    RETRY_DELAYS,
    LoadFailure,
    LoadSettings,
    MonthlyLoad,
    monthly_run_dates,
)
from isotach.loading.publishers import FileStore, SliceArchive
from isotach.loading.staging import stage_slices
from isotach.model import (
    SNOW_DENSITY,
    SPEED_100M,
    TEMPERATURE,
    VARIABLES,
    Box,
    FileMonth,
)
from isotach.plans import live
from isotach.plans.loads import warehouse_sql
from isotach.quality.caller_checks import CustomCheck, first_value_is
from isotach.quality.gates import GateFailure
from isotach.sources.listing import MonthUnavailableError
from isotach.sources.tables import SOURCE_OBJECTS
from tests.builders import (
    START,
    facts,
    make_dataframe,
    make_netcdf_bytes,
    slices,
    collect_sorted_tuples,
)

LATS, LONS = [2.0, 1.0, 0.0], [100.0, 101.0]
ZERO_RETRY_DELAYS = [timedelta(0) for _ in RETRY_DELAYS]
SETTINGS = LoadSettings(
    Box(0, 1, 100, 101), row_floor=100, retry_delays=ZERO_RETRY_DELAYS
)
OCTOBER = FileMonth(2020, 10)
RUN_DATE = date(2020, 11, 1)
OCTOBER_CELLS = 31 * 4


class SimulatedCrash(BaseException):
    """Simulates process termination, which a run's retry logic cannot catch."""


def list_days_in_month(month: FileMonth) -> list[datetime]:
    num_days = calendar.monthrange(month.year, month.month)[1]
    return [datetime(month.year, month.month, day + 1) for day in range(num_days)]


def make_month_slices(
    month: FileMonth = OCTOBER, variables=VARIABLES, value: float = 3.0
) -> list:
    return [
        (month.year, month.month, name, day, LATS, LONS, [value] * 6)
        for name in variables
        for day in list_days_in_month(month)
    ]


def archive(spark, rows: list, marker: str = "2020/10/main.nc") -> SliceArchive:
    objects_df = make_dataframe(spark, SOURCE_OBJECTS.schema, [(marker, 0, START)])
    return SliceArchive(objects_df, slices(spark, rows))


def publish(store_dir: Path, month: FileMonth, variables=VARIABLES) -> Path:
    month_dir = store_dir / str(month.year) / str(month.month)
    (month_dir / "data").mkdir(parents=True)
    (month_dir / "main.nc").touch()
    for name in variables:
        values = np.full((len(list_days_in_month(month)), 3, 2), VARIABLES.index(name))
        content = make_netcdf_bytes(name, list_days_in_month(month), LATS, LONS, values)
        (month_dir / "data" / f"{name}.nc").write_bytes(content)
    return month_dir


def test_loads_month_from_publisher_files_into_fact_table(spark, warehouse, tmp_path):
    publish(tmp_path, OCTOBER)
    warehouse.facts.adopt(facts(spark, [(datetime(2020, 10, 1), 0, 100)]))
    load = MonthlyLoad(warehouse, FileStore(spark, str(tmp_path)), SETTINGS)
    first_run = load.run(RUN_DATE)
    second_run = load.run(RUN_DATE)

    assert (first_run.status, first_run.problem, first_run.staged_rows) == (
        "loaded",
        None,
        8 * OCTOBER_CELLS,
    )
    assert (first_run.inserted_rows, second_run.inserted_rows) == (OCTOBER_CELLS - 1, 0)
    loaded_rows = collect_sorted_tuples(warehouse.facts.read(), *VARIABLES, SPEED_100M)
    assert loaded_rows == [(None,) * 9] + [(*range(8), 2)] * (OCTOBER_CELLS - 1)
    log_dfs = [
        warehouse.read(f"logs/{log_name}")
        for log_name in ("staging_checks", "fact_checks", "runs")
    ]
    assert [
        log_df.filter(log_df.run_id == first_run.run_id).count() for log_df in log_dfs
    ] == [48, 5, 1]

    statement = f"""SELECT count(*) FROM facts JOIN staging_{TEMPERATURE}
                    USING (lat, lon, {TEMPERATURE}) WHERE ts = time0"""
    assert collect_sorted_tuples(
        live.query_warehouse(spark, warehouse.root, statement)
    ) == [(OCTOBER_CELLS - 1,)]
    assert collect_sorted_tuples(warehouse_sql(spark, warehouse.root, statement)) == [
        (OCTOBER_CELLS - 1,)
    ]
    inserted_days_df = warehouse.read("logs/inserted_days")
    assert collect_sorted_tuples(inserted_days_df, "row_count") == [(3,)] + [(4,)] * 30


def test_backfill_continues_after_failed_months_then_raises(spark, warehouse, tmp_path):
    publish(tmp_path, FileMonth(2020, 9), variables=[])
    corrupt_file = publish(tmp_path, OCTOBER) / "data" / f"{SNOW_DENSITY}.nc"
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-4])
    publish(tmp_path, FileMonth(2020, 12))
    date_range = date(2020, 10, 1), date(2021, 1, 1)
    with pytest.raises(LoadFailure, match="does not list 2020/11/main.nc"):
        live.load_from_store(
            spark, str(tmp_path), warehouse.root, *date_range, SETTINGS.box, 100
        )
    runs_df = warehouse.read("logs/runs")
    assert collect_sorted_tuples(
        runs_df, "file_month", "status", "failed_checks", "table_rows"
    ) == [
        (9, "rejected", 48, 0),
        (10, "rejected", 6, 0),
        (11, "unavailable", 0, 0),
        (12, "loaded", 0, 31 * 4),
    ]
    assert (
        warehouse.read("quarantine/grid_files").first().path.endswith(corrupt_file.name)
    )


def test_insert_staged_enforces_quality_gates(spark, warehouse, tmp_path):
    data_dir = publish(tmp_path, OCTOBER) / "data"
    assert live.stage_grid_files(
        spark, str(data_dir), warehouse.root, SETTINGS.box
    ).isEmpty()
    with pytest.raises(GateFailure, match="check_name=row_count"):
        live.insert_staged(spark, warehouse.root, "file_cells", SETTINGS.box)
    inserted_df = live.insert_staged(
        spark, warehouse.root, "file_cells", SETTINGS.box, row_floor=100
    )
    assert inserted_df.count() == OCTOBER_CELLS


def test_skips_staging_without_exact_marker_file(spark, warehouse):
    publisher = Mock(wraps=archive(spark, [], marker="2021/01/main.nc"))
    outcome = MonthlyLoad(warehouse, publisher, SETTINGS).run(date(2021, 2, 1))
    assert outcome.status == "unavailable" and "2021/1/main.nc" in outcome.problem
    assert (publisher.require_published.call_count, publisher.stage.call_count) == (
        1,
        0,
    )


def test_failed_staging_gate_leaves_fact_table_unchanged(spark, warehouse):
    incomplete_rows = [
        row for row in make_month_slices() if row[2] != TEMPERATURE or row[3].day <= 27
    ]
    outcome = MonthlyLoad(warehouse, archive(spark, incomplete_rows), SETTINGS).run(
        RUN_DATE
    )
    assert (outcome.status, outcome.failed_checks) == ("rejected", 1)
    assert (
        f"var_name={TEMPERATURE}, check_name=day_count, actual=27.0" in outcome.problem
    )
    assert warehouse.facts.files.version() == 0


def test_failed_fact_gate_is_reported_after_insert(spark, warehouse):
    warehouse.facts.adopt(facts(spark, [(START, 5, 100)]))
    outcome = MonthlyLoad(warehouse, archive(spark, make_month_slices()), SETTINGS).run(
        RUN_DATE
    )
    assert (outcome.status, outcome.table_rows) == ("loaded", OCTOBER_CELLS + 1)
    assert "check_name=max_lat, actual=5.0" in outcome.problem


def test_cells_outside_storage_ranges_are_reported_as_unrouted(spark, warehouse):
    ts_overrides = {list_days_in_month(OCTOBER)[0]: datetime(2030, 1, 1)}
    rows = [
        (*row[:3], ts_overrides.get(row[3], row[3]), *row[4:])
        for row in make_month_slices()
    ]
    outcome = MonthlyLoad(warehouse, archive(spark, rows), SETTINGS).run(RUN_DATE)
    assert (outcome.inserted_rows, outcome.unrouted_rows) == (OCTOBER_CELLS - 4, 4)


def test_failed_staging_is_retried_three_times(spark, warehouse):
    publisher = Mock(wraps=archive(spark, make_month_slices()))
    publisher.stage.side_effect = [OSError] * 7 + [DEFAULT]
    load = MonthlyLoad(warehouse, publisher, SETTINGS)
    with pytest.raises(OSError):
        load.run(RUN_DATE)
    assert publisher.stage.call_count == 4
    assert load.run(RUN_DATE).inserted_rows == OCTOBER_CELLS


def test_failed_run_is_logged_and_does_not_block_later_runs(warehouse):
    publisher = Mock()
    publisher.require_published.side_effect = [OSError] * 4 + [
        MonthUnavailableError(OCTOBER)
    ]
    with pytest.raises(ExceptionGroup) as exc_info:
        MonthlyLoad(warehouse, publisher, SETTINGS).catch_up(
            date(2020, 10, 1), RUN_DATE
        )
    assert exc_info.group_contains(OSError)
    runs = collect_sorted_tuples(warehouse.read("logs/runs"), "file_month", "status")
    assert runs == [(9, "failed"), (10, "unavailable")]


@pytest.mark.parametrize("staging_replaced", [False, True])
def test_restarted_run_reuses_only_its_own_staged_data(
    spark, warehouse, monkeypatch, staging_replaced
):
    publisher = Mock(wraps=archive(spark, make_month_slices()))
    load = MonthlyLoad(warehouse, publisher, SETTINGS)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(warehouse.facts, "insert", Mock(side_effect=SimulatedCrash))
        load.run(RUN_DATE, run_id="first of november")
    if staging_replaced:
        replacement_df = slices(spark, make_month_slices(value=9))
        stage_slices(
            warehouse,
            replacement_df,
            OCTOBER,
            box=SETTINGS.box,
            variables=[TEMPERATURE],
        )
    load.run(RUN_DATE, run_id="first of november")
    assert publisher.stage.call_count == 1 + staging_replaced
    assert (
        collect_sorted_tuples(warehouse.facts.read(), TEMPERATURE)
        == [(3,)] * OCTOBER_CELLS
    )


def test_run_inserts_its_validated_cells_despite_concurrent_staging(spark, warehouse):
    own_archive, other_archive = (
        archive(spark, make_month_slices(value=value)) for value in (3, 9)
    )

    def simulate_concurrent_staging(warehouse, month, box, tag):
        own_archive.stage(warehouse, month, box, tag)
        other_archive.stage(warehouse, month, box, "another-run")

    MonthlyLoad(warehouse, Mock(stage=simulate_concurrent_staging), SETTINGS).run(
        RUN_DATE
    )
    assert (
        collect_sorted_tuples(warehouse.facts.read(), TEMPERATURE)
        == [(3,)] * OCTOBER_CELLS
    )


def test_staging_overwrites_selected_variables_and_reports_malformed_slices(
    spark, warehouse
):
    november = FileMonth(2020, 11)
    malformed_row = (2020, 11, SNOW_DENSITY, START, LATS, LONS, [1.0])
    slices_df = slices(
        spark,
        [
            *make_month_slices(),
            *make_month_slices(november, [TEMPERATURE]),
            malformed_row,
        ],
    )
    stage_slices(warehouse, slices_df, OCTOBER)
    staging_result = stage_slices(
        warehouse, slices_df, november, variables=[TEMPERATURE, SNOW_DENSITY]
    )
    counts = dict(warehouse.staging.read().groupBy("var_name").count().collect())
    unchanged_counts = dict.fromkeys(set(VARIABLES) - {SNOW_DENSITY}, 31 * 6)
    assert counts == {**unchanged_counts, TEMPERATURE: 30 * 6}
    assert collect_sorted_tuples(staging_result.refused, "var_name", "verdict") == [
        (SNOW_DENSITY, "wrong_size")
    ]


def test_runs_are_scheduled_on_first_of_each_month():
    run_dates = list(monthly_run_dates(date(2020, 11, 2), date(2021, 2, 1)))
    assert run_dates == [date(2020, 12, 1), date(2021, 1, 1), date(2021, 2, 1)]


def test_unreadable_part_file_blocks_load_until_repaired(spark, warehouse, tmp_path):
    data_dir = publish(tmp_path / "the store", OCTOBER) / "data"
    part_bytes = make_netcdf_bytes(
        TEMPERATURE, list_days_in_month(OCTOBER)[:1], [0], [100], np.full((1, 1, 1), -1)
    )
    # The extraneous and truncated files are synthetic test data.
    (data_dir / "old").mkdir()
    for ignored_path in (
        f"old/{TEMPERATURE}.nc",
        f"{TEMPERATURE}.nc.tmp",
        f"{TEMPERATURE}.a.NC",
    ):
        (data_dir / ignored_path).write_bytes(b"stray")
    (data_dir / f"{TEMPERATURE}.a.nc").write_bytes(part_bytes[:-1])
    load = MonthlyLoad(
        warehouse, FileStore(spark, str(tmp_path / "the store")), SETTINGS
    )
    outcome = load.run(RUN_DATE, run_id="november")
    assert (outcome.status, outcome.failed_checks, outcome.table_rows) == (
        "rejected",
        0,
        0,
    )
    assert f"{TEMPERATURE}.a.nc is unreadable" in outcome.problem

    (data_dir / f"{TEMPERATURE}.a.nc").write_bytes(part_bytes)
    assert load.run(RUN_DATE, run_id="november").inserted_rows == OCTOBER_CELLS
    assert collect_sorted_tuples(warehouse.facts.read(), TEMPERATURE)[:2] == [
        (-1,),
        (5,),
    ]


@pytest.mark.parametrize(
    ("when", "status", "table_rows"),
    [("before_insert", "rejected", 0), ("after_insert", "failed", OCTOBER_CELLS)],
)
def test_failed_custom_check_aborts_run(spark, warehouse, when, status, table_rows):
    day_count_query = (
        "SELECT count(DISTINCT time0) FROM {staged} WHERE time0 >= :month_start"
    )
    checks = [
        CustomCheck(
            "days",
            day_count_query,
            lambda row, context: row[0] == context["days_in_month"],
        ),
        CustomCheck(
            "no_row", "SELECT 1 FROM {facts} WHERE lat > 5", lambda row, context: True
        ),
        CustomCheck(
            "unreached", "SELECT raise_error('ran')", first_value_is(operator.eq, 1)
        ),
    ]
    settings = replace(SETTINGS, **{when: checks})
    outcome = MonthlyLoad(warehouse, archive(spark, make_month_slices()), settings).run(
        RUN_DATE
    )
    assert (outcome.status, outcome.table_rows) == (status, table_rows)
    assert "no_row" in outcome.problem and checks[1].query in outcome.problem
    log_rows = collect_sorted_tuples(
        warehouse.read("logs/caller_checks"), "outcome", "actual"
    )
    assert log_rows == [("failed", None), ("passed", 31), ("skipped", None)]


def test_backfill_scans_existing_fact_table_once(spark, warehouse, monkeypatch):
    markers = [(f"2020/{month}/main.nc", 0, START) for month in (10, 11)]
    slices_df = slices(
        spark, make_month_slices() + make_month_slices(FileMonth(2020, 11))
    )
    publisher = SliceArchive(
        make_dataframe(spark, SOURCE_OBJECTS.schema, markers), slices_df
    )
    warehouse.facts.adopt(facts(spark, [(START, 5, 100)]))
    monkeypatch.setattr(warehouse.facts, "read", Mock(wraps=warehouse.facts.read))
    MonthlyLoad(warehouse, publisher, SETTINGS).catch_up(RUN_DATE, date(2021, 1, 1))
    assert sum(not call.args for call in warehouse.facts.read.call_args_list) == 1
    log_df = warehouse.read("logs/fact_checks").filter(
        "check_name IN ('max_lat', 'row_count')"
    )
    assert collect_sorted_tuples(log_df, "actual") == [
        (5,),
        (5,),
        (1 + 31 * 4,),
        (1 + 61 * 4,),
    ]
