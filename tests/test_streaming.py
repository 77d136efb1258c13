"""Check that streaming jobs produce consistent tables across restarts and late-arriving data."""

from __future__ import annotations

import itertools
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from isotach.cli import jobs
from isotach.model import TEMPERATURE, U_100M, V_100M, VARIABLES
from isotach.plans.live import STREAM_JOBS, follow_inbox
from isotach.plans.sql import load_statements
from isotach.sources.listing import MONTH_OBJECTS
from isotach.streaming.job import StreamJob
from isotach.streaming.loads import FactLoad, SliceStaging
from isotach.streaming.monitors import DailyQuality, LatestConditions, MonthReadiness
from isotach.streaming.replay import replay
from isotach.streaming.weather import DailyClose, StrongWindEpisodes, TemperatureAlerts
from tests.builders import (
    START,
    make_arrow_table,
    make_deliveries_df,
    facts,
    hour,
    collect_sorted_tuples,
    make_cell_deliveries,
)


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def send(inbox: Path) -> Callable[[StreamJob, list], None]:
    """Return a function that atomically writes rows to a new file in the inbox."""
    file_counter = itertools.count()

    def write(job: StreamJob, rows: list) -> None:
        pq.write_table(make_arrow_table(job.schema, rows), inbox / "_incoming")
        (inbox / "_incoming").rename(inbox / f"{next(file_counter)}.parquet")

    return write


@pytest.fixture
def deliver(inbox: Path, send: Callable) -> Callable[[StreamJob, list], None]:
    """Return a function that sends rows and resumes the job from its checkpoint to process them."""

    def send_and_drain(job: StreamJob, rows: list) -> None:
        send(job, rows)
        job.drain(str(inbox))

    return send_and_drain


def test_month_is_reported_ready_once_when_last_object_arrives(warehouse, deliver):
    job = MonthReadiness(warehouse)
    objects = [(f"2020/12/{name}", 10, hour(n)) for n, name in enumerate(MONTH_OBJECTS)]
    deliver(job, [*objects[1:], (objects[0][0], 0, START)])
    assert job.result().isEmpty()
    deliver(job, objects[:1])
    deliver(job, objects)
    assert collect_sorted_tuples(
        job.result(), "file_month", "ready_at", "total_bytes"
    ) == [(12, hour(8), 90)]


def test_redelivered_slice_is_deduplicated_by_cell(warehouse, deliver):
    job = SliceStaging(warehouse)
    tile = (2020, 9, TEMPERATURE, START, [0.0], [100.0, 101.0, 102.0])
    deliver(job, [(*tile, [5, None, None]), (*tile, [1])])
    deliver(job, [(*tile, [6, 2, None])])
    assert collect_sorted_tuples(job.cells.read(), "lon", "reading") == [
        (100, 5),
        (101, 2),
        (102, None),
    ]
    assert collect_sorted_tuples(job.malformed.read(), "cells") == [([1],)]


def test_only_incomplete_cells_are_retained_in_state(warehouse, deliver):
    job = FactLoad(warehouse)
    deliver(job, make_cell_deliveries(START, hour(30), 1, VARIABLES[1:]))
    assert (job.waiting.read().count(), job.result().count()) == (1, 0)
    deliver(job, make_cell_deliveries(START, hour(900), 2))
    deliver(job, make_cell_deliveries(START, hour(901), 3, VARIABLES[:2]))
    assert collect_sorted_tuples(job.result(), *VARIABLES[:2], "completed_at") == [
        (2, 1, hour(900))
    ]
    assert job.waiting.read().isEmpty()


def test_late_cell_merges_two_episodes_across_days(warehouse, deliver):
    job = StrongWindEpisodes(warehouse)
    monday = hour(6 * 24)

    def make_strong_wind_rows(offset_hours: int, loaded_at) -> list:
        return make_cell_deliveries(
            hour(offset_hours, monday), loaded_at, 20, [U_100M, V_100M]
        )

    deliver(
        job,
        [*make_strong_wind_rows(-6, hour(200)), *make_strong_wind_rows(6, hour(200))],
    )
    assert job.result().count() == 2
    deliver(job, make_strong_wind_rows(0, hour(2000)))
    episodes = collect_sorted_tuples(
        job.result(), "start_time", "end_time", "cell_count"
    )
    assert episodes == [(hour(-6, monday), hour(6, monday), 3)]


def test_late_rows_do_not_change_closed_day_mean_or_files(warehouse, deliver):
    job = DailyClose(warehouse)
    deliver(
        job,
        [
            row
            for load_hour in (30, 71.99)
            for row in make_cell_deliveries(START, hour(load_hour), load_hour // 1)
        ],
    )
    files_before = job.means.read().inputFiles()
    deliver(job, make_cell_deliveries(START, hour(72), 5))
    assert (
        collect_sorted_tuples(job.result(), "value_count", "mean_value", "late_rows")
        == [(1, 71, 1)] * 8
    )
    assert (job.late_rows.read().count(), job.means.read().inputFiles()) == (
        8,
        files_before,
    )


def test_far_future_load_time_does_not_close_day(warehouse, deliver):
    job = DailyClose(warehouse)
    deliver(job, make_cell_deliveries(START, hour(50_000), 9, [TEMPERATURE]))
    deliver(job, make_cell_deliveries(START, hour(30), 5, [TEMPERATURE]))
    assert collect_sorted_tuples(
        job.result(), "value_count", "mean_value", "late_rows"
    ) == [(1, 5, 1)]


def test_replay_ingests_rows_added_to_archive(spark, warehouse):
    job = DailyQuality(warehouse)
    initial_rows = make_cell_deliveries(START, hour(30), 1, [TEMPERATURE])
    extended_rows = [
        *initial_rows,
        *initial_rows,
        *make_cell_deliveries(START, hour(60), 2, [TEMPERATURE]),
    ]
    for archive in (initial_rows, extended_rows, extended_rows):
        metrics_df = replay(job, make_deliveries_df(spark, archive), "loaded_at")
        assert collect_sorted_tuples(metrics_df, "row_count") == [(len(archive),)]


def test_latest_conditions_rewrites_only_affected_tile(warehouse, deliver):
    job = LatestConditions(warehouse)
    deliver(job, [(TEMPERATURE, lat, 100, START, 1, hour(30)) for lat in (0, 1, 50)])
    files_before = set(job.result().inputFiles())
    deliver(job, [(TEMPERATURE, 0, 100, hour(1), 2, hour(31))])
    assert collect_sorted_tuples(job.result(), "lat", "reading") == [
        (0, 2),
        (1, 1),
        (50, 1),
    ]
    assert len(files_before & set(job.result().inputFiles())) == 1


def test_alert_is_raised_once_using_warehouse_normals(spark, warehouse, deliver):
    history = [
        {"ts": hour(n), "lat": 0, "lon": 100, TEMPERATURE: 280 + n % 2}
        for n in range(20)
    ]
    warehouse.facts.adopt(facts(spark, history))
    job = TemperatureAlerts(warehouse)
    for load_hour, reading in [(30, 281), (31, 300), (32, 200)]:
        deliver(job, make_cell_deliveries(START, hour(load_hour), reading))
    assert collect_sorted_tuples(job.result(), "reading", "loaded_at") == [
        (300, hour(31))
    ]


def test_running_job_processes_files_as_they_arrive(warehouse, inbox, send):
    job = LatestConditions(warehouse)
    query = job.start(str(inbox), every=timedelta(milliseconds=200), files_per_batch=1)
    try:
        for event_hour, load_hour in [(5, 30), (4, 40), (900, 50)]:
            send(
                job,
                make_cell_deliveries(
                    hour(event_hour), hour(load_hour), event_hour, [TEMPERATURE]
                ),
            )
            query.processAllAvailable()
            assert collect_sorted_tuples(job.result(), "reading") == [(5,)]
    finally:
        query.stop()


def test_scheduler_can_start_stream_by_name(spark, warehouse, inbox, send):
    for expected in (8, 16):
        send(DailyQuality(warehouse), make_cell_deliveries(START, hour(30)))
        metrics_df = follow_inbox(spark, "daily_quality", str(inbox), warehouse.root)
        assert sum(row.row_count for row in metrics_df.collect()) == expected
    with pytest.raises(ValueError, match="daily_quality"):
        follow_inbox(spark, "hourly_quality", str(inbox), warehouse.root)
