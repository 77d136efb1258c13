"""Test storms, low tracks and gap filling, with flood fill and a direct solver as references."""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime

import numpy as np
import pytest

from isotach.analytics.gap_fill import fill_spatial_gaps
from isotach.analytics.weather_systems import track_pressure_lows, detect_storms
from isotach.model import FACT_KEY, PRESSURE, SPEED_100M, TEMPERATURE
from isotach.operators.components import connected_components, relabel
from isotach.sources.tables import WEATHER_FACTS
from tests.builders import (
    INF,
    NAN,
    cube_to_fact_rows,
    facts,
    make_dataframe,
    hour,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("spread_out")


def flood_fill(nodes: Iterable, get_neighbours: Callable) -> Iterator[list]:
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = unvisited.intersection(get_neighbours(node))
            unvisited -= neighbours
            component += neighbours
        yield sorted(component)


def on_map(cell: tuple) -> list[tuple]:
    ts, lat, lon = cell
    return [
        (ts, lat + dy / 8, lon + dx / 8)
        for dy, dx in [(1, 0), (-1, 0), (0, 1), (0, -1)]
    ]


def on_map_or_in_time(cell: tuple) -> list[tuple]:
    return on_map(cell) + [(hour(step, cell[0]), *cell[1:]) for step in (-1, 1)]


def collect_values_by_key(facts_df, measure: str) -> dict[tuple, float | None]:
    rows = facts_df.select(*FACT_KEY, measure).collect()
    return {
        tuple(key): x if x is not None and math.isfinite(x) else None
        for *key, x in rows
    }


def assert_storms_match_reference(facts_df) -> None:
    speeds = collect_values_by_key(facts_df, SPEED_100M)
    storm_cells = [
        cell for cell, speed in speeds.items() if speed is not None and speed >= 12
    ]
    expected = []
    for cells in flood_fill(storm_cells, on_map_or_in_time):
        points = {cell[1:] for cell in cells}
        peak_speed = max(map(speeds.get, cells))
        expected.append((*cells[0], cells[-1][0], len(cells), len(points), peak_speed))
    assert collect_sorted_tuples(detect_storms(facts_df)) == sorted(expected)


def assert_holes_are_filled(facts_df, **options) -> None:
    temps = collect_values_by_key(facts_df, TEMPERATURE)
    actual = {
        tuple(row[:3]): row for row in fill_spatial_gaps(facts_df, **options).collect()
    }
    missing_cells = [cell for cell, temp in temps.items() if temp is None]
    assert sorted(actual) == sorted(missing_cells)
    for patch in flood_fill(missing_cells, on_map):
        index_by_cell = {cell: i for i, cell in enumerate(patch)}
        matrix = np.zeros((len(patch), len(patch)))
        rhs = np.zeros(len(patch))
        for cell, i in index_by_cell.items():
            for neighbour in filter(temps.__contains__, on_map(cell)):
                matrix[i, i] += 1
                if neighbour in index_by_cell:
                    matrix[i, index_by_cell[neighbour]] = -1
                else:
                    rhs[i] += temps[neighbour]
        filled_temps = [actual[cell].filled_temp for cell in patch]
        if matrix.sum():
            assert filled_temps == pytest.approx(
                np.linalg.solve(matrix, rhs).tolist(), rel=1e-6
            )
        else:
            assert set(filled_temps) == {None}
        assert {actual[cell].patch_size for cell in patch} == {len(patch)}


def test_connected_components_contracts_graph_too_large_for_one_task(spark):
    rng = random.Random(7)
    chain = rng.sample(range(400), 400)
    edges = [*itertools.pairwise(chain), *((400, leaf) for leaf in range(400, 600))]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(150)]
    labels_df = connected_components(
        make_dataframe(spark, "a int, b int", edges), edges_per_task=60
    )
    nodes_df = make_dataframe(
        spark, "node int, label_of int", [(node, node) for node in range(900)]
    )
    components_df = (
        relabel(nodes_df, "label_of", labels_df)
        .groupBy("label_of")
        .agg({"node": "collect_list"})
    )
    actual = [sorted(members) for _, members in components_df.collect()]

    def get_neighbours(node: int) -> list[int]:
        return [a + b - node for a, b in edges if node in (a, b)]

    assert sorted(actual) == sorted(flood_fill(range(900), get_neighbours))


def test_storms_merge_across_space_and_time_blocks(spark):
    cube = np.random.default_rng(8).choice(
        [5, 5, 11.75, NAN, INF, 12, 13, 20], (12, 10, 10)
    )
    assert_storms_match_reference(
        facts(
            spark,
            cube_to_fact_rows(
                SPEED_100M, cube, (-0.625, 119.375), datetime(1969, 12, 31, 18)
            ),
        )
    )


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_storms_and_gap_fill_match_reference_on_sample_datasets(spark, data_dirs, data):
    facts_df = WEATHER_FACTS.read(spark, data_dirs[data])
    assert_storms_match_reference(facts_df)
    assert_holes_are_filled(facts_df)


def test_gaps_spanning_blocks_are_filled_only_with_known_neighbours(spark):
    rng = np.random.default_rng(9)
    cube = np.where(
        rng.random((3, 12, 12)) < 0.6, NAN, rng.uniform(250, 300, (3, 12, 12))
    )
    cube[2] = INF
    rows = [
        row
        for row in cube_to_fact_rows(TEMPERATURE, cube, (-0.75, 119.25))
        if rng.random() < 0.9
    ]
    assert_holes_are_filled(facts(spark, rows))


def test_gap_too_large_for_one_task_is_solved_per_tile(spark):
    cube = np.random.default_rng(10).uniform(250, 300, (1, 5, 40))
    cube[0, 1:4, 1:] = NAN
    assert_holes_are_filled(
        facts(spark, cube_to_fact_rows(TEMPERATURE, cube, (0, 118))), tile_points=9
    )


def test_pressure_low_is_tracked_across_tiles_until_max_step_is_exceeded(spark):
    lon_indices = [1, 3, 5, 6, 9, 10]
    cube = np.full((len(lon_indices), 3, 12), 101_000)
    cube[range(len(lon_indices)), 1, lon_indices] = 99_000
    tracks_df = track_pressure_lows(
        facts(spark, cube_to_fact_rows(PRESSURE, cube, (-0.125, 119.5)))
    )
    first_track = [(hour(n), hour(0), n + 1, 4) for n in range(4)]
    second_track = [(hour(4 + n), hour(4), n + 1, 2) for n in range(2)]
    assert (
        collect_sorted_tuples(tracks_df, "ts", "start_ts", "step_no", "track_length")
        == first_track + second_track
    )
