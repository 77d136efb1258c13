"""Synthetic input tables that cover the edge cases jobs are most likely to mishandle.

The data includes nulls, NaNs, infinities, ties, duplicates, invalid timestamps, a hot key with a
third of the staged rows, and coordinates and times on both sides of tile and block boundaries.
Values are multiples of 0.25, so sums are exact in any order and ties are unaffected by rounding.
"""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from isotach import model
from isotach.model import GRID_STEP, MEASURES, VARIABLES
from isotach.sources import tables
from tests.builders import INF, NAN, make_arrow_table, hour

MISSING_VALUES = (None, NAN, INF, -INF)
DENSE_GRID_POINTS = [
    (i * GRID_STEP, 120 + j * GRID_STEP) for i in range(-2, 3) for j in range(-3, 3)
]
SCATTERED_POINTS = [
    (-50.0, 150.0),
    (10.0, 100.0),
    (-20.0, 110.0),
    (0.03125, 120.0625),
    (89.875, 179.875),
]

# Start date and length in days of each range of facts. Two ranges cross a 128-day block boundary.
TIME_RANGES = [
    (datetime(1948, 12, 31), 1),
    (datetime(1969, 12, 31), 2),
    (datetime(1987, 12, 31), 2),
    (datetime(1995, 12, 31), 1),
    (datetime(2000, 2, 29), 1),
    (datetime(2014, 12, 31), 2),
    (datetime(2020, 6, 18), 2),
    (datetime(2020, 9, 30), 2),
]
EDGE_CASE_TIMESTAMPS = [
    datetime(1900, 1, 1),
    datetime(1949, 1, 1),
    datetime(1987, 12, 31, 23, 59, 58, 999_999),
    datetime(1995, 12, 31, 23, 59, 59),
    datetime(2029, 12, 31, 23, 59, 59),
    datetime(2020, 9, 30, 6, 0, 0, 1),
]
TYPICAL_VALUES = {model.PRESSURE: 101_000, model.TEMPERATURE: 275, model.DEW_POINT: 270}


def write_tables(output_dir: Path, empty: bool = False) -> Path:
    """Write all input tables to ``output_dir`` as Parquet, with no rows if ``empty`` is set."""
    generators = {
        tables.WEATHER_FACTS: _generate_facts,
        tables.STAGED_READINGS: _generate_readings,
        tables.GRID_SLICES: _generate_slices,
        tables.SOURCE_OBJECTS: _generate_objects,
        tables.CHECK_RULES: _generate_rules,
        tables.AREA_BOXES: _generate_areas,
        tables.WIND_SITES: _generate_sites,
        tables.TURBINE_CURVES: _generate_power_curves,
        tables.SITE_REQUESTS: _generate_requests,
    }
    for table, generate_rows in generators.items():
        rng = random.Random(table.name)
        rows = [] if empty else list(generate_rows(rng))
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(table.schema, rows), output_dir / f"{table.name}.parquet"
        )
    return output_dir


def _sample_rounded_gaussian(
    chance: random.Random, mean: float, stddev: float
) -> float:
    return round(4 * chance.gauss(mean, stddev)) / 4


def _generate_facts(chance: random.Random) -> Iterator[dict]:
    times = [hour(n, start) for start, days in TIME_RANGES for n in range(24 * days)]
    times += [
        hour(n, datetime(2020, 9, 30)) for n in (0.5, 3.5, 24.5)
    ] + EDGE_CASE_TIMESTAMPS[2:4]
    for (step, ts), (lat, lon) in itertools.product(
        enumerate(times), DENSE_GRID_POINTS + SCATTERED_POINTS
    ):
        if chance.random() < 0.015:
            continue
        wind_speed = 8 + 7 * math.sin(step / 5)
        row = {
            name: _sample_rounded_gaussian(chance, TYPICAL_VALUES.get(name, 0), 3)
            for name in VARIABLES
        }
        row[model.TEMPERATURE] += round(8 * math.sin(step / 4))
        row[model.SNOW_DENSITY] = (
            chance.choice([100, 100, 250, 49, 601]) if lat <= 0 else None
        )
        row[model.SPEED_100M] = abs(_sample_rounded_gaussian(chance, wind_speed, 1))
        row[model.SPEED_10M] = abs(
            _sample_rounded_gaussian(chance, 0.7 * wind_speed, 1)
        )
        row[model.DIRECTION_100M] = chance.randrange(25) * 15
        row[model.DIRECTION_10M] = chance.randrange(25) * 15
        if lon == 120 - 3 * GRID_STEP and (step + 5) % 24 < 12:
            row[model.U_10M], row[model.PRESSURE] = chance.choice([0.0, -0.0]), 110_000
        if (lat, lon) == DENSE_GRID_POINTS[-1]:
            row[model.SPEED_100M], row[model.TEMPERATURE] = 12, 280
        if chance.random() < 0.15:
            row[chance.choice(MEASURES)] = chance.choice([*MISSING_VALUES, -0.0, 400])
        yield {"ts": ts, "lat": lat or chance.choice([0.0, -0.0]), "lon": lon, **row}


def _generate_readings(chance: random.Random) -> list[tuple]:
    times = [hour(6 * n, datetime(2020, 9, 25)) for n in range(32)]
    rows = []
    for time0, (lat, lon), name in itertools.product(
        times + EDGE_CASE_TIMESTAMPS,
        [(0.0, 120.0), *SCATTERED_POINTS[:2], (20.0, 90.0)],
        VARIABLES,
    ):
        day = (time0 if time0 in times else chance.choice(times)).replace(hour=0)
        for _ in range(chance.choices([0, 1, 2, 4], [2, 70, 20, 8])[0]):
            reading = _sample_rounded_gaussian(chance, TYPICAL_VALUES.get(name, 0), 12)
            if chance.random() < 0.15:
                reading = chance.choice([*MISSING_VALUES, -0.0, 0.0, -999, 15])
            loaded_at = hour(chance.choices([31, 48, 72, 300], [8, 1, 1, 1])[0], day)
            rows.append(
                (
                    name,
                    lat or chance.choice([0.0, -0.0]),
                    lon,
                    time0,
                    reading,
                    loaded_at,
                )
            )
    for row, position in itertools.product(chance.sample(rows, 6), range(4)):
        invalid_values = [
            (row[0].upper(), f"{row[0]} ", ""),
            MISSING_VALUES,
            MISSING_VALUES,
            (None,),
        ][position]
        rows += 2 * [
            (*row[:position], chance.choice(invalid_values), *row[position + 1 :])
        ]
    hot_key = (model.U_100M, *SCATTERED_POINTS[0], times[20])
    hot_key_indices = range(len(rows) // 2)
    return rows + [
        (
            *hot_key,
            _sample_rounded_gaussian(chance, 15, 1),
            hour(31 + n % 60, times[20]),
        )
        for n in hot_key_indices
    ]


def _generate_slices(chance: random.Random) -> Iterator[tuple]:
    lats = [20.0, 10.0, NAN, *(-3.0 * n for n in range(17)), -50.0]
    lons = [None, *(100 + 2.5 * n for n in range(21)), 150.125]
    days_by_month = {(2020, 10): 31, (2020, 11): 2, (2020, 12): 28, (2021, 2): 1}
    for (year, month), name in itertools.product(days_by_month, VARIABLES):
        for day in range(days_by_month[year, month]):
            slice_key = (year, month, name, datetime(year, month, 1) + timedelta(day))
            cells = chance.choices(
                [*MISSING_VALUES, -0.0, *range(-20, 20)], k=len(lats) * len(lons)
            )
            yield *slice_key, lats, lons, cells
            if day < 2:
                yield *slice_key, [-0.0, 0.0, 10.0], [120.0, 100.0], [
                    -30,
                    None,
                    30,
                    NAN,
                    1,
                    2,
                ]
                yield *slice_key, [0.0], [120.0, 120.125], chance.choice(
                    [None, [], [1], [NAN, None]]
                )
                yield *slice_key, [], [120.0], []
    for month, name in [(10, "tide"), (13, VARIABLES[0]), (11, VARIABLES[1])]:
        yield from 2 * [
            (2020, month, name, datetime(2020, 12, 1), [0.0], [120.0], [7.0])
        ]


def _generate_objects(chance: random.Random) -> Iterator[tuple]:
    names = ["main.nc", *(f"data/{variable}.nc" for variable in VARIABLES)]
    months = [
        "1988/1",
        "1000/1",
        "2000/2",
        "2020/10",
        "2020/11",
        "2020/12",
        "2021/01",
        "2020/13",
    ]
    keys = [f"{month}/{name}" for month in months for name in names]
    keys += [f"2021/2/{name}" for name in names[1:]] + [
        f"1979/1/{name}" for name in names[:3]
    ]
    keys += [
        "2021/1/main.nc\n",
        " 2021/1/main.nc",
        "2021/1/main.NC",
        "2021/1/mainxnc",
        "",
        "a/b",
    ]
    keys += [
        "old/2021/1/main.nc",
        "2021/1/main.nc.tmp",
        "٢٠٢١/1/main.nc",
        "0999/1/main.nc",
    ]
    for key in keys:
        yield key, 0 if key == "2000/2/main.nc" else len(key), hour(
            chance.randrange(2000)
        )


def _generate_rules(chance: random.Random) -> Iterator[tuple]:
    rules = itertools.product(
        [model.TEMPERATURE, "tide", None],
        ["min", "max", "count", "MAX", None],
        ["lat", "reading", "time0", "loaded_at"],
        ["eq", "gt", "lt", "ge"],
    )
    for rule_id, rule in enumerate(rules):
        yield rule_id, f"gate {chance.randrange(150)}", *rule, chance.choice(
            [0, 10, -50, *MISSING_VALUES]
        )


def _generate_areas(_: random.Random) -> Iterator[tuple]:
    bounding_boxes = [
        (-50, 10, 100, 150),
        (-50, 10, 100, 150),
        (0, 0, 120, 120),
        (-0.125, 0.1, 119.875, 130),
        (-1e9, 1e9, -1e9, 1e9),
        (10, -50, 100, 150),
        (60, 70, 0, 10),
        *((-50, missing_value, 100, 150) for missing_value in MISSING_VALUES),
    ]
    return ((area_id, None, *bounds) for area_id, bounds in enumerate(bounding_boxes))


def _generate_sites(chance: random.Random) -> Iterator[tuple]:
    locations = [
        (0.0, 120.0),
        (0.0625, 120.0625),
        (-0.0625, 119.9375),
        (0.125, 120.03),
        (0.26, 120.3),
    ]
    locations += [
        (90.0, -10.0),
        (89.9, -179.9),
        (0.0, 480.0),
        (91.0, 120.0),
        (40.0, 40.0),
    ]
    locations += [(missing_value, 120.0) for missing_value in MISSING_VALUES]
    locations += [
        (chance.uniform(-0.1, 0.1), chance.uniform(119.9, 120.1)) for _ in range(25)
    ]
    for site_id, location in enumerate(locations):
        height = chance.choice([80, 100, 100, 100, 140, 140, 0, NAN, None])
        yield site_id, None, *location, height, chance.choice([1, 1, 1, 2, 3, 4, None])


def _generate_power_curves(_: random.Random) -> list[tuple]:
    typical_curve = [
        (1, 3, 0),
        (1, 3.5, 40),
        (1, 7.25, 900),
        (1, 9, NAN),
        (1, 12, 3000),
        (1, 14, 3000),
    ]
    return [*typical_curve, (1, INF, 1), (2, 12, 500), (3, 0, 0), (3, 100, 0)]


def _generate_requests(chance: random.Random) -> Iterator[tuple]:
    time_bounds = [hour(n, start) for start, _ in TIME_RANGES for n in (0, 5, 23.5, 24)]
    time_bounds += [None, None, None, *EDGE_CASE_TIMESTAMPS]
    for request_id in range(400):
        site_id = chance.choice([0, chance.randrange(45), chance.randrange(45), None])
        yield request_id, site_id, chance.choice(time_bounds), chance.choice(
            time_bounds
        )
