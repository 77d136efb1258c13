"""Tests comparing shared operators with brute-force results across tile and block boundaries."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from datetime import datetime
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotach.functions.times import HOUR
from isotach.model import (
    CELL_KEY,
    FACT_KEY,
    LOAD_BOX,
    SPEED_100M,
    TEMPERATURE,
    VARIABLES,
)
from isotach.operators import grid, keys, periods, readings, series
from isotach.operators.deliveries import KEEP_FIRST, KEEP_LATEST
from isotach.operators.neighbours import (
    NEIGHBOUR_OFFSETS,
    gather_neighbours,
    join_within_distance,
)
from isotach.operators.ranks import compute_order_statistics
from isotach.quality.hour_gaps import find_hour_gaps
from tests.builders import (
    INF,
    NAN,
    START,
    cube_to_fact_rows,
    make_deliveries_df,
    facts,
    make_dataframe,
    hour,
    slices,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("spread_out")

SERIES_SCHEMA = "ts timestamp_ntz, lat double, lon double, x double"
BLOCK_BOUNDARY = datetime(1970, 1, 1) + 144 * series.BLOCK_DURATION


def test_flatten_filters_to_inclusive_bounding_box(spark):
    lats = [10.125, 10.0, NAN, -50.0, -50.125]
    lons = [99.875, 100.0, None, 150.0, 150.125]
    cells_df = grid.flatten(
        slices(spark, [(2020, 9, "v", START, lats, lons, range(25))]), LOAD_BOX
    )
    expected = [(-50, 100, 16), (-50, 150, 18), (10, 100, 6), (10, 150, 8)]
    assert collect_sorted_tuples(cells_df, "lat", "lon", "reading") == expected


def test_flatten_skips_malformed_slices_and_nulls_missing_values(spark):
    slice_header = (2020, 9, "v", START, [0.0], [1.0, 2.0, 3.0])
    rows = [
        (*slice_header, cells) for cells in (None, [1, 2], [1, 2, 3, 4], [NAN, -INF, 5])
    ]
    actual = collect_sorted_tuples(grid.flatten(slices(spark, rows)), "lon", "reading")
    assert actual == [(1, None), (2, None), (3, 5)]


def test_pack_tiles_round_trips_values(spark):
    cube = np.random.default_rng(1).choice([NAN, 1.5, 2.5, 7], (2, 11, 10))
    rows = cube_to_fact_rows(SPEED_100M, cube, (-0.5, -0.25))
    off_grid_row = {"ts": START, "lat": 0.01, "lon": 0.0, SPEED_100M: 3}
    tiles = grid.pack_tiles(facts(spark, [*rows, off_grid_row]), SPEED_100M).collect()
    unpacked = [
        (tile.ts, tile.tile_lat + index // 8 / 8, tile.tile_lon + index % 8 / 8, value)
        for tile in tiles
        for index, value in enumerate(tile.cells)
        if value is not None
    ]
    expected = [tuple(row.values()) for row in rows if not np.isnan(row[SPEED_100M])]
    assert sorted(unpacked) == sorted(expected)
    assert sum(tile.value_count for tile in tiles) == len(expected)


@pytest.mark.parametrize("stored_apart", [False, True])
def test_pivot_matches_inner_join_of_per_variable_tables(spark, stored_apart):
    rng = random.Random(2)
    rows = [
        (name, 0.0, float(lon), hour(n), rng.choice([None, 1, 2, 3]), START)
        for name, lon, n in itertools.product(VARIABLES, range(5), range(6))
        for _ in range(rng.choices([0, 1, 3], [1, 12, 3])[0])
    ]
    staged_df = make_deliveries_df(spark, rows)
    variable_dfs = [
        staged_df.filter(staged_df.var_name == name).select(
            *CELL_KEY, staged_df.reading.alias(name)
        )
        for name in VARIABLES
    ]
    joined_df = reduce(
        lambda left, right: left.join(right, list(CELL_KEY)), variable_dfs
    )
    expected = collect_sorted_tuples(joined_df.groupBy(*CELL_KEY).min(*VARIABLES))
    assert 0 < len(expected) < 30
    assert (
        collect_sorted_tuples(
            readings.pivot_complete_cells(staged_df, stored_apart=stored_apart)
        )
        == expected
    )


def test_valid_and_invalid_readings_cover_all_rows(spark):
    rows = [
        (TEMPERATURE, 0, 0, START, NAN, START),
        (TEMPERATURE, NAN, 0, START, 1, START),
        (TEMPERATURE, 0, None, START, 1, START),
        (TEMPERATURE, 0, 0, None, 1, START),
        (f" {TEMPERATURE}", 0, 0, START, 1, START),
    ]
    staged_df = make_deliveries_df(spark, rows)
    assert collect_sorted_tuples(
        readings.filter_valid_readings(staged_df), "reading"
    ) == [(None,)]
    reasons = [
        row.reason for row in readings.filter_invalid_readings(staged_df).collect()
    ]
    assert reasons == ["null_key"] * 3 + ["unknown_variable"]


@pytest.mark.parametrize(
    ("rule", "choose"),
    [
        (
            KEEP_LATEST,
            lambda deliveries: max(
                [d for d in deliveries if d[1] is not None] or deliveries[:1]
            ),
        ),
        (
            KEEP_FIRST,
            lambda deliveries: min(
                deliveries, key=lambda d: (d[0], INF if d[1] is None else d[1])
            ),
        ),
    ],
    ids=["latest", "first"],
)
def test_delivery_deduplication_is_independent_of_batching(spark, rule, choose):
    candidates = list(itertools.product([hour(1), hour(2)], [None, -1.0, 2.0]))
    cells = list(itertools.product(candidates, repeat=3))
    rule = rule.only(TEMPERATURE)

    def make_batch(batch_index: int):
        deliveries = enumerate(cell[batch_index] for cell in cells)
        rows = [
            (TEMPERATURE, 0, lon, START, reading, delivered_at)
            for lon, (delivered_at, reading) in deliveries
        ]
        return rule.spread(make_deliveries_df(spark, rows))

    deduplicated_df = rule.settle(
        rule.settle(make_batch(0).union(make_batch(1)))
        .union(make_batch(2))
        .union(make_batch(0))
    )
    expected = [(lon, choose(deliveries)[1]) for lon, deliveries in enumerate(cells)]
    assert (
        collect_sorted_tuples(rule.readings(deduplicated_df), "lon", TEMPERATURE)
        == expected
    )


def test_deduplicate_by_key_keeps_whole_rows(spark):
    df = make_dataframe(
        spark, "k double, a int, b int", [(0.0, 2, 1), (-0.0, 1, 9), (None, 5, 5)] * 2
    )
    assert collect_sorted_tuples(keys.deduplicate_by_key(df, ["k"])) == [
        (None, 5, 5),
        (0, 1, 9),
    ]


@pytest.mark.parametrize(
    "rows", [[(1, 1), (1, 1)], [(1, None)]], ids=["repeated", "null"]
)
def test_rejects_duplicate_or_null_primary_key(spark, rows):
    keys.validate_primary_key(
        make_dataframe(spark, "a int, b int", [(1, 1), (1, 2)]), ["a", "b"]
    )
    with pytest.raises(keys.PrimaryKeyError, match="breaks the primary key"):
        keys.validate_primary_key(
            make_dataframe(spark, "a int, b int", rows), ["a", "b"]
        )


def test_salted_join_distributes_skewed_key_and_matches_plain_join(spark):
    hours_df = make_dataframe(
        spark, "k int, ts timestamp_ntz", [(n % 2, hour(n)) for n in range(40)]
    )
    users_df = make_dataframe(
        spark, "k int, user int", [(1, user) for user in range(60)] + [(3, 0)]
    )
    joined_df = keys.salted_join(hours_df, users_df, ["k"], users_per_salt=4)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        hours_df.join(users_df, "k")
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_balanced_spans_cover_each_timestamped_row_once(spark):
    timestamps = [(hour(24 * day + 23.99),) for day in (0, 0, 1, 2, 2, 2, 5, 9, 9)] + [
        (None,)
    ]
    df = make_dataframe(spark, "t timestamp_ntz", timestamps)
    spans = periods.split_into_balanced_spans(df, "t", 3)
    assert [span.row_count for span in spans] == [3, 3, 3]
    assert [df.filter(span.holds("t")).count() for span in spans] == [3, 3, 3]


def test_order_statistics_match_per_group_sort(spark):
    rng = random.Random(3)
    groups = {
        "ties": [(7.0, 1)] * 500 + [(8.0, 2)],
        "wide": [
            (rng.choice([-1, 1]) * 10 ** rng.uniform(-30, 30), 1) for _ in range(300)
        ],
        "weighted": [(rng.random(), rng.randint(1, 9)) for _ in range(100)],
        "single": [(0.0, 1)],
    }
    rows = [(name, *sample) for name, samples in groups.items() for sample in samples]
    df = make_dataframe(spark, "k string, x double, w int", rows)
    ranks = {"least": "1", "middle": "(n + 1) DIV 2", "greatest": "n"}
    actual_df = compute_order_statistics(df, ["k"], "x", ranks, weight="w")
    expected = []
    for name, samples in sorted(groups.items()):
        xs = sorted(x for x, weight in samples for _ in range(weight))
        expected.append((name, len(xs), xs[0], xs[(len(xs) - 1) // 2], xs[-1]))
    assert collect_sorted_tuples(actual_df, "k", "n", *ranks) == expected


def test_windows_span_block_boundaries(spark):
    values_by_ts = {hour(n / 2, BLOCK_BOUNDARY): n for n in range(-20, 20) if n % 7}
    df = make_dataframe(
        spark, SERIES_SCHEMA, [(ts, 0, 0, x) for ts, x in values_by_ts.items()]
    )
    window_columns = {
        "past": series.value_at_time_offset("x", -3 * HOUR),
        "ahead": series.value_at_time_offset("x", 2 * HOUR),
    }
    actual_df = series.with_window_columns(
        df, window_columns, before=3 * HOUR, after=2 * HOUR
    )
    expected = [
        (ts, values_by_ts.get(ts - 3 * HOUR), values_by_ts.get(ts + 2 * HOUR))
        for ts in sorted(values_by_ts)
    ]
    assert collect_sorted_tuples(actual_df, "ts", "past", "ahead") == expected


def test_sessions_can_span_multiple_blocks(spark):
    intervals = [(-9000, -8998), (-2, 2), (3, 7000), (7001, 7002), (90_000, 90_003)]
    timestamps = [
        hour(n, BLOCK_BOUNDARY) for start, end in intervals for n in range(start, end)
    ]
    df = make_dataframe(spark, SERIES_SCHEMA, [(ts, 0, 0, 1) for ts in timestamps])
    sessions_df = series.Sessionizer(totals={"x": F.sum}).of_rows(df, min_rows=3)
    assert collect_sorted_tuples(
        sessions_df, "start_ts", "end_ts", "row_count", "x"
    ) == [
        (
            hour(start, BLOCK_BOUNDARY),
            hour(end - 1, BLOCK_BOUNDARY),
            end - start,
            end - start,
        )
        for start, end in intervals
        if end - start >= 3
    ]


def test_finds_gaps_at_every_position_in_hour_bitmask(spark):
    rng = random.Random(17)
    epoch = datetime(1970, 1, 1)
    hours = [*range(-300, 300), *range(200_000, 200_200)]
    hours_by_lon = {
        lon: [n for n in hours if rng.random() < lon / 10] for lon in (1, 5, 8)
    }
    rows = [
        (hour(n, epoch), 0, lon) for lon in hours_by_lon for n in hours_by_lon[lon]
    ] + [(hour(0.5), 0, 1)]
    observed_hours = set().union(*hours_by_lon.values())
    assert collect_sorted_tuples(
        find_hour_gaps(make_dataframe(spark, SERIES_SCHEMA, rows)).drop("lat")
    ) == [
        (
            lon,
            hour(a + 1, epoch),
            hour(b - 1, epoch),
            b - a - 1,
            sum(a < n < b for n in observed_hours),
        )
        for lon in hours_by_lon
        for a, b in itertools.pairwise(hours_by_lon[lon])
        if b - a > 1
    ]


def make_tile_boundary_cells() -> dict[tuple, float]:
    """Return values around a corner shared by four tiles, with gaps and an off-grid point."""
    rng = random.Random(4)
    points = [(i / 8, 120 + j / 8) for i in range(-4, 4) for j in range(-4, 4)] + [
        (0.0625, 120)
    ]
    cells = itertools.product([hour(0), hour(1)], points)
    return {(ts, *point): rng.random() for ts, point in cells if rng.random() < 0.8}


def test_gathers_neighbours_across_tile_boundaries(spark):
    cells = make_tile_boundary_cells()
    df = make_dataframe(spark, SERIES_SCHEMA, [(*key, x) for key, x in cells.items()])
    actual_df = gather_neighbours(df, ["x"], NEIGHBOUR_OFFSETS)
    offsets = NEIGHBOUR_OFFSETS.values()
    expected = [
        (ts, lat, lon, *(cells.get((ts, lat + n / 8, lon + e / 8)) for n, e in offsets))
        for ts, lat, lon in sorted(cells)
    ]
    assert (
        collect_sorted_tuples(
            actual_df, *FACT_KEY, *(f"x_{direction}" for direction in NEIGHBOUR_OFFSETS)
        )
        == expected
    )


def test_join_within_distance_matches_brute_force(spark):
    points_by_ts = defaultdict(list)
    for ts, *point in make_tile_boundary_cells():
        points_by_ts[ts].append(point)
    df = make_dataframe(spark, SERIES_SCHEMA, make_tile_boundary_cells())
    actual_df = join_within_distance(df, df, 0.25, on=["ts"])
    assert collect_sorted_tuples(
        actual_df, "ts", "lat_a", "lon_a", "lat_b", "lon_b"
    ) == sorted(
        (ts, *a, *b)
        for ts, points in points_by_ts.items()
        for a, b in itertools.product(points, repeat=2)
        if max(abs(a[0] - b[0]), abs(a[1] - b[1])) <= 0.25
    )
