"""Check Weibull fits, variability modes, point selection and contours against NumPy references."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pytest

from isotach.analytics.analogs import find_analog_days
from isotach.analytics.contours import compute_wind_contours
from isotach.analytics.spacing import select_spaced_points
from isotach.analytics.variability import compute_variability_modes
from isotach.analytics.weibull import fit_weibull
from isotach.model import FACT_KEY, SPEED_100M
from isotach.sources.tables import WEATHER_FACTS
from tests.builders import (
    NAN,
    START,
    cube_to_fact_rows,
    facts,
    hour,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("spread_out")


def make_wind_df(spark, cube, origin=(-0.5, 119.5)):
    return facts(spark, cube_to_fact_rows(SPEED_100M, cube, origin))


def make_constant_wind_df(spark, field):
    """Repeat a wind field for 24 hours, the minimum required for a long-term mean."""
    return make_wind_df(spark, np.broadcast_to(field, (24, *np.shape(field))))


def collect_series_by_point(table) -> dict[tuple, dict]:
    series = defaultdict(dict)
    for ts, lat, lon, speed in table.select(*FACT_KEY, SPEED_100M).collect():
        if speed is not None and math.isfinite(speed):
            series[lat, lon][ts] = speed
    return series


def assert_weibull_is_most_likely(table) -> None:
    expected = []
    for point, series in sorted(collect_series_by_point(table).items()):
        x = np.array([speed for speed in series.values() if speed > 0])
        if len(x) >= 30 and x.max() >= 1.1 * x.min():
            logs, low, high = np.log(x / x.max()), 1e-4, 1e7
            for _ in range(80):
                k = math.sqrt(low * high)
                too_low = (
                    np.average(logs, weights=np.exp(k * logs)) - 1 / k < logs.mean()
                )
                low, high = (k, high) if too_low else (low, k)
            expected.append(
                (*point, len(x), k, x.max() * np.exp(k * logs).mean() ** (1 / k))
            )
    assert collect_sorted_tuples(fit_weibull(table)) == [
        pytest.approx(row, rel=1e-6) for row in expected
    ]


def assert_modes_are_eigenvectors(table, **options) -> None:
    series = collect_series_by_point(table)
    points = sorted(series)
    timestamps = sorted(set().union(*series.values()))
    actual = collect_sorted_tuples(compute_variability_modes(table, **options))
    if not points:
        assert not actual
        return
    x = np.array(
        [[series[point].get(ts, NAN) for point in points] for ts in timestamps]
    )
    x = np.nan_to_num(x - np.nanmean(x, axis=0))
    gram = x.T @ x
    eigenvalues = [
        value
        for value in np.linalg.eigvalsh(gram)[::-1][:3]
        if value > 1e-9 * gram.trace()
    ]
    assert [row[:3] for row in actual] == [
        (n + 1, *p) for n in range(len(eigenvalues)) for p in points
    ]
    modes = np.array([row[3:] for row in actual]).reshape(
        len(eigenvalues), len(points), 2
    )
    np.testing.assert_allclose(
        modes[..., 0] @ modes[..., 0].T, np.eye(len(eigenvalues)), atol=1e-4
    )
    for eigenvalue, (loadings, variance_ratios) in zip(
        eigenvalues, modes.transpose(0, 2, 1)
    ):
        assert variance_ratios == pytest.approx(eigenvalue / gram.trace(), rel=1e-4)
        assert (
            np.linalg.norm(gram @ loadings - eigenvalue * loadings)
            <= 0.002 * eigenvalue
        )
        assert loadings.sum() >= 0


def assert_selection_is_greedy(table, **options) -> None:
    series = collect_series_by_point(table)
    means = {
        p: np.mean(list(series[p].values())) for p in series if len(series[p]) >= 24
    }
    selected, expected = [], []
    for point in sorted(means, key=lambda p: (-means[p], p)):
        blockers = [
            other
            for other in selected
            if np.abs(np.subtract(point, other)).max() <= 0.25
        ]
        expected.append(
            (*point, not blockers, *(blockers[0] if blockers else (None, None)))
        )
        selected += [] if blockers else [point]
    assert collect_sorted_tuples(
        select_spaced_points(table, **options).drop("mean_speed")
    ) == sorted(expected)


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
@pytest.mark.parametrize(
    "check",
    [
        assert_weibull_is_most_likely,
        assert_modes_are_eigenvectors,
        assert_selection_is_greedy,
    ],
)
def test_matches_reference_on_sample_datasets(spark, data_dirs, check, data):
    check(WEATHER_FACTS.read(spark, data_dirs[data]))


@pytest.mark.parametrize(
    "few_points", [0, 100], ids=["as a large map", "as a small map"]
)
def test_weibull_fit_handles_edge_case_distributions(spark, monkeypatch, few_points):
    monkeypatch.setattr("isotach.analytics.weibull._FEW_POINTS", few_points)
    rng = np.random.default_rng(11)
    speed_series = [
        8 * rng.weibull(2, 400),
        rng.weibull(0.2, 400),
        10.0 ** rng.uniform(-30, 30, 400),
        [10] * 399 + [9],
        [1] * 399 + [500],
        [10] * 399 + [9.5],
        [0] * 371 + list(range(1, 30)),
    ]
    assert_weibull_is_most_likely(
        make_wind_df(spark, np.transpose(speed_series)[:, None, :])
    )


def test_modes_of_noise_converge_across_blocks_and_iterations(spark):
    rng = np.random.default_rng(12)
    cube = np.where(rng.random((60, 6, 7)) < 0.1, NAN, rng.normal(8, 2, (60, 6, 7)))
    assert_modes_are_eigenvectors(make_wind_df(spark, cube), block_size=16, width=8)


@pytest.mark.parametrize("spike", [3e5, 3e38])
def test_weak_modes_are_resolved_or_omitted_when_outlier_dominates(spark, spike):
    cube = np.random.default_rng(18).normal(8, 2, (200, 12, 14))
    cube[5, 5, 5] = spike
    assert_modes_are_eigenvectors(make_wind_df(spark, cube))


@pytest.mark.parametrize("swing", [0, 1], ids=["constant", "one pattern"])
def test_zero_variance_modes_are_omitted(spark, swing):
    cube = 5 + swing * np.arange(8).reshape(-1, 1, 1) * np.arange(6).reshape(2, 3)
    assert_modes_are_eigenvectors(make_wind_df(spark, cube))


def test_selection_resolves_chained_conflicts_across_tiles(spark):
    ramp = np.arange(40) + np.random.default_rng(13).integers(0, 2, (5, 40))
    assert_selection_is_greedy(make_constant_wind_df(spark, ramp), tile_degrees=1.5)


@pytest.mark.parametrize("era_days", [250, 8192])
def test_analog_days_match_brute_force_search(spark, era_days):
    rng = np.random.default_rng(14)
    days = rng.integers(0, 3, (900, 24)) + rng.integers(0, 12, (900, 1))
    days[100::7] = days[3]
    dates = [hour(24 * day).date() for day in range(len(days))]
    expected = []
    for day in range(1, len(days)):
        distances = np.sqrt(((days[:day] - days[day]) ** 2).mean(axis=1))
        for rank, analog_day in enumerate(np.argsort(distances, kind="stable")[:3], 1):
            expected.append(
                (dates[day], rank, dates[analog_day], distances[analog_day])
            )
    analogs_df = find_analog_days(
        make_wind_df(spark, days.reshape(-1, 1, 1)), era_days=era_days
    )
    assert collect_sorted_tuples(analogs_df.drop("lat", "lon")) == expected


def parse_wkt_rings(wkt: str) -> list[np.ndarray]:
    ring_texts = re.findall(r"\(([^()]+)\)", wkt)
    return [
        np.array([point.split() for point in text.split(",")], float)
        for text in ring_texts
    ]


def compute_planar_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return (x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def contains_point(rings: list[np.ndarray], lon: float, lat: float) -> bool:
    crossings = sum(
        (y0 > lat) != (y1 > lat) and lon < x0 + (lat - y0) * (x1 - x0) / (y1 - y0)
        for ring in rings
        for (x0, y0), (x1, y1) in zip(ring, ring[1:])
    )
    return crossings % 2 == 1


def test_contours_cover_grid_exactly_once_with_correct_class(spark):
    rng = np.random.default_rng(15)
    field = rng.integers(8, 22, (9, 9)) / 2
    polygons = compute_wind_contours(
        make_constant_wind_df(spark, field), tile_squares=5
    ).collect()
    polygon_rings = [parse_wkt_rings(polygon.wkt) for polygon in polygons]
    assert sum(
        compute_planar_area(ring) for rings in polygon_rings for ring in rings
    ) == pytest.approx(1)
    assert sum(polygon.area_km2 for polygon in polygons) == pytest.approx(
        111.195**2, rel=1e-4
    )
    for row, column in rng.uniform(0, 8, (200, 2)):
        (i, dy), (j, dx) = divmod(row, 1), divmod(column, 1)
        (sw, se), (nw, ne) = field[int(i) : int(i) + 2, int(j) : int(j) + 2]
        corner, max_offset, min_offset = (se, dx, dy) if dx > dy else (nw, dy, dx)
        speed = sw + max_offset * (corner - sw) + min_offset * (ne - corner)
        lon, lat = 119.5 + column / 8, row / 8 - 0.5
        (polygon,) = [
            p
            for p, rings in zip(polygons, polygon_rings)
            if contains_point(rings, lon, lat)
        ]
        assert (
            (polygon.min_speed or 0) - 1e-4 <= speed <= (polygon.max_speed or 99) + 1e-4
        )


def test_local_maximum_creates_hole_in_surrounding_polygon(spark):
    field = np.full((4, 4), 4.5)
    field[1, 1], field[3, 3] = 5.5, NAN
    polygons = (
        compute_wind_contours(make_constant_wind_df(spark, field))
        .orderBy("wind_class")
        .collect()
    )
    assert [(p.wind_class, p.hole_count) for p in polygons] == [(0, 1), (1, 0)]
    areas = [
        compute_planar_area(ring)
        for polygon in polygons
        for ring in parse_wkt_rings(polygon.wkt)
    ]
    assert sum(areas) == pytest.approx(8.5 / 64)


def test_isolated_points_have_no_contours(spark):
    rows = [
        {"ts": hour(n, START), "lat": 0, "lon": 100, SPEED_100M: 7} for n in range(24)
    ]
    assert compute_wind_contours(facts(spark, rows)).isEmpty()


def test_contours_cover_points_with_a_single_value(spark):
    rows = cube_to_fact_rows(SPEED_100M, np.full((1, 2, 2), 7.5), (0, 100))
    assert compute_wind_contours(facts(spark, rows)).count() == 1
