"""Edge-case tests for column expressions."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from isotach import model
from isotach.functions import geo, times, values
from isotach.functions.literals import literal
from isotach.functions.wind import wind_direction, wind_speed, with_derived_wind
from isotach.model import Box, FileMonth, StorageRange
from tests.builders import INF, NAN, facts, make_dataframe


def evaluate_column(spark, schema, rows, column) -> list:
    return [
        value
        for (value,) in make_dataframe(spark, schema, rows).select(column).collect()
    ]


def test_wind_direction_follows_meteorological_convention(spark):
    rows = [
        (0, 0),
        (0, 1),
        (1, 0),
        (-1, 0),
        (0, -1),
        (-0.0, -1),
        (-0.0, -0.0),
        (3, 3),
        (None, 1),
    ]
    actual = evaluate_column(spark, "u float, v float", rows, wind_direction("u", "v"))
    assert actual == [180, 180, 270, 90, 360, 360, 180, 225, None]


def test_wind_speed_is_computed_in_double_precision(spark):
    rows = [(3, -4), (2.0**100, 0), (1, None)]
    assert evaluate_column(spark, "u float, v float", rows, wind_speed("u", "v")) == [
        5,
        2.0**100,
        None,
    ]


def test_derived_wind_uses_components_at_same_height(spark):
    row = {model.U_10M: 3, model.V_10M: 4, model.U_100M: -7, model.SPEED_100M: 99}
    derived_df = with_derived_wind(facts(spark, [row])).select(*model.DERIVED_WIND)
    assert {dtype for _, dtype in derived_df.dtypes} == {"float"}
    assert tuple(derived_df.first()) == (5, pytest.approx(216.8699), None, None)


def test_null_nan_and_infinities_are_missing(spark):
    rows = [(None,), (NAN,), (INF,), (-INF,), (0,), (1e300,)]
    assert evaluate_column(spark, "x double", rows, values.null_if_missing("x")) == [
        None
    ] * 4 + [0, 1e300]


def test_plausible_range_bounds_are_inclusive(spark):
    rows = [(169.75,), (170,), (340,), (340.25,), (NAN,)]
    actual = evaluate_column(
        spark, "t float", rows, values.is_plausible("t", model.TEMPERATURE)
    )
    assert actual == [False, True, True, False, False]


def test_sorted_array_median(spark):
    rows = [([],), ([4],), ([1, 2],), ([1, 2, 9],), ([1, 2, 4, 9],)]
    assert evaluate_column(
        spark, "a array<double>", rows, values.sorted_array_median("a")
    ) == [None, 4, 1.5, 2, 3]


def test_storage_range_excludes_last_second_unless_seamless(spark):
    rows = [
        (datetime(1948, 12, 31, 23, 59, 59),),
        (datetime(1987, 12, 31, 23, 59, 58, 999_999),),
        (datetime(1987, 12, 31, 23, 59, 59),),
        (datetime(1988, 1, 1),),
        (datetime(2030, 1, 1),),
        (None,),
    ]
    seamless_ranges = [StorageRange.of_years(1949, 1987, seamless=True)]
    default_labels = evaluate_column(
        spark, "ts timestamp_ntz", rows, times.storage_range("ts")
    )
    seamless_labels = evaluate_column(
        spark, "ts timestamp_ntz", rows, times.storage_range("ts", seamless_ranges)
    )
    assert default_labels == [None, "1949_1987", None, "1988_1995", None, None]
    assert seamless_labels == [None, "1949_1987", "1949_1987", None, None, None]


def test_timestamp_arithmetic_is_exact_before_epoch_and_across_dst(spark):
    # The second timestamp falls in a DST gap in the test session's time zone.
    timestamps = [
        datetime(1900, 1, 1, 5),
        datetime(2020, 10, 4, 2),
        datetime(9999, 1, 1, 0, 0, 0, 1),
    ]
    rows = [(timestamp,) for timestamp in timestamps]
    expected_micros = [
        (timestamp - datetime(1970, 1, 1)) // times.MICROSECOND
        for timestamp in timestamps
    ]
    assert (
        evaluate_column(spark, "t timestamp_ntz", rows, times.epoch_micros("t"))
        == expected_micros
    )
    assert evaluate_column(
        spark, "t timestamp_ntz", rows, times.is_whole_hour("t")
    ) == [True, True, False]


def test_sql_literals_round_trip(spark):
    constants = [
        None,
        "it's a \\n",
        -3,
        0.1,
        1e-20,
        -INF,
        date.min,
        datetime(2020, 10, 4, 2),
    ]
    assert (
        list(spark.range(1).selectExpr(*map(literal, constants)).first()) == constants
    )
    with pytest.raises(TypeError):
        literal([1])


def test_round_to_grid_rounds_ties_toward_positive_infinity(spark):
    rows = [(0.0625,), (-0.0625,), (-0.07,), (100.06,)]
    rounded_col = geo.round_to_grid("x", 0.125)
    assert evaluate_column(spark, "x double", rows, rounded_col) == [
        0.125,
        0,
        -0.125,
        100,
    ]


def test_great_circle_distance_across_antimeridian_and_pole(spark):
    rows = [(0, 179.5, 0, -179.5), (89.5, 0, 89.5, 180), (10, 20, -10, -160)]
    degrees_col = geo.great_circle_metres("a", "b", "c", "d") / F.lit(
        math.radians(geo.EARTH_RADIUS_M)
    )
    degrees = evaluate_column(
        spark, "a double, b double, c double, d double", rows, degrees_col
    )
    assert degrees == pytest.approx([1, 1, 180])


@pytest.mark.parametrize(
    ("run_date", "month"),
    [
        (date(2020, 11, 1), FileMonth(2020, 10)),
        (date(2021, 1, 1), FileMonth(2020, 12)),
        (date(2021, 3, 31), FileMonth(2021, 2)),
    ],
)
def test_run_date_maps_to_previous_calendar_month(run_date, month):
    assert FileMonth.loaded_on(run_date) == month


@pytest.mark.parametrize("edges", [(1, 0, 0, 1), (0, 1, 1, 0), (NAN, 1, 0, 1)])
def test_bounding_box_rejects_invalid_bounds(edges):
    with pytest.raises(ValueError, match="minimum above"):
        Box(*edges)
