"""Fact table audits for implausible values, stale derived wind, stuck values and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach import model
from isotach.functions.times import HOUR, cal_month, cal_year, is_whole_hour
from isotach.functions.values import (
    is_plausible,
    select_complete_measures,
    select_measures,
    sorted_array_median,
    missing_as_null,
)
from isotach.functions.wind import wind_direction, wind_speed
from isotach.model import FACT_KEY, POINT_KEY
from isotach.operators.neighbours import NEIGHBOUR_OFFSETS, gather_neighbours
from isotach.operators.series import Sessionizer, point_time_window, with_window_columns

DEW_POINT_TOLERANCE = 0.5  # K
DERIVED_WIND_TOLERANCE = 0.001  # m/s or degrees

_RANGE_PROBLEMS = {
    "temperature_range": model.TEMPERATURE,
    "pressure_range": model.PRESSURE,
    "snow_range": model.SNOW_DENSITY,
    "speed_range": model.SPEED_100M,
    "direction_range": model.DIRECTION_100M,
}


def find_implausible_values(facts: DataFrame) -> DataFrame:
    """Return one row per fact and ``problem`` with its ``found_value``, ignoring missing values."""
    violations = {
        name: F.when(~is_plausible(measure), F.col(measure))
        for name, measure in _RANGE_PROBLEMS.items()
    }
    dew_point = F.col(model.DEW_POINT)
    dew_excess = dew_point.cast("double") - F.col(model.TEMPERATURE)
    violations["dew_above_temperature"] = F.when(
        dew_excess > DEW_POINT_TOLERANCE, dew_point
    )
    return (
        missing_as_null(facts, *_RANGE_PROBLEMS.values(), model.DEW_POINT)
        .withColumns(violations)
        .filter(F.coalesce(*violations).isNotNull())
        .unpivot(list(FACT_KEY), list(violations), "problem", "found_value")
        .filter("found_value IS NOT NULL")
    )


def summarize_derived_wind_errors(facts: DataFrame) -> DataFrame:
    """Compare stored wind speed and direction with their components, per month and height.

    ``underived_count`` counts rows that have both components but lack a derived value, and
    ``orphan_count`` rows that have a derived value but lack a component. ``stale_count`` counts
    mismatches beyond rounding error, e.g. after a correction that updated only the components.
    """

    def build_error_struct(
        height: int, u: str, v: str, speed: str, direction: str
    ) -> Column:
        direction_diff = (
            F.pmod(F.col(direction) - wind_direction(u, v) + 180, F.lit(360)) - 180
        )
        return F.struct(
            F.lit(height).alias("height_m"),
            F.expr(f"{u} IS NOT NULL AND {v} IS NOT NULL AS has_components"),
            F.expr(
                f"int({speed} IS NOT NULL) + int({direction} IS NOT NULL) AS derived"
            ),
            F.abs(F.col(speed) - wind_speed(u, v)).alias("speed_error"),
            F.abs(direction_diff).alias("direction_error"),
        )

    errors_by_height = F.array(
        build_error_struct(
            10, model.U_10M, model.V_10M, model.SPEED_10M, model.DIRECTION_10M
        ),
        build_error_struct(
            100, model.U_100M, model.V_100M, model.SPEED_100M, model.DIRECTION_100M
        ),
    )
    is_stale = F.greatest("speed_error", "direction_error") > DERIVED_WIND_TOLERANCE
    return (
        missing_as_null(facts, *model.WIND_COMPONENTS, *model.DERIVED_WIND)
        .select(cal_year(), cal_month(), F.inline(errors_by_height))
        .groupBy("cal_year", "cal_month", "height_m")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(has_components AND derived < 2) AS underived_count"),
            F.expr("count_if(NOT has_components AND derived > 0) AS orphan_count"),
            F.count_if(is_stale).alias("stale_count"),
            F.max("speed_error").alias("max_speed_error"),
            F.max("direction_error").alias("max_direction_error"),
        )
    )


def find_stuck_values(facts: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours in which a variable is constant.

    Snow density is excluded because it can legitimately stay constant for weeks. All variables
    are compared with the previous hour in a single window, and only repeated values are kept
    when unpivoting.
    """
    if min_hours < 2:
        raise ValueError(
            "a value is stuck only if it is repeated, so min_hours must be at least 2"
        )
    variables = [name for name in model.VARIABLES if name != model.SNOW_DENSITY]
    hourly = select_measures(
        facts.filter(is_whole_hour("ts")), **{name: name for name in variables}
    )
    point_window = point_time_window()
    lag_columns = {
        f"last_{name}": F.lag(name).over(point_window) for name in ["ts", *variables]
    }
    repeat_columns = {
        name: F.expr(f"if({name} = last_{name}, {name}, NULL)") for name in variables
    }
    repeated_values = (
        with_window_columns(hourly, lag_columns, before=HOUR)
        .filter(F.col("ts") - F.col("last_ts") == HOUR)
        .withColumns(repeat_columns)
        .unpivot(list(FACT_KEY), variables, "var_name", "value")
        .filter("value IS NOT NULL")
    )
    runs = Sessionizer(keys=["var_name", *POINT_KEY, "value"]).of_rows(
        repeated_values, min_rows=min_hours - 1
    )
    return runs.selectExpr(
        "var_name",
        *POINT_KEY,
        "start_ts - INTERVAL 1 HOUR AS start_ts",
        "end_ts",
        "row_count + 1 AS hour_count",
        "float(value) AS stuck_value",
    )


def neighbour_outliers(
    facts: DataFrame,
    tolerance: float = 5.0,
    min_neighbours: int = 3,
    grid_step: float = model.GRID_STEP,
) -> DataFrame:
    """Find temperatures more than ``tolerance`` kelvin from the median of their neighbours."""
    temperatures = select_complete_measures(facts, temp=model.TEMPERATURE)
    temp = F.col("temp")
    neighbour_columns = [f"temp_{direction}" for direction in NEIGHBOUR_OFFSETS]
    return (
        gather_neighbours(temperatures, ["temp"], NEIGHBOUR_OFFSETS, grid_step)
        # The min and max bound the median, so this prefilter drops nearly all cells before sorting.
        .filter(
            F.greatest(
                temp - F.least(*neighbour_columns),
                F.greatest(*neighbour_columns) - temp,
            )
            > tolerance
        )
        .withColumn(
            "around", F.sort_array(F.array_compact(F.array(*neighbour_columns)))
        )
        .withColumns(
            {
                "neighbour_count": F.size("around"),
                "neighbour_median": sorted_array_median("around"),
            }
        )
        .filter(F.col("neighbour_count") >= min_neighbours)
        .filter(F.abs(temp - F.col("neighbour_median")) > tolerance)
        .selectExpr(
            *FACT_KEY, "float(temp) AS temp", "neighbour_count", "neighbour_median"
        )
    )
