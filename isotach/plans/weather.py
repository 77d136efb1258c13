"""Climate and weather analytics jobs on the fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from isotach.analytics import (
    analogs,
    climate,
    gap_fill,
    maps,
    spells,
    weather_systems,
    wind_field,
)
from isotach.analytics.monthly_summary import MonthlyWindSummary
from isotach.learning import forecasts
from isotach.model import GRID_STEP
from isotach.operators.regrid import regrid
from isotach.sinks.warehouse import Warehouse
from isotach.sources.tables import AREA_BOXES, WEATHER_FACTS, create_session_for_tables


def daily_point_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hourly facts into a daily weather summary per point.

    Incomplete days are included and can be identified by ``row_count``.
    """
    return climate.compute_daily_summary(WEATHER_FACTS.read(spark, data_dir))


def monthly_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    new_from: datetime = datetime(2020, 9, 30, 12),
    output: str | None = None,
) -> DataFrame:
    """Build the monthly wind summary from older facts, then refresh it with newer ones.

    The initial build runs once. A refresh recomputes the months from ``new_from`` onward and
    leaves earlier partitions unchanged, so reruns do not double-count.
    """
    summary = MonthlyWindSummary(Warehouse(spark, output))
    if not summary.table.partition_values("month"):
        summary.replace_months(
            WEATHER_FACTS.read_between(spark, data_dir, datetime.min, new_from)
        )
    refresh_start = summary.stale_from(new_from)
    summary.replace_months(
        WEATHER_FACTS.read_between(spark, data_dir, refresh_start, datetime.max)
    )
    return summary.read()


def climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1991-2020 normals of temperature, pressure and wind per point and month.

    Years are weighted equally, regardless of how many hours are loaded for each.
    """
    first_year, last_year = climate.NORMAL_YEARS
    period = datetime(first_year, 1, 1), datetime(last_year + 1, 1, 1)
    return climate.compute_climate_normals(
        WEATHER_FACTS.read_between(spark, data_dir, *period)
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature anomalies against each point's 1991-2020 baseline.

    The baseline is per point and calendar month, making locations and seasons comparable.
    """
    return climate.compute_temperature_anomalies(WEATHER_FACTS.read(spark, data_dir))


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the warming per decade for each point and calendar month.

    Reports both the least-squares slope and the median slope, which is robust to an outlier year.
    """
    return climate.compute_temperature_trend(WEATHER_FACTS.read(spark, data_dir))


def area_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build area-weighted daily series of temperature and wind for every area.

    Areas may overlap. Weighting prevents points nearer the pole from being overrepresented.
    """
    facts = WEATHER_FACTS.read(spark, data_dir)
    return climate.area_daily_means(facts, AREA_BOXES.read(spark, data_dir))


def humidity_air_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive relative humidity, air density and wind power density for every fact row.

    Turbine power scales with air density as well as the cube of wind speed.
    """
    return climate.compute_moist_air_properties(WEATHER_FACTS.read(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum heating degree days, cooling degree days and frost days per point and year.

    These are a proxy for building energy demand. Only days with at least 18 values are included.
    """
    return climate.compute_degree_days(WEATHER_FACTS.read(spark, data_dir))


def diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature and wind by local solar time, latitude band and month.

    Solar time is derived from longitude, which aligns noon across distant locations.
    """
    return climate.compute_diurnal_cycle(WEATHER_FACTS.read(spark, data_dir))


def point_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each point's all-time extremes and when they first occurred.

    Covers maximum and minimum temperature, maximum wind and snow density, and minimum pressure.
    """
    return climate.compute_point_extremes(WEATHER_FACTS.read(spark, data_dir))


def snow_cover_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize snow cover by latitude band and month.

    A density above 100 kg/m^3 indicates snow. Sea points have no density and are excluded.
    """
    return climate.compute_snow_cover(WEATHER_FACTS.read(spark, data_dir))


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a point stays unusually warm for the season.

    A warm spell is three or more consecutive hours above the point's monthly 90th percentile.
    """
    return spells.find_warm_spells(WEATHER_FACTS.read(spark, data_dir))


def rolling_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour wind statistics and three-hour pressure change for each fact row.

    The windows are time-based, so missing hours do not widen them.
    """
    return spells.rolling_day_stats(WEATHER_FACTS.read(spark, data_dir))


def temperature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps of up to six hours in each point's temperature series.

    Returns only the filled hours. Longer gaps are left unfilled because linear interpolation
    would miss the diurnal cycle.
    """
    return gap_fill.fill_temporal_gaps(WEATHER_FACTS.read(spark, data_dir))


def spatial_gap_fill(
    spark: SparkSession, data_dir: str, grid_step: float = GRID_STEP
) -> DataFrame:
    """Interpolate missing cells in each hourly temperature field from the surrounding points.

    Each missing cell is set to the mean of its known or filled neighbours. ``patch_size``
    indicates how reliable the filled value is.
    """
    return gap_fill.fill_spatial_gaps(
        WEATHER_FACTS.read(spark, data_dir), grid_step=grid_step
    )


def map_pyramid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish yearly wind and temperature at several zoom levels, partitioned by level.

    This lets a map read only the level it displays.
    """
    levels = maps.build_map_pyramid(WEATHER_FACTS.read(spark, data_dir))
    return Warehouse(spark, output).publish(
        "products/map_pyramid", levels, ["square_size"]
    )


def vorticity_divergence(
    spark: SparkSession, data_dir: str, grid_step: float = GRID_STEP
) -> DataFrame:
    """Compute the vorticity and divergence of the 100-metre wind field.

    These identify rotating weather systems and convergence zones. Each cell requires all four
    neighbours.
    """
    spark = create_session_for_tables(spark, data_dir, WEATHER_FACTS, widening=True)
    return wind_field.compute_vorticity_and_divergence(
        WEATHER_FACTS.read(spark, data_dir), grid_step
    )


def conservative_regrid(
    spark: SparkSession,
    data_dir: str,
    grid_step: float = GRID_STEP,
    target_step: float = 0.3125,
) -> DataFrame:
    """Regrid the eight variables to another model's grid, preserving area-weighted totals.

    Each target cell is the mean of the source cells, weighted by overlap. ``coverage`` is the
    fraction of the target cell that has data.
    """
    return regrid(WEATHER_FACTS.read(spark, data_dir), grid_step, target_step)


def analog_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three earlier days with the most similar wind for each point and day.

    The weather after those days serves as a simple forecast. Only complete days are compared.
    """
    return analogs.find_analog_days(WEATHER_FACTS.read(spark, data_dir))


def storm_objects(
    spark: SparkSession, data_dir: str, grid_step: float = GRID_STEP
) -> DataFrame:
    """Cluster strong-wind cells that are adjacent in space or time into storms.

    Each storm is identified by its first cell and has an end, cell and point counts, and a peak.
    """
    return weather_systems.detect_storms(
        WEATHER_FACTS.read(spark, data_dir), grid_step=grid_step
    )


def pressure_low_tracks(
    spark: SparkSession, data_dir: str, grid_step: float = GRID_STEP
) -> DataFrame:
    """Detect pressure lows and track them from hour to hour.

    A low is a cell with lower pressure than all eight neighbours. Each is returned with its track
    and its position in that track.
    """
    spark = create_session_for_tables(spark, data_dir, WEATHER_FACTS, widening=True)
    return weather_systems.track_pressure_lows(
        WEATHER_FACTS.read(spark, data_dir), grid_step=grid_step
    )


def frost_risk_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a six-hour frost forecast model, then score the data from 2015 onward.

    Each row includes the predicted frost probability and the observed outcome for evaluation.
    """
    model_path = Warehouse(spark, output).new_folder("models/frost_risk")
    return forecasts.forecast_frost(WEATHER_FACTS.read(spark, data_dir), model_path)
