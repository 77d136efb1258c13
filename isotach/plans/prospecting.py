"""Wind prospecting jobs: resource assessment for grid points and user-defined sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotach.analytics import contours, sites, spells, wind_field, wind_resource
from isotach.analytics.site_requests import compute_request_stats
from isotach.analytics.spacing import select_spaced_points
from isotach.analytics.typical_year import build_typical_year
from isotach.analytics.variability import compute_variability_modes
from isotach.analytics.weibull import fit_weibull
from isotach.learning import forecasts
from isotach.learning.regimes import cluster_wind_regimes
from isotach.model import GRID_STEP
from isotach.sinks.warehouse import Warehouse
from isotach.sources.tables import (
    AREA_BOXES,
    SITE_REQUESTS,
    TURBINE_CURVES,
    WEATHER_FACTS,
    WIND_SITES,
    create_session_for_tables,
)


def wind_resource_atlas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish long-term wind speed, power density and usable fraction per point and height.

    The atlas is the starting point for site screening.
    """
    atlas_df = wind_resource.compute_wind_atlas(WEATHER_FACTS.read(spark, data_dir))
    return Warehouse(spark, output).publish("products/wind_atlas", atlas_df)


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's wind frequency distribution by direction and speed.

    Uses 12 direction sectors and 5 speed bins. The result informs wind farm layout.
    """
    return wind_resource.compute_wind_rose(WEATHER_FACTS.read(spark, data_dir))


def wind_shear_veer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vertical wind shear and veer per point and hour of day.

    Shear is used to extrapolate measurements to hub height; veer increases turbine blade loads.
    """
    return wind_resource.compute_shear_and_veer(WEATHER_FACTS.read(spark, data_dir))


def wind_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of hub-height wind speed per point and calendar month.

    Percentiles show seasonal wind reliability, which the mean does not capture.
    """
    return wind_resource.compute_speed_percentiles(WEATHER_FACTS.read(spark, data_dir))


def yearly_wind_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's yearly wind index relative to its long-term baseline.

    100 is an average year. A partially loaded year is compared with the same mix of months.
    """
    return wind_resource.compute_yearly_wind_index(WEATHER_FACTS.read(spark, data_dir))


def extreme_wind_return_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each point's 10-year and 50-year wind speed return levels.

    These determine turbine design loads. Each point requires at least five annual maxima.
    """
    return wind_resource.compute_return_levels(WEATHER_FACTS.read(spark, data_dir))


def windiest_points_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five windiest points in each area.

    A point needs at least 24 samples to be ranked.
    """
    facts_df = WEATHER_FACTS.read(spark, data_dir)
    return wind_resource.find_windiest_points(
        facts_df, AREA_BOXES.read(spark, data_dir)
    )


def weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to each point's hub-height wind speeds.

    The shape and scale parameters are standard inputs to wind farm planning tools.
    """
    return fit_weibull(WEATHER_FACTS.read(spark, data_dir))


def wind_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ramp-up and ramp-down events in hub-height wind speed.

    A change of at least 3 m/s in three hours disrupts power output. Consecutive qualifying hours
    are merged into one ramp.
    """
    return spells.find_wind_ramps(WEATHER_FACTS.read(spark, data_dir))


def calm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a point's wind is below turbine cut-in speed.

    A calm spell is three or more consecutive hours below 3 m/s. The longest spells determine
    energy storage requirements.
    """
    return spells.find_calm_spells(WEATHER_FACTS.read(spark, data_dir))


def neighbour_wind_correlation(
    spark: SparkSession, data_dir: str, grid_step: float = GRID_STEP
) -> DataFrame:
    """Compute the wind correlation between pairs of points within two grid steps.

    Sites with low correlation have a smoother combined power output.
    """
    return wind_field.compute_neighbour_correlation(
        WEATHER_FACTS.read(spark, data_dir), 2 * grid_step
    )


def wind_variability_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three spatial modes that explain the most variance in hub-height wind.

    Points with loadings of opposite sign tend to be windy at different times.
    """
    return compute_variability_modes(WEATHER_FACTS.read(spark, data_dir))


def spaced_point_selection(
    spark: SparkSession, data_dir: str, grid_step: float = GRID_STEP
) -> DataFrame:
    """Select the windiest points while keeping them more than 0.25 degrees apart.

    These are candidate wind farm sites. Each excluded point references the point that blocks it.
    """
    return select_spaced_points(
        WEATHER_FACTS.read(spark, data_dir), 2 * grid_step, 96 * grid_step
    )


def wind_map_contours(
    spark: SparkSession, data_dir: str, grid_step: float = GRID_STEP
) -> DataFrame:
    """Compute contour polygons of long-term mean wind speed by wind class.

    Each polygon is returned as well-known text (WKT) with its class and area, for prospecting maps.
    """
    return contours.compute_wind_contours(
        WEATHER_FACTS.read(spark, data_dir), grid_step=grid_step
    )


def wind_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the points into four regimes by their long-term wind.

    Points in a cluster have similar mean wind, so one point is representative of the others.
    """
    return cluster_wind_regimes(WEATHER_FACTS.read(spark, data_dir))


def hub_wind_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a hub-height wind model, then score the data from 2015 onwards.

    Most stations measure only near the ground. The output includes the standard power-law estimate
    as a baseline.
    """
    model_path = Warehouse(spark, output).new_folder("models/hub_wind")
    return forecasts.estimate_hub_wind(WEATHER_FACTS.read(spark, data_dir), model_path)


def wind_speed_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a six-hour wind forecast model, then score the data from 2015 onwards.

    Each row contains the current speed, the forecast and the actual speed six hours later.
    """
    model_path = Warehouse(spark, output).new_folder("models/wind_forecast")
    return forecasts.forecast_wind(WEATHER_FACTS.read(spark, data_dir), model_path)


def typical_weather_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typical meteorological year of hourly wind and temperature for each point.

    Energy simulations need real time series, since averaging removes variability. Each calendar
    month is taken from the year whose distribution best matches the long-term distribution.
    """
    spark = create_session_for_tables(spark, data_dir, WEATHER_FACTS, widening=True)
    return build_typical_year(WEATHER_FACTS.read(spark, data_dir))


def site_nearest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each site to the four nearest grid points that have data.

    The search radius is 50 km. Sites with no points in range produce no rows.
    """
    facts_df = WEATHER_FACTS.read(spark, data_dir)
    return sites.find_nearest_points(WIND_SITES.read(spark, data_dir), facts_df)


def site_interpolated_wind(
    spark: SparkSession, data_dir: str, grid_step: float = GRID_STEP
) -> DataFrame:
    """Interpolate a hub-height wind time series for each site from the grid.

    Interpolates the components rather than the speeds, so that opposing winds cancel correctly.
    """
    facts_df = WEATHER_FACTS.read(spark, data_dir)
    return sites.interpolate_wind(WIND_SITES.read(spark, data_dir), facts_df, grid_step)


def site_energy_yield(
    spark: SparkSession, data_dir: str, grid_step: float = GRID_STEP
) -> DataFrame:
    """Estimate each site's mean power, capacity factor and annual energy production.

    Sites missing data, a hub height or a power curve are returned with no samples.
    """
    curves_df = TURBINE_CURVES.read(spark, data_dir)
    facts_df = WEATHER_FACTS.read(spark, data_dir)
    return sites.compute_energy_yield(
        WIND_SITES.read(spark, data_dir), curves_df, facts_df, grid_step
    )


def site_request_answers(
    spark: SparkSession, data_dir: str, grid_step: float = GRID_STEP
) -> DataFrame:
    """Compute wind statistics for the site and period in each user request.

    The status is 'ok' (with count, mean and maximum), 'unknown_site', 'bad_period' or 'no_data'.
    """
    requests_df = SITE_REQUESTS.read(spark, data_dir)
    facts_df = WEATHER_FACTS.read(spark, data_dir)
    return compute_request_stats(
        requests_df, WIND_SITES.read(spark, data_dir), facts_df, grid_step
    )
