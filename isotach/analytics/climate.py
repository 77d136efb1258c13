"""Climate summaries.

Each first aggregates hourly rows to days, months or years per point, before any shuffle. Later
windows and collected lists hold one row per day or year for a single point, which bounds their size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotach import model
from isotach.functions.geo import area_weight
from isotach.functions.times import cal_month, cal_year, is_within, obs_date
from isotach.functions.values import (
    is_plausible,
    select_complete_measures,
    select_measures,
    sorted_array_median,
    null_if_missing,
)
from isotach.functions.wind import wind_direction
from isotach.model import FACT_KEY, FREEZING_POINT, POINT_KEY
from isotach.operators.areas import join_points_to_areas
from isotach.workspace import materialize

NORMAL_YEARS = (1991, 2020)
NORMAL_MEASURES = (model.TEMPERATURE, model.PRESSURE, model.SPEED_100M)
DEGREE_DAY_BASE_TEMPERATURE = 291.15  # K
NO_SNOW_DENSITY = 100  # kg/m^3; sentinel value for snow-free ground

RECORD_AGGREGATIONS = {
    "hottest": (F.max, "temp"),
    "coldest": (F.min, "temp"),
    "windiest": (F.max, "speed"),
    "lowest_pressure": (F.min, "pressure"),
    "densest_snow": (F.max, "snow"),
}


def compute_daily_summary(facts: DataFrame) -> DataFrame:
    """Aggregate weather per point and day. Wind direction comes from the daily mean wind vector."""
    hourly = select_measures(
        facts,
        temp=model.TEMPERATURE,
        pressure=model.PRESSURE,
        speed=model.SPEED_100M,
        u=model.U_100M,
        v=model.V_100M,
    )
    has_uv = F.isnotnull("u") & F.isnotnull("v")
    direction = wind_direction(*(F.avg(F.when(has_uv, F.col(name))) for name in "uv"))
    return hourly.groupBy(*POINT_KEY, obs_date()).agg(
        F.count("*").alias("row_count"),
        F.min("temp").cast("float").alias("min_temp"),
        F.max("temp").cast("float").alias("max_temp"),
        F.avg("temp").alias("mean_temp"),
        F.avg("pressure").alias("mean_pressure"),
        F.avg("speed").alias("mean_speed"),
        F.max("speed").cast("float").alias("max_speed"),
        direction.alias("mean_direction"),
    )


def compute_climate_normals(
    facts: DataFrame, years: tuple[int, int] = NORMAL_YEARS
) -> DataFrame:
    """Compute the mean and stddev of yearly means per point, calendar month and measure."""
    return (
        select_measures(facts, **{name: name for name in NORMAL_MEASURES})
        .filter(is_within("ts", datetime(years[0], 1, 1), datetime(years[1] + 1, 1, 1)))
        .groupBy(*POINT_KEY, cal_month(), cal_year())
        .agg(*(F.avg(name).alias(name) for name in NORMAL_MEASURES))
        .unpivot(
            [*POINT_KEY, "cal_month"], list(NORMAL_MEASURES), "measure_name", "mean"
        )
        .filter("mean IS NOT NULL")
        .groupBy(*POINT_KEY, "cal_month", "measure_name")
        .agg(
            F.count("*").cast("int").alias("year_count"),
            F.avg("mean").alias("normal_value"),
            F.stddev_samp("mean").alias("year_stddev"),
        )
    )


def compute_temperature_anomalies(
    facts: DataFrame, years: tuple[int, int] = NORMAL_YEARS
) -> DataFrame:
    """Compute daily temperature anomalies against each point's monthly baseline over ``years``."""
    baseline = F.when(F.year("obs_date").between(*years), F.col("mean_temp"))
    month_window = Window.partitionBy(*POINT_KEY, "cal_month")
    return (
        select_complete_measures(facts, temp=model.TEMPERATURE)
        .groupBy(*POINT_KEY, obs_date())
        .agg(F.avg("temp").alias("mean_temp"))
        .select("*", cal_month("obs_date"), baseline.alias("baseline"))
        .withColumns(
            {
                "baseline_days": F.count("baseline").over(month_window).cast("int"),
                "anomaly": F.col("mean_temp") - F.avg("baseline").over(month_window),
                "spread": F.stddev_samp("baseline").over(month_window),
            }
        )
        .withColumn("z_score", F.expr("if(spread >= 1e-6, anomaly / spread, NULL)"))
        .drop("cal_month", "baseline", "spread")
    )


def compute_temperature_trend(facts: DataFrame, min_years: int = 3) -> DataFrame:
    """Compute the temperature trend in kelvin per decade for each point and calendar month.

    ``linear_trend`` is the least-squares slope of the yearly means. ``median_trend`` is the
    Theil-Sen slope, which is robust to an outlier year; it is computed on the aggregated row.
    """
    slopes_sql = """sort_array(flatten(transform(years, (a, i) ->
        transform(slice(years, 1, i), b -> (a.mean - b.mean) / (a.cal_year - b.cal_year)))))"""
    return (
        select_complete_measures(facts, temp=model.TEMPERATURE)
        .groupBy(*POINT_KEY, cal_month(), cal_year())
        .agg(F.avg("temp").alias("mean"))
        .groupBy(*POINT_KEY, "cal_month")
        .agg(
            F.count("*").cast("int").alias("year_count"),
            F.expr("10 * regr_slope(mean, cal_year) AS linear_trend"),
            F.expr("collect_list(struct(cal_year, mean)) AS years"),
        )
        .filter(F.col("year_count") >= min_years)
        .withColumn("slopes", F.expr(slopes_sql))
        .withColumn("median_trend", 10 * sorted_array_median("slopes"))
        .drop("years", "slopes")
    )


def area_daily_means(facts: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute daily mean temperature and wind speed per area, weighting rows by grid cell area."""
    measures = ("temp", "speed")
    point_days = (
        select_measures(facts, temp=model.TEMPERATURE, speed=model.SPEED_100M)
        .groupBy(*POINT_KEY, obs_date())
        .agg(
            F.count("*").alias("row_count"),
            *((F.sum(name) * area_weight()).alias(f"{name}_sum") for name in measures),
            *(
                (F.count(name) * area_weight()).alias(f"{name}_weight")
                for name in measures
            ),
        )
    )
    weighted_means = [
        F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_weight")).alias(
            f"mean_{name}"
        )
        for name in measures
    ]
    return (
        join_points_to_areas(point_days, areas)
        .groupBy("area_id", "obs_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("point_count"),
            *weighted_means,
        )
    )


def compute_moist_air_properties(facts: DataFrame) -> DataFrame:
    """Compute relative humidity, air density and wind power density; null for implausible inputs."""

    def null_if_implausible(measure: str) -> Column:
        return F.when(is_plausible(measure), F.col(measure).cast("double"))

    def vapour_pressure(kelvin_col: str) -> Column:
        """Return the vapour pressure in pascals, using the Magnus formula."""
        celsius = F.col(kelvin_col) - FREEZING_POINT
        return 610.94 * F.exp(17.625 * celsius / (celsius + 243.04))

    inputs = {
        "temp": null_if_implausible(model.TEMPERATURE),
        "dew_point": null_if_implausible(model.DEW_POINT),
        "pressure": null_if_implausible(model.PRESSURE),
        "speed": null_if_missing(model.SPEED_100M).cast("double"),
    }
    return (
        facts.withColumns(inputs)
        .withColumns(
            {
                "vapour": vapour_pressure("dew_point"),
                "saturated": vapour_pressure("temp"),
            }
        )
        .selectExpr(
            *FACT_KEY,
            "if(vapour > saturated, 100, 100 * vapour / saturated) AS relative_humidity",
            "(pressure - 0.378 * vapour) / (287.05 * temp) AS air_density",
            "0.5 * air_density * speed * speed * speed AS power_density",
        )
    )


def compute_degree_days(
    facts: DataFrame,
    base_temp: float = DEGREE_DAY_BASE_TEMPERATURE,
    min_values: int = 18,
) -> DataFrame:
    """Compute heating degree days, cooling degree days and frost days per point and year.

    Days with fewer than ``min_values`` temperature readings are excluded.
    """
    return (
        select_complete_measures(facts, temp=model.TEMPERATURE)
        .groupBy(*POINT_KEY, obs_date())
        .agg(
            F.count("*").alias("value_count"),
            F.min("temp").alias("lowest"),
            ((F.min("temp") + F.max("temp")) / 2 - base_temp).alias("excess"),
        )
        .filter(F.col("value_count") >= min_values)
        .groupBy(*POINT_KEY, cal_year("obs_date"))
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.expr("sum(greatest(-excess, 0)) AS heating_degree_days"),
            F.expr("sum(greatest(excess, 0)) AS cooling_degree_days"),
            F.count_if(F.col("lowest") < FREEZING_POINT)
            .cast("int")
            .alias("frost_days"),
        )
    )


def compute_diurnal_cycle(facts: DataFrame) -> DataFrame:
    """Average temperature and wind by 10-degree latitude band, calendar month and local solar hour."""
    return (
        select_measures(
            facts, temp=model.TEMPERATURE, low=model.SPEED_10M, high=model.SPEED_100M
        )
        .groupBy(
            F.expr("int(10 * floor(lat / 10)) AS lat_band"),
            cal_month(),
            F.expr("int(pmod(hour(ts) + floor(lon / 15), 24)) AS solar_hour"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.avg("temp").alias("mean_temp"),
            F.avg("low").alias("mean_speed_10m"),
            F.avg("high").alias("mean_speed_100m"),
        )
    )


def compute_point_extremes(facts: DataFrame) -> DataFrame:
    """Compute each point's all-time extremes, with their first timestamps and occurrence counts.

    One pass aggregates the extremes and a second finds the matching rows; neither sorts the facts.
    """
    hourly = select_measures(
        facts,
        temp=model.TEMPERATURE,
        speed=model.SPEED_100M,
        pressure=model.PRESSURE,
        snow=model.SNOW_DENSITY,
    )
    agg_exprs = [
        agg_func(measure).alias(name)
        for name, (agg_func, measure) in RECORD_AGGREGATIONS.items()
    ]
    extremes = materialize(hourly.groupBy(*POINT_KEY).agg(*agg_exprs), "records")
    matching_values = {
        name: F.expr(f"if({measure} = {name}, {measure}, NULL)")
        for name, (_, measure) in RECORD_AGGREGATIONS.items()
    }
    return (
        hourly.join(extremes.for_lookup(), list(POINT_KEY))
        .withColumns(matching_values)
        .unpivot(list(FACT_KEY), list(RECORD_AGGREGATIONS), "record_name", "value")
        .filter("value IS NOT NULL")
        .groupBy(*POINT_KEY, "record_name")
        .agg(
            F.max("value").cast("float").alias("record_value"),
            F.min("ts").alias("first_ts"),
            F.count("*").alias("times_reached"),
        )
    )


def compute_snow_cover(facts: DataFrame) -> DataFrame:
    """Compute monthly snow cover and mean snow density per one-degree latitude band."""
    return (
        select_complete_measures(facts, density=model.SNOW_DENSITY)
        .withColumn(
            "snow", F.when(F.col("density") > NO_SNOW_DENSITY, F.col("density"))
        )
        .groupBy(*POINT_KEY, cal_year(), cal_month())
        .agg(
            F.count("*").alias("value_count"),
            F.count("snow").alias("snow_count"),
            F.sum("snow").alias("snow_sum"),
            # Count distinct days with a day-of-month bitmask to avoid another shuffle.
            F.expr(
                "bit_count(bit_or(if(snow IS NULL, 0L, shiftleft(1L, day(ts))))) AS snow_days"
            ),
        )
        .groupBy(F.expr("int(floor(lat)) AS lat_band"), "cal_year", "cal_month")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.expr("sum(snow_count) / sum(value_count) AS snow_share"),
            F.expr("count_if(snow_count > 0) AS snow_points"),
            F.sum("snow_days").alias("snow_point_days"),
            F.expr("try_divide(sum(snow_sum), sum(snow_count)) AS mean_density"),
        )
    )
