"""Long-term statistics per grid point for wind resource assessment."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.times import cal_month, cal_year
from isotach.functions.values import select_complete_measures, select_measures
from isotach.model import (
    DIRECTION_10M,
    DIRECTION_100M,
    POINT_KEY,
    SPEED_10M,
    SPEED_100M,
)
from isotach.operators.areas import join_points_to_areas
from isotach.operators.ranks import log_bucket, compute_order_statistics

STANDARD_AIR_DENSITY = 1.225  # kg/m^3
CUT_IN_SPEED, CUT_OUT_SPEED = 3, 25  # m/s
ROSE_CLASS_THRESHOLDS = (
    0.5,
    4,
    8,
    12,
)  # m/s; speeds below the first threshold are calm
ROSE_SECTORS = 12
EULER_GAMMA = 0.5772156649


def compute_mean_speeds(facts: DataFrame, min_values: int = 24) -> DataFrame:
    """Compute long-term hub-height ``mean_speed`` for points with at least ``min_values`` values."""
    return (
        select_complete_measures(facts, speed=SPEED_100M)
        .groupBy(*POINT_KEY)
        .agg(F.avg("speed").alias("mean_speed"), F.count("*").alias("value_count"))
        .filter(F.col("value_count") >= min_values)
    )


def compute_wind_atlas(facts: DataFrame) -> DataFrame:
    """Compute speed statistics, power density and turbine operating share per point and height."""

    def stats_at_height(height: int, speed: Column) -> Column:
        return F.struct(
            F.lit(height).alias("height_m"),
            F.count(speed).alias("value_count"),
            F.avg(speed).alias("mean_speed"),
            F.stddev_samp(speed).alias("stddev_speed"),
            F.avg(STANDARD_AIR_DENSITY / 2 * speed * speed * speed).alias(
                "power_density"
            ),
            F.avg(speed.between(CUT_IN_SPEED, CUT_OUT_SPEED).cast("int")).alias(
                "usable_share"
            ),
        )

    return (
        select_measures(facts, low=SPEED_10M, high=SPEED_100M)
        .groupBy(*POINT_KEY)
        .agg(
            F.array(
                stats_at_height(10, F.col("low")), stats_at_height(100, F.col("high"))
            ).alias("heights")
        )
        .select(*POINT_KEY, F.inline("heights"))
        .filter("value_count > 0")
    )


def compute_wind_rose(facts: DataFrame) -> DataFrame:
    """Compute wind frequency per point, direction sector and speed class; calm is sector -1."""
    sector_width = 360 / ROSE_SECTORS
    sector = F.pmod(
        F.floor((F.col("direction") + sector_width / 2) / sector_width),
        F.lit(ROSE_SECTORS),
    )
    speed_class = sum(
        (F.col("speed") >= threshold).cast("int") for threshold in ROSE_CLASS_THRESHOLDS
    )
    point_row_count = F.sum("row_count").over(Window.partitionBy(*POINT_KEY))
    return (
        select_complete_measures(facts, speed=SPEED_100M, direction=DIRECTION_100M)
        .groupBy(
            *POINT_KEY,
            F.when(speed_class == 0, -1).otherwise(sector.cast("int")).alias("sector"),
            speed_class.alias("speed_class"),
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn("frequency", F.col("row_count") / point_row_count)
    )


def compute_shear_and_veer(facts: DataFrame) -> DataFrame:
    """Compute wind shear and veer between 10 and 100 metres, per point and hour of day."""
    profiles = (
        select_complete_measures(
            facts,
            low=SPEED_10M,
            high=SPEED_100M,
            from_low=DIRECTION_10M,
            from_high=DIRECTION_100M,
        )
        .filter(F.least("low", "high") >= CUT_IN_SPEED)
        .selectExpr(
            *POINT_KEY,
            "hour(ts) AS hour_of_day",
            "log10(high / low) AS shear",
            "log10(high / low) AS shear_sum",
            "pmod(from_high - from_low + 180, 360) - 180 AS veer_sum",
        )
    )
    return compute_order_statistics(
        profiles,
        [*POINT_KEY, "hour_of_day"],
        "shear",
        {"lower": "(n + 1) DIV 2", "upper": "n DIV 2 + 1"},
        bucket=log_bucket("shear", per_octave=32),
        sums=["shear_sum", "veer_sum"],
    ).selectExpr(
        *POINT_KEY,
        "hour_of_day",
        "n AS row_count",
        "shear_sum / n AS mean_shear",
        "(lower + upper) / 2 AS median_shear",
        "veer_sum / n AS mean_veer",
    )


def compute_speed_percentiles(
    facts: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute exact, linearly interpolated hub-height speed percentiles per point and calendar month."""
    ranks, percentile_exprs = {}, []
    for p in percentiles:
        scaled_rank = f"{p:d} * (n - 1)"
        lower, upper = f"lower_{p}", f"upper_{p}"
        ranks[lower] = f"{scaled_rank} DIV 100 + 1"
        ranks[upper] = f"({scaled_rank} + 99) DIV 100 + 1"
        percentile_exprs.append(
            f"{lower} + ({upper} - {lower}) * ({scaled_rank} % 100 / 100) AS p{p}"
        )
    speeds = select_complete_measures(facts, speed=SPEED_100M).select("*", cal_month())
    return compute_order_statistics(
        speeds,
        [*POINT_KEY, "cal_month"],
        "speed",
        ranks,
        bucket=log_bucket("speed", per_octave=8),
    ).selectExpr(*POINT_KEY, "cal_month", "n AS value_count", *percentile_exprs)


def compute_yearly_wind_index(facts: DataFrame) -> DataFrame:
    """Compute yearly mean speed as a percentage of the long-term mean, weighted by monthly coverage."""
    month_window = Window.partitionBy(*POINT_KEY, "cal_month")
    return (
        select_complete_measures(facts, speed=SPEED_100M)
        .groupBy(*POINT_KEY, cal_year(), cal_month())
        .agg(F.count("*").alias("n"), F.sum("speed").alias("total"))
        .withColumn(
            "usual", F.sum("total").over(month_window) / F.sum("n").over(month_window)
        )
        .groupBy(*POINT_KEY, "cal_year")
        .agg(
            F.sum("n").alias("value_count"),
            F.expr("sum(total) / sum(n) AS mean_speed"),
            F.expr("sum(usual * n) / sum(n) AS expected_speed"),
        )
        .selectExpr("*", "try_divide(100 * mean_speed, expected_speed) AS wind_index")
    )


def compute_return_levels(
    facts: DataFrame, periods: Sequence[int] = (10, 50), min_years: int = 5
) -> DataFrame:
    """Estimate speeds for the return ``periods`` (in years) from a Gumbel fit to annual maxima."""

    def gumbel_frequency_factor(years: int) -> float:
        return (
            -math.sqrt(6) / math.pi * (EULER_GAMMA + math.log(-math.log(1 - 1 / years)))
        )

    mean = F.avg("peak")
    stddev = F.stddev_samp("peak")
    levels = [
        (mean + stddev * gumbel_frequency_factor(n)).alias(f"speed_{n}y")
        for n in periods
    ]
    return (
        select_complete_measures(facts, speed=SPEED_100M)
        .groupBy(*POINT_KEY, cal_year())
        .agg(F.max("speed").alias("peak"))
        .groupBy(*POINT_KEY)
        .agg(
            F.count("*").cast("int").alias("year_count"),
            F.max("peak").cast("float").alias("highest_speed"),
            *levels,
        )
        .filter(F.col("year_count") >= min_years)
    )


def find_windiest_points(
    facts: DataFrame, areas: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each area's ``top_n`` points by mean speed. Each task keeps only its local top N."""
    rank_window = Window.partitionBy("area_id").orderBy(
        F.desc("mean_speed"), *POINT_KEY
    )
    return (
        join_points_to_areas(compute_mean_speeds(facts), areas)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("area_id", "place", *POINT_KEY, "mean_speed", "value_count")
    )
