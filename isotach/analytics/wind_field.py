"""Spatial derivatives and neighbour correlations of the wind field."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.functions.geo import EARTH_RADIUS_M
from isotach.functions.values import select_complete_measures, select_measures
from isotach.model import FACT_KEY, GRID_STEP, SPEED_100M, U_100M, V_100M
from isotach.operators.neighbours import (
    CARDINAL_OFFSETS,
    gather_neighbours,
    join_within_distance,
)
from isotach.operators.series import pack_days


def compute_vorticity_and_divergence(
    facts: DataFrame, grid_step: float = GRID_STEP
) -> DataFrame:
    """Compute vorticity and divergence (1/s) of the 100-metre wind using central differences."""
    dy = EARTH_RADIUS_M * math.radians(2 * grid_step)
    return (
        gather_neighbours(
            select_measures(facts, u=U_100M, v=V_100M),
            ["u", "v"],
            CARDINAL_OFFSETS,
            grid_step,
        )
        .withColumns({"dy": F.lit(dy), "dx": dy * F.cos(F.radians("lat"))})
        .selectExpr(
            *FACT_KEY,
            "(v_e - v_w) / dx - (u_n - u_s) / dy AS vorticity",
            "(u_e - u_w) / dx + (v_n - v_s) / dy AS divergence",
        )
        .dropna(subset=["vorticity", "divergence"])
    )


def compute_neighbour_correlation(
    facts: DataFrame, max_distance: float = 2 * GRID_STEP, min_overlap: int = 24
) -> DataFrame:
    """Correlate hub-height speeds between points at most ``max_distance`` degrees apart.

    The join runs on daily arrays, which are exploded into hourly rows only afterwards.
    """
    daily_speeds = pack_days(
        select_complete_measures(facts, speed=SPEED_100M), "speed"
    ).drop("hours")
    # Rounding can give a constant series a tiny variance, so compare min and max instead.
    both_vary = F.expr("min(speed_a) < max(speed_a) AND min(speed_b) < max(speed_b)")
    stddev_product = F.stddev_pop("speed_a") * F.stddev_pop("speed_b")
    pearson = F.try_divide(F.covar_pop("speed_a", "speed_b"), stddev_product)
    return (
        join_within_distance(daily_speeds, daily_speeds, max_distance, on=["day_start"])
        .filter("lat_a < lat_b OR (lat_a = lat_b AND lon_a < lon_b)")
        .select("*", F.posexplode("by_hour_a").alias("hour", "speed_a"))
        .withColumn("speed_b", F.get("by_hour_b", "hour").cast("double"))
        .filter("speed_a IS NOT NULL AND speed_b IS NOT NULL")
        .groupBy("lat_a", "lon_a", "lat_b", "lon_b")
        .agg(
            F.count("*").alias("shared_count"),
            F.when(both_vary, pearson).alias("correlation"),
            F.expr("avg(speed_a - speed_b) AS mean_difference"),
        )
        .filter(F.col("shared_count") >= min_overlap)
    )
