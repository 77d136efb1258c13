"""Downsampled zoom levels for wind and temperature maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.functions.times import cal_year
from isotach.functions.values import select_measures
from isotach.model import POINT_KEY, SPEED_100M, TEMPERATURE

SQUARE_SIZES = (0.25, 1.0, 4.0)  # degrees


def build_map_pyramid(
    facts: DataFrame, square_sizes: Sequence[float] = SQUARE_SIZES
) -> DataFrame:
    """Aggregate yearly wind and temperature per cell and zoom level in one pass over the facts.

    Levels are rolled up from sums and counts, so hourly values have equal weight at every level.
    """
    return (
        select_measures(facts, speed=SPEED_100M, temp=TEMPERATURE)
        .groupBy(*POINT_KEY, cal_year())
        .agg(
            F.count("*").alias("row_count"),
            F.count("speed").alias("speed_count"),
            F.sum("speed").alias("speed_sum"),
            F.max("speed").alias("max_speed"),
            F.count("temp").alias("temp_count"),
            F.sum("temp").alias("temp_sum"),
        )
        .withColumn(
            "square_size", F.explode(F.lit([float(size) for size in square_sizes]))
        )
        .groupBy(
            "square_size",
            F.expr("floor(lat / square_size) * square_size AS south"),
            F.expr("floor(lon / square_size) * square_size AS west"),
            "cal_year",
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("point_count"),
            F.try_divide(F.sum("speed_sum"), F.sum("speed_count")).alias("mean_speed"),
            F.max("max_speed").cast("float").alias("max_speed"),
            F.try_divide(F.sum("temp_sum"), F.sum("temp_count")).alias("mean_temp"),
        )
    )
