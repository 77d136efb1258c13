"""Assign points to any number of overlapping rectangular areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.functions.values import is_present

BOUND_COLUMNS = ("lat_min", "lat_max", "lon_min", "lon_max")
_BIN_SIZE_DEGREES = 10


def join_points_to_areas(points_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Join each row to the ``area_id`` of every area containing its point, bounds inclusive.

    An area with a missing bound or a minimum above its maximum matches nothing. Areas are exploded
    into the coarse spatial bins they overlap, which makes this an equi-join.
    """
    area_bins_df = (
        areas_df.filter(is_present(*BOUND_COLUMNS))
        .filter("lat_min <= lat_max AND lon_min <= lon_max")
        .select("area_id", *BOUND_COLUMNS)
        .withColumn(
            "band",
            F.explode(F.sequence(_spatial_bin("lat_min"), _spatial_bin("lat_max"))),
        )
        .withColumn(
            "strip",
            F.explode(F.sequence(_spatial_bin("lon_min"), _spatial_bin("lon_max"))),
        )
    )
    return (
        points_df.withColumns(
            {"band": _spatial_bin("lat"), "strip": _spatial_bin("lon")}
        )
        .join(area_bins_df, ["band", "strip"])
        .filter("lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max")
        .drop("band", "strip", *BOUND_COLUMNS)
    )


def _spatial_bin(coordinate: str) -> Column:
    # Clamp coordinates to [-360, 360] to limit the number of bins an oversized area explodes into.
    return F.floor(
        F.greatest(F.lit(-360.0), F.least(F.lit(360.0), coordinate)) / _BIN_SIZE_DEGREES
    )
