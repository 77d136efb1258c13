"""Derive wind speed and direction from the eastward (u) and northward (v) components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach import model


def wind_speed(u: str, v: str) -> Column:
    """Return the magnitude of the wind vector, in double precision."""
    east = F.col(u).cast("double")
    north = F.col(v).cast("double")
    return F.sqrt(east * east + north * north)


def wind_direction(u: Column | str, v: Column | str) -> Column:
    """Return the direction the wind blows from, in degrees: east is 90, north 360 and calm 180.

    Spark's ``atan2`` treats negative zero as zero, so north is never returned as 0.
    """
    return 180 + F.degrees(F.atan2(u, v))


def with_derived_wind(df: DataFrame) -> DataFrame:
    """Add or replace speed and direction at both heights, cast to float for storage."""
    uv_10m = (model.U_10M, model.V_10M)
    uv_100m = (model.U_100M, model.V_100M)
    derived = {
        model.SPEED_10M: wind_speed(*uv_10m),
        model.DIRECTION_10M: wind_direction(*uv_10m),
        model.SPEED_100M: wind_speed(*uv_100m),
        model.DIRECTION_100M: wind_direction(*uv_100m),
    }
    return df.withColumns(
        {name: value.cast("float") for name, value in derived.items()}
    )
