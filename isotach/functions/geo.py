"""Geospatial column expressions for grid snapping, distances and coordinate conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotach.model import validate_grid_step

EARTH_RADIUS_M = 6_371_000


def is_on_grid(grid_step: float) -> Column:
    """Check whether ``lat`` and ``lon`` are both exact multiples of the grid step."""
    lat_on_grid, lon_on_grid = (
        F.col(axis) == floor_to_grid(axis, grid_step) for axis in ("lat", "lon")
    )
    return lat_on_grid & lon_on_grid


def floor_to_grid(coordinate: str, grid_step: float) -> Column:
    """Round a coordinate down to a multiple of the grid step."""
    return F.floor(F.col(coordinate) / validate_grid_step(grid_step)) * float(grid_step)


def round_to_grid(coordinate: str, grid_step: float) -> Column:
    """Round to the nearest multiple of the grid step, with ties towards positive infinity."""
    return F.floor(F.col(coordinate) / validate_grid_step(grid_step) + 0.5) * float(
        grid_step
    )


def area_weight(lat: str = "lat") -> Column:
    """Return the area of a grid cell relative to a cell at the equator."""
    return F.cos(F.radians(lat))


def great_circle_metres(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance between two positions on a spherical Earth."""

    def haversine(start: str, end: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(end) - F.col(start)) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_angle = haversine(lat_a, lat_b) + cos_lat_product * haversine(lon_a, lon_b)
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), hav_angle))))
    )


def to_cartesian(lat: str, lon: str) -> dict[str, Column]:
    """Convert a position to x, y and z in metres, which are continuous at the poles and antimeridian."""
    parallel_radius = EARTH_RADIUS_M * F.cos(F.radians(lat))
    return {
        "x": parallel_radius * F.cos(F.radians(lon)),
        "y": parallel_radius * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_M * F.sin(F.radians(lat)),
    }
