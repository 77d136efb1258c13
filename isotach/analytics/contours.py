"""Contour polygons of long-term wind classes, computed with marching triangles.

Spark triangulates the grid, clips the triangles to each class and dissolves shared edges. Only the
remaining boundary edges are assembled into polygons in Python, one tile at a time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from isotach.analytics.wind_resource import compute_mean_speeds
from isotach.functions.geo import EARTH_RADIUS_M, is_on_grid
from isotach.model import GRID_STEP
from isotach.operators import polygons
from isotach.operators.neighbours import (
    CORNER_OFFSETS,
    value_at_step,
    explode_offsets,
    tile_index,
)

# Mean speeds in m/s. Class n spans the n-th threshold to the next; class 0 is below the first.
WIND_CLASS_THRESHOLDS = (5.0, 6.0, 7.0, 8.0, 9.0, 10.0)
TILE_SQUARES = 64

_KM_PER_DEGREE = math.radians(EARTH_RADIUS_M / 1000)
_EPSILON = 1e-6
_BAND_KEY = ("south", "west", "wind_class")
_POLYGON_SCHEMA = pa.schema(
    {
        "south": pa.float64(),
        "west": pa.float64(),
        "wind_class": pa.int32(),
        "polygon_no": pa.int32(),
        "hole_count": pa.int32(),
        "area_km2": pa.float64(),
        "wkt": pa.string(),
    }
)


def compute_wind_contours(
    facts: DataFrame,
    class_thresholds: Sequence[float] = WIND_CLASS_THRESHOLDS,
    tile_squares: int = TILE_SQUARES,
    grid_step: float = GRID_STEP,
) -> DataFrame:
    """Compute contour polygons for each class of long-term mean speed, as WKT in lon/lat order.

    Speed is linearly interpolated over the triangles between adjacent grid points that have data.
    The polygons cover exactly those triangles, without overlap. They are split at tile boundaries
    so that each outline fits in one task; ``south`` and ``west`` give the tile's corner.
    """
    thresholds = F.lit(sorted(set(map(float, class_thresholds))))
    triangles = _triangulate_grid(
        compute_mean_speeds(facts, min_values=1), thresholds, tile_squares, grid_step
    )
    return (
        _dissolve_edges(_clip_triangles_to_bands(triangles, thresholds))
        .groupBy(*_BAND_KEY)
        .applyInArrow(_trace_polygons, from_arrow_schema(_POLYGON_SCHEMA))
        .select(
            *_BAND_KEY,
            "polygon_no",
            F.get(thresholds, F.col("wind_class") - 1).alias("min_speed"),
            F.get(thresholds, "wind_class").alias("max_speed"),
            "hole_count",
            "area_km2",
            "wkt",
        )
    )


def _triangulate_grid(
    points: DataFrame, thresholds: Column, tile_squares: int, grid_step: float
) -> DataFrame:
    """Split each grid cell into two triangles, or one if a corner is missing.

    Vertices ``a``, ``b`` and ``c`` are in anticlockwise order.
    """
    tile_degrees = tile_squares * float(grid_step)
    vertex = F.struct(
        F.col("mean_speed").alias("speed"),
        F.col("lon").alias("x"),
        F.col("lat").alias("y"),
        F.size(
            F.filter(thresholds, lambda threshold: F.col("mean_speed") >= threshold)
        ).alias("level"),
    )
    return (
        points.where(is_on_grid(grid_step))
        .withColumn("node", vertex)
        .select(
            "lat", "lon", "node", explode_offsets(CORNER_OFFSETS.values(), grid_step)
        )
        .groupBy(F.expr("lat - north AS lat"), F.expr("lon - east AS lon"))
        .agg(
            *(
                value_at_step("node", step_no).alias(corner)
                for step_no, corner in enumerate(CORNER_OFFSETS)
            )
        )
        .select(
            (tile_index(F.col("lat"), tile_degrees) * tile_degrees).alias("south"),
            (tile_index(F.col("lon"), tile_degrees) * tile_degrees).alias("west"),
            F.expr("""stack(4, sw, se, ne,
                            sw, ne, nw,
                            if(ne IS NULL, sw, NULL), se, nw,
                            if(sw IS NULL, se, NULL), ne, nw) AS (a, b, c)"""),
        )
        .dropna()
    )


def _clip_triangles_to_bands(triangles: DataFrame, thresholds: Column) -> DataFrame:
    """Clip each triangle to each wind class, returning a ``ring`` of points along its edges."""
    wind_class = F.col("wind_class")

    def interpolate_crossing(low: Column, high: Column, level: Column) -> Column:
        # Interpolate from the lower-speed vertex so triangles sharing an edge get identical points.
        # Offset the point from the vertices by epsilon so that no two outlines touch there.
        fraction = (F.get(thresholds, level - 1) - low.speed) / (high.speed - low.speed)
        fraction = _EPSILON + (1 - 2 * _EPSILON) * fraction
        point = F.struct(
            *(
                (low[axis] + (high[axis] - low[axis]) * fraction).alias(axis)
                for axis in "xy"
            )
        )
        return F.when((low.level < level) & (level <= high.level), point)

    def clip_edge(start: Column, end: Column) -> Column:
        low = F.least(start, end)
        high = F.greatest(start, end)
        is_descending = (start.level > end.level).cast("int")
        return F.array(
            F.when(
                start.level == wind_class,
                F.struct(start.x.alias("x"), start.y.alias("y")),
            ),
            interpolate_crossing(low, high, wind_class + is_descending),
            interpolate_crossing(low, high, wind_class + 1 - is_descending),
        )

    levels = ("a.level", "b.level", "c.level")
    clipped_edges = F.zip_with(
        F.array("a", "b", "c"), F.array("b", "c", "a"), clip_edge
    )
    return triangles.withColumn(
        "wind_class", F.explode(F.sequence(F.least(*levels), F.greatest(*levels)))
    ).select(*_BAND_KEY, F.array_compact(F.flatten(clipped_edges)).alias("ring"))


def _dissolve_edges(rings: DataFrame) -> DataFrame:
    """Dissolve rings into boundary edges. Shared edges run in opposite directions and cancel."""
    return (
        rings.select("*", F.posexplode("ring").alias("position", "p"))
        .selectExpr(*_BAND_KEY, "p", "ring[(position + 1) % size(ring)] AS q")
        .where("p != q")
        .groupBy(
            *_BAND_KEY,
            F.least("p", "q").alias("lower"),
            F.greatest("p", "q").alias("upper"),
        )
        .agg(F.expr("sum(if(p < q, 1, -1)) AS net"))
        .where("net != 0")
        .selectExpr(
            *_BAND_KEY,
            "if(net > 0, lower, upper) AS p",
            "if(net > 0, upper, lower) AS q",
        )
        .selectExpr(*_BAND_KEY, "p.x AS x0", "p.y AS y0", "q.x AS x1", "q.y AS y1")
    )


def _trace_polygons(outline: pa.Table) -> pa.Table:
    band = outline.select(_BAND_KEY).slice(0, 1).to_pylist()[0]
    x0, y0, x1, y1 = (outline[name].to_pylist() for name in ("x0", "y0", "x1", "y1"))
    rows = [
        {
            **band,
            "polygon_no": polygon_no,
            "hole_count": len(rings) - 1,
            "area_km2": _KM_PER_DEGREE**2 * sum(map(polygons.area_on_sphere, rings)),
            "wkt": polygons.to_wkt(rings),
        }
        for polygon_no, rings in enumerate(
            polygons.assemble_polygons(zip(zip(x0, y0), zip(x1, y1))), 1
        )
    ]
    return pa.Table.from_pylist(rows, _POLYGON_SCHEMA)
