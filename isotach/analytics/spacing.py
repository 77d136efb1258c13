"""Select the windiest grid points as wind farm candidates, subject to a minimum spacing."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.analytics.wind_resource import compute_mean_speeds
from isotach.model import GRID_STEP, POINT_KEY
from isotach.operators.neighbours import (
    TILE_KEY,
    join_within_distance,
    replicate_with_halo,
)
from isotach.workspace import MaterializedFrame, materialize

TILE_DEGREES = 96 * GRID_STEP
_SCHEMA = "lat double, lon double, mean_speed double, chosen boolean"
_PRIORITY_ORDER = [
    ("mean_speed", "descending"),
    ("lat", "ascending"),
    ("lon", "ascending"),
]


def select_spaced_points(
    facts: DataFrame, spacing: float = 2 * GRID_STEP, tile_degrees: float = TILE_DEGREES
) -> DataFrame:
    """Greedily select points more than ``spacing`` degrees apart, by descending mean speed.

    Each rejected point references the highest-ranked selected point that blocks it. Tiles are
    processed in parallel, but the result matches a sequential pass over the global ranking.
    Points that depend on another tile are deferred to the next iteration, which shifts the tiles.
    """

    def process_tile(points: pa.Table) -> pa.Table:
        return _select_points_in_tile(points, spacing)

    points = compute_mean_speeds(facts).selectExpr(
        *POINT_KEY, "mean_speed", "boolean(NULL) AS chosen"
    )
    current = MaterializedFrame(points, 0)
    for shift in itertools.cycle([0, tile_degrees / 3, tile_degrees * 2 / 3]):
        tiles = replicate_with_halo(points, tile_degrees, spacing, shift).groupBy(
            *TILE_KEY
        )
        previous = current
        current = materialize(tiles.applyInArrow(process_tile, _SCHEMA), "spacing")
        previous.free()
        points = current.rows
        if points.filter("chosen IS NULL").isEmpty():
            break

    # A selected point matches only itself in this join.
    return (
        join_within_distance(points, points.filter("chosen"), spacing)
        .groupBy(*(F.col(f"{name}_a").alias(name) for name in points.columns))
        .agg(F.expr("min(struct(-mean_speed_b, lat_b, lon_b)) AS best"))
        .selectExpr(
            *points.columns,
            "if(chosen, NULL, best.lat_b) AS blocker_lat",
            "if(chosen, NULL, best.lon_b) AS blocker_lon",
        )
    )


def _select_points_in_tile(points: pa.Table, spacing: float) -> pa.Table:
    """Run greedy selection within one tile, leaving ``chosen`` null for unresolved points."""
    points = points.sort_by(_PRIORITY_ORDER)
    candidates_by_cell = defaultdict(list)
    decisions = []
    columns = (points[name].to_pylist() for name in (*POINT_KEY, "own", "chosen"))
    for lat, lon, is_owned, chosen in zip(*columns):
        row, col = math.floor(lat / spacing), math.floor(lon / spacing)
        if chosen is None:
            neighbour_states = [
                state
                for cell in itertools.product(
                    (row - 1, row, row + 1), (col - 1, col, col + 1)
                )
                for other_lat, other_lon, state in candidates_by_cell.get(cell, ())
                if abs(lat - other_lat) <= spacing and abs(lon - other_lon) <= spacing
            ]
            if any(neighbour_states):
                chosen = False
            elif is_owned and not neighbour_states:
                chosen = True
        if chosen is not False:
            candidates_by_cell[row, col].append((lat, lon, chosen))
        decisions.append(chosen)
    result = points.select([*POINT_KEY, "mean_speed"])
    return result.append_column("chosen", pa.array(decisions, pa.bool_())).filter(
        points["own"]
    )
