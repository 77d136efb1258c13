"""Detect and track storms and pressure lows across space and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.times import HOUR, hours_between
from isotach.functions.values import select_complete_measures
from isotach.model import (
    FACT_KEY,
    GRID_STEP,
    POINT_KEY,
    PRESSURE,
    SPEED_100M,
    STRONG_WIND_THRESHOLD,
)
from isotach.operators.components import connected_components, label_regions, relabel
from isotach.operators.neighbours import (
    NEIGHBOUR_OFFSETS,
    gather_neighbours,
    join_within_distance,
)
from isotach.workspace import materialize

_START_COLUMNS = (
    "first.ts AS start_ts",
    "first.lat AS start_lat",
    "first.lon AS start_lon",
)


def detect_storms(
    facts: DataFrame,
    min_speed: float = STRONG_WIND_THRESHOLD,
    grid_step: float = GRID_STEP,
) -> DataFrame:
    """Return the size and peak speed of each connected strong-wind region, keyed by its first cell."""
    strong_wind_cells = select_complete_measures(facts, speed=SPEED_100M).filter(
        F.col("speed") >= min_speed
    )
    return (
        label_regions(strong_wind_cells, grid_step, through_time=True)
        .rows.groupBy("region", *POINT_KEY)
        .agg(
            F.min("ts").alias("ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("cells"),
            F.max("speed").alias("speed"),
        )
        .groupBy("region")
        .agg(
            F.expr("min(struct(ts, lat, lon)) AS first"),
            F.max("end_ts").alias("end_ts"),
            F.sum("cells").alias("cell_count"),
            F.count("*").alias("point_count"),
            F.max("speed").cast("float").alias("peak_speed"),
        )
        .selectExpr(*_START_COLUMNS, "* EXCEPT (region, first)")
    )


def detect_pressure_lows(facts: DataFrame, grid_step: float = GRID_STEP) -> DataFrame:
    """Find local pressure minima: cells with lower pressure than all eight neighbours."""
    pressures = select_complete_measures(facts, pressure=PRESSURE)
    return (
        gather_neighbours(pressures, ["pressure"], NEIGHBOUR_OFFSETS, grid_step)
        .filter(
            " AND ".join(
                f"pressure < pressure_{direction}" for direction in NEIGHBOUR_OFFSETS
            )
        )
        .selectExpr(*FACT_KEY, "float(pressure) AS pressure")
    )


def track_pressure_lows(
    facts: DataFrame, max_steps: int = 2, grid_step: float = GRID_STEP
) -> DataFrame:
    """Assign each pressure low a track and a step number within that track.

    Lows one hour and at most ``max_steps`` grid steps apart are linked if they are mutual
    nearest neighbours.
    """
    labelled_lows = detect_pressure_lows(facts, grid_step).selectExpr(
        "*", "string((ts, lat, lon)) AS track"
    )
    lows = materialize(labelled_lows, "lows").rows
    next_hour_lows = lows.withColumn("ts", F.col("ts") - HOUR)

    def is_nearest(partition_col: str, *tiebreak_cols: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(partition_col).orderBy("distance", *tiebreak_cols)
            )
            == 1
        )

    is_mutual_nearest = is_nearest("track_a", "lat_b", "lon_b") & is_nearest(
        "track_b", "lat_a", "lon_a"
    )
    edges = (
        join_within_distance(lows, next_hour_lows, max_steps * grid_step, on=["ts"])
        .withColumn("distance", F.expr("pow(lat_a - lat_b, 2) + pow(lon_a - lon_b, 2)"))
        .withColumn("mutual", is_mutual_nearest)
        .filter("mutual")
        .selectExpr("track_a AS a", "track_b AS b")
    )
    tracked_lows = relabel(lows, "track", connected_components(edges))
    tracks = tracked_lows.groupBy("track").agg(
        F.expr("min(struct(ts, lat, lon)) AS first"), F.count("*").alias("track_length")
    )
    return (
        tracked_lows.join(tracks, "track")
        .withColumn("step_no", hours_between("first.ts", "ts") + 1)
        .selectExpr(*FACT_KEY, "pressure", *_START_COLUMNS, "step_no", "track_length")
    )
