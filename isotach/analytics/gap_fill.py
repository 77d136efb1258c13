"""Fill missing temperatures by interpolating over time, or spatially within each hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.functions.times import HOUR, hours_between, is_whole_hour
from isotach.functions.values import select_complete_measures, null_if_missing
from isotach.model import FACT_KEY, GRID_STEP, POINT_KEY, TEMPERATURE
from isotach.operators.components import label_regions
from isotach.operators.laplace import TILE_POINTS, fill_by_laplace_interpolation
from isotach.operators.neighbours import CARDINAL_OFFSETS, explode_neighbours
from isotach.operators.series import point_time_window, with_window_columns
from isotach.workspace import MaterializedFrame, materialize


def fill_temporal_gaps(facts: DataFrame, max_hours: int = 6) -> DataFrame:
    """Return linearly interpolated temperatures for each hour in gaps of up to ``max_hours``."""
    observed = select_complete_measures(
        facts.filter(is_whole_hour("ts")), temp=TEMPERATURE
    )
    time_window = point_time_window()
    lag_cols = {
        f"last_{name}": F.lag(name).over(time_window) for name in ("ts", "temp")
    }
    return (
        with_window_columns(observed, lag_cols, before=(max_hours + 1) * HOUR)
        .withColumn("gap_hours", (hours_between("last_ts", "ts") - 1).cast("int"))
        .filter(F.col("gap_hours").between(1, max_hours))
        .withColumn("back", F.explode(F.sequence(F.lit(1), "gap_hours")))
        .selectExpr(
            "ts - back * INTERVAL 1 HOUR AS ts",
            *POINT_KEY,
            "temp + (last_temp - temp) * back / (gap_hours + 1) AS filled_temp",
            "gap_hours",
        )
    )


def fill_spatial_gaps(
    facts: DataFrame, tile_points: int = TILE_POINTS, grid_step: float = GRID_STEP
) -> DataFrame:
    """Return the rows with a missing temperature, filled by Laplace interpolation.

    Each filled value equals the mean of its neighbours. Adjacent missing points form a patch
    (a connected component). A patch with no observed neighbour stays null.
    """
    missing_keys = facts.filter(null_if_missing(TEMPERATURE).isNull()).select(*FACT_KEY)
    gaps = _with_boundary_stats(
        label_regions(missing_keys, grid_step, through_time=False), facts, grid_step
    )
    fillable = MaterializedFrame(gaps.rows.filter("coldest IS NOT NULL"), gaps.count)
    filled = fill_by_laplace_interpolation(fillable, tile_points, grid_step)
    return filled.unionByName(gaps.rows.filter("coldest IS NULL")).selectExpr(
        *FACT_KEY,
        "patch_size",
        "greatest(coldest, least(warmest, value)) AS filled_temp",
    )


def _with_boundary_stats(
    gaps: MaterializedFrame, facts: DataFrame, grid_step: float
) -> MaterializedFrame:
    """Add the count and sum of each missing point's observed neighbours, plus patch statistics."""
    neighbours = MaterializedFrame(
        explode_neighbours(gaps.rows, grid_step), len(CARDINAL_OFFSETS) * gaps.count
    )
    observed = select_complete_measures(facts, temp=TEMPERATURE).toDF(
        "ts", "next_lat", "next_lon", "temp"
    )
    neighbour_stats = (
        observed.join(neighbours.for_lookup(), ["ts", "next_lat", "next_lon"])
        .unionByName(gaps.rows, allowMissingColumns=True)
        .groupBy("region", *FACT_KEY)
        .agg(
            F.count("temp").alias("known"),
            F.coalesce(F.sum("temp"), F.lit(0)).alias("known_sum"),
            F.min("temp").alias("coldest"),
            F.max("temp").alias("warmest"),
        )
    )
    point_stats = materialize(neighbour_stats, "holes").rows
    patch_stats = point_stats.groupBy("region").agg(
        F.count("*").alias("patch_size"),
        F.min("coldest").alias("coldest"),
        F.max("warmest").alias("warmest"),
        F.expr("try_divide(sum(known_sum), sum(known)) AS value"),
    )
    return MaterializedFrame(
        point_stats.drop("coldest", "warmest").join(patch_stats, "region"), gaps.count
    )
