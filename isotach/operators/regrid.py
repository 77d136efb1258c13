"""First-order conservative remapping between regular grids whose cells need not nest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.functions.values import select_measures
from isotach.model import POINT_KEY, VARIABLES


def regrid(facts: DataFrame, source_step: float, target_step: float) -> DataFrame:
    """Compute each variable's area-weighted ``mean_value`` and ``coverage`` per target cell.

    Source cells are centred on their grid points, and target cells on their indexes times the
    step. Overlapping targets are computed arithmetically, so this needs no join and only one
    partial aggregation.
    """
    if not (source_step > 0 and target_step > 0):
        raise ValueError("grid steps must be positive")
    df = select_measures(facts, **{name: name for name in VARIABLES})
    overlap = F.lit(1)
    target_area = F.lit(1)
    for axis, extent in zip(POINT_KEY, (_band_height, _width)):
        low, high = F.col(axis) - source_step / 2, F.col(axis) + source_step / 2
        target_indexes = F.sequence(
            *(F.floor(edge / target_step + 0.5) for edge in (low, high))
        )
        df = df.withColumn(f"{axis}_index", F.explode(target_indexes))
        start, end = (
            (F.col(f"{axis}_index") + offset) * target_step for offset in (-0.5, 0.5)
        )
        overlap *= F.greatest(
            extent(F.greatest(low, start), F.least(high, end)), F.lit(0)
        )
        target_area *= extent(start, end)

    weighted_sums = [
        F.struct(
            F.lit(name).alias("measure_name"),
            F.expr(f"sum({name} * overlap) AS total"),
            F.expr(f"sum(overlap) FILTER (WHERE {name} IS NOT NULL) AS area"),
        )
        for name in VARIABLES
    ]
    target_key = ["ts", "lat_index", "lon_index"]
    return (
        df.withColumn("overlap", overlap)
        .filter("overlap > 0")
        .groupBy(*target_key)
        .agg(F.array(*weighted_sums).alias("sums"))
        .select(*target_key, target_area.alias("whole"), F.inline_outer("sums"))
        .filter("area IS NOT NULL")
        .selectExpr(
            *target_key,
            "measure_name",
            "total / area AS mean_value",
            "area / whole AS coverage",
        )
    )


def _band_height(south: Column, north: Column) -> Column:
    """Return ``sin(north) - sin(south)``, with both latitudes clamped to the poles."""
    low, high = (
        F.radians(F.least(F.greatest(x, F.lit(-90)), F.lit(90))) for x in (south, north)
    )
    return 2 * F.cos((high + low) / 2) * F.sin((high - low) / 2)


def _width(west: Column, east: Column) -> Column:
    return east - west
