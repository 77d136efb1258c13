"""Conversions between dense grids and rows.

A slice is one variable at one time on one tile: axes ``lats`` and ``lons``, and ``cells`` in
row-major order. A cell row has ``var_name``, ``lat``, ``lon``, ``time0`` and ``reading``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.functions.geo import is_on_grid
from isotach.functions.literals import literal
from isotach.functions.values import is_present, null_if_missing
from isotach.model import GRID_STEP, POINT_KEY, Box, FileMonth
from isotach.operators.neighbours import value_at_step


def is_well_formed() -> Column:
    """Return whether a slice has exactly one value for every point of its axes."""
    return F.expr(
        "(cells IS NOT NULL AND size(cells) = bigint(size(lats)) * size(lons)) IS TRUE"
    )


def filter_by_file_month(slices: DataFrame, month: FileMonth) -> DataFrame:
    """Return the slices published under ``month``, regardless of their timestamps."""
    return slices.filter(
        (F.col("file_year") == month.year) & (F.col("file_month") == month.month)
    )


def flatten(
    slices: DataFrame,
    box: Box | None = None,
    keep: Sequence[str] = (),
    *,
    gathered: bool = False,
) -> DataFrame:
    """Explode well-formed slices into one row per cell, with the ``keep`` columns first.

    Cells outside ``box`` or without coordinates are dropped, and missing values become null.
    Latitudes are filtered first, so grid rows outside the box are never exploded.

    Set ``gathered`` if the result will be deduplicated. Exact duplicate slices are dropped, and
    grid rows are range-partitioned by time before being exploded. This co-locates all duplicates
    of a cell in one partition while shuffling far less data than repartitioning the cells would.
    """
    passthrough_cols = [*keep, "var_name", "time0", "lons"]
    grid_row = F.expr("slice(cells, lat_no * size(lons) + 1, size(lons))")
    valid_slices = slices.filter(is_well_formed()).select(
        *passthrough_cols, "lats", "cells"
    )
    grid_rows = (
        (valid_slices.distinct() if gathered else valid_slices)
        .select(*passthrough_cols, "cells", F.posexplode("lats").alias("lat_no", "lat"))
        .filter(box.holds_lat() if box else is_present("lat"))
        .select(*passthrough_cols, "lat", grid_row.alias("cells"))
    )
    return (
        (
            grid_rows.repartitionByRange("time0", "var_name", "lat")
            if gathered
            else grid_rows
        )
        .select(
            *passthrough_cols, "lat", F.posexplode("cells").alias("lon_no", "reading")
        )
        .withColumns(
            {"lon": F.get("lons", "lon_no"), "reading": null_if_missing("reading")}
        )
        .filter(box.holds_lon() if box else is_present("lon"))
        .select(*keep, "var_name", *POINT_KEY, "time0", "reading")
    )


def get_maps_at_time(slices: DataFrame, timestamp: datetime) -> DataFrame:
    """Return every variable's map at an exact timestamp, keeping the minimum of duplicate readings.

    Parquet predicate pushdown does not support timestamps without a time zone, so a narrow scan
    first finds the file months that contain the timestamp, and only their arrays are read.
    """
    matching = slices.filter(f"time0 = {literal(timestamp)}")
    years, months = matching.agg(
        F.collect_set("file_year"), F.collect_set("file_month")
    ).first()
    return (
        flatten(
            matching.filter(
                F.col("file_year").isin(years) & F.col("file_month").isin(months)
            )
        )
        .groupBy("var_name", *POINT_KEY)
        .agg(F.min("reading").alias("reading"), F.count("*").alias("copies"))
    )


def pack_tiles(
    facts: DataFrame, measure: str, grid_step: float = GRID_STEP
) -> DataFrame:
    """Build a dense ``cells`` array per time and one-degree tile; the inverse of :func:`flatten`.

    Cells are ordered east, then north, from the tile's corner (``tile_lat``, ``tile_lon``) and
    are null where the facts have no value. Off-grid points are dropped.
    """
    cells_per_side = round(1 / grid_step)
    if cells_per_side * grid_step != 1:
        raise ValueError(
            f"a step of {grid_step} does not divide a degree into whole squares"
        )
    corner = [F.floor(axis).cast("int").alias(f"tile_{axis}") for axis in POINT_KEY]
    row_index, col_index = (
        (F.col(axis) - F.floor(axis)) * cells_per_side for axis in POINT_KEY
    )
    return (
        facts.filter(is_on_grid(grid_step))
        .withColumns(
            {
                "step_no": (row_index * cells_per_side + col_index).cast("int"),
                "value": null_if_missing(measure),
            }
        )
        .groupBy("ts", *corner)
        .agg(
            F.array(
                *(
                    value_at_step("value", step_no)
                    for step_no in range(cells_per_side**2)
                )
            ).alias("cells"),
            F.count("value").cast("int").alias("value_count"),
        )
    )
