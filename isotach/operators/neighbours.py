"""Neighbourhood operations on grid points, partitioned into map tiles with overlapping halos."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.functions.literals import format_literals
from isotach.model import GRID_STEP, POINT_KEY, validate_grid_step

TILE_KEY = ("tile_row", "tile_col")

# (north, east) offset in grid steps.
GridOffset = tuple[int, int]
CARDINAL_OFFSETS = {"n": (1, 0), "e": (0, 1), "s": (-1, 0), "w": (0, -1)}
NEIGHBOUR_OFFSETS = {
    **CARDINAL_OFFSETS,
    "ne": (1, 1),
    "se": (-1, 1),
    "sw": (-1, -1),
    "nw": (1, -1),
}
CORNER_OFFSETS = {"sw": (0, 0), "se": (0, 1), "ne": (1, 1), "nw": (1, 0)}

_STENCIL_TILE_POINTS = 64


def tile_index(coordinate: Column, tile_size: float, offset: float = 0.0) -> Column:
    """Return the index of the tile containing a coordinate, for tiles of ``tile_size`` degrees."""
    return F.floor((coordinate + offset) / tile_size)


def explode_offsets(offsets: Iterable[GridOffset], grid_step: float) -> Column:
    """Generate one row per offset, with a 0-based ``step_no`` and ``north`` and ``east`` in degrees."""
    step = validate_grid_step(grid_step)
    structs = (
        f"({format_literals([i, n * step, e * step])})"
        for i, (n, e) in enumerate(offsets)
    )
    return F.expr(f"inline(array({', '.join(structs)})) AS (step_no, north, east)")


def value_at_step(col_name: str, step_no: int) -> Column:
    """Return an aggregate that selects the column's value from the single row with ``step_no``."""
    return F.expr(f"max({col_name}) FILTER (WHERE step_no = {step_no:d})")


def explode_neighbours(df: DataFrame, grid_step: float) -> DataFrame:
    """Repeat each row for its four cardinal neighbours, adding ``next_lat`` and ``next_lon``."""
    return df.select(
        "*", explode_offsets(CARDINAL_OFFSETS.values(), grid_step)
    ).selectExpr(*df.columns, "lat + north AS next_lat", "lon + east AS next_lon")


def replicate_with_halo(
    df: DataFrame, tile_size: float, halo: float, offset: float = 0.0
) -> DataFrame:
    """Replicate each row to every tile within ``halo`` degrees; ``own`` flags the non-halo copy."""
    for index_col, axis in zip(TILE_KEY, map(F.col, POINT_KEY)):
        first = tile_index(axis - halo, tile_size, offset)
        last = tile_index(axis + halo, tile_size, offset)
        df = df.withColumn(index_col, F.explode(F.sequence(first, last)))
    return df.withColumn("own", _is_in_tile(tile_size, offset))


def gather_neighbours(
    df: DataFrame,
    value_cols: Sequence[str],
    directions: Mapping[str, GridOffset],
    grid_step: float = GRID_STEP,
) -> DataFrame:
    """Return each fact key with its ``value_cols`` and its neighbours' as ``<column>_<direction>``.

    Rows are shuffled about once, by time and tile, and only then replicated to their neighbours,
    which needs no further shuffle. A join would shuffle each row once per direction.
    """
    offsets = {
        "": (0, 0),
        **{f"_{name}": offset for name, offset in directions.items()},
    }
    agg_exprs = [
        value_at_step(col_name, step_no).alias(col_name + suffix)
        for step_no, suffix in enumerate(offsets)
        for col_name in value_cols
    ]
    return (
        replicate_with_halo(df, _STENCIL_TILE_POINTS * grid_step, grid_step)
        .repartition("ts", *TILE_KEY)
        .select("*", explode_offsets(offsets.values(), grid_step))
        .selectExpr(
            "ts",
            *TILE_KEY,
            "lat - north AS lat",
            "lon - east AS lon",
            "step_no",
            *value_cols,
        )
        .filter(_is_in_tile(_STENCIL_TILE_POINTS * grid_step))
        .groupBy("ts", *TILE_KEY, *POINT_KEY)
        .agg((F.min("step_no") == 0).alias("has_row"), *agg_exprs)
        .filter("has_row")
        .drop("has_row", *TILE_KEY)
    )


def join_within_distance(
    df_a: DataFrame, df_b: DataFrame, max_distance: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join rows with equal ``on`` keys that are at most ``max_distance`` degrees apart on both axes.

    All other columns get the suffix ``_a`` or ``_b``. The join key includes a small tile, so
    each row is compared with only a fixed number of nearby grid points.
    """

    def build_rename_map(df: DataFrame, suffix: str) -> dict[str, str]:
        return {name: name + suffix for name in df.columns if name not in on}

    tile_size = 2 * max_distance
    tile_cols = {
        name: tile_index(F.col(axis), tile_size)
        for name, axis in zip(TILE_KEY, POINT_KEY)
    }
    left = df_a.withColumns(tile_cols).withColumnsRenamed(build_rename_map(df_a, "_a"))
    right = replicate_with_halo(df_b, tile_size, max_distance).withColumnsRenamed(
        build_rename_map(df_b, "_b")
    )
    return (
        left.join(right, [*on, *TILE_KEY])
        .filter(
            F.expr("greatest(abs(lat_a - lat_b), abs(lon_a - lon_b))") <= max_distance
        )
        .drop("own", *TILE_KEY)
    )


def _is_in_tile(tile_size: float, offset: float = 0.0) -> Column:
    row, col = (tile_index(F.col(axis), tile_size, offset) for axis in POINT_KEY)
    return (F.col("tile_row") == row) & (F.col("tile_col") == col)
