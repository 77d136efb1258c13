"""Laplace interpolation: fill patches of holes so that each equals the mean of its neighbours.

Each patch is one linear system: Laplace's equation, with the surrounding known values as boundary
conditions. A hole row has its fact key, the count (``known``) and sum (``known_sum``) of its known
neighbours and, for its patch, the ``region``, the ``patch_size``, the minimum (``coldest``) and
maximum (``warmest``) boundary values and an initial guess in ``value``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.model import FACT_KEY, GRID_STEP
from isotach.operators.components import find_adjacent_pairs
from isotach.operators.neighbours import explode_neighbours, tile_index
from isotach.workspace import MaterializedFrame, materialize

# Patches of up to TILE_POINTS**2 points are solved in one task; larger ones are solved tile by tile.
TILE_POINTS = 384

_HOLES_PER_BATCH = 20_000
# Convergence tolerance for a patch's RMS residual, relative to its largest absolute boundary value.
_TOLERANCE = 1e-10


def fill_by_laplace_interpolation(
    holes: MaterializedFrame,
    tile_points: int = TILE_POINTS,
    grid_step: float = GRID_STEP,
) -> DataFrame:
    """Return the holes with their interpolated ``value``. Every patch must have a known neighbour."""
    threshold = (_TOLERANCE * F.greatest(F.abs("coldest"), F.abs("warmest"))) ** 2
    df = holes.rows.withColumn("goal", threshold)
    fits_one_task = F.col("patch_size") <= tile_points**2
    small_patches = df.filter(fits_one_task)
    large_patches = df.filter(~fits_one_task)
    batch_id = F.pmod(F.hash("region"), F.lit(holes.count // _HOLES_PER_BATCH + 1))
    filled_dfs = [
        _solve_in_batches(small_patches.withColumn("batch", batch_id), grid_step)
    ]
    if holes.count > tile_points**2:
        filled_dfs += _solve_by_tiles(
            materialize(large_patches, "patches"), tile_points, grid_step
        )
    return reduce(DataFrame.unionByName, filled_dfs).drop("goal")


def _solve_in_batches(holes: DataFrame, grid_step: float) -> DataFrame:
    batches = holes.groupBy("batch")
    schema = holes.schema.toNullable()
    return batches.applyInArrow(
        lambda batch: _solve_conjugate_gradient(batch, grid_step), schema
    ).drop("batch")


def _solve_conjugate_gradient(holes: pa.Table, grid_step: float) -> pa.Table:
    """Solve for ``value`` by the conjugate gradient method, vectorised over all patches in the table."""
    axes = [holes["ts"].cast(pa.int64()), holes["lat"], holes["lon"]]
    left, right = find_adjacent_pairs(
        [axis.to_numpy() for axis in axes], (0, grid_step, grid_step)
    )
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    degree = holes["known"].to_numpy() + np.bincount(src, minlength=len(holes))
    patch_ids = holes["region"].combine_chunks().dictionary_encode().indices.to_numpy()

    def apply_laplacian(x: np.ndarray) -> np.ndarray:
        return degree * x - np.bincount(src, x[dst], len(x))

    def divide_per_patch(
        numerator: np.ndarray, denominator: np.ndarray, active: np.ndarray
    ) -> np.ndarray:
        return np.divide(
            numerator, denominator, out=np.zeros_like(numerator), where=active
        )[patch_ids]

    solution = holes["value"].to_numpy()
    known_sum = holes["known_sum"].to_numpy()
    direction = residual = known_sum - apply_laplacian(solution)
    error = np.bincount(patch_ids, residual**2)
    threshold = np.bincount(patch_ids, holes["goal"].to_numpy())
    while (active := error > threshold).any():
        laplacian_direction = apply_laplacian(direction)
        alpha = divide_per_patch(
            error, np.bincount(patch_ids, direction * laplacian_direction), active
        )
        solution = solution + alpha * direction
        residual = residual - alpha * laplacian_direction
        error, prev_error = np.bincount(patch_ids, residual**2), error
        direction = residual + divide_per_patch(error, prev_error, active) * direction
    return holes.set_column(holes.schema.get_field_index("value"), "value", [solution])


def _solve_by_tiles(
    unsolved: MaterializedFrame, tile_points: int, grid_step: float
) -> Iterator[DataFrame]:
    """Apply the Schwarz alternating method: solve each tile with the values outside it held fixed.

    Cycles through three tilings, offset by a third of a tile, so every hole lies well inside a
    tile in at least one of them. Patches are yielded as they converge.
    """
    offsets = [tile_points * i // 3 * grid_step for i in range(3)]
    while unsolved.count:
        for offset in offsets:
            updated = _run_schwarz_sweep(
                unsolved.rows, tile_points * grid_step, offset, grid_step
            )
            previous = unsolved
            unsolved = materialize(updated, "sweep")
            previous.free()
        converged = materialize(
            _find_converged_regions(unsolved.rows, grid_step), "solved"
        )
        if converged.count:
            previous = unsolved
            regions = converged.for_lookup()
            yield materialize(
                previous.rows.join(regions, "region", "left_semi"), "patches"
            ).rows
            unsolved = materialize(
                previous.rows.join(regions, "region", "left_anti"), "patches"
            )
            previous.free()
        converged.free()


def _find_converged_regions(holes: DataFrame, grid_step: float) -> DataFrame:
    neighbour_totals = (
        explode_neighbours(holes, grid_step)
        .groupBy("ts", F.col("next_lat").alias("lat"), F.col("next_lon").alias("lon"))
        .agg(F.count("*").alias("holes"), F.sum("value").alias("hole_sum"))
    )
    residual = "known_sum - known * value + coalesce(hole_sum - holes * value, 0)"
    return (
        holes.join(neighbour_totals, list(FACT_KEY), "left")
        .groupBy("region")
        .agg(F.expr(f"sum(pow({residual}, 2)) <= sum(goal) AS is_solved"))
        .filter("is_solved")
        .select("region")
    )


def _run_schwarz_sweep(
    holes: DataFrame, tile_size: float, offset: float, grid_step: float
) -> DataFrame:
    def tile_key(*axes: str) -> Column:
        return F.array(*(tile_index(F.col(axis), tile_size, offset) for axis in axes))

    cross_tile_totals = (
        explode_neighbours(holes, grid_step)
        .filter(tile_key("lat", "lon") != tile_key("next_lat", "next_lon"))
        .groupBy("ts", F.col("next_lat").alias("lat"), F.col("next_lon").alias("lon"))
        .agg(F.count("*").alias("fixed"), F.sum("value").alias("fixed_sum"))
    )
    tiles = holes.join(cross_tile_totals, list(FACT_KEY), "left").withColumns(
        {
            "boundary": F.struct("known", "known_sum", "goal"),
            "goal": F.col("goal") / 100,
            "known": F.expr("known + coalesce(fixed, 0)"),
            "known_sum": F.expr("known_sum + coalesce(fixed_sum, 0)"),
            "batch": F.concat("region", tile_key("lat", "lon").cast("string")),
        }
    )
    solved = _solve_in_batches(tiles.drop("fixed", "fixed_sum"), grid_step)
    return solved.selectExpr(
        "* EXCEPT (known, known_sum, goal, boundary)", "boundary.*"
    )
