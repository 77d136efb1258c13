"""Find the spatial patterns that explain most of the variance in hub-height wind speed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.functions.values import select_complete_measures
from isotach.model import GRID_STEP, POINT_KEY, SPEED_100M
from isotach.operators.eigen import compute_leading_eigenvectors
from isotach.operators.tiled_matrix import (
    BLOCK_SIZE,
    Batches,
    TiledMatrix,
    assign_blocks,
    to_tiles,
    deserialize_rows,
)
from isotach.workspace import cached, run_concurrently, materialize

_REGION_DEGREES = 256 * GRID_STEP
_MIN_VARIANCE_SHARE = 1e-9
_TOLERANCE = 1e-3
_COLUMNS = ("mode_no", *POINT_KEY, "loading", "variance_share")


def compute_variability_modes(
    facts: DataFrame,
    modes: int = 3,
    block_size: int = BLOCK_SIZE,
    width: int | None = None,
) -> DataFrame:
    """Compute the leading empirical orthogonal functions, with one ``loading`` per mode and point.

    Decomposes the time-by-point anomaly matrix, in which speeds are mean-centred per point and
    missing values are filled with zero.
    """
    speeds = select_complete_measures(facts, speed=SPEED_100M)
    moments = speeds.groupBy(*POINT_KEY).agg(
        F.avg("speed").alias("mean"), F.expr("var_pop(speed) * count(*) AS squares")
    )
    region_key = F.array(
        *(F.floor(F.col(axis) / _REGION_DEGREES) for axis in POINT_KEY)
    )
    timestamps = speeds.select("ts").distinct()
    points, times = run_concurrently(
        facts.sparkSession,
        lambda: materialize(
            assign_blocks(moments, POINT_KEY, "col", region_key, block_size), "points"
        ),
        lambda: materialize(
            assign_blocks(timestamps, ["ts"], "row", F.year("ts"), block_size), "times"
        ),
    )
    total_variance = points.rows.agg(F.sum("squares")).first()[0]
    if not total_variance:
        return (
            points.rows.selectExpr("0", *POINT_KEY, "0D", "0D").toDF(*_COLUMNS).limit(0)
        )

    entries = (
        speeds.join(points.for_lookup(), list(POINT_KEY))
        .join(times.for_lookup(), "ts")
        .withColumn("value", F.expr("speed - mean"))
    )
    with cached(to_tiles(entries)) as tiles:
        matrix = TiledMatrix(tiles, times.count, points.count)
        min_eigenvalue = _MIN_VARIANCE_SHARE * total_variance
        eigenvalues, eigenvectors = compute_leading_eigenvectors(
            matrix, modes, min_eigenvalue, _TOLERANCE, width
        )
    variance_shares = F.lit((eigenvalues / total_variance).tolist()).cast(
        "array<double>"
    )
    return (
        eigenvectors.mapInArrow(
            _unpack_loadings,
            "col_block string, col_slot int, mode_no int, loading double",
        )
        .join(points.for_lookup(), ["col_block", "col_slot"])
        .withColumn("variance_share", F.element_at(variance_shares, F.col("mode_no")))
        .select(*_COLUMNS)
    )


def _unpack_loadings(batches: Batches) -> Batches:
    for block in deserialize_rows(batches):
        slot_indices, mode_indices = np.indices(
            block["vectors"].shape, np.int32
        ).reshape(2, -1)
        yield pa.record_batch(
            {
                "col_block": pa.repeat(block["col_block"], len(slot_indices)),
                "col_slot": slot_indices,
                "mode_no": mode_indices + 1,
                "loading": block["vectors"].ravel(),
            }
        )
