"""Minimum-covariance-determinant estimates for many groups of any size.

This is FAST-MCD (Rousseeuw and Van Driessen, 1999). A concentration step refits an ellipsoid to
the points closest to it, which never raises its determinant. Many starts are concentrated on one
random block of a group, and the best of them on all its points until it settles.

A step over a large group needs neither a sort nor a task that sees the group: blocks sum up their
points by distance, and the sums of the nearest distances give the next ellipsoid.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from isotach.llm.rows import look_up
from isotach.workspace import Stored, store

STARTS = 20
BINS_PER_DOUBLING = 16
SETTLED_GAIN = 1e-3

_FIT = pa.schema(
    {
        "group": pa.string(),
        "size": pa.int64(),
        "center": pa.list_(pa.float64()),
        "whitening": pa.list_(pa.list_(pa.float64())),
        "log_det": pa.float64(),
        "settled": pa.bool_(),
    }
)
_FIT_COLUMNS = from_arrow_schema(_FIT)


def chi_square_quantile(chance: float, freedom: int) -> float:
    """The Wilson-Hilferty approximation."""
    spread = 2 / (9 * freedom)
    return freedom * NormalDist(1 - spread, spread**0.5).inv_cdf(chance) ** 3


@dataclass(frozen=True)
class Ellipsoid:
    """A center, the inverse Cholesky factor of a covariance, and the log of its determinant."""

    center: np.ndarray
    whitening: np.ndarray
    log_det: float

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        """The squared Mahalanobis distance of each row."""
        return np.square((points - self.center) @ np.transpose(self.whitening)).sum(
            axis=1
        )


@dataclass(frozen=True)
class Estimator:
    """Fits the share ``support`` of the points whose covariance has the least determinant.

    ``noise`` is a standard deviation added to each coordinate. It keeps the covariance regular
    where most points agree in one, and says which differences are too small to matter.
    """

    noise: Sequence[float]
    support: float = 0.75
    block_points: int = 2000

    def fit(self, points: DataFrame, min_points: int) -> Stored:
        """``size``, ``center`` and ``whitening`` of each ``group`` with enough distinct ``point``.

        Equal points count once, so that a flood of copies cannot become the norm.
        """
        distinct = store(points.select("group", "point").distinct(), "points")
        sizes = distinct.rows.groupBy("group").agg(F.count("*").alias("size"))
        block = F.pmod(F.xxhash64("point"), F.ceil(F.col("size") / self.block_points))
        blocks = store(
            look_up(distinct.rows, store(sizes, "group-sizes"), "group", "size")
            .where(F.col("size") >= min_points)
            .groupBy("group", "size", block.alias("block"))
            .agg(F.flatten(F.sort_array(F.collect_list("point"))).alias("points")),
            "blocks",
        )
        distinct.free()

        first_blocks = blocks.rows.where("block = 0").groupBy("group")
        starts = first_blocks.applyInArrow(
            lambda first: self._start(first), _FIT_COLUMNS
        )
        passes = [store(starts, "fits")]
        while not (moving := passes[-1].rows.where("NOT settled")).isEmpty():
            passes.append(
                store(self._step(blocks.rows, Stored(moving, passes[-1].count)), "fits")
            )
        settled = reduce(
            DataFrame.union, (fits.rows.where("settled") for fits in passes)
        )
        blocks.free()
        return Stored(settled.drop("log_det", "settled"), passes[0].count)

    def fit_block(self, points: np.ndarray) -> Ellipsoid:
        """The estimate for points that are in memory."""
        random = np.random.default_rng(0)
        seeds = [
            random.permutation(points)[: points.shape[1] + 1] for _ in range(STARTS)
        ]
        starts = (self._ellipsoid(_moments(seed)) for seed in [points, *seeds])
        tried = (
            self._concentrate(points, self._concentrate(points, start))
            for start in starts
        )
        best = min(tried, key=lambda fit: fit.log_det)
        while (better := self._concentrate(points, best)).log_det < best.log_det:
            best = better
        return best

    def _concentrate(self, points: np.ndarray, fit: Ellipsoid) -> Ellipsoid:
        nearest = np.argsort(fit.squared_distances(points), kind="stable")
        chosen = np.sort(nearest[: int(np.ceil(self.support * len(points)))])
        return self._ellipsoid(_moments(points[chosen]))

    def _ellipsoid(self, moments: np.ndarray) -> Ellipsoid:
        """The fit to the inner points, widened to what all points of a normal cloud would give."""
        freedom = len(self.noise)
        spread = 2 / (9 * (freedom + 2))
        edge = chi_square_quantile(self.support, freedom) / (freedom + 2)
        widening = self.support / NormalDist(1 - spread, spread**0.5).cdf(
            edge ** (1 / 3)
        )
        center = moments[0, 1:] / moments[0, 0]
        scatter = moments[1:, 1:] / moments[0, 0] - np.outer(center, center)
        factor = np.linalg.cholesky(widening * scatter + np.diag(np.square(self.noise)))
        return Ellipsoid(
            center, np.linalg.inv(factor), 2 * np.log(factor.diagonal()).sum()
        )

    def _start(self, block: pa.Table) -> pa.Table:
        (row,) = block.to_pylist()
        points = np.reshape(row["points"], (-1, len(self.noise)))
        return _fit_row(row, self.fit_block(points), settled=len(points) == row["size"])

    def _step(self, blocks: DataFrame, fits: Stored) -> DataFrame:
        """One concentration step over all points of the groups in ``fits``."""
        cells = range((len(self.noise) + 1) ** 2)
        keys = ["group", "size", "log_det", "bin"]
        return (
            look_up(blocks.drop("size"), fits, "group", "size")
            .where("center IS NOT NULL")
            .mapInArrow(
                lambda batches: self._sums_by_distance(batches),
                "group string, size bigint, log_det double, bin double, moments array<double>",
            )
            .groupBy(*keys)
            .agg(
                F.expr(
                    f"array({', '.join(f'sum(moments[{n}])' for n in cells)}) AS moments"
                )
            )
            .groupBy("group")
            .applyInArrow(lambda bins: self._refit(bins), _FIT_COLUMNS)
        )

    def _sums_by_distance(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, values in zip(
                batch.drop_columns("points").to_pylist(), batch["points"]
            ):
                points = values.values.to_numpy().reshape(-1, len(self.noise))
                fit = Ellipsoid(row["center"], row["whitening"], row["log_det"])
                bins = np.floor(
                    BINS_PER_DOUBLING * np.log2(1 + fit.squared_distances(points))
                )
                filled = np.unique(bins)
                sums = [_moments(points[bins == one]).ravel() for one in filled]
                same = {
                    name: [row[name]] * len(filled)
                    for name in ("group", "size", "log_det")
                }
                yield pa.record_batch({**same, "bin": filled, "moments": sums})

    def _refit(self, bins: pa.Table) -> pa.Table:
        """Take the nearest bins, and of the last one as much as fills the support."""
        rows = bins.sort_by("bin").to_pylist()
        sums = np.array([row["moments"] for row in rows])
        counts = sums[:, 0]
        wanted = self.support * counts.sum() - (np.cumsum(counts) - counts)
        moments = np.clip(wanted / counts, 0, 1) @ sums
        fit = self._ellipsoid(moments.reshape(len(self.noise) + 1, -1))
        return _fit_row(
            rows[0], fit, settled=rows[0]["log_det"] - fit.log_det < SETTLED_GAIN
        )


def squared_distance(point: Column, center: Column, whitening: Column) -> Column:
    """The squared Mahalanobis distance from a fit, or null without one."""

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def along(axis: Column) -> Column:
        return total(
            F.transform(axis, lambda weight, i: weight * (point[i] - center[i]))
        )

    return total(F.transform(whitening, lambda axis: along(axis) ** 2))


def _moments(points: np.ndarray) -> np.ndarray:
    """The count, the sums and the sums of products, as one symmetric matrix."""
    extended = np.column_stack([np.ones(len(points)), points])
    return extended.T @ extended


def _fit_row(row: dict, fit: Ellipsoid, *, settled: bool) -> pa.Table:
    # The determinant of one block does not compare with that of the whole group.
    log_det = fit.log_det if "log_det" in row else np.inf
    fitted = {"center": fit.center.tolist(), "whitening": fit.whitening.tolist()}
    progress = {"log_det": log_det, "settled": bool(settled)}
    return pa.Table.from_pylist([row | fitted | progress], _FIT)
