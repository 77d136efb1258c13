"""Maximum-likelihood Weibull fits of wind speed, in two passes over the fact table.

The likelihood needs sums of ``exp(-k * depth)``, with ``depth = ln(max_speed / speed)``, for
many candidate shapes ``k``. To avoid a pass per candidate, these log ratios are binned on a
geometric scale and each bin stores the power sums about its centre. A Taylor series then gives
the sums for any ``k`` to about eight digits, from at most a few hundred bins per point,
regardless of series length.
"""

from __future__ import annotations

import itertools
import math
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.functions.values import select_complete_measures
from isotach.model import POINT_KEY, SPEED_100M
from isotach.workspace import materialize

_BINS_PER_OCTAVE = 8
_NUM_MOMENTS = 8
_BISECTION_STEPS = 32
_FEW_POINTS = 10_000
_FIT_SCHEMA = (
    "lat double, lon double, value_count bigint, shape_k double, scale_c double"
)


def fit_weibull(
    facts: DataFrame, min_values: int = 30, min_spread: float = 1.1
) -> DataFrame:
    """Fit Weibull ``shape_k`` and ``scale_c`` to each point's positive hub-height speeds.

    A point needs at least ``min_values`` speeds and a max-to-min ratio of at least ``min_spread``.
    """
    speeds = select_complete_measures(facts, speed=SPEED_100M).filter("speed > 0")
    point_stats = speeds.groupBy(*POINT_KEY).agg(
        F.count("*").alias("n"),
        F.min("speed").alias("least"),
        F.max("speed").alias("top"),
    )
    is_fittable = (F.col("n") >= min_values) & (
        F.col("top") >= min_spread * F.col("least")
    )
    points = materialize(
        point_stats.filter(is_fittable).filter("top > least").select(*POINT_KEY, "top"),
        "weibull",
    )
    if points.count > _FEW_POINTS:
        # On a large grid, a task sees too few rows per point for partial aggregation to help,
        # and the bin rows are wide, so repartition first.
        speeds = speeds.repartition(*POINT_KEY, F.year("ts"))

    log_ratio = F.col("depth")
    bins_per_log_unit = _BINS_PER_OCTAVE / math.log(2)
    centre = F.when(
        log_ratio > 0,
        F.exp(F.rint(F.ln(log_ratio) * bins_per_log_unit) / bins_per_log_unit),
    ).otherwise(0)
    powers = itertools.accumulate(
        [log_ratio - F.col("centre")] * (_NUM_MOMENTS - 1), operator.mul
    )
    return (
        speeds.join(points.for_lookup(), list(POINT_KEY))
        .withColumn("depth", F.expr("ln(top / speed)"))
        .withColumn("centre", centre)
        .groupBy(*POINT_KEY, "top", "centre")
        .agg(F.array("centre", F.count("*"), *map(F.sum, powers)).alias("bin"))
        .groupBy(*POINT_KEY, "top")
        .agg(F.flatten(F.sort_array(F.collect_list("bin"))).alias("bins"))
        .mapInArrow(_fit_batches, _FIT_SCHEMA)
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bins = batch["bins"].flatten().to_numpy().reshape(-1, _NUM_MOMENTS + 1)
        bin_counts = batch["bins"].value_lengths().to_numpy() // (_NUM_MOMENTS + 1)
        point_indices = np.repeat(np.arange(len(batch)), bin_counts)
        count, shape, relative_scale = _maximise_likelihood(
            point_indices, bins[:, 0], bins[:, 1:].T
        )
        yield pa.record_batch(
            {
                "lat": batch["lat"],
                "lon": batch["lon"],
                "value_count": count.astype(np.int64),
                "shape_k": shape,
                "scale_c": batch["top"].to_numpy() * relative_scale,
            }
        )


def _maximise_likelihood(
    point_indices: np.ndarray, bin_centres: np.ndarray, power_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Solve for all shapes by vectorised bisection; ``point_indices`` maps each bin to its point."""

    def weighted_sum(sums: np.ndarray, shape: np.ndarray) -> np.ndarray:
        k, series = shape[point_indices], 0.0
        for power in reversed(range(len(sums))):
            series = sums[power] - series * k / (power + 1)
        return np.bincount(point_indices, np.exp(-k * bin_centres) * series)

    log_ratio_sums = bin_centres * power_sums[:-1] + power_sums[1:]
    count = np.bincount(point_indices, power_sums[0])
    mean_log_ratio = np.bincount(point_indices, log_ratio_sums[0]) / count
    # The exponentially weighted mean log ratio lies in [0, ln(count) / k], which brackets the root.
    low = 1 / mean_log_ratio
    high = (1 + np.log(count)) / mean_log_ratio
    for _ in range(_BISECTION_STEPS):
        shape = np.sqrt(low * high)
        too_low = (
            weighted_sum(log_ratio_sums, shape) / weighted_sum(power_sums, shape)
            + 1 / shape
            > mean_log_ratio
        )
        low = np.where(too_low, shape, low)
        high = np.where(too_low, high, shape)
    return count, shape, (weighted_sum(power_sums, shape) / count) ** (1 / shape)
