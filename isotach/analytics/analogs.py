"""Nearest-neighbour search for the earlier days with the most similar hourly wind at each point.

The search is exact and never materializes all pairs of days as rows. Each point's history is split
into blocks (eras); a task compares one pair of eras and returns only the top k matches per day.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.times import epoch_day, is_whole_hour
from isotach.functions.values import select_complete_measures
from isotach.model import POINT_KEY, SPEED_100M
from isotach.operators.series import pack_days

BLOCK_DAYS = 8192
_HOURS_PER_DAY = 24
_QUERY_BATCH_SIZE = 256


def find_analog_days(
    facts: DataFrame, num_analogs: int = 3, era_days: int = BLOCK_DAYS
) -> DataFrame:
    """Find the most similar earlier days for each complete day, by RMS wind speed difference."""
    point_window = Window.partitionBy(*POINT_KEY)
    days = _get_complete_days(facts).withColumns(
        {
            "era": F.floor(
                (F.row_number().over(point_window.orderBy("day")) - 1) / era_days
            ),
            "last_era": F.floor((F.count("*").over(point_window) - 1) / era_days),
        }
    )

    def search_era_pair(table: pa.Table) -> pa.Table:
        day = table["day"].to_numpy()
        era = table["era"].to_numpy()
        speeds = (
            table["speeds"].combine_chunks().flatten().to_numpy().astype(np.float64)
        )
        query_idx, match_idx, distance = _find_nearest_earlier_days(
            day,
            speeds.reshape(-1, _HOURS_PER_DAY),
            era == era.max(),
            era == era.min(),
            num_analogs,
        )
        matches = table.select([*POINT_KEY, "day"]).take(query_idx)
        return matches.append_column("analog", [day[match_idx]]).append_column(
            "distance", [distance]
        )

    era_pair = {
        "earlier_era": F.least("era", "other_era"),
        "later_era": F.greatest("era", "other_era"),
    }
    rank_window = Window.partitionBy("day", *POINT_KEY).orderBy("distance", "analog")
    return (
        days.withColumn("other_era", F.explode(F.sequence(F.lit(0), "last_era")))
        .withColumns(era_pair)
        .groupBy(*POINT_KEY, *era_pair)
        .applyInArrow(
            search_era_pair,
            "lat double, lon double, day int, analog int, distance double",
        )
        .select(
            *POINT_KEY,
            F.date_from_unix_date("day").alias("obs_date"),
            F.row_number().over(rank_window).alias("place"),
            F.date_from_unix_date("analog").alias("analog_date"),
            "distance",
        )
        .filter(F.col("place") <= num_analogs)
    )


def _get_complete_days(facts: DataFrame) -> DataFrame:
    """Return each point's days with all 24 hours, as an epoch ``day`` and a ``speeds`` array."""
    days = pack_days(select_complete_measures(facts, speed=SPEED_100M), "speed")
    return days.filter(
        is_whole_hour("day_start") & (F.col("hours") == _HOURS_PER_DAY)
    ).select(
        *POINT_KEY,
        epoch_day("day_start").alias("day"),
        F.col("by_hour").alias("speeds"),
    )


def _find_nearest_earlier_days(
    day: np.ndarray,
    speeds: np.ndarray,
    is_query: np.ndarray,
    is_candidate: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, the indices of their ``k`` nearest earlier candidates, and distances.

    The difference in mean speed is a lower bound on the distance between two days. Days are sorted
    by mean, a first pass over those with similar means gives a search radius, and candidates
    outside that radius are pruned.
    """
    mean = speeds.mean(axis=1)
    by_mean = np.argsort(mean)
    queries = by_mean[is_query[by_mean]]
    candidates = by_mean[is_candidate[by_mean]]
    results = []
    for batch in np.array_split(queries, -(-len(queries) // _QUERY_BATCH_SIZE)):
        low, high = np.searchsorted(mean[candidates], [mean[batch[0]], mean[batch[-1]]])
        shortlist = candidates[
            max(low - _QUERY_BATCH_SIZE, 0) : high + _QUERY_BATCH_SIZE
        ]
        if len(shortlist) < len(candidates):
            radius = np.sqrt(
                _compute_distance_bounds(day, speeds, batch, shortlist, k)[1]
                / _HOURS_PER_DAY
            )
            min_mean = (mean[batch] - radius).min()
            max_mean = (mean[batch] + radius).max()
            shortlist = candidates[
                (mean[candidates] >= min_mean) & (mean[candidates] <= max_mean)
            ]
        lower_bounds, cutoff = _compute_distance_bounds(
            day, speeds, batch, shortlist, k
        )
        rows, columns = np.nonzero(
            np.isfinite(lower_bounds) & (lower_bounds <= cutoff[:, None])
        )
        query_idx = batch[rows]
        match_idx = shortlist[columns]
        sq_distances = np.cumsum((speeds[query_idx] - speeds[match_idx]) ** 2, axis=1)[
            :, -1
        ]
        distance = np.sqrt(sq_distances / _HOURS_PER_DAY)
        order = np.lexsort((day[match_idx], distance, query_idx))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        results.append((query_idx[top_k], match_idx[top_k], distance[top_k]))
    return tuple(np.concatenate(arrays) for arrays in zip(*results))


def _compute_distance_bounds(
    day: np.ndarray,
    speeds: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Bound squared Euclidean distances using one matrix product, allowing for rounding error.

    Returns a lower bound for each query-candidate pair (infinite unless the candidate is earlier),
    and an upper bound on each query's ``k``-th smallest squared distance.
    """
    a, b = speeds[queries], speeds[candidates]
    sq_norm_sums = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)
    sq_distances = np.where(
        day[candidates] < day[queries][:, None], sq_norm_sums - 2 * a @ b.T, np.inf
    )
    tolerance = 1e-12 * sq_norm_sums
    kth = min(k, len(candidates)) - 1
    return (
        sq_distances - tolerance,
        np.partition(sq_distances + tolerance, kth, axis=1)[:, kth],
    )
