"""Group grid points into wind regimes by their long-term wind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.functions.values import select_complete_measures
from isotach.learning.kmeans import k_means
from isotach.model import POINT_KEY, SPEED_100M, U_100M, V_100M
from isotach.workspace import materialize


def cluster_wind_regimes(facts: DataFrame, regimes: int = 4) -> DataFrame:
    """Each point's mean wind and its ``regime``, numbered from the calmest.

    The same facts give the same regimes on any cluster, so a map of them keeps its colours.
    """
    hours = select_complete_measures(facts, u=U_100M, v=V_100M, speed=SPEED_100M)
    means = [F.avg(name).alias(f"mean_{name}") for name in ("u", "v", "speed")]
    points = materialize(hours.groupBy(*POINT_KEY).agg(*means), "regimes")
    regime = k_means(points, ["mean_speed", "mean_u", "mean_v"], regimes)
    return points.rows.withColumn("regime", regime)
