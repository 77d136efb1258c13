"""Deterministic k-means clustering.

Spark ML initialises k-means from a sample that depends on partitioning. This implementation
instead initialises one run per feature from that feature's quantile buckets. All runs share one
aggregation per iteration, which collects only one row per cluster to the driver. The run with
the lowest inertia is selected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from isotach.functions.literals import literal, format_literals
from isotach.workspace import MaterializedFrame

_CONVERGENCE_THRESHOLD = 0.005
# Rounding features to three decimals keeps cardinality low enough for an exact percentile.
_QUANTILE_STEPS = 1000


@dataclass(frozen=True)
class _Clustering:
    """A cluster assignment expression (``rule``) and its per-cluster statistics."""

    rule: Column
    clusters: Sequence[Row]

    def scatter(self) -> float:
        """Return the inertia (within-cluster sum of squares), rounded to remove float noise."""
        return float(f"{sum(cluster.scatter for cluster in self.clusters):.9g}")

    def position(self) -> Column:
        """Return the index of each point's cluster in ``clusters``, giving contiguous labels."""
        cluster_ids = F.expr(
            f"array({format_literals(cluster.number for cluster in self.clusters)})"
        )
        return (F.array_position(cluster_ids, self.rule) - 1).cast("int")

    def centres(self, k: int) -> list[list[float]]:
        """Return the centroids. If there are fewer than ``k``, split the highest-inertia cluster."""
        centroids = [cluster.mean for cluster in self.clusters]
        splittable = [
            cluster for cluster in self.clusters if cluster.least != cluster.greatest
        ]
        if len(centroids) < k and splittable:
            centroids.append(
                max(splittable, key=lambda cluster: cluster.scatter).greatest
            )
        return centroids


def k_means(points: MaterializedFrame, features: Sequence[str], k: int) -> Column:
    """Return each point's cluster label, numbered from 0 in ascending centroid order.

    There are fewer than ``k`` clusters only if there are fewer than ``k`` distinct points. A run
    converges once at most 0.5% of points are closer to another centroid. Every iteration before
    that reduces inertia, so all runs converge.
    """
    if not points.count or k == 1:
        return F.lit(0)
    initial_assignments = _build_quantile_assignments(points.rows, features, k)
    active_runs, converged_runs = (
        _evaluate_assignments(
            points.rows, features, initial_assignments, initial_assignments
        ),
        [],
    )
    while active_runs:
        assignments = [
            _assign_nearest_centroid(features, run.centres(k)) for run in active_runs
        ]
        previous_assignments = [run.position() for run in active_runs]
        updates = list(
            zip(
                active_runs,
                _evaluate_assignments(
                    points.rows, features, assignments, previous_assignments
                ),
            )
        )
        active_runs = []
        for previous, current in updates:
            n_reassigned = sum(cluster.newcomers for cluster in current.clusters)
            has_all_clusters = len(previous.centres(k)) == len(previous.clusters)
            if (
                has_all_clusters
                and n_reassigned <= _CONVERGENCE_THRESHOLD * points.count
            ):
                converged_runs.append(previous)
            else:
                active_runs.append(current)

    best = min(converged_runs, key=_Clustering.scatter)
    return _Clustering(
        best.rule, sorted(best.clusters, key=lambda cluster: cluster.mean)
    ).position()


def _build_quantile_assignments(
    points_df: DataFrame, features: Sequence[str], k: int
) -> list[Column]:
    """Build one expression per feature that assigns points to ``k`` quantile buckets."""
    fractions = format_literals(i / k for i in range(1, k))
    rounded_exprs = [f"rint({name} * {_QUANTILE_STEPS})" for name in features]
    quantiles = points_df.selectExpr(
        *(f"percentile({x}, array({fractions}))" for x in rounded_exprs)
    ).first()
    return [
        F.expr(
            " + ".join(f"int({x} > {literal(threshold)})" for threshold in thresholds)
        )
        for x, thresholds in zip(rounded_exprs, quantiles)
    ]


def _assign_nearest_centroid(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Build an expression for the index of each point's nearest centroid."""

    def squared_distance(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({name} - {literal(value)}, 2)"
            for name, value in zip(features, centroid)
        )

    distances_sql = ", ".join(
        f"({squared_distance(centroid)}, {i})" for i, centroid in enumerate(centroids)
    )
    return F.expr(f"array_min(array({distances_sql})).col2")


def _evaluate_assignments(
    points_df: DataFrame,
    features: Sequence[str],
    assignments: Sequence[Column],
    previous_assignments: Sequence[Column],
) -> list[_Clustering]:
    """Compute cluster statistics and reassignment counts for all runs in a single pass."""
    transitions = [
        F.struct(new.alias("number"), old.alias("was"))
        for new, old in zip(assignments, previous_assignments)
    ]
    clusters = sorted(
        points_df.select(
            *features, F.posexplode(F.array(*transitions)).alias("start", "move")
        )
        .groupBy("start", "move.number")
        .agg(
            F.array(*map(F.avg, features)).alias("mean"),
            (F.count("*") * sum(map(F.var_pop, features))).alias("scatter"),
            F.min(F.array(*features)).alias("least"),
            F.max(F.array(*features)).alias("greatest"),
            F.expr("count_if(move.number != move.was) AS newcomers"),
        )
        .collect()
    )
    return [
        _Clustering(
            assignment, [cluster for cluster in clusters if cluster.start == run_index]
        )
        for run_index, assignment in enumerate(assignments)
    ]
