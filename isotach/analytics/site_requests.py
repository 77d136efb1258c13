"""Batch time-range queries for site wind statistics, at a cost independent of the range length.

Each point's time series is pre-aggregated into a tree: hours, days, 32-day and 1024-day spans.
A range is covered by the largest nodes that fit inside it. These are all children of a node
containing one of its two endpoints, so a request reads a few dozen nodes per level, whether it
spans an hour or thirty years.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.analytics.sites import snap_to_grid
from isotach.functions.times import MICROS_PER_HOUR, epoch_micros
from isotach.functions.values import select_complete_measures
from isotach.model import GRID_STEP, POINT_KEY, SPEED_100M

_MICROS_PER_DAY = 24 * MICROS_PER_HOUR
# Node duration at each level, in microseconds. Leaf nodes are single rows.
_LEVEL_SPANS = (1, _MICROS_PER_DAY, 32 * _MICROS_PER_DAY, 1024 * _MICROS_PER_DAY)
_OPEN_END = 2**62
_SALT_BUCKETS = 32


def compute_request_stats(
    requests: DataFrame,
    sites: DataFrame,
    facts: DataFrame,
    grid_step: float = GRID_STEP,
) -> DataFrame:
    """Return each request's ``status`` and the count, mean and maximum of hub-height speed."""
    snapped_sites = snap_to_grid(sites, grid_step).selectExpr(
        "site_id", *POINT_KEY, "true AS is_known"
    )
    is_invalid_period = F.col("to_ts") <= F.col("from_ts")
    rejection_reason = F.when(F.isnull("is_known"), "unknown_site").when(
        is_invalid_period, "bad_period"
    )
    resolved_requests = requests.join(snapped_sites, "site_id", "left").select(
        "request_id",
        *POINT_KEY,
        F.coalesce(epoch_micros("from_ts"), F.lit(-_OPEN_END)).alias("since"),
        F.coalesce(epoch_micros("to_ts"), F.lit(_OPEN_END)).alias("until"),
        rejection_reason.alias("refusal"),
    )
    speeds = select_complete_measures(facts, speed=SPEED_100M).join(
        snapped_sites, list(POINT_KEY), "left_semi"
    )
    covering_nodes = (
        resolved_requests.filter("refusal IS NULL")
        .select("*", _explode_probe_keys())
        .join(_build_aggregate_tree(speeds), [*POINT_KEY, "span", "parent"])
        .filter("start >= since AND start + span <= until")
        .select("request_id", "n", "total", "peak")
    )
    return (
        covering_nodes.unionByName(
            resolved_requests.select("request_id", "refusal"), allowMissingColumns=True
        )
        .groupBy("request_id")
        .agg(
            F.expr("coalesce(max(refusal), if(sum(n) > 0, 'ok', 'no_data')) AS status"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("value_count"),
            (F.sum("total") / F.sum("n")).alias("mean_speed"),
            F.max("peak").cast("float").alias("max_speed"),
        )
    )


def _build_aggregate_tree(speeds: DataFrame) -> DataFrame:
    """Build an aggregate node per point, ``span`` and ``start``, with its ``parent``'s start time.

    Every request joins to the top level, which has no parent. Its few nodes are replicated across
    salt buckets instead, so that requests for a popular site do not skew the join.
    """
    agg_exprs = [
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.max("peak").alias("peak"),
    ]
    leaf_nodes = speeds.withColumn("start", epoch_micros("ts")).selectExpr(
        *POINT_KEY, "1L AS span", "start", "1L AS n", "speed AS total", "speed AS peak"
    )
    internal_nodes = (
        leaf_nodes.groupBy(
            *POINT_KEY, _node_start("start", F.lit(_MICROS_PER_DAY)).alias("day")
        )
        .agg(*agg_exprs)
        .withColumn("span", F.explode(F.lit(list(_LEVEL_SPANS[1:]))))
        .groupBy(*POINT_KEY, "span", _node_start("day", F.col("span")).alias("start"))
        .agg(*agg_exprs)
    )
    parents = [
        F.when(F.col("span") == span, F.array(_node_start("start", F.lit(parent_span))))
        for span, parent_span in itertools.pairwise(_LEVEL_SPANS)
    ]
    salts = F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1))
    return leaf_nodes.unionByName(internal_nodes).withColumn(
        "parent", F.explode(F.coalesce(*parents, salts))
    )


def _explode_probe_keys() -> Column:
    """Explode a request into one row per (``span``, ``parent``) join key that it must probe."""

    def make_probe_key(span: int, parent: Column) -> Column:
        return F.struct(
            F.lit(span).cast("bigint").alias("span"), parent.alias("parent")
        )

    probe_keys = [
        make_probe_key(
            _LEVEL_SPANS[-1], F.pmod(F.xxhash64("request_id"), F.lit(_SALT_BUCKETS))
        )
    ]
    for (span, parent_span), endpoint in itertools.product(
        itertools.pairwise(_LEVEL_SPANS), ("since", "until")
    ):
        parent_start = _node_start(endpoint, F.lit(parent_span))
        probe_keys.append(
            F.when(parent_start != F.col(endpoint), make_probe_key(span, parent_start))
        )
    return F.inline(F.array_distinct(F.array(*probe_keys)))


def _node_start(micros_col: str, span: Column) -> Column:
    return F.col(micros_col) - F.pmod(micros_col, span)
