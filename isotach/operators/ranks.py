"""Exact order statistics of groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotach.workspace import materialize


def log_bucket(value_col: str, per_octave: int = 4) -> Column:
    """Return an order-preserving bucket index: linear near zero, logarithmic beyond magnitude one."""
    return F.expr(f"floor(asinh({value_col}) * {per_octave:d} / ln(2))")


def compute_order_statistics(
    df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, str],
    *,
    bucket: Column | None = None,
    weight: str | None = None,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return each group's size ``n``, its values at ``ranks`` and the totals of the ``sums`` columns.

    ``ranks`` maps output columns to SQL for a 1-based position in terms of ``n``. ``weight``
    names an optional frequency column; without it each row counts once. Keys and values must not
    be null, and ``bucket`` must be non-decreasing in the value.

    A histogram identifies the buckets that contain the requested ranks. Only the distinct values
    in those few buckets are then sorted, so no task processes all the rows of a group.
    """
    bucketed = df.withColumns(
        {
            "bucket": log_bucket(value_col) if bucket is None else bucket,
            "size": F.lit(1) if weight is None else F.col(weight),
        }
    )
    group_window = Window.partitionBy(*key_cols)
    target_buckets = (
        bucketed.groupBy(*key_cols, "bucket")
        .agg(*(F.sum(name).alias(name) for name in ("size", *sums)))
        .withColumns(
            {
                "through": _cumulative_size(key_cols, "bucket"),
                "n": F.sum("size").over(group_window),
                **{name: F.sum(name).over(group_window) for name in sums},
            }
        )
        .filter(" OR ".join(map(_contains_rank_sql, ranks.values())))
        .selectExpr(*key_cols, "bucket", "through - size AS below", "n", *sums)
    )

    passthrough_aggs = [F.max(name).alias(name) for name in ("n", *sums)]
    rank_aggs = [
        F.expr(f"max({value_col}) FILTER (WHERE {_contains_rank_sql(rank)}) AS {name}")
        for name, rank in ranks.items()
    ]
    return (
        bucketed.select(*key_cols, "bucket", value_col, "size")
        .join(
            materialize(target_buckets, "buckets").for_lookup(), [*key_cols, "bucket"]
        )
        .groupBy(*key_cols, "below", value_col)
        .agg(F.sum("size").alias("size"), *passthrough_aggs)
        .withColumn(
            "through",
            F.col("below") + _cumulative_size([*key_cols, "below"], value_col),
        )
        .groupBy(*key_cols)
        .agg(*passthrough_aggs, *rank_aggs)
    )


def _cumulative_size(partition_cols: Sequence[str], order_col: str) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _contains_rank_sql(rank: str) -> str:
    """Return SQL that tests whether ``rank`` is among the ``size`` positions ending at ``through``."""
    return f"({rank}) BETWEEN through - size + 1 AND through"
