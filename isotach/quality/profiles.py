"""Lightweight profiles of large tables. Each scans its table once and shuffles only aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.functions.values import missing_as_null
from isotach.model import CELL_KEY, MEASURES, POINT_KEY
from isotach.operators.readings import filter_valid_readings

QUANTILE_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)
ALL_PERIODS = "all"

# Sketch sizes chosen for about 0.1% rank error and 0.8% distinct-count error.
_QUANTILE_SKETCH_ITEMS = 2048
_DISTINCT_SKETCH_BITS = 14


def estimate_measure_quantiles(
    facts: DataFrame, probabilities: Sequence[float] = QUANTILE_PROBABILITIES
) -> DataFrame:
    """Estimate each measure's quantiles per year, and overall by merging the yearly sketches."""
    sketches = [
        F.struct(
            F.lit(name).alias("measure_name"),
            F.count(name).alias("value_count"),
            F.kll_sketch_agg_float(name, _QUANTILE_SKETCH_ITEMS).alias("sketch"),
        )
        for name in MEASURES
    ]
    group_columns = ["measure_name", "period_name"]
    probability_array = F.lit([float(probability) for probability in probabilities])
    return (
        missing_as_null(facts, *MEASURES)
        .groupBy(F.year("ts").alias("year"))
        .agg(F.array(*sketches).alias("sketches"))
        .select("year", F.inline("sketches"))
        .filter("value_count > 0")
        .withColumn("period_name", _explode_period_rollup("year"))
        .groupBy(*group_columns)
        .agg(
            F.sum("value_count").alias("value_count"),
            F.kll_merge_agg_float("sketch", _QUANTILE_SKETCH_ITEMS).alias("sketch"),
        )
        .withColumn("fraction", probability_array)
        .withColumn(
            "estimate", F.kll_sketch_get_quantile_float("sketch", probability_array)
        )
        .selectExpr(
            *group_columns, "value_count", "inline(arrays_zip(fraction, estimate))"
        )
        .select(*group_columns, "fraction", "value_count", "estimate")
    )


def estimate_distinct_cells(readings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct cells and points per variable, both daily and overall.

    A theta sketch retains the smallest hashes, so its estimate depends only on the set of values.
    Estimates from Spark's HLL sketch vary with input order.
    """
    sketch_bits = _DISTINCT_SKETCH_BITS
    return (
        filter_valid_readings(readings)
        .groupBy("var_name", F.to_date("time0").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg(F.xxhash64(*CELL_KEY), sketch_bits).alias("cells"),
            F.theta_sketch_agg(F.xxhash64(*POINT_KEY), sketch_bits).alias("points"),
        )
        .withColumn("period_name", _explode_period_rollup("day"))
        .groupBy("var_name", "period_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.theta_sketch_estimate(F.theta_union_agg("cells", sketch_bits)).alias(
                "cell_estimate"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("points", sketch_bits)).alias(
                "point_estimate"
            ),
        )
    )


def find_heavy_hitter_points(readings: DataFrame, min_percent: int = 5) -> DataFrame:
    """Find points that account for at least ``min_percent`` of a variable's rows.

    One counter per grid point is cheap enough for exact counts, and partial aggregation
    collapses the hot keys before the shuffle.
    """
    counts = (
        filter_valid_readings(readings)
        .groupBy("var_name", *POINT_KEY)
        .agg(F.count("*").alias("row_estimate"))
    )
    totals = counts.groupBy("var_name").agg(F.sum("row_estimate").alias("total_rows"))
    # Safe to broadcast: there is one row for each of the eight variables.
    counts_with_totals = counts.join(F.broadcast(totals), "var_name")
    return counts_with_totals.filter(
        100 * F.col("row_estimate") >= min_percent * F.col("total_rows")
    )


def _explode_period_rollup(period_column: str) -> Column:
    """Explode each row into one for its own period and one for the all-periods rollup."""
    return F.explode(F.array(F.col(period_column).cast("string"), F.lit(ALL_PERIODS)))
