"""Hourly time series analytics per grid point: spells, ramps and rolling statistics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.times import HOUR, MICROSECOND, cal_month, is_whole_hour
from isotach.functions.values import select_complete_measures, select_measures
from isotach.model import FACT_KEY, POINT_KEY, PRESSURE, SPEED_100M, TEMPERATURE
from isotach.operators.ranks import log_bucket, compute_order_statistics
from isotach.operators.series import (
    Sessionizer,
    between,
    value_at_time_offset,
    with_window_columns,
)
from isotach.workspace import materialize


def find_warm_spells(
    facts: DataFrame, percentile: int = 90, min_hours: int = 3
) -> DataFrame:
    """Find consecutive hours above the temperature ``percentile`` per point and calendar month."""
    hourly = select_complete_measures(
        facts.filter(is_whole_hour("ts")), temp=TEMPERATURE
    )
    hourly = hourly.select("*", cal_month())
    group_keys = [*POINT_KEY, "cal_month"]
    thresholds = compute_order_statistics(
        hourly,
        group_keys,
        "temp",
        {"threshold": f"({percentile:d} * n + 99) DIV 100"},
        bucket=log_bucket("temp", per_octave=128),
    )
    warm_hours = (
        hourly.join(materialize(thresholds, "thresholds").for_lookup(), group_keys)
        .filter("temp > threshold")
        .withColumn("excess", F.expr("temp - threshold"))
    )
    spells = Sessionizer(totals={"temp": F.max, "excess": F.sum}).of_rows(
        warm_hours, min_hours
    )
    return spells.selectExpr(
        *POINT_KEY,
        "start_ts",
        "end_ts",
        "row_count AS hour_count",
        "float(temp) AS peak_temp",
        "excess AS degree_hours",
    )


def find_calm_spells(
    facts: DataFrame, cut_in_speed: float = 3.0, min_hours: int = 3
) -> DataFrame:
    """Find runs of consecutive hours below turbine cut-in speed, ranked longest first per point."""
    hourly = select_complete_measures(
        facts.filter(is_whole_hour("ts")), speed=SPEED_100M
    )
    calm_hours = hourly.filter(F.col("speed") < cut_in_speed)
    # Spells do not overlap, so the time range bounds the size of each window partition.
    rank_window = Window.partitionBy(*POINT_KEY).orderBy(
        F.desc("hour_count"), "start_ts"
    )
    return (
        Sessionizer(totals={"speed": F.sum})
        .of_rows(calm_hours, min_hours)
        .withColumnRenamed("row_count", "hour_count")
        .selectExpr(
            *POINT_KEY,
            "start_ts",
            "end_ts",
            "hour_count",
            "speed / hour_count AS mean_speed",
        )
        .withColumn("place", F.row_number().over(rank_window))
    )


def find_wind_ramps(
    facts: DataFrame, min_change: float = 3.0, span: timedelta = 3 * HOUR
) -> DataFrame:
    """Find consecutive hours where hub-height speed rose or fell at least ``min_change`` over ``span``."""
    hourly = select_complete_measures(
        facts.filter(is_whole_hour("ts")), speed=SPEED_100M
    )
    ramp_hours = (
        with_window_columns(
            hourly,
            {"change": F.col("speed") - value_at_time_offset("speed", -span)},
            before=span,
        )
        .selectExpr(*FACT_KEY, "change > 0 AS rises", "abs(change) AS size")
        .filter(F.col("size") >= min_change)
    )
    ramps = Sessionizer(keys=[*POINT_KEY, "rises"], totals={"size": F.max}).of_rows(
        ramp_hours
    )
    return ramps.selectExpr(
        *POINT_KEY,
        "start_ts",
        "end_ts",
        "if(rises, 'up', 'down') AS ramp_kind",
        "row_count AS hour_count",
        "if(rises, size, -size) AS peak_change",
    )


def rolling_day_stats(facts: DataFrame) -> DataFrame:
    """Compute trailing 24-hour wind statistics and the 3-hour pressure change for each fact row."""
    trailing_window = between(MICROSECOND - 24 * HOUR, timedelta(0))
    window_columns = {
        "value_count": F.count("speed").over(trailing_window),
        "mean_speed": F.avg("speed").over(trailing_window),
        "max_speed": F.max("speed").over(trailing_window).cast("float"),
        "pressure_change": F.col("pressure")
        - value_at_time_offset("pressure", -3 * HOUR),
    }
    measures = select_measures(facts, speed=SPEED_100M, pressure=PRESSURE)
    return with_window_columns(measures, window_columns, before=24 * HOUR).selectExpr(
        *FACT_KEY, *window_columns
    )
