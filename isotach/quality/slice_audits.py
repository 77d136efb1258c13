"""Pre-staging audits of delivered grid slices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.functions.geo import area_weight
from isotach.model import LOAD_BOX, POINT_KEY, Box
from isotach.operators.areas import BOUND_COLUMNS, join_points_to_areas
from isotach.operators.grid import flatten, is_well_formed
from isotach.operators.readings import explode_variables, is_variable, smallest_readings
from isotach.quality.gates import (
    FEWEST_DAYS,
    MOST_DAYS,
    run_checks_by_group,
    staging_checks,
)

FILE_MONTH_KEY = ("file_year", "file_month")
OK = "ok"


def _in_file_month(time_column: str) -> Column:
    return (F.year(time_column) == F.col("file_year")) & (
        F.month(time_column) == F.col("file_month")
    )


def with_verdict(slices: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each slice's first validation failure, or 'ok'."""
    has_finite_value = F.expr("exists(cells, value -> abs(value) < float('inf'))")
    verdict = (
        F.when(~is_variable(), "unknown_variable")
        .when(F.isnull("cells"), "no_cells")
        .when(~is_well_formed(), "wrong_size")
        .when(~_in_file_month("time0"), "wrong_month")
        .when(has_finite_value, OK)
        .otherwise("no_values")
    )
    return slices.withColumn("verdict", verdict)


def count_verdicts(checked_slices: DataFrame) -> DataFrame:
    """Count slices and cells per file month, variable and verdict."""
    return checked_slices.groupBy(*FILE_MONTH_KEY, "var_name", "verdict").agg(
        F.count("*").alias("slice_count"),
        F.expr("sum(if(cells IS NULL, 0, size(cells))) AS cell_count"),
    )


def summarize_fields(slices: DataFrame, box: Box = LOAD_BOX) -> DataFrame:
    """Compute cell and null counts, min, max and area-weighted mean per variable and ``time0``."""
    return (
        smallest_readings(flatten(slices, box, gathered=True))
        .withColumn("weight", F.when(F.isnotnull("reading"), area_weight()))
        .groupBy("var_name", "time0")
        .agg(
            F.count("*").alias("cell_count"),
            F.expr("count(*) - count(reading) AS missing_count"),
            F.min("reading").alias("min_value"),
            F.max("reading").alias("max_value"),
            F.expr("try_divide(sum(reading * weight), sum(weight)) AS mean_value"),
        )
    )


def check_month_completeness(slices: DataFrame) -> DataFrame:
    """Check whether all days were delivered for each file month and variable.

    ``verdict`` follows the load's rule: 0 for 28 to 31 distinct days from any month, otherwise 1.
    ``complete`` is stricter: it requires every day of the calendar month and none outside it.
    """
    slice_day = F.when(is_well_formed(), F.to_date("time0")).alias("day")
    is_valid_month = F.col("file_month").between(1, 12)
    # The calendar repeats every 400 years, so even an out-of-range year maps to a valid date.
    first_day = F.expr("make_date(2000 + pmod(file_year, 400), file_month, 1)")
    return (
        slices.select(*FILE_MONTH_KEY, F.col("var_name").alias("delivered"), slice_day)
        .distinct()
        .select("*", explode_variables())
        .withColumn("day", F.expr("if(delivered = var_name, day, NULL)"))
        .groupBy(*FILE_MONTH_KEY, "var_name")
        .agg(
            F.count("day").cast("int").alias("day_count"),
            F.count_if(~_in_file_month("day")).cast("int").alias("stray_days"),
            F.when(is_valid_month, F.day(F.last_day(first_day)))
            .otherwise(0)
            .alias("month_days"),
        )
        .selectExpr(
            *FILE_MONTH_KEY,
            "var_name",
            "day_count",
            f"if(day_count BETWEEN {FEWEST_DAYS} AND {MOST_DAYS}, 0, 1) AS verdict",
            "stray_days",
            "month_days - (day_count - stray_days) AS absent_days",
            "stray_days = 0 AND day_count = month_days AND day_count > 0 AS complete",
        )
    )


def run_preflight_checks(slices: DataFrame, box: Box = LOAD_BOX) -> DataFrame:
    """Dry-run the staging quality gates for all file months at once.

    Nothing is staged, so a multi-decade backfill can be validated in one pass before it starts.
    """
    expected_groups = (
        slices.select(*FILE_MONTH_KEY)
        .distinct()
        .select("*", explode_variables())
        .drop("var_no")
    )
    cells = flatten(slices.filter(is_variable()), box, keep=FILE_MONTH_KEY)
    return run_checks_by_group(cells, staging_checks(box), expected_groups).drop(
        "expected"
    )


def area_coverage(slices: DataFrame, areas: DataFrame) -> DataFrame:
    """Count delivered cells per area and variable, and check whether they reach the area bounds.

    Slices are pre-aggregated by tile, so each tile's points are exploded once instead of once
    per timestamp.
    """
    points = (
        slices.filter(is_variable() & is_well_formed())
        .groupBy("var_name", "lats", "lons")
        .count()
        .withColumn("lat", F.explode("lats"))
        .withColumn("lon", F.explode("lons"))
        .groupBy("var_name", *POINT_KEY)
        .agg(F.sum("count").alias("cells"))
    )
    extent_columns = {
        "min_lat": F.min("lat"),
        "max_lat": F.max("lat"),
        "min_lon": F.min("lon"),
        "max_lon": F.max("lon"),
    }
    coverage = (
        join_points_to_areas(points, areas)
        .groupBy("area_id", "var_name")
        .agg(
            F.sum("cells").alias("cells"),
            F.count("*").alias("points"),
            *(column.alias(name) for name, column in extent_columns.items()),
        )
    )
    matches_bounds = F.isnotnull("points") & (
        F.array(*extent_columns) == F.array(*BOUND_COLUMNS)
    )
    return (
        areas.select("area_id", *BOUND_COLUMNS, explode_variables())
        .join(coverage, ["area_id", "var_name"], "left")
        .select(
            "area_id",
            "var_name",
            F.coalesce("cells", F.lit(0)).alias("cell_count"),
            F.coalesce("points", F.lit(0)).alias("point_count"),
            *extent_columns,
            matches_bounds.alias("reaches_edges"),
        )
    )
