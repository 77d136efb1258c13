"""Build a typical meteorological year, selecting months by the Finkelstein-Schafer statistic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.times import cal_month, cal_year
from isotach.functions.values import is_present
from isotach.model import FACT_KEY, POINT_KEY, SPEED_100M, TEMPERATURE

_COMPARED_MEASURES = (SPEED_100M, TEMPERATURE)


def build_typical_year(facts: DataFrame) -> DataFrame:
    """Return the rows of the most representative year for each point and calendar month.

    ``score`` is the mean absolute difference between that year's empirical CDFs and the long-term
    CDFs. A year is eligible if it has at least half as many rows as the most complete year, and
    ties go to the earliest year. All windows share one shuffle, and the time range bounds the
    size of each (point, month) partition.
    """
    month_window = Window.partitionBy(*POINT_KEY, "cal_month")
    year_window = Window.partitionBy(*POINT_KEY, "cal_month", "cal_year")
    with_counts = (
        facts.filter(is_present(*_COMPARED_MEASURES))
        .select(*FACT_KEY, *_COMPARED_MEASURES, cal_month(), cal_year())
        .repartition(*POINT_KEY, "cal_month")
        .withColumns(
            {
                "all_rows": F.count("*").over(month_window),
                "own_rows": F.count("*").over(year_window),
            }
        )
    )

    def scaled_cdf_difference(name: str) -> Column:
        year_rank, overall_rank = (
            F.count("*").over(window.orderBy(name))
            for window in (year_window, month_window)
        )
        return F.abs(year_rank * F.col("all_rows") - overall_rank * F.col("own_rows"))

    sort_key = F.struct(
        *_fraction_sort_keys("gaps", "(own_rows * own_rows)"), "cal_year"
    )
    is_eligible = F.col("competes")
    return (
        with_counts.withColumn(
            "gap", sum(map(scaled_cdf_difference, _COMPARED_MEASURES))
        )
        .withColumn("gaps", F.sum("gap").over(year_window))
        .withColumn(
            "competes", 2 * F.col("own_rows") >= F.max("own_rows").over(month_window)
        )
        .withColumn("best", F.min(F.when(is_eligible, sort_key)).over(month_window))
        .withColumn(
            "years",
            F.collect_set(F.when(is_eligible, F.col("cal_year"))).over(month_window),
        )
        .filter("cal_year = best.cal_year")
        .selectExpr(
            *FACT_KEY,
            *_COMPARED_MEASURES,
            f"gaps / own_rows / own_rows / all_rows / {len(_COMPARED_MEASURES)} AS score",
            "size(years) AS candidate_count",
        )
    )


def _fraction_sort_keys(numerator: str, denominator: str) -> list[Column]:
    """Return the integer part and 36 decimal places, enough to sort these fractions exactly."""
    first_remainder = (
        f"(CAST({numerator} % {denominator} AS decimal(18, 0)) * {10**18}BD)"
    )
    second_remainder = (
        f"(CAST({first_remainder} % {denominator} AS decimal(18, 0)) * {10**18}BD)"
    )
    return [
        F.expr(f"{dividend} div {denominator}")
        for dividend in (numerator, first_remainder, second_remainder)
    ]
