"""Quality gates: declarative checks evaluated together in a single pass over a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from isotach.functions.literals import literal
from isotach.functions.values import missing_as_null
from isotach.model import LOAD_BOX, Box
from isotach.operators.readings import create_variables_df, is_variable

# The row count a table must exceed, and the allowed range of distinct days in a staged month.
ROW_COUNT_THRESHOLD = 10_000
FEWEST_DAYS, MOST_DAYS = 28, 31


class GateFailure(RuntimeError):
    """Raised when data fails a quality gate. ``failures`` contains the failed report rows."""

    def __init__(self, failures: Sequence[Row]) -> None:
        self.failures = tuple(failures)
        lines = (
            ", ".join(f"{k}={v}" for k, v in row.asDict().items())
            for row in self.failures
        )
        super().__init__(
            "\n  ".join([f"{len(self.failures)} quality check(s) failed:", *lines])
        )


@dataclass(frozen=True)
class Check:
    """A table aggregate and the ``requirement`` it must meet, both expressed in SQL.

    For example ``Check("min_reading", "min(reading)", "> 170")``. A null, NaN or infinite statistic
    is reported as null and fails. ``if_empty`` is the default value for an empty group.
    """

    name: str
    statistic: str
    requirement: str
    expected: float | None = None
    if_empty: float | None = None


def build_extent_checks(box: Box = LOAD_BOX) -> list[Check]:
    """Build checks that the data's spatial extent exactly matches the bounding box."""
    bounds = {
        ("max", "lat"): box.lat_max,
        ("min", "lat"): box.lat_min,
        ("max", "lon"): box.lon_max,
        ("min", "lon"): box.lon_min,
    }
    return [
        Check(
            f"{aggregate}_{axis}", f"{aggregate}({axis})", f"= {bound}", expected=bound
        )
        for (aggregate, axis), bound in bounds.items()
    ]


def build_volume_check(
    time_column: str, row_threshold: int = ROW_COUNT_THRESHOLD
) -> Check:
    """Build a check that more than ``row_threshold`` rows have a non-null ``time_column``."""
    return Check(
        "row_count",
        f"count({time_column})",
        f"> {row_threshold}",
        expected=row_threshold,
        if_empty=0,
    )


def staging_checks(
    box: Box = LOAD_BOX, row_threshold: int = ROW_COUNT_THRESHOLD
) -> list[Check]:
    """Build the pre-load checks for each staged variable: extent, volume and day count."""
    day_requirement = f"BETWEEN {FEWEST_DAYS} AND {MOST_DAYS}"
    day_check = Check(
        "day_count", "count(DISTINCT date(time0))", day_requirement, if_empty=0
    )
    return [
        *build_extent_checks(box),
        build_volume_check("time0", row_threshold),
        day_check,
    ]


def fact_checks(
    box: Box = LOAD_BOX, row_threshold: int = ROW_COUNT_THRESHOLD
) -> list[Check]:
    """Build the post-load checks for the fact table: extent and volume."""
    return [*build_extent_checks(box), build_volume_check("ts", row_threshold)]


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Report ``check_name``, ``actual``, ``expected``, ``requirement`` and ``passed`` per check."""
    return _build_report(df.agg(*_build_statistic_columns(checks)), checks)


def run_checks_by_group(
    df: DataFrame, checks: Sequence[Check], groups: DataFrame
) -> DataFrame:
    """Return the :func:`run_checks` report for each row of ``groups``, including empty groups."""
    statistics = df.groupBy(*groups.columns).agg(*_build_statistic_columns(checks))
    return _build_report(
        groups.join(statistics, groups.columns, "left"), checks, *groups.columns
    )


def run_checks_by_variable(cells: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the :func:`run_checks` report for each of the eight variables."""
    variables = create_variables_df(cells.sparkSession)
    return run_checks_by_group(cells.filter(is_variable()), checks, variables)


def build_report_from_statistics(
    spark: SparkSession, statistics: Sequence[float | None], checks: Sequence[Check]
) -> DataFrame:
    """Build the :func:`run_checks` report from precomputed statistics."""
    select_exprs = (
        f"double({literal(value)}) AS actual_{i}" for i, value in enumerate(statistics)
    )
    return _build_report(spark.sql(f"SELECT {', '.join(select_exprs)}"), checks)


def enforce_checks(report: DataFrame) -> None:
    """Raise :class:`GateFailure` if any check in the report did not pass."""
    failures = report.filter("passed IS NOT TRUE").drop("passed").collect()
    if failures:
        raise GateFailure(failures)


def _build_statistic_columns(checks: Sequence[Check]) -> list[Column]:
    return [
        F.expr(f"double({check.statistic}) AS actual_{i}")
        for i, check in enumerate(checks)
    ]


def _build_report(
    statistics: DataFrame, checks: Sequence[Check], *group_columns: str
) -> DataFrame:
    def build_result_struct(check: Check, statistic_column: str) -> str:
        actual = f"coalesce({statistic_column}, {literal(check.if_empty)})"
        return f"""struct(
            {literal(check.name)} AS check_name,
            {actual} AS actual,
            double({literal(check.expected)}) AS expected,
            {literal(check.requirement)} AS requirement,
            ({actual} {check.requirement}) IS TRUE AS passed)"""

    statistic_columns = [f"actual_{i}" for i in range(len(checks))]
    structs = ", ".join(map(build_result_struct, checks, statistic_columns))
    return missing_as_null(statistics, *statistic_columns).selectExpr(
        *group_columns, f"inline(array({structs}))"
    )
