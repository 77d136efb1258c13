"""Find the days and months a DataFrame covers. At most one row per period is collected to the driver."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.functions.literals import literal, format_literals
from isotach.functions.times import month_start


class DaySpan(NamedTuple):
    """An inclusive date range and its row count."""

    first: date
    last: date
    row_count: int

    def holds(self, time_col: str) -> Column:
        """Return whether the timestamp falls within the date range."""
        start = datetime.combine(self.first, datetime.min.time())
        end = datetime.combine(self.last, datetime.max.time())
        return F.expr(f"{time_col} BETWEEN {literal(start)} AND {literal(end)}")


def collect_distinct_periods(df: DataFrame, period: Column) -> set[date | None]:
    """Return the distinct period start dates, including None if ``period`` is null for any row."""
    return {start for (start,) in df.select(period).distinct().collect()}


def collect_distinct_months(df: DataFrame, time_col: str) -> list[date]:
    """Return the sorted start dates of the distinct months in ``time_col``."""
    return sorted(collect_distinct_periods(df, month_start(time_col)) - {None})


def collect_distinct_days(df: DataFrame, time_col: str) -> list[date]:
    """Return the sorted distinct dates in ``time_col``."""
    return sorted(collect_distinct_periods(df, F.to_date(time_col)) - {None})


def is_on_days(time_col: str, days: Iterable[date]) -> Column:
    """Return whether the timestamp falls on one of ``days``."""
    return F.expr(f"date({time_col}) IN ({format_literals(days) or 'NULL'})")


def split_into_balanced_spans(
    df: DataFrame, time_col: str, max_spans: int
) -> list[DaySpan]:
    """Return up to ``max_spans`` date ranges with roughly equal row counts, oldest first."""
    daily_counts = sorted(
        df.filter(F.isnotnull(time_col)).groupBy(F.to_date(time_col)).count().collect()
    )
    total_rows = sum(day_rows for _, day_rows in daily_counts)
    cumulative_rows = 0
    spans: dict[int, DaySpan] = {}
    for day, day_rows in daily_counts:
        span_index = cumulative_rows * max_spans // total_rows
        first, _, row_count = spans.get(span_index, DaySpan(day, day, 0))
        spans[span_index] = DaySpan(first, day, row_count + day_rows)
        cumulative_rows += day_rows
    return list(spans.values())
