"""Date and time expressions for TIMESTAMP_NTZ columns, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotach.functions.literals import literal
from isotach.model import STORAGE_RANGES, StorageRange

HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)
MICROS_PER_HOUR = HOUR // MICROSECOND

_EPOCH = literal(datetime(1970, 1, 1))


def micros_between(start: str, end: str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.expr(f"bigint(CAST({end} - {start} AS DECIMAL(19, 6)) * 1000000)")


def hours_between(start: str, end: str) -> Column:
    """Return the number of whole hours from ``start`` to ``end``."""
    return (F.col(end) - F.col(start)).cast("interval hour").cast("bigint")


def epoch_micros(ts_col: str) -> Column:
    """Return microseconds since the Unix epoch."""
    return micros_between(_EPOCH, ts_col)


def epoch_hour(ts_col: str) -> Column:
    """Return whole hours since the Unix epoch."""
    return (F.col(ts_col) - F.expr(_EPOCH)).cast("interval hour").cast("bigint")


def from_epoch_hour(hours: Column) -> Column:
    """Convert epoch hours to a timestamp; the inverse of :func:`epoch_hour`."""
    return F.expr(_EPOCH) + hours * HOUR


def epoch_day(ts_col: str) -> Column:
    """Return the timestamp's date as days since the Unix epoch."""
    return F.unix_date(F.to_date(ts_col))


def is_whole_hour(ts_col: str) -> Column:
    """Check whether minutes, seconds and fractional seconds are all zero."""
    return F.expr(f"CAST({ts_col} - {_EPOCH} AS INTERVAL HOUR) = {ts_col} - {_EPOCH}")


def is_before(ts_col: str, cutoff: datetime) -> Column:
    """Check whether the timestamp is strictly before the naive datetime ``cutoff``."""
    return F.expr(f"{ts_col} < {literal(cutoff)}")


def is_within(ts_col: str, start: datetime, end: datetime) -> Column:
    """Check whether the timestamp is in the half-open interval ``[start, end)``."""
    return F.expr(f"{ts_col} >= {literal(start)} AND {ts_col} < {literal(end)}")


def month_start(ts_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(ts_col), "month")


def is_delivered_late(grace_days: int) -> Column:
    """Check whether ``loaded_at`` is at least ``grace_days`` calendar days after ``time0``."""
    return F.datediff(F.to_date("loaded_at"), F.to_date("time0")) >= grace_days


def storage_range(
    ts_col: str, ranges: Sequence[StorageRange] = STORAGE_RANGES
) -> Column:
    """Return the name of the storage range containing the timestamp, or null if none does."""
    return F.coalesce(
        *(F.when(is_within(ts_col, r.start, r.end), r.name) for r in ranges)
    )


def obs_date(ts_col: str = "ts") -> Column:
    """Extract the date as the report column ``obs_date``."""
    return F.to_date(ts_col).alias("obs_date")


def cal_year(ts_col: str = "ts") -> Column:
    """Extract the year as the report column ``cal_year``."""
    return F.year(ts_col).alias("cal_year")


def cal_month(ts_col: str = "ts") -> Column:
    """Extract the month (1-12) as the report column ``cal_month``."""
    return F.month(ts_col).alias("cal_month")
