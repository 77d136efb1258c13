"""Window functions and sessionization over each point's time series, partitioned into time blocks.

No task ever holds a point's full history: windows cover one block plus a day of overlap, and
runs that cross block boundaries are merged afterwards from a few partial runs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotach.functions.times import HOUR, MICROSECOND, epoch_micros
from isotach.model import POINT_KEY

BLOCK_DURATION = timedelta(days=128)
_BLOCK_MICROS = BLOCK_DURATION // MICROSECOND


def _block_start(micros_col: str, offset: timedelta = timedelta(0)) -> Column:
    """Return the start of the block containing ``micros_col`` plus ``offset``, in epoch microseconds."""
    shifted_micros = F.col(micros_col) + offset // MICROSECOND
    return shifted_micros - F.pmod(shifted_micros, F.lit(_BLOCK_MICROS))


def _repartition_by_key_hash(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    # Spark renormalises floating-point keys for every window and aggregate, causing another
    # shuffle each time. Partitioning by an integer hash is reused, and also sorts faster.
    return df.withColumn("shard", F.xxhash64(*key_cols)).repartition("shard")


def point_time_window() -> WindowSpec:
    """Return a time-ordered window per point, for columns passed to :func:`with_window_columns`."""
    return Window.partitionBy("shard", *POINT_KEY, "block").orderBy("clock")


def between(start: timedelta, end: timedelta) -> WindowSpec:
    """Return a per-point range window from ``start`` to ``end`` relative to the current row, inclusive."""
    return point_time_window().rangeBetween(start // MICROSECOND, end // MICROSECOND)


def value_at_time_offset(col_name: str, offset: timedelta) -> Column:
    """Return the column's value at the same point exactly ``offset`` away, or null if no row exists."""
    return F.max(col_name).over(between(offset, offset))


def with_window_columns(
    df: DataFrame,
    columns: Mapping[str, Column],
    before: timedelta,
    after: timedelta = timedelta(0),
) -> DataFrame:
    """Add window ``columns`` that look at most ``before`` back and ``after`` ahead.

    The windows may use ``clock``, which is ``ts`` in epoch microseconds. Rows near a block
    boundary are replicated to the adjacent block, and the copies are dropped after windowing.
    """
    first_block = _block_start("clock", -after)
    last_block = _block_start("clock", before)
    blocks = F.sequence(first_block, last_block, F.lit(_BLOCK_MICROS))
    with_blocks = df.withColumn("clock", epoch_micros("ts")).withColumn(
        "block", F.explode(blocks)
    )
    return (
        _repartition_by_key_hash(with_blocks, [*POINT_KEY, "block"])
        .withColumns(dict(columns))
        .filter(F.col("block") == _block_start("clock"))
        .drop("shard", "block")
    )


def pack_days(df: DataFrame, value_col: str) -> DataFrame:
    """Return one row per point and day, with 24 hourly floats in ``by_hour`` (null where missing).

    ``hours`` counts the non-null values and ``day_start`` is the timestamp of the first element.
    Rows that are not on the hour are grouped into separate days, offset equally from midnight.
    """
    by_hour = (
        F.expr(f"max({value_col}) FILTER (WHERE hour = {hour})") for hour in range(24)
    )
    return (
        df.withColumn("hour", F.hour("ts"))
        .groupBy(*POINT_KEY, (F.col("ts") - F.col("hour") * HOUR).alias("day_start"))
        .agg(
            F.array(*by_hour).cast("array<float>").alias("by_hour"),
            F.count(value_col).alias("hours"),
        )
    )


@dataclass(frozen=True)
class Sessionizer:
    """Groups rows with equal ``keys`` into maximal runs with gaps of at most ``step``.

    A run has its keys, ``start_ts``, ``end_ts``, ``row_count`` and the columns in ``totals``,
    which maps each column to its aggregate function: ``F.sum``, ``F.min`` or ``F.max``.
    """

    keys: Sequence[str] = POINT_KEY
    totals: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    step: timedelta = HOUR

    def of_rows(self, df: DataFrame, min_rows: int = 1) -> DataFrame:
        """Sessionize rows by ``ts`` and return the runs with at least ``min_rows`` rows."""
        spans = df.selectExpr(
            *self.keys,
            "ts AS start_ts",
            "ts AS end_ts",
            "1L AS row_count",
            *self.totals,
        )
        with_blocks = self._clocked(spans).withColumn(
            "block", _block_start("start_clock")
        )
        partial_runs = self._merge(with_blocks, "block")

        has_min_rows = F.col("row_count") >= min_rows
        at_boundary = _block_start("start_clock", -self.step) != _block_start(
            "end_clock", self.step
        )
        # Partial runs at a block boundary are merged in one group per key; the rest are already complete.
        regrouped = partial_runs.withColumn(
            "block", F.when(~at_boundary, F.col("block"))
        )
        runs = self._merge(regrouped.filter(at_boundary | has_min_rows), "block")
        return runs.filter(has_min_rows).drop("block", "start_clock", "end_clock")

    def of_pieces(self, partial_runs: DataFrame, *partition_cols: str) -> DataFrame:
        """Merge consecutive, non-overlapping partial runs that match on ``partition_cols``."""
        return self._merge(self._clocked(partial_runs), *partition_cols).drop(
            "start_clock", "end_clock"
        )

    @staticmethod
    def _clocked(spans: DataFrame) -> DataFrame:
        micros_cols = {
            "start_clock": epoch_micros("start_ts"),
            "end_clock": epoch_micros("end_ts"),
        }
        return spans.withColumns(micros_cols)

    def _merge(self, spans: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy("shard", *self.keys, *partition_cols).orderBy(
            "start_clock"
        )
        gap = F.col("start_clock") - F.lag("end_clock").over(window)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        agg_funcs = {
            **dict.fromkeys(["start_ts", "start_clock"], F.min),
            **dict.fromkeys(["end_ts", "end_clock"], F.max),
            "row_count": F.sum,
            **self.totals,
        }
        return (
            _repartition_by_key_hash(spans, [*self.keys, *partition_cols])
            .withColumn("breaks", gap > self.step // MICROSECOND)
            .withColumn("run_no", F.count_if("breaks").over(cumulative_window))
            .groupBy("shard", *self.keys, *partition_cols, "run_no")
            .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
            .drop("shard", "run_no")
        )
