"""The wide fact table: one row per timestamp and grid point, partitioned by storage range.

Each range is subpartitioned by day. A write reads and rewrites only the affected days, so its
cost scales with the batch size rather than the table size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.functions.literals import literal
from isotach.functions.times import is_within, storage_range
from isotach.functions.values import is_present, missing_as_null
from isotach.model import (
    FACT_COLUMNS,
    FACT_KEY,
    FACT_SCHEMA,
    MEASURES,
    POINT_KEY,
    STORAGE_RANGES,
    Box,
    StorageRange,
    last_day_of_month,
)
from isotach.operators.keys import deduplicate_by_key
from isotach.operators.periods import (
    collect_distinct_periods,
    is_on_days,
    collect_distinct_days,
)
from isotach.sinks.versioned import VersionedTable
from isotach.workspace import cached

UNROUTED, NULL_KEY = "unrouted", "null_key"
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
LINEAGE_COLUMNS = ("outcome", "completed_at")

_PARTITION_COLUMNS = ("storage_range", "day")
_STORED_SCHEMA = f"{FACT_SCHEMA}, outcome string, completed_at timestamp_ntz, storage_range string, day date"


@dataclass(frozen=True)
class InsertResult:
    """The inserted rows and the number of rejected rows."""

    rows: DataFrame
    rejected_count: int


class FactTable:
    """A fact table that enforces unique, non-null keys and stores missing measures as nulls.

    Every row also has lineage columns. ``outcome`` is 'kept' (unchanged since the initial import),
    'updated' (changed since then) or 'inserted' (added by a load). ``completed_at`` is the
    delivery time of the row's last variable, if the load provided it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ranges: Sequence[StorageRange] = STORAGE_RANGES,
    ) -> None:
        self.ranges = tuple(ranges)
        self.files = VersionedTable(
            spark, f"{path}/rows", _STORED_SCHEMA, _PARTITION_COLUMNS
        )
        self._rejected = VersionedTable(
            spark, f"{path}/rejected", f"{FACT_SCHEMA}, reason string"
        )

    def takes(self, time_col: str) -> Column:
        """Return whether the timestamp falls within one of the table's storage ranges."""
        return storage_range(time_col, self.ranges).isNotNull()

    def read(
        self, days: Iterable[date] | None = None, also: Sequence[str] = ()
    ) -> DataFrame:
        """Read the whole table or only the given ``days``; ``also`` adds lineage columns."""
        df = self.files.read() if days is None else self.files.read(day=days)
        return df.selectExpr(*FACT_COLUMNS, *also)

    def days_between(self, first: date, last: date) -> list[date]:
        """Return the days that have data between ``first`` and ``last``, inclusive."""
        stored_days = self.files.partition_values("day")
        return [
            date.fromisoformat(day)
            for day in stored_days
            if str(first) <= day <= str(last)
        ]

    def read_between(
        self, start: datetime, end: datetime, box: Box | None = None
    ) -> DataFrame:
        """Read rows from ``start`` up to ``end`` within ``box``, without listing other days."""
        first, last = start.date(), end.date()
        range_names = [span.name for span in self.ranges if span.overlaps(start, end)]
        df = self.files.read(
            storage_range=range_names, day=self.days_between(first, last)
        )
        df = df.filter(f"day BETWEEN {literal(first)} AND {literal(last)}")
        df = df.filter(is_within("ts", start, end))
        if box is not None:
            df = df.filter(box.holds_lat() & box.holds_lon())
        return df.selectExpr(*FACT_COLUMNS)

    def rejected(self) -> DataFrame:
        """Return the distinct rows rejected by inserts, with their ``reason``."""
        return self._rejected.read().distinct()

    def adopt(self, facts: DataFrame) -> None:
        """Bootstrap from an existing fact table. No-op if this table already has a commit.

        No rows are dropped: those outside every storage range are stored in the 'unrouted'
        partition.
        """
        if not self.files.version():
            self.files.append(
                self._laid_out(facts.withColumn("outcome", F.lit(KEPT))), based_on=0
            )

    def insert(
        self,
        df: DataFrame,
        *,
        unique_keys: bool = False,
        possible_keys: DataFrame | None = None,
    ) -> InsertResult:
        """Insert rows with new keys. Existing rows are never overwritten.

        Rows with a missing key or a timestamp outside every storage range go to :meth:`rejected`.
        The batch is deduplicated by key; set ``unique_keys`` to skip that shuffle if it is already
        unique. A first pass collects the affected days. If ``df`` is expensive to compute, that
        pass can scan ``possible_keys`` instead, which must include every key in ``df``.
        """
        has_key = F.isnotnull("ts") & is_present(*POINT_KEY)
        reason = F.when(has_key, F.when(~self.takes("ts"), UNROUTED)).otherwise(
            NULL_KEY
        )
        keys = df if possible_keys is None else possible_keys
        days = collect_distinct_periods(keys, F.when(reason.isNull(), F.to_date("ts")))

        version = self.files.version()
        batch = (df if unique_keys else deduplicate_by_key(df, FACT_KEY)).withColumns(
            {"reason": reason, "outcome": F.lit(INSERTED)}
        )
        # Write the facts last, so a failed insert adds none and is safe to retry.
        rejected_df = batch.filter("reason IS NOT NULL").hint("rebalance")
        rejected_count = (
            self._rejected.append(rejected_df).count() if None in days else 0
        )
        new_df = batch.filter("reason IS NULL").join(
            self.read(days), list(FACT_KEY), "left_anti"
        )
        inserted_df = self.files.append(self._laid_out(new_df), based_on=version)
        return InsertResult(inserted_df.selectExpr(*FACT_COLUMNS), rejected_count)

    def upsert(
        self, days: Iterable[date], merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``merge_fn`` to the given ``days`` and overwrite the partitions that changed.

        ``merge_fn`` receives the stored rows with lineage columns. It must return the full contents
        of those days, one row per key, with a ``changed`` column flagging new or modified rows.
        """
        version = self.files.version()
        with cached(merge_fn(self.read(days, LINEAGE_COLUMNS))) as merged_df:
            if changed_days := collect_distinct_days(merged_df.filter("changed"), "ts"):
                output_df = self._laid_out(
                    merged_df.filter(is_on_days("ts", changed_days))
                )
                self.files.replace_partitions(output_df, based_on=version)

    def compact(self, months: Iterable[date]) -> DataFrame:
        """Compact the small files left by inserts in ``months``, each given by its first day.

        The data is unchanged. Returns the rows of those months.
        """
        version = self.files.version()
        ends = {month: last_day_of_month(month) for month in months}
        days = [
            day
            for first, last in ends.items()
            for day in self.days_between(first, last)
        ]
        output_df = self._laid_out(self.read(days, LINEAGE_COLUMNS))
        return self.files.replace_partitions(output_df, based_on=version).selectExpr(
            *FACT_COLUMNS
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance rows for evenly sized files and sort by key so readers can skip pages.

        Adaptive execution splits days that are too large for one file and one task.
        """
        partition_exprs = {
            "storage_range": F.coalesce(
                storage_range("ts", self.ranges), F.lit(UNROUTED)
            ),
            "day": F.to_date("ts"),
        }
        return (
            missing_as_null(df, *MEASURES)
            .withColumns(partition_exprs)
            .hint("rebalance", "day")
            .sortWithinPartitions(*_PARTITION_COLUMNS, *FACT_KEY)
        )
