"""A state table of the deduplicated readings for each cell, updated incrementally by batch."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.model import CELL_KEY
from isotach.operators.periods import collect_distinct_days
from isotach.sinks.versioned import VersionedTable


class AffectedDays(NamedTuple):
    """The days affected by a batch and their full state after the merge."""

    days: list[date]
    rows: DataFrame


class CellStateStore:
    """Per-cell state that never expires. A merge reads only the days affected by its batch.

    ``deduplicate`` reduces rows to one per key. Its result must not depend on how the rows are
    grouped or duplicated, so that merges are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        deduplicate: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._table = VersionedTable(spark, path, f"{schema}, day date", ["day"])
        self._settle = deduplicate

    def read(self) -> DataFrame:
        """Return the current state of all cells."""
        return self._table.read().drop("day")

    def merge(
        self,
        batch: DataFrame,
        tag: str = "",
        days: list[date] | None = None,
        *,
        gathered: bool = False,
    ) -> AffectedDays:
        """Merge a batch into the state. Passing its ``days`` avoids an extra scan.

        The batch is deduplicated first to shrink hot keys. A single range shuffle by time then
        co-locates it with the existing rows and orders the output for good compression. That
        shuffle is skipped if the batch is already time-ordered (``gathered``) and all days are new.
        """
        days = collect_distinct_days(batch, "time0") if days is None else days
        version = self._table.version()
        existing_df = self._table.read(day=days).drop("day")
        all_new = set(map(str, days)).isdisjoint(self._table.partition_values("day"))
        deduped_df = self._settle(batch)
        if not (gathered and all_new):
            union_df = deduped_df.unionByName(existing_df).repartitionByRange(*CELL_KEY)
            deduped_df = (
                union_df if all_new else self._settle(union_df)
            ).sortWithinPartitions(*CELL_KEY)
        output_df = deduped_df.withColumn("day", F.to_date("time0"))
        return AffectedDays(
            days, self._table.replace_partitions(output_df, tag, based_on=version)
        )
