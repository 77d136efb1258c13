"""Deduplicate cell readings that are delivered more than once.

A cell's deliveries are stored in one wide row, with a struct column per variable containing the
selected delivery's ``loaded_at`` and ``reading``, or null if none has arrived. Deduplicating and
pivoting the variables then takes a single aggregation, and the key is shuffled and stored only
once per eight readings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.model import CELL_KEY, VARIABLES
from isotach.operators.keys import aggregate_by_key

_DELIVERY_TYPE = "struct<loaded_at timestamp_ntz, reading float>"


@dataclass(frozen=True)
class DeduplicationRule:
    """A rule that selects the same delivery regardless of batching, ordering or duplicates.

    ``rank`` is the SQL expression for a delivery's struct, and ``pick`` is ``F.min`` or ``F.max``.
    """

    pick: Callable[[str], Column]
    rank: str
    variables: Sequence[str] = VARIABLES

    @property
    def schema(self) -> str:
        """The DDL schema of the wide rows."""
        fields = (f"{name} {_DELIVERY_TYPE}" for name in self.variables)
        return ", ".join(["time0 timestamp_ntz", "lat double", "lon double", *fields])

    def only(self, *variables: str) -> DeduplicationRule:
        """Return a copy of this rule restricted to ``variables``."""
        return replace(self, variables=variables)

    def spread(self, deliveries_df: DataFrame) -> DataFrame:
        """Convert each valid delivery to its own wide row, as input for :meth:`settle`."""
        exprs = (
            f"if(var_name = '{name}', {self.rank}, NULL) AS {name}"
            for name in self.variables
        )
        return deliveries_df.selectExpr(*CELL_KEY, *exprs)

    def settle(self, cells_df: DataFrame) -> DataFrame:
        """Merge new or previously deduplicated wide rows into one row per cell."""
        return aggregate_by_key(
            cells_df,
            CELL_KEY,
            *(self.pick(name).alias(name) for name in self.variables),
        )

    def is_complete(self) -> Column:
        """Return a predicate that checks every variable was delivered, with or without a reading."""
        return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in self.variables))

    def readings(self, cells_df: DataFrame) -> DataFrame:
        """Replace each variable's delivery struct with its reading, converting NaN to null."""
        reading_cols = {
            name: F.expr(f"nanvl({name}.reading, float(NULL))")
            for name in self.variables
        }
        return cells_df.withColumns(reading_cols)


# Keep the latest delivery, breaking ties by largest reading. Null readings rank below all others.
KEEP_LATEST = DeduplicationRule(
    F.max, "struct(if(reading IS NULL, NULL, loaded_at) AS loaded_at, reading)"
)

# Keep the earliest delivery even if its reading is null, breaking ties by smallest reading.
# NaN sorts above all numbers.
KEEP_FIRST = DeduplicationRule(
    F.min, "struct(loaded_at, coalesce(reading, float('nan')) AS reading)"
)
