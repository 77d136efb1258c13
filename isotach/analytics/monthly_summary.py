"""A monthly wind summary table, updated incrementally as new fact rows arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.functions.times import month_start
from isotach.functions.values import select_measures
from isotach.model import POINT_KEY, SPEED_100M
from isotach.sinks.warehouse import Warehouse

_SCHEMA = (
    "lat double, lon double, cal_year int, cal_month int, row_count bigint, value_count bigint, "
    "mean_speed double, stddev_speed double, max_speed float, month date"
)


class MonthlyWindSummary:
    """Counts, mean, standard deviation and maximum of hub-height wind speed per point and month."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.table("products/monthly_wind", _SCHEMA, ["month"])

    def stale_from(self, new_data_start: datetime) -> datetime:
        """Return the start of the first month to recompute.

        This is the earlier of the month of ``new_data_start`` and the latest stored partition.
        """
        latest_partition = map(
            datetime.fromisoformat, self.table.partition_values("month")[-1:]
        )
        return min(
            [datetime(new_data_start.year, new_data_start.month, 1), *latest_partition]
        )

    def replace_months(self, facts: DataFrame) -> None:
        """Recompute and overwrite the partitions for the months in ``facts``. This is idempotent."""
        summary = (
            select_measures(facts, speed=SPEED_100M)
            .groupBy(*POINT_KEY, month_start("ts").alias("month"))
            .agg(
                F.count("*").alias("row_count"),
                F.count("speed").alias("value_count"),
                F.avg("speed").alias("mean_speed"),
                F.stddev_samp("speed").alias("stddev_speed"),
                F.max("speed").cast("float").alias("max_speed"),
            )
            .selectExpr("*", "year(month) AS cal_year", "month(month) AS cal_month")
        )
        self.table.replace_partitions(summary.hint("rebalance", "month"))

    def read(self) -> DataFrame:
        """Read the stored summary."""
        return self.table.read().drop("month")
