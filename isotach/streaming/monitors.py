"""Streaming aggregations whose state is bounded by the calendar or the grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.functions.times import is_delivered_late, obs_date
from isotach.functions.values import missing_as_null
from isotach.model import DELIVERY_SCHEMA, LOAD_BOX, POINT_KEY, Box
from isotach.operators.keys import aggregate_by_key
from isotach.operators.readings import is_variable, filter_valid_readings
from isotach.quality.gates import build_extent_checks
from isotach.quality.staging_audits import DELIVERY_GRACE_DAYS
from isotach.sinks.warehouse import Warehouse
from isotach.sources.listing import MONTH_OBJECTS, parse_month_objects
from isotach.sources.tables import SOURCE_OBJECTS
from isotach.streaming.job import StreamJob
from isotach.workspace import cached


class MonthReadiness(StreamJob):
    """Emits each month once, when its marker and all data files are listed and non-empty."""

    name = "month_readiness"
    schema = SOURCE_OBJECTS.schema
    output_mode = "update"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._ready = self.table(
            "ready",
            "file_year int, file_month int, ready_at timestamp_ntz, total_bytes bigint, "
            "run_date date",
        )

    def state_partitions(self) -> int:
        return 2  # Only one state row per month

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # One term per object: the sum is null until all arrive, and duplicate listings count once.
        name = F.col("object_name")
        size = F.col("size_bytes")
        total_bytes = sum(
            F.max(F.when(name == expected, size)) for expected in MONTH_OBJECTS
        )
        return (
            parse_month_objects(stream_df.filter("size_bytes > 0"))
            .groupBy("month")
            .agg(
                F.max("modified_at").alias("ready_at"), total_bytes.alias("total_bytes")
            )
            .filter("total_bytes IS NOT NULL")
            .selectExpr(
                "year(month) AS file_year",
                "month(month) AS file_month",
                "ready_at",
                "total_bytes",
                "add_months(month, 1) AS run_date",
            )
        )

    def write(self, batch_df: DataFrame, tag: str) -> None:
        self._ready.append(batch_df.join(self._ready.read(), "run_date", "left_anti"))

    def result(self) -> DataFrame:
        return self._ready.read()


class DailyQuality(StreamJob):
    """Tracks the volume, lateness and spatial extent of deliveries by variable and day."""

    name = "daily_quality"
    output_mode = "complete"

    def __init__(self, warehouse: Warehouse, box: Box = LOAD_BOX) -> None:
        super().__init__(warehouse)
        self._extent = build_extent_checks(box)
        self._figures = self.table(
            "figures",
            "var_name string, obs_date date, row_count bigint, missing_count bigint, "
            "late_count bigint, min_lat double, max_lat double, min_lon double, max_lon double, "
            "extent_ok boolean",
        )

    def state_partitions(self) -> int:
        return 2  # Only one state row per variable and day

    def transform(self, stream_df: DataFrame) -> DataFrame:
        extent_condition = " AND ".join(
            f"{check.name} {check.requirement}" for check in self._extent
        )
        return (
            missing_as_null(stream_df.filter(is_variable()), *POINT_KEY, "reading")
            .filter("time0 IS NOT NULL")
            .groupBy("var_name", obs_date("time0"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(F.isnull("reading")).alias("missing_count"),
                F.count_if(is_delivered_late(DELIVERY_GRACE_DAYS)).alias("late_count"),
                *(F.expr(check.statistic).alias(check.name) for check in self._extent),
            )
            .selectExpr("*", f"({extent_condition}) IS TRUE AS extent_ok")
        )

    def write(self, batch_df: DataFrame, tag: str) -> None:
        self._figures.replace(batch_df)

    def result(self) -> DataFrame:
        return self._figures.read()


class LatestConditions(StreamJob):
    """Maintains the latest value of each variable at each grid point.

    Revisions overwrite the current value, but late rows with an older event time do not. Rows with
    an event time after their load time are dropped as invalid, since they would mask later values.
    Each batch emits only the affected points and rewrites only their map tile partitions.
    """

    name = "latest_conditions"
    output_mode = "update"
    _KEY = ["var_name", *POINT_KEY]
    _TILE_DEGREES = 15

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._current = self.table("current", f"{DELIVERY_SCHEMA}, tile int", ["tile"])

    def state_partitions(self) -> int:
        return self.warehouse.spark.sparkContext.defaultParallelism

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = filter_valid_readings(stream_df).filter(
            "reading IS NOT NULL AND time0 <= loaded_at"
        )
        latest_reading = F.expr("max(struct(time0, loaded_at, reading)) AS newest")
        return aggregate_by_key(valid_df, self._KEY, latest_reading).select(
            *self._KEY, "newest.*"
        )

    def write(self, batch_df: DataFrame, tag: str) -> None:
        tile_row, tile_col = (
            F.floor(F.pmod(axis, F.lit(360)) / self._TILE_DEGREES) for axis in POINT_KEY
        )
        with cached(
            batch_df.withColumn("tile", (100 * tile_row + tile_col).cast("int"))
        ) as updates_df:
            tiles = [tile for (tile,) in updates_df.select("tile").distinct().collect()]
            unchanged_df = self._current.read(tile=tiles).join(
                updates_df, self._KEY, "left_anti"
            )
            merged_df = updates_df.unionByName(unchanged_df).hint("rebalance", "tile")
            self._current.replace_partitions(merged_df, tag)

    def result(self) -> DataFrame:
        return self._current.read().drop("tile")
