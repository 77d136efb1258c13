"""Streaming jobs that monitor weather conditions. Input is expected in arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.functions.times import (
    HOUR,
    cal_month,
    is_delivered_late,
    month_start,
    obs_date,
)
from isotach.functions.values import select_complete_measures
from isotach.functions.wind import wind_speed
from isotach.model import (
    CELL_KEY,
    DELIVERY_SCHEMA,
    POINT_KEY,
    STRONG_WIND_THRESHOLD,
    TEMPERATURE,
    U_100M,
    V_100M,
)
from isotach.operators.deliveries import KEEP_FIRST, KEEP_LATEST
from isotach.operators.keys import deduplicate_by_key
from isotach.operators.periods import collect_distinct_months
from isotach.operators.readings import unpivot_readings, filter_valid_readings
from isotach.operators.series import Sessionizer
from isotach.sinks.ledger import CellStateStore
from isotach.sinks.warehouse import Warehouse
from isotach.streaming.job import StreamJob
from isotach.workspace import cached, run_concurrently


class StrongWindEpisodes(StreamJob):
    """Sessionizes strong hub-height wind readings into episodes per point, including late data.

    Episodes are stored as daily segments. Each batch recomputes the segments for the affected
    days, so a late cell can extend or merge episodes without a rescan of the full history.
    """

    name = "strong_wind_episodes"

    def __init__(
        self,
        warehouse: Warehouse,
        min_speed: float = STRONG_WIND_THRESHOLD,
        max_gap: timedelta = 6 * HOUR,
    ) -> None:
        super().__init__(warehouse)
        self._min_speed = min_speed
        self._episodes = Sessionizer(totals={"speed": F.max}, step=max_gap)
        self._first = KEEP_FIRST.only(U_100M, V_100M)
        self._components = CellStateStore(
            warehouse.spark,
            self.path("components"),
            self._first.schema,
            self._first.settle,
        )
        self._pieces = self.table(
            "pieces",
            "lat double, lon double, start_ts timestamp_ntz, end_ts timestamp_ntz, "
            "row_count bigint, speed double, day date",
            ["day"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_readings(stream_df, self._first.variables).filter(
            "reading IS NOT NULL"
        )

    def write(self, batch_df: DataFrame, tag: str) -> None:
        merge_result = self._components.merge(self._first.spread(batch_df), tag)
        strong_wind_df = (
            self._first.readings(merge_result.rows)
            .withColumn("speed", wind_speed(U_100M, V_100M))
            .filter(F.col("speed") >= self._min_speed)
            .selectExpr("*", "time0 AS start_ts", "time0 AS end_ts", "1L AS row_count")
        )
        segments_df = self._episodes.of_pieces(strong_wind_df, "day").hint(
            "rebalance", "day"
        )
        self._pieces.replace_partitions(
            segments_df, tag, even_if_empty=merge_result.days
        )

    def result(self) -> DataFrame:
        return self._episodes.of_pieces(self._pieces.read()).selectExpr(
            *POINT_KEY,
            "start_ts AS start_time",
            "end_ts AS end_time",
            "row_count AS cell_count",
            "speed AS peak_speed",
        )


class DailyClose(StreamJob):
    """Finalizes daily means at midnight after ``grace_days`` and stores late rows separately.

    Lateness depends on each row's own ``loaded_at``, so a row with a bad timestamp cannot close
    a day for other rows. Each batch recomputes means only for days on which it has on-time rows.
    """

    name = "daily_close"
    _DAY_KEY = ("var_name", *POINT_KEY, "obs_date")

    def __init__(self, warehouse: Warehouse, grace_days: int = 3) -> None:
        super().__init__(warehouse)
        self._grace_days = grace_days
        self._on_time = CellStateStore(
            warehouse.spark,
            self.path("on_time"),
            KEEP_LATEST.schema,
            KEEP_LATEST.settle,
        )
        self.late_rows = self.table("late", DELIVERY_SCHEMA)
        self.means = self.table(
            "means",
            "var_name string, lat double, lon double, value_count bigint, mean_value double, "
            "obs_date date",
            ["obs_date"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_readings(stream_df).filter("reading IS NOT NULL")

    def write(self, batch_df: DataFrame, tag: str) -> None:
        is_late = is_delivered_late(self._grace_days)
        _, merge_result = run_concurrently(
            batch_df.sparkSession,
            lambda: self.late_rows.append(
                batch_df.filter(is_late).hint("rebalance"), tag
            ),
            lambda: self._on_time.merge(
                KEEP_LATEST.spread(batch_df.filter(~is_late)), tag
            ),
        )
        self.means.replace_partitions(
            self._means(merge_result.rows).hint("rebalance", "obs_date"), tag
        )

    def result(self) -> DataFrame:
        """Return the means and late row counts for both closed and open days."""
        late_counts_df = (
            self.late_rows.read()
            .groupBy("var_name", *POINT_KEY, obs_date("time0"))
            .count()
        )
        return (
            self.means.read()
            .unionByName(late_counts_df, allowMissingColumns=True)
            .groupBy(*self._DAY_KEY)
            .agg(
                F.coalesce(F.max("value_count"), F.lit(0)).alias("value_count"),
                F.max("mean_value").alias("mean_value"),
                F.coalesce(F.max("count"), F.lit(0)).alias("late_rows"),
            )
        )

    @staticmethod
    def _means(on_time_df: DataFrame) -> DataFrame:
        return (
            unpivot_readings(KEEP_LATEST.readings(on_time_df), CELL_KEY)
            .groupBy("var_name", *POINT_KEY, obs_date("time0"))
            .agg(
                F.count("*").alias("value_count"), F.avg("reading").alias("mean_value")
            )
        )


class TemperatureAlerts(StreamJob):
    """Alerts once per cell on temperature outliers relative to the point's monthly normal."""

    name = "temperature_alerts"

    def __init__(self, warehouse: Warehouse, max_z_score: float = 3.0) -> None:
        super().__init__(warehouse)
        self._max_deviations = max_z_score
        self._normals = self.table(
            "normals",
            "lat double, lon double, cal_month int, mean double, deviation double",
        )
        self._alerts = self.table(
            "alerts",
            "time0 timestamp_ntz, lat double, lon double, reading float, loaded_at timestamp_ntz, "
            "z_score double, month date",
            ["month"],
        )

    def learn_normals(self, facts_df: DataFrame, min_samples: int = 20) -> None:
        """Precompute and store monthly normals so that batches do not scan the fact table.

        They apply from the job's next start. If none exist at startup, the job computes them
        from its warehouse's fact table.
        """
        self._normals.replace(
            select_complete_measures(facts_df, temp=TEMPERATURE)
            .groupBy(*POINT_KEY, cal_month())
            .agg(
                F.count("*").alias("value_count"),
                F.avg("temp").alias("mean"),
                F.stddev_samp("temp").alias("deviation"),
            )
            .filter(
                (F.col("value_count") >= min_samples) & (F.col("deviation") >= 1e-6)
            )
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        if not self._normals.version():
            self.learn_normals(self.warehouse.facts.read())
        return (
            filter_valid_readings(stream_df, [TEMPERATURE])
            .select("*", cal_month("time0"))
            .join(self._normals.read(), [*POINT_KEY, "cal_month"])
            .selectExpr(
                *CELL_KEY,
                "loaded_at",
                "reading",
                "(reading - mean) / deviation AS z_score",
            )
            .filter(F.abs("z_score") > self._max_deviations)
        )

    def write(self, batch_df: DataFrame, tag: str) -> None:
        # Column order makes deduplication keep each cell's earliest reading, the smallest on ties.
        with cached(deduplicate_by_key(batch_df, CELL_KEY)) as earliest_df:
            existing_alerts_df = self._alerts.read(
                month=collect_distinct_months(earliest_df, "time0")
            )
            new_alerts_df = earliest_df.join(
                existing_alerts_df, list(CELL_KEY), "left_anti"
            )
            output_df = new_alerts_df.withColumn("month", month_start("time0")).hint(
                "rebalance", "month"
            )
            self._alerts.append(output_df, tag)

    def result(self) -> DataFrame:
        return self._alerts.read().drop("month")
