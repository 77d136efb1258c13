"""Jobs that build streaming output tables by replaying archived input in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotach.plans.loads import warehouse_with_facts
from isotach.sinks.warehouse import Warehouse
from isotach.sources.tables import (
    GRID_SLICES,
    SOURCE_OBJECTS,
    STAGED_READINGS,
    WEATHER_FACTS,
    create_session_for_tables,
)
from isotach.streaming.loads import FactLoad, SliceStaging
from isotach.streaming.monitors import DailyQuality, LatestConditions, MonthReadiness
from isotach.streaming.replay import replay
from isotach.streaming.weather import DailyClose, StrongWindEpisodes, TemperatureAlerts


def stream_month_readiness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mark each month as ready once its marker and all eight files have arrived.

    This lets a scheduler trigger the monthly load on data availability instead of a fixed date.
    """
    job = MonthReadiness(Warehouse(spark, output))
    return replay(job, SOURCE_OBJECTS.read(spark, data_dir), "modified_at")


def stream_slice_staging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage incoming slices, deduplicated by variable and cell, and build daily summaries.

    The minimum value across all deliveries is kept, so redelivering a slice is idempotent.
    """
    spark = create_session_for_tables(spark, data_dir, GRID_SLICES)
    job = SliceStaging(Warehouse(spark, output))
    return replay(job, GRID_SLICES.read(spark, data_dir), "time0")


def stream_fact_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert each cell into the fact table as soon as all its variables have arrived.

    Uses the first delivery of each variable. Returns the inserted rows with their completion times.
    """
    spark = create_session_for_tables(spark, data_dir, STAGED_READINGS, WEATHER_FACTS)
    job = FactLoad(warehouse_with_facts(spark, data_dir, output))
    return replay(job, STAGED_READINGS.read(spark, data_dir), "loaded_at")


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running volume, lateness and extent metrics for each variable and day.

    These expose incomplete or late deliveries the same day, well before the monthly quality gates.
    """
    spark = create_session_for_tables(spark, data_dir, STAGED_READINGS)
    job = DailyQuality(Warehouse(spark, output))
    return replay(job, STAGED_READINGS.read(spark, data_dir), "loaded_at")


def stream_latest_conditions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest value of each variable at each point.

    This feeds a live map. Revisions overwrite a value, but late rows with older event times do not.
    """
    spark = create_session_for_tables(spark, data_dir, STAGED_READINGS)
    job = LatestConditions(Warehouse(spark, output))
    return replay(job, STAGED_READINGS.read(spark, data_dir), "loaded_at")


def stream_strong_wind_episodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pair incoming wind components and sessionize each point's strong winds into episodes.

    An episode groups winds of at least 12 m/s that are at most six hours apart. Late-arriving
    cells can extend or merge episodes.
    """
    spark = create_session_for_tables(spark, data_dir, STAGED_READINGS)
    job = StrongWindEpisodes(Warehouse(spark, output))
    return replay(job, STAGED_READINGS.read(spark, data_dir), "loaded_at")


def stream_daily_close(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Finalize each day's means at its cutoff and route late rows to a separate output.

    The cutoff is midnight three days later. Published means are immutable.
    """
    spark = create_session_for_tables(spark, data_dir, STAGED_READINGS)
    job = DailyClose(Warehouse(spark, output))
    return replay(job, STAGED_READINGS.read(spark, data_dir), "loaded_at")


def stream_temperature_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on incoming temperatures that deviate from the point's monthly normal.

    The deviation must exceed three standard deviations. Each cell alerts at most once, and
    revisions do not retract alerts.
    """
    spark = create_session_for_tables(spark, data_dir, STAGED_READINGS, WEATHER_FACTS)
    job = TemperatureAlerts(Warehouse(spark, output))
    job.learn_normals(WEATHER_FACTS.read(spark, data_dir))
    return replay(job, STAGED_READINGS.read(spark, data_dir), "loaded_at")
