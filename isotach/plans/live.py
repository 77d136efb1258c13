"""Operational warehouse jobs that read incoming files rather than a static data directory."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from isotach.loading import staging
from isotach.loading.daily import apply_deliveries
from isotach.loading.monthly import (
    LoadSettings,
    MonthlyLoad,
    insert_readings,
    monthly_run_dates,
    build_run_log,
    raise_on_failed_runs,
)
from isotach.loading.publishers import FileStore
from isotach.model import DELIVERY_SCHEMA, LOAD_BOX, Box, FileMonth
from isotach.operators.readings import filter_invalid_readings
from isotach.plans.loads import warehouse_with_facts
from isotach.quality import gates
from isotach.sinks.fact_table import INSERTED
from isotach.sinks.warehouse import Warehouse
from isotach.sizing import create_sized_session
from isotach.sources.tables import WEATHER_FACTS
from isotach.streaming.loads import FactLoad, SliceStaging
from isotach.streaming.monitors import DailyQuality, LatestConditions, MonthReadiness
from isotach.streaming.weather import DailyClose, StrongWindEpisodes, TemperatureAlerts
from isotach.workspace import Folder

STREAM_JOBS = {
    job.name: job
    for job in (
        MonthReadiness,
        SliceStaging,
        FactLoad,
        DailyQuality,
        LatestConditions,
        StrongWindEpisodes,
        DailyClose,
        TemperatureAlerts,
    )
}


def load_from_store(
    spark: SparkSession,
    store: str,
    warehouse_dir: str,
    run_date: date,
    until: date | None = None,
    box: Box = LOAD_BOX,
    row_floor: int = gates.ROW_COUNT_THRESHOLD,
) -> DataFrame:
    """Load the month before ``run_date`` from the source NetCDF files and return the run log.

    If ``until`` is set, backfills all monthly runs up to that date. If any month is unavailable
    or fails a gate, the job fails after all runs have finished and been logged.
    """
    run_dates = {run_date, *monthly_run_dates(run_date, until or run_date)}
    month_folders = (
        Folder(spark, _get_month_folder(spark, store, day)) for day in run_dates
    )
    spark = create_sized_session(spark, max(month_folders, key=Folder.size).path)
    settings = LoadSettings(box=box, row_floor=row_floor)
    loader = MonthlyLoad(
        Warehouse(spark, warehouse_dir), FileStore(spark, store), settings
    )
    outcomes = loader.catch_up(run_date, until) if until else [loader.run(run_date)]
    raise_on_failed_runs(outcomes)
    return build_run_log(spark, outcomes)


def facts_after_load(
    spark: SparkSession,
    store: str,
    data_dir: str,
    run_date: date,
    box: Box = LOAD_BOX,
    row_floor: int = gates.ROW_COUNT_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Load a month of NetCDF files into a copy of the facts and return it with new rows flagged.

    This previews a load from the store without modifying the input facts. If the month is
    unpublished, has an unreadable file or fails a gate, no rows are added and the reason is logged.
    """
    month_dir = _get_month_folder(spark, store, run_date)
    spark = create_sized_session(
        spark, month_dir, WEATHER_FACTS.location(spark, data_dir)
    )
    warehouse = warehouse_with_facts(spark, data_dir, output)
    settings = LoadSettings(box=box, row_floor=row_floor)
    MonthlyLoad(warehouse, FileStore(spark, store), settings).run(run_date)
    facts_df = warehouse.facts.read(also=["outcome"])
    return facts_df.withColumn("is_new", facts_df.outcome == INSERTED).drop("outcome")


def stage_grid_files(
    spark: SparkSession, folder: str, warehouse_dir: str, box: Box = LOAD_BOX
) -> DataFrame:
    """Stage the NetCDF files in ``folder`` and return the quarantined files."""
    spark = create_sized_session(spark, folder)
    return staging.stage_grid_files(
        Warehouse(spark, warehouse_dir), folder, box
    ).refused


def stage_bulk_text(spark: SparkSession, folder: str, warehouse_dir: str) -> DataFrame:
    """Stage the TSV files in ``folder`` and return the quarantined lines."""
    return staging.stage_bulk_text(Warehouse(spark, warehouse_dir), folder).refused


def insert_staged(
    spark: SparkSession,
    warehouse_dir: str,
    table: str,
    box: Box = LOAD_BOX,
    row_floor: int = gates.ROW_COUNT_THRESHOLD,
) -> DataFrame:
    """Validate a staging table, load it into the fact table and return the inserted rows.

    Grid files are staged as 'file_cells' and bulk text as 'text_cells'. A failed staging check
    fails the job before anything is inserted.
    """
    spark = create_sized_session(spark, f"{warehouse_dir}/staging/{table}")
    warehouse = Warehouse(spark, warehouse_dir)
    staged_df = warehouse.read(f"staging/{table}")
    report_df = gates.run_checks_by_variable(
        staged_df, gates.staging_checks(box, row_floor)
    )
    gates.enforce_checks(warehouse.log("staging_checks", report_df))
    insert_result = insert_readings(warehouse.facts, staged_df, stored_apart=True)
    report_df = gates.run_checks(
        warehouse.facts.read(), gates.fact_checks(box, row_floor)
    )
    gates.enforce_checks(warehouse.log("fact_checks", report_df))
    return insert_result.rows


def upsert_deliveries(
    spark: SparkSession, folder: str, warehouse_dir: str
) -> DataFrame:
    """Upsert a day's Parquet deliveries into the fact table and return the quarantined rows.

    The latest reading overwrites the existing value. Rerunning a day is idempotent.
    """
    spark = create_sized_session(spark, folder)
    warehouse = Warehouse(spark, warehouse_dir)
    deliveries_df = spark.read.schema(DELIVERY_SCHEMA).parquet(folder)
    apply_deliveries(warehouse, deliveries_df)
    return warehouse.quarantine(
        "readings", filter_invalid_readings(deliveries_df), folder
    )


def follow_inbox(
    spark: SparkSession,
    stream: str,
    inbox: str,
    warehouse_dir: str,
    every_seconds: int | None = None,
) -> DataFrame:
    """Run a streaming job on new Parquet files in ``inbox``, either once or continuously."""
    if stream not in STREAM_JOBS:
        raise ValueError(
            f"there is no stream {stream!r}; choose from {', '.join(STREAM_JOBS)}"
        )
    job = STREAM_JOBS[stream](Warehouse(spark, warehouse_dir))
    job.start(
        inbox, timedelta(seconds=every_seconds) if every_seconds else None
    ).awaitTermination()
    return job.result()


def compact_facts(
    spark: SparkSession, warehouse_dir: str, month: FileMonth
) -> DataFrame:
    """Compact a month's small files from streaming micro-batches and return its rows."""
    return Warehouse(spark, warehouse_dir).facts.compact(
        [date(month.year, month.month, 1)]
    )


def superseded_folders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List the warehouse folders superseded by later writes.

    Nothing is deleted. A retention job can remove them once no active reader depends on them.
    """
    folders = Warehouse(spark, warehouse_dir).superseded()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def query_warehouse(
    spark: SparkSession, warehouse_dir: str, statement: str
) -> DataFrame:
    """Run Spark SQL against a warehouse's ``facts`` and ``staging_<variable>`` views."""
    Warehouse(spark, warehouse_dir).create_views()
    return spark.sql(statement)


def _get_month_folder(spark: SparkSession, store: str, run_date: date) -> str:
    return FileStore(spark, store).folder(FileMonth.loaded_on(run_date))
