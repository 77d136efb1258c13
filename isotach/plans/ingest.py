"""Ingestion jobs that check the source listing, flatten grid slices and load staging."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from isotach.loading.staging import stage_slices
from isotach.model import LOAD_BOX, TEMPERATURE, Box, FileMonth
from isotach.operators import grid
from isotach.operators.readings import is_variable
from isotach.sinks.warehouse import Warehouse
from isotach.sources import bulk_text, listing
from isotach.sources.tables import (
    GRID_SLICES,
    SOURCE_OBJECTS,
    STAGED_READINGS,
    WEATHER_FACTS,
    create_session_for_tables,
)


def source_availability_gate(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(1979, 2, 1),
    last_run: date = date(2021, 4, 1),
) -> DataFrame:
    """Check whether the marker and variable files are published for each monthly run.

    Each run loads the previous calendar month. Object keys must match exactly, so zero-padded
    months and temporary uploads are ignored. The report shows which runs would fail and what is
    missing.
    """
    return listing.check_availability(
        SOURCE_OBJECTS.read(spark, data_dir), first_run, last_run
    )


def source_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published months with loaded hours to plan a backfill.

    A month is 'complete' once the fact table has all its hourly timestamps. Otherwise it is
    'partial', 'not_loaded' or, if it has rows but no marker, 'unpublished'.
    """
    facts_df = WEATHER_FACTS.read(spark, data_dir)
    return listing.compute_backlog(SOURCE_OBJECTS.read(spark, data_dir), facts_df)


def grid_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every well-formed slice to one row per cell.

    Returns the full archive, including each row's file month, for queries that have no spatial
    filter.
    """
    return grid.flatten(
        GRID_SLICES.read(spark, data_dir), keep=["file_year", "file_month"]
    )


def bbox_filter(spark: SparkSession, data_dir: str, box: Box = LOAD_BOX) -> DataFrame:
    """Flatten every well-formed slice, keeping only the cells inside a bounding box.

    Bounds are inclusive. Grid rows outside the box are skipped without being exploded.
    """
    return grid.flatten(GRID_SLICES.read(spark, data_dir), box)


def time_slice(
    spark: SparkSession, data_dir: str, label: datetime = datetime(2020, 12, 1)
) -> DataFrame:
    """Extract each variable's grid at a single timestamp from the slices.

    Useful for inspecting a suspicious hour. Returns each cell's minimum value and the number of
    times it was delivered.
    """
    return grid.get_maps_at_time(GRID_SLICES.read(spark, data_dir), label)


def stage_month(
    spark: SparkSession,
    data_dir: str,
    month: FileMonth = FileMonth(2020, 10),
    output: str | None = None,
) -> DataFrame:
    """Overwrite staging with one file month's cells inside the bounding box.

    Duplicate slices are preserved so that the gates check the data as delivered. Malformed slices
    are quarantined. Returns the staging table, read back after the write.
    """
    spark = create_session_for_tables(spark, data_dir, GRID_SLICES)
    warehouse = Warehouse(spark, output)
    stage_slices(warehouse, GRID_SLICES.read(spark, data_dir), month)
    return warehouse.staging.read()


def stage_variable(
    spark: SparkSession,
    data_dir: str,
    variable: str = TEMPERATURE,
    month: FileMonth = FileMonth(2020, 10),
    output: str | None = None,
) -> DataFrame:
    """Restage one variable, e.g. after it is republished, leaving the others unchanged."""
    spark = create_session_for_tables(spark, data_dir, GRID_SLICES)
    slices_df = GRID_SLICES.read(spark, data_dir)
    staging_result = stage_slices(
        Warehouse(spark, output), slices_df, month, variables=[variable]
    )
    return staging_result.cells.drop("var_name").withColumnRenamed("reading", variable)


def tsv_export_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the staged variables as bulk-load TSV files and read them back.

    Bulk loading into a SQL database is much faster than running inserts. The round trip preserves
    full numeric precision, and missing values are read back as nulls.
    """
    spark = create_session_for_tables(spark, data_dir, STAGED_READINGS)
    tsv_dir = Warehouse(spark, output).new_folder("exports")
    bulk_text.write_bulk_text(
        STAGED_READINGS.read(spark, data_dir).filter(is_variable()), tsv_dir
    )
    return bulk_text.read_bulk_text(spark, tsv_dir)
