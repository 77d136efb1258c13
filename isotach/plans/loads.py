"""Jobs that assemble wide rows, load them into the fact table and manage its storage layout.

If the warehouse has no fact table, load jobs initialise it from ``weather_facts``.
"""

from __future__ import annotations

import operator
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.functions.times import cal_year
from isotach.loading import layouts
from isotach.loading.backlog import split_into_batches
from isotach.loading.daily import apply_backlog
from isotach.loading.monthly import (
    LoadSettings,
    MonthlyLoad,
    build_custom_check_log,
    insert_readings,
    build_run_log,
    raise_on_failed_runs,
)
from isotach.loading.publishers import SliceArchive
from isotach.model import (
    FACT_KEY,
    GRID_STEP,
    SPEED_100M,
    U_10M,
    U_100M,
    V_10M,
    V_100M,
    WIND_COMPONENTS,
    Box,
)
from isotach.operators import readings
from isotach.operators.grid import pack_tiles
from isotach.operators.keys import validate_primary_key
from isotach.quality.caller_checks import CustomCheck, first_value_is
from isotach.sinks.views import create_views
from isotach.sinks.warehouse import Warehouse
from isotach.sources.tables import (
    GRID_SLICES,
    SOURCE_OBJECTS,
    STAGED_READINGS,
    WEATHER_FACTS,
    create_session_for_tables,
)
from isotach.workspace import run_concurrently

FIRST_RUN = date(2020, 11, 1)
SHORT_WIND_NAMES = {U_100M: "u_100m", U_10M: "u_10m", V_100M: "v_100m", V_10M: "v_10m"}

# Checks for a table that must be loaded in complete, consecutive months.
CONTINUITY_CHECK_SETTINGS = LoadSettings(
    before_insert=(
        CustomCheck(
            "missing_share",
            "SELECT avg(int(reading IS NULL)) FROM {staged}",
            first_value_is(operator.lt, 0.2),
        ),
        CustomCheck(
            "gap_days",
            "SELECT datediff(:month_start, date(max(ts))) FROM {facts}",
            first_value_is(operator.le, 1),
        ),
        CustomCheck(
            "stray_rows",
            "SELECT count(*) FROM {staged} WHERE time0 < :month_start OR time0 >= :month_end",
            first_value_is(operator.eq, 0),
        ),
    ),
    after_insert=(
        CustomCheck(
            "days_loaded",
            "SELECT count(DISTINCT date(ts)) FROM {facts} "
            "WHERE ts >= :month_start AND ts < :month_end",
            lambda row, context: row[0] == context["days_in_month"],
        ),
    ),
)

# Compare staged and historical hub-height wind per point. Spark orders NaN above infinity.
WIND_VS_HISTORY_SQL = f"""
WITH components AS (
    SELECT time0, lat, lon, double({U_100M}) AS u, double(NULL) AS v FROM staging_{U_100M}
    UNION ALL
    SELECT time0, lat, lon, NULL, double({V_100M}) FROM staging_{V_100M}
), cells AS (
    SELECT lat, lon, sqrt(min(u) * min(u) + min(v) * min(v)) AS speed
    FROM components
    WHERE time0 IS NOT NULL AND abs(coalesce(u, v)) < double('inf')
        AND abs(lat) < double('inf') AND abs(lon) < double('inf')
    GROUP BY time0, lat, lon
), speeds AS (
    SELECT lat, lon, speed AS staged, double(NULL) AS history FROM cells
    UNION ALL
    SELECT lat, lon, NULL, double({SPEED_100M})
    FROM weather_facts
    WHERE ts < TIMESTAMP_NTZ'2020-09-01' AND abs({SPEED_100M}) < double('inf')
)
SELECT
    lat,
    lon,
    count(staged) AS staged_count,
    avg(staged) AS staged_mean,
    count(history) AS history_count,
    avg(history) AS history_mean,
    if(avg(history) > 0, avg(staged) / avg(history), NULL) AS wind_ratio
FROM speeds
GROUP BY lat, lon
HAVING count(staged) > 0
"""


def warehouse_with_facts(
    spark: SparkSession, data_dir: str, output: str | None
) -> Warehouse:
    """Return the warehouse at ``output``, seeding its fact table from ``weather_facts`` if new."""
    warehouse = Warehouse(spark, output)
    warehouse.facts.adopt(WEATHER_FACTS.read(spark, data_dir))
    return warehouse


def slice_archive(spark: SparkSession, data_dir: str) -> SliceArchive:
    """Return an archive backed by the ``source_objects`` listing and ``grid_slices`` data."""
    return SliceArchive(
        SOURCE_OBJECTS.read(spark, data_dir), GRID_SLICES.read(spark, data_dir)
    )


def monthly_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = FIRST_RUN,
    enforce: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Validate and load the month before ``run_date``, then return the fact table.

    Nothing is inserted unless the month is published and all eight variables pass their gates.
    Existing rows are never overwritten, so the load is idempotent. The outcome is logged; if
    ``enforce`` is set, an unsuccessful run also fails the job.
    """
    spark = create_session_for_tables(spark, data_dir, GRID_SLICES, WEATHER_FACTS)
    warehouse = warehouse_with_facts(spark, data_dir, output)
    outcome = MonthlyLoad(warehouse, slice_archive(spark, data_dir)).run(run_date)
    if enforce:
        raise_on_failed_runs([outcome])
    return warehouse.facts.read()


def catchup_backfill(
    spark: SparkSession,
    data_dir: str,
    first_run: date = FIRST_RUN,
    last_run: date = date(2021, 3, 1),
    output: str | None = None,
) -> DataFrame:
    """Backfill all monthly runs in a date range, oldest first, and return the run log.

    A run's status is 'loaded', 'unavailable' (missing marker) or 'rejected' (failed staging gate).
    A failed month leaves the table unchanged and does not block later months.
    """
    spark = create_session_for_tables(spark, data_dir, GRID_SLICES, WEATHER_FACTS)
    warehouse = warehouse_with_facts(spark, data_dir, output)
    outcomes = MonthlyLoad(warehouse, slice_archive(spark, data_dir)).catch_up(
        first_run, last_run
    )
    return build_run_log(spark, outcomes).drop("unrouted_rows", "run_id", "problem")


def caller_gated_load(
    spark: SparkSession,
    data_dir: str,
    first_run: date = FIRST_RUN,
    last_run: date = date(2021, 1, 1),
    output: str | None = None,
) -> DataFrame:
    """Run monthly loads with additional custom SQL checks and report results by run and check.

    A month is rejected if at least 20% of its readings are null, it leaves a gap after the table's
    last day, or it has out-of-month rows. The post-insert check fails if any day is missing.
    """
    spark = create_session_for_tables(spark, data_dir, GRID_SLICES, WEATHER_FACTS)
    warehouse = warehouse_with_facts(spark, data_dir, output)
    loader = MonthlyLoad(
        warehouse, slice_archive(spark, data_dir), CONTINUITY_CHECK_SETTINGS
    )
    return build_custom_check_log(spark, loader.catch_up(first_run, last_run)).drop(
        "query"
    )


def warehouse_sql(
    spark: SparkSession, data_dir: str, statement: str = WIND_VS_HISTORY_SQL
) -> DataFrame:
    """Run a Spark SQL query against ``weather_facts`` and the ``staging_<variable>`` views.

    Views are recreated for each statement, so warehouse queries see the latest load. The default
    query compares each point's staged hub-height wind with its history before September 2020.
    """
    if warehouse := WEATHER_FACTS.warehouse(spark, data_dir):
        warehouse.create_views()
    else:
        create_views(
            WEATHER_FACTS.read(spark, data_dir), STAGED_READINGS.read(spark, data_dir)
        )
    return spark.sql(statement)


def batch_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged readings by key, using the same rule as a monthly load.

    Keeps the minimum reading so that the result is deterministic regardless of row order.
    """
    spark = create_session_for_tables(spark, data_dir, STAGED_READINGS)
    return readings.smallest_readings(
        readings.filter_valid_readings(STAGED_READINGS.read(spark, data_dir))
    )


def wind_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the four staged wind components into columns, keeping only cells with all four.

    This is the input to the wind derivation, useful for tracing a suspect speed to its source.
    """
    spark = create_session_for_tables(spark, data_dir, STAGED_READINGS)
    wide_df = readings.pivot_complete_cells(
        STAGED_READINGS.read(spark, data_dir), WIND_COMPONENTS
    )
    return wide_df.withColumnsRenamed(SHORT_WIND_NAMES)


def wind_speed_direction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive wind speed and direction from the staged components and write ``staging/wind``.

    A cell needs rows for all four components. Direction is where the wind comes from, in degrees:
    east is 90, due north 360 and calm 180.
    """
    spark = create_session_for_tables(spark, data_dir, STAGED_READINGS)
    wind_df = readings.derive_wind(STAGED_READINGS.read(spark, data_dir))
    return Warehouse(spark, output).publish("staging/wind", wind_df)


def wide_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the staged readings pivoted into wide fact rows, without writing anything.

    Cells missing any of the eight variables are dropped.
    """
    spark = create_session_for_tables(spark, data_dir, STAGED_READINGS)
    return readings.assemble_facts(STAGED_READINGS.read(spark, data_dir))


def assemble_and_insert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert staged cells not already in the fact table and return it with new rows flagged.

    Runs only the insert phase of a load, without quality gates, for data staged separately.
    Readings with an incomplete key are quarantined.
    """
    spark = create_session_for_tables(spark, data_dir, STAGED_READINGS, WEATHER_FACTS)
    warehouse = warehouse_with_facts(spark, data_dir, output)
    staged_df = STAGED_READINGS.read(spark, data_dir)
    existing_df = warehouse.facts.read()
    insert_result, _ = run_concurrently(
        spark,
        lambda: insert_readings(warehouse.facts, staged_df, stored_apart=False),
        lambda: warehouse.quarantine(
            "readings", readings.filter_invalid_readings(staged_df), "staging"
        ),
    )
    return existing_df.selectExpr("*", "false AS is_new").union(
        insert_result.rows.select("*", F.lit(True))
    )


def daily_upsert(
    spark: SparkSession, data_dir: str, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Upsert the daily deliveries into the fact table and return it with each row's outcome.

    Unlike in a monthly load, the latest reading overwrites the existing value and derived wind is
    recomputed. The outcome ('kept', 'updated' or 'inserted') does not depend on batching.
    """
    spark = create_session_for_tables(spark, data_dir, STAGED_READINGS, WEATHER_FACTS)
    warehouse, backlog = run_concurrently(
        spark,
        lambda: warehouse_with_facts(spark, data_dir, output),
        lambda: split_into_batches(
            STAGED_READINGS.read(spark, data_dir), "loaded_at", batches
        ),
    )
    apply_backlog(warehouse, backlog)
    return warehouse.facts.read(also=["outcome"])


def fact_partitioned_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the primary key, write the facts by storage range and summarise each partition.

    Migrates an existing table into a warehouse. The summary is read from the written files and
    reports rows that match no range as 'unrouted', so its counts must sum to the input row count.
    """
    spark = create_session_for_tables(spark, data_dir, WEATHER_FACTS)
    facts_df = WEATHER_FACTS.read(spark, data_dir)
    fact_table = Warehouse(spark, output).facts
    validate_primary_key(facts_df, FACT_KEY)
    fact_table.insert(facts_df, unique_keys=True)
    return layouts.summarise_storage_ranges(fact_table)


def fact_range_read(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(1987, 12, 31, 12),
    end: datetime = datetime(2000, 1, 1),
    box: Box = Box(lat_min=-50, lat_max=-20, lon_min=110, lon_max=150),
    output: str | None = None,
) -> DataFrame:
    """Read the partitioned fact table, filtered by time range and bounding box.

    ``start`` is inclusive and ``end`` exclusive. Storage ranges and days outside them are pruned.
    A warehouse is read in place; a plain table is first partitioned into a warehouse.
    """
    spark = create_session_for_tables(spark, data_dir, WEATHER_FACTS)
    existing_warehouse = WEATHER_FACTS.warehouse(spark, data_dir)
    warehouse = existing_warehouse or warehouse_with_facts(spark, data_dir, output)
    return warehouse.facts.read_between(start, end, box)


def fact_split_by_year_and_measure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Partition the facts by year and measure, then validate and summarise the partitions.

    This lets consumers of a very large table read or copy a single year of one measure.
    """
    facts_df = WEATHER_FACTS.read(spark, data_dir)
    partitions = layouts.partition_by_year_and_measure(
        Warehouse(spark, output), facts_df
    )
    return layouts.validate_and_summarize_partitions(partitions, facts_df)


def fact_to_grid_tiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid_step: float = GRID_STEP,
) -> DataFrame:
    """Publish hub-height wind as dense map tiles, partitioned by year.

    Each tile covers a one-degree square at one timestamp (8 by 8 points on the default grid) and
    can be served directly by a map service.
    """
    tiles_df = pack_tiles(WEATHER_FACTS.read(spark, data_dir), SPEED_100M, grid_step)
    tiles_with_year_df = tiles_df.withColumnRenamed("cells", "speeds").select(
        "*", cal_year()
    )
    published_df = Warehouse(spark, output).publish(
        "products/wind_tiles",
        tiles_with_year_df.hint("rebalance", "cal_year"),
        ["cal_year"],
    )
    return published_df.drop("cal_year")
