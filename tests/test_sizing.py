"""Check that task size stays bounded as input grows, regardless of the caller's session."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from isotach.cli import jobs
from isotach.functions.literals import format_literals
from isotach.model import PRESSURE, SPEED_100M, TEMPERATURE, U_100M, V_100M, VARIABLES
from isotach.sinks.warehouse import Warehouse
from isotach.sizing import READ_BYTES, create_sized_session
from tests.tasks import count_parallel_stages

SIZED_JOBS = [
    "monthly_load",
    "caller_gated_load",
    "catchup_backfill",
    "stream_slice_staging",
    "typical_weather_year",
    "vorticity_divergence",
    "stage_month",
    "key_violations",
    "grid_field_summary",
    "revision_diff",
    "tsv_export_reload",
    "neighbour_outliers",
    "pressure_low_tracks",
    "daily_upsert",
    "batch_dedupe",
    "wide_pivot",
]


@pytest.fixture(scope="module")
def noise_dir(spark, tmp_path_factory) -> str:
    """Create a data directory with a few hundred kilobytes of random values per table."""
    data_dir = tmp_path_factory.mktemp("noise")

    def write_table(table_name: str, row_count: int, *exprs: str) -> None:
        df = spark.range(row_count, numPartitions=8).selectExpr(*exprs)
        df.write.parquet(f"{data_dir}/{table_name}.parquet")

    def make_ts_expr(rows_per_hour: int) -> str:
        return f"TIMESTAMP_NTZ'2020-10-01' + INTERVAL 1 HOUR * (id DIV {rows_per_hour})"

    var_name_expr = f"array({format_literals(VARIABLES)})[int(id % 8)] AS var_name"
    point_exprs = ("id % 20 / 8 AS lat", "100 + id DIV 20 % 20 / 8 AS lon")
    measures = (PRESSURE, SPEED_100M, TEMPERATURE, U_100M, V_100M)
    measure_exprs = (
        f"float(rand({seed})) AS {measure}" for seed, measure in enumerate(measures)
    )
    delivery_exprs = (
        f"{make_ts_expr(400)} AS time0",
        "float(rand(0)) AS reading",
        f"{make_ts_expr(400)} AS loaded_at",
    )
    tile_exprs = (
        "transform(sequence(0, 9), i -> i / 8) AS lats",
        "transform(sequence(0, 9), i -> 100 + i / 8) AS lons",
        "transform(sequence(0, 99), i -> float(hash(id, i))) AS cells",
    )
    month_exprs = ("2020 AS file_year", "10 AS file_month")
    write_table("source_objects", 1, "'2020/10/main.nc' AS object_key")
    write_table(
        "weather_facts",
        40_000,
        f"{make_ts_expr(400)} AS ts",
        *point_exprs,
        *measure_exprs,
    )
    write_table("staged_readings", 80_000, var_name_expr, *point_exprs, *delivery_exprs)
    write_table(
        "grid_slices",
        1_600,
        *month_exprs,
        var_name_expr,
        f"{make_ts_expr(8)} AS time0",
        *tile_exprs,
    )
    return str(data_dir)


@pytest.mark.parametrize("job", SIZED_JOBS)
def test_job_parallelism_scales_with_input_size(spark, noise_dir, job):
    assert (
        count_parallel_stages(spark, lambda session: jobs()[job](session, noise_dir))
        >= 2
    )


def test_sized_session_inherits_config_without_modifying_parent(spark, tmp_path):
    with open(tmp_path / "input", "wb") as file:
        file.truncate(50 * READ_BYTES)
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    conf_before = session.conf.getAll
    sized_conf = create_sized_session(
        session, str(tmp_path), str(tmp_path / "absent")
    ).conf
    assert session.conf.getAll == conf_before
    assert sized_conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert sized_conf.get("spark.sql.files.maxPartitionBytes") == "1024"
    assert (
        sized_conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        == "100"
    )


def test_highly_compressed_staged_field_is_read_in_small_partitions(spark, tmp_path):
    constant_df = spark.range(300, numPartitions=1).selectExpr(
        "2020 AS file_year",
        "10 AS file_month",
        "'snow_density' AS var_name",
        "TIMESTAMP_NTZ'2020-10-01' + INTERVAL 1 HOUR * id AS time0",
        "transform(sequence(0, 99), i -> -i / 8) AS lats",
        "transform(sequence(0, 99), i -> 100 + i / 8) AS lons",
        "array_repeat(float(100), 10000) AS cells",
    )
    constant_df.write.parquet(f"{tmp_path}/grid_slices.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "4m")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 1)
    staged_df = jobs()["stage_month"](session, str(tmp_path))
    rows_per_partition = [
        count
        for _, count in staged_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 3_000_000
    assert max(rows_per_partition) <= 1_000_000


def test_publish_respects_lower_max_records_per_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", 10)
    published_df = Warehouse(session, str(tmp_path)).publish(
        "products/ids", session.range(35, numPartitions=1)
    )
    assert len(published_df.inputFiles()) == 4 and published_df.count() == 35
