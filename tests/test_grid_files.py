"""Tests for NetCDF ingestion: lossless round trips, corrupt files and partitioned reads."""

from __future__ import annotations

import io
import itertools
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from isotach.loading.staging import stage_grid_files
from isotach.model import LOAD_BOX, TEMPERATURE
from isotach.operators.grid import flatten
from isotach.sources.grid_files import GridFiles, _decode
from tests.builders import INF, NAN, make_netcdf_bytes, hour, collect_sorted_tuples

TIMES = [datetime(1950, 1, 1, 0, 0, 0, 500_000), *map(hour, range(11))]
LATS = [11.0, 10.0, 30.0, -50.0]
LONS = [99.0, 100.0, 150.0]
VALUES = np.arange(len(TIMES) * 12, dtype=np.float32).reshape(-1, len(LATS), len(LONS))
VALUES[0, 1, 1:], VALUES[1, 1, 1] = (NAN, INF), -9
NETCDF_BYTES = make_netcdf_bytes(TEMPERATURE, TIMES, LATS, LONS, VALUES, fill=-9)
CELLS_IN_BOX = sorted(
    (
        TIMES[t],
        LATS[i],
        LONS[j],
        float(VALUES[t, i, j]) if 0 <= VALUES[t, i, j] < INF else None,
    )
    for t, i, j in itertools.product(range(len(TIMES)), (1, 3), (1, 2))
)


def test_staging_loads_valid_files_and_quarantines_invalid_files(warehouse, tmp_path):
    # The invalid files are synthetic test data.
    files = {
        "good.nc": NETCDF_BYTES,
        "deeper/same again.nc": NETCDF_BYTES,
        "outside.nc": make_netcdf_bytes(TEMPERATURE, TIMES, LATS, [1, 2, 3], VALUES),
        "cut.nc": NETCDF_BYTES[:-1],
        "error.nc": b"<Error>Slow down</Error>",
        "no bytes.nc": b"",
    }
    (tmp_path / "in" / "deeper").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    staged = stage_grid_files(warehouse, str(tmp_path / "in"))
    assert collect_sorted_tuples(
        staged.cells, "time0", "lat", "lon", "reading"
    ) == sorted(2 * CELLS_IN_BOX)
    assert all(f"var_name={TEMPERATURE}" in file for file in staged.cells.inputFiles())
    assert [
        (path.rpartition("/")[2], reason)
        for path, reason in collect_sorted_tuples(staged.refused)
    ] == [
        ("cut.nc", "ends before its data does"),
        ("error.nc", "not a NetCDF classic file"),
        ("no%20bytes.nc", "empty file"),
    ]


def test_small_and_large_files_load_through_viewfs_mount(spark, tmp_path):
    (tmp_path / "small.nc").write_bytes(NETCDF_BYTES)
    (tmp_path / "large.nc").write_bytes(NETCDF_BYTES + bytes(65 * 2**20))
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.grids.link./in", tmp_path.as_uri())
    slices_df = GridFiles(spark, ["viewfs://grids/in"]).slices(LOAD_BOX)
    assert collect_sorted_tuples(
        flatten(slices_df), "time0", "lat", "lon", "reading"
    ) == sorted(2 * CELLS_IN_BOX)


def test_file_slices_are_distributed_across_partitions(spark, tmp_path, spread_out):
    (tmp_path / "large file.nc").write_bytes(NETCDF_BYTES)
    (tmp_path / "cut.nc").write_bytes(NETCDF_BYTES[:-1])
    slices_df = GridFiles(spark, [str(tmp_path)]).slices(LOAD_BOX)
    assert (
        collect_sorted_tuples(flatten(slices_df), "time0", "lat", "lon", "reading")
        == CELLS_IN_BOX
    )
    assert slices_df.filter("problem IS NOT NULL").count() == 1
    assert (
        slices_df.filter("problem IS NULL")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_decode_yields_bounded_batches_for_many_small_files():
    input_batch = pa.record_batch(
        {"path": [f"{n}.nc" for n in range(1000)], "content": [NETCDF_BYTES] * 1000}
    )
    batch_sizes = [batch.num_rows for batch in _decode(iter([input_batch]), LOAD_BOX)]
    assert sum(batch_sizes) == 1000 * len(TIMES)
    assert max(batch_sizes) <= 2000
