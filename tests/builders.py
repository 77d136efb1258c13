"""Builders for small test tables and grid files. All values are synthetic."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from isotach.model import DELIVERY_SCHEMA, FACT_SCHEMA, GRID_STEP, VARIABLES
from isotach.sources.tables import GRID_SLICES

START = datetime(2020, 9, 1)
NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}

Rows = Iterable[Sequence | Mapping]


def hour(number: float, start: datetime = START) -> datetime:
    return start + timedelta(hours=float(number))


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from sequences or mappings, filling omitted fields with null."""
    types = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    records = [
        row if isinstance(row, Mapping) else dict(zip(types, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def make_dataframe(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def facts(spark: SparkSession, rows: Rows) -> DataFrame:
    return make_dataframe(spark, FACT_SCHEMA, rows)


def make_deliveries_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a DataFrame from (var_name, lat, lon, time0, reading, loaded_at) rows."""
    return make_dataframe(spark, DELIVERY_SCHEMA, rows)


def slices(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a DataFrame from (file_year, file_month, var_name, time0, lats, lons, cells) rows."""
    return make_dataframe(spark, GRID_SLICES.schema, rows)


def make_cell_deliveries(
    time0: datetime,
    loaded_at: datetime,
    reading: float = 1.0,
    variables: Sequence[str] = VARIABLES,
) -> list[tuple]:
    """Return one delivery row per variable at latitude 0, longitude 100."""
    return [(name, 0.0, 100.0, time0, reading, loaded_at) for name in variables]


def cube_to_fact_rows(
    measure: str, cube: np.ndarray, origin: tuple[float, float], start: datetime = START
) -> list[dict]:
    """Flatten ``cube[hour, row, column]`` into fact rows; ``origin`` is the southwest corner."""
    return [
        {
            "ts": hour(hour_offset, start),
            "lat": origin[0] + row * GRID_STEP,
            "lon": origin[1] + column * GRID_STEP,
            measure: float(value),
        }
        for (hour_offset, row, column), value in np.ndenumerate(
            np.asarray(cube, np.float32)
        )
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_netcdf_bytes(
    var_name: str,
    times: Sequence[datetime],
    lats: Sequence[float],
    lons: Sequence[float],
    values: np.ndarray,
    *,
    fill: float = -32767.0,
    version: int = 1,
    unlimited_time: bool = False,
) -> bytes:
    """Serialize ``values[time, lat, lon]`` in the NetCDF classic format."""

    def pack_ints(*items: int) -> bytes:
        return struct.pack(f">{len(items)}i", *items)

    def pack_string(value: str) -> bytes:
        return pack_ints(len(value)) + value.encode() + bytes(-len(value) % 4)

    seconds = np.array(
        [(time - datetime(1970, 1, 1)).total_seconds() for time in times], ">f8"
    )
    grids = np.asarray(values, ">f4").reshape(len(times), len(lats) * len(lons))
    lat_bytes, lon_bytes = (np.asarray(axis, ">f4").tobytes() for axis in (lats, lons))
    if unlimited_time:
        records = (
            seconds[i : i + 1].tobytes() + grids[i].tobytes() for i in range(len(times))
        )
        time_series_bytes = b"".join(records)
        sizes = (seconds.itemsize, grids[0].nbytes)
    else:
        time_series_bytes = seconds.tobytes() + grids.tobytes()
        sizes = (seconds.nbytes, grids.nbytes)

    empty_attrs = pack_ints(0, 0)
    fill_value_attr = (
        pack_ints(12, 1)
        + pack_string("_FillValue")
        + pack_ints(5, 1)
        + struct.pack(">f", fill)
    )
    variables = [
        pack_string("lat")
        + pack_ints(1, 1)
        + empty_attrs
        + pack_ints(5, len(lat_bytes)),
        pack_string("lon")
        + pack_ints(1, 2)
        + empty_attrs
        + pack_ints(5, len(lon_bytes)),
        pack_string("time0") + pack_ints(1, 0) + empty_attrs + pack_ints(6, sizes[0]),
        pack_string(var_name)
        + pack_ints(3, 0, 1, 2)
        + fill_value_attr
        + pack_ints(5, sizes[1]),
    ]
    dim_lengths = {
        "time0": 0 if unlimited_time else len(times),
        "lat": len(lats),
        "lon": len(lons),
    }
    header = (
        b"CDF"
        + bytes([version])
        + pack_ints(len(times) if unlimited_time else 0, 10, 3)
    )
    header += b"".join(
        pack_string(axis) + pack_ints(length) for axis, length in dim_lengths.items()
    )
    header += empty_attrs + pack_ints(11, len(variables))
    offset = len(header) + sum(len(variable) + 4 * version for variable in variables)
    for variable, size in zip(variables, (len(lat_bytes), len(lon_bytes), *sizes)):
        header += variable + offset.to_bytes(4 * version, "big")
        offset += size
    return header + lat_bytes + lon_bytes + time_series_bytes
