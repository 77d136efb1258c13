"""Compare a job's output with its reference SQL query, as multisets of rows."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match, allowing for summation order in doubles."""
    with connect(data_dir) as connection:
        assert_same_table(actual_df.toArrow(), connection.sql(query).to_arrow_table())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Like :func:`assert_matches_sql`, for two Arrow tables."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"the nulls of {name} differ"
        if actual_col.type == pa.float64():
            atol = 1e-14 if name in ("vorticity", "divergence") else 1e-9
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=atol, err_msg=name
            )
        elif actual_col.type == pa.float32():
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the exact columns first, so that rounding errors cannot change the row order."""
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    coordinates = ("lat", "lon", "south", "west", "square_size")

    def is_inexact(field: pa.Field) -> bool:
        name_parts = {field.name, *field.name.split("_")}
        return field.type == pa.float64() and name_parts.isdisjoint(coordinates)

    sort_keys = [
        (field.name, "ascending") for field in sorted(sortable_fields, key=is_inexact)
    ]
    return table.take(pc.sort_indices(table, sort_keys))
