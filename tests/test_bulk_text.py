"""Tests for bulk-load text: line parsing, line numbering and lossless round trips."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError

from isotach.loading.staging import stage_bulk_text
from isotach.model import CELL_SCHEMA, PRESSURE, TEMPERATURE
from isotach.sources import bulk_text
from isotach.workspace import session_settings
from tests.builders import START, make_dataframe, collect_sorted_tuples

TIME = "2020-09-01 00:00:00"

# Synthetic lines ("|" stands for a tab), mapped to their parsed fields or rejection reason.
ACCEPTED_LINES = {
    f"1|2|{TIME}|3": (1, 2, START, 3),
    " +1. | -.5e1 |2020-09-01T00:00:00| 25E-2 \r": (1, -5, START, 0.25),
    f"1|2|{TIME}|": (1, 2, START, None),
    f"1|2|{TIME}|NaN": (1, 2, START, None),
    r"\N|\N|\N|\N": (None, None, None, None),
}
REJECTED_LINES = {
    "": "not four fields",
    f"1|2|{TIME}": "not four fields",
    f"1|2|{TIME}|3|": "not four fields",
    "lat|lon|time0|value": "bad lat",
    f"|2|{TIME}|3": "bad lat",
    f"NaN|2|{TIME}|3": "bad lat",
    f"1|2,5|{TIME}|3": "bad lon",
    f"1|٢|{TIME}|3": "bad lon",
    "1|2|2021-02-29 00:00:00|3": "bad time0",
    "1|2|2020-09-01 24:00:00|3": "bad time0",
    "1|2|2020-09-01|3": "bad time0",
    f'1|2|{TIME}|"3"': "bad reading",
    f"1|2|{TIME}|1e39": "bad reading",
    f"1|2|{TIME}|3f": "bad reading",
    f"1|2|{TIME}|nan": "bad reading",
    f"1|2|{TIME}|3\r\r": "bad reading",
}


def test_lines_are_parsed_strictly(spark):
    rows = [
        (text, text.replace("|", "\t")) for text in [*ACCEPTED_LINES, *REJECTED_LINES]
    ]
    parsed = bulk_text.parse_lines(
        make_dataframe(spark, "text string, line_text string", rows)
    ).collect()
    fields = {
        row.text: tuple(row[name] for name in bulk_text.FIELD_TYPES) for row in parsed
    }
    assert fields == {**ACCEPTED_LINES, **dict.fromkeys(REJECTED_LINES, (None,) * 4)}
    assert {row.text: row.problem for row in parsed if row.problem} == REJECTED_LINES


def test_line_numbers_are_preserved_across_file_splits(spark, warehouse, tmp_path):
    partition_dir = tmp_path / "in" / f"var_name={TEMPERATURE}"
    partition_dir.mkdir(parents=True)
    line_numbers = range(1, 1001)
    text = "".join(f"1\t2\t{TIME}\t{n}\n" if n % 100 else "\n" for n in line_numbers)
    for name in ("a.tsv", "b.tsv"):
        (partition_dir / name).write_text(text)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        staged = stage_bulk_text(warehouse, str(partition_dir.parent))
    expected_valid = [(TEMPERATURE, n, n) for n in line_numbers if n % 100]
    assert collect_sorted_tuples(
        staged.cells, "var_name", "line_no", "reading"
    ) == sorted(2 * expected_valid)
    expected_rejected = [
        (n, "", "not four fields") for n in line_numbers if not n % 100
    ]
    assert collect_sorted_tuples(
        staged.refused, "line_no", "line_text", "problem"
    ) == sorted(2 * expected_rejected)


def test_export_round_trip_is_lossless(spark, tmp_path):
    rng = np.random.default_rng(5)
    doubles = np.frombuffer(rng.bytes(8 * 500), np.float64)
    floats = np.frombuffer(rng.bytes(4 * 500), np.float32)
    timestamps = [
        datetime(1900, 1, 1, 0, 0, 0, 1),
        datetime(2020, 10, 4, 2, 30),
        datetime.max,
        None,
    ]
    rows = [
        (
            [TEMPERATURE, PRESSURE][n % 2],
            float(lat),
            None,
            timestamps[n % 4],
            float(reading),
        )
        for n, (lat, reading) in enumerate(zip(doubles, floats))
        if np.isfinite(lat) and np.isfinite(reading)
    ]
    cells_df = make_dataframe(
        spark, CELL_SCHEMA, [*rows, *2 * [(TEMPERATURE, None, None, None, None)]]
    )
    bulk_text.write_bulk_text(cells_df, str(tmp_path / "out"))
    assert collect_sorted_tuples(
        bulk_text.read_bulk_text(spark, str(tmp_path / "out"))
    ) == collect_sorted_tuples(cells_df)


def test_read_bulk_text_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "var_name=x").mkdir()
    (tmp_path / "var_name=x" / "a.tsv").write_text("lat\tlon\ttime0\tvalue\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        bulk_text.read_bulk_text(spark, str(tmp_path)).collect()
