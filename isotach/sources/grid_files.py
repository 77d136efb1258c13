"""Read NetCDF grid files into slices.

Spark reads every file, so the session's mounts and credentials apply regardless of input size.
Python only extracts the arrays from each file. Spark flattens them to cells and writes them,
using the same operators as for the slice table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from isotach.model import Box
from isotach.sources.netcdf import GridFile, UnreadableFile

# Cap slices as well as cells: for small tiles, Python object overhead far exceeds the cell data.
_CELLS_PER_BATCH = 500_000
_SLICES_PER_BATCH = 2_000
_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "problem": pa.string(),
        "var_name": pa.string(),
        "time0": pa.timestamp("us"),
        "lats": pa.list_(pa.float64()),
        "lons": pa.list_(pa.float64()),
        "cells": pa.list_(pa.float32()),
    }
)


class GridFiles:
    """Grid files at or under ``paths``, listed once and filtered by the regex ``path_pattern``."""

    def __init__(
        self, spark: SparkSession, paths: Sequence[str], path_pattern: str = ""
    ) -> None:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        self._is_wanted = F.col("path").rlike(path_pattern)
        self._listed = reader.load(list(paths))
        files_df = self._listed.selectExpr("_metadata.file_path AS path", "content")
        self._files = files_df.where(self._is_wanted)

    def slices(self, box: Box) -> DataFrame:
        """Return one slice per file and timestamp, clipped to ``box``, with the file's ``path``.

        An unreadable file yields one row with a ``problem`` instead. The slices are rebalanced to
        spread the expensive flattening of a large file across tasks.
        """
        schema = from_arrow_schema(_SCHEMA, prefer_timestamp_ntz=True)
        return self._files.mapInArrow(partial(_decode, box=box), schema).hint(
            "rebalance"
        )

    def empty(self) -> DataFrame:
        """Return the ``path`` and ``problem`` of zero-byte files, which Spark's scan skips."""
        spark = self._files.sparkSession
        # Convert Spark's file listing to a DataFrame without leaving the JVM.
        input_files = self._listed._jdf.inputFiles()
        paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            input_files
        )
        string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
        return (
            DataFrame(
                spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
            )
            .selectExpr("replace(value, ':///', ':/') AS path")
            .where(self._is_wanted)
            .join(self._files.select("path"), "path", "left_anti")
            .withColumn("problem", F.lit("empty file"))
        )


def _decode(batches: Iterator[pa.RecordBatch], box: Box) -> Iterator[pa.RecordBatch]:
    rows, cell_count = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for row in _decode_slice_rows(box, path, content.as_buffer()):
                rows.append(row)
                cell_count += len(row.get("cells", ()))
                if cell_count >= _CELLS_PER_BATCH or len(rows) >= _SLICES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                    rows, cell_count = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


def _decode_slice_rows(box: Box, path: str, content: pa.Buffer) -> Iterator[dict]:
    try:
        grid = GridFile(pa.BufferReader(content))
    except UnreadableFile as exc:
        yield {"path": path, "problem": str(exc)}
        return
    lat_idx = np.flatnonzero((grid.lats >= box.lat_min) & (grid.lats <= box.lat_max))
    lon_idx = np.flatnonzero((grid.lons >= box.lon_min) & (grid.lons <= box.lon_max))
    if not (len(lat_idx) and len(lon_idx)):
        return
    lat_band = range(lat_idx[0], lat_idx[-1] + 1)
    box_idx = np.ix_(lat_idx - lat_idx[0], lon_idx)
    tile = {
        "var_name": grid.name,
        "lats": grid.lats[lat_idx],
        "lons": grid.lons[lon_idx],
    }
    for time_idx, micros in enumerate(grid.micros.tolist()):
        cells = grid.field(time_idx, lat_band)[box_idx].ravel()
        yield {"path": path, **tile, "time0": micros, "cells": cells}
