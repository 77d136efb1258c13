"""Read and write bulk-load text: headerless TSV with lat, lon, time0 and reading.

Files are partitioned by variable under ``var_name=<variable>/``, and ``\\N`` is the null marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotach.functions.values import missing_as_null
from isotach.workspace import Folder

NULL_MARKER = r"\N"
FIELD_TYPES = {
    "lat": "double",
    "lon": "double",
    "time0": "timestamp_ntz",
    "reading": "float",
}

_NUMERIC_FIELDS = ("lat", "lon", "reading")
_NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def write_bulk_text(cells: DataFrame, folder: str) -> None:
    """Export cells to a new folder at full precision, writing missing values as nulls."""
    fields = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_MARKER))
        for name in FIELD_TYPES
    ]
    lines = missing_as_null(cells, *_NUMERIC_FIELDS).select(
        "var_name", F.concat_ws("\t", *fields)
    )
    lines.write.partitionBy("var_name").text(folder)


def read_bulk_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read trusted files, mapping columns by position. Fails on the first malformed line."""
    fields = ", ".join(f"{name} {data_type}" for name, data_type in FIELD_TYPES.items())
    return (
        spark.read.schema(f"{fields}, var_name string")
        .csv(folder, sep="\t", quote="", nullValue=NULL_MARKER, mode="FAILFAST")
        .select("var_name", *FIELD_TYPES)
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each raw ``line_text`` with its ``var_name``, ``path`` and position in its split."""
    lines = spark.read.schema("line_text string, var_name string").text(
        folder, lineSep="\n"
    )
    indexed_df = lines.selectExpr(
        "var_name",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS serial",
        "line_text",
    )
    # In an empty folder Spark cannot infer that var_name is a partition column.
    return indexed_df if Folder(spark, folder).glob("*") else indexed_df.limit(0)


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Convert the positions from :func:`read_lines` to a 1-based ``line_no`` per file.

    A large file is read by many tasks. Each numbers its own split, and the line counts of the
    preceding splits are added as an offset, so no single task has to process a whole file.
    """
    split_window = Window.partitionBy("path").orderBy("split_start")
    offsets = (
        lines.groupBy("path", "split_start")
        .agg(F.count("*").alias("length"), F.max("serial").alias("last_serial"))
        .withColumn("shift", F.sum("length").over(split_window) - F.col("last_serial"))
        .drop("length", "last_serial")
    )
    return (
        lines.join(offsets, ["path", "split_start"])
        .withColumn("line_no", F.expr("serial + shift"))
        .drop("split_start", "serial", "shift")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into four typed fields and a ``problem``, null for valid lines.

    Spaces around a field and one trailing carriage return are allowed. Parsing is otherwise
    strict: a malformed number or timestamp, such as one with a decimal comma or quotes, rejects
    the line. A rejected line has null in all four fields.
    """
    raw_fields = {
        f"{name}_text": F.trim(F.get("parts", i)) for i, name in enumerate(FIELD_TYPES)
    }
    problem = F.when(F.size("parts") != len(FIELD_TYPES), "not four fields")
    for name in FIELD_TYPES:
        problem = problem.when(F.isnull(name) & ~_is_null_marker(name), f"bad {name}")
    return (
        lines.withColumn(
            "parts", F.split(F.regexp_replace("line_text", r"\r\z", ""), "\t")
        )
        .withColumns(raw_fields)
        .withColumns({name: _parse_field(name) for name in FIELD_TYPES})
        .transform(missing_as_null, *_NUMERIC_FIELDS)
        .withColumn("problem", problem)
        .withColumns(
            {name: F.when(F.isnull("problem"), F.col(name)) for name in FIELD_TYPES}
        )
        .drop("parts", *raw_fields)
    )


def _parse_field(name: str) -> Column:
    text = F.col(f"{name}_text")
    is_well_formed = text.rlike(
        _NUMBER_PATTERN if name in _NUMERIC_FIELDS else _TIMESTAMP_PATTERN
    )
    return F.when(is_well_formed, text.try_cast(FIELD_TYPES[name]))


def _is_null_marker(name: str) -> Column:
    return F.col(f"{name}_text").isin(
        [NULL_MARKER, "", "NaN"] if name == "reading" else [NULL_MARKER]
    )
