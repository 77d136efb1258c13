"""Validate staged readings and pivot them into wide rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.functions.literals import format_literals
from isotach.functions.values import is_present, missing_as_null
from isotach.functions.wind import with_derived_wind
from isotach.model import CELL_KEY, DERIVED_WIND, POINT_KEY, VARIABLES, WIND_COMPONENTS

READING_KEY = (*CELL_KEY, "var_name")


def is_variable(variables: Sequence[str] = VARIABLES) -> Column:
    """Return whether ``var_name`` is one of ``variables`` (case- and whitespace-sensitive)."""
    return F.expr(f"var_name IN ({format_literals(variables)})")


def explode_variables() -> Column:
    """Generate one row per variable, with a 0-based ``var_no`` and ``var_name``."""
    return F.expr(
        f"posexplode(array({format_literals(VARIABLES)})) AS (var_no, var_name)"
    )


def create_variables_df(spark: SparkSession) -> DataFrame:
    """Return one ``var_name`` row per variable, for reports that must also list missing variables."""
    return spark.range(1, numPartitions=1).select(explode_variables()).drop("var_no")


def variable_mask(variables: Sequence[str] = VARIABLES) -> int:
    """Return the bitmask for ``variables`` in the ``delivered`` column of :func:`pivot_readings`."""
    return sum(1 << VARIABLES.index(name) for name in variables)


def filter_valid_readings(
    readings: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Return the rows for ``variables`` that have a complete key. Missing readings are kept as null."""
    return missing_as_null(
        readings.filter(is_variable(variables) & _has_complete_key()), "reading"
    )


def filter_invalid_readings(readings: DataFrame) -> DataFrame:
    """Return the rows that :func:`filter_valid_readings` drops, with a ``reason`` column."""
    key_reason = F.when(_has_complete_key(), None).otherwise("null_key")
    reason = F.when(is_variable(), key_reason).otherwise("unknown_variable")
    return readings.withColumn("reason", reason).filter("reason IS NOT NULL")


def smallest_readings(readings: DataFrame) -> DataFrame:
    """Return the minimum reading per variable and cell; null only if all its readings are null."""
    return readings.groupBy(*READING_KEY).agg(F.min("reading").alias("reading"))


def pivot_readings(
    readings: DataFrame,
    variables: Sequence[str] = VARIABLES,
    *,
    value: str = "reading",
    stored_apart: bool = False,
) -> DataFrame:
    """Pivot valid readings into one wide row per cell, with each variable's minimum ``value``.

    ``delivered`` is a bitmask of the variables that have a row for the cell, even a null one. A
    single shuffle replaces one join per variable, and duplicates, which would fan out in those
    joins, are removed by partial aggregation before the shuffle.

    Set ``stored_apart`` if the variables are stored separately. Each task then reads only one, so
    partial aggregation has nothing to combine and would spill a wide row per reading. To avoid
    this, the narrow rows are first rebalanced by grid row. Adaptive query execution splits a
    skewed grid row across tasks, each of which deduplicates its share.
    """
    bits = {name: variable_mask([name]) for name in variables}
    when_clauses = " ".join(f"WHEN '{name}' THEN {bit}" for name, bit in bits.items())
    min_aggs = [
        F.expr(f"min({value}) FILTER (WHERE var_bit = {bit}) AS {name}")
        for name, bit in bits.items()
    ]
    narrow_df = readings.selectExpr(
        *CELL_KEY, value, f"CASE var_name {when_clauses} ELSE 0 END AS var_bit"
    )
    if stored_apart:
        # Rebalance by a hash: Spark won't split partitions on the grouping keys, as the aggregate relies on them.
        narrow_df = narrow_df.withColumn("row", F.xxhash64("time0", "lat")).hint(
            "rebalance", "row"
        )
    return narrow_df.groupBy(*CELL_KEY).agg(
        *min_aggs, F.bit_or("var_bit").alias("delivered")
    )


def unpivot_readings(
    wide_df: DataFrame, id_cols: Sequence[str], value: str = "reading"
) -> DataFrame:
    """Unpivot wide rows into ``id_cols``, ``var_name`` and ``value``, dropping null values."""
    return wide_df.unpivot(list(id_cols), list(VARIABLES), "var_name", value).filter(
        F.isnotnull(value)
    )


def pivot_complete_cells(
    readings: DataFrame,
    variables: Sequence[str] = VARIABLES,
    *,
    stored_apart: bool = False,
) -> DataFrame:
    """Return wide rows for the cells that have all ``variables`` staged (inner join semantics)."""
    wide_df = pivot_readings(
        filter_valid_readings(readings, variables), variables, stored_apart=stored_apart
    )
    return wide_df.filter(F.col("delivered") == variable_mask(variables)).drop(
        "delivered"
    )


def derive_wind(readings: DataFrame) -> DataFrame:
    """Compute wind speed and direction at both heights for cells that have all four components."""
    components = pivot_complete_cells(readings, WIND_COMPONENTS)
    return with_derived_wind(components).selectExpr(*CELL_KEY, *DERIVED_WIND)


def to_fact_rows(wide_df: DataFrame) -> DataFrame:
    """Rename ``time0`` to match the fact table's key and add the derived wind columns."""
    return with_derived_wind(wide_df.withColumnRenamed("time0", "ts"))


def assemble_facts(readings: DataFrame, *, stored_apart: bool = False) -> DataFrame:
    """Build one fact row per key for the cells that have all eight variables."""
    return to_fact_rows(pivot_complete_cells(readings, stored_apart=stored_apart))


def _has_complete_key() -> Column:
    return F.isnotnull("time0") & is_present(*POINT_KEY)
