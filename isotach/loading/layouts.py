"""Partitioned fact layouts for bulk reads, and validation of the written data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.functions.times import cal_year, obs_date
from isotach.functions.values import select_measures, missing_as_null
from isotach.model import FACT_COLUMNS, FACT_KEY, MEASURES, POINT_KEY, TEMPERATURE
from isotach.sinks.fact_table import UNROUTED, FactTable
from isotach.sinks.warehouse import Warehouse
from isotach.workspace import materialize

PARTITION_COLUMNS = ("cal_year", "measure_name")


class LayoutMismatchError(RuntimeError):
    """Raised when the written partitions do not match the source facts."""


def summarise_storage_ranges(table: FactTable) -> DataFrame:
    """Return counts and time bounds for each storage range and for the 'unrouted' rows."""
    stored_df = table.files.read().selectExpr(
        "storage_range AS range_name", *FACT_COLUMNS
    )
    rejected_df = table.rejected().filter(F.col("reason") == UNROUTED)
    unrouted_df = missing_as_null(rejected_df, *MEASURES).withColumnRenamed(
        "reason", "range_name"
    )
    range_names = F.lit(
        [*(storage_range.name for storage_range in table.ranges), UNROUTED]
    )
    ranges_df = stored_df.sparkSession.range(1).select(
        F.explode(range_names).alias("range_name")
    )
    point_stats_df = (
        stored_df.unionByName(unrouted_df)
        .groupBy("range_name", *POINT_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            sum(map(F.count, MEASURES)).alias("value_count"),
        )
    )
    return (
        point_stats_df.unionByName(ranges_df, allowMissingColumns=True)
        .groupBy("range_name")
        .agg(
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
            F.count("row_count").alias("point_count"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.coalesce(F.sum("value_count"), F.lit(0)).alias("value_count"),
        )
    )


def summarise_stored_days(table: FactTable) -> DataFrame:
    """Return daily row count, distinct key count and mean temperature to verify a restarted load."""
    return (
        select_measures(table.read(), temp=TEMPERATURE)
        .groupBy(obs_date())
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*FACT_KEY).alias("key_count"),
            F.avg("temp").alias("mean_temp"),
        )
    )


def partition_by_year_and_measure(
    warehouse: Warehouse, facts_df: DataFrame
) -> DataFrame:
    """Write the facts partitioned by year and measure, and return the written rows.

    Missing values are kept as nulls, so every partition has all the keys of its year. The rows are
    shuffled by year once, in wide format; each measure is then a column projection of the result.
    """
    cleaned_df = missing_as_null(facts_df, *MEASURES).select("*", cal_year())
    by_year_df = materialize(cleaned_df.hint("rebalance", "cal_year"), "years").rows
    measure_dfs = [
        by_year_df.selectExpr(
            *FACT_KEY, f"{name} AS value", "cal_year", f"'{name}' AS measure_name"
        )
        for name in MEASURES
    ]
    return warehouse.publish(
        "products/facts_by_measure",
        reduce(DataFrame.union, measure_dfs),
        PARTITION_COLUMNS,
    )


def reassemble_facts(partitioned_df: DataFrame) -> DataFrame:
    """Pivot the output of :func:`partition_by_year_and_measure` back into wide fact rows."""
    pivot_exprs = (
        F.expr(f"max(value) FILTER (WHERE measure_name = '{m}') AS {m}")
        for m in MEASURES
    )
    return partitioned_df.groupBy(*FACT_KEY).agg(*pivot_exprs)


def validate_and_summarize_partitions(
    partitioned_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Validate each partition against ``facts_df`` and return its counts, min, max and mean.

    The partitions reproduce the facts if and only if each contains its year's keys with the matching
    measure values. Row counts and checksums verify this without shuffling the rows. Raises
    :class:`LayoutMismatchError`, naming a mismatched partition, if any differs.
    """
    actual_df = partitioned_df.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count("value").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        _fingerprint("value").alias("found"),
    )
    expected_df = (
        missing_as_null(facts_df, *MEASURES)
        .groupBy(cal_year())
        .agg(*(_fingerprint(name).alias(name) for name in MEASURES))
        .unpivot("cal_year", list(MEASURES), "measure_name", "expected")
    )
    comparison_df = materialize(
        actual_df.join(expected_df, list(PARTITION_COLUMNS), "full"), "pieces"
    ).rows
    if mismatch := comparison_df.filter("found IS DISTINCT FROM expected").first():
        raise LayoutMismatchError(
            f"{mismatch.measure_name} of {mismatch.cal_year} differs from the facts"
        )
    return comparison_df.drop("found", "expected")


def _fingerprint(value_col: str) -> Column:
    """Return the row count and an order-independent checksum of the keys and values."""
    return F.expr(
        f"array(count(*), bit_xor(xxhash64({', '.join(FACT_KEY)}, {value_col})))"
    )
