"""Data quality audits of staged readings: rows a load would reject or drop, and arrival delay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.functions.times import (
    MICROS_PER_HOUR,
    is_delivered_late,
    is_before,
    micros_between,
    obs_date,
    storage_range,
)
from isotach.functions.values import is_plausible, missing_as_null, null_if_missing
from isotach.model import (
    CELL_KEY,
    DEW_POINT,
    FACT_KEY,
    FREEZING_POINT,
    STORAGE_RANGES,
    TEMPERATURE,
    VARIABLES,
    StorageRange,
)
from isotach.operators.deliveries import KEEP_LATEST
from isotach.operators.ranks import log_bucket, compute_order_statistics
from isotach.operators.readings import (
    READING_KEY,
    pivot_readings,
    unpivot_readings,
    explode_variables,
    is_variable,
    filter_valid_readings,
    variable_mask,
)
from isotach.workspace import materialize

# A day's data is due the next morning, so it is late once that next day is over.
DELIVERY_GRACE_DAYS = 2

# Numbers that producers commonly write in place of a missing value.
SENTINEL_VALUES = (-999, -9999, -32767)


def key_violations(readings: DataFrame) -> DataFrame:
    """Return primary key violations, classified as 'null_key', 'conflict' or 'repeat'."""
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in READING_KEY))
    problem = F.when(has_null_key, "null_key").when(
        F.col("value_count") > 1, "conflict"
    )
    return (
        missing_as_null(readings, "lat", "lon", "reading")
        .groupBy("var_name", *CELL_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("reading").alias("value_count"),
        )
        .filter(has_null_key | (F.col("row_count") > 1))
        .withColumn("problem", problem.otherwise("repeat"))
    )


def with_destination(
    readings: DataFrame, ranges: Sequence[StorageRange] = STORAGE_RANGES
) -> DataFrame:
    """Add a ``routed`` flag and a ``destination``: the storage range or the rejection reason."""
    rejection_reason = (
        F.when(F.isnull("time0"), "no_time")
        .when(is_before("time0", min(span.start for span in ranges)), "too_early")
        .when(is_before("time0", max(span.end for span in ranges)), "gap")
        .otherwise("too_late")
    )
    range_name = storage_range("time0", ranges)
    return readings.withColumns(
        {
            "routed": range_name.isNotNull(),
            "destination": F.coalesce(range_name, rejection_reason),
        }
    )


def count_destinations(routed_df: DataFrame) -> DataFrame:
    """Return the row count and time range per variable and destination."""
    return routed_df.groupBy("var_name", "destination").agg(
        F.count("*").alias("row_count"),
        F.min("time0").alias("first_time"),
        F.max("time0").alias("last_time"),
    )


def count_rows_per_day(readings: DataFrame) -> DataFrame:
    """Return row counts and time coverage per variable and day, to explain the day-count check."""
    return (
        readings.filter(is_variable())
        .filter("time0 IS NOT NULL")
        .groupBy("var_name", obs_date("time0"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("time0").alias("label_count"),
            F.min("time0").alias("first_time"),
            F.max("time0").alias("last_time"),
        )
    )


def count_suspect_readings(readings: DataFrame) -> DataFrame:
    """Count implausible readings per variable, delivery date and ``problem``.

    The quality gates check only keys and counts, so these readings would load unchanged. Each is
    classified as 'placeholder' (a sentinel value), 'celsius' (wrong unit) or 'out_of_range'.
    """
    var_name = F.col("var_name")
    in_range = F.coalesce(
        *(F.when(var_name == v, is_plausible("reading", v)) for v in VARIABLES)
    )
    is_celsius = is_variable([TEMPERATURE, DEW_POINT]) & is_plausible(
        "kelvin", TEMPERATURE
    )
    problem = (
        F.when(F.col("reading").isin(*SENTINEL_VALUES), "placeholder")
        .when(is_celsius, "celsius")
        .otherwise("out_of_range")
    )
    return (
        filter_valid_readings(readings)
        .filter(~in_range)
        .withColumn("kelvin", F.col("reading") + FREEZING_POINT)
        .groupBy(
            "var_name",
            F.to_date("loaded_at").alias("delivered_on"),
            problem.alias("problem"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
        )
    )


def count_join_loss(readings: DataFrame) -> DataFrame:
    """Count, per day and variable, the cells dropped in assembly because it is missing."""

    def count_cells_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("cells")).otherwise(0))

    missing_mask = variable_mask() - F.col("delivered")
    var_bit = F.expr("shiftleft(1, var_no)")
    return (
        pivot_readings(filter_valid_readings(readings))
        .groupBy(obs_date("time0"), "delivered")
        .agg(F.count("*").alias("cells"))
        .select("*", explode_variables())
        .groupBy("obs_date", "var_name")
        .agg(
            F.sum("cells").alias("cell_count"),
            count_cells_if(missing_mask == 0).alias("complete_count"),
            count_cells_if(missing_mask.bitwiseAND(var_bit) != 0).alias(
                "lacking_count"
            ),
            count_cells_if(missing_mask == var_bit).alias("only_lacking_count"),
        )
    )


def revision_diff(readings: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare the latest deliveries with the stored facts, per variable and day.

    ``facts`` only needs to cover the delivered days. Deliveries are pivoted before the join, so
    each fact row is matched once, not eight times.
    """
    deliveries = filter_valid_readings(readings).filter("reading IS NOT NULL")
    latest_df = KEEP_LATEST.readings(KEEP_LATEST.settle(KEEP_LATEST.spread(deliveries)))
    stored_df = facts.select(*FACT_KEY, F.struct(*VARIABLES).alias("fact"))
    diff_df = (
        latest_df.withColumnRenamed("time0", "ts")
        .join(stored_df, list(FACT_KEY), "left")
        .selectExpr(
            "date(ts) AS obs_date",
            "fact IS NULL AS is_new",
            # NaN marks a delivered reading that has no stored value to be compared with.
            *(
                f"double({v}) - coalesce(fact.{v}, float('nan')) AS {v}"
                for v in VARIABLES
            ),
        )
    )
    return (
        unpivot_readings(diff_df, ["obs_date", "is_new"], "change")
        .withColumn("change", null_if_missing("change"))
        .groupBy("var_name", "obs_date")
        .agg(
            F.count_if("is_new").alias("new_count"),
            F.expr("count_if(NOT is_new AND change IS NULL) AS filled_count"),
            F.expr("count_if(change = 0) AS same_count"),
            F.expr("count_if(change != 0) AS changed_count"),
            F.avg("change").alias("mean_change"),
            F.expr("max(abs(change)) AS max_abs_change"),
        )
    )


def compute_arrival_delay(readings: DataFrame) -> DataFrame:
    """Compute the exact median, p95 and maximum cell arrival delay per variable and day."""
    arrivals = unpivot_readings(
        pivot_readings(filter_valid_readings(readings), value="loaded_at"),
        ["time0"],
        "loaded_at",
    )
    # Whole grids arrive together, so there are far fewer distinct delays than cells.
    delays = (
        arrivals.groupBy("var_name", "time0", "loaded_at")
        .count()
        .select(
            "var_name",
            obs_date("time0"),
            (micros_between("time0", "loaded_at") / MICROS_PER_HOUR).alias("hours"),
            "count",
            (F.col("count") * is_delivered_late(DELIVERY_GRACE_DAYS).cast("int")).alias(
                "late_count"
            ),
        )
    )
    ranks = {
        "median_hours": "(n + 1) DIV 2",
        "p95_hours": "(95 * n + 99) DIV 100",
        "max_hours": "n",
    }
    return compute_order_statistics(
        materialize(delays, "delays").rows,
        ["var_name", "obs_date"],
        "hours",
        ranks,
        bucket=log_bucket("hours", per_octave=256),
        weight="count",
        sums=["late_count"],
    ).select(
        "var_name", "obs_date", F.col("n").alias("cell_count"), *ranks, "late_count"
    )
