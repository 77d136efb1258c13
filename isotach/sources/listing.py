"""Source object store key layout and monthly availability checks."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.functions.times import month_start, is_whole_hour
from isotach.model import POINT_KEY, VARIABLES, FileMonth

# Each month's objects use the prefix "{year}/{month}/". The month is not zero-padded.
MARKER = "main.nc"
DATA_FILES = {variable: f"data/{variable}.nc" for variable in VARIABLES}
MONTH_OBJECTS = (MARKER, *DATA_FILES.values())

_KEY = (
    rf"\A([1-9][0-9]{{3}})/([1-9]|1[0-2])/({'|'.join(map(re.escape, MONTH_OBJECTS))})\z"
)


class MonthUnavailableError(LookupError):
    """Raised when a month's publication marker is missing from the object store."""

    def __init__(self, month: FileMonth) -> None:
        super().__init__(f"the store does not list {marker_key(month)}")


def marker_key(month: FileMonth) -> str:
    """Return the key of the object that marks ``month`` as published."""
    return f"{month.year}/{month.month}/{MARKER}"


def data_folder(month: FileMonth) -> str:
    """Return the key prefix of the month's data files."""
    return f"{month.year}/{month.month}/data"


def require_published(listing_df: DataFrame, month: FileMonth) -> None:
    """Raise :class:`MonthUnavailableError` if the month's marker is not listed."""
    if listing_df.filter(F.col("object_key") == marker_key(month)).isEmpty():
        raise MonthUnavailableError(month)


def parse_month_objects(listing_df: DataFrame) -> DataFrame:
    """Parse marker and data file keys into ``month`` (a date) and ``object_name``.

    Keys must match exactly; temporary uploads, other variables and zero-padded months are dropped.
    """
    key_parts = F.split("object_key", "/", limit=3)
    return listing_df.filter(F.col("object_key").rlike(_KEY)).select(
        F.concat_ws("-", F.slice(key_parts, 1, 2)).try_cast("date").alias("month"),
        F.get(key_parts, 2).alias("object_name"),
        "size_bytes",
        "modified_at",
    )


def check_availability(
    listing_df: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Report prior-month availability for each monthly run from ``first_run`` to ``last_run``."""
    runs_df = listing_df.sparkSession.sql(
        "SELECT explode(sequence(:first, :last, INTERVAL 1 MONTH)) AS run_date",
        args={"first": first_run, "last": last_run},
    )
    data_bytes = F.sum(F.when(F.col("object_name") != MARKER, F.col("size_bytes")))
    monthly_objects_df = (
        parse_month_objects(listing_df)
        .groupBy("month")
        .agg(
            F.collect_set("object_name").alias("found"), data_bytes.alias("data_bytes")
        )
    )

    def is_listed(name: str) -> Column:
        return F.array_contains("found", name).eqNullSafe(True)

    missing_variables = (
        F.when(~is_listed(DATA_FILES[name]), name) for name in sorted(VARIABLES)
    )
    return (
        runs_df.withColumn("month", F.trunc(F.add_months("run_date", -1), "month"))
        .join(monthly_objects_df, "month", "left")
        .withColumn("absent", F.array_compact(F.array(*missing_variables)))
        .select(
            "run_date",
            F.concat_ws("/", F.year("month"), F.month("month"), F.lit(MARKER)).alias(
                "marker_key"
            ),
            is_listed(MARKER).alias("available"),
            (len(VARIABLES) - F.size("absent")).alias("files_found"),
            F.coalesce("data_bytes", F.lit(0)).alias("total_bytes"),
            F.array_join("absent", ",").alias("missing_variables"),
        )
    )


def compute_backlog(listing_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return the load status and hourly coverage of every published or loaded month."""
    month = month_start("ts").alias("month")
    # Count points and hours in separate column-pruned scans, each pre-aggregated before the shuffle.
    points_df = (
        facts_df.groupBy(month, *POINT_KEY)
        .count()
        .selectExpr("month", "count AS point_rows")
    )
    hours_df = (
        facts_df.select("ts")
        .distinct()
        .select(month, is_whole_hour("ts").alias("is_hour"))
    )
    markers_df = (
        parse_month_objects(listing_df)
        .filter(F.col("object_name") == MARKER)
        .selectExpr("month", "true AS is_marker")
    )
    return (
        points_df.unionByName(hours_df, allowMissingColumns=True)
        .unionByName(markers_df, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            F.expr("count(is_marker) > 0 AS published"),
            F.coalesce(F.sum("point_rows"), F.lit(0)).alias("row_count"),
            F.count("point_rows").alias("point_count"),
            F.count_if("is_hour").cast("int").alias("hours_loaded"),
            F.expr("24 * day(last_day(month)) AS hours_expected"),
        )
        .selectExpr(
            "year(month) AS cal_year",
            "month(month) AS cal_month",
            "* EXCEPT (month)",
            """CASE WHEN NOT published THEN 'unpublished'
                    WHEN row_count = 0 THEN 'not_loaded'
                    WHEN hours_loaded = hours_expected THEN 'complete'
                    ELSE 'partial' END AS status""",
        )
    )
