"""Jobs that run data quality gates and audit slices, staged readings and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotach.model import GRID_STEP
from isotach.operators.periods import collect_distinct_days
from isotach.quality import (
    fact_audits,
    gates,
    profiles,
    rules,
    slice_audits,
    staging_audits,
)
from isotach.quality.hour_gaps import find_hour_gaps
from isotach.sinks.warehouse import Warehouse
from isotach.sources.tables import (
    AREA_BOXES,
    CHECK_RULES,
    GRID_SLICES,
    STAGED_READINGS,
    WEATHER_FACTS,
    create_session_for_tables,
)


def staging_quality_gates(
    spark: SparkSession, data_dir: str, enforce: bool = False, output: str | None = None
) -> DataFrame:
    """Run and log the extent, row count and day count checks for each staged variable.

    Each variable must span exactly the bounding box, have more than 10,000 rows, and cover
    28 to 31 days. If ``enforce`` is set, a failed check fails the job.
    """
    staged_df = STAGED_READINGS.read(spark, data_dir)
    report_df = gates.run_checks_by_variable(staged_df, gates.staging_checks())
    report_df = Warehouse(spark, output).log("staging_checks", report_df)
    if enforce:
        gates.enforce_checks(report_df)
    return report_df.drop("expected", "requirement")


def fact_quality_gates(
    spark: SparkSession, data_dir: str, enforce: bool = False, output: str | None = None
) -> DataFrame:
    """Run and log the extent and row count checks for the fact table.

    The table must span exactly the bounding box and have more than 10,000 rows.
    If ``enforce`` is set, a failed check fails the job.
    """
    report_df = gates.run_checks(
        WEATHER_FACTS.read(spark, data_dir), gates.fact_checks()
    )
    report_df = Warehouse(spark, output).log("fact_checks", report_df)
    if enforce:
        gates.enforce_checks(report_df)
    return report_df.drop("requirement")


def rule_driven_gates(
    spark: SparkSession, data_dir: str, enforce: bool = False, output: str | None = None
) -> DataFrame:
    """Run and log the checks defined in ``check_rules``, stopping each gate at its first failure.

    To add a check, add a row to that table. If ``enforce`` is set, a failed rule fails the job.
    """
    rules_df = CHECK_RULES.read(spark, data_dir)
    staged_df = STAGED_READINGS.read(spark, data_dir)
    results_df = Warehouse(spark, output).log(
        "rules", rules.evaluate_rules(rules_df, staged_df)
    )
    if enforce:
        rules.enforce_rules(results_df)
    return results_df


def preflight_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging gates on all file months at once to validate a backfill before it starts."""
    return slice_audits.run_preflight_checks(GRID_SLICES.read(spark, data_dir))


def slice_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each slice's name, shape and timestamp, and quarantine invalid slices.

    Returns slice and cell counts by file month, variable and verdict, as a preview of what a load
    would skip.
    """
    checked_df = slice_audits.with_verdict(GRID_SLICES.read(spark, data_dir))
    invalid_df = checked_df.filter(checked_df.verdict != slice_audits.OK)
    Warehouse(spark, output).quarantine("slices", invalid_df, "validation")
    return slice_audits.count_verdicts(checked_df)


def grid_field_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per variable and timestamp to help identify bad time steps.

    Cells are filtered to the bounding box and deduplicated. The mean is area-weighted.
    """
    spark = create_session_for_tables(spark, data_dir, GRID_SLICES)
    return slice_audits.summarize_fields(GRID_SLICES.read(spark, data_dir))


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all days are present for each file month and variable.

    The load's gate accepts any 28 to 31 days. This job also compares them with the calendar to
    catch missing and out-of-month days that the gate does not detect.
    """
    return slice_audits.check_month_completeness(GRID_SLICES.read(spark, data_dir))


def area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report slice coverage for each variable and area.

    ``reaches_edges`` indicates whether a load for that area would pass its extent gates.
    """
    slices_df = GRID_SLICES.read(spark, data_dir)
    return slice_audits.area_coverage(slices_df, AREA_BOXES.read(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged keys that are null, are duplicated or have conflicting readings.

    A load silently deduplicates or drops these rows, so use this report to audit the result.
    """
    spark = create_session_for_tables(spark, data_dir, STAGED_READINGS)
    return staging_audits.key_violations(STAGED_READINGS.read(spark, data_dir))


def range_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count staged rows per storage range and quarantine rows that match no range.

    A row is unrouted if its timestamp is null, outside all ranges, or in a range's last second.
    """
    routed_df = staging_audits.with_destination(STAGED_READINGS.read(spark, data_dir))
    unrouted_df = routed_df.filter("NOT routed").drop("routed")
    Warehouse(spark, output).quarantine("unrouted_readings", unrouted_df, "routing")
    return staging_audits.count_destinations(routed_df)


def rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows and timestamps per variable and day to debug a failed day count check."""
    return staging_audits.count_rows_per_day(STAGED_READINGS.read(spark, data_dir))


def suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged readings that are sentinel values, in the wrong unit or out of range."""
    return staging_audits.count_suspect_readings(STAGED_READINGS.read(spark, data_dir))


def join_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells dropped during fact assembly, by day and missing variable.

    ``only_lacking_count`` is the number of rows recoverable by redelivering only that variable.
    """
    spark = create_session_for_tables(spark, data_dir, STAGED_READINGS)
    return staging_audits.count_join_loss(STAGED_READINGS.read(spark, data_dir))


def revision_diff(
    spark: SparkSession, data_dir: str, facts_dir: str | None = None
) -> DataFrame:
    """Compare the latest deliveries with the existing facts that would take precedence.

    A monthly load discards revisions. This reports their count and magnitude per variable and day,
    to help decide whether to run an upsert. ``facts_dir`` can point to a warehouse, in which case
    only the delivered days are read from it.
    """
    spark = create_session_for_tables(spark, data_dir, STAGED_READINGS, WEATHER_FACTS)
    staged_df = STAGED_READINGS.read(spark, data_dir)
    facts_df = WEATHER_FACTS.read_days(
        spark, facts_dir or data_dir, collect_distinct_days(staged_df, "time0")
    )
    return staging_audits.revision_diff(staged_df, facts_df)


def arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion latency and count late-arriving cells for each variable.

    Latency is based on a cell's first delivery. A cell is late if it misses the next day's run.
    """
    spark = create_session_for_tables(spark, data_dir, STAGED_READINGS)
    return staging_audits.compute_arrival_delay(STAGED_READINGS.read(spark, data_dir))


def fact_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each point's hourly time series.

    Missing hours that exist for other points were lost in the pipeline; the rest were never loaded.
    """
    return find_hour_gaps(WEATHER_FACTS.read(spark, data_dir))


def plausibility_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine fact values that are physically impossible or mutually inconsistent.

    Returns one row per fact and violation, with the observed value. The fact table is not modified.
    """
    violations_df = fact_audits.find_implausible_values(
        WEATHER_FACTS.read(spark, data_dir)
    )
    return Warehouse(spark, output).quarantine(
        "fact_values", violations_df, "plausibility"
    )


def derived_wind_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for each month that stored wind speed and direction agree with their components."""
    return fact_audits.summarize_derived_wind_errors(
        WEATHER_FACTS.read(spark, data_dir)
    )


def stuck_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods where a variable is constant for six or more consecutive hours.

    Real measurements vary, so a constant value suggests a duplicated or stale field.
    """
    return fact_audits.find_stuck_values(WEATHER_FACTS.read(spark, data_dir))


def neighbour_outliers(
    spark: SparkSession, data_dir: str, grid_step: float = GRID_STEP
) -> DataFrame:
    """Find temperatures that are outliers relative to neighbouring grid points.

    A deviation of more than 5 K from the neighbours' median is usually an error, even if the value
    is within the plausible range.
    """
    spark = create_session_for_tables(spark, data_dir, WEATHER_FACTS, widening=True)
    return fact_audits.neighbour_outliers(
        WEATHER_FACTS.read(spark, data_dir), grid_step=grid_step
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for each measure, per year and overall.

    Useful for detecting distribution drift between years. The rank error is at most 0.5%.
    """
    return profiles.estimate_measure_quantiles(WEATHER_FACTS.read(spark, data_dir))


def approx_distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of cells and points for each staged variable.

    Compare these with the daily row counts to estimate duplication without shuffling the rows.
    """
    return profiles.estimate_distinct_cells(STAGED_READINGS.read(spark, data_dir))


def approx_heavy_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter points in staging caused by duplicate deliveries.

    A point is listed if it accounts for at least 5% of a variable's rows.
    """
    return profiles.find_heavy_hitter_points(STAGED_READINGS.read(spark, data_dir))
