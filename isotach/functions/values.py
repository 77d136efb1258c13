"""Select and validate measure columns. Null, NaN and infinite values are treated as missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.model import FACT_KEY, PLAUSIBLE_RANGES


def _is_finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, and plain comparisons are pushed down to the Parquet scan.
    return f"({name} > float('-inf') AND {name} < float('inf'))"


def is_present(*names: str) -> Column:
    """Check that none of the named columns has a missing value."""
    return F.expr(" AND ".join(_is_finite_sql(name) for name in names))


def null_if_missing(name: str) -> Column:
    """Return the column's value, or null if it is missing."""
    return F.expr(f"if({_is_finite_sql(name)}, {name}, NULL)")


def is_plausible(name: str, measure: str | None = None) -> Column:
    """Check whether a column's value is within the physically plausible range for its measure."""
    min_value, max_value = PLAUSIBLE_RANGES[measure or name]
    return F.expr(f"{name} >= {min_value} AND {name} <= {max_value}")


def sorted_array_median(array_col: str) -> Column:
    """Return a sorted array's median: the mean of the middle two for an even size, null if empty."""
    lower, upper = (
        f"get({array_col}, int((size({array_col}) - {offset}) / 2))"
        for offset in (1, 0)
    )
    return F.expr(f"({lower} + {upper}) / 2")


def missing_as_null(rows: DataFrame, *names: str) -> DataFrame:
    """Replace NaN and infinite values in the named columns with null."""
    return rows.withColumns({name: null_if_missing(name) for name in names})


def select_measures(facts: DataFrame, **columns: str) -> DataFrame:
    """Select the fact key and aliased measures, cast to double with missing values set to null."""
    exprs = [
        f"if({_is_finite_sql(source)}, double({source}), NULL) AS {alias}"
        for alias, source in columns.items()
    ]
    return facts.selectExpr(*FACT_KEY, *exprs)


def select_complete_measures(facts: DataFrame, **columns: str) -> DataFrame:
    """Like :func:`select_measures`, but drop rows where any selected measure is missing."""
    exprs = [f"double({source}) AS {alias}" for alias, source in columns.items()]
    return facts.filter(is_present(*columns.values())).selectExpr(*FACT_KEY, *exprs)
