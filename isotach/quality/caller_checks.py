"""User-defined checks, each consisting of a SQL query and a condition on its first row."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from numbers import Number
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

Context = Mapping[str, object]
Condition = Callable[[Row, Context], bool]


@dataclass(frozen=True)
class CustomCheck:
    """A named ``query`` and a ``condition`` evaluated on its first row and the context.

    In a monthly load, the query can reference the ``{staged}`` and ``{facts}`` tables. The context
    contains ``run_date``, ``month_start``, ``month_end`` (first day of the next month) and
    ``days_in_month``, which are also available as query parameters, such as ``:month_start``.
    """

    name: str
    query: str
    condition: Condition


class CheckResult(NamedTuple):
    """A check's outcome ('passed', 'failed' or 'skipped') and its observed value."""

    check_name: str
    actual: float | None
    outcome: str
    query: str


def first_value_is(
    comparator: Callable[[object, object], bool], expected: object
) -> Condition:
    """Build a condition on the first value, e.g. ``first_value_is(operator.gt, 0)``. Nulls fail."""
    return lambda row, context: row[0] is not None and comparator(row[0], expected)


def evaluate_condition(
    result: DataFrame, condition: Condition, context: Context
) -> tuple[float | None, bool]:
    """Return the first value (if numeric) and whether the condition passed. Empty results fail."""
    row = result.first()
    actual = float(row[0]) if row is not None and isinstance(row[0], Number) else None
    return actual, row is not None and bool(condition(row, context))


def run_checks_until_failure(
    checks: Sequence[CustomCheck], context: Context, **tables: DataFrame
) -> list[CheckResult]:
    """Run the checks in order and return their results, stopping after the first failure."""
    results = []
    for check in checks:
        referenced_tables = {
            name: df for name, df in tables.items() if f"{{{name}}}" in check.query
        }
        query_result = next(iter(tables.values())).sparkSession.sql(
            check.query, dict(context), **referenced_tables
        )
        actual, passed = evaluate_condition(query_result, check.condition, context)
        results.append(
            CheckResult(check.name, actual, PASSED if passed else FAILED, check.query)
        )
        if not passed:
            break
    return results
