"""Table-driven and user-defined data quality rules."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.values import missing_as_null, null_if_missing
from isotach.quality.caller_checks import Condition, Context, evaluate_condition
from isotach.quality.gates import enforce_checks
from isotach.workspace import materialize

COMPARATORS = {"eq": operator.eq, "gt": operator.gt, "lt": operator.lt}
NUMERIC_FIELDS = ("lat", "lon", "reading")
# Maps each supported (statistic, field_name) pair to its aggregate function.
STATISTICS = {
    **{("min", field): F.min for field in NUMERIC_FIELDS},
    **{("max", field): F.max for field in NUMERIC_FIELDS},
    **{("count", field): F.count for field in (*NUMERIC_FIELDS, "time0")},
}

_RULE_RESULT_SCHEMA = "rule_id bigint, gate_name string, actual double, holds boolean"


@dataclass(frozen=True)
class CustomRule:
    """A rule with a custom SQL ``query``, in which ``{readings}`` refers to the input rows.

    ``condition`` receives the query's first row and the caller's context, and returns whether the
    rule passed. An empty result fails the rule. The row's first value is reported if numeric.
    """

    rule_id: int
    gate_name: str
    query: str
    condition: Condition


def evaluate_rules(
    rules: DataFrame,
    readings: DataFrame,
    custom_rules: Sequence[CustomRule] = (),
    context: Context | None = None,
) -> DataFrame:
    """Return each rule's ``actual`` value and its ``outcome`` within its gate.

    Rules in a gate are ordered by ``rule_id``. The first violated rule is marked 'failed', earlier
    rules 'passed' and later rules 'skipped'. A rule with an unknown statistic, field or
    comparator fails. All declared rules are evaluated in a single pass over the readings.
    A custom rule's query runs only if no earlier rule in its gate has failed.
    """
    results = _evaluate_declared_rules(rules, readings)
    if custom_rules:
        results = materialize(results, "verdicts").rows
        results = results.unionByName(
            _evaluate_custom_rules(custom_rules, results, readings, context or {})
        )
    gate_window = Window.partitionBy("gate_name").orderBy(
        "rule_id", F.asc_nulls_last("holds")
    )
    preceding_window = gate_window.rowsBetween(Window.unboundedPreceding, -1)
    return results.withColumn(
        "skipped", F.count_if(~F.col("holds")).over(preceding_window) > 0
    ).selectExpr(
        "rule_id",
        "gate_name",
        "if(skipped, NULL, actual) AS actual",
        "CASE WHEN skipped THEN 'skipped' WHEN holds THEN 'passed' ELSE 'failed' END AS outcome",
    )


def enforce_rules(outcomes: DataFrame) -> None:
    """Raise ``GateFailure`` if any gate failed, listing the failed rule of each."""
    enforce_checks(
        outcomes.selectExpr(
            "gate_name", "rule_id", "actual", "outcome != 'failed' AS passed"
        )
    )


def _evaluate_custom_rules(
    custom_rules: Sequence[CustomRule],
    declared_results: DataFrame,
    readings: DataFrame,
    context: Context,
) -> DataFrame:
    spark, results = readings.sparkSession, []
    has_custom_rules = F.col("gate_name").isin(
        [rule.gate_name for rule in custom_rules]
    )
    failures = (
        declared_results.filter(has_custom_rules & ~F.col("holds"))
        .groupBy("gate_name")
        .min("rule_id")
    )
    first_failure_by_gate = dict(failures.collect())
    for rule in sorted(custom_rules, key=lambda rule: rule.rule_id):
        actual = passed = None
        if rule.rule_id < first_failure_by_gate.get(rule.gate_name, math.inf):
            query_result = spark.sql(rule.query, readings=readings)
            actual, passed = evaluate_condition(query_result, rule.condition, context)
            if not passed:
                first_failure_by_gate[rule.gate_name] = rule.rule_id
        results.append((rule.rule_id, rule.gate_name, actual, passed))
    return spark.createDataFrame(results, _RULE_RESULT_SCHEMA)


def _evaluate_declared_rules(rules: DataFrame, readings: DataFrame) -> DataFrame:
    agg_exprs, statistic_cases = [], []
    for (statistic, field), aggregate in STATISTICS.items():
        name = f"{statistic}_{field}"
        if_empty = 0 if statistic == "count" else None
        agg_exprs.append(aggregate(field).cast("double").alias(name))
        matches_rule = (F.col("statistic") == statistic) & (
            F.col("field_name") == field
        )
        statistic_cases.append(F.when(matches_rule, F.coalesce(name, F.lit(if_empty))))
    comparisons = [
        F.when(
            F.col("comparator") == comparator,
            compare(F.col("actual"), null_if_missing("expected")),
        )
        for comparator, compare in COMPARATORS.items()
    ]
    variable_stats = (
        missing_as_null(readings, *NUMERIC_FIELDS).groupBy("var_name").agg(*agg_exprs)
    )
    return (
        rules.join(variable_stats, "var_name", "left")
        .withColumn("actual", F.coalesce(*statistic_cases))
        .withColumn("holds", F.coalesce(*comparisons, F.lit(False)))
        .select("rule_id", "gate_name", "actual", "holds")
    )
