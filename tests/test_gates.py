"""Tests for quality gate thresholds and enforcement."""

from __future__ import annotations

import operator

import pytest

from isotach.model import TEMPERATURE, VARIABLES
from isotach.plans import checks
from isotach.quality import gates, rules
from isotach.quality.caller_checks import first_value_is
from isotach.sources.tables import CHECK_RULES
from tests.builders import (
    NAN,
    START,
    make_deliveries_df,
    facts,
    make_dataframe,
    hour,
    collect_sorted_tuples,
)


def make_staged_rows(
    variable: str, rows: int = 10_001, days: int = 30, days_apart: int = 1
) -> list[tuple]:
    corners = [(-50.0, 100.0), (10.0, 150.0)]
    timestamps = [hour(24 * days_apart * (n % days)) for n in range(rows)]
    return [
        (variable, *corners[n % 2], time0, 1.0, START)
        for n, time0 in enumerate(timestamps)
    ]


def test_staging_checks_at_threshold_boundaries(spark):
    a, b, c, d, e, f, g, missing_variable = VARIABLES
    rows = [
        *make_staged_rows(a, days=28, days_apart=40),
        *make_staged_rows(b, days=31),
        (b, None, None, None, 1.0, START),
        *make_staged_rows(c, days=27),
        *make_staged_rows(d, days=32),
        *make_staged_rows(e, rows=10_000),
        (e, 0.0, 120.0, None, 1.0, START),
        *make_staged_rows(f),
        (f, NAN, 120.0, START, 1.0, START),
        *make_staged_rows(g),
        (g, 0.0, 99.875, START, 1.0, START),
    ]
    report = gates.run_checks_by_variable(
        make_deliveries_df(spark, rows), gates.staging_checks()
    ).collect()
    failures = {
        (row.var_name, row.check_name): row.actual for row in report if not row.passed
    }
    assert len(report) == 48
    assert failures == {
        (c, "day_count"): 27,
        (d, "day_count"): 32,
        (e, "row_count"): 10_000,
        (f, "max_lat"): None,
        (g, "min_lon"): 99.875,
        **{
            (missing_variable, check.name): check.if_empty
            for check in gates.staging_checks()
        },
    }


def test_empty_fact_table_fails_all_checks(spark):
    with pytest.raises(
        gates.GateFailure, match="check_name=row_count, actual=0.0"
    ) as exc_info:
        gates.enforce_checks(gates.run_checks(facts(spark, []), gates.fact_checks()))
    assert len(exc_info.value.failures) == 5


def test_run_checks_accepts_custom_checks(spark):
    custom_checks = [gates.Check("it's mild", "max(reading)", "BETWEEN 0 AND 2")]
    report_df = gates.run_checks(
        make_deliveries_df(spark, make_staged_rows(TEMPERATURE, rows=3)), custom_checks
    )
    gates.enforce_checks(report_df)
    assert collect_sorted_tuples(report_df, "check_name", "actual", "passed") == [
        ("it's mild", 1, True)
    ]


def test_custom_and_declared_rules_are_evaluated_in_rule_id_order(spark):
    declared_rules = [
        (rule_id, "g", TEMPERATURE, "count", "lat", "eq", 3) for rule_id in (1, 4)
    ]
    sum_query = "SELECT sum(lon) FROM {readings}"
    custom_rules = [
        rules.CustomRule(
            2, "g", sum_query, lambda row, context: row[0] > context["floor"]
        ),
        rules.CustomRule(3, "g", "SELECT 7", first_value_is(operator.eq, 8)),
        rules.CustomRule(
            5, "no rows", "SELECT 1 WHERE false", lambda row, context: True
        ),
        rules.CustomRule(6, "null", "SELECT NULL", first_value_is(operator.gt, 0)),
    ]
    readings_df = make_deliveries_df(spark, make_staged_rows(TEMPERATURE, rows=3))
    rules_df = make_dataframe(spark, CHECK_RULES.schema, declared_rules)
    outcomes_df = rules.evaluate_rules(
        rules_df, readings_df, custom_rules, {"floor": 300}
    )
    assert collect_sorted_tuples(outcomes_df, "rule_id", "actual", "outcome") == [
        (1, 3, "passed"),
        (2, 350, "passed"),
        (3, 7, "failed"),
        (4, None, "skipped"),
        (5, None, "failed"),
        (6, None, "failed"),
    ]
    with pytest.raises(gates.GateFailure, match="gate_name=g, rule_id=3, actual=7.0"):
        rules.enforce_rules(outcomes_df)


@pytest.mark.parametrize(
    ("job", "log", "size"),
    [
        (checks.staging_quality_gates, "staging_checks", 48),
        (checks.fact_quality_gates, "fact_checks", 5),
        (checks.rule_driven_gates, "rules", 240),
    ],
)
def test_enforced_gate_logs_all_checks_before_raising(
    spark, data_dirs, warehouse, job, log, size
):
    with pytest.raises(gates.GateFailure):
        job(spark, data_dirs["awkward"], enforce=True, output=warehouse.root)
    assert warehouse.read(f"logs/{log}").count() == size


def test_custom_query_is_skipped_after_failed_rule(spark):
    rules_df = make_dataframe(
        spark, CHECK_RULES.schema, [(1, "g", "x", "count", "reading", "gt", 0)]
    )
    ratio_query = "SELECT 1 / count(*) FROM {readings}"
    is_positive = first_value_is(operator.gt, 0)
    custom_rules = [
        rules.CustomRule(2, "g", ratio_query, is_positive),
        rules.CustomRule(4, "h", ratio_query, is_positive),
        rules.CustomRule(3, "h", "SELECT count(*) FROM {readings}", is_positive),
    ]
    outcomes_df = rules.evaluate_rules(
        rules_df, make_deliveries_df(spark, []), custom_rules
    )
    expected = [(1, "failed"), (2, "skipped"), (3, "failed"), (4, "skipped")]
    assert collect_sorted_tuples(outcomes_df, "rule_id", "outcome") == expected
