"""The monthly load: marker check, staging, quality gates, assembly, insert and post-insert gates.

Any scheduler can call it. Every stage is idempotent, which is all that retries, restarts and
backfills require.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from isotach.loading.publishers import Publisher
from isotach.loading.staging import get_unreadable_file_errors
from isotach.model import LOAD_BOX, Box, FileMonth, last_day_of_month
from isotach.operators.readings import assemble_facts
from isotach.quality import gates
from isotach.quality.caller_checks import (
    PASSED,
    SKIPPED,
    CustomCheck,
    CheckResult,
    run_checks_until_failure,
)
from isotach.sinks.fact_table import FactTable, InsertResult
from isotach.sinks.warehouse import Warehouse
from isotach.sources.listing import MonthUnavailableError

LOADED = "loaded"
REJECTED = "rejected"
UNAVAILABLE = "unavailable"
FAILED = "failed"

# Retry a failed stage up to three times, backing off to cover both transient errors and outages.
RETRY_DELAYS = (timedelta(seconds=5), timedelta(minutes=1), timedelta(minutes=5))

_RUN_SCHEMA = pa.schema(
    {
        "run_date": pa.date32(),
        "file_year": pa.int32(),
        "file_month": pa.int32(),
        "status": pa.string(),
        "staged_rows": pa.int64(),
        "failed_checks": pa.int32(),
        "inserted_rows": pa.int64(),
        "table_rows": pa.int64(),
        "unrouted_rows": pa.int64(),
        "run_id": pa.string(),
        "problem": pa.string(),
    }
)
_CUSTOM_CHECK_SCHEMA = pa.schema(
    {
        "run_date": pa.date32(),
        "check_name": pa.string(),
        "actual": pa.float64(),
        "outcome": pa.string(),
        "table_rows": pa.int64(),
        "query": pa.string(),
    }
)
# Functions that merge the fact gates' partial aggregates into table-level statistics.
_STATISTIC_REDUCERS = {"min": min, "max": max, "count": sum}

_log = logging.getLogger(__name__)
T = TypeVar("T")


class LoadFailure(RuntimeError):
    """Raised when a run's month is unavailable or its data fails a quality gate."""


@dataclass(frozen=True)
class LoadSettings:
    """The bounding box to load, the row count threshold for the gates, and the retry delays.

    Custom checks run in order and stop at the first failure: ``before_insert`` once the
    staging gates have passed, and ``after_insert`` regardless of the fact gate results.
    """

    box: Box = LOAD_BOX
    row_floor: int = gates.ROW_COUNT_THRESHOLD
    retry_delays: Sequence[timedelta] = RETRY_DELAYS
    before_insert: Sequence[CustomCheck] = ()
    after_insert: Sequence[CustomCheck] = ()


@dataclass(frozen=True)
class RunOutcome:
    """The status and metrics of one run.

    ``status`` is 'loaded', 'unavailable' (no marker), 'rejected' (an unreadable file or
    ``failed_checks`` before the insert) or 'failed' (retries exhausted, or a custom check failed
    after the insert, which is not rolled back). ``problem`` gives the reason or, for a
    loaded month, any post-insert failures of the fact gates.
    """

    run_id: str
    run_date: date
    file_year: int
    file_month: int
    status: str = UNAVAILABLE
    staged_rows: int = 0
    failed_checks: int = 0
    inserted_rows: int = 0
    unrouted_rows: int = 0
    table_rows: int = 0
    problem: str | None = None
    caller_checks: tuple[CheckResult, ...] = ()


class MonthlyLoad:
    """Loads a publisher's monthly data into a warehouse."""

    def __init__(
        self,
        warehouse: Warehouse,
        publisher: Publisher,
        settings: LoadSettings = LoadSettings(),
    ) -> None:
        self._warehouse = warehouse
        self._publisher = publisher
        self._settings = settings
        self._fact_checks = gates.fact_checks(settings.box, settings.row_floor)
        self._figures_at: dict[int, list] = {}

    def run(self, run_date: date, run_id: str | None = None) -> RunOutcome:
        """Load the month before ``run_date``, and log the outcome and every check.

        To restart an interrupted run, call this again. With the same ``run_id`` it reuses the
        previous attempt's staged data, if that is complete and has not been rejected or replaced.
        """
        month = FileMonth.loaded_on(run_date)
        outcome = RunOutcome(
            run_id or uuid.uuid4().hex, run_date, month.year, month.month
        )
        try:
            outcome = self._load(month, outcome)
        except Exception as error:
            self._record(replace(outcome, status=FAILED, problem=repr(error)))
            raise
        return self._record(replace(outcome, table_rows=self._fact_figures()[-1]))

    def catch_up(self, start_date: date, end_date: date) -> list[RunOutcome]:
        """Backfill the runs due on the first of each month in the period, in chronological order.

        A failed month does not block later ones. Exceptions are collected and raised at the end.
        """
        outcomes, errors = [], []
        for run_date in monthly_run_dates(start_date, end_date):
            try:
                outcomes.append(self.run(run_date))
            except Exception as error:
                error.add_note(f"in the run of {run_date}")
                errors.append(error)
        if errors:
            raise ExceptionGroup("runs of the catch-up broke off", errors)
        return outcomes

    def _load(self, month: FileMonth, outcome: RunOutcome) -> RunOutcome:
        try:
            self._retried(
                "marker check", lambda: self._publisher.require_published(month)
            )
        except MonthUnavailableError as error:
            return replace(outcome, problem=str(error))
        tag = self._retried("staging", lambda: self._stage(month, outcome.run_id))
        staged_df = self._warehouse.staging.tagged(tag)
        outcome = self._check_staging(
            staged_df, get_unreadable_file_errors(self._warehouse, tag), outcome
        )
        if outcome.status == LOADED:
            outcome = self._ask_caller(
                self._settings.before_insert, staged_df, outcome, REJECTED
            )
        if outcome.status == LOADED:
            outcome = self._insert(staged_df, outcome)
            outcome = self._ask_caller(
                self._settings.after_insert, staged_df, outcome, FAILED
            )
        return outcome

    def _stage(self, month: FileMonth, run_id: str) -> str:
        """Stage the month if needed and return its tag, which stays valid if another run stages next."""
        staging = self._warehouse.staging
        tag_prefix = f"{month}.{uuid.uuid5(uuid.NAMESPACE_OID, run_id)}"
        tag = staging.last_tag()
        if not tag.startswith(tag_prefix) or self._was_rejected(run_id):
            tag = f"{tag_prefix}.{uuid.uuid4().hex[:8]}"
            self._publisher.stage(self._warehouse, month, self._settings.box, tag)
        return tag

    def _was_rejected(self, run_id: str) -> bool:
        runs_df = self._warehouse.table(
            "logs/runs", "run_id string, status string"
        ).read()
        return not runs_df.filter(
            (runs_df.run_id == run_id) & (runs_df.status == REJECTED)
        ).isEmpty()

    def _check_staging(
        self, staged_df: DataFrame, file_errors: list[str], outcome: RunOutcome
    ) -> RunOutcome:
        checks = gates.staging_checks(self._settings.box, self._settings.row_floor)
        report = self._gate(
            "staging", gates.run_checks_by_variable(staged_df, checks), outcome
        )
        failures = [check for check in report if not check.passed]
        return replace(
            outcome,
            status=REJECTED if failures or file_errors else LOADED,
            staged_rows=sum(
                int(row.actual) for row in report if row.check_name == "row_count"
            ),
            failed_checks=len(failures),
            problem=_join_error_messages(*file_errors, _format_failures(failures)),
        )

    def _ask_caller(
        self,
        checks: Sequence[CustomCheck],
        staged_df: DataFrame,
        outcome: RunOutcome,
        failure_status: str,
    ) -> RunOutcome:
        """Run custom checks, setting the run's status to ``failure_status`` if one fails."""
        if not checks:
            return outcome
        month_start = date(outcome.file_year, outcome.file_month, 1)
        context = {
            "run_date": outcome.run_date,
            "month_start": month_start,
            "month_end": last_day_of_month(month_start) + timedelta(days=1),
            "days_in_month": last_day_of_month(month_start).day,
        }
        results = run_checks_until_failure(
            checks, context, staged=staged_df, facts=self._warehouse.facts.read()
        )
        outcome = replace(outcome, caller_checks=(*outcome.caller_checks, *results))
        if (last := results[-1]).outcome == PASSED:
            return outcome
        message = f"check {last.check_name} failed with {last.actual} for: {last.query}"
        return replace(
            outcome,
            status=failure_status,
            failed_checks=1,
            problem=_join_error_messages(outcome.problem, message),
        )

    def _insert(self, staged_df: DataFrame, outcome: RunOutcome) -> RunOutcome:
        fact_table = self._warehouse.facts
        spark = self._warehouse.spark
        version = fact_table.files.version()
        result = self._retried(
            "insert", lambda: insert_readings(fact_table, staged_df, stored_apart=True)
        )
        daily_df = result.rows.groupBy(F.to_date("ts").alias("day")).agg(
            *self._fact_statistics()
        )
        daily_stats = (
            self._warehouse.log("inserted_days", daily_df, outcome.run_id)
            .drop("day")
            .collect()
        )
        if version in self._figures_at and fact_table.files.version() == version + 1:
            partial_stats = zip(self._figures_at[version], *daily_stats)
            self._figures_at = {
                version
                + 1: list(map(_combine_statistics, self._fact_checks, partial_stats))
            }
        report_df = gates.build_report_from_statistics(
            spark, self._fact_figures(), self._fact_checks
        )
        failures = [
            check
            for check in self._gate("fact", report_df, outcome)
            if not check.passed
        ]
        return replace(
            outcome,
            inserted_rows=sum(day.row_count for day in daily_stats),
            unrouted_rows=result.rejected_count,
            problem=_format_failures(failures),
        )

    def _fact_figures(self) -> list:
        """Return the table's min/max values, then its row count. Cached so a backfill scans once."""
        fact_table = self._warehouse.facts
        version = fact_table.files.version()
        if version not in self._figures_at:
            stats_df = fact_table.read().agg(*self._fact_statistics())
            self._figures_at = {
                version: list(self._retried("fact scan", stats_df.first))
            }
        return self._figures_at[version]

    def _fact_statistics(self) -> list[Column]:
        return [
            F.expr(check.statistic).alias(check.name) for check in self._fact_checks
        ]

    def _gate(
        self, gate_name: str, report_df: DataFrame, outcome: RunOutcome
    ) -> list[Row]:
        def log_and_collect() -> list[Row]:
            return self._warehouse.log(
                f"{gate_name}_checks", report_df, outcome.run_id
            ).collect()

        return self._retried(f"{gate_name} gate", log_and_collect)

    def _record(self, outcome: RunOutcome) -> RunOutcome:
        """Log the run and its custom checks, marking any that did not run as skipped."""
        spark = self._warehouse.spark
        checks = [*self._settings.before_insert, *self._settings.after_insert]
        remaining_checks = checks[len(outcome.caller_checks) :]
        skipped = (
            CheckResult(check.name, None, SKIPPED, check.query)
            for check in remaining_checks
        )
        outcome = replace(outcome, caller_checks=(*outcome.caller_checks, *skipped))
        _log.info("%s", outcome)
        if checks:
            results_df = build_custom_check_log(spark, [outcome])
            self._warehouse.log("caller_checks", results_df, outcome.run_id)
        self._warehouse.log("runs", build_run_log(spark, [outcome]), outcome.run_id)
        return outcome

    def _retried(self, stage_name: str, operation: Callable[[], T]) -> T:
        for delay in self._settings.retry_delays:
            try:
                return operation()
            except MonthUnavailableError:
                raise
            except Exception:
                _log.warning(
                    "%s failed and will be tried again", stage_name, exc_info=True
                )
                time.sleep(delay.total_seconds())
        return operation()


def insert_readings(
    fact_table: FactTable, readings_df: DataFrame, *, stored_apart: bool
) -> InsertResult:
    """Pivot staged readings into wide rows, and insert those not already in the table.

    ``stored_apart`` indicates that each variable is stored in separate files, as in the staging table.
    """
    facts_df = assemble_facts(readings_df, stored_apart=stored_apart)
    keys_df = readings_df.withColumnRenamed("time0", "ts")
    return fact_table.insert(facts_df, unique_keys=True, possible_keys=keys_df)


def raise_on_failed_runs(outcomes: Sequence[RunOutcome]) -> None:
    """Raise :class:`LoadFailure` if any run reported a problem."""
    if messages := [
        f"run of {run.run_date}: {run.problem}" for run in outcomes if run.problem
    ]:
        raise LoadFailure("\n".join(messages))


def monthly_run_dates(start: date, end: date) -> Iterator[date]:
    """Yield the first day of each month from ``start`` to ``end``, inclusive."""
    for month_index in range(
        start.year * 12 + start.month - 1, end.year * 12 + end.month
    ):
        run_date = date(month_index // 12, month_index % 12 + 1, 1)
        if run_date >= start:
            yield run_date


def build_run_log(spark: SparkSession, outcomes: Sequence[RunOutcome]) -> DataFrame:
    """Build a run log DataFrame with one row per outcome."""
    table = pa.Table.from_pylist([asdict(outcome) for outcome in outcomes], _RUN_SCHEMA)
    return spark.createDataFrame(table)


def build_custom_check_log(
    spark: SparkSession, outcomes: Sequence[RunOutcome]
) -> DataFrame:
    """Build a DataFrame with one row per run and custom check."""
    rows = [
        vars(run) | check._asdict() for run in outcomes for check in run.caller_checks
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _CUSTOM_CHECK_SCHEMA))


def _combine_statistics(
    check: gates.Check, parts: Sequence[float | None]
) -> float | None:
    non_null = [part for part in parts if part is not None]
    return (
        _STATISTIC_REDUCERS[check.statistic.partition("(")[0]](non_null)
        if non_null
        else None
    )


def _join_error_messages(*messages: str | None) -> str | None:
    return "\n".join(filter(None, messages)) or None


def _format_failures(failures: Sequence[Row]) -> str | None:
    return str(gates.GateFailure(failures)) if failures else None
