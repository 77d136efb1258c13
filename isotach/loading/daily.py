"""Daily incremental loads, in which a revised reading overwrites the stored one."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.functions.wind import with_derived_wind
from isotach.model import DERIVED_WIND, FACT_KEY, MEASURES, VARIABLES
from isotach.operators.deliveries import KEEP_LATEST
from isotach.operators.readings import filter_valid_readings
from isotach.sinks.fact_table import INSERTED, KEPT, UPDATED, FactTable
from isotach.sinks.ledger import CellStateStore, AffectedDays
from isotach.sinks.warehouse import Warehouse
from isotach.workspace import run_concurrently


def apply_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Upsert one batch of deliveries into the fact table.

    Existing rows are updated with the latest reading of each variable that has one. A new cell is
    inserted once all eight variables have arrived, in this batch or earlier ones. A state store of
    the latest readings makes the load idempotent and independent of how deliveries are batched or
    ordered, so an interrupted batch can simply be rerun.
    """
    _update_facts(warehouse.facts, _update_ledger(warehouse, deliveries))


def apply_backlog(warehouse: Warehouse, batches: Sequence[DataFrame]) -> None:
    """Apply batches in order, overlapping each fact upsert with the next batch's state update."""
    pending_upserts = []
    for batch in batches:
        update_state = partial(_update_ledger, warehouse, batch)
        affected_days, *_ = run_concurrently(
            warehouse.spark, update_state, *pending_upserts
        )
        pending_upserts = [partial(_update_facts, warehouse.facts, affected_days)]
    for upsert in pending_upserts:
        upsert()


def _update_ledger(warehouse: Warehouse, deliveries: DataFrame) -> AffectedDays:
    path = warehouse.path("staging/latest_readings")
    state_store = CellStateStore(
        warehouse.spark, path, KEEP_LATEST.schema, KEEP_LATEST.settle
    )
    return state_store.merge(KEEP_LATEST.spread(filter_valid_readings(deliveries)))


def _update_facts(facts: FactTable, touched: AffectedDays) -> None:
    latest_readings = KEEP_LATEST.readings(
        touched.rows.withColumn("is_complete", KEEP_LATEST.is_complete())
    )
    facts.upsert(
        touched.days,
        lambda existing: _merge_readings(existing, latest_readings, facts.takes("ts")),
    )


def _merge_readings(
    existing: DataFrame, latest_readings: DataFrame, is_in_range: Column
) -> DataFrame:
    """Update existing rows with the latest readings and add new complete cells, in one join."""
    existing = existing.select(
        *FACT_KEY, "outcome", "completed_at", F.struct(*MEASURES).alias("old")
    )
    is_new = F.expr("old IS NULL AND is_complete") & is_in_range
    # The first reading marks a KEPT row as UPDATED even if unchanged; later only changes count.
    update_condition = " OR ".join(
        f"({name} IS NOT NULL AND (outcome = '{KEPT}' OR NOT {name} <=> old.{name}))"
        for name in VARIABLES
    )
    is_changed = F.col("changed")
    merged = (
        latest_readings.withColumnRenamed("time0", "ts")
        .join(existing, list(FACT_KEY), "full")
        .filter(F.isnotnull("old") | is_new)
        .withColumn("changed", F.expr(f"old IS NULL OR {update_condition}"))
        .withColumns({name: F.coalesce(name, f"old.{name}") for name in VARIABLES})
    )
    wind_cols = {
        name: F.expr(f"if(changed, {name}, old.{name})") for name in DERIVED_WIND
    }
    outcome = F.coalesce(
        F.when(is_changed & (F.col("outcome") == KEPT), UPDATED), "outcome"
    )
    return with_derived_wind(merged).withColumns(
        {**wind_cols, "outcome": F.coalesce(outcome, F.lit(INSERTED))}
    )
