"""Streaming jobs that load the staging and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.functions.times import obs_date
from isotach.model import CELL_KEY, CELL_SCHEMA, LOAD_BOX, VARIABLES, Box
from isotach.operators import readings
from isotach.operators.deliveries import KEEP_FIRST
from isotach.operators.grid import flatten, is_well_formed
from isotach.operators.periods import collect_distinct_days
from isotach.sinks.ledger import CellStateStore
from isotach.sinks.warehouse import Warehouse
from isotach.sources.tables import GRID_SLICES
from isotach.streaming.job import StreamJob
from isotach.workspace import cached, run_concurrently


class SliceStaging(StreamJob):
    """Stages incoming slices, keeping the minimum value received for each cell."""

    name = "slice_staging"
    schema = GRID_SLICES.schema

    def __init__(self, warehouse: Warehouse, box: Box = LOAD_BOX) -> None:
        super().__init__(warehouse)
        self._box = box
        self.cells = CellStateStore(
            warehouse.spark, self.path("cells"), CELL_SCHEMA, readings.smallest_readings
        )
        self.malformed = self.table("malformed", self.schema)

    def write(self, batch_df: DataFrame, tag: str) -> None:
        slices_df = batch_df.filter(readings.is_variable())
        cells_df = flatten(slices_df, self._box, gathered=True)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.cells.merge(
                cells_df, tag, collect_distinct_days(slices_df, "time0"), gathered=True
            ),
            lambda: self.malformed.append(
                batch_df.filter(~is_well_formed()).hint("rebalance"), tag
            ),
        )

    def result(self) -> DataFrame:
        """Summarize the staged cells by variable and day."""
        return (
            self.cells.read()
            .groupBy("var_name", obs_date("time0"))
            .agg(
                F.count("*").alias("cell_count"),
                F.count_if(F.isnull("reading")).alias("missing_count"),
                F.min("reading").alias("min_value"),
                F.max("reading").alias("max_value"),
                F.avg("reading").alias("mean_value"),
            )
        )


class FactLoad(StreamJob):
    """Inserts each cell into the fact table as soon as all eight variables have arrived.

    The first delivery of each variable is kept. Only incomplete cells are retained as state:
    once a cell is inserted, the fact table ignores later inserts with the same key.
    """

    name = "fact_load"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.waiting = self.table("waiting", f"{KEEP_FIRST.schema}, day date", ["day"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return readings.filter_valid_readings(stream_df)

    def write(self, batch_df: DataFrame, tag: str) -> None:
        # Pending cells are committed last, so a retry of a partial batch sees them unchanged.
        if self.waiting.last_tag() == tag:
            return
        fact_table = self.warehouse.facts
        days = collect_distinct_days(batch_df, "time0")
        existing_df = fact_table.read(days).withColumnRenamed("ts", "time0")
        deliveries_df = KEEP_FIRST.spread(batch_df).unionByName(
            self.waiting.read(day=days).drop("day")
        )
        last_arrival = F.greatest(*(f"{name}.loaded_at" for name in VARIABLES))

        with cached(KEEP_FIRST.settle(deliveries_df)) as cells_df:
            complete_df = cells_df.filter(KEEP_FIRST.is_complete()).withColumn(
                "completed_at", last_arrival
            )
            fact_table.insert(
                readings.to_fact_rows(KEEP_FIRST.readings(complete_df)),
                unique_keys=True,
            )
            incomplete_df = cells_df.filter(~KEEP_FIRST.is_complete()).join(
                existing_df, list(CELL_KEY), "left_anti"
            )
            pending_df = incomplete_df.withColumn("day", F.to_date("time0")).hint(
                "rebalance", "day"
            )
            self.waiting.replace_partitions(pending_df, tag, even_if_empty=days)

    def result(self) -> DataFrame:
        """Return the inserted rows, each with the arrival time of its last variable."""
        return self.warehouse.facts.read(also=["completed_at"]).filter(
            "completed_at IS NOT NULL"
        )
