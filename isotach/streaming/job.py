"""Base class for streaming jobs with a file source, checkpointing and idempotent batch writes.

Data can arrive weeks late or with incorrect timestamps, so no job uses a watermark. State bounded
by the grid or the calendar is kept in Spark's state store. Per-cell state is kept in
time-partitioned tables, and each micro-batch reads only the partitions it affects.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from isotach.model import DELIVERY_SCHEMA
from isotach.sinks.versioned import VersionedTable
from isotach.sinks.warehouse import Warehouse
from isotach.workspace import session_settings

_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Streams Parquet files from a directory and stores its tables under ``streams/<name>``."""

    name: str
    schema: str = DELIVERY_SCHEMA
    output_mode: str = "append"

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def state_partitions(self) -> int | None:
        """Return the number of state store partitions, or None if the state store is unused."""
        return None

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query."""
        return stream_df

    @abstractmethod
    def write(self, batch_df: DataFrame, tag: str) -> None:
        """Write one micro-batch. A restart may retry the call with the same batch and tag."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all batches processed so far."""

    def start(
        self,
        input_dir: str,
        every: timedelta | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint. Without ``every``, process the available files and stop."""
        spark = self.warehouse.spark
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"} if every else {}
        )
        writer = (
            self.transform(reader.parquet(input_dir))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(
                lambda batch_df, batch_id: self.write(batch_df, f"batch-{batch_id}")
            )
        )
        # A query's state partition count is fixed by the session config when it first starts.
        num_partitions = self.state_partitions()
        settings = (
            {"spark.sql.shuffle.partitions": str(num_partitions)}
            if num_partitions
            else {}
        )
        with _START_LOCK, session_settings(spark, settings):
            return writer.start()

    def drain(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(input_dir, files_per_batch=files_per_batch).awaitTermination()

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables or directories."""
        return self.warehouse.path(f"streams/{self.name}/{name}")

    def table(
        self, name: str, schema: str, partition_by: Sequence[str] = ()
    ) -> VersionedTable:
        """Return a versioned table stored under the job's directory."""
        return VersionedTable(
            self.warehouse.spark, self.path(name), schema, partition_by
        )
