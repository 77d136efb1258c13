"""The warehouse: the root folder for all job output."""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotach.model import CELL_SCHEMA, STORAGE_RANGES, StorageRange
from isotach.sinks.fact_table import FactTable
from isotach.sinks.versioned import COMMITS_DIR, VersionedTable
from isotach.sinks.views import create_views
from isotach.workspace import Folder, create_scratch_folder


class Warehouse:
    """Facts, staging, quarantine, logs and published products under one ``root``.

    Without a root, a temporary warehouse is created in the cluster's checkpoint folder for the
    lifetime of the application.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        ranges: Sequence[StorageRange] = STORAGE_RANGES,
    ) -> None:
        self.spark = spark
        self.root = str(root) if root else create_scratch_folder(spark, "warehouse")
        self._ranges = ranges

    @cached_property
    def facts(self) -> FactTable:
        """The fact table."""
        return FactTable(self.spark, self.path("facts"), self._ranges)

    @cached_property
    def staging(self) -> VersionedTable:
        """The staged cells of the month being loaded, partitioned by variable."""
        return self.table("staging/cells", CELL_SCHEMA, ["var_name"])

    def path(self, name: str) -> str:
        """Return the path of the named table or folder."""
        return f"{self.root}/{name}"

    def new_folder(self, name: str) -> str:
        """Return a unique path under ``name``, timestamped so that paths sort chronologically."""
        return self.path(
            f"{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )

    def table(
        self, name: str, schema: str | StructType, partition_by: Sequence[str] = ()
    ) -> VersionedTable:
        """Return a handle to the named table, which may not exist yet."""
        return VersionedTable(self.spark, self.path(name), schema, partition_by)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the written rows."""
        return self.table(name, df.schema, partition_by).replace(df)

    def quarantine(
        self, name: str, df: DataFrame, source: str, tag: str = ""
    ) -> DataFrame:
        """Write rows that need manual review to ``quarantine/<name>`` and return them.

        Overwrites the partition for this ``source``, so reruns are idempotent.
        """
        source_id = f"{re.sub('[^A-Za-z0-9-]', '_', source)[-60:]}_{zlib.crc32(source.encode()):08x}"
        entries = _with_recorded_at(df.hint("rebalance")).withColumn(
            "source", F.lit(source_id)
        )
        table = self.table(f"quarantine/{name}", entries.schema, ["source"])
        return table.replace_partitions(entries, tag, even_if_empty=[source_id]).select(
            *df.columns
        )

    def log(self, name: str, df: DataFrame, run_id: str | None = None) -> DataFrame:
        """Append rows to ``logs/<name>`` with their ``run_id`` and return them."""
        entries = _with_recorded_at(
            df.withColumn("run_id", F.lit(run_id).cast("string"))
        )
        logged_df = self.table(f"logs/{name}", entries.schema).append(entries)
        return logged_df.drop("run_id", "recorded_at")

    def read(self, name: str) -> DataFrame:
        """Read an existing table, such as ``logs/runs``, inferring the schema from its files."""
        return VersionedTable.for_reading(self.spark, self.path(name)).read()

    def superseded(self) -> list[str]:
        """List the unreferenced folders of all tables, for a retention job to remove."""
        root, stale = Folder(self.spark, self.root), []
        for commits in [
            *root.glob(f"*/*/{COMMITS_DIR}"),
            *root.glob(f"streams/*/*/{COMMITS_DIR}"),
        ]:
            table = VersionedTable.for_reading(
                self.spark, root / commits.rpartition("/")[0]
            )
            stale += table.superseded()
        return stale

    def create_views(self) -> None:
        """Register temporary views over the current fact and staging snapshots."""
        create_views(self.facts.read(), self.staging.read())


def _with_recorded_at(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "current_timestamp() AS recorded_at")
