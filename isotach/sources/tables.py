"""Input tables and their explicit schemas.

Each table is a file or directory named ``<name>.parquet`` in the data directory. Explicit schemas
avoid reading file footers for schema inference and make incompatible column types fail loudly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from isotach.functions.times import is_within
from isotach.model import DELIVERY_SCHEMA, FACT_SCHEMA
from isotach.operators.periods import is_on_days
from isotach.sinks.warehouse import Warehouse
from isotach.sizing import create_sized_session
from isotach.workspace import Folder


@dataclass(frozen=True)
class InputTable:
    """A read-only Parquet input table."""

    name: str
    schema: str

    def location(self, spark: SparkSession, data_dir: str) -> str:
        """Return the table's storage path."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")


class InputFacts(InputTable):
    """The fact table, read from either a data directory or a warehouse."""

    def warehouse(self, spark: SparkSession, data_dir: str) -> Warehouse | None:
        """Return the warehouse at ``data_dir`` if it has facts and no Parquet fact input exists."""
        if Folder(spark, data_dir).holds(f"{self.name}.parquet"):
            return None
        warehouse = Warehouse(spark, data_dir)
        return warehouse if warehouse.facts.files.version() else None

    def location(self, spark: SparkSession, data_dir: str) -> str:
        warehouse = self.warehouse(spark, data_dir)
        return (
            warehouse.facts.files.path
            if warehouse
            else super().location(spark, data_dir)
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        warehouse = self.warehouse(spark, data_dir)
        return warehouse.facts.read() if warehouse else super().read(spark, data_dir)

    def read_between(
        self, spark: SparkSession, data_dir: str, start: datetime, end: datetime
    ) -> DataFrame:
        """Read rows from ``start`` up to ``end``. Warehouse reads use partition pruning."""
        if warehouse := self.warehouse(spark, data_dir):
            return warehouse.facts.read_between(start, end)
        return super().read(spark, data_dir).filter(is_within("ts", start, end))

    def read_days(
        self, spark: SparkSession, data_dir: str, days: Sequence[date]
    ) -> DataFrame:
        """Read rows for the given days. Warehouse reads use partition pruning."""
        if warehouse := self.warehouse(spark, data_dir):
            return warehouse.facts.read(days)
        return super().read(spark, data_dir).filter(is_on_days("ts", days))


def create_session_for_tables(
    spark: SparkSession, data_dir: str, *tables: InputTable, widening: bool = False
) -> SparkSession:
    """Create a session sized for the given tables. See :func:`create_sized_session`."""
    input_paths = (table.location(spark, data_dir) for table in tables)
    return create_sized_session(spark, *input_paths, widening=widening)


SOURCE_OBJECTS = InputTable(
    "source_objects", "object_key string, size_bytes bigint, modified_at timestamp_ntz"
)
GRID_SLICES = InputTable(
    "grid_slices",
    "file_year int, file_month int, var_name string, time0 timestamp_ntz, "
    "lats array<double>, lons array<double>, cells array<float>",
)
STAGED_READINGS = InputTable("staged_readings", DELIVERY_SCHEMA)
WEATHER_FACTS = InputFacts("weather_facts", FACT_SCHEMA)
CHECK_RULES = InputTable(
    "check_rules",
    "rule_id bigint, gate_name string, var_name string, statistic string, field_name string, "
    "comparator string, expected double",
)
AREA_BOXES = InputTable(
    "area_boxes",
    "area_id bigint, area_name string, "
    "lat_min double, lat_max double, lon_min double, lon_max double",
)
WIND_SITES = InputTable(
    "wind_sites",
    "site_id bigint, site_name string, lat double, lon double, hub_height_m double, "
    "turbine_id bigint",
)
TURBINE_CURVES = InputTable(
    "turbine_curves", "turbine_id bigint, wind_speed double, power_kw double"
)
SITE_REQUESTS = InputTable(
    "site_requests",
    "request_id bigint, site_id bigint, from_ts timestamp_ntz, to_ts timestamp_ntz",
)
