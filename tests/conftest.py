"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from isotach.session import build_session
from isotach.sinks.warehouse import Warehouse
from isotach.workspace import session_settings
from tests import awkward


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
        # Many code paths run only once in tests, so limiting the JIT to the C1 compiler is faster.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spread_out(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map dataset names to directories: the provided scale factors, edge cases and empty tables."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    paths = {name: data_root / name for name in ("sf0.001", "sf0.01", "sf0.1")}
    paths["awkward"] = awkward.write_tables(tmp_path_factory.mktemp("awkward"))
    paths["empty"] = awkward.write_tables(tmp_path_factory.mktemp("empty"), empty=True)
    return {name: str(path) for name, path in paths.items()}
