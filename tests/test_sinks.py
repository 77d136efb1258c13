"""Tests for versioned tables, the fact table and the warehouse."""

from __future__ import annotations

import re
import shutil
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from isotach.model import FACT_KEY, PRESSURE, TEMPERATURE, Box
from isotach.plans.live import superseded_folders
from isotach.sinks.versioned import ConcurrentWriteError, VersionedTable
from isotach.sinks.warehouse import Warehouse
from isotach.workspace import Folder
from tests.builders import (
    INF,
    NAN,
    START,
    facts,
    make_dataframe,
    hour,
    collect_sorted_tuples,
)

SCHEMA = "part string, x int"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "a table"), SCHEMA, ["part"])


@pytest.fixture
def rows(spark):
    return lambda *records: make_dataframe(spark, SCHEMA, records)


def make_fact_row(ts, temperature=280.0, lat=0.0, **overrides) -> dict:
    return {"ts": ts, "lat": lat, "lon": 100.0, TEMPERATURE: temperature, **overrides}


def normalize_folder_names(folders: list[str], table: VersionedTable) -> list[str]:
    return [
        re.sub("-[0-9a-f]{8}", "", folder.removeprefix(f"{table.path}/"))
        for folder in folders
    ]


def test_new_table_is_empty_with_declared_schema(table):
    assert table.version() == 0
    assert table.read().dtypes == [("part", "string"), ("x", "int")]
    assert table.read().isEmpty()


def test_appends_and_overwrites_apply_in_order(table, rows):
    table.append(rows(("a", 1), ("b", 2), ("c", 3)))
    table.replace_partitions(rows(("a", 4)), even_if_empty=["c"])
    table.append(rows(("a", 5)))
    assert collect_sorted_tuples(table.read()) == [("a", 4), ("a", 5), ("b", 2)]
    assert collect_sorted_tuples(table.read(part=["b", "c"])) == [("b", 2)]
    assert all("part=b" in file for file in table.read(part=["b"]).inputFiles())
    table.replace(rows())
    assert table.read().isEmpty()


def test_reader_snapshot_is_isolated_from_overwrite(table, rows):
    table.append(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("x", F.col("x") + 1))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([("a", 1)], [("a", 2)])


def test_tagged_append_is_idempotent(table, rows):
    table.append(rows(("a", 1)), tag="batch-0")
    assert collect_sorted_tuples(table.append(rows(("a", 2)), tag="batch-0")) == [
        ("a", 1)
    ]
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    with pytest.raises(ValueError, match="may only hold"):
        table.append(rows(), tag="../elsewhere")


def test_files_without_commit_marker_are_ignored(table, rows, monkeypatch):
    table.append(rows(("a", 1)))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "put_once")
        table.replace(rows(("a", 2)))
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.append(rows(("a", 3)))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("a", 3)]
    assert normalize_folder_names(table.superseded(), table) == ["version=2"]


def test_superseded_lists_exactly_the_unreferenced_folders(table, rows):
    table.append(rows(("a", 1), ("b", 2)))
    table.replace_partitions(rows(("a", 3)))
    table.replace_partitions(rows(("a", 4)))
    assert normalize_folder_names(table.superseded(), table) == [
        "version=1/part=a",
        "version=2",
    ]


def test_write_based_on_stale_version_is_rejected(table, rows):
    table.append(rows(("a", 1)))
    with pytest.raises(ConcurrentWriteError):
        table.append(rows(("a", 2)), based_on=0)
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_insert_leaves_existing_facts_unchanged_including_nulls(spark, warehouse):
    table = warehouse.facts
    table.adopt(facts(spark, [make_fact_row(hour(0), NAN)]))
    batch_df = facts(
        spark,
        [
            make_fact_row(hour(0), 1, -0.0),
            make_fact_row(hour(1), 3),
            make_fact_row(hour(1), 2),
        ],
    )
    assert collect_sorted_tuples(table.insert(batch_df).rows, "ts", TEMPERATURE) == [
        (hour(1), 2)
    ]
    assert table.insert(batch_df).rows.isEmpty()
    assert collect_sorted_tuples(table.read(), "ts", TEMPERATURE) == [
        (hour(0), None),
        (hour(1), 2),
    ]


def test_null_key_and_unrouted_rows_are_quarantined_once(spark, warehouse):
    unrouted_ts = datetime(2019, 12, 31, 23, 59, 59)
    batch_df = facts(
        spark,
        [
            make_fact_row(None),
            make_fact_row(START, lat=INF),
            make_fact_row(unrouted_ts),
            make_fact_row(START),
        ],
    )
    assert [warehouse.facts.insert(batch_df).rejected_count for _ in range(2)] == [3, 3]
    assert collect_sorted_tuples(warehouse.facts.read(), *FACT_KEY) == [(START, 0, 100)]
    reasons = collect_sorted_tuples(warehouse.facts.rejected(), "ts", "reason")
    assert reasons == [
        (None, "null_key"),
        (unrouted_ts, "unrouted"),
        (START, "null_key"),
    ]


def test_second_adopt_is_a_no_op(spark, warehouse):
    warehouse.facts.adopt(facts(spark, [make_fact_row(START)]))
    warehouse.facts.adopt(facts(spark, [make_fact_row(hour(1))]))
    assert collect_sorted_tuples(warehouse.facts.read(), "ts") == [(START,)]


def test_range_read_prunes_day_partitions(spark, warehouse):
    timestamps = [datetime(year, 6, 1) for year in (1980, 1990, 2000, 2010)]
    warehouse.facts.adopt(
        facts(
            spark, [make_fact_row(ts, lat=lat) for ts in timestamps for lat in (0, 5)]
        )
    )
    result_df = warehouse.facts.read_between(
        timestamps[1], timestamps[2], Box(0, 1, 100, 100)
    )
    assert collect_sorted_tuples(result_df, "ts", "lat") == [(timestamps[1], 0)]
    assert sorted(Path(file).parts[-3:-1] for file in result_df.inputFiles()) == [
        ("storage_range=1988_1995", "day=1990-06-01"),
        ("storage_range=1996_2003", "day=2000-06-01"),
    ]


def test_compaction_merges_files_and_keeps_rows(spark, warehouse):
    table = warehouse.facts
    table.adopt(
        facts(spark, [make_fact_row(datetime(2001, 1, 1)), make_fact_row(START)])
    )
    for i in range(1, 4):
        table.insert(facts(spark, [make_fact_row(hour(i), **{PRESSURE: i})]))
    rows_before = collect_sorted_tuples(table.read(also=["outcome"]))
    table.compact([date(2020, 9, 1)])
    assert collect_sorted_tuples(table.read(also=["outcome"])) == rows_before
    assert len(table.read().inputFiles()) == 2


def test_warehouse_discovers_partition_columns(warehouse, rows):
    table = warehouse.table("streams/job/parts", SCHEMA, ["part"])
    table.append(rows(("a", 1), ("b", 2)))
    table.replace_partitions(rows(("a", 3)))
    assert collect_sorted_tuples(warehouse.read("streams/job/parts"), "part", "x") == [
        ("a", 3),
        ("b", 2),
    ]
    assert normalize_folder_names(warehouse.superseded(), table) == ["version=1/part=a"]


def test_removing_superseded_folders_preserves_warehouse_data(
    spark, warehouse, tmp_path
):
    warehouse.facts.adopt(
        facts(spark, [make_fact_row(datetime(2001, 1, 1)), make_fact_row(START)])
    )
    warehouse.facts.insert(facts(spark, [make_fact_row(hour(1))]))
    warehouse.facts.compact([date(2020, 9, 1)])
    superseded = {
        row.folder for row in superseded_folders(spark, warehouse.root).collect()
    }

    def ignore_superseded(parent: str, names: list[str]) -> list[str]:
        return [name for name in names if f"file:{parent}/{name}" in superseded]

    vacuumed_root = shutil.copytree(
        warehouse.root, tmp_path / "trimmed", ignore=ignore_superseded
    )
    assert len(superseded) == 2
    assert collect_sorted_tuples(
        Warehouse(spark, vacuumed_root).facts.read()
    ) == collect_sorted_tuples(warehouse.facts.read())


def test_log_appends_and_publish_overwrites(warehouse, rows):
    for run in (1, 2):
        warehouse.log("notes", rows(("a", run)), run_id=f"run {run}")
        warehouse.publish("products/latest", rows(("a", run)), ["part"])
    assert collect_sorted_tuples(warehouse.read("logs/notes"), "run_id", "x") == [
        ("run 1", 1),
        ("run 2", 2),
    ]
    assert collect_sorted_tuples(warehouse.read("products/latest"), "part", "x") == [
        ("a", 2)
    ]
    with pytest.raises(FileNotFoundError):
        warehouse.read("logs/unheard_of")


def test_only_one_concurrent_writer_commits(spark, table, rows, monkeypatch):
    other_writer = VersionedTable(spark, table.path, SCHEMA, ["part"])
    original_put_once = Folder.put_once

    def put_after_concurrent_commit(folder, name, text):
        monkeypatch.undo()
        other_writer.append(rows(("a", 2)))
        return original_put_once(folder, name, text)

    monkeypatch.setattr(Folder, "put_once", put_after_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        table.append(rows(("a", 1)))
    table.append(rows(("b", 3)))
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(other_writer.read())
        == [("a", 2), ("b", 3)]
    )


def test_read_after_many_commits_needs_no_listing_and_few_existence_checks(
    spark, table, rows, tmp_path, monkeypatch
):
    table.append(rows(("a", 1)))
    commits_dir = tmp_path / "a table" / "_commits"
    first_commit = (commits_dir / "1" / "text").read_text()
    for version in range(2, 3001):
        (commits_dir / str(version)).mkdir()
        (commits_dir / str(version) / "text").write_text(
            first_commit.replace(": 1,", f": {version},", 1)
        )
    existence_checks = []
    original_holds = Folder.holds
    monkeypatch.setattr(
        Folder,
        "holds",
        lambda *args: existence_checks.append(args) or original_holds(*args),
    )
    monkeypatch.delattr(Folder, "glob")
    reader = VersionedTable(spark, table.path, SCHEMA, ["part"])
    assert (reader.version(), collect_sorted_tuples(reader.read(part=["a"]))) == (
        3000,
        [("a", 1)],
    )
    assert len(existence_checks) < 30


def test_failed_insert_reports_its_rows_on_retry(spark, warehouse, monkeypatch):
    batch_df = facts(spark, [make_fact_row(None), make_fact_row(START)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.facts._rejected, "append", Mock(side_effect=OSError))
        warehouse.facts.insert(batch_df)
    result = warehouse.facts.insert(batch_df)
    assert (result.rows.count(), result.rejected_count) == (1, 1)


def test_quarantine_keeps_latest_batch_per_source(warehouse, rows):
    for source, records in [
        ("a/b", [("a", 1)]),
        ("a b", [("b", 2)]),
        ("a/b", [("a", 1)]),
    ]:
        assert (
            collect_sorted_tuples(warehouse.quarantine("parts", rows(*records), source))
            == records
        )
    assert collect_sorted_tuples(warehouse.read("quarantine/parts"), "x") == [
        (1,),
        (2,),
    ]
    warehouse.quarantine("parts", rows(), "a/b")
    assert collect_sorted_tuples(warehouse.read("quarantine/parts"), "x") == [(2,)]
