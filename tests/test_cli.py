"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from isotach import cli
from isotach.model import Box, FileMonth
from isotach.sources.tables import WEATHER_FACTS


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_job_parameters_are_parsed_as_typed_options():
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        ["fact_range_read", "data", "--start", "2001-02-03T04:00", "--box=-5,5,10,20"]
    )
    assert (args.start, args.box) == (datetime(2001, 2, 3, 4), Box(-5, 5, 10, 20))
    assert parse_args(["stage_month", "data", "--month", "2021-01"]).month == FileMonth(
        2021, 1
    )


@pytest.mark.parametrize(
    "argv", [["stage_month", "data", "--month", "2021-13"], ["no_such_job"]]
)
def test_invalid_arguments_exit_with_usage_error(argv):
    with pytest.raises(SystemExit, match="2"):
        cli.main(argv)


def test_help_and_catalogue_list_every_job():
    usage = cli.build_parser().format_help()
    catalogue = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    for name, job in cli.jobs().items():
        summary = job.__doc__.splitlines()[0].replace("``", "`")
        assert name in usage and f"| `{name}` | {summary}" in catalogue
    assert "warehouse_with_facts" not in usage


def test_result_is_printed_or_saved(spark, data_dirs, tmp_path, capsys):
    command = ["fact_quality_gates", data_dirs["sf0.01"], "--enforce"]
    assert cli.main(command) == 0 and "max_lat" in capsys.readouterr().out
    assert cli.main([*command, "--save", str(tmp_path / "report")]) == 0
    assert spark.read.parquet(str(tmp_path / "report")).count() == 5


def test_fact_job_accepts_warehouse_as_input(spark, data_dirs, warehouse):
    warehouse.facts.adopt(WEATHER_FACTS.read(spark, data_dirs["sf0.01"]))
    assert cli.main(["fact_quality_gates", warehouse.root, "--enforce"]) == 0


@pytest.mark.parametrize(
    ("job", "message"),
    [("fact_quality_gates", "row_count"), ("monthly_load", "2020/10/main.nc")],
)
def test_failed_gate_or_load_returns_nonzero_exit_code(data_dirs, capsys, job, message):
    assert cli.main([job, data_dirs["empty"], "--enforce"]) == 1
    assert message in capsys.readouterr().err
