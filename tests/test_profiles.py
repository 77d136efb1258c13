"""Check that approximate profiles stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from isotach.model import CELL_KEY, MEASURES, POINT_KEY, TEMPERATURE
from isotach.operators.readings import filter_valid_readings
from isotach.quality import profiles
from isotach.sources.tables import STAGED_READINGS, WEATHER_FACTS
from tests.builders import START, make_deliveries_df, collect_sorted_tuples


@pytest.mark.parametrize("data", ["sf0.1", "awkward", "empty"])
def test_quantile_rank_error_is_within_half_a_percent(spark, data_dirs, data):
    facts_df = WEATHER_FACTS.read(spark, data_dirs[data])
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(
            profiles.estimate_measure_quantiles(facts_df.repartition(5))
        )
    }
    facts_pdf = facts_df.toArrow().to_pandas()
    for period, group in [("all", facts_pdf), *facts_pdf.groupby(facts_pdf.ts.dt.year)]:
        for measure in MEASURES:
            values = group[measure].to_numpy()
            values = values[np.isfinite(values)]
            for q in profiles.QUANTILE_PROBABILITIES if len(values) else ():
                n, estimate = actual.pop((measure, str(period), q))
                assert n == len(values) and estimate in values
                assert np.sum(values < estimate) <= (q + 0.005) * n + 1
                assert np.sum(values <= estimate) >= (q - 0.005) * n - 1
    assert not actual


@pytest.mark.parametrize("data", ["sf0.1", "awkward", "empty"])
def test_distinct_counts_are_within_five_percent(spark, data_dirs, data):
    staged_df = STAGED_READINGS.read(spark, data_dirs[data])
    valid_pdf = filter_valid_readings(staged_df).toArrow().to_pandas()
    expected = sorted(
        (
            name,
            period,
            len(group),
            len(group.drop_duplicates([*CELL_KEY])),
            len(group.drop_duplicates([*POINT_KEY])),
        )
        for periods in (
            valid_pdf.time0.dt.date.astype(str),
            np.full(len(valid_pdf), "all"),
        )
        for (name, period), group in valid_pdf.groupby(["var_name", periods])
    )
    actual = collect_sorted_tuples(profiles.estimate_distinct_cells(staged_df))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=0.05, abs=2) for row in expected
    ]


def test_duplicate_rows_do_not_change_distinct_estimates(spark, data_dirs):
    staged_df = STAGED_READINGS.read(spark, data_dirs["sf0.1"])
    baseline, with_duplicates = (
        collect_sorted_tuples(profiles.estimate_distinct_cells(df).drop("row_count"))
        for df in (staged_df.coalesce(1), staged_df.union(staged_df).repartition(7))
    )
    assert baseline == with_duplicates


def test_heavy_hitter_threshold_includes_exactly_five_percent(spark):
    lons = [0] * 5 + [1] * 4 + list(range(2, 93))
    staged_df = make_deliveries_df(
        spark, [(TEMPERATURE, 0, lon, START, None, START) for lon in lons]
    )
    assert collect_sorted_tuples(profiles.find_heavy_hitter_points(staged_df)) == [
        (TEMPERATURE, 0, 0, 5, 100)
    ]
