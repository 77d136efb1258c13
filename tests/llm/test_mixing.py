"""Test that source mixing is earliest-deadline-first and stays within one block of its weights."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from isotach.llm.mixing import (
    compute_capped_weights,
    mix_sources,
    build_period_schedule,
    schedule_sources,
)
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, uses_python_udf


def make_corpus_df(spark, source_sizes: dict):
    sources = Counter(source_sizes).elements()
    return make_documents_df(
        spark, [(n, "text", "en", source) for n, source in enumerate(sources)]
    )


def test_slots_match_sequential_schedule(spark):
    weights = {"a": 12, "b": 1, "c": 1, "d": 1, "e": 2}
    docs_df = make_corpus_df(
        spark, {"a": 100, "b": 9, "c": 30, "d": 30, "e": 30, "unweighted": 3}
    )
    schedule_df = schedule_sources(docs_df, {**weights, "absent": 5}, block_size=2)
    assert not uses_python_udf(schedule_df)
    rows = schedule_df.collect()
    assert sorted(row.doc_id for row in rows) == list(range(202))

    shares = {source: Fraction(weight, 17) for source, weight in weights.items()}
    block_counts, expected = Counter(), []
    while block_counts["a"] <= 50 and block_counts["b"] <= 5:
        assert all(
            abs(block_counts[name] - share * len(expected)) < 1
            for name, share in shares.items()
        )
        released = [
            name
            for name in shares
            if block_counts[name] // shares[name] <= len(expected)
        ]
        expected.append(
            min(
                released,
                key=lambda name: math.ceil((block_counts[name] + 1) / shares[name]),
            )
        )
        block_counts[expected[-1]] += 1
    mixed_rows = [row for row in rows if row.in_mix]
    assert sorted({(row.slot, row.source) for row in mixed_rows}) == list(
        enumerate(expected[:-1])
    )
    assert all(row.release <= row.slot < row.deadline for row in mixed_rows)
    assert len({row.position for row in mixed_rows}) == len(mixed_rows)


def test_small_source_is_upsampled_to_epoch_limit(spark):
    docs_df = make_corpus_df(spark, {"large": 60, None: 2, "unnamed": 1})
    mixed_rows = mix_sources(
        docs_df, {"large": 0.75, None: 0.25}, block_size=1, epochs=2
    ).collect()
    assert mixed_rows[0].__fields__ == docs_df.columns
    assert Counter(row.doc_id for row in mixed_rows if row.source != "large") == {
        60: 2,
        61: 2,
        62: 2,
    }
    assert [row.source == "large" for row in mixed_rows[:24]] == [
        True,
        True,
        False,
        True,
    ] * 6


def test_supports_weighting_by_character_count(spark):
    rows = [(n, "x" * (30 + n % 20), "en", "long") for n in range(40)]
    rows += [(n, "x" * (n % 8) or None, "en", "short") for n in range(40, 640)]
    docs_df = make_documents_df(spark, rows)
    size_col = F.length("text")
    assert compute_capped_weights(docs_df, size=size_col) == {
        "long": 1580,
        "short": 2175,
    }
    char_counts = Counter()
    for row in mix_sources(
        docs_df, {"long": 1, "short": 1}, block_size=20, size=size_col
    ).collect():
        char_counts[row.source] += len(row.text or "x")
        assert abs(char_counts["long"] - char_counts["short"]) < 20 + 50
    assert char_counts["long"] == 1580


def test_only_dominant_source_is_capped(spark):
    source_sizes = {"hot": 70, "a": 10, "b": 10, "c": 9, None: 1}
    assert compute_capped_weights(make_corpus_df(spark, source_sizes)) == {
        **source_sizes,
        "hot": 40,
    }


def test_uncapped_sources_keep_all_rows_in_large_corpus(spark):
    source_expr = "CASE WHEN id < 15 THEN NULL WHEN id < 234 THEN 'small' ELSE string(id % 20) END"
    docs_df = spark.range(200_015).selectExpr(
        "id AS doc_id", f"{source_expr} AS source"
    )
    schedule_df = schedule_sources(docs_df, compute_capped_weights(docs_df))
    on_time_df = schedule_df.filter("in_mix AND release <= slot AND slot < deadline")
    assert on_time_df.select("position").distinct().count() == 200_015


@pytest.mark.parametrize(
    "quotas",
    [
        [1, 7001, 0, 13, 2999, 500, 500],
        [3, *range(90, 130)],
        [2500],
        [1, 1, 2, 3, 5, 8, 13, 9001, 20_011],
        list(range(120)),
    ],
)
def test_partitioned_period_schedule_matches_sequential_schedule(spark, quotas):
    period = sum(quotas)
    block_counts = Counter()
    expected = []
    for slot in range(period):
        released = [
            n
            for n, quota in enumerate(quotas)
            if block_counts[n] * period < (slot + 1) * quota
        ]
        source_index = min(
            released, key=lambda n: -(-(block_counts[n] + 1) * period // quotas[n])
        )
        expected.append((slot, source_index, block_counts[source_index]))
        block_counts[source_index] += 1
    assert (
        collect_sorted_tuples(
            build_period_schedule(spark, quotas), "offset", "lane", "turn"
        )
        == expected
    )


def test_long_tail_sources_have_individual_weights_and_deadlines(spark):
    source_sizes = {"hot": 12_500, None: 1} | {f"s{n}": 1 + n % 24 for n in range(2000)}
    cap = math.ceil(2 * sum(source_sizes.values()) / len(source_sizes))
    docs_df = make_corpus_df(spark, source_sizes)
    mixed_rows = (
        schedule_sources(docs_df, compute_capped_weights(docs_df), block_size=1)
        .filter("in_mix")
        .collect()
    )
    source_counts = Counter(row.source for row in mixed_rows)
    block_counts = Counter()
    assert source_counts["hot"] == cap
    assert source_counts == {**source_sizes, "hot": cap}
    for slot, row in enumerate(sorted(mixed_rows, key=lambda row: row.position)):
        share = Fraction(source_counts[row.source], len(mixed_rows))
        block = block_counts[row.source]
        assert (row.release, row.deadline) == (
            block // share,
            math.ceil((block + 1) / share),
        )
        assert row.release <= row.slot == slot < row.deadline
        block_counts[row.source] += 1


def test_mix_preserves_edge_case_rows(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assert collect_sorted_tuples(
        mix_sources(docs_df, compute_capped_weights(docs_df), block_size=1)
    ) == collect_sorted_tuples(docs_df)


@pytest.mark.parametrize("weight", [-1, math.nan, 1e-9])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError):
        schedule_sources(make_corpus_df(spark, {"a": 1, "b": 1}), {"a": 1, "b": weight})
