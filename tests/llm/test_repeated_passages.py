"""Tests for suffix arrays and repeated passage removal against brute-force references."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isotach.llm.repeated_passages import remove_repeated_passages
from isotach.llm.suffix_arrays import (
    build_lcp_array,
    find_min_owners,
    build_suffix_array,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

TEXT_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), max_size=60
).map(b"".join)
hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@given(TEXT_STRATEGY, st.integers(1, 50))
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    prefixes = [text[start : start + limit] for start in suffix_array]
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert (
        build_lcp_array(np.frombuffer(text, np.uint8), suffix_array, limit).tolist()
        == expected
    )


@hypothesis_settings
@given(TEXT_STRATEGY, st.integers(1, 12), st.integers(20, 80))
def test_finds_min_owner_of_each_substring_across_shards(text, length, shard_bytes):
    starts = np.arange(0, len(text) - length + 1, 2)
    owners, min_owners = starts * 7 % 11, {}
    for owner, start in sorted(zip(owners, starts)):
        min_owners.setdefault(text[start : start + length], owner)
    actual = find_min_owners(
        np.frombuffer(text, np.uint8), starts, owners, length, shard_bytes
    )
    assert actual.tolist() == [
        min_owners[text[start : start + length]] for start in starts
    ]


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (50, {}),
        (50, {"bucket_bytes": 30_000, "shard_bytes": 500, "crowded": 8}),
        (7, {"bucket_bytes": 100_000, "crowded": 300}),
    ],
)
def test_removed_passages_match_brute_force(spark, length, sizes):
    rng = random.Random(8)
    shared_text = generate_text(0, 150) + "é😀" * 30

    def sample_excerpt() -> str:
        start = rng.randrange(len(shared_text))
        return shared_text[start : start + rng.choice([30, 49, 50, 51, 200])]

    rows = [
        (n, sample_excerpt() + generate_text(n, n % 3) + sample_excerpt())
        for n in range(150)
    ]
    rows += [
        (150, "y" * 49),
        (151, "y" * 50),
        (152, "y" * 50),
        (153, "y" * 51),
        (154, "x" * 60),
    ]
    rows += [row[:2] for row in EDGE_CASE_ROWS] + [
        (1000, EDGE_CASE_ROWS[4][1]),
        (1001, EDGE_CASE_ROWS[8][1][9:]),
    ]
    deduplicated_rows = remove_repeated_passages(
        make_documents_df(spark, rows), length, **sizes
    ).collect()
    actual = [(*row[:3], list(map(tuple, row.removed))) for row in deduplicated_rows]
    assert sorted(actual, key=str) == sorted(
        brute_force.cut_repeats(rows, length), key=str
    )


def test_texts_below_min_passage_length_are_unchanged(spark):
    result_df = remove_repeated_passages(
        make_documents_df(spark, [(1, "same"), (2, "same"), (3, None)])
    )
    assert sorted(row.kept for row in result_df.collect()) == [b"", b"same", b"same"]
