"""Tests for SimHash near-duplicate detection against an all-pairs comparison."""

from __future__ import annotations

import random

import pytest

from isotach.llm.rows import bounded_sample, skew_aware_left_join
from isotach.llm.simhash import (
    find_near_duplicate_links,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from isotach.workspace import MaterializedFrame
from tests.builders import make_dataframe, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [
        generate_text(n % 4, 900) + " edit" * (n // 8) + f" {n // 4}" for n in range(40)
    ]
    texts += [
        texts[0].upper(),
        None,
        "",
        "one",
        "One\ttwo",
        "one two",
        "É a b",
        "é a b",
    ]
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in enumerate(texts)
    }
    actual = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    expected = brute_force.find_connected_components(fingerprints, 2)
    assert {row.doc_id: row.component_id for row in actual} == expected
    assert len(set(expected.values())) < len(set(fingerprints.values()))


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_form_connected_components_within_hamming_distance(spark, distance):
    rng, fingerprints = random.Random(distance), [0]
    for _ in range(80):
        fingerprints.append(
            fingerprints[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed_df = make_dataframe(
        spark, "fingerprint bigint", [(value - 2**63,) for value in set(fingerprints)]
    )
    components = {value: value for value in fingerprints}
    for edge in find_near_duplicate_links(signed_df, distance).collect():
        low, high = sorted(components[vertex + 2**63] for vertex in edge)
        components = {
            value: low if label == high else label
            for value, label in components.items()
        }
    assert components == brute_force.find_connected_components(
        {value: value for value in fingerprints}, distance
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    docs_df = make_documents_df(
        spark, EDGE_CASE_ROWS + [(n, generate_text(1, 50)) for n in range(1, 30)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_tuples(deduplicated_df, "doc_id")] == [
        None,
        -7,
        1,
        900,
        903,
        905,
        905,
        2**62,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_skew_aware_join_preserves_rows_when_lookup_exceeds_broadcast_limit(spark):
    join_keys = [None, 9, 1, 2, 3] + [0] * 20
    lookup_df = make_dataframe(
        spark, "key int, demand int", [(0, 20), (1, 1), (2, 1), (3, 1)]
    )
    joined_df = skew_aware_left_join(
        make_dataframe(spark, "key int", zip(join_keys)),
        MaterializedFrame(lookup_df, 4),
        "key",
        "demand",
        2,
    )
    assert collect_sorted_tuples(joined_df) == [
        (None, None),
        *[(0, 20)] * 20,
        (1, 1),
        (2, 1),
        (3, 1),
        (9, None),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(1000).selectExpr("id % 100 AS key")
    samples = [
        collect_sorted_tuples(bounded_sample(df.repartition(n), df.key, 10))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(set(samples[0])) == len(samples[0]) == 10
