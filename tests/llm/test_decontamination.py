"""Test that injected benchmark items are detected at any offset and clean documents are kept."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from isotach.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    explode_hamming_blocks,
    compute_window_fingerprints,
)
from isotach.llm.tables import BENCHMARK
from tests.builders import make_dataframe, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    uses_python_udf,
)

ITEM_LENGTHS = [5, 6, 9, 14, 23, 37, 59, 90, 300]
BENCHMARK_ITEMS = [generate_text(1000 + length, length) for length in ITEM_LENGTHS] + [
    "la di da " * 9
]


def compute_max_similarity(text: str, item: str) -> float:
    """Return the highest weighted Jaccard similarity of the item to any passage of equal length."""

    def compute_shingle_weights(words: list[str]) -> Counter:
        shingles = Counter(" ".join(words[n : n + 5]) for n in range(len(words) - 4))
        return Counter(
            {shingle: count * len(shingle) for shingle, count in shingles.items()}
        )

    words, item_words = (
        re.findall("[a-z0-9]+", value.lower()) for value in (text, item)
    )
    passage_weights = (
        compute_shingle_weights(words[n : n + len(item_words)])
        for n in range(len(words) - len(item_words) + 1)
    )
    item_weights = compute_shingle_weights(item_words)
    return max(
        (
            (weights & item_weights).total() / (weights | item_weights).total()
            for weights in passage_weights
        ),
        default=0,
    )


def test_leaks_match_brute_force(spark):
    texts = [
        f"{generate_text(n, n)} {x.upper()}### {generate_text(n, n % 2)}"
        for x in BENCHMARK_ITEMS
        for n in range(21)
    ]
    for item in BENCHMARK_ITEMS[5:]:
        words = item.split()
        for position in (0, 7, len(words) // 2, len(words) - 1):
            texts.append(
                " ".join(
                    [
                        generate_text(position, 9),
                        *words[:position],
                        "edit",
                        *words[position + 1 :],
                    ]
                )
            )
        texts.append(" ".join([generate_text(1, 400), *words[: len(words) // 2]]))
    scores = {
        (doc_id, item_id): compute_max_similarity(text, item)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
        if set(item.lower().split()[1:4]) <= set(text.lower().split())
    }
    benchmark_df = make_dataframe(spark, BENCHMARK.schema, enumerate(BENCHMARK_ITEMS))
    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    ).collect()
    expected = {pair: score for pair, score in scores.items() if score >= 0.8}
    assert {
        (row.doc_id, row.item_id): row.similarity for row in leaks
    } == pytest.approx(expected)
    assert all(
        row.first_word == row.doc_id % 21 for row in leaks if row.similarity == 1
    )
    assert min(expected.values()) < 0.9


def test_detects_near_duplicates_at_any_edit_position(spark):
    # Synthetic edits: substitution, insertion, deletion and rotation.
    items, variants = [
        generate_text(2000 + length, length) for length in range(37, 49)
    ], []
    for item_id, item in enumerate(items):
        words = item.split()
        for position in range(len(words)):
            head, tail = words[:position], words[position:]
            edits = (
                [*head, "x", *tail[1:]],
                [*head, "x", *tail],
                head + tail[1:],
                tail + head,
            )
            variants += [
                (
                    item_id,
                    " ".join([generate_text(position, 9), *x, generate_text(1, 6)]),
                )
                for x in edits
            ]
    scores = {
        (n, x): compute_max_similarity(text, items[x])
        for n, (x, text) in enumerate(variants)
    }
    expected = {pair: score for pair, score in scores.items() if score >= 0.8}
    docs_df = make_documents_df(spark, enumerate(text for _, text in variants))
    leaks = find_leaks(
        docs_df, make_dataframe(spark, BENCHMARK.schema, enumerate(items))
    ).collect()
    assert len(leaks) == len(expected) == 952
    assert {
        (row.doc_id, row.item_id): row.similarity for row in leaks
    } == pytest.approx(expected)


def test_window_fingerprints_match_reference_simhash(spark):
    rng = random.Random(1)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(70)]
    windows_df = spark.range(1, 62).selectExpr(
        "int(id) AS width",
        "3 AS start",
        f"array({', '.join(map(str, hashes))}) AS hashes",
    )
    fingerprints_df = compute_window_fingerprints(windows_df, 61, "width")
    assert not uses_python_udf(fingerprints_df)
    for width, fingerprint in fingerprints_df.collect():
        assert fingerprint % 2**64 == brute_force.compute_simhash(hashes[3 : 3 + width])


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_fingerprints_within_hamming_radius_share_a_block(spark, radius):
    rng = random.Random(radius)
    flip_masks = [0] + [
        sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(300)
    ]
    rows = [(row_id, 1, mask - 2**63) for row_id, mask in enumerate(flip_masks)]
    blocks_df = explode_hamming_blocks(
        make_dataframe(spark, "n int, span int, fingerprint bigint", rows), radius
    )
    block_rows = collect_sorted_tuples(blocks_df, "n", "block")
    reference_blocks = {block for row_id, block in block_rows if row_id == 0}
    assert len(
        {row_id for row_id, block in block_rows if block in reference_blocks}
    ) == len(flip_masks)


def test_handles_edge_case_documents_and_items(spark):
    items = [
        (None, BENCHMARK_ITEMS[3]),
        (2, BENCHMARK_ITEMS[4]),
        (1, BENCHMARK_ITEMS[4]),
        (3, None),
        (4, ""),
        (5, "Yes, sir"),
    ]
    contaminated_rows = [
        (None, BENCHMARK_ITEMS[4]),
        (905, BENCHMARK_ITEMS[3]),
        (6, "yes sir"),
        (6, "yes sir"),
    ]
    clean_rows = [*EDGE_CASE_ROWS, (7, "yes sir that is so and more")]
    docs_df = make_documents_df(spark, clean_rows + contaminated_rows)
    benchmark_df = make_dataframe(spark, BENCHMARK.schema, items)
    flags = collect_sorted_tuples(
        flag_contaminated(docs_df, benchmark_df), "contaminated", "doc_id", "item_id"
    )
    assert flags[len(clean_rows) - 1][0] is False
    assert flags[len(clean_rows) :] == [
        (True, None, 1),
        (True, 6, 5),
        (True, 6, 5),
        (True, 905, None),
    ]
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_tuples(make_documents_df(spark, clean_rows))


def test_empty_benchmark_drops_no_documents(spark):
    clean_df = drop_contaminated(
        make_documents_df(spark, EDGE_CASE_ROWS),
        make_dataframe(spark, BENCHMARK.schema, []),
    )
    assert clean_df.count() == len(EDGE_CASE_ROWS)
