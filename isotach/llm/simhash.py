"""Detect near-duplicate documents with SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within a Hamming distance if and only if their Hamming balls of half that
radius intersect. Each distinct fingerprint is therefore exploded into the variants in its
half-radius ball, and one shuffle on the variant co-locates all close pairs. The number of
fingerprints per variant is bounded by the ball size (65 for distance 2), regardless of the corpus.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.literals import format_literals
from isotach.llm.rows import (
    document_key,
    skew_aware_left_join,
    filter_by_document_key,
    utf8,
)
from isotach.operators.components import connected_components, relabel
from isotach.workspace import (
    SHUFFLE_CLEANUP_CONF,
    MaterializedFrame,
    session_settings,
    materialize,
)

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
LINKS_PER_TASK = 10_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's signed 64-bit SimHash by a per-bit majority vote over its shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with too few words forms a
    single shingle, a text with no words has fingerprint zero, and tied bits are set to zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bits = np.unpackbits(np.fromiter(digests, ">u8").view(np.uint8)).reshape(-1, 64)
    return int(
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).view(">i8")[0]
    )


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges ``a``-``b`` connecting distinct ``fingerprint`` values within ``max_distance``.

    Fingerprints that share a variant are linked to one hub instead of pairwise, which gives the
    same connected components. An odd distance splits into unequal radii, so the hub must be
    within the smaller radius of the variant.
    """
    masks = [
        int(np.uint64(sum(1 << bit for bit in flipped_bits)).view(np.int64))
        for num_flips in range((max_distance + 1) // 2 + 1)
        for flipped_bits in combinations(range(64), num_flips)
    ]
    variants = fingerprints.selectExpr(
        "fingerprint AS a", f"explode(array({format_literals(masks)})) AS mask"
    )
    variants = variants.selectExpr("a ^ mask AS variant", "mask")
    variants = variants.repartition("variant").withColumn("a", F.expr("variant ^ mask"))
    hub = F.min(F.when(F.bit_count("mask") <= max_distance // 2, F.col("a")))
    candidate_pairs = variants.select(
        "a", hub.over(Window.partitionBy("variant")).alias("b")
    )
    return (
        candidate_pairs.filter("a != b")
        .distinct()
        .filter(f"bit_count(a ^ b) <= {max_distance}")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    A component contains all documents transitively connected by close fingerprints. Its id is its
    smallest ``doc_id`` and its size is its row count. Null and empty texts have fingerprint zero
    and are linked like any other. Duplicate rows are preserved. ``component_id`` is null only if
    every id in the component is null.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "identity.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns.

    If several rows share that id, one row is kept for each distinct text.
    """
    duplicates = _assign_components(docs, shingle_words, max_distance).filter(
        "component_size > 1"
    )
    duplicate_keys = materialize(
        duplicates.selectExpr(
            "identity", "identity.doc_id <=> component_id AS stays"
        ).distinct(),
        "near-duplicates",
    )
    canonical_docs = filter_by_document_key(
        docs,
        MaterializedFrame(duplicate_keys.rows.filter("stays"), duplicate_keys.count),
    )
    return filter_by_document_key(docs, duplicate_keys, negate=True).union(
        canonical_docs.dropDuplicates(["doc_id", "text"])
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    doc_fingerprints = materialize(
        docs.select(
            document_key(docs).alias("identity"),
            compute_fingerprints(utf8("text")).alias("fingerprint"),
        ),
        "fingerprints",
    ).rows
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("identity.doc_id").alias("first_id"), F.count("*").alias("copies")
        ),
        "distinct-fingerprints",
    )
    with session_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        labels = connected_components(
            find_near_duplicate_links(distinct_fingerprints.rows, max_distance),
            LINKS_PER_TASK,
        )
    singletons = distinct_fingerprints.rows.withColumn(
        "component", F.col("fingerprint")
    )
    labelled = relabel(singletons, "component", labels)
    components = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("component_size")
    )
    duplicate_components = materialize(
        components.filter("component_size > 1"), "components"
    )
    assignments = skew_aware_left_join(
        labelled, duplicate_components, "component", "component_size"
    ).filter("component_size > 1")
    assignments = materialize(assignments, "components")
    for intermediate in (distinct_fingerprints, labels, duplicate_components):
        intermediate.free()
    return skew_aware_left_join(
        doc_fingerprints, assignments, "fingerprint", "copies"
    ).select(
        "identity",
        "fingerprint",
        F.coalesce("component_id", "identity.doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )
