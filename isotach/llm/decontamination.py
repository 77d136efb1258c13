"""Detect benchmark contamination in documents using only DataFrame functions.

1. Compute a SimHash for sliding windows over each document. Windows are small enough to fit
   between the edits in a near-duplicate of a benchmark item.
2. Split each fingerprint into ``radius + 1`` bit blocks. Two fingerprints within the Hamming radius
   share at least one block, so an equi-join on blocks finds every such pair (multi-index hashing).
3. Each candidate match implies a start offset for the item. Verify it by comparing the item with
   nearby passages of the same length, using the weighted Jaccard similarity of their shingles.

One window size per item length would require hundreds of windows per word. Instead, sizes are
geometrically spaced and windows advance by a stride. Items are indexed at every offset within a
stride, so at least one window matches wherever the copy starts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.functions.literals import format_literals
from isotach.llm.rows import MAX_LOOKUP_ROWS, document_key, filter_by_document_key
from isotach.workspace import MaterializedFrame, materialize

WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
MAX_ITEM_BYTES = 16 << 20

# For each span, any run of that many consecutive shingles contains a complete window.
WINDOW_SPANS = (1, 2, 3, 4, 6, 8, 10, 13, 16, 20, 26, 32, 40, 52, 64, 80)
_STRIDE_SQL = "int((span + 3) div 4)"
_WIDTH_SQL = f"span - {_STRIDE_SQL} + 1"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings: shingle length, Hamming radius and minimum similarity."""

    shingle_words: int = 5
    radius: int = 3
    min_similarity: float = 0.8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the best-matching passage for each benchmark item found in each document.

    The output columns are ``doc_id``, ``item_id``, ``similarity`` and ``first_word``.

    Text is tokenized into lowercase alphanumeric words, so punctuation is ignored. Verbatim
    copies are always found. Null and empty texts never match, and an item shorter than a shingle
    matches only a document of exactly those words. Duplicate documents count once, and items with
    identical words are deduplicated to their smallest id. Ties go to the earliest passage.
    """
    leaks_df = _find_verified_leaks(docs, benchmark, config)
    return leaks_df.select("identity.doc_id", "item_id", "similarity", "first_word")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items``, closest item and similarity.

    Rows with null or duplicate ids are evaluated on their own text. See :func:`find_leaks`.
    """
    leak_summary_df = (
        _find_verified_leaks(docs, benchmark, config)
        .groupBy("identity")
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias(
                "item_id"
            ),
            F.max("similarity").alias("similarity"),
        )
    )
    lookup_df = materialize(leak_summary_df, "leaks").for_lookup(MAX_LOOKUP_ROWS)
    return (
        docs.select(document_key(docs).alias("identity"))
        .join(lookup_df, "identity", "left")
        .selectExpr(
            "identity.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "item_id",
            "coalesce(similarity, 0) AS similarity",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` finds a match, preserving all columns."""
    contaminated_keys_df = _find_verified_leaks(docs, benchmark, config).select(
        "identity"
    )
    return filter_by_document_key(
        docs, materialize(contaminated_keys_df, "leaks"), negate=True
    )


def compute_window_fingerprints(
    windows_df: DataFrame, max_width: int, *passthrough_columns: str
) -> DataFrame:
    """Return ``passthrough_columns`` and the SimHash of ``hashes[start:start + width]``.

    A tree of bitwise full adders counts all 64 bit positions in parallel. It has 2**k - 1 inputs,
    so the count's most significant bit is the majority vote. Inputs beyond the window are padded
    with alternating all-zero and all-one values, which preserves the majority and resolves ties
    to zero.
    """
    msb = max_width.bit_length() - 1
    addends = [[] for _ in range(msb + 1)]
    addends[0] = [
        f"coalesce(IF({slot} < width, get(hashes, start + {slot}), NULL), {-(slot % 2)}L)"
        for slot in range(2 ** (msb + 1) - 1)
    ]
    while not addends[msb]:
        for bit in reversed(range(msb)):
            pending, sums = addends[bit], []
            while len(pending) >= 3:
                a, b, c, *pending = pending
                sums.append(f"{a} ^ {b} ^ {c}")
                addends[bit + 1].append(f"({a} & {b}) | (({a} ^ {b}) & {c})")
            addends[bit] = pending + sums
        aliases = [
            [f"bits_{i}_{j}" for j in range(len(exprs))]
            for i, exprs in enumerate(addends)
        ]
        select_exprs = [
            f"{sql} AS {alias}"
            for pair in zip(addends, aliases)
            for sql, alias in zip(*pair)
        ]
        windows_df, addends = (
            windows_df.selectExpr(*passthrough_columns, *select_exprs),
            aliases,
        )
    return windows_df.selectExpr(
        *passthrough_columns, f"{addends[msb][0]} AS fingerprint"
    )


def explode_hamming_blocks(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """Explode each ``fingerprint`` into one row per ``block``, a join key scoped to its ``span``."""
    boundaries = [64 * block // (radius + 1) for block in range(radius + 2)]
    masks = [
        (1 << high) % 2**64 - (1 << low)
        for low, high in zip(boundaries, boundaries[1:])
    ]
    exploded_df = fingerprints_df.withColumn(
        "mask", F.expr(f"explode(array({format_literals(masks)}))")
    )
    return exploded_df.withColumn(
        "block", F.expr("xxhash64(fingerprint & mask, mask, span)")
    )


def _find_verified_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    items_df = materialize(
        benchmark.groupBy(_tokenize_words().alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .filter("size(words) > 0")
        .withColumn("item", F.xxhash64("words"))
        .withColumn("spare", _max_missing_shingles(config)),
        "items",
    ).rows
    candidates = materialize(_find_candidates(docs, items_df, config), "candidates")
    candidates_by_doc_df = candidates.rows.groupBy("identity").agg(
        F.collect_list(F.struct("item", "first_word", "n_words")).alias("hits")
    )
    passages_df = (
        filter_by_document_key(docs, candidates)
        .select(document_key(docs).alias("identity"), "text")
        .distinct()
        .join(candidates_by_doc_df, "identity")
        .select("identity", "hits", _tokenize_words().alias("words"))
        .select("identity", "words", F.inline_outer("hits"))
        .withColumn(
            "first_word",
            F.expr("greatest(least(first_word, size(words) - n_words), 0)"),
        )
        .withColumn("origin", F.expr("greatest(first_word - n_words, 0)"))
        .withColumn("around", F.expr("slice(words, origin + 1, 3 * n_words)"))
        .drop("words")
    )
    item_bytes = (
        items_df.agg(F.sum(F.octet_length(F.array_join("words", " ")))).first()[0] or 0
    )
    pairs_df = passages_df.join(
        F.broadcast(items_df) if item_bytes <= MAX_ITEM_BYTES else items_df, "item"
    )
    pairs_df = (
        pairs_df.withColumn("shift", F.explode(_passage_starts(config)))
        .withColumn("first_word", F.expr("origin + shift"))
        .withColumn("passage", F.expr("slice(around, shift + 1, n_words)"))
    )
    for name in ("words", "passage"):
        shingles = _build_shingles(name, config.shingle_words, "concat_ws(' ', {})")
        pairs_df = pairs_df.withColumn(name, shingles)
    similarity = _weighted_jaccard(F.col("words"), F.col("passage")).alias("similarity")
    best_match = F.max(F.struct(similarity, (-F.col("first_word")).alias("earliness")))
    return (
        pairs_df.groupBy("identity", "item", "item_id")
        .agg(best_match.alias("best"))
        .filter(F.col("best.similarity") >= config.min_similarity)
        .selectExpr(
            "identity", "item_id", "best.similarity", "-best.earliness AS first_word"
        )
    )


def _max_missing_shingles(config: LeakSearchConfig) -> Column:
    """Return the maximum number of an item's shingles that a matching passage can be missing.

    The bound assumes that the lowest-weight shingles are the missing ones.
    """
    weights = F.sort_array(
        _build_shingles("words", config.shingle_words, "length(concat_ws(' ', {}))")
    )
    total_weight = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)

    def build_state(remaining: Column, count: Column) -> Column:
        return F.struct(remaining.alias("left"), count.alias("count"))

    def deduct_weight(acc: Column, weight: Column) -> Column:
        remaining = acc["left"] - weight
        return build_state(remaining, acc["count"] + (remaining >= 0).cast("int"))

    weight_budget = F.ceil(total_weight * (1 - config.min_similarity))
    return F.aggregate(weights, build_state(weight_budget, F.lit(0)), deduct_weight)[
        "count"
    ]


def _passage_starts(config: LeakSearchConfig) -> Column:
    """Return the start offsets within ``around`` of the passages to score.

    If the candidate is an exact match, return only its offset. Otherwise, return every offset
    that could meet the similarity threshold. A passage has no more unmatched shingles than it is
    missing from the item, so a match has at most ``spare`` of them.
    """
    length = config.shingle_words
    n_shingles = F.greatest(F.col("n_words") - length + 1, F.lit(1))

    def flag_unmatched(item_shingles: Column) -> Column:
        return F.transform(
            _build_shingles("around", length),
            lambda s: ~F.array_contains(item_shingles, s),
        )

    def filter_offsets(unmatched_flags: Column) -> Column:
        return F.filter(
            F.expr("sequence(0, greatest(size(around) - n_words, 0))"),
            lambda offset: F.size(
                F.array_remove(F.slice(unmatched_flags, offset + 1, n_shingles), False)
            )
            <= F.col("spare"),
        )

    fuzzy_offsets = F.transform(
        F.transform(F.array(_build_shingles("words", length)), flag_unmatched),
        filter_offsets,
    )[0]
    is_exact_match = F.expr("slice(around, first_word - origin + 1, n_words) = words")
    return F.when(is_exact_match, F.expr("array(first_word - origin)")).otherwise(
        fuzzy_offsets
    )


def _find_candidates(
    docs: DataFrame, items_df: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Find candidate documents and item start offsets from windows within the Hamming radius."""
    item_windows = materialize(_build_item_index(items_df, config), "item-windows")
    spans = sorted(
        row.span for row in item_windows.rows.select("span").distinct().collect()
    ) or [1]
    index = MaterializedFrame(
        explode_hamming_blocks(item_windows.rows, config.radius).selectExpr(
            "block", "item", "n_words", "start AS offset", "fingerprint AS wanted"
        ),
        item_windows.count * (config.radius + 1),
    )
    valid_spans_sql = (
        f"filter(array({format_literals(spans)}), span -> span <= size(hashes))"
    )
    windows_df = (
        docs.select(
            document_key(docs).alias("identity"), _tokenize_words().alias("words")
        )
        .select(
            "identity", _build_shingles("words", config.shingle_words).alias("hashes")
        )
        .withColumn("span", F.expr(f"explode({valid_spans_sql})"))
        .withColumn("width", F.expr(_WIDTH_SQL))
        .withColumn(
            "start",
            F.expr(f"explode(sequence(0, size(hashes) - width, {_STRIDE_SQL}))"),
        )
    )
    fingerprints_df = compute_window_fingerprints(
        windows_df, _window_width(spans[-1]), "identity", "span", "start"
    )
    return (
        explode_hamming_blocks(fingerprints_df, config.radius)
        .join(index.for_lookup(), "block")
        .filter(f"bit_count(fingerprint ^ wanted) <= {config.radius}")
        .selectExpr("identity", "item", "start - offset AS first_word", "n_words")
        .distinct()
    )


def _build_item_index(items_df: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Compute the window fingerprints used to index benchmark items.

    Each item uses the largest span that fits in the longest contiguous run of shingles a matching
    passage is guaranteed to retain. An edit that breaks a run removes the shingles overlapping it,
    which count against the ``spare`` budget. If the item repeats a phrase, a run can break at
    almost no cost.
    """
    shingle_words = config.shingle_words
    phrases = _build_shingles("words", max(shingle_words - 2, 1))
    max_breaks_sql = f"spare div {max(shingle_words - 1, 1)} + 2 * repeats"
    run_length_sql = (
        f"greatest(ceil((size(hashes) - spare) / ({max_breaks_sql} + 1)), 1)"
    )
    span_sql = f"array_max(filter(array({format_literals(WINDOW_SPANS)}), span -> span <= {run_length_sql}))"
    windows_df = (
        items_df.withColumn("hashes", _build_shingles("words", shingle_words))
        .withColumn("n_words", F.size("words"))
        .withColumn("repeats", F.size(phrases) - F.size(F.array_distinct(phrases)))
        .withColumn("span", F.expr(span_sql))
        .withColumn("width", F.expr(_WIDTH_SQL))
        .withColumn("start", F.expr("explode(sequence(0, size(hashes) - width))"))
    )
    return compute_window_fingerprints(
        windows_df, _window_width(WINDOW_SPANS[-1]), "item", "n_words", "span", "start"
    )


def _window_width(span: int) -> int:
    return span - (span + 3) // 4 + 1


def _tokenize_words() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def _build_shingles(
    words_column: str, length: int, sql_template: str = "xxhash64({})"
) -> Column:
    """Build shingles of ``length`` words and apply ``sql_template`` to each.

    Input with fewer than ``length`` words produces a single shingle.
    """
    shingle_sql = sql_template.format(
        ", ".join(f"get({words_column}, i + {offset})" for offset in range(length))
    )
    return F.expr(
        f"transform(sequence(0, greatest(size({words_column}) - {length}, 0)), i -> {shingle_sql})"
    )


def _weighted_jaccard(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two shingle arrays, weighting each occurrence by length."""

    def sum_weights(shingles: Column, count_fn=lambda _: 1) -> Column:
        return F.aggregate(
            shingles, F.lit(0.0), lambda acc, s: acc + F.length(s) * count_fn(s)
        )

    def count_shared(shingle: Column) -> Column:
        return F.least(
            *(F.size(x) - F.size(F.array_remove(x, shingle)) for x in (left, right))
        )

    intersection = F.array_intersect(left, right)
    left_is_distinct = F.size(F.array_distinct(left)) == F.size(left)
    shared_weight = F.when(left_is_distinct, sum_weights(intersection)).otherwise(
        sum_weights(intersection, count_shared)
    )
    return shared_weight / (sum_weights(left) + sum_weights(right) - shared_weight)
