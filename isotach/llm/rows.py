"""Document key, sampling and join helpers for corpora with heavily skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.workspace import MaterializedFrame

MAX_LOOKUP_ROWS = 100_000


def utf8(col_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(col_name, F.lit("")).cast("binary")


def document_key(docs: DataFrame) -> Column:
    """Build a join key from ``doc_id`` and a text hash, to handle null or duplicate ids."""
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("digest"))


def filter_by_document_key(
    docs: DataFrame, doc_keys: MaterializedFrame, *, negate: bool = False
) -> DataFrame:
    """Semi-join documents on the ``identity`` column of ``doc_keys``, or anti-join if ``negate``."""
    keys_df = doc_keys.for_lookup(MAX_LOOKUP_ROWS)
    return docs.join(
        keys_df, document_key(docs) == keys_df["identity"], "anti" if negate else "semi"
    )


def skew_aware_left_join(
    df: DataFrame,
    lookup: MaterializedFrame,
    join_key: str,
    frequency_col: str,
    max_broadcast_rows: int = MAX_LOOKUP_ROWS,
) -> DataFrame:
    """Left-join a narrow lookup table with unique keys, without shuffling a hot key to one task.

    The lookup's ``frequency_col`` gives the number of input rows per key. Up to
    ``max_broadcast_rows`` of the most frequent keys are broadcast, and only the rest are shuffled.
    """
    if lookup.count <= max_broadcast_rows:
        return df.join(F.broadcast(lookup.rows), join_key, "left")
    total_frequency = lookup.rows.agg(F.sum(frequency_col)).first()[0]
    hot_keys_df = F.broadcast(
        lookup.rows.filter(F.col(frequency_col) > total_frequency / max_broadcast_rows)
    )
    shuffle_joined_df = df.join(hot_keys_df, join_key, "anti").join(
        lookup.rows, join_key, "left"
    )
    return df.join(hot_keys_df, join_key).unionByName(shuffle_joined_df)


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with distinct keys, deterministically for any partitioning."""
    key_hash = F.xxhash64(key)
    fraction = (2 * max_rows + 100) / max(
        df.agg(F.approx_count_distinct(key_hash)).first()[0], 1
    )
    candidate_hashes_df = df.select(key_hash.alias("draw")).filter(
        F.col("draw") <= (fraction - 0.5) * 2.0**64
    )
    sampled_hashes_df = candidate_hashes_df.distinct().orderBy("draw").limit(max_rows)
    hashed_df = df.select(key_hash.alias("draw"), F.struct("*").alias("row"))
    sample_df = hashed_df.join(F.broadcast(sampled_hashes_df), "draw")
    return sample_df.groupBy("draw").agg(F.min("row").alias("row")).select("row.*")
