"""Key operations: deduplication, primary key validation and joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONSUMERS_PER_SALT = 64


class PrimaryKeyError(ValueError):
    """Raised when a primary key is duplicated or contains a null."""


def aggregate_by_key(
    df: DataFrame, key_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Group by ``key_cols`` and apply aggregates that take the min or max of a struct.

    Unlike a window, partial aggregation reduces a heavily duplicated key to one row per task
    before the shuffle. Spark uses sort-based aggregation here and the first grouping column is
    the cheapest to compare, so a hash of the key goes first.
    """
    return (
        df.groupBy(F.xxhash64(*key_cols).alias("key_hash"), *key_cols)
        .agg(*agg_exprs)
        .drop("key_hash")
    )


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key: the minimum by its non-key columns, so the result is deterministic."""
    non_key_struct = F.struct(*(name for name in df.columns if name not in key_cols))
    return aggregate_by_key(df, key_cols, F.min(non_key_struct).alias("least")).select(
        *key_cols, "least.*"
    )


def validate_primary_key(df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise :class:`PrimaryKeyError`, with an example, if a key is duplicated or contains a null."""
    has_null = " OR ".join(f"{name} IS NULL" for name in key_cols)
    violations = df.groupBy(*key_cols).count().filter(f"count > 1 OR {has_null}")
    example = violations.selectExpr("string(struct(*))").first()
    if example is not None:
        raise PrimaryKeyError(
            f"({', '.join(key_cols)}, rows) = {example[0]} breaks the primary key"
        )


def salted_join(
    series: DataFrame,
    consumers: DataFrame,
    on: Sequence[str],
    users_per_salt: int = CONSUMERS_PER_SALT,
) -> DataFrame:
    """Join each consumer to the full time series for its key, salting hot keys.

    Adaptive query execution handles input skew but not output skew. The consumers of a hot key
    are therefore spread across salt values, and the series is replicated once per salt.
    """
    salt_counts = consumers.groupBy(*on).agg(
        F.ceil(F.count("*") / users_per_salt).alias("salts")
    )
    consumer_salt = F.pmod(F.xxhash64(*consumers.columns), "salts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    salted_consumers = consumers.join(salt_counts, list(on)).withColumn(
        "salt", consumer_salt
    )
    replicated_series = series.join(salt_counts, list(on)).withColumn("salt", all_salts)
    return replicated_series.join(salted_consumers, [*on, "salt"]).drop("salt", "salts")
