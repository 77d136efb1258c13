"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.llm.additive_model import AdditiveModel, BoostingConfig
from isotach.llm.rows import bounded_sample, utf8
from isotach.llm.text_counts import compute_text_counts

MAX_TRAINING_ROWS = 50_000


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of length and ratio features per UTF-8 text. No metadata is used."""
    counts = compute_text_counts(texts)
    chars, words, lines = (
        counts[name] + 1 for name in ("word_chars", "n_words", "n_lines")
    )
    per_char = ("n_symbols", "n_punctuation", "n_digits", "n_capitals")
    per_word = (
        "n_short_words",
        "n_distinct_words",
        "n_commonest_word",
        "n_repeat_words",
    )
    return np.column_stack(
        [
            *np.log([words, chars / words, words / lines]),
            *(counts[name] / chars for name in per_char),
            *(counts[name] / words for name in ("n_stops", *per_word)),
            counts["n_dup_lines"] / lines,
        ]
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting_config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a ``quality`` classifier on up to ``max_rows`` labelled documents, sampled by id hash.

    Labels other than 0 or 1 and labels with no matching document are ignored. Duplicate ids
    resolve to the minimum label and feature vector. With no labels, every text scores 0.5.
    """

    @F.arrow_udf("array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))

    valid_labels_df = labels.select("doc_id", "quality").filter("quality IN (0, 1)")
    valid_labels_df = valid_labels_df.join(docs.select("doc_id"), "doc_id", "semi")
    training_data = (
        docs.select("doc_id", "text")
        .join(
            F.broadcast(bounded_sample(valid_labels_df, F.col("doc_id"), max_rows)),
            "doc_id",
        )
        .select("doc_id", "quality", features_udf(utf8("text")).alias("features"))
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return boosting_config.fit(
        np.array(training_data["features"].to_pylist()),
        training_data["quality"].to_numpy(),
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability its full text is high quality.

    Rows are scored independently without a shuffle, so duplicate rows and null ids are preserved.
    Null text is scored as an empty string.
    """
    return docs.select("doc_id", _quality_score(model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows that score at least ``min_score``, preserving all columns."""
    return docs.filter(_quality_score(model) >= min_score)


def _quality_score(model: AdditiveModel) -> Column:
    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return score_udf(utf8("text"))
