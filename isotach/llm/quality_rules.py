"""Flag documents that are too short, too repetitive, or outliers within their group.

Feature distributions vary by language and source, so each group is fitted separately with a robust
estimator that tolerates up to 25% contamination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.llm.robust_covariance import (
    MinCovDetEstimator,
    chi_square_quantile,
    squared_mahalanobis_distance,
)
from isotach.llm.rows import skew_aware_left_join
from isotach.llm.text_counts import text_counts
from isotach.workspace import MaterializedFrame, materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Features are transformed to be roughly normal (log for lengths, square root for ratios). Each maps
# to a noise floor: the standard deviation that applies even when the feature has zero variance.
FEATURE_NOISE = {
    "ln(n_words)": 0.3,
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_short_words / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_punctuation / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_digits / word_chars)": 0.08,
    "sqrt(n_dup_lines / n_lines)": 0.1,
    "sqrt(n_repeat_words / n_words)": 0.1,
}


def evaluate_quality_rules(
    docs: DataFrame,
    false_positive_rate: float = 1e-6,
    min_group_size: int = 50,
    estimator: MinCovDetEstimator = MinCovDetEstimator(tuple(FEATURE_NOISE.values())),
) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, Mahalanobis ``distance`` and ``kept``.

    Texts with fewer than ten words (including null and empty texts) or more than 20% of their words
    in repeats fail the base rules and are excluded from fitting. The rest are rejected if their
    distance exceeds the ``1 - false_positive_rate`` quantile under a multivariate normal.

    A (language, source) group with fewer than ``min_group_size`` distinct feature vectors falls
    back to the language-level fit. If that group is also too small, the distance is null and the
    document is kept. A null language or source is treated as a regular group value. Duplicate
    rows are preserved in the output but counted once when fitting.
    """
    counts_df = docs.select(
        "doc_id",
        F.to_json(F.array("lang", "source")).alias("own"),
        F.to_json(F.array("lang")).alias("language"),
        text_counts().alias("counts"),
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    feature_vector = F.when(
        ~base_failed & (F.col("word_chars") > 0), F.array(*map(F.expr, FEATURE_NOISE))
    )
    features_df = (
        materialize(counts_df, "text-counts")
        .rows.select("*", "counts.*")
        .withColumns({"base_failed": base_failed, "point": feature_vector})
    )
    points_df = features_df.filter("point IS NOT NULL").selectExpr(
        "explode(array(own, language)) AS group", "point"
    )
    fits = estimator.fit(points_df, min_group_size)
    for level in ("own", "language"):
        lookup_df = fits.rows.selectExpr(
            f"group AS {level}", "size", f"struct(center, whitening) AS {level}_fit"
        )
        features_df = skew_aware_left_join(
            features_df, MaterializedFrame(lookup_df, fits.count), level, "size"
        ).drop("size")

    fit = F.coalesce("own_fit", "language_fit")
    distance = F.sqrt(
        squared_mahalanobis_distance(F.col("point"), fit.center, fit.whitening)
    )
    max_distance = (
        chi_square_quantile(1 - false_positive_rate, len(FEATURE_NOISE)) ** 0.5
    )
    passes_rules = F.expr(
        f"NOT base_failed AND coalesce(distance <= {max_distance}, true)"
    )
    scored_df = features_df.select(
        "doc_id", "counts.*", "base_failed", distance.alias("distance")
    )
    return scored_df.withColumn("kept", passes_rules)
