"""Tests for the quality rules and the quality classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from isotach.llm.additive_model import BoostingConfig
from isotach.llm.quality_classifier import (
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from isotach.llm.quality_rules import evaluate_quality_rules
from isotach.llm.robust_covariance import MinCovDetEstimator
from isotach.llm.tables import LABELS
from tests.builders import make_dataframe, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic text deliberately corrupted with symbols."""
    return generate_text(seed, 80).replace(" ", "$$$ ")


def test_base_metrics_match_brute_force_on_edge_cases(spark):
    texts = ["a b c d e " * 2 + generate_text(1, n_words) for n_words in (39, 40)]
    texts += ["a a a a a a", "x <#>\n \n \nx <#>\nx <#> \nx <#>", "no\xa0break\x1chere"]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    actual = (
        evaluate_quality_rules(make_documents_df(spark, rows))
        .select("doc_id", *BASE_METRIC_COLUMNS, "kept")
        .collect()
    )
    expected = [(row[0], *brute_force.compute_base_metrics(row[1])) for row in rows]
    assert sorted((row[:-1] for row in actual), key=str) == sorted(expected, key=str)
    assert all(row.kept != row.base_failed for row in actual)


def test_quality_rules_are_evaluated_per_language_and_source(spark):
    rows = [(n, generate_text(n, 50 + 3 * n), "en", "web") for n in range(300)]
    rows += [(n, generate_low_quality_text(n), "en", "web") for n in range(300, 320)]
    rows += [(n, generate_low_quality_text(0), "en", "web") for n in range(320, 600)]
    rows += [(n, generate_low_quality_text(n), "en", "prices") for n in range(600, 660)]
    rows += [
        (660, generate_text(660, 200), "en", None),
        (661, generate_low_quality_text(661), "en", None),
    ]
    kept_ids = {
        row.doc_id
        for row in evaluate_quality_rules(make_documents_df(spark, rows))
        .filter("kept")
        .collect()
    }
    assert kept_ids == {*range(300), *range(600, 661)}


def test_distributed_covariance_estimate_matches_in_memory_fit(spark):
    rng = np.random.default_rng(2)
    true_covariance = np.array([[1, 0.9], [0.9, 1]])
    outliers = rng.normal([8, -3], 0.3, (800, 2))
    points = np.r_[rng.multivariate_normal([5, 0], true_covariance, 4000), outliers]
    estimator = MinCovDetEstimator((1e-3, 1e-3), block_points=300)
    table = pa.table({"group": ["all"] * len(points), "point": points.tolist()})
    (distributed_fit,) = estimator.fit(
        spark.createDataFrame(table), min_points=10
    ).rows.collect()
    in_memory_fit = estimator.fit_block(points)
    np.testing.assert_allclose(distributed_fit.center, in_memory_fit.center, atol=0.03)
    np.testing.assert_allclose(
        distributed_fit.whitening, in_memory_fit.whitening, atol=0.05
    )
    np.testing.assert_allclose(distributed_fit.center, [5, 0], atol=0.1)


@pytest.mark.parametrize(("pairs", "least", "most"), [(0, 0.4, 0.6), (1, 0.95, 1)])
def test_learning_feature_interaction_requires_pairwise_term(pairs, least, most):
    features = np.random.default_rng(5).normal(size=(4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    model = BoostingConfig(pairs=pairs).fit(features[:3000], labels[:3000])
    assert (
        least
        <= np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:])
        <= most
    )
    assert [term.features for term in model.terms[4:]] == [(1, 3)] * pairs


def test_classifier_trained_on_bounded_sample_scores_unseen_and_edge_case_rows(spark):
    rows = [
        (n, generate_text(n, 30 + n) if n % 4 else generate_low_quality_text(n))
        for n in range(300)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (1, 1),
        (None, 0),
        (2, None),
        (5000, 0),
    ]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    model = train_quality_model(
        docs_df, make_dataframe(spark, LABELS.schema, labels), max_rows=120
    )
    filtered_df = drop_low_quality(docs_df.filter("doc_id BETWEEN 200 AND 299"), model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (n,) for n in range(200, 300) if n % 4
    ]
    scores = collect_sorted_tuples(
        score_quality(make_documents_df(spark, EDGE_CASE_ROWS), model)
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[900] == dict(scores)[901]


def test_score_defaults_to_one_half_without_labels(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS[:4])
    model = train_quality_model(docs_df, make_dataframe(spark, LABELS.schema, []))
    assert collect_sorted_tuples(score_quality(docs_df, model), "score") == [(0.5,)] * 4
