"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import random
import string

import pytest

from isotach.llm.secrets import (
    find_secrets,
    generate_labelled_samples,
    train_randomness_model,
)
from tests.builders import make_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    uses_python_udf,
)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 300)) for n in range(40)] + EDGE_CASE_ROWS[:8]
    )
    return train_randomness_model(generate_labelled_samples(docs_df))


def collect_spans(spark, model, texts) -> list[list[tuple]]:
    secrets_df = find_secrets(make_documents_df(spark, enumerate(texts)), model)
    assert not uses_python_udf(secrets_df)
    return [list(map(tuple, row.spans)) for row in sorted(secrets_df.collect())]


def test_pattern_spans_match_reference_regexes(spark, model):
    rng = random.Random(3)
    fragments = "token PassWord apikey api_key ſecret = : ' \" AKIA 😀 é".split()
    fragments += [
        " ",
        "\n",
        "ABCD1234",
        "0123456789abcdef",
        "x.y",
        "secret:",
        "token = ",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [row[1] for row in EDGE_CASE_ROWS] + [
        "token=secret:abcdefghij",
        f"é{'f' * 32} " * 1000,
    ]
    expected = [brute_force.find_pattern_spans(text) for text in texts]
    actual = collect_spans(spark, model, texts)
    assert [
        [span for span in spans if span[0] != "random"] for spans in actual
    ] == expected
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = random.Random(4)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    ]
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets * 50]
    phrases = [generate_text(seed, 6).rstrip(".") for seed in range(100, 150)]
    identifiers = [phrase.replace(" ", "_") for phrase in phrases]
    identifiers += [phrase.title().replace(" ", "") for phrase in phrases] + [
        "-" * 60,
        "x" * 5000,
    ]
    actual = collect_spans(
        spark, model, [f"😀 {token} here" for token in keys + identifiers]
    )
    assert sum(spans == [("random", 2, 34)] for spans in actual[:100]) >= 98
    assert not any(actual[100:])


def test_detects_keys_embedded_in_long_paths(spark, model):
    rng = random.Random(5)
    alphabets = [string.ascii_letters + string.digits, string.ascii_lowercase]
    keys = ["".join(rng.choices(alphabet, k=20)) for alphabet in alphabets * 100]
    paths = [
        "/".join(generate_text(seed, 12).rstrip(".").lower().split())
        for seed in range(200)
    ]
    templates = ["{0}", "{1}/{0}", "{1}={0}-{1}", "{1}/{1}"]
    actual = collect_spans(
        spark,
        model,
        [template.format(*pair) for template in templates for pair in zip(keys, paths)],
    )
    key_only_hits, suffix_hits, embedded_hits, path_only_hits = (
        sum(map(bool, actual[n : n + 200])) for n in range(0, 800, 200)
    )
    assert (key_only_hits, suffix_hits, embedded_hits, path_only_hits) == (
        200,
        200,
        200,
        0,
    )


def test_falls_back_to_patterns_without_training_samples(spark):
    samples_df = spark.sql(
        "SELECT * FROM VALUES ('ab', NULL), (NULL, true) AS t (token, is_secret)"
    )
    untrained_model = train_randomness_model(
        samples_df.union(generate_labelled_samples(make_documents_df(spark, [])))
    )
    texts = ["q8ZtL2vXw9RkB4mYc7NdH1sP", "passwd=12345678"]
    assert collect_spans(spark, untrained_model, texts) == [[], [("assign", 0, 15)]]
    duplicates_df = make_dataframe(
        spark, "doc_id bigint, text string", [(None, "a")] * 2
    )
    assert find_secrets(duplicates_df, untrained_model).count() == 2
