"""Jobs that run each corpus operator on a data directory with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.llm.additive_model import AdditiveModel
from isotach.llm.decontamination import flag_contaminated
from isotach.llm.html_extraction import extract_articles
from isotach.llm.mixing import (
    BLOCK_DOCUMENTS,
    compute_capped_weights,
    parse_weights,
    schedule_sources,
)
from isotach.llm.packed_corpus import PackedCorpus
from isotach.llm.packing import Vocabulary
from isotach.llm.quality_classifier import score_quality, train_quality_model
from isotach.llm.quality_rules import evaluate_quality_rules
from isotach.llm.repeated_passages import remove_repeated_passages
from isotach.llm.secrets import (
    find_secrets,
    generate_labelled_samples,
    train_randomness_model,
)
from isotach.llm.simhash import find_near_duplicate_groups
from isotach.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from isotach.llm.warc import WarcCollection
from isotach.workspace import create_scratch_folder

HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 3 = 1"


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(DOCUMENTS.read(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, which must not leak into training."""
    return flag_contaminated(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the pattern matches."""
    docs = DOCUMENTS.read(spark, data_dir)
    findings = find_secrets(
        docs, train_randomness_model(generate_labelled_samples(docs))
    )
    pattern_kinds = ("assign", "access", "hex")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    articles = extract_articles(PAGES.read(spark, data_dir))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: str | None = None,
    epochs: int = 1,
    block_chars: int | None = None,
) -> DataFrame:
    """Assign each document a position in a weighted mix of the sources.

    ``weights`` are targets such as ``books=0.3,code=0.2,*=0.5``. By default, sources are weighted
    by size, capped at twice the mean. With ``block_chars``, shares are measured in characters
    instead of documents.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    size = F.length("text") if block_chars else None
    target_weights = (
        parse_weights(weights) if weights else compute_capped_weights(docs, size=size)
    )
    return schedule_sources(
        docs, target_weights, block_chars or BLOCK_DOCUMENTS, epochs, size=size
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fixed quality rules to each document and detect outliers by language and source."""
    return evaluate_quality_rules(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all documents to ``output`` as packed training sequences and read them back."""
    corpus = PackedCorpus(spark, output or create_scratch_folder(spark, "packed"))
    corpus.write(DOCUMENTS.read(spark, data_dir), Vocabulary.load(vocabulary))
    return corpus.sequences()


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to ``output`` as WARC, read them back, and return payload sizes and digests."""
    collection = WarcCollection(spark, output or create_scratch_folder(spark, "warc"))
    collection.write(PAGES.read(spark, data_dir))
    return collection.read().select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document. Labels in the ``held_out`` third are reserved for evaluation."""
    docs = DOCUMENTS.read(spark, data_dir)
    return score_quality(docs, train_quality_model_from_dir(docs, data_dir)).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remainder."""
    return remove_repeated_passages(DOCUMENTS.read(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def train_quality_model_from_dir(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = LABELS.read(docs.sparkSession, data_dir).filter(
        f"NOT ({HOLDOUT_PREDICATE})"
    )
    return train_quality_model(docs, labels)
