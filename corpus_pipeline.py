"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage's output is written to Parquet and read back by the next, so losing an executor
recomputes part of one stage at most. Every stage processes untruncated text and returns an empty
DataFrame for empty input. All but the last preserve every input column, regardless of its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotach.llm.decontamination import drop_contaminated
from isotach.llm.jobs import train_quality_model_from_dir
from isotach.llm.mixing import compute_capped_weights, mix_sources
from isotach.llm.packing import Vocabulary, pack_documents
from isotach.llm.quality_classifier import drop_low_quality
from isotach.llm.simhash import drop_near_duplicates
from isotach.llm.tables import BENCHMARK, DOCUMENTS
from isotach.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    Scores depend only on the text, with null treated as empty, so duplicate rows are kept or
    dropped together. A score of exactly 0.5 passes. If there are no labels, all rows are kept.
    """
    return drop_low_quality(docs, train_quality_model_from_dir(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null, empty and blank texts form one group. Duplicate rows are kept once, and a null id is
    kept only if its group has no non-null id.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    Each row is checked independently, even if its id is null or duplicated. Null and empty texts
    are kept.
    """
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources evenly, capping each source's weight at twice the mean.

    Null sources are treated as one source. Every row counts as a document, regardless of its id
    and text. Only capped sources are downsampled.
    """
    return mix_sources(docs, compute_capped_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences.

    Every row is packed: long texts are split into chunks, and a null or empty text produces only
    the end-of-text token.
    """
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequences."""
    docs = DOCUMENTS.read(spark, sf_dir)
    previous_output = None
    for name, stage in STAGES:
        output = materialize(stage(spark, docs, sf_dir), name)
        if previous_output:
            previous_output.free()
        docs, previous_output = output.rows, output
    return docs
