"""Tests that sequence packing matches naive best-fit and round-trips every document."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from isotach.llm.packed_corpus import PackedCorpus
from isotach.llm.packing import (
    Vocabulary,
    as_matrix,
    best_fit_decreasing,
    pack_documents,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 16), max_size=40), st.sampled_from([16, 23, 31]))
def test_best_fit_decreasing_matches_naive_search(lengths, context):
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit_size = max(
            (size for size in bin_sizes if size + length <= context), default=0
        )
        if best_fit_size:
            bin_sizes.remove(best_fit_size)
        bin_sizes.append(best_fit_size + length)
    bins = best_fit_decreasing(lengths, context)
    assert sorted(
        sum(lengths[index] for index in indices) for indices in bins
    ) == sorted(bin_sizes)
    assert sorted(index for indices in bins for index in indices) == list(
        range(len(lengths))
    )


def test_packed_documents_round_trip_through_parquet(spark, tmp_path):
    vocabulary = Vocabulary.load()
    context_length = 128
    rows = [row for row in EDGE_CASE_ROWS if row[0] != 905] + [
        (n, generate_text(n, 3 * n)) for n in range(100)
    ]
    rows += [(100, "<|endoftext|>  it's\n\n")]
    packed_df = pack_documents(
        make_documents_df(spark, rows), vocabulary, context_length, shard_tokens=20_000
    )
    packed_df.write.parquet(str(tmp_path / "packed"))
    sequences = spark.read.parquet(str(tmp_path / "packed")).collect()
    input_ids = as_matrix(
        (row.input_ids for row in sequences), vocabulary, context_length
    )
    position_ids = as_matrix(
        (row.position_ids for row in sequences), vocabulary, context_length
    )

    encoding = vocabulary.encoding()
    chunks_by_doc = defaultdict(dict)
    for row, row_input_ids, row_position_ids in zip(sequences, input_ids, position_ids):
        assert row.cu_seqlens[-1] == row.n_tokens
        assert set(row_input_ids[row.n_tokens :]) <= {encoding.eot_token}
        bounds = zip(row.cu_seqlens, row.cu_seqlens[1:])
        for doc_id, offset, (start, end) in zip(
            row.doc_ids, row.doc_offsets, bounds, strict=True
        ):
            assert row_position_ids[start:end].tolist() == list(range(end - start))
            chunks_by_doc[doc_id][offset] = row_input_ids[start:end]
    for doc_id, text, *_ in rows:
        tokens = np.concatenate(
            [chunk for _, chunk in sorted(chunks_by_doc[doc_id].items())]
        ).tolist()
        assert tokens.index(encoding.eot_token) == len(tokens) - 1
        assert encoding.decode(tokens[:-1]) == (text or "")
        assert doc_id == 2**62 or tokens[:-1] == encoding.encode_ordinary(text or "")
    assert len({(row.shard, row.sequence) for row in sequences}) == len(sequences)
    assert sum(row.n_tokens for row in sequences) > 0.97 * input_ids.size


def test_packing_keeps_duplicate_rows_and_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [(1, "Twice")] * 2)
    vocabulary = Vocabulary.load()
    assert sum(
        (row.doc_ids for row in pack_documents(docs_df, vocabulary).collect()), []
    ) == [1, 1]
    assert pack_documents(docs_df.limit(0), vocabulary).isEmpty()


def test_corpus_is_readable_via_manifest_without_spark(spark, tmp_path):
    corpus = PackedCorpus(spark, str(tmp_path))
    vocabulary = Vocabulary.load()
    corpus.write(
        make_documents_df(spark, EDGE_CASE_ROWS).coalesce(2), vocabulary, context=64
    )
    manifest = corpus.manifest()
    table = pq.read_table(tmp_path / "sequences")
    input_ids = manifest.matrix(table["input_ids"])
    position_ids = manifest.matrix(table["position_ids"])
    assert input_ids.shape == position_ids.shape == (corpus.sequences().count(), 64)
    assert (manifest.n_sequences, manifest.n_documents) == (
        len(input_ids),
        len(EDGE_CASE_ROWS),
    )
    assert manifest.n_tokens == np.count_nonzero(
        input_ids != manifest.end_of_text
    ) + len(EDGE_CASE_ROWS)
    assert manifest.vocabulary_sha256 == vocabulary.digest()
    assert (
        manifest.vocabulary_sha256 != Vocabulary(vocabulary.ranks, r"\S+|\s+").digest()
    )


def test_corpus_write_allows_empty_input_and_rejects_overwrite(spark, tmp_path):
    corpus = PackedCorpus(spark, str(tmp_path))
    docs_df = make_documents_df(spark, [])
    with pytest.raises(FileNotFoundError, match="no complete"):
        corpus.sequences()
    corpus.write(docs_df, Vocabulary.load())
    assert corpus.sequences().isEmpty() and corpus.manifest().n_tokens == 0
    with pytest.raises(AnalysisException, match="already exists"):
        corpus.write(docs_df, Vocabulary.load())
