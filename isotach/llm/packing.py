"""Tokenize documents and pack them into sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than the context length are split, and no tokens are dropped. Within a shard,
chunks are assigned longest first to the fullest sequence with enough remaining capacity. Shards
follow input order, so packing needs no shuffle and each shard preserves its input's source mix.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from isotach.llm.rows import utf8

# Pre-tokenization regex used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 << 20
ENCODE_CHUNK_CHARS = 100_000

CONTEXT_TOKENS = 2048
SHARD_TOKENS = 4 << 20

SEQUENCE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "sequence": pa.int32(),
        "n_tokens": pa.int32(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """Byte-level BPE merge ranks. The next unused id is the end-of-text and padding token."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a ``.tiktoken`` file, by default from the ``TOKENIZER_DIR`` directory."""
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if vocab_path.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{vocab_path} is too large to send to every executor")
        entries = map(bytes.split, vocab_path.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def end_of_text(self) -> int:
        """The end-of-text token id, also used for padding."""
        return max(self.ranks.values()) + 1

    def digest(self) -> str:
        """Return a SHA-256 digest of the pattern and ranks, which fully determine tokenization."""
        definition = ascii((self.pattern, sorted(self.ranks.items())))
        return hashlib.sha256(definition.encode()).hexdigest()

    def encoding(self) -> tiktoken.Encoding:
        """Build the tiktoken encoding for this vocabulary."""
        special_tokens = {"<|endoftext|>": self.end_of_text}
        return tiktoken.Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens,
        )

    def id_type(self, context: int) -> np.dtype:
        """Return the little-endian unsigned dtype used to store token and position ids."""
        return np.dtype("<u2" if max(self.end_of_text + 1, context) <= 2**16 else "<u4")


class DocumentChunk(NamedTuple):
    """A slice of a document's token ids, starting at ``offset``."""

    doc_id: int | None
    offset: int
    ids: np.ndarray


class SequenceCapacityTree:
    """A max segment tree that indexes sequences by remaining capacity."""

    def __init__(self, context: int) -> None:
        self._leaves = 1 << context.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, sequence_id: int, capacity: int) -> None:
        """Add a sequence with the given remaining capacity."""
        self._with_room[capacity].append(sequence_id)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence and return its id and capacity, or None if nothing fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        capacity = node - self._leaves
        sequence_id = self._with_room[capacity].pop()
        self._refresh(capacity)
        return sequence_id, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._with_room[capacity] else 0
        while node and self._tree[node] != max_capacity:
            self._tree[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._tree[node ^ 1])


def best_fit_decreasing(lengths: list[int], context: int) -> list[list[int]]:
    """Bin-pack positive ``lengths`` and return each sequence's indexes. Ties keep input order."""
    sequences: list[list[int]] = []
    tree = SequenceCapacityTree(context)
    for index in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        sequence_id, capacity = tree.take_tightest(lengths[index]) or (
            len(sequences),
            context,
        )
        if sequence_id == len(sequences):
            sequences.append([])
        sequences[sequence_id].append(index)
        tree.add(sequence_id, capacity - lengths[index])
    return sequences


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    context: int = CONTEXT_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize and pack documents into one Parquet-ready row per ``shard`` and ``sequence``.

    ``input_ids`` and ``position_ids`` each hold ``context`` values of ``Vocabulary.id_type``,
    padded after the first ``n_tokens``. Position ids reset at each segment. ``cu_seqlens`` holds
    cumulative segment lengths starting at zero, and ``doc_ids`` and ``doc_offsets`` give each
    segment's source document and token offset.

    The end-of-text token is appended to every document, so null or empty text yields only that
    token. A literal ``<|endoftext|>`` in the input is encoded as ordinary text. Duplicate rows
    and rows with null ids are packed like any other row.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, vocabulary.pattern)
    )
    id_type = vocabulary.id_type(context)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = Vocabulary(*broadcast_vocab.value).encoding()
        documents = (
            DocumentChunk(
                doc_id,
                0,
                _encode(text.as_py().decode(errors="replace"), encoding, id_type),
            )
            for batch in batches
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
        )
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, chunks in enumerate(
            _split_into_shards(documents, context, shard_tokens), first_shard_id
        ):
            yield _pack_shard(shard_id, chunks, context, encoding.eot_token)

    texts_df = docs.select("doc_id", utf8("text").alias("text"))
    return texts_df.mapInArrow(pack_partition, from_arrow_schema(SEQUENCE_SCHEMA))


def as_matrix(
    rows: Iterable[bytes], vocabulary: Vocabulary, context: int = CONTEXT_TOKENS
) -> np.ndarray:
    """Deserialize ``input_ids`` or ``position_ids`` into a matrix with one sequence per row."""
    return np.frombuffer(b"".join(rows), vocabulary.id_type(context)).reshape(
        -1, context
    )


def _encode(text: str, encoding: tiktoken.Encoding, id_type: np.dtype) -> np.ndarray:
    """Encode in chunks, split before a space if possible, as very long runs overflow the regex."""
    encoded_chunks, start = [], 0
    while start < len(text):
        end = start + ENCODE_CHUNK_CHARS
        if end < len(text):
            end = start + (
                len(text[start:end].rpartition(" ")[0].rstrip()) or ENCODE_CHUNK_CHARS
            )
        encoded_chunks.append(
            encoding.encode_to_numpy(text[start:end], disallowed_special=())
        )
        start = end
    return np.concatenate(
        [*encoded_chunks, [encoding.eot_token]], dtype=id_type, casting="unsafe"
    )


def _split_into_shards(
    documents: Iterable[DocumentChunk], context: int, shard_tokens: int
) -> Iterator[list[DocumentChunk]]:
    chunks, token_count = [], 0
    for doc_id, _, token_ids in documents:
        for offset in range(0, len(token_ids), context):
            chunks.append(
                DocumentChunk(doc_id, offset, token_ids[offset : offset + context])
            )
            token_count += len(chunks[-1].ids)
            if token_count >= shard_tokens:
                yield chunks
                chunks, token_count = [], 0
    if chunks:
        yield chunks


def _pack_shard(
    shard_id: int, chunks: list[DocumentChunk], context: int, pad_token_id: int
) -> pa.RecordBatch:
    assignments = best_fit_decreasing([len(chunk.ids) for chunk in chunks], context)
    position_range = np.arange(context, dtype=chunks[0].ids.dtype)
    input_ids = np.full((len(assignments), context), pad_token_id, position_range.dtype)
    position_ids = np.zeros_like(input_ids)
    rows = []
    for sequence_id, chunk_indexes in enumerate(assignments):
        segments = [chunks[index] for index in chunk_indexes]
        cu_seqlens = [0]
        for segment in segments:
            start, length = cu_seqlens[-1], len(segment.ids)
            input_ids[sequence_id, start : start + length] = segment.ids
            position_ids[sequence_id, start : start + length] = position_range[:length]
            cu_seqlens.append(start + length)
        doc_ids, offsets, _ = zip(*segments)
        serialized = (
            input_ids[sequence_id].tobytes(),
            position_ids[sequence_id].tobytes(),
        )
        rows.append(
            (
                shard_id,
                sequence_id,
                cu_seqlens[-1],
                *serialized,
                cu_seqlens,
                doc_ids,
                offsets,
            )
        )
    return pa.record_batch(list(zip(*rows)), schema=SEQUENCE_SCHEMA)
