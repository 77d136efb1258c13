"""Deduplicate exact substrings across documents using suffix arrays, keeping the earliest copy.

Comparing all pairs of shards would be quadratic in corpus size. Instead, text is partitioned so
that identical substrings share a bucket, and shards are merged only within a bucket.

1. Each window of ``min_bytes`` has an *anchor* (minimizer), the minimum hash of its byte n-grams.
   Identical windows have the same anchor. A *segment* is a run of windows with the same anchor.
2. Segments whose anchor occurs in only one document cannot contain duplicates and are skipped. The
   rest are shuffled to their anchor's bucket, or partitioned by window hash if it is a hot key.
3. Each bucket's text is split into shards, whose suffix arrays are built and merged to find the
   earliest document containing each window by exact byte comparison.
4. The duplicate byte ranges are shuffled back to their source documents and removed.

Hashes only determine where bytes are compared, so collisions affect performance, not correctness.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.llm.rows import utf8
from isotach.llm.suffix_arrays import uint64_windows, find_min_owners
from isotach.workspace import SHUFFLE_CLEANUP_CONF, session_settings, materialize

MIN_BYTES = 50
BUCKET_BYTES = 4 << 20
SHARD_BYTES = 480 << 10
HOT_KEY_SEGMENTS = 20_000
MAX_SEGMENT_LENGTH = 1 << 15

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BY_STRING, _SETTLED = -1, -2

# A segment spans ``strings`` windows from offset ``start`` in the concatenated text of its source
# bucket, ``home``. ``route`` holds the anchor hash quotient at first, and later the destination.
_SEGMENT_DTYPE = np.dtype(
    [
        ("route", "<i4"),
        ("strings", "<u2"),
        ("start", "<i4"),
        ("doc_id", "<i8"),
        ("home", "<i4"),
    ]
)
_SHUFFLE_BLOCK_SCHEMA = "bucket int, stretches binary, text binary"
_OUTPUT_SCHEMA = "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start:bigint, end:bigint>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    shard_bytes: int = SHARD_BYTES,
    crowded: int = HOT_KEY_SEGMENTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``kept`` UTF-8 bytes and ``removed`` byte ranges.

    A byte is removed if it falls in a window of ``min_bytes`` that also occurs in the original text
    of a document with a smaller id. Removal may split a multi-byte character. Null text is treated
    as empty. Rows with the same id are not deduplicated against each other, and rows with a null
    id are excluded from matching and left intact. The other parameters only affect performance.
    """
    spark = docs.sparkSession
    texts_df = docs.select(F.col("doc_id").cast("bigint"), utf8("text").alias("text"))
    buckets_for_size = (
        texts_df.agg(F.sum(F.length("text"))).first()[0] or 1
    ) / bucket_bytes
    buckets_for_parallelism = min(
        2 * int(spark.conf.get("spark.sql.shuffle.partitions")), 16 * buckets_for_size
    )
    processor = _BucketProcessor(
        min_bytes,
        math.ceil(max(buckets_for_size, buckets_for_parallelism)),
        shard_bytes,
        crowded,
    )
    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(processor.buckets)).cast("int")
    docs_by_bucket = texts_df.withColumn("bucket", bucket).groupBy("bucket")

    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        anchors = docs_by_bucket.applyInArrow(
            lambda bucket_docs: processor.announce(bucket_docs), _SHUFFLE_BLOCK_SCHEMA
        ).groupBy("bucket")
        candidates_df = anchors.applyInArrow(
            lambda blocks: processor.sift(blocks), _SHUFFLE_BLOCK_SCHEMA
        )
        candidates = materialize(candidates_df, "anchors", "zstd")
        docs_with_candidates = docs_by_bucket.cogroup(candidates.rows.groupBy("bucket"))
        segments = docs_with_candidates.applyInArrow(
            lambda bucket_docs, blocks: processor.send(bucket_docs, blocks),
            _SHUFFLE_BLOCK_SCHEMA,
        )
        segments = materialize(segments, "stretches", "zstd")
        candidates.free()
        duplicates_df = segments.rows.groupBy("bucket").applyInArrow(
            lambda blocks: processor.compare(blocks), _SHUFFLE_BLOCK_SCHEMA
        )
        duplicates = materialize(duplicates_df, "repeats", "zstd")
        segments.free()
    docs_with_duplicates = docs_by_bucket.cogroup(duplicates.rows.groupBy("bucket"))
    return docs_with_duplicates.applyInArrow(
        lambda bucket_docs, blocks: processor.cut(bucket_docs, blocks), _OUTPUT_SCHEMA
    )


def compute_anchor_hashes(text: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return the anchor hash of every full sliding window of ``min_bytes``."""
    ngram_size = max(2 * min_bytes // 5, 1)
    min_hashes = _hash_substrings(text, ngram_size)
    window_size = ngram_size
    while step := min(window_size - ngram_size + 1, min_bytes - window_size):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        window_size = window_size + step
    return min_hashes


@dataclass(frozen=True)
class _BucketProcessor:
    """Executor-side deduplication steps, each operating on a single bucket."""

    min_bytes: int
    buckets: int
    shard_bytes: int
    crowded: int

    def announce(self, bucket_docs: pa.Table) -> pa.Table:
        """Split documents into segments and partition the segment metadata by anchor hash."""
        doc_ids, doc_offsets, text = _concat_documents(bucket_docs)
        doc_ids = doc_ids.drop_null().to_numpy()
        text = text[: doc_offsets[len(doc_ids)]]
        doc_starts = doc_offsets[: len(doc_ids)]
        window_limits = doc_offsets[1 : len(doc_ids) + 1] - self.min_bytes + 1
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for base in range(0, len(text) - self.min_bytes + 1, MAX_SEGMENT_LENGTH):
            chunk = text[base : base + MAX_SEGMENT_LENGTH + self.min_bytes - 1]
            min_hashes = compute_anchor_hashes(chunk, self.min_bytes)
            is_segment_start = np.r_[True, min_hashes[1:] != min_hashes[:-1]]
            is_segment_start[
                doc_starts[(doc_starts >= base) & (doc_starts < base + len(min_hashes))]
                - base
            ] = True
            starts.append(np.flatnonzero(is_segment_start) + base)
            anchors.append(min_hashes[starts[-1] - base])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        doc_indexes = np.searchsorted(doc_offsets, starts, side="right") - 1
        window_counts = (
            np.minimum(np.r_[starts, len(text)][1:], window_limits[doc_indexes])
            - starts
        )
        valid_indexes = np.flatnonzero(window_counts > 0)
        hash_quotients, bucket_ids = np.divmod(
            anchors[valid_indexes], np.uint64(self.buckets)
        )
        segments = np.empty(len(valid_indexes), _SEGMENT_DTYPE)
        segments["route"], segments["home"] = (
            hash_quotients,
            bucket_docs["bucket"][0].as_py(),
        )
        segments["start"], segments["strings"] = (
            starts[valid_indexes],
            window_counts[valid_indexes],
        )
        segments["doc_id"] = doc_ids[doc_indexes[valid_indexes]]
        return _pack_shuffle_blocks(segments, bucket_ids)

    def sift(self, blocks: pa.Table) -> pa.Table:
        """Select segments whose anchor occurs in multiple documents, keyed by source bucket."""
        segments = _unpack_segments(blocks)
        anchor_ids = pa.array(segments["route"]).dictionary_encode().indices.to_numpy()
        is_shared = (
            np.bincount(anchor_ids, _has_earlier_duplicate(segments, anchor_ids))[
                anchor_ids
            ]
            > 0
        )
        is_hot_key = np.bincount(anchor_ids)[anchor_ids] > self.crowded
        segments["route"] = np.where(
            is_hot_key, _BY_STRING, blocks["bucket"][0].as_py()
        )
        candidates = segments.compress(is_shared)
        return _pack_shuffle_blocks(candidates, candidates["home"])

    def send(self, bucket_docs: pa.Table, candidate_blocks: pa.Table) -> pa.Table:
        """Route candidate segments and their bytes, omitting the bytes of known duplicates."""
        _, _, text = _concat_documents(bucket_docs)
        segments = self._settle_copies(_unpack_segments(candidate_blocks), text)
        is_hot_key = segments["route"] == _BY_STRING
        regular_segments = segments.compress(~is_hot_key)
        hot_segments = segments.compress(is_hot_key)
        windows = np.repeat(hot_segments, hot_segments["strings"])
        windows["start"], windows["strings"] = (
            _expand_ranges(hot_segments["start"], hot_segments["strings"]),
            1,
        )
        hashes = _hash_substrings(text, self.min_bytes, windows["start"])
        windows["route"] = hashes % np.uint64(self.buckets)
        segments = np.concatenate(
            [regular_segments, self._settle_copies(windows, text)]
        )
        bucket_ids = np.where(
            segments["route"] == _SETTLED, segments["home"], segments["route"]
        )
        return _pack_shuffle_blocks(
            segments, bucket_ids, self._bytes_of(segments, text)
        )

    def compare(self, blocks: pa.Table) -> pa.Table:
        """Find runs of windows that also occur in an earlier document, keyed by source bucket."""
        segments = _unpack_segments(blocks)
        payloads = _to_binary_array(
            self._sizes(segments), _flatten_binary(blocks["text"])
        )
        content_ids = payloads.dictionary_encode().indices.to_numpy()
        is_known_duplicate = (segments["route"] == _SETTLED) | _has_earlier_duplicate(
            segments, content_ids
        )
        candidates = segments.compress(~is_known_duplicate)
        sizes = self._sizes(candidates)
        window_counts = candidates["strings"]
        offsets = np.cumsum(sizes) - sizes
        starts = _expand_ranges(offsets, window_counts)
        doc_ids = np.repeat(candidates["doc_id"], window_counts)
        text = _flatten_binary(payloads.filter(~is_known_duplicate))
        is_duplicate = np.zeros(len(text), bool)
        is_duplicate[starts] = (
            find_min_owners(text, starts, doc_ids, self.min_bytes, self.shard_bytes)
            < doc_ids
        )

        run_starts, run_ends = _find_runs(is_duplicate, offsets)
        segment_indexes = np.searchsorted(offsets, run_starts, side="right") - 1
        duplicates = candidates[segment_indexes]
        duplicates["start"] += run_starts - offsets[segment_indexes]
        duplicates["strings"] = run_ends - run_starts
        duplicates = np.concatenate([duplicates, segments.compress(is_known_duplicate)])
        return _pack_shuffle_blocks(duplicates, duplicates["home"])

    def cut(self, bucket_docs: pa.Table, duplicate_blocks: pa.Table) -> pa.Table:
        """Remove the duplicate byte ranges from a bucket's documents."""
        doc_ids, doc_offsets, text = _concat_documents(bucket_docs)
        duplicates = _unpack_segments(duplicate_blocks)
        end_offsets = np.zeros(len(text), np.int32)
        end_offsets[duplicates["start"]] = (
            duplicates["start"] + duplicates["strings"] + self.min_bytes - 1
        )
        is_duplicate = np.maximum.accumulate(end_offsets) > np.arange(
            len(text), dtype=np.int32
        )
        run_starts, run_ends = _find_runs(is_duplicate, doc_offsets[:-1])
        doc_indexes = np.searchsorted(doc_offsets, run_starts, side="right") - 1
        doc_starts = doc_offsets[doc_indexes]
        ranges = pa.StructArray.from_arrays(
            [run_starts - doc_starts, run_ends - doc_starts], ["start", "end"]
        )
        sizes = np.diff(doc_offsets)
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_bytes": sizes,
                "kept": _to_binary_array(
                    sizes
                    - np.bincount(doc_indexes, run_ends - run_starts, len(doc_ids)),
                    text[~is_duplicate],
                ),
                "removed": pa.ListArray.from_arrays(
                    np.searchsorted(run_starts, doc_offsets), ranges
                ),
            }
        )

    def _settle_copies(self, segments: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Mark segments that are exact duplicates of a segment in an earlier document."""
        content_ids = (
            self._bytes_of(segments, text).dictionary_encode().indices.to_numpy()
        )
        segments["route"][_has_earlier_duplicate(segments, content_ids)] = _SETTLED
        return segments

    def _sizes(self, segments: np.ndarray) -> np.ndarray:
        """Return each segment's shuffle payload size in bytes, which is zero for known duplicates."""
        sizes = segments["strings"].astype(np.int64) + self.min_bytes - 1
        return sizes * (segments["route"] != _SETTLED)

    def _bytes_of(self, segments: np.ndarray, text: np.ndarray) -> pa.Array:
        sizes = self._sizes(segments)
        return _to_binary_array(
            sizes, text.take(_expand_ranges(segments["start"], sizes))
        )


def _hash_substrings(
    text: np.ndarray, length: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash the ``length`` bytes at each offset in ``starts``, defaulting to all valid offsets."""
    count = len(text) - length + 1 if starts is None else len(starts)
    hashes = np.ones(count, np.uint64)
    if count:
        words = uint64_windows(text) << np.uint64(8 * max(8 - length, 0))
        for offset in [*range(0, length - 8, 8), max(length - 8, 0)]:
            hashes += (
                words[offset : offset + count]
                if starts is None
                else words[starts + offset]
            )
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
    return hashes


def _has_earlier_duplicate(segments: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of segments whose group has a smaller document id. Group ids are zero-based."""
    doc_ids = segments["doc_id"].copy()
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand (start, size) ranges into a flat array of positions."""
    ends = np.cumsum(sizes, dtype=np.int64)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(
        sizes.sum(dtype=np.int64)
    )


def _find_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of True values, split at ``boundaries``."""
    continues_run = np.r_[False, mask] & np.r_[mask, False]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def _concat_documents(
    bucket_docs: pa.Table,
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
    """Return document ids, offsets and concatenated bytes, sorted so all steps agree on offsets."""
    bucket_docs = bucket_docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    sizes = pc.binary_length(bucket_docs["text"]).to_numpy()
    return (
        bucket_docs["doc_id"],
        np.r_[0, np.cumsum(sizes, dtype=np.int64)],
        _flatten_binary(bucket_docs["text"]),
    )


def _pack_shuffle_blocks(
    segments: np.ndarray, bucket_ids: np.ndarray, payloads: pa.Array | None = None
) -> pa.Table:
    """Serialize segments and their optional payloads into one row per destination bucket."""
    sort_keys = np.sort(bucket_ids.astype(np.int64) << 32 | np.arange(len(bucket_ids)))
    order = sort_keys & 0xFFFFFFFF
    bucket_ids = sort_keys >> 32
    bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    counts = np.diff(bucket_starts, append=len(bucket_ids))
    texts = pa.nulls(len(bucket_starts), pa.binary())
    if payloads is not None:
        payloads = payloads.take(order)
        sizes = pc.binary_length(payloads).to_numpy()
        texts = _to_binary_array(
            np.add.reduceat(sizes, bucket_starts), _flatten_binary(payloads)
        )
    serialized = _to_binary_array(
        counts * _SEGMENT_DTYPE.itemsize, segments.take(order).view(np.uint8)
    )
    return pa.table(
        {
            "bucket": bucket_ids[bucket_starts].astype(np.int32),
            "stretches": serialized,
            "text": texts,
        }
    )


def _unpack_segments(blocks: pa.Table) -> np.ndarray:
    return _flatten_binary(blocks["stretches"]).copy().view(_SEGMENT_DTYPE)


def _to_binary_array(sizes: np.ndarray, data: np.ndarray) -> pa.Array:
    offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _flatten_binary(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the concatenated bytes of an Arrow binary array."""
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not len(values):
        return np.empty(0, np.uint8)
    _, offsets, data = values.cast(pa.binary()).buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data, np.uint8)[start:end]
