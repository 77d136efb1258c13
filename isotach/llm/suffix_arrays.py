"""Build per-shard suffix arrays in NumPy and merge them to find each substring's minimum owner."""

from __future__ import annotations

import numpy as np

MAX_SHARD_BYTES = 2**21 - 1
LANE_POSITIONS = 32


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a byte array by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes that share their first ``depth`` bytes form a group. Sorting a group by the ranks of
    the suffixes ``depth`` bytes later doubles the depth, and singleton groups are never revisited.
    Rank, key and position are packed into one integer, so one sort handles all unsorted groups.
    """
    size = len(text)
    index_bits = len(text).bit_length()
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    symbol_ranks = np.cumsum(np.bincount(text, minlength=256) > 0)
    symbol_bits = int(symbol_ranks[-1]).bit_length() or 1
    depth = min((63 - index_bits) // symbol_bits, size)
    symbols = symbol_ranks.astype(np.int16).take(text)
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys[: size - offset] |= symbols[offset:]

    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    while len(slots):
        keys <<= index_bits
        keys |= suffixes
        keys.sort()
        suffix_array[slots] = suffixes = keys & ((1 << index_bits) - 1)
        keys >>= index_bits
        is_boundary = np.r_[True, keys[1:] != keys[:-1], True]
        ranks[suffixes] = group_ranks = (
            np.maximum.accumulate(slots * is_boundary[:-1]) + 1
        )
        unsorted = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots = slots.take(unsorted)
        suffixes = suffixes.take(unsorted)
        keys = group_ranks.take(unsorted) << index_bits
        keys |= ranks[min(depth, size) :].take(suffixes, mode="clip")
        depth *= 2
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor in the array.

    Lengths are in bytes and capped at ``max_lcp``. Kasai's algorithm scans in text order, because
    the LCP drops by at most one from one position to the next. This version vectorizes many short
    scans and compares eight bytes at a time.
    """
    size, words = len(text), uint64_windows(text)
    predecessors = np.empty(size, np.int32)
    permuted_lcp = np.empty(size, np.int32)
    predecessors[suffix_array] = np.r_[size, suffix_array][:-1]

    def count_matching_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff_bits = words.take(left) ^ words.take(right)
        return np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3

    lower_bound = np.zeros(size // LANE_POSITIONS + 1, np.int64)
    for offset in range(min(LANE_POSITIONS, size)):
        suffixes = np.arange(offset, size, LANE_POSITIONS)
        prev_suffixes = predecessors[offset::LANE_POSITIONS].astype(np.int64)
        upper_bound = np.minimum(size - np.maximum(suffixes, prev_suffixes), max_lcp)
        lcp = np.minimum(lower_bound[: len(suffixes)], upper_bound)
        lcp += (matched := count_matching_bytes(suffixes + lcp, prev_suffixes + lcp))
        active = np.flatnonzero((matched == 8) & (lcp < upper_bound))
        while len(active):
            active_lcp = lcp[active]
            matched = count_matching_bytes(
                suffixes[active] + active_lcp, prev_suffixes[active] + active_lcp
            )
            lcp[active] = active_lcp = active_lcp + matched
            active = active[(matched == 8) & (active_lcp < upper_bound[active])]
        permuted_lcp[offset::LANE_POSITIONS] = lcp = np.minimum(lcp, upper_bound)
        lower_bound = np.maximum(lcp - 1, 0)
    return permuted_lcp.take(suffix_array)


def find_min_owners(
    text: np.ndarray,
    starts: np.ndarray,
    owners: np.ndarray,
    length: int,
    shard_bytes: int,
) -> np.ndarray:
    """Return the minimum owner of the ``length``-byte substring at each offset in ``starts``.

    ``starts`` must be ascending. In a shard's suffix array, equal substrings form a contiguous
    run with long common prefixes. One representative per run is looked up by binary search in the
    merged array of the previous shards, and inserted if it is new.
    """
    if not len(starts):
        return owners
    substrings = np.ndarray(len(text) - length + 1, f"S{length}", text, strides=1)
    merged = np.empty(0, np.int64)
    canonical_indices = np.empty(len(starts), np.int64)
    shard_boundaries = np.flatnonzero(np.diff(starts // shard_bytes)) + 1
    for indices in np.split(np.arange(len(starts)), shard_boundaries):
        first_start = starts[indices[0]]
        last_start = starts[indices[-1]]
        shard = text[first_start : last_start + length]
        suffix_array = build_suffix_array(shard)
        run_ids = np.cumsum(build_lcp_array(shard, suffix_array, length) < length)
        index_by_offset = np.full(len(shard), -1, np.int32)
        index_by_offset[starts[indices] - first_start] = indices
        sorted_indices = index_by_offset.take(suffix_array)
        selected = np.flatnonzero(sorted_indices >= 0)
        sorted_indices = sorted_indices[selected]
        is_run_start = np.diff(run_ids[selected], prepend=-1) > 0

        representatives = sorted_indices[is_run_start]
        shard_strings = substrings[starts[representatives]]
        merged_strings = substrings[starts[merged]]
        positions = np.searchsorted(merged_strings, shard_strings)
        is_duplicate = positions < len(merged)
        is_duplicate[is_duplicate] = (
            merged_strings[positions[is_duplicate]] == shard_strings[is_duplicate]
        )
        representatives[is_duplicate] = merged[positions[is_duplicate]]
        merged = np.insert(
            merged, positions[~is_duplicate], representatives[~is_duplicate]
        )
        canonical_indices[sorted_indices] = representatives[np.cumsum(is_run_start) - 1]

    min_owners = owners.copy()
    np.minimum.at(min_owners, canonical_indices, owners)
    return min_owners[canonical_indices]


def uint64_windows(text: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset, including ``len(text)``, as a uint64."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text) + 1, "<u8", padded, strides=1).copy()
