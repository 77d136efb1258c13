"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    return compute_simhash(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    )


def compute_simhash(hashes: list[int]) -> int:
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each ID to its component's smallest ID, linking pairs within the Hamming distance."""
    labels = {key: key for key in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance and labels[
            a
        ] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(assign_pattern, text or "", re.I | re.A)
            if len(m[2]) >= 8
        ),
        *(
            ("access", m)
            for m in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(m[0]) >= 16
        ),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def compute_base_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = WORD_PATTERN.findall(text or "")
    lines = (text or "").split("\n")
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(
            bool(WORD_PATTERN.search(line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def cut_repeats(
    docs: list[tuple[int | None, str | None]], min_length: int
) -> list[tuple]:
    """Deduplicate substrings, returning (ID, size, retained bytes, removed ranges) per document."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, text in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for start in range(len(text) - min_length + 1):
            first_doc_ids.setdefault(text[start : start + min_length], doc_id)
    results = []
    for doc_id, text in encoded_docs:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1 if doc_id is not None else 0):
            if first_doc_ids[text[start : start + min_length]] < doc_id:
                duplicate_mask[start : start + min_length] = b"x" * min_length
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                retained_bytes,
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            )
        )
    return results
