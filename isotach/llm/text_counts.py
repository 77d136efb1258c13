"""Document-level text counts used by the quality rules and the quality classifier."""

from __future__ import annotations

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from isotach.llm.rows import utf8

REPEAT_NGRAM_SIZE = 5
SHORT_WORD_BYTES = 3

_UTF8_START_BYTES = set(range(256)) - set(range(0x80, 0xC0))
_BYTE_CLASSES = {
    "word_chars": _UTF8_START_BYTES - set(string.whitespace.encode()),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_stops": b".?",
    "n_digits": string.digits.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in _BYTE_CLASSES.values()
    ]
)

COUNT_FIELDS = (
    *_BYTE_CLASSES,
    "n_words",
    "n_distinct_words",
    "n_short_words",
    "n_commonest_word",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all ``COUNT_FIELDS`` for each UTF-8 text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line, and ``n_repeat_words`` counts words inside a repeated 5-gram.
    """
    counts = np.array([_compute_counts(text.as_py()) for text in texts], np.int64)
    return dict(zip(COUNT_FIELDS, counts.reshape(-1, len(COUNT_FIELDS)).T))


def text_counts(text_col: str = "text") -> Column:
    """Return a struct of counts for a text column. All counts are zero for null or empty text."""

    @F.arrow_udf(", ".join(f"{field} bigint" for field in COUNT_FIELDS))
    def compute_batch_counts(texts: pa.Array) -> pa.Array:
        return pa.record_batch(compute_text_counts(texts)).to_struct_array()

    return compute_batch_counts(utf8(text_col))


def _compute_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    word_counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        *_BYTE_CLASS_MATRIX @ np.bincount(np.frombuffer(text, np.uint8), minlength=256),
        len(words),
        len(word_counts),
        sum(
            count
            for word, count in word_counts.items()
            if len(word) <= SHORT_WORD_BYTES
        ),
        max(word_counts.values(), default=0),
        _count_repeated_words(words),
        len(lines),
        len(lines) - len(set(lines)),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        map(b" ".join, zip(*(words[offset:] for offset in range(REPEAT_NGRAM_SIZE))))
    )
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(ngram_counts.get, ngrams), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_NGRAM_SIZE)))
