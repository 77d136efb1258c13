"""Detect credentials in text using only built-in DataFrame functions.

Regular expressions match the well-known formats. Every other long token is scored by two
character-level Markov chains, one trained on random strings and one on ordinary identifiers.
A token that is far more likely under the first is reported as ``random``.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.llm.rows import bounded_sample

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_=-]"

# Match a password or token assignment, an AWS access key, and a long hexadecimal string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
AWS_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_PATTERN = "[0-9a-f]{32,}"
MIN_ASSIGNED_CHARS = 8

SECRET_KINDS = ("assign", "access", "hex", "random")


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier) for each character transition."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score a token. Positive means it is more like a random string than an identifier."""
        return F.aggregate(self._step_ratios(token), F.lit(0.0), lambda acc, x: acc + x)

    def has_random_run(
        self, token: Column, min_chars: int, min_log_ratio: float
    ) -> Column:
        """Check if a substring of at least ``min_chars`` averages ``min_log_ratio`` or more."""
        window_size = max(min_chars - 1, 0)

        def make_state(window_sum: Column, prefix_sum: Column, found: Column) -> Column:
            return F.struct(
                window_sum.alias("last"),
                prefix_sum.alias("before"),
                found.alias("found"),
            )

        def meets_threshold(state: Column, end: Column) -> Column:
            return state.found | (
                (end >= window_size) & (state.last + state.before >= min_log_ratio)
            )

        def scan_scores(scores: Column) -> Column:
            # The best substring ending here is the minimum-length window plus its best prefix.
            def slide_window(state: Column, i: Column) -> Column:
                outgoing = F.coalesce(F.get(scores, i - window_size), F.lit(0.0))
                prefix_sum = F.greatest(state.before + outgoing, F.lit(0.0))
                return make_state(
                    state.last + F.get(scores, i) - outgoing,
                    prefix_sum,
                    meets_threshold(state, i),
                )

            initial = make_state(F.lit(0.0), F.lit(0.0), F.lit(False))
            indices = F.transform(scores, lambda _, i: i)
            return F.aggregate(
                indices,
                initial,
                slide_window,
                lambda state: meets_threshold(state, F.size(scores)),
            )

        return _let(
            F.transform(self._step_ratios(token), lambda x: x - min_log_ratio),
            scan_scores,
        )

    def _step_ratios(self, token: Column) -> Column:
        lookup = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return _let(
            lookup,
            lambda ratios: F.transform(_bigram_ids(token), lambda i: F.get(ratios, i)),
        )


def train_randomness_model(
    samples: DataFrame, smoothing: float = 0.5
) -> RandomnessModel:
    """Fit the model from the character bigram counts of ``token``, grouped by ``is_secret``.

    Rows with a null are ignored, and tokens are split at characters outside the alphabet. If
    either class has no samples, all log ratios are zero and the model reports nothing.
    """
    segments = F.regexp_extract_all("token", F.lit(f"{TOKEN_CHAR_PATTERN}{{2,}}"), 0)
    bigrams = (
        samples.filter("is_secret IS NOT NULL")
        .select("is_secret", F.explode(segments).alias("run"))
        .select("is_secret", F.explode(_bigram_ids(F.col("run"))).alias("step"))
    )
    alphabet_size = len(ALPHABET)
    bigram_counts = Counter()
    context_counts = Counter()
    for is_secret, bigram, count in (
        bigrams.groupBy("is_secret", "step").count().collect()
    ):
        bigram_counts[is_secret, bigram] = count
        context_counts[is_secret, bigram // alphabet_size] += count
    if len({is_secret for is_secret, _ in bigram_counts}) < 2:
        return RandomnessModel((0.0,) * alphabet_size**2)

    def estimate_prob(is_secret: bool, bigram: int) -> float:
        return (bigram_counts[is_secret, bigram] + smoothing) / (
            context_counts[is_secret, bigram // alphabet_size]
            + smoothing * alphabet_size
        )

    ratios = (
        estimate_prob(True, bigram) / estimate_prob(False, bigram)
        for bigram in range(alphabet_size**2)
    )
    return RandomnessModel(tuple(round(math.log(ratio), 4) for ratio in ratios))


def generate_labelled_samples(docs: DataFrame, max_documents: int = 1000) -> DataFrame:
    """Generate synthetic (``token``, ``is_secret``) samples from an unlabelled corpus.

    Each three-word phrase in up to ``max_documents`` documents yields two samples: an identifier
    in a common naming style, and a random-looking hash in a common encoding.
    """
    sampled_docs = bounded_sample(
        docs.select("doc_id", "text"), F.col("doc_id"), max_documents
    )
    phrase_matches = F.regexp_extract_all(
        F.lower("text"), F.lit(r"\b[a-z]++ [a-z]++ [a-z]++"), 0
    )
    phrases = sampled_docs.select(F.explode(phrase_matches).alias("phrase")).distinct()
    digits = "string(crc32(phrase))"
    identifier_exprs = (
        "replace(phrase, ' ', '')",
        "replace(phrase, ' ', '_')",
        "replace(phrase, ' ', '-')",
        "replace(phrase, ' ', '/')",
        "replace(phrase, ' ', IF(crc32(phrase) % 2 = 0, '+', '='))",
        "replace(initcap(phrase), ' ', '')",
        "replace(initcap(phrase), ' ', substr('-_/', crc32(phrase) % 4 + 1, 1))",
        "replace(upper(phrase), ' ', '_')",
        f"replace(phrase, ' ', substr('-_/', crc32(phrase) % 4 + 1, 1)) || right({digits}, 2)",
        f"replace(concat_ws(' ', right({digits}, 4), phrase, {digits}), ' ', '-')",
        f"{digits} || repeat(substr('0-=_/', crc32(phrase) % 5 + 1, 1), 4)",
    )
    digest = "sha2(phrase, 256)"
    base64 = f"base64(unhex({digest}))"
    secret_exprs = (
        f"left({digest}, 32)",
        f"upper(left({digest}, 32))",
        base64,
        f"translate({base64}, '+/=', '-_')",
        f"translate({base64}, '+/=', '')",
        f"upper(translate({base64}, '+/=', ''))",
        f"lower(translate({base64}, '+/=', ''))",
    )

    def choose_by_hash(exprs: tuple[str, ...]) -> str:
        return f"elt(pmod(hash(phrase), {len(exprs)}) + 1, {', '.join(exprs)})"

    return phrases.selectExpr(
        f"stack(2, {choose_by_hash(identifier_exprs)}, false, {choose_by_hash(secret_exprs)}, true) AS (token, is_secret)"
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_chars: int = 20,
    min_log_ratio: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``).

    A token is ``random`` if any substring of at least ``min_chars`` reaches ``min_log_ratio`` per
    character, so a key inside a long path is still detected. The span covers the whole token.
    Offsets are in code points, zero-based and end-exclusive. Spans are sorted by start, then in
    ``SECRET_KINDS`` order. Spans of different kinds may overlap, but a token that fully matches a
    pattern is not also reported as ``random``. Rows are scanned independently without a shuffle,
    so duplicate rows and null ids are preserved. Null and empty texts have no spans.
    """
    text = F.coalesce("text", F.lit(""))

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def is_random_token(match: Column) -> Column:
        is_known_format = match.rlike(f"^({AWS_ACCESS_KEY_PATTERN}|{HEX_PATTERN})$")
        return ~is_known_format & model.has_random_run(match, min_chars, min_log_ratio)

    rules = (
        (ASSIGNMENT_PATTERN, has_long_value),
        (AWS_ACCESS_KEY_PATTERN, F.isnotnull),
        (HEX_PATTERN, F.isnotnull),
        (f"{TOKEN_CHAR_PATTERN}{{{min_chars},}}", is_random_token),
    )
    raw_spans = F.concat(
        *(_find_match_spans(text, rank, *rule) for rank, rule in enumerate(rules))
    )
    spans = F.transform(
        F.sort_array(raw_spans),
        lambda span: F.struct(
            F.get(F.lit(list(SECRET_KINDS)), span.rank).alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return docs.select("doc_id", spans.alias("spans"))


def _find_match_spans(
    text: Column, rank: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Locate the matches that satisfy ``predicate`` by accumulating match and gap lengths."""

    def build_span(match: Column, end: Column) -> Column:
        start = (end - F.length(match)).alias("start")
        return F.when(
            predicate(match),
            F.struct(start, F.lit(rank).alias("rank"), end.alias("end")),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.split(text, pattern)
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            matches, _running_totals(F.array_compact(lengths)), build_span
        )
        return F.when(F.size(matches) > 0, F.array_compact(spans)).otherwise(F.array())

    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _running_totals(numbers: Column, block_size: int = 256) -> Column:
    """Compute cumulative sums in blocks, because each append copies the whole array."""

    def compute_prefix_sums(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit([0]),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def compute_block_sums(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(block_size))
        return F.transform(
            starts,
            lambda start: compute_prefix_sums(F.slice(values, start, block_size)),
        )

    def add_offset(sums: Column, offset: Column) -> Column:
        return F.transform(F.slice(sums, 2, block_size), lambda total: total + offset)

    def merge_blocks(blocks: Column) -> Column:
        offsets = compute_prefix_sums(
            F.transform(blocks, lambda sums: F.element_at(sums, -1))
        )
        return F.flatten(F.array_compact(F.zip_with(blocks, offsets, add_offset)))

    return _let(_let(numbers, compute_block_sums), merge_blocks)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _bigram_ids(token: Column) -> Column:
    """Encode each pair of adjacent characters in a token as an integer id."""

    def encode_bigrams(codes: Column) -> Column:
        next_codes = F.slice(codes, 2, F.size(codes))
        return F.array_compact(
            F.zip_with(codes, next_codes, lambda a, b: a * len(ALPHABET) + b)
        )

    def encode_char(character: Column) -> Column:
        return F.nullif(F.position(character, F.lit(ALPHABET)), F.lit(0)) - 1

    return _let(F.transform(F.split(token, ""), encode_char), encode_bigrams)
