"""Extract the article text of each web page by comparing it with other pages from the same host.

Pages are grouped by host into cohorts of bounded size, and a template is inferred for each cohort.
The article is the part of the template whose slots contain the most page-specific text.
Recurring texts are counted across the whole host first, as a cohort may have few pages per layout.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import dropwhile, filterfalse

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.llm.html_blocks import PROSE_TAGS, ParseEvent, parse_blocks
from isotach.llm.page_templates import SlotValue, Role, Template
from isotach.llm.rows import skew_aware_left_join, utf8
from isotach.workspace import SHUFFLE_CLEANUP_CONF, session_settings, materialize

COHORT_PAGES = 100
COHORT_BYTES = 8 << 20
HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"

# Tags, and keywords in classes, ids and roles, that mark boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?:^|[-_])(?:ad|advert|advertisement|banner|breadcrumb|comment|complementary|consent"
    r"|contentinfo|cookie|footer|header|hidden|masthead|menu|modal|nav|navbar|navigation|newsletter"
    r"|notice|pagination|popup|promo|related|replies|reply|share|sidebar|social|sponsor|sponsored"
    r"|subscribe|widget)s?(?:$|[-_\d])"
)
# Names such as "has-sidebar" or "tag-social" describe the page and do not mark boilerplate.
MODIFIER_NAME_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|no|with|without)[-_]|^(?:category|tag)-"
)

# A slot is boilerplate if this fraction of its text is links or recurs on at least this many pages.
BOILERPLATE_THRESHOLD = 0.7
MIN_PAGE_FREQUENCY = 3

# Weight multiplier for text inside an article element or within a byline's length of a headline.
CONTENT_HINT_WEIGHT = 3
MAX_BYLINE_CHARS = 80


def extract_articles(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and article ``text``, with one line per text block.

    Null or empty HTML and pages without an article yield an empty string. URLs that are null or
    have no host are grouped as one host. Duplicate rows are preserved but count once for template
    inference. Single-page hosts are extracted from markup alone. Ties go to the first container.
    """
    host = F.xxhash64(
        F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), HOST_PATTERN, 1)
    )
    with_host = pages.select(
        "page_id", "url", utf8("html").alias("html"), host.alias("host")
    )
    size_ratio = F.greatest(
        F.count("*") / cohort_pages, F.sum(F.length("html")) / COHORT_BYTES
    )
    n_cohorts = F.ceil(size_ratio).alias("cohorts")
    large_hosts = materialize(
        with_host.groupBy("host").agg(n_cohorts).filter("cohorts > 1"), "hosts"
    )
    cohort = F.pmod(
        F.xxhash64("page_id", "url", "html"), F.coalesce("cohorts", F.lit(1))
    )
    with_cohort = skew_aware_left_join(
        with_host, large_hosts, "host", "cohorts"
    ).withColumn("cohort", cohort)
    recurring = _find_recurring_texts(with_cohort.filter("cohorts > 1"), cohort_pages)
    return (
        with_cohort.groupBy("host", "cohort")
        .cogroup(recurring.groupBy("host", "cohort"))
        .applyInArrow(_extract_cohort, "page_id bigint, url string, text string")
    )


def _find_recurring_texts(pages: DataFrame, cohort_pages: int) -> DataFrame:
    """Return the ``text`` hashes that recur across a host, for each ``host`` and ``cohort``.

    ``witnesses`` counts distinct pages with the text at the same DOM path, scaled to at most
    ``cohort_pages`` pages with that path, so chance matches do not become boilerplate as hosts grow.
    """
    schema = "host bigint, cohort bigint, page bigint, keys array<struct<place:bigint,text:bigint>>"
    hashed_pages = pages.select(
        "host", "cohort", F.xxhash64("html").alias("page"), "html"
    )
    page_keys = materialize(
        hashed_pages.mapInArrow(_extract_text_keys, schema), "texts", "zstd"
    )
    distinct_pages = page_keys.rows.dropDuplicates(["host", "page"])
    text_counts = (
        distinct_pages.select(F.inline("keys")).groupBy("place", "text").count()
    )
    paths = distinct_pages.select(
        F.explode(F.array_distinct("keys.place")).alias("place")
    )
    path_counts = paths.groupBy("place").agg(F.count("*").alias("users"))
    page_frequency = F.expr(f"least(count, count * {cohort_pages} div users)").alias(
        "witnesses"
    )
    candidates = text_counts.filter(f"count >= {MIN_PAGE_FREQUENCY}").join(
        path_counts, "place"
    )
    frequent = candidates.select("text", "count", page_frequency).filter(
        f"witnesses >= {MIN_PAGE_FREQUENCY}"
    )
    cohort_texts = page_keys.rows.select(
        "host", "cohort", F.explode("keys.text").alias("text")
    )
    with session_settings(pages.sparkSession, SHUFFLE_CLEANUP_CONF):
        lookup = materialize(frequent, "stock")
        matched = skew_aware_left_join(cohort_texts, lookup, "text", "count").filter(
            "witnesses IS NOT NULL"
        )
        recurring = materialize(matched.drop("count").distinct(), "recurring")
    page_keys.free()
    lookup.free()
    return recurring.rows


def _extract_text_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys_type = pa.list_(pa.struct({"place": pa.int64(), "text": pa.int64()}))
    for batch in batches:
        pages = (
            parse_blocks(html.as_py().decode(errors="replace"))
            for html in batch["html"]
        )
        keys = (
            list(set(hashes))
            for hashes in map(_hash_page_texts, pages, batch["host"].to_pylist())
        )
        yield batch.drop_columns("html").append_column(
            "keys", pa.array(keys, keys_type)
        )


def _hash_page_texts(page: list[ParseEvent], host: int) -> Iterator[tuple[int, int]]:
    """For each text block, yield host-scoped hashes of its DOM path and of that path plus text."""

    def chain_hash(parent_hash: int, value: str) -> int:
        return (
            xxhash.xxh64_intdigest(value.encode(errors="replace"), parent_hash % 2**64)
            - 2**63
        )

    path_stack = [host]
    for kind, element, text, _ in page:
        if kind == "start":
            names = (name for name in element.names if not name[-3:].isdigit())
            path_stack.append(
                chain_hash(path_stack[-1], " ".join((element.tag, *names)))
            )
        elif kind == "end":
            path_stack.pop()
        else:
            yield path_stack[-1], chain_hash(path_stack[-1], text)


def _extract_cohort(cohort: pa.Table, recurring: pa.Table) -> pa.Table:
    htmls = cohort["html"].to_pylist()
    distinct_htmls = sorted(set(htmls))
    pages = [parse_blocks(html.decode(errors="replace")) for html in distinct_htmls]
    template = Template(pages)
    if page_counts := dict(
        zip(recurring["text"].to_pylist(), recurring["witnesses"].to_pylist())
    ):
        for page, values in zip(pages, template.fillings):
            for i, (_, text_hash) in enumerate(
                _hash_page_texts(page, recurring["host"][0].as_py())
            ):
                if page_counts.get(text_hash, 0) > values[i].pages:
                    values[i] = values[i]._replace(pages=page_counts[text_hash])
    extractor = _ArticleExtractor(template)
    text_by_html = dict(
        zip(distinct_htmls, map(extractor.article, pages, template.fillings))
    )
    extracted = pa.array([text_by_html[html] for html in htmls], pa.string())
    return cohort.select(["page_id", "url"]).append_column("text", extracted)


@dataclass(frozen=True, slots=True)
class _RoleContext:
    """Context that a role inherits from its ancestors."""

    container: Role
    article: Role | None = None
    furniture: bool = False
    listed: bool = False
    in_record: bool = False
    weight: float = 1.0


class _ArticleExtractor:
    """Identifies a template's article slots once, then extracts them from each page."""

    def __init__(self, template: Template) -> None:
        self.template = template
        self._leads_to_article: set[Role] = set()
        for role in reversed(template.roles):
            if role.tag in ("h1", "main") or role in self._leads_to_article:
                self._leads_to_article |= {role, role.parent}
        self._settings = {template.roles[0]: _RoleContext(template.roles[0])}
        for role in template.roles[1:]:
            self._settings[role] = self._setting(role)

        self._votes: Counter[Role] = Counter()
        by_slot = defaultdict(list)
        for page_values in template.fillings:
            self._vote(page_values)
            for value in page_values:
                by_slot[value.slot or value.role].append(value)
        self._links = {
            slot for slot, values in by_slot.items() if _is_link_dense(values)
        }
        self._stock = {
            slot for slot, values in by_slot.items() if _is_recurring(values)
        }
        self._bylines = {slot for slot, values in by_slot.items() if _is_short(values)}

    def article(self, page: list[ParseEvent], values: list[SlotValue]) -> str:
        """Return the text of the page's top-scoring container, preceded by its headline and lead."""
        roles = [self.template.role_of[event.element] for event in page]
        best = max(roles, key=self._votes.__getitem__)
        if not self._votes[best]:
            return ""
        region = self._settings[best].article or best
        preceding = []
        body = []
        in_region = False
        remaining = iter(values)
        for event, role in zip(page, roles):
            if event.text:
                value = next(remaining)
                if in_region or not body:
                    (body if in_region else preceding).append(value)
            elif role is region:
                in_region = event.kind == "start"

        content = self._without_boilerplate(body)
        if content and all(value.role.tag != "h1" for value in content):
            content = self._opening(preceding) + content
        return "\n".join(value.part.text for value in content)

    def _vote(self, values: list[SlotValue]) -> None:
        """Split a page's vote among its containers, weighted by their page-specific text."""
        scores = Counter()
        weights = {}
        since_headline = math.inf
        for value in values:
            if not (context := self._settings[value.role]).furniture:
                non_link_chars = len(value.part.text) - value.part.link_chars
                is_headline = value.role.tag == "h1"
                has_hint = (
                    context.article or is_headline or since_headline < MAX_BYLINE_CHARS
                )
                weight = weights.setdefault(
                    context.container, CONTENT_HINT_WEIGHT if has_hint else 1
                )
                scores[context.container] += (
                    weight * context.weight * non_link_chars / value.pages
                )
                since_headline = 0 if is_headline else since_headline + non_link_chars
        total = scores.total() or 1
        self._votes.update(
            {container: score / total for container, score in scores.items()}
        )

    def _without_boilerplate(self, values: list[SlotValue]) -> list[SlotValue]:
        """Drop link lists, recurring text and records, unless they make up the article body."""
        values = [value for value in values if not self._settings[value.role].furniture]
        flag_sets = [self._traits(value) for value in values]
        sizes = Counter()
        for value, flags in zip(values, flag_sets):
            is_body = value.role.tag == "p" and not flags
            sizes[flags] += (
                math.inf if is_body else len(value.part.text) - value.part.link_chars
            )
        dominant = max(sizes, key=sizes.get, default=None)
        return [
            value
            for value, flags in zip(values, flag_sets)
            if flags <= dominant or value.role.tag == "h1"
        ]

    def _traits(self, value: SlotValue) -> frozenset[str]:
        slot = value.slot or value.role
        flags = {
            "links": slot in self._links,
            "stock": slot in self._stock,
            "record": self._settings[value.role].in_record,
        }
        return frozenset(name for name, is_set in flags.items() if is_set)

    def _opening(self, preceding: list[SlotValue]) -> list[SlotValue]:
        """Return the headline and lead paragraphs from the text blocks preceding the body."""
        headline = self._headline(preceding)
        if headline is None:
            return []
        container = self._settings[headline.role].container

        def is_lead(value: SlotValue) -> bool:
            context = self._settings[value.role]
            in_container = context.container is container and not context.furniture
            is_prose = value.role.tag == "p" and value.slot not in self._bylines
            return in_container and is_prose and not self._traits(value)

        element = headline.part.element
        following = dropwhile(
            lambda value: value.part.element is not element, preceding
        )
        return [
            value
            for value in following
            if value.part.element is element or is_lead(value)
        ]

    def _headline(self, preceding: list[SlotValue]) -> SlotValue | None:
        """Return the last page-specific h1, or else an h2 within a byline's length of the body."""
        fallback, distance = None, 0
        for value in reversed(preceding):
            if value.slot and not self._settings[value.role].furniture:
                if value.role.tag == "h1":
                    return value
                if value.role.tag == "h2" and distance < MAX_BYLINE_CHARS:
                    fallback = fallback or (None if self._traits(value) else value)
            distance += len(value.part.text)
        return fallback

    def _setting(self, role: Role) -> _RoleContext:
        """Build a role's context. Prose and repeated classes inherit the enclosing container."""
        context = self._settings[role.parent]
        repeats = self.template.class_of(role).repeats
        if role.tag not in PROSE_TAGS and not repeats and not context.listed:
            article = role if role.tag == "article" else context.article
            context = replace(context, container=role, article=article)
        elif (
            repeats
            and role.tag in ("div", "article", "li")
            and role.elements[0].children
        ):
            # Weight a list of repeated items, such as comments, as a single item.
            weight = context.weight * min(
                len(role.parent.elements) / len(role.elements), 1
            )
            in_record = context.in_record or _has_metadata_fields(role)
            context = replace(context, in_record=in_record, weight=weight)

        names = {name for element in role.elements for name in element.names}
        hints = filterfalse(MODIFIER_NAME_PATTERN.search, names)
        has_hint = role.tag == "form" or any(
            map(BOILERPLATE_NAME_PATTERN.search, hints)
        )
        is_flagged = role.tag in BOILERPLATE_TAGS or (
            has_hint and role not in self._leads_to_article
        )
        is_boilerplate = context.furniture or is_flagged
        if role.tag == "h1" and context.article:
            is_boilerplate = self._settings[context.article].furniture
        return replace(
            context, furniture=is_boilerplate, listed=context.listed or repeats
        )


def _has_metadata_fields(role: Role) -> bool:
    """Check whether the elements pair text with a byline or container, as comments or teasers do."""
    child_types = {
        (child.tag, child.names[:1])
        for element in role.elements
        for child in element.children
    }
    return len(child_types) > 1 and any(
        tag not in PROSE_TAGS or names for tag, names in child_types
    )


def _is_link_dense(values: list[SlotValue]) -> bool:
    link_chars = sum(value.part.link_chars for value in values)
    return link_chars >= BOILERPLATE_THRESHOLD * sum(
        len(value.part.text) for value in values
    )


def _is_short(values: list[SlotValue]) -> bool:
    return sum(len(value.part.text) for value in values) < MAX_BYLINE_CHARS * len(
        values
    )


def _is_recurring(values: list[SlotValue]) -> bool:
    n_recurring = sum(
        value.pages >= MIN_PAGE_FREQUENCY or not value.slot for value in values
    )
    return n_recurring >= BOILERPLATE_THRESHOLD * len(values)
