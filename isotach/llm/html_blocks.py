"""Parse HTML into nested block elements and text segments, tolerating malformed markup."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from itertools import batched
from typing import NamedTuple

# Block-level tags for prose and page layout. All other tags are treated as inline.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption caption th".split()
)
LAYOUT_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup main "
    "menu nav section summary table td tr".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z) | [!?][^>]*+>?
      | (script|style|title|textarea|noscript|template|iframe|svg|select|button)
        (?:\s[^>]*+)?(?<!/)>.*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))"""
)
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?:[\s=]|$)|display:\s*none|aria-hidden=["']?true"""
)


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``names`` holds its classes, id and role, plus 'hidden' if it is hidden."""

    tag: str
    names: tuple[str, ...] = ()
    children: list[Element] = field(default_factory=list)


class ParseEvent(NamedTuple):
    """A start, end or text event for an element. ``link_chars`` counts characters of link text."""

    kind: str
    element: Element
    text: str = ""
    link_chars: int = 0


def parse_blocks(html: str) -> list[ParseEvent]:
    """Parse a page into events in document order, under a single root element.

    Every start event has a matching end event. Character references are decoded and whitespace
    is collapsed. A line break ends a text segment. Scripts, styles, comments and form controls
    are skipped.
    """
    stack = [Element("body")]
    events, depth_by_tag = [ParseEvent("start", stack[0])], dict.fromkeys(
        PROSE_TAGS | LAYOUT_TAGS, 0
    )
    text_buffer, link_chars, in_link = [], 0, False

    def flush_text() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            events.append(
                ParseEvent("text", stack[-1], text, min(link_chars, len(text)))
            )
        text_buffer.clear()
        link_chars = 0

    def close_element() -> str:
        events.append(ParseEvent("end", stack.pop()))
        depth_by_tag[events[-1].element.tag] -= 1
        return events[-1].element.tag

    sentinel_break = (None, "", "br", "")
    for text, _, closing, tag, attributes in batched(
        [*_MARKUP_PATTERN.split(html), *sentinel_break], 5
    ):
        if text:
            text_buffer.append(unescape(text))
            link_chars += len(text_buffer[-1]) * in_link
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif text_buffer and (tag in depth_by_tag or tag in ("br", "hr")):
            flush_text()
        if tag not in depth_by_tag:
            continue
        if closing:
            in_link = False
            while depth_by_tag[tag] and close_element() != tag:
                pass
        else:
            while stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                close_element()
            stack[-1].children.append(
                Element(tag, _extract_names(attributes) if attributes else ())
            )
            stack.append(stack[-1].children[-1])
            depth_by_tag[tag] += 1
            events.append(ParseEvent("start", stack[-1]))
    return events + [ParseEvent("end", element) for element in reversed(stack)]


def _extract_names(attributes: str) -> tuple[str, ...]:
    attributes = attributes.lower()
    names = " ".join(map("".join, _NAME_ATTRIBUTE_PATTERN.findall(attributes))).split()
    return (*names, "hidden") if _HIDDEN_PATTERN.search(attributes) else tuple(names)
