"""Infer the template shared by a host's pages (Arasu and Garcia-Molina, 2003).

A template emits its tags and static text together, so their counts match on each page. Tokens with
the same occurrence vector form an *equivalence class*. A class is valid if its tokens always appear
in the same order and it nests properly with the other classes. The valid classes make up the
template, and the gaps between their tokens are *slots* that hold page-specific data.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from isotach.llm.html_blocks import Element, ParseEvent

_CELL_TAGS = ("div", "table", "tr", "td")


@dataclass(eq=False, slots=True)
class Role:
    """Elements at the same layout position. The same tag is a distinct token in each role."""

    tag: str
    parent: Role | None
    elements: list[Element]


Token = tuple[str, Role, str]


@dataclass(eq=False, slots=True)
class EquivalenceClass:
    """Ordered, co-occurring tokens. ``repeats`` is set if they recur within the enclosing class."""

    tokens: list[Token]
    repeats: bool = False


class SlotValue(NamedTuple):
    """A text run, its slot (None for static template text) and the number of pages sharing it."""

    part: ParseEvent
    role: Role
    slot: tuple[EquivalenceClass, int] | None
    pages: int


class Template:
    """Nested equivalence classes of distinct pages, with per-page slot values in ``fillings``."""

    def __init__(self, pages: list[list[ParseEvent]]) -> None:
        self.roles = _differentiate_roles(pages)
        self.role_of = {
            element: role for role in self.roles for element in role.elements
        }
        tokenized_pages = [
            [(event.kind, self.role_of[event.element], event.text) for event in page]
            for page in pages
        ]

        self._vectors: dict[Token, list[tuple[int, int]]] = defaultdict(list)
        for page_index, page in enumerate(tokenized_pages):
            for token, count in Counter(page).items():
                self._vectors[token].append((page_index, count))
        tokens_by_vector = defaultdict(list)
        for token, vector in self._vectors.items():
            if len(vector) > 1 or token[0] != "text":
                tokens_by_vector[tuple(vector)].append(token)

        self._places: dict[Token, tuple[EquivalenceClass, int]] = {}
        for members in tokens_by_vector.values():
            # Text is static only if it has the same occurrence vector as its containing element.
            container_roles = {role for kind, role, _ in members if kind == "start"}
            self._admit([token for token in members if token[1] in container_roles])
        while invalid_classes := [
            eq_class
            for page in tokenized_pages
            if (eq_class := self._first_invalid(page))
        ]:
            for eq_class in dict.fromkeys(invalid_classes):
                self._dissolve(eq_class)
        self.fillings = [self._fill(*page) for page in zip(pages, tokenized_pages)]

    def class_of(self, role: Role) -> EquivalenceClass:
        """Return the equivalence class that generates a role's elements."""
        return self._places["start", role, ""][0]

    def _admit(self, tokens: list[Token]) -> None:
        eq_class = EquivalenceClass(tokens)
        self._places.update(
            {token: (eq_class, position) for position, token in enumerate(tokens)}
        )

    def _dissolve(self, invalid_class: EquivalenceClass) -> None:
        """Replace an invalid class with one start/end class per role, which is always valid."""
        for token in invalid_class.tokens:
            del self._places[token]
        for kind, role, _ in invalid_class.tokens:
            if kind == "start":
                self._admit([("start", role, ""), ("end", role, "")])

    def _first_invalid(self, page_tokens: list[Token]) -> EquivalenceClass | None:
        """Return the first class that is out of order or improperly nested on this page, if any."""
        next_positions: dict[EquivalenceClass, int] = {}
        for eq_class, position in filter(None, map(self._places.get, page_tokens)):
            if position != next_positions.get(eq_class, 0):
                return eq_class
            if (
                position
                and (innermost := next(reversed(next_positions))) is not eq_class
            ):
                composite_classes = (
                    c for c in (innermost, eq_class) if len(c.tokens) > 2
                )
                return min(
                    composite_classes, key=lambda c: len(self._vectors[c.tokens[0]])
                )
            next_positions[eq_class] = position + 1
            if position + 1 == len(eq_class.tokens):
                del next_positions[eq_class]
        return None

    def _fill(
        self, events: list[ParseEvent], page_tokens: list[Token]
    ) -> list[SlotValue]:
        """Extract a page's slot values and flag the classes that repeat within a slot."""
        slot_values, slot_stack = [], [(None, set())]
        for event, token in zip(events, page_tokens):
            slot = self._places.get(token)
            if slot:
                eq_class, position = slot
                if position:
                    slot_stack.pop()
                else:
                    eq_class.repeats |= eq_class in slot_stack[-1][1]
                    slot_stack[-1][1].add(eq_class)
                if position + 1 < len(eq_class.tokens):
                    slot_stack.append((slot, set()))
            if event.text:
                enclosing_slot = None if slot else slot_stack[-1][0]
                slot_values.append(
                    SlotValue(
                        event, token[1], enclosing_slot, len(self._vectors[token])
                    )
                )
        return slot_values


def _differentiate_roles(pages: list[list[ParseEvent]]) -> list[Role]:
    """Group elements into roles by parent role, tag and names (or position), parents first."""
    page_counts = Counter(
        name
        for page in pages
        for name in {n for event in page for n in event.element.names}
    )

    def get_role_key(element: Element) -> tuple:
        names = [
            name
            for name in element.names
            if page_counts[name] > 1 or not name[-3:].isdigit()
        ]
        is_unnamed_container = (
            element.tag in _CELL_TAGS and not names and element.children
        )
        return (
            element.tag,
            element.children[0].tag if is_unnamed_container else None,
            *names,
        )

    roles = [Role("body", None, [page[0].element for page in pages])]
    for role in roles:
        groups_by_key = defaultdict(list)
        for element in role.elements:
            siblings_by_key = defaultdict(list)
            for child in element.children:
                siblings_by_key[get_role_key(child)].append(child)
            for key, siblings in siblings_by_key.items():
                groups_by_key[key].append(siblings)
        for (tag, first_child_tag, *_), groups in groups_by_key.items():
            if first_child_tag and len({len(siblings) for siblings in groups}) == 1:
                roles += (
                    Role(tag, role, list(aligned_elements))
                    for aligned_elements in zip(*groups)
                )
            else:
                roles.append(
                    Role(
                        tag, role, [child for siblings in groups for child in siblings]
                    )
                )
    return roles
