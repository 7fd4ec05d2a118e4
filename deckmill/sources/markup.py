"""Extract tables and card blocks from a page's HTML as plain strings for Spark.

This is the only Python code that runs per page. The Spark expressions in `pages` interpret the
extracted cells and lines and decide which pages to reject.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import entities, unescape
from sys import intern
from xml.etree.ElementTree import Element, SubElement

# Matches a tag, comment or declaration, followed by the text up to the next one.
_TOKEN_PATTERN = re.compile(
    r"""<(?: (script|style|title|textarea)(?=[\s/>]) [^>]*>? (.*?) (?:</\1(?=[\s/>])[^>]*>?|\Z)
          | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?
          | !(?=--) .*? (?:-->|\Z)
          | [!?/][^>]*>? )
        ((?:[^<]+|<(?![a-z!?/]))*)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_PATTERN = re.compile(r"&(#\w+;?|[A-Za-z0-9]+[;=]?)")

# HTML void elements, and the open elements that each start tag implicitly closes.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = "p div table ul ol dl h1 h2 h3 h4 h5 h6 hr pre form section article nav header footer"
_TAGS_CLOSED_BY_CELL = {"p", "td", "th", "caption", "colgroup"}
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS.split(), {"p"}),
    **dict.fromkeys(("td", "th"), _TAGS_CLOSED_BY_CELL),
    "tr": _TAGS_CLOSED_BY_CELL | {"tr"},
    **dict.fromkeys(
        ("thead", "tbody", "tfoot"),
        _TAGS_CLOSED_BY_CELL | {"tr", "thead", "tbody", "tfoot"},
    ),
}


def _decode_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute. Names must match exactly, so "?a=1&copy=2" is preserved."""
    is_known = entity[1].startswith("#") or entity[1] in entities.html5
    return unescape(entity[0]) if is_known else entity[0]


class _AttributeCache(dict):
    """Bounded cache of parsed attributes keyed by source text, since most repeat across pages."""

    def __missing__(self, source: str) -> dict[str, str]:
        if len(self) >= 20_000:
            self.clear()
        attributes = self[source] = {}
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(source):
            value = "".join(value_groups)
            attributes.setdefault(
                name.lower(),
                _ENTITY_PATTERN.sub(_decode_entity, value) if "&" in value else value,
            )
        return attributes


_ATTRIBUTE_CACHE = _AttributeCache()


def parse(html: str) -> Element:
    """Parse the page body into an element tree. Scripts and comments become empty elements.

    A single page can list a large share of all players. To limit memory use, tags are tokenized
    lazily and elements share interned names and cached attributes, which callers must not mutate.
    """
    body = Element("body")
    stack, open_counts = [body], defaultdict(int)
    for token in _TOKEN_PATTERN.finditer(html):
        raw_tag, raw_text, closing, tag, attributes, text = token.groups("")
        tag = intern(tag.lower())
        text = unescape(text) if "&" in text else text
        if tag in ("", "html", "head", "body"):
            element = SubElement(stack[-1], "ignored")
            element.text = (
                unescape(raw_text) if raw_tag.lower() in ("title", "textarea") else None
            )
            element.tail = text
        elif not closing:
            while stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                open_counts[stack.pop().tag] -= 1
            element = SubElement(stack[-1], tag)
            if attributes:
                element.attrib = _ATTRIBUTE_CACHE[attributes]
            if tag in _VOID_TAGS:
                element.tail = text
            else:
                element.text = text
                stack.append(element)
                open_counts[tag] += 1
        elif open_counts[tag]:
            while (element := stack.pop()).tag != tag:
                open_counts[element.tag] -= 1
            open_counts[tag] -= 1
            element.tail = text
        else:
            SubElement(stack[-1], "ignored").tail = text
    return body


def _has_class(element: Element, *names: str) -> bool:
    classes = element.get("class")
    return set(names).issubset(classes.split()) if classes else not names


def _find_by_path(body: Element, *selectors: str) -> Element | None:
    """Return the first element matching a path of child selectors such as "div.main"."""
    matches = [body]
    for tag, *classes in (selector.split(".") for selector in selectors):
        matches = [
            child
            for parent in matches
            for child in parent.findall(tag)
            if _has_class(child, *classes)
        ]
    return matches[0] if matches else None


def _table_rows(table: Element) -> list[Element]:
    return [
        row
        for child in table
        for row in ([child] if child.tag == "tr" else child.findall("tr"))
    ]


def _text_content(element: Element) -> str:
    return "".join(element.itertext())


def _first_link(element: Element) -> dict[str, str]:
    return next((link.attrib for link in element.iter("a")), {})


def _first_attribute(element: Element, name: str) -> str | None:
    values = (node.get(name) for child in element for node in child.iter())
    return next((value for value in values if value is not None), None)


def _cell_value(cell: Element) -> str:
    """Join a cell's stripped text nodes, falling back to the tooltip for icon-only cells."""
    text = "".join(map(str.strip, cell.itertext()))
    return text or _first_attribute(cell, "data-tooltip") or ""


def read_listing(body: Element) -> list | None:
    """Return the attributes of each data row and of its first link."""
    table = _find_by_path(body, "div.main", "div", "table")
    return (
        None
        if table is None
        else [(row.attrib, _first_link(row)) for row in _table_rows(table)[1:]]
    )


def read_standings(body: Element) -> tuple | None:
    """Return the column headers and, for each data row, every cell's value and link."""
    table = _find_by_path(body, "div.main", "div", "div.standings.completed", "table")
    if table is None:
        return None
    rows = _table_rows(table)
    headers = [_text_content(cell) for row in rows[:1] for cell in row.findall("th")]
    return headers, [
        [
            (_cell_value(cell), _first_link(cell).get("href"))
            for cell in row.findall("td")
        ]
        for row in rows[1:]
    ]


def read_history(body: Element) -> list:
    """Return the cell values of each data row in the history table."""
    history_divs = (div for div in body.iter("div") if _has_class(div, "history"))
    table = next((table for div in history_divs for table in div.iter("table")), None)
    rows = [] if table is None else _table_rows(table)[1:]
    return [[_cell_value(cell) for cell in row.findall("td")] for row in rows]


def read_decklist(body: Element) -> list:
    """Return each card block's heading, along with the text and link of each of its lines."""
    return [
        (
            next(
                (
                    _text_content(node)
                    for node in block.iter()
                    if _has_class(node, "heading")
                ),
                None,
            ),
            [
                (_text_content(line), _first_attribute(line, "href"))
                for line in block.iter("p")
            ],
        )
        for block in body.iterfind(".//*[@class]")
        if _has_class(block, "cards")
    ]


READERS = {
    "listing": read_listing,
    "standings": read_standings,
    "history": read_history,
    "decklist": read_decklist,
}
