"""Parsing captured ordering-site pages inside Spark tasks.

Landing pages list menu cards; product pages list option groups and their options. Both
are parsed once per page by :func:`parse_pages`, an iterator of Arrow batches suited to
``DataFrame.mapInArrow``: each task parses the pages of its own partition and emits
compact nested rows (no HTML), so the wide ``html`` column never crosses a shuffle after
parsing.

Pages are read in one pass without building a tree. A part of interest -- a card, a group, an
option -- stays open until its element closes, and takes the first element below it that
fits each of its fields. Void elements have no content, an end tag closes the nearest open
element of that name (and all opened inside it), an end tag with no open element is
ignored, and a block-level start tag closes an open ``<p>``. Text inside ``script`` and
``style`` is not element text.
"""

from __future__ import annotations

from html.parser import HTMLParser
from typing import Iterator

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_type

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)
RAW_TEXT_TAGS = frozenset(["script", "style", "template"])
P_CLOSERS = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)


class Element:
    """An element that a field refers to: its attributes and the text nodes below it."""

    __slots__ = ("attrs", "depth", "nodes")

    def __init__(self, attrs: dict, depth: int):
        self.attrs = attrs
        self.depth = depth
        self.nodes: list[str] = []

    def text(self, between: str = "") -> str:
        """The non-blank text nodes, stripped of white space (no-break space included)."""
        return between.join(filter(None, (node.strip() for node in self.nodes)))


class Part(Element):
    """A card, group or option with the first element found below it for each field."""

    __slots__ = ("kind", "found", "options")

    def __init__(self, kind: str, attrs: dict, depth: int):
        super().__init__(attrs, depth)
        self.kind = kind
        self.found: dict[str, Element] = {}
        self.options: list[Part] = []

    def text_of(self, field: str, missing: str | None = None) -> str | None:
        return self.found[field].text() if field in self.found else missing


# What begins a part, and which element below it each field takes: (tag, class, attribute),
# where None fits anything.
PARTS = {
    "card": ("div", "food-item", None),
    "group": ("div", "modifierGrupModifierList", None),
    "option": (None, "modifier-option", None),
}
FIELDS = {
    "card": {"link": ("a", None, "data-prd-id"), "heading": ("h6", "search-el", None), "paragraph": ("p", None, None)},
    "group": {"title": (None, "divider-h4", None), "required": (None, "required-div", None)},
    "option": {"input": ("input", None, None), "description": (None, "custom-control-description", None)},
}


class PageReader(HTMLParser):
    """Collects the parts of a page while reading it."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.parts: dict[str, list[Part]] = {kind: [] for kind in PARTS}
        self._tags: list[str] = []
        self._listening: list[Element] = []
        self._untold: list[Part] = []  # groups whose title has come, but no span since
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs, tag not in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs, False)

    def _start(self, tag: str, pairs: list, has_content: bool) -> None:
        if tag in P_CLOSERS:
            self.handle_endtag("p")
        attrs = {name: value or "" for name, value in reversed(pairs)}  # of repeated names the first counts
        classes = (attrs.get("class") or "").split()
        depth = len(self._tags) + 1

        def fits(wanted: tuple) -> bool:
            name, cls, attr = wanted
            return (name is None or name == tag) and (cls is None or cls in classes) and (attr is None or attr in attrs)

        element = Element(attrs, depth)
        used = tag == "span" and bool(self._untold)
        if used:
            for group in self._untold:
                group.found["rule"] = element
            self._untold = []
        for part in [e for e in self._listening if isinstance(e, Part)]:
            for field, wanted in FIELDS[part.kind].items():
                if field not in part.found and fits(wanted):
                    part.found[field] = element
                    used = True
                    if field == "title":
                        self._untold.append(part)
        opened = [element] if used else []
        for kind, wanted in PARTS.items():
            if fits(wanted):
                part = Part(kind, attrs, depth)
                if kind == "option":
                    for group in self._listening:
                        if isinstance(group, Part) and group.kind == "group":
                            group.options.append(part)
                self.parts[kind].append(part)
                opened.append(part)
        if has_content:
            self._tags.append(tag)
            self._listening += opened

    def handle_endtag(self, tag):
        if tag in self._tags:
            while self._tags.pop() != tag:
                pass
            self._listening = [e for e in self._listening if e.depth <= len(self._tags)]

    def handle_data(self, data):
        hidden = max((depth for depth, tag in enumerate(self._tags, 1) if tag in RAW_TEXT_TAGS), default=0)
        for element in self._listening:
            if element.depth > hidden:
                element.nodes.append(data)

    # -- results ----------------------------------------------------------------------
    def cards(self) -> list[dict]:
        """Every menu card of a landing page with the raw fields the snapshot needs."""
        return [_card(place, card) for place, card in enumerate(self.parts["card"], start=1)]

    def groups(self) -> list[dict]:
        """Every option group of a product page, bread included.

        ``group_index`` counts all groups of the page, so dropping bread later leaves gaps.
        The rule is the text of the first ``span`` that begins after the group's title, wherever
        it sits in the page. Options without an ``input`` can't be ordered and are left out;
        ``n_listed`` counts them as well, and ``n_unnamed`` all without a description.
        """
        return [
            {
                "group_index": place,
                "group_name": group.text_of("title", ""),
                "group_rule": group.text_of("rule", ""),
                "choose_raw": group.attrs.get("data-choose"),
                "group_required": "required" in group.found,
                "has_name": "title" in group.found,
                "n_listed": len(group.options),
                "n_unnamed": sum("description" not in o.found for o in group.options),
                "options": [
                    _option(number, option)
                    for number, option in enumerate((o for o in group.options if "input" in o.found), start=1)
                ],
            }
            for place, group in enumerate(self.parts["group"], start=1)
        ]


def _card(place: int, card: Part) -> dict:
    link = card.found["link"].attrs if "link" in card.found else None
    return {
        "card_pos": place,
        "has_link": link is not None,
        "href": link and link.get("href", ""),
        "prd_id": link and link["data-prd-id"],
        "title": link and link.get("title", "").strip(),
        "h6_text": card.text_of("heading"),
        "p_text": card.text_of("paragraph"),
        "card_text": card.text(" "),
    }


def _option(number: int, option: Part) -> dict:
    attrs = option.found["input"].attrs
    return {
        "option_pos": number,
        "option_id": attrs.get("value"),
        "option_type": attrs.get("type", ""),
        "price_raw": attrs.get("data-price"),
        "option_name": option.text_of("description", ""),
    }


CARDS = pa.list_(pa.struct({
    "card_pos": pa.int64(), "has_link": pa.bool_(), "href": pa.string(), "prd_id": pa.string(), "title": pa.string(),
    "h6_text": pa.string(), "p_text": pa.string(), "card_text": pa.string(),
}))
OPTIONS = pa.list_(pa.struct({
    "option_pos": pa.int64(), "option_id": pa.string(), "option_type": pa.string(), "price_raw": pa.string(),
    "option_name": pa.string(),
}))
GROUPS = pa.list_(pa.struct({
    "group_index": pa.int64(), "group_name": pa.string(), "group_rule": pa.string(), "choose_raw": pa.string(),
    "group_required": pa.bool_(), "has_name": pa.bool_(), "n_listed": pa.int64(), "n_unnamed": pa.int64(),
    "options": OPTIONS,
}))
#: Pages parsed before their results are handed on: as Python objects these take several times the size of the html.
PAGES_AT_ONCE = 64


def parsed_schema(pass_through: str) -> str:
    """DDL schema of :func:`parse_pages` output: pass-through columns, then parse results."""
    cards, groups = (from_arrow_type(t).simpleString() for t in (CARDS, GROUPS))
    return f"{pass_through}, cards {cards}, groups {groups}"


def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each page of each batch: landing pages (``menu_slug`` NULL) yield cards,
    product pages yield groups. The ``html`` column is consumed and not returned.

    Batches are handed on in parts of PAGES_AT_ONCE, so that large ones take little memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            rows = batch.slice(start, PAGES_AT_ONCE)
            cards, groups = [], []
            for slug, html in zip(rows.column("menu_slug").to_pylist(), rows.column("html").to_pylist()):
                page = PageReader(html)
                cards.append(page.cards() if slug is None else [])
                groups.append([] if slug is None else page.groups())
            parsed = rows.drop_columns(["html"]).append_column("cards", pa.array(cards, CARDS))
            yield parsed.append_column("groups", pa.array(groups, GROUPS))
