"""Leaf text blocks of web pages, with the elements around them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
SILENT = frozenset("script style template title noscript head svg iframe object".split())
#: Elements that end an open one of the same kind.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements beyond which a start tag closes nothing.
SCOPES = frozenset("ul ol dl table body article section div main aside nav header footer form select blockquote".split())


NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """An element with what its text inherits from it and all block elements around it.

    ``around`` names these elements and their classes, ids and roles; elements that add
    nothing share the set of the one above, so depth costs neither time nor memory.
    """

    def __init__(self, name: str, above: Element | None, words: str = "", label: str | None = None):
        self.name, self.above, self.named = name, above, bool(words)
        self.label = label or (above.label if above else None)
        own = {f"in {name}", *(f"named {part.lower()}" for part in NAME_PART.findall(words))}
        outer = above.around if above else frozenset()
        self.around: frozenset[str] = outer if own <= outer else outer | own


@dataclass
class Block:
    """Text between two block borders, and the innermost block element that holds it."""

    text: str
    inner: Element | None
    linked: int


class BlockParser(HTMLParser):
    """Cuts a page into blocks; unclosed, stray and wrongly nested tags are tolerated."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        #: Names of the open elements, each with its innermost block element.
        self.open: list[tuple[str, Element | None]] = []
        self.names: Counter[str] = Counter()
        self.text: list[str] = []
        self.linked = self.silent = self.links = 0

    def border(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(Block(text, self.inner(), self.linked))
        self.text, self.linked = [], 0

    def inner(self) -> Element | None:
        return self.open[-1][1] if self.open else None

    def close_from(self, at: int) -> None:
        for name, _ in self.open[at:]:
            self.names[name] -= 1
            self.silent -= name in SILENT
            self.links -= name == "a"
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" and self.silent:
            self.close_from(0)  # a head that was never closed
        if tag not in INLINE:
            self.border()
        if tag in VOID:
            return
        ended = SIBLINGS.get(tag, set()) | ({"p"} if tag in SCOPES else set())
        if any(self.names[name] for name in ended):
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in ended:
                    self.close_from(at)
                    break
                if self.open[at][0] in SCOPES:
                    break
        inner = self.inner()
        if tag not in INLINE:
            found = dict(attrs)
            words = " ".join(found.get(a) or "" for a in ("class", "id", "role"))
            inner = Element(tag, inner, words, found.get("data-label"))
        self.open.append((tag, inner))
        self.names[tag] += 1
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.border()
        for at in range(len(self.open) - 1, -1, -1) if self.names[tag] else ():
            if self.open[at][0] == tag:
                self.close_from(at)
                break
            if tag in INLINE and self.open[at][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def page_blocks(html: str | None) -> list[Block]:
    """The non-empty text blocks of a whole page in order; none for null."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.border()
    return parser.blocks
