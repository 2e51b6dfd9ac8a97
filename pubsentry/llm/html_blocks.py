"""Web pages as sequences of text blocks with their tag paths."""

from __future__ import annotations

import html
import re
import sys
from dataclasses import dataclass, field

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Comments, elements whose content is not text, tags, and other markup.  Of the
# elements without text only svg may end at its own tag.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<svg(?=[\s/])(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>
    |<(script|style|template|noscript|svg|iframe|object|textarea|title)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<[!?/a-z][^>]*+(?:>|\Z)""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
LETTERS = re.compile(r"[a-z]+")

# Elements that run on within a line of text; all others part blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var wbr br img".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag closes an open element of the same set in its container.
CLOSES = [{"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
# Elements that also end an open paragraph.
ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "menu nav ol pre section table ul".split()
)


@dataclass
class Block:
    """A text block: its tag path, text, and characters inside links."""

    path: tuple[str, ...]
    text: str
    linked: int


@dataclass
class _Page:
    blocks: list[Block] = field(default_factory=list)
    stack: list[tuple[str, str]] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    links: int = 0

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            self.blocks.append(Block(tuple(label for _, label in self.stack), text, self.linked))
        self.parts, self.linked = [], 0

    def close(self, names: set[str], within: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of ``names``, unless one of
        ``within`` is open inside it."""
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] in names:
                del self.stack[i:]
                return
            if self.stack[i][0] in within:
                return


def label_of(tag: str, attributes: str) -> str:
    """A tag with the words of its class, id and role."""
    if not attributes or attributes.isspace():
        return tag
    found = {w for value in NAMES.findall(attributes) for w in LETTERS.findall(value.lower())}
    if HIDDEN.search(attributes):
        found.add("hidden")
    return " ".join([tag, *sorted(found)])


def page_blocks(source: str) -> list[Block]:
    """All text blocks of a page in order, menus and notices included.

    Character references are decoded and white space inside a block is one
    space.  Broken markup never fails: open elements end where HTML ends
    them, and stray end tags are passed over."""
    page, at = _Page(), 0
    for found in MARKUP.finditer(source):
        text = source[at : found.start()]
        if text:
            page.parts.append(text)
            page.linked += len(text) if page.links else 0
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                page.links = 0 if found[2] else 1
            elif tag == "br":
                page.parts.append(" ")
            continue
        page.end_block()
        page.links = 0
        if found[2]:
            page.close({tag})
            continue
        if tag in ENDS_P:
            page.close({"p"}, ENDS_P)
        for names in CLOSES:
            if tag in names:
                page.close(names, frozenset({"ul", "ol", "dl", "table", "select", *ENDS_P}))
        if tag not in VOID:
            page.stack.append((tag, label_of(tag, found[4])))
    page.parts.append(source[at:])
    page.end_block()
    return page.blocks
