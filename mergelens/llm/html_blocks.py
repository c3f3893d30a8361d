"""Leaf blocks of an HTML page: the text between block-level tags, with the elements around it."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that begin and end a block of text. All others, unknown ones too, stand within a line.
BREAKING = frozenset(
    "address article aside blockquote body br button caption center col colgroup dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav noframes ol "
    "optgroup option p pre search section select summary table tbody td textarea tfoot th thead title tr ul".split())
#: Formatting, which may overlap other elements and says nothing about what a text is for.
FORMATTING = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                       "strong sub sup time tt u var".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset(["head", "title", "script", "style", "noscript", "template", "iframe", "object", "svg"])
#: All that a head holds; anything else ends a head whose end tag is left out.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: A paragraph ends where one of these begins.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
                           "main nav ol p pre section table ul".split())
#: Elements that end where one of the first kind begins, unless one of the second kind lies between.
ENDS_BEFORE = {tag: (frozenset(ended.split()), frozenset(within.split())) for tags, ended, within in [
    ("li", "li", "ul ol menu dir"), ("dt dd", "dt dd", "dl"), ("td th", "td th", "tr table"),
    ("tr", "tr", "table"), ("thead tbody tfoot", "thead tbody tfoot", "table"), ("option optgroup", "option", "select")]
    for tag in tags.split()}
NAMES = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    around: tuple[str, ...]  # different tags and words of class, id and role of the elements around it
    nearest: tuple[str, ...]  # the last three of these, innermost last
    linked: float  # share of the text inside links


class Element(NamedTuple):
    tag: str
    around: tuple[str, ...]
    nearest: tuple[str, ...]


class BlockParser(HTMLParser):
    """Collects the blocks of one page; unclosed and misplaced tags are taken as browsers roughly do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Element] = [Element("", (), ())]
        self.tags: Counter[str] = Counter()  # open elements by tag; formatting is only counted here
        self.text: list[str] = []
        self.linked = self.unseen = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(Block(text, *self.open[-1][1:], min(1.0, self.linked / len(text))))
        self.text, self.linked = [], 0

    def end_head(self) -> None:
        """End a head that is the innermost open element."""
        if self.open[-1].tag == "head":
            self.handle_endtag("head")

    def end_before(self, tag: str) -> None:
        """End what may have no end tag before ``tag``."""
        if tag in ENDS_PARAGRAPH and self.tags["p"]:
            self.handle_endtag("p")
        ended, within = ENDS_BEFORE.get(tag, ((), ()))
        if any(self.tags[t] for t in ended):
            for element in reversed(self.open):
                if element.tag in ended:
                    self.handle_endtag(element.tag)
                if element.tag in ended or element.tag in within:
                    break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "head" and self.tags.total() > self.tags["html"]:
            return  # a page has one head, before its body
        if tag == "body" and not self.tags["template"]:
            self.handle_endtag("head")
        elif tag not in IN_HEAD:
            self.end_head()
        if tag in BREAKING:
            self.flush()
            self.end_before(tag)
        if tag in FORMATTING:
            self.tags[tag] += tag != "a" or not self.tags[tag]  # a link ends where the next begins
        elif tag not in VOID:
            _, around, nearest = self.open[-1]
            names = [f"<{tag}>", *(w for name, value in attrs if name in ("class", "id", "role") and value
                                   for w in NAMES.findall(value.lower()))]
            # elements that add no new name share what is around them
            around += tuple(n for n in dict.fromkeys(names) if n not in around)
            self.open.append(Element(tag, around, (*nearest, *names)[-3:]))
            self.tags[tag] += 1
            self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash doesn't close an HTML element

    def handle_endtag(self, tag: str) -> None:
        if tag in BREAKING:
            self.flush()
        if tag in FORMATTING:
            self.tags[tag] -= self.tags[tag] > 0
        elif self.tags[tag]:
            closed = None
            while closed != tag:
                if self.open[-1].tag in BREAKING:
                    self.flush()
                closed = self.open.pop().tag
                self.tags[closed] -= 1
                self.unseen -= closed in UNSEEN

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.unseen:
            self.text.append(data)
            self.linked += len(data.strip()) if self.tags["a"] else 0


def leaf_blocks(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks
