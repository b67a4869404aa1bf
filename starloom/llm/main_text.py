"""The main text of web pages, found by scoring the tree of their elements.

Every paragraph earns points for its length and its commas and passes them to
its ancestors, less to each further one.  A container's points are discounted by
the share of its text that is links.  The best container and those of its
siblings that read like more of the same text are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements without content, and those that are on every page and say nothing about its text.
EMPTY = frozenset("area base body br col embed head hr html img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())

#: Elements, roles and words of class names and ids that mark what is not the article.
DROPPED = frozenset("aside button canvas dialog footer form header menu nav noscript object search select svg template".split())
DROPPED_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search status toolbar".split()
)
DROPPED_WORDS = frozenset(
    "ad ads adsense adslot advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer gdpr header login menu modal nav navbar navigation newsletter notice notices overlay "
    "pager pagination popular popup promo promoted promotion recommended related replies respond share sharing sidebar "
    "signup skip social sponsor sponsored subscribe subscription toolbar trending".split()
)
#: A class such as ``has-sidebar`` tells what is around an element, not what it is.
ABOUT_OTHERS = frozenset("has no with without".split())

#: Open elements that a new one ends, and those beyond which it ends none.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
#: An end tag in a cell ends nothing outside it, unless it belongs to the table.
TABLE = frozenset("table tbody td tfoot th thead tr".split())
#: Lists and the parts of tables are content; they hold no article of their own.
PARTS = TABLE - {"td", "th"} | {"dl", "ol", "ul"}
#: Elements nested deeper than this become siblings, as in browsers.
DEEPEST = 512

#: Ancestors that a paragraph passes points to, and the least score of a sibling that is kept.
REACH, LEAST_SIBLING = 5, 2.0
#: Lists and boxes of so many links, and little else, are menus.
MENU_LINKS, MENU_DENSITY = 3, 0.9

_TAG = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?:[!?]|/(?![a-zA-Z]))[^>]*(?:>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'][^\s]*)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMMA = re.compile("[,،、，]")


class Element:
    """A block element with what is known of the kept text in it."""

    __slots__ = ("tag", "parent", "nested", "menu", "kept", "points", "chars", "link_chars", "links")

    def __init__(self, tag: str, parent: Element | None) -> None:
        self.tag, self.parent = tag, parent
        self.nested = self.menu = self.kept = False
        self.points, self.chars, self.link_chars, self.links = 0.0, 0, 0, 0

    def lineage(self) -> Iterator[Element]:
        """The element, its parent and so on."""
        element: Element | None = self
        while element:
            yield element
            element = element.parent

    def density(self) -> float:
        """The share of the text that is links."""
        return self.link_chars / self.chars if self.chars else 0.0

    def score(self) -> float:
        return self.points * (1 - self.density())


def is_dropped(tag: str, attributes: dict[str, str]) -> bool:
    """Whether an element's name, role, style or class says that it is not part of an article."""
    if tag in DROPPED or attributes.get("role", "").lower() in DROPPED_ROLES:
        return True
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if "display:none" in attributes.get("style", "").replace(" ", "").lower():
        return True
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        # An article has to be called a comment or the like, not just to mention one in a longer class.
        words = {name.lower()} if tag in ("article", "main") else {word.lower() for word in _WORD.findall(name)}
        if words & DROPPED_WORDS and not words & ABOUT_OTHERS:
            return True
    return False


class Page:
    """Reads a page into its block elements and the blocks of text in them, both in page order."""

    def __init__(self, html: str, forms: bool) -> None:
        self.forms = forms
        self.elements = [Element("", None)]
        self.blocks: list[tuple[Element, str]] = []
        # Of each open element: tag, block element, whether its text is dropped, whether it is a
        # link, and the place of the nearest open block.
        self.open: list[tuple[str, Element, bool | str, bool, int]] = [("", self.elements[0], False, False, 0)]
        self.pieces: list[str] = []
        self.link_chars = self.links = 0
        self.read(html)

    def read(self, html: str) -> None:
        place = 0
        while place < len(html):
            found = _TAG.search(html, place)
            before = html[place : found.start() if found else len(html)]
            if before and not self.open[-1][2]:
                text = unescape(before)
                self.pieces.append(text)
                self.link_chars += len(text.strip()) if self.open[-1][3] else 0
            if not found:
                break
            place, tag = found.end(), (found["name"] or "").lower()
            if tag in EMPTY:
                self.pieces.append(" " if tag == "br" else "")
                if tag == "hr":
                    self.end_block()
            elif found["end"]:
                self.end(tag)
            elif tag in RAW:
                close = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, place)
                place = close.start() if close else len(html)
            elif tag:
                attributes: dict[str, str] = {}
                for name, *values in _ATTRIBUTE.findall(found["rest"]):
                    attributes.setdefault(name.lower(), unescape("".join(values)))
                self.start(tag, attributes)
        self.end_block()

    def end_block(self) -> None:
        """Keep the text read since the last block as one."""
        element, text = self.open[-1][1], " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((element, text))
            element.chars += len(text)
            element.link_chars += min(self.link_chars, len(text))
            element.links += self.links
        self.pieces.clear()
        self.link_chars = self.links = 0

    def close(self, place: int) -> None:
        """Close the open elements from a place on."""
        if self.open[-1][4] >= place:
            self.end_block()
        del self.open[place:]

    def nearest(self, tags: set[str] | frozenset[str], barrier: set[str] | frozenset[str]) -> int:
        """The place of the nearest open block with one of the tags; 0 if a barrier is nearer, or none is open."""
        place = self.open[-1][4]
        while place and self.open[place][0] not in tags:
            if self.open[place][0] in barrier:
                return 0
            place = self.open[place - 1][4]
        return place

    def end(self, tag: str) -> None:
        if tag in BLOCKS:
            place = self.nearest({tag}, frozenset() if tag in TABLE else {"td", "th"})
        else:  # an inline element ends only within its block
            place, block = len(self.open) - 1, self.open[-1][4]
            while place > block and self.open[place][0] != tag:
                place -= 1
            place = place if place > block else 0
        if place:
            self.close(place)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCKS:
            if paragraph := self.nearest({"p"}, BLOCKS):
                self.close(paragraph)
            if tag in ENDS and (previous := self.nearest(*ENDS[tag])):
                self.close(previous)
            self.end_block()
        _, _, dropped, linked, _ = self.open[-1]
        if len(self.open) > DEEPEST:
            self.close(len(self.open) - 1)
        parent, block = self.open[-1][1], self.open[-1][4]
        if dropped == "but headings" and tag in HEADINGS:
            dropped = False
        elif not dropped and tag == "header" and any(e.tag in ("article", "main") for e in parent.lineage()):
            dropped = "but headings"
        elif not dropped:
            dropped = is_dropped(tag, attributes) and not (self.forms and tag == "form")
        if tag in BLOCKS:
            self.elements.append(Element(tag, parent))
            parent.nested = parent.nested or not dropped
            self.open.append((tag, self.elements[-1], dropped, linked, len(self.open)))
        else:
            link = tag == "a" and "href" in attributes
            self.links += link and not dropped
            self.open.append((tag, parent, dropped, link or (linked and tag != "a"), block))

    def main_blocks(self) -> list[str]:
        """The blocks of the best container and of its siblings that go with it."""
        for element in reversed(self.elements[1:]):  # children before their parents
            boxed = element.tag in ("div", "dl", "ol", "section", "table", "ul")
            element.menu = boxed and element.links >= MENU_LINKS and element.density() >= MENU_DENSITY
            if not element.menu:
                element.parent.chars += element.chars
                element.parent.link_chars += element.link_chars
                element.parent.links += element.links
        for element in self.elements[1:]:
            element.menu = element.menu or element.parent.menu
        blocks = [(element, text) for element, text in self.blocks if not element.menu]

        holders: dict[Element, None] = {}
        for element, text in blocks:
            points = 1 + len(_COMMA.findall(text)) + min(len(text) / 100, 3)
            if element.parent and not element.nested:
                element.points += points
                element = element.parent
            containers = (e for e in element.lineage() if e.tag not in PARTS)
            for far, ancestor in zip(range(1, REACH + 1), containers):
                ancestor.points += points / far
                holders[ancestor] = None
        if not blocks:
            return []
        best = max(holders, key=Element.score)
        named = [e for tag in ("article", "main") for e in best.lineage() if e.tag == tag]
        best = named[0] if named else best
        for element in self.elements[1:]:
            if element is best or (element.parent is best.parent and self.goes_with(element, best)):
                element.kept = True
            element.kept = element.kept or element.parent.kept
        return [text for element, text in blocks if element.kept or best.parent is None]

    @staticmethod
    def goes_with(element: Element, best: Element) -> bool:
        """Whether a sibling of the best container has more of its text."""
        if best.tag in ("article", "main"):
            return element.tag == best.tag and element.score() >= max(LEAST_SIBLING, best.score() / 5)
        if element.tag in HEADINGS or element.tag in ("blockquote", "p", "pre"):
            return element.density() < 0.5
        return element.score() >= max(LEAST_SIBLING, best.score() / 5)


def main_text(html: str) -> str:
    """The article of a page, one line per block.

    Character references are decoded and white space within a block is one
    space.  A page whose only text is in a form has that text, and one without
    any has an empty one.
    """
    return "\n".join(Page(html, forms=False).main_blocks() or Page(html, forms=True).main_blocks())


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; a null or empty page has an empty text."""
    kept = pages.select("page_id", "url", "html")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return kept.mapInArrow(read, kept.drop("html").schema.add("text", "string").add("n_chars", "long"))


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all ``pages`` of a landing folder."""
    return extract(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))
