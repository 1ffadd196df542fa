"""The main text of web pages, found by scoring the tree of their elements.

Each paragraph gives points for its length and commas to the elements around it, the nearest
one most.  An element's points are discounted by the share of its text that lies in links.
The text of the best element and of those siblings that belong to it is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold any of the main text.
CHROME = frozenset(
    "aside button canvas datalist dialog embed footer form head iframe input map menu nav noscript object option "
    "script select style svg template textarea title".split()
)
CHROME_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words of class names and ids that mark such parts.
CHROME_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising announcement banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies disqus dropdown footer gdpr header login masthead menu menus modal nav navbar "
    "navigation newsletter notice notices pagination pager popup promo promoted promotion recommended related replies "
    "reply responses share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar "
    "widget widgets".split()
)
#: A start tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup header".split())

#: A comment from its start on, which may end at once (`<!-->`).
COMMENT_END = re.compile(r"<!--(?:-?>|.*?--!?>)", re.DOTALL)

#: How many elements around a paragraph get points, each half of the one inside it.
LEVELS = 5


class Element:
    __slots__ = ("tag", "parent", "chrome", "in_link", "points", "chars", "link_chars", "links", "kept")

    def __init__(self, tag: str, parent: Element | None, chrome: bool):
        self.tag, self.parent, self.chrome = tag, parent, chrome
        self.in_link = tag == "a" or parent is not None and parent.in_link
        self.points, self.chars, self.link_chars, self.links, self.kept = 0.0, 0, 0, 0, False


class PageTree(HTMLParser):
    """Elements and text blocks of a page, in page order.  Text is a block's up to the next block element."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.at = self.root = Element("html", None, False)
        self.elements = [self.root]
        self.blocks: list[tuple[Element, str]] = []
        self.run: list[str] = []
        self.owner = self.root  # the block element that the current run of text belongs to
        self.feed(html)
        self.close()
        self._end_block()

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Skip a comment as browsers do: an unclosed one reaches to the end of the page."""
        end = COMMENT_END.search(self.rawdata, i)
        return end.end() if end else len(self.rawdata)

    def parse_html_declaration(self, i: int) -> int:
        """Skip whatever else starts with `<!` or `<?`, known or not, up to the next `>`."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    parse_pi = parse_html_declaration

    def _end_block(self) -> None:
        if self.run and (text := " ".join("".join(self.run).split())):
            self.blocks.append((self.owner, text))
        self.run = []

    def _close_up_to(self, tags: frozenset | set, within: set) -> None:
        """End the nearest open element of `tags`, if no element of `within` lies between."""
        element = self.at
        while element.parent and element.tag not in tags:
            if element.tag in within:
                return
            element = element.parent
        if element.parent:
            self._end_block()
            self.at = element.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.run.append(" ")
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            return
        if tag not in INLINE:
            self._end_block()
            self._close_up_to({"p"}, {"table", "td", "th", "li", "div", "article", "section", "blockquote"})
        if tag in ENDS:
            self._close_up_to(ENDS[tag], {"ul", "ol", "dl", "table"})
        self.at = Element(tag, self.at, self.at.chrome or self._is_chrome(tag, attrs))
        self.elements.append(self.at)

    def _is_chrome(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in CHROME:
            return True
        if tag == "header" and not self._inside({"article", "main"}):
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        for name, value in attrs:
            value = value or ""
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name == "role" and value.lower() in CHROME_ROLES:
                return True
            if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                return True
            if name in ("class", "id"):
                words = re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower()
                if not CHROME_WORDS.isdisjoint(re.split(r"[^a-z]+", words)):
                    return tag not in HEADINGS or not self._inside({"article", "main"})
        return False

    def _inside(self, tags: set) -> bool:
        element = self.at
        while element and element.tag not in tags:
            element = element.parent
        return element is not None

    def handle_endtag(self, tag: str) -> None:
        element = self.at
        while element.parent and element.tag != tag:
            element = element.parent
        if element.parent:
            if tag not in INLINE:
                self._end_block()
            self.at = element.parent

    def handle_data(self, data: str) -> None:
        if self.at.chrome:
            return
        if not self.run:
            owner = self.at
            while owner.parent and owner.tag in INLINE:
                owner = owner.parent
            self.owner = owner
        self.run.append(data)
        self.at.chars += len(data)
        if self.at.in_link:
            self.at.link_chars += len(data)


def _score(tree: PageTree) -> None:
    """Add up text and links of each element and give it the points of the paragraphs in it."""
    for element in reversed(tree.elements[1:]):
        parent = element.parent
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.links += element.links + (element.tag == "a")
    for owner, text in tree.blocks:
        points = len(text) / 100 + (1 + text.count(",") if len(text) >= 25 else 0)
        around = owner.parent if owner.tag in ("p", "pre", "li", "blockquote") and owner.parent else owner
        for level in range(LEVELS):
            if around is None:
                break
            around.points += points / 2**level
            around = around.parent
    for element in tree.elements:
        element.points *= 1 - element.link_chars / max(element.chars, 1)


def _is_link_list(element: Element) -> bool:
    """Whether an element consists of links, as menus and lists of related pages do."""
    return element.tag in ("ul", "ol", "div", "table") and element.links >= 3 and element.link_chars > 0.67 * element.chars


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in page order, one per line ('' for none, or no page)."""
    if not html:
        return ""
    tree = PageTree(html)
    _score(tree)
    inner = [e for e in tree.elements if not e.chrome and e.tag not in INLINE]
    best = max(inner, key=lambda e: e.points, default=tree.root)
    for element in inner:
        if element is best:
            element.kept = True
        elif element.parent is best.parent and best.parent is not None and best.tag not in ("body", "html"):
            density = element.link_chars / max(element.chars, 1)
            alike = element.points >= 0.2 * best.points or element.tag in HEADINGS or element.tag == "p"
            element.kept = alike and density < 0.5
    lines = []
    for element in tree.elements[1:]:
        element.kept = (element.kept or element.parent.kept) and not _is_link_list(element)
    for owner, text in tree.blocks:
        if owner.kept:
            lines.append(text)
    return "\n".join(lines)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of `pages` (page_id, url, html).

    Returns page_id, url, text and n_chars (code points).  A NULL or empty page has the text ''.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_texts, "page_id long, url string, text string, n_chars long")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )
