"""The main text of web pages by composite text density.

Menus and link lists have little text per tag and much of it in links; articles have long runs of text.
Every element of the page gets a density: its characters per tag, lowered by its share of link text. The
element whose children's densities sum highest holds the article.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split())
# Elements whose text is never shown as part of a page.
HIDDEN = frozenset("button head iframe noscript object script select style svg template textarea title".split())
# Elements, and whole words of a class, id or role, that mark furniture: what surrounds an article. Pages are
# sometimes wrapped in one of them, so an element that holds more than half of the page's unlinked text isn't.
FURNITURE = frozenset("form header menu nav".split())
FURNITURE_NAMES = frozenset(
    "alert banner breadcrumb breadcrumbs complementary header login main-menu main-nav masthead menu modal nav "
    "nav-menu navbar navigation newsletter notice notices page-header paywall popup post-navigation promo promos "
    "recommended related related-articles related-posts search search-form share share-buttons sharing side-bar "
    "sidebar site-header site-nav site-navigation social social-links social-share subscribe top-nav widget-area".split())
# These may be longer than the article, so they are furniture unless hardly any other text is on the page.
EXTRAS = frozenset("aside dialog footer".split())
EXTRA_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising comment-list comment-section commentlist comments comments-area "
    "comments-section consent contentinfo cookie cookie-banner cookie-consent cookie-notice cookies discussion disqus "
    "disqus_thread footer gdpr page-footer replies respond site-footer sponsor sponsored sponsors".split())
FURNITURE_SHARE, EXTRA_SHARE = 0.5, 0.99
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An opening tag ends open elements of these names, up to the nearest of the second set.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}),
        "option": ({"option"}, {"select"})}


class Element:
    """``most`` is the share of the page's unlinked text up to which the element counts as furniture. ``within`` says
    whether it lies in an article or main element, and ``header`` is the article's own header around it."""

    __slots__ = ("tag", "parent", "hidden", "most", "furniture", "own", "chars", "link_chars", "tags", "links",
                 "children", "main", "within", "header")

    def __init__(self, tag: str, parent: Element | None, hidden: bool = False, most: float = 0.0):
        self.tag, self.parent, self.hidden, self.most = tag, parent, hidden, most
        self.furniture = hidden
        self.own = self.chars = self.link_chars = self.tags = self.links = 0
        self.children: list[Element] = []
        self.main = self.within = False
        self.header: Element | None = None


def furniture_share(tag: str, attrs: list[tuple[str, str | None]]) -> float:
    """The share of the page's unlinked text up to which an element is furniture; 0 if nothing marks it."""
    if tag in ("html", "body", "article", "main") or tag in HEADINGS:
        return 0.0
    names = {w for k, v in attrs if k in ("class", "id", "role") and v for w in v.lower().split()}
    if tag in EXTRAS or names & EXTRA_NAMES:
        return EXTRA_SHARE
    return FURNITURE_SHARE if tag in FURNITURE or names & FURNITURE_NAMES else 0.0


class Page(HTMLParser):
    """Builds the element tree and the page's pieces of text with the element that holds each.

    A piece of None is a block boundary. Unclosed and misnested tags are closed the way browsers do it for
    paragraphs, lists and tables.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", None)
        self.elements, self.open = [self.root], [self.root]
        self.opened = Counter()  # open elements by tag, so that end tags without one cost nothing
        self.pieces: list[tuple[Element, str | None]] = []
        self.feed(html)
        self.close()

    def drop(self, start: int) -> None:
        """Close the open elements from ``start`` on."""
        self.opened.subtract(e.tag for e in self.open[start:])
        del self.open[start:]

    def shut(self, names: set[str], limits: set[str]) -> None:
        if not any(self.opened[name] for name in names):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in names:
                self.drop(i)
                return
            if self.open[i].tag in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS:
            self.shut(*ENDS[tag])
        elif tag in BLOCKS:
            self.shut({"p"}, {"td", "th", "button", "object"})
            self.shut({"head"}, {"body", "noscript", "object", "svg", "template"})
        parent = self.open[-1]
        if tag in BLOCKS:
            self.pieces.append((parent, None))
        elif tag == "br":
            self.pieces.append((parent, " "))
        if tag in ("html", "body") and parent.tag == tag:
            return
        # In an article, a paragraph is text whatever its class, and a header that holds a heading is the title.
        most = 0.0 if tag == "p" and parent.within else furniture_share(tag, attrs)
        element = Element(tag, parent, parent.hidden or tag in HIDDEN, most)
        element.within = parent.within or tag in ("article", "main")
        element.header = element if tag == "header" and parent.within and not furniture_share("div", attrs) else parent.header
        if tag in HEADINGS and element.header is not None:
            element.header.most = 0.0
        parent.children.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.opened[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self.opened[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                if tag in BLOCKS:
                    self.pieces.append((self.open[i], None))
                self.drop(i)
                return

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not element.hidden:
            self.pieces.append((element, data))
            element.own += len(data.strip())


def measure(elements: list[Element]) -> None:
    """Sum characters and tags over subtrees without furniture; parents stand before their children."""
    for e in elements:
        e.chars, e.link_chars, e.tags, e.links = e.own, 0, 0, 0
    for e in reversed(elements):
        if e.tag == "a":
            e.link_chars, e.links = e.chars, e.links + 1
        if e.parent is not None and not e.furniture:
            up = e.parent
            up.chars, up.link_chars = up.chars + e.chars, up.link_chars + e.link_chars
            up.tags, up.links = up.tags + e.tags + 1, up.links + e.links


def mark_furniture(page: Page) -> None:
    """Decide which elements are furniture, now that all text of the page is measured.

    What lies in furniture is furniture too. Only an article or main element in a menu, form or the like stands
    for itself if there is none elsewhere. If nothing would be left, all visible text counts.
    """
    measure(page.elements)
    whole = page.root.chars - page.root.link_chars
    inside: dict[int, float] = {}
    for e in page.elements:
        if e.chars - e.link_chars > e.most * whole:
            e.most = 0.0
        inside[id(e)] = max(e.most, inside.get(id(e.parent), 0.0))
    named = [e for e in page.elements if e.tag in ("article", "main") and not e.hidden and e.chars]
    free = any(not inside[id(e)] for e in named)
    alone = set() if free else {id(e) for e in named if inside[id(e)] < EXTRA_SHARE}
    for e in page.elements:
        above = e.parent is not None and e.parent.furniture and id(e) not in alone
        e.furniture = e.hidden or e.most > 0 or above
    if not any(e.own and not e.furniture for e in page.elements):
        for e in page.elements:
            e.furniture = e.hidden


def density(e: Element, page: Element) -> float:
    """Characters per tag, divided the more the larger the share of link characters and link tags."""
    if not e.chars:
        return 0.0
    linked, plain = max(e.link_chars, 1), max(e.chars - e.link_chars, 1)
    base = math.log(e.chars * linked / plain + max(page.link_chars, 1) * e.chars / max(page.chars, 1) + math.e)
    tags = max(e.tags, 1)
    return e.chars / tags * math.log(max(e.chars / linked * tags / max(e.links, 1), 1) + 1e-9, max(base, 1.001))


def article(page: Page) -> Element:
    """The element that holds the main text.

    From the element with the highest sum of child densities, go up while the parent is no thinner than the
    page's body, so that an article in several sections stays whole; stop at an article or main element.
    """
    mark_furniture(page)
    measure(page.elements)
    body = next((e for e in page.elements if e.tag == "body"), page.root)
    value = {id(e): density(e, body) for e in page.elements if not e.furniture}
    best = max((e for e in page.elements if not e.furniture and e.chars),
               key=lambda e: sum(value.get(id(c), 0.0) for c in e.children), default=body)
    threshold, path = value.get(id(body), 0.0), [best]
    while path[-1].parent is not None and path[-1] is not body:
        path.append(path[-1].parent)
    whole = [e for e in path if e.tag in ("article", "main")]
    if whole:
        return whole[0]
    chosen = best
    for e in path[1:]:
        if e.tag in ("body", "html") or value[id(e)] < threshold:
            break
        chosen = e
    return chosen


def main_text(html: str | None) -> str:
    """The page's main text: blocks in page order, one line each, with single spaces inside.

    Null, empty and text-free pages give an empty string.
    """
    if not html:
        return ""
    page = Page(html)
    article(page).main = True
    for e in page.elements:
        e.main = not e.furniture and (e.main or (e.parent is not None and e.parent.main))
    blocks: list[list[str]] = [[]]
    for element, piece in page.pieces:
        if piece is None:
            blocks.append([])
        elif element.main:
            blocks[-1].append(piece)
    lines = (" ".join("".join(b).split()) for b in blocks if b)
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame) -> DataFrame:
    """Replace the column ``html`` by ``text``, its main text; an existing ``text`` is replaced."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(h) for h in batch["html"]]
            yield batch.drop(columns="html").assign(text=texts)

    kept = pages.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "html")
    return kept.mapInPandas(run, f"{schema}, text string")
