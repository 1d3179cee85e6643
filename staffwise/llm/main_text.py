"""The main text of web pages, found by scoring the tree of each page.

Every piece of text gives points for its length and its commas to the element it stands
in, and half of them to each next ancestor. An element's score is its points less the
share of its text that is linked. The element with the best score is the container of the
article; of its siblings, those with much text of their own and few links stay too.

Menus, headers, footers, sidebars, notices, adverts, forms and comments give no points
and are left out wherever they stand. They are known by their elements, roles, and the
words of their class and id.

Defined results for unusual rows: a missing or empty page, and one without any text of
its own, has the empty text; unclosed and stray tags are treated as browsers do; every
row has its result, also when ids repeat.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that break a line of text; all others run within one.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary"
    " table tbody td tfoot th thead tr ul".split()
)
# Elements whose text is no part of an article.
LEFT_OUT = set(
    "aside audio button canvas dialog footer form header iframe input menu nav noscript object script search select style svg"
    " template textarea title video".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open element of the same kind in the same list or table.
ITEMS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "td": "td th", "th": "td th", "tr": "tr td th", "option": "option"}
LISTS = set("ul ol dl menu table select".split())
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words of a class or id that name the parts around an article.
AROUND = set(
    "ad ads adslot advert advertisement advertising adverts banner breadcrumb breadcrumbs byline comment comments consent cookie"
    " cookies disclaimer disqus footer header masthead menu menubar modal nav navbar navigation navigations newsletter notice"
    " notices notification overlay pager pagination popup popups promo promotion recommended related remark replies reply respond"
    " rss share sharing shoutbox sidebar signup skip social sponsor sponsored sponsors subscribe subscription tags teaser"
    " teasers toolbar widget widgets".split()
)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Words that turn such a class into a remark on the page, as in "no-sidebar".
REMARKS = {"has", "no", "with", "without"}
# Words that name an article element as a reader's comment or a link to another article.
OTHER_ARTICLES = set("comment comments recommended related remark replies reply sponsored teaser teasers".split())
# Elements whose points go to the element around them.
PARAGRAPHS = set("address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary".split())
# Elements that are left out when most of their text is linked, like lists of related pages.
GROUPS = set("div dl ol section table ul".split())
# Elements whose content is text up to their end tag, whatever it looks like.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I | re.A) for tag in ("iframe", "script", "style", "textarea", "title")}
TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
# A tag with a quote that is never closed ends at the next bracket.
TORN_TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*)([^>]*)>")
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
SIBLING_SHARE = 0.25
MOST_LINKED = 0.5


def is_around(tag: str, attributes: str) -> bool:
    """Whether its attributes tell that an element is hidden or stands around an article."""
    if not attributes or tag in ("html", "body", "main"):
        return False
    around = OTHER_ARTICLES if tag == "article" else AROUND
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), html.unescape(value.strip("\"'"))
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in ROLES:
            return True
        if name == "style" and "display:none" in value.replace(" ", "").lower():
            return True
        if name in ("class", "id"):
            for part in value.split():
                words = {w.lower() for w in WORDS.findall(part)}
                if not around.isdisjoint(words) and REMARKS.isdisjoint(words):
                    return True
    return False


class Page:
    """The elements of a page that break lines or are left out, and its pieces of text, in page order.

    Element k stands in element ``parent[k]`` and holds all elements before ``end[k]``.
    A piece is its element, its text and how many characters of it are linked.
    """

    def __init__(self, source: str) -> None:
        self.tag, self.parent, self.end, self.out = ["html"], [0], [0], [False]
        self.pieces: list[tuple[int, str, int]] = []
        self.open, self.links_around = [0], [0]
        self.open_tags: Counter[str] = Counter()
        self.text: list[str] = []
        self.links = self.linked = 0
        self.read(source)
        self.end_from(0)

    def read(self, source: str) -> None:
        at, last = 0, source.rfind(">")
        while at < len(source):
            mark = source.find("<", at)
            if mark < 0 or mark > last:
                self.add_text(source[at:])
                return
            if mark > at:
                self.add_text(source[at:mark])
            found = TAG.match(source, mark) or TORN_TAG.match(source, mark)
            if found:
                at, tag = found.end(), found[2].lower()
                if found[1]:
                    self.end_tag(tag)
                    continue
                self.start_tag(tag, found[3])
                if tag in RAW:
                    close = RAW[tag].search(source, at)
                    at = close.start() if close else len(source)
            elif source.startswith("<!--", mark):
                end = source.find("-->", mark + 4)
                at = end + 3 if end >= 0 else len(source)
            elif source[mark + 1] in "!?/":
                at = source.find(">", mark) + 1
            else:
                self.add_text("<")
                at = mark + 1

    def end_text(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.pieces.append((self.open[-1], text, min(self.linked, len(text))))
        self.text.clear()
        self.linked = 0

    def end_from(self, depth: int) -> None:
        """End the open elements from the given depth on."""
        while len(self.open) > depth:
            self.end_text()
            self.open_tags[self.tag[self.open[-1]]] -= 1
            self.end[self.open.pop()] = len(self.tag)
            self.links = self.links_around.pop()

    def end_implied(self, tag: str) -> None:
        """End the paragraph, list item or cell that a new element can't stand in."""
        ended, walls = (set(ITEMS[tag].split()), LISTS) if tag in ITEMS else ({"p"}, BLOCKS | LEFT_OUT)
        if not any(self.open_tags[t] for t in ended):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tag[self.open[depth]] in ended:
                self.end_from(depth)
                return
            if self.tag[self.open[depth]] in walls:
                return

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.links += 1
        if tag == "br":
            self.text.append(" ")
        if tag == "hr":
            self.end_text()
        out = tag in LEFT_OUT or is_around(tag, attributes)
        if tag in VOID or not (out or tag in BLOCKS):
            return
        if tag in BLOCKS:
            self.end_implied(tag)
        self.end_text()
        above = self.open[-1]
        self.open.append(len(self.tag))
        self.links_around.append(self.links)
        self.open_tags[tag] += 1
        self.tag.append(tag)
        self.parent.append(above)
        self.end.append(0)
        self.out.append(out or self.out[above])

    def end_tag(self, tag: str) -> None:
        if tag == "a" and self.links > self.links_around[-1]:
            self.links -= 1
        if tag in ("html", "body") or not self.open_tags[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tag[self.open[depth]] == tag:
                self.end_from(depth)
                return
            if tag not in BLOCKS and self.tag[self.open[depth]] in BLOCKS:
                return

    def add_text(self, text: str) -> None:
        if not self.out[self.open[-1]]:
            text = html.unescape(text)
            self.text.append(text)
            if self.links:
                self.linked += len(text)


def container(page: Page, points: list[float], chars: list[int], linked: list[int]) -> set[int]:
    """The best-scoring element with its siblings that belong to the article."""
    count = len(page.tag)
    scores = [p * (1 - b / a) if a else 0.0 for p, a, b in zip(points, chars, linked, strict=True)]
    best = max(range(count), key=scores.__getitem__)
    article = best
    while article and page.tag[article] != "article":
        article = page.parent[article]
    if article or not best:
        return {article}
    kept, above = {best}, page.parent[best]
    k = above + 1
    while k < page.end[above]:
        much = page.tag[k] in PARAGRAPHS or scores[k] >= SIBLING_SHARE * scores[best]
        if much and linked[k] <= MOST_LINKED * chars[k]:
            kept.add(k)
        k = page.end[k]
    return kept


def main_text(source: str | None) -> str:
    """The article of a page: its pieces of text in page order, joined by single spaces."""
    page = Page(source or "")
    count = len(page.tag)
    points, chars, linked = [0.0] * count, [0] * count, [0] * count
    for at, text, in_links in page.pieces:
        points[page.parent[at] if page.tag[at] in PARAGRAPHS else at] += 1 + len(text) / 100 + text.count(",")
        chars[at] += len(text)
        linked[at] += in_links
    for k in range(count - 1, 0, -1):
        above = page.parent[k]
        points[above] += points[k] / 2
        chars[above] += chars[k]
        linked[above] += linked[k]
    kept = container(page, points, chars, linked)
    inside = [0 in kept] * count
    for k in range(1, count):
        list_of_links = page.tag[k] in GROUPS and linked[k] > MOST_LINKED * chars[k]
        inside[k] = k in kept or inside[page.parent[k]] and not list_of_links
    return " ".join(text for at, text, _ in page.pieces if inside[at])


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (its code points) of every page."""

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sources in pages:
            yield sources.map(main_text)

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
