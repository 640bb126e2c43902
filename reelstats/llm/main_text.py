"""The main text of web pages, without menus, notices, adverts and other parts that surround it.

The standard library's parser gives a page's tags and texts one after another; texts between two block tags are a line. A
line counts its characters outside links for each of its tags. These ratios, smoothed along the page by a Gaussian, split
into two clusters. The content region is what the page marks as its articles, or else the smallest element around most of
the text of the dense lines. All of its lines are kept, also short ones, but for the parts that their tags or names mark as
something else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Tags inside a line of text. All others end it.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Tags without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
HIDDEN = frozenset("script style title template noscript iframe object svg math canvas audio video select textarea button form nav aside footer dialog menu".split())
#: Elements that an opening tag of the same kind closes.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements within which such a closing stays.
SCOPES = frozenset("ul ol dl table article main section div body aside nav header footer form blockquote".split())
#: Elements that can be a content region.
REGIONS = SCOPES - {"ul", "ol", "dl", "blockquote"} | {"td"}
#: Roles of elements that hold no main text.
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
#: First or last words in the class or id of parts that are not main text.
NAMES = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored sponsors promo promotion banner cookie cookies consent gdpr notice notices
    popup modal overlay newsletter subscribe subscription signup login paywall comment comments respond disqus replies discussion sidebar
    rail widget widgets nav navbar navigation menu menus breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer share sharing social
    related recommended recommendations teaser teasers tags skip search alert alerts announcement disclaimer responses reactions trending""".split()
)
#: Beginnings and ends of such names written as one word.
BEGINS = ("comment", "advert", "cookie", "sidebar", "newsletter", "breadcrumb", "sponsor", "navbar")
ENDS = ("comments", "sidebar", "navbar", "menu", "footer", "banner", "nav")
#: Headings of parts where readers write.
READERS = re.compile(r"(\d+ )?((reader|user)s?'? )?(comments?|responses|discussion|replies|leave a (comment|reply))( ?\(?\d+\)?)?:?", re.IGNORECASE)
#: Words that make such a name tell of the page around the part instead.
STATES = frozenset("no not has have with without enabled disabled open closed show hide on off".split())
#: The share of the dense text that the content region holds at least.
MOST = 0.8


@dataclass
class Element:
    tag: str
    parent: int
    aside: bool
    article: bool
    in_form: bool = False


@dataclass
class Line:
    text: str
    element: int
    linked: int
    tags: int


def _named_aside(names: str, in_article: bool) -> bool:
    for name in names.split():
        words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
        if not words or STATES & set(words):
            continue
        if words[0] in NAMES or words[-1] in NAMES or words[0].startswith(BEGINS) or words[-1].endswith(ENDS):
            return True
        if words[-1].endswith("header") and not in_article:
            return True
    return False


class PageLines(HTMLParser):
    """Collects the lines of a page and the elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements, self.lines = [Element("", -1, False, False)], []
        self._open, self._counts = [0], {}
        self._parts, self._linked, self._tags, self._links = [], 0, 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag == "a":
            self._links = 1
        if tag in INLINE:
            return
        self._end_line()
        if tag in VOID:
            return
        for at in range(len(self._open) - 1, 0, -1):
            open_tag = self.elements[self._open[at]].tag
            if open_tag in SIBLINGS.get(tag, ()):
                self._close(at)
                break
            if open_tag in SCOPES:
                break
        self._add(tag, attrs)

    def _add(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent = self._open[-1]
        around, values = self.elements[parent], {k: v or "" for k, v in attrs}
        article = tag in ("article", "main") or values.get("role") in ("main", "article")
        # Pages that wrap everything in a form or a named part still have their article.
        aside = around.aside and not (tag == "main" or (article and around.in_form))
        in_form = tag == "form" or (around.in_form and not article)
        marked = tag in HIDDEN or values.get("role", "").lower() in ROLES or "hidden" in values or values.get("aria-hidden") == "true"
        marked |= tag == "header" and not around.article
        if tag not in ("html", "body"):
            marked |= _named_aside(f"{values.get('class', '')} {values.get('id', '')}", around.article or article)
        self.elements.append(Element(tag, parent, aside or marked, around.article or article, in_form))
        self._open.append(len(self.elements) - 1)
        self._counts[tag] = self._counts.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag == "a":
            self._links = 0
        if tag in INLINE or tag in VOID:
            return
        self._end_line()
        if self._counts.get(tag):
            at = len(self._open) - 1
            while self.elements[self._open[at]].tag != tag:
                at -= 1
            self._close(at)

    def _close(self, at: int) -> None:
        for element in self._open[at:]:
            self._counts[self.elements[element].tag] -= 1
        del self._open[at:]

    def handle_data(self, data: str) -> None:
        self._parts.append(data)
        if self._links:
            self._linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_line()

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.lines.append(Line(text, self._open[-1], min(self._linked, len(text)), self._tags))
            self._tags = 0
        self._parts, self._linked = [], 0


def parse_lines(html: str) -> PageLines:
    """Read a page of any shape in time proportional to its length."""
    html = html.replace("<![", "<!")  # sections that are no HTML read as comments
    # Comments and tags that never end would be searched for their end again and again.
    tail = html.rfind("-->") + 1
    html = html[:tail] + html[tail:].replace("<!--", "<!")
    tail = html.rfind(">") + 1
    html = html[:tail] + html[tail:].replace("<", "&lt;")
    page = PageLines()
    page.feed(html)
    page.close()
    return page


def _smooth(values: np.ndarray, width: float = 1.0) -> np.ndarray:
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * width**2))
    return np.convolve(np.pad(values, 3, mode="edge"), kernel / kernel.sum(), mode="valid")


def _threshold(values: np.ndarray) -> float:
    """Where two clusters of values part: midway between their means, moved until it stays."""
    cut = float(values.mean())
    for _ in range(50):
        low, high = values[values < cut], values[values >= cut]
        moved = (low.mean() + high.mean()) / 2 if len(low) and len(high) else cut
        if moved == cut:
            break
        cut = float(moved)
    return cut


def _menus(page: PageLines) -> set[int]:
    """Lists of at least three links and hardly any other text."""
    found: dict[int, list[int]] = {}
    for line in page.lines:
        item = page.elements[line.element]
        if item.tag == "li" and page.elements[item.parent].tag in ("ul", "ol"):
            sums = found.setdefault(item.parent, [0, 0, 0])
            sums[0] += 1
            sums[1] += line.linked
            sums[2] += len(line.text)
    return {element for element, (lines, linked, length) in found.items() if lines >= 3 and linked >= 0.9 * length}


def _mark_readers(page: PageLines) -> None:
    """Set parts aside that begin with a heading for what readers write."""
    begun, readers = set(), set()
    for line in page.lines:
        heading = page.elements[line.element]
        part = heading.parent
        if heading.tag in ("h2", "h3", "h4", "h5", "h6") and part not in begun and READERS.fullmatch(line.text):
            readers |= {part} if page.elements[part].tag in ("section", "div") else set()
        while part > 0 and part not in begun:
            begun.add(part)
            part = page.elements[part].parent
    for number, element in enumerate(page.elements):  # elements come after those around them
        if number in readers or element.parent in readers:
            readers.add(number)
            element.aside = True


def main_text(html: str | None) -> str:
    """The lines of the content region in page order, joined by one space. Empty if there is none."""
    page = parse_lines(html or "")
    _mark_readers(page)
    menus = _menus(page)
    lines = [x for x in page.lines if not page.elements[x.element].aside and page.elements[x.element].parent not in menus]
    articles = any(page.elements[x.element].article for x in lines)
    if articles:  # the page says itself where its articles are
        lines = [x for x in lines if page.elements[x.element].article]
    if not lines:
        return ""
    ratios = _smooth(np.array([(len(x.text) - x.linked) / max(1, x.tags) for x in lines]))
    cut = _threshold(ratios)
    held = np.zeros(len(page.elements))
    for line, ratio in zip(lines, ratios, strict=True):
        if ratio >= cut:
            held[line.element] += len(line.text)
    for element in range(len(held) - 1, 0, -1):  # elements come after those around them
        held[page.elements[element].parent] += held[element]
    # Articles are never cut. Elsewhere the region is the innermost element that holds most of the dense text.
    regions = [i for i, e in enumerate(page.elements) if held[i] >= MOST * held[0] and (i == 0 or e.tag in REGIONS)]
    region = 0 if articles else regions[-1]
    inside = np.zeros(len(held), bool)
    inside[region] = True
    for element in range(region + 1, len(held)):
        inside[element] = inside[page.elements[element].parent]
    kept = [inside[x.element] for x in lines]
    first = kept.index(True)
    if first and page.elements[lines[first - 1].element].tag in ("h1", "h2"):  # the region's title may stand before it
        kept[first - 1] = True
    return " ".join(x.text for x, keep in zip(lines, kept, strict=True) if keep)


def page_texts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the column of whole pages by `text`, their main text, and `n_chars`, its number of characters.

    All other columns and rows stay, repeated ones included; columns named text or n_chars are replaced. White space
    inside a line, also non-breaking spaces, becomes one space. Null and empty pages, and pages that only have menus or
    notices, have an empty text. Pages are read whole, one at a time.
    """
    others = [f"`{c}`" for c in pages.columns if c not in (html_col, "text", "n_chars")]
    rows = pages.select(F.struct(*others, F.lit(0).alias("none")).alias("row"), F.col(html_col).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    found = rows.mapInArrow(run, StructType([rows.schema["row"], StructField("text", StringType())]))
    return found.select(*(f"row.{c}" for c in others), "text", F.length("text").cast("long").alias("n_chars"))
