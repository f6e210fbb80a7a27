"""Main text of web pages by text-to-tag ratio.

Parser events cut a page into lines, one for each block of text. Article text has many
characters and few tags. The ratio of both is smoothed over neighbouring lines, and lines
above the threshold between the two clusters of ratios mark the page elements that hold
the article. All text directly in these elements is kept, short lines too. An element that
the page itself names its article counts as one: it is kept whole or not at all.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.inputs import read_text_table
from quarry.llm.textbatch import append_result

# Elements whose text is never part of an article.
LEFT_OUT = frozenset("head title script style noscript template nav header footer aside form button "
                     "select textarea iframe object svg math menu dialog canvas audio video".split())

# Class names, ids and roles that mark such elements.
MARKS = re.compile(r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|gdpr|"
                   r"hidden|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|"
                   r"related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget", re.I)

# Those that also count as a part of a class name, as in comment-list, and parts that only
# say how a page is laid out, as in no-sidebar or comments-open.
PART_MARKS = re.compile(r"ads?|advert\w*|breadcrumbs?|comments?|consent|cookies?|disqus|gdpr|newsletter|notices?|"
                        r"pagination|promo\w*|related|replies|share|sharing|sidebar|sponsor\w*|subscribe", re.I)
STATES = frozenset("no not has with without is open closed enabled disabled".split())

# Why an element's text is left out: by a name, which an article inside overrules, or for good.
BY_NAME, FOR_GOOD = 1, 2

# Elements that don't interrupt a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark "
                   "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Blocks of text; what holds them is the element that clustering selects.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption td th tr "
                        "tbody thead table ul ol dl figure".split())

SMOOTHING = 1.0


def _is_marked(attribute: str, value: str | None) -> bool:
    """Whether an attribute names the element as one that holds no article text."""
    if attribute not in ("class", "id", "role") or not value:
        return False
    for name in value.split():
        parts = re.split("[-_]+", name)
        if MARKS.fullmatch(name) or attribute == "class" and STATES.isdisjoint(p.lower() for p in parts) and any(
                map(PART_MARKS.fullmatch, parts)):
            return True
    return False


class PageLines(HTMLParser):
    """Collects lines: text, number of tags, the element that holds it, in an article or not.

    All lines of an article are held by the article itself.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, bool]] = []
        self.open: list[tuple[str, int, int, str]] = [("", 0, 0, "")]
        self.elements = 0
        self.parts: list[str] = []
        self.tags = 0

    def _end_line(self):
        text = " ".join("".join(self.parts).split())
        if text:
            _, _, element, article = self.open[-1]
            self.lines.append((text, self.tags, element, bool(article)))
            self.tags = 0
        self.parts = []

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
            return
        self._end_line()
        if tag in VOID:
            return
        if self.open[-1][0] == "p" or tag == self.open[-1][0] in ("li", "dt", "dd", "td", "th", "tr"):
            self.open.pop()  # these end where the next block begins
        _, left_out, element, article = self.open[-1]
        if tag in LEFT_OUT and not (tag == "header" and article) or any(
                name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs):
            left_out = FOR_GOOD
        elif tag in ("article", "main") and article != "article":
            # Names never hide the article. Those inside another one are comments or teasers.
            left_out = left_out if article or left_out == FOR_GOOD else 0
        elif not left_out and tag != "body" and any(_is_marked(name, value) for name, value in attrs):
            left_out = BY_NAME
        if tag not in TEXT_BLOCKS and not article:
            self.elements += 1
            element = self.elements
        if tag == "article" or tag == "main" and not article:
            article = tag
        self.open.append((tag, left_out, element, article))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in INLINE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in INLINE:
            return
        self._end_line()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        if not self.open[-1][1]:
            self.parts.append(data)

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def close(self):
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""  # a tag or comment that never ends
        super().close()
        self._end_line()


def _smooth(values: np.ndarray, width: float) -> np.ndarray:
    """Gaussian smoothing; beyond the ends the kernel is cut and rescaled."""
    reach = int(3 * width)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    over = np.convolve(np.ones(len(values)), kernel)[reach:reach + len(values)]
    return np.convolve(values, kernel)[reach:reach + len(values)] / over


def _threshold(values: np.ndarray) -> float:
    """The middle between the means of the two clusters that values fall into."""
    cut = values.mean()
    for _ in range(50):
        high = values >= cut
        if high.all() or not high.any():
            break
        new = (values[high].mean() + values[~high].mean()) / 2
        if new == cut:
            break
        cut = new
    return min(cut, values.max())


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one on each line; empty if none."""
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    lines = parser.lines
    if not lines:
        return ""
    ratio = _smooth(np.array([len(text) / max(1, tags) for text, tags, _, _ in lines]), SMOOTHING)
    cut = _threshold(ratio)
    # Where the threshold lets a named article through, text outside of it isn't the article.
    chosen = [(element, article) for (_, _, element, article), r in zip(lines, ratio) if r >= cut]
    articles = {element for element, article in chosen if article}
    kept = articles or {element for element, _ in chosen}
    return "\n".join(text for text, _, element, _ in lines if element in kept)


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each page; empty for null, empty and textless pages.

    Pages are parsed one by one and whole, however long; repeated rows each get their text.
    """

    def prepare():
        return lambda batch: pa.array([main_text(h.as_py()) for h in batch.column(html)], pa.string())

    return append_result(pages, into, T.StringType(), prepare)


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page and its length in code points."""
    pages = extract_main_text(read_text_table(spark, root, "pages"), into="text")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
