"""Extract the main text of web pages.

A page is read as a flat list of text blocks. Each block is described by its word count and link
density, those of its neighbours, and whether it lies in an article, in page furniture (menus,
headers, footers, sidebars, forms) or in a part whose class names an advert, notice, comment
list or the like. A decision tree trained on the labelled blocks below tells main text from
the rest.

A class that marks a wrapper of the page's article, such as a layout named after its sidebar, does not
mark the article: marks from outside count for an article only when another one has none, and never
for <main>.

White space inside a block becomes one space; blocks are joined by a line feed.

Defined results for odd input: a null or empty page has an empty text; broken markup is read as
far as it goes; repeated rows each get their result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow_groups import text_chunks

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "article", "furniture", "marked")
#: Blocks labelled by hand: the features in order (link densities in percent), then 1 for main text.
LABELLED = """
9 0 0 0 42 0 1 0 0 1
42 0 9 0 67 0 1 0 0 1
67 0 42 0 1 0 1 0 0 1
1 0 67 0 120 0 1 0 0 1
120 8 1 0 5 0 1 0 0 1
5 0 120 8 4 0 1 0 0 1
3 100 30 0 25 0 1 0 0 1
1 0 1 0 0 0 1 0 0 1
30 12 80 0 7 100 1 0 0 1
14 0 0 0 3 0 1 0 0 1
2 0 3 100 12 0 1 0 0 1
80 0 2 100 90 0 0 0 0 1
90 4 80 0 60 0 0 0 0 1
60 0 90 4 12 0 0 0 0 1
25 0 60 0 40 10 0 0 0 1
12 0 60 0 45 0 0 0 0 1
8 0 0 0 75 0 0 0 0 1
35 10 6 0 30 0 0 0 0 1
2 100 0 0 2 100 0 0 0 0
3 100 2 100 4 100 0 0 0 0
1 100 3 100 50 0 0 0 0 0
4 90 1 100 2 50 0 0 0 0
3 0 2 100 2 100 0 0 0 0
5 0 1 100 0 0 0 0 0 0
4 0 3 50 3 100 0 0 0 0
1 100 0 0 1 100 0 1 0 0
2 100 1 100 9 0 0 1 0 0
12 0 80 0 0 0 0 1 0 0
40 0 90 0 12 0 0 1 0 0
9 20 60 0 0 0 0 1 0 0
60 0 12 0 30 0 0 1 0 0
6 0 30 0 5 0 1 1 0 0
25 0 40 0 2 100 1 1 0 0
1 100 12 0 20 0 1 1 0 0
9 0 2 100 11 0 0 0 1 0
45 0 3 100 60 0 0 0 1 0
70 0 45 0 9 0 0 0 1 0
15 60 9 0 80 0 0 0 1 0
30 0 70 0 22 0 1 0 1 0
7 0 30 0 41 0 1 0 1 0
90 0 7 0 66 0 1 0 1 0
3 100 90 0 2 0 1 0 1 0
12 0 100 0 14 0 0 1 1 0
80 0 14 0 3 100 1 1 1 0
200 0 6 100 4 0 1 0 0 1
9 0 6 100 3 0 1 0 0 1
80 0 3 100 5 0 1 0 0 1
2 100 0 0 2 100 1 0 0 1
3 100 2 100 4 100 1 0 0 1
4 90 1 100 2 50 1 0 0 1
3 0 2 100 2 100 1 0 0 1
5 0 1 100 0 0 1 0 0 1
4 0 3 50 3 100 1 0 0 1
6 100 7 100 0 0 1 0 0 1
200 0 6 100 4 0 0 0 0 1
60 5 3 100 5 0 0 0 0 1
35 0 2 100 1 100 0 0 0 1
150 10 1 100 0 0 0 0 0 1
9 0 6 100 3 0 0 0 0 1
7 0 1 100 3 67 0 0 0 1
3 0 6 100 90 0 0 0 0 1
6 100 7 100 0 0 0 0 0 0
30 70 8 100 40 0 0 0 0 1
3 0 60 0 40 0 0 0 0 1
1 0 30 0 5 0 0 0 0 1
2 0 4 0 3 0 0 0 0 1
4 0 80 0 0 0 0 0 0 1
3 0 0 0 6 0 0 0 0 1
2 0 6 100 12 0 0 0 0 1
8 100 7 100 8 100 0 0 0 0
11 100 9 100 12 100 0 0 0 0
12 0 60 0 3 100 0 0 0 1
7 0 40 0 2 100 0 0 0 1
9 0 0 0 3 100 0 0 0 1
3 0 70 0 6 100 0 0 0 1
4 100 60 0 80 0 0 0 0 1
3 67 9 0 120 0 0 0 0 1
30 60 60 0 50 0 0 0 0 1
25 100 45 0 5 0 0 0 0 1
6 100 4 0 7 0 0 0 0 1
3 0 0 0 80 0 0 0 0 1
2 0 0 0 30 0 0 0 0 1
4 0 2 0 50 0 0 0 0 1
5 0 1 0 9 0 0 0 0 1
3 0 3 0 4 0 0 0 0 1
3 0 2 100 90 0 0 0 0 1
4 0 1 100 12 0 0 0 0 1
6 0 40 0 2 0 0 0 0 1
5 0 12 0 1 0 0 0 0 1
3 0 0 0 2 0 0 0 0 1
2 100 50 0 60 0 0 0 0 1
12 0 60 0 0 0 0 0 0 1
30 0 45 0 0 0 0 0 0 1
5 0 9 0 0 0 0 0 0 1
20 0 5 100 0 0 0 0 0 1
3 0 12 0 4 100 0 0 0 1
4 0 2 0 2 100 0 0 0 1
4 100 0 0 60 0 0 0 0 1
9 0 6 100 2 100 0 0 0 1
12 0 3 100 4 100 0 0 0 1
8 0 4 100 0 0 0 0 0 1
4 0 5 100 14 100 0 0 0 1
30 100 40 0 2 0 0 0 0 1
5 100 60 0 3 0 0 0 0 1
7 100 3 100 80 0 0 0 0 1
5 100 2 100 60 0 0 0 0 1
3 100 4 100 40 0 0 0 0 1
1 100 3 100 20 0 1 0 0 1
1 100 5 0 40 0 1 0 0 1
40 100 30 0 20 100 0 0 0 1
30 100 12 0 0 0 0 0 0 1
60 100 40 100 50 100 0 0 0 1
1 0 3 100 60 0 1 0 0 1
1 100 4 100 90 0 1 0 0 1
4 0 1 100 3 0 0 0 0 1
5 0 2 100 3 0 0 0 0 1
2 0 1 100 5 0 0 0 0 1
"""
_SILENT = {"script", "style", "head", "title", "noscript", "template", "svg", "iframe", "object", "select", "textarea"}
_FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "button"}
_HOLDERS = {"div", "section", "article", "main", "header", "ul", "ol", "dl", "table", "figure", "body", "html", "details"}
_BREAKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption", "figcaption"}
_BREAKS |= {"blockquote", "pre", "address", "hr", "summary", "legend", "fieldset"}
_NESTED = _SILENT | _FURNITURE | _HOLDERS
#: What <head> can hold. Anything else starts the body, even without </head>.
_IN_HEAD = {"base", "basefont", "bgsound", "head", "html", "link", "meta", "noframes", "noscript", "script", "style"}
_IN_HEAD |= {"template", "title"}
#: Names of parts that are not main text, unless they only say what a layout has or lacks ("no-sidebar").
_MARKS = re.compile(
    r"(?i)(?:^|[^a-z_-]|(?<!\bhas)(?<!\bno)(?<!\bwith)(?<!\bwithout)[_-])(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|sidebar|side-bar|menu|nav|navbar|navigation|breadcrumbs?"
    r"|footer|comments?|comment-?list|repl(?:y|ies)|disqus|cookies?|consent|notice|alert|newsletter|subscribe|subscription"
    r"|signup|login|share|sharing|social|related|recommended|widget|popup|modal|toolbar|pagination|copyright|contentinfo"
    r"|complementary|masthead)(?:$|[^a-z])"
)


class _Blocks(HTMLParser):
    """Collects text blocks as (text, words, linked words, article, furniture, marked, wrapped).

    ``wrapped`` says that a mark lies around the block's article, not in it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple] = []
        self._open: list[tuple[str, bool, bool, bool, bool, bool]] = []
        self._times_open: Counter[str] = Counter()
        self._state = (False, False, False, False, False)
        self._text: list[str] = []
        self._linked = 0
        self._in_link = False

    def end_block(self):
        text = " ".join("".join(self._text).split())
        if text:
            self.found.append((text, text.count(" ") + 1, self._linked, *self._state[1:]))
        self._text, self._linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "body" or (tag not in _IN_HEAD and self._open and self._open[-1][0] == "head"):
            self.handle_endtag("head")
        if tag == "a":
            self._in_link = True
        elif tag == "br":
            self._text.append(" ")
        elif tag in _NESTED:
            self.end_block()
            silent, article, furniture, marked, wrapped = self._state
            hints = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            self._open.append((tag, *self._state))
            self._times_open[tag] += 1
            if tag == "main" and not article:
                marked = wrapped = False
            elif tag == "article" and not article:
                marked, wrapped = False, marked
            self._state = (
                silent or tag in _SILENT,
                article or tag in ("article", "main"),
                furniture or tag in _FURNITURE or (tag == "header" and not article),
                marked or (tag not in ("body", "html", "article", "main") and bool(_MARKS.search(hints))),
                wrapped,
            )
        elif tag in _BREAKS:
            self.end_block()

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "iframe", "object"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "a":
            self._in_link = False
        elif tag in _NESTED:
            if self._times_open[tag]:
                self.end_block()
                self._in_link = False
                last = None
                while last != tag:
                    last, *state = self._open.pop()
                    self._times_open[last] -= 1
                self._state = tuple(state)
        elif tag in _BREAKS:
            self.end_block()

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...]>`` whatever it says."""
        end = "]]>" if self.rawdata.startswith("<![CDATA[", i) else ">"
        at = self.rawdata.find(end, i)
        return at + len(end) if at >= 0 else -1

    def read(self, html: str):
        """Read a whole page. Where a tag never ends, reading goes on after the next ``>``."""
        while html:
            self.feed(html)
            left = self.rawdata
            if self.cdata_elem or left.startswith("<!--"):
                self.rawdata = ""  # a script, style or comment that never ends hides the rest of the page
                break
            if len(left) < 2 or left[0] != "<":
                break
            html = left.partition(">")[2]
            self.rawdata = ""
        self.close()
        self.end_block()

    def handle_data(self, data):
        if self._open and self._open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        if not self._state[0]:
            self._text.append(data)
            if self._in_link:
                self._linked += len(data.split())


def trained_tree(rows: list[tuple[list[float], int]], depth: int = 9):
    """A decision tree by Gini impurity: (feature, limit, below, above), or a label."""
    ones = sum(label for _, label in rows)
    if depth == 0 or ones in (0, len(rows)):
        return int(2 * ones >= len(rows))
    best = None
    for f in range(len(rows[0][0])):
        values = sorted({x[f] for x, _ in rows})
        for low, high in zip(values, values[1:], strict=False):
            sides = [[y for x, y in rows if (x[f] > low) == side] for side in (False, True)]
            impurity = sum(2 * sum(s) * (len(s) - sum(s)) / len(s) for s in sides)
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, f, (low + high) / 2)
    if best is None:
        return int(2 * ones >= len(rows))
    _, f, limit = best
    below, above = [r for r in rows if r[0][f] <= limit], [r for r in rows if r[0][f] > limit]
    return (f, limit, trained_tree(below, depth - 1), trained_tree(above, depth - 1))


@lru_cache(maxsize=1)
def block_classifier():
    """The tree trained on the labelled blocks."""
    numbers = [[float(v) for v in line.split()] for line in LABELLED.strip().splitlines()]
    return trained_tree([(r[:-1], int(r[-1])) for r in numbers])


def main_text(html: str | None) -> str:
    """The main text of one page."""
    parser = _Blocks()
    parser.read(html or "")
    blocks, tree = parser.found, block_classifier()
    sizes = [(0, 0.0), *((words, 100 * min(linked, words) / words) for _, words, linked, *_ in blocks), (0, 0.0)]
    kept = []
    plain_article = any(article and not (furniture or marked or wrapped) for *_, article, furniture, marked, wrapped in blocks)
    for i, (text, _, _, article, furniture, marked, wrapped) in enumerate(blocks):
        x = (*sizes[i + 1], *sizes[i], *sizes[i + 2], article, furniture, marked or (wrapped and plain_article))
        node = tree
        while isinstance(node, tuple):
            node = node[3] if x[node[0]] > node[1] else node[2]
        if node:
            kept.append(text)
    return "\n".join(kept)


def _extract(batches):
    for part in text_chunks(batches, "html"):
        texts = pa.array([main_text(h) for h in part["html"].to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], texts], names=["page_id", "url", "text"])


def extracted_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of every page."""
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string").withColumn(
        "n_chars", F.length("text").cast("long")
    )
