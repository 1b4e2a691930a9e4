"""Main text of web pages by the text and punctuation ratios of their tag paths."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements that start a block of text; a block ends where the next one starts.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
# Elements whose text is never part of the article.
SKIPPED_TAGS = frozenset(
    "applet aside audio button canvas datalist dialog embed footer head iframe input menu nav noframes noscript "
    "object option script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT_TAGS = frozenset(["article", "main"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
# Elements that a new one of the given kind ends, beside an open paragraph.
ROW_GROUPS = ("tbody", "thead", "tfoot")
IMPLIED_ENDS = {
    "li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
    **dict.fromkeys(ROW_GROUPS, ROW_GROUPS),
}
# Words in a class, id or role that speak for menus, notices, adverts and comments.
# The last ones also have a plain meaning (related-work, share-prices): they count
# only where nothing but words for page parts follows.
MARKED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:(ad|ads|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|pagination|popup|repl(?:y|ies)|respond|"
    r"sharing|sidebar|social|subscribe|toolbar|widget)(?:$|[\s_-])|(advert|promo|recommend|sponsor)\w*(?:$|[\s_-])|"
    r"(notice|related|share)(?:[_-](?:area|articles?|bar|block|box|buttons?|container|content|entries|icons?|inner|"
    r"items?|links?|list|news|pages?|posts?|reading|section|stories|topics|wrap(?:per)?|\d+))*(?!\S))"
)
# Names that tell how an element is laid out or set up, such as has-sidebar and comments-open.
SETTINGS = re.compile(r"(?<!\S)(?:(?:has|with|without|no)[_-]\S+|\S+[_-](?:open|closed|on|off|enabled|disabled)(?!\S))")
# A header of an article that has no element of its own.
TEXT_HEADER = re.compile(r"(?<!\S)(?:article|entry|post|story)[_-]+(?:header|heading|title)(?!\S)")
# A tag that the page's end cuts off.
CUT_TAG = re.compile(r"<[a-zA-Z/!?]")
COMMENT_WORDS = ("comment", "disqus", "repl", "respond")
MOST = 0.5  # of the page's text: what holds more is no menu or advert, whatever its name
NEARLY_ALL = 0.8  # the same for comments, as readers may write more than the author, and beside an article
ARTICLE_SHARE = 0.1  # of the page's text that its longest article has at least; shorter ones are teasers
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：]")
KEPT_SHARE = 0.25  # of the page's best path score
NEIGHBOUR_SHARE = 0.2  # of a neighbouring region's punctuation that counts for a region with less
HEADING_REACH = 3  # blocks before the content in which its heading is looked for


class _Open(NamedTuple):
    tag: str
    path: int
    skipped: bool
    article: int  # path of the article around it
    in_article: bool  # in an ``article`` or one itself
    noted: int  # the innermost noted element around it, itself included
    ends_block: bool
    block: int  # place of the innermost block element among the open ones, itself included


class _Path(NamedTuple):
    """A root-to-leaf tag path, as the step from a shorter one; the first is the empty path."""

    parent: int
    heading: bool  # leads through a heading
    whole_page: bool  # leads no deeper than the body


class _Noted(NamedTuple):
    """An element whose name or tag is a mark against it, or an ``article`` or ``main``."""

    tag: str
    mark: str
    parent: int  # the next noted element around it, or -1


class _Block(NamedTuple):
    path: int
    region: int
    text: str
    noted: int


ROOT = _Open("", 0, False, 0, False, -1, False, -1)


class _Blocks(HTMLParser):
    """Text blocks in page order, each with its tag path and region.

    A block's region is the path of the innermost ``article`` or ``main`` around
    it, or else of the element that contains it.  Paths and noted elements refer
    to the ones around them, so that pages that never close their elements take
    no more time and memory for their length than others.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        self.open_tags: Counter[str] = Counter()
        self.noted: list[_Noted] = []
        self.paths = [_Path(0, False, True)]
        self.steps: dict[tuple[int, str, str], int] = {}
        self.blocks: list[_Block] = []
        self.parts: list[str] = []

    def read(self, html: str) -> None:
        """Parse a whole page; like a browser, leave out a tag that its end cuts off."""
        end = html.rfind(">") + 1
        cut = CUT_TAG.search(html, end)
        self.feed(html[: cut.start()] if cut else html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            inner = self.open[-1] if self.open else ROOT
            self.blocks.append(_Block(inner.path, inner.article or self.paths[inner.path].parent, text, inner.noted))

    def step(self, path: int, tag: str, names: str) -> int:
        """The path that leads on from ``path`` to an element."""
        found = self.steps.setdefault((path, tag, names), len(self.paths))
        if found == len(self.paths):
            around = self.paths[path]
            whole = around.whole_page and tag in ("html", "body")
            self.paths.append(_Path(path, around.heading or tag in HEADING_TAGS, whole))
        return found

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCK_TAGS:
            self.end_block()
            self.close_implied(tag)
        if tag in VOID_TAGS:
            return
        around = self.open[-1] if self.open else ROOT
        path, skipped, noted = around.path, around.skipped, around.noted
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        page_header = tag == "header" and not around.article and not TEXT_HEADER.search(names)
        if not skipped and (tag in SKIPPED_TAGS or page_header):
            self.end_block()
            skipped = True
        mark = "" if skipped or tag in ("html", "body") else self.mark(tag, names)
        if mark:
            self.end_block()
        if not skipped and (mark or tag in CONTENT_TAGS):
            self.noted.append(_Noted(tag, mark, noted))
            noted = len(self.noted) - 1
        if tag in BLOCK_TAGS:
            path = self.step(path, tag, names)
        self.open_tags[tag] += 1
        self.open.append(_Open(
            tag, path, skipped, path if tag in CONTENT_TAGS else around.article, around.in_article or tag == "article",
            noted, tag in BLOCK_TAGS or skipped or bool(mark), len(self.open) if tag in BLOCK_TAGS else around.block,
        ))

    def mark(self, tag: str, names: str) -> str:
        """The word that speaks against an element, or an empty text."""
        if tag == "form":
            return tag
        # An article inside another one is a reader's comment on it.
        if tag == "article" and self.open and self.open[-1].in_article:
            return "comment"
        found = names and MARKED_NAMES.search(SETTINGS.sub(" ", names))
        return found[found.lastindex] if found else ""

    def close_implied(self, tag: str) -> None:
        """A block ends an open paragraph; list items, rows and cells end their like."""
        closed = ("p", *IMPLIED_ENDS.get(tag, ()))
        at = self.open[-1].block if self.open else -1
        while at >= 0:
            if self.open[at].tag in closed:
                self.close_from(at)
                return
            if self.open[at].tag not in ROW_GROUPS:
                return
            at = self.open[at - 1].block if at else -1

    def close_from(self, at: int) -> None:
        self.open_tags.subtract(e.tag for e in self.open[at:])
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        at = next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i].tag == tag)
        if self.open[at].ends_block:
            self.end_block()
        self.close_from(at)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1].skipped):
            self.parts.append(data)


def unmarked(blocks: list[_Block], noted: list[_Noted]) -> list[_Block]:
    """The blocks outside menus, notices, adverts, forms and comments.

    A mark does not count for an element around the page's longest article or
    ``main``, nor for one that holds most of the page's text (beside an article
    nearly all of it), nor where the elements with the same mark do so together.
    """
    total = sum(len(b.text) for b in blocks)
    own = [0] * len(noted)
    for b in blocks:
        if b.noted >= 0:
            own[b.noted] += len(b.text)
    held = own.copy()
    for n in range(len(noted) - 1, -1, -1):  # elements come after those around them
        if noted[n].parent >= 0:
            held[noted[n].parent] += held[n]
    in_marked = [False] * len(noted)
    for n, e in enumerate(noted):
        in_marked[n] = e.parent >= 0 and (bool(noted[e.parent].mark) or in_marked[e.parent])
    plain: set[int] = set()
    articles: set[int] = set()
    for tag in CONTENT_TAGS:
        # A marked article in a marked element is one of its comments or teasers.
        whole = [n for n, e in enumerate(noted) if e.tag == tag and not (e.mark and in_marked[n])]
        longest = max(whole, key=held.__getitem__, default=None)
        if longest is not None and held[longest] >= ARTICLE_SHARE * total:
            articles.add(longest)
            while longest >= 0:
                plain.add(longest)
                longest = noted[longest].parent
    in_article = [False] * len(noted)
    most = [0.0] * len(noted)  # what a mark may hold and still count
    marks: list[frozenset[str]] = [frozenset()] * len(noted)  # the marks that an element is under
    by_mark: Counter[str] = Counter()
    counts = [False] * len(noted)
    for n, e in enumerate(noted):
        in_article[n] = n in articles or (e.parent >= 0 and in_article[e.parent])
        nearly = (articles and not in_article[n]) or e.mark.startswith(COMMENT_WORDS)
        most[n] = total * (NEARLY_ALL if nearly else MOST)
        counts[n] = bool(e.mark) and n not in plain and held[n] <= most[n]
        above = marks[e.parent] if e.parent >= 0 else frozenset()
        marks[n] = above | {e.mark} if counts[n] and e.mark not in above else above
        by_mark.update(dict.fromkeys(marks[n], own[n]))
    left_out = [False] * len(noted)
    for n, e in enumerate(noted):
        left_out[n] = (counts[n] and by_mark[e.mark] <= most[n]) or (e.parent >= 0 and left_out[e.parent])
    return [b for b in blocks if b.noted < 0 or not left_out[b.noted]]


def main_text(html: str | None) -> str:
    """The article text of one page, blocks joined by two newlines.

    Blocks in menus, adverts and the like are left out first (:func:`unmarked`).
    Text length and punctuation are summed per root-to-leaf tag path and put in
    proportion to the path's nodes.  Both ratios are smoothed with those of the
    path's region, punctuation also with the neighbouring regions, so that long
    lists and tables beside sentences count.  The ratios are multiplied; paths
    that reach a share of the page's best mark their regions as content.  All
    blocks from the first to the last one of these regions are taken, and those
    from the heading right before them.
    """
    parser = _Blocks()
    parser.read(html or "")
    paths = parser.paths
    blocks = unmarked(parser.blocks, parser.noted)
    by_path: dict[tuple[int, int], list[int]] = defaultdict(lambda: [0, 0, 0])
    by_region: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    beside: dict[int, set[int]] = defaultdict(set)
    last = None
    for path, region, text, _ in blocks:
        for total in (by_path[path, region], by_region[region]):
            total[0] += len(text)
            total[1] += len(PUNCTUATION.findall(text))
            total[2] += 1
        if last is not None and last != region:
            beside[region].add(last)
            beside[last].add(region)
        last = region

    near_most = {r: max((by_region[o][1] / by_region[o][2] for o in beside[r]), default=0) for r in by_region}

    def score(path: int, region: int) -> float:
        (length, marks, nodes), (near_length, near_marks, near) = by_path[path, region], by_region[region]
        smoothed_marks = (marks / nodes + near_marks / near) / 2
        smoothed_marks = max(smoothed_marks, NEIGHBOUR_SHARE * near_most[region])
        return math.log1p((length / nodes + near_length / near) / 2) * math.log1p(smoothed_marks + 0.1)

    scores = {key: score(*key) for key in by_path}
    least = KEPT_SHARE * max(scores.values(), default=0)
    content = {region for (_, region), reached in scores.items() if reached >= least}
    # What lies deeper in a content region belongs to it, unless that is the whole page.
    inside = [False] * len(paths)
    for n, path in enumerate(paths):
        inside[n] = (n in content and not path.whole_page) or inside[path.parent]
    taken = [i for i, b in enumerate(blocks) if b.region in content or inside[b.region]]
    if not taken:
        return ""
    first = taken[0]
    if not paths[blocks[first].path].heading:
        # A byline or date may stand between the heading and the text.
        headings = [i for i in range(max(0, first - HEADING_REACH), first) if paths[blocks[i].path].heading]
        first = headings[-1] if headings else first
    while first and paths[blocks[first - 1].path].heading:
        first -= 1
    return "\n\n".join(b.text for b in blocks[first : taken[-1] + 1])


def page_texts(pages: DataFrame, html: Column | str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page and its length in code points (``n_chars``).

    A null or empty page, and one without text, gives an empty text.  Rows are
    kept as they are, repeated ones too; existing columns named ``text_col`` or
    ``n_chars`` are replaced.
    """

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return pages.withColumn(text_col, extracted(html)).withColumn("n_chars", F.char_length(text_col).cast("bigint"))
