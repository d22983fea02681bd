"""Main text of web pages, located by what the pages of a host agree on.

One page alone can mislead: a long comment outweighs a short article. Pages of
one host share their layout, though. So each page scores its containers, the
scores are added up per host and generalised tag-class path, and every page is
then read again at the path that its host has settled on.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from beatwise.llm.url_rules import url_parts
from beatwise.session import checkpoint_dir

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^'">]|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""", re.S)
NAMING = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[a-z]+")
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")

CONTAINERS = {"body", "div", "section", "article", "main", "td", "center"}
BLOCKS = CONTAINERS | {
    "html", "head", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "thead", "tbody", "tfoot",
    "tr", "th", "caption", "blockquote", "pre", "figure", "figcaption", "address", "hr", "details", "summary", "fieldset",
    "nav", "header", "footer", "aside", "form", "dialog", "menu"}
#: Elements that hold characters, not markup, until their own end tag.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "select", "button"}
UNWANTED_TAGS = {"head", "nav", "header", "footer", "aside", "form", "dialog", "menu"}
#: Words in a class, id or role that mark what surrounds an article.
UNWANTED_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "header", "masthead", "footer", "sidebar",
    "aside", "complementary", "widget", "cookie", "cookies", "consent", "gdpr", "notice", "popup", "modal", "overlay", "newsletter",
    "subscribe", "signup", "login", "search", "share", "sharing", "social", "related", "recommended", "comment", "comments",
    "respond", "reply", "replies", "disqus", "hidden"}
CONTENT_WORDS = {"article", "content", "post", "entry", "story", "main", "text"}
#: Words that name a part of a page only together with another one, as in "comment-list".
PART_WORDS = {"area", "list", "section", "item", "box", "block", "thread", "body", "title", "form", "text", "left", "right", "top", "bottom"}
#: A start tag ends an open element of these kinds, up to the nearest element of the second set.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: A host with more than one part in so many of all pages is large.
LARGE_HOSTS = 1000
SCORES = "host string, path string, score double"
TEXTS = "page_id long, url string, text string, n_chars long"


class Element:
    """An open or closed block element: its path, nearest container, and whether an article would not hold it.

    A tag settles that at once. Names may also describe what an element holds or
    lacks, as "has-sidebar" around a whole article does, so elements that are
    `marked` by them are judged when the page has been read: see judge_marked.
    """

    __slots__ = ("tag", "path", "parent", "container", "unwanted", "weight", "marked", "plain", "article", "held")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        names = {k.lower(): a or b or c for k, a, b, c in NAMING.findall(attributes)} if attributes else {}
        words = set(WORD.findall(CAMEL.sub(" ", " ".join(names.values())).lower()))
        self.tag, self.parent = tag, parent
        self.unwanted = (parent is not None and parent.unwanted) or tag in UNWANTED_TAGS
        self.marked = tag not in ("html", "body") and bool(words & UNWANTED_WORDS)
        self.plain = self.marked and any(
            UNWANTED_WORDS & (own := set(WORD.findall(CAMEL.sub(" ", name).lower()))) and own <= UNWANTED_WORDS | PART_WORDS
            for value in names.values() for name in value.split())
        self.article, self.held = False, 0
        if tag in ("article", "main") and not self.marked and not self.unwanted:
            while parent:
                parent.article = True
                parent = parent.parent
            parent = self.parent
        first = re.sub(r"\d+", "", names.get("class", "").split(" ")[0])
        above = parent.path if parent else ""
        self.path = f"{above}>{tag}.{first}" if first else f"{above}>{tag}"
        self.weight = 3.0 if tag == "article" else 2.0 if tag == "main" or words & CONTENT_WORDS else 1.0
        self.container = self if tag in CONTAINERS else parent.container if parent else self


def judge_marked(blocks: list[tuple[Element, str, int]]) -> None:
    """Set `unwanted` for what lies in marked elements, except in those that hold the article itself.

    These have most of the page's text outside links, or an article or main
    element. An element that is named as an unwanted part and nothing else, such
    as "comments", needs both.
    """
    total, around = 0, []
    for element, text, linked in blocks:
        if element.unwanted:
            continue
        total += len(text) - linked
        above, box = [], element
        while box:
            if box.marked:
                box.held += len(text) - linked
                above.append(box)
            box = box.parent
        if above:
            around.append((element, above))
    for element, above in around:
        for box in above:
            most = 2 * box.held > total
            if not (most and box.article if box.plain else most or box.article):
                element.unwanted = True


def read_blocks(page: str) -> list[tuple[Element, str, int]]:
    """The text blocks of a page in order: innermost element, text, and how much of it is links."""
    open_elements = [Element("html", "", None)]
    blocks: list[tuple[Element, str, int]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((open_elements[-1], text, min(linked, len(text))))
        parts.clear()
        linked = 0

    while match := TOKEN.search(page, at):
        if match.start() > at:
            parts.append(page[at:match.start()])
            if in_link:
                linked += match.start() - at
        at = match.end()
        tag = (match[2] or "").lower()
        if tag in RAW and not match[1]:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "a":
            in_link = not match[1]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            finish()
            if match[1]:
                for i in range(len(open_elements) - 1, 0, -1):
                    if open_elements[i].tag == tag:
                        del open_elements[i:]
                        break
            elif tag == "html":
                continue
            else:
                if open_elements[-1].tag == "p" or open_elements[-1].tag == "head" and tag == "body":
                    open_elements.pop()
                if tag in CLOSES:
                    ended, within = CLOSES[tag]
                    for i in range(len(open_elements) - 1, 0, -1):
                        if open_elements[i].tag in within:
                            break
                        if open_elements[i].tag in ended:
                            del open_elements[i:]
                            break
                if tag != "hr":
                    open_elements.append(Element(tag, match[3], open_elements[-1]))
    if at < len(page):
        parts.append(page[at:])
    finish()
    judge_marked(blocks)
    return blocks


def container_scores(blocks: list[tuple[Element, str, int]]) -> dict[str, float]:
    """Text outside links for each container path; what lies in an inner container counts half for the one around it."""
    scores: dict[str, float] = {}
    for element, text, linked in blocks:
        if element.unwanted:
            continue
        worth, box = float(len(text) - linked), element.container
        while box is not None and worth >= 1:
            scores[box.path] = scores.get(box.path, 0.0) + worth * box.weight
            worth, box = worth / 2, box.parent.container if box.parent else None
    return scores


def text_at(blocks: list[tuple[Element, str, int]], winner: str | None) -> str:
    """The wanted blocks under the winning path; failing that, under the page's own best container."""
    def under(path: str) -> list[str]:
        inside = f"{path}>"
        return [text for element, text, _ in blocks if not element.unwanted and (element.path == path or element.path.startswith(inside))]

    if winner and (found := under(winner)):
        return "\n".join(found)
    scores = container_scores(blocks)
    return "\n".join(under(max(scores, key=lambda p: (scores[p], p)))) if scores else ""


def _page_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total: dict[tuple[str, str], float] = {}
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
            scores = container_scores(read_blocks(page.as_py() or ""))
            most = sum(scores.values())
            for path, score in scores.items():  # each page has one vote to share out
                total[host, path] = total.get((host, path), 0.0) + score / most
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in total], pa.string()), pa.array([k[1] for k in total], pa.string()),
             pa.array(list(total.values()), pa.float64())], ["host", "path", "score"])


def _page_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text_at(read_blocks(page.as_py() or ""), winner)
                 for page, winner in zip(batch.column("html"), batch.column("winner").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, winner): the container path with the highest total score of each host."""
    votes = pages.select("host", "html").mapInArrow(_page_scores, SCORES)
    totals = votes.groupBy("host", "path").agg(F.round(F.sum("score"), 6).alias("score"))
    return totals.groupBy(F.col("host").alias("_host")).agg(F.max_by("path", F.struct("score", "path")).alias("winner"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text, n_chars (code points).

    The text is the article without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and reader comments. Character references
    are decoded, white space inside a block becomes one space, and blocks are
    joined by a line break in page order.

    A page that lacks its host's winning path is read at its own best
    container. Null or empty html gives an empty text; addresses without host
    vote together. Repeated rows stay repeated, further columns are ignored.
    """
    checkpoint_dir(pages.sparkSession)
    hosted = pages.select("page_id", "url", "html", url_parts(F.col("url"))["host"].alias("host"))
    winners = host_paths(hosted).checkpoint()
    # Pages of a large host stay where they are. At most LARGE_HOSTS hosts can be that large.
    least = hosted.count() / LARGE_HOSTS
    large = hosted.groupBy(F.col("host").alias("_large")).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > least)
    large = F.broadcast(large.join(winners, F.col("_large") == F.col("_host"), "left").select("_large", "winner"))
    of_large = hosted.join(large, F.col("host") == F.col("_large"))
    others = hosted.join(large, F.col("host") == F.col("_large"), "left_anti").join(winners, F.col("host") == F.col("_host"), "left")
    columns = ["page_id", "url", "html", "winner"]
    return of_large.select(*columns).unionAll(others.select(*columns)).mapInArrow(_page_texts, TEXTS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
