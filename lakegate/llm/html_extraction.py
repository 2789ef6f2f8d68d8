"""Main text of web pages, from the container that the pages of a host agree on.

Every page scores its containers (elements that hold blocks of text) by how much
of the page's prose they hold and how little else. Containers are named by the
generalised tags and classes on the way to them, so equal templates give equal
paths; the scores are summed per host, and each page's text is then taken from
its host's best path.

Results for odd input: a null or empty page, or one without prose, has an empty
text; a page that lacks its host's best path uses its own; pages without a host
vote together. Repeated rows vote and are extracted each.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.llm import grams
from lakegate.session import shared_root

#: Up to this many hosts' paths are broadcast (about 100 bytes each); more are joined by shuffle.
BROADCAST_HOSTS = 500_000

_UNSEEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|head|textarea|select|button|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I
)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^'">]++|"[^"]*+"|'[^']*+'|['"])*+)>|<[!?][^>]*+>""")
_NAME = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that can hold blocks, and elements that are or end a block.
_CONTAINERS = frozenset("html body main article section div td th aside nav header footer form dialog menu".split())
_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote table tr caption figure figcaption hr address details summary".split())
#: Elements, and words in class, id or role names, that mark what is not the article.
_ASIDE_TAGS = frozenset("nav aside footer form dialog menu".split())
_ASIDE_NAMES = frozenset(
    """ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter
    notice notices popup promo promoted promotion related replies search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)


#: Words that turn a name into a remark on the layout, as in "with-sidebar".
_REMARKS = frozenset("with without has have no not is open closed enabled disabled layout".split())
#: Names of what readers wrote; however long, it is not the article.
_COMMENT_NAMES = frozenset("comment comments disqus replies".split())
#: An element with more than this share of a page's prose holds the article, whatever its name.
MAIN_SHARE = 0.9


class Block(NamedTuple):
    """A block of text: the path of its container, whether it is outside the article, its text, its characters in links."""

    path: str
    aside: bool
    text: str
    linked: int


class _Open(NamedTuple):
    """An open element: its tag, the containers down to it, and the elements around it that may be no part of the article."""

    tag: str
    path: str
    doubts: tuple[int, ...]


def _names(attributes: str) -> tuple[list[str], set[str]]:
    """Generalised classes of an element, and the words of its names that mark what is not the article."""
    names = {kind.lower(): a or b or c for kind, a, b, c in _NAME.findall(attributes)} if attributes else {}
    words: set[str] = set()
    for name in " ".join(names.values()).split():
        parts = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
        if not parts & _REMARKS:
            words |= parts & _ASIDE_NAMES
    return sorted(re.sub(r"\d+", "", x) for x in names.get("class", "").lower().split()), words


def blocks_of(page: str) -> list[Block]:
    """The blocks of visible text in page order; unclosed and misplaced tags are tolerated.

    Tags and names only raise a doubt about an element; one that holds nearly all of
    the page's prose is no aside, unless it holds comments.
    """
    page = _UNSEEN.sub(" ", page)
    found: list[tuple[_Open, str, int]] = []
    opened: list[_Open] = []
    outside = _Open("", "", ())
    headings: set[int] = set()  # Header elements with a heading of their own.
    headers: dict[int, bool] = {}  # Header elements, and whether they lie within another container.
    comments: set[int] = set()
    parts: list[str] = []
    at = linked = n_doubts = 0
    in_link = in_heading = False

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append((opened[-1] if opened else outside, text, linked))
            if in_heading and 2 * linked <= len(text):
                headings.update(found[-1][0].doubts)
        parts.clear()
        linked = 0

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            text = html.unescape(page[at : tag.start()])
            parts.append(text)
            linked += len(text) * in_link
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        container = name in _CONTAINERS
        if container or name in _BLOCKS:
            end_block()
            in_heading = not closing and name in ("h1", "h2")
            if container:
                in_link = False
            elif opened and opened[-1].tag == "p" and not closing:
                opened.pop()  # A new block ends a paragraph.
            if closing:
                if any(name == x.tag for x in opened if container or x.tag not in _CONTAINERS):
                    while opened.pop().tag != name:
                        pass
                continue
            classes, words = _names(tag[3])
            above = opened[-1] if opened else outside
            doubts = above.doubts
            if name == "header" or name in _ASIDE_TAGS or words and name not in ("html", "body", "main", "article"):
                n_doubts += 1
                doubts += (n_doubts,)
                if name == "header" and not words:
                    headers[n_doubts] = above.path.rpartition("/")[2].partition(".")[0] not in ("", "html", "body")
                if words & _COMMENT_NAMES:
                    comments.add(n_doubts)
            if container:
                opened.append(_Open(name, f"{above.path}/{'.'.join([name, *classes])}", doubts))
            elif doubts != above.doubts or any(name == x.tag for x in opened):
                opened.append(_Open(name, above.path, doubts))
        elif name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
    parts.append(html.unescape(page[at:]))
    end_block()

    held: dict[int, int] = {}
    total = 0
    for element, text, linked in found:
        if 2 * linked <= len(text):
            total += len(text)
            for doubt in element.doubts:
                held[doubt] = held.get(doubt, 0) + len(text)
    # The head lines of an article are part of it; those of the page are not.
    cleared = {x for x, within in headers.items() if within and x in headings}
    cleared |= {x for x, size in held.items() if size > MAIN_SHARE * total and x not in comments}
    return [Block(element.path, not cleared.issuperset(element.doubts), text, linked) for element, text, linked in found]


def container_scores(blocks: list[Block]) -> dict[str, float]:
    """For each container, the balance of how much of the page's prose it holds and how little else."""
    inside: dict[str, int] = {}
    prose: dict[str, int] = {}
    total = 0
    for block in blocks:
        if block.aside:  # Never part of the text, so it doesn't count against a container.
            continue
        size = len(block.text)
        good = 0 if 2 * block.linked > size else size
        total += good
        path = block.path
        while path:
            inside[path] = inside.get(path, 0) + size
            prose[path] = prose.get(path, 0) + good
            path = path.rpartition("/")[0]
    return {path: 2 * n / (inside[path] + total) for path, n in prose.items() if n}


def _best(scores: dict[str, float]) -> str:
    return max(scores, key=lambda path: (scores[path], path.count("/"), path), default="")


def main_text(page: str, agreed: str | None) -> str:
    """The article's blocks, one a line, from the agreed container or else the page's own best."""
    blocks = blocks_of(page)
    within = lambda path: [b.text for b in blocks if not b.aside and f"{b.path}/".startswith(f"{path}/")]
    return "\n".join((agreed and within(agreed)) or within(_best(container_scores(blocks))))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the container path with the highest summed score of each host's pages."""

    def score(batches):
        for batch in grams.sliced(batches, "html"):
            rows = [
                (host, path, value)
                for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist())
                for path, value in container_scores(blocks_of(page or "")).items()
            ]
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64()))], names=["host", "path", "score"]
            )

    return (
        pages.select("host", "html")
        .mapInArrow(score, "host string, path string, score double")
        .groupBy("host", "path")
        .agg(F.sum("score").alias("score"))
        .groupBy("host")
        # Of containers with equal scores the innermost one, which has the longest path.
        .agg(F.max(F.struct(F.round("score", 6), F.length("path"), "path")).alias("best"))
        .select("host", "best.path")
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article's text, to page_id and url of every page."""
    hosted = pages.select(
        "page_id", "url", "html", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#:]*)", 1)).alias("host")
    )
    shared_root(pages.sparkSession)
    paths = host_paths(hosted).checkpoint()
    if paths.count() <= BROADCAST_HOSTS:
        paths = F.broadcast(paths)

    def extract(batches):
        for batch in grams.sliced(batches, "html"):
            texts = [main_text(page or "", path) for page, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    kept = [pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType())]
    return hosted.join(paths, "host", "left").select("page_id", "url", "html", "path").mapInArrow(extract, T.StructType(kept))
