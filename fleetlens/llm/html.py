"""The main text of web pages, by scoring the containers of their paragraphs."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, raw-text elements with their content, declarations, tags; an unfinished one runs to the end. Quotes count only where a value starts.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|select)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)(?:>|\Z)""",
    re.S | re.I,
)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
PARAGRAPHS = frozenset("p pre blockquote td li dd dt h1 h2 h3 h4 h5 h6 figcaption".split())
SECTIONS = frozenset("section article main".split())
DROPPED = frozenset("head nav footer aside button dialog menu".split())
#: What forms and elements with a doubtful role, class or id count of their points: most hold no article, but some wrap a whole page.
DOUBTFUL_SHARE = 0.25
DOUBTFUL_ROLES = re.compile(r"\brole\s*=\s*[\"']?(?:navigation|banner|contentinfo|complementary|search|dialog|alert)|\bhidden\b(?!=)|aria-hidden\s*=\s*[\"']?true", re.I)
NAMES = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Words that articles use too count as a whole name, or with a word for a page element.
DOUBTFUL_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|sidebar|side-bar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|cookies?|consent|"
    r"popup|modal|newsletter|subscribe|comments?|disqus|replies|respond)(?:$|[\s_-])"
    r"|(?:^|\s)(?:notice|share|sharing|social|related)(?:$|\s|[\s_-](?:bar|box|buttons?|links?|icons?|tools?|widgets?|list|media|posts?|articles?|stories|items?|content|section|block|panel|area|container|wrapper)(?:$|[\s_-]))",
    re.I,
)
#: What part of a paragraph's points the next container up gets.
PASSED_ON = 0.5


class _Node:
    __slots__ = ("tag", "parent", "text", "linked", "score", "order", "dropped", "doubts")

    def __init__(self, tag: str, parent: _Node | None, order: int, dropped: bool, doubtful: bool = False) -> None:
        self.tag, self.parent, self.order, self.dropped = tag, parent, order, dropped
        self.doubts = (parent.doubts if parent else 0) + doubtful
        self.text = self.linked = 0
        self.score = 0.0


def _is_dropped(tag: str, parent: _Node) -> bool:
    if parent.dropped or tag in DROPPED:
        return True
    if tag == "header":
        above: _Node | None = parent
        while above is not None and above.tag not in ("article", "main"):
            above = above.parent
        return above is None
    return False


def _is_doubtful(tag: str, attributes: str) -> bool:
    if tag == "form":
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    return bool(DOUBTFUL_ROLES.search(attributes)) or any(DOUBTFUL_NAMES.search(" ".join(x)) for x in NAMES.findall(attributes))


def main_text(page: str) -> str:
    """The article of a page: its blocks in order, one to a line, with white space folded and references decoded.

    Each paragraph gives points for its length and commas to its container and half as many to each
    next one up; links discount a container's points. The best container is kept, or the outermost section or article that it is
    a section of, and with it those of its siblings that hold text rather than links. A doubtful element keeps its points to itself, at a discount,
    and its text is left out unless the best container is that element or lies in it.
    """
    root = _Node("", None, 0, False)
    node, order, links, at = root, 0, 0, 0
    blocks: list[tuple[_Node, str]] = []
    pieces: list[str] = []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
        pieces.clear()
        if text and not node.dropped:
            blocks.append((node, text))

    for token in TOKEN.finditer(page):
        if token.start() > at:
            piece = page[at : token.start()]
            pieces.append(piece)
            if links:
                node.linked += len(piece)
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if token[2] else 1
            elif tag == "br":
                pieces.append(" ")
            continue
        close_block()
        links = 0
        if tag in VOID:
            continue
        if token[2]:
            above: _Node | None = node
            while above is not None and above.tag != tag:
                above = above.parent
            if above is not None and above.parent is not None:
                node = above.parent
            continue
        while node.parent is not None and (node.tag == "p" or node.tag == tag and tag in ("li", "dt", "dd", "td", "tr")):
            node = node.parent
        order += 1
        node = _Node(tag, node, order, _is_dropped(tag, node), _is_doubtful(tag, token[4]))
    if at < len(page):
        pieces.append(page[at:])
    close_block()

    holders: dict[int, _Node] = {}
    for block, text in blocks:
        holder = block.parent if block.tag in PARAGRAPHS and block.parent is not None and block.parent.doubts == block.doubts else block
        points = 1 + len(text) / 100 + text.count(",")
        while True:
            holder.score += points
            points *= PASSED_ON
            holders[holder.order] = holder
            if holder.parent is None or holder.parent.tag in ("", "html") or holder.doubts > holder.parent.doubts:
                break
            holder = holder.parent
        up: _Node | None = block
        while up is not None:
            up.text += len(text)
            if up is not block:
                up.linked += min(block.linked, len(text))
            up = up.parent if up.parent is not None and up.parent.doubts == up.doubts else None
    if not holders:
        return ""
    density = lambda x: min(x.linked / max(x.text, 1), 1.0)
    worth = lambda x: x.score * (1 - density(x)) * (2 if x.tag in ("article", "main") else 1) * DOUBTFUL_SHARE**x.doubts
    best = max(holders.values(), key=lambda x: (worth(x), -x.doubts, -x.order))
    if best.doubts and density(best) == 1:
        return ""
    while best.tag in SECTIONS and best.parent is not None and best.parent.tag in SECTIONS and best.parent.doubts == best.doubts:
        best = best.parent
    kept = []
    for block, text in blocks:
        child, up = block, block
        while up is not None and up is not best and up is not best.parent:
            child, up = up, up.parent
        if up is not None and block.doubts > up.doubts:
            continue
        if up is best or child is best or up is not None and best.parent is not None and density(child) < 0.3 and best.tag not in ("article", "main"):
            kept.append(text)
    return "\n".join(kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array((main_text(x.as_py() or "") for x in batch.column("html")), pa.string(), size=len(batch))
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` per row of ``pages (page_id, url, html, ...)``; a null or empty page has an empty text."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string")
