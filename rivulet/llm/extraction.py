"""Main text of web pages, chosen by text and punctuation per tag path."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?、。，？！¿¡]")

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes template".split())
# Elements that never hold the article's text.
SKIPPED = frozenset("head nav footer aside menu button select option dialog svg math object canvas audio video".split()) | RAW
# Elements inside a line of text; every other one separates blocks.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Start tags that end an open element of the second set, within the nearest of CONTAINERS.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
CONTAINERS = frozenset("html body article main section div table ul ol dl td th blockquote".split())
# Words in class, id or role that name something beside the article.
BESIDE = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted "
    "promotion related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ROOTS = frozenset(["html", "body", "article", "main"])


SHOWN, DOUBTFUL, SKIP = 0, 1, 2


def _standing(tag: str, attributes: str, within_article: bool) -> int:
    """SKIP for menus, hidden elements and the like; DOUBTFUL for what only its name or a form puts beside the article."""
    if tag in SKIPPED:
        return SKIP
    doubtful = tag == "form" or (tag == "header" and not within_article)
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or (name == "aria-hidden" and value.lower() == "true"):
            return SHOWN if tag in ROOTS else SKIP
        if name == "style":
            if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
                return SHOWN if tag in ROOTS else SKIP
        else:
            parts = {p.lower() for p in NAME_PARTS.findall(value)}
            doubtful |= bool(parts & BESIDE) or ("header" in parts and not within_article)
    return DOUBTFUL if doubtful else SHOWN


def _beside(nodes: list[tuple[str, int, str, tuple[int, ...]]], elements: list[tuple[str, bool]]) -> set[int]:
    """The doubtful elements that do stand beside the article.

    One that holds the page's article is a wrapper. So is one with most of the
    text of the page, or of the article or main element around it, unless an
    article stands next to it, as with long comments. The article is the main
    element, or else the article element with the most text, before those named
    as comments or the like; it has a tenth of the page's text at least.
    """
    sizes, around = [0] * len(elements), {}
    for _, _, text, within in nodes:
        for k, e in enumerate(within):
            sizes[e] += len(text.strip())
            around[e] = within[:k]
    total = sum(len(n[2].strip()) for n in nodes)
    articles = [e for e in around if elements[e][0] in ("article", "main") and 10 * sizes[e] >= total]
    article = max(articles, key=lambda e: (elements[e][0] == "main", not elements[e][1], sizes[e]), default=None)

    def is_wrapper(e: int) -> bool:
        if article is not None and e in around[article]:
            return True
        outer = next((sizes[x] for x in reversed(around[e]) if elements[x][0] in ("article", "main")), total)
        return 2 * sizes[e] > outer and all(elements[x][1] or x in around[e] or e in around[x] for x in articles)

    return {e for e in around if elements[e][1] and elements[e][0] not in ROOTS and not is_wrapper(e)}


def text_nodes(page: str) -> list[tuple[str, int, str, int]]:
    """The page's text in order: (tag path, block number, text, number of the nearest article or main element around it, or -1)."""
    elements: list[tuple[str, bool]] = []  # articles and doubtful elements: tag, and whether it is doubtful
    nodes = list(_all_nodes(page, elements))
    beside = _beside(nodes, elements)
    return [
        (path, block, text, next((e for e in reversed(within) if elements[e][0] in ("article", "main")), -1))
        for path, block, text, within in nodes
        if beside.isdisjoint(within)
    ]


def _all_nodes(page: str, elements: list[tuple[str, bool]]) -> Iterator[tuple[str, int, str, tuple[int, ...]]]:
    """The text outside skipped elements: (tag path, block number, text, places in ``elements`` of those around it).

    Articles and doubtful elements are added to ``elements`` as they open.
    """
    stack: list[tuple[str, bool]] = []  # open elements, and whether each is skipped
    listed: list[tuple[int, int]] = []  # depth in the stack and place in elements
    at, block, articles, beside = 0, 0, 0, 0

    def close(to: int) -> None:
        nonlocal articles, beside, block
        for tag, skip in stack[to:]:
            articles -= tag in ("article", "main")
            beside -= skip
            block += tag not in INLINE
        del stack[to:]
        while listed and listed[-1][0] >= to:
            listed.pop()

    while at < len(page):
        found = TOKEN.search(page, at)
        start = found.start() if found else len(page)
        if start > at and not beside:
            yield "/".join(tag for tag, _ in stack), block, page[at:start], tuple(e for _, e in listed)
        if not found:
            return
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    close(k)
                    break
            block += tag not in INLINE
            continue
        block += tag not in INLINE
        if tag in VOID or found[3].endswith("/"):
            continue
        if tag not in INLINE:
            ends = CLOSES.get(tag, set()) | {"p"}
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] in ends:
                    close(k)
                    break
                if stack[k][0] in CONTAINERS:
                    break
        standing = _standing(tag, found[3], articles > 0)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if standing == DOUBTFUL or tag in ("article", "main"):
            listed.append((len(stack), len(elements)))
            elements.append((tag, standing == DOUBTFUL))
        stack.append((tag, standing == SKIP))
        articles += tag in ("article", "main")
        beside += standing == SKIP


def _smooth(values: np.ndarray) -> np.ndarray:
    """Weighted mean of each value and its two neighbours on either side."""
    weights = np.array([0.06, 0.24, 0.4, 0.24, 0.06])
    padded = np.pad(values, 2, mode="edge")
    return np.convolve(padded, weights, mode="valid")


def content_paths(paths: list[str], texts: list[str], share: float = 0.1) -> set[str]:
    """Tag paths that hold the page's main text.

    Each root-to-leaf path has a text ratio, its characters per node, and a
    punctuation ratio, its marks per node. Both are smoothed over the paths in
    page order and multiplied. The product's root is the path's score, doubled
    within an article or main element; paths of at least ``share`` of the
    greatest score are chosen.
    """
    order = {p: i for i, p in enumerate(dict.fromkeys(paths))}
    at = np.array([order[p] for p in paths])
    nodes = np.bincount(at)
    length = np.bincount(at, [len(t) for t in texts]) / nodes
    marks = np.bincount(at, [len(PUNCTUATION.findall(t)) for t in texts]) / nodes
    fused = np.sqrt((_smooth(length) + length) * (_smooth(marks) + marks + 0.01))
    fused *= [1 if {"article", "main"}.isdisjoint(p.split("/")) else 2 for p in order]
    return {p for p, i in order.items() if fused[i] >= share * fused.max()}


def main_text(page: str | None) -> str:
    """The article of a page without menus, adverts, forms, scripts, comments and markup.

    The text on the content paths is kept, and headings that directly precede
    it. Where it lies in an article or main element, the other text of that
    element is kept as well, such as short lines. Character references are decoded, white space
    becomes one space, and blocks are joined by one space.
    """
    nodes = [(path, block, html.unescape(raw), inside) for path, block, raw, inside in text_nodes(page or "")]
    full = [n for n in nodes if n[2].strip()]
    if not full:
        return ""
    chosen = content_paths([n[0] for n in full], [n[2] for n in full])
    articles = {n[3] for n in full if n[0] in chosen} - {-1}
    keep = [
        n[0] in chosen or n[3] in articles or n[0].split("/")[-1] in INLINE and any(n[0].startswith(c + "/") for c in chosen) for n in nodes
    ]
    follows = False
    for i in range(len(nodes) - 1, -1, -1):
        if keep[i]:
            follows = True
        elif nodes[i][2].strip():
            keep[i] = follows = follows and re.search(r"(^|/)h[1-6](/|$)", nodes[i][0]) is not None
    out, last = [], None
    for (_, block, text, _), kept in zip(nodes, keep, strict=True):
        if kept:
            if last is not None and block != last:
                out.append(" ")
            out.append(text)
            last = block
    return " ".join("".join(out).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html; other columns are ignored).

    One row per input row: page_id, url, text and n_chars (code points). A null
    or empty page, or one without text, gives an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    key = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {key}, url string, text string, n_chars long")
