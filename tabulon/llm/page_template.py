"""Main text of web pages, found by deducing the template that pages of one host share.

Pages of a host are filled in from a template. A token here is an element (named by its path of
containers, ids and classes) or a whole block of text. Tokens with the same occurrence vector over
the host's pages, as many times on each page, form an equivalence class. A class of several tokens
on enough pages is part of a template, be it of all pages or of one layout, and its blocks of text are
not main text. Of what is left, a page's main text is all of it, or only that in its articles if they
hold nearly all. Elements that are page furniture by name are left out before.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.tables import look_up, written

LEAST_PAGES = 10
LEAST_SHARE = 0.01
NOTICE_CHARS = 200
NEARLY_ALL, ARTICLE_SHARE = 0.8, 0.25
_IN_ARTICLE = "article:"

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|iframe|textarea|title)\b[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(noscript|template|svg|object|select|button)\b[^>]*+(?<!/)>(?:(?!<\2\b).)*?</\2\s*>"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<more>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-z][^>]*+>?"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CONTAINERS = {
    "body", "article", "main", "section", "div", "nav", "header", "footer", "aside", "form", "ul", "ol", "dl", "table", "td", "figure", "dialog", "menu",
}
_BLOCKS = _CONTAINERS | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "th", "thead", "tbody", "caption", "blockquote", "pre", "hr", "figcaption", "address", "fieldset", "html", "head",
}
_FURNITURE = {"nav", "footer", "aside", "dialog", "menu", "head"}
_PLACE = r"(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary|post|article|cookie|social)[_-])?"
_PART = r"(?:[_-]?(?:bar|box|list|links|section|area|container|wrapper|wrap|widget|menu|buttons?|posts|articles|form|banner|notice|\d+))?"
_FURNITURE_NAMES = re.compile(
    rf"{_PLACE}(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|nav|navbar|navigation|menu|footer|breadcrumbs?|cookies?|consent|notices?|alert|popup|modal"
    rf"|newsletter|subscribe|share|sharing|social|related|comments?|disqus|replies|pagination|pager|toolbar|login|search|complementary|contentinfo){_PART}",
    re.I,
)
_HEADER_NAMES = re.compile(rf"{_PLACE}(?:header|masthead|topbar){_PART}", re.I)
_VOID = {"br", "hr", "img", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed", "track", "param"}


@dataclass
class Page:
    """Blocks as (container path, text) in page order, and how often each container path occurs.

    A path is named by a hash of its elements, so deep nesting takes no more memory.
    """

    blocks: list[tuple[str, str]]
    containers: Counter


def read_page(source: str) -> Page:
    """Split a page into blocks of text, leaving out page furniture, scripts and markup.

    Malformed markup never fails: a closing tag without its opening one is ignored, and elements
    still open at the end are closed there. No element is left out for its name alone if it is or holds
    the page's article, or half of its text and no mere short notice.
    """
    found, words = [], []
    tags, paths, parents, furniture, named = ["body"], ["body"], [0], [False], [False]
    stack, opened, tables = [0], Counter(), []  # tables: depths of open tables and cells

    def close_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            found.append((stack[-1], text))

    def close(depth: int) -> None:
        while len(stack) > depth:
            opened[tags[stack.pop()]] -= 1
        while tables and tables[-1] >= depth:
            tables.pop()

    for token in _TOKEN.finditer(source):
        if (text := token["text"]) is not None:
            words.append(text)
            continue
        if not token["name"]:
            continue
        tag = token["name"].lower()
        if tag == "br":
            words.append(" ")
        if tag in _BLOCKS:
            close_block()
        if tag in ("td", "th", "tr") and (tag == "tr" or not token["end"]) and tables and tags[stack[tables[-1]]] == "td":
            close(tables[-1])  # a new cell or row ends the cell before
        if tag not in _CONTAINERS and tag != "head" or tag == "body" or tag in _VOID:
            continue
        if token["end"]:
            if opened[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if tags[stack[i]] == tag))
        elif not token["more"].endswith("/"):
            names = " ".join("".join(m) for m in _NAMED.findall(token["more"])).split()
            outside = not (opened["article"] or opened["main"])
            furniture.append(tag in _FURNITURE or outside and tag == "header")
            named.append(tag == "form" or any(_FURNITURE_NAMES.fullmatch(n) or outside and _HEADER_NAMES.fullmatch(n) for n in names))
            tags.append(tag)
            within = _IN_ARTICLE if tag in ("article", "main") or not outside else ""
            paths.append(f"{within}{_key(paths[stack[-1]], '.'.join([tag, *names])):x}")
            parents.append(stack[-1])
            stack.append(len(tags) - 1)
            opened[tag] += 1
            if tag in ("table", "td"):
                tables.append(len(stack) - 1)
    close_block()

    chars = [0] * len(tags)
    for i, text in found:
        chars[i] += len(text)
    for i in range(len(tags) - 1, 0, -1):
        if furniture[i]:
            chars[i] = 0
        chars[parents[i]] += chars[i]
    article = max((i for i, tag in enumerate(tags) if tag in ("article", "main")), key=chars.__getitem__, default=0)
    if chars[article] >= ARTICLE_SHARE * chars[0]:
        while article:
            named[article], article = False, parents[article]
    for i in range(1, len(tags)):
        furniture[i] |= furniture[parents[i]] or named[i] and (chars[i] < NOTICE_CHARS or 2 * chars[i] < chars[0])
    return Page([(paths[i], text) for i, text in found if not furniture[i]], Counter(p for p, out in zip(paths, furniture) if not out))


def _key(path: str, text: str = "") -> int:
    """A 64-bit name for an element (without text) or a block."""
    return int.from_bytes(hashlib.blake2b(f"{path}\n{text}".encode(), digest_size=8).digest(), "little", signed=True)


def _tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per page and distinct token, with its count; pages without text have none."""
    for batch in batches:
        for at in range(0, len(batch), 200):
            rows = []
            for host, row, source in batch.iloc[at : at + 200].itertuples(index=False):
                page = read_page(source)
                if page.blocks:
                    rows += [(host, row, _key(path), path == "body", False, n) for path, n in page.containers.items()]
                    rows += [(host, row, _key(*block), False, True, n) for block, n in Counter(page.blocks).items()]
            yield pd.DataFrame(rows, columns=["host", "row", "token", "body", "block", "n"])


def templates(pages: DataFrame) -> DataFrame:
    """One row per host (``of_host``) with the ``fixed`` blocks of its templates.

    ``pages`` holds ``host``, ``row`` and ``html``. An occurrence vector is kept as a fingerprint, the
    exclusive-or of a hash per (page, count), so it is merged before the shuffle and a host with
    very many pages is no hot key. A class needs two tokens, ``LEAST_PAGES`` pages and ``LEAST_SHARE`` of the
    host's pages; the share bounds the number of blocks per host.
    """
    tokens = pages.select("host", "row", "html").mapInPandas(_tokens, "host string, row bigint, token bigint, body boolean, block boolean, n bigint")
    vectors = written(
        tokens.groupBy("host", "token", "body", "block").agg(F.bit_xor(F.xxhash64("row", "n")).alias("vector"), F.count("row").alias("pages")).where(F.col("pages") >= LEAST_PAGES),
        "page-tokens",
    )
    hosts = written(vectors.where("body").select(F.col("host").alias("of"), F.col("pages").alias("all_pages")), "page-hosts")
    frequent = look_up(vectors, hosts, {"host": "of"}, F.col("token"), how="inner").where(F.col("pages") >= LEAST_SHARE * F.col("all_pages"))
    classes = frequent.groupBy("host", "vector", "pages").agg(F.count("token").alias("size"), F.collect_list(F.when(F.col("block"), F.col("token"))).alias("blocks"))
    return classes.where("size > 1").groupBy(F.col("host").alias("of_host")).agg(F.flatten(F.collect_list("blocks")).alias("fixed"))


def main_text(page: Page, fixed: set[int] | None) -> str:
    """The blocks of main text, joined by line feeds.

    Template blocks are left out only outside articles: a heading that every article has belongs to it.
    If the template's blocks make up most of the text, the pages are copies of one article and stay whole.
    Where no template is known (``fixed`` is None), text outside the articles may well be menus, and
    articles with half of the text are enough.
    """

    def size(blocks: list[tuple[str, str]]) -> int:
        return sum(len(text) for _, text in blocks)

    def in_articles(blocks: list[tuple[str, str]]) -> list[tuple[str, str]]:
        return [b for b in blocks if b[0].startswith(_IN_ARTICLE)]

    within = [b for b in page.blocks if b[0].startswith(_IN_ARTICLE) or _key(*b) not in fixed] if fixed else page.blocks
    if 2 * size(within) < size(in_articles(page.blocks) or page.blocks):
        within = page.blocks
    articles = in_articles(within)
    if size(articles) >= (0.5 if fixed is None else NEARLY_ALL) * size(within):
        within = articles
    return "\n".join(text for _, text in within)


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    NULL and empty pages have an empty text. Pages whose ``url`` is NULL or names no host are taken
    as one host. Repeated rows stay repeated; other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"), F.monotonically_increasing_id().alias("row"))
    known = look_up(rows, written(templates(rows), "page-templates"), {"host": "of_host"}, F.col("row"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                texts = [
                    main_text(read_page(source), None if fixed is None else set(fixed))
                    for source, fixed in zip(part["html"], part["fixed"])
                ]
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": texts})

    page_id = rows.schema["page_id"].dataType.simpleString()
    texts = known.select("page_id", "url", "html", "fixed").mapInPandas(extract, f"page_id {page_id}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
