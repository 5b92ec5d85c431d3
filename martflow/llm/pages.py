"""Main text of web pages: what markup leaves, without what a host repeats on its pages.

Markup names the article on most pages, and names what never belongs to it. What is left may still
hold menus and notices. Those repeat on a host's other pages, so the pages' token streams are
compared as in a suffix array: suffixes that begin with the same run of tokens are brought together.

* On a page without an article element, a run that begins suffixes of two pages or more is
  boilerplate. Blocks mostly covered by such runs go, unique ones stay.
* Inside an article, prose repeats too, as quotes and standing phrases. There a block goes if the
  runs at its two ends are those of a block in over half of the host's different articles.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from martflow.llm.common import settle
from martflow.session import fresh_dir

#: Tokens that a run must have to count as repeated.
RUN = 8
#: Different articles that a host must have before blocks inside them can count as its notices.
ARTICLES = 8

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|textarea|title|iframe|svg|select|button)\b
        (?:(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>|.*?(?:</\1\s*>|\Z))
    |<(/?)([a-z][^\s/>]*)([^>"']*(?:"[^"]*"[^>"']*|'[^']*'[^>"']*)*)(?:>|\Z)
    |<[a-z/!?][^>]*(?:>|\Z)""", re.I | re.S | re.X)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: The end of a self-closed element's attributes; an address without quotes may end so too.
EMPTY = re.compile(r"""(?:^|[\s"'])/\s*\Z""")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
#: Elements that are never part of an article's text.
ASIDE = {"nav", "header", "footer", "aside", "form", "dialog", "menu", "head"}
#: Parts of class, id and role names that mark such elements.
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "advertising", "adverts", "alert", "banner",
    "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "login", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promotion", "related",
    "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget"}
#: Whole names that do.
ASIDE_WHOLE = {"header", "footer", "site-header", "site-footer", "page-header", "page-footer"}

#: Names of an article's own asides, beside those above. Inside an article only whole class and role
#: names count: ids there come from headings, such as related-work or search-algorithms.
ARTICLE_ASIDES = ASIDE_WHOLE | ASIDE_NAMES | {
    "comment-list", "comments-area", "newsletter-signup", "related-articles", "related-posts",
    "share-buttons", "social-share"}
#: Elements that hold text and are never judged by name.
TEXT = INLINE | {"h1", "h2", "h3", "h4", "h5", "h6", "p", "pre", "blockquote", "li", "dt", "dd", "td", "th"}

#: Parts after which a name tells of a page's layout, as in has-sidebar.
LAYOUT = {"has", "no", "with", "without"}

#: What a text stands in, from least to most wanted. HIDDEN is an element with an aside's name,
#: NAMED an article with one, WRAPPED an article or main element inside a hidden one.
DROPPED, HIDDEN, NAMED, WRAPPED, OPEN, MAIN, ARTICLE = range(7)


def _names_aside(name: str) -> bool:
    parts = re.split(r"[-_]+", name)
    return name in ASIDE_WHOLE or any(
        part in ASIDE_NAMES and before not in LAYOUT for before, part in zip(["", *parts], parts))


def _is_aside(tag: str, attributes: str, parent: int) -> bool:
    """Whether an element's names mark it as no part of the text around it."""
    if tag in TEXT:
        return False
    names = [(kind.lower(), name) for kind, *values in NAMES.findall(attributes)
             for name in " ".join(values).lower().split()]
    if parent in (MAIN, ARTICLE) and tag != "article":
        return any(kind != "id" and name in ARTICLE_ASIDES for kind, name in names)
    return any(_names_aside(name) for _, name in names)


def _kind(tag: str, attributes: str, parent: int) -> int:
    """What an element's text is, given what it stands in."""
    if tag in ("html", "body"):
        return OPEN
    if parent == DROPPED or tag in ASIDE:
        return DROPPED
    if _is_aside(tag, attributes, parent):
        if tag == "article":
            return NAMED if parent in (HIDDEN, OPEN, MAIN) else DROPPED
        return HIDDEN if parent in (HIDDEN, OPEN, MAIN) else DROPPED
    main = tag == "main" or re.search(r"role=.?main\b", attributes, re.I)
    if parent < OPEN:
        return WRAPPED if parent == HIDDEN and (main or tag == "article") else parent
    if tag == "article":
        return ARTICLE
    return max(parent, MAIN) if main else parent


def blocks(page: str | None) -> list[tuple[int, str]]:
    """The text blocks of a page in order, each with what it is.

    White space in a block is one space, character references are decoded, and blocks without
    text are left out. Elements that are not closed end with the element around them.
    """
    page, out, text, at = page or "", [], [], 0
    stack: list[tuple[str, int]] = []
    kind = OPEN

    def flush() -> None:
        if block := " ".join(html.unescape("".join(text)).split()):
            out.append((kind, block))
        text.clear()

    for found in MARKUP.finditer(page):
        text.append(page[at:found.start()])
        at = found.end()
        closing, tag, attributes = found[2], (found[3] or "").lower(), found[4]
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        if tag not in INLINE:
            flush()
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                after = stack[depth - 1][1] if depth else OPEN
                if after != kind:
                    flush()
                kind = after
                del stack[depth:]
        elif tag not in VOID and not EMPTY.search(attributes):
            if tag not in INLINE and stack and stack[-1][0] == "p":
                stack.pop()
                kind = stack[-1][1] if stack else OPEN
            new = _kind(tag, attributes, kind)
            if new != kind:
                flush()
            kind = new
            stack.append((tag, kind))
    text.append(page[at:])
    flush()
    return out


def _hash(tokens: list[str]) -> int:
    return xxhash.xxh64_intdigest("\0".join(tokens)) - (1 << 63)


def _runs(tokens: list[str]) -> list[int]:
    """A hash of the run of ``RUN`` tokens that begins each suffix long enough to have one."""
    return [_hash(tokens[i:i + RUN]) for i in range(len(tokens) - RUN + 1)]


def _best(found: list[tuple[int, str]]) -> list[str]:
    """The blocks that markup puts closest to an article.

    An article inside an element with an aside's name may be the page's own or a teaser of
    another; without an article elsewhere it is taken if it is longer than the text around.
    """
    best = max((k for k, _ in found), default=DROPPED)
    kept = [b for k, b in found if k == best and best > HIDDEN]
    wrapped = [b for k, b in found if k == WRAPPED and best < ARTICLE]
    return wrapped if sum(map(len, wrapped)) > sum(map(len, kept)) else kept


def _streams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The token runs of each page's text outside its article."""
    for batch in batches:
        runs = [_runs([t for k, b in blocks(p) if k < MAIN for t in b.split()])
                for p in batch["html"]]
        yield pd.DataFrame({"host": batch["host"], "page": batch["page"], "runs": runs})


def _ends(block: str) -> int | None:
    """A hash of the runs at a block's two ends, none for a block shorter than a run."""
    tokens = block.split()
    return _hash(tokens[:RUN] + tokens[-RUN:]) if len(tokens) >= RUN else None


def _article_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The ends of each article's blocks, after a null that stands for the article itself.

    An article is known by its longest block, so copies under several addresses are one.
    """
    for batch in batches:
        rows = []
        for host, page in zip(batch["host"], batch["html"]):
            if found := _best(blocks(page)):
                longest = max(found, key=len)
                ends = {_ends(b) for b in found if b != longest}
                rows.append((host, _hash([longest]), [None, *(ends - {None})]))
        yield pd.DataFrame(rows, columns=["host", "article", "ends"])


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Articles without their host's notices; the longest block always stays."""
    for batch in batches:
        texts = []
        for page, notices in zip(batch["html"], batch["notices"]):
            found = _best(blocks(page))
            if notices is not None and found:
                longest, notices = max(found, key=len), set(notices)
                found = [b for b in found if b == longest or _ends(b) not in notices]
            texts.append("\n".join(found))
        yield batch[["page_id", "url"]].assign(text=texts)


def _open_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch[["page_id", "url", "host", "page"]].assign(
            open=[_best(blocks(p)) for p in batch["html"]])


def _open_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"host": batch["host"], "page": batch["page"], "runs": [
            _runs([t for b in found for t in b.split()]) for found in batch["open"]]})


def _uncovered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Open pages' blocks without those of which repeated runs cover half or more."""
    for batch in batches:
        texts = []
        for found, starts in zip(batch["open"], batch["starts"]):
            sizes = [len(b.split()) for b in found]
            edges = np.zeros(sum(sizes) + RUN + 1, np.int64)
            starts = np.array([] if starts is None else starts, np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + RUN, -1)
            ends = np.cumsum(sizes)
            covered = np.concatenate([[0], np.cumsum(np.cumsum(edges) > 0)])
            kept = [b for b, n, e in zip(found, sizes, ends) if 2 * (covered[e] - covered[e - n]) < n]
            texts.append("\n".join(kept or found))
        yield batch[["page_id", "url"]].assign(text=texts)


def _notices(articles: DataFrame) -> DataFrame:
    """Per ``host``, the ends of blocks that stand in over half of its different articles.

    A host has fewer of them than two articles have blocks. They are stored, so that Spark knows
    their size and moves them to the pages, not the pages to them, unless they are many.
    """
    counts = settle(articles.mapInPandas(_article_ends, "host long, article long, ends array<long>")
                    .select("host", "article", F.explode("ends").alias("end"))
                    .groupBy("host", "end").agg(F.count_distinct("article").alias("n"))
                    .where(F.col("n") > ARTICLES // 2))
    hosts = counts.where(F.col("end").isNull() & (F.col("n") >= ARTICLES)).select("host", F.col("n").alias("all"))
    found = counts.where(F.col("end").isNotNull()).join(hosts, "host").where(2 * F.col("n") > F.col("all"))
    path = fresh_dir(articles.sparkSession, "notices")
    found.groupBy("host").agg(F.collect_list("end").alias("notices")).write.parquet(path)
    return articles.sparkSession.read.schema("host long, notices array<long>").parquet(path)


def main_texts(pages: DataFrame) -> DataFrame:
    """Rows (``page_id``, ``url``, ``text``) with the main text of every page, empty if none.

    Takes ``page_id``, ``url`` and ``html``. Of pages with an article or main element, that element is
    kept without the host's notices; if it is empty, their other blocks are. Of another page whose
    blocks all repeat elsewhere, as with a page stored under two addresses, the blocks are kept.
    Missing pages have no text; repeated rows count as one page of the host.
    """
    host = F.xxhash64(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)))
    pages = pages.select("page_id", "url", "html", host.alias("host"),
                         F.xxhash64("page_id", "url").alias("page"))
    suffixes = pages.select("host", "page", "html").mapInPandas(
        _streams, "host long, page long, runs array<long>").select(
        "host", "page", F.explode("runs").alias("run"))
    repeated = suffixes.groupBy("host", "run").agg(
        F.min("page").alias("one"), F.max("page").alias("other")).where("one <> other")
    silent = ~F.coalesce("html", F.lit("")).rlike(r"(?i)<(article|main)\b|role=.?main\b")
    articles = pages.where(~silent)
    texts = articles.join(_notices(articles.select("host", "html")), "host", "left").select(
        "page_id", "url", "html", "notices").mapInPandas(_texts, "page_id long, url string, text string")
    silent = pages.where(silent).mapInPandas(
        _open_blocks, "page_id long, url string, host long, page long, open array<string>")
    starts = silent.select("host", "page", "open").mapInPandas(
        _open_runs, "host long, page long, runs array<long>").select(
        "host", "page", F.posexplode("runs").alias("start", "run")).join(
        repeated, ["host", "run"], "left_semi").groupBy("page").agg(
        F.collect_set("start").alias("starts"))  # of one page
    judged = silent.join(starts, "page", "left").select("page_id", "url", "open", "starts").mapInPandas(
        _uncovered, "page_id long, url string, text string")
    return texts.unionAll(judged)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return main_texts(pages).withColumn("n_chars", F.char_length("text").cast("long"))
