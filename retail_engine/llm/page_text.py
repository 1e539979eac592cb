"""Main text of web pages: what a site repeats from page to page is its template, and goes.

Every page is parsed into text blocks and the element subtrees around them.  Spark counts the
subtrees' hashes per host and deletes those that recur across many pages of one host.  Elements that
name themselves as navigation, adverts, comments and the like go even where they do not recur.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_engine.llm.executors import ship_library
from retail_engine.llm.graph import cut_lineage

#: Pages of different content on one host that a subtree must occur on to be template, and their share of all such pages of the host.
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.1

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<!?\??/?[a-zA-Z](?:"[^"]*"|'[^']*'|[^'">])*>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd table thead tbody tr td th figure figcaption hr".split())
#: Elements whose content is not markup, and elements that never hold a page's text.
RAW = frozenset("script style textarea title noscript iframe template".split())
DROPPED = RAW | frozenset("head nav footer aside form button select dialog menu svg math object canvas audio video".split())
DROPPED_ROLES = frozenset("navigation banner complementary contentinfo search form alert alertdialog dialog menu menubar toolbar".split())
#: Words of a class or id that name something else than a page's text.
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal nav navbar "
    "navigation newsletter notice notices notification pagination popup promo related replies respond share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Words that go with these in the name of one part of a page; any other word makes it the name of something else, such as "social-history".
PART_WORDS = frozenset(
    "area bar block body bottom box button column container content count entry footer group header inner item items left link links list main outer page "
    "panel post posts right row section site top unit wrap wrapper".split()
)
#: Elements whose id is often made from a heading or their own text, so its words say nothing about their part in the page.
TITLED = frozenset("a dt figure h1 h2 h3 h4 h5 h6 p section span table".split())
#: An open element of the key ends where one of these begins.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"},
}
MAIN = frozenset(("article", "main"))


def _is_dropped(tag: str, markup: str, in_main: bool) -> bool:
    if tag in DROPPED or (tag == "header" and not in_main):
        return True
    if " " not in markup and "\n" not in markup and "\t" not in markup:
        return False
    names = {}
    for name, *values in ATTRIBUTE.findall(markup, len(tag) + 1):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in DROPPED_ROLES):
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name in ("class", "id"):
            names[name] = value
    if not names or tag in ("body", "html", *MAIN):
        return False
    if tag in TITLED or "section" in names.get("class", "").split():
        names.pop("id", None)
    parts = ({*re.split(r"[^a-z]+", name)} - {""} for name in " ".join(names.values()).split())
    return any(not words.isdisjoint(DROPPED_NAMES) and words <= DROPPED_NAMES | PART_WORDS for words in parts)


def _tag(markup: str) -> str:
    return re.match(r"</?([^\s/>]*)", markup)[1].lower()


def _after_element(html: str, at: int, tag: str) -> int:
    """Where the element ends whose content begins at ``at``; elements of the same name may be nested in it."""
    depth = 1
    for m in MARKUP.finditer(html, at):
        if m[0][1] not in "!?" and _tag(m[0]) == tag:
            depth += -1 if m[0][1] == "/" else 1
            if not depth:
                return m.end()
    return at


class _Page:
    """Blocks of text in page order, and the subtrees around them as (hash, first block, last block)."""

    def __init__(self) -> None:
        self.blocks: list[str] = []
        self.named: list[bool] = []  # in an element that names itself as no text
        self.main: list[bool] = []
        self.subtrees: list[tuple[int, int, int]] = []
        self.text: list[str] = []
        self.depth: Counter[str] = Counter()  # open elements of each name
        # open elements: tag, named as no text here or above, inside the main element, first block, hash of the content
        self.open: list[tuple[str, bool, bool, int, xxhash.xxh64]] = [("", False, False, 0, xxhash.xxh64())]

    def flush(self) -> None:
        """End the current block."""
        words = unescape("".join(self.text)).split()
        self.text.clear()
        if words:
            self.blocks.append(" ".join(words))
            self.named.append(self.open[-1][1])
            self.main.append(self.open[-1][2])
            self.open[-1][4].update(self.blocks[-1].encode("utf-8", "replace"))

    def start(self, tag: str, markup: str) -> None:
        self.flush()
        ended = ENDED_BY.get(self.open[-1][0], ())
        if tag in ended:
            self.end()
        elif tag not in INLINE and self.open[-1][0] == "p":
            self.end()
        _, dropped, in_main, _, _ = self.open[-1]
        self.depth[tag] += 1
        self.open.append((tag, dropped or _is_dropped(tag, markup, in_main), in_main or tag in MAIN, len(self.blocks), xxhash.xxh64(tag.encode())))

    def end(self) -> None:
        """Close the innermost element and keep its subtree if it may be template."""
        self.flush()
        tag, _, in_main, first, content = self.open.pop()
        self.depth[tag] -= 1
        self.open[-1][4].update(content.digest())
        prose = in_main and (tag in PROSE or tag in MAIN)
        if len(self.blocks) > first and not prose and tag not in ("html", "body", "td", "tr", "li"):
            self.subtrees.append((content.intdigest() - (1 << 63), first, len(self.blocks) - 1))


def parse_page(html: str) -> _Page:
    """Read a page leniently: unknown markup is skipped, unclosed elements end with those around them."""
    page, at = _Page(), 0
    while m := MARKUP.search(html, at):
        page.text.append(html[at : m.start()])
        at, markup = m.end(), m[0]
        if markup[1] in "!?":
            continue
        closing = markup[1] == "/"
        tag = _tag(markup)
        if tag in INLINE:
            if closing or not _is_dropped(tag, markup, page.open[-1][2]):
                continue
            at = _after_element(html, at, tag)
        elif tag in VOID:
            page.text.append(" ")
            if tag == "hr":
                page.flush()
        elif closing:
            if page.depth[tag]:
                while page.open[-1][0] != tag:
                    page.end()
                page.end()
        elif tag in RAW:
            end = re.compile(rf"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
            close = html.find(">", at)
            at = close + 1 if end and close >= 0 else len(html)
        else:
            page.start(tag, markup)
    page.text.append(html[at:])
    while len(page.open) > 1:
        page.end()
    page.flush()
    return page


def extract_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES, template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """The main text of ``pages`` (page_id, url, html): (page_id, url, text).

    Blocks are paragraphs, headings, list items and the like; white space inside one becomes one space, and two
    line feeds join them.  A page with an article or main element gives what that holds, any other
    its whole body.  A subtree is template if it stands on ``template_pages`` pages of the host with different
    content, so copies of one page make none, and on ``template_share`` of all that the host has, so a
    heading or quotation that a few pages of a large site share stays; prose inside an article stays however often it recurs.
    Null, empty and textless pages give an empty text; a url without host counts as its own site.
    """

    ship_library(pages)

    @F.pandas_udf("blocks array<string>, subtrees array<struct<hash:long,first:int,last:int>>")
    def parsed(htmls: pd.Series) -> pd.DataFrame:
        out = []
        for html in htmls:
            page = parse_page(html or "")
            texts = [m and not n for m, n in zip(page.main, page.named)]
            if not any(texts):
                texts = [not n for n in page.named]
            blocks = [b if t else None for b, t in zip(page.blocks, texts)]
            out.append((blocks, [dict(zip(("hash", "first", "last"), s)) for s in page.subtrees]))
        return pd.DataFrame(out, columns=["blocks", "subtrees"])

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1), F.lit("")))
    read = pages.select("page_id", "url", host.alias("host"), F.xxhash64("html").alias("version"), parsed("html").alias("p")).select("*", "p.*").drop("p")
    subtrees = read.select("page_id", "version", "host", F.explode("subtrees").alias("s")).select("*", "s.*").drop("s")
    # the null hash stands on every page, so it counts those of the host
    hashes = F.concat("subtrees.hash", F.array(F.lit(None).cast("long")))
    on_pages = read.select("host", F.xxhash64("blocks").alias("content"), F.explode(hashes).alias("hash")).distinct()
    counted = cut_lineage(on_pages.groupBy("host", "hash").agg(F.count("*").alias("n")).where(F.col("n") >= template_pages))
    hosts = counted.where("hash is null").select("host", F.col("n").alias("n_pages"))
    template = counted.join(hosts, "host").where(F.col("n") >= template_share * F.col("n_pages")).select("host", "hash")
    covered = subtrees.join(template, ["host", "hash"]).select("page_id", "version", F.explode(F.sequence("first", "last")).alias("block"))
    gone = covered.groupBy("page_id", "version").agg(F.collect_set("block").alias("gone"))
    found = gone.select(F.col("page_id").alias("_page"), F.col("version").alias("_version"), "gone")
    joined = read.join(found, read["page_id"].eqNullSafe(found["_page"]) & (read["version"] == found["_version"]), "left")
    numbers = F.when(F.array_size("blocks") > 0, F.sequence(F.lit(0), F.array_size("blocks") - 1))
    left = F.array_except(numbers, F.coalesce("gone", F.array().cast("array<int>")))
    text = F.array_join(F.transform(left, lambda i: F.get("blocks", i)), "\n\n")
    return joined.select("page_id", "url", F.coalesce(text, F.lit("")).alias("text"))
