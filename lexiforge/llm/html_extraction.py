"""The main text of web pages, by deducing the template that the pages of a host share.

A page is a template with slots that the site fills in. Tokens of the template (an element at a
certain place, a fixed label) occur equally often on the same pages, so tokens are grouped by their
occurrence vector: how often each page of the host has them. The class that every page has once, with the
page itself in it, is the frame. Other classes nest in it by their elements: a notice that some pages show is
an element and its texts, which come and go together.

A text is part of the template if it lies inside an element of its own class. Any other text fills a
slot, even if many pages repeat it. What is left in the slots is the content, without those that hold
little but links and those whose element says that it is a menu, an advert, a form and the like.
Hosts with fewer pages than a template needs have none.

Vectors are never written out. Each page adds a hash of (page, count) to a token's sums, and equal
vectors have equal sums, so the classes come from one grouped aggregation over all pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lexiforge.llm.common import materialise, read_table

#: A class is part of the template if this share of the host's pages has it, and at least so many pages.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.5, 3
#: A repeated element of the template with this share of its text in links is a menu.
MENU_LINK_SHARE = 0.8
#: The class of such elements.
MENU = 0

PIECES = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|select|svg|iframe)\b.*?(?:</\1\s*>|$)|"
                    r"""<[/!?a-zA-Z](?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')|=)*+(?:>|$)|<|[^<]+""", re.S | re.I)
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
CLOSED_BY_ITSELF = {"li", "dt", "dd", "tr", "td", "th", "option"}
#: Elements that never hold the article, and names (of a class, id or role) that say the same. A name may be made
#: of several such words, and of words that only tell a place: ``site-footer`` is outside, ``share-price`` is not.
OUTSIDE = {"head", "nav", "footer", "aside", "form", "button", "dialog", "menu"}
OUTSIDE_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
                 "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promoted",
                 "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
HEADERS = {"header", "masthead"}
PLACES = {"area", "bar", "block", "bottom", "box", "container", "global", "inner", "left", "links", "list", "main", "page", "primary", "right", "secondary",
          "section", "site", "slot", "top", "wrap", "wrapper"}
ARTICLE = {"article", "main"}


def names_outside(names: str, article: bool) -> bool:
    """Whether one of the names of an element says that it isn't part of the article. An article has a header of its own."""
    words = OUTSIDE_WORDS if article else OUTSIDE_WORDS | HEADERS
    parts = [set(re.findall("[a-z]+", name)) for name in names.split()]
    return any(p & words and p <= words | PLACES for p in parts)


class Block:
    """A stretch of text between block elements."""

    __slots__ = ("path", "outside", "article", "text", "linked")

    def __init__(self, path: str, outside: bool, article: bool):
        self.path, self.outside, self.article, self.text, self.linked = path, outside, article, [], 0


def read_blocks(html: str) -> tuple[list[Block], Counter]:
    """The text blocks of a page in order, and how often each element occurs at its place.

    Elements left open are closed as browsers do: a new block ends an open paragraph, a new list
    item or table cell the one before it, and an end tag all that is open inside its element.
    """
    blocks, places = [], Counter([""])
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # tag, path, outside, article
    block, links = Block("", False, False), 0

    def cut() -> None:
        nonlocal block
        if block.text:
            blocks.append(block)
        _, path, outside, article = next(x for x in reversed(stack) if x[0] not in INLINE)
        block = Block(path, outside, article)

    for match in PIECES.finditer(html):
        piece = match[0]
        tag = TAG.match(piece)
        if match[1] or piece.startswith("<!"):
            continue
        if not tag:
            block.text.append(piece)
            if links:
                block.linked += len(piece)
            continue
        name = tag[2].lower()
        inline = name in INLINE
        if tag[1]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if at:
                del stack[at:]
        else:
            if not inline:
                closes = {"p", name} if name in CLOSED_BY_ITSELF else {"p"}
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in closes:
                        del stack[i:]
                        break
                    if stack[i][0] not in INLINE and stack[i][0] not in CLOSED_BY_ITSELF:
                        break
            _, path, outside, article = stack[-1]
            names = " ".join(filter(None, (x for m in NAMED.findall(piece) for x in m))).lower()
            path = f"{path}/{name}" + (f".{names}" if names else "")
            places[path] += 1
            if name not in VOID and not piece.endswith("/>"):
                header = name == "header" and not article
                outside = outside or name in OUTSIDE or header or (name not in {"html", "body"} | ARTICLE and names_outside(names, article))
                stack.append((name, path, outside, article or name in ARTICLE or "main" in names.split()))
        if inline:
            links = sum(x[0] == "a" for x in stack)
            if name == "br":
                block.text.append(" ")
        else:
            links = sum(x[0] == "a" for x in stack)
            cut()
    cut()
    return blocks, places


def clean(block: Block) -> str:
    return " ".join(unescape("".join(block.text)).split())


def token(*parts: str) -> int:
    """A signed 64-bit name for an element at its place or a text at its place."""
    return xxhash.xxh64_intdigest("\0".join(parts)) - (1 << 63)


def count_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums per host and token over the pages of a task: two hashes of the occurrence vector, pages,
    occurrences, and for elements the characters of text and of links."""
    for batch in batches:
        sums: dict[tuple[str, int], list[int]] = {}
        for host, key, html in zip(batch["host"], batch["key"], batch["html"]):
            blocks, places = read_blocks(html)
            found = {token(path): [n, 0, 0] for path, n in places.items()}
            for block in blocks:
                if text := clean(block):
                    found.setdefault(token(block.path, text), [0, 0, 0])[0] += 1
                    place = found.setdefault(token(block.path), [1, 0, 0])
                    place[1] += len(text)
                    place[2] += min(block.linked, len(text))
            for name, (n, chars, linked) in found.items():
                vector = xxhash.xxh64_intdigest(f"{key} {n}")
                total = sums.setdefault((host, name), [0] * 6)
                for i, x in enumerate((vector & 0x7FFFFFFF, vector >> 33, 1, n, chars, linked)):
                    total[i] += x
        yield pd.DataFrame([(*key, *total) for key, total in sums.items()], columns=["host", "token", "v1", "v2", "pages", "times", "chars", "linked"])


def template_tokens(pages: DataFrame) -> DataFrame:
    """``(host, tokens, classes)``: the tokens that many pages of a host share, and the class of each.

    ``pages`` has host, key (any value that tells pages apart) and html. Hosts with fewer pages than a
    template needs have no row.
    """
    counts = pages.mapInPandas(count_tokens, "host string, token long, v1 long, v2 long, pages long, times long, chars long, linked long")
    sums = counts.groupBy("host", "token").agg(*[F.sum(c).alias(c) for c in ("v1", "v2", "pages", "times", "chars", "linked")])
    sums = materialise(sums.filter(F.col("pages") >= TEMPLATE_PAGES), "template-tokens")
    # Every page has the frame, so the commonest token tells how many pages there are.
    sizes = sums.groupBy("host").agg(F.max("pages").alias("all_pages"))
    shared = sums.join(sizes, "host").filter(F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages"))
    menu = F.expr("chars > 0 and times > pages") & (F.col("linked") >= MENU_LINK_SHARE * F.col("chars"))
    kind = F.when(menu, F.lit(MENU)).otherwise(F.xxhash64("v1", "v2"))
    return shared.groupBy("host").agg(F.collect_list(F.struct("token", kind.alias("kind"))).alias("t")).select(
        "host", F.col("t.token").alias("tokens"), F.col("t.kind").alias("classes"))


def in_template(path: str, text: str, template: dict[int, int]) -> bool:
    """Whether a text lies in a menu of the template or in an element of its own class."""
    if template.get(token(path)) == MENU:
        return True
    kind = template.get(token(path, text))
    parts = path.split("/")
    return kind is not None and any(template.get(token("/".join(parts[:n]))) == kind for n in range(1, len(parts) + 1))


def main_text(html: str | None, template: dict[int, int]) -> str:
    """The blocks of a page that are neither template nor outside the article, one per line."""
    kept = []
    blocks, _ = read_blocks(html or "")
    for block in blocks:
        if block.outside or not (text := clean(block)):
            continue
        # Where the markup names the article, a sentence that many of its pages repeat still belongs to it.
        if block.article or not in_template(block.path, text, template):
            kept.append((block.article, text))
    in_article = any(article for article, _ in kept)
    return "\n".join(text for article, text in kept if article or not in_article)


@F.pandas_udf(StringType())
def extract(htmls: pd.Series, tokens: pd.Series, classes: pd.Series) -> pd.Series:
    return pd.Series([main_text(h, {} if t is None else dict(zip(t, c))) for h, t, c in zip(htmls, tokens, classes)], dtype=object)


def extract_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page: ``page_id, url, text, n_chars``.

    Pages without a url share one unnamed host. A null or empty page has an empty text. Repeated rows
    count as one page each in the template, and each gets its text.
    """
    pages = read_table(spark, tables_dir, "pages")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#:]*)", 1)), F.lit(""))
    templates = materialise(template_tokens(pages.filter("html is not null").select(host.alias("host"), F.col("page_id").alias("key"), "html")), "templates")
    placed = pages.select("page_id", "url", "html", host.alias("host")).join(templates, "host", "left")
    return placed.select("page_id", "url", extract("html", "tokens", "classes").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
