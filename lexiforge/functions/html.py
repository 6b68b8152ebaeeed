"""Extracting links and word pairs from fetched pages.

Each page is tokenised once by the standard library's ``html.parser``: tag and
attribute names are lower-cased, attribute values keep their case, entities are
decoded, and markup inside comments and ``<script>`` is plain text to it. The
handlers below only track the few open elements they need (list items, table
rows and cells), closing unclosed ``<li>``, ``<tr>`` and ``<td>`` implicitly.
Spark picks the snapshots, runs these helpers page by page and explodes their
arrays into rows. Pages go to Python a hundred at a time: an Arrow batch would hold
thousands of them with all their words at once.
"""

from __future__ import annotations

from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RAW_TEXT = ("script", "style")


LISTS = {"ol", "ul", "menu"}


class _LinkHandler(HTMLParser):
    """Links of the items of the first container element, in document order."""

    def __init__(self, container: str, item: str):
        super().__init__(convert_charrefs=True)
        self.container, self.item = container, item
        self.state = "before"          # before -> inside -> after
        self.depth = 0                 # nesting of the container tag inside itself
        self.items: list[str | None] = []
        self.lists = 0                 # open lists of any kind
        self.open_items: list[tuple[int, int]] = []  # (index, list it is in), innermost last

    def handle_starttag(self, tag, attrs):
        if self.state == "after":
            return
        if tag == self.container:
            if self.state == "before":
                self.state, self.depth = "inside", 1
                return
            self.depth += 1
        if self.state != "inside":
            return
        if tag in LISTS:
            self.lists += 1
        if tag == self.item:
            if self.open_items and self.open_items[-1][1] == self.lists:
                self.open_items.pop()  # its end tag was left out
            self.items.append(None)
            self.open_items.append((len(self.items) - 1, self.lists))
        elif tag == "a":
            values = dict(attrs)
            if "href" in values:
                href = values["href"] if values["href"] is not None else ""
                for i, _ in self.open_items:
                    if self.items[i] is None:
                        self.items[i] = href

    def handle_endtag(self, tag):
        if self.state != "inside":
            return
        if tag in LISTS:
            self.lists -= 1
            while self.open_items and self.open_items[-1][1] > self.lists:
                self.open_items.pop()
        if tag == self.item and self.open_items:
            self.open_items.pop()
        elif tag == self.container:
            self.depth -= 1
            if self.depth == 0:
                self.state = "after"
                self.open_items.clear()


def extract_links(html: str | None, container: str = "ol", item: str = "li") -> tuple[list[str], int]:
    """(hrefs in item order, number of items without a link)."""
    if html is None:
        return [], 0
    handler = _LinkHandler(container.lower(), item.lower())
    handler.feed(html)
    handler.close()
    links = [h for h in handler.items if h is not None]
    return links, len(handler.items) - len(links)


class _TableHandler(HTMLParser):
    """Rows of the first table: for each <tr>, its <td> cells with their text and
    the align attribute of the first one."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.state = "before"
        self.depth = 0
        self.rows: list[list[tuple[str | None, list[str]]]] = []
        self.row: list | None = None
        self.cell: list[str] | None = None
        self.raw_text = 0

    def _close_cell(self):
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None

    def handle_starttag(self, tag, attrs):
        if self.state == "after":
            return
        if tag in _RAW_TEXT:
            self.raw_text += 1
        if tag == "table":
            if self.state == "before":
                self.state, self.depth = "inside", 1
                return
            self.depth += 1
        if self.state != "inside" or self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = []
            if tag == "td":
                self.cell = []
                self.row.append((dict(attrs).get("align"), self.cell))

    def handle_endtag(self, tag):
        if tag in _RAW_TEXT and self.raw_text:
            self.raw_text -= 1
        if self.state != "inside":
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.state = "after"
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
        elif tag in ("td", "th"):
            self._close_cell()

    def handle_data(self, data):
        if self.cell is not None and not self.raw_text:
            self.cell.append(data)

    def close(self):
        super().close()
        if self.state == "inside":
            self._close_row()


NO_TD, NO_ALIGN, ONE_CELL = "no_td", "no_align", "one_cell"


def extract_pairs(html: str | None, align: str = "LEFT") -> tuple[list[tuple[str, str]], list[str]]:
    """((translation, word) per kept row, skip reason per skipped row)."""
    if html is None:
        return [], []
    handler = _TableHandler()
    handler.feed(html)
    handler.close()
    pairs, skipped = [], []
    for row in handler.rows:
        if not row:
            skipped.append(NO_TD)
        elif row[0][0] != align:
            skipped.append(NO_ALIGN)
        elif len(row) < 2:
            skipped.append(ONE_CELL)
        else:
            pairs.append(("".join(row[0][1]), "".join(row[1][1])))
    return pairs, skipped


LINKS_TYPE = T.StructType([
    T.StructField("links", T.ArrayType(T.StringType())),
    T.StructField("items_without_link", T.IntegerType()),
])

PAIRS_TYPE = T.StructType([
    T.StructField("pairs", T.ArrayType(T.StructType([
        T.StructField("translation", T.StringType()),
        T.StructField("word", T.StringType()),
    ]))),
    T.StructField("skipped", T.ArrayType(T.StringType())),
])


def links_column(html: Column, container: str = "ol", item: str = "li") -> Column:
    """struct<links array<string>, items_without_link int> of each page."""
    return F.udf(lambda page: extract_links(page, container, item), LINKS_TYPE, useArrow=False)(html)


def pairs_column(html: Column, align: str = "LEFT") -> Column:
    """struct<pairs array<struct<translation, word>>, skipped array<string>> of each page."""
    return F.udf(lambda page: extract_pairs(page, align), PAIRS_TYPE, useArrow=False)(html)
