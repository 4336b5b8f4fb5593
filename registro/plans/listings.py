"""Job listings extracted from stored result pages, and CSV export.

Each stored page is parsed once, inside ``mapInPandas`` (Arrow batches, one
Python worker per task, no shuffle). The parser only walks the markup and
returns the raw text of each listing's heading, time and location; splitting
the heading and cleaning white space are Spark column expressions.

Selection rules: every ``li`` below a ``ul``
whose classes include ``items_listing``; inside it, the text of every
``article div.item_list_inner div.item_description h2 a`` (concatenated), of
``time`` and of ``span.item_location`` under ``span.item_info``. A missing
element gives an empty string.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registro.functions.text import collapse_space, heading_id, heading_title, trim_space
from registro.session import work_path
from registro.sources.csv import csv_lines, write_csv_lines
from registro.sources.sinks import write_and_read
from registro.sources.sizes import tasks_for
from registro.sources.tables import read_table

TASK_BYTES = 512 << 10  # pages take more than ten times their stored size in memory

# Elements that never have children or an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class _Node:
    __slots__ = ("tag", "classes", "children", "parent")

    def __init__(self, tag: str, classes: frozenset, parent: _Node | None):
        self.tag, self.classes, self.children, self.parent = tag, classes, [], parent

    def text(self) -> str:
        out, stack = [], [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def find(self, tag: str, cls: str | None = None) -> list[_Node]:
        """Descendants with ``tag`` (and class ``cls``), in document order."""
        found, stack = [], list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                continue
            if node.tag == tag and (cls is None or cls in node.classes):
                found.append(node)
            stack.extend(reversed(node.children))
        return found


def _classes(attrs) -> frozenset:
    value = next((v for k, v in attrs if k == "class"), None)
    return frozenset((value or "").split())


class _TreeBuilder(HTMLParser):
    """A forgiving element tree: unknown end tags are ignored, a new ``li``
    closes an open one in the same list, a ``p`` closes an open ``p``, and void
    elements take no children."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", frozenset(), None)
        self.open = self.root

    def _close(self, tag: str) -> None:
        node = self.open
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.open = node.parent

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            node = self.open
            while node is not None and node.tag not in ("ul", "ol", "#root"):
                if node.tag == "li":
                    self._close("li")
                    break
                node = node.parent
        elif tag == "p" and self.open.tag == "p":
            self._close("p")
        node = _Node(tag, _classes(attrs), self.open)
        self.open.children.append(node)
        if tag not in VOID:
            self.open = node

    def handle_startendtag(self, tag, attrs):
        self.open.children.append(_Node(tag, _classes(attrs), self.open))

    def handle_endtag(self, tag):
        if tag not in VOID:
            self._close(tag)

    def handle_data(self, data):
        self.open.children.append(data)


def _unique(nodes: list[_Node]) -> list[_Node]:
    seen, out = set(), []
    for n in nodes:
        if id(n) not in seen:
            seen.add(id(n))
            out.append(n)
    return out


def _chain(starts: list[_Node], steps: list[tuple[str, str | None]]) -> list[_Node]:
    nodes = starts
    for tag, cls in steps:
        nodes = _unique([m for n in nodes for m in n.find(tag, cls)])
    return nodes


def _texts(nodes: list[_Node]) -> str:
    return "".join(n.text() for n in nodes)


def parse_listings(html: str | None) -> list[tuple[str, str, str]]:
    """(heading, time, location) raw texts for every listing item of one page."""
    if not html:
        return []
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    items = _chain([builder.root], [("ul", "items_listing"), ("li", None)])
    out = []
    for li in items:
        desc = _chain([li], [("article", None), ("div", "item_list_inner"), ("div", "item_description")])
        heading = _texts(_chain(desc, [("h2", None), ("a", None)]))
        info = _chain(desc, [("span", "item_info")])
        when = _texts(_chain(info, [("time", None)]))
        where = _texts(_chain(info, [("span", "item_location")]))
        out.append((heading, when, where))
    return out


RAW_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("_item", T.IntegerType()),
    T.StructField("_heading", T.StringType()),
    T.StructField("_time", T.StringType()),
    T.StructField("_location", T.StringType()),
])


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for page_id, html in zip(batch["page_id"], batch["html"]):
            for i, (h, t, loc) in enumerate(parse_listings(html)):
                rows.append((page_id, i, h, t, loc))
        if rows:
            yield pd.DataFrame(rows, columns=[f.name for f in RAW_SCHEMA.fields])


def spread(pages: DataFrame) -> DataFrame:
    """Pages dealt to tasks of about ``TASK_BYTES`` of stored data, at least one for each core.

    Parsing is CPU-bound Python, so every core should take part. A worker holds up to
    10,000 whole pages at once, or all of its task: small tasks bound its memory.
    Streaming frames are left as they are.
    """
    if pages.isStreaming:
        return pages
    tasks = tasks_for(pages, TASK_BYTES) or pages.sparkSession.sparkContext.defaultParallelism
    return pages.repartition(tasks, "page_id")


def raw_listings(pages: DataFrame) -> DataFrame:
    """One row per listing item with its raw texts and its position on the page."""
    return spread(pages.select("page_id", "html")).mapInPandas(_parse_batches, RAW_SCHEMA)


def extract_listings(pages: DataFrame, keep_position: bool = False) -> DataFrame:
    """One row per job ad per stored page: page_id, titolo, id_annuncio, quando, dove."""
    raw = raw_listings(pages)
    heading = trim_space(F.col("_heading"))
    cols = [
        "page_id",
        heading_title(heading).alias("titolo"),
        heading_id(heading).alias("id_annuncio"),
        trim_space(F.col("_time")).alias("quando"),
        collapse_space(F.col("_location")).alias("dove"),
    ]
    return raw.select(*cols, "_item") if keep_position else raw.select(*cols)


RECORD_COLUMNS = ["titolo", "id_annuncio", "quando", "dove"]


def listing_csv_lines(pages: DataFrame) -> DataFrame:
    """Header then one quoted line per record, in page and item order; nothing when no records."""
    records = extract_listings(pages, keep_position=True)
    return csv_lines(records, RECORD_COLUMNS, order=["page_id", "_item"])


def listing_counts_by_location(records: DataFrame) -> DataFrame:
    """Per location: distinct non-empty ad ids and records (repeats included)."""
    return records.groupBy("dove").agg(
        F.count_distinct(F.when(F.col("id_annuncio") != "", F.col("id_annuncio"))).alias("annunci"),
        F.count(F.lit(1)).alias("righe"),
    )


def run_extract_listings(spark: SparkSession, base: str) -> DataFrame:
    return extract_listings(read_table(spark, base, "listing_pages"))


def run_listing_counts_by_location(spark: SparkSession, base: str) -> DataFrame:
    return listing_counts_by_location(extract_listings(read_table(spark, base, "listing_pages")))


def export_listings_csv(spark: SparkSession, pages: DataFrame, out: str | None = None) -> DataFrame:
    """Write the listings as CSV text files and return the lines.

    The pages are parsed once, into a table that the header and the lines are made from.
    """
    records = write_and_read(spark, extract_listings(pages, keep_position=True), work_path(spark, "listings"))
    return write_csv_lines(spark, csv_lines(records, RECORD_COLUMNS, order=["page_id", "_item"]), out, "listings_csv")


def run_export_listings_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return export_listings_csv(spark, read_table(spark, base, "listing_pages"), out)
