"""Saved catalog pages: the downloadable resources each page lists.

Pages are parsed inside Arrow tasks with the standard HTML parser, which copes
with nested lists, any quoting and letter case of tags.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ACCESS_LINK_LABEL

ITEM_CLASS = "resource-item"
TITLE_CLASS = "heading"
LINK_CLASS = "btn-primary"


@dataclass
class Element:
    """An element that matters to its list item: its text so far and, for a link, its address."""

    href: str | None = None
    text: list[str] = field(default_factory=list)


@dataclass
class Item:
    """A list item of a page, with its headings and links in page order."""

    titles: list[Element] = field(default_factory=list)
    links: list[Element] = field(default_factory=list)


class ResourceParser(HTMLParser):
    """Collects the resource items of one page, including those inside other list items."""

    def __init__(self, item_class: str, title_class: str, link_class: str):
        super().__init__(convert_charrefs=True)
        self.wanted = {"li": item_class, "h3": title_class, "a": link_class}
        self.items: list[Item] = []
        #: Open list items from the outermost on, each None unless it counts; a list inside them is marked by its own tag.
        self.inside: list[Item | str | None] = []
        self.reading: list[tuple[str, Element | None]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("ul", "ol"):
            self.inside.append(tag)
        if tag not in self.wanted:
            return
        values = dict(reversed(attrs))
        fits = self.wanted[tag] in (values.get("class") or "").split()
        if tag == "li":
            self.close_item()
            self.inside.append(Item() if fits else None)
            if fits:
                self.items.append(self.inside[-1])
            return
        element = Element(values.get("href")) if fits else None
        self.reading.append((tag, element))
        for item in self.inside:
            if isinstance(item, Item) and element:
                (item.titles if tag == "h3" else item.links).append(element)

    def close_item(self) -> None:
        """End the innermost list item, unless a list has begun in it."""
        if self.inside and not isinstance(self.inside[-1], str):
            self.inside.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag == "li":
            self.close_item()
        elif tag in self.inside:
            while self.inside.pop() != tag:
                pass
        for k in range(len(self.reading) - 1, -1, -1):
            if self.reading[k][0] == tag:
                del self.reading[k]
                break

    def handle_data(self, data: str) -> None:
        for _, element in self.reading:
            if element:
                element.text.append(data)


def _parse(batches: Iterator[pa.RecordBatch], classes: tuple[str, str, str], label: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for page, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            parser = ResourceParser(*classes)
            parser.feed(html or "")
            parser.close()
            for pos, item in enumerate(parser.items):
                title = " ".join("".join(item.titles[0].text).split()) if item.titles else None
                link = next((a for a in item.links if label in "".join(a.text)), None)
                rows.append((page, pos, title, link.href if link else None))
        columns = zip(*rows) if rows else [[]] * 4
        kinds = (pa.int64(), pa.int32(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["page_id", "pos", "title", "href"])


def resource_items(
    pages: DataFrame,
    item_class: str = ITEM_CLASS,
    title_class: str = TITLE_CLASS,
    link_class: str = LINK_CLASS,
    link_label: str = ACCESS_LINK_LABEL,
) -> DataFrame:
    """Every list item with the item class, numbered pos 0, 1, ... in page order, with its title and link if it has them.

    The title is the text of the item's first heading of the title class, with
    white space collapsed; the link is the href of its first link of the link
    class whose text contains the label (case-sensitive).
    """
    parse = partial(_parse, classes=(item_class, title_class, link_class), label=link_label)
    return pages.select("page_id", "html").mapInArrow(parse, "page_id long, pos int, title string, href string")


def extract_resources(pages: DataFrame, **names: str) -> DataFrame:
    """Title and access link of each resource item; items missing either are skipped."""
    return resource_items(pages, **names).dropna(subset=["title", "href"])


def pages_without_resources(pages: DataFrame) -> DataFrame:
    """Pages with no extractable resource, with their count of resource items."""
    counted = resource_items(pages).groupBy("page_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_items"), F.count_if(F.col("title").isNotNull() & F.col("href").isNotNull()).alias("n_found")
    )
    return (
        pages.select("page_id", "url")
        .join(counted, "page_id", "left")
        .filter(F.coalesce("n_found", F.lit(0)) == 0)
        .select("page_id", "url", F.coalesce("n_items", F.lit(0)).alias("n_items"))
    )
